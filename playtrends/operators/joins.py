"""Null-safe joins, and broadcast or salted joins for skewed keys."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    expr,
    least,
    lit,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
    xxhash64,
    zeroifnull,
)

from playtrends.session import checkpointed, get_shuffle_partitions

BROADCAST_LIMIT_SETTING = "spark.playtrends.broadcastLimitBytes"
DEFAULT_BROADCAST_LIMIT = 128 * 1024 * 1024

# Salting this many of the most frequent keys per task limits every other key to a quarter of the
# average task's rows.
_HOT_KEYS_PER_TASK = 4
_ROWS_PER_SALT = 1000
_MAX_SALT_BUCKETS = 4096


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join like ``left.join(right, keys, how)``, but with null-safe equality on the join keys."""
    aliases = {key: f"_right_{key}" for key in keys}
    condition = expr(
        " AND ".join(f"`{key}` <=> `{alias}`" for key, alias in aliases.items())
    )
    joined = left.join(right.withColumnsRenamed(aliases), condition, how)
    if how in ("right", "full"):
        joined = joined.withColumns(
            {key: coalesce(key, alias) for key, alias in aliases.items()}
        )
    return joined.drop(*aliases.values())


def can_broadcast(lookup: DataFrame) -> bool:
    """Return whether broadcasts are enabled and the lookup's estimated size is within the limit.

    The estimate assumes a flat schema.
    """
    conf = lookup.sparkSession.conf
    if conf.get("spark.sql.autoBroadcastJoinThreshold") == "-1":
        return False
    limit_bytes = int(conf.get(BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_LIMIT)))
    string_cols = [name for name, dtype in lookup.dtypes if dtype == "string"]
    fixed_bytes = lit(16 * (len(lookup.columns) + 1))
    row_bytes = sum(
        (zeroifnull(octet_length(name)) for name in string_cols), fixed_bytes
    )
    return (lookup.agg(F.sum(row_bytes)).first()[0] or 0) <= limit_bytes


@dataclass(frozen=True)
class Lookup:
    """A checkpointed lookup table and whether it is ``small`` enough to broadcast."""

    rows: DataFrame
    small: bool

    @classmethod
    def of(cls, lookup: DataFrame | Lookup) -> Lookup:
        """Checkpoint a DataFrame and check its size, or return an existing ``Lookup`` unchanged."""
        if isinstance(lookup, Lookup):
            return lookup
        checkpointed_df = checkpointed(lookup)
        return cls(checkpointed_df, can_broadcast(checkpointed_df))


def join_lookup(
    facts: DataFrame,
    lookup: DataFrame | Lookup,
    keys: Sequence[str],
    how: str = "inner",
    *,
    null_safe: bool = False,
) -> DataFrame:
    """Inner- or left-join a lookup to facts that cannot be pre-aggregated, avoiding key skew.

    The lookup is materialised once. If it is small enough it is broadcast, so the facts are not
    shuffled. Otherwise a shuffle join is used, with the most frequent keys salted. Filter the facts
    first, because salting blocks predicate pushdown.
    """
    keys, sized_lookup = list(keys), Lookup.of(lookup)
    if sized_lookup.small:
        lookup = broadcast(sized_lookup.rows)
    else:
        facts, lookup = _salt_hot_keys(facts, sized_lookup.rows, keys)
        keys.append("_salt")
    if null_safe:
        return join_null_safe(facts, lookup, keys, how).drop("_salt")
    return facts.join(lookup, keys, how).drop("_salt")


def join_salted(facts: DataFrame, lookup: DataFrame, key: str, by: str) -> DataFrame:
    """Left-join a lookup of similar size to the facts, salting every join key.

    The salt is a hash of the ``by`` column, and lookup rows are replicated only for the salts that
    occur with their key. The facts are read twice, so checkpoint or cache them first. Use a struct
    for a composite key; its fields are compared with null-safe equality.
    """
    num_salts = lit(get_shuffle_partitions(facts.sparkSession))
    salted_facts = facts.withColumn("_salt", pmod(xxhash64(by), num_salts))
    replicated_lookup = salted_facts.select(key, "_salt").distinct().join(lookup, key)
    return salted_facts.join(replicated_lookup, [key, "_salt"], "left").drop("_salt")


def _salt_hot_keys(
    facts: DataFrame, lookup: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Salt the fact rows of each hot key and replicate its lookup rows for every salt."""
    frequent_keys = facts.groupBy(*keys).count().filter(col("count") > _ROWS_PER_SALT)
    required_salts = least(ceil(col("count") / _ROWS_PER_SALT), lit(_MAX_SALT_BUCKETS))
    max_hot_keys = _HOT_KEYS_PER_TASK * get_shuffle_partitions(facts.sparkSession)
    hot_keys = frequent_keys.orderBy(desc("count"), *keys).limit(max_hot_keys)
    salt_counts = broadcast(hot_keys.select(*keys, required_salts.alias("_salts")))
    num_salts = coalesce("_salts", lit(1))

    def with_salt(df: DataFrame, salt: Column) -> DataFrame:
        return join_null_safe(df, salt_counts, keys, "left").select(
            *df.columns, salt.alias("_salt")
        )

    # Salt by partition id: unlike a row hash it can separate duplicate rows, and unlike a random
    # number it is stable across task retries.
    salted_facts = with_salt(facts, spark_partition_id() % num_salts)
    return salted_facts, with_salt(lookup, explode(sequence(lit(0), num_salts - 1)))
