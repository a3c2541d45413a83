"""General-purpose DataFrame transformations."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, isnotnull, lit, when


def count_plays(plays: DataFrame, *keys: str | Column) -> DataFrame:
    """Count rows per key as ``streams``.

    Most plans start with this step: map-side aggregation reduces a popular track to a few rows
    before downstream joins and windows, regardless of its play count.
    """
    return plays.groupBy(*keys).agg(count("*").alias("streams"))


def sum_by(df: DataFrame, keys: Sequence[str], measures: Sequence[str]) -> DataFrame:
    """Sum each measure per key, keeping its column name."""
    return df.groupBy(*keys).agg(*(expr(f"sum({name}) AS {name}") for name in measures))


def sum_streams_where(conditions: Mapping[str, Column]) -> list[Column]:
    """Return a conditional sum of ``streams`` for each named condition; 0 if no rows match."""
    return [
        F.sum(when(condition, col("streams")).otherwise(0)).alias(name)
        for name, condition in conditions.items()
    ]


def filter_not_null(df: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a null in any of ``columns``.

    Unlike ``dropna``, this allows predicate pushdown to scans and joins.
    """
    return df.filter(reduce(lambda a, b: a & b, map(isnotnull, columns)))


def union_labelled(dfs: Mapping[str, DataFrame], label_column: str) -> DataFrame:
    """Union ``dfs``, prepending each DataFrame's key as ``label_column``.

    Columns are matched by name, and missing columns are filled with null.
    """
    labelled = [df.select(lit(key).alias(label_column), "*") for key, df in dfs.items()]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), labelled)


def top_n_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str | Column],
    n: int,
    rank_column: str,
) -> DataFrame:
    """Return the first ``n`` rows per key by ``order_by``, numbered from 1 in ``rank_column``.

    For ``n`` up to 1,000, Spark also applies the limit before the shuffle, so each task shuffles
    at most ``n`` rows for a hot key.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    top_rows = df.withColumn(rank_column, row_number).filter(col(rank_column) <= n)
    return top_rows.withColumn(rank_column, col(rank_column).cast("long"))


def deduplicate_lookup(
    df: DataFrame, keys: Sequence[str], value_column: str
) -> DataFrame:
    """Keep the minimum non-null ``value_column`` per key, dropping keys that have only nulls."""
    return (
        filter_not_null(df, value_column)
        .groupBy(*keys)
        .agg(F.min(value_column).alias(value_column))
    )


def find_duplicate_keys(
    df: DataFrame, keys: Sequence[str], count_column: str
) -> DataFrame:
    """Return keys that occur more than once, with their row count in ``count_column``."""
    return (
        df.groupBy(*keys)
        .agg(count("*").alias(count_column))
        .filter(col(count_column) > 1)
    )
