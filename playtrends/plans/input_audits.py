"""Input data quality checks: missing partitions, late and duplicate plays, and lookup coverage."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    datediff,
    lit,
    when,
    xxhash64,
    zeroifnull,
)

from playtrends.functions.dates import utc_date
from playtrends.functions.places import has_region, has_trusted_region, region_key
from playtrends.functions.scores import ratio
from playtrends.operators.joins import Lookup, join_lookup, join_null_safe, join_salted
from playtrends.operators.partitions import build_date_spine
from playtrends.operators.postcodes import POSTCODE_KEYS, build_postcode_location_lookup
from playtrends.operators.rows import (
    count_plays,
    find_duplicate_keys,
    filter_not_null,
    sum_streams_where,
    union_labelled,
)
from playtrends.plans.feeds import FEED_A, FEED_B
from playtrends.session import estimate_task_count
from playtrends.sources.inputs import Inputs
from playtrends.sources.splits import bounded_splits

# Each lookup's join key columns, mapped to their aliases in the conflict report.
LOOKUP_KEYS = {
    "track_resource": {"isrc": "isrc"},
    "product": {"isrc": "isrc"},
    "artist_name": {"artist_id": "artist_id"},
    "country_subdivision": {"iso": "country_code", "postcode": "postcode"},
    "zip_to_dma": {"country_code": "country_code", "zip_code": "postcode"},
}


def check_partition_readiness(
    df: DataFrame, start: date, end: date, date_column: str = "partition_date"
) -> DataFrame:
    """Return the row count for each day in ``[start, end)``, marking non-empty days as ready."""
    day = col(date_column)
    counts = df.filter((day >= start) & (day < end)).groupBy(day).count()
    date_spine = build_date_spine(df.sparkSession, start, end, date_column)
    return date_spine.join(counts, date_column, "left").select(
        day,
        zeroifnull("count").alias("row_count"),
        col("count").isNotNull().alias("ready"),
    )


def profile_partition_loads(plays: DataFrame) -> DataFrame:
    """Count rows, loads, and late, duplicate and date-mismatched rows per daily partition."""
    date_column = "partition_date"
    date_mismatch_count = count_if(col("stream_date") != col(date_column))
    loads = plays.groupBy(date_column, "load_datetime").agg(
        count("*").alias("streams"), date_mismatch_count.alias("other_day_rows")
    )
    profile = loads.groupBy(date_column).agg(
        F.sum("streams").alias("row_count"),
        count("load_datetime").alias("loads"),
        F.max("load_datetime").alias("last_load"),
        *sum_streams_where(
            {"late_rows": datediff(utc_date("load_datetime"), date_column) > 1}
        ),
        F.sum("other_day_rows").alias("other_day_rows"),
    )
    duplicate_counts = _count_duplicate_rows(plays.drop("load_datetime"), date_column)
    return join_null_safe(profile, duplicate_counts, [date_column], "left").fillna(
        0, ["repeated_rows"]
    )


def _count_duplicate_rows(df: DataFrame, date_column: str) -> DataFrame:
    """Count duplicate rows per day, excluding first occurrences. Days with none may be absent.

    A row with a unique hash has no duplicate, so only the few others are compared on all columns.
    """
    hashed = df.withColumn("_hash", xxhash64(*df.columns))
    # Nearly all hashes are unique, so partial aggregation before the shuffle would only waste memory.
    hashes = hashed.select("_hash").repartition(
        estimate_task_count(df.sparkSession, df.count()), "_hash"
    )
    with bounded_splits(df.sparkSession):
        duplicate_hashes = Lookup.of(
            find_duplicate_keys(hashes, ["_hash"], "copies").select("_hash")
        )
    duplicates = find_duplicate_keys(
        join_lookup(hashed, duplicate_hashes, ["_hash"]), df.columns, "copies"
    )
    return duplicates.groupBy(date_column).agg(
        F.sum(col("copies") - 1).alias("repeated_rows")
    )


def find_catalog_coverage_gaps(inputs: Inputs) -> DataFrame:
    """Return play counts for tracks that cannot chart because a title or artist name is missing."""
    feeds = {"a": inputs.plays.select("isrc"), "b": inputs.plays_postal.select("isrc")}
    play_counts = (
        union_labelled(feeds, "feed")
        .groupBy("isrc")
        .agg(
            *(count_if(col("feed") == feed).alias(f"streams_{feed}") for feed in feeds)
        )
    )
    named_artists = filter_not_null(inputs.artist_name, "default_name").select(
        "artist_id", lit(True).alias("named")
    )
    credits = inputs.track_resource.select(
        "isrc", "artist_id", col("formatted_title").isNotNull().alias("titled")
    )
    credits = join_salted(
        credits.distinct(), named_artists.distinct(), "artist_id", by="isrc"
    )
    coverage = credits.groupBy("isrc").agg(
        bool_or("titled").alias("titled"),
        bool_or(col("titled") & col("named").isNotNull()).alias("chartable"),
    )
    reason = (
        when(col("titled").isNull(), "not_in_catalog")
        .when(~col("titled"), "no_title")
        .when(~col("chartable"), "no_artist")
    )
    with_reason = play_counts.join(coverage, "isrc", "left").withColumn(
        "reason", reason
    )
    return filter_not_null(with_reason, "reason").select(
        "isrc", "reason", "streams_a", "streams_b"
    )


def find_key_conflicts(lookup: DataFrame, key_aliases: Mapping[str, str]) -> DataFrame:
    """Find duplicate keys in a lookup. One variant means exact duplicates; more means a conflict."""
    variants = filter_not_null(lookup, *key_aliases).groupBy(*lookup.columns).count()
    by_key = variants.groupBy(
        *(col(column).alias(name) for column, name in key_aliases.items())
    )
    key_counts = by_key.agg(
        F.sum("count").alias("row_count"), count("*").alias("variants")
    )
    return key_counts.filter(col("row_count") > 1)


def find_lookup_key_conflicts(inputs: Inputs) -> DataFrame:
    """Run ``find_key_conflicts`` on all five lookups; key columns that do not apply are null."""
    conflicts = {
        name: find_key_conflicts(getattr(inputs, name), key)
        for name, key in LOOKUP_KEYS.items()
    }
    return union_labelled(conflicts, "lookup_table").select(
        "lookup_table",
        "isrc",
        "artist_id",
        "country_code",
        "postcode",
        "row_count",
        "variants",
    )


def compute_region_coverage(inputs: Inputs) -> DataFrame:
    """Compute the share of plays whose location qualifies for region charts, per feed and country."""
    region_counts = count_plays(
        inputs.plays,
        "user_country_code",
        region_key("user_dma_number", "user_region_code").alias("region_dma_code"),
    ).withColumn("country_code", col("user_country_code"))
    known_postcodes = (
        build_postcode_location_lookup(inputs.country_subdivision, inputs.zip_to_dma)
        .groupBy(*POSTCODE_KEYS)
        .agg(bool_or(has_region()).alias("placed"))
    )
    postal_counts = count_plays(inputs.plays_postal, *POSTCODE_KEYS).join(
        known_postcodes, [*POSTCODE_KEYS], "left"
    )

    def compute_coverage(counts: DataFrame, has_valid_region: Column) -> DataFrame:
        totals = counts.groupBy("user_country_code").agg(
            F.sum("streams").alias("streams"),
            *sum_streams_where({"placed_streams": has_valid_region}),
        )
        return totals.withColumn("placed_share", ratio("placed_streams", "streams"))

    coverage_by_feed = {
        FEED_A.name: compute_coverage(region_counts, has_trusted_region()),
        FEED_B.name: compute_coverage(postal_counts, col("placed")),
    }
    return union_labelled(coverage_by_feed, "feed")
