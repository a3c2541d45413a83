"""Intermediate results of the chart and archive pipelines, for tracing a metric to its source."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from playtrends.functions import listening
from playtrends.functions.dates import utc_date
from playtrends.jobs import incremental
from playtrends.operators import ages, catalog, listeners, markets, partitions, periods
from playtrends.operators.postcodes import (
    POSTCODE_KEYS,
    join_postcode_locations,
    build_postcode_location_lookup,
)
from playtrends.operators.rows import count_plays, sum_by
from playtrends.plans import velocity
from playtrends.plans.archive import ARCHIVE_START, first_dates
from playtrends.plans.feeds import FEED_A, FEED_B, Feed
from playtrends.queries.defaults import REPORT_DATE, RUN_TIME
from playtrends.session import new_run_path
from playtrends.sources.inputs import Inputs
from playtrends.sources.tables import Table


def classify_source(spark: SparkSession, folder: str) -> DataFrame:
    """Count plays by raw source and its archive and chart classifications."""
    return count_plays(
        Inputs(spark, folder).plays,
        "stream_source",
        listening.classify_source().alias("archive_source"),
        listening.feed_a_chart_source().alias("chart_source"),
    )


def source_counts(
    spark: SparkSession, folder: str, *, day: date = REPORT_DATE
) -> DataFrame:
    """Count feed A's plays by week, track, location and source, before the catalog join."""
    return _compute_source_counts(FEED_A, Inputs(spark, folder), day).drop(
        "global_streams"
    )


def source_counts_postal(
    spark: SparkSession, folder: str, *, day: date = REPORT_DATE
) -> DataFrame:
    """Count feed B's plays by week, track, location and source, before the catalog join."""
    return _compute_source_counts(FEED_B, Inputs(spark, folder), day).drop(
        "global_streams"
    )


def join_postcodes(spark: SparkSession, folder: str) -> DataFrame:
    """Join feed B to the postcode lookup and sum plays by postcode and location."""
    inputs = Inputs(spark, folder)
    location_lookup = build_postcode_location_lookup(
        inputs.country_subdivision, inputs.zip_to_dma
    )
    located_plays = join_postcode_locations(inputs.plays_postal, location_lookup)
    return sum_by(
        located_plays, [*POSTCODE_KEYS, "region_dma_code", "dma_name"], ["streams"]
    )


def market_rollup(
    spark: SparkSession, folder: str, *, day: date = REPORT_DATE
) -> DataFrame:
    """Sum feed A's weekly plays per track by location and global market.

    Tracks missing from the catalog are included.
    """
    counts = markets.roll_up_markets(
        _compute_source_counts(FEED_A, Inputs(spark, folder), day)
    )
    return sum_by(counts, ["week", "isrc", *markets.LOCATION_COLUMNS], ["streams"])


def join_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Join each played track's total play count to each of its catalog identities."""
    inputs = Inputs(spark, folder)
    counts = count_plays(inputs.plays, "isrc")
    return catalog.join_catalog(counts, inputs.track_resource, inputs.artist_name)


def period_pivot(
    spark: SparkSession, folder: str, *, day: date = REPORT_DATE
) -> DataFrame:
    """Pivot this week's and last week's plays by country and track, and compute the change."""
    plays = periods.filter_to_periods(Inputs(spark, folder).plays, day).withColumn(
        "streams", lit(1)
    )
    pivoted = periods.pivot_periods(plays, ["user_country_code", "isrc"])
    return periods.period_change(pivoted, ["streams"])


def velocity_score(
    spark: SparkSession, folder: str, *, day: date = REPORT_DATE
) -> DataFrame:
    """Rank and score each pair of weekly counts in the country chart, before the top-N filter."""
    return velocity.build_country_tiers(FEED_A, Inputs(spark, folder), day)


def track_age(spark: SparkSession, folder: str) -> DataFrame:
    """Return each track's daily play count and age, up to the archive's age limit."""
    inputs = Inputs(spark, folder)
    daily_counts = count_plays(inputs.plays, *listeners.TRACK_DAY_KEYS)
    return ages.join_first_year(daily_counts, first_dates(inputs))


def listener_reach(spark: SparkSession, folder: str) -> DataFrame:
    """Count exact listeners at the archive's four grains, by raw source and with no age limit."""
    return listeners.listener_reach(Inputs(spark, folder).plays)


def partition_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Return the row count and latest load time for each partner report date."""
    plays = Inputs(spark, folder).plays
    return partitions.compute_partition_stats(
        plays, utc_date("partner_report_datetime")
    )


def backfill_range(
    spark: SparkSession,
    folder: str,
    *,
    start: date = ARCHIVE_START,
    end: date = RUN_TIME.date(),
    target: str | None = None,
) -> DataFrame:
    """Backfill each track's daily engagement for dates in ``[start, end)`` and return the table."""

    def aggregate_daily_engagement(plays: DataFrame) -> DataFrame:
        return listeners.aggregate_engagement(plays, ["partition_date", "isrc"])

    plays = Inputs(spark, folder).plays
    path = f"{target or new_run_path(spark, 'backfill')}/daily_engagement"
    table = Table.like(aggregate_daily_engagement(plays), path, "partition_date")
    incremental.backfill_range(plays, aggregate_daily_engagement, table, start, end)
    return table.read()


def _compute_source_counts(feed: Feed, inputs: Inputs, day: date) -> DataFrame:
    located_plays = feed.located_plays(inputs, periods.WEEKLY_PERIODS.days([day]))
    return velocity.aggregate_weekly_counts(located_plays, day).drop("report_date")
