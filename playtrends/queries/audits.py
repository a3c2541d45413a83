"""Data quality audits of input tables and job outputs."""

from __future__ import annotations

from collections.abc import Callable
from datetime import date, datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from playtrends.jobs.velocity import (
    VelocityTables,
    velocity_backfill,
    refresh_daily_velocity,
)
from playtrends.operators.partitions import filter_loaded_as_of
from playtrends.operators.rows import union_labelled
from playtrends.plans import archive, input_audits, output_audits, velocity
from playtrends.plans.feeds import FEED_A, FEED_B, FEEDS, Feed
from playtrends.queries.defaults import PUBLISHED_AT, REPORT_DATE, RUN_TIME
from playtrends.session import new_run_path, run_concurrently
from playtrends.sources.inputs import Inputs


def partition_readiness(
    spark: SparkSession,
    folder: str,
    *,
    start: date = archive.ARCHIVE_START,
    end: date = RUN_TIME.date(),
) -> DataFrame:
    """Check whether each feed has data for each day in ``[start, end)``."""
    inputs = Inputs(spark, folder)
    readiness_by_feed = {
        FEED_A.name: input_audits.check_partition_readiness(inputs.plays, start, end),
        FEED_B.name: input_audits.check_partition_readiness(
            inputs.plays_postal, start, end
        ),
    }
    return union_labelled(readiness_by_feed, "feed")


def partition_load_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Count late-arriving rows, duplicates and date mismatches in each partition of plays."""
    return input_audits.profile_partition_loads(Inputs(spark, folder).plays)


def catalog_coverage_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Find played tracks excluded from all charts by missing catalog data, with the reason."""
    return input_audits.find_catalog_coverage_gaps(Inputs(spark, folder))


def lookup_key_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Find duplicate keys in the lookup tables and report whether their rows conflict."""
    return input_audits.find_lookup_key_conflicts(Inputs(spark, folder))


def region_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the share of plays eligible for the region charts, by feed and country."""
    return input_audits.compute_region_coverage(Inputs(spark, folder))


def stage_row_counts(
    spark: SparkSession,
    folder: str,
    *,
    day: date = REPORT_DATE,
    target: str | None = None,
) -> DataFrame:
    """Run the daily job for both feeds and count the rows written to each table."""
    inputs, target = Inputs(spark, folder), target or new_run_path(spark, "velocity")

    def run_and_count(feed: Feed) -> DataFrame:
        tables = VelocityTables.under(spark, target, feed)
        refresh_daily_velocity(inputs, tables, day)
        return output_audits.count_rows_by_stage(tables.read_stages(), day)

    return _run_audit_per_feed(spark, run_and_count).select(
        "report_date", "feed", "stage", "row_count"
    )


def daily_row_counts(
    spark: SparkSession,
    folder: str,
    *,
    start: date = REPORT_DATE - timedelta(days=1),
    end: date = REPORT_DATE + timedelta(days=3),
    since: date = REPORT_DATE,
    target: str | None = None,
) -> DataFrame:
    """Backfill both feeds' charts for ``[start, end)`` and count rows per date from ``since`` onward."""
    inputs, target = Inputs(spark, folder), target or new_run_path(spark, "velocity")
    tables_a, tables_b = (
        VelocityTables.under(spark, target, feed) for feed in (FEED_A, FEED_B)
    )
    run_concurrently(
        spark,
        *(
            partial(velocity_backfill, inputs, tables, start, end)
            for tables in (tables_a, tables_b)
        ),
    )
    charts = {
        "trending_countries": tables_a.countries.read(),
        "trending_regions": tables_a.regions.read(),
        "trending_countries_postal": tables_b.countries.read(),
        "trending_regions_postal": tables_b.regions.read(),
    }
    return output_audits.count_rows_by_date(charts, since)


def rank_tie_audit(
    spark: SparkSession,
    folder: str,
    *,
    day: date = REPORT_DATE,
    country: str = "US",
    region: str = "803",
) -> DataFrame:
    """Report ties in last week's ranks for one country and one of its regions, in both feeds."""
    inputs = Inputs(spark, folder)

    def audit_ties(feed: Feed) -> DataFrame:
        return output_audits.audit_market_ties(feed, inputs, day, country, region)

    return output_audits.sort_tie_report(
        _run_audit_per_feed(spark, audit_ties), "feed", "chart"
    )


def chart_restatement(
    spark: SparkSession,
    folder: str,
    *,
    day: date = REPORT_DATE,
    published_at: datetime = PUBLISHED_AT,
) -> DataFrame:
    """Report how plays loaded after publication changed feed A's country chart."""
    inputs = Inputs(spark, folder)
    as_of_inputs = inputs.replace(plays=filter_loaded_as_of(inputs.plays, published_at))
    chart_builders = (
        partial(velocity.country_chart, FEED_A, snapshot, day)
        for snapshot in (as_of_inputs, inputs)
    )
    return output_audits.diff_chart_versions(*run_concurrently(spark, *chart_builders))


def market_total_reconciliation(
    spark: SparkSession, folder: str, *, day: date = REPORT_DATE
) -> DataFrame:
    """Find tracks whose local plays do not sum to their global total in either feed's base table."""
    inputs = Inputs(spark, folder)

    def reconcile_feed(feed: Feed) -> DataFrame:
        base = velocity.build_velocity_base(feed, inputs, [day], regions=False)
        return output_audits.reconcile_market_totals(base)

    return _run_audit_per_feed(spark, reconcile_feed)


def archive_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Count each day's plays that are archived, over the track age limit or missing a track age."""
    inputs = Inputs(spark, folder)
    return output_audits.reconcile_archive(inputs.plays, archive.first_dates(inputs))


def _run_audit_per_feed(
    spark: SparkSession, audit: Callable[[Feed], DataFrame]
) -> DataFrame:
    results = run_concurrently(
        spark, *(partial(audit, feed) for feed in FEEDS.values())
    )
    return union_labelled(dict(zip(FEEDS, results)), "feed")
