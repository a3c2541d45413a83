"""Queries for the first-year archive and the first stream dates that it depends on."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from playtrends.jobs import archive as jobs
from playtrends.operators.partitions import collect_partition_values, scan_partitions
from playtrends.operators.rows import filter_not_null
from playtrends.plans import archive as plans
from playtrends.queries.defaults import REPORT_DATE, RUN_TIME
from playtrends.session import new_run_path
from playtrends.sources.inputs import Inputs
from playtrends.sources.tables import Table


def first_stream_dates(
    spark: SparkSession, folder: str, *, target: str | None = None
) -> DataFrame:
    """Overwrite the table of each track's first stream date and return it."""
    table = _get_archive_tables(spark, target).first_dates
    table.replace(plans.first_dates(Inputs(spark, folder)))
    return table.read()


def first_stream_dates_recent(
    spark: SparkSession,
    folder: str,
    *,
    released_since: date = plans.RECENT_RELEASES_SINCE,
) -> DataFrame:
    """Return the first stream date of each track on a recently released product."""
    return plans.first_dates(Inputs(spark, folder), released_since)


def archive_listeners(
    spark: SparkSession, folder: str, *, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Return daily plays, engagement and exact listener counts for each track's first year."""
    inputs = Inputs(spark, folder)
    return plans.build_listener_archive(
        inputs.plays, plans.first_dates(inputs), run_time
    )


def archive_engagement(
    spark: SparkSession,
    folder: str,
    *,
    run_time: datetime = RUN_TIME,
    target: str | None = None,
) -> DataFrame:
    """Write and return the engagement archive (no listener counts), partitioned by date."""
    inputs = Inputs(spark, folder)
    path = f"{target or new_run_path(spark, 'archive')}/archive_engagement"
    table = Table(spark, path, plans.ENGAGEMENT_ARCHIVE_SCHEMA, "stream_date")
    table.replace(
        plans.build_engagement_archive(
            inputs.plays, plans.first_dates(inputs), run_time
        )
    )
    return table.read()


def archive_preview(
    spark: SparkSession,
    folder: str,
    *,
    day: date = REPORT_DATE,
    rows: int = 2000,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Preview up to ``rows`` fully aggregated rows of one day's engagement archive without writing it."""
    inputs = Inputs(spark, folder)
    day_plays = scan_partitions(inputs.plays, [day], "stream_date")
    return plans.build_engagement_archive(
        day_plays, plans.first_dates(inputs), run_time
    ).limit(rows)


def archive_by_catalog(
    spark: SparkSession, folder: str, *, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Return first-year engagement attributed to each of a track's artists and songs."""
    inputs = Inputs(spark, folder)
    first_dates = plans.first_dates(inputs)
    return plans.build_catalog_archive(
        inputs.plays, first_dates, inputs.track_resource, run_time
    )


def archive_reduced(
    spark: SparkSession,
    folder: str,
    *,
    reduced_from: date = REPORT_DATE,
    run_time: datetime = RUN_TIME,
    target: str | None = None,
) -> DataFrame:
    """Write and return the archive, omitting the overall listener count from ``reduced_from`` onward."""
    inputs = Inputs(spark, folder)
    tables = _get_archive_tables(spark, target)
    tables.first_dates.replace(plans.first_dates(inputs))
    first_dates = tables.first_dates.read()
    days = collect_partition_values(
        filter_not_null(inputs.plays, "stream_date"), "stream_date"
    )
    full_days = [day for day in days if day < reduced_from]
    reduced_days = [day for day in days if day >= reduced_from]
    jobs.refresh_days(inputs.plays, first_dates, tables.by_date, full_days, run_time)
    jobs.refresh_days(
        inputs.plays, first_dates, tables.by_date, reduced_days, run_time, reduced=True
    )
    return tables.by_date.read()


def archive_by_age(
    spark: SparkSession,
    folder: str,
    *,
    run_time: datetime = RUN_TIME,
    target: str | None = None,
) -> DataFrame:
    """Write the archive partitioned by date, then by track age, and return a summary per age."""
    tables = _get_archive_tables(spark, target)
    jobs.rebuild_archive(Inputs(spark, folder), tables, run_time)
    return plans.summarise_by_age(tables.by_age.read())


def archive_full_build(
    spark: SparkSession,
    folder: str,
    *,
    run_time: datetime = RUN_TIME,
    target: str | None = None,
) -> DataFrame:
    """Build the full archive of recent releases and return the copy partitioned by track age."""
    tables = _get_archive_tables(spark, target)
    jobs.build_full_archive(Inputs(spark, folder), tables, run_time)
    return tables.by_age.read()


def first_dates_upsert(
    spark: SparkSession, folder: str, *, target: str | None = None
) -> DataFrame:
    """Write historical first stream dates, upsert those from plays, and return rows with merge actions."""
    inputs = Inputs(spark, folder)
    table = _get_archive_tables(spark, target).first_dates
    table.replace(
        filter_not_null(plans.first_dates(inputs), *plans.FIRST_DATES_SCHEMA.names)
    )
    merge_actions = jobs.upsert_first_dates(
        table, plans.get_first_dates_from_plays(inputs.plays)
    )
    return table.read().join(merge_actions.drop("first_stream_date"), "isrc")


def archive_age_repair(
    spark: SparkSession,
    folder: str,
    *,
    run_time: datetime = RUN_TIME,
    target: str | None = None,
) -> DataFrame:
    """Write the archive, recompute ages of tracks played before their first stream date, and return it."""
    inputs = Inputs(spark, folder)
    tables = _get_archive_tables(spark, target)
    jobs.rebuild_archive(inputs, tables, run_time)
    repaired_tracks = jobs.repair_archive_ages(inputs, tables, run_time)
    repair_flags = repaired_tracks.select("isrc", lit(True).alias("repaired"))
    archive = tables.by_date.read().drop("load_datetime")
    return archive.join(repair_flags, "isrc", "left").fillna(False, ["repaired"])


def backlog_catch_up(
    spark: SparkSession,
    folder: str,
    *,
    days_per_step: int = jobs.DAYS_PER_STEP,
    run_time: datetime = RUN_TIME,
    target: str | None = None,
) -> DataFrame:
    """Backfill all stale days, newest first, and return each day's step, row count and stream count."""
    tables = _get_archive_tables(spark, target)
    jobs.backfill_stale_days(
        Inputs(spark, folder), tables, run_time, days_per_step=days_per_step
    )
    backfilled_days = (
        tables.progress.read()
        .groupBy(col("day").alias("stream_date"))
        .agg(F.max("step").alias("round_number"))
    )
    daily_totals = (
        tables.by_date.read()
        .groupBy("stream_date")
        .agg(count("*").alias("row_count"), F.sum("stream_count").alias("stream_count"))
    )
    return backfilled_days.join(daily_totals, "stream_date", "left").fillna(0)


def _get_archive_tables(spark: SparkSession, target: str | None) -> jobs.ArchiveTables:
    return jobs.ArchiveTables.under(spark, target or new_run_path(spark, "archive"))
