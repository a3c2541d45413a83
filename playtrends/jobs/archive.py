"""Jobs that build, refresh and repair the stored first-year archive."""

from __future__ import annotations

import logging
import math
from collections.abc import Collection
from dataclasses import dataclass, replace
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, datediff

from playtrends.functions.dates import as_utc, date_literal, days_between
from playtrends.jobs.progress import get_progress_table, rebuild_in_steps
from playtrends.operators.ages import (
    AGE_COLUMN,
    FIRST_YEAR_AGES,
    MAX_ARCHIVED_AGE,
    filter_by_age,
)
from playtrends.operators.joins import can_broadcast
from playtrends.operators.partitions import collect_partition_values, scan_partitions
from playtrends.operators.rows import filter_not_null
from playtrends.plans import archive
from playtrends.session import (
    ROWS_PER_TASK,
    checkpointed,
    run_concurrently,
    estimate_task_count,
)
from playtrends.sources.inputs import Inputs
from playtrends.sources.tables import Table

logger = logging.getLogger(__name__)

DAYS_PER_STEP = 30


@dataclass(frozen=True)
class ArchiveTables:
    """Tables for first stream dates, the archive (by date and by age) and backfill progress."""

    first_dates: Table
    by_date: Table
    by_age: Table
    progress: Table

    @classmethod
    def under(cls, spark: SparkSession, base_path: str) -> ArchiveTables:
        """Return the archive tables at their default locations under ``base_path``."""
        schema = archive.LISTENER_ARCHIVE_SCHEMA
        return cls(
            first_dates=Table(
                spark, f"{base_path}/first_stream_dates", archive.FIRST_DATES_SCHEMA
            ),
            by_date=Table(spark, f"{base_path}/archive_by_date", schema, "stream_date"),
            by_age=Table(spark, f"{base_path}/archive_by_age", schema, AGE_COLUMN),
            progress=get_progress_table(spark, f"{base_path}/archive_progress"),
        )


def refresh_days(
    plays: DataFrame,
    first_dates: DataFrame,
    by_date: Table,
    days: Collection[date],
    run_time: datetime,
    *,
    reduced: bool = False,
) -> None:
    """Recompute the given days of the by-date archive in one job, in full or ``reduced`` form."""
    if not days:
        by_date.ensure()
        return
    # Exclude tracks already past the age limit to keep the lookup small enough to broadcast.
    age_at_start = datediff(date_literal(min(days)), "first_stream_date")
    eligible_tracks = first_dates.filter(age_at_start <= MAX_ARCHIVED_AGE)
    filtered_plays = scan_partitions(plays, days, "stream_date")
    archive_df = _build_rows_partitioned_by_day(
        filtered_plays, eligible_tracks, run_time, reduced=reduced
    )
    replace(by_date, regroup=False).replace_partitions(archive_df, days)


def overwrite_all_days(
    plays: DataFrame, first_dates: DataFrame, by_date: Table, run_time: datetime
) -> None:
    """Overwrite the entire by-date archive using all stream dates in ``plays``."""
    replace(by_date, regroup=False).replace(
        _build_rows_partitioned_by_day(plays, first_dates, run_time)
    )


def prune_play_partitions(
    plays: DataFrame, date_index: DataFrame, days: Collection[date]
) -> DataFrame:
    """Prune ``plays`` to partitions containing ``days``, per ``build_play_date_index``'s output."""
    partition_dates = collect_partition_values(
        scan_partitions(date_index, days, "stream_date"), "partition_date"
    )
    return scan_partitions(plays, partition_dates)


def repartition_by_age(
    tables: ArchiveTables, ages: Collection[int] = FIRST_YEAR_AGES
) -> None:
    """Overwrite the given by-age partitions in a single pass over the by-date archive."""
    tables.by_age.replace_partitions(tables.by_date.read(), ages)


def build_full_archive(
    inputs: Inputs,
    tables: ArchiveTables,
    run_time: datetime,
    *,
    start: date = archive.ARCHIVE_START,
    released_since: date | None = archive.RECENT_RELEASES_SINCE,
) -> None:
    """Build first stream dates and both archives, from ``start`` to the day before ``run_time``."""
    tables.first_dates.replace(archive.first_dates(inputs, released_since))
    days = days_between(start, as_utc(run_time).date())
    refresh_days(
        inputs.plays, tables.first_dates.read(), tables.by_date, days, run_time
    )
    repartition_by_age(tables)


def rebuild_archive(inputs: Inputs, tables: ArchiveTables, run_time: datetime) -> None:
    """Overwrite first stream dates and both archives, covering all tracks and stream dates."""
    tables.first_dates.replace(archive.first_dates(inputs))
    overwrite_all_days(
        inputs.plays, tables.first_dates.read(), tables.by_date, run_time
    )
    repartition_by_age(tables)


def refresh_archive_daily(
    inputs: Inputs,
    tables: ArchiveTables,
    run_time: datetime,
    *,
    max_days: int = archive.MAX_STALE_DAYS,
    released_since: date | None = None,
    merge_first_dates: bool = False,
) -> list[date]:
    """Refresh first stream dates, stale days and the by-age archive; return the rebuilt days.

    Only the latest ``max_days`` stale days are rebuilt; the rest are skipped with a warning. First
    stream dates come only from the track history unless ``merge_first_dates`` is set, which
    preserves earlier stored dates, such as those found by ``repair_archive_ages``.
    """
    if merge_first_dates:
        incoming_dates = filter_not_null(
            archive.first_dates(inputs, released_since), "isrc"
        )
        upsert_first_dates(tables.first_dates, incoming_dates)
    else:
        tables.first_dates.replace(archive.first_dates(inputs, released_since))
    date_index = checkpointed(archive.build_play_date_index(inputs.plays))
    stale_days = _find_stale_days(date_index, tables.by_date.ensure().read())
    days = sorted(stale_days[:max_days])
    skipped_days = stale_days[max_days:]
    logger.info("Rebuilding %d missing or stale archive days", len(days))
    if skipped_days:
        message = (
            "%d stale days up to %s are beyond the limit; run archive-catch-up for them"
        )
        logger.warning(message, len(skipped_days), skipped_days[0])
    plays = prune_play_partitions(inputs.plays, date_index, days)
    refresh_days(plays, tables.first_dates.read(), tables.by_date, days, run_time)
    repartition_by_age(tables)
    return days


def backfill_stale_days(
    inputs: Inputs,
    tables: ArchiveTables,
    run_time: datetime,
    *,
    days_per_step: int = DAYS_PER_STEP,
) -> None:
    """Backfill all stale days of the by-date archive in batches, newest first.

    A day with no first-year plays produces no archive rows and would stay stale forever, so days
    in the progress table are treated as built at their recorded load time.
    """
    tables.first_dates.replace(archive.first_dates(inputs))
    first_dates = tables.first_dates.read()
    progress = tables.progress.ensure()
    progress_df = progress.read().select(
        col("day").alias("stream_date"), "load_datetime"
    )
    build_times = (
        tables.by_date.ensure().read().select(*progress_df.columns).union(progress_df)
    )
    date_index = checkpointed(archive.build_play_date_index(inputs.plays))

    def rebuild_days(days: Collection[date]) -> None:
        plays = prune_play_partitions(inputs.plays, date_index, days)
        refresh_days(plays, first_dates, tables.by_date, days, run_time)

    rebuild_in_steps(
        _find_stale_days(date_index, build_times),
        rebuild_days,
        days_per_step,
        progress,
        run_time,
    )


def upsert_first_dates(first_dates: Table, incoming_dates: DataFrame) -> DataFrame:
    """Upsert first stream dates, keeping the earliest; return each track with its merge action."""
    merged_df = checkpointed(
        archive.merge_first_dates(first_dates.ensure().read(), incoming_dates)
    )
    first_dates.rewrite(lambda existing_df: merged_df.select(*existing_df.columns))
    return merged_df


def repair_archive_ages(
    inputs: Inputs, tables: ArchiveTables, run_time: datetime
) -> DataFrame:
    """Recompute ages for tracks with a new or earlier first stream date, and return those tracks.

    Changing a first stream date affects every row of the track, including days with no new plays,
    which are never marked stale. The earliest date in the history or plays is compared with the
    date currently in effect. Only changed tracks are recomputed, and only their partitions are
    rewritten. The first dates table is updated last, so a rerun after a failure detects the
    remaining work.
    """
    archive_df = tables.by_date.ensure().read().union(tables.by_age.ensure().read())
    effective_dates = archive.get_effective_first_dates(
        tables.first_dates.ensure().read(), archive_df
    )
    merged_df = checkpointed(
        archive.merge_first_dates(
            effective_dates, archive.get_corrected_first_dates(inputs)
        )
    )
    changed_tracks = merged_df.filter(col("merge_action") != "unchanged").select(
        *archive.FIRST_DATES_SCHEMA.names
    )
    rebuilt_df = checkpointed(
        archive.build_listener_archive(inputs.plays, changed_tracks, run_time)
    )
    if use_broadcast := can_broadcast(changed_tracks):
        changed_tracks = broadcast(changed_tracks)
    run_concurrently(
        inputs.spark,
        lambda: _replace_track_rows(
            tables.by_date, changed_tracks, rebuilt_df, use_broadcast
        ),
        lambda: _replace_track_rows(
            tables.by_age,
            changed_tracks,
            filter_by_age(rebuilt_df, FIRST_YEAR_AGES),
            use_broadcast,
        ),
    )
    tables.first_dates.rewrite(
        lambda existing_df: merged_df.select(*existing_df.columns)
    )
    return changed_tracks


def _build_rows_partitioned_by_day(
    plays: DataFrame,
    first_dates: DataFrame,
    run_time: datetime,
    *,
    reduced: bool = False,
) -> DataFrame:
    """Build archive rows, sizing tasks by total plays and files per day by the largest day.

    Both counts are computed in a single pass that reads only ``stream_date``.
    """
    daily_counts = plays.groupBy("stream_date").count()
    total_rows, max_daily_rows = daily_counts.agg(
        F.sum("count"), F.max("count")
    ).first()
    return archive.build_listener_archive(
        plays,
        first_dates,
        run_time,
        reduced=reduced,
        tasks=estimate_task_count(plays.sparkSession, total_rows or 0),
        tasks_per_day=math.ceil((max_daily_rows or 1) / ROWS_PER_TASK),
    )


def _find_stale_days(date_index: DataFrame, build_times: DataFrame) -> list[date]:
    """Return all missing or stale days, newest first."""
    stale_partitions = archive.find_stale_partitions(
        date_index, build_times, limit=None
    )
    return collect_partition_values(stale_partitions, "partner_load_date")[::-1]


def _replace_track_rows(
    table: Table, tracks: DataFrame, rebuilt_df: DataFrame, is_broadcast: bool
) -> None:
    """Replace all existing rows for ``tracks`` with ``rebuilt_df``.

    When ``tracks`` is broadcast, the retained rows stay grouped by partition, so only the rebuilt
    rows need a shuffle.
    """
    outdated_df = table.ensure().read().join(tracks, "isrc", "left_semi")
    affected_partitions = collect_partition_values(
        outdated_df.unionByName(rebuilt_df), table.partition_by
    )
    if is_broadcast:
        rebuilt_df, table = table.arranged(rebuilt_df), replace(table, regroup=False)
    table.rewrite(
        lambda df: df.join(tracks, "isrc", "left_anti").unionByName(rebuilt_df),
        affected_partitions,
    )
