"""Command-line interface for the scheduled jobs. Exits with a non-zero status if a stage fails."""

from __future__ import annotations

import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

from playtrends.functions.dates import as_utc
from playtrends.jobs import archive, compaction, incremental, ingest, publish, velocity
from playtrends.jobs.progress import get_progress_table
from playtrends.jobs.sql import STORED_DAY, backfill_sql, load_sql
from playtrends.operators.partitions import filter_loaded_after
from playtrends.plans.archive import (
    ARCHIVE_START,
    MAX_STALE_DAYS,
    RECENT_RELEASES_SINCE,
)
from playtrends.plans.deliveries import READY_ABOVE, delivery_completeness
from playtrends.plans.feeds import FEED_A, FEEDS
from playtrends.session import build_session
from playtrends.sources.exports import export_ndjson
from playtrends.sources.inputs import Inputs
from playtrends.sources.tables import Table


def main(argv: Sequence[str] | None = None) -> None:
    """Parse ``argv`` and run the selected job."""
    options = _build_parser(datetime.now(UTC)).parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("playtrends").setLevel(logging.INFO)
    options.job(Inputs(build_session(), options.inputs), options)


def _velocity_daily(inputs: Inputs, options: Namespace) -> None:
    """Store one report date of a feed's base table and charts."""
    if not velocity.refresh_daily_velocity(
        inputs, _get_velocity_tables(inputs, options), options.date
    ):
        raise SystemExit(f"Feed {options.feed} has nothing to chart for {options.date}")


def _velocity_backfill(inputs: Inputs, options: Namespace) -> None:
    """Store a range of report dates."""
    progress = (
        get_progress_table(inputs.spark, options.progress) if options.progress else None
    )
    tables = _get_velocity_tables(inputs, options)
    velocity.velocity_backfill(
        inputs, tables, options.start, options.end, progress=progress
    )


def _velocity_late_repair(inputs: Inputs, options: Namespace) -> None:
    """Recompute feed A's stored report dates that got late plays."""
    tables = velocity.VelocityTables.under(inputs.spark, options.tables, FEED_A)
    velocity.reprocess_late_plays(inputs, tables, options.late_after)


def _publish_charts(inputs: Inputs, options: Namespace) -> None:
    """Check a range of report dates, and publish the three tables of each that passes."""
    charts = publish.PublishedCharts(inputs.spark, options.tables, FEEDS[options.feed])
    if rejected_dates := publish.publish_charts(
        inputs, charts, options.start, options.end
    ):
        raise SystemExit(f"Held back: {', '.join(map(str, rejected_dates))}")


def _export_chart(inputs: Inputs, options: Namespace) -> None:
    """Export one report date of a stored chart as newline-delimited JSON."""
    chart = getattr(_get_velocity_tables(inputs, options), options.chart)
    export_ndjson(chart.read_partitions([options.date]), options.to)


def _archive_full_build(inputs: Inputs, options: Namespace) -> None:
    """Build the whole archive of recent releases."""
    archive.build_full_archive(
        inputs,
        _get_archive_tables(inputs, options),
        options.run_time,
        start=options.start,
        released_since=options.released_since,
    )


def _archive_daily_refresh(inputs: Inputs, options: Namespace) -> None:
    """Rebuild the archive's missing and stale days."""
    tables = _get_archive_tables(inputs, options)
    kwargs = dict(
        max_days=options.max_days, merge_first_dates=options.merge_first_dates
    )
    archive.refresh_archive_daily(inputs, tables, options.run_time, **kwargs)


def _archive_catch_up(inputs: Inputs, options: Namespace) -> None:
    """Work off all stale days in resumable steps, then renew the layout by age."""
    tables = _get_archive_tables(inputs, options)
    archive.backfill_stale_days(
        inputs, tables, options.run_time, days_per_step=options.days_per_step
    )
    archive.repartition_by_age(tables)


def _archive_age_repair(inputs: Inputs, options: Namespace) -> None:
    """Re-age the tracks that were played before their stored first date."""
    archive.repair_archive_ages(
        inputs, _get_archive_tables(inputs, options), options.run_time
    )


def _validate_plays(inputs: Inputs, options: Namespace) -> None:
    """Store feed A's valid plays and quarantine the others."""
    tables = ingest.IngestTables.for_plays(inputs.spark, options.tables)
    ingest.validate_plays(inputs.spark, inputs.path("plays"), tables)


def _load_history(inputs: Inputs, options: Namespace) -> None:
    """Merge ready deliveries into the stored track history."""
    tables = ingest.IngestTables.for_history(inputs.spark, options.tables)
    ingest.load_history_deliveries(inputs, tables)


def _append_plays(inputs: Inputs, options: Namespace) -> None:
    """Copy newly loaded plays to a table by play day, and print its new watermark."""
    path = f"{options.tables}/plays_by_day"
    target = Table.like(inputs.plays, path, "stream_date", regroup=False)
    if options.confirmed is None:
        watermark = incremental.append_incremental(inputs.plays, target)
    else:
        watermark = as_utc(options.confirmed)
        incremental.recover_interrupted_load(inputs.plays, target, watermark)
    print(
        max(
            watermark,
            incremental.last_load(filter_loaded_after(inputs.plays, watermark)),
        ).isoformat()
    )


def _compact(inputs: Inputs, options: Namespace) -> None:
    """Merge the small files of a table that is partitioned by day."""
    table = _open_existing_table(inputs, options.path)
    if not table.partition_by:
        raise SystemExit(f"{options.path} is not partitioned")
    compaction.compact_partitions(table, options.file_bytes)


def _load_sql(inputs: Inputs, options: Namespace) -> None:
    """Store the result of a SQL file, in which :day and the input tables are bound."""
    write_by_day = options.day_column or options.shard or options.under
    load_sql(
        inputs,
        options.sql,
        options.to,
        (options.under or options.date) if write_by_day else None,
        values={"day": options.date, **_open_named_tables(inputs, options)},
        day_column=options.day_column or STORED_DAY,
        shard=options.shard,
        append=options.append,
    )


def _backfill_sql(inputs: Inputs, options: Namespace) -> None:
    """Store the result of a SQL file for each day of a range, or that another file lists."""
    backfill_sql(
        inputs,
        options.sql,
        options.to,
        options.days_sql or (options.start, options.end),
        values=_open_named_tables(inputs, options),
        day_column=options.day_column or STORED_DAY,
    )


def _require_files(inputs: Inputs, options: Namespace) -> None:
    """Fail unless the real files under a prefix form ready deliveries."""
    try:
        ingest.require_delivery(
            inputs.spark, options.root, options.prefix, options.ready_above
        )
    except ingest.DeliveryNotReady as exc:
        raise SystemExit(str(exc)) from exc


def _require_delivery(inputs: Inputs, options: Namespace) -> None:
    """Fail unless a delivery folder is ready, so that a scheduler can wait for it."""
    objects = inputs.bucket_objects
    folder_objects = objects.filter(objects["object_name"].startswith(options.folder))
    ready_deliveries = delivery_completeness(
        folder_objects, options.ready_above
    ).filter("ready")
    if ready_deliveries.filter(ready_deliveries["folder"] == options.folder).isEmpty():
        raise SystemExit(
            f"{options.folder} holds no more than {options.ready_above} objects"
        )


def _open_existing_table(inputs: Inputs, path: str) -> Table:
    if table := Table.stored(inputs.spark, path):
        return table
    raise SystemExit(f"There is no table at {path}")


def _open_named_tables(inputs: Inputs, options: Namespace) -> dict[str, Table]:
    return {name: _open_existing_table(inputs, path) for name, path in options.table}


def _get_velocity_tables(inputs: Inputs, options: Namespace) -> velocity.VelocityTables:
    return velocity.VelocityTables.under(
        inputs.spark, options.tables, FEEDS[options.feed]
    )


def _get_archive_tables(inputs: Inputs, options: Namespace) -> archive.ArchiveTables:
    return archive.ArchiveTables.under(inputs.spark, options.tables)


def _build_parser(now: datetime) -> ArgumentParser:
    parse_date = date.fromisoformat
    parse_datetime = datetime.fromisoformat
    argument_specs = {
        "--inputs": dict(
            required=True, help="folder with one <table>.parquet per input table"
        ),
        "--tables": dict(required=True, help="folder of the stored tables"),
        "--feed": dict(choices=FEEDS, default=FEED_A.name),
        "--date": dict(
            type=parse_date,
            default=now.date() - timedelta(days=1),
            help="default: yesterday",
        ),
        "--start": dict(
            type=parse_date,
            default=ARCHIVE_START,
            help="first day; default: %(default)s",
        ),
        "--end": dict(
            type=parse_date,
            default=now.date(),
            help="day after the last; default: today",
        ),
        "--progress": dict(
            help="folder in which to note finished dates, so a restart skips them"
        ),
        "--late-after": dict(
            type=parse_datetime, required=True, help="plays loaded after this are late"
        ),
        "--run-time": dict(type=parse_datetime, default=now, help="default: now"),
        "--released-since": dict(type=parse_date, default=RECENT_RELEASES_SINCE),
        "--max-days": dict(type=int, default=MAX_STALE_DAYS),
        "--days-per-step": dict(type=int, default=archive.DAYS_PER_STEP),
        "--chart": dict(choices=("countries", "regions"), default="countries"),
        "--to": dict(required=True, help="folder to write to"),
        "--confirmed": dict(
            type=parse_datetime,
            help="last printed watermark; later rows are loaded anew",
        ),
        "--sql": dict(
            type=Path, required=True, help="file with one Spark SQL statement"
        ),
        "--day-column": dict(help="partition by this column, and replace only --date"),
        "--append": dict(action="store_true", help="keep the stored rows"),
        "--shard": dict(
            action="store_true", help="store the day as the table <to>_yyyyMMdd"
        ),
        "--under": dict(
            type=parse_date, help="day to store the rows under; default: --date"
        ),
        "--days-sql": dict(type=Path, help="file with a statement that lists the days"),
        "--table": dict(
            nargs=2,
            action="append",
            default=[],
            metavar=("NAME", "PATH"),
            help="bind :NAME",
        ),
        "--merge-first-dates": dict(
            action="store_true", help="keep earlier stored first dates"
        ),
        "--path": dict(required=True, help="folder of the table"),
        "--file-bytes": dict(type=int, default=compaction.TARGET_FILE_BYTES),
        "--root": dict(
            required=True, help="folder or bucket that deliveries arrive in"
        ),
        "--prefix": dict(default="", help="start of the relative paths to look at"),
        "--folder": dict(
            required=True, help="object name up to and including its second slash"
        ),
        "--ready-above": dict(type=int, default=READY_ABOVE),
    }
    job_flags: dict[Callable[[Inputs, Namespace], None], str] = {
        _velocity_daily: "--inputs --tables --feed --date",
        _velocity_backfill: "--inputs --tables --feed --start --end --progress",
        _velocity_late_repair: "--inputs --tables --late-after",
        _publish_charts: "--inputs --tables --feed --start --end",
        _export_chart: "--tables --feed --date --chart --to",
        _archive_full_build: "--inputs --tables --run-time --start --released-since",
        _archive_daily_refresh: "--inputs --tables --run-time --max-days --merge-first-dates",
        _archive_catch_up: "--inputs --tables --run-time --days-per-step",
        _archive_age_repair: "--inputs --tables --run-time",
        _validate_plays: "--inputs --tables",
        _load_history: "--inputs --tables",
        _append_plays: "--inputs --tables --confirmed",
        _compact: "--path --file-bytes",
        _load_sql: "--inputs --sql --table --date --to --day-column --shard --under --append",
        _backfill_sql: "--inputs --sql --table --start --end --days-sql --to --day-column",
        _require_files: "--root --prefix --ready-above",
        _require_delivery: "--inputs --folder --ready-above",
    }
    parser = ArgumentParser(
        prog="playtrends", epilog="Times without a zone are in UTC."
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for job, flags in job_flags.items():
        subparser = subparsers.add_parser(
            job.__name__.strip("_").replace("_", "-"), help=job.__doc__
        )
        subparser.set_defaults(job=job, inputs=None)
        for flag in flags.split():
            subparser.add_argument(flag, **argument_specs[flag])
    return parser
