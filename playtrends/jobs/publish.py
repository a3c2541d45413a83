"""Write-audit-publish job that validates and atomically publishes a report date's three tables."""

from __future__ import annotations

import logging
import uuid
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from itertools import batched

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, xxhash64

from playtrends.functions.dates import days_between
from playtrends.jobs.velocity import (
    DATES_PER_STEP,
    VelocityTables,
    refresh_report_dates,
)
from playtrends.operators.partitions import collect_partition_values, scan_partitions
from playtrends.operators.periods import WEEKLY_PERIODS
from playtrends.operators.rows import top_n_per_key, union_labelled
from playtrends.plans.feeds import FEED_A, Feed
from playtrends.sources.folders import Folder
from playtrends.sources.inputs import Inputs
from playtrends.sources.schemas import DATE, LONG, STRING, columns
from playtrends.sources.tables import Table

logger = logging.getLogger(__name__)

ROW_COUNT_COLUMNS = {
    "base": "base_rows",
    "countries": "country_rows",
    "regions": "region_rows",
}
AUDIT_SCHEMA = columns(
    report_date=DATE,
    missing_days=LONG,
    **dict.fromkeys(ROW_COUNT_COLUMNS.values(), LONG),
    status=STRING,
    checksum=STRING,
    release=STRING,
    run=LONG,
)


@dataclass(frozen=True)
class PublishedCharts:
    """A feed's validated, published tables under ``folder``.

    Each run writes its dates as a new release alongside earlier ones, then commits by appending one
    file to the audit log. Readers resolve releases through that log, so a date is updated
    atomically across all three tables.
    """

    spark: SparkSession
    folder: str
    feed: Feed = FEED_A

    @property
    def log(self) -> Table:
        """The audit log, with a record each time a report date's audit result changes."""
        return Table(self.spark, self.path("audit"), AUDIT_SCHEMA)

    def path(self, name: str) -> str:
        """Return the path of the audit log or of a stage's releases."""
        return f"{self.folder}/feed_{self.feed.name.lower()}_published_{name}"

    def audits(self) -> DataFrame:
        """Return the latest row counts and ``status`` for each report date."""
        return _get_latest_audits(self.log.ensure().read())

    def read(self, stage: str) -> DataFrame:
        """Read the published rows of ``base``, ``countries`` or ``regions``."""
        latest_audits = _get_latest_audits(
            self.log.ensure().read().filter("status = 'published'")
        ).collect()
        paths = [
            _get_release_path(self, stage, row.release, row.report_date)
            for row in latest_audits
        ]
        schema = getattr(
            VelocityTables.under(self.spark, self.folder, self.feed), stage
        ).schema
        Folder(self.spark, self.path(stage)).create()
        reader = self.spark.read.schema(schema).option("basePath", self.path(stage))
        return reader.parquet(*paths).to(schema)


def publish_charts(
    inputs: Inputs, charts: PublishedCharts, start: date, end: date
) -> list[date]:
    """Stage, validate and publish the dates in ``[start, end)``; return those that fail validation.

    A date is rejected as ``input_gap`` if any day in its two-week window has no plays, or as
    ``empty_stage`` if any of its tables has no rows. A rejected date keeps its previously published
    data. A date whose audit result is unchanged is skipped.
    """
    rejected_dates = []
    for dates in batched(days_between(start, end), DATES_PER_STEP):
        previous_audits = {
            row.report_date: row.asDict() for row in charts.audits().collect()
        }
        release_id = f"r{uuid.uuid4().hex}"
        run_number = 1 + max(
            (audit["run"] for audit in previous_audits.values()), default=0
        )
        with Folder(
            charts.spark, staging_path := f"{charts.folder}/staging-{release_id}"
        ).temporary():
            staged = VelocityTables.under(charts.spark, staging_path, charts.feed)
            refresh_report_dates(inputs, staged, dates)
            audits = _build_audit_records(inputs, staged, dates)
            changed_audits = [
                a
                for a in audits
                if not a.items() <= previous_audits.get(a["report_date"], {}).items()
            ]
            for day in (
                audit["report_date"]
                for audit in changed_audits
                if audit["status"] == "published"
            ):
                for stage in ROW_COUNT_COLUMNS:
                    partition_dir = Folder(
                        charts.spark, f"{getattr(staged, stage).path}/report_date={day}"
                    )
                    partition_dir.move_to(
                        _get_release_path(charts, stage, release_id, day)
                    )
        if changed_audits:
            entries = [
                Row(**audit, release=release_id, run=run_number)
                for audit in changed_audits
            ]
            charts.log.append(
                charts.spark.createDataFrame(entries, AUDIT_SCHEMA).repartition(1)
            )
        rejected_dates += [
            audit["report_date"] for audit in audits if audit["status"] != "published"
        ]
    if rejected_dates:
        logger.warning(
            "Holding back the charts of %s", ", ".join(map(str, rejected_dates))
        )
    return rejected_dates


def _build_audit_records(
    inputs: Inputs, staged: VelocityTables, dates: Sequence[date]
) -> list[dict]:
    plays = scan_partitions(
        getattr(inputs, staged.feed.table), WEEKLY_PERIODS.days(dates)
    )
    available_days = set(collect_partition_values(plays, "partition_date"))
    row_hashes = {stage: _hash_rows(df) for stage, df in staged.read_stages().items()}
    by_stage = union_labelled(row_hashes, "stage").groupBy("report_date", "stage")
    totals = by_stage.agg(
        F.count("*"), F.sum(col("hash").cast("decimal(28)"))
    ).collect()
    stage_stats = {
        (day, stage): (count, int(checksum)) for day, stage, count, checksum in totals
    }

    def build_record(day: date) -> dict:
        missing_days = len(WEEKLY_PERIODS.days([day]) - available_days)
        counts, checksums = zip(
            *(stage_stats.get((day, stage), (0, 0)) for stage in ROW_COUNT_COLUMNS)
        )
        status = (
            "input_gap"
            if missing_days
            else "published" if all(counts) else "empty_stage"
        )
        return dict(
            zip(
                AUDIT_SCHEMA.names,
                (day, missing_days, *counts, status, str(sum(checksums))),
            )
        )

    return [build_record(day) for day in dates]


def _hash_rows(df: DataFrame) -> DataFrame:
    """Hash each row, excluding floating-point scores, whose rounding depends on summation order."""
    hash_columns = [name for name, dtype in df.dtypes if dtype != "double"]
    return df.select("report_date", xxhash64(*hash_columns).alias("hash"))


def _get_latest_audits(audits: DataFrame) -> DataFrame:
    return top_n_per_key(audits, ["report_date"], [desc("run")], 1, "position").drop(
        "position"
    )


def _get_release_path(
    charts: PublishedCharts, stage: str, release_id: str, day: date
) -> str:
    return f"{charts.path(stage)}/release={release_id}/report_date={day}"
