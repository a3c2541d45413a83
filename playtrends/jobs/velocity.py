"""Jobs that write a feed's base table, country chart and region chart by report date."""

from __future__ import annotations

import logging
from collections.abc import Callable, Collection
from dataclasses import dataclass
from datetime import UTC, date, datetime
from itertools import batched

from pyspark.sql import DataFrame, SparkSession

from playtrends.functions.dates import days_between
from playtrends.jobs.progress import rebuild_in_steps
from playtrends.operators.markets import COUNTRY_COLUMNS, LOCATION_COLUMNS
from playtrends.operators.partitions import (
    filter_loaded_after,
    collect_partition_values,
    scan_partitions,
)
from playtrends.operators.periods import WEEKLY_PERIODS
from playtrends.operators.ranking import FULL_CHART, ChartSize
from playtrends.plans import velocity
from playtrends.plans.feeds import FEED_A, Feed
from playtrends.session import run_concurrently
from playtrends.sources.folders import Folder
from playtrends.sources.inputs import Inputs
from playtrends.sources.splits import bounded_splits
from playtrends.sources.tables import Table

logger = logging.getLogger(__name__)

# Each step rereads the 13 days before its first date, so steps should span several weeks.
DATES_PER_STEP = 28


@dataclass(frozen=True)
class VelocityTables:
    """A feed's three output tables, and a folder with a completion marker for each report date."""

    feed: Feed
    base: Table
    countries: Table
    regions: Table
    dates: Folder
    size: ChartSize = FULL_CHART

    @classmethod
    def under(
        cls, spark: SparkSession, folder: str, feed: Feed, size: ChartSize = FULL_CHART
    ) -> VelocityTables:
        """Return the feed's tables at their standard paths under ``folder``."""
        schemas = {
            "base": velocity.base_schema(feed),
            "countries": velocity.chart_schema(feed, COUNTRY_COLUMNS),
            "regions": velocity.chart_schema(feed, LOCATION_COLUMNS),
        }
        prefix = f"{folder}/feed_{feed.name.lower()}"
        tables = {
            stage: Table(
                spark, f"{prefix}_{stage}", schema, "report_date", regroup=False
            )
            for stage, schema in schemas.items()
        }
        return cls(
            feed=feed, dates=Folder(spark, f"{prefix}_dates"), size=size, **tables
        )

    def stored_dates(self) -> set[date]:
        """Return the report dates already written, including those that had no rows."""
        marker_names = self.dates.names() if self.dates.holds("") else ()
        chart_dates = collect_partition_values(self.countries.read(), "report_date")
        return {*map(date.fromisoformat, marker_names), *chart_dates}

    def read_stages(self) -> dict[str, DataFrame]:
        """Return a DataFrame for each table, keyed by stage name."""
        return {
            stage: getattr(self, stage).read()
            for stage in ("base", "countries", "regions")
        }


def refresh_report_dates(
    inputs: Inputs, tables: VelocityTables, report_dates: Collection[date]
) -> list[date]:
    """Overwrite the given dates in all three tables, and return those with no base rows.

    Both charts are built from the stored base table, so plays are read only once. A date with no
    base rows is logged before the charts are built, and its chart partitions are cleared too.
    """
    if not report_dates:
        return []
    feed = tables.feed
    tables.base.replace_partitions(
        velocity.build_velocity_base(feed, inputs, report_dates), report_dates
    )

    base = tables.base.read_partitions(report_dates)
    empty_dates = sorted(
        set(report_dates) - set(collect_partition_values(base, "report_date"))
    )
    if empty_dates:
        logger.warning(
            "Feed %s has no base rows for %s",
            feed.name,
            ", ".join(map(str, empty_dates)),
        )
    else:
        logger.info(
            "Feed %s has base rows for all %d dates", feed.name, len(report_dates)
        )

    repartitioned_base = velocity.repartition_for_charts(base)

    def write_chart(
        build_chart: Callable[[Feed, DataFrame, ChartSize], DataFrame], table: Table
    ) -> None:
        table.replace_partitions(
            build_chart(feed, repartitioned_base, tables.size), report_dates
        )

    # Limit the split size: a task that shuffles to many partitions sorts its entire input.
    with bounded_splits(tables.base.spark):
        run_concurrently(
            inputs.spark,
            lambda: write_chart(velocity.trending_countries, tables.countries),
            lambda: write_chart(velocity.trending_regions, tables.regions),
        )
    for day in report_dates:
        tables.dates.write_note(day.isoformat(), "")
    return empty_dates


def refresh_daily_velocity(
    inputs: Inputs, tables: VelocityTables, report_date: date
) -> bool:
    """Refresh one report date, and return whether it has any base rows."""
    return not refresh_report_dates(inputs, tables, [report_date])


def velocity_backfill(
    inputs: Inputs,
    tables: VelocityTables,
    start: date,
    end: date,
    *,
    progress: Table | None = None,
    dates_per_step: int = DATES_PER_STEP,
) -> None:
    """Backfill every report date in ``[start, end)``.

    With a dedicated ``progress`` table, a restarted backfill skips completed dates. Without one,
    it recomputes them idempotently.
    """
    dates = days_between(start, end)
    if not dates:
        return
    if progress is None:
        for batch in batched(dates, dates_per_step):
            refresh_report_dates(inputs, tables, batch)
        return
    completed_dates = set(collect_partition_values(progress.ensure().read(), "day"))
    rebuild_in_steps(
        [day for day in dates if day not in completed_dates],
        lambda batch: refresh_report_dates(inputs, tables, batch),
        dates_per_step,
        progress,
        datetime.now(UTC),
    )


def reprocess_late_plays(
    inputs: Inputs, tables: VelocityTables, late_after: datetime
) -> list[date]:
    """Recompute and return the stored dates affected by plays loaded after ``late_after``."""
    if tables.feed is not FEED_A:
        raise ValueError(
            f"Feed {tables.feed.name} has no load times to tell late plays by"
        )
    stored_dates = tables.stored_dates()
    late_plays = filter_loaded_after(
        scan_partitions(inputs.plays, WEEKLY_PERIODS.days(stored_dates)), late_after
    )
    affected = sorted(
        WEEKLY_PERIODS.report_dates(
            collect_partition_values(late_plays, "partition_date")
        )
        & stored_dates
    )
    logger.info(
        "Late plays reach %d of %d report dates", len(affected), len(stored_dates)
    )
    for batch in batched(affected, DATES_PER_STEP):
        refresh_report_dates(inputs, tables, batch)
    return affected
