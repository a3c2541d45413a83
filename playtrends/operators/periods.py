"""Week-over-week comparison of a report date's current and previous periods."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    col,
    create_map,
    date_add,
    date_sub,
    datediff,
    explode,
    expr,
    floor,
    greatest,
    lead,
    least,
    lit,
    sequence,
    when,
)

from playtrends.functions.dates import shift_days
from playtrends.functions.scores import ratio
from playtrends.operators.partitions import scan_partition_range, scan_partitions

THIS_WEEK, LAST_WEEK = "TW", "LW"


@dataclass(frozen=True)
class Periods:
    """Two periods of ``length`` days, ending on the report date and ``lag`` days before it."""

    length: int = 7
    lag: int = 7

    def __post_init__(self) -> None:
        if not 1 <= self.length <= self.lag:
            raise ValueError("Periods must be at least a day long and must not overlap")

    @property
    def offsets(self) -> list[int]:
        """The offset of each day in both periods, in days before the report date."""
        return [*range(self.length), *range(self.lag, self.lag + self.length)]

    def start(self, report_date: date) -> date:
        """Return the first day of the current period."""
        return report_date - timedelta(days=self.length - 1)

    def days(self, report_dates: Collection[date]) -> set[date]:
        """Return the partition dates needed to compute ``report_dates``."""
        return shift_days(report_dates, [-offset for offset in self.offsets])

    def report_dates(self, days: Collection[date]) -> set[date]:
        """Return the report dates that depend on plays from ``days``."""
        return shift_days(days, self.offsets)


WEEKLY_PERIODS = Periods()


def label_period(report_date: Column, periods: Periods = WEEKLY_PERIODS) -> Column:
    """Return ``TW`` or ``LW`` based on ``partition_date``, or null outside both periods."""
    days_back = datediff(report_date, "partition_date")
    is_current = days_back.between(0, periods.length - 1)
    is_previous = days_back.between(periods.lag, periods.lag + periods.length - 1)
    return when(is_current, THIS_WEEK).when(is_previous, LAST_WEEK)


def filter_to_periods(
    plays: DataFrame, report_date: date, periods: Periods = WEEKLY_PERIODS
) -> DataFrame:
    """Filter plays to the report date's two periods and add the ``week`` label."""
    period_plays = scan_partitions(plays, periods.days([report_date]))
    return period_plays.withColumn("week", label_period(lit(report_date), periods))


def with_weeks_back(plays: DataFrame, report_date: date) -> DataFrame:
    """Filter to plays on or before ``report_date`` and add ``days_back`` and ``weeks_back``."""
    days_back = datediff(lit(report_date), "partition_date")
    plays_to_date = scan_partition_range(plays, None, report_date)
    return plays_to_date.withColumns(
        {"days_back": days_back, "weeks_back": floor(days_back / 7)}
    )


def weekday_bitmask() -> Column:
    """Aggregate ``with_weeks_back`` rows into a bitmask of the days of the week that have plays."""
    return expr("bit_or(shiftleft(1, days_back % 7)) AS weekdays")


def count_observed_days(weekly: DataFrame) -> Column:
    """Return a map from ``weeks_back`` to the number of days with at least one play overall."""
    day_counts = (
        weekly.groupBy("weeks_back").agg(bit_count(bit_or("weekdays"))).collect()
    )
    return create_map(*(lit(value) for row in day_counts for value in row)).cast(
        "map<long, int>"
    )


def compute_trailing_week_spans(
    daily_counts: DataFrame, keys: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Compute rolling 7-day sums as constant-value spans from ``first_date`` to ``last_date``.

    Each daily count is added on its date and subtracted a week later. A running total over these
    two events avoids exploding every count into seven rows. Spans where the first measure is 0
    are dropped.
    """
    events = daily_counts.withColumn("_sign", explode(lit([1, -1]))).withColumn(
        "first_date",
        date_add("partition_date", expr(f"if(_sign > 0, 0, {WEEKLY_PERIODS.length})")),
    )
    date_window = Window.partitionBy(*keys).orderBy("first_date")
    spans = events.select(
        *keys,
        "first_date",
        date_sub(lead("first_date").over(date_window), 1).alias("last_date"),
        *(
            F.sum(expr(f"_sign * {name}")).over(date_window).alias(name)
            for name in measures
        ),
    )
    return spans.filter(f"first_date <= last_date AND {measures[0]} > 0")


def explode_span_dates(spans: DataFrame) -> DataFrame:
    """Explode the output of ``compute_trailing_week_spans`` into one row per ``report_date``."""
    day_offsets = sequence(lit(0), datediff("last_date", "first_date"))
    exploded = spans.withColumn("_offset", explode(day_offsets))
    dated = exploded.withColumn("report_date", date_add("first_date", "_offset"))
    return dated.drop("first_date", "last_date", "_offset")


def explode_report_weeks(spans: DataFrame, report_dates: Collection[date]) -> DataFrame:
    """Explode ``compute_trailing_week_spans`` output by requested report date and ``week`` label.

    A date's ``LW`` sums equal the ``TW`` sums of seven days earlier, so each span is used for both.
    """
    labelled = spans.withColumn("week", explode(lit([THIS_WEEK, LAST_WEEK])))
    lag = when(col("week") == THIS_WEEK, 0).otherwise(WEEKLY_PERIODS.lag)
    clipped_bounds = {
        "first_date": greatest(date_add("first_date", lag), lit(min(report_dates))),
        "last_date": least(date_add("last_date", lag), lit(max(report_dates))),
    }
    clipped = labelled.withColumns(clipped_bounds).filter("first_date <= last_date")
    return scan_partitions(explode_span_dates(clipped), report_dates, "report_date")


def pivot_periods(
    df: DataFrame, keys: Sequence[str], measures: Sequence[str] = ("streams",)
) -> DataFrame:
    """Sum each measure into ``<measure>_tw`` and ``<measure>_lw``; a week without rows is null."""
    agg_exprs = [
        expr(f"sum(if(week = '{week}', {measure}, NULL)) AS {measure}_{week.lower()}")
        for measure in measures
        for week in (THIS_WEEK, LAST_WEEK)
    ]
    return df.groupBy(*keys).agg(*agg_exprs)


def period_change(wide: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Add ``<measure>_change``, this week minus last week; null if either week is missing."""
    return wide.withColumns({f"{m}_change": expr(f"{m}_tw - {m}_lw") for m in measures})


def change_contribution(wide: DataFrame, sources: Sequence[str]) -> DataFrame:
    """Add each source's change as a fraction of the total change. It may be negative or over 1."""
    change_columns = [f"streams_{source}_change" for source in sources]
    return wide.withColumns(
        {f"{name}_perc": ratio(name, "streams_change") for name in change_columns}
    )


def source_share(wide: DataFrame, sources: Sequence[str]) -> DataFrame:
    """Add ``<source>_perc``, the source's fraction of this week's plays."""
    shares = {
        f"{name}_perc": ratio(f"streams_{name}_tw", "streams_tw") for name in sources
    }
    return wide.withColumns(shares)
