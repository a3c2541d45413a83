"""Track velocity charts by country and region, broken down by stream source."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from playtrends.functions.listening import streams_by_source
from playtrends.operators import periods
from playtrends.operators.catalog import IDENTITY, join_catalog
from playtrends.operators.markets import (
    COUNTRY_COLUMNS,
    LOCATION_COLUMNS,
    roll_up_markets,
)
from playtrends.operators.partitions import scan_partitions
from playtrends.operators.ranking import (
    FULL_CHART,
    ChartSize,
    rank_periods,
    rank_chart,
    with_velocity_score,
)
from playtrends.operators.rows import sum_by
from playtrends.plans.feeds import Feed
from playtrends.session import estimate_task_count
from playtrends.sources.inputs import Inputs
from playtrends.sources.schemas import DATE, DOUBLE, LONG, STRING, columns

# Chart rows include location names, but rankings identify a market by its codes only.
COUNTRY_MARKET_KEYS = ("report_date", "country_code")
REGION_MARKET_KEYS = (*COUNTRY_MARKET_KEYS, "region_dma_code")
# Sources for which the charts report a share of this week's plays.
SHARE_SOURCES = ("collection", "playlist")

_CATALOG_FIELDS = dict(
    artist_id=LONG, resource_rollup_id=LONG, track_artist=STRING, track_title=STRING
)


def measure_names(sources: Sequence[str]) -> list[str]:
    """Return the stream count column names: the total, then one per source."""
    return ["streams", *(f"streams_{source}" for source in sources)]


def base_schema(feed: Feed) -> StructType:
    """Return the 19-column schema of a feed's base table."""
    return columns(
        report_date=DATE,
        **_CATALOG_FIELDS,
        **dict.fromkeys((*LOCATION_COLUMNS, "isrc", "week"), STRING),
        **dict.fromkeys(measure_names(feed.base_sources), LONG),
    )


def chart_schema(feed: Feed, location_columns: Sequence[str]) -> StructType:
    """Return a feed's chart schema: 45 columns with ``COUNTRY_COLUMNS``, 47 with ``LOCATION_COLUMNS``."""
    suffix_types = {"tw": LONG, "lw": LONG, "change": LONG, "change_perc": DOUBLE}
    source_fields = {
        f"streams_{source}_{suffix}": data_type
        for source in feed.chart_sources
        for suffix, data_type in suffix_types.items()
    }
    return columns(
        report_date=DATE,
        isrc=STRING,
        **_CATALOG_FIELDS,
        **dict.fromkeys(location_columns, STRING),
        **dict.fromkeys(("streams_tw", "streams_lw", "streams_change"), LONG),
        **source_fields,
        **{f"{source}_perc": DOUBLE for source in SHARE_SOURCES},
        **dict.fromkeys(("rank_tw", "rank_lw", "rank_change"), LONG),
        rank_adj_score=DOUBLE,
    )


def aggregate_source_counts(located_plays: DataFrame, period_column: str) -> DataFrame:
    """Sum a feed's plays by track, location, source and ``period_column``."""
    return sum_by(
        located_plays,
        [period_column, "isrc", *LOCATION_COLUMNS, "source"],
        ["streams", "global_streams"],
    )


def nullify_regions(located_plays: DataFrame) -> DataFrame:
    """Set the region columns to empty strings, so that far fewer groups are shuffled."""
    return located_plays.withColumns({"region_dma_code": lit(""), "dma_name": lit("")})


def aggregate_weekly_counts(located_plays: DataFrame, report_date: date) -> DataFrame:
    """Sum plays by track, location and source for each ``week`` of ``report_date``."""
    counts = aggregate_source_counts(
        periods.filter_to_periods(located_plays, report_date), "week"
    )
    return counts.withColumn("report_date", lit(report_date))


def build_velocity_base(
    feed: Feed, inputs: Inputs, report_dates: Collection[date], *, regions: bool = True
) -> DataFrame:
    """Build per-source play counts by report date, week, track identity and location or global market.

    Plays are aggregated once, regardless of the number of report dates. With ``regions=False``,
    locations are aggregated to country level.
    """
    located_plays = feed.located_plays(
        inputs, periods.WEEKLY_PERIODS.days(report_dates)
    )
    if not regions:
        located_plays = nullify_regions(located_plays)
    keys = ["isrc", *LOCATION_COLUMNS]
    measures = measure_names(feed.base_sources)
    play_count = _count_input_plays(feed, inputs, report_dates)

    def aggregate_by_market(counts: DataFrame, *period_columns: str) -> DataFrame:
        market_counts = _with_source_streams(
            feed, roll_up_markets(_repartition_by_track(counts, play_count))
        )
        return sum_by(market_counts, [*period_columns, *keys], measures)

    if len(report_dates) == 1:
        weekly = aggregate_by_market(
            aggregate_weekly_counts(located_plays, *report_dates), "report_date", "week"
        )
        base = _join_track_identities(weekly, inputs)
    else:
        daily = aggregate_by_market(
            aggregate_source_counts(located_plays, "partition_date"), "partition_date"
        )
        spans = _join_track_identities(
            periods.compute_trailing_week_spans(daily, keys, measures), inputs
        )
        base = periods.explode_report_weeks(spans, report_dates)
    return base.to(base_schema(feed))


def repartition_for_charts(base: DataFrame) -> DataFrame:
    """Repartition a stored base table, sizing by row count rather than the session's shuffle partitions.

    Charts are aggregated and written in these partitions. All locations for a track and date are
    co-located, so their repeated titles compress well in the shuffle.
    """
    return base.repartition(
        estimate_task_count(base.sparkSession, base.count()), "report_date", "isrc"
    )


def filter_regions(feed: Feed, df: DataFrame) -> DataFrame:
    """Keep rows whose location is eligible for the feed's region chart."""
    return df.filter(feed.charted_region())


def trending_countries(
    feed: Feed, base: DataFrame, size: ChartSize = FULL_CHART
) -> DataFrame:
    """Build the chart for every country and both global markets, for each report date in ``base``."""
    return _rank_countries(
        feed, _pivot_weeks(feed, base, [*IDENTITY, *COUNTRY_COLUMNS]), size
    )


def trending_regions(
    feed: Feed, base: DataFrame, size: ChartSize = FULL_CHART
) -> DataFrame:
    """Build the chart for each of the feed's eligible regions and US market areas (DMAs)."""
    regional_base = filter_regions(feed, base)
    return _rank_regions(
        feed, _pivot_weeks(feed, regional_base, [*IDENTITY, *LOCATION_COLUMNS]), size
    )


def country_chart(
    feed: Feed, inputs: Inputs, report_date: date, size: ChartSize = FULL_CHART
) -> DataFrame:
    """Compute ``trending_countries`` directly from plays, avoiding the cost of a base table."""
    return _rank_countries(
        feed, _build_country_entries_for_date(feed, inputs, report_date), size
    )


def build_country_chart_from_counts(
    feed: Feed, inputs: Inputs, counts: DataFrame, size: ChartSize = FULL_CHART
) -> DataFrame:
    """Compute ``trending_countries`` from the stored output of ``aggregate_weekly_counts``."""
    return _rank_countries(
        feed, _build_country_entries(feed, inputs, counts, counts.count()), size
    )


def build_country_tiers(
    feed: Feed, inputs: Inputs, report_date: date, size: ChartSize = FULL_CHART
) -> DataFrame:
    """Return the ``country_chart`` ranks and score per pair of weekly counts, with no top-N filter."""
    entries = _build_country_entries_for_date(feed, inputs, report_date)
    return with_velocity_score(
        rank_periods(entries, COUNTRY_MARKET_KEYS), COUNTRY_MARKET_KEYS, size.rank_cap
    )


def build_region_chart(
    feed: Feed, inputs: Inputs, report_date: date, size: ChartSize = FULL_CHART
) -> DataFrame:
    """Compute ``trending_regions`` directly from plays, avoiding the cost of a base table."""
    located_plays = filter_regions(
        feed, feed.located_plays(inputs, periods.WEEKLY_PERIODS.days([report_date]))
    )
    play_count = _count_input_plays(feed, inputs, [report_date])
    counts = _repartition_by_track(
        aggregate_weekly_counts(located_plays, report_date), play_count
    )
    pivoted = _pivot_weeks(
        feed, _with_source_streams(feed, counts), ["isrc", *LOCATION_COLUMNS]
    )
    return _rank_regions(feed, _join_track_identities(pivoted, inputs), size)


def _count_input_plays(
    feed: Feed, inputs: Inputs, report_dates: Collection[date]
) -> int:
    """Count the input plays for the report dates, reading only the partition date column."""
    return scan_partitions(
        getattr(inputs, feed.table), periods.WEEKLY_PERIODS.days(report_dates)
    ).count()


def _repartition_by_track(counts: DataFrame, input_row_count: int) -> DataFrame:
    """Repartition by ISRC, so that later aggregations and the catalog join share one partitioning.

    Popular tracks cause no skew, as a track has at most one row per location, source and day. Each
    row later fans out per market, week and date, so the number of partitions is based on
    ``input_row_count``, the number of rows that the counts were built from.
    """
    return counts.repartition(
        estimate_task_count(counts.sparkSession, input_row_count), "isrc"
    )


def _with_source_streams(feed: Feed, df: DataFrame) -> DataFrame:
    return df.withColumns(streams_by_source(feed.base_sources))


def _join_track_identities(counts: DataFrame, inputs: Inputs) -> DataFrame:
    return join_catalog(counts, inputs.track_resource, inputs.artist_name)


def _pivot_weeks(feed: Feed, df: DataFrame, keys: Sequence[str]) -> DataFrame:
    return periods.pivot_periods(
        df, ["report_date", *keys], measure_names(feed.chart_sources)
    )


def _build_country_entries_for_date(
    feed: Feed, inputs: Inputs, report_date: date
) -> DataFrame:
    located_plays = nullify_regions(
        feed.located_plays(inputs, periods.WEEKLY_PERIODS.days([report_date]))
    )
    play_count = _count_input_plays(feed, inputs, [report_date])
    return _build_country_entries(
        feed, inputs, aggregate_weekly_counts(located_plays, report_date), play_count
    )


def _build_country_entries(
    feed: Feed, inputs: Inputs, counts: DataFrame, input_row_count: int
) -> DataFrame:
    market_counts = _with_source_streams(
        feed, roll_up_markets(_repartition_by_track(counts, input_row_count))
    )
    return _join_track_identities(
        _pivot_weeks(feed, market_counts, ["isrc", *COUNTRY_COLUMNS]), inputs
    )


def _rank_countries(feed: Feed, pivoted: DataFrame, size: ChartSize) -> DataFrame:
    ranked = rank_chart(pivoted, COUNTRY_MARKET_KEYS, size)
    sign_adjusted = ranked.withColumn(
        "rank_change", col("rank_change") * feed.country_climb_sign
    )
    return _with_changes(feed, sign_adjusted).to(chart_schema(feed, COUNTRY_COLUMNS))


def _rank_regions(feed: Feed, pivoted: DataFrame, size: ChartSize) -> DataFrame:
    return _with_changes(feed, rank_chart(pivoted, REGION_MARKET_KEYS, size)).to(
        chart_schema(feed, LOCATION_COLUMNS)
    )


def _with_changes(feed: Feed, pivoted: DataFrame) -> DataFrame:
    return (
        pivoted.transform(periods.period_change, measure_names(feed.chart_sources))
        .transform(periods.change_contribution, feed.chart_sources)
        .transform(periods.source_share, SHARE_SOURCES)
    )
