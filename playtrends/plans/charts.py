"""Additional charts and chart histories that reuse the daily track charts' ranking logic."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    array_position,
    col,
    count,
    count_if,
    date_sub,
    expr,
    get,
    least,
    lit,
    signum,
    when,
)

from playtrends.functions.listening import feed_a_chart_source
from playtrends.functions.places import is_country, region_key
from playtrends.functions.scores import ratio
from playtrends.operators.catalog import join_catalog_ids
from playtrends.operators.markets import explode_markets, explode_location_levels
from playtrends.operators.periods import (
    LAST_WEEK,
    THIS_WEEK,
    WEEKLY_PERIODS,
    Periods,
    filter_to_periods,
    explode_span_dates,
    pivot_periods,
    compute_trailing_week_spans,
)
from playtrends.operators.ranking import (
    FULL_CHART,
    RANK_COLUMNS,
    WEEKLY_STREAMS,
    ChartSize,
    join_tiers,
    rank_chart,
    rank_tiers,
)
from playtrends.operators.rows import (
    count_plays,
    top_n_per_key,
    deduplicate_lookup,
    filter_not_null,
    union_labelled,
)
from playtrends.plans.feeds import FEED_A, FEED_B
from playtrends.session import checkpointed

_COUNTRY_TRACK_KEYS = ("user_country_code", "isrc")


def build_track_chart(
    plays: DataFrame,
    report_date: date,
    periods: Periods = WEEKLY_PERIODS,
    size: ChartSize = FULL_CHART,
) -> DataFrame:
    """Build a track chart for the given periods and size, including tracks not yet in the catalog."""
    pivoted = pivot_periods(
        _count_plays_by_market(plays, report_date, periods), ["country_code", "isrc"]
    )
    return _build_chart(pivoted, ["isrc"], size)


def build_artist_chart(
    plays: DataFrame,
    track_resource: DataFrame,
    artist_name: DataFrame,
    report_date: date,
    size: ChartSize = FULL_CHART,
) -> DataFrame:
    """Build a chart of artists with a known name, counting each play once per credited artist."""
    artist_counts = join_catalog_ids(
        _count_plays_by_market(plays, report_date), track_resource, "artist_id"
    )
    name_lookup = deduplicate_lookup(artist_name, ["artist_id"], "default_name")
    pivoted = pivot_periods(artist_counts, ["country_code", "artist_id"]).join(
        name_lookup, "artist_id"
    )
    artist_streams = pivoted.withColumnRenamed("default_name", "track_artist")
    return _build_chart(artist_streams, ["artist_id", "track_artist"], size)


def build_song_chart(
    plays: DataFrame,
    track_resource: DataFrame,
    report_date: date,
    size: ChartSize = FULL_CHART,
) -> DataFrame:
    """Build a song chart, summing plays across all ``versions`` of each song."""
    song_key = "resource_rollup_id"
    track_streams = pivot_periods(
        _count_plays_by_market(plays, report_date), ["country_code", "isrc"]
    )
    versions = join_catalog_ids(
        track_streams, filter_not_null(track_resource, song_key), song_key
    )
    song_streams = versions.groupBy("country_code", song_key).agg(
        count("*").alias("versions"),
        *(F.sum(name).alias(name) for name in WEEKLY_STREAMS),
    )
    return _build_chart(song_streams, [song_key, "versions"], size)


def build_combined_feed_chart(
    plays: DataFrame,
    plays_postal: DataFrame,
    report_date: date,
    size: ChartSize = FULL_CHART,
) -> DataFrame:
    """Build one track chart across both feeds, with feed B's share of this week's plays."""
    counts = _count_plays_by_market(
        _union_feeds(plays, plays_postal), report_date, keys=["feed"]
    )
    postal_streams = when(col("feed") == FEED_B.name, col("streams")).otherwise(0)
    pivoted = pivot_periods(
        counts.withColumn("postal", postal_streams),
        ["country_code", "isrc"],
        ["streams", "postal"],
    )
    with_share = pivoted.withColumn("postal_share", ratio("postal_tw", "streams_tw"))
    return _build_chart(with_share, ["isrc", "postal_share"], size)


def find_top_markets_per_track(
    countries: DataFrame, regions: DataFrame, n: int = 5
) -> DataFrame:
    """Return each track's ``n`` fastest-rising countries and ``n`` regions for one report date.

    Scores are rounded to six decimals so that floating-point error affects neither sign nor order.
    """
    charts = {"countries": countries.filter(is_country()), "regions": regions}
    market_keys = ["country_code", "region_dma_code"]
    max_scores = (
        union_labelled(charts, "chart")
        .groupBy("chart", "isrc", *market_keys)
        .agg(F.max("rank_adj_score").alias("rank_adj_score"))
    )
    score = F.round("rank_adj_score", 6)
    top_markets = top_n_per_key(
        max_scores.filter(score > 0),
        ["chart", "isrc"],
        [score.desc(), *market_keys],
        n,
        "market_position",
    )
    return top_markets.select(
        "chart", "isrc", "market_position", *market_keys, "rank_adj_score"
    )


def compute_market_growth(plays: DataFrame, report_date: date) -> DataFrame:
    """Compute week-over-week growth per country and region, ranked by plays gained at each level."""
    counts = count_plays(
        filter_to_periods(filter_not_null(plays, "user_country_code"), report_date),
        "week",
        col("user_country_code").alias("country_code"),
        region_key("user_dma_number", "user_region_code").alias("region_dma_code"),
    )
    location_keys = ["place_level", "country_code", "region_dma_code"]
    pivoted = pivot_periods(explode_location_levels(counts), location_keys).fillna(
        0, WEEKLY_STREAMS
    )
    gains = checkpointed(
        pivoted.withColumn("gain", col("streams_tw") - col("streams_lw"))
    )
    tiers = rank_tiers(gains, ["place_level"], {"gain_rank": "gain"})
    return join_tiers(gains, tiers, ["place_level"], ["gain"]).select(
        *location_keys,
        *WEEKLY_STREAMS,
        ratio("gain", "streams_lw").alias("growth"),
        "gain_rank",
    )


def find_change_drivers(plays: DataFrame, report_date: date) -> DataFrame:
    """Find the source that contributed most to each track's weekly change in plays per country."""
    sources = sorted(FEED_A.chart_sources)
    is_this_week = col("week") == THIS_WEEK
    signed_plays = filter_to_periods(
        filter_not_null(plays, *_COUNTRY_TRACK_KEYS), report_date
    ).withColumns(
        {"source": feed_a_chart_source(), "sign": when(is_this_week, 1).otherwise(-1)}
    )
    source_changes = (expr(f"sum(if(source = '{name}', sign, 0))") for name in sources)
    changes = signed_plays.groupBy("isrc", "user_country_code").agg(
        F.sum("sign").alias("streams_change"),
        array(*source_changes).alias("source_changes"),
        (F.min("sign") < F.max("sign")).alias("in_both_weeks"),
    )
    total_change = col("streams_change")
    largest_change = when(total_change > 0, array_max("source_changes")).otherwise(
        array_min("source_changes")
    )
    changed_tracks = changes.filter(
        col("in_both_weeks") & (total_change != 0)
    ).withColumn(
        "driver_change",
        when(signum(largest_change) == signum(total_change), largest_change),
    )
    driver_position = array_position("source_changes", col("driver_change")).cast("int")
    return changed_tracks.select(
        "isrc",
        "user_country_code",
        "streams_change",
        get(lit(sources), driver_position - 1).alias("driver"),
        "driver_change",
        ratio("driver_change", total_change).alias("driver_share"),
    )


def compare_feed_ranks(
    plays: DataFrame,
    plays_postal: DataFrame,
    report_date: date,
    top_n: int = FULL_CHART.top_n,
) -> DataFrame:
    """Compare this week's plays and ranks across feeds for tracks that chart in at least one."""
    all_plays = filter_not_null(_union_feeds(plays, plays_postal), *_COUNTRY_TRACK_KEYS)
    week_plays = all_plays.filter(
        col("partition_date").between(WEEKLY_PERIODS.start(report_date), report_date)
    )
    feed_aggs = [
        F.sum(when(col("feed") == feed.name, 1)).alias(column)
        for feed, column in ((FEED_A, "streams_a"), (FEED_B, "streams_b"))
    ]
    feed_counts = checkpointed(week_plays.groupBy(*_COUNTRY_TRACK_KEYS).agg(*feed_aggs))
    rank_metrics = {"rank_a": "streams_a", "rank_b": "streams_b"}
    tiers = rank_tiers(feed_counts, ["user_country_code"], rank_metrics).withColumns(
        {
            rank: when(col(metric).isNotNull(), col(rank))
            for rank, metric in rank_metrics.items()
        }
    )
    top_tiers = tiers.filter(least(*rank_metrics) <= top_n)
    ranked = join_tiers(
        feed_counts, top_tiers, ["user_country_code"], list(rank_metrics.values())
    )
    return ranked.withColumn("rank_gap", col("rank_a") - col("rank_b"))


def compute_chart_runs(plays: DataFrame, top_n: int = FULL_CHART.top_n) -> DataFrame:
    """Summarise each track's runs on each country's rolling seven-day chart over all ``plays``."""
    daily = count_plays(
        filter_not_null(plays, *_COUNTRY_TRACK_KEYS),
        *_COUNTRY_TRACK_KEYS,
        "partition_date",
    )
    max_date = plays.agg(F.max("partition_date")).first()[0]
    spans = checkpointed(
        compute_trailing_week_spans(daily, _COUNTRY_TRACK_KEYS, ["streams"])
    )
    weekly = explode_span_dates(spans).filter(col("report_date") <= max_date)
    chart_keys = ["user_country_code", "report_date"]
    tiers = rank_tiers(weekly, chart_keys, {"rank": "streams"}).filter(
        col("rank") <= top_n
    )
    ranked = join_tiers(weekly, tiers, chart_keys, ["streams"])
    # Gaps and islands: the date minus its row number is constant within a run of consecutive days.
    row_number = F.row_number().over(
        Window.partitionBy(*_COUNTRY_TRACK_KEYS).orderBy("report_date")
    )
    chart_entries = ranked.withColumns(
        {
            "run": date_sub("report_date", row_number),
            "peak_rank": F.min("rank").over(Window.partitionBy(*_COUNTRY_TRACK_KEYS)),
        }
    )
    peak_date = when(col("rank") == col("peak_rank"), col("report_date"))
    runs = chart_entries.groupBy(*_COUNTRY_TRACK_KEYS, "run", "peak_rank").agg(
        F.min("report_date").alias("first_day"),
        F.max("report_date").alias("last_day"),
        count("*").alias("days"),
        F.min(peak_date).alias("peak_date"),
    )
    return runs.groupBy(*_COUNTRY_TRACK_KEYS).agg(
        F.min("first_day").alias("first_charted"),
        F.max("last_day").alias("last_charted"),
        F.sum("days").alias("days_charted"),
        F.min("peak_rank").alias("peak_rank"),
        F.min("peak_date").alias("peak_date"),
        count("*").alias("runs"),
        F.max("days").alias("longest_run"),
    )


def compute_weekly_listener_reach(plays: DataFrame, report_date: date) -> DataFrame:
    """Compute exact distinct listener counts per track and market for this week, last week and both."""
    valid_plays = filter_to_periods(
        filter_not_null(plays, "isrc", "user_id"), report_date
    )
    listeners = (
        explode_markets(valid_plays)
        .groupBy("country_code", "isrc", "user_id")
        .agg(
            count_if(col("week") == THIS_WEEK).alias("streams_tw"),
            count_if(col("week") == LAST_WEEK).alias("streams_lw"),
        )
    )
    active_this_week, active_last_week = (col(name) > 0 for name in WEEKLY_STREAMS)
    return listeners.groupBy("country_code", "isrc").agg(
        count_if(active_this_week).alias("listeners_tw"),
        count_if(active_last_week).alias("listeners_lw"),
        count_if(active_this_week & active_last_week).alias("listeners_both"),
        ratio(F.sum("streams_tw"), count_if(active_this_week)).alias(
            "plays_per_listener"
        ),
    )


def _union_feeds(plays: DataFrame, plays_postal: DataFrame) -> DataFrame:
    common_columns = ("partition_date", *_COUNTRY_TRACK_KEYS)
    feeds = {
        FEED_A.name: plays.select(*common_columns),
        FEED_B.name: plays_postal.select(*common_columns),
    }
    return union_labelled(feeds, "feed")


def _count_plays_by_market(
    plays: DataFrame,
    report_date: date,
    periods: Periods = WEEKLY_PERIODS,
    keys: Sequence[str] = (),
) -> DataFrame:
    """Count plays per track, week and country, then explode to every market the country is in."""
    period_plays = filter_to_periods(
        filter_not_null(plays, "isrc"), report_date, periods
    )
    counts = count_plays(period_plays, *_COUNTRY_TRACK_KEYS, "week", *keys)
    return explode_markets(counts.repartition("isrc"))


def _build_chart(
    pivoted: DataFrame, columns: Sequence[str], size: ChartSize
) -> DataFrame:
    ranked = rank_chart(pivoted, ["country_code"], size)
    return ranked.select("country_code", *columns, *WEEKLY_STREAMS, *RANK_COLUMNS)
