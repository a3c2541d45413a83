"""Identify early-adopter countries and regions, and predict the next markets for rising tracks."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    count_if,
    desc,
    every,
    explode,
    expm1,
    expr,
    greatest,
    least,
    lit,
    nullif,
    posexplode,
    row_number,
    sequence,
    sort_array,
    sqrt,
    struct,
    try_element_at,
    when,
    zeroifnull,
)

from playtrends.functions.places import (
    is_country_code,
    region_matches_country,
    region_key,
)
from playtrends.operators.joins import join_lookup
from playtrends.operators.markets import explode_location_levels
from playtrends.operators.periods import (
    with_weeks_back,
    count_observed_days,
    weekday_bitmask,
)
from playtrends.operators.rows import (
    top_n_per_key,
    filter_not_null,
    sum_streams_where,
    sum_by,
)
from playtrends.session import checkpointed, estimate_task_count

# Country-level rows use '' as the region to keep the join key non-null.
_PLACE = ("place_level", "country_code", "region_dma_code")
_SITUATION = ("place_level", "situation")
_TRACK_LEVEL = ("isrc", "place_level")
# Maximum weight per track, in plays, so that hits do not dominate a market's lead time.
_PLAYS_PER_TRACK = 20.0
# Clip each track's lead time to this many days to limit outliers, such as a single play years ago.
_LONGEST_LEAD = 28.0
# Prior strength in plays: at this sample size, a market's lead time is shrunk by half.
_PRIOR_PLAYS = 50.0
# Prior strength in arrivals: above this, a segment's own data outweighs its parent segment's rate.
_PRIOR_ARRIVALS = 10.0


def aggregate_weekly_market_plays(plays: DataFrame, report_date: date) -> DataFrame:
    """Count plays and sum their ``days_back`` per track, market and week, up to ``report_date``.

    Malformed codes would look like small markets, so plays with an invalid country are dropped and
    plays with an invalid region count only at country level.
    """
    counts = (
        with_weeks_back(filter_not_null(plays, "isrc"), report_date)
        .groupBy(
            "isrc",
            col("user_country_code").alias("country_code"),
            region_key("user_dma_number", "user_region_code").alias("region_dma_code"),
            "weeks_back",
        )
        .agg(
            count("*").alias("streams"),
            F.sum("days_back").alias("days_back"),
            weekday_bitmask(),
        )
    )
    valid_region = when(region_matches_country(), col("region_dma_code"))
    return counts.filter(is_country_code("country_code")).withColumn(
        "region_dma_code", valid_region
    )


def compute_market_lead_times(weekly: DataFrame) -> DataFrame:
    """Estimate how many days earlier each market plays tracks than others at the same level.

    Compares mean play dates because first play dates are biased towards large markets, which play
    nearly every track first through volume alone. A ``lead_days`` within about two standard errors
    (``lead_error``) of zero is not statistically significant.
    """
    weekly = checkpointed(weekly)
    tasks = estimate_task_count(weekly.sparkSession, weekly.count())
    lead_times = _estimate_lead_times(
        _aggregate_reached_markets(_aggregate_by_level(weekly, tasks))
    )
    return lead_times.withColumn("region_dma_code", nullif("region_dma_code", lit("")))


def predict_next_markets(
    weekly: DataFrame, top_n: int = 3, min_streams: int = 5, min_growth: float = 1.2
) -> DataFrame:
    """Predict the ``top_n`` new countries and regions each rising track is most likely to reach.

    A market is new if it has never played the track. The model assumes a constant arrival rate per
    play, given the market and the track's top market that week (``stronghold``). Rates are smoothed
    hierarchically over nested segments (``situations``), each using its parent as a prior: all top
    markets, those with the same adoption timing, those in the same country, and the exact market.
    ``arrival_probability`` covers the next week, and the lead time is that of the new market.
    """
    weekly = checkpointed(weekly)
    tasks = estimate_task_count(weekly.sparkSession, weekly.count())
    market_counts = _repartition_by_track_level(
        checkpointed(_aggregate_by_level(weekly, tasks)), tasks
    )
    reached_markets = checkpointed(_aggregate_reached_markets(market_counts))
    lead_times = checkpointed(
        _estimate_lead_times(_repartition_by_track_level(reached_markets, tasks))
    )
    top_markets = checkpointed(_find_top_markets(market_counts, lead_times))
    records = checkpointed(
        _compute_arrival_stats(
            top_markets, reached_markets, count_observed_days(weekly), tasks
        )
    )

    weeks_back = col("weeks_back")
    streams_tw = col("streams_tw")
    stream_sums = sum_streams_where(
        {"streams_tw": weeks_back == 0, "streams_lw": weeks_back == 1}
    )
    track_counts = weekly.filter(weeks_back < 2).groupBy("isrc").agg(*stream_sums)
    is_growing = streams_tw >= min_growth * col("streams_lw")
    rising_tracks = track_counts.filter((streams_tw >= min_streams) & is_growing)
    current = checkpointed(
        top_markets.filter(weeks_back == 0).join(rising_tracks, "isrc")
    )

    candidates = _rank_candidate_markets(
        current, reached_markets, records, top_n, tasks
    )
    scored = _with_arrival_rates(
        _join_by_track_level(candidates, _repartition_by_track_level(current, tasks)),
        records,
    )
    sort_cols = [desc("rate"), *_PLACE]
    top_candidates = top_n_per_key(scored, _TRACK_LEVEL, sort_cols, top_n, "next_rank")
    return join_lookup(top_candidates, lead_times, _PLACE, "left").select(
        "isrc",
        "streams_tw",
        "streams_lw",
        "place_level",
        "stronghold",
        "next_rank",
        "country_code",
        nullif("region_dma_code", lit("")).alias("region_dma_code"),
        (-expm1(-col("rate") * col("streams"))).alias("arrival_probability"),
        "lead_days",
        "lead_error",
    )


def _repartition_by_track_level(rows: DataFrame, tasks: int) -> DataFrame:
    """Apply the partitioning shared by aggregations, windows and joins. Checkpointing loses it."""
    return rows.repartition(tasks, *_TRACK_LEVEL)


def _join_by_track_level(left: DataFrame, right: DataFrame) -> DataFrame:
    """Sort-merge join on track and level. Both sides scale with track count, so avoid broadcasts."""
    return left.join(right.hint("merge"), list(_TRACK_LEVEL))


def _aggregate_by_level(weekly: DataFrame, tasks: int) -> DataFrame:
    """Aggregate each track's weekly totals at country and region level."""
    exploded = explode_location_levels(weekly.repartition(tasks, "isrc")).fillna(
        "", ["region_dma_code"]
    )
    return sum_by(exploded, ["isrc", *_PLACE, "weeks_back"], ["streams", "days_back"])


def _aggregate_reached_markets(market_counts: DataFrame) -> DataFrame:
    """Aggregate totals per track and market. ``arrived`` is the first play's ``weeks_back``."""
    return market_counts.groupBy("isrc", *_PLACE).agg(
        F.sum("streams").alias("streams"),
        F.sum("days_back").alias("days_back"),
        F.max("weeks_back").alias("arrived"),
    )


def _estimate_lead_times(reached_markets: DataFrame) -> DataFrame:
    window = Window.partitionBy("isrc", "place_level")
    local_streams = col("streams")
    local_days = col("days_back")
    other_streams = col("elsewhere")
    other_days = col("days_elsewhere")
    comparisons = reached_markets.withColumns(
        {
            "elsewhere": F.sum(local_streams).over(window) - local_streams,
            "days_elsewhere": F.sum(local_days).over(window) - local_days,
        }
    ).filter(other_streams > 0)
    lead_days = local_days / local_streams - other_days / other_streams
    lead_days = greatest(least(lead_days, lit(_LONGEST_LEAD)), lit(-_LONGEST_LEAD))
    weight = 1 / (1 / local_streams + 1 / other_streams + 1 / _PLAYS_PER_TRACK)
    total_weight = F.sum(weight) + _PRIOR_PLAYS
    return comparisons.groupBy(*_PLACE).agg(
        count("*").alias("tracks"),
        (F.sum(weight * lead_days) / total_weight).alias("lead_days"),
        (sqrt(F.sum((weight * lead_days) ** 2)) / total_weight).alias("lead_error"),
    )


def _find_top_markets(market_counts: DataFrame, lead_times: DataFrame) -> DataFrame:
    """Find the top market (``stronghold``) per track, level and week.

    Also returns total streams and the top market's segments (``situations``), broadest first.
    """
    top_market = F.min(struct(-col("streams"), *_PLACE[1:])).alias("strongest")
    by_week = market_counts.groupBy("isrc", "place_level", "weeks_back")
    top_markets = by_week.agg(F.sum("streams").alias("streams"), top_market).select(
        "*", "strongest.*"
    )
    lead_days = col("lead_days")
    margin = 2 * col("lead_error")
    timing = (
        when(lead_days > margin, "early")
        .when(lead_days < -margin, "late")
        .otherwise("ordinary")
    )
    region = nullif("region_dma_code", lit(""))
    segment_cols = [timing, col("country_code"), region]
    segments = array_distinct(
        array(*(concat_ws(" ", *segment_cols[:n]) for n in range(4)))
    )
    return join_lookup(top_markets, lead_times, _PLACE, "left").select(
        "isrc",
        "place_level",
        "weeks_back",
        "streams",
        coalesce(region, "country_code").alias("stronghold"),
        segments.alias("situations"),
    )


def _compute_arrival_stats(
    top_markets: DataFrame, reached_markets: DataFrame, days_by_week: Column, tasks: int
) -> DataFrame:
    """Compute ``arrivals`` and exposure (``plays`` before arrival) per segment and market.

    Exposure is total plays minus post-arrival plays (``spent``), which avoids materialising the
    many track-market pairs that never occur. Each week's plays are weighted by the observed
    fraction of the following week.
    """
    weeks_back = col("weeks_back")
    segment = explode("situations").alias("situation")
    next_week_days = zeroifnull(try_element_at(days_by_week, weeks_back - 1))
    past_weeks = top_markets.filter(weeks_back > 0).withColumn(
        "plays", col("streams") * next_week_days / 7
    )
    totals = sum_by(past_weeks.select("*", segment), _SITUATION, ["plays"])

    arrivals = _repartition_by_track_level(
        reached_markets.select("isrc", *_PLACE, "arrived"), tasks
    )
    joined = _join_by_track_level(
        arrivals, _repartition_by_track_level(past_weeks, tasks)
    )
    is_week_before_arrival = weeks_back == col("arrived") + 1
    partial_stats = (
        joined.filter(weeks_back <= col("arrived") + 1)
        .groupBy("situations", *_PLACE)
        .agg(
            count_if(is_week_before_arrival).alias("arrivals"),
            F.sum(when(is_week_before_arrival, 0.0).otherwise(col("plays"))).alias(
                "spent"
            ),
        )
    )
    records = sum_by(
        partial_stats.select("*", segment),
        ["situation", *_PLACE],
        ["arrivals", "spent"],
    )
    return join_lookup(records, totals, _SITUATION).withColumn(
        "plays", expr("plays - spent")
    )


def _rank_candidate_markets(
    current: DataFrame,
    reached_markets: DataFrame,
    records: DataFrame,
    top_n: int,
    tasks: int,
) -> DataFrame:
    """Select each track's unreached markets with the highest arrival rates in any of its segments."""
    arrival_rate = col("arrivals") / (col("plays") + _PRIOR_PLAYS)
    rank_window = Window.partitionBy(*_SITUATION).orderBy(arrival_rate.desc(), *_PLACE)
    ranked = records.withColumn("position", row_number().over(rank_window))
    # If a track has reached n markets, its best unreached ones rank within the first n + top_n.
    positions = explode(sequence(lit(1), (col("count") + top_n).cast("int")))
    reached_counts = (
        _repartition_by_track_level(reached_markets, tasks)
        .groupBy(*_TRACK_LEVEL)
        .count()
    )
    tracks = _join_by_track_level(
        _repartition_by_track_level(current, tasks), reached_counts
    )
    exploded = tracks.withColumn("situation", explode("situations")).withColumn(
        "position", positions
    )
    candidates = join_lookup(exploded, ranked, [*_SITUATION, "position"]).select(
        "isrc", *_PLACE
    )
    # Union and aggregate to keep rows partitioned by track; an anti join would shuffle by market.
    excluded = reached_markets.select("isrc", *_PLACE, lit(False).alias("new"))
    combined = _repartition_by_track_level(
        candidates.withColumn("new", lit(True)).union(excluded), tasks
    )
    return (
        combined.groupBy("isrc", *_PLACE)
        .agg(every("new").alias("new"))
        .filter("new")
        .drop("new")
    )


def _with_arrival_rates(candidates: DataFrame, records: DataFrame) -> DataFrame:
    """Add the arrival ``rate`` per play, smoothed from the broadest segment to the narrowest."""
    exploded = candidates.select(
        "*", posexplode("situations").alias("depth", "situation")
    )
    joined = join_lookup(exploded, records, ["situation", *_PLACE])
    stats_by_depth = sort_array(collect_list(struct("depth", "arrivals", "plays")))

    def update_rate(prior_rate: Column, stats: Column) -> Column:
        arrivals = stats["arrivals"]
        plays = stats["plays"]
        posterior_rate = (arrivals + _PRIOR_ARRIVALS) / (
            plays + _PRIOR_ARRIVALS / prior_rate
        )
        return coalesce(posterior_rate, (arrivals + 0.5) / (plays + _PRIOR_PLAYS))

    rate = aggregate(stats_by_depth, lit(None).cast("double"), update_rate)
    return joined.groupBy(*candidates.columns).agg(rate.alias("rate"))
