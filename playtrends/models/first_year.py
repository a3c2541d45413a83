"""Forecast a new track's first-year plays from its first days or weeks.

A full year of history is not required. Older tracks provide growth factors between consecutive
lifecycle stages, and chaining them gives the typical curve, as in the chain-ladder method for
insurance claims. A new track is assumed to follow that curve from its current baseline. Prediction
intervals are calibrated by backtesting the same forecast on each track's own history.
"""

from __future__ import annotations

from datetime import date
from itertools import accumulate
from operator import mul
from statistics import NormalDist

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    ceil,
    col,
    collect_list,
    count,
    date_sub,
    datediff,
    exp,
    explode,
    floor,
    greatest,
    least,
    lit,
    log,
    log1p,
    map_from_entries,
    percentile_approx,
    pmod,
    sequence,
    sqrt,
    struct,
    try_divide,
    try_element_at,
    when,
    xxhash64,
    zeroifnull,
)

from playtrends.operators.ages import AGE_COLUMN, FIRST_YEAR_AGES
from playtrends.operators.joins import join_lookup
from playtrends.operators.partitions import scan_partition_range
from playtrends.plans.lifecycle import count_streams_by_age
from playtrends.session import checkpointed

# The baseline window covers the latter half of a track's lifetime, but at least this many days.
_BASE_DAYS = 14
# Added to counts to avoid log(0) for periods with no plays.
_PSEUDOCOUNT = 0.5
# Typical daily plays multiplied by log age to the power of 0, 1 and 2, summed over days.
_MOMENTS = ("typical", "log_age", "log_age_squared")


def forecast_first_year(
    plays_df: DataFrame,
    first_dates_df: DataFrame,
    report_date: date,
    *,
    horizon_days: int = len(FIRST_YEAR_AGES),
    coverage: float = 0.8,
) -> DataFrame:
    """Forecast each new track's plays over its first ``horizon_days``, with a prediction interval.

    A track is new if it is younger than the horizon and has at least one day of plays. All plays
    up to ``report_date`` are used. A date whose partition has no plays is treated as missing data
    rather than zero, and is forecast like a future date. ``coverage`` is the target fraction of
    tracks whose actual total falls within the interval. Shorter histories give wider intervals.
    """
    stages_df = checkpointed(
        _aggregate_observed_stages(plays_df, first_dates_df, report_date)
    )
    curve = fit_typical_curve(stages_df)
    stages_df = stages_df.withColumns(_moments(col("stage"), col("days"), curve))
    lower_error, upper_error = _estimate_error_bounds(stages_df, coverage)

    ages_df = plays_df.sparkSession.range(horizon_days, numPartitions=1)
    horizon_totals = ages_df.agg(
        *map(F.sum, _moments(_age_to_stage(col("id")), lit(1), curve).values())
    ).first()
    new_track_stages_df = stages_df.filter(
        datediff(lit(report_date), "first_stream_date") + 1 < horizon_days
    )
    tracks_df = new_track_stages_df.groupBy(
        "isrc", "first_stream_date", "streams_to_date"
    ).agg(
        F.sum("days").alias("days_observed"),
        *_period_aggregates("base", _is_baseline_stage(col("last_stage"))),
        *(
            (total - F.sum(name)).alias(f"later_{name}")
            for name, total in zip(_MOMENTS, horizon_totals)
        ),
    )
    streams_to_date = col("streams_to_date")
    expected_remaining = _expected_plays()
    return tracks_df.select(
        "isrc",
        "first_stream_date",
        "days_observed",
        "streams_to_date",
        (streams_to_date + expected_remaining).alias("projected_streams"),
        floor(streams_to_date + expected_remaining * exp(lower_error)).alias(
            "projected_low"
        ),
        ceil(streams_to_date + expected_remaining * exp(upper_error)).alias(
            "projected_high"
        ),
    )


def fit_typical_curve(stages_df: DataFrame) -> list[float]:
    """Estimate daily plays per stage relative to the first day. Missing growth factors are 1."""
    next_stage_window = Window.partitionBy("isrc").orderBy("stage").rangeBetween(1, 1)
    pairs_df = stages_df.withColumns(
        {f"next_{c}": F.sum(c).over(next_stage_window) for c in ("streams", "days")}
    )
    pair_streams = col("streams") + col("next_streams")
    # Divide by the square root of the play count so a single hit track cannot dominate the curve.
    weight = 1 / sqrt(pair_streams) / (col("days") + col("next_days"))
    weighted_next, weighted_current = (
        F.sum(weight * col(other_days_col) * col(streams_col))
        + avg(weight * col(other_days_col)) * _PSEUDOCOUNT
        for streams_col, other_days_col in (
            ("next_streams", "days"),
            ("streams", "next_days"),
        )
    )
    factor_by_stage = dict(
        pairs_df.filter(pair_streams > 0)
        .groupBy("stage")
        .agg(weighted_next / weighted_current)
        .collect()
    )
    growth_factors = (
        factor_by_stage.get(stage, 1.0) for stage in range(6 + FIRST_YEAR_AGES[-1] // 7)
    )
    return list(accumulate(growth_factors, mul, initial=1.0))


def _age_to_stage(age: Column) -> Column:
    """Bucket an age into a lifecycle stage: daily for the first seven days, then weekly."""
    return least(age, 6 + floor(age / 7))


def _stage_midpoint_age(stage: Column) -> Column:
    return greatest(stage, 7 * (stage - 6) + 3)


def _aggregate_observed_stages(
    plays_df: DataFrame, first_dates_df: DataFrame, end_date: date
) -> DataFrame:
    """Count the observed ``days`` and their plays per stage, for each track with any plays."""
    history_df = scan_partition_range(plays_df, None, end_date)
    observed_dates_df = checkpointed(
        history_df.select(col("partition_date").alias("stream_date")).distinct()
    )
    daily_df = count_streams_by_age(
        scan_partition_range(history_df, None, end_date, "stream_date"), first_dates_df
    )
    daily_df = join_lookup(
        daily_df,
        observed_dates_df.withColumn("seen", lit(True)),
        ["stream_date"],
        "left",
    )
    track_keys = ("isrc", "first_stream_date")
    stage = _age_to_stage(col(AGE_COLUMN)).alias("stage")
    stage_counts_df = (
        daily_df.repartition("isrc")
        .groupBy(*track_keys, stage)
        .agg(
            F.sum("streams").alias("all"),
            F.sum(when(daily_df.seen, daily_df.streams)).alias("streams"),
        )
    )
    tracks_df = stage_counts_df.groupBy(*track_keys).agg(
        F.sum("all").alias("streams_to_date"),
        map_from_entries(collect_list(struct("stage", "streams"))).alias("by_stage"),
    )

    date_ages_df = observed_dates_df.withColumn(
        AGE_COLUMN, explode(sequence(lit(0), lit(FIRST_YEAR_AGES[-1])))
    )
    first_stream_date = date_sub("stream_date", AGE_COLUMN).alias("first_stream_date")
    cohort_window = Window.partitionBy("first_stream_date")
    stage_bounds = {"first_stage": F.min("stage"), "last_stage": F.max("stage")}
    calendar_df = date_ages_df.groupBy(first_stream_date, stage).agg(
        count("*").alias("days")
    )
    calendar_df = calendar_df.withColumns(
        {name: bound.over(cohort_window) for name, bound in stage_bounds.items()}
    )
    stages_df = join_lookup(tracks_df, calendar_df, ["first_stream_date"])
    stage_streams = zeroifnull(try_element_at("by_stage", "stage"))
    return stages_df.withColumn("streams", stage_streams).drop("by_stage")


def _moments(stage: Column, days: Column, curve: list[float]) -> dict[str, Column]:
    typical_streams = lit(curve)[stage] * days
    log_age = log1p(_stage_midpoint_age(stage))
    return {
        name: typical_streams * log_age**power for power, name in enumerate(_MOMENTS)
    }


def _is_baseline_stage(cutoff_stage: Column) -> Column:
    """Return whether a stage is in the baseline window that ends at ``cutoff_stage``."""
    age = _stage_midpoint_age(col("stage"))
    cutoff_age = _stage_midpoint_age(cutoff_stage)
    return (age <= cutoff_age) & (
        (2 * age >= cutoff_age) | (cutoff_age - age < _BASE_DAYS)
    )


def _period_aggregates(prefix: str, condition: Column) -> list[Column]:
    """Return sums of the actual plays and the moments over stages matching ``condition``."""
    return [
        F.sum(when(condition, col(c))).alias(f"{prefix}_{c}")
        for c in ("streams", *_MOMENTS)
    ]


def _expected_plays() -> Column:
    """Estimate forecast-period plays by scaling the typical curve to the track's baseline."""
    return (
        (col("base_streams") + _PSEUDOCOUNT)
        * col("later_typical")
        / col("base_typical")
    )


def _sampling_variance() -> Column:
    """Return the log-error variance due to sampling noise in small play counts."""
    return 1 / (col("base_streams") + 1) + 1 / (_expected_plays() + 1)


def _log_age_distance() -> Column:
    """Return the weighted RMS distance of the forecast days from the baseline, in log age.

    Log age is used because older tracks change more slowly.
    """
    base_mean = col("base_log_age") / col("base_typical")
    mean, mean_square = (
        col(f"later_{name}") / col("later_typical") for name in _MOMENTS[1:]
    )
    return sqrt(F.abs(mean_square - 2 * base_mean * mean + base_mean**2))


def _estimate_error_bounds(stages_df: DataFrame, coverage: float) -> list[Column]:
    """Estimate lower and upper log-error bounds by backtesting on observed stages."""
    num_cutoffs = greatest(col("last_stage") - col("first_stage"), lit(1))
    cutoff_stage = col("first_stage") + pmod(xxhash64("isrc"), num_cutoffs)
    stage = col("stage")
    periods_df = stages_df.groupBy("isrc").agg(
        bool_or((stage <= cutoff_stage) & (col("streams") > 0)).alias("played"),
        *_period_aggregates("base", _is_baseline_stage(cutoff_stage)),
        *_period_aggregates("later", stage > cutoff_stage),
    )
    backtest_df = checkpointed(periods_df.filter("played AND later_typical > 0"))
    log_error = log((col("later_streams") + _PSEUDOCOUNT) / _expected_plays())

    # Error variance in excess of sampling noise grows linearly with the log-age distance.
    weight = 1 / (_sampling_variance() + 0.1) ** 2
    variance_slope = try_divide(
        F.sum(weight * (log_error**2 - _sampling_variance())),
        F.sum(weight * _log_age_distance()),
    )
    stddev = sqrt(
        _sampling_variance()
        + max(backtest_df.agg(variance_slope).first()[0] or 0.0, 0.0)
        * _log_age_distance()
    )

    probabilities = [(1 - coverage) / 2, (1 + coverage) / 2]
    quantiles = backtest_df.agg(
        percentile_approx(log_error / stddev, probabilities)
    ).first()[0]
    lower, upper = quantiles or map(NormalDist().inv_cdf, probabilities)
    return [min(lower, 0.0) * stddev, max(upper, 0.0) * stddev]
