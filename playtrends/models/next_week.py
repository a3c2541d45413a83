"""Forecast each track's streams and breakout probability for the week after a report date.

Both models are trained on all earlier weeks whose next-week outcome is known. Plays and history
rows after the report date are excluded to prevent data leakage.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression, LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    expm1,
    greatest,
    lit,
    log,
    log1p,
    try_divide,
    try_element_at,
    when,
    zeroifnull,
)

from playtrends.functions.listening import OTHERS_PLAYLIST, is_lean_forward
from playtrends.operators.ages import get_first_stream_dates
from playtrends.operators.partitions import scan_partition_range
from playtrends.operators.periods import (
    with_weeks_back,
    count_observed_days,
    weekday_bitmask,
)
from playtrends.operators.rows import count_plays, filter_not_null, sum_streams_where
from playtrends.session import checkpointed

# Minimum week-over-week stream ratio that counts as a breakout.
BREAKOUT_GROWTH = 1.5

_LOOKBACK_WEEKS = 3
_RIDGE_PENALTY = 0.003


def build_weekly_features(
    plays: DataFrame, history: DataFrame, report_date: date
) -> DataFrame:
    """Build one feature row per track and week with plays, up to and including the report week.

    ``features`` describes the track as of the end of that week. ``streams_next`` is the following
    week's stream count, except where ``weeks_back`` is 0.

    Days with no plays at all are treated as unobserved. Neighbouring weeks are normalised to the
    number of observed days in the row's week. ``weight`` is the observed fraction of that week
    multiplied by the observed fraction of the next.
    """
    weekly = checkpointed(_aggregate_weekly_activity(plays, report_date))
    days_by_week = count_observed_days(weekly)
    window = Window.partitionBy("isrc").orderBy("weeks_back")

    def observed_days(*offsets: int) -> Column:
        return sum(
            zeroifnull(try_element_at(days_by_week, weekly.weeks_back + n))
            for n in offsets
        )

    def normalised_streams(*offsets: int) -> Column:
        total = zeroifnull(
            F.sum("streams_tw").over(window.rangeBetween(offsets[0], offsets[-1]))
        )
        per_week = try_divide(total * observed_days(0), observed_days(*offsets))
        return len(offsets) * coalesce(per_week, "streams_tw")

    adjacent_week_cols = {
        "streams_next": normalised_streams(-1),
        "streams_lw": normalised_streams(1),
        "streams_before": normalised_streams(*range(2, _LOOKBACK_WEEKS + 1)),
        "weight": observed_days(0) * observed_days(-1) / 7**2,
    }
    history_to_date = scan_partition_range(history, None, report_date, "stream_date")
    age = datediff(lit(report_date), "first_stream_date") - 7 * col("weeks_back")
    features_df = (
        weekly.withColumns(adjacent_week_cols)
        .join(get_first_stream_dates(history_to_date), "isrc", "left")
        .withColumn("age", when(age >= 0, age))
        .withColumn("features", array_to_vector(array(*_build_feature_columns())))
    )
    output_cols = (
        "isrc",
        "weeks_back",
        "streams_tw",
        "streams_next",
        "weight",
        "features",
    )
    return checkpointed(features_df.select(*output_cols))


def forecast_next_week(features_df: DataFrame) -> DataFrame:
    """Forecast ``predicted_streams`` for this week's tracks using ridge regression on log growth.

    Falls back to this week's stream count if there is no training data.
    """
    log_streams = log1p("streams_tw")
    train_df, scoring_df = _split(
        features_df.withColumn("label", log1p("streams_next") - log_streams)
    )
    prediction = col("streams_tw").cast("double")
    if not train_df.isEmpty():
        ridge = LinearRegression(
            regParam=_RIDGE_PENALTY, solver="normal", weightCol="weight"
        )
        scoring_df = ridge.fit(train_df).transform(scoring_df)
        prediction = greatest(expm1(log_streams + col("prediction")), lit(0.0))
    return scoring_df.select(
        "isrc", "streams_tw", prediction.alias("predicted_streams")
    )


def predict_breakouts(features_df: DataFrame, min_streams: int = 5) -> DataFrame:
    """Predict the breakout ``probability`` of this week's tracks using logistic regression.

    Tracks below ``min_streams`` are excluded because noise alone can produce 50% growth. Falls back
    to the smoothed base rate unless the training data contains both classes.
    """
    eligible = features_df.filter(col("streams_tw") >= min_streams)
    train_df, scoring_df = _split(
        eligible.withColumn("label", is_breakout("streams_next").cast("double"))
    )
    num_examples, num_breakouts = train_df.agg(
        count("*"), count_if(col("label") == 1)
    ).first()
    probability = lit((num_breakouts + 1) / (num_examples + 2))
    if 0 < num_breakouts < num_examples:
        # With so few features, Newton's method needs a tenth of the iterations of a gradient solver.
        logistic = GeneralizedLinearRegression(
            family="binomial", regParam=_RIDGE_PENALTY, tol=1e-3
        )
        scoring_df = logistic.setWeightCol("weight").fit(train_df).transform(scoring_df)
        probability = col("prediction")
    return scoring_df.select("isrc", "streams_tw", probability.alias("probability"))


def is_breakout(next_week_col: str) -> Column:
    """Return whether ``next_week_col`` is at least ``BREAKOUT_GROWTH`` times ``streams_tw``."""
    return col(next_week_col) >= BREAKOUT_GROWTH * col("streams_tw")


def with_actual_streams(
    predictions: DataFrame, plays: DataFrame, report_date: date
) -> DataFrame:
    """Add ``actual_streams`` for the week after ``report_date``, for model evaluation."""
    start_date = report_date + timedelta(days=1)
    end_date = report_date + timedelta(days=7)
    actuals = count_plays(scan_partition_range(plays, start_date, end_date), "isrc")
    joined = predictions.join(actuals, "isrc", "left")
    return joined.withColumn("actual_streams", zeroifnull("streams")).drop("streams")


def _split(features_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    return features_df.filter(col("weight") > 0), features_df.filter(
        col("weeks_back") == 0
    )


def _aggregate_weekly_activity(plays: DataFrame, report_date: date) -> DataFrame:
    valid_plays = with_weeks_back(filter_not_null(plays, "isrc"), report_date)
    valid_plays = valid_plays.withColumn("streams", lit(1))
    days_back = col("days_back")
    conditions = {
        "last_day": days_back % 7 == 0,
        "last_3_days": days_back % 7 < 3,
        "playlist": col("stream_source") == OTHERS_PLAYLIST,
        "collection": col("stream_source") == "collection",
        "chosen": is_lean_forward(),
    }
    return valid_plays.groupBy("isrc", "weeks_back").agg(
        count("*").alias("streams_tw"),
        approx_count_distinct("user_id", 0.1).alias("listeners"),
        weekday_bitmask(),
        *sum_streams_where(conditions),
    )


def _build_feature_columns() -> list[Column]:
    """Build volume, momentum, listening mix and age features.

    Volume interaction terms are included because momentum is more reliable at higher stream counts.
    """
    streams, age = col("streams_tw"), col("age")
    log_streams = log1p(streams)
    momentum = [
        log_streams - log1p("streams_lw"),
        log_streams - log1p(col("streams_before") / (_LOOKBACK_WEEKS - 1)),
        log((col("last_3_days") + 3) / 3) - log((streams + 7) / 7),
        log(col("last_day") + 1) - log((streams + 7) / 7),
    ]
    mix_ratios = [
        col(name) / streams
        for name in ("playlist", "collection", "chosen", "listeners")
    ]
    age_flags = [when(age < days, 1.0).otherwise(0.0) for days in (7, 14, 28, 365)]
    # Correct for the partial first week of a track released midweek.
    partial_week = when(age < 6, log(7 / (age + 1))).otherwise(0.0)
    # Volume features saturate to avoid extrapolating for hits beyond the training range.
    small, medium, large = (streams / (streams + midpoint) for midpoint in (2, 15, 100))
    interactions = [medium * feature for feature in (*momentum, *age_flags)]
    return [
        small,
        medium,
        large,
        *momentum,
        *mix_ratios,
        *age_flags,
        partial_week,
        *interactions,
    ]
