"""Forecasting, classification and clustering queries."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from playtrends.models import first_year, launches, next_week, spread
from playtrends.models.engagement import EngagementModel, count_plays_by_style
from playtrends.operators.partitions import scan_partition_range
from playtrends.plans.archive import first_dates
from playtrends.queries.defaults import (
    FIRST_OBSERVED_DAY,
    LAST_OBSERVED_DAY,
    REPORT_DATE,
)
from playtrends.sources.inputs import Inputs


def next_week_forecast(
    spark: SparkSession, folder: str, *, day: date = REPORT_DATE
) -> DataFrame:
    """Return each active track's predicted and actual plays for the week after a report date."""
    inputs = Inputs(spark, folder)
    features = next_week.build_weekly_features(inputs.plays, inputs.track_history, day)
    predictions = next_week.with_actual_streams(
        next_week.forecast_next_week(features), inputs.plays, day
    )
    return predictions.select(
        "isrc", "streams_tw", "actual_streams", "predicted_streams"
    )


def breakout_classifier(
    spark: SparkSession, folder: str, *, day: date = REPORT_DATE
) -> DataFrame:
    """Return each track's probability of 50% growth in the week after ``day``, and the outcome."""
    inputs = Inputs(spark, folder)
    features = next_week.build_weekly_features(inputs.plays, inputs.track_history, day)
    predictions = next_week.with_actual_streams(
        next_week.predict_breakouts(features), inputs.plays, day
    )
    is_breakout = next_week.is_breakout("actual_streams").alias("broke_out")
    return predictions.select("isrc", "streams_tw", is_breakout, "probability")


def engagement_style_model(
    spark: SparkSession, folder: str, *, day: date = REPORT_DATE
) -> DataFrame:
    """Train on plays up to ``day`` and predict later engagement style per listener and source."""
    plays = Inputs(spark, folder).plays
    model = EngagementModel.fit(scan_partition_range(plays, None, day))
    return model.predict(
        count_plays_by_style(scan_partition_range(plays, day + timedelta(days=1)))
    )


def similar_releases(
    spark: SparkSession,
    folder: str,
    *,
    observed_from: date = FIRST_OBSERVED_DAY,
    observed_to: date = LAST_OBSERVED_DAY,
    num_neighbours: int = 5,
) -> DataFrame:
    """Find each new release's nearest neighbours by four-week launch curve."""
    curves = _build_launch_curves(Inputs(spark, folder), observed_from, observed_to)
    return launches.find_similar_releases(curves, num_neighbours)


def release_curve_clusters(
    spark: SparkSession,
    folder: str,
    *,
    observed_from: date = FIRST_OBSERVED_DAY,
    observed_to: date = LAST_OBSERVED_DAY,
    num_clusters: int = 4,
) -> DataFrame:
    """Cluster releases by the shape of their four-week launch curves."""
    curves = _build_launch_curves(Inputs(spark, folder), observed_from, observed_to)
    return launches.cluster_release_curves(curves, num_clusters)


def first_year_forecast(
    spark: SparkSession, folder: str, *, day: date = LAST_OBSERVED_DAY
) -> DataFrame:
    """Forecast each new track's first-year plays, with an 80% prediction interval."""
    inputs = Inputs(spark, folder)
    return first_year.forecast_first_year(inputs.plays, first_dates(inputs), day)


def panel_first_year_forecast(
    spark: SparkSession, folder: str, *, day: date = LAST_OBSERVED_DAY
) -> DataFrame:
    """Forecast first-year plays for the listener panel, whose history covers full first years."""
    inputs = Inputs(spark, folder)
    return first_year.forecast_first_year(
        _get_panel_plays(inputs), first_dates(inputs), day
    )


def leading_markets(
    spark: SparkSession, folder: str, *, day: date = REPORT_DATE
) -> DataFrame:
    """Predict the next markets for each rising track, with their typical lead times."""
    return spread.predict_next_markets(
        spread.aggregate_weekly_market_plays(Inputs(spark, folder).plays, day)
    )


def market_lead_times(
    spark: SparkSession, folder: str, *, day: date = REPORT_DATE
) -> DataFrame:
    """Compute how many days each country and region leads or lags the others in playing a track."""
    return spread.compute_market_lead_times(
        spread.aggregate_weekly_market_plays(Inputs(spark, folder).plays, day)
    )


def panel_leading_markets(
    spark: SparkSession, folder: str, *, day: date = REPORT_DATE
) -> DataFrame:
    """Compute ``leading_markets`` for the listener panel, which covers every track from release."""
    return spread.predict_next_markets(
        spread.aggregate_weekly_market_plays(
            _get_panel_plays(Inputs(spark, folder)), day
        )
    )


def _get_panel_plays(inputs: Inputs) -> DataFrame:
    """Return the listener panel's plays, using ``stream_date`` as the partition date."""
    return inputs.release_plays.withColumn(
        "partition_date", inputs.release_plays["stream_date"]
    )


def _build_launch_curves(
    inputs: Inputs, observed_from: date, observed_to: date
) -> DataFrame:
    """Build curves for releases whose first four weeks fall entirely in the observation window."""
    latest_release_date = observed_to - timedelta(days=launches.LAUNCH_AGES[-1])
    return launches.build_launch_curves(
        inputs.plays, first_dates(inputs), observed_from, latest_release_date
    )
