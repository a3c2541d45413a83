"""Approximate listener counts, quantiles and overlaps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playtrends.plans import estimates
from playtrends.plans.archive import first_dates
from playtrends.session import new_run_path
from playtrends.sources.inputs import Inputs
from playtrends.sources.tables import Table


def approx_archive_listeners(spark: SparkSession, folder: str) -> DataFrame:
    """Return the first-year archive with approximate listener counts."""
    inputs = Inputs(spark, folder)
    return estimates.approx_archive_listeners(inputs.plays, first_dates(inputs))


def approx_rolling_reach(
    spark: SparkSession, folder: str, *, target: str | None = None
) -> DataFrame:
    """Write a listener sketch per track and day, and estimate 1, 7 and 28-day reach from them."""
    path = f"{target or new_run_path(spark, 'audiences')}/daily_audiences"
    sketch_table = Table(spark, path, estimates.LISTENER_SKETCH_SCHEMA, "stream_date")
    sketch_table.replace(
        estimates.build_daily_listener_sketches(Inputs(spark, folder).plays)
    )
    return estimates.approx_rolling_reach(sketch_table.read())


def approx_top_tracks(
    spark: SparkSession, folder: str, *, min_share: float = 0.005
) -> DataFrame:
    """Find each country's heavy-hitter tracks by share of plays, with approximate counts."""
    return estimates.approx_top_tracks(Inputs(spark, folder).plays, min_share)


def approx_age_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute approximate quantiles of daily plays by track age in days."""
    inputs = Inputs(spark, folder)
    return estimates.approx_age_quantiles(inputs.plays, first_dates(inputs))


def approx_audience_overlap(
    spark: SparkSession, folder: str, *, top_n: int = 200
) -> DataFrame:
    """Estimate the audience overlap between the most played tracks."""
    return estimates.approx_audience_overlap(Inputs(spark, folder).plays, top_n)
