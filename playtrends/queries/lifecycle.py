"""Track lifecycle and audience growth queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playtrends.plans import audience, families, lifecycle
from playtrends.plans.archive import first_dates
from playtrends.sources.inputs import Inputs


def first_year_curves(spark: SparkSession, folder: str) -> DataFrame:
    """Compute daily, rolling and cumulative plays over each track's first year."""
    return lifecycle.compute_first_year_curves(
        *_load_plays_and_first_dates(spark, folder)
    )


def release_benchmarks(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark each track's weekly plays against all tracks at the same age in weeks."""
    return lifecycle.compute_release_benchmarks(
        *_load_plays_and_first_dates(spark, folder)
    )


def source_mix_by_age(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the source mix and lean-forward share by country and track age in weeks."""
    return lifecycle.compute_source_mix_by_age(
        *_load_plays_and_first_dates(spark, folder)
    )


def market_spread(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the order and speed of each track's spread across countries."""
    return lifecycle.compute_market_spread(*_load_plays_and_first_dates(spark, folder))


def decay_curve_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Fit a power law to each track's daily plays to distinguish decay from growth."""
    return lifecycle.fit_decay_curves(*_load_plays_and_first_dates(spark, folder))


def cumulative_listeners(spark: SparkSession, folder: str) -> DataFrame:
    """Count new, returning and cumulative listeners for each day of a track's first year."""
    return audience.compute_cumulative_listeners(
        *_load_plays_and_first_dates(spark, folder)
    )


def listener_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each track's listener retention by weekly cohort."""
    return audience.compute_listener_retention(
        *_load_plays_and_first_dates(spark, folder)
    )


def playlist_to_collection(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each track's listener conversion from playlist discovery to collection plays."""
    return audience.compute_playlist_conversion(Inputs(spark, folder).plays)


def playlist_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Compare a track's plays before and after it first appears on each playlist."""
    return audience.compute_playlist_impact(Inputs(spark, folder).plays)


def recording_families(spark: SparkSession, folder: str) -> DataFrame:
    """Group tracks into connected components by shared song IDs, counting each play once."""
    inputs = Inputs(spark, folder)
    return families.build_recording_families(inputs.track_resource, inputs.plays)


def _load_plays_and_first_dates(
    spark: SparkSession, folder: str
) -> tuple[DataFrame, DataFrame]:
    inputs = Inputs(spark, folder)
    return inputs.plays, first_dates(inputs)
