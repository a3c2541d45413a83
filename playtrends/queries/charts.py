"""Queries for artist, song and market charts, and for cross-chart analysis."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from playtrends.operators.periods import Periods
from playtrends.operators.ranking import ChartSize
from playtrends.plans import charts, velocity
from playtrends.plans.feeds import FEED_A
from playtrends.queries.defaults import REPORT_DATE
from playtrends.session import run_concurrently
from playtrends.sources.inputs import Inputs


def trending_artists(
    spark: SparkSession, folder: str, *, day: date = REPORT_DATE
) -> DataFrame:
    """Return the top artists per market, ranked and scored across all their tracks."""
    inputs = Inputs(spark, folder)
    return charts.build_artist_chart(
        inputs.plays, inputs.track_resource, inputs.artist_name, day
    )


def trending_songs(
    spark: SparkSession, folder: str, *, day: date = REPORT_DATE
) -> DataFrame:
    """Return the top songs per market, aggregating all versions of each song."""
    inputs = Inputs(spark, folder)
    return charts.build_song_chart(inputs.plays, inputs.track_resource, day)


def trending_combined_feeds(
    spark: SparkSession, folder: str, *, day: date = REPORT_DATE
) -> DataFrame:
    """Return the top tracks per market across both feeds, with feed B's share of their plays."""
    inputs = Inputs(spark, folder)
    return charts.build_combined_feed_chart(inputs.plays, inputs.plays_postal, day)


def trending_short_period(
    spark: SparkSession,
    folder: str,
    *,
    day: date = REPORT_DATE,
    days: int = 3,
    top_n: int = 20,
    rank_cap: int = 50,
) -> DataFrame:
    """Build an early trend chart comparing a short period with the same weekdays a week earlier."""
    plays = Inputs(spark, folder).plays
    return charts.build_track_chart(
        plays, day, Periods(length=days), ChartSize(top_n, rank_cap)
    )


def track_top_markets(
    spark: SparkSession, folder: str, *, day: date = REPORT_DATE, top_n: int = 5
) -> DataFrame:
    """Find the countries and regions where each track has its highest velocity scores."""
    inputs = Inputs(spark, folder)
    country_chart, region_chart = run_concurrently(
        spark,
        lambda: velocity.country_chart(FEED_A, inputs, day),
        lambda: velocity.build_region_chart(FEED_A, inputs, day),
    )
    return charts.find_top_markets_per_track(country_chart, region_chart, top_n)


def market_growth(
    spark: SparkSession, folder: str, *, day: date = REPORT_DATE
) -> DataFrame:
    """Compute week-over-week growth in plays for each country and region."""
    return charts.compute_market_growth(Inputs(spark, folder).plays, day)


def change_drivers(
    spark: SparkSession, folder: str, *, day: date = REPORT_DATE
) -> DataFrame:
    """Find the stream source contributing most to each track's weekly change, by country."""
    return charts.find_change_drivers(Inputs(spark, folder).plays, day)


def feed_rank_comparison(
    spark: SparkSession, folder: str, *, day: date = REPORT_DATE
) -> DataFrame:
    """Compare each track's weekly rank between the two feeds, by country."""
    inputs = Inputs(spark, folder)
    return charts.compare_feed_ranks(inputs.plays, inputs.plays_postal, day)


def chart_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Compute first and last chart dates, peak rank and consecutive-day runs by track and country."""
    return charts.compute_chart_runs(Inputs(spark, folder).plays)


def weekly_listener_reach(
    spark: SparkSession, folder: str, *, day: date = REPORT_DATE
) -> DataFrame:
    """Return exact distinct listener counts by track and market for this week, last week and their overlap."""
    return charts.compute_weekly_listener_reach(Inputs(spark, folder).plays, day)
