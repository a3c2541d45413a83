"""Play, source and market metrics over a track's first year.

Plays are aggregated first. Subsequent window functions run over one track's ages or one week's
tiers, so window partition size is bounded regardless of the number of plays.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    col,
    count,
    count_distinct,
    count_if,
    covar_pop,
    desc,
    floor,
    log,
    log1p,
    rank,
    row_number,
    var_pop,
    when,
)

from playtrends.functions.dates import age_in_weeks
from playtrends.functions.listening import classify_source, is_lean_forward
from playtrends.operators.ages import AGE_COLUMN, FIRST_YEAR_AGES, join_first_year
from playtrends.operators.ranking import join_tiers, rank_tiers
from playtrends.operators.rows import count_plays, filter_not_null
from playtrends.session import checkpointed


def count_streams_by_age(
    plays: DataFrame,
    first_dates: DataFrame,
    *keys: str | Column,
    ages: range = FIRST_YEAR_AGES,
) -> DataFrame:
    """Count ``streams`` by track, age in days and any additional grouping ``keys``."""
    return join_first_year(
        count_plays(plays, "isrc", "stream_date", *keys), first_dates, ages
    )


def compute_first_year_curves(plays: DataFrame, first_dates: DataFrame) -> DataFrame:
    """Compute daily, trailing seven-day and cumulative plays by age, and flag each track's peak day."""
    age_window = Window.partitionBy("isrc").orderBy(AGE_COLUMN)
    peak_window = Window.partitionBy("isrc").orderBy(desc("streams"), AGE_COLUMN)
    return count_streams_by_age(plays, first_dates).select(
        "isrc",
        AGE_COLUMN,
        "streams",
        F.sum("streams").over(age_window.rangeBetween(-6, 0)).alias("streams_7d"),
        F.sum("streams").over(age_window).alias("streams_to_date"),
        (row_number().over(peak_window) == 1).alias("is_peak"),
    )


def compute_release_benchmarks(plays: DataFrame, first_dates: DataFrame) -> DataFrame:
    """Benchmark each track's weekly plays against all tracks at the same age in weeks."""
    weekly = checkpointed(
        count_streams_by_age(plays, first_dates)
        .groupBy("isrc", age_in_weeks().alias("life_week"))
        .agg(F.sum("streams").alias("streams"))
    )
    week_window = Window.partitionBy("life_week")
    tiers = rank_tiers(weekly, ["life_week"], {"rank": "streams"}).withColumn(
        "peers", F.sum("entries").over(week_window)
    )
    # A tier spans the positions from its rank to `last_position` among its week's sorted tracks.
    peer_count = col("peers")
    last_position = col("rank") + col("entries") - 1

    def get_streams_at(position: Column) -> Column:
        tier_streams = when(
            position.between(col("rank"), last_position), col("streams")
        )
        return F.max(tier_streams).over(week_window)

    midpoint = (peer_count + 1) / 2
    tier_stats = tiers.withColumns(
        {
            "peer_median": (
                get_streams_at(floor(midpoint)) + get_streams_at(ceil(midpoint))
            )
            / 2,
            "share_below": (peer_count - last_position) / peer_count,
        }
    )
    benchmarks = join_tiers(weekly, tier_stats.drop("rank"), ["life_week"], ["streams"])
    return benchmarks.withColumn("times_median", col("streams") / col("peer_median"))


def compute_source_mix_by_age(plays: DataFrame, first_dates: DataFrame) -> DataFrame:
    """Compute each source's share of plays and its lean-forward rate, by age in weeks and country."""
    group_keys = ["life_week", "user_country_code", "stream_source"]
    daily = (
        plays.withColumn("stream_source", classify_source())
        .groupBy("isrc", "stream_date", *group_keys[1:])
        .agg(count("*").alias("streams"), count_if(is_lean_forward()).alias("chosen"))
    )
    with_age = join_first_year(daily, first_dates, FIRST_YEAR_AGES).withColumn(
        "life_week", age_in_weeks()
    )
    totals = with_age.groupBy(*group_keys).agg(
        F.sum("streams").alias("streams"),
        F.sum("chosen").alias("chosen"),
        count_distinct("isrc").alias("tracks"),
    )
    total_streams = F.sum("streams").over(
        Window.partitionBy("life_week", "user_country_code")
    )
    return totals.select(
        *group_keys,
        "streams",
        "tracks",
        (col("streams") / total_streams).alias("source_share"),
        (col("chosen") / col("streams")).alias("lean_forward_share"),
    )


def compute_market_spread(plays: DataFrame, first_dates: DataFrame) -> DataFrame:
    """Compute, per country, each track's age at its first play and on reaching half of its plays."""
    country_column = "user_country_code"
    daily = count_streams_by_age(
        filter_not_null(plays, country_column), first_dates, country_column
    )
    age_window = Window.partitionBy("isrc", country_column).orderBy(AGE_COLUMN)
    unbounded_window = age_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    reached_half = 2 * F.sum("streams").over(age_window) >= F.sum("streams").over(
        unbounded_window
    )
    markets = (
        daily.repartition("isrc")
        .withColumn("half_age", when(reached_half, col(AGE_COLUMN)))
        .groupBy("isrc", country_column)
        .agg(
            F.sum("streams").alias("streams"),
            F.min(AGE_COLUMN).alias("first_age"),
            F.min("half_age").alias("half_age"),
        )
    )
    track_window = Window.partitionBy("isrc")
    return markets.select(
        "isrc",
        country_column,
        "streams",
        (col("streams") / F.sum("streams").over(track_window)).alias("country_share"),
        "first_age",
        "half_age",
        rank()
        .over(track_window.orderBy("first_age"))
        .cast("long")
        .alias("arrival_rank"),
    )


def fit_decay_curves(
    plays: DataFrame, first_dates: DataFrame, min_points: int = 7
) -> DataFrame:
    """Fit ``ln(streams) = intercept + slope * ln(1 + age)`` per track; a negative slope means decay."""
    x, y = log1p(AGE_COLUMN), log("streams")
    moments = (
        count_streams_by_age(plays, first_dates)
        .groupBy("isrc")
        .agg(
            count("*").alias("points"),
            (F.min("streams") < F.max("streams")).alias("varies"),
            avg(x).alias("mean_x"),
            avg(y).alias("mean_y"),
            var_pop(x).alias("var_x"),
            var_pop(y).alias("var_y"),
            covar_pop(x, y).alias("covariance"),
        )
    )
    has_variance = col("varies")
    covariance = col("covariance")
    slope = when(has_variance, covariance / col("var_x")).otherwise(0.0)
    return moments.filter(col("points") >= min_points).select(
        "isrc",
        "points",
        slope.alias("slope"),
        (col("mean_y") - slope * col("mean_x")).alias("intercept"),
        when(has_variance, slope * covariance / col("var_y")).alias("r_squared"),
    )
