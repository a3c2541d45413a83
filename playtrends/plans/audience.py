"""Exact listener acquisition and retention metrics per track.

Listener-level operations always partition by both track and listener, which avoids skew by
spreading a popular track's listeners across all tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bit_or,
    col,
    count,
    count_if,
    datediff,
    explode,
    expr,
    lit,
    sequence,
    unix_date,
    when,
    zeroifnull,
)

from playtrends.functions.dates import age_in_weeks
from playtrends.functions.listening import OTHERS_PLAYLIST
from playtrends.functions.scores import ratio
from playtrends.operators.ages import AGE_COLUMN, get_first_year_listens
from playtrends.operators.joins import join_lookup
from playtrends.operators.rows import count_plays, filter_not_null
from playtrends.session import checkpointed


def compute_cumulative_listeners(plays: DataFrame, first_dates: DataFrame) -> DataFrame:
    """Count new, returning and cumulative listeners for each day of a track's first year."""
    listener_days = (
        get_first_year_listens(plays, first_dates)
        .select("isrc", "user_id", AGE_COLUMN)
        .distinct()
    )
    first_listen_age = F.min(AGE_COLUMN).over(Window.partitionBy("isrc", "user_id"))
    daily_counts = (
        listener_days.withColumn("is_new", col(AGE_COLUMN) == first_listen_age)
        .groupBy("isrc", AGE_COLUMN)
        .agg(
            count("*").alias("listeners"),
            count_if("is_new").alias("new_listeners"),
            count_if(~col("is_new")).alias("returning_listeners"),
        )
    )
    age_window = Window.partitionBy("isrc").orderBy(AGE_COLUMN)
    return daily_counts.withColumn(
        "listeners_to_date", F.sum("new_listeners").over(age_window)
    )


def compute_listener_retention(plays: DataFrame, first_dates: DataFrame) -> DataFrame:
    """Compute weekly retention, with cohorts defined by track age in weeks at first listen."""
    # The first year spans 53 weeks, so a bitmask of a listener's active weeks fits in one long.
    week_bit = expr("shiftleft(1L, int(life_week))")
    listener_activity = (
        get_first_year_listens(plays, first_dates)
        .withColumn("life_week", age_in_weeks())
        .groupBy("isrc", "user_id")
        .agg(
            F.min("life_week").alias("cohort_week"),
            F.max("life_week").alias("last_week"),
            bit_or(week_bit).alias("weeks"),
        )
    )
    week_offset = explode(sequence(lit(0), col("last_week") - col("cohort_week")))
    active_counts = (
        listener_activity.withColumn("weeks_later", week_offset)
        .filter(expr("bit_get(weeks, int(cohort_week + weeks_later)) = 1"))
        .groupBy("isrc", "cohort_week", "weeks_later")
        .agg(count("*").alias("active_listeners"))
    )
    # The whole cohort is active in its first week, so the maximum equals the cohort size.
    cohort_size = F.max("active_listeners").over(
        Window.partitionBy("isrc", "cohort_week")
    )
    return active_counts.withColumn("cohort_size", cohort_size).select(
        "isrc",
        "cohort_week",
        "weeks_later",
        "cohort_size",
        "active_listeners",
        ratio("active_listeners", "cohort_size").alias("retention"),
    )


def compute_playlist_conversion(plays: DataFrame, within_days: int = 14) -> DataFrame:
    """Compute playlist-to-collection conversion per track.

    A listener converts if their first collection play is 1 to ``within_days`` days after their
    first playlist play.
    """
    source = col("stream_source")

    def get_first_play_date(source_name: str) -> Column:
        return F.min(when(source == source_name, col("stream_date")))

    eligible_plays = filter_not_null(plays, "isrc", "user_id", "stream_date").filter(
        source.isin(OTHERS_PLAYLIST, "collection")
    )
    listeners = eligible_plays.groupBy("isrc", "user_id").agg(
        get_first_play_date(OTHERS_PLAYLIST).alias("met"),
        get_first_play_date("collection").alias("collected"),
    )
    lag_days = datediff("collected", "met")
    playlist_first_listeners = listeners.filter(
        col("collected").isNull() | (lag_days > 0)
    )
    days_to_convert = when(lag_days <= within_days, lag_days)
    return playlist_first_listeners.groupBy("isrc").agg(
        count("*").alias("introduced"),
        count(days_to_convert).alias("converted"),
        (count(days_to_convert) / count("*")).alias("conversion_rate"),
        avg(days_to_convert).alias("mean_days"),
    )


def compute_playlist_impact(plays: DataFrame) -> DataFrame:
    """Compare a track's plays in the week before and after its first play on each playlist.

    The week after includes the day of that first play.
    """
    is_playlist_play = (col("stream_source") == OTHERS_PLAYLIST) & (
        col("source_uri") != ""
    )
    valid_plays = filter_not_null(plays, "isrc")
    placement_keys = ("source_uri", "isrc")
    first_seen = F.min("partition_date").over(Window.partitionBy(*placement_keys))
    placements = checkpointed(
        count_plays(
            valid_plays.filter(is_playlist_play), *placement_keys, "partition_date"
        )
        .withColumn("first_seen", first_seen)
        .filter(datediff("partition_date", "first_seen") < 7)
        .groupBy(*placement_keys, "first_seen")
        .agg(F.sum("streams").alias("playlist_streams"))
    )
    date_window = Window.partitionBy("isrc").orderBy(unix_date("partition_date"))
    rolling_sums = count_plays(valid_plays, "isrc", "partition_date").select(
        "isrc",
        col("partition_date").alias("first_seen"),
        zeroifnull(F.sum("streams").over(date_window.rangeBetween(-7, -1))).alias(
            "streams_before"
        ),
        F.sum("streams").over(date_window.rangeBetween(0, 6)).alias("streams_after"),
    )
    # The join key can be skewed: a popular track may be added to many playlists on release day.
    joined = join_lookup(placements, rolling_sums, ["isrc", "first_seen"])
    return joined.select(
        *placement_keys,
        "first_seen",
        "streams_before",
        "streams_after",
        "playlist_streams",
        ratio("streams_after", "streams_before").alias("lift"),
    )
