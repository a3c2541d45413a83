"""Approximate aggregations using bounded-size sketches, for when exact counts are too expensive."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    least,
    lit,
    percentile_approx,
    posexplode,
    sort_array,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union,
    unix_date,
)

from playtrends.functions.listening import classify_source
from playtrends.functions.sketches import (
    SKETCH_PRECISION,
    listener_hash,
    listener_sketch,
)
from playtrends.operators.ages import AGE_COLUMN, summarise_first_year
from playtrends.operators.listeners import (
    LISTENER_COUNTS,
    TRACK_DAY_KEYS,
    estimated_listener_reach,
)
from playtrends.operators.rows import count_plays, filter_not_null
from playtrends.plans.lifecycle import count_streams_by_age
from playtrends.sources.schemas import BINARY, DATE, STRING, columns

LISTENER_SKETCH_SCHEMA = columns(isrc=STRING, stream_date=DATE, audience=BINARY)

# Capped because every track pair is output and the sketches (up to 256 KB each) are broadcast.
MAX_COMPARED_TRACKS = 1000


def approx_archive_listeners(plays: DataFrame, first_dates: DataFrame) -> DataFrame:
    """Build the first-year archive rows with exact play counts and approximate listener counts."""
    classified = plays.withColumn("stream_source", classify_source())
    return summarise_first_year(
        classified, first_dates, estimated_listener_reach
    ).select(
        *TRACK_DAY_KEYS,
        "user_country_code",
        "stream_source",
        AGE_COLUMN,
        "stream_count",
        *LISTENER_COUNTS,
    )


def build_daily_listener_sketches(plays: DataFrame) -> DataFrame:
    """Build one listener sketch per track and day. Unlike distinct counts, sketches are mergeable."""
    valid_plays = filter_not_null(plays, *TRACK_DAY_KEYS, "user_id")
    return valid_plays.groupBy(*TRACK_DAY_KEYS).agg(listener_sketch().alias("audience"))


def approx_rolling_reach(
    sketches: DataFrame, window_days: Sequence[int] = (1, 7, 28)
) -> DataFrame:
    """Estimate listeners per trailing window from ``build_daily_listener_sketches`` output alone."""
    date_window = Window.partitionBy("isrc").orderBy(unix_date("stream_date"))
    reach_columns = {
        f"listeners_{days}d": hll_sketch_estimate(
            hll_union_agg("audience").over(date_window.rangeBetween(1 - days, 0))
        )
        for days in window_days
    }
    return sketches.withColumns(reach_columns).drop("audience")


def approx_top_tracks(plays: DataFrame, share: float = 0.005) -> DataFrame:
    """Return all tracks with at least ``share`` of a country's plays, and none below half of that.

    Shuffles only one frequent-items sketch per task and country instead of a count per track.
    """
    # The sketch error is at most 3.5 / max_tracked of all plays, under a quarter of `share`.
    # A threshold halfway between the two bounds therefore satisfies both.
    max_tracked = math.ceil(16 / share)
    top_k = math.ceil(2 / share)
    countries = (
        filter_not_null(plays, "isrc", "user_country_code")
        .groupBy("user_country_code")
        .agg(
            expr(f"approx_top_k(isrc, {top_k}, {max_tracked})").alias("leaders"),
            count("*").alias("country_streams"),
        )
    )
    top_tracks = countries.select(
        "user_country_code",
        inline("leaders").alias("isrc", "streams"),
        "country_streams",
    )
    return top_tracks.filter(col("streams") >= 0.75 * share * col("country_streams"))


def approx_age_quantiles(
    plays: DataFrame, first_dates: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Estimate quantiles of daily plays per track at each age, with at most 0.01% rank error."""
    quantiles = percentile_approx(
        "streams", [percentile / 100 for percentile in percentiles], 10_000
    )
    return (
        count_streams_by_age(plays, first_dates)
        .groupBy(AGE_COLUMN)
        .agg(
            count("*").alias("tracks"),
            *(
                quantiles[i].alias(f"streams_p{percentile}")
                for i, percentile in enumerate(percentiles)
            ),
        )
    )


def approx_audience_overlap(plays: DataFrame, top_n: int = 200) -> DataFrame:
    """Estimate the Jaccard similarity of listeners for each pair of the most played tracks.

    Each track's listeners are aggregated into one theta sketch, so only ``top_n`` sketches are
    paired, avoiding a self-join on listener.
    """
    if top_n > MAX_COMPARED_TRACKS:
        raise ValueError(
            f"At most {MAX_COMPARED_TRACKS} tracks can be compared pairwise"
        )
    valid_plays = filter_not_null(plays, "isrc", "user_id")
    top_tracks = (
        count_plays(valid_plays, "isrc").orderBy(desc("streams"), "isrc").limit(top_n)
    )
    sketches = (
        valid_plays.join(broadcast(top_tracks), "isrc", "left_semi")
        .groupBy("isrc")
        .agg(theta_sketch_agg(listener_hash(), SKETCH_PRECISION))
    )
    sorted_isrcs = top_tracks.agg(sort_array(collect_list("isrc")).alias("tracks"))
    pairs = (
        sorted_isrcs.select("tracks", posexplode("tracks").alias("index", "isrc_a"))
        .select(
            "isrc_a",
            explode(F.slice("tracks", col("index") + 2, top_n)).alias("isrc_b"),
        )
        # The pairs are small but CPU-intensive; repartition so AQE does not leave them in one task.
        .repartition(
            plays.sparkSession.sparkContext.defaultParallelism, "isrc_a", "isrc_b"
        )
        .join(broadcast(sketches.toDF("isrc_a", "audience_a")), "isrc_a")
        .join(broadcast(sketches.toDF("isrc_b", "audience_b")), "isrc_b")
    )
    intersection_size = theta_sketch_estimate(
        theta_intersection("audience_a", "audience_b")
    )
    union_size = theta_sketch_estimate(
        theta_union("audience_a", "audience_b", SKETCH_PRECISION)
    )
    return pairs.select(
        "isrc_a",
        "isrc_b",
        least(intersection_size / union_size, lit(1.0)).alias("overlap"),
    )
