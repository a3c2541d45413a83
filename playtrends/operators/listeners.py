"""Daily play counts and distinct listener counts per track, at multiple grains."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    hll_sketch_estimate,
    hll_union_agg,
    lag,
    lit,
    pmod,
    row_number,
    shiftleft,
    shiftrightunsigned,
    xxhash64,
)

from playtrends.functions.listening import is_lean_back, is_lean_forward
from playtrends.functions.sketches import listener_sketch
from playtrends.session import estimate_task_count

TRACK_DAY_KEYS = ("isrc", "stream_date")
FINEST_GRAIN_KEYS = (*TRACK_DAY_KEYS, "stream_source", "user_country_code")
LISTENER_COUNTS = ("users", "users_isrc_day_sos", "users_isrc_day_lf", "users_isrc_day")

# Number of listener hash buckets per track and day. Each bucket is counted independently.
_LISTENER_BUCKETS = 64


def aggregate_engagement(plays: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count plays with a non-null ``user_id``, lean-back plays and lean-forward plays.

    The lean-back and lean-forward counts do not necessarily sum to the total.
    """
    return plays.groupBy(*keys).agg(
        count("user_id").alias("total_stream_count"),
        count_if(is_lean_back()).alias("lean_back_stream_count"),
        count_if(is_lean_forward()).alias("lean_forward_stream_count"),
    )


def listener_reach(
    plays: DataFrame,
    carry: Sequence[str] = (),
    *,
    tasks: int | None = None,
    tasks_per_day: int | None = None,
) -> DataFrame:
    """Count plays per track, day, source and country, with exact distinct listeners at four grains.

    ``users`` is at the row's grain, ``users_isrc_day_sos`` is per track, day and source,
    ``users_isrc_day`` is per track and day, and ``users_isrc_day_lf`` is the same for lean-forward
    plays only. ``carry`` lists pass-through columns that are constant per track and day.

    Each listener is flagged on exactly one row per grain, which turns distinct counts into sums.
    Plays are shuffled once, by track, day and listener bucket, to avoid skew from popular tracks.
    Only the per-bucket partial sums are then grouped by track and day.

    Each task sorts all of its plays, so ``tasks`` defaults to an estimate from counting the input.
    ``tasks_per_day`` caps the number of output partitions per day, ready for writing.
    """
    tasks = tasks or estimate_task_count(plays.sparkSession, plays.count())
    count_cols = ("stream_count", "lean_forward_stream_count", *LISTENER_COUNTS)
    sum_exprs = [F.sum(name).alias(name) for name in count_cols]
    # Group by country name until few rows remain: min() on a string would force a sort aggregate.
    group_cols = (*FINEST_GRAIN_KEYS, *carry, "user_country_name")
    # Few listeners replay a track within a day, so pre-aggregating would not reduce the shuffle.
    listeners = plays.select(
        *group_cols,
        "user_id",
        _listener_bucket().alias("_slice"),
        is_lean_forward()
        .eqNullSafe(True)
        .cast("int")
        .alias("lean_forward_stream_count"),
    )
    flagged = _flag_first_listener_rows(
        listeners.repartition(tasks, *TRACK_DAY_KEYS, "_slice")
    )
    bucket_counts = (
        flagged.withColumn("stream_count", lit(1))
        .groupBy(*group_cols, "_slice")
        .agg(*sum_exprs)
    )
    partition_key = (
        pmod(xxhash64("isrc"), lit(tasks_per_day)) if tasks_per_day else col("isrc")
    )
    track_day_keys = (*TRACK_DAY_KEYS, "_part")
    counts = (
        bucket_counts.withColumn("_part", partition_key)
        .repartition(tasks, "stream_date", "_part")
        .groupBy(*track_day_keys, "stream_source", "user_country_code", *carry)
        .agg(F.min("user_country_name").alias("user_country_name"), *sum_exprs)
    )
    totals = {
        name: F.sum(name).over(window)
        for name, window in _build_rollup_windows(track_day_keys).items()
    }
    return counts.withColumns(totals).select(*group_cols, *count_cols)


def estimated_listener_reach(plays: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Approximate ``listener_reach`` with HLL sketches to avoid shuffling listener-level rows."""
    sketches = plays.groupBy(*FINEST_GRAIN_KEYS, *carry).agg(
        count("*").alias("stream_count"),
        listener_sketch().alias("everyone"),
        listener_sketch(is_lean_forward()).alias("choosers"),
    )
    estimates = {"users": hll_sketch_estimate("everyone")}
    for name, window in _build_rollup_windows().items():
        sketch_col = "choosers" if name == "users_isrc_day_lf" else "everyone"
        estimates[name] = hll_sketch_estimate(hll_union_agg(sketch_col).over(window))
    return sketches.withColumns(estimates).drop("everyone", "choosers")


def _build_rollup_windows(
    track_day_keys: Sequence[str] = TRACK_DAY_KEYS,
) -> dict[str, WindowSpec]:
    """Build windows that share partitioning and ordering, so Spark evaluates them in one pass."""
    base_window = Window.partitionBy(*track_day_keys).orderBy("stream_source")
    day_window = base_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return {
        "users_isrc_day_sos": base_window.rangeBetween(
            Window.currentRow, Window.currentRow
        ),
        "users_isrc_day_lf": day_window,
        "users_isrc_day": day_window,
    }


def _listener_bucket() -> Column:
    """Hash ``user_id`` into a bucket, falling back to source and country when it is null."""
    fallback_key = concat_ws(" ", "stream_source", "user_country_code")
    return pmod(xxhash64(coalesce("user_id", fallback_key)), lit(_LISTENER_BUCKETS))


def _flag_first_listener_rows(listeners: DataFrame) -> DataFrame:
    """Add the four listener count columns: 1 on a listener's first row at that grain, else 0."""
    dimensions = ("stream_source", "user_country_code")
    # A leading numeric key speeds up the sort and keeps rows for the same track and day adjacent.
    track_day_hash = xxhash64(*TRACK_DAY_KEYS)
    user_hash = xxhash64("user_id")
    sort_key = shiftleft(track_day_hash, 32).bitwiseOR(
        shiftrightunsigned(user_hash, 32)
    )
    listener_window = Window.partitionBy(sort_key, *TRACK_DAY_KEYS, "_slice", "user_id")
    # Tied rows are aggregated together, so the sums are deterministic across task retries.
    ordered_window = listener_window.orderBy(*dimensions, "user_country_name")
    full_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    is_first_row = row_number().over(ordered_window) == 1
    is_new_source, is_new_country = (
        ~lag(name).over(ordered_window).eqNullSafe(col(name)) for name in dimensions
    )
    has_lean_forward = F.max("lean_forward_stream_count").over(full_window) > 0
    flags = {
        "users": is_first_row | is_new_source | is_new_country,
        "users_isrc_day_sos": is_first_row | is_new_source,
        "users_isrc_day_lf": is_first_row & has_lean_forward,
        "users_isrc_day": is_first_row,
    }
    has_user_id = col("user_id").isNotNull()
    return listeners.withColumns(
        {name: (has_user_id & flag).cast("int") for name, flag in flags.items()}
    )
