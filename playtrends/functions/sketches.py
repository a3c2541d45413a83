"""Mergeable HyperLogLog sketches for approximate distinct listener counts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col, hll_sketch_agg, when, xxhash64

# Sketches with 2^14 buckets have a standard error under 1%.
SKETCH_PRECISION = 14


def listener_hash() -> Column:
    """Hash non-null ``user_id`` values, since sketches skip empty strings but '' is a valid id."""
    return when(col("user_id").isNotNull(), xxhash64("user_id"))


def listener_sketch(condition: Column | None = None) -> Column:
    """Aggregate listeners into a HyperLogLog sketch of at most 16 KB."""
    user_hash = (
        listener_hash() if condition is None else when(condition, listener_hash())
    )
    return hll_sketch_agg(user_hash, SKETCH_PRECISION)
