"""Filters, statistics and staleness checks for date-partitioned tables."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    date_add,
    desc,
    inline,
    lit,
    struct,
    when,
)

from playtrends.functions.dates import (
    EPOCH,
    PartitionValue,
    timestamp_literal,
    build_partition_filter,
)


def scan_partitions(
    df: DataFrame, days: Collection[date | None], day_column: str = "partition_date"
) -> DataFrame:
    """Filter to the given date partitions."""
    return df.filter(build_partition_filter(day_column, days))


def scan_partition_range(
    df: DataFrame,
    start: date | None,
    end: date | None = None,
    day_column: str = "partition_date",
) -> DataFrame:
    """Filter to dates from ``start`` to ``end`` inclusive; ``None`` leaves that side unbounded."""
    if start is not None:
        df = df.filter(col(day_column) >= start)
    if end is not None:
        df = df.filter(col(day_column) <= end)
    return df


def collect_partition_values(df: DataFrame, column: str) -> list[PartitionValue]:
    """Collect the sorted distinct dates or ages in ``column``.

    Cardinality is bounded by the date range, so the result is safe to collect to the driver.
    """
    values = [row[0] for row in df.select(column).distinct().collect()]
    return sorted(values, key=lambda value: (value is not None, value))


def build_date_spine(
    spark: SparkSession, start: date, end: date, day_column: str
) -> DataFrame:
    """Return one row per day from ``start`` (inclusive) to ``end`` (exclusive)."""
    offsets = spark.range(max((end - start).days, 0), numPartitions=1)
    return offsets.select(date_add(lit(start), col("id").cast("int")).alias(day_column))


def filter_loaded_after(
    df: DataFrame, cutoff: datetime, column: str = "load_datetime"
) -> DataFrame:
    """Filter to rows loaded strictly after ``cutoff``."""
    return df.filter(col(column) > timestamp_literal(cutoff))


def filter_loaded_as_of(
    df: DataFrame, cutoff: datetime, column: str = "load_datetime"
) -> DataFrame:
    """Filter to rows loaded at or before ``cutoff``. A null load time counts as already loaded."""
    return df.filter((col(column) <= timestamp_literal(cutoff)) | col(column).isNull())


def with_load_timestamp(df: DataFrame, run_time: datetime) -> DataFrame:
    """Set ``load_datetime`` to ``run_time`` so that later runs can detect stale rows."""
    return df.withColumn("load_datetime", timestamp_literal(run_time))


def compute_high_watermarks(
    df: DataFrame,
    since_dates: Sequence[date | None] = (None,),
    day_column: str = "partition_date",
    load_column: str = "load_datetime",
) -> DataFrame:
    """Compute ``last_load`` over the partitions on or after each ``since_date``, in one scan.

    ``None`` covers all partitions. The watermark defaults to the epoch if nothing was loaded.
    """

    def build_watermark(since: date | None) -> Column:
        in_range = lit(True) if since is None else col(day_column) >= since
        last_load = coalesce(
            F.max(when(in_range, col(load_column))), timestamp_literal(EPOCH)
        )
        return struct(
            lit(since).cast("date").alias("since_date"), last_load.alias("last_load")
        )

    return df.agg(array(*map(build_watermark, since_dates)).alias("marks")).select(
        inline("marks")
    )


def find_partial_loads(
    target: DataFrame,
    watermark: datetime,
    day_column: str = "partition_date",
    load_column: str = "load_datetime",
) -> DataFrame:
    """Find partitions where a failed load left rows newer than the committed ``watermark``."""
    uncommitted = filter_loaded_after(target, watermark, load_column)
    return uncommitted.groupBy(day_column).agg(
        count("*").alias("newer_rows"),
        F.min(load_column).alias("first_newer_load"),
        F.max(load_column).alias("last_newer_load"),
    )


def compute_partition_stats(df: DataFrame, day: Column) -> DataFrame:
    """Compute ``last_load`` and ``row_count`` for each ``day``."""
    return df.groupBy(day.alias("day")).agg(
        F.max("load_datetime").alias("last_load"), count("*").alias("row_count")
    )


def find_missing_or_stale_partitions(
    source_stats: DataFrame, target_stats: DataFrame
) -> DataFrame:
    """Find source partitions that are missing from the target or were loaded after it was built.

    Both inputs come from ``compute_partition_stats``. Target columns get a ``target_`` prefix.
    """
    target = target_stats.toDF(*(f"target_{name}" for name in target_stats.columns))
    joined = source_stats.join(target, col("day") == col("target_day"), "left")
    built_at = col("target_last_load")
    return joined.filter(built_at.isNull() | (col("last_load") > built_at))


def get_latest_days(df: DataFrame, n: int, day_column: str = "day") -> DataFrame:
    """Return the ``n`` most recent rows by ``day_column``, in descending order."""
    return df.orderBy(desc(day_column)).limit(n)
