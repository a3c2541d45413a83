"""Incremental loads from a source table to a target that may be partitioned differently."""

from __future__ import annotations

import logging
from collections.abc import Collection, Sequence
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, unix_micros, zeroifnull

from playtrends.functions.dates import (
    EPOCH,
    PartitionValue,
    as_utc,
    days_between,
    timestamp_literal,
)
from playtrends.operators import partitions
from playtrends.operators.joins import join_null_safe
from playtrends.session import checkpointed
from playtrends.sources.tables import Transform, Table

logger = logging.getLogger(__name__)


class PartialLoadError(RuntimeError):
    """Raised when the target has rows from an unconfirmed load; ``days`` lists their partitions."""

    def __init__(self, target: Table, days: Sequence[PartitionValue]):
        super().__init__(
            f"{target.path} holds unconfirmed rows in {len(days)} partitions"
        )
        self.days = days


def last_load(df: DataFrame, load_column: str = "load_datetime") -> datetime:
    """Return the latest UTC load time with microsecond precision, or the epoch if there is none."""
    watermark_df = partitions.compute_high_watermarks(df, load_column=load_column)
    return EPOCH + timedelta(
        microseconds=watermark_df.select(unix_micros("last_load")).first()[0]
    )


def read_watermark(target: Table, load_column: str = "load_datetime") -> datetime:
    """Return the table's high watermark, as computed by ``last_load``."""
    return last_load(target.ensure().read(), load_column)


def append_incremental(
    source: DataFrame,
    target: Table,
    *,
    confirmed: datetime | None = None,
    load_column: str = "load_datetime",
) -> datetime:
    """Append source rows loaded after the target's watermark; return the pre-append watermark.

    An interrupted load can advance the watermark past rows it never wrote. To guard against this,
    set ``confirmed`` to the ``read_watermark`` value recorded after the last successful run. If the
    target contains newer rows, ``PartialLoadError`` is raised and nothing is appended.
    """
    watermark = read_watermark(target, load_column)
    if confirmed is not None and watermark > as_utc(confirmed):
        unconfirmed_df = partitions.filter_loaded_after(
            target.read(), confirmed, load_column
        )
        days = partitions.collect_partition_values(unconfirmed_df, target.partition_by)
        raise PartialLoadError(target, days)
    logger.info("Appending rows loaded after %s to %s", watermark, target.path)
    target.append(partitions.filter_loaded_after(source, watermark, load_column))
    return watermark


def recover_interrupted_load(
    source: DataFrame,
    target: Table,
    confirmed: datetime,
    load_column: str = "load_datetime",
) -> DataFrame:
    """Roll back the target's unconfirmed rows, then reload everything after ``confirmed``.

    Plays have no unique key and can contain legitimate duplicates, so missing rows cannot be
    distinguished from written ones and the entire load is rerun. Returns the rolled-back, appended
    and final row counts for each target partition.
    """
    existing_df = target.ensure().read()
    partition_column = target.partition_by
    partial_loads = checkpointed(
        partitions.find_partial_loads(
            existing_df, confirmed, partition_column, load_column
        )
    )
    days = partitions.collect_partition_values(partial_loads, partition_column)
    logger.info(
        "Backing off unconfirmed rows from %d partitions of %s", len(days), target.path
    )
    target.rewrite(
        lambda df: partitions.filter_loaded_as_of(df, confirmed, load_column), days
    )
    target.append(partitions.filter_loaded_after(source, confirmed, load_column))

    row_counts = (
        target.read()
        .groupBy(partition_column)
        .agg(
            count_if(col(load_column) > timestamp_literal(confirmed)).alias(
                "appended_rows"
            ),
            count("*").alias("stored_rows"),
        )
    )
    return join_null_safe(row_counts, partial_loads, [partition_column], "left").select(
        partition_column,
        zeroifnull("newer_rows").alias("backed_off_rows"),
        "appended_rows",
        "stored_rows",
    )


def refresh_partitions(
    source: DataFrame, transform: Transform, target: Table, days: Collection[date]
) -> None:
    """Apply ``transform`` to the given days of ``source`` and overwrite them in ``target``."""
    result_df = transform(partitions.scan_partitions(source, days, target.partition_by))
    target.replace_partitions(result_df, days)


def backfill_range(
    source: DataFrame, transform: Transform, target: Table, start: date, end: date
) -> None:
    """Refresh the daily partitions from ``start`` (inclusive) to ``end`` (exclusive)."""
    refresh_partitions(source, transform, target, days_between(start, end))
