"""Delivery readiness signals derived from a stream of bucket notifications."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    coalesce,
    col,
    collect_list,
    count,
    flatten,
    lit,
    sort_array,
    when,
)
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import ArrayType

from playtrends.operators.rows import top_n_per_key, filter_not_null
from playtrends.plans.deliveries import READY_ABOVE, in_delivery_folders
from playtrends.sources.schemas import LONG, STRING, TIMESTAMP, columns
from playtrends.sources.tables import Table
from playtrends.streaming.ledger import BUCKET, BUCKETS, bucketed_table, in_buckets

_FOLDER_STATE_SCHEMA = columns(
    folder=STRING,
    objects=LONG,
    earliest=ArrayType(TIMESTAMP),
    last_batch=LONG,
    ready_batch=LONG,
    ready_at=TIMESTAMP,
)
_SIGNAL_SCHEMA = columns(folder=STRING, objects=LONG, ready_batch=LONG)


@dataclass(frozen=True)
class DeliveryTables:
    """Folder state, plus one signal per folder partitioned by the batch that made it ready."""

    folders: Table
    signals: Table

    @classmethod
    def under(cls, spark: SparkSession, base_path: str) -> DeliveryTables:
        """Return the tables at their default locations under ``base_path``."""
        return cls(
            bucketed_table(
                spark, f"{base_path}/delivery_folders", _FOLDER_STATE_SCHEMA
            ),
            Table(spark, f"{base_path}/ready_signals", _SIGNAL_SCHEMA, "ready_batch"),
        )

    def ready_folders(self) -> DataFrame:
        """Return each ready folder with its current object count and the time it became ready."""
        ready_df = filter_not_null(self.folders.read(), "ready_at")
        return ready_df.select("folder", "objects", "ready_at")


def stream_delivery_ready(
    notifications_df: DataFrame,
    tables: DeliveryTables,
    ready_threshold: int = READY_ABOVE,
) -> DataStreamWriter:
    """Count objects per folder and emit one signal when the count exceeds ``ready_threshold``.

    Notifications can arrive out of order, so each folder keeps its ``ready_threshold + 1`` earliest
    update times. The latest of those is its actual ready time. Only affected buckets are rewritten.
    """
    min_objects = ready_threshold + 1
    tables.folders.ensure()
    tables.signals.ensure()

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        summary_df = _aggregate_by_folder(batch_df, min_objects).withColumn(
            "last_batch", lit(batch_id)
        )
        updates_df, affected_buckets = in_buckets(summary_df, "folder", BUCKETS)
        tables.folders.rewrite(
            lambda existing_df: _merge_folder_state(
                existing_df, updates_df, min_objects
            ),
            affected_buckets,
        )
        state_df = tables.folders.read_partitions(affected_buckets)
        tables.signals.replace_partitions(
            state_df.select(*_SIGNAL_SCHEMA.names), [batch_id]
        )

    events_df = in_delivery_folders(notifications_df).select("folder", "updated_at")
    return events_df.writeStream.foreachBatch(process_batch)


def _aggregate_by_folder(notifications_df: DataFrame, min_objects: int) -> DataFrame:
    counts_df = notifications_df.groupBy("folder").agg(count("*").alias("objects"))
    first_n_df = top_n_per_key(
        notifications_df, ["folder"], ["updated_at"], min_objects, "position"
    )
    earliest_df = first_n_df.groupBy("folder").agg(
        collect_list("updated_at").alias("earliest")
    )
    return counts_df.join(earliest_df, "folder")


def _merge_folder_state(
    existing_df: DataFrame, updates_df: DataFrame, min_objects: int
) -> DataFrame:
    """Merge a batch's updates into the folder state, skipping any applied by an earlier attempt."""
    unapplied_df = updates_df.join(existing_df, ["folder", "last_batch"], "left_anti")
    sorted_timestamps = sort_array(flatten(collect_list("earliest")))
    combined_df = existing_df.unionByName(unapplied_df, allowMissingColumns=True)
    merged_df = combined_df.groupBy(BUCKET, "folder").agg(
        F.sum("objects").alias("objects"),
        F.slice(sorted_timestamps, 1, min_objects).alias("earliest"),
        F.max("last_batch").alias("last_batch"),
        F.min("ready_batch").alias("ready_batch"),
    )
    is_ready = col("objects") >= min_objects
    return merged_df.withColumns(
        {
            "ready_batch": coalesce("ready_batch", when(is_ready, col("last_batch"))),
            "ready_at": when(is_ready, array_max("earliest")),
        }
    )
