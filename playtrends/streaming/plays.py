"""Streaming ingestion of plays."""

from __future__ import annotations

import dataclasses

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, broadcast, col, xxhash64
from pyspark.sql.streaming import DataStreamWriter

from playtrends.operators.joins import Lookup
from playtrends.operators.partitions import collect_partition_values
from playtrends.operators.rows import union_labelled
from playtrends.session import checkpointed, estimate_task_count
from playtrends.sources.tables import Table


def stream_incremental_append(plays_df: DataFrame, target: Table) -> DataStreamWriter:
    """Append every incoming row to ``target`` exactly once.

    Spark's file sink records committed files in the table's metadata log, and readers see only
    those files. The table must therefore have no other writer.
    """
    writer = (
        target.arranged(plays_df)
        .writeStream.format("parquet")
        .partitionBy(target.partition_by)
    )
    return writer.option("path", target.ensure().path)


def stream_deduplicate_plays(plays_df: DataFrame, target: Table) -> DataStreamWriter:
    """Append plays to ``target``, deduplicating on all columns except ``load_datetime``.

    Duplicates can arrive years late, so a state store would need a second copy of every play. A
    duplicate has the same partition date as its original, so each batch is instead checked against
    only the matching partitions of ``target``. This also makes batch replays idempotent.

    Hashes only select duplicate candidates; the final comparison uses the actual column values.
    """
    dedup_columns = [name for name in target.schema.names if name != "load_datetime"]
    date_column = target.partition_by
    row_hash = xxhash64(*dedup_columns)
    # The deduplication shuffle already clusters rows by date, so skip the rebalance.
    sink = dataclasses.replace(target.ensure(), regroup=False)

    def append_new_plays(batch_df: DataFrame, batch_id: int) -> None:
        existing_df = target.read_partitions(
            collect_partition_values(batch_df, date_column)
        ).withColumn("_hash", row_hash)
        batch_df = batch_df.withColumn("_hash", row_hash)
        combined_df = union_labelled(
            {
                "batch": batch_df,
                "stored": _find_duplicate_candidates(existing_df, batch_df),
            },
            "side",
        )
        partitioned_df = combined_df.repartitionByRange(
            estimate_task_count(target.spark, combined_df.count()), date_column, "_hash"
        )
        by_play = partitioned_df.groupBy(*dedup_columns, "_hash")
        deduplicated_df = by_play.agg(
            F.min("load_datetime").alias("load_datetime"),
            bool_and(col("side") == "batch").alias("unseen"),
        )
        sink.append(deduplicated_df.filter("unseen").drop("unseen", "_hash"))

    return plays_df.writeStream.foreachBatch(append_new_plays)


def _find_duplicate_candidates(
    existing_df: DataFrame, batch_df: DataFrame
) -> DataFrame:
    """Filter existing rows to hashes in the batch, unless there are too many to broadcast."""
    if existing_df.isEmpty():
        return existing_df
    matching_hashes = Lookup.of(
        existing_df.select("_hash").join(batch_df.select("_hash"), "_hash", "left_semi")
    )
    if not matching_hashes.small:
        return existing_df
    return checkpointed(
        existing_df.join(broadcast(matching_hashes.rows), "_hash", "left_semi")
    )
