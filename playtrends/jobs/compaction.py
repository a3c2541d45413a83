"""Compaction of the small files that repeated loads create in a partitioned table."""

from __future__ import annotations

import dataclasses
import logging
from collections.abc import Mapping
from itertools import accumulate, batched

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    ceil,
    coalesce,
    col,
    lit,
    monotonically_increasing_id,
    pmod,
    regexp_extract,
)

from playtrends.functions.dates import PartitionValue
from playtrends.sources.exports import build_file_manifest
from playtrends.sources.tables import Table

logger = logging.getLogger(__name__)

TARGET_FILE_BYTES = 128 * 1024 * 1024

# Partitions whose average file size reaches this fraction of the target are not worth compacting.
_SMALL_FILE_RATIO = 0.25
_DAYS_PER_STEP = 128


def get_partition_file_stats(table: Table) -> DataFrame:
    """Return the data file count (``files``) and size (``total_bytes``) of each partition."""
    partition_field = table.schema[table.partition_by]
    partition_value = regexp_extract("path", "=([^/]*)/[^/]*$", 1).try_cast(
        partition_field.dataType
    )
    by_partition = build_file_manifest(table.spark, table.path).groupBy(
        partition_value.alias(partition_field.name)
    )
    return by_partition.agg(
        F.count("*").alias("files"), F.sum("size_bytes").alias("total_bytes")
    )


def compact_partitions(
    table: Table, file_bytes: int = TARGET_FILE_BYTES
) -> set[PartitionValue]:
    """Compact partitions with multiple small files into files of about ``file_bytes``.

    Other partitions are untouched. Old files are deleted only after the staged copy's row counts
    match, and a rerun after a failure resumes from that copy. Returns the compacted partitions.
    """
    file_count = col("files")
    total_bytes = col("total_bytes")
    needs_compaction = (file_count > 1) & (
        total_bytes < file_count * _SMALL_FILE_RATIO * file_bytes
    )
    compacted_counts: dict[PartitionValue, int] = {}
    while True:
        candidates = get_partition_file_stats(table.ensure()).filter(needs_compaction)
        estimated_counts = candidates.select(
            table.partition_by, ceil(total_bytes / file_bytes)
        ).collect()
        # Compacted files compress better, so another pass may reduce the file count further.
        target_counts = {
            day: count
            for day, count in estimated_counts
            if count < compacted_counts.get(day, count + 1)
        }
        if not target_counts:
            return set(compacted_counts)
        logger.info("Compacting %d partitions of %s", len(target_counts), table.path)
        for batch in batched(target_counts.items(), _DAYS_PER_STEP):
            _rewrite_partitions(table, dict(batch))
        compacted_counts |= target_counts


def _rewrite_partitions(
    table: Table, file_counts: Mapping[PartitionValue, int]
) -> None:
    """Rewrite each partition into the number of files in ``file_counts``, one task per file."""

    def count_rows_by_partition(df: DataFrame) -> dict[PartitionValue, int]:
        return dict(df.groupBy(table.partition_by).count().collect())

    def validate_and_repartition(staged_df: DataFrame) -> DataFrame:
        if count_rows_by_partition(staged_df) != count_rows_by_partition(
            table.read_partitions(file_counts)
        ):
            raise RuntimeError(f"{table.path} changed while it was being compacted")
        partition_key = coalesce(col(table.partition_by).cast("string"), lit(str(None)))
        partition_index = (
            array_position(lit([str(value) for value in file_counts]), partition_key)
            - 1
        )
        *first_task_ids, num_tasks = accumulate(file_counts.values(), initial=0)
        task_offset = pmod(
            monotonically_increasing_id(),
            lit(list(file_counts.values()))[partition_index],
        )
        assigned_df = staged_df.withColumn(
            "_task", (lit(first_task_ids)[partition_index] + task_offset).cast("int")
        )
        return assigned_df.repartitionById(num_tasks, "_task").drop("_task")

    dataclasses.replace(table, regroup=False).rewrite(
        lambda df: df, file_counts, approve=validate_and_repartition
    )
