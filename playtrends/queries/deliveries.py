"""Queries for monitoring and ingesting partner deliveries."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from playtrends.jobs import ingest
from playtrends.plans import deliveries
from playtrends.queries.defaults import PREVIOUS_RUN_TIME
from playtrends.session import new_run_path
from playtrends.sources.inputs import Inputs


def objects_updated_after(
    spark: SparkSession,
    folder: str,
    *,
    prefix: str = "deliveries/",
    updated_after: datetime = PREVIOUS_RUN_TIME,
) -> DataFrame:
    """Return the bucket objects under a prefix that were updated after a given timestamp."""
    return deliveries.objects_updated_after(
        Inputs(spark, folder).bucket_objects, prefix, updated_after
    )


def delivery_completeness(
    spark: SparkSession, folder: str, *, ready_threshold: int = deliveries.READY_ABOVE
) -> DataFrame:
    """Check whether each delivery folder has enough objects to start the downstream job."""
    return deliveries.delivery_completeness(
        Inputs(spark, folder).bucket_objects, ready_threshold
    )


def delivery_shard_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Report missing shards for each delivered file."""
    return deliveries.delivery_shard_gaps(Inputs(spark, folder).bucket_objects)


def history_delivery_load(
    spark: SparkSession, folder: str, *, target: str | None = None
) -> DataFrame:
    """Load ready deliveries into a copy of the track history table; return each line's status."""
    tables = ingest.IngestTables.for_history(
        spark, target or new_run_path(spark, "ingest")
    )
    return ingest.load_history_deliveries(Inputs(spark, folder), tables)


def play_validation(
    spark: SparkSession, folder: str, *, target: str | None = None
) -> DataFrame:
    """Write valid plays, quarantine invalid ones, and count rows by partition date and status."""
    tables = ingest.IngestTables.for_plays(
        spark, target or new_run_path(spark, "ingest")
    )
    ingest.validate_plays(spark, Inputs(spark, folder).path("plays"), tables)
    accepted = tables.accepted.read().withColumn("status", lit("ok"))
    stored_plays = accepted.unionByName(tables.quarantine.read())
    return stored_plays.groupBy("partition_date", "status").agg(
        count("*").alias("row_count")
    )
