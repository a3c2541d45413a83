"""Streaming updates to first play dates and the first-year archive."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit
from pyspark.sql.streaming import DataStreamWriter

from playtrends.functions.listening import classify_source
from playtrends.jobs.archive import refresh_days
from playtrends.operators.rows import filter_not_null
from playtrends.sources.schemas import DATE, LONG, STRING, columns
from playtrends.sources.tables import Table
from playtrends.streaming.ledger import BUCKET, BUCKETS, Ledger, in_buckets

TRACK_DATES_SCHEMA = columns(
    isrc=STRING, first_stream_date=DATE, last_stream_date=DATE, history_rows=LONG
)

_ARCHIVED_COLUMNS = (
    "isrc",
    "stream_date",
    "user_id",
    "user_country_code",
    "user_country_name",
    "stream_source",
    "source_uri",
    "engagement_style",
)


def stream_archive_refresh(
    plays_df: DataFrame, first_dates: Table, archive_by_date: Table, state_folder: str
) -> DataStreamWriter:
    """Recompute every date partition of the archive affected by a micro-batch, regardless of age.

    Distinct listener counts are not additive across batches, so incoming plays are stored by date
    in ``state_folder``. Each batch reloads ``first_dates``.
    """
    # The URI is only needed to classify the source; reclassifying with a null URI is a no-op.
    classified_df = plays_df.withColumns(
        {"stream_source": classify_source(), "source_uri": lit(None).cast(STRING)}
    )
    valid_df = filter_not_null(classified_df, "isrc", "stream_date").select(
        *_ARCHIVED_COLUMNS
    )
    ledger = Ledger(
        archive_by_date.spark,
        state_folder,
        valid_df.schema,
        "stream_date",
        regroup=False,
    )
    archive_by_date.ensure()

    def refresh_archive(batch_df: DataFrame, batch_id: int) -> None:
        affected_dates = ledger.record(batch_df, batch_id)
        accumulated_df = ledger.read(affected_dates)
        refresh_days(
            accumulated_df,
            first_dates.read(),
            archive_by_date,
            affected_dates,
            datetime.now(UTC),
        )

    return valid_df.writeStream.foreachBatch(refresh_archive)


def stream_first_dates(
    history_df: DataFrame, target: Table, num_buckets: int = BUCKETS
) -> DataStreamWriter:
    """Upsert first and last play dates per track into a ``bucketed_table`` of ``TRACK_DATES_SCHEMA``.

    Each batch rewrites only the affected buckets. ``num_buckets`` must stay fixed for a table.
    """
    track_dates_df = (
        filter_not_null(history_df, "isrc", "stream_date")
        .groupBy("isrc")
        .agg(
            F.min("stream_date").alias("first_stream_date"),
            F.max("stream_date").alias("last_stream_date"),
            count("*").alias("history_rows"),
        )
    )
    target.ensure()

    def upsert(batch_df: DataFrame, batch_id: int) -> None:
        updates_df, affected_buckets = in_buckets(batch_df, "isrc", num_buckets)
        # Every aggregate is monotonic, so the merge is idempotent if a batch is replayed.
        target.rewrite(
            lambda existing_df: existing_df.unionByName(updates_df)
            .groupBy(BUCKET, "isrc")
            .agg(
                F.min("first_stream_date").alias("first_stream_date"),
                F.max("last_stream_date").alias("last_stream_date"),
                F.max("history_rows").alias("history_rows"),
            ),
            affected_buckets,
        )

    return track_dates_df.writeStream.outputMode("update").foreachBatch(upsert)
