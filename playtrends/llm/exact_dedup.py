"""Incremental exact deduplication of a corpus, using only built-in Spark functions.

A streaming query reads new Parquet files. Its keyed state, stored on disk in RocksDB with no TTL,
maps each digest to the id and locator (file and row) of the first document with that digest. Any
later document with the same digest is a candidate duplicate. Both texts are then fetched by locator
and compared in full, so a hash collision never marks distinct documents as duplicates.
"""

from __future__ import annotations

import dataclasses
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    current_timestamp,
    explode,
    length,
    lit,
    replace,
    sha2,
    struct,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import LongType, StringType, StructType

from playtrends.llm.frames import (
    DOCUMENT_KEY_TYPE,
    document_key,
    select_id_and_text,
    filter_documents_by_key,
    escape_glob,
    row_locator,
    read_locator_files,
)
from playtrends.operators.joins import can_broadcast, join_salted
from playtrends.session import changed_settings, checkpointed, scratch_folder
from playtrends.sources.folders import Folder

# ASCII whitespace: space, plus tab through carriage return.
WHITE_SPACE = " \t\n\v\f\r"

_DOCUMENT_SCHEMA = StructType().add("doc_id", LongType()).add("text", StringType())
_LOCATOR_TYPE = "struct<file: string, row: long>"
_LEDGER_SCHEMA = (
    f"identity {DOCUMENT_KEY_TYPE}, chars int, digest string, "
    f"at {_LOCATOR_TYPE}, first_at {_LOCATOR_TYPE}, variant binary"
)
_STATE_STORE_PREFIX = "spark.sql.streaming.stateStore"
_ROCKSDB_STATE_CONFIG = {
    f"{_STATE_STORE_PREFIX}.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    # Otherwise every partition preallocates far more disk space than a small state needs.
    f"{_STATE_STORE_PREFIX}.rocksdb.allowFAllocate": "false",
    # Tracking the key count would add a lookup to every write.
    f"{_STATE_STORE_PREFIX}.rocksdb.trackTotalNumberOfRows": "false",
}


def normalise_text(text: Column) -> Column:
    """Remove all ASCII whitespace and cast to binary for comparison, treating null as empty."""
    text = coalesce(text, lit(""))
    for character in WHITE_SPACE:
        text = replace(text, lit(character))
    return text.cast("binary")


def sha256(content: Column) -> Column:
    """Return the SHA-256 hash as lowercase hex. This is the default digest."""
    return sha2(content, 256)


@dataclasses.dataclass(frozen=True)
class DedupIndex:
    """Streaming state and a ledger of all ingested documents, stored in a shared folder."""

    spark: SparkSession
    folder: str
    digest: Callable[[Column], Column] = sha256

    def ingest(self, path: str, batch_bytes: int | None = None) -> DedupIndex:
        """Ingest new Parquet files with ``doc_id`` and ``text`` columns from ``path``.

        Call again with the same path to pick up new files or to resume after a failure. Ingested
        files must not change, because locators reference their rows.

        ``batch_bytes`` caps the micro-batch size, and thus the work repeated on restart. Each batch
        rereads the earlier files its candidates match, so by default all new files form one batch.
        """
        Folder(self.spark, f"{self.folder}/ledger").create()
        parent, _, name = escape_glob(Folder(self.spark, path).uri()).rpartition("/")
        # The file stream source accepts a single file only if the path is a glob pattern.
        pattern = f"{parent}/{name}{{}}"
        reader = self.spark.readStream.schema(_DOCUMENT_SCHEMA).option(
            "recursiveFileLookup", True
        )
        if batch_bytes is not None:
            reader = reader.option("maxBytesPerTrigger", batch_bytes)
        docs_df = reader.parquet(pattern)
        entry = struct(
            current_timestamp().alias("arrived"),
            document_key().alias("identity"),
            row_locator(docs_df).alias("at"),
            zeroifnull(length("text")).alias("chars"),
        )
        digest = self.digest(normalise_text(col("text"))).cast("string")
        # Both branches of the union reuse this shuffle, so each text is hashed only once.
        entries_df = docs_df.select(
            digest.alias("digest"), entry.alias("entry")
        ).repartition("entry")
        state_df = entries_df.groupBy("digest").agg(F.min("entry").alias("first"))

        writer = entries_df.unionByName(state_df, allowMissingColumns=True).writeStream
        writer = (
            writer.outputMode("update")
            .foreachBatch(self._record)
            .trigger(availableNow=True)
        )
        with changed_settings(self.spark, _ROCKSDB_STATE_CONFIG):
            query = writer.start(checkpointLocation=f"{self.folder}/state")
        query.awaitTermination()
        return self

    def decisions(self) -> DataFrame:
        """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``digest`` per ingested row.

        Among duplicates, the row with the most code points before normalisation is kept, with ties
        broken by smallest id, nulls last. Null, empty and blank texts are all equal. Identical rows
        each get a result, but only one is kept. ``identity`` is the join key to the source row.
        Long texts are compared in full, other columns are ignored, and empty files yield no rows.
        """
        ledger_df = self.spark.read.schema(_LEDGER_SCHEMA).parquet(
            f"{self.folder}/ledger"
        )
        members_df = ledger_df.withColumn("group", struct("first_at", "variant"))
        canonical_row = F.min(struct(-col("chars"), "identity", "at")).alias("best")
        groups_df = members_df.groupBy("group").agg(
            canonical_row, count("*").alias("group_size")
        )
        return join_salted(members_df, groups_df, "group", by="at").select(
            "identity.doc_id",
            col("best.identity.doc_id").alias("keep_id"),
            "group_size",
            (col("at") == col("best.at")).alias("kept"),
            "digest",
            "identity",
        )

    def _record(self, batch_df: DataFrame, batch_id: int) -> None:
        """Verify a micro-batch's candidate duplicates and idempotently write its ledger partition.

        On a hash collision, the candidate's normalised bytes are stored in ``variant``, so it is
        grouped only with its true duplicates.
        """
        with scratch_folder(self.spark, "batch") as temp_dir:
            batch_df.write.parquet(f"{temp_dir}/rows")
            staged_df = self.spark.read.schema(batch_df.schema).parquet(
                f"{temp_dir}/rows"
            )
            entries_df = staged_df.filter(col("entry").isNotNull()).select(
                "digest", "entry.*"
            )
            state_df = staged_df.filter(col("first").isNotNull())
            first_seen_df = state_df.select("digest", col("first.at").alias("first_at"))
            matched_df = checkpointed(
                join_salted(
                    entries_df.drop("arrived"), first_seen_df, "digest", by="at"
                )
            )

            is_candidate = col("at") != col("first_at")
            candidates_df = matched_df.filter(is_candidate)
            texts_df = self._fetch(
                candidates_df.select(explode(array("at", "first_at")).alias("at"))
            )
            candidate_texts_df = candidates_df.join(texts_df, "at", "left")
            pairs_df = join_salted(
                candidate_texts_df,
                texts_df.toDF("first_at", "first_content"),
                "first_at",
                by="at",
            )
            is_collision = ~col("content").eqNullSafe(col("first_content"))
            variant = when(is_collision, col("content")).alias("variant")
            verified_df = pairs_df.select(*matched_df.columns, variant)
            ledger_df = verified_df.unionByName(
                matched_df.filter(~is_candidate), allowMissingColumns=True
            )
            ledger_df.write.mode("overwrite").parquet(
                f"{self.folder}/ledger/batch={batch_id}"
            )

    def _fetch(self, locators_df: DataFrame) -> DataFrame:
        """Read the normalised ``content`` for the locators in ``at``. May return extra rows."""
        files = [row.file for row in locators_df.select("at.file").distinct().collect()]
        keys_df = checkpointed(
            locators_df.select(xxhash64("at").alias("key")).distinct()
        )
        if can_broadcast(keys_df):
            keys_df = broadcast(keys_df)
        docs_df = read_locator_files(self.spark, files, _DOCUMENT_SCHEMA)
        keyed_df = docs_df.select(row_locator(docs_df).alias("at"), "text").withColumn(
            "key", xxhash64("at")
        )
        matched_df = keyed_df.join(keys_df, "key", "left_semi")
        return checkpointed(
            matched_df.select("at", normalise_text(col("text")).alias("content"))
        )


def drop_exact_duplicates(docs_df: DataFrame) -> DataFrame:
    """Deduplicate any DataFrame, returning the full rows that ``DedupIndex.decisions`` keeps.

    Empty input returns no rows. The index is temporary and exists only for this call.
    """
    spark = docs_df.sparkSession
    with scratch_folder(spark, "copies") as temp_dir:
        select_id_and_text(docs_df).write.parquet(f"{temp_dir}/inbox")
        decisions_df = (
            DedupIndex(spark, temp_dir).ingest(f"{temp_dir}/inbox").decisions()
        )
        retained_keys_df = checkpointed(decisions_df.filter("kept").select("identity"))
    return filter_documents_by_key(docs_df, retained_keys_df)
