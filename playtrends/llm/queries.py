"""Queries that run the corpus operators on a folder of tables. Each takes ``(spark, folder)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    expr,
    lit,
    lower,
    lpad,
    pmod,
    sha2,
    xxhash64,
)

from playtrends.llm import bpe, chats, embedding_dedup, language, packing, simhash
from playtrends.llm.exact_dedup import DedupIndex
from playtrends.llm.resharding import compute_even_capacities, reshard, write_layout
from playtrends.llm.token_shards import write_token_shards
from playtrends.llm.tokenizer import Tokenizer, get_vocabulary_path
from playtrends.session import new_run_path


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the table at ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def load_training_tokenizer(spark: SparkSession) -> Tokenizer:
    """Load the byte-level BPE tokenizer used for training batches, with its end-of-text id."""
    return Tokenizer(
        spark,
        get_vocabulary_path("byte_bpe_50k.json"),
        end_id=50256,
        parse_special=False,
    )


def wavelet_token_shards(
    spark: SparkSession, folder: str, output_path: str | None = None
) -> DataFrame:
    """Write all documents as token shards, then read back each one's position and checksum."""
    tokenizer = Tokenizer(spark, get_vocabulary_path("word_bpe_49k.json"), end_id=1)
    docs = read_table(spark, folder, "documents")
    output_path = output_path or new_run_path(spark, "tokens")
    stored = write_token_shards(docs, output_path, tokenizer).documents()
    return stored.select(
        "doc_id", "start", "n_tokens", crc32("token_ids").alias("ids_crc32")
    )


def balanced_shards(
    spark: SparkSession, folder: str, n_shards: int = 40, output_path: str | None = None
) -> DataFrame:
    """Shard all documents by source, then rebalance the shards with minimal data movement."""
    docs = read_table(spark, folder, "documents")
    output_path = output_path or new_run_path(spark, "shards")
    initial = write_layout(
        docs, pmod(xxhash64("source"), lit(n_shards)), f"{output_path}/by_source"
    )
    balanced = reshard(
        initial,
        compute_even_capacities(sum(initial.sizes().values()), n_shards),
        f"{output_path}/balanced",
    )
    return balanced.read().select(
        "document.doc_id",
        "size",
        crc32(coalesce("document.text", lit(""))).alias("text_crc32"),
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def length_bucket_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Tokenize all documents and assign each sequence to a length bucket and a batch."""
    return packing.pack(
        read_table(spark, folder, "documents"), load_training_tokenizer(spark)
    )


def maximal_chats(spark: SparkSession, folder: str) -> DataFrame:
    """Return conversation transcripts, dropping duplicates and prefixes of other conversations."""
    return chats.build_transcripts(read_table(spark, folder, "conversations"))


def bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's byte-level token count and hashes of its ids and decoded text."""
    ranks_path = get_vocabulary_path("byte_bpe_multi_50k.tiktoken")
    return bpe.encode_and_decode(
        read_table(spark, folder, "documents"), ranks_path
    ).select(
        "doc_id",
        expr("octet_length(token_ids) DIV 4").alias("n_tokens"),
        sha2("token_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the language and spans of all documents, holding out a quarter from training."""
    docs = read_table(spark, folder, "documents")
    held_out = (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)
    predictions = language.detect_document_languages(
        docs, language.train(docs.filter(~held_out))
    )
    lang_pred = col("lang").alias("lang_pred")
    return predictions.select(
        "doc_id", held_out.alias("held_out"), lang_pred, "score", "spans"
    )


def embedding_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each embedding's matches at cosine similarity >= 0.9 and its connected component."""
    return embedding_dedup.find_near_duplicates(read_table(spark, folder, "embeddings"))


def simhash_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's hex-encoded SimHash fingerprint and its connected component."""
    components = simhash.near_copies(read_table(spark, folder, "documents"))
    return components.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )


def exact_duplicates(
    spark: SparkSession, folder: str, output_path: str | None = None
) -> DataFrame:
    """Map each document to the one retained among its exact duplicates, ignoring whitespace."""
    index = DedupIndex(spark, output_path or new_run_path(spark, "copies"))
    decisions = index.ingest(f"{folder}/documents.parquet").decisions()
    return decisions.withColumnRenamed("digest", "text_sha256").drop("identity")
