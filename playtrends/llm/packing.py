"""Batch token sequences of similar length, using length buckets that minimize padding."""

from __future__ import annotations

import itertools
import math
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    concat_ws,
    expr,
    lit,
    rpad,
    shiftright,
    shiftrightunsigned,
    size,
    sort_array,
    struct,
    xxhash64,
)

from playtrends.llm.arrays import iter_bounded_batches, sizes_to_offsets, pack_binary
from playtrends.llm.frames import select_id_and_text, with_prefix_sums
from playtrends.llm.tokenizer import Tokenizer
from playtrends.llm.words import WordCache
from playtrends.session import new_run_path, get_shuffle_partitions
from playtrends.tasks import Batches, map_batches

MAX_LENGTH = 4096
BUCKETS = 16
BATCH_TOKENS = 65536

_CHUNK_TOKENS = 1 << 24
_RANDOM_BITS = 31


def find_bucket_boundaries(histogram: Mapping[int, int], buckets: int) -> list[int]:
    """Return at most ``buckets`` upper bounds on sequence length that minimize total padding.

    Uses dynamic programming: ``cost[j]`` is the minimum padded size of the ``j`` shortest lengths
    with the buckets so far, and an additional bucket covers the lengths from some ``i`` to ``j``.
    The optimal ``i`` is non-decreasing in ``j``, which allows divide-and-conquer optimization.
    """
    lengths = sorted(histogram)
    cum_counts = sizes_to_offsets(
        np.array([histogram[length] for length in lengths], np.int64)
    )
    cost = cum_counts * np.array([0, *lengths])
    backpointers = []
    for _ in range(min(buckets, len(lengths)) - 1):
        next_cost, splits = np.zeros_like(cost), np.zeros_like(cost)
        stack = [(1, len(lengths), 0, len(lengths))]
        while stack:
            low, high, min_split, max_split = stack.pop()
            if low <= high:
                j = (low + high) // 2
                candidates = slice(min_split, min(max_split + 1, j))
                totals = cost[candidates] + lengths[j - 1] * (
                    cum_counts[j] - cum_counts[candidates]
                )
                i = min_split + int(totals.argmin())
                next_cost[j], splits[j] = totals[i - min_split], i
                stack += [(low, j - 1, min_split, i), (j + 1, high, i, max_split)]
        cost = next_cost
        backpointers.append(splits)
    ends = itertools.accumulate(
        reversed(backpointers), lambda j, splits: splits[j], initial=len(lengths)
    )
    return sorted(lengths[j - 1] for j in ends if j)


def build_token_sequences(
    docs: DataFrame, tokenizer: Tokenizer, max_length: int = MAX_LENGTH
) -> DataFrame:
    """Tokenize each document and split it into sequences of at most ``max_length`` tokens.

    Returns ``doc_id``, ``piece``, ``n_tokens`` and ``token_ids`` (packed as ``tokenizer.dtype``).
    A document's pieces are numbered from 0, and all but the last have ``max_length`` tokens.
    """

    def tokenize_and_split(batches: Batches) -> Batches:
        for batch in iter_bounded_batches(batches, "text", WordCache.SLICE_BYTES):
            ids, lengths = tokenizer.encode(batch["text"])
            piece_counts = -(-lengths // max_length)
            doc_idx = np.repeat(np.arange(len(piece_counts)), piece_counts)
            piece = np.arange(len(doc_idx)) - sizes_to_offsets(piece_counts)[doc_idx]
            sizes = np.minimum(lengths[doc_idx] - piece * max_length, max_length)
            columns = [
                batch["doc_id"].take(doc_idx),
                piece,
                sizes,
                pack_binary(ids, sizes_to_offsets(sizes)),
            ]
            yield pa.record_batch(
                columns, names=["doc_id", "piece", "n_tokens", "token_ids"]
            )

    schema = "doc_id long, piece long, n_tokens long, token_ids binary"
    return map_batches(select_id_and_text(docs), tokenize_and_split, schema)


def pack(
    docs: DataFrame,
    tokenizer: Tokenizer,
    *,
    max_length: int = MAX_LENGTH,
    buckets: int = BUCKETS,
    batch_tokens: int = BATCH_TOKENS,
    seed: int = 0,
) -> DataFrame:
    """Assign each sequence a ``bucket``, ``padded_length``, ``batch_id`` and ``batch_slot``.

    Bucket boundaries come from the global length histogram. Each bucket is shuffled by ``seed`` and
    split into batches of as many padded sequences as fit in ``batch_tokens``, so only its last
    batch can be partial. Batch ids are consecutive from 0 and independent of input partitioning.

    Long texts are split rather than truncated, and a null or empty text yields only the end-of-text
    token. Null ids and duplicate rows are packed like any others. Ties between boundaries resolve
    to the lower ones. Empty input returns no rows. Only ``doc_id`` and ``text`` are read.
    """
    if buckets < 1 or not 1 <= max_length <= batch_tokens:
        raise ValueError(
            "Packing needs a bucket, and batches that hold the longest sequence"
        )
    spark = docs.sparkSession
    staging_path = new_run_path(spark, "sequences")
    shuffle_hash = xxhash64(lit(seed), "doc_id", "piece", "token_ids")
    sequences = build_token_sequences(docs, tokenizer, max_length)
    sequences = sequences.withColumn(
        "draw", shiftrightunsigned(shuffle_hash, 64 - _RANDOM_BITS)
    )
    sequences.write.parquet(staging_path, compression="zstd")
    sequences = spark.read.schema(sequences.schema).parquet(staging_path)

    histogram = dict(sequences.groupBy("n_tokens").count().collect())
    boundaries = find_bucket_boundaries(histogram, buckets) or [max_length]
    bucket_counts = [
        sum(count for length, count in histogram.items() if low < length <= high)
        for low, high in itertools.pairwise([0, *boundaries])
    ]
    batch_sizes = [batch_tokens // boundary for boundary in boundaries]
    batch_offsets = sizes_to_offsets(-(-np.array(bucket_counts) // batch_sizes))
    max_bucket_tokens = max(
        count * boundary for count, boundary in zip(bucket_counts, boundaries)
    )
    n_chunks = max(
        get_shuffle_partitions(spark), math.ceil(max_bucket_tokens / _CHUNK_TOKENS)
    )

    bucket = size(
        F.filter(lit(boundaries), lambda boundary: boundary < col("n_tokens"))
    )
    chunk = shiftright(col("draw") * n_chunks, _RANDOM_BITS)
    bucketed = sequences.withColumns({"bucket": bucket, "chunk": chunk})
    sort_keys = ["draw", "doc_id", "piece", "token_ids"]
    ranked = with_prefix_sums(
        bucketed, ["bucket"], "chunk", sort_keys, {"rank": lit(1)}
    )
    ranked = ranked.withColumn("per_batch", lit(batch_sizes)[col("bucket")])
    return ranked.select(
        "doc_id",
        "piece",
        "n_tokens",
        "bucket",
        lit(boundaries)[col("bucket")].alias("padded_length"),
        (lit(batch_offsets)[col("bucket")] + expr("rank DIV per_batch")).alias(
            "batch_id"
        ),
        (col("rank") % col("per_batch")).alias("batch_slot"),
        "token_ids",
    )


def build_padded_batches(
    packed_rows: DataFrame, dtype: np.dtype, pad_id: int
) -> DataFrame:
    """Aggregate ``pack`` output to one row per batch: ``doc_ids``, ``lengths`` and ``token_ids``.

    ``token_ids`` is a row-major matrix of ``dtype`` with ``padded_length`` columns.
    """
    padding = np.array(pad_id, dtype).tobytes()
    padded = rpad("token_ids", col("padded_length") * len(padding), lit(padding))
    row = struct("batch_slot", "doc_id", "n_tokens", padded.alias("ids"))
    batches = packed_rows.groupBy("batch_id", "bucket", "padded_length")
    return batches.agg(sort_array(collect_list(row)).alias("rows")).select(
        "batch_id",
        "bucket",
        "padded_length",
        col("rows.doc_id").alias("doc_ids"),
        col("rows.n_tokens").alias("lengths"),
        # Spark concatenates strings byte by byte, even if they are not valid UTF-8.
        concat_ws("", col("rows.ids").cast("array<string>"))
        .cast("binary")
        .alias("token_ids"),
    )
