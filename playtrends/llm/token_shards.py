"""Store a tokenized corpus as binary shards that support reading, counting and searching tokens.

A shard file is one Zstandard frame, in which all numbers are little-endian:

    magic ``PTWM0001`` | planes, documents, tokens (uint64 each)
    documents x (doc_id, doc_id null flag, token count) (int64 each)
    planes x the bits of the wavelet matrix, padded to the next multiple of 512

The ``manifest`` Parquet table alongside the shards records each shard's start offset in the corpus.
Its file paths are relative to the folder, so the folder can be copied elsewhere.
"""

from __future__ import annotations

import dataclasses
import struct
from collections.abc import Callable, Collection, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, exists, lit, xxhash64

from playtrends.llm.arrays import (
    iter_bounded_batches,
    iter_bounded_ranges,
    sizes_to_offsets,
    pack_binary,
)
from playtrends.llm.frames import select_id_and_text, with_prefix_sums
from playtrends.llm.storage import (
    create_file,
    repartition_files,
    create_output_folder,
    open_file,
)
from playtrends.llm.tokenizer import Tokenizer
from playtrends.llm.wavelet import WaveletMatrix
from playtrends.llm.words import WordCache
from playtrends.session import checkpointed, get_shuffle_partitions
from playtrends.sources.folders import Folder
from playtrends.tasks import Batches, map_batches

SHARD_TOKENS = 1 << 22

_MAGIC = b"PTWM0001"
_HEADER = struct.Struct("<8sQQQ")
_SHARDS_PER_TASK = 8
_WRITE_RESULT_SCHEMA = "file string, part long, number long, n_docs long, n_tokens long"


@dataclasses.dataclass(frozen=True)
class Shard:
    """A group of whole documents and the wavelet matrix of their concatenated token ids."""

    doc_ids: pa.Array
    lengths: np.ndarray
    matrix: WaveletMatrix

    def write(self, uri: str) -> None:
        """Write the shard as a single compressed file."""
        null_mask = self.doc_ids.is_null().to_numpy(zero_copy_only=False)
        documents = np.column_stack(
            [self.doc_ids.fill_null(0).to_numpy(), null_mask, self.lengths]
        )
        header = _HEADER.pack(
            _MAGIC, len(self.matrix.words), len(documents), self.matrix.length
        )
        content = (
            header + documents.astype("<i8").tobytes() + self.matrix.words.tobytes()
        )
        with create_file(uri) as stream:
            stream.write(
                zstandard.ZstdCompressor(level=1, write_checksum=True).compress(content)
            )

    @classmethod
    def read(cls, uri: str) -> Shard:
        """Load a shard. A corrupt file fails checksum validation."""
        with open_file(uri) as stream:
            content = zstandard.decompress(stream.read())
        magic, n_planes, n_docs, n_tokens = _HEADER.unpack_from(content)
        if magic != _MAGIC:
            raise ValueError(f"{uri} is not a token shard")
        payload = np.frombuffer(content, "<i8", offset=_HEADER.size)
        doc_ids, null_mask, lengths = payload[: 3 * n_docs].reshape(-1, 3).T
        words = payload[3 * n_docs :].view("<u8").reshape(n_planes, -1)
        return cls(
            pa.array(doc_ids, mask=null_mask != 0),
            lengths,
            WaveletMatrix(words, n_tokens),
        )


@dataclasses.dataclass(frozen=True)
class TokenShards:
    """Reader for a folder of shards. Positions are token offsets from the start of the corpus."""

    spark: SparkSession
    folder: str

    def manifest(self) -> DataFrame:
        """Return one row per shard: ``file``, ``start``, ``n_docs`` and ``n_tokens``."""
        root = lit(f"{Folder(self.spark, self.folder).encoded_uri()}/")
        manifest = self.spark.read.parquet(f"{self.folder}/manifest")
        return manifest.withColumn("file", concat(root, "file"))

    def documents(self) -> DataFrame:
        """Read each ``doc_id``, ``start``, ``n_tokens`` and ``token_ids`` (little-endian uint32)."""

        def decode_documents(shard: Shard, start: int) -> list:
            offsets = sizes_to_offsets(shard.lengths)
            ids = pack_binary(shard.matrix.decode().astype("<u4"), offsets)
            return [shard.doc_ids, start + offsets[:-1], shard.lengths, ids]

        columns = {
            "doc_id": "long",
            "start": "long",
            "n_tokens": "long",
            "token_ids": "binary",
        }
        return _map_shards(self.manifest(), decode_documents, columns)

    def tokens_at(self, positions: Collection[int]) -> DataFrame:
        """Return the ``token`` at each distinct ``position``, reading only the matching shards."""
        unique_positions = np.unique(np.fromiter(positions, np.int64))

        def lookup_tokens(shard: Shard, start: int) -> list:
            shard_positions = unique_positions[
                slice(
                    *np.searchsorted(
                        unique_positions, [start, start + shard.matrix.length]
                    )
                )
            ]
            return [shard_positions, shard.matrix.access(shard_positions - start)]

        first = col("start")
        end = col("start") + col("n_tokens")
        matching_shards = self.manifest().filter(
            exists(lit(unique_positions), lambda p: (p >= first) & (p < end))
        )
        return _map_shards(
            matching_shards, lookup_tokens, {"position": "long", "token": "long"}
        )

    def count(self, tokens: Collection[int]) -> DataFrame:
        """Count the ``occurrences`` of each ``token`` using only wavelet matrix rank queries."""
        unique_tokens = np.unique(np.fromiter(tokens, np.int64))

        def count_tokens(shard: Shard, start: int) -> list:
            return [
                unique_tokens,
                np.fromiter(map(shard.matrix.count, unique_tokens.tolist()), np.int64),
            ]

        counts = _map_shards(
            self.manifest(), count_tokens, {"token": "long", "occurrences": "long"}
        )
        return counts.groupBy("token").agg(F.sum("occurrences").alias("occurrences"))

    def occurrences(self, token: int) -> DataFrame:
        """Find each ``position`` of ``token``, with its ``doc_id`` and in-document ``offset``."""

        def locate_token(shard: Shard, start: int) -> list:
            positions = shard.matrix.locate(token)
            offsets = sizes_to_offsets(shard.lengths)
            doc_idx = np.searchsorted(offsets, positions, "right") - 1
            return [
                start + positions,
                shard.doc_ids.take(doc_idx),
                positions - offsets[doc_idx],
            ]

        columns = {"position": "long", "doc_id": "long", "offset": "long"}
        return _map_shards(self.manifest(), locate_token, columns)


def write_token_shards(
    docs: DataFrame, folder: str, tokenizer: Tokenizer, shard_tokens: int = SHARD_TOKENS
) -> TokenShards:
    """Tokenize ``text`` in ascending ``doc_id`` order and write the shards to a new folder.

    A null or empty text yields only the end-of-text token. Documents are never split, so one longer
    than ``shard_tokens`` gets its own shard. Null ids sort first. Rows with duplicate ids are all
    written, ordered by text hash. Empty input produces no shards, and extra columns are ignored.
    The manifest is written last and marks the folder as complete.
    """
    spark = docs.sparkSession
    root = create_output_folder(spark, folder)

    def write_partition(batches: Batches) -> Batches:
        partition_id = TaskContext.get().partitionId()
        for shard_idx, shard in enumerate(
            _fill_shards(batches, tokenizer, shard_tokens)
        ):
            file_name = f"tokens-{partition_id:06}-{shard_idx:05}.wm.zst"
            shard.write(f"{root}/{file_name}")
            entry = {"file": file_name, "part": partition_id, "number": shard_idx}
            sizes = {"n_docs": len(shard.lengths), "n_tokens": shard.matrix.length}
            yield pa.RecordBatch.from_pylist([entry | sizes])

    sort_keys = [col("doc_id"), xxhash64("text")]
    partitioned = select_id_and_text(docs).repartitionByRange(
        get_shuffle_partitions(spark), *sort_keys
    )
    written = checkpointed(
        map_batches(
            partitioned.sortWithinPartitions(*sort_keys),
            write_partition,
            _WRITE_RESULT_SCHEMA,
        )
    )
    manifest = with_prefix_sums(
        written, [], "part", ["number"], {"start": col("n_tokens")}
    )
    manifest.select("file", "start", "n_docs", "n_tokens").write.parquet(
        f"{folder}/manifest"
    )
    return TokenShards(spark, folder)


def _fill_shards(
    batches: Batches, tokenizer: Tokenizer, shard_tokens: int
) -> Iterator[Shard]:
    """Yield shards as they fill up, carrying the last partial shard over to the next batch."""
    doc_ids = pa.array([], pa.int64())
    lengths = np.zeros(0, np.int64)
    ids = np.zeros(0, tokenizer.dtype)
    for batch in iter_bounded_batches(batches, "text", WordCache.SLICE_BYTES):
        new_ids, new_lengths = tokenizer.encode(batch["text"])
        doc_ids = pa.concat_arrays([doc_ids, batch["doc_id"]])
        ids = np.concatenate([ids, new_ids])
        lengths = np.concatenate([lengths, new_lengths])
        for doc_range in list(iter_bounded_ranges(lengths, shard_tokens))[:-1]:
            n_docs = doc_range.stop - doc_range.start
            n_tokens = lengths[:n_docs].sum()
            yield Shard(
                doc_ids[:n_docs], lengths[:n_docs], WaveletMatrix.build(ids[:n_tokens])
            )
            doc_ids = doc_ids[n_docs:]
            lengths = lengths[n_docs:]
            ids = ids[n_tokens:]
    if len(lengths):
        yield Shard(doc_ids, lengths, WaveletMatrix.build(ids))


def _map_shards(
    manifest: DataFrame, shard_fn: Callable[[Shard, int], list], columns: dict[str, str]
) -> DataFrame:
    """Apply ``shard_fn`` to each shard in ``manifest`` and its start offset, and return the rows."""

    def process_partition(batches: Batches) -> Batches:
        for batch in batches:
            for entry in batch.to_pylist():
                arrays = shard_fn(Shard.read(entry["file"]), entry["start"])
                yield pa.record_batch(arrays, names=list(columns))

    schema = ", ".join(f"{name} {data_type}" for name, data_type in columns.items())
    return map_batches(
        repartition_files(manifest.select("file", "start"), _SHARDS_PER_TASK),
        process_partition,
        schema,
    )
