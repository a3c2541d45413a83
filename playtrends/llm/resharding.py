"""Write sharded Parquet corpora and reshard them with minimal data movement.

A layout is a folder with a ``manifest`` that lists each shard's files in order. The files are plain
Parquet with the original document columns, and are immutable: a new layout writes new files for the
rows it must rewrite and references the existing files for the rest. The old layout therefore stays
valid, and its folder must not be deleted while a newer layout references it.
"""

from __future__ import annotations

import dataclasses
import itertools
from collections import Counter
from collections.abc import Hashable, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    expr,
    floor,
    lit,
    octet_length,
    pmod,
    regexp_extract,
    struct,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import StructType

from playtrends.llm.flow import Transfer, plan_transfers
from playtrends.llm.frames import row_locator, with_prefix_sums, read_locator_files
from playtrends.llm.storage import create_output_folder
from playtrends.operators.joins import join_lookup
from playtrends.session import checkpointed

ROW_OVERHEAD = 16

_CHUNK_ROWS = 1 << 12
_NUM_FILE_CHUNKS = 64


def text_size() -> Column:
    """Return a document's size: its text length in UTF-8 bytes (0 if null) plus fixed overhead."""
    return zeroifnull(octet_length("text")).cast("long") + ROW_OVERHEAD


def compute_even_capacities(total_bytes: int, n_shards: int) -> dict[int, int]:
    """Split ``total_bytes`` across shards numbered from 0. Capacities differ by at most 1 byte."""
    return {shard: (total_bytes + shard) // n_shards for shard in range(n_shards)}


@dataclasses.dataclass(frozen=True)
class ShardLayout:
    """A sharded corpus in a folder. ``size`` computes a document's size and must be positive."""

    spark: SparkSession
    folder: str
    size: Column = dataclasses.field(default_factory=text_size)

    def manifest(self) -> DataFrame:
        """Read the manifest, which has one row per ``file``.

        The other columns are ``shard``, ``first_slot``, ``first_byte``, ``n_rows`` and ``n_bytes``.
        """
        return self.spark.read.parquet(f"{self.folder}/manifest")

    def schema(self) -> StructType:
        """Return the document schema."""
        return self.spark.read.parquet(f"{self.folder}/schema").schema

    def sizes(self) -> dict[int, int]:
        """Return the size in bytes of each non-empty shard."""
        return dict(self.manifest().groupBy("shard").sum("n_bytes").collect())

    def read(self, files: DataFrame | None = None) -> DataFrame:
        """Read each ``document`` as a struct with its ``size``, ``shard`` and consecutive ``slot``.

        Pass a subset of the manifest as ``files`` to read only those files.
        """
        files = self.manifest() if files is None else files
        paths = [row.file for row in files.select("file").collect()]
        rows = self._located(read_locator_files(self.spark, paths, self.schema()))
        joined = join_lookup(
            rows, files.select("file", "shard", "first_slot"), ["file"]
        )
        slot = (col("first_slot") + col("row")).alias("slot")
        return joined.select("shard", slot, "size", "document", "file")

    def _located(self, df: DataFrame) -> DataFrame:
        columns = [
            row_locator(df).alias("at"),
            self.size.alias("size"),
            struct("*").alias("doc"),
        ]
        return df.select(*columns).select("at.*", "size", col("doc").alias("document"))

    def _store(
        self, df: DataFrame, reused_files: DataFrame | None = None
    ) -> ShardLayout:
        """Write each ``document`` to its ``shard``, ordered after that shard's ``reused_files``."""
        create_output_folder(self.spark, self.folder)
        documents = df.select("document.*")
        documents.limit(0).write.parquet(f"{self.folder}/schema")
        partition_col = "shard"
        while partition_col in map(str.lower, documents.columns):
            partition_col += "_"
        flattened = df.select("document.*", col("shard").alias(partition_col))
        flattened.write.partitionBy(partition_col).parquet(f"{self.folder}/data")

        reader = self.spark.read.schema(self.schema()).option(
            "recursiveFileLookup", True
        )
        rows_by_file = self._located(reader.parquet(f"{self.folder}/data")).groupBy(
            "file"
        )
        files = rows_by_file.agg(
            count("*").alias("n_rows"), F.sum("size").alias("n_bytes")
        )
        shard = regexp_extract("file", r"=(-?\d+)/[^/]*$", 1).cast("int")
        chunk = pmod(xxhash64("n_bytes"), lit(_NUM_FILE_CHUNKS))
        files = files.withColumns({"shard": shard, "chunk": chunk, "order": lit(0)})
        if reused_files is not None:
            existing = reused_files.withColumns(
                {"chunk": lit(-1), "order": col("first_slot")}
            )
            files = files.unionByName(existing.select(*files.columns))
        sum_cols = {"first_slot": col("n_rows"), "first_byte": col("n_bytes")}
        manifest = with_prefix_sums(
            checkpointed(files), ["shard"], "chunk", ["order", "file"], sum_cols
        )
        manifest.drop("chunk", "order").hint("rebalance").write.parquet(
            f"{self.folder}/manifest"
        )
        return self


def write_layout(
    docs: DataFrame, shard: Column, folder: str, size: Column | None = None
) -> ShardLayout:
    """Write documents to a new folder, partitioned by ``shard``. Null values map to shard 0.

    Documents are not shuffled, so a skewed shard is still written in parallel by all tasks.
    """
    layout = ShardLayout(
        docs.sparkSession, folder, text_size() if size is None else size
    )
    shard_id = zeroifnull(shard.cast("int"))
    return layout._store(
        docs.select(shard_id.alias("shard"), struct("*").alias("document"))
    )


def reshard(
    layout: ShardLayout,
    capacities: Mapping[int, int],
    folder: str,
    zones: Mapping[int, Hashable] | None = None,
) -> ShardLayout:
    """Reshard ``layout`` into a new folder, given each shard's capacity in bytes.

    A minimum-cost flow determines how many bytes each source shard transfers to each other shard.
    A shard retains its leading rows and transfers the rest in contiguous blocks. Only files that
    overlap a transferred block are read and rewritten.

    Rows are never split, so a shard can deviate from its capacity by about the size of the largest
    row, and stays empty if there are too few rows. All rows are preserved unchanged, including
    nulls, duplicates and extra columns. An empty layout stays empty.
    """
    transfers = plan_transfers(layout.sizes(), capacities, zones)
    transfers.sort(key=lambda transfer: (transfer.old, transfer.new != transfer.old))
    blocks = _align_transfers_to_rows(transfers, _find_boundary_rows(layout, transfers))
    blocks = _build_broadcast_table(layout.spark, blocks, "shard", "new", "lo", "hi")

    first_moved_slots = (
        blocks.filter("new != shard").groupBy("shard").agg(F.min("lo").alias("leaves"))
    )
    files = checkpointed(
        layout.manifest().join(broadcast(first_moved_slots), "shard", "left")
    )
    needs_rewrite = coalesce(
        col("first_slot") + col("n_rows") > col("leaves"), lit(False)
    )
    rows = (
        layout.read(files.filter(needs_rewrite))
        .join(blocks, "shard")
        .filter("slot >= lo AND slot < hi")
    )
    reassigned = rows.select(col("new").alias("shard"), "document")
    return dataclasses.replace(layout, folder=folder)._store(
        reassigned, files.filter(~needs_rewrite)
    )


def _build_broadcast_table(
    spark: SparkSession, rows: Sequence[tuple[int, ...]], *columns: str
) -> DataFrame:
    """Build a broadcast DataFrame with one row per transfer.

    Each augmenting path of the flow saturates an edge, so there are few transfers per shard.
    """
    schema = pa.schema(dict.fromkeys(columns, pa.int64()))
    table = pa.Table.from_pylist([dict(zip(columns, row)) for row in rows], schema)
    return broadcast(spark.createDataFrame(table))


def _find_boundary_rows(
    layout: ShardLayout, transfers: Sequence[Transfer]
) -> dict[int, Row]:
    """Find the row containing each transfer's first byte, skipping each shard's first transfer."""
    shard_offsets, boundaries = Counter(), []
    for i, transfer in enumerate(transfers):
        if shard_offsets[transfer.old]:
            boundaries.append((i, transfer.old, shard_offsets[transfer.old]))
        shard_offsets[transfer.old] += transfer.size
    boundaries = _build_broadcast_table(
        layout.spark, boundaries, "number", "shard", "cut"
    )
    boundaries = (
        layout.manifest()
        .join(boundaries, "shard")
        .withColumn("cut", expr("cut - first_byte"))
    )
    boundaries = checkpointed(boundaries.filter("cut >= 0 AND cut < n_bytes"))

    rows = layout.read(boundaries.dropDuplicates(["file"])).select(
        "file", "slot", "size"
    )
    rows = checkpointed(rows.withColumn("chunk", floor(col("slot") / _CHUNK_ROWS)))
    rows = with_prefix_sums(rows, ["file"], "chunk", ["slot"], {"offset": col("size")})
    matched = rows.join(broadcast(boundaries), "file").filter(
        "cut >= offset AND cut < offset + size"
    )
    boundary_rows = matched.select(
        "number", "slot", "size", expr("cut - offset").alias("before")
    )
    return {row.number: row for row in boundary_rows.collect()}


def _align_transfers_to_rows(
    transfers: Sequence[Transfer], boundary_rows: Mapping[int, Row]
) -> list[tuple[int, int, int, int]]:
    """Convert byte transfers to slot ranges: (old shard, new shard, start, exclusive end).

    A boundary row goes to the side that keeps both shards closest to their planned sizes, given
    the rounding error from earlier boundaries, so that errors do not accumulate.
    """
    excess = Counter()
    starts = [0] * len(transfers)
    ends = [2**63 - 1] * len(transfers)
    for i, (left, right) in enumerate(itertools.pairwise(transfers), 1):
        if row := boundary_rows.get(i):
            candidates = [
                (row.slot, -row.before),
                (row.slot + 1, row.size - row.before),
            ]
            _, slot, delta = min(
                (
                    max(abs(excess[left.new] + delta), abs(excess[right.new] - delta)),
                    slot,
                    delta,
                )
                for slot, delta in candidates
                if slot >= starts[i - 1]
            )
            excess[left.new] += delta
            excess[right.new] -= delta
            ends[i - 1] = starts[i] = slot
    blocks = zip(transfers, starts, ends)
    return [
        (transfer.old, transfer.new, start, end)
        for transfer, start, end in blocks
        if start < end
    ]
