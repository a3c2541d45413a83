"""Embedding near-duplicate detection using subspace range joins, with no false negatives.

Unit vectors with cosine similarity of at least ``t`` lie within a squared distance of ``2 - 2t``.
Coordinates are split into blocks, and each block gets a share of that distance budget proportional
to its width. By the pigeonhole principle, a matching pair is within budget in at least one block.
A fixed rotation is applied first to spread the variance, so all blocks are about equally selective.

Rotated coordinates are quantized to small integers, and the budget is widened to cover the rounding
error. Block distances are then exact, so all tasks agree on the first block that matches a pair.
Only that block counts the pair, which deduplicates candidate pairs without shuffling them.
"""

from __future__ import annotations

import functools
import math
from collections.abc import Iterator
from statistics import NormalDist

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    count_if,
    exists,
    explode,
    expr,
    forall,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    size,
    struct,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import BinaryType, StructField, StructType

from playtrends.llm.arrays import pack_binary, unpack_binary
from playtrends.llm.groups import SpanningForest, with_component_minimum
from playtrends.operators.joins import join_lookup, join_salted
from playtrends.session import checkpointed, get_shuffle_partitions
from playtrends.tasks import Batches, map_batches

MIN_COSINE = 0.9
BLOCK_WIDTH = 8
# Target number of vector components per grid cell. A task holds about eight times as many.
MAX_VALUES_PER_CELL = 1 << 20

_QUANTIZATION_SCALE = 1024
_MIN_SPLITS = 2
_CELLS_PER_TILE = 4
_ASSIGNMENT_BATCH_SIZE = 1 << 15
_LEAF_ROWS = 256
_COMPARISON_BATCH_ROWS = 2048
_DENSITY_THRESHOLD = 1 / 32
_CELL_KEYS = ["width", "block", "cell"]


def find_near_duplicates(
    embeddings_df: DataFrame,
    min_cosine: float = MIN_COSINE,
    cell_values: int = MAX_VALUES_PER_CELL,
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id`` and a ``kept`` flag for every input row.

    Two rows are linked if the double-precision cosine similarity of their ``embedding`` is at least
    ``min_cosine``. Each connected component is identified by its smallest id, and one row with that
    id is kept. Identical vectors are linked, and are deduplicated before comparison with others.

    Vectors that are null, empty or zero, or contain a null or non-finite value, have no links.
    Vectors of different dimensions are never linked. Rows with null or duplicate ids are treated
    like any others. Empty input returns no rows, and other columns are ignored.
    """
    if not -1 <= min_cosine <= 1:
        raise ValueError("A cosine lies between -1 and 1")
    vec_id = col("vec_id").cast("long")
    vector = _valid_vector_or_null(col("embedding"))
    rows_df = embeddings_df.select(vec_id, vector, monotonically_increasing_id())
    rows_df = checkpointed(
        rows_df.toDF("vec_id", "vector", "row").withColumn("digest", _hash_vector())
    )
    first_row = F.min(struct(col("vec_id").isNull(), "vec_id", "row")).alias("first")
    agg_exprs = [F.min("row").alias("node"), count("*").alias("n"), first_row]
    distinct_df = (
        rows_df.filter(col("vector").isNotNull()).groupBy("vector").agg(*agg_exprs)
    )
    points_df = checkpointed(_with_coordinates(distinct_df))

    matches_df = checkpointed(
        _join_blocks(points_df.drop("first"), min_cosine, cell_values)
    )
    link_counts_df = matches_df.groupBy("node").agg(F.sum("partners").alias("partners"))
    nodes_df = points_df.select(_hash_vector().alias("digest"), "node", "n", "first")
    components_df = with_component_minimum(
        nodes_df, matches_df.select("node", "root"), "first"
    )
    result_df = join_salted(
        rows_df, components_df.join(link_counts_df, "node", "left"), "digest", by="row"
    )
    return result_df.select(
        "vec_id",
        (zeroifnull(col("n") - 1) + zeroifnull("partners")).alias("n_links"),
        coalesce("first.vec_id", "vec_id").alias("component_id"),
        (coalesce("first.row", "row") == col("row")).alias("kept"),
    )


def _valid_vector_or_null(vector: Column) -> Column:
    is_finite = forall(
        vector, lambda value: coalesce(F.abs(value) < math.inf, lit(False))
    )
    return when(is_finite & exists(vector, lambda value: value != 0), vector)


def _hash_vector() -> Column:
    """Hash ``vector`` to a 128-bit join key, so joining results to rows does not shuffle vectors."""
    return struct(*(xxhash64(lit(seed), "vector") for seed in range(2)))


def _to_scaled_matrix(vectors: pa.Array) -> np.ndarray:
    """Stack equal-length vectors as doubles, scaled by powers of two so squares cannot overflow."""
    matrix = vectors.flatten().to_numpy().astype(float).reshape(len(vectors), -1)
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _unpack_coordinates(points: pa.RecordBatch) -> np.ndarray:
    """Decode the quantized coordinates. Their products and sums are exact even in float32."""
    return (
        unpack_binary(points["coordinates"], np.int16)[0]
        .reshape(len(points), -1)
        .astype(np.float32)
    )


def _split_by_dimension(batches: Batches) -> Iterator[tuple[int, pa.RecordBatch]]:
    for batch in batches:
        for width in batch["width"].unique():
            yield width.as_py(), batch.filter(pc.equal(batch["width"], width))


@functools.lru_cache(maxsize=4)
def _build_rotation_matrix(width: int) -> np.ndarray:
    return np.linalg.qr(np.random.default_rng(width).standard_normal((width, width))).Q


def _blocks(width: int, min_cosine: float) -> list[tuple[slice, int]]:
    """Return each block's coordinate slice and its share of the squared-distance budget."""
    budget = (
        _QUANTIZATION_SCALE * math.sqrt(2 - 2 * min_cosine) + math.sqrt(width)
    ) ** 2
    block_axes = np.array_split(np.arange(width), math.ceil(width / BLOCK_WIDTH))
    return [
        (slice(axes[0], axes[-1] + 1), math.ceil(budget * len(axes) / width))
        for axes in block_axes
    ]


def _with_coordinates(nodes_df: DataFrame) -> DataFrame:
    def rotate_and_quantize(batches: Batches) -> Batches:
        for width, batch in _split_by_dimension(batches):
            matrix = _to_scaled_matrix(batch["vector"])
            rotated = (
                matrix
                / np.linalg.norm(matrix, axis=1, keepdims=True)
                @ _build_rotation_matrix(width)
            )
            quantized = np.rint(_QUANTIZATION_SCALE * rotated).astype(np.int16).ravel()
            offsets = width * np.arange(len(batch) + 1)
            yield batch.append_column("coordinates", pack_binary(quantized, offsets))

    with_width_df = nodes_df.withColumn("width", size("vector"))
    schema = StructType(
        [*with_width_df.schema, StructField("coordinates", BinaryType())]
    )
    return map_batches(with_width_df, rotate_and_quantize, schema.toNullable())


def _find_probe_cells(
    block: np.ndarray, budget: int, num_splits: int, stddev: float
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Find each row's home cell and probe cells in a grid of ``2 ** num_splits`` cells.

    Each pair of cells is probed in one direction only, and only by rows in range of the other cell.
    """
    rows = np.arange(len(block))
    cells = np.zeros_like(rows)
    home_cells = np.zeros_like(rows)
    sq_dists = np.zeros(len(block))
    for axis, values in enumerate(block.T):
        num_bins = 1 << len(range(axis, num_splits, block.shape[1]))
        quantiles = [
            round(NormalDist(0, stddev).inv_cdf(k / num_bins))
            for k in range(1, num_bins)
        ]
        edges = np.array([-np.inf, *quantiles, np.inf])
        home_cells = home_cells * num_bins + np.searchsorted(edges, values, "right") - 1
        coords = values[rows, None]
        bin_sq_dists = (
            sq_dists[:, None] + (coords - np.clip(coords, edges[:-1], edges[1:])) ** 2
        )
        in_range, bins = np.nonzero(bin_sq_dists <= budget)
        rows = rows[in_range]
        cells = cells[in_range] * num_bins + bins
        sq_dists = bin_sq_dists[in_range, bins]
    home_cells = home_cells[rows]
    keep_mask = (
        2 * ((cells - home_cells) % (1 << num_splits)) - (home_cells < cells)
        < 1 << num_splits
    )
    return rows[keep_mask], cells[keep_mask], (cells == home_cells)[keep_mask]


def _assign_cells(
    points_df: DataFrame, min_cosine: float, num_splits: int
) -> DataFrame:
    """Replicate each point to its home cell and probe cells in every block."""
    chunk_size = max(16, _ASSIGNMENT_BATCH_SIZE >> num_splits)

    def replicate_to_cells(batches: Batches) -> Batches:
        for width, batch in _split_by_dimension(batches):
            names = [*batch.schema.names, "block", "cell", "home"]
            stddev = _QUANTIZATION_SCALE / width**0.5
            for start in range(0, len(batch), chunk_size):
                chunk = batch.slice(start, chunk_size)
                coordinates = _unpack_coordinates(chunk)
                for block, (axes, budget) in enumerate(_blocks(width, min_cosine)):
                    rows, *cell_columns = _find_probe_cells(
                        coordinates[:, axes], budget, num_splits, stddev
                    )
                    columns = [
                        *chunk.take(rows).columns,
                        np.full(len(rows), block),
                        *cell_columns,
                    ]
                    yield pa.record_batch(columns, names=names)

    cell_ddl = "block long, cell long, home boolean"
    return map_batches(
        points_df,
        replicate_to_cells,
        f"{points_df.schema.toNullable().toDDL()}, {cell_ddl}",
    )


def _assign_tiles(
    points_df: DataFrame, min_cosine: float, cell_values: int
) -> DataFrame:
    """Assign points to cells, adding each one's ``tile`` and its task's ``low`` and ``high`` tiles.

    Skewed cells hash their home points and probe points into separate tiles. Probe points are never
    compared with each other, so however many there are, they are replicated only once per home tile.
    """
    total_values = points_df.agg(F.sum("width")).first()[0] or 1
    num_splits = max(_MIN_SPLITS, math.ceil(math.log2(total_values / cell_values)))
    is_home = col("home")
    values_per_tile = _CELLS_PER_TILE * cell_values
    by_cell = _assign_cells(
        points_df.select("width", "coordinates"), min_cosine, num_splits
    ).groupBy(*_CELL_KEYS)
    counts_df = by_cell.agg(
        count_if(is_home).alias("homes"), count_if(~is_home).alias("visitors")
    )
    skewed_df = counts_df.filter(
        expr("(homes + visitors) * width") > values_per_tile
    ).withColumns(
        {
            name: ceil(col(name) * col("width") / values_per_tile)
            for name in ("homes", "visitors")
        }
    )

    assigned_df = join_lookup(
        _assign_cells(points_df, min_cosine, num_splits), skewed_df, _CELL_KEYS, "left"
    )
    home_tiles = coalesce("homes", lit(1))
    probe_tiles = zeroifnull("visitors")
    salt = xxhash64("node")
    use_home_tile = is_home | (probe_tiles == 0)
    tile = when(use_home_tile, pmod(salt, home_tiles)).otherwise(
        home_tiles + pmod(salt, probe_tiles)
    )
    last_tile = home_tiles + when(is_home, probe_tiles).otherwise(0) - 1
    tiled_df = assigned_df.filter(home_tiles > 0).withColumn("tile", tile)
    tiled_df = tiled_df.withColumn("met", explode(sequence(lit(0), last_tile)))
    tiled_df = tiled_df.withColumns(
        {"low": least("tile", "met"), "high": greatest("tile", "met")}
    )
    return tiled_df.drop("homes", "visitors", "met")


def _join_blocks(
    points_df: DataFrame, min_cosine: float, cell_values: int
) -> DataFrame:
    """Return each linked ``node`` with its per-task ``root`` and link count (``partners``)."""

    def join_tile_pair(table: pa.Table) -> pa.Table:
        return _join_tiles(table.combine_chunks().to_batches()[0], min_cosine)

    group_keys = [*_CELL_KEYS, "low", "high"]
    num_partitions = get_shuffle_partitions(points_df.sparkSession)
    tiled_df = _assign_tiles(points_df, min_cosine, cell_values).repartition(
        num_partitions, *group_keys
    )
    return tiled_df.groupBy(*group_keys).applyInArrow(
        join_tile_pair, "node long, root long, partners long"
    )


def _join_tiles(points: pa.RecordBatch, min_cosine: float) -> pa.Table:
    width, block, low, high = (
        points[c][0].as_py() for c in ("width", "block", "low", "high")
    )
    node_ids, row_counts, tiles = (
        points[name].to_numpy() for name in ("node", "n", "tile")
    )
    is_home = points["home"].to_numpy(zero_copy_only=False)
    matrix = _to_scaled_matrix(points["vector"])
    coordinates = _unpack_coordinates(points)
    norms = np.linalg.norm(matrix, axis=1)
    blocks = _blocks(width, min_cosine)[: block + 1]
    *prior_subspaces, current_subspace = (
        _Subspace(coordinates[:, axes], budget) for axes, budget in blocks
    )

    forest = SpanningForest(len(points))
    link_counts = np.zeros(len(points), np.int64)
    for left_tile, right_tile in {(low, high), (high, low)}:
        home_rows = np.flatnonzero(is_home & (tiles == left_tile))
        candidates = np.flatnonzero(tiles == right_tile)
        for left, right, i, j in current_subspace.range_join(home_rows, candidates):
            cosines = _compute_dot_products(matrix, left, right, i, j) / (
                norms[left][i] * norms[right][j]
            )
            i = i[cosines >= min_cosine]
            j = j[cosines >= min_cosine]
            for subspace in prior_subspaces:
                if len(i):
                    is_new = ~subspace.within_budget(left, right, i, j)
                    i, j = i[is_new], j[is_new]
            np.add.at(link_counts, left[i], row_counts[right][j])
            np.add.at(link_counts, right[j], row_counts[left][i])
            forest.link(left[i], right[j])
    result = pa.table(
        {"node": node_ids, "root": node_ids[forest.roots], "partners": link_counts}
    )
    return result.filter(link_counts > 0)


def _compute_dot_products(
    matrix: np.ndarray,
    left: np.ndarray,
    right: np.ndarray,
    i: np.ndarray,
    j: np.ndarray,
) -> np.ndarray:
    """Return the dot products of matrix rows ``left[i]`` and ``right[j]``."""
    if len(i) > _DENSITY_THRESHOLD * len(left) * len(right):
        return (matrix[left] @ matrix[right].T)[i, j]
    return np.einsum(
        "ij,ij->i", matrix.take(left[i], axis=0), matrix.take(right[j], axis=0)
    )


class _Subspace:
    """A task's points projected onto one coordinate block."""

    def __init__(self, block: np.ndarray, budget: int):
        self._block = np.ascontiguousarray(block)
        self._budget = budget
        self._squares = np.einsum("ij,ij->i", block, block)
        self._joined = np.zeros(len(block), bool)

    def within_budget(
        self, left: np.ndarray, right: np.ndarray, i: np.ndarray, j: np.ndarray
    ) -> np.ndarray:
        """Check whether ``left[i]`` and ``right[j]`` are within this block's distance budget."""
        sq_norm_sums = self._squares[left][i] + self._squares[right][j]
        return (
            sq_norm_sums - 2 * _compute_dot_products(self._block, left, right, i, j)
            <= self._budget
        )

    def range_join(
        self, home_rows: np.ndarray, candidates: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield in-range pairs not yet yielded by any call, as ``left[i]`` and ``right[j]``.

        Home rows are recursively bisected along their widest axis, as in a k-d tree. Each half
        keeps only the candidates within range of its bounding box.
        """
        stack = [(home_rows, candidates)] if len(home_rows) else []
        while stack:
            home_rows, candidates = stack.pop()
            candidates = candidates[~self._joined[candidates]]
            home_coords = self._block[home_rows]
            candidate_coords = self._block.take(candidates, axis=0)
            box_min = home_coords.min(axis=0)
            box_max = home_coords.max(axis=0)
            gaps = candidate_coords - np.minimum(
                np.maximum(candidate_coords, box_min), box_max
            )
            candidates = candidates[np.einsum("ij,ij->i", gaps, gaps) <= self._budget]
            if len(home_rows) > _LEAF_ROWS:
                sorted_rows = home_rows[
                    np.argsort(home_coords[:, (box_max - box_min).argmax()])
                ]
                stack += [(half, candidates) for half in np.array_split(sorted_rows, 2)]
                continue
            self._joined[home_rows] = True
            # Augment both matrices so that a single product gives all squared distances.
            left_matrix = np.column_stack(
                [
                    -2 * home_coords,
                    self._squares[home_rows],
                    np.ones_like(home_coords[:, 0]),
                ]
            )
            for start in range(0, len(candidates), _COMPARISON_BATCH_ROWS):
                chunk = candidates[start : start + _COMPARISON_BATCH_ROWS]
                sq_norms = self._squares[chunk]
                right_matrix = np.column_stack(
                    [self._block[chunk], np.ones_like(sq_norms), sq_norms]
                )
                i, j = np.divmod(
                    np.flatnonzero(left_matrix @ right_matrix.T <= self._budget),
                    len(chunk),
                )
                is_unique = ~self._joined[chunk][j] | (home_rows[i] < chunk[j])
                yield home_rows, chunk, i[is_unique], j[is_unique]
