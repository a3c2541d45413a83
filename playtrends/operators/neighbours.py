"""Exact k-nearest-neighbour (kNN) self-join that avoids an all-pairs comparison.

Points are partitioned into Voronoi cells around sampled pivots, following Lu et al., "Efficient
Processing of k Nearest Neighbor Joins using MapReduce" (2012). A point's neighbours in its own
cell bound its search radius, and only cells that intersect that radius are searched. With sqrt(n)
pivots sampled from the data, cells are small in dense regions and hold about sqrt(n) points each.
Cells that are still oversized are salted into tiles on both the query and the target side.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
    sha2,
    xxhash64,
)

from playtrends.operators.joins import join_lookup
from playtrends.operators.rows import top_n_per_key
from playtrends.session import checkpointed
from playtrends.tasks import ship_library

TILE_ROWS = 50_000

_MAX_PIVOTS = 50_000
_DISTANCES_PER_BLOCK = 2_000_000
# Allows for floating-point error in distances computed from dot products.
_TOLERANCE = 1e-6


def find_nearest_neighbours(
    points: DataFrame, k: int, tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Find the ``k`` nearest neighbours of each point by Euclidean distance, excluding itself.

    Expects a string ``id`` and a ``vector``. Returns ``id``, ``neighbour_rank``, ``neighbour`` and
    ``distance``. Identical vectors share a hash (``spot``) and are queried once. At most ``k + 1``
    of them are needed as candidates, so further duplicates add no search cost.
    """
    ship_library(points.sparkSession)
    points = checkpointed(
        points.withColumn("spot", sha2(col("vector").cast("string"), 256))
    )
    candidates = top_n_per_key(points, ["spot"], ["id"], k + 1, "copy")
    pivots = points.sparkSession.sparkContext.broadcast(_sample_pivots(candidates))
    targets = _assign_tiles(_assign_cells(candidates, pivots), tile_rows)
    queries = _assign_tiles(_find_candidate_cells(targets, pivots, k + 1), tile_rows)
    matches = _search_cells(queries, targets, k + 1)

    distance_order = ["distance", "neighbour"]
    nearest = top_n_per_key(matches, ["spot"], distance_order, k + 1, "position")
    pairs = join_lookup(points.select("id", "spot"), nearest, ["spot"])
    non_self_pairs = pairs.where(col("id") != col("neighbour"))
    ranked = top_n_per_key(non_self_pairs, ["id"], distance_order, k, "neighbour_rank")
    return ranked.select("id", "neighbour_rank", "neighbour", "distance")


def _sample_pivots(candidates: DataFrame) -> np.ndarray:
    unique_points = candidates.where(col("copy") == 1)
    num_pivots = min(math.isqrt(unique_points.count()), _MAX_PIVOTS)
    # Ordering by the vector hash gives a deterministic pseudo-random sample.
    return np.array(
        [
            row.vector
            for row in unique_points.orderBy("spot").limit(num_pivots).collect()
        ]
    )


def _assign_cells(candidates: DataFrame, pivots: Broadcast) -> DataFrame:
    def assign_nearest_pivot(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            cell, _ = _find_closest_targets(np.stack(batch["vector"]), pivots.value, 1)
            yield batch.assign(cell=cell[:, 0])

    schema = "id string, vector array<double>, spot string, copy long, cell long"
    return candidates.mapInPandas(assign_nearest_pivot, schema)


def _assign_tiles(df: DataFrame, tile_rows: int) -> DataFrame:
    """Hash each cell's rows into ``tiles`` buckets, limiting a ``tile`` to about ``tile_rows``."""
    df = checkpointed(df)
    tile_counts = df.groupBy("cell").agg(ceil(count("*") / tile_rows).alias("tiles"))
    joined = join_lookup(df, tile_counts, ["cell"])
    return joined.withColumn("tile", pmod(xxhash64("spot"), col("tiles")))


def _find_candidate_cells(points: DataFrame, pivots: Broadcast, n: int) -> DataFrame:
    """Pair each distinct vector with every cell that may hold one of its ``n`` nearest points."""

    def prune_cells(tile_pdf: pd.DataFrame) -> pd.DataFrame:
        unique_points = tile_pdf[tile_pdf["copy"] == 1]
        vectors = np.stack(unique_points["vector"])
        own_cell = tile_pdf["cell"].iloc[0]
        _, distances = _find_closest_targets(vectors, np.stack(tile_pdf["vector"]), n)
        radius = distances.max(axis=1) + (_TOLERANCE if len(tile_pdf) >= n else np.inf)
        # All points of another cell lie beyond the hyperplane that bisects the two cells' pivots.
        pivot_dists = np.linalg.norm(pivots.value - pivots.value[own_cell], axis=1)
        candidate_cells = []
        for block in _blocks(len(vectors), len(pivot_dists)):
            sq_dists = _squared_distances(vectors[block], pivots.value)
            plane_dists = (sq_dists - sq_dists[:, [own_cell]]) / np.maximum(
                2 * pivot_dists, _TOLERANCE
            )
            candidate_cells.extend(
                map(np.flatnonzero, plane_dists <= radius[block, None])
            )
        return unique_points[["spot", "vector"]].assign(
            radius=radius, cell=candidate_cells
        )

    schema = "spot string, vector array<double>, radius double, cell array<long>"
    queries = points.groupBy("cell", "tile").applyInPandas(prune_cells, schema)
    return queries.withColumn("cell", explode("cell"))


def _search_cells(queries: DataFrame, targets: DataFrame, n: int) -> DataFrame:
    """Return up to ``n`` nearest targets within the search radius for each query and cell."""

    def search_tile_pair(
        query_pdf: pd.DataFrame, target_pdf: pd.DataFrame
    ) -> pd.DataFrame:
        if query_pdf.empty or target_pdf.empty:
            return pd.DataFrame()
        indices, distances = _find_closest_targets(
            np.stack(query_pdf["vector"]), np.stack(target_pdf["vector"]), n
        )
        query_idx, neighbour_idx = np.nonzero(
            distances <= query_pdf["radius"].to_numpy()[:, None]
        )
        return pd.DataFrame(
            {
                "spot": query_pdf["spot"].to_numpy()[query_idx],
                "neighbour": target_pdf["id"].to_numpy()[
                    indices[query_idx, neighbour_idx]
                ],
                "distance": distances[query_idx, neighbour_idx],
            }
        )

    def replicate_across_tiles(
        df: DataFrame, other_df: DataFrame, key: Column
    ) -> DataFrame:
        """Replicate each row once per tile that ``other_df`` has in the same cell."""
        tile_counts = other_df.select("cell", col("tiles").alias("met")).distinct()
        other_tile = explode(sequence(lit(0), col("met") - 1))
        replicated = join_lookup(df, tile_counts, ["cell"]).withColumn(
            "met", other_tile
        )
        return replicated.select(
            key.alias("key"), *(col(name).alias(name) for name in df.columns)
        )

    keyed_queries = replicate_across_tiles(
        queries, targets, array("cell", "met", "tile")
    )
    keyed_targets = replicate_across_tiles(
        targets, queries, array("cell", "tile", "met")
    )
    cogrouped = keyed_queries.groupBy("key").cogroup(keyed_targets.groupBy("key"))
    return cogrouped.applyInPandas(
        search_tile_pair, "spot string, neighbour string, distance double"
    )


def _find_closest_targets(
    queries: np.ndarray, targets: np.ndarray, n: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and distances of up to ``n`` nearest targets per query, unsorted."""
    n = min(n, len(targets))
    indices = np.empty((len(queries), n), dtype=np.int64)
    for block in _blocks(len(queries), len(targets)):
        indices[block] = _squared_distances(queries[block], targets).argpartition(
            n - 1
        )[:, :n]
    distances = [
        np.linalg.norm(queries - targets[target_idx], axis=1)
        for target_idx in indices.T
    ]
    return indices, np.column_stack(distances)


def _squared_distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return (a * a).sum(axis=1)[:, None] - 2 * a @ b.T + (b * b).sum(axis=1)


def _blocks(num_rows: int, num_targets: int) -> Iterator[slice]:
    """Return row slices whose distance matrix against ``num_targets`` points fits in memory."""
    block_size = max(_DISTANCES_PER_BLOCK // num_targets, 1)
    return (
        slice(start, start + block_size) for start in range(0, num_rows, block_size)
    )
