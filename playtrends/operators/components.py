"""Connected components of a graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    when,
)

from playtrends.session import checkpointed, get_shuffle_partitions

_MIN_HUB_DEGREE = 100


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Map each node to the smallest node in its component, as (``node``, ``root``).

    ``edge_list`` has two columns, one per endpoint. Roots and isolated nodes have no output row.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014). Neither step increases the edge count, and the number of
    iterations is logarithmic in path length. A node with more than one partition's share of the
    edges is a hub, and its edges are salted across all partitions to avoid skew.
    """
    src, dst = (col(name) for name in edge_list.columns)
    oriented_edges = edge_list.filter(src != dst).select(
        greatest(src, dst), least(src, dst)
    )
    edges = checkpointed(oriented_edges.toDF("node", "root").distinct())
    hub_threshold = max(
        _MIN_HUB_DEGREE, edges.count() // get_shuffle_partitions(edge_list.sparkSession)
    )
    while True:
        converged, hubs = _check_convergence_and_find_hubs(edges, hub_threshold)
        if converged:
            return edges
        edges = checkpointed(_small_star(_large_star(edges, hubs), hubs))


def _with_min_neighbour(edges: DataFrame, endpoint_col: str, hubs: list) -> DataFrame:
    """Add ``lowest``, the minimum neighbour smaller than ``endpoint_col``, or null if none exists."""
    num_partitions = get_shuffle_partitions(edges.sparkSession)
    num_salts = when(col(endpoint_col).isin(hubs), num_partitions).otherwise(1)
    min_neighbours = (
        edges.groupBy("node").agg(F.min("root")).toDF(endpoint_col, "lowest")
    )
    replicated = min_neighbours.withColumn(
        "salt", explode(sequence(lit(0), num_salts - 1))
    )
    salted_edges = edges.withColumn("salt", pmod(F.hash("node", "root"), num_salts))
    return salted_edges.join(replicated, [endpoint_col, "salt"], "left")


def _large_star(edges: DataFrame, hubs: list) -> DataFrame:
    """Replace each edge's smaller endpoint with that endpoint's minimum neighbour, if smaller."""
    joined = _with_min_neighbour(edges, "root", hubs)
    return joined.select("node", coalesce("lowest", "root").alias("root"))


def _small_star(edges: DataFrame, hubs: list) -> DataFrame:
    """Connect each node and all of its smaller neighbours to its minimum neighbour."""
    root = col("root")
    min_neighbour = col("lowest")
    src = when(root == min_neighbour, col("node")).otherwise(root)
    new_edges = _with_min_neighbour(edges, "node", hubs).select(src, min_neighbour)
    return new_edges.toDF("node", "root").distinct()


def _check_convergence_and_find_hubs(
    edges: DataFrame, hub_threshold: int
) -> tuple[bool, list]:
    """Return whether the graph has converged (all non-root nodes have degree 1), and its hubs.

    Each edge has two endpoints, so there are at most twice as many hubs as shuffle partitions.
    """
    endpoints = edges.select(posexplode(array("node", "root")).alias("side", "end"))
    degrees = endpoints.groupBy("end").agg(
        F.min("side").alias("side"), count("*").alias("edges")
    )
    num_unconverged = count_if((col("side") == 0) & (col("edges") > 1))
    hubs = collect_list(when(col("edges") > hub_threshold, col("end")))
    return tuple(degrees.agg(num_unconverged == 0, hubs).first())
