"""Group near-duplicates into connected components without emitting every pair in a group."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce

from playtrends.operators.components import connected_components
from playtrends.operators.joins import join_salted
from playtrends.session import checkpointed


class SpanningForest:
    """Union-find over ``size`` nodes that reduces a task's edges to at most one per node."""

    def __init__(self, size: int):
        self.roots = np.arange(size)

    def link(self, left: np.ndarray, right: np.ndarray) -> None:
        """Merge the trees of each pair, so ``roots`` maps every node to the smallest in its tree."""
        while True:
            left, right = self.roots[left], self.roots[right]
            is_disjoint = left != right
            if not is_disjoint.any():
                return
            left = left[is_disjoint]
            right = right[is_disjoint]
            np.minimum.at(self.roots, np.maximum(left, right), np.minimum(left, right))
            while not np.array_equal(
                grandparents := self.roots[self.roots], self.roots
            ):
                self.roots = grandparents


def with_component_minimum(
    nodes_df: DataFrame, edges_df: DataFrame, column: str
) -> DataFrame:
    """Replace ``column`` with its minimum over each node's connected component.

    ``nodes_df`` has one row per ``node``, and ``edges_df`` has two columns of node ids.
    """
    components_df = nodes_df.join(connected_components(edges_df), "node", "left")
    components_df = checkpointed(
        components_df.withColumn("root", coalesce("root", "node"))
    )
    minima_df = components_df.groupBy("root").agg(F.min(column).alias(column))
    return join_salted(components_df.drop(column), minima_df, "root", by="node").drop(
        "root"
    )
