"""Near-duplicate text detection using SimHash fingerprints and a binary trie self-join."""

from __future__ import annotations

import functools
import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrow_udf,
    bit_count,
    col,
    collect_list,
    explode,
    greatest,
    lit,
    monotonically_increasing_id,
    shiftrightunsigned,
)

from playtrends.llm.frames import document_key, filter_documents_by_key
from playtrends.llm.groups import SpanningForest, with_component_minimum
from playtrends.operators.joins import join_lookup, join_salted
from playtrends.session import checkpointed, get_shuffle_partitions
from playtrends.tasks import ship_library

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
SUBTREE_SIZE = 1 << 15

_FINGERPRINT_BITS = 64
_SEED = 42
# Number of trie levels that Spark descends per join.
_STRIDE = 4
_SHINGLE_BATCH_SIZE = 1 << 15
_PAIR_BATCH_SIZE = 1 << 16


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute a text's 64-bit SimHash as a long.

    A bit is set if it is set in the XXH64 hash of more than half of the shingles. Words are split
    on ASCII whitespace, and only A to Z are lowercased. A text shorter than a shingle is treated
    as one shingle. A text that is null or has no words has fingerprint 0.
    """
    ship_library(SparkSession.active())

    @arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        digests = b"".join(
            _compute_simhash(text.as_py() or b"", shingle_words) for text in texts
        )
        return pa.array(np.frombuffer(digests, "<i8"))

    return simhash(text.cast("string").cast("binary"))


def near_copies(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    subtree_size: int = SUBTREE_SIZE,
) -> DataFrame:
    """Cluster near-duplicates, returning ``doc_id``, ``fingerprint`` and ``component_id`` per row.

    Fingerprints are linked if their Hamming distance is at most ``max_distance``. Each connected
    component is labeled with its smallest document id, which is null only if all its ids are null.
    Null and empty texts are matched by fingerprint like any others, and rows with null or duplicate
    ids each get a result. Empty input returns no rows, and extra columns are ignored.
    """
    fingerprinted = _fingerprint_documents(docs, shingle_words)
    labeled = join_salted(
        fingerprinted,
        _find_components(fingerprinted, max_distance, subtree_size),
        "node",
        by="row",
    )
    columns = ["identity.doc_id", "node", "first.doc_id"]
    return labeled.select(*columns).toDF("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep one row with the smallest id per ``near_copies`` component, preserving all columns."""
    components = _find_components(
        _fingerprint_documents(docs, shingle_words), max_distance, SUBTREE_SIZE
    )
    return filter_documents_by_key(
        docs, components.select(col("first").alias("identity")).distinct()
    )


def find_trie_edges(
    fingerprints: DataFrame, max_distance: int, subtree_size: int = SUBTREE_SIZE
) -> DataFrame:
    """Return edges with the same connected components as all pairs within ``max_distance`` bits.

    ``fingerprints`` is a materialized single-column DataFrame of distinct fingerprints. A trie node
    is a shared bit prefix. Starting with the root paired with itself, each node pair is expanded
    into its child pairs, pruning those whose prefixes differ in too many bits. Spark does this with
    joins until both nodes hold at most ``subtree_size`` fingerprints, regardless of prefix skew. A
    task then traverses the pair down to its leaves and returns at most one edge per fingerprint.
    """
    ship_library(spark := fingerprints.sparkSession)
    fingerprints = fingerprints.toDF("print")
    pairs = spark.range(1, numPartitions=1).selectExpr(
        "id AS one", "id AS other", "0 AS errors"
    )
    task_inputs_by_depth = []
    for depth in range(_STRIDE, _FINGERPRINT_BITS + 1, _STRIDE):
        prefixed = fingerprints.withColumn(
            "node", shiftrightunsigned("print", _FINGERPRINT_BITS - depth)
        )
        pairs = checkpointed(
            _expand_child_pairs(pairs, prefixed.groupBy("node").count(), max_distance)
        )
        is_small = col("size") <= subtree_size
        pair_nodes = pairs.withColumn(
            "node", explode(array_distinct(array("one", "other")))
        )

        members = join_lookup(
            prefixed, pair_nodes.filter(is_small).select("node").distinct(), ["node"]
        )
        subtrees = members.groupBy("node").agg(collect_list("print").alias("prints"))
        small_pairs = pair_nodes.filter(is_small).join(subtrees, "node")
        task_inputs_by_depth.append(small_pairs.withColumn("depth", lit(depth)))
        pairs = pairs.filter(~is_small)
        if not pairs.count():
            break
        members = join_lookup(
            prefixed, pair_nodes.filter(~is_small).select("node").distinct(), ["node"]
        )
        fingerprints = checkpointed(members.select("print"))

    def find_subtree_edges(pair: pa.Table) -> pa.Table:
        values = np.sort(
            pair["prints"].combine_chunks().flatten().to_numpy().view(np.uint64)
        )
        forest = SpanningForest(len(values))
        initial_state = (pair["depth"][0].as_py(), pair["errors"][0].as_py())
        for left, right in iter_close_pairs(values, *initial_state, max_distance):
            forest.link(left, right)
        values, non_root = values.view(np.int64), forest.roots != np.arange(len(values))
        return pa.table(
            {"print": values[non_root], "root": values[forest.roots[non_root]]}
        )

    group_keys = ["depth", "one", "other"]
    task_inputs = functools.reduce(DataFrame.unionByName, task_inputs_by_depth)
    partitioned = task_inputs.repartition(get_shuffle_partitions(spark), *group_keys)
    return partitioned.groupBy(*group_keys).applyInArrow(
        find_subtree_edges, "print long, root long"
    )


def iter_close_pairs(
    values: np.ndarray, depth: int, prefix_distance: int, max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Traverse a pair of subtrees and yield the indices of leaf pairs within ``max_distance`` bits.

    ``values`` are the sorted fingerprints under two nodes at ``depth`` whose prefixes differ in
    ``prefix_distance`` bits, or under one node paired with itself.
    """
    adjacent_xor = values[1:] ^ values[:-1]

    @functools.cache
    def get_offsets(level: int) -> np.ndarray:
        """Return the start offset in ``values`` of each node at ``level``, then the end offset."""
        starts = np.flatnonzero(adjacent_xor >> _FINGERPRINT_BITS - level) + 1
        return np.concatenate([[0], starts, [len(values)]]).astype(np.int32)

    @functools.cache
    def get_children(level: int) -> np.ndarray:
        """Return each node's child index for a next bit of 0 and of 1, or -1 if there is none."""
        starts = get_offsets(level + 1)[:-1]
        table = np.full((2, len(get_offsets(level)) - 1), -1, np.int32)
        parents = np.searchsorted(get_offsets(level), starts, "right") - 1
        table[values[starts] >> _FINGERPRINT_BITS - 1 - level & 1, parents] = np.arange(
            len(starts)
        )
        return table

    stack = [
        (
            depth,
            np.array([[0], [len(get_offsets(depth)) - 2], [prefix_distance]], np.int32),
        )
    ]
    while stack:
        level, pairs = stack.pop()
        starts, ends = get_offsets(level)[pairs[:2]], get_offsets(level)[pairs[:2] + 1]
        # Nodes with one fingerprint never branch, so a single XOR replaces the remaining traversal.
        is_leaf_pair = (ends - starts == 1).all(axis=0)
        left, right = starts[:, is_leaf_pair]
        is_match = (left != right) & (
            np.bitwise_count(values[left] ^ values[right]) <= max_distance
        )
        yield left[is_match], right[is_match]

        left, right, distance = pairs.compress(~is_leaf_pair, axis=1)
        if len(left):
            child_pairs = []
            for left_bit, right_bit in itertools.product((0, 1), repeat=2):
                left_child = get_children(level)[left_bit][left]
                right_child = get_children(level)[right_bit][right]
                child_distance = distance + (left_bit != right_bit)
                is_valid = (
                    (left_child >= 0)
                    & (left_child <= right_child)
                    & (child_distance <= max_distance)
                )
                child_pairs.append(
                    np.stack([left_child, right_child, child_distance]).compress(
                        is_valid, axis=1
                    )
                )
            child_pairs = np.concatenate(child_pairs, axis=1)
            for start in range(0, child_pairs.shape[1], _PAIR_BATCH_SIZE):
                stack.append(
                    (level + 1, child_pairs[:, start : start + _PAIR_BATCH_SIZE])
                )


def _compute_simhash(text: bytes, shingle_words: int) -> bytes:
    words = text.lower().split()
    shingles = map(
        b" ".join, zip(*(words[k:] for k in range(min(shingle_words, len(words)))))
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, itertools.repeat(_SEED)), "<u8"
    )
    bit_counts = np.zeros(_FINGERPRINT_BITS, np.int64)
    for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, _FINGERPRINT_BITS).sum(axis=0, dtype=np.uint16)
    return np.packbits(2 * bit_counts > len(hashes)).tobytes()


def _fingerprint_documents(docs: DataFrame, shingle_words: int) -> DataFrame:
    columns = [document_key(), fingerprint(col("text"), shingle_words)]
    fingerprinted = docs.select(*columns, monotonically_increasing_id())
    return checkpointed(fingerprinted.toDF("identity", "node", "row"))


def _find_components(
    fingerprinted: DataFrame, max_distance: int, subtree_size: int
) -> DataFrame:
    """Label each distinct fingerprint with its component's smallest document key, as ``first``."""
    nodes = checkpointed(
        fingerprinted.groupBy("node").agg(F.min("identity").alias("first"))
    )
    edges = find_trie_edges(nodes.select("node"), max_distance, subtree_size)
    return with_component_minimum(nodes, edges, "first")


def _expand_child_pairs(
    pairs: DataFrame, nodes: DataFrame, max_distance: int
) -> DataFrame:
    """Expand ``pairs`` into child pairs within ``max_distance``, with the larger child's size."""
    children = nodes.select(shiftrightunsigned("node", _STRIDE), "node", "count")
    joined = pairs.join(children.toDF("one", "a", "a_size"), "one")
    joined = joined.join(children.toDF("other", "b", "b_size"), "other")
    diff_bits = col("a").bitwiseXOR(col("b")).bitwiseAND((1 << _STRIDE) - 1)
    distance = col("errors") + bit_count(diff_bits)
    size = greatest("a_size", "b_size")
    # A node paired with itself produces its child pairs in both orders, so keep only one.
    unique_pairs = joined.filter("one != other OR a <= b").select(
        "a", "b", distance, size
    )
    return unique_pairs.toDF("one", "other", "errors", "size").filter(
        col("errors") <= max_distance
    )
