"""Tests for SimHash fingerprints and trie search against brute-force reference implementations."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest
import xxhash

from playtrends.llm import queries, simhash
from tests.llm.corpus import (
    connected_components,
    documents,
    edge_case_rows,
    read_sample_rows,
)


def reference_fingerprint(text):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = (
        [words[n : n + 3] for n in range(max(1, len(words) - 2))] if words else []
    )
    hashes = [
        xxhash.xxh64(" ".join(shingle).encode(), seed=42).intdigest()
        for shingle in shingles
    ]
    return sum(
        (2 * sum(h >> bit & 1 for h in hashes) > len(hashes)) << bit
        for bit in range(64)
    )


def brute_force_close_pairs(fingerprints, max_distance):
    values = np.array(fingerprints, np.uint64)
    return np.argwhere(
        np.triu(np.bitwise_count(values[:, None] ^ values) <= max_distance, 1)
    )


def reference_dedup_results(rows):
    fingerprints = [reference_fingerprint(text) for _, text in rows]
    roots = connected_components(
        len(rows), brute_force_close_pairs(fingerprints, 2).tolist()
    )
    root_id_pairs = [
        (root, doc_id) for root, (doc_id, _) in zip(roots, rows) if doc_id is not None
    ]
    min_id_by_root = dict(sorted(root_id_pairs, reverse=True))
    return [
        (row[0], fp, min_id_by_root.get(root))
        for row, fp, root in zip(rows, fingerprints, roots)
    ]


def generate_clustered_fingerprints(count, bits=64):
    """Generate chains and clusters of distinct fingerprints by flipping 1-3 bits per step."""
    rng = random.Random(4)
    fingerprints = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(count // 10))]
    for _ in range(count):
        flipped_bits = rng.sample(range(64 - bits, 64), rng.randint(1, 3))
        fingerprints.append(
            rng.choice(fingerprints) ^ sum(1 << bit for bit in flipped_bits)
        )
    return sorted(set(fingerprints))


@pytest.mark.parametrize("max_distance", [0, 1, 2, 5])
def test_trie_traversal_yields_each_close_pair_once(max_distance):
    fingerprints = generate_clustered_fingerprints(2000)
    batches = simhash.iter_close_pairs(
        np.array(fingerprints, np.uint64), 0, 0, max_distance
    )
    pairs = sorted(
        pair for left, right in batches for pair in np.c_[left, right].tolist()
    )
    assert pairs == brute_force_close_pairs(fingerprints, max_distance).tolist()


def test_splitting_skewed_prefixes_preserves_connected_components(spark):
    fingerprints = sorted(
        {
            *generate_clustered_fingerprints(1500),
            *(fp >> 7 for fp in generate_clustered_fingerprints(1000, bits=20)),
        }
    )
    signed_values = np.array(fingerprints, np.uint64).view(np.int64).tolist()
    fingerprints_df = spark.createDataFrame(
        [(value,) for value in signed_values], "value long"
    )
    index_by_value = {value: n for n, value in enumerate(signed_values)}
    edges = [
        map(index_by_value.get, row)
        for row in simhash.find_trie_edges(fingerprints_df, 2, 150).collect()
    ]
    expected = connected_components(
        len(fingerprints), brute_force_close_pairs(fingerprints, 2).tolist()
    )
    assert connected_components(len(fingerprints), edges) == expected


def test_deduplicates_edge_case_rows_and_synthetic_near_duplicates(spark):
    words = [f"w{n}" for n in range(3000)]
    rows = edge_case_rows() + [(n, " ".join(words[n:]).upper()) for n in range(6)]
    docs_df = documents(spark, rows)
    expected = reference_dedup_results(rows)
    actual = simhash.near_copies(docs_df).collect()
    assert Counter(
        (doc_id, fp % 2**64, root) for doc_id, fp, root in actual
    ) == Counter(expected)
    assert len({fp for _, fp, root in expected if root == 0}) > 1

    deduplicated_df = simhash.drop_near_duplicates(docs_df)
    assert deduplicated_df.schema.names == docs_df.columns
    expected_rows = {
        row for row, (doc_id, _, root) in zip(rows, expected) if doc_id == root
    }
    assert Counter(row[:2] for row in deduplicated_df.collect()) == Counter(
        expected_rows
    )


def test_empty_table(spark):
    assert simhash.near_copies(documents(spark, [])).isEmpty()


def test_query_matches_reference_on_sample_table(spark, sample):
    expected = reference_dedup_results(sorted(read_sample_rows(sample("sf0.001"))))
    actual = sorted(queries.simhash_near_duplicates(spark, sample("sf0.001")).collect())
    assert actual == [(doc_id, f"{fp:016x}", root) for doc_id, fp, root in expected]
