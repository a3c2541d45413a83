"""Tests that the subspace join finds exactly the same pairs as a brute-force comparison."""

from __future__ import annotations

import math

import numpy as np
import pytest

from playtrends.llm import embedding_dedup, queries
from tests.builders import create_df
from tests.llm.corpus import connected_components, with_conflicting_columns


def create_vectors_df(spark, rows, element_type="float"):
    df = create_df(spark, f"vec_id long, embedding array<{element_type}>", rows)
    return with_conflicting_columns(df)


def random_vectors_at_cosine(rng, vectors, cosines):
    """Return a random unit vector at the given cosine similarity to each input unit vector."""
    orthogonal = rng.standard_normal(vectors.shape)
    orthogonal -= (orthogonal * vectors).sum(axis=1, keepdims=True) * vectors
    orthogonal /= np.linalg.norm(orthogonal, axis=1, keepdims=True)
    return cosines[:, None] * vectors + np.sqrt(1 - cosines**2)[:, None] * orthogonal


@pytest.mark.parametrize(
    "width, cell_values", [(64, 1 << 20), (64, 4000), (13, 500), (3, 200)]
)
def test_edges_and_components_match_brute_force(spark, width, cell_values):
    rng = np.random.default_rng(width)
    base = rng.standard_normal((500, width))
    base /= np.linalg.norm(base, axis=1, keepdims=True)
    near_threshold = random_vectors_at_cosine(rng, base, rng.uniform(0.899, 0.901, 500))
    transitive = random_vectors_at_cosine(rng, near_threshold[:100], np.full(100, 0.91))
    cluster = random_vectors_at_cosine(rng, base[[0] * 600], rng.uniform(0.93, 1, 600))
    matrix = np.vstack(
        [base, near_threshold, transitive, cluster, base[[0, 1] * 40], 7 * base[:9]]
    )
    matrix = rng.permutation(matrix).astype(np.float32).astype(float)

    unit_vectors = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    adjacency = (unit_vectors @ unit_vectors.T >= 0.9) & ~np.eye(
        len(unit_vectors), dtype=bool
    )
    roots = connected_components(
        len(unit_vectors), np.argwhere(np.triu(adjacency)).tolist()
    )
    expected = [
        (n, adjacency[n].sum(), root, n == root) for n, root in enumerate(roots)
    ]
    vectors_df = create_vectors_df(spark, list(enumerate(matrix.tolist())))
    result_df = embedding_dedup.find_near_duplicates(
        vectors_df, cell_values=cell_values
    )
    assert sorted(result_df.collect()) == expected


def test_task_size_is_bounded_with_vectors_replicated_once_per_cell(spark):
    matrix = np.random.default_rng(0).standard_normal((2048, 64))
    nodes_df = create_df(
        spark, "node long, vector array<double>", list(enumerate(matrix.tolist()))
    )
    tiled_df = embedding_dedup._assign_tiles(
        embedding_dedup._with_coordinates(nodes_df), 0.9, 32 * 64
    )
    rows = tiled_df.select("block", "cell", "low", "high", "node", "home").toPandas()
    assert rows.groupby(["block", "cell"]).size().min() > 10 * 32
    assert rows.groupby(["block", "cell", "low", "high"]).size().max() <= 8 * 32
    assert not rows[~rows.home].duplicated(["block", "cell", "node"]).any()


def test_invalid_vectors_have_no_matches(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
    ] * 2
    valid_rows = [(20, [1e300, 1e300]), (21, [1e-300, 1e-300]), (21, [1e-300, 1e-300])]
    valid_rows += [(None, [1.0, 1.1]), (30, [1.0, 1.0, 0.0]), (40, [5.0]), (40, [5.0])]
    vectors_df = create_vectors_df(
        spark, [*enumerate(invalid_vectors), *valid_rows], "double"
    )
    expected = [(n, 0, n, True) for n in range(12)] + [
        (20, 3, 20, True),
        (None, 3, 20, False),
    ]
    expected += [(21, 3, 20, False)] * 2 + [(30, 0, 30, True)]
    expected += [(40, 1, 40, True), (40, 1, 40, False)]
    actual = map(tuple, embedding_dedup.find_near_duplicates(vectors_df).collect())
    assert sorted(actual, key=str) == sorted(expected, key=str)


@pytest.mark.parametrize("kind", ["float", "double"])
def test_signed_zeros_are_treated_as_equal(spark, kind):
    vectors_df = create_vectors_df(
        spark, [(1, [-0.0, 1.0]), (2, [0.0, 1.0]), (3, [1.0, -0.0])], kind
    )
    actual = embedding_dedup.find_near_duplicates(vectors_df).collect()
    assert sorted(actual) == [(1, 1, 1, True), (2, 1, 1, False), (3, 0, 3, True)]


def test_handles_empty_input_and_sample_data(spark, sample):
    assert embedding_dedup.find_near_duplicates(create_vectors_df(spark, [])).isEmpty()
    rows = sorted(queries.read_table(spark, sample("sf0.001"), "embeddings").collect())
    unit_vectors = np.array(
        [row.embedding / np.linalg.norm(row.embedding) for row in rows]
    )
    actual = sorted(
        queries.embedding_near_duplicates(spark, sample("sf0.001")).collect()
    )
    assert [row.n_links for row in actual] == (
        (unit_vectors @ unit_vectors.T >= 0.9).sum(axis=1) - 1
    ).tolist()
