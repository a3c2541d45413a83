"""Tests for operators, using worked examples and brute-force results on random data."""

from __future__ import annotations

import math
import random
import statistics
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import spark_partition_id

from playtrends.operators import joins, periods
from playtrends.operators.components import connected_components
from playtrends.operators.markets import filter_market
from playtrends.operators.neighbours import find_nearest_neighbours
from playtrends.operators.ranking import RANK_COLUMNS, ChartSize, rank_chart
from tests.builders import day, create_df
from tests.compare import assert_same_rows, to_multiset, physical_plan

WIDE_SCHEMA = "market string, track string, streams_lw long, streams_tw long"


def chart(spark, rows, size):
    ranked_df = rank_chart(create_df(spark, WIDE_SCHEMA, rows), ["market"], size)
    return {
        row[0]: row[1:] for row in ranked_df.select("track", *RANK_COLUMNS).collect()
    }


def test_chart_matches_worked_example(spark):
    weekly_streams = dict(
        A=(100, 50), B=(80, 90), C=(80, 90), D=(None, 120), E=(60, None), F=(70, 65)
    )
    rows = [("m", track, *streams) for track, streams in weekly_streams.items()]
    expected = {
        "A": (5, 1, -4, -1.558003),
        "B": (2, 2, 0, 0.053026),
        "C": (2, 2, 0, 0.053026),
        "D": (1, None, None, 1.902679),
        "E": (6, 5, -1, -0.230683),
        "F": (4, 4, 0, 0.0),
    }
    expected_approx = {
        track: pytest.approx(values, abs=1e-6) for track, values in expected.items()
    }
    assert chart(spark, rows, ChartSize()) == expected_approx
    assert chart(spark, rows, ChartSize(top_n=2)) == {
        track: expected_approx[track] for track in "BCD"
    }


def test_scores_are_null_when_rank_changes_have_no_variance(spark):
    rows = [("alone", "A", 1, 5), ("still", "B", 9, 8), ("still", "C", 3, 4)]
    assert [values[-1] for values in chart(spark, rows, ChartSize()).values()] == [
        None
    ] * 3


def _brute_force_chart(market_rows, size):
    def rank(row, column_index):
        return 1 + sum(
            (other[column_index] or 0) > (row[column_index] or 0)
            for other in market_rows
        )

    ranks = [(rank(row, 2), rank(row, 3)) for row in market_rows]
    rank_changes = [
        math.asinh(min(lw, size.rank_cap) - min(tw, size.rank_cap)) for lw, tw in ranks
    ]
    for (_, track, streams_lw, streams_tw), (lw, tw), change in zip(
        market_rows, ranks, rank_changes
    ):
        score = (
            (change - statistics.mean(rank_changes))
            / statistics.stdev(rank_changes)
            / math.asinh(min(lw, tw))
        )
        has_declined = tw > lw or (
            streams_lw and streams_tw and streams_tw < streams_lw
        )
        last_week_fields = (lw, lw - tw) if streams_lw else (None, None)
        if tw <= size.top_n:
            yield track, pytest.approx(
                (tw, *last_week_fields, min(score, 0) if has_declined else score),
                abs=1e-12,
            )


def test_chart_with_top_n_and_rank_cap_matches_brute_force(spark):
    rng = random.Random(1)
    size = ChartSize(top_n=20, rank_cap=50)
    counts = [None, None, 1, 1, 1, 2, 2, *range(3, 25)]
    markets = [
        [
            (market, f"{market}/{n}", rng.choice(counts), rng.choice(counts))
            for n in range(num_tracks)
        ]
        for market, num_tracks in ((None, 150), ("", 15), ("big", 300))
    ]
    expected = dict(
        entry for market in markets for entry in _brute_force_chart(market, size)
    )
    assert chart(spark, [row for market in markets for row in market], size) == expected


def test_trailing_week_sums_match_brute_force(spark):
    rng = random.Random(2)
    rows = [
        (rng.choice([None, "a", "b"]), rng.randrange(90), rng.randint(1, 5))
        for _ in range(50)
    ]
    rows += [("week apart", 0, 2), ("week apart", 7, 2)]
    expected = Counter()
    for key, offset, streams in rows:
        expected.update({(key, day(offset + lag)): streams for lag in range(7)})
    dated_rows = [(key, day(offset), streams) for key, offset, streams in rows]
    daily_df = create_df(
        spark, "key string, partition_date date, streams long", dated_rows
    )
    weekly_df = periods.explode_span_dates(
        periods.compute_trailing_week_spans(daily_df, ["key"], ["streams"])
    )
    actual = to_multiset(weekly_df, "key", "report_date", "streams")
    assert actual == Counter((*key, streams) for key, streams in expected.items())


def test_excluding_market_also_drops_null_countries(spark):
    df = create_df(spark, "country_code string", [("US",), ("GB",), (None,)])
    assert to_multiset(filter_market(df, "US", exclude=True)) == Counter([("GB",)])


@pytest.mark.parametrize("how", ["inner", "left"])
@pytest.mark.parametrize("limit, salted", [("1000000", False), ("10", True)])
def test_broadcast_and_salted_lookup_joins_match_plain_join(
    spark, setting, how, limit, salted
):
    setting(joins.BROADCAST_LIMIT_SETTING, limit)
    keys = ["hot"] * 5000 + [None] * 3000 + [f"k{n}" for n in range(1500)]
    facts_df = create_df(spark, "id long, key string", enumerate(keys))
    lookup_rows = [
        ("hot", 1),
        ("hot", 2),
        (None, 3),
        *((f"k{n}", n) for n in range(0, 2000, 2)),
    ]
    lookup_df = create_df(spark, "key string, value long", lookup_rows)
    joined_df = joins.join_lookup(facts_df, lookup_df, ["key"], how)
    assert ("_salt" in physical_plan(joined_df)) == salted
    assert_same_rows(joined_df, facts_df.join(lookup_df, "key", how))


def test_salting_distributes_duplicate_rows_across_partitions(spark, setting):
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    setting("spark.sql.adaptive.enabled", "false")
    # Skew the input: 90% of the rows are duplicates of a single row.
    facts_df = spark.range(64_000, numPartitions=64).selectExpr(
        "if(id % 10 > 0, -1, id) AS key"
    )
    joined_df = joins.join_lookup(facts_df, facts_df.distinct(), ["key"])
    partition_sizes = [
        n for _, n in joined_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 64_000 and max(partition_sizes) < 20_000


def test_null_safe_join_distinguishes_null_from_empty_string(spark):
    left_df = create_df(spark, "key string, a long", [(None, 1), ("", 2)])
    right_df = create_df(spark, "key string, b long", [(None, 3), ("x", 4)])
    joined_df = joins.join_null_safe(left_df, right_df, ["key"], "full")
    assert to_multiset(joined_df) == Counter(
        [(None, 1, 3), ("", 2, None), ("x", None, 4)]
    )


def test_connected_components_on_chain_star_and_cycle(spark):
    chain = list(range(-50, 150))
    random.Random(3).shuffle(chain)
    edges = [*zip(chain, chain[1:]), *((2000, leaf) for leaf in range(1000, 1300))]
    edges += [(500, 501), (501, 502), (502, 500), (502, 500), (600, 600), (700, None)]
    expected = {node: -50 for node in range(-49, 150)} | {501: 500, 502: 500}
    expected |= {node: 1000 for node in [*range(1001, 1300), 2000]}
    roots_df = connected_components(create_df(spark, "a long, b long", edges))
    assert to_multiset(roots_df) == Counter(expected.items())


def _find_neighbours(spark, vectors, k, **options):
    indexed_vectors = ((str(i), vector) for i, vector in enumerate(vectors))
    points_df = create_df(spark, "id string, vector array<double>", indexed_vectors)
    neighbours = defaultdict(list)
    for row in (
        find_nearest_neighbours(points_df, k, **options)
        .sort("neighbour_rank")
        .collect()
    ):
        neighbours[int(row.id)].append(
            (row.neighbour_rank, int(row.neighbour), row.distance)
        )
    return neighbours


@pytest.mark.parametrize("options", [{}, {"tile_rows": 25}])
def test_neighbours_match_brute_force_with_duplicates_and_outliers(spark, options):
    rng = np.random.default_rng(4)
    base_vectors = rng.normal(size=(600, 6)).cumsum(axis=1)
    vectors = np.vstack(
        [
            base_vectors,
            np.repeat(base_vectors[:1], 300, axis=0),
            base_vectors[1:3],
            base_vectors[3:5] + 100,
        ]
    )
    neighbours = _find_neighbours(spark, vectors.tolist(), 5, **options)
    for point_id, vector in enumerate(vectors):
        exact_distances = np.linalg.norm(vectors - vector, axis=1)
        ranks, neighbour_ids, distances = zip(*neighbours[point_id])
        assert ranks == (1, 2, 3, 4, 5)
        assert len(set(neighbour_ids) - {point_id}) == 5
        assert distances == pytest.approx(
            exact_distances[list(neighbour_ids)], abs=1e-12
        )
        assert distances == pytest.approx(np.sort(exact_distances)[1:6], abs=1e-9)


@pytest.mark.parametrize("points", [0, 1, 3])
def test_neighbours_include_all_other_points_when_fewer_than_k(spark, points):
    neighbours = _find_neighbours(spark, [[float(n)] for n in range(points)], 5)
    assert sum(map(len, neighbours.values())) == points * (points - 1)
