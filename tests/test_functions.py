"""Tests for boundary values and edge cases in column expressions."""

from __future__ import annotations

import math
from datetime import UTC, date, datetime, timedelta

import pytest
from pyspark.sql.functions import lit

from playtrends.functions import dates, listening, places, scores
from playtrends.operators.periods import Periods, label_period
from tests.builders import DAY, day, create_df


@pytest.fixture
def check(spark):
    """Return a helper that asserts an expression's result for each scalar or tuple input."""

    def assert_expression_results(schema, expression, expected):
        rows = [value if isinstance(value, tuple) else (value,) for value in expected]
        results = create_df(spark, schema, rows).select(expression).collect()
        assert dict(zip(expected, (row[0] for row in results))) == expected

    return assert_expression_results


def test_classify_source(check):
    cases = {
        ("others_playlist", "list"): "playlist",
        ("others_playlist", " "): "playlist",
        ("others_playlist", ""): "undeveloped_playlist",
        ("others_playlist", None): "others_playlist",
        ("playlist", ""): "playlist",
        (None, "list"): None,
    }
    schema = "stream_source string, source_uri string"
    check(schema, listening.classify_source(), cases)
    check(schema, listening.feed_a_chart_source(), {**cases, ("playlist", ""): None})


def test_period_labels(check):
    weekly_labels = {-14: None, -13: "LW", -7: "LW", -6: "TW", 0: "TW", 1: None}
    three_day_labels = {
        -10: None,
        -9: "LW",
        -7: "LW",
        -6: None,
        -3: None,
        -2: "TW",
        0: "TW",
    }
    for periods, labels in (
        (Periods(), weekly_labels),
        (Periods(length=3), three_day_labels),
    ):
        expected = {day(offset): label for offset, label in labels.items()}
        check("partition_date date", label_period(lit(DAY), periods), expected)


def test_rejects_overlapping_periods():
    with pytest.raises(ValueError):
        Periods(length=8, lag=7)


def test_region_key(check):
    schema = "dma string, region string"
    check(
        schema,
        places.region_key("dma", "region"),
        {("803", ""): "803", (None, "GB-1"): None},
    )
    null_safe_key = places.region_key("dma", "region", null_as_empty=True)
    check(schema, null_safe_key, {(None, "GB-1"): "GB-1", (None, None): ""})


def test_trusted_regions(check):
    cases = {
        ("US", "803"): True,
        ("US", "US-CA"): False,
        ("US", ""): False,
        ("GB", "GB-1"): True,
        ("GB", "DE-1"): False,
        ("JP", "JP-1"): False,
    }
    check(
        "country_code string, region_dma_code string",
        places.has_trusted_region(),
        cases,
    )


def test_market_codes(check):
    cases = {
        "US": ["XX", "US"],
        "": ["XX", "", "EX-US"],
        "XX": ["XX", "EX-US"],
        None: ["XX"],
    }
    check("code string", places.market_codes("code"), cases)


def test_utc_date_rolls_over_at_utc_midnight(check):
    one_microsecond = timedelta(microseconds=1)
    midnight = datetime(2020, 3, 15, tzinfo=UTC)
    cases = {
        midnight: DAY,
        midnight - one_microsecond: day(-1),
        dates.EPOCH - one_microsecond: date(1969, 12, 31),
    }
    check("moment timestamp", dates.utc_date("moment"), {**cases, None: None})


@pytest.mark.parametrize("values", [[], [None], [1], [3, 1, 2], [1, 3, None]])
def test_partition_filter_matches_only_listed_values(check, values):
    predicate = dates.build_partition_filter("age", values).eqNullSafe(True)
    check("age long", predicate, {age: age in values for age in (None, 0, 1, 2, 3, 4)})


def test_date_shard_suffix_and_age_partition_key(check):
    check("day date", dates.date_shard_suffix("day"), {date(2017, 1, 2): "20170102"})
    check(
        "age long",
        dates.age_partition_key("age"),
        {0: "10000101", 7: "10070101", 364: "13640101"},
    )


def test_ratio_avoids_negative_zero_and_division_by_zero(check):
    ratio_as_string = scores.ratio("part", "whole").cast("string")
    check(
        "part long, whole long",
        ratio_as_string,
        {(0, -3): "0.0", (3, -2): "-1.5", (1, 0): None},
    )


def test_damped_rank_move_is_capped_and_symmetric(check):
    max_move = math.asinh(4999)
    cases = {(9000, 1): max_move, (1, 9000): -max_move, (6000, 7000): 0}
    expected = {ranks: pytest.approx(move, abs=1e-14) for ranks, move in cases.items()}
    check("rank_lw long, rank_tw long", scores.damped_rank_move(5000), expected)
