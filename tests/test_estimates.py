"""Tests that approximate aggregations match exact results within their stated error bounds."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_add, expr, length, lit

from playtrends.operators.listeners import FINEST_GRAIN_KEYS, LISTENER_COUNTS
from playtrends.plans import estimates as plans
from playtrends.queries import estimates
from playtrends.queries.archive_sql import ARCHIVE_LISTENERS
from playtrends.queries.lifecycle_sql import STREAMS_BY_AGE
from tests.builders import DAY, day
from tests.compare import run_duckdb_sql


def join_with_exact_results(estimated_df, data_dir, exact_sql, join_keys):
    exact_pdf = run_duckdb_sql(data_dir, exact_sql).to_pandas()
    estimated_pdf = estimated_df.toArrow().to_pandas()
    joined_pdf = estimated_pdf.merge(
        exact_pdf, on=list(join_keys), suffixes=("", "_exact"), validate="one_to_one"
    )
    assert len(joined_pdf) == len(estimated_pdf) == len(exact_pdf) > 0
    return joined_pdf


def assert_close_counts(joined_pdf, column):
    exact = joined_pdf[f"{column}_exact"]
    error = (joined_pdf[column] - exact).abs()
    assert (error <= np.maximum(0.05 * exact, 1)).mean() >= 0.99
    assert (error <= np.maximum(0.2 * exact, 3)).all()
    assert ((joined_pdf[column] == 0) == (exact == 0)).all()


def test_archive_listeners(spark, awkward_folder):
    estimated_df = estimates.approx_archive_listeners(spark, awkward_folder)
    joined_pdf = join_with_exact_results(
        estimated_df, awkward_folder, ARCHIVE_LISTENERS, FINEST_GRAIN_KEYS
    )
    for column in ("stream_count", "day_since_first_stream"):
        assert joined_pdf[column].equals(joined_pdf[f"{column}_exact"])
    for column in LISTENER_COUNTS:
        assert_close_counts(joined_pdf, column)


def test_rolling_reach(spark, awkward_folder):
    count_exprs = ", ".join(
        f"count(DISTINCT user_id) OVER (PARTITION BY isrc ORDER BY stream_date "
        f"RANGE INTERVAL {window_days - 1} DAY PRECEDING) AS listeners_{window_days}d"
        for window_days in (1, 7, 28)
    )
    exact_sql = f"""
        SELECT DISTINCT isrc, stream_date, {count_exprs} FROM plays
        WHERE isrc IS NOT NULL AND stream_date IS NOT NULL AND user_id IS NOT NULL
    """
    estimated_df = estimates.approx_rolling_reach(spark, awkward_folder)
    joined_pdf = join_with_exact_results(
        estimated_df, awkward_folder, exact_sql, ["isrc", "stream_date"]
    )
    for window_days in (1, 7, 28):
        assert_close_counts(joined_pdf, f"listeners_{window_days}d")


def test_sketch_size_and_error_are_bounded_at_high_cardinality(spark):
    # 100,000 listeners per day, with 50% overlap between consecutive days.
    plays_df = spark.range(1_000_000).select(
        lit("hit").alias("isrc"),
        date_add(lit(DAY), expr("int(id div 100000)")).alias("stream_date"),
        expr("string(id - 50000 * (id div 100000))").alias("user_id"),
    )
    sketches_df = plans.build_daily_listener_sketches(plays_df)
    assert sketches_df.agg(F.max(length("audience"))).first()[0] < 17_000
    last_day_row = (
        plans.approx_rolling_reach(sketches_df)
        .where(col("stream_date") == day(9))
        .first()
    )
    assert last_day_row[2:] == pytest.approx((100_000, 400_000, 550_000), rel=0.03)


def test_finds_top_tracks_when_long_tail_exceeds_sketch_capacity(spark):
    total_streams = 400_000
    exact_counts = {"hit": 100_000, "": 2_000, "too small": 999}
    track_expr = "CASE WHEN id < 100000 THEN 'hit' WHEN id < 102000 THEN '' "
    track_expr += "WHEN id < 102999 THEN 'too small' ELSE string(id) END AS isrc"
    plays_df = (
        spark.range(total_streams)
        .selectExpr(track_expr, "'US' AS user_country_code")
        .repartition(8)
    )
    top_tracks = plans.approx_top_tracks(plays_df).collect()
    assert {row.isrc for row in top_tracks} == {"hit", ""}
    for row in top_tracks:
        assert row.country_streams == total_streams
        assert abs(row.streams - exact_counts[row.isrc]) <= 0.0025 * total_streams


def test_top_tracks_per_country(spark, awkward_folder):
    exact_sql = """
        SELECT user_country_code, isrc, count(*) AS exact,
               (sum(exact) OVER (PARTITION BY user_country_code))::BIGINT AS total
        FROM plays WHERE isrc IS NOT NULL AND user_country_code IS NOT NULL GROUP BY 1, 2
    """
    exact_pdf = run_duckdb_sql(awkward_folder, exact_sql).to_pandas()
    joined_pdf = exact_pdf.merge(
        estimates.approx_top_tracks(spark, awkward_folder).toPandas(), how="outer"
    )
    top_tracks_pdf = joined_pdf.dropna(subset="streams")
    assert (
        joined_pdf[joined_pdf.exact >= 0.005 * joined_pdf.total].streams.notna().all()
    )
    assert (top_tracks_pdf.exact >= 0.0025 * top_tracks_pdf.total).all()
    assert (top_tracks_pdf.country_streams == top_tracks_pdf.total).all()
    assert (
        (top_tracks_pdf.streams - top_tracks_pdf.exact).abs()
        <= 0.0025 * top_tracks_pdf.total
    ).all()


def test_age_quantiles(spark, sample):
    exact_pdf = run_duckdb_sql(sample("sf0.01"), STREAMS_BY_AGE).to_pandas()
    streams_by_age = dict(list(exact_pdf.groupby("day_since_first_stream").streams))
    rows = estimates.approx_age_quantiles(spark, sample("sf0.01")).collect()
    assert len(rows) == len(streams_by_age)
    for age, track_count, *quantiles in rows:
        counts = streams_by_age[age]
        assert track_count == len(counts)
        for probability, value in zip((0.5, 0.9, 0.99), quantiles):
            assert (counts == value).any()
            assert (
                (counts < value).mean() - 0.005
                <= probability
                <= (counts <= value).mean() + 0.005
            )


def test_audience_overlap(spark, awkward_folder):
    exact_sql = """
        WITH leaders AS (
            SELECT isrc, list(DISTINCT user_id) AS users FROM plays
            WHERE isrc IS NOT NULL AND user_id IS NOT NULL
            GROUP BY isrc ORDER BY count(*) DESC, isrc LIMIT 200
        )
        SELECT a.isrc AS isrc_a, b.isrc AS isrc_b,
               len(list_intersect(a.users, b.users)) / list_unique(a.users || b.users) AS overlap
        FROM leaders a JOIN leaders b ON a.isrc < b.isrc
    """
    estimated_df = estimates.approx_audience_overlap(spark, awkward_folder)
    joined_pdf = join_with_exact_results(
        estimated_df, awkward_folder, exact_sql, ["isrc_a", "isrc_b"]
    )
    assert (joined_pdf.overlap - joined_pdf.overlap_exact).abs().max() <= 0.02


def test_overlap_when_audiences_exceed_sketch_capacity(spark):
    # Three tracks with 200,000 listeners each; consecutive tracks share half their listeners.
    track_expr = "string(id div 200000)"
    listener_expr = "string(id - 100000 * (id div 200000))"
    plays_df = spark.range(600_000).selectExpr(
        f"{track_expr} AS isrc", f"{listener_expr} AS user_id"
    )
    actual = {
        a + b: overlap
        for a, b, overlap in plans.approx_audience_overlap(plays_df).collect()
    }
    assert actual == pytest.approx({"01": 1 / 3, "12": 1 / 3, "02": 0}, abs=0.02)
