"""Tests for physical plan properties that affect scalability."""

from __future__ import annotations

import re

import pytest
from pyspark.sql.functions import spark_partition_id

from playtrends.functions.dates import days_between
from playtrends.jobs import archive as archive_jobs
from playtrends.operators import components
from playtrends.operators.joins import BROADCAST_LIMIT_SETTING, join_salted
from playtrends.operators.periods import pivot_periods
from playtrends.operators.ranking import rank_periods
from playtrends.plans import output_audits
from playtrends.plans.feeds import FEED_A
from playtrends.plans.velocity import build_velocity_base
from playtrends.queries import archive, charts, estimates, lifecycle, upkeep
from playtrends.sources.inputs import Inputs
from playtrends.sources.schemas import PLAYS
from playtrends.sources.tables import Table
from tests.builders import day, create_df, inputs, noon, play
from tests.compare import assert_same_rows, to_multiset, physical_plan


def find_plays_scans(df):
    return re.findall(r"Location: .*/plays\.parquet\]\n((?:.+\n)+)", physical_plan(df))


@pytest.mark.parametrize("dates", [1, 30])
def test_velocity_base_prunes_partitions_and_columns_in_single_scan(
    spark, tmp_path, dates
):
    writer = create_df(spark, PLAYS, [play()]).write.partitionBy("partition_date")
    writer.parquet(str(tmp_path / "plays.parquet"))
    input_tables = inputs(spark).replace(plays=Inputs(spark, str(tmp_path)).plays)
    (scan,) = find_plays_scans(
        build_velocity_base(FEED_A, input_tables, days_between(day(0), day(dates)))
    )
    assert re.search(rf"PartitionFilters: .*>= {day(-13)}.*<= {day(dates - 1)}", scan)
    assert "user_id" not in scan and "load_datetime" not in scan


def test_archive_scans_plays_once_for_all_four_grains(spark, sample):
    (scan,) = find_plays_scans(archive.archive_listeners(spark, sample("sf0.001")))
    assert "user_dma_name" not in scan


@pytest.mark.parametrize(
    "query",
    [
        archive.archive_listeners,
        estimates.approx_archive_listeners,
        lifecycle.listener_retention,
    ],
)
def test_first_dates_over_broadcast_limit_give_same_rows_without_extra_scan(
    spark, sample, setting, query
):
    expected = query(spark, sample("sf0.001")).toArrow()
    setting(BROADCAST_LIMIT_SETTING, "0")
    actual_df = query(spark, sample("sf0.001"))
    scans = find_plays_scans(actual_df)
    assert len(scans) <= 1 and all("IsNotNull(isrc)" in scan for scan in scans)
    assert_same_rows(actual_df, expected)


def test_daily_refresh_scans_only_affected_partitions(spark, tmp_path, monkeypatch):
    plays = [play(on=0), play(on=5), play(on=5, partition_date=day(900))]
    writer = create_df(spark, PLAYS, plays).write.partitionBy("partition_date")
    writer.parquet(str(tmp_path / "plays.parquet"))
    input_tables = inputs(spark, track_history=[("T1", day(0))])
    input_tables = input_tables.replace(plays=Inputs(spark, str(tmp_path)).plays)
    archive_tables = archive_jobs.ArchiveTables.under(spark, str(tmp_path))
    scans = []
    original_replace_partitions = Table.replace_partitions

    def spy_replace_partitions(table, rows, values):
        scans.extend(find_plays_scans(rows))
        original_replace_partitions(table, rows, values)

    monkeypatch.setattr(Table, "replace_partitions", spy_replace_partitions)
    archive_jobs.refresh_archive_daily(
        input_tables, archive_tables, noon(901), max_days=1
    )
    (scan,) = scans
    assert re.search(rf"PartitionFilters: .*IN \({day(5)},{day(900)}\)", scan)
    assert to_multiset(
        archive_tables.by_date.read(), "stream_date", "stream_count"
    ) == {(day(5), 2): 1}


def test_tie_audit_pushes_down_country_filter(spark, sample, monkeypatch):
    captured_dfs = []
    monkeypatch.setattr(
        output_audits, "checkpointed", lambda df: captured_dfs.append(df) or df
    )
    output_audits.audit_market_ties(
        FEED_A, Inputs(spark, sample("sf0.001")), day(0), "US", "803"
    )
    (scan,) = find_plays_scans(captured_dfs[0])
    assert "EqualTo(user_country_code,US)" in scan


def test_watermarks_are_computed_in_single_scan(spark, sample):
    assert len(find_plays_scans(upkeep.high_watermark(spark, sample("sf0.001")))) == 1


def test_hot_keys_are_distributed_without_adaptive_execution(spark, setting):
    setting("spark.sql.adaptive.enabled", "false")
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    edges_df = spark.range(2, 40_002).selectExpr(
        "id AS node", "if(id % 4 = 0, id - 1, 1) AS root"
    )
    _, hubs = components._check_convergence_and_find_hubs(edges_df, 5000)
    assert hubs == [1]
    names_df = spark.range(5).selectExpr("id AS root", "string(id) AS name")
    for joined_df in (
        components._large_star(edges_df, hubs),
        join_salted(edges_df, names_df, "root", "node"),
    ):
        partition_ids = (
            joined_df.withColumn("task", spark_partition_id()).toPandas().task
        )
        assert partition_ids.value_counts(normalize=True).max() < 0.4


def test_preview_pushes_down_date_filter(spark, sample):
    (scan,) = find_plays_scans(archive.archive_preview(spark, sample("sf0.001")))
    for predicate in ("GreaterThanOrEqual", "LessThanOrEqual"):
        assert f"{predicate}(stream_date,2017-12-14)" in scan


def test_ranking_windows_process_small_fraction_of_market_rows(spark):
    tracks_df = spark.range(1, 200_001).selectExpr("id AS isrc", "'XX' AS market")
    track_weeks_df = tracks_df.selectExpr("*", "explode(array('TW', 'LW')) AS week")
    counts_df = track_weeks_df.selectExpr(
        "*", "200000 div isrc + pmod(hash(isrc, week), 3) AS streams"
    )
    assert (
        rank_periods(pivot_periods(counts_df, ["market", "isrc"]), ["market"]).count()
        < 4000
    )


@pytest.mark.parametrize(
    "query",
    [
        archive.archive_listeners,
        charts.chart_runs,
        lifecycle.playlist_impact,
        lifecycle.listener_retention,
        estimates.approx_audience_overlap,
    ],
)
def test_plan_has_no_cross_joins_or_python_udfs(spark, sample, query):
    plan = physical_plan(query(spark, sample("sf0.001")))
    assert not re.search("CartesianProduct|NestedLoopJoin|EvalPython|InPandas", plan)
