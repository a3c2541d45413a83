"""Tests for the velocity chart jobs: reruns, crash recovery, backfills and late-arriving plays."""

from __future__ import annotations

from collections import Counter
from datetime import timedelta
from pathlib import Path

import pytest

from playtrends.jobs import velocity as jobs
from playtrends.jobs.progress import get_progress_table
from playtrends.operators.joins import join_null_safe
from playtrends.operators.ranking import ChartSize
from playtrends.plans import charts, output_audits
from playtrends.plans.feeds import FEED_A, FEED_B
from playtrends.plans.velocity import country_chart, build_velocity_base
from playtrends.queries import steps
from playtrends.queries.defaults import REPORT_DATE
from playtrends.sources.inputs import Inputs
from tests.builders import (
    DAY,
    SimulatedCrash,
    list_data_files,
    day,
    inputs,
    noon,
    play,
    inject_crash,
)
from tests.compare import assert_same_rows, to_multiset

PLAYS = (
    [play("T1", on=-8)] * 3
    + [play("T2", on=-8), play("T1", on=-1)]
    + [play("T2", on=0)] * 2
)


@pytest.fixture
def tables(spark, tmp_path):
    return jobs.VelocityTables.under(spark, str(tmp_path), FEED_A)


def test_daily_refresh_recovers_from_crash_between_stages(spark, tables, monkeypatch):
    input_tables = inputs(spark, plays=PLAYS)
    inject_crash(monkeypatch, "replace_partitions", tables.regions)
    with pytest.raises(SimulatedCrash):
        jobs.refresh_daily_velocity(input_tables, tables, DAY)
    assert jobs.refresh_daily_velocity(input_tables, tables, DAY)

    assert_same_rows(tables.countries.read(), country_chart(FEED_A, input_tables, DAY))
    region_rows = to_multiset(
        tables.regions.read(), "region_dma_code", "isrc", "rank_change"
    )
    assert region_rows == Counter([("803", "T1", -1), ("803", "T2", 1)])


def test_daily_refresh_logs_and_clears_date_with_no_plays(spark, tables, caplog):
    jobs.velocity_backfill(inputs(spark, plays=PLAYS), tables, day(0), day(2))
    untouched_files = list_data_files(tables.countries, day(1))

    assert not jobs.refresh_daily_velocity(inputs(spark, plays=[]), tables, DAY)
    assert f"no base rows for {DAY}" in caplog.text
    counts_df = output_audits.count_rows_by_stage(tables.read_stages(), DAY)
    assert to_multiset(counts_df, "row_count") == {(0,): 3}
    assert (
        untouched_files and list_data_files(tables.countries, day(1)) == untouched_files
    )


def test_empty_range_writes_nothing(spark, tables):
    jobs.velocity_backfill(inputs(spark, plays=PLAYS), tables, DAY, DAY)
    assert not Path(tables.base.path).exists()


def test_restarted_backfill_skips_completed_dates(spark, tables, tmp_path, monkeypatch):
    input_tables = inputs(spark, plays=PLAYS)
    options = dict(
        progress=get_progress_table(spark, str(tmp_path / "progress")), dates_per_step=2
    )
    inject_crash(monkeypatch, "replace_partitions", tables.base, call=2)
    with pytest.raises(SimulatedCrash):
        jobs.velocity_backfill(input_tables, tables, day(-2), day(1), **options)
    completed_files = list_data_files(tables.countries)
    jobs.velocity_backfill(input_tables, tables, day(-2), day(1), **options)
    assert completed_files and completed_files < list_data_files(tables.countries)

    single_run_tables = jobs.VelocityTables.under(
        spark, str(tmp_path / "at_once"), FEED_A
    )
    jobs.velocity_backfill(input_tables, single_run_tables, day(-2), day(1))
    for stage, df in tables.read_stages().items():
        assert_same_rows(df, single_run_tables.read_stages()[stage])


def test_late_play_reprocessing_recomputes_only_affected_dates(spark, tables):
    cutoff = noon(5)
    on_time_plays = [
        *PLAYS,
        play(on=1, load_datetime=cutoff),
        play(on=1, load_datetime=None),
    ]
    jobs.velocity_backfill(inputs(spark, plays=on_time_plays), tables, day(0), day(2))
    files_before = list_data_files(tables.countries)
    assert (
        jobs.reprocess_late_plays(inputs(spark, plays=on_time_plays), tables, cutoff)
        == []
    )
    assert list_data_files(tables.countries) == files_before

    late_play = play("T3", on=-13, load_datetime=cutoff + timedelta(microseconds=1))
    input_tables = inputs(spark, plays=[*on_time_plays, late_play])
    assert jobs.reprocess_late_plays(input_tables, tables, cutoff) == [DAY]
    assert_same_rows(
        tables.countries.read_partitions([DAY]),
        country_chart(FEED_A, input_tables, DAY),
    )
    assert list_data_files(tables.countries, day(1)) < files_before


def test_late_play_reprocessing_skips_unprocessed_dates_and_fills_empty_ones(
    spark, tables
):
    jobs.refresh_report_dates(
        inputs(spark, plays=[play(on=3)]), tables, [day(0), day(3), day(6)]
    )
    input_tables = inputs(spark, plays=[play(on=3), play(on=0, load_datetime=noon(9))])
    assert jobs.reprocess_late_plays(input_tables, tables, noon(8)) == [
        day(0),
        day(3),
        day(6),
    ]
    assert set(to_multiset(tables.countries.read(), "report_date")) == {
        (day(0),),
        (day(3),),
        (day(6),),
    }


def test_chart_rows_match_tier_ranks_and_scores(spark, awkward_folder):
    tiers_df = steps.velocity_score(spark, awkward_folder)
    chart_df = country_chart(FEED_A, Inputs(spark, awkward_folder), REPORT_DATE)
    join_keys = ["country_code", "streams_tw", "streams_lw"]
    metric_cols = ["rank_tw", "rank_adj_score"]
    joined_df = join_null_safe(
        chart_df.select("isrc", *join_keys),
        tiers_df.select(*join_keys, *metric_cols),
        join_keys,
    )
    assert_same_rows(joined_df, chart_df.select(*joined_df.columns))


def test_postcode_in_multiple_regions_counts_once_globally(spark):
    input_tables = inputs(
        spark,
        plays_postal=[(DAY, "T1", "CA", "Canada", "z", "radio")],
        country_subdivision=[("CA", "z", "CA-B"), ("CA", "z", "CA-A"), ("CA", "z", "")],
        zip_to_dma=[
            ("CA", "z", "1", "One"),
            ("CA", "z", "1", "One"),
            ("CA", "z", "2", None),
        ],
    )
    base_df = build_velocity_base(FEED_B, input_tables, [DAY])
    assert to_multiset(
        base_df, "country_code", "region_dma_code", "dma_name", "streams_radio"
    ) == Counter(
        [
            ("CA", "1CA-A", "One", 2),
            ("CA", "2CA-A", "", 1),
            ("XX", "", "", 1),
            ("EX-US", "", "", 1),
        ]
    )


def test_chart_diff_reports_displaced_track_as_removed(spark):
    before_df, after_df = (
        country_chart(FEED_A, inputs(spark, plays=plays), DAY, ChartSize(top_n=1))
        for plays in (PLAYS, PLAYS + [play("T3")] * 3)
    )
    changes_df = output_audits.diff_chart_versions(before_df, after_df).filter(
        "country_code = 'US'"
    )
    assert to_multiset(changes_df, "isrc", "change_type") == Counter(
        [("T2", "removed"), ("T3", "added")]
    )
    assert output_audits.diff_chart_versions(after_df, after_df).isEmpty()


def test_dropping_out_of_top_n_ends_chart_run(spark):
    plays = (
        [play("T1", on=n) for n in (0, 5, 10)]
        + [play("T2", on=2)] * 3
        + [play(None, on=12)]
    )
    runs_df = charts.compute_chart_runs(inputs(spark, plays=plays).plays, top_n=1).drop(
        "user_country_code"
    )
    assert to_multiset(runs_df) == Counter(
        [
            ("T1", day(0), day(12), 6, 1, day(0), 2, 4),
            ("T2", day(2), day(8), 7, 1, day(2), 1, 7),
        ]
    )


def test_feed_comparison_includes_other_feed_rank_outside_top_n(spark):
    postal_plays = [(DAY, isrc, "US", "", "", "") for isrc in ("T2", "T2", "T3")]
    input_tables = inputs(
        spark, plays=[play("T1"), play("T1"), play("T2")], plays_postal=postal_plays
    )
    comparison_df = charts.compare_feed_ranks(
        input_tables.plays, input_tables.plays_postal, DAY, top_n=1
    )
    ranks = to_multiset(comparison_df, "isrc", "rank_a", "rank_b", "rank_gap")
    assert ranks == Counter([("T1", 1, None, None), ("T2", 2, 1, 1)])


def test_base_for_non_contiguous_dates_matches_per_date_builds(spark):
    input_tables = inputs(spark, plays=[play(on=n) for n in range(-20, 40, 3)])
    dates = [day(0), day(2), day(30)]
    batched_df = build_velocity_base(FEED_A, input_tables, dates)
    assert to_multiset(batched_df) == sum(
        (to_multiset(build_velocity_base(FEED_A, input_tables, [d])) for d in dates),
        Counter(),
    )
