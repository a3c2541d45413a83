"""Tests for the first-year archive and its build, refresh, backfill and repair jobs."""

from __future__ import annotations

from collections import Counter
from datetime import timedelta

import pytest

from playtrends.jobs import archive as jobs
from playtrends.operators.ages import AGE_COLUMN
from playtrends.operators.listeners import LISTENER_COUNTS
from playtrends.plans import archive
from playtrends.queries.archive import archive_preview
from playtrends.queries.archive_sql import ARCHIVE_ENGAGEMENT
from tests.builders import (
    SimulatedCrash,
    list_data_files,
    day,
    create_df,
    inputs,
    noon,
    play,
    inject_crash,
)
from tests.compare import assert_same_rows, to_multiset, run_duckdb_sql

HISTORY = [("T1", day(0))]


@pytest.fixture
def tables(spark, tmp_path):
    return jobs.ArchiveTables.under(spark, str(tmp_path))


def test_listener_counts_match_expected_values(spark):
    input_columns = (
        "user_id",
        "user_country_code",
        "stream_source",
        "source_uri",
        "engagement_style",
    )
    input_rows = [
        ("u1", "US", "search", "", "Lean Forward"),
        ("u1", "US", "search", "", "Lean Back"),
        ("u1", "GB", "search", "", None),
        ("u2", "GB", "search", "", "Lean Back"),
        ("u3", "US", "others_playlist", "list", "Lean Forward"),
        (None, "US", "others_playlist", None, "Lean Forward"),
    ]
    plays = [play(**dict(zip(input_columns, values))) for values in input_rows]
    sources = inputs(spark, plays=plays, track_history=HISTORY)
    archive_df = archive.build_listener_archive(
        sources.plays, archive.first_dates(sources), noon(1)
    )
    output_columns = (
        "user_country_code",
        "stream_source",
        "stream_count",
        "lean_back_stream_count",
    )
    assert to_multiset(archive_df, *output_columns, *LISTENER_COUNTS) == Counter(
        [
            ("US", "search", 2, 1, 1, 2, 2, 3),
            ("GB", "search", 2, 2, 2, 2, 2, 3),
            ("US", "playlist", 1, 0, 1, 1, 2, 3),
            ("US", "others_playlist", 1, 0, 0, 0, 2, 3),
        ]
    )


def test_preview_returns_complete_rows_up_to_limit(spark, awkward_folder):
    single_day_sql = (
        f"SELECT * FROM ({ARCHIVE_ENGAGEMENT}) WHERE stream_date = DATE '2017-12-14'"
    )
    expected = run_duckdb_sql(awkward_folder, single_day_sql)
    assert_same_rows(archive_preview(spark, awkward_folder), expected)
    limited_rows = archive_preview(spark, awkward_folder, rows=10).toArrow().to_pylist()
    assert (
        sum(row in limited_rows for row in expected.to_pylist())
        == len(limited_rows)
        == 10
    )


def test_full_build_filters_by_age_stream_date_and_release_date(spark, tables):
    plays = [play("T1", on=age) for age in (-2, -1, 0, 364, 365, 366)]
    plays += [play("reissue", on=399), play("reissue", on=400), play("old", on=0)]
    sources = inputs(
        spark,
        plays=plays,
        track_history=[*HISTORY, ("reissue", day(390)), ("old", day(0))],
        product=[
            ("T1", day(0)),
            ("reissue", day(-9)),
            ("reissue", day(9)),
            ("old", day(-1)),
        ],
    )
    for _ in range(2):
        jobs.build_full_archive(
            sources, tables, noon(400), start=day(-1), released_since=day(0)
        )
        assert to_multiset(tables.by_date.read(), AGE_COLUMN) == Counter(
            [(-1,), (0,), (9,), (364,), (365,)]
        )
        assert to_multiset(tables.by_age.read(), AGE_COLUMN) == Counter(
            [(0,), (9,), (364,)]
        )


def test_partitions_are_stale_only_if_missing_or_loaded_after_build(spark):
    plays_df = inputs(
        spark, plays=[play(on=n, load_datetime=noon(9)) for n in (0, 1, 2, 3, 3)]
    ).plays
    build_times = [
        (day(1), noon(9) - timedelta(microseconds=1)),
        (day(2), noon(9)),
        (day(3), noon(10)),
    ]
    archive_df = create_df(
        spark, "stream_date date, load_datetime timestamp", build_times
    )
    for limit, expected in ((None, [(day(0),), (day(1),)]), (1, [(day(1),)])):
        stale_df = archive.find_stale_partitions(plays_df, archive_df, limit=limit)
        assert to_multiset(stale_df, "partner_load_date") == Counter(expected)


def test_daily_refresh_rebuilds_only_stale_partitions_and_recovers_from_crash(
    spark, tables, monkeypatch
):
    initial_sources = inputs(
        spark, plays=[play(on=0), play(on=1)], track_history=HISTORY
    )
    assert jobs.refresh_archive_daily(initial_sources, tables, noon(3)) == [
        day(0),
        day(1),
    ]
    unaffected_files = list_data_files(tables.by_date, day(1))

    plays_with_late_arrival = [
        play(on=0),
        play(on=1),
        play(on=0, user_id="u2", load_datetime=noon(4)),
    ]
    updated_sources = inputs(
        spark, plays=plays_with_late_arrival, track_history=HISTORY
    )
    inject_crash(monkeypatch, "replace_partitions", tables.by_age)
    with pytest.raises(SimulatedCrash):
        jobs.refresh_archive_daily(updated_sources, tables, noon(5))
    assert jobs.refresh_archive_daily(updated_sources, tables, noon(5)) == []
    assert to_multiset(tables.by_age.read(), AGE_COLUMN, "users") == Counter(
        [(0, 2), (1, 1)]
    )
    assert list_data_files(tables.by_date, day(1)) == unaffected_files


def test_rebuild_clears_obsolete_age_partitions(spark, tables):
    for first_day in (0, -5):
        sources = inputs(
            spark, plays=[play(on=2)], track_history=[("T1", day(first_day))]
        )
        jobs.rebuild_archive(sources, tables, noon(3))
    assert to_multiset(tables.by_age.read(), AGE_COLUMN) == Counter([(7,)])


def test_backfill_resumes_without_reprocessing_empty_days(spark, tables, monkeypatch):
    plays = [play(on=0), play(on=1), play("unknown", on=2)]
    sources = inputs(spark, plays=plays, track_history=HISTORY)
    inject_crash(monkeypatch, "replace_partitions", tables.by_date, call=2)
    with pytest.raises(SimulatedCrash):
        jobs.backfill_stale_days(sources, tables, noon(5), days_per_step=2)
    for run_day in (6, 7):
        jobs.backfill_stale_days(sources, tables, noon(run_day), days_per_step=2)
    steps = to_multiset(tables.progress.read(), "day", "step")
    assert steps == Counter([(day(2), 1), (day(1), 1), (day(0), 2)])
    assert to_multiset(tables.by_date.read(), "stream_date") == Counter(
        [(day(0),), (day(1),)]
    )


def test_upsert_only_inserts_tracks_and_moves_dates_earlier(spark, tables):
    existing_rows = [
        ("earlier", day(5)),
        ("later", day(5)),
        ("absent", day(5)),
        ("undated", None),
    ]
    incoming_rows = [
        ("earlier", day(1)),
        ("later", day(9)),
        ("new", day(2)),
        ("undated", day(3)),
    ]
    tables.first_dates.replace(
        create_df(spark, archive.FIRST_DATES_SCHEMA, existing_rows)
    )
    incoming_df = create_df(spark, archive.FIRST_DATES_SCHEMA, incoming_rows)

    result_df = jobs.upsert_first_dates(tables.first_dates, incoming_df)
    changed = to_multiset(
        result_df.filter("merge_action != 'unchanged'"), "isrc", "merge_action"
    )
    assert changed == Counter(
        [("earlier", "updated"), ("new", "inserted"), ("undated", "updated")]
    )
    rerun_df = jobs.upsert_first_dates(tables.first_dates, incoming_df)
    assert to_multiset(rerun_df, "merge_action") == {("unchanged",): 5}
    assert to_multiset(tables.first_dates.read()) == Counter(
        [incoming_rows[0], *existing_rows[1:3], *incoming_rows[2:]]
    )


def test_age_repair_matches_rebuild_after_crash(spark, tables, tmp_path, monkeypatch):
    plays = [play("T1", on=n) for n in (-10, 3, 360)] + [
        play("T2", on=n) for n in (3, 50)
    ]
    plays.append(play("T3", on=4))
    sources = inputs(spark, plays=plays, track_history=[*HISTORY, ("T2", day(0))])
    jobs.rebuild_archive(sources, tables, noon(400))
    unaffected_files = list_data_files(tables.by_date, day(50))

    inject_crash(monkeypatch, "rewrite", tables.by_age)
    with pytest.raises(SimulatedCrash):
        jobs.repair_archive_ages(sources, tables, noon(400))
    changed_dates_df = jobs.repair_archive_ages(sources, tables, noon(400))
    assert to_multiset(changed_dates_df) == Counter([("T1", day(-10)), ("T3", day(4))])
    assert list_data_files(tables.by_date, day(50)) == unaffected_files

    rebuilt_tables = jobs.ArchiveTables.under(spark, str(tmp_path / "rebuilt"))
    corrected_history_df = tables.first_dates.read().toDF("isrc", "stream_date")
    jobs.rebuild_archive(
        sources.replace(track_history=corrected_history_df), rebuilt_tables, noon(400)
    )
    assert_same_rows(tables.by_date.read(), rebuilt_tables.by_date.read())
    assert_same_rows(tables.by_age.read(), rebuilt_tables.by_age.read())


def test_age_repair_fixes_stale_first_dates_missed_by_refresh(spark, tables):
    jobs.rebuild_archive(
        inputs(spark, plays=[play(on=2)], track_history=HISTORY), tables, noon(9)
    )
    sources = inputs(
        spark, plays=[play(on=2)], track_history=[*HISTORY, ("T1", day(-5))]
    )
    assert jobs.refresh_archive_daily(sources, tables, noon(10)) == []
    assert jobs.repair_archive_ages(sources, tables, noon(10)).count() == 1
    assert to_multiset(tables.by_age.read(), AGE_COLUMN) == Counter([(7,)])


def test_daily_refresh_logs_stale_days_beyond_limit(spark, tables, caplog):
    sources = inputs(spark, plays=[play(on=n) for n in range(3)], track_history=HISTORY)
    assert jobs.refresh_archive_daily(sources, tables, noon(5), max_days=1) == [day(2)]
    assert (
        f"2 stale days up to {day(1)}" in caplog.text
        and "archive-catch-up" in caplog.text
    )


def test_refresh_with_merged_first_dates_preserves_age_repair(spark, tables):
    initial_sources = inputs(
        spark, plays=[play(on=-2), play(on=3)], track_history=HISTORY
    )
    jobs.refresh_archive_daily(initial_sources, tables, noon(5), merge_first_dates=True)
    jobs.repair_archive_ages(initial_sources, tables, noon(5))
    updated_sources = inputs(
        spark, plays=[play(on=n) for n in (-2, 3, 6)], track_history=HISTORY
    )
    jobs.refresh_archive_daily(updated_sources, tables, noon(8), merge_first_dates=True)
    ages = to_multiset(tables.by_age.read(), "first_stream_date", AGE_COLUMN)
    assert ages == Counter((day(-2), age) for age in (0, 5, 8))
