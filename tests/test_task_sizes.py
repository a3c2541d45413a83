"""Tests that task sizes stay bounded as input grows and that plans avoid unnecessary shuffles."""

from __future__ import annotations

import gzip
import re
from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from playtrends import session
from playtrends.jobs import archive as archive_jobs
from playtrends.jobs import incremental
from playtrends.jobs import velocity as velocity_jobs
from playtrends.jobs.publish import PublishedCharts, publish_charts
from playtrends.models import spread
from playtrends.operators.joins import BROADCAST_LIMIT_SETTING
from playtrends.operators.listeners import LISTENER_COUNTS, listener_reach
from playtrends.plans import feeds
from playtrends.plans.archive import FIRST_DATES_SCHEMA, build_listener_archive
from playtrends.plans.input_audits import profile_partition_loads
from playtrends.plans.velocity import build_velocity_base
from playtrends.queries.upkeep import export_file_manifest
from playtrends.sources.schemas import PLAYS
from playtrends.sources.tables import Table
from tests.builders import day, create_df, inputs, noon, play
from tests.compare import to_multiset, physical_plan


def count_shuffles(plan):
    return len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE))


@pytest.fixture
def writes(monkeypatch):
    """Capture the physical plan of every write, keyed by table name."""
    plans, original_writer = {}, Table._writer

    def writer_spy(table, df):
        table_name = Path(table.path).name.partition(".")[0]
        plans.setdefault(table_name, []).append(physical_plan(table.arranged(df)))
        return original_writer(table, df)

    monkeypatch.setattr(Table, "_writer", writer_spy)
    return plans


@pytest.fixture
def tasks(spark, monkeypatch):
    """Set one row per task and return a task count above the default parallelism."""
    monkeypatch.setattr(session, "ROWS_PER_TASK", 1, raising=False)
    return spark.sparkContext.defaultParallelism + 9


def track_partition_counts(plan):
    return [
        int(n) for n in re.findall(r"\(isrc#\d+, (\d+)\), REPARTITION_BY_NUM", plan)
    ]


def test_backfill_partitions_scale_with_play_count(spark, tmp_path, writes, tasks):
    input_tables = inputs(spark, plays=[play()] * tasks + [play(on=-14)])
    tables = velocity_jobs.VelocityTables.under(spark, str(tmp_path), feeds.FEED_A)
    velocity_jobs.velocity_backfill(input_tables, tables, day(0), day(2))
    assert track_partition_counts(writes["feed_a_base"][0]) == [tasks]


@pytest.fixture
def small_splits(monkeypatch, setting):
    """Set the library's split size limit far below the session's, which fits a whole file in one task."""
    setting("spark.sql.files.maxPartitionBytes", "1g")
    monkeypatch.setattr("playtrends.sources.splits.MAX_SPLIT_BYTES", 4096)


def test_late_play_reprocessing_limits_base_split_size(
    spark, tmp_path, monkeypatch, small_splits
):
    tables = velocity_jobs.VelocityTables.under(spark, str(tmp_path), feeds.FEED_A)
    tables.countries.ensure()
    tables.dates.write_note(str(day(0)), "")
    split_sizes = []

    def checkpoint_spy(df):
        split_sizes.append(spark.conf.get("spark.sql.files.maxPartitionBytes"))
        return session.checkpointed(df)

    monkeypatch.setattr("playtrends.operators.ranking.checkpointed", checkpoint_spy)
    assert velocity_jobs.reprocess_late_plays(
        inputs(spark, plays=[play()]), tables, noon(0)
    )
    assert split_sizes == ["4096", "4096"]
    assert spark.conf.get("spark.sql.files.maxPartitionBytes") == "1g"


def test_publish_partitions_scale_with_play_count(spark, tmp_path, writes, tasks):
    input_tables = inputs(spark, plays=[play()] * tasks)
    publish_charts(input_tables, PublishedCharts(spark, str(tmp_path)), day(0), day(1))
    assert track_partition_counts(writes["feed_a_base"][0]) == [tasks]


def test_postal_base_partitions_scale_with_play_count(spark, tasks):
    plays = [(day(0), "T1", "US", "", "z", "radio")] * tasks
    input_tables = inputs(
        spark, plays_postal=plays, country_subdivision=[], zip_to_dma=[]
    )
    base_df = build_velocity_base(feeds.FEED_B, input_tables, [day(0), day(1)])
    assert track_partition_counts(physical_plan(base_df)) == [tasks]


def test_lead_time_partitions_scale_with_track_count(spark, tasks):
    weekly_df = spread.aggregate_weekly_market_plays(
        create_df(spark, PLAYS, [play(f"T{n}") for n in range(tasks)]), day(0)
    )
    assert track_partition_counts(
        physical_plan(spread.compute_market_lead_times(weekly_df))
    ) == [tasks]


def test_market_prediction_partitions_scale_with_track_count(spark, monkeypatch, tasks):
    weekly_df = spread.aggregate_weekly_market_plays(
        create_df(spark, PLAYS, [play(f"T{n}") for n in range(tasks)]), day(0)
    )
    partition_counts = []

    def checkpoint_spy(df):
        partition_counts.extend(track_partition_counts(physical_plan(df)))
        return session.checkpointed(df)

    monkeypatch.setattr(spread, "checkpointed", checkpoint_spy)
    spread.predict_next_markets(weekly_df)
    assert partition_counts == [tasks]


def test_manifest_counts_lines_and_bytes_of_compressed_files(spark, tmp_path):
    create_df(spark, PLAYS, [play()] * 100).coalesce(1).write.parquet(
        f"{tmp_path}/plays.parquet"
    )
    (row,) = export_file_manifest(
        spark, str(tmp_path), target=f"{tmp_path}/out"
    ).collect()
    (file,) = tmp_path.glob("out/plays_export/*/part-*")
    decompressed = gzip.decompress(file.read_bytes())
    assert row.line_count == len(decompressed.splitlines()) == 100
    assert row.total_bytes == file.stat().st_size < len(decompressed) / 10


def test_listener_reach_counts_all_groupings_in_two_shuffles(spark):
    users = [None, "", *(f"u{n}" for n in range(200))]
    plays = [play(user_id=user, engagement_style=None) for user in users] * 2
    plays += [play(user_id=user, user_country_code="GB") for user in users[:50]]
    plays += [play(user_id=user, stream_source=None) for user in users[40:70]]
    reach_df = listener_reach(create_df(spark, PLAYS, plays))
    assert count_shuffles(physical_plan(reach_df)) == 2
    assert to_multiset(
        reach_df, "stream_count", "lean_forward_stream_count", *LISTENER_COUNTS
    ) == Counter(
        [
            (404, 0, 201, 201, 69, 201),
            (50, 50, 49, 201, 69, 201),
            (30, 30, 30, 30, 69, 201),
        ]
    )


def test_full_archive_overwrite_avoids_extra_repartition(
    spark, tmp_path, setting, writes
):
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    by_date = archive_jobs.ArchiveTables.under(spark, str(tmp_path)).by_date
    plays_df = create_df(
        spark, PLAYS, [play(f"T{n}", offset) for n in range(30) for offset in (0, 1)]
    )
    first_dates_df = create_df(
        spark, FIRST_DATES_SCHEMA, [(f"T{n}", day(0)) for n in range(30)]
    )
    archive_jobs.overwrite_all_days(plays_df, first_dates_df, by_date, noon(2))
    assert count_shuffles(writes["archive_by_date"][0]) == 2
    files = Path(by_date.path).glob("*/*.parquet")
    assert [pq.read_metadata(file).num_rows for file in files] == [30, 30]


def test_load_profile_compares_only_rows_that_share_a_hash(spark):
    # Spark's hash functions skip nulls, so these two distinct plays collide.
    original = play(user_dma_number=None, user_dma_name="803")
    colliding = play(user_dma_number="803", user_dma_name=None)
    plays = [
        original,
        original,
        original | {"load_datetime": None},
        colliding,
        play(on=1),
    ]
    profile_df = profile_partition_loads(create_df(spark, PLAYS, plays))
    assert re.search(r"Left keys \[1\]: \[_hash", physical_plan(profile_df))
    assert to_multiset(profile_df, "row_count", "repeated_rows") == Counter(
        [(4, 2), (1, 0)]
    )


def test_archive_rebuild_adds_one_shuffle_for_age_table(spark, tmp_path, writes):
    input_tables = inputs(
        spark, plays=[play(), play(on=1)], track_history=[("T1", day(0))]
    )
    tables = archive_jobs.ArchiveTables.under(spark, str(tmp_path))
    archive_jobs.rebuild_archive(input_tables, tables, noon(2))
    assert [
        count_shuffles(writes[f"archive_by_{key}"][0]) for key in ("date", "age")
    ] == [2, 1]


def test_age_repair_shuffles_only_repaired_rows(spark, tmp_path, writes):
    history = [("T1", day(0)), ("T2", day(1))]
    input_tables = inputs(spark, plays=[play("T1"), play("T2")], track_history=history)
    tables = archive_jobs.ArchiveTables.under(spark, str(tmp_path))
    archive_jobs.rebuild_archive(input_tables, tables, noon(2))
    writes.clear()
    archive_jobs.repair_archive_ages(input_tables, tables, noon(3))
    for table_name in ("archive_by_date", "archive_by_age"):
        plan_nodes = re.findall(
            r"^\(\d+\) (Exchange|Union)", writes[table_name][0], re.MULTILINE
        )
        assert plan_nodes == ["Exchange", "Union"]
    assert to_multiset(tables.by_age.read(), "isrc") == Counter([("T1",), ("T2",)])


def test_daily_refresh_uses_two_shuffles(spark, tmp_path, writes):
    input_tables = inputs(
        spark, plays=[play(), play(on=1)], track_history=[("T1", day(0))]
    )
    tables = archive_jobs.ArchiveTables.under(spark, str(tmp_path))
    archive_jobs.refresh_archive_daily(input_tables, tables, noon(3))
    assert count_shuffles(writes["archive_by_date"][0]) == 2


def test_reduced_refresh_uses_two_shuffles(spark, tmp_path, writes):
    by_date = archive_jobs.ArchiveTables.under(spark, str(tmp_path)).by_date
    plays_df = create_df(spark, PLAYS, [play(), play(on=1)])
    first_dates_df = create_df(spark, FIRST_DATES_SCHEMA, [("T1", day(0))])
    archive_jobs.refresh_days(
        plays_df, first_dates_df, by_date, [day(0)], noon(2), reduced=True
    )
    assert count_shuffles(writes["archive_by_date"][0]) == 2
    assert to_multiset(by_date.read(), "users", "users_isrc_day") == {(1, None): 1}


@pytest.fixture
def large_file(spark, tmp_path, small_splits):
    """Write one Parquet file with 400 plays for a single day, in row groups of 100."""
    plays_df = create_df(
        spark, PLAYS, [play("XEAAA2000001", user_id=f"u{n}") for n in range(400)]
    )
    path = f"{tmp_path}/incoming.parquet"
    pq.write_table(
        plays_df.toArrow(), path, 100, use_dictionary=False, compression="none"
    )
    return path


def rows_per_task(table):
    return [
        pq.read_metadata(file).num_rows for file in Path(table.path).glob("*/*.parquet")
    ]


def test_append_splits_large_file_across_tasks(spark, tmp_path, large_file):
    target = Table(spark, f"{tmp_path}/plays", PLAYS, "stream_date", regroup=False)
    incremental.append_incremental(spark.read.parquet(large_file), target)
    assert rows_per_task(target) == [100] * 4


def test_recovery_splits_large_file_across_tasks(spark, tmp_path, large_file):
    target = Table(spark, f"{tmp_path}/plays", PLAYS, "stream_date", regroup=False)
    target.append(create_df(spark, PLAYS, [play()]))
    incremental.recover_interrupted_load(
        spark.read.parquet(large_file), target, noon(0)
    )
    assert [row_count for row_count in rows_per_task(target) if row_count] == [100] * 4


def shuffle_partition_counts(plan):
    return [
        int(n)
        for n in re.findall(r"Arguments: hashpartitioning\(.*, (\d+)\), [A-Z]", plan)
    ]


@pytest.fixture
def checkpoints(monkeypatch):
    """Capture every DataFrame checkpointed by chart ranking and the market spread model."""
    captured_dfs = []

    def checkpoint_spy(df):
        # Capture a copy: an executed DataFrame would report both its initial and final AQE plans.
        captured_dfs.append(df.select("*"))
        return session.checkpointed(df)

    monkeypatch.setattr("playtrends.operators.ranking.checkpointed", checkpoint_spy)
    monkeypatch.setattr(spread, "checkpointed", checkpoint_spy)
    return captured_dfs


def test_published_chart_partitions_scale_with_base_size(
    spark, tmp_path, checkpoints, tasks
):
    input_tables = inputs(
        spark, plays=[play(user_dma_number=f"{500 + n}") for n in range(tasks)]
    )
    charts = PublishedCharts(spark, str(tmp_path))
    publish_charts(input_tables, charts, day(0), day(1))
    assert [shuffle_partition_counts(physical_plan(df)) for df in checkpoints] == [
        [tasks + 1]
    ] * 2
    counts = to_multiset(charts.audits(), "base_rows", "country_rows", "region_rows")
    assert counts == {(tasks + 1, 2, tasks): 1}


@pytest.mark.parametrize("feed", feeds.FEEDS)
def test_base_does_not_broadcast_replicated_artist_names(spark, feed):
    postal_inputs = dict(country_subdivision=[], zip_to_dma=[])
    postal_inputs["plays_postal"] = [(day(0), "T1", "US", "", "z", "radio")]
    base_df = build_velocity_base(
        feeds.FEEDS[feed], inputs(spark, plays=[play()], **postal_inputs), [day(0)]
    )
    join_strategies = re.findall(
        r"(\w+Join).*\nLeft keys \[2\]: \[artist_id", physical_plan(base_df)
    )
    assert join_strategies == ["SortMergeJoin"]
    assert set(to_multiset(base_df, "track_artist", "track_title")) == {
        ("Artist", "Title 1")
    }


def test_listener_partitions_scale_with_play_count(spark, tasks):
    plays_df = create_df(spark, PLAYS, [play(user_id=f"u{n}") for n in range(tasks)])
    first_dates_df = create_df(spark, FIRST_DATES_SCHEMA, [("T1", day(0))])
    for df in (
        listener_reach(plays_df),
        build_listener_archive(plays_df, first_dates_df, noon(1)),
    ):
        assert shuffle_partition_counts(physical_plan(df)) == [tasks, tasks]
        assert to_multiset(df, "stream_count", *LISTENER_COUNTS) == {(tasks,) * 5: 1}


def test_daily_refresh_sizes_shuffles_from_refreshed_days_only(
    spark, tmp_path, writes, tasks
):
    plays = [play()] * 3 + [play(on=1)] * tasks
    input_tables = inputs(spark, plays=plays, track_history=[("T1", day(0))])
    tables = archive_jobs.ArchiveTables.under(spark, str(tmp_path))
    archive_jobs.refresh_archive_daily(input_tables, tables, noon(3), max_days=1)
    assert shuffle_partition_counts(writes["archive_by_date"][0]) == [tasks, tasks]
    assert to_multiset(tables.by_age.read(), "stream_date", "stream_count") == {
        (day(1), tasks): 1
    }


def test_first_dates_join_partitions_scale_above_broadcast_limit(
    spark, tmp_path, monkeypatch, setting, writes
):
    monkeypatch.setattr(session, "ROWS_PER_TASK", 1)
    setting(BROADCAST_LIMIT_SETTING, "0")
    join_tasks = spark.sparkContext.defaultParallelism + 9
    tracks = [f"T{n}" for n in range(4 * join_tasks)]
    plays_df = create_df(spark, PLAYS, map(play, tracks))
    first_dates_df = create_df(
        spark, FIRST_DATES_SCHEMA, [(track, day(0)) for track in tracks[1:]]
    )
    by_date = archive_jobs.ArchiveTables.under(spark, str(tmp_path)).by_date
    archive_jobs.refresh_days(
        plays_df, first_dates_df, by_date, [day(0)], noon(2), reduced=True
    )
    assert shuffle_partition_counts(writes["archive_by_date"][0]) == [
        4 * join_tasks,
        4 * join_tasks,
        join_tasks,
        join_tasks,
    ]
    stored_rows = to_multiset(by_date.read(), "isrc", "users", "users_isrc_day")
    assert stored_rows == Counter((track, 1, None) for track in tracks[1:])


def test_all_track_and_place_shuffles_scale_with_track_count(spark, checkpoints, tasks):
    weekly_df = spread.aggregate_weekly_market_plays(
        create_df(spark, PLAYS, [play(f"T{n}") for n in range(tasks)]), day(0)
    )
    plans = physical_plan(spread.predict_next_markets(weekly_df)) + "".join(
        map(physical_plan, checkpoints)
    )
    shuffle_pattern = r"Arguments: hashpartitioning\(isrc#\d+, place_level#.*"
    assert set(
        shuffle_partition_counts("\n".join(re.findall(shuffle_pattern, plans)))
    ) == {tasks}
