"""Tests for compaction, audited publishing and readiness checks against real files."""

from __future__ import annotations

from collections import Counter

import pytest

from playtrends.jobs import compaction, publish
from playtrends.sources.schemas import DATE, STRING, columns
from playtrends.sources.tables import Table
from tests.builders import (
    DAY,
    SimulatedCrash,
    list_data_files,
    day,
    create_df,
    inputs,
    play,
    inject_crash,
)
from tests.compare import to_multiset

TEXTS_SCHEMA = columns(day=DATE, text=STRING)


@pytest.fixture
def scattered(spark, tmp_path):
    table = Table(spark, str(tmp_path / "texts"), TEXTS_SCHEMA, "day", regroup=False)
    table.append(create_df(spark, TEXTS_SCHEMA, [(day(1), "alone")]))
    day_expr = f"if(id % 100 = 0, NULL, DATE '{DAY}') AS day"
    table.append(
        spark.range(0, 4000, 1, 20).selectExpr(
            day_expr, "md5(string(id DIV 2)) AS text"
        )
    )
    return table


def test_compaction_rewrites_only_fragmented_partitions_and_is_idempotent(scattered):
    expected_rows = to_multiset(scattered.read())
    untouched_files = list_data_files(scattered, day(1))
    assert compaction.compact_partitions(scattered, file_bytes=32_000) == {DAY, None}
    assert (
        to_multiset(scattered.read()) == expected_rows
        and list_data_files(scattered, day(1)) == untouched_files
    )
    file_counts = dict(
        to_multiset(
            compaction.get_partition_file_stats(scattered), "day", "files"
        ).keys()
    )
    assert file_counts[None] == 1 and 2 <= file_counts[DAY] <= 4
    compacted_files = list_data_files(scattered)
    assert not compaction.compact_partitions(scattered, file_bytes=32_000)
    assert list_data_files(scattered) == compacted_files


def test_interrupted_compaction_does_not_lose_or_duplicate_rows(scattered, monkeypatch):
    expected_rows = to_multiset(scattered.read())
    inject_crash(monkeypatch, "_overwrite_listed", scattered)
    with pytest.raises(SimulatedCrash):
        compaction.compact_partitions(scattered)
    assert to_multiset(scattered.read()) == expected_rows
    compaction.compact_partitions(scattered)
    assert (
        to_multiset(scattered.read()) == expected_rows
        and len(list_data_files(scattered)) == 3
    )


def test_compaction_keeps_original_files_on_row_count_mismatch(scattered, monkeypatch):
    files_before = list_data_files(scattered)
    original_overwrite = Table._overwrite
    monkeypatch.setattr(
        Table,
        "_overwrite",
        lambda table, df, scope: original_overwrite(table, df.limit(9), scope),
    )
    with pytest.raises(RuntimeError, match="compacted"):
        compaction.compact_partitions(scattered)
    assert list_data_files(scattered.ensure()) == files_before


def test_publishing_a_date_is_atomic_across_tables(spark, tmp_path, monkeypatch):
    charts = publish.PublishedCharts(spark, str(tmp_path))
    complete_plays = [play(on=-n) for n in range(14)]

    def run_publish(plays):
        return publish.publish_charts(inputs(spark, plays=plays), charts, DAY, day(2))

    def read_published_keys():
        return [
            set(to_multiset(charts.read(stage), "report_date", "isrc"))
            for stage in publish.ROW_COUNT_COLUMNS
        ]

    assert run_publish(complete_plays) == [day(1)]
    audits = to_multiset(charts.audits(), "report_date", "missing_days", "status")
    assert audits == Counter([(DAY, 0, "published"), (day(1), 1, "input_gap")])
    files_before = set(tmp_path.rglob("*"))
    assert (
        run_publish(complete_plays) == [day(1)]
        and set(tmp_path.rglob("*")) == files_before
    )

    assert run_publish(
        [{**row, "user_dma_number": None} for row in complete_plays]
    ) == [DAY, day(1)]
    assert (DAY, "empty_stage") in to_multiset(charts.audits(), "report_date", "status")
    inject_crash(monkeypatch, "append", charts.log)
    with pytest.raises(SimulatedCrash):
        run_publish([*complete_plays, play("T2")])
    assert read_published_keys() == [{(DAY, "T1")}] * 3
    run_publish([*complete_plays, play("T2")])
    assert read_published_keys() == [{(DAY, "T1"), (DAY, "T2")}] * 3
