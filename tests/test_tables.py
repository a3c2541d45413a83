"""Tests for Table write modes and recovery from interrupted writes."""

from __future__ import annotations

from collections import Counter
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import raise_error

from playtrends.sources.exports import export_ndjson
from playtrends.sources.schemas import DATE, LONG, STRING, SchemaError, columns
from playtrends.sources.tables import Table
from tests.builders import SimulatedCrash, list_data_files, day, create_df, inject_crash
from tests.compare import to_multiset

COUNTS_SCHEMA = columns(day=DATE, isrc=STRING, streams=LONG)
STORED_ROWS = [(day(0), "a", 1), (day(1), "a", 2), (day(2), "", 3), (None, None, 4)]


@pytest.fixture
def table(spark, tmp_path):
    table = Table(spark, str(tmp_path / "counts"), COUNTS_SCHEMA, "day")
    table.replace(create_df(spark, COUNTS_SCHEMA, STORED_ROWS))
    return table


def test_ensure_creates_empty_table_with_schema(spark, tmp_path):
    df = Table(spark, str(tmp_path / "new"), COUNTS_SCHEMA, "day").ensure().read()
    assert df.schema == COUNTS_SCHEMA
    assert df.isEmpty()


def test_read_raises_on_missing_table(spark, tmp_path):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        Table(spark, str(tmp_path / "absent"), COUNTS_SCHEMA).read()


def test_ensure_preserves_existing_rows(table):
    assert to_multiset(table.ensure().read()) == Counter(STORED_ROWS)


@pytest.mark.parametrize("days", [[], [day(9)], [None], [day(0), day(2), day(9), None]])
def test_read_partitions_returns_only_requested_partitions(table, days):
    df = table.read_partitions(days)
    assert df.schema == COUNTS_SCHEMA
    assert to_multiset(df) == Counter(row for row in STORED_ROWS if row[0] in days)


def test_replace_drops_old_partitions_even_in_dynamic_overwrite_mode(
    spark, table, setting
):
    setting("spark.sql.sources.partitionOverwriteMode", "dynamic")
    table.replace(create_df(spark, COUNTS_SCHEMA, [(day(9), "z", 9)]))
    assert to_multiset(table.read()) == Counter([(day(9), "z", 9)])


def test_replace_partitions_overwrites_or_clears_only_listed_partitions(spark, table):
    untouched_files = list_data_files(table, day(2))
    new_df = create_df(
        spark,
        COUNTS_SCHEMA,
        [(day(0), "b", 5), (day(2), "unlisted", 6), (day(3), "new", 7)],
    )
    for _ in range(2):
        table.replace_partitions(new_df, [day(0), day(1), day(3), day(4), None])
        assert to_multiset(table.read()) == Counter(
            [(day(0), "b", 5), STORED_ROWS[2], (day(3), "new", 7)]
        )
    assert list_data_files(table, day(2)) == untouched_files


def test_empty_partition_list_writes_nothing(table):
    files_before = list_data_files(table)
    table.replace_partitions(table.read(), [])
    table.rewrite(lambda df: df.limit(0), [])
    assert list_data_files(table) == files_before


def test_failed_replace_partitions_preserves_existing_rows(table):
    failing_df = table.read().withColumn("streams", raise_error("lost").cast("long"))
    with pytest.raises(Exception, match="lost"):
        table.replace_partitions(failing_df, [day(0), day(1)])
    assert to_multiset(table.read()) == Counter(STORED_ROWS)


def test_append_matches_columns_by_name(spark, table):
    files_before = list_data_files(table)
    new_rows = [(day(0), "a", 1), (day(5), "b", 2)]
    table.append(
        create_df(spark, COUNTS_SCHEMA, new_rows).select("streams", "isrc", "day")
    )
    assert to_multiset(table.read()) == Counter(STORED_ROWS + new_rows)
    assert files_before < list_data_files(table)


def test_append_ignores_temporary_files_from_killed_job(spark, table):
    stale_task_dir = Path(
        table.path, "_temporary/0/task_1_0001_m_000000", f"day={day(0)}"
    )
    stale_task_dir.mkdir(parents=True)
    (stale_task_dir / "part-0.parquet").write_bytes(
        list_data_files(table, day(0)).pop().read_bytes()
    )
    table.append(create_df(spark, COUNTS_SCHEMA, [(day(5), "b", 2)]))
    assert to_multiset(table.read()) == Counter([*STORED_ROWS, (day(5), "b", 2)])


@pytest.mark.parametrize("selected", [("day", "isrc"), ("*", "1 AS extra")])
def test_replace_rejects_missing_or_extra_columns(table, selected):
    with pytest.raises(SchemaError):
        table.replace(table.read().selectExpr(*selected))
    assert to_multiset(table.read()) == Counter(STORED_ROWS)


@pytest.mark.parametrize("name", ["notes.txt", ".profile"])
def test_directory_with_unrelated_files_is_not_overwritten(spark, tmp_path, name):
    (tmp_path / name).write_text("keep")
    df = create_df(spark, COUNTS_SCHEMA, STORED_ROWS)
    with pytest.raises(FileExistsError):
        Table(spark, str(tmp_path), COUNTS_SCHEMA).replace(df)
    with pytest.raises(FileExistsError):
        export_ndjson(df, str(tmp_path))
    assert (tmp_path / name).read_text() == "keep"


def test_registered_table_is_readable_by_name(spark, table):
    table.register("registered_counts")
    table.replace_partitions(
        create_df(spark, COUNTS_SCHEMA, [(day(5), "b", 2)]), [day(0), day(5)]
    )
    table.register("registered_counts")
    registered_df = spark.table("registered_counts")
    assert to_multiset(registered_df, *COUNTS_SCHEMA.names) == Counter(
        [*STORED_ROWS[1:], (day(5), "b", 2)]
    )


def test_rewrite_transforms_partitions_in_place(table):
    table.rewrite(lambda df: df.filter("streams > 1").replace(2, 20), [day(0), day(1)])
    assert to_multiset(table.read()) == Counter([(day(1), "a", 20), *STORED_ROWS[2:]])
    assert not list(Path(f"{table.path}.staged").rglob("*.parquet"))


def test_rewrite_recovers_from_crash_after_truncation(spark, tmp_path, monkeypatch):
    table = Table(spark, str(tmp_path / "flat"), COUNTS_SCHEMA)
    table.replace(create_df(spark, COUNTS_SCHEMA, STORED_ROWS))
    original_overwrite = Table._overwrite

    def truncate_then_crash(self, df, scope):
        original_overwrite(self, df.limit(0) if self.path == table.path else df, scope)
        if self.path == table.path:
            raise SimulatedCrash

    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(Table, "_overwrite", truncate_then_crash)
        table.rewrite(lambda df: df.filter("streams > 1"))
    assert spark.read.parquet(table.path).isEmpty()
    assert to_multiset(table.read()) == Counter(STORED_ROWS[1:])
    assert to_multiset(spark.read.parquet(table.ensure().path)) == Counter(
        STORED_ROWS[1:]
    )


def test_failed_replace_does_not_modify_or_create_table(spark, table, tmp_path):
    failing_df = table.read().withColumn("streams", raise_error("lost").cast("long"))
    for target in (table, Table(spark, str(tmp_path / "new"), COUNTS_SCHEMA)):
        with pytest.raises(Exception, match="lost"):
            target.replace(failing_df)
    assert (
        to_multiset(table.read())
        == to_multiset(table.ensure().read())
        == Counter(STORED_ROWS)
    )
    assert not list(tmp_path.glob("new*"))


def test_interrupted_rewrite_still_clears_emptied_partitions(table, monkeypatch):
    inject_crash(monkeypatch, "_overwrite_listed", table)
    with pytest.raises(SimulatedCrash):
        table.rewrite(
            lambda df: df.filter("streams = 2").replace(2, 20), [day(0), day(1), None]
        )
    expected = Counter([(day(1), "a", 20), STORED_ROWS[2]])
    assert (
        to_multiset(table.read())
        == to_multiset(table.read_partitions([day(0), day(1), day(2)]))
        == expected
    )
    assert (
        to_multiset(table.spark.read.parquet(table.ensure().path), *COUNTS_SCHEMA.names)
        == expected
    )


def test_completed_rewrite_is_not_replayed_over_later_writes(spark, table):
    table.rewrite(lambda df: df, [day(0)])
    table.append(create_df(spark, COUNTS_SCHEMA, [(day(0), "later", 1)]))
    assert to_multiset(table.ensure().read()) == Counter(
        [*STORED_ROWS, (day(0), "later", 1)]
    )
