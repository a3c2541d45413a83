"""Tests that user-supplied SQL results are written in full without losing existing rows."""

from __future__ import annotations

from collections import Counter

import pytest

from playtrends.jobs.sql import backfill_sql, load_sql
from playtrends.sources.schemas import DATE, LONG, SchemaError, columns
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

PLAYS_BY_PARTITION_SQL = (
    "SELECT isrc, stream_date FROM IDENTIFIER(:plays) WHERE partition_date = :day"
)
PLAYS = [
    play("T1"),
    play("T2", stream_date=day(-3)),
    play("T3", stream_date=None),
    play(on=1),
]
EXPECTED_ROWS = [("T1", DAY), ("T2", day(-3)), ("T3", None)]


@pytest.fixture
def given(spark):
    return inputs(spark, plays=PLAYS)


def test_load_writes_all_rows_to_target_date_partition(spark, given, tmp_path):
    table = load_sql(given, PLAYS_BY_PARTITION_SQL, f"{tmp_path}/plays", DAY)
    assert to_multiset(table.read()) == Counter((*row, DAY) for row in EXPECTED_ROWS)
    load_sql(
        given,
        PLAYS_BY_PARTITION_SQL,
        f"{tmp_path}/plays",
        day(5),
        values={"day": DAY},
        shard=True,
    )
    assert to_multiset(spark.read.parquet(f"{tmp_path}/plays_20200320")) == Counter(
        EXPECTED_ROWS
    )
    with pytest.raises(Exception, match="stream_date is not 2020-03-15"):
        load_sql(
            given,
            PLAYS_BY_PARTITION_SQL,
            f"{tmp_path}/by_play_day",
            DAY,
            day_column="stream_date",
        )


@pytest.mark.parametrize("stored_day", [None, DAY])
def test_schema_mismatch_or_failed_load_preserves_existing_rows(
    given, tmp_path, stored_day
):
    path = f"{tmp_path}/numbers"
    table = load_sql(given, "SELECT 1L AS n", path, stored_day)
    for mismatched_sql in (
        "SELECT 'one' AS n",
        "SELECT 1 AS n",
        "SELECT 1L AS m",
        "SELECT 1L AS n, 2 AS m",
    ):
        with pytest.raises(SchemaError):
            load_sql(given, mismatched_sql, path, stored_day, append=True)
    with pytest.raises(SchemaError, match="partitioned"):
        load_sql(
            given, "SELECT 1L AS n", path, None if stored_day else DAY, append=True
        )
    with pytest.raises(Exception, match="lost"):
        load_sql(given, "SELECT bigint(raise_error('lost')) AS n", path, stored_day)
    assert to_multiset(table.read(), "n") == {(1,): 1}


def test_interrupted_load_is_recovered_with_its_own_schema(
    given, tmp_path, monkeypatch
):
    table = load_sql(given, "SELECT 1 AS first", f"{tmp_path}/result")
    inject_crash(monkeypatch, "_overwrite", table)
    with pytest.raises(SimulatedCrash):
        load_sql(given, "SELECT 'two' AS second", table.path)
    with pytest.raises(Exception, match="lost"):
        load_sql(given, "SELECT int(raise_error('lost')) AS third", table.path)
    assert to_multiset(Table.stored(given.spark, table.path).read(), "second") == {
        ("two",): 1
    }


def test_backfill_from_stored_table_by_date_range_and_date_query(
    spark, given, tmp_path
):
    counts_table = Table(spark, f"{tmp_path}/counts", columns(day=DATE, n=LONG), "day")
    totals_table = Table(
        spark, f"{tmp_path}/totals", columns(total=LONG, stored_day=DATE), "stored_day"
    )
    statement = "SELECT 60 DIV n AS total FROM IDENTIFIER(:counts) WHERE day = :day"

    def run_backfill(dates, rows):
        counts_table.replace(
            create_df(
                spark, counts_table.schema, [(day(offset), n) for offset, n in rows]
            )
        )
        return backfill_sql(
            given, statement, totals_table.path, dates, values={"counts": counts_table}
        )

    assert run_backfill((DAY, DAY), []) == [] and totals_table.read().isEmpty()
    run_backfill((day(0), day(3)), [(0, 1), (1, 2), (2, 3), (3, 4)])
    unaffected_files = list_data_files(totals_table, day(2))
    dates_sql = "SELECT stream_date FROM IDENTIFIER(:plays)"
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        run_backfill(dates_sql, [(0, 0)])
    assert to_multiset(totals_table.read()) == Counter(
        [(60, day(0)), (30, day(1)), (20, day(2))]
    )
    assert run_backfill(dates_sql, [(0, 5), (2, 6)]) == [day(-3), day(0), day(1)]
    assert to_multiset(totals_table.read()) == Counter([(12, day(0)), (20, day(2))])
    assert list_data_files(totals_table, day(2)) == unaffected_files
