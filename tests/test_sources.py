"""Tests for input tables, shards, exports, user-supplied SQL and the shared folder."""

from __future__ import annotations

import json
import os
from collections import Counter
from datetime import timedelta
from types import SimpleNamespace

import pytest
from pyspark.errors import AnalysisException

from playtrends import session
from playtrends.queries import upkeep
from playtrends.sources import exports, schemas, shards
from playtrends.sources.inputs import Inputs, scan_table
from playtrends.sources.sql import run_sql
from tests.builders import day, create_df, noon, play
from tests.compare import assert_same_rows, to_multiset, run_duckdb_sql


def test_partitioned_input_preserves_schema_column_order(spark, tmp_path):
    plays_df = create_df(spark, schemas.PLAYS, [play(on=0), play(on=1)])
    plays_df.write.partitionBy("partition_date").parquet(
        str(tmp_path / "plays.parquet")
    )
    loaded_df = Inputs(spark, str(tmp_path)).plays
    assert loaded_df.schema == schemas.PLAYS
    assert to_multiset(loaded_df) == to_multiset(plays_df)


def test_inputs_reject_unknown_and_missing_tables(spark):
    with pytest.raises(TypeError, match="playz"):
        Inputs(spark, playz=spark.range(1))
    with pytest.raises(LookupError, match="product"):
        Inputs(spark).product.count()


@pytest.mark.parametrize(
    "selected, fault",
    [
        (["isrc"], "is missing"),
        (["isrc", "string(stream_date) AS stream_date"], "is string"),
    ],
)
def test_scan_schema_validation_reports_invalid_column(
    spark, tmp_path, selected, fault
):
    path = str(tmp_path / "history")
    create_df(spark, schemas.TRACK_HISTORY, [("T1", day(0))]).selectExpr(
        *selected
    ).write.parquet(path)
    with pytest.raises(
        schemas.SchemaError, match=f"stream_date should be date but {fault}"
    ):
        scan_table(spark, path, schemas.TRACK_HISTORY, verify=True)


def test_rewriting_a_day_replaces_only_its_shard(spark, tmp_path):
    root = str(tmp_path)
    initial_rows = [play(on=0), play(on=0), play(on=1)]
    replacement_rows = [play("T2", on=1)]
    for rows in (initial_rows, replacement_rows):
        shards.write_date_shards(create_df(spark, schemas.PLAYS, rows), root, "plays")
    all_shards_df = shards.read_date_shards(spark, root, schemas.PLAYS)
    expected = {("plays_20200315", "T1"): 2, ("plays_20200316", "T2"): 1}
    assert to_multiset(all_shards_df, "shard_name", "isrc") == expected
    shard_df = spark.read.parquet(shards.shard_path(root, "plays", day(1)))
    assert_same_rows(shard_df, create_df(spark, schemas.PLAYS, replacement_rows))


@pytest.mark.parametrize(
    "options", [{}, {"partition_by": "stream_date"}, {"compression": "gzip"}]
)
def test_ndjson_export_round_trips(spark, tmp_path, options):
    rows = [
        play(None, source_uri="", stream_date=None),
        play(' "a"\\\t\r\n é\U0001f3b5 ', source_uri=None),
        play("", load_datetime=noon(0) + timedelta(microseconds=1)),
    ]
    plays_df = create_df(spark, schemas.PLAYS, rows)
    export_path = str(tmp_path / "export")
    exports.export_ndjson(
        create_df(spark, schemas.PLAYS, [play("earlier", on=9)]), export_path, **options
    )
    exports.export_ndjson(plays_df, export_path, **options)
    assert_same_rows(exports.read_ndjson(spark, export_path, schemas.PLAYS), plays_df)


def test_export_has_one_json_object_per_line(spark, tmp_path):
    rows = [{"artist_id": 2**63 - 1, "default_name": "two\nlines"}]
    exports.export_ndjson(
        create_df(spark, schemas.ARTIST_NAME, rows), str(tmp_path / "export")
    )
    text = "".join(path.read_text("utf-8") for path in tmp_path.glob("export/*.json"))
    assert [json.loads(line) for line in text.splitlines()] == rows


def test_manifest_lists_data_files_and_filters_by_modification_time(spark, tmp_path):
    (tmp_path / "deep").mkdir()
    files = {
        "old": "a\n",
        "deep/new": "a\nb\n",
        "empty": "",
        "_SUCCESS": "x",
        ".hidden": "x",
    }
    for name, text in files.items():
        (tmp_path / name).write_text(text)
    os.utime(tmp_path / "old", (0, noon(0).timestamp()))
    assert to_multiset(
        exports.build_file_manifest(spark, str(tmp_path)), "size_bytes"
    ) == Counter([(2,), (4,)])
    (newer_file,) = exports.build_file_manifest(spark, str(tmp_path), noon(0)).collect()
    assert newer_file.path.endswith("/deep/new")


def test_export_line_counts_match_daily_play_counts(spark, awkward_folder, tmp_path):
    export_path = tmp_path / "with space"
    summary_df = upkeep.export_file_manifest(
        spark, awkward_folder, target=str(export_path)
    )
    daily_counts_sql = (
        "SELECT partition_date, count(*) AS line_count FROM plays GROUP BY ALL"
    )
    expected = run_duckdb_sql(awkward_folder, daily_counts_sql)
    assert_same_rows(summary_df.select(*expected.column_names), expected)
    file_sizes = [
        path.stat().st_size for path in export_path.glob("plays_export/*/*.json.gz")
    ]
    assert summary_df.groupBy().sum("files", "total_bytes").first() == (
        len(file_sizes),
        sum(file_sizes),
    )


def test_inline_sql_and_sql_file_return_same_rows(spark, tmp_path):
    sql_text = "SELECT isrc FROM IDENTIFIER(:plays) WHERE partition_date = :day"
    sql_path = tmp_path / "tracks.sql"
    sql_path.write_text(sql_text)
    plays_df = create_df(spark, schemas.PLAYS, [play("T1", on=0), play("T2", on=1)])
    for statement in (sql_text, sql_path, str(sql_path)):
        assert to_multiset(
            run_sql(spark, statement, plays=plays_df, day=day(1))
        ) == Counter([("T2",)])
    assert not spark.catalog.listTables(pattern="bound_*")


def test_bound_parameters_prevent_sql_injection(spark):
    # Synthetic SQL injection payload for this test.
    payload = "x' OR '1' = '1"
    assert run_sql(spark, "SELECT :value", value=payload).first()[0] == payload
    with pytest.raises(AnalysisException):
        run_sql(
            spark, "SELECT * FROM IDENTIFIER(:table)", table="range(3) UNION SELECT 1"
        )


def test_unbound_placeholder_fails(spark):
    with pytest.raises(AnalysisException, match="UNBOUND_SQL_PARAMETER"):
        run_sql(spark, "SELECT :day, :age", day=day(0))


def _fake_session(master: str, conf: dict[str, str]) -> SimpleNamespace:
    context = SimpleNamespace(master=master, folder=None)
    context.getCheckpointDir = lambda: context.folder
    context.setCheckpointDir = lambda path: setattr(context, "folder", path)
    return SimpleNamespace(sparkContext=context, conf=conf)


def test_cluster_requires_configured_shared_folder():
    cluster_session = _fake_session("yarn", {"spark.checkpoint.dir": "hdfs:///shared/"})
    assert session.new_run_path(cluster_session, "job").startswith(
        "hdfs:///shared/playtrends/job-"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        session.get_shared_folder(_fake_session("yarn", {}))


def test_local_session_reuses_temporary_shared_folder():
    local_session = _fake_session("local[2]", {})
    assert os.path.isdir(session.get_shared_folder(local_session))
    assert session.get_shared_folder(local_session) == session.get_shared_folder(
        local_session
    )


def test_run_concurrently_preserves_order_and_propagates_exceptions(spark):
    assert session.run_concurrently(
        spark, spark.range(3).count, spark.range(5).count
    ) == [3, 5]
    with pytest.raises(ZeroDivisionError):
        session.run_concurrently(spark, spark.range(3).count, lambda: 1 / 0)


@pytest.mark.parametrize(
    "expression, expected",
    [
        ("concat('803', NULL)", None),
        ("substr('GB-R02', 1, 2)", "GB"),
        ("regexp_like('803x', '^[0-9]')", "true"),
        ("date(timestamp(:day))", "2020-03-15"),
        ("date_add(:day, -15)", "2020-02-29"),
        ("datediff(:day, '2019-03-15')", "366"),
        ("current_timestamp() > :day", "true"),
        ("round(asinh(least(7000, 5000)), 6)", "9.21034"),
        ("7 / 2", "3.5"),
        ("try_divide(7, 0)", None),
        ("CASE WHEN NULL != 'US' THEN 1 END", None),
        ("ifnull(NULL, '')", ""),
        (":day BETWEEN '2020-03-09' AND :day", "true"),
        ("CAST('007' AS BIGINT)", "7"),
    ],
)
def test_scalar_functions_in_user_sql(spark, expression, expected):
    assert (
        run_sql(spark, f"SELECT string({expression})", day=day(0)).first()[0]
        == expected
    )
