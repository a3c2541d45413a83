"""End-to-end tests for CLI jobs, from input files to output files."""

from __future__ import annotations

from collections import Counter

import pytest

from playtrends import cli
from playtrends.jobs.archive import ArchiveTables
from playtrends.sources import schemas
from tests.builders import DAY, day, create_df, noon, play
from tests.compare import to_multiset


@pytest.fixture
def run(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    tables = {
        "plays": [play(on=-1), play(on=0)],
        "track_history": [("T1", day(0))],
        "product": [("T1", day(0))],
        "track_resource": [("T1", 1, 1, "Title")],
        "artist_name": [(1, "Artist")],
        "bucket_objects": [(name, 1, noon(0)) for name in ("d/a/0", "d/a/1", "d/ab/0")],
        "history_lines": [],
    }
    for name, rows in tables.items():
        path = f"{tmp_path}/in/{name}.parquet"
        create_df(spark, getattr(schemas, name.upper()), rows).write.parquet(path)
    path_args = ["--inputs", f"{tmp_path}/in", "--tables", f"{tmp_path}/out"]
    return lambda job, *options: cli.main([job, *path_args, *map(str, options)])


def test_chart_is_stored_and_exported(run, spark, tmp_path):
    run(
        "velocity-backfill",
        "--start",
        DAY,
        "--end",
        day(1),
        "--progress",
        tmp_path / "progress",
    )
    run("velocity-late-repair", "--late-after", noon(9))
    export_path = f"{tmp_path}/export"
    cli.main(
        [
            "export-chart",
            "--tables",
            f"{tmp_path}/out",
            "--date",
            str(DAY),
            "--to",
            export_path,
        ]
    )
    chart = to_multiset(spark.read.json(export_path), "country_code", "streams_tw")
    assert chart == Counter([("US", 2), ("XX", 2)])


def test_daily_job_fails_for_date_without_plays(run):
    with pytest.raises(SystemExit, match="nothing to chart"):
        run("velocity-daily", "--date", day(99))


def test_archive_is_built_refreshed_and_repaired(run, spark, tmp_path):
    for job in ("full-build", "daily-refresh", "catch-up", "age-repair"):
        run(f"archive-{job}", "--run-time", noon(2))
    by_age_df = ArchiveTables.under(spark, f"{tmp_path}/out").by_age.read()
    assert to_multiset(by_age_df, "day_since_first_stream") == Counter([(0,), (1,)])


def test_ingests_partner_data(run, spark, tmp_path):
    run("validate-plays")
    run("load-history")
    assert spark.read.parquet(f"{tmp_path}/out/quarantined_plays").count() == 2
    assert spark.read.parquet(f"{tmp_path}/out/track_history").count() == 1


def test_append_accepts_watermark_printed_by_previous_run(run, spark, tmp_path, capsys):
    run("append-plays")
    watermark = capsys.readouterr().out.strip()
    assert watermark == noon(1).isoformat()
    run("append-plays", "--confirmed", watermark)
    assert spark.read.parquet(f"{tmp_path}/out/plays_by_day").count() == 2


def test_custom_sql_overwrites_or_appends_to_date_partition(run, spark, tmp_path):
    sql_path = tmp_path / "tracks.sql"
    table_path = f"{tmp_path}/tracks"
    sql_path.write_text(
        "SELECT :day day, isrc FROM IDENTIFIER(:plays) WHERE stream_date = :day"
    )
    base_args = [
        "load-sql",
        "--inputs",
        f"{tmp_path}/in",
        "--sql",
        str(sql_path),
        "--to",
        table_path,
    ]
    for run_date, *mode_args in ([day(-1)], [DAY], [DAY], [day(-1), "--append"]):
        cli.main(
            [*base_args, "--day-column", "day", "--date", str(run_date), *mode_args]
        )
    assert to_multiset(spark.read.parquet(table_path), "day") == {
        (day(-1),): 2,
        (DAY,): 1,
    }

    cli.main([*base_args, "--date", str(DAY)])
    assert to_multiset(spark.read.parquet(table_path)) == Counter([(DAY, "T1")])


def test_require_delivery_fails_unless_delivery_is_ready(run, tmp_path):
    base_args = [
        "require-delivery",
        "--inputs",
        f"{tmp_path}/in",
        "--ready-above",
        "1",
        "--folder",
    ]
    cli.main([*base_args, "d/a/"])
    for folder in ("d/ab/", "d/absent/"):
        with pytest.raises(SystemExit, match="no more than 1"):
            cli.main([*base_args, folder])


def test_backfills_custom_sql_from_stored_table_and_compacts_output(
    run, spark, tmp_path
):
    run("append-plays")
    sql_path = tmp_path / "tracks.sql"
    table_path = f"{tmp_path}/tracks"
    sql_path.write_text("SELECT isrc FROM IDENTIFIER(:kept) WHERE stream_date <= :day")
    options = ["--inputs", f"{tmp_path}/in", "--sql", str(sql_path), "--to", table_path]
    options += ["--table", "kept", f"{tmp_path}/out/plays_by_day"]
    cli.main(["backfill-sql", *options, "--start", str(day(-1)), "--end", str(day(1))])
    cli.main(
        ["load-sql", *options, "--date", str(day(-1)), "--under", str(DAY), "--append"]
    )
    cli.main(["compact", "--path", table_path])
    compacted_df = spark.read.parquet(table_path)
    assert (
        to_multiset(compacted_df, "stored_day") == {(day(-1),): 1, (DAY,): 3}
        and len(compacted_df.inputFiles()) == 2
    )


def test_jobs_fail_on_withheld_charts_and_missing_files(run, tmp_path):
    with pytest.raises(SystemExit, match=f"Held back: {DAY}"):
        run("publish-charts", "--start", DAY, "--end", day(1))
    with pytest.raises(SystemExit, match="no more than 20"):
        cli.main(
            ["require-files", "--root", str(tmp_path), "--prefix", "in/plays.parquet/"]
        )
