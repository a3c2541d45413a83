"""Maintenance queries for watermarks, date shards, exports and user-supplied SQL."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime, timedelta
from functools import reduce
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, lit, regexp_extract

from playtrends.jobs.sql import STORED_DAY, load_sql, run_sql_with_inputs
from playtrends.jobs.velocity import VelocityTables
from playtrends.operators import partitions
from playtrends.operators.ages import MAX_ARCHIVED_AGE
from playtrends.operators.rows import union_labelled
from playtrends.plans.feeds import FEED_A
from playtrends.plans.velocity import country_chart
from playtrends.queries.defaults import PREVIOUS_RUN_TIME, REPORT_DATE
from playtrends.session import new_run_path
from playtrends.sources import exports, schemas, shards
from playtrends.sources.inputs import Inputs
from playtrends.sources.tables import Table

YOUNG_PLAYS_BY_COUNTRY = Path(__file__).with_name("young_plays_by_country.sql")
PLAYS_BY_PLAY_DAY = Path(__file__).with_name("plays_by_play_day.sql")


def high_watermark(
    spark: SparkSession,
    folder: str,
    *,
    since_dates: Sequence[date | None] = (None, REPORT_DATE, date(2018, 1, 31)),
) -> DataFrame:
    """Return the latest load time of plays on or after each date; ``None`` means all dates."""
    return partitions.compute_high_watermarks(Inputs(spark, folder).plays, since_dates)


def partial_load_check(
    spark: SparkSession, folder: str, *, watermark: datetime = PREVIOUS_RUN_TIME
) -> DataFrame:
    """Find play partitions containing rows loaded after a confirmed watermark."""
    return partitions.find_partial_loads(Inputs(spark, folder).plays, watermark)


def write_date_shards(
    spark: SparkSession, folder: str, *, target: str | None = None
) -> DataFrame:
    """Write one shard of plays per day, and count the rows and distinct tracks in each."""
    root = f"{target or new_run_path(spark, 'shards')}/play_shards"
    shards.write_date_shards(Inputs(spark, folder).plays, root, "plays")
    stored_plays = shards.read_date_shards(spark, root, schemas.PLAYS)
    return stored_plays.groupBy("shard_name", "partition_date").agg(
        count("*").alias("row_count"), count_distinct("isrc").alias("tracks")
    )


def run_sql_template(
    spark: SparkSession,
    folder: str,
    *,
    statement: str | Path = YOUNG_PLAYS_BY_COUNTRY,
    day: date = REPORT_DATE,
    max_age: int = MAX_ARCHIVED_AGE,
) -> DataFrame:
    """Run a SQL statement, binding ``:day``, ``:max_age`` and the input tables it references."""
    return run_sql_with_inputs(
        Inputs(spark, folder), statement, day=day, max_age=max_age
    )


def sql_load_named_day(
    spark: SparkSession,
    folder: str,
    *,
    statement: str | Path = PLAYS_BY_PLAY_DAY,
    day: date = REPORT_DATE,
    target: str | None = None,
) -> DataFrame:
    """Load a SQL statement's results into a partitioned table and date shards, and return both.

    The day before ``day`` is loaded once with its own result. ``day`` is loaded, overwritten by a
    reload, and then has the next day's result appended.
    """
    inputs = Inputs(spark, folder)
    path = f"{target or new_run_path(spark, 'sql')}/results"
    previous_day = day - timedelta(days=1)
    next_day = day + timedelta(days=1)
    loads = [(previous_day, previous_day), (day, day), (day, day), (next_day, day)]
    shard_tables = {}
    for query_day, target_day in loads:
        options = dict(values={"day": query_day}, append=query_day != target_day)
        partitioned_table = load_sql(inputs, statement, path, target_day, **options)
        shard_tables[target_day] = load_sql(
            inputs, statement, path, target_day, shard=True, **options
        )
    shard_dfs = (
        table.read().withColumn(STORED_DAY, lit(d)) for d, table in shard_tables.items()
    )
    layouts = {
        "partition": partitioned_table.read(),
        "shard": reduce(DataFrame.union, shard_dfs),
    }
    combined = union_labelled(layouts, "layout")
    return combined.select("layout", STORED_DAY, *shard_tables[day].schema.names)


def export_ndjson(
    spark: SparkSession,
    folder: str,
    *,
    day: date = REPORT_DATE,
    target: str | None = None,
) -> DataFrame:
    """Write feed A's country chart, export it as NDJSON, and read the exported files back."""
    target = target or new_run_path(spark, "export")
    chart_table = VelocityTables.under(spark, target, FEED_A).countries
    export_path = f"{target}/chart_export"
    chart_table.replace_partitions(
        country_chart(FEED_A, Inputs(spark, folder), day), [day]
    )
    exports.export_ndjson(chart_table.read_partitions([day]), export_path)
    return exports.read_ndjson(spark, export_path, chart_table.schema)


def export_file_manifest(
    spark: SparkSession,
    folder: str,
    *,
    modified_after: datetime | None = None,
    target: str | None = None,
    compression: str = "gzip",
) -> DataFrame:
    """Export plays by day, write a file manifest, and return daily file, byte and line counts.

    JSON repeats every field name on every line, so the files are compressed unless ``compression``
    is ``"none"``. Byte counts reflect the size on disk.
    """
    target = target or new_run_path(spark, "export")
    plays = Inputs(spark, folder).plays
    export_path = f"{target}/plays_export"
    exports.export_ndjson(
        plays, export_path, partition_by="partition_date", compression=compression
    )
    manifest = Table(spark, f"{target}/plays_export_manifest", exports.MANIFEST_SCHEMA)
    manifest.replace(exports.build_file_manifest(spark, export_path, modified_after))

    partition_date = regexp_extract("path", "/partition_date=([^/]+)/[^/]+$", 1).cast(
        "date"
    )
    file_stats = manifest.read().join(exports.count_lines(spark, export_path), "path")
    return file_stats.groupBy(partition_date.alias("partition_date")).agg(
        count("*").alias("files"),
        F.sum("size_bytes").alias("total_bytes"),
        F.max("modified_at").alias("last_modified"),
        F.sum("line_count").alias("line_count"),
    )
