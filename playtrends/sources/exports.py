"""Newline-delimited JSON exports and manifests of exported files."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count
from pyspark.sql.types import StructType

from playtrends.functions.dates import timestamp_literal
from playtrends.sources.folders import Folder
from playtrends.sources.schemas import LONG, STRING, TIMESTAMP, columns
from playtrends.sources.splits import bounded_splits

MANIFEST_SCHEMA = columns(path=STRING, size_bytes=LONG, modified_at=TIMESTAMP)

# Spark's default format has only millisecond precision, which would truncate load timestamps.
_JSON_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}


def export_ndjson(
    rows: DataFrame,
    folder: str,
    *,
    partition_by: str | None = None,
    compression: str = "none",
) -> None:
    """Write one JSON object per row, overwriting any previous export in ``folder``.

    Null fields are omitted, so read the files back with the table's schema.
    """
    Folder(rows.sparkSession, folder).require_only_output()
    writer = rows.write.options(partitionOverwriteMode="static", **_JSON_OPTIONS)
    if partition_by:
        writer = writer.partitionBy(partition_by)
    with bounded_splits(rows.sparkSession):
        writer.json(folder, mode="overwrite", compression=compression)


def read_ndjson(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """Read an NDJSON export, failing on any record that does not match ``schema``."""
    reader = spark.read.schema(schema).options(mode="FAILFAST", **_JSON_OPTIONS)
    return reader.json(folder).select(*schema.names)


def build_file_manifest(
    spark: SparkSession, folder: str, modified_after: datetime | None = None
) -> DataFrame:
    """Recursively list the path, size and modification time of data files under ``folder``.

    Only metadata is read. Empty files, hidden files and markers such as ``_SUCCESS`` are excluded.
    """
    files_df = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(folder)
    )
    files_df = files_df.filter(col("length") > 0)
    if modified_after is not None:
        files_df = files_df.filter(
            col("modificationTime") > timestamp_literal(modified_after)
        )
    return files_df.select("_metadata.file_path", "length", "modificationTime").toDF(
        *MANIFEST_SCHEMA.names
    )


def count_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ``line_count`` of each text file under ``folder``, keyed by manifest ``path``."""
    lines_df = spark.read.text(folder, recursiveFileLookup=True)
    by_file = lines_df.groupBy(col("_metadata.file_path").alias("path"))
    return by_file.agg(count("*").alias("line_count"))
