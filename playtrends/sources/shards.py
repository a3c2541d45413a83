"""Date-sharded tables, stored as one self-contained directory per day."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import concat, lit
from pyspark.sql.types import StructField, StructType

from playtrends.functions.dates import date_shard_suffix
from playtrends.sources.inputs import scan_table
from playtrends.sources.schemas import STRING


def write_date_shards(
    df: DataFrame, root: str, name: str, date_column: str = "partition_date"
) -> None:
    """Write ``df`` to one ``<name>_yyyyMMdd`` shard per date, in a single job.

    Shards keep every column, including the date, so each can be shared on its own. Only shards for
    the dates in ``df`` are overwritten. There is no shuffle: each task writes one file for every
    date in its input.
    """
    sharded_df = df.withColumn(
        "shard_name", concat(lit(f"{name}_"), date_shard_suffix(date_column))
    )
    writer = sharded_df.write.partitionBy("shard_name").option(
        "partitionOverwriteMode", "dynamic"
    )
    writer.mode("overwrite").parquet(root)


def shard_path(root: str, name: str, shard_date: date) -> str:
    """Return the directory path of the shard for ``shard_date``."""
    return f"{root}/shard_name={name}_{shard_date:%Y%m%d}"


def read_date_shards(spark: SparkSession, root: str, schema: StructType) -> DataFrame:
    """Read all shards under ``root`` into one DataFrame with a ``shard_name`` column."""
    return scan_table(
        spark, root, StructType([*schema, StructField("shard_name", STRING)])
    )
