"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping, Sequence
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, row_number, struct, xxhash64, zeroifnull
from pyspark.sql.types import StructType

# Computed and stored document keys must share this exact type, or joining them adds a shuffle.
DOCUMENT_KEY_TYPE = "struct<unnamed: boolean, doc_id: long, mark: long>"


def select_id_and_text(docs_df: DataFrame) -> DataFrame:
    """Select only ``doc_id`` and ``text`` to avoid name collisions with output columns."""
    return docs_df.select(col("doc_id").cast("long"), col("text").cast("string"))


def document_key() -> Column:
    """Build a document key that tolerates null or duplicate ids and sorts by id, nulls last."""
    doc_id = col("doc_id").cast("long")
    text = col("text").cast("string")
    return struct(doc_id.isNull(), doc_id, xxhash64(text)).cast(DOCUMENT_KEY_TYPE)


def filter_documents_by_key(docs_df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return one row of ``docs_df``, with all its columns, for each ``identity`` in ``keys_df``."""
    keyed_df = docs_df.select(
        document_key().alias("identity"), struct("*").alias("document")
    )
    # Spark also applies this window limit before the shuffle, so heavy duplication causes no skew.
    dedup_window = Window.partitionBy("identity").orderBy(
        xxhash64(col("document").cast("string"))
    )
    deduped_df = keyed_df.withColumn("repeat", row_number().over(dedup_window)).filter(
        "repeat = 1"
    )
    return deduped_df.join(keys_df.select("identity"), "identity", "left_semi").select(
        "document.*"
    )


def with_prefix_sums(
    df: DataFrame,
    group_cols: Sequence[str],
    chunk_col: str,
    order_cols: Sequence[Column | str],
    value_exprs: Mapping[str, Column],
) -> DataFrame:
    """Add a per-group exclusive prefix sum column for each entry in ``value_exprs``.

    Rows are ordered by ``chunk_col``, then ``order_cols``. Each task sorts a chunk and adds the
    total of the preceding chunks, so groups can be arbitrarily large. ``df`` is read twice.
    """
    preceding_rows = Window.rowsBetween(Window.unboundedPreceding, -1)
    group_window = preceding_rows.partitionBy(
        *(f"_chunk.{name}" for name in group_cols)
    ).orderBy(f"_chunk.{chunk_col}")
    chunk_window = preceding_rows.partitionBy("_chunk").orderBy(*order_cols)

    keyed_df = df.withColumn("_chunk", struct(*group_cols, chunk_col))
    totals_df = keyed_df.groupBy("_chunk").agg(
        *(F.sum(expr).alias(name) for name, expr in value_exprs.items())
    )
    offsets = struct(
        *(
            zeroifnull(F.sum(name).over(group_window)).alias(name)
            for name in value_exprs
        )
    )
    joined_df = keyed_df.join(
        totals_df.select("_chunk", offsets.alias("_carried")), "_chunk"
    )
    prefix_sums = {
        name: col("_carried")[name] + zeroifnull(F.sum(expr).over(chunk_window))
        for name, expr in value_exprs.items()
    }
    return joined_df.withColumns(prefix_sums).drop("_chunk", "_carried")


def escape_glob(path: str) -> str:
    """Escape glob characters so Spark's readers treat ``path`` literally."""
    return re.sub(r"[\\{}\[\]*?]", r"\\\g<0>", path)


def row_locator(df: DataFrame) -> Column:
    """Return a struct of each row's source Parquet ``file`` and its ``row`` index in that file."""
    metadata = df.metadataColumn("_metadata")
    return struct(
        metadata["file_path"].alias("file"), metadata["row_index"].alias("row")
    )


def read_locator_files(
    spark: SparkSession, files: Iterable[str], schema: StructType
) -> DataFrame:
    """Read the Parquet files referenced by row locators."""
    return spark.read.schema(schema).parquet(
        *(escape_glob(unquote(file)) for file in files)
    )
