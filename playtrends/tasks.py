"""Helpers for running this library in Spark tasks, even on executors where it is not installed."""

from __future__ import annotations

import io
import threading
import weakref
import zipfile
from collections.abc import Callable, Iterator
from pathlib import Path

import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from playtrends.session import new_run_path
from playtrends.sources.folders import Folder

Batches = Iterator[pa.RecordBatch]

_PACKAGE_DIR = Path(__file__).parent
_ARCHIVE_NAME = "playtrends-tasks.zip"
_shipped_contexts: weakref.WeakSet[SparkContext] = weakref.WeakSet()
_ship_lock = threading.Lock()


def ship_library(spark: SparkSession) -> None:
    """Distribute the package to the executors via shared storage, once per application.

    Skipped if the package was imported from an archive, as ``--py-files`` already distributed it.
    """
    with _ship_lock:
        if spark.sparkContext in _shipped_contexts or not _PACKAGE_DIR.is_dir():
            return
        with zipfile.ZipFile(
            buffer := io.BytesIO(), "w", zipfile.ZIP_DEFLATED
        ) as archive:
            for module in _PACKAGE_DIR.rglob("*.py"):
                archive.writestr(
                    str(module.relative_to(_PACKAGE_DIR.parent)), module.read_bytes()
                )
        folder = Folder(spark, new_run_path(spark, "library"))
        folder.write_bytes(_ARCHIVE_NAME, buffer.getvalue())
        spark.sparkContext.addPyFile(f"{folder.encoded_uri()}/{_ARCHIVE_NAME}")
        _shipped_contexts.add(spark.sparkContext)


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: StructType | str
) -> DataFrame:
    """Ship this library to the executors, then apply ``func`` with ``mapInArrow``."""
    ship_library(df.sparkSession)
    return df.mapInArrow(func, schema)
