"""Task-side file I/O on shared storage, for formats that Spark has no writer for."""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from playtrends.sources.folders import Folder
from playtrends.sources.listing import resolve_file_system

_BUFFER_BYTES = 1 << 20


def create_output_folder(spark: SparkSession, path: str) -> str:
    """Create an output folder and return its URI. Raise ``FileExistsError`` if it is not empty."""
    folder = Folder(spark, path)
    folder.create()
    if any(folder.names()):
        raise FileExistsError(f"{path} is not empty")
    return folder.encoded_uri()


def repartition_files(files: DataFrame, files_per_task: int) -> DataFrame:
    """Repartition a DataFrame with one row per ``file`` to distribute files evenly across tasks."""
    n_files = files.count()
    parallelism = files.sparkSession.sparkContext.defaultParallelism
    return files.repartitionByRange(
        max(1, min(n_files, parallelism), n_files // files_per_task), "file"
    )


def open_file(uri: str) -> pa.NativeFile:
    """Open a file as a raw byte stream, without decompression."""
    fs, path = resolve_file_system(uri)
    return fs.open_input_stream(path, compression=None, buffer_size=_BUFFER_BYTES)


@contextmanager
def create_file(uri: str) -> Iterator[pa.NativeFile]:
    """Write a file atomically via a temporary file, so a task can safely fail or run twice."""
    fs, path = resolve_file_system(uri)
    temp_path = f"{posixpath.dirname(path)}/.{uuid.uuid4().hex}"
    with fs.open_output_stream(
        temp_path, compression=None, buffer_size=_BUFFER_BYTES
    ) as stream:
        yield stream
    fs.move(temp_path, path)
