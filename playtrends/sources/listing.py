"""Distributed, uncached listing of every file under a directory.

Spark's built-in listing skips empty, hidden and marker files, which count towards deliveries.
"""

from __future__ import annotations

import math
import posixpath
from collections.abc import Iterator

import pyarrow as pa
from pyarrow.fs import FileInfo, FileSelector, FileSystem, FileType
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import timestamp_micros

from playtrends.session import checkpointed
from playtrends.sources.folders import Folder
from playtrends.sources.schemas import BUCKET_OBJECTS
from playtrends.tasks import Batches, map_batches

# Directories at this depth below the root are distributed across tasks, then listed recursively.
_DRIVER_LISTING_DEPTH = 2
_ENTRY_SCHEMA = pa.schema(
    {"object_name": pa.string(), "size_bytes": pa.int64(), "micros": pa.int64()}
)


def resolve_file_system(uri: str) -> tuple[FileSystem, str]:
    """Resolve a ``Folder.encoded_uri`` to a PyArrow file system and path for use in a task."""
    scheme, _, rest = uri.partition(":")
    return FileSystem.from_uri(f"{'s3' if scheme == 's3a' else scheme}:{rest}")


def list_objects(spark: SparkSession, root: str, prefix: str = "") -> DataFrame:
    """List files under ``root`` whose relative path starts with ``prefix``, as ``bucket_objects``.

    Each call performs a fresh listing without opening any files. A missing root gives an empty
    result. Hadoop's sidecar checksum files for local files are excluded.
    """
    uri = Folder(spark, root).encoded_uri()

    def expand_folders(entries_df: DataFrame, recursive: bool) -> DataFrame:
        """Replace each directory entry, identified by a null size, with its contents."""

        def expand_batches(batches: Batches) -> Batches:
            for batch in batches:
                yield batch.filter(batch["size_bytes"].is_valid()).cast(_ENTRY_SCHEMA)
                for folder in batch["object_name"].filter(
                    batch["size_bytes"].is_null()
                ):
                    entries = _list_entries(uri, folder.as_py(), prefix, recursive)
                    yield pa.RecordBatch.from_pylist(list(entries), _ENTRY_SCHEMA)

        return map_batches(
            entries_df,
            expand_batches,
            "object_name string, size_bytes long, micros long",
        )

    entries_df = spark.sql(
        "SELECT '' object_name, bigint(NULL) size_bytes, bigint(NULL) micros"
    )
    for _ in range(_DRIVER_LISTING_DEPTH):
        entries_df = expand_folders(entries_df, False)
        entries_df = entries_df.repartition(
            spark.sparkContext.defaultParallelism, "object_name"
        )
    files_df = expand_folders(entries_df, True).withColumn(
        "updated_at", timestamp_micros("micros")
    )
    return checkpointed(files_df.select(*BUCKET_OBJECTS.names))


def _list_entries(
    uri: str, folder: str, prefix: str, recursive: bool
) -> Iterator[dict]:
    fs, root = resolve_file_system(uri)
    root = root.rstrip("/") + "/"
    file_infos = fs.get_file_info(FileSelector(root + folder, True, recursive))
    checksum_files = {
        _expected_checksum_file(info) for info in file_infos if info.is_file
    }
    for info in file_infos:
        name = info.path.removeprefix(root)
        if (
            info.is_file
            and name.startswith(prefix)
            and (info.path, info.size) not in checksum_files
        ):
            yield dict(
                zip(_ENTRY_SCHEMA.names, (name, info.size, info.mtime_ns // 1000))
            )
        elif info.type == FileType.Directory and not recursive:
            if name.startswith(prefix) or prefix.startswith(f"{name}/"):
                yield {"object_name": name}


def _expected_checksum_file(info: FileInfo) -> tuple[str, int]:
    """Return the Hadoop checksum file's path and size (a header plus 4 bytes per 512 bytes)."""
    folder, name = posixpath.split(info.path)
    return f"{folder}/.{name}.crc", 8 + 4 * math.ceil(info.size / 512)
