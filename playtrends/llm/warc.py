"""Streaming reader and writer for WARC files (ISO 28500).

In a DataFrame, each record has a ``headers`` column (an ordered array of ``name``/``value``
structs) and a binary ``block`` column.
"""

from __future__ import annotations

import base64
import dataclasses
import gzip
import hashlib
import io
import itertools
import re
import zlib
from collections.abc import Iterable, Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, get, lower

from playtrends.llm.storage import (
    create_file,
    repartition_files,
    create_output_folder,
    open_file,
)
from playtrends.tasks import Batches, map_batches

Headers = list[tuple[str, str]]

_GZIP_MAGIC = b"\x1f\x8b"
_GZIP_FORMAT = 16 + zlib.MAX_WBITS
_BATCH_BYTES = 4 << 20
_BATCH_RECORDS = 4096
_MAX_LINE_BYTES = 1 << 26
_CONTROL_CHAR_PATTERN = re.compile(r"[\x00-\x1f\x7f]")
_RECORD_SCHEMA = (
    "file string, headers array<struct<name: string, value: string>>, block binary"
)


def sha1_digest(content: bytes) -> str:
    """Return the Base32 SHA-1 digest with the ``sha1:`` prefix conventional in web archives."""
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def parse_headers(lines: Iterable[str]) -> Headers:
    """Parse WARC or HTTP headers, unfolding continuation lines that start with a space or tab."""
    headers = []
    for line in lines:
        if line[:1] in " \t" and headers:
            headers[-1] = (headers[-1][0], f"{headers[-1][1]} {line.strip()}".strip())
        else:
            name, _, value = line.partition(":")
            headers.append((name.strip(), value.strip()))
    return headers


def headers_to_dict(headers: Headers) -> dict[str, str]:
    """Map each lowercased header name to its first value."""
    return {name.lower(): value for name, value in reversed(headers)}


@dataclasses.dataclass(frozen=True)
class Record:
    """A single WARC record."""

    headers: Headers
    block: bytes

    def compressed(self) -> bytes:
        """Serialize the record as a standalone gzip member, so readers can seek directly to it.

        ``Content-Length`` is always recomputed from the block. Headers with null values are
        omitted, and control characters are percent-encoded to prevent header injection.
        """
        lines = [
            f"{name}: {value}"
            for name, value in self.headers
            if name and value is not None and name.lower() != "content-length"
        ]
        if _CONTROL_CHAR_PATTERN.search("".join(lines)):
            lines = [
                _CONTROL_CHAR_PATTERN.sub(lambda match: f"%{ord(match[0]):02X}", line)
                for line in lines
            ]
        header_text = "\r\n".join(
            ["WARC/1.1", *lines, f"Content-Length: {len(self.block)}", "", ""]
        )
        return zlib.compress(
            header_text.encode() + self.block + b"\r\n\r\n", 1, _GZIP_FORMAT
        )


def read_file(uri: str) -> Iterator[Record]:
    """Stream records from a plain or gzipped WARC file. Raise ``ValueError`` if it is corrupt."""
    with io.BufferedReader(open_file(uri)) as stream:
        is_gzipped = stream.peek(len(_GZIP_MAGIC)).startswith(_GZIP_MAGIC)
        try:
            yield from _parse_records(
                gzip.GzipFile(fileobj=stream) if is_gzipped else stream
            )
        except (ValueError, EOFError, gzip.BadGzipFile, zlib.error) as error:
            raise ValueError(f"{uri} is damaged: {error}") from error


def list_archives(spark: SparkSession, path: str) -> DataFrame:
    """Recursively list each non-hidden, non-empty ``file`` at ``path``, one per task."""
    files_df = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    )
    return repartition_files(
        files_df.select(col("_metadata.file_path").alias("file")), 1
    )


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Read the records from all archives at ``path``, with their source path in ``file``."""

    def read_partition(batches: Batches) -> Batches:
        for file in itertools.chain.from_iterable(
            batch["file"].to_pylist() for batch in batches
        ):
            records, buffered_bytes = [], 0
            for record in read_file(file):
                records.append(record)
                buffered_bytes += len(record.block)
                if buffered_bytes >= _BATCH_BYTES or len(records) >= _BATCH_RECORDS:
                    yield _records_to_batch(file, records)
                    records, buffered_bytes = [], 0
            if records:
                yield _records_to_batch(file, records)

    return map_batches(list_archives(spark, path), read_partition, _RECORD_SCHEMA)


def write_records(records_df: DataFrame, folder: str) -> int:
    """Write one gzipped archive per partition into a new folder, and return the number of records.

    Null blocks are written as empty. Missing block digests are computed and added.
    """
    output_root = create_output_folder(records_df.sparkSession, folder)

    def write_partition(batches: Batches) -> Batches:
        if (first_batch := next(batches, None)) is None:
            return
        record_count = 0
        with create_file(
            f"{output_root}/records-{TaskContext.get().partitionId():06}.warc.gz"
        ) as stream:
            for batch in itertools.chain([first_batch], batches):
                for record in _batch_to_records(batch):
                    if not headers_to_dict(record.headers).get("warc-block-digest"):
                        record.headers.append(
                            ("WARC-Block-Digest", sha1_digest(record.block))
                        )
                    stream.write(record.compressed())
                record_count += len(batch)
        yield pa.record_batch({"records": [record_count]})

    named_headers = F.filter("headers", lambda field: field["name"].isNotNull()).alias(
        "headers"
    )
    counts_df = map_batches(
        records_df.select(named_headers, "block"), write_partition, "records long"
    )
    return counts_df.agg(F.sum("records")).first()[0] or 0


def header(name: str) -> Column:
    """Return the first value of the header ``name`` (case-insensitive), or null if absent."""
    matches = F.filter("headers", lambda field: lower(field["name"]) == name.lower())
    return get(matches, 0)["value"]


def _parse_records(stream: BinaryIO) -> Iterator[Record]:
    while version_line := stream.readline(_MAX_LINE_BYTES):
        if version_line.isspace():
            continue
        if not version_line.startswith(b"WARC/"):
            raise ValueError("a record does not begin with a version")
        header_lines = []
        while (line := stream.readline(_MAX_LINE_BYTES)) not in (b"\r\n", b"\n", b""):
            header_lines.append(line.decode(errors="replace"))
        headers = parse_headers(header_lines)
        length = headers_to_dict(headers).get("content-length", "")
        if not length.isdigit() or len(block := stream.read(int(length))) != int(
            length
        ):
            raise ValueError("a record is not as long as it says")
        yield Record(headers, block)


def _records_to_batch(file: str, records: list[Record]) -> pa.RecordBatch:
    names, values = zip(
        *itertools.chain.from_iterable(record.headers for record in records)
    )
    fields = pa.StructArray.from_arrays(
        [pa.array(names), pa.array(values)], ["name", "value"]
    )
    offsets = list(
        itertools.accumulate((len(record.headers) for record in records), initial=0)
    )
    blocks = pa.array([record.block for record in records], pa.binary())
    columns = [
        pa.repeat(file, len(records)),
        pa.ListArray.from_arrays(offsets, fields),
        blocks,
    ]
    return pa.record_batch(columns, names=["file", "headers", "block"])


def _batch_to_records(batch: pa.RecordBatch) -> Iterator[Record]:
    fields = batch["headers"].flatten()
    header_pairs = zip(
        *(
            fields.field(name).to_numpy(zero_copy_only=False)
            for name in ("name", "value")
        )
    )
    header_counts = batch["headers"].value_lengths().fill_null(0).to_pylist()
    for header_count, block in zip(header_counts, batch["block"]):
        yield Record(
            list(itertools.islice(header_pairs, header_count)), block.as_py() or b""
        )
