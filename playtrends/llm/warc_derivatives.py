"""Generate metadata (WAT) and plain-text (WET) records from crawled responses."""

from __future__ import annotations

import hashlib
import json
import posixpath
import uuid

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from playtrends.llm.storage import create_file, create_output_folder
from playtrends.llm.warc import (
    Headers,
    Record,
    headers_to_dict,
    list_archives,
    read_file,
    sha1_digest,
)
from playtrends.llm.web_pages import Response
from playtrends.tasks import Batches, map_batches

# Headers that describe a single record rather than the capture. Derived records inherit all others.
NON_INHERITED_HEADERS = frozenset(
    "content-length content-type warc-block-digest warc-concurrent-to warc-payload-digest "
    "warc-record-id warc-refers-to warc-segment-number warc-type warc-warcinfo-id".split()
)

_MANIFEST_SCHEMA = (
    "source string, metadata_file string, text_file string, "
    "records long, responses long, conversions long"
)


def derive_records(source: Record) -> tuple[Record, Record | None]:
    """Return a response's metadata record and, if it contains a page, its text conversion record.

    Both reference the response in ``WARC-Refers-To``, inherit its headers, and include its digests
    as ``WARC-Refers-To-Block-Digest`` and ``WARC-Refers-To-Payload-Digest`` alongside their own.
    The metadata record also references the conversion, and its JSON contains all WARC and HTTP
    headers of the response. Record ids are deterministic, so reruns produce identical bytes.

    Source digests are copied without validation. A missing digest or id is computed from the
    response. If the payload cannot be decoded, no conversion is produced and the reason is stored
    in the metadata's ``error`` field.
    """
    header_map = headers_to_dict(source.headers)
    response = Response.parse(source.block)
    block_digest = header_map.get("warc-block-digest") or sha1_digest(source.block)
    payload_digest = header_map.get("warc-payload-digest") or sha1_digest(
        response.payload
    )
    source_id = header_map.get("warc-record-id") or _make_record_id(
        f"{source.headers}{block_digest}"
    )
    inherited_headers = [
        ("WARC-Refers-To", source_id),
        ("WARC-Refers-To-Block-Digest", block_digest),
        ("WARC-Refers-To-Payload-Digest", payload_digest),
        *(
            header
            for header in source.headers
            if header[0].lower() not in NON_INHERITED_HEADERS
        ),
    ]

    def build_record(
        warc_type: str, content_type: str, content: str, link_headers: Headers
    ) -> Record:
        block = content.encode(errors="replace")
        identity_headers = [
            ("WARC-Type", warc_type),
            ("WARC-Record-ID", _make_record_id(warc_type + source_id + block_digest)),
        ]
        block_headers = [
            ("WARC-Block-Digest", sha1_digest(block)),
            ("Content-Type", content_type),
        ]
        return Record(
            identity_headers + link_headers + inherited_headers + block_headers, block
        )

    metadata = {
        "warc_headers": source.headers,
        "http_status": response.status,
        "http_headers": response.headers,
        "payload_length": len(response.payload),
    }
    conversion, link_headers = None, []
    try:
        page = response.page()
    except ValueError as error:
        page, metadata["error"] = None, str(error)
    if page:
        metadata |= {"title": page.title, "metas": page.metas, "links": page.links}
        conversion = build_record(
            "conversion", "text/plain; charset=utf-8", page.text, []
        )
        link_headers = [
            ("WARC-Concurrent-To", dict(conversion.headers)["WARC-Record-ID"])
        ]
    metadata_json = json.dumps(metadata, ensure_ascii=False, separators=(",", ":"))
    return (
        build_record("metadata", "application/json", metadata_json, link_headers),
        conversion,
    )


def build_derivatives(spark: SparkSession, source_path: str, folder: str) -> DataFrame:
    """Write a ``.wat.gz`` and a ``.wet.gz`` to a new folder for each archive at ``source_path``.

    Each task streams one archive, so records are not shuffled and only one is held in memory.
    Every response is passed to ``derive_records``, even if it is empty, very large, a duplicate or
    has no target URI. Other record types are skipped. A corrupt archive fails the job.

    Returns the manifest, which is written last to ``_manifest``. It has one row per ``source``
    file, with both output paths and the ``records``, ``responses`` and ``conversions`` counts.
    """
    archives_df = list_archives(spark, source_path)
    output_root = create_output_folder(spark, folder)

    def convert_partition(batches: Batches) -> Batches:
        for batch in batches:
            for file in batch["file"].to_pylist():
                yield pa.RecordBatch.from_pylist(
                    [_write_derivative_files(file, output_root)]
                )

    map_batches(archives_df, convert_partition, _MANIFEST_SCHEMA).write.parquet(
        f"{folder}/_manifest/files"
    )
    return spark.read.parquet(f"{folder}/_manifest/files")


def _write_derivative_files(source_path: str, output_root: str) -> dict:
    # Hash the full path, since archives in different folders may share a file name.
    path_hash = hashlib.sha1(source_path.encode()).hexdigest()[:16]
    stem = f"{output_root}/{posixpath.basename(source_path).partition('.warc')[0]}-{path_hash}.warc"
    paths = {
        "source": source_path,
        "metadata_file": f"{stem}.wat.gz",
        "text_file": f"{stem}.wet.gz",
    }
    counts = {"records": 0, "responses": 0, "conversions": 0}
    with create_file(paths["metadata_file"]) as wat, create_file(
        paths["text_file"]
    ) as wet:
        for record in read_file(source_path):
            counts["records"] += 1
            if headers_to_dict(record.headers).get("warc-type") == "response":
                metadata, conversion = derive_records(record)
                wat.write(metadata.compressed())
                counts["responses"] += 1
                if conversion:
                    wet.write(conversion.compressed())
                    counts["conversions"] += 1
    return paths | counts


def _make_record_id(name: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"
