"""Tests that WARC derivatives reference their source responses. All test data is synthetic."""

from __future__ import annotations

import base64
import gzip
import hashlib
import json
from collections import Counter
from html.parser import HTMLParser

import pyarrow.parquet as pq
import pytest

from playtrends.llm import warc
from playtrends.llm.warc_derivatives import build_derivatives, derive_records
from playtrends.llm.web_pages import BLOCK_ELEMENTS, parse_html
from tests.llm.corpus import with_conflicting_columns

PAGE_HTML = """<!DOCTYPE html><html><head><TITLE>Caf&eacute;  menu</TITLE>
<meta name=robots content="all">
<script>var p = "</p>";</script><style>p {}</style></head><body><!-- <p>hidden</p> -->
<p title="a > b">One <b>bo</b>ld
line, 1 < 2<br>and <a class=x href='/a?b=1&amp;c'>a <i>link</i></a>.<p>&lt;p&gt; left open"""
EXPECTED_TEXT = "Café menu\nOne bold line, 1 < 2\nand a link.\n<p> left open"
RECORD_SCHEMA = "headers array<struct<name: string, value: string>>, block binary"


class ReferenceTextExtractor(HTMLParser):
    """Extract a page's visible text using the standard library HTML parser."""

    def __init__(self):
        super().__init__()
        self.text, self.hidden = "", False

    def handle_starttag(self, tag, attributes):
        self.handle_endtag(tag)
        self.hidden = tag in ("script", "style")

    def handle_endtag(self, tag):
        self.text, self.hidden = self.text + " " * (tag in BLOCK_ELEMENTS), False

    def handle_data(self, data):
        self.text += "" if self.hidden else data


def build_http_response(payload: bytes, *headers: str) -> bytes:
    return "\r\n".join(["HTTP/1.1 200 OK", *headers, "", ""]).encode() + payload


def stored(record_type: str, block: bytes, *headers: str) -> bytes:
    header_lines = [
        "WARC/1.0",
        f"WARC-Type: {record_type}",
        *headers,
        f"Content-Length: {len(block)}",
        "",
        "",
    ]
    return "\r\n".join(header_lines).encode() + block + b"\r\n\r\n"


def sha1_digest(content: bytes) -> str:
    return f"sha1:{base64.b32encode(hashlib.sha1(content).digest()).decode()}"


def test_extracted_text_matches_stdlib_parser(sample):
    pages = pq.read_table(f"{sample('sf0.01')}/pages.parquet")["html"].to_pylist()
    for markup in [PAGE_HTML, *pages]:
        (reference := ReferenceTextExtractor()).feed(markup)
        reference.close()
        assert parse_html(markup).text.split() == reference.text.split()


@pytest.mark.parametrize(
    "piece", ["<", "<a ", '<a "', "<a '\"", "<!--", "<script>", "&#9", "9"]
)
def test_parses_long_malformed_html(piece):
    assert parse_html("<p>start</p>&#" + piece * 100_000).text.startswith("start")


@pytest.mark.parametrize(
    "block, text",
    [
        (
            build_http_response(
                "é".encode("latin-1"), "Content-Type: text/html; charset=ISO-8859-1"
            ),
            "é",
        ),
        (build_http_response("<meta charset='koi8-r'>я".encode("koi8-r")), "я"),
        (build_http_response("é".encode("utf-16")), "é"),
        (
            build_http_response(b"a\xff", "content-type: text/html;charset=unheard-of"),
            "a\ufffd",
        ),
        (build_http_response(b"<b> kept", "Content-Type: text/plain"), "<b> kept"),
        (
            build_http_response(
                b"2\r\n<p\r\n4;x\r\n>one\r\n0\r\n\r\n", "Transfer-Encoding: chunked"
            ),
            "one",
        ),
        (build_http_response(b"bad\nstart", "Transfer-Encoding: chunked"), "bad start"),
        (
            build_http_response(gzip.compress(b"<p>zipped"), "Content-Encoding: gzip"),
            "zipped",
        ),
        (build_http_response(b"not zipped", "Content-Encoding: gzip"), None),
        (build_http_response(b"\x89PNG", "Content-Type: image/png"), None),
        (build_http_response(b""), ""),
        (b"", None),
    ],
)
def test_decodes_payloads_using_declared_encoding(block, text):
    metadata, conversion = derive_records(
        warc.Record([("WARC-Type", "response")], block)
    )
    assert (conversion and conversion.block.decode()) == text
    assert dict(metadata.headers)["WARC-Refers-To-Block-Digest"] == sha1_digest(block)


def test_derivatives_reference_source_records(spark, tmp_path):
    headers = [
        "WARC-Record-ID: <urn:x:1>",
        "WARC-Target-URI: http://a.example/",
        "X-Note: one",
    ]
    headers += [" two", "WARC-Block-Digest: sha256:as-stated"]
    block = build_http_response(PAGE_HTML.encode(), "Set-Cookie: a", "Set-Cookie: b")
    page_record = stored("response", block, *headers)
    large_record = stored(
        "response",
        build_http_response(b"<p>WARC/1.0\r\n\r\n" * 200_000),
        "WARC-Record-ID: <urn:x:2>",
    )
    for subdir in ("one", "an other"):
        (tmp_path / "crawl" / subdir).mkdir(parents=True)
    (tmp_path / "crawl/one/x.warc").write_bytes(
        stored("warcinfo", b"") + page_record + large_record
    )
    (tmp_path / "crawl/an other/x.warc.gz").write_bytes(gzip.compress(page_record) * 2)

    manifest_df = build_derivatives(
        spark, str(tmp_path / "crawl"), str(tmp_path / "derived")
    )
    assert sorted(row[3:] for row in manifest_df.collect()) == [(2, 2, 2), (3, 2, 2)]
    records_df = warc.read_records(spark, str(tmp_path / "derived"))
    rows = records_df.select(
        warc.header("warc-type"), warc.header("WARC-Refers-To"), "*"
    ).collect()
    assert Counter(row[1] for row in rows) == {"<urn:x:1>": 6, "<urn:x:2>": 2}
    assert len({(*row.headers, row.block) for row in rows}) == 4
    assert all(
        dict(row.headers)["WARC-Block-Digest"] == sha1_digest(row.block) for row in rows
    )

    rows_by_key = {row[:2]: row for row in rows}
    metadata = rows_by_key["metadata", "<urn:x:1>"]
    conversion = rows_by_key["conversion", "<urn:x:1>"]
    assert conversion.block.decode() == EXPECTED_TEXT and conversion.file.endswith(
        ".warc.wet.gz"
    )
    assert (
        rows_by_key["conversion", "<urn:x:2>"].block.split() == [b"WARC/1.0"] * 200_000
    )
    for header_map in (dict(metadata.headers), dict(conversion.headers)):
        assert (header_map["WARC-Target-URI"], header_map["X-Note"]) == (
            "http://a.example/",
            "one two",
        )
        assert header_map["WARC-Refers-To-Block-Digest"] == "sha256:as-stated"
        assert header_map["WARC-Refers-To-Payload-Digest"] == sha1_digest(
            PAGE_HTML.encode()
        )
    assert (
        dict(metadata.headers)["WARC-Concurrent-To"]
        == dict(conversion.headers)["WARC-Record-ID"]
    )
    parsed_metadata = json.loads(metadata.block)
    assert parsed_metadata["http_headers"] == [["Set-Cookie", "a"], ["Set-Cookie", "b"]]
    assert ["Content-Length", str(len(block))] in parsed_metadata["warc_headers"]
    assert parsed_metadata["title"] == "Café menu"
    assert parsed_metadata["metas"] == [{"name": "robots", "content": "all"}]
    assert parsed_metadata["links"] == [{"url": "/a?b=1&c", "text": "a link"}]


def test_round_trip_handles_edge_case_records(spark, tmp_path):
    unsafe_headers = [
        ("WARC-Type", "resource"),
        ("Note", "a\r\nWARC-Type: response"),
        ("Unset", None),
    ]
    input_df = spark.createDataFrame(
        [([*unsafe_headers, (None, "x")], b"\0\xff"), (None, None)], RECORD_SCHEMA
    )
    assert (
        warc.write_records(with_conflicting_columns(input_df), str(tmp_path / "a")) == 2
    )
    records_df = warc.read_records(spark, str(tmp_path / "a"))
    actual = records_df.select(
        "block", *map(warc.header, ("WARC-Type", "Note", "Unset"))
    ).collect()
    assert sorted(actual) == [
        (b"", None, None, None),
        (b"\0\xff", "resource", "a%0D%0AWARC-Type: response", None),
    ]
    assert warc.write_records(input_df.limit(0), str(tmp_path / "none")) == 0
    assert build_derivatives(
        spark, str(tmp_path / "none"), str(tmp_path / "b")
    ).isEmpty()


@pytest.mark.parametrize("zipped", [False, True])
def test_rejects_truncated_archive(tmp_path, zipped):
    content = stored("response", build_http_response(PAGE_HTML.encode()))
    warc_path = tmp_path / "cut.warc"
    warc_path.write_bytes((gzip.compress(content) if zipped else content)[:-30])
    with pytest.raises(ValueError, match="damaged"):
        list(warc.read_file(warc_path.as_uri()))
