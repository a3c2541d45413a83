"""Parse stored HTTP responses and extract their headers, page text and links."""

from __future__ import annotations

import codecs
import contextlib
import dataclasses
import html
import re
import zlib

from playtrends.llm.warc import Headers, headers_to_dict, parse_headers

# HTML elements that start a new line of text.
BLOCK_ELEMENTS = frozenset(
    "address article aside blockquote body br caption dd details div dl dt fieldset figcaption "
    "figure footer form h1 h2 h3 h4 h5 h6 header hr li main nav ol option p pre section summary "
    "table td th title tr ul".split()
)
HTML_TYPES = ("text/html", "application/xhtml+xml")
MAX_DECOMPRESSED_BYTES = 1 << 28

_HEADER_END_PATTERN = re.compile(rb"\r?\n\r?\n")
_CHUNK_SIZE_PATTERN = re.compile(rb"(?:\r?\n)?([0-9a-fA-F]{1,12})[^\n]*\n")
_CHARSET_PATTERN = re.compile(r"""charset\s*=\s*["']?([\w.:-]+)""", re.I | re.A)
_CHARSET_SNIFF_BYTES = 1024
# Runs in linear time: possessive quantifiers avoid backtracking, and tags stop at the next "<".
_MARKUP_PATTERN = re.compile(
    r"""<(?:
        !--.*?(?:-->|\Z)
      | (?i:(script|style|template)(?![\w-]).*?(?:</\1\s*+>|\Z))
      | (/?[a-zA-Z][\w:-]*+)((?:[^<>"']++|"[^"<]*+"|'[^'<]*+'|["'])*+)>
      | [!?][^<>]*+>
    )""",
    re.S | re.X,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_OVERSIZED_CHARREF_PATTERN = re.compile(r"&#\d{9,}+;?")


@dataclasses.dataclass
class Page:
    """A page's visible ``text``, with one line per block element, and its metadata."""

    text: str
    title: str | None = None
    metas: list[dict[str, str]] = dataclasses.field(default_factory=list)
    links: list[dict[str, str]] = dataclasses.field(default_factory=list)


@dataclasses.dataclass(frozen=True)
class Response:
    """An HTTP response's status line, headers and raw payload."""

    status: str | None
    headers: Headers
    payload: bytes

    @classmethod
    def parse(cls, block: bytes) -> Response:
        """Parse an HTTP response. A non-HTTP block is treated entirely as payload."""
        if not block.startswith(b"HTTP/"):
            return cls(None, [], block)
        header_bytes, *payload = _HEADER_END_PATTERN.split(block, maxsplit=1)
        status, *header_lines = header_bytes.decode("latin-1").split("\n")
        return cls(status.strip(), parse_headers(header_lines), b"".join(payload))

    def page(self) -> Page | None:
        """Return the parsed page for an HTML or plain-text response, otherwise None.

        Raises ``ValueError`` if the payload cannot be decompressed.
        """
        header_map = headers_to_dict(self.headers)
        content_type = header_map.get("content-type", HTML_TYPES[0]).lower()
        if self.status is None or not content_type.startswith(
            (*HTML_TYPES, "text/plain")
        ):
            return None
        is_chunked = "chunked" in header_map.get("transfer-encoding", "").lower()
        body = _decode_chunked(self.payload) if is_chunked else self.payload
        body = _decompress_body(body, header_map.get("content-encoding", "").lower())
        text = _decode_text(body, content_type)
        return parse_html(text) if content_type.startswith(HTML_TYPES) else Page(text)


def parse_html(markup: str) -> Page:
    """Parse HTML, tolerating malformed markup and skipping comments, scripts and styles."""
    parts = _MARKUP_PATTERN.split(markup)
    page, lines, link = Page(""), [[parts[0]]], None
    for tag, attributes, trailing_text in zip(parts[2::4], parts[3::4], parts[4::4]):
        tag = tag.lower() if tag else ""
        if tag.lstrip("/") in BLOCK_ELEMENTS:
            lines.append([])
        if (
            tag == "a"
            and (url := _parse_attributes(attributes).get("href")) is not None
        ):
            page.links.append(link := {"url": url, "text": []})
        elif tag in ("a", "/a"):
            link = None
        elif tag == "meta":
            page.metas.append(_parse_attributes(attributes))
        elif tag == "title" and page.title is None:
            page.title = _to_plain_text([trailing_text])
        if trailing_text:
            lines[-1].append(trailing_text)
            if link:
                link["text"].append(trailing_text)
    for link in page.links:
        link["text"] = _to_plain_text(link["text"])
    page.text = "\n".join(filter(None, map(_to_plain_text, filter(None, lines))))
    return page


def _unescape_html(text: str) -> str:
    # Very long numeric references exceed Python's int conversion limit and are invalid anyway.
    return (
        html.unescape(_OVERSIZED_CHARREF_PATTERN.sub("\ufffd", text))
        if "&" in text
        else text
    )


def _to_plain_text(pieces: list[str]) -> str:
    return " ".join(_unescape_html("".join(pieces)).split())


def _parse_attributes(text: str) -> dict[str, str]:
    return {
        name.lower(): _unescape_html(double_quoted or single_quoted or unquoted)
        for name, double_quoted, single_quoted, unquoted in _ATTRIBUTE_PATTERN.findall(
            text
        )
    }


def _decode_chunked(payload: bytes) -> bytes:
    """Decode chunked transfer encoding, unless the crawler already did but kept the header."""
    chunks, offset = [], 0
    while size_match := _CHUNK_SIZE_PATTERN.match(payload, offset):
        offset = size_match.end() + int(size_match[1], 16)
        if offset == size_match.end():
            return b"".join(chunks)
        chunks.append(payload[size_match.end() : offset])
    return b"".join(chunks) if len(chunks) > 1 else payload


def _decompress_body(body: bytes, encoding: str) -> bytes:
    if encoding in ("", "identity") or not body:
        return body
    if encoding in ("gzip", "x-gzip", "deflate"):
        # Servers send deflate both with and without a zlib header.
        for wbits in (32 + zlib.MAX_WBITS, -zlib.MAX_WBITS):
            with contextlib.suppress(zlib.error):
                decompressed = zlib.decompressobj(wbits).decompress(
                    body, MAX_DECOMPRESSED_BYTES + 1
                )
                if len(decompressed) > MAX_DECOMPRESSED_BYTES:
                    raise ValueError(
                        f"the payload inflates to over {MAX_DECOMPRESSED_BYTES} bytes"
                    )
                return decompressed
    raise ValueError(f"the payload cannot be decoded as {encoding}")


def _decode_text(body: bytes, content_type: str) -> str:
    """Decode using the BOM, header charset or in-page charset, falling back to UTF-8."""
    if body.startswith((codecs.BOM_UTF16_LE, codecs.BOM_UTF16_BE)):
        return body.decode("utf-16", "replace")
    charset_match = _CHARSET_PATTERN.search(
        f"{content_type}\n{body[:_CHARSET_SNIFF_BYTES].decode('latin-1')}"
    )
    if charset_match and not body.startswith(codecs.BOM_UTF8):
        with contextlib.suppress(LookupError, ValueError):
            return body.decode(charset_match[1], "replace")
    return body.decode("utf-8-sig", "replace")
