"""Parse archived HTTP responses and extract the headers, text and links used in WAT and WET records."""

from __future__ import annotations

import html
import re
import zlib
from typing import NamedTuple

from mapgrove.llm.warc_format import lowercase_keys, parse_fields

# Bodies that decompress beyond this limit are reported as errors so the task does not run out of memory.
MAX_INFLATED_BYTES = 2**27

_STATUS_LINE = re.compile(rb"(HTTP/[0-9.]+) +([0-9]{3}) *([^\r\n]*)")
_HEADER_END = re.compile(rb"\n\r?\n")
_CHUNK_HEADER = re.compile(rb"(?:\r?\n)?([0-9A-Fa-f]{1,12})[^\n]*\n")
_CHARSET = re.compile(r"""charset\s*=\s*["']?([\w.:-]+)""", re.IGNORECASE | re.ASCII)

# Matches a comment, an element without visible text, a tag (capturing its name and attributes), or a declaration.
_MARKUP = re.compile(
    r"""<(?:!--.*?(?:-->|\Z)|(script|style|template)\b.*?(?:</\1[^>]*>|\Z)"""
    r"""|(/?[a-z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)>?|[!?][^>]*+>?)""",
    re.IGNORECASE | re.DOTALL | re.ASCII,
)
_URL_ATTRIBUTE = re.compile(
    r"""\s(href|src)\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S+))""", re.IGNORECASE | re.ASCII
)

# Elements that start a new line in the extracted text.
_BLOCK_ELEMENTS = frozenset(
    """address article aside blockquote body br dd div dl dt figcaption footer form h1 h2 h3 h4 h5 h6 header hr li main
    nav ol option p pre section table td th title tr ul""".split()
)


class ResponseDecodeError(ValueError):
    """Raised when a response or its body cannot be decoded."""


class HttpResponse(NamedTuple):
    version: str
    status: int
    reason: str
    headers: dict[str, str]
    body: bytes


class Page(NamedTuple):
    """A page's visible ``text`` (one line per block), ``title``, and ``links`` with their source tag and attribute."""

    text: str
    title: str | None
    links: list[dict[str, str]]


def parse_response(block: bytes) -> HttpResponse:
    if not (status := _STATUS_LINE.match(block)):
        raise ResponseDecodeError("not an HTTP response")
    separator = _HEADER_END.search(block, status.end())
    header_end, body_start = separator.span() if separator else (len(block), len(block))
    headers = parse_fields(block[status.end() : header_end])
    return HttpResponse(
        status[1].decode(),
        int(status[2]),
        status[3].decode(errors="replace"),
        headers,
        block[body_start:],
    )


def extract_page(response: HttpResponse) -> Page | None:
    """Extract the content of an HTML or plain text response. Return None for other content types."""
    headers = lowercase_keys(response.headers)
    content_type = headers.get("content-type", "text/html").lower()
    if not content_type.startswith(("text/html", "text/plain", "application/xhtml")):
        return None
    body = response.body
    if "chunked" in headers.get("transfer-encoding", "").lower():
        body = _decode_chunked(body)
    if (encoding := headers.get("content-encoding", "").lower()) not in (
        "",
        "identity",
    ):
        body = _decompress_body(body, encoding)
    charset_match = _CHARSET.search(content_type) or _CHARSET.search(
        body[:1024].decode("latin-1")
    )
    try:
        text = body.decode(
            charset_match[1] if charset_match else "utf-8", errors="replace"
        )
    except (LookupError, ValueError):
        text = body.decode(errors="replace")
    text = text.removeprefix("\N{BYTE ORDER MARK}")
    return (
        Page(text, None, [])
        if content_type.startswith("text/plain")
        else parse_html(text)
    )


def parse_html(markup: str) -> Page:
    parts = _MARKUP.split(markup)
    blocks, title, links = [[parts[0]]], None, []
    for tag, attributes, text in zip(
        parts[2::4], parts[3::4], parts[4::4], strict=True
    ):
        tag = tag.lower() if tag else ""
        if tag.lstrip("/") in _BLOCK_ELEMENTS and blocks[-1]:
            blocks.append([])
        if text:
            blocks[-1].append(text)
        if tag == "title" and title is None:
            title = _normalize_text(text)
        elif attributes and (url_match := _URL_ATTRIBUTE.search(attributes)):
            url = html.unescape(url_match[url_match.lastindex])
            links.append({"path": f"{tag.upper()}@/{url_match[1].lower()}", "url": url})
    return Page(
        "\n".join(filter(None, (_normalize_text("".join(block)) for block in blocks))),
        title,
        links,
    )


def _normalize_text(text: str) -> str:
    return " ".join(html.unescape(text).split())


def _decode_chunked(body: bytes) -> bytes:
    """Decode chunked transfer encoding.

    Crawlers often decode the body but keep the header, so a body that is not validly chunked is returned unchanged.
    """
    chunks, position = [], 0
    while chunk_header := _CHUNK_HEADER.match(body, position):
        if not (chunk_size := int(chunk_header[1], 16)):
            return b"".join(chunks)
        position = chunk_header.end() + chunk_size
        chunks.append(body[chunk_header.end() : position])
    return body


def _decompress_body(body: bytes, encoding: str) -> bytes:
    if encoding not in ("gzip", "x-gzip", "deflate"):
        raise ResponseDecodeError(f"content encoding {encoding}")
    # Try a gzip or zlib header first, then fall back to raw deflate.
    for window_bits in (32 + zlib.MAX_WBITS, -zlib.MAX_WBITS):
        decompressor = zlib.decompressobj(window_bits)
        try:
            decompressed = decompressor.decompress(body, MAX_INFLATED_BYTES)
        except zlib.error:
            continue
        if decompressor.eof:
            return decompressed
    raise ResponseDecodeError("damaged or oversized compressed body")
