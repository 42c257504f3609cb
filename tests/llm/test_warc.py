"""Tests for WARC derivatives. All pages and URLs are synthetic, and malformed records are intentional."""

import base64
import gzip
import hashlib
import json

import pytest

from mapgrove.llm import warc
from mapgrove.llm.warc_format import WarcRecord, read_records
from mapgrove.llm.web_pages import parse_html
from tests.support import assert_same_rows

_PAGE_HTML = """<!DOCTYPE html><html><head><title>Caf&eacute; news</title><style>p{margin:0}</style>
<script>var t="</p>";</script></head><body><!-- <p>hidden --><ul><li><A HREF='/a?x=1&amp;y=2' title="a > b">Home</A>
</ul><p>One <b>bo</b>ld
  line &amp; 1 < 2<br>Two<img src=pic.png>"""
_EXPECTED_TEXT = "Café news\nHome\nOne bold line & 1 < 2\nTwo"


def _sha1_digest(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def _make_warc_record(
    name: str, block: bytes, record_type: str = "response", more: str = ""
) -> bytes:
    header = f"WARC/1.0\r\nWARC-Type: {record_type}\r\nWARC-Record-ID: <urn:x:{name}>\r\nWARC-Date: 2020-01-02T03:04:05Z\r\n"
    header += f"WARC-Target-URI: http://{name}.example/\r\n{more}content-length: {len(block)}\r\n\r\n"
    return header.encode() + block + b"\r\n\r\n"


def _make_response_record(
    name: str,
    body: bytes,
    headers: str = "Content-Type: text/html",
    digest: str | None = None,
) -> bytes:
    extra_headers = f"WARC-Payload-Digest: {digest or _sha1_digest(body)}\r\nNote: folded\r\n  line\r\n"
    return _make_warc_record(
        name,
        f"HTTP/1.1 200 OK\r\n{headers}\r\n\r\n".encode() + body,
        more=extra_headers,
    )


def _build_derivatives(spark, *contents: bytes | None):
    rows = [(None, content, "clash", 1) for content in contents]
    archives_df = spark.createDataFrame(
        rows, "path string, content binary, problem string, offset int"
    )
    return warc.build_derivatives(archives_df)


def _only(content: bytes) -> WarcRecord:
    (record,) = read_records(bytes(content))
    return record


def test_parse_html_extracts_text_title_and_links():
    links = [
        {"path": "A@/href", "url": "/a?x=1&y=2"},
        {"path": "IMG@/src", "url": "pic.png"},
    ]
    assert parse_html(_PAGE_HTML) == (_EXPECTED_TEXT, "Café news", links)


@pytest.mark.parametrize("opening", ["<a ", "<a b='", "<!--", "<script>", "<!"])
def test_parse_html_stops_at_unclosed_markup(opening):
    assert parse_html("seen" + opening * 200_000).text == "seen"


def test_derived_records_are_linked_and_preserve_headers_and_digests(spark):
    warcinfo = _make_warc_record("info", b"software: test", "warcinfo")
    (row,) = _build_derivatives(
        spark,
        warcinfo
        + _make_response_record("a", _PAGE_HTML.encode())
        + _make_warc_record("q", b"GET /", "request"),
    ).collect()
    metadata = _only(row.metadata_record)
    conversion = _only(row.conversion_record)
    assert (row.offset, row.digests_match, row.problem, conversion.block.decode()) == (
        len(warcinfo),
        True,
        None,
        _EXPECTED_TEXT,
    )
    for record_type, record, concurrent_record in (
        ("metadata", metadata, conversion),
        ("conversion", conversion, metadata),
    ):
        expected = {
            "WARC-Type": record_type,
            "WARC-Record-ID": row[f"{record_type}_id"],
            "WARC-Date": "2020-01-02T03:04:05Z",
            "WARC-Target-URI": "http://a.example/",
            "WARC-Refers-To": "<urn:x:a>",
            "WARC-Concurrent-To": concurrent_record.fields["WARC-Record-ID"],
            "WARC-Block-Digest": _sha1_digest(record.block),
            "Source-Payload-Digest": _sha1_digest(_PAGE_HTML.encode()),
        }
        assert expected.items() <= record.fields.items()
    envelope = json.loads(metadata.block)["Envelope"]
    assert (
        envelope["WARC-Header-Metadata"] == row.source_headers
        and row.source_headers["Note"] == "folded line"
    )
    assert envelope["Payload-Metadata"]["HTTP-Response-Metadata"]["Headers"] == {
        "Content-Type": "text/html"
    }


def test_handles_response_encodings_and_content_types(spark):
    compressed = gzip.compress(b"<p>zipped")
    nested_record = _make_response_record("inner", b"not a record of this archive")
    chunked = b"3\r\n%b\r\n%x\r\n%b\r\n0\r\n\r\n" % (
        compressed[:3],
        len(compressed) - 3,
        compressed[3:],
    )
    cases = [
        (
            _make_response_record(
                "a", chunked, "Transfer-Encoding: chunked\r\nContent-Encoding: gzip"
            ),
            "zipped",
            True,
            None,
        ),
        (
            _make_response_record(
                "b", b"<meta charset=latin-1>\xe9", digest=_sha1_digest(b"other")
            ),
            "é",
            False,
            None,
        ),
        (
            _make_response_record(
                "c", b"\xff", "Content-Type: text/html; charset=made-up"
            ),
            "\N{REPLACEMENT CHARACTER}",
            True,
            None,
        ),
        (
            _make_response_record("d", nested_record, "Content-Type: text/plain"),
            nested_record.decode(),
            True,
            None,
        ),
        (
            _make_response_record(
                "e", b"", digest=f"sha256:{hashlib.sha256().hexdigest()}"
            ),
            "",
            True,
            None,
        ),
        (
            _make_response_record("f", b"<p>long" * 700_000),
            "\n".join(["long"] * 700_000),
            True,
            None,
        ),
        (
            _make_response_record("g", b"\x89PNG", "Content-Type: image/png"),
            None,
            True,
            None,
        ),
        (
            _make_response_record("h", b"?", "Content-Encoding: br"),
            None,
            True,
            "content encoding br",
        ),
        (
            _make_warc_record("i", b"a name server's answer"),
            None,
            None,
            "not an HTTP response",
        ),
    ]
    rows = (
        _build_derivatives(spark, b"".join(gzip.compress(case[0]) for case in cases))
        .orderBy("offset")
        .collect()
    )
    for row, (_, *expected) in zip(rows, cases, strict=True):
        text = row.conversion_record and _only(row.conversion_record).block.decode()
        assert [text, row.digests_match, row.problem] == expected and _only(
            row.metadata_record
        ).problem is None


def test_reports_corrupt_records_and_processes_valid_ones(spark):
    valid_record = _make_response_record("a", b"sound")
    bad_length_record = _make_response_record("b", b"x").replace(
        b"content-length: ", b"content-length: 9999999"
    )
    truncated_gzip = gzip.compress(valid_record) + b"\x1f\x8b\x08"
    derived_df = _build_derivatives(
        spark,
        b"noise\nmore\n" + valid_record + bad_length_record + valid_record,
        truncated_gzip,
        None,
        b"",
    )
    expected_errors = [
        ("not a record",),
        ("wrong content length",),
        ("damaged compression",),
    ]
    assert_same_rows(derived_df.select("problem"), [*expected_errors, *[(None,)] * 3])
    assert derived_df.select("conversion_record").dropna().distinct().count() == 1
    assert _build_derivatives(spark).collect() == []


@pytest.mark.parametrize("compression", ["none", "gzip"])
def test_archive_write_read_round_trip(spark, tmp_path, compression):
    records = [
        (_make_response_record(f"p{i}", bytes(range(256)) + b"\r\n\r\n" * i),)
        for i in range(9)
    ]
    crawl_dir = str(tmp_path / "crawl")
    text_dir = tmp_path / "texts"
    warc.write_archives(
        spark.createDataFrame([*records, (None,)], "r binary").coalesce(2),
        "r",
        crawl_dir,
        compression,
        2,
    )
    derived_df = warc.build_derivatives(warc.read_archives(spark, crawl_dir))
    assert_same_rows(derived_df.select("digests_match", "problem"), [(True, None)] * 9)
    warc.write_archives(derived_df, "conversion_record", str(text_dir), compression)
    written_records = [
        record
        for path in text_dir.glob("part-*")
        for record in read_records(path.read_bytes())
    ]
    assert sorted(record.fields["WARC-Refers-To"] for record in written_records) == [
        f"<urn:x:p{n}>" for n in range(9)
    ]
