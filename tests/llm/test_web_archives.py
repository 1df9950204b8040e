"""Web archive tests. The pages and the deliberately corrupted archives are synthetic."""

import base64
import gzip
import hashlib
import io
import json
import zlib
from html.parser import HTMLParser

import pyarrow.parquet as pq
import pytest
import zstandard
from pyspark.errors import PythonException

from ledgerwind.llm import warc_records
from ledgerwind.llm.html_text import decode, parse_html
from ledgerwind.llm.warc_derivatives import build_derivatives
from ledgerwind.llm.warc_files import (
    HEADERS_TYPE,
    header_value,
    read_archives,
    write_archives,
)
from ledgerwind.llm.warc_records import HttpResponse, Record, parse_records
from ledgerwind.runtime.frames import create_small_dataframe
from tests.support import assert_same_rows, get_executed_plan

RECORD_SCHEMA = f"headers {HEADERS_TYPE}, block binary"
HTML_PAGE = "<title>A &amp; B</title><p>Café <a href='/x?a=1&amp;b'>menu</a>\r\n\r\nWARC/1.1".encode()


def sha1_digest(content):
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def make_response_record(name, body, http_headers="Content-Type: text/html"):
    block = f"HTTP/1.1 200 OK\r\n{http_headers}\r\n\r\n".encode() + body
    warc_headers = {
        "WARC-Type": "response",
        "WARC-Record-ID": f"<urn:test:{name}>",
        "WARC-Date": "2025-03-09T02:00:00Z",
        "WARC-Target-URI": f"https://example.org/{name}",
        "WARC-Block-Digest": sha1_digest(block),
        "WARC-Payload-Digest": sha1_digest(body),
    }
    return Record(list(warc_headers.items()), block)


class ReferenceTextExtractor(HTMLParser):
    def __init__(self, html):
        super().__init__()
        self.text, self.hidden = "", False
        self.feed(html)
        self.close()

    def handle_starttag(self, tag, attrs):
        self.hidden = tag in ("script", "style", "title")

    def handle_endtag(self, tag):
        self.hidden = False

    def handle_data(self, data):
        self.text += "" if self.hidden else data


def test_sample_page_text_matches_reference_parser(data_dir):
    for html in pq.read_table(f"{data_dir}/pages.parquet")["html"].to_pylist():
        assert "".join(parse_html(html).text.split()) == "".join(
            ReferenceTextExtractor(html).text.split()
        )


@pytest.mark.parametrize(
    ("html", "text"),
    [
        ("a<b>b</b>\n c<BR>d<p><p>e<td>f", "ab c\nd\ne f"),
        ('<script>"</p>"</SCRIPT >a<!-- <p>b -->c<style>d', "ac"),
        ("<a title='1 > 0' alt=it's>1 < 2 &lt;p&gt;</a>", "1 < 2 <p>"),
        ("<pre>a\nb</pre>c\nd", "a\nb\nc d"),
        pytest.param("a" + "<b x='" * 50_000, "a", id="unclosed tags"),
        pytest.param("a" + "<!--" * 50_000, "a", id="unclosed comments"),
    ],
)
def test_extracts_text_from_malformed_html(html, text):
    assert parse_html(html).text == text


def test_header_charset_takes_precedence_over_meta_charset():
    assert decode(b"<meta charset=utf-8>\xe9", "text/html; charset=latin-1").endswith(
        "é"
    )
    assert decode(
        b"<meta charset='latin-1'>\xe9", "text/html; charset=unheard-of"
    ).endswith("é")
    assert (
        decode(b"\xef\xbb\xbf\xc3\xa9\xff", "text/html; charset=latin-1") == "é\ufffd"
    )


def test_charset_resolution_matches_browser_behavior():
    assert decode(b"\x93\x805\x94", "text/html; charset=ISO-8859-1") == "“€5”"
    assert decode("<meta charset=utf-16>é".encode(), "text/html").endswith(">é")
    assert decode("é".encode("utf-16-le"), "text/html; charset=utf-16le") == "é"
    assert decode(rb"C:\new", "text/html; charset=unicode_escape") == r"C:\new"


@pytest.mark.parametrize(
    ("coding", "body"),
    [
        ("gzip", gzip.compress(HTML_PAGE[:9]) + gzip.compress(HTML_PAGE[9:])),
        ("gzip", gzip.compress(HTML_PAGE)[:-4]),
        ("gzip", zlib.compress(HTML_PAGE)),
        ("deflate", zlib.compress(HTML_PAGE, wbits=-zlib.MAX_WBITS)),
        ("zstd", zstandard.compress(HTML_PAGE[:9]) + zstandard.compress(HTML_PAGE[9:])),
        ("Deflate, identity,gzip", gzip.compress(zlib.compress(HTML_PAGE))),
    ],
    ids=["two members", "cut off", "mislabelled", "bare", "two frames", "stacked"],
)
def test_decompresses_body_and_enforces_size_limit(coding, body, monkeypatch):
    response = HttpResponse(200, [("Content-Encoding", coding)], body)
    assert response.content() == HTML_PAGE
    monkeypatch.setattr(warc_records, "_MAX_INFLATED_BYTES", len(HTML_PAGE) - 1)
    with pytest.raises(ValueError, match="inflates to more"):
        response.content()


def test_serialization_recomputes_content_length():
    serialized = Record([("content-length", "2"), ("A", "1")], HTML_PAGE).to_bytes()
    assert list(parse_records(io.BytesIO(serialized))) == [([("A", "1")], HTML_PAGE)]


def test_derivatives_reference_source_response_and_preserve_headers_and_digests(spark):
    source = make_response_record(
        "a", HTML_PAGE, "Content-Type: text/html\r\nLink: one\r\nLink: two,\r\n three"
    )
    derived_df = build_derivatives(
        create_small_dataframe(spark, [source], RECORD_SCHEMA).selectExpr(
            "*", "1 AS refers_to"
        )
    )
    metadata, conversion = derived_df.collect()
    for row in (metadata, conversion):
        headers = dict(row.headers)
        assert row[:3] == (
            headers["WARC-Type"],
            headers["WARC-Record-ID"],
            headers["WARC-Refers-To"],
        )
        assert row[2:6] == (
            "<urn:test:a>",
            "https://example.org/a",
            sha1_digest(HTML_PAGE),
            True,
        )
        assert (headers["WARC-Date"], headers["WARC-Block-Digest"]) == (
            "2025-03-09T02:00:00Z",
            sha1_digest(row.block),
        )
    parsed_metadata = json.loads(metadata.block)
    assert (
        dict(metadata.headers)["WARC-Concurrent-To"]
        == conversion.record_id
        != metadata.record_id
    )
    assert list(map(tuple, parsed_metadata["warc_headers"])) == source.headers
    assert parsed_metadata["http_headers"] == [
        ["Content-Type", "text/html"],
        ["Link", "one"],
        ["Link", "two, three"],
    ]
    assert (
        parsed_metadata["status"],
        parsed_metadata["title"],
        parsed_metadata["links"],
    ) == (200, "A & B", ["/x?a=1&b"])
    assert (
        conversion.block.decode() == "Café menu WARC/1.1"
        and "Exchange" not in get_executed_plan(derived_df)
    )


def test_derivatives_handle_edge_case_responses(spark):
    compressed = gzip.compress(b"<p>packed")
    chunked = b"5\r\n%b\r\n%x;x\r\n%b\r\n0\r\n\r\n" % (
        compressed[:5],
        len(compressed) - 5,
        compressed[5:],
    )
    records = [
        make_response_record(
            "coded", chunked, "transfer-encoding: chunked\r\ncontent-encoding: gzip"
        ),
        make_response_record("plain", b"a\n<b>", "Content-Type: text/plain"),
        *[make_response_record("empty", b"")] * 2,
        make_response_record("long", b"<p>word" * 200_000),
        make_response_record("image", b"\x89PNG", "Content-Type: image/png"),
        make_response_record("damaged", b"\x1f\x8bjunk", "Content-Encoding: gzip"),
        (
            make_response_record("altered", b"a").headers,
            make_response_record("altered", b"b").block,
        ),
        ([("warc-type", "response"), ("WARC-Date", None), None], None),
        ([("WARC-Type", "request")], b"GET / HTTP/1.1"),
        (None, None),
    ]
    rows = build_derivatives(
        create_small_dataframe(spark, records, RECORD_SCHEMA)
    ).collect()
    named_rows = [((row.target_uri or "").rpartition("/")[2], row) for row in rows]
    texts = [
        (name, row.block.decode())
        for name, row in named_rows
        if row.record_type == "conversion"
    ]
    expected = {
        "coded": "packed",
        "plain": "a\n<b>",
        "long": "\n".join(["word"] * 200_000),
        "altered": "b",
    }
    assert_same_rows(texts, [*expected.items(), ("empty", ""), ("empty", "")])
    metadata = {
        name: json.loads(row.block)
        for name, row in named_rows
        if row.record_type == "metadata"
    }
    assert {name for name in metadata if "not_converted" in metadata[name]} == {
        "image",
        "damaged",
        "",
    }
    assert {
        name: row.source_intact for name, row in named_rows if not row.source_intact
    } == {"altered": False, "": None}
    assert len({row.record_id for row in rows}) == len(rows) - 2 and all(
        row.refers_to for row in rows
    )


def test_archive_round_trip(spark, tmp_path):
    records = [make_response_record(str(i), HTML_PAGE * i) for i in range(20)]
    archive_dir = tmp_path / "my crawl"
    write_archives(
        create_small_dataframe(spark, records, RECORD_SCHEMA).coalesce(2),
        str(archive_dir),
        file_bytes=1000,
    )
    files = sorted(archive_dir.glob("*.warc.gz"))
    assert len(files) > 2 and gzip.decompress(files[0].read_bytes()).startswith(
        b"WARC/1.1\r\nWARC-Type: response\r\n"
    )
    assert_same_rows(
        read_archives(spark, f"{archive_dir}/*.gz").select("headers", "block"), records
    )
    (archive_dir / "left-by-a-lost-task.warc.gz").write_bytes(b"cut off")
    assert_same_rows(
        read_archives(spark, str(archive_dir)).select("headers", "block"), records
    )


def test_header_values_are_escaped_to_prevent_injection():
    assert b"\r\nA: 1%0D%0AB: 2\r\n" in Record([("A", "1\r\nB: 2")], b"").to_bytes()


def test_truncated_archive_raises_or_reports_error(spark, tmp_path):
    (tmp_path / "cut.warc").write_bytes(
        make_response_record("a", HTML_PAGE).to_bytes()
        + make_response_record("b", HTML_PAGE).to_bytes()[:-10]
    )
    with pytest.raises(PythonException, match="cut off"):
        read_archives(spark, str(tmp_path)).collect()
    lenient_df = read_archives(spark, str(tmp_path), strict=False)
    valid_row, error_row = lenient_df.select(
        header_value("warc-record-id"), "error"
    ).collect()
    assert (
        valid_row == ("<urn:test:a>", None)
        and error_row[0] is None
        and "<urn:test:b>" in error_row.error
    )


def test_no_records(spark, tmp_path):
    write_archives(create_small_dataframe(spark, [], RECORD_SCHEMA), str(tmp_path))
    assert build_derivatives(read_archives(spark, str(tmp_path))).collect() == []
