"""Derive metadata and plain-text records from WARC response records.

Each derived record links to its response via ``WARC-Refers-To``, keeps its target URI and date, and has its own
digest. The metadata record stores all of the response's WARC and HTTP headers, including its digests, as JSON. Record
IDs are computed deterministically from the response, so task retries and reruns produce identical records. No shuffle
is required.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from ledgerwind.llm.html_text import Page, decode, parse_html
from ledgerwind.llm.warc_files import HEADERS_TYPE, batches_to_records
from ledgerwind.llm.warc_records import (
    HttpResponse,
    Record,
    digest,
    digest_matches,
    header,
)
from ledgerwind.llm.workers import rows_to_columns, map_batches, slice_batches

_SCHEMA = (
    "record_type string, record_id string, refers_to string, target_uri string, "
    f"source_payload_digest string, source_intact boolean, headers {HEADERS_TYPE}, block binary"
)
_UNKNOWN_DATE = "1970-01-01T00:00:00Z"
_CONTENT_TYPES = {
    "metadata": "application/json",
    "conversion": "text/plain; charset=utf-8",
}


def _make_record_id(name: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"


def _extract_page(response: HttpResponse) -> Page:
    content_type = header(response.headers, "Content-Type") or "text/html"
    media_type = content_type.partition(";")[0].strip().lower()
    if media_type not in ("text/html", "application/xhtml+xml", "text/plain"):
        raise ValueError(f"no text in {media_type}")
    text = decode(response.content(), content_type)
    return Page(None, text, []) if media_type == "text/plain" else parse_html(text)


def _extract_metadata_and_text(source: Record) -> tuple[dict, str | None]:
    """Return a response's metadata and extracted text. The text is ``None`` if conversion fails."""
    metadata = {
        "warc_headers": source.headers,
        "block_bytes": len(source.block),
        "block_digest_matches": digest_matches(
            header(source.headers, "WARC-Block-Digest"), source.block
        ),
        "payload_digest": header(source.headers, "WARC-Payload-Digest"),
        "payload_digest_matches": None,
    }
    try:
        response = HttpResponse.parse(source.block)
        metadata["payload_digest_matches"] = digest_matches(
            metadata["payload_digest"], response.payload
        )
        metadata["payload_digest"] = metadata["payload_digest"] or digest(
            response.payload
        )
        metadata |= {
            "payload_bytes": len(response.payload),
            "status": response.status,
            "http_headers": response.headers,
        }
        page = _extract_page(response)
    except ValueError as error:
        return metadata | {"not_converted": str(error)}, None
    return metadata | {"title": page.title, "links": page.links}, page.text


def _iter_derivatives(source: Record) -> Iterator[tuple]:
    metadata, text = _extract_metadata_and_text(source)
    checks = [
        metadata[key]
        for key in ("block_digest_matches", "payload_digest_matches")
        if metadata[key] is not None
    ]
    source_id = header(source.headers, "WARC-Record-ID") or _make_record_id(
        digest(source.to_bytes())
    )
    uri = header(source.headers, "WARC-Target-URI")
    date = header(source.headers, "WARC-Date")

    contents = {
        "metadata": json.dumps(metadata, ensure_ascii=False, separators=(",", ":")),
        "conversion": text,
    }
    ids = {
        warc_type: _make_record_id(f"{source_id}#{warc_type}")
        for warc_type, content in contents.items()
        if content is not None
    }
    for warc_type, record_id in ids.items():
        block = contents[warc_type].encode(errors="replace")
        fields = {
            "WARC-Type": warc_type,
            "WARC-Record-ID": record_id,
            "WARC-Date": date or _UNKNOWN_DATE,
            "WARC-Target-URI": uri,
            "WARC-Refers-To": source_id,
            "WARC-Concurrent-To": (
                ids.get("conversion") if warc_type == "metadata" else None
            ),
            "WARC-Block-Digest": digest(block),
            "Content-Type": _CONTENT_TYPES[warc_type],
        }
        headers = [(name, value) for name, value in fields.items() if value]
        yield warc_type, record_id, source_id, uri, metadata["payload_digest"], (
            all(checks) if checks else None
        ), headers, block


def build_derivatives(records: DataFrame) -> DataFrame:
    """Build a ``metadata`` record for every response, plus a ``conversion`` record for HTML or plain text.

    The output has the ``headers`` and ``block`` columns expected by ``write_archives``, along with ``record_type``,
    ``record_id``, ``refers_to``, ``target_uri``, ``source_payload_digest`` and ``source_intact`` (whether the
    response's digests match its content, or null if it has none).

    An empty page yields empty text. If conversion fails, the reason is recorded in the metadata. A missing record ID
    is derived from the content, a missing date defaults to the Unix epoch, and a missing target URI stays null.
    Duplicate responses produce duplicate records. Other record types and null rows are skipped.
    """

    def derive_records(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for batch in slice_batches(batches, "block"):
            responses = (
                record
                for record in batches_to_records([batch])
                if header(record.headers, "WARC-Type") == "response"
            )
            yield rows_to_columns(
                row for response in responses for row in _iter_derivatives(response)
            )

    return map_batches(records.select("headers", "block"), derive_records, _SCHEMA)
