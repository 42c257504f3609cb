"""Generate a metadata (WAT) record and a plain text (WET) record for each response in a web archive.

Archives are processed in parallel, one record at a time, without a shuffle. Derived record IDs and dates come from
the source response, so task retries produce byte-identical output.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, substring
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from mapgrove.llm.warc_format import (
    RECORD_END,
    WarcRecord,
    lowercase_keys,
    digest,
    digest_matches,
    read_records,
    serialize_record,
)
from mapgrove.llm.web_pages import Page, HttpResponse, parse_response, extract_page

DERIVATIVE_SCHEMA = """
    archive string, offset bigint, refers_to string, target_uri string, source_headers map<string,string>,
    payload_digest string, digests_match boolean, metadata_id string, metadata_record binary, conversion_id string,
    conversion_record binary, problem string"""

_BATCH_BYTES = 4 * 2**20


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Read each file's ``path`` and ``content``. A task loads a whole file, so each must be under 2 GiB."""
    return spark.read.format("binaryFile").load(path).select("path", "content")


def write_archives(
    records_df: DataFrame,
    column: str,
    path: str,
    compression: str = "gzip",
    records_per_file: int = 50_000,
) -> None:
    """Write the non-null records in ``column`` as WARC files. The output directory must not already exist."""
    # The text writer does not validate string bytes, and restores the stripped record terminator through lineSep.
    stripped = substring(column, 1, length(column) - len(RECORD_END)).cast("string")
    writer = (
        records_df.where(col(column).isNotNull())
        .select(stripped)
        .write.option("maxRecordsPerFile", records_per_file)
    )
    writer.text(path, compression=compression, lineSep=RECORD_END)


def build_derivatives(archives_df: DataFrame) -> DataFrame:
    """Return one ``DERIVATIVE_SCHEMA`` row per response or corrupt section in the ``content`` of ``archives_df``.

    Both derived records reference the response in ``WARC-Refers-To`` and each other in ``WARC-Concurrent-To``. The
    metadata is JSON containing the response's WARC and HTTP headers, digests, title and links. ``payload_digest`` is
    read from the header, or computed if missing. ``digests_match`` indicates whether all declared digests are valid,
    and is null if none can be verified.

    Responses that are not HTML or text have no conversion record. Neither do undecodable responses, which report the
    error in ``problem``. An empty page converts to empty text. Corrupt sections have a ``problem`` and no records.
    Other record types and null or empty content produce no rows. Duplicate responses produce identical records apart
    from the offset.
    """
    schema = to_arrow_schema(StructType.fromDDL(DERIVATIVE_SCHEMA))

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            _build_derivative_row(path.as_py(), record)
            for batch in batches
            for path, content in zip(batch["path"], batch["content"], strict=True)
            for record in read_records(content.as_py() or b"")
            if record.problem
            or lowercase_keys(record.fields).get("warc-type") == "response"
        )
        return (
            pa.RecordBatch.from_pylist(batch, schema) for batch in _batch_rows(rows)
        )

    return archives_df.select("path", col("content").cast("binary")).mapInArrow(
        process_batches, DERIVATIVE_SCHEMA
    )


def _batch_rows(rows: Iterable[dict]) -> Iterator[list[dict]]:
    batch, batch_bytes = [], 0
    for row in rows:
        batch.append(row)
        batch_bytes += (
            1024
            + len(row.get("metadata_record", b""))
            + len(row.get("conversion_record", b""))
        )
        if batch_bytes >= _BATCH_BYTES:
            yield batch
            batch, batch_bytes = [], 0
    yield batch


def _build_derivative_row(archive_path: str | None, record: WarcRecord) -> dict:
    headers = lowercase_keys(record.fields)
    row = {
        "archive": archive_path,
        "offset": record.offset,
        "refers_to": headers.get("warc-record-id"),
        "target_uri": headers.get("warc-target-uri"),
        "source_headers": list(record.fields.items()),
        "problem": record.problem,
    }
    if record.problem:
        return row
    response = page = None
    try:
        response = parse_response(record.block)
        page = extract_page(response)
    except ValueError as error:
        row["problem"] = str(error)
    payload = response.body if response else record.block
    digest_checks = {
        digest_matches(headers.get("warc-block-digest"), record.block),
        digest_matches(headers.get("warc-payload-digest"), payload),
    } - {None}
    block_digest = headers.get("warc-block-digest") or digest(record.block)
    row["payload_digest"] = headers.get("warc-payload-digest") or digest(payload)
    row["digests_match"] = all(digest_checks) if digest_checks else None
    for record_type in ("metadata", "conversion") if page else ("metadata",):
        uuid_name = (
            f"{record_type} {row['refers_to']} {row['target_uri']} {block_digest}"
        )
        row[f"{record_type}_id"] = f"<{uuid.uuid5(uuid.NAMESPACE_URL, uuid_name).urn}>"

    def build_record(
        record_type: str, concurrent_type: str, content_type: str, content: str
    ) -> bytes:
        fields = {
            "WARC-Type": record_type,
            "WARC-Record-ID": row[f"{record_type}_id"],
            "WARC-Date": headers.get("warc-date"),
            "WARC-Target-URI": row["target_uri"],
            "WARC-Refers-To": row["refers_to"],
            "WARC-Concurrent-To": row.get(f"{concurrent_type}_id"),
            "Source-Block-Digest": block_digest,
            "Source-Payload-Digest": row["payload_digest"],
            "Content-Type": content_type,
        }
        return serialize_record(fields, content.encode(errors="replace"))

    metadata = {
        "Container": {
            "Filename": archive_path and archive_path.rpartition("/")[2],
            "Offset": record.offset,
        },
        "Envelope": {
            "Format": "WARC",
            "WARC-Header-Metadata": record.fields,
            "Payload-Metadata": {
                "Block-Digest": block_digest,
                **_build_response_metadata(response, page, row["payload_digest"]),
            },
        },
    }
    row["metadata_record"] = build_record(
        "metadata", "conversion", "application/json", json.dumps(metadata)
    )
    if page:
        row["conversion_record"] = build_record(
            "conversion", "metadata", "text/plain; charset=utf-8", page.text
        )
    return row


def _build_response_metadata(
    response: HttpResponse | None, page: Page | None, payload_digest: str
) -> dict:
    if not response:
        return {}
    metadata = {
        "Response-Message": {
            "Version": response.version,
            "Status": response.status,
            "Reason": response.reason,
        },
        "Headers": response.headers,
        "Entity-Length": len(response.body),
        "Entity-Digest": payload_digest,
    }
    if page:
        metadata["HTML-Metadata"] = {"Head": {"Title": page.title}, "Links": page.links}
    return {"HTTP-Response-Metadata": metadata}
