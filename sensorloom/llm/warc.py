"""Read and write web pages as WARC 1.1 in seekable Zstandard bundles, deduplicating payloads."""

import base64
import hashlib
import string
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from sensorloom.llm.scratch import materialize
from sensorloom.llm.seekable import (
    ADDRESS_SCHEMA,
    Archive,
    CorruptArchiveError,
    ArchiveLayout,
    write_bundles,
)

_ID_PREFIX = "urn:page:"
# The profile that the WARC standard defines for a revisit with an unchanged payload.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_BLANK_LINE = b"\r\n\r\n"
_ROWS_PER_BATCH = 256

_RECORD_SCHEMA = pa.schema(
    {
        "record_id": pa.string(),
        "record_type": pa.string(),
        "refers_to": pa.string(),
        "url": pa.string(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
    }
)


def to_record_id(page_id: Column) -> Column:
    """Return a page's WARC-Record-ID, without the angle brackets."""
    return F.concat_ws("", F.lit(_ID_PREFIX), page_id.cast("string"))


def to_page_id(record_id: Column) -> Column:
    """Extract the page id from a record id; the inverse of `to_record_id`."""
    return F.substr(record_id, F.lit(len(_ID_PREFIX) + 1)).try_cast("long")


def write_warc(
    pages: DataFrame,
    location: str,
    captured_at: datetime | None = None,
    layout: ArchiveLayout = ArchiveLayout(),
) -> None:
    """Write one WARC record per (page_id, url, html) row, dated `captured_at` (default: now).

    The payload is the UTF-8 encoded html, or empty if html is null. Among duplicate payloads, the page
    with the largest page_id becomes a response record and the rest become revisits referring to it.
    Deduplication groups only ids and digests, so heavily duplicated payloads do not skew a partition.

    A null or empty url falls back to the record id, and characters invalid in a URI are percent-encoded.
    Duplicate page_ids share a record id. A null page_id always produces a response. Payloads are never
    split across frames. Other columns are ignored, and empty input produces an empty archive.
    """
    archive = Archive.new(pages.sparkSession, location)
    bundle_uri = archive.bundle_uri
    warc_date = (
        f"{(captured_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
    )

    def write_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (
            (page["record_id"], _format_record(warc_date, **page))
            for batch in batches
            for offset in range(0, len(batch), _ROWS_PER_BATCH)
            for page in batch.slice(offset, _ROWS_PER_BATCH).to_pylist()
        )
        return write_bundles(
            records, _RECORD_SCHEMA.field("record_id"), bundle_uri, ".warc.zst", layout
        )

    archive.index.create(
        _to_warc_records(pages).mapInArrow(
            write_partition, f"record_id string, {ADDRESS_SCHEMA}"
        )
    )


def read_warc(
    spark: SparkSession, location: str, record_ids: DataFrame | None = None
) -> DataFrame:
    """Read all records in an archive, or only those whose record_id is in `record_ids`.

    Returns record_id, record_type, refers_to, url, payload_bytes, payload_digest (base32 SHA-1) and
    payload. Revisit records have the original payload's size and digest, but a null payload.
    Reading a corrupt frame fails the job.
    """
    archive = Archive(spark, location)
    addresses = archive.index.read_as_stored(spark)
    if record_ids is not None:
        addresses = addresses.join(
            record_ids.select("record_id"), "record_id", "left_semi"
        )
    return archive.read(
        addresses, _parse_records, from_arrow_schema(_RECORD_SCHEMA).toDDL()
    )


def _to_warc_records(pages: DataFrame) -> DataFrame:
    payload = F.coalesce(F.col("html").cast("string"), F.lit("")).cast("binary")
    # Deduplicate on SHA-256 because SHA-1 has known collisions.
    pages = pages.select(
        "page_id",
        "url",
        payload.alias("payload"),
        F.unhex(F.sha2(payload, 256)).alias("content"),
    )
    digests = materialize(pages.select("page_id", "content").distinct()).rows
    originals = (
        digests.groupBy("content")
        .agg(F.max("page_id").alias("original"), F.min("page_id").alias("first"))
        .where("first < original")
        .drop("first")
    )
    revisits = digests.join(materialize(originals).lookup, "content").where(
        "page_id < original"
    )
    original_id = F.col("original")
    return pages.join(
        materialize(revisits).lookup, ["page_id", "content"], "left"
    ).select(
        to_record_id(F.col("page_id")).alias("record_id"),
        F.when(original_id.isNotNull(), to_record_id(original_id)).alias("refers_to"),
        F.col("url").cast("string").cast("binary").alias("url"),
        "payload",
    )


def _format_record(
    warc_date: str,
    record_id: str,
    refers_to: str | None,
    url: bytes | None,
    payload: bytes,
) -> bytes:
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(payload),
    }
    block = _format_headers("HTTP/1.1 200 OK", http_headers) + (
        b"" if refers_to else payload
    )
    warc_headers = {
        "WARC-Type": "revisit" if refers_to else "response",
        "WARC-Record-ID": f"<{record_id}>",
        "WARC-Date": warc_date,
        "WARC-Target-URI": quote(url or record_id, safe=string.punctuation),
        "WARC-Payload-Digest": f"sha1:{_digest(payload)}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if refers_to:
        warc_headers |= {
            "WARC-Refers-To": f"<{refers_to}>",
            "WARC-Profile": _REVISIT_PROFILE,
        }
    return _format_headers("WARC/1.1", warc_headers) + block + _BLANK_LINE


def _format_headers(start_line: str, headers: dict[str, object]) -> bytes:
    lines = [start_line, *(f"{name}: {value}" for name, value in headers.items())]
    return "\r\n".join(lines).encode() + _BLANK_LINE


def _parse_records(_: pa.RecordBatch, records: list[bytes]) -> pa.RecordBatch:
    return pa.RecordBatch.from_pylist(
        [_parse_record(record) for record in records], _RECORD_SCHEMA
    )


def _parse_record(record: bytes) -> dict[str, object]:
    warc_headers, body = _parse_headers(record)
    http_headers, payload = _parse_headers(body[: int(warc_headers["Content-Length"])])
    size = int(http_headers["Content-Length"])
    digest = warc_headers["WARC-Payload-Digest"][len("sha1:") :]
    is_response = warc_headers["WARC-Type"] == "response"
    if is_response and (len(payload), _digest(payload)) != (size, digest):
        raise CorruptArchiveError(
            f"the payload of {warc_headers['WARC-Record-ID']} does not match its digest"
        )
    return {
        "record_id": warc_headers["WARC-Record-ID"].strip("<>"),
        "record_type": warc_headers["WARC-Type"],
        "refers_to": (
            None if is_response else warc_headers["WARC-Refers-To"].strip("<>")
        ),
        "url": warc_headers["WARC-Target-URI"],
        "payload_bytes": size,
        "payload_digest": digest,
        "payload": payload if is_response else None,
    }


def _parse_headers(message: bytes) -> tuple[dict[str, str], bytes]:
    header_block, _, body = message.partition(_BLANK_LINE)
    return (
        dict(line.split(": ", 1) for line in header_block.decode().split("\r\n")[1:]),
        body,
    )


def _digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()
