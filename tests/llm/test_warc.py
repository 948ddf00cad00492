"""Tests for WARC archives and the seekable format, verified with a standard Zstandard decoder."""

import base64
import hashlib
import io
import random
import struct

import pyarrow as pa
import pytest
import xxhash
import zstandard

from sensorloom.llm import jobs
from sensorloom.llm.seekable import (
    BundleReader,
    CorruptArchiveError,
    ArchiveLayout,
    write_bundles,
)
from sensorloom.llm.warc import read_warc, write_warc
from tests.compare import assert_same_rows
from tests.faults import crash_at
from tests.llm.corpus import generate_text, with_conflicting_columns
from tests.tables import frame

PAGES_SCHEMA = "page_id long, url string, html string"
SMALL_LAYOUT = ArchiveLayout(frame_bytes=2_000, bundle_bytes=20_000)


def digest(payload):
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def make_distinct_pages(spark, n):
    rng = random.Random(0)
    return frame(
        spark,
        [(i, f"https://example.com/{i}", generate_text(rng, 60)) for i in range(n)],
        PAGES_SCHEMA,
    )


def test_duplicate_payloads_become_revisit_records_referencing_max_id(
    spark, tmp_path, no_broadcasts
):
    # The last two pages deliberately mimic WARC syntax.
    bodies = [None, "", "é", "same", "same", "Same", "same", "<p>" * 400_000]
    bodies += ["\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n", "\r\n\r\n"]
    pages = frame(
        spark, [(n - 2, None, html) for n, html in enumerate(bodies)], PAGES_SCHEMA
    )
    with_conflicting_columns(pages, "content original payload").write.parquet(
        str(tmp_path / "pages.parquet")
    )

    payloads = {n - 2: (html or "").encode() for n, html in enumerate(bodies)}
    revisits = {-2: -1, 1: 4, 2: 4}
    expected = [
        (
            n,
            len(p),
            digest(p),
            "revisit" if n in revisits else "response",
            revisits.get(n),
        )
        for n, p in payloads.items()
    ]
    assert_same_rows(jobs.archive_pages(spark, str(tmp_path), str(tmp_path)), expected)
    stored = read_warc(spark, str(tmp_path / "warc")).select("record_id", "payload")
    expected_payloads = [
        (f"urn:page:{n}", None if n in revisits else p) for n, p in payloads.items()
    ]
    assert_same_rows(stored, expected_payloads)


def test_handles_edge_case_ids_and_urls(spark, tmp_path):
    # The first URL simulates a header injection attempt.
    rows = [
        (1, "https://é.example/ a\r\nWARC-Type: x", "a"),
        (2, "", "b"),
        (2, "", "b"),
    ]
    write_warc(frame(spark, [*rows, (None, None, "a")], PAGES_SCHEMA), str(tmp_path))
    expected = [
        ("urn:page:1", "response", "https://%C3%A9.example/%20a%0D%0AWARC-Type:%20x"),
        ("urn:page:2", "response", "urn:page:2"),
        ("urn:page:2", "response", "urn:page:2"),
        ("urn:page:", "response", "urn:page:"),
    ]
    records = read_warc(spark, str(tmp_path))
    assert_same_rows(records.select("record_id", "record_type", "url"), expected)


def test_empty_input_writes_empty_archive_that_cannot_be_overwritten(spark, tmp_path):
    write_warc(frame(spark, [], PAGES_SCHEMA), str(tmp_path))
    assert read_warc(spark, str(tmp_path)).isEmpty()
    with pytest.raises(FileExistsError):
        write_warc(make_distinct_pages(spark, 1), str(tmp_path))


def test_bundle_is_valid_zstandard_with_standard_seek_table(spark, tmp_path):
    write_warc(
        make_distinct_pages(spark, 100).coalesce(1), str(tmp_path), layout=SMALL_LAYOUT
    )
    index = spark.read.parquet(str(tmp_path / "index")).collect()
    assert len({row.bundle for row in index}) > 2
    for row in index:
        data = (tmp_path / "bundles" / row.bundle).read_bytes()
        n_frames, descriptor, magic = struct.unpack("<IBI", data[-9:])
        seek_table = data[-(17 + 12 * n_frames) : -9]
        assert (descriptor, magic) == (0x80, 0x8F92EAB1)
        assert struct.unpack("<II", seek_table[:8]) == (0x184D2A5E, 12 * n_frames + 9)

        entries = list(struct.iter_unpack("<III", seek_table[8:]))
        start = sum(entry[0] for entry in entries[: row.frame])
        content = zstandard.decompress(data[start : start + entries[row.frame][0]])
        assert entries[row.frame][1:] == (
            len(content),
            xxhash.xxh64_intdigest(content) % 2**32,
        )
        record = content[row.offset : row.offset + row.length]
        header, block = record.split(b"\r\n\r\n", 1)
        assert (
            header.startswith(b"WARC/1.1\r\n")
            and f"<{row.record_id}>".encode() in header
        )
        assert header.endswith(b"Content-Length: %d" % (len(block) - 4))

        stream = zstandard.ZstdDecompressor().stream_reader(
            io.BytesIO(data), 1 << 20, True
        )
        assert stream.readall()[row.position :].startswith(record)


def test_lookup_reads_only_required_frames_and_corruption_is_detected(spark, tmp_path):
    write_warc(
        make_distinct_pages(spark, 20).coalesce(1), str(tmp_path), layout=SMALL_LAYOUT
    )
    (bundle,) = (tmp_path / "bundles").iterdir()
    # Flip one bit to corrupt the first frame.
    data = bundle.read_bytes()
    bundle.write_bytes(data[:200] + bytes([data[200] ^ 1]) + data[201:])

    lookup_ids = frame(
        spark, [("urn:page:19",), ("urn:page:19",), ("unknown",)], "record_id string"
    )
    records = read_warc(spark, str(tmp_path), lookup_ids)
    assert_same_rows(records.select("record_id"), [("urn:page:19",)])
    with pytest.raises(Exception, match="frame 0"):
        read_warc(spark, str(tmp_path)).collect()
    for truncated_length in (5, len(data) - 1):
        with pytest.raises(CorruptArchiveError, match="seek table"):
            BundleReader(pa.BufferReader(data[:truncated_length]))


def test_task_and_job_retries_are_idempotent(spark, tmp_path):
    records = [(n, b"record") for n in range(5)]
    key = pa.field("key", pa.int64())
    uri = (tmp_path / "task").as_uri()
    first, retry = (
        list(write_bundles(records, key, uri, ".zst", SMALL_LAYOUT)) for _ in range(2)
    )
    assert first == retry and len(list((tmp_path / "task").iterdir())) == 1

    location = str(tmp_path / "a job")
    with crash_at("index"):
        write_warc(make_distinct_pages(spark, 9), location)
    write_warc(make_distinct_pages(spark, 9), location)
    assert read_warc(spark, location).count() == 9
