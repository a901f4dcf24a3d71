"""Tests that WARC archives round-trip and that corruption loses only the affected records."""

import gzip
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.support import in_order, prose, table
from tiercast.llm.warc import (
    read_archives,
    resolve_revisits,
    salvage_archives,
    write_archives,
)
from tiercast.llm.warc_records import (
    CorruptSpan,
    Record,
    format_record,
    scan_archive,
    sha1_base32,
)

PAGES_SCHEMA = "page_id long, url string, html string"


def record(number: int) -> bytes:
    fields = {
        "WARC-Type": "resource",
        "WARC-Record-ID": f"<urn:{number}>",
        "WARC-Date": "2024",
    }
    return format_record(fields, prose(number, 30).encode())


def read_ids_and_gaps(data: bytes) -> tuple[list[int], list[CorruptSpan]]:
    entries = list(scan_archive(data))
    assert [e.offset for e in entries] + [len(data)] == [0] + [
        e.offset + e.length for e in entries
    ]
    ids = [
        int(e.fields["warc-record-id"][5:-1]) for e in entries if isinstance(e, Record)
    ]
    return ids, [e for e in entries if isinstance(e, CorruptSpan)]


def test_edge_case_pages_round_trip(spark, path):
    pages = [
        (1, "http://a/1", "<p>é</p>"),
        (7, "http://a/two\r\nlines", "<p>é</p>"),
        (None, None, "<p>é</p>"),
        (2, "http://a/2", None),
        (3, "http://a/3", ""),
        (4, "http://a/4", "WARC/1.1\r\n\r\n\0" + "long " * 3_500_000),
        (5, "http://a/5", "twice"),
        (5, "http://a/5", "twice"),
    ]
    write_archives(
        table(spark, pages, PAGES_SCHEMA).withColumn("payload", F.lit(1)), path
    )
    resolved_df = resolve_revisits(read_archives(spark, path))
    columns = [
        "page_id",
        "record_type",
        "refers_to",
        "payload_bytes",
        "payload_digest",
        "payload",
    ]
    revisit_targets = {1: 7, None: 7, 2: 3}
    expected = []
    for page_id, _, html in pages:
        payload = (html or "").encode()
        refers_to = revisit_targets.get(page_id)
        record_type = "revisit" if refers_to else "response"
        expected.append(
            (
                page_id,
                record_type,
                refers_to,
                len(payload),
                sha1_base32(payload),
                payload,
            )
        )
    assert in_order(resolved_df.select(*columns).collect()) == in_order(expected)
    decompressed = b"".join(
        gzip.decompress(f.read_bytes()) for f in Path(path).glob("*.warc.gz")
    )
    assert decompressed.count(b"\r\nWARC-Record-ID") == len(pages)


def test_small_payloads_are_never_revisits(spark, path):
    pages_df = table(
        spark,
        [(n, "u", html) for n, html in enumerate(["a", "a", "bb", "bb"])],
        PAGES_SCHEMA,
    )
    write_archives(pages_df, path, min_revisit_bytes=2)
    actual = read_archives(spark, path).select("page_id", "refers_to").collect()
    assert dict(actual) == {0: None, 1: None, 2: 3, 3: None}


def test_empty_input_produces_no_records(spark, path):
    write_archives(table(spark, [], PAGES_SCHEMA), path)
    assert read_archives(spark, path).isEmpty()


@settings(max_examples=300, deadline=None, derandomize=True)
@given(
    st.booleans(),
    st.integers(0, 3),
    st.integers(1, 150),
    st.sampled_from(["cut", "garble"]),
)
def test_corruption_loses_only_the_affected_record(
    compressed, corrupt_index, offset, corruption_type
):
    chunks = [
        gzip.compress(record(n), mtime=0) if compressed else record(n) for n in range(4)
    ]
    # Simulate corruption by truncating the record or inverting one byte.
    chunk = chunks[corrupt_index]
    corrupted = (
        chunk[:-offset]
        + bytes([chunk[-offset] ^ 0xFF])
        + chunk[len(chunk) - offset + 1 :]
    )
    chunks[corrupt_index] = chunk[:offset] if corruption_type == "cut" else corrupted
    ids, corrupt_spans = read_ids_and_gaps(b"".join(chunks))
    assert ids == [n for n in range(4) if n != corrupt_index]
    assert [span[:2] for span in corrupt_spans] == [
        (sum(map(len, chunks[:corrupt_index])), len(chunks[corrupt_index]))
    ]


def test_spurious_record_markers_merge_into_one_corrupt_span():
    noise = b"junk\x1f\x8b\x08 WARC/1.0\r\nnot a header\x1f\x8b\x08\x00"
    ids, corrupt_spans = read_ids_and_gaps(
        record(0) + noise + gzip.compress(record(1)) + record(2)
    )
    assert ids == [0, 1, 2]
    assert corrupt_spans == [
        CorruptSpan(len(record(0)), len(noise), "malformed header")
    ]


def test_gzip_member_can_contain_multiple_records():
    entries = list(scan_archive(gzip.compress(record(0) + b"junk" + record(1))))
    assert [type(entry) for entry in entries] == [Record, CorruptSpan, Record]


@pytest.mark.parametrize("level", [0, 6])
def test_truncated_single_member_gzip_yields_intact_records_once(level):
    archive = gzip.compress(b"".join(map(record, range(100))), level)
    # Simulate a truncated file.
    truncated = archive[: len(archive) // 2]
    leading_span, *records, trailing_span = scan_archive(b"junk" + truncated)
    assert 40 < len(records) <= 50
    assert [entry.block for entry in records] == [
        prose(number, 30).encode() for number in range(len(records))
    ]
    assert leading_span == CorruptSpan(0, 4, "malformed header")
    assert trailing_span == CorruptSpan(4, len(truncated), "truncated gzip member")


def test_corrupt_spans_are_quarantined_with_raw_bytes(spark, tmp_path):
    intact = gzip.compress(record(0))
    truncated = gzip.compress(record(1))[:40]
    (tmp_path / "in").mkdir()
    (tmp_path / "in/a.warc.gz").write_bytes(
        intact + truncated + gzip.compress(record(2))
    )
    (tmp_path / "in/empty.warc").write_bytes(b"")
    records_df, quarantine_df = salvage_archives(
        spark, str(tmp_path / "in"), str(tmp_path / "out")
    )
    assert sorted(row.record_id for row in records_df.collect()) == [
        "<urn:0>",
        "<urn:2>",
    ]
    assert in_order(quarantine_df.select("offset", "length", "payload").collect()) == [
        (len(intact), 40, truncated)
    ]
