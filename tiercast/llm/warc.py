"""Write pages as WARC archives, and recover valid records from archives that may be corrupt."""

import gzip
import re
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone
from functools import partial
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tiercast.llm.batches import split_batches
from tiercast.llm.frames import text_or_empty
from tiercast.llm.warc_records import (
    CorruptSpan,
    Record,
    format_record,
    scan_archive,
    sha1_base32,
)
from tiercast.operators.skew import salted_lookup, with_group_aggregates
from tiercast.sources import files

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER_TEMPLATE = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_CONTENT_LENGTH_PATTERN = re.compile(
    rb"^content-length: *(\d{1,18})\b", re.IGNORECASE | re.MULTILINE
)
_BATCH_BYTES = 4 << 20
_BATCH_ROWS = 10_000

_ENTRY_SCHEMA = pa.schema(
    {
        "archive": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "damage": pa.string(),
        "record_type": pa.string(),
        "record_id": pa.string(),
        "captured_at": pa.string(),
        "page_id": pa.int64(),
        "url": pa.string(),
        "refers_to": pa.int64(),
        "refers_to_record": pa.string(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
    }
)


def write_archives(
    pages: DataFrame,
    output_dir: str,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
    records_per_archive: int = 10_000,
    compression_level: int = 3,
) -> None:
    """Write one record per ``page_id, url, html`` row to ``.warc.gz`` files in a new directory.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest
    id is written as a response record and the others as revisit records that refer to it. Each
    record is a separate gzip member.

    Null html becomes an empty payload, a null URL becomes ``about:blank``, and a null id is treated
    as the smallest. Duplicate rows produce duplicate records. Other columns are ignored.
    """
    payloads = pages.select(
        F.col("page_id").cast("long"),
        "url",
        text_or_empty("html").cast("binary").alias("payload"),
    ).withColumn("content", F.unhex(F.sha2("payload", 256)))
    with_original = with_group_aggregates(
        payloads,
        "content",
        "page_id",
        F.max("page_id").alias("original"),
        F.count_if(F.length("payload") >= min_revisit_bytes).alias("copies"),
        having=F.col("copies") > 1,
        how="left",
    )
    refers_to = F.when(
        ~F.col("original").eqNullSafe(F.col("page_id")), F.col("original")
    )
    captured_at_utc = (captured_at or datetime.now(timezone.utc)).astimezone(
        timezone.utc
    )
    members = with_original.select(
        "page_id", "url", "payload", refers_to.alias("refers_to")
    )
    members = members.mapInArrow(
        partial(
            _compress_pages,
            date=f"{captured_at_utc:%Y-%m-%dT%H:%M:%SZ}",
            level=compression_level,
        ),
        "member binary",
    )
    # The text writer passes bytes through unchanged and commits only completed tasks, on any file
    # system. Its NUL line separator restores the trailing zero byte stripped from each gzip member.
    writer = members.select(F.col("member").cast("string")).write
    writer.option("maxRecordsPerFile", records_per_archive).text(
        output_dir, "none", lineSep="\0"
    )
    spark = pages.sparkSession
    part_files = [
        f"{output_dir}/{name}"
        for name in files.list_matching_names(spark, output_dir, "part-*.txt")
    ]
    files.rename_all(
        spark, {path: f"{path.removesuffix('.txt')}.warc.gz" for path in part_files}
    )


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Read plain or gzipped archives, returning one row per valid record or corrupt span.

    Every row has ``archive``, ``offset`` and ``length``. For a corrupt span, ``damage`` names the
    failed check and ``payload`` holds the raw bytes. A valid record has a null ``damage`` and its
    header values, with null for missing fields. A revisit record has no ``payload``, but reports
    the size and digest of the payload it refers to. Empty files produce no rows. Each task holds
    one archive, of at most 2 GB, in memory at a time.
    """
    archives = spark.read.format("binaryFile").load(files.escape_glob(path))
    return archives.select("path", "content").mapInArrow(
        _parse_archive_batches, from_arrow_schema(_ENTRY_SCHEMA)
    )


def salvage_archives(
    spark: SparkSession, path: str, output_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Parse archives once into a new Parquet table; return valid records and quarantined spans."""
    entries = read_archives(spark, path).withColumn(
        "quarantined", F.col("damage").isNotNull()
    )
    entries.write.partitionBy("quarantined").parquet(output_dir)
    materialised = spark.read.schema(entries.schema).parquet(
        files.escape_glob(output_dir)
    )
    valid_records = materialised.where(~F.col("quarantined")).drop(
        "quarantined", "damage"
    )
    corrupt_spans = materialised.where("quarantined").select(
        "archive", "offset", "length", "damage", "payload"
    )
    return valid_records, corrupt_spans


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Fill in each revisit's payload from its response record, leaving null if that is missing."""
    is_revisit = F.col("record_type").eqNullSafe("revisit")
    responses = records.where(F.col("record_type") == "response").select(
        F.col("record_id").alias("refers_to_record"), "payload"
    )
    resolved = salted_lookup(
        records.where(is_revisit).drop("payload"),
        responses.dropDuplicates(["refers_to_record"]),
        "refers_to_record",
        "offset",
        "left",
    )
    return records.where(~is_revisit).unionByName(resolved)


def _compress_pages(
    batches: Iterator[pa.RecordBatch], date: str, level: int
) -> Iterator[pa.RecordBatch]:
    """Compress each page's WARC record into a gzip member and strip the trailing zero byte."""
    for batch in split_batches(batches, "payload", _BATCH_BYTES):
        members = []
        for page in batch.to_pylist():
            member = gzip.compress(
                _format_page_record(date=date, **page), level, mtime=0
            )
            # The last byte is the most significant byte of the uncompressed size. It is non-zero
            # for records of 16 MiB or more, so append an empty member, which does end in zero.
            if member[-1]:
                member += gzip.compress(b"", mtime=0)
            members.append(member[:-1])
        yield pa.record_batch({"member": pa.array(members, pa.binary())})


def _format_page_record(
    page_id: int | None,
    url: str | None,
    payload: bytes,
    refers_to: int | None,
    date: str,
) -> bytes:
    digest = sha1_base32(payload)
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": _make_record_id(page_id, digest),
        "WARC-Date": date,
        "WARC-Target-URI": re.sub(
            r"[\x00-\x20]", lambda match: quote(match[0]), url or "about:blank"
        ),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http; msgtype=response",
        "Page-ID": page_id,
    }
    http_header = _HTTP_HEADER_TEMPLATE % len(payload)
    if refers_to is None:
        return format_record(fields, http_header + payload)
    fields["WARC-Profile"] = _REVISIT_PROFILE
    fields["WARC-Refers-To"] = _make_record_id(refers_to, digest)
    fields["Refers-To-Page-ID"] = refers_to
    return format_record(fields, http_header)


def _make_record_id(page_id: int | None, digest: str) -> str:
    """Build a deterministic record id that task retries and revisits in other tasks can derive."""
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{page_id}/{digest}').urn}>"


def _parse_archive_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    for batch in batches:
        for archive_path, content in zip(batch["path"].to_pylist(), batch["content"]):
            data = content.as_py()
            for entry in scan_archive(data):
                row = (
                    _corrupt_span_to_row(entry, data)
                    if isinstance(entry, CorruptSpan)
                    else _record_to_row(entry)
                )
                rows.append({"archive": archive_path, "offset": entry.offset, **row})
                buffered_bytes += len(row["payload"] or b"")
                if buffered_bytes >= _BATCH_BYTES or len(rows) >= _BATCH_ROWS:
                    yield pa.RecordBatch.from_pylist(rows, _ENTRY_SCHEMA)
                    rows, buffered_bytes = [], 0
    if rows:
        yield pa.RecordBatch.from_pylist(rows, _ENTRY_SCHEMA)


def _corrupt_span_to_row(span: CorruptSpan, data: bytes) -> dict:
    raw_bytes = data[span.offset : span.offset + span.length]
    return {"length": span.length, "damage": span.reason, "payload": raw_bytes}


def _record_to_row(record: Record) -> dict:
    fields = record.fields
    http_header = b""
    payload = record.block
    if fields.get("content-type", "").startswith("application/http"):
        http_header, _, payload = payload.partition(b"\r\n\r\n")
    if fields["warc-type"] == "revisit":
        length_match = _CONTENT_LENGTH_PATTERN.search(http_header)
        payload_size = int(length_match[1]) if length_match else None
        digest = fields.get("warc-payload-digest", "").partition(":")[2] or None
        payload = None
    else:
        payload_size = len(payload)
        digest = sha1_base32(payload)
    return {
        "length": record.length,
        "record_type": fields["warc-type"],
        "record_id": fields["warc-record-id"],
        "captured_at": fields["warc-date"],
        "page_id": _parse_long(fields.get("page-id", "")),
        "url": fields.get("warc-target-uri"),
        "refers_to": _parse_long(fields.get("refers-to-page-id", "")),
        "refers_to_record": fields.get("warc-refers-to"),
        "payload_bytes": payload_size,
        "payload_digest": digest,
        "payload": payload,
    }


def _parse_long(text: str) -> int | None:
    is_valid_long = (
        re.fullmatch("-?[0-9]{1,19}", text) and -(2**63) <= int(text) < 2**63
    )
    return int(text) if is_valid_long else None
