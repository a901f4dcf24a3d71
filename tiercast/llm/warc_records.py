"""Serialize and parse WARC records (ISO 28500), and recover valid records from corrupt archives."""

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator, Mapping
from typing import NamedTuple

_GZIP_MAGIC = b"\x1f\x8b\x08"
_VERSION_LINE = rb"WARC/\d\.\d{1,2}\r\n"
_RECORD_END = b"\r\n\r\n"
_MEMBER_START_PATTERN = re.compile(_GZIP_MAGIC)
_RESYNC_PATTERN = re.compile(_GZIP_MAGIC + b"|" + _VERSION_LINE)
_HEADER_PATTERN = re.compile(
    _VERSION_LINE + rb"((?:[!-9;-~]+:[^\r\n]*\r\n(?:[ \t][^\r\n]*\r\n)*)+)\r\n"
)
_FOLDED_LINE_PATTERN = re.compile(r"\r\n[ \t]+")
_INFLATE_CHUNK_BYTES = 1 << 14

# Header fields that every record must have, and the only ones that may be repeated.
_MANDATORY_FIELDS = frozenset(
    {"warc-type", "warc-record-id", "warc-date", "content-length"}
)
_REPEATABLE_FIELDS = frozenset({"warc-concurrent-to", "warc-protocol"})
_DIGEST_ALGORITHMS = frozenset({"md5", "sha1", "sha256", "sha512"})


class Record(NamedTuple):
    """A validated WARC record with lowercase field names."""

    offset: int
    length: int
    fields: dict[str, str]
    block: bytes


class CorruptSpan(NamedTuple):
    """A byte range with no valid record, and the reason for its first validation failure."""

    offset: int
    length: int
    reason: str


class _CorruptRecordError(Exception):
    """A check failed. ``content`` is what a truncated gzip member held up to the cut."""

    def __init__(self, reason: str, content: bytes = b"") -> None:
        super().__init__(reason)
        self.content = content


def sha1_base32(data: bytes) -> str:
    """Return the base32-encoded SHA-1 digest used in WARC headers."""
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def format_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a record, omitting None ``fields`` and adding the block digest and length."""
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    lines += [
        f"WARC-Block-Digest: sha1:{sha1_base32(block)}",
        f"Content-Length: {len(block)}",
    ]
    return "\r\n".join(["WARC/1.1", *lines, "", ""]).encode() + block + _RECORD_END


def scan_archive(data: bytes, members: bool = True) -> Iterator[Record | CorruptSpan]:
    """Yield an archive's valid records and corrupt spans in order, covering every byte.

    After a validation failure, scanning resumes at the next gzip magic number or version line, and
    the corrupt span extends until valid data is found. Entries inside a gzip member use the
    member's offset and length, since the file has no finer-grained position for them.

    A truncated member is reported as a corrupt span. If it contains multiple records, as in a
    partial download of a file gzipped as a whole, those that end before the truncation point are
    also recovered.
    """
    position = 0
    corrupt_span = None
    resync_pattern = _RESYNC_PATTERN
    while position < len(data):
        try:
            if members and data.startswith(_GZIP_MAGIC, position):
                content, end = _inflate_member(data, position)
                entries = scan_archive(content, members=False)
            else:
                record = _parse_record(data, position)
                entries, end = [record], position + record.length
        except _CorruptRecordError as error:
            if recovered := _recover_records_before_truncation(error.content):
                if corrupt_span:
                    yield corrupt_span
                for record in recovered:
                    yield record._replace(offset=position, length=len(data) - position)
                # Resyncing on a version line in an uncompressed block would duplicate a recovered record.
                corrupt_span, resync_pattern = None, _MEMBER_START_PATTERN
            corrupt_span = corrupt_span or CorruptSpan(position, 0, str(error))
            candidate = resync_pattern.search(data, position + 1)
            position = candidate.start() if candidate else len(data)
            corrupt_span = corrupt_span._replace(length=position - corrupt_span.offset)
            continue
        if corrupt_span:
            yield corrupt_span
        for entry in entries:
            yield entry._replace(offset=position, length=end - position)
        position = end
        corrupt_span = None
        resync_pattern = _RESYNC_PATTERN
    if corrupt_span:
        yield corrupt_span


def _recover_records_before_truncation(content: bytes) -> list[Record]:
    """Return the valid records, excluding the last entry because no checksum verifies the tail."""
    entries = list(scan_archive(content, members=False))[:-1]
    return [entry for entry in entries if isinstance(entry, Record)]


def _inflate_member(data: bytes, start: int) -> tuple[bytes, int]:
    """Decompress a gzip member, verify its CRC and length, and return its content and end offset."""
    decompressor = zlib.decompressobj(wbits=31)
    parts = []
    position = start
    while not decompressor.eof:
        chunk = data[position : position + _INFLATE_CHUNK_BYTES]
        if not chunk:
            raise _CorruptRecordError("truncated gzip member", b"".join(parts))
        try:
            parts.append(decompressor.decompress(chunk))
        except zlib.error:
            raise _CorruptRecordError("corrupt gzip member") from None
        position += len(chunk)
    return b"".join(parts), position - len(decompressor.unused_data)


def _parse_record(data: bytes, start: int) -> Record:
    header = _HEADER_PATTERN.match(data, start)
    if header is None:
        raise _CorruptRecordError("malformed header")
    fields = {}
    for line in _FOLDED_LINE_PATTERN.sub(" ", header[1].decode(errors="replace")).split(
        "\r\n"
    )[:-1]:
        name, _, value = line.partition(":")
        name = name.lower()
        if name in fields and name not in _REPEATABLE_FIELDS:
            raise _CorruptRecordError("repeated field")
        fields[name] = value.strip(" \t")
    if not _MANDATORY_FIELDS <= fields.keys():
        raise _CorruptRecordError("missing field")
    if not re.fullmatch("[0-9]{1,18}", fields["content-length"]):
        raise _CorruptRecordError("wrong content length")
    block_end = header.end() + int(fields["content-length"])
    end = block_end + len(_RECORD_END)
    if data[block_end:end] != _RECORD_END:
        raise _CorruptRecordError(
            "truncated record" if end > len(data) else "wrong content length"
        )
    block = data[header.end() : block_end]
    if not _matches_digest(block, fields.get("warc-block-digest", "")):
        raise _CorruptRecordError("wrong block digest")
    return Record(start, end - start, fields, block)


def _matches_digest(block: bytes, expected_digest: str) -> bool:
    """Check a block against a base32 or hex digest. Missing digests and unknown algorithms pass."""
    algorithm, _, value = expected_digest.lower().partition(":")
    if algorithm not in _DIGEST_ALGORITHMS:
        return True
    digest = hashlib.new(algorithm, block).digest()
    base32 = base64.b32encode(digest).decode().lower()
    return value.rstrip("=") in (base32.rstrip("="), digest.hex())
