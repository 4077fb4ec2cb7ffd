"""Encode and parse WARC 1.1 records (ISO 28500), with one gzip member per record."""

from __future__ import annotations

import base64
import hashlib
import io
import re
import zlib
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from itertools import chain
from typing import BinaryIO

READ_BYTES = 16 << 10
CHUNK_BYTES = 1 << 20
MAX_HEADER_BYTES = 16 << 20
END_OF_HEADER = END_OF_RECORD = b"\r\n\r\n"
_GZIP_MAGIC = b"\x1f\x8b\x08"
_GZIP_WBITS = 16 + zlib.MAX_WBITS
_DIGEST_ALGORITHMS = ("md5", "sha1", "sha256", "sha512")


class CorruptRecordError(Exception):
    """Raised when a gzip member does not contain exactly one well-formed record with matching digests."""


@dataclass
class Record:
    """The record at `offset` in an archive. Field names are lowercase, and `error` is set if it is corrupt."""

    offset: int
    fields: dict[str, str] = field(default_factory=dict)
    http_fields: dict[str, str] = field(default_factory=dict)
    payload: bytes | None = None
    payload_bytes: int | None = None
    error: str | None = None


def format_sha1_digest(content: bytes) -> str:
    """Return the SHA-1 digest of `content` in the WARC header format, `sha1:<base32>`."""
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def encode_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Encode a record as one gzip member. Null fields are omitted and header control characters percent-encoded."""
    fields = {
        **fields,
        "WARC-Block-Digest": format_sha1_digest(block),
        "Content-Length": len(block),
    }
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    lines = [
        re.sub(r"[\x00-\x1f\x7f]", lambda match: f"%{ord(match[0]):02X}", line)
        for line in lines
    ]
    compressor = zlib.compressobj(wbits=_GZIP_WBITS)
    header = "\r\n".join(["WARC/1.1", *lines]).encode()
    return (
        compressor.compress(header + END_OF_HEADER + block + END_OF_RECORD)
        + compressor.flush()
    )


class _GzipMemberReader(io.RawIOBase):
    """A readable stream that lazily decompresses a single gzip member."""

    def __init__(self, stream: BinaryIO, pending: bytes):
        self._stream = stream
        self._inflater = zlib.decompressobj(_GZIP_WBITS)
        self.pending = pending

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        inflater, decompressed = self._inflater, b""
        while not decompressed and not inflater.eof:
            compressed = self.pending or self._stream.read(READ_BYTES)
            decompressed = inflater.decompress(compressed, len(buffer))
            if not compressed and not decompressed:
                raise CorruptRecordError("the archive ends inside a gzip member")
            self.pending = (
                inflater.unused_data if inflater.eof else inflater.unconsumed_tail
            )
        buffer[: len(decompressed)] = decompressed
        return len(decompressed)


def _parse_fields(header: bytes) -> dict[str, str]:
    lines = re.sub(r"\r\n[ \t]+", " ", header.decode(errors="replace")).split("\r\n")[
        1:
    ]
    return {
        name.lower(): value.strip(" \t")
        for name, colon, value in (line.partition(":") for line in lines)
        if colon
    }


def _read_header(member: BinaryIO) -> dict[str, str]:
    header = bytearray(member.read(5))
    if header != b"WARC/":
        raise CorruptRecordError("the member is not a WARC record")
    while not header.endswith(END_OF_HEADER):
        if not (line := member.readline(MAX_HEADER_BYTES - len(header))):
            raise CorruptRecordError("the header does not end")
        header += line
    return _parse_fields(header)


def parse_int_field(value: str | None) -> int | None:
    """Parse a field as a signed 64-bit integer, returning None if it is missing, invalid or out of range."""
    return (
        int(value)
        if re.fullmatch(r"-?[0-9]{1,19}", value or "")
        and -(2**63) <= int(value) < 2**63
        else None
    )


def _iter_block_chunks(member: BinaryIO, length: int | None) -> Iterator[bytes]:
    """Reading in parts means that a false Content-Length cannot claim memory for bytes that are not there."""
    if length is None or length < 0:
        raise CorruptRecordError("Content-Length is missing or not a size")
    while chunk := member.read(min(length, CHUNK_BYTES)):
        length -= len(chunk)
        yield chunk
    if member.read(len(END_OF_RECORD) + 1) != END_OF_RECORD:
        raise CorruptRecordError("the record does not end where Content-Length says")


def _verify_digest(
    record: Record, field_name: str, chunks: Iterator[bytes]
) -> Iterator[bytes]:
    """Yield `chunks` unchanged, then verify their digest against `field_name` if its algorithm is supported."""
    algorithm, _, expected = record.fields.get(field_name, "").lower().partition(":")
    if (algorithm := algorithm.replace("-", "")) not in _DIGEST_ALGORITHMS:
        yield from chunks
        return
    digest = hashlib.new(algorithm)
    for chunk in chunks:
        digest.update(chunk)
        yield chunk
    if expected.rstrip("=") not in (
        base64.b32encode(digest.digest()).decode().lower().rstrip("="),
        digest.hexdigest(),
    ):
        raise CorruptRecordError(f"{field_name} does not match")


def _consume_http_header(record: Record, chunks: Iterator[bytes]) -> Iterator[bytes]:
    header, separator, remainder = next(chunks, b"").partition(END_OF_HEADER)
    if len(header) == CHUNK_BYTES and not separator:
        raise CorruptRecordError("the HTTP header does not end")
    record.http_fields = _parse_fields(header)
    return chain([remainder], chunks)


def _populate_record(record: Record, member: BinaryIO, keep_payload: bool) -> None:
    fields = record.fields = _read_header(member)
    is_revisit = fields.get("warc-type") == "revisit"
    chunks = _verify_digest(
        record,
        "warc-block-digest",
        _iter_block_chunks(member, parse_int_field(fields.get("content-length"))),
    )
    if fields.get("content-type", "").startswith("application/http"):
        chunks = _consume_http_header(record, chunks)
    if not is_revisit and "warc-truncated" not in fields:
        chunks = _verify_digest(record, "warc-payload-digest", chunks)
    payload = b"".join(chunks) if keep_payload else None
    size = len(payload) if keep_payload else sum(map(len, chunks))
    if is_revisit:
        record.payload_bytes = parse_int_field(record.http_fields.get("content-length"))
    else:
        record.payload, record.payload_bytes = payload, size


def _seek_member(stream: BinaryIO, start: int) -> bytes:
    """Scan from `start` for the next gzip magic number and return the bytes already read from that point on."""
    stream.seek(start)
    buffer = b""
    while chunk := stream.read(READ_BYTES):
        buffer = buffer[1 - len(_GZIP_MAGIC) :] + chunk
        if (magic_offset := buffer.find(_GZIP_MAGIC)) >= 0:
            return buffer[magic_offset:]
    return b""


def read_records(stream: BinaryIO, keep_payloads: bool = True) -> Iterator[Record]:
    """Yield an archive's records in order, holding one in memory at a time. Reading resumes after a corrupt record.

    If `keep_payloads` is false, records of any size are verified and measured using a few megabytes of memory.
    """
    pending = b""
    while pending := pending or stream.read(READ_BYTES):
        record = Record(stream.tell() - len(pending))
        member = _GzipMemberReader(stream, pending)
        try:
            _populate_record(record, io.BufferedReader(member), keep_payloads)
            pending = member.pending
        except (CorruptRecordError, zlib.error) as exc:
            record.error, pending = str(exc), _seek_member(stream, record.offset + 1)
        yield record
