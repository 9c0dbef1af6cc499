"""Streaming reader and writer for WARC 1.1 records. Payloads are chunked to avoid loading them fully into memory."""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterable, Iterator
from typing import BinaryIO, NamedTuple

_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_MAX_HEADER_BYTES = 1 << 20
_GZIP_WBITS = 16 + zlib.MAX_WBITS
_CONTROL_CHARS_PATTERN = re.compile(r"[\x00-\x1f\x7f]")


class Header(NamedTuple):
    """Metadata preceding a record's payload. `http_head` holds the status line and headers of an HTTP message."""

    record_id: str
    record_type: str
    date: str
    target_uri: str | None
    refers_to: str | None
    content_type: str | None
    http_head: bytes
    stored_bytes: int
    declared_digest: str | None


class Chunk(NamedTuple):
    """A payload chunk, with the cumulative payload size and base32 SHA-1 up to and including this chunk."""

    chunk_no: int
    data: bytes
    is_last: bool
    bytes_so_far: int
    digest_so_far: str


def _base32(hasher) -> str:
    return base64.b32encode(hasher.digest()).decode()


def write_record(
    stream: BinaryIO, header: Header, chunks: Iterable[bytes], compression_level: int
) -> None:
    """Write one record as a separate gzip member. Raise if the total chunk size differs from the declared size."""
    fields = {
        "WARC-Type": header.record_type,
        "WARC-Record-ID": f"<{header.record_id}>",
        "WARC-Date": header.date,
        "WARC-Target-URI": header.target_uri,
        "WARC-Refers-To": header.refers_to and f"<{header.refers_to}>",
        "WARC-Profile": (
            _IDENTICAL_PAYLOAD_PROFILE if header.record_type == "revisit" else None
        ),
        "WARC-Payload-Digest": header.declared_digest,
        "Content-Type": header.content_type,
        "Content-Length": str(len(header.http_head) + header.stored_bytes),
    }
    lines = (f"{name}: {value}" for name, value in fields.items() if value is not None)
    escaped_lines = (
        _CONTROL_CHARS_PATTERN.sub(lambda match: f"%{ord(match[0]):02X}", line)
        for line in lines
    )
    compressor = zlib.compressobj(compression_level, wbits=_GZIP_WBITS)
    payload_bytes = 0
    stream.write(
        compressor.compress(
            "\r\n".join(["WARC/1.1", *escaped_lines, "", ""]).encode()
            + header.http_head
        )
    )
    for chunk in chunks:
        payload_bytes += len(chunk)
        stream.write(compressor.compress(chunk))
    if payload_bytes != header.stored_bytes:
        raise ValueError(
            f"The chunks of {header.record_id} have {payload_bytes} bytes instead of {header.stored_bytes}"
        )
    stream.write(compressor.compress(b"\r\n\r\n") + compressor.flush())


def _read_header_lines(stream: BinaryIO, limit: int) -> list[bytes]:
    """Read lines up to and including the first blank line, consuming at most `limit` bytes."""
    lines = []
    while limit > 0 and (line := stream.readline(limit)):
        lines.append(line)
        limit -= len(line)
        if line in (b"\r\n", b"\n"):
            break
    return lines


def _read_header(stream: BinaryIO) -> Header | None:
    while (version := stream.readline(_MAX_HEADER_BYTES)).isspace():
        continue
    if not version:
        return None
    unfolded = re.sub(
        r"\r?\n[ \t]+",
        " ",
        b"".join(_read_header_lines(stream, _MAX_HEADER_BYTES)).decode(
            errors="replace"
        ),
    )
    fields = {
        name.lower(): value.strip()
        for name, _, value in (line.partition(":") for line in unfolded.split("\n"))
    }
    if (
        not version.startswith(b"WARC/")
        or not fields.get("content-length", "").isdigit()
    ):
        raise ValueError(
            f"Expected a WARC record with a length, and found {version[:40]!r}"
        )
    content_length = int(fields["content-length"])
    content_type = fields.get("content-type")
    is_http = (content_type or "").startswith("application/http")
    http_head = (
        b"".join(_read_header_lines(stream, min(content_length, _MAX_HEADER_BYTES)))
        if is_http
        else b""
    )
    return Header(
        record_id=fields.get("warc-record-id", "").strip("<>"),
        record_type=fields.get("warc-type"),
        date=fields.get("warc-date"),
        target_uri=fields.get("warc-target-uri"),
        refers_to=fields.get("warc-refers-to", "").strip("<>") or None,
        content_type=content_type,
        http_head=http_head,
        stored_bytes=content_length - len(http_head),
        declared_digest=fields.get("warc-payload-digest"),
    )


def read_records(stream: BinaryIO, chunk_bytes: int) -> Iterator[tuple[Header, Chunk]]:
    """Yield `(header, chunk)` pairs from an uncompressed stream. An empty payload yields one empty chunk."""
    while header := _read_header(stream):
        hasher = hashlib.sha1()
        for chunk_no, start in enumerate(
            range(0, max(header.stored_bytes, 1), chunk_bytes)
        ):
            end = min(start + chunk_bytes, header.stored_bytes)
            data = stream.read(end - start)
            if len(data) < end - start:
                raise ValueError(
                    f"The archive ends inside the record {header.record_id}"
                )
            hasher.update(data)
            yield header, Chunk(
                chunk_no, data, end == header.stored_bytes, end, _base32(hasher)
            )
