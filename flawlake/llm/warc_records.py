"""Executor-side reading and writing of WARC 1.1 files with one gzip member per record (ISO 28500)."""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator, Mapping
from itertools import chain, islice
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

RESPONSE = "response"
REVISIT = "revisit"
DAMAGED = "damaged"

_GZIP_MAGIC = b"\x1f\x8b\x08"
_GZIP_FORMAT = 31
_COMPRESSION_LEVEL = 4
_READ_BYTES = 16 * 1024
# Maximum size of an uncompressed deflate block. An archive nested in a payload is interrupted within this many bytes.
_STORED_BLOCK_BYTES = 65_535

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_VERSION = b"WARC/"
_BLANK_LINE = b"\r\n\r\n"
_CHUNKED = re.compile(
    rb"^transfer-encoding:[ \t]*chunked[ \t\r]*$", re.IGNORECASE | re.MULTILINE
)
_CHUNK_START = re.compile(rb"(?:\A|\r?\n)([0-9A-Fa-f]{1,15})[ \t]*(?:;[^\n]*|\r)?\n")


class Record(NamedTuple):
    """A WARC record with the start and end file offsets of its gzip member. Header names are lowercase."""

    start: int
    end: int
    headers: Mapping[str, str]
    block: bytes

    @property
    def payload(self) -> bytes:
        """The content block with any HTTP headers removed and chunked transfer encoding decoded."""
        if not self.headers.get("content-type", "").startswith("application/http"):
            return self.block
        http_headers, body = [*re.split(rb"\r?\n\r?\n", self.block, maxsplit=1), b""][
            :2
        ]
        return _decode_chunked_body(body) if _CHUNKED.search(http_headers) else body


def compute_digest(payload: bytes) -> str:
    """Return the Base32-encoded SHA-1 digest, as used in WARC files."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def build_page_member(
    page_id: int | None,
    url: str | None,
    payload: bytes,
    response_id: int | None,
    date: str,
) -> bytes:
    """Serialize a page as a gzip member: a response if ``response_id`` is its own ID, otherwise a revisit of that page."""
    digest = compute_digest(payload)
    is_response = response_id == page_id
    http_headers = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    block = http_headers.encode() + (payload if is_response else b"")
    headers = {
        "WARC-Type": RESPONSE if is_response else REVISIT,
        "WARC-Record-ID": _record_id(page_id, digest),
        "WARC-Date": date,
        "WARC-Target-URI": re.sub(
            r"[\x00-\x20\x7f]", lambda match: quote(match[0]), url or "about:blank"
        ),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "WARC-Profile": None if is_response else _REVISIT_PROFILE,
        "WARC-Refers-To": None if is_response else _record_id(response_id, digest),
        "Page-ID": page_id,
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": len(block),
    }
    header_text = "\r\n".join(
        [
            "WARC/1.1",
            *(
                f"{name}: {value}"
                for name, value in headers.items()
                if value is not None
            ),
        ]
    )
    return zlib.compress(
        header_text.encode() + _BLANK_LINE + block + _BLANK_LINE,
        _COMPRESSION_LEVEL,
        _GZIP_FORMAT,
    )


def read_records(
    file: BinaryIO, file_size: int, start: int, end: int
) -> Iterator[Record]:
    """Yield the records assigned to a byte range. Each corrupt region is yielded as one ``damaged`` record.

    Reading runs from the first verified record boundary in the range to the first one after it. Adjacent
    ranges use the same check, so every byte is covered exactly once, regardless of how the file is split.
    """
    position = _find_first_member_offset(file, file_size, start, end) if start else 0
    stop = (
        _find_first_member_offset(file, file_size, end, file_size)
        if position < end
        else position
    )
    while position < stop:
        records = _read_member(file, position)
        if not (first_record := next(records, None)):
            valid_offsets = (
                offset
                for offset in _find_magic_offsets(file, position + 1, stop)
                if next(_read_member(file, offset), None)
            )
            first_record = Record(
                position, next(valid_offsets, stop), {"warc-type": DAMAGED}, b""
            )
        yield from chain([first_record], records)
        position = first_record.end


def _decode_chunked_body(body: bytes) -> bytes:
    """Decode a chunked HTTP body. Return other bodies unchanged, since some crawlers dechunk but keep the header."""
    chunks, position = [], 0
    while position < len(body):
        if not (chunk_header := _CHUNK_START.match(body, position)):
            return body
        if not (chunk_size := int(chunk_header[1], 16)):
            break
        position = chunk_header.end() + chunk_size
        chunks.append(body[chunk_header.end() : position])
    return b"".join(chunks)


def _record_id(page_id: int | None, digest: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_OID, f'{page_id} {digest}').urn}>"


def _find_first_member_offset(
    file: BinaryIO, file_size: int, start: int, end: int
) -> int:
    """Return the first verified gzip member offset in a range, or ``end`` if there is none.

    To rule out archives nested in a payload, valid members must continue from that offset to the end of
    the file or for more than ``_STORED_BLOCK_BYTES``.
    """
    for candidate in _find_magic_offsets(file, start, end):
        position = candidate
        while record := next(_read_member(file, position), None):
            position = record.end
            if position == file_size or position - candidate > _STORED_BLOCK_BYTES:
                return candidate
    return end


def _find_magic_offsets(file: BinaryIO, start: int, end: int) -> Iterator[int]:
    """Yield each offset in a range where the gzip magic bytes start."""
    for offset in range(start, end, _READ_BYTES):
        file.seek(offset)
        buffer = file.read(min(_READ_BYTES, end - offset) + len(_GZIP_MAGIC) - 1)
        yield from (
            offset + match.start() for match in re.finditer(_GZIP_MAGIC, buffer)
        )


def _read_member(file: BinaryIO, start: int) -> Iterator[Record]:
    """Yield the records of the gzip member at ``start``, or nothing if its checksum or any header is invalid.

    Some writers compress a whole file as one member. Such a member is decompressed twice rather than held in memory.
    """
    reader = _MemberReader(file, start)
    try:
        records = reader.records()
        first_record = next(records, None)
        remaining_count = sum(1 for _ in records)
    except (zlib.error, ValueError):
        return
    if first_record:
        remaining_records = (
            islice(_MemberReader(file, start).records(), 1, None)
            if remaining_count
            else ()
        )
        yield from (
            Record(start, reader.end, *record)
            for record in chain([first_record], remaining_records)
        )


class _MemberReader:
    """Decompresses a gzip member one record at a time. ``end`` is the file offset reached so far."""

    def __init__(self, file: BinaryIO, start: int) -> None:
        self._file, self.end = file, start
        self._inflater = zlib.decompressobj(_GZIP_FORMAT)
        self._content = bytearray()

    def records(self) -> Iterator[tuple[dict[str, str], bytes]]:
        """Yield each record's headers and content block. Raise ``ValueError`` or ``zlib.error`` on malformed input."""
        while self._content or self._inflate():
            headers = self._headers()
            block = self._take(int(headers.get("content-length", "")))
            if (
                "warc-type" not in headers
                or self._take(len(_BLANK_LINE)) != _BLANK_LINE
            ):
                raise ValueError("Not a WARC record")
            yield headers, block

    def _headers(self) -> dict[str, str]:
        if self._take(len(_VERSION)) != _VERSION:
            raise ValueError("Not a WARC record")
        while _BLANK_LINE not in self._content and self._inflate():
            pass
        header_text = self._take(
            self._content.index(_BLANK_LINE) + len(_BLANK_LINE)
        ).decode(errors="replace")
        fields = (
            line.partition(":")
            for line in re.sub(r"\r\n[ \t]+", " ", header_text).split("\r\n")[1:]
            if line
        )
        return {name.lower(): value.strip(" \t") for name, _, value in fields}

    def _take(self, size: int) -> bytes:
        while len(self._content) < size and self._inflate():
            pass
        if not 0 <= size <= len(self._content):
            raise ValueError("The member ends within a record")
        data = bytes(self._content[:size])
        del self._content[:size]
        return data

    def _inflate(self) -> bool:
        """Decompress more data into the buffer. Return ``False`` at the end of the member."""
        while not self._inflater.eof:
            self._file.seek(self.end)
            if not (compressed := self._file.read(_READ_BYTES)):
                raise ValueError("The file ends within a member")
            decompressed = self._inflater.decompress(compressed)
            self.end += len(compressed) - len(self._inflater.unused_data)
            if decompressed:
                self._content += decompressed
                return True
        return False
