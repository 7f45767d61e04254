"""Tests for reading multi-record gzip members and chunked HTTP bodies. The pages are synthetic."""

from __future__ import annotations

import gzip
import io
import tracemalloc
from collections.abc import Iterator

import pytest

from flawlake.llm.warc_records import (
    DAMAGED,
    RESPONSE,
    Record,
    build_page_member,
    read_records,
)


def make_gzip_member(page_id: int, payload: bytes) -> bytes:
    return build_page_member(page_id, None, payload, page_id, "2025-01-01T00:00:00Z")


def read(archive: bytes) -> Iterator[Record]:
    return read_records(io.BytesIO(archive), len(archive), 0, len(archive))


def test_streams_single_member_file_with_bounded_memory():
    payload = str(list(range(8000))).encode()
    uncompressed = b"".join(
        gzip.decompress(make_gzip_member(page_id, payload)) for page_id in range(400)
    )
    archive = gzip.compress(uncompressed, 1)
    tracemalloc.start()
    try:
        actual = [
            (record.headers["page-id"], record.payload == payload, record.end)
            for record in read(archive)
        ]
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert actual == [(str(page_id), True, len(archive)) for page_id in range(400)]
    assert peak_bytes < len(uncompressed) / 10


# Each ending is intentionally corrupt.
@pytest.mark.parametrize(
    "ending",
    [
        b"junk",
        b"WARC/1.1\r\n",
        b"WARC/1.1\r\nWARC-Type: x\r\nContent-Length: -4\r\n\r\n\r\n\r\n",
    ],
)
def test_corruption_after_first_record_marks_entire_member_damaged(ending):
    archive = gzip.compress(
        gzip.decompress(make_gzip_member(1, b"a")) + ending
    ) + make_gzip_member(2, b"b")
    assert [record.headers["warc-type"] for record in read(archive)] == [
        DAMAGED,
        RESPONSE,
    ]


@pytest.mark.parametrize(
    ("header", "body", "payload"),
    [
        (
            b"Transfer-Encoding: chunked",
            b"1\r\na\r\nA;x=y\r\n0\r\n\r\n56789\r\n0\r\nA: b\r\n\r\n",
            b"a0\r\n\r\n56789",
        ),
        (b"transfer-encoding:CHUNKED", b"1\na\nff\ncut off", b"acut off"),
        (b"Transfer-Encoding: chunked", b"<p>joined already", b"<p>joined already"),
        (b"Transfer-Encoding: chunked", b"1\nis a number", b"1\nis a number"),
        (b"Transfer-Encoding: chunked", b"", b""),
        (
            b"X-Former-Transfer-Encoding: chunked",
            b"1\r\na\r\n0\r\n\r\n",
            b"1\r\na\r\n0\r\n\r\n",
        ),
    ],
)
def test_decodes_chunked_transfer_encoding(header, body, payload):
    block = b"HTTP/1.1 200 OK\r\n" + header + b"\r\nServer: x\r\n\r\n" + body
    assert (
        Record(
            0, 0, {"content-type": "application/http; msgtype=response"}, block
        ).payload
        == payload
    )
