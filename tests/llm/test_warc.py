"""Tests for writing WARC files and reading them by byte range. Records are synthetic, and some are intentionally corrupt."""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
from datetime import UTC, datetime
from random import Random

import pytest
from pyspark.sql import DataFrame

from flawlake.llm import queries
from flawlake.llm.warc import build_capture_index, read_warc, restore_pages, write_warc
from flawlake.llm.warc_records import Record, build_page_member, read_records
from tests.llm.corpora import PAGES_SCHEMA, generate_text, with_conflicting_columns
from tests.rows import assert_rows_equal, create_df, read_rows


def make_gzip_member(payload: bytes, level: int = 6) -> bytes:
    header = (
        f"WARC/1.0\r\nwarc-type:\r\n resource\r\nContent-Length: {len(payload)}\r\n\r\n"
    )
    return gzip.compress(header.encode() + payload + b"\r\n\r\n", level)


def read_in_ranges(archive: bytes, range_bytes: int) -> list[Record]:
    size = len(archive)
    ranges = [
        (start, min(start + range_bytes, size)) for start in range(0, size, range_bytes)
    ]
    return [
        record
        for start, end in ranges
        for record in read_records(io.BytesIO(archive), size, start, end)
    ]


def test_archives_pages_as_response_and_revisit_records(spark, corpus_dir):
    payloads = {
        page["page_id"]: (page["html"] or "").encode()
        for page in read_rows(corpus_dir, "pages")
    }
    response_id_by_payload = {
        payload: page_id for page_id, payload in sorted(payloads.items())
    }

    def build_expected_row(page_id: int, payload: bytes) -> tuple:
        type_and_ref = (
            ("response", None)
            if response_id_by_payload[payload] == page_id
            else ("revisit", response_id_by_payload[payload])
        )
        return (
            page_id,
            len(payload),
            base64.b32encode(hashlib.sha1(payload).digest()).decode(),
            *type_and_ref,
        )

    assert_rows_equal(
        queries.archived_pages(spark, corpus_dir).drop("url"),
        map(build_expected_row, payloads, payloads.values()),
    )


def test_file_split_across_tasks_yields_each_record_once(spark, tmp_path):
    warc_dir = str(tmp_path / "with space%20")
    pages = [
        (
            seed,
            f"http://a.test/{seed}",
            f"\r\n\r\nWARC/1.1 {generate_text(seed, seed**2)}",
        )
        for seed in range(80)
    ]
    assert (
        write_warc(
            create_df(spark, PAGES_SCHEMA, pages).coalesce(1),
            warc_dir,
            date=datetime(2030, 1, 2, tzinfo=UTC),
        )
        == 80
    )
    records_df = read_warc(spark, warc_dir, range_bytes=9000).select(
        "page_id", "url", "payload", "date"
    )
    assert_rows_equal(
        records_df,
        [
            (page_id, url, html.encode(), "2030-01-02T00:00:00Z")
            for page_id, url, html in pages
        ],
    )
    (warc_file,) = tmp_path.rglob("*.warc.gz")
    assert gzip.decompress(warc_file.read_bytes()).startswith(
        b"WARC/1.1\r\nWARC-Type: response\r\n"
    )


def test_reads_warc_files_with_hidden_or_special_character_names(spark, tmp_path):
    names = ["_a", ".b", "c:1", "d[1]*", "_crawl/e", "day=1/f"]
    for name in names:
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / f"{name}.warc.gz").write_bytes(make_gzip_member(name.encode()))
    (tmp_path / "empty.warc.gz").touch()
    (tmp_path / "unfinished.warc.gz.7.open").write_bytes(
        make_gzip_member(b"unfinished")
    )
    assert_rows_equal(
        read_warc(spark, str(tmp_path)).select("payload"),
        [(name.encode(),) for name in names],
    )


def test_round_trip_preserves_all_pages(spark, corpus_dir, tmp_path):
    write_warc(queries.read_table(spark, corpus_dir, "pages"), str(tmp_path))
    expected = [
        (page["page_id"], page["html"] or "") for page in read_rows(corpus_dir, "pages")
    ]
    assert_rows_equal(
        restore_pages(read_warc(spark, str(tmp_path))).drop("url"), expected
    )


def test_restores_revisits_once_when_response_is_duplicated_or_missing(spark, tmp_path):
    captures = [(2, b"a\xff", 2), (2, b"a\xff", 2), (1, b"a\xff", 2), (3, b"lost", 4)]
    members = [
        build_page_member(page_id, "x://a", *rest, "2030-01-02T00:00:00Z")
        for page_id, *rest in captures
    ]
    (tmp_path / "all.warc.gz").write_bytes(b"".join(members))
    expected = [
        *[(page_id, "x://a", "a\ufffd") for page_id in (1, 2, 2)],
        (3, "x://a", None),
    ]
    assert_rows_equal(restore_pages(read_warc(spark, str(tmp_path))), expected)


def test_handles_edge_case_rows_and_payloads_below_min_revisit_bytes(spark, tmp_path):
    pages = [(None, None, "long"), *[(5, "x://a\r\nB: c", "long")] * 2]
    pages += [(1, "", "s"), (2, "x://b", "s"), (3, "x://c", None)]
    write_warc(
        with_conflicting_columns(create_df(spark, PAGES_SCHEMA, pages)),
        str(tmp_path),
        min_revisit_bytes=2,
    )
    expected = [
        (None, 4, "revisit", 5, "about:blank"),
        *[(5, 4, "response", None, "x://a%0D%0AB:%20c")] * 2,
        (1, 1, "response", None, "about:blank"),
        (2, 1, "response", None, "x://b"),
        (3, 0, "response", None, "x://c"),
    ]
    assert_rows_equal(
        build_capture_index(read_warc(spark, str(tmp_path))).drop("payload_digest"),
        expected,
    )


def test_write_is_idempotent_on_task_retry(spark, tmp_path, monkeypatch):
    pages_df = create_df(
        spark, PAGES_SCHEMA, [(page_id, None, str(page_id)) for page_id in range(20)]
    )
    original_first = type(pages_df).first

    def run_twice(df: DataFrame):
        original_first(df)
        return original_first(df)

    monkeypatch.setattr(type(pages_df), "first", run_twice)
    write_warc(pages_df, str(tmp_path))
    assert_rows_equal(read_warc(spark, str(tmp_path)).select("page_id"), zip(range(20)))


@pytest.mark.parametrize("range_bytes", [1, 2, 7, 64, 10_000])
def test_records_are_independent_of_split_size(range_bytes):
    payloads = [
        b"",
        b"\x1f\x8b\x08" * 5,
        gzip.compress(b"not a record"),
        make_gzip_member(b"inner") * 3,
        b"last",
    ]
    records = read_in_ranges(
        b"".join(make_gzip_member(payload, level=0) for payload in payloads),
        range_bytes,
    )
    assert [record.payload for record in records] == payloads


def test_large_archive_nested_in_payload_is_not_parsed_as_records():
    nested_archive = b"".join(
        make_gzip_member(Random(seed).randbytes(3000)) for seed in range(100)
    )
    records = read_in_ranges(
        make_gzip_member(nested_archive, level=0) + make_gzip_member(b"last"), 20_000
    )
    assert [record.payload for record in records] == [nested_archive, b"last"]


@pytest.mark.parametrize("range_bytes", [1, 50, 10_000])
def test_reports_corruption_without_losing_valid_records(range_bytes):
    bad_checksum_member = make_gzip_member(b"lost")[:-8] + bytes(8)
    archive = (
        b"junk"
        + make_gzip_member(b"a")
        + make_gzip_member(b"b")
        + bad_checksum_member
        + make_gzip_member(b"c")
        + make_gzip_member(b"cut off")[:-5]
    )
    records = read_in_ranges(archive, range_bytes)
    expected = ["damaged", b"a", b"b", "damaged", b"c", "damaged"]
    assert [
        record.payload or record.headers["warc-type"] for record in records
    ] == expected
    assert sum(record.end - record.start for record in records) == len(archive)
