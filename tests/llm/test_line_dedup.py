"""Tests for line-level deduplication across documents."""

from __future__ import annotations

from collections import defaultdict
from random import Random

import pytest
from pyspark.sql import functions as F

from flawlake.llm import queries
from flawlake.llm.line_dedup import (
    LineDedupConfig,
    drop_duplicate_lines,
    build_keep_bitmaps,
    report_duplicate_lines,
)
from flawlake.llm.reference_sql import LINE_DEDUP_SQL
from tests.llm.corpora import (
    CONFLICTING_COLUMN_NAMES,
    documents,
    run_duckdb_query,
    with_conflicting_columns,
)
from tests.rows import assert_rows_equal


def brute_force(rows: list[tuple[int, str]], rule: LineDedupConfig) -> list[tuple]:
    occurrences_by_line = defaultdict(list)
    for doc_id, text in sorted(rows):
        for position, line in enumerate(text.split("\n")):
            occurrences_by_line[line.encode().strip().lower().decode()].append(
                (doc_id, position)
            )
    dropped = {
        occurrence
        for normalized_line, occurrences in occurrences_by_line.items()
        if len(normalized_line) >= rule.min_length
        and len(dict(occurrences)) >= rule.min_documents
        for occurrence in occurrences[rule.keep_first :]
    }
    report = []
    for doc_id, text in rows:
        lines = text.split("\n")
        retained_lines = [
            line
            for position, line in enumerate(lines)
            if (doc_id, position) not in dropped
        ]
        report.append(
            (
                doc_id,
                len(lines),
                len(lines) - len(retained_lines),
                "\n".join(retained_lines),
            )
        )
    return report


def test_digests_match_reference_sql(spark, corpus_dir):
    assert_rows_equal(
        queries.repeated_lines(spark, corpus_dir),
        run_duckdb_query(corpus_dir, "documents", LINE_DEDUP_SQL),
    )


@pytest.mark.parametrize(
    "rule",
    [
        LineDedupConfig(),
        LineDedupConfig(1, 0, keep_first=True),
        LineDedupConfig(8, 3, keep_first=True),
        LineDedupConfig(58),
    ],
)
def test_deduplicates_across_batch_and_partition_boundaries(spark, many_pieces, rule):
    rng = Random(6)

    def generate_line() -> str:
        return rng.choice(
            ["Hot line", " hot LINE\r", "", "éé", *[f"line {rng.randrange(200)}"] * 3]
        )

    rows = [
        (doc_id, "\n".join(generate_line() for _ in range(rng.randrange(150))))
        for doc_id in range(60)
    ]
    assert_rows_equal(
        report_duplicate_lines(documents(spark, rows), rule), brute_force(rows, rule)
    )


def test_bitmap_stores_only_64_bit_words_with_dropped_lines(spark):
    lines = [f"line {i}" for i in range(1000)]
    docs_df = documents(
        spark, [(1, "\n".join(lines)), (2, "line 0\nline 703"), (3, "other")]
    )
    bitmaps = {
        row.key.doc_id: row.keep_bitmap
        for row in build_keep_bitmaps(
            docs_df, LineDedupConfig(min_documents=2)
        ).collect()
    }
    assert bitmaps == {1: {0: ~1, 10: 2**63 - 1}, 2: {0: ~3}}


def test_counts_duplicate_rows_once_and_preserves_other_columns(spark):
    rows = [
        *[(1, "own\nshared")] * 3,
        (None, "shared\nmine"),
        (None, "shared"),
        (2, None),
    ]
    docs_df = with_conflicting_columns(documents(spark, rows)).withColumn(
        "n_chars", F.length("text")
    )
    cleaned_rows = [
        *[(1, "own", 3)] * 3,
        (None, "mine", 4),
        (None, "", 0),
        (2, None, None),
    ]
    expected = [
        (doc_id, text, "web", *CONFLICTING_COLUMN_NAMES, n_chars)
        for doc_id, text, n_chars in cleaned_rows
    ]
    assert_rows_equal(
        drop_duplicate_lines(docs_df, LineDedupConfig(min_documents=3)), expected
    )


def test_keep_first_retains_line_in_all_duplicates_of_first_document(
    spark, many_pieces
):
    report_df = report_duplicate_lines(
        documents(spark, [(1, "shared\nshared"), (2, "shared")] * 50),
        LineDedupConfig(2, keep_first=True),
    )
    assert_rows_equal(report_df, [(1, 2, 1, "shared"), (2, 1, 1, "")] * 50)
