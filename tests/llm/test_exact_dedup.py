"""Tests for exact deduplication based on each document's chunk sequence."""

from __future__ import annotations

from pyspark.sql import functions as F

from flawlake.llm import queries
from flawlake.llm.exact_dedup import (
    MAX_CHUNK,
    split_into_chunks,
    find_duplicate_groups,
    drop_exact_duplicates,
)
from flawlake.llm.reference_sql import EXACT_DEDUP_SQL
from tests.llm.corpora import (
    CONFLICTING_COLUMN_NAMES,
    documents,
    generate_text,
    run_duckdb_query,
    with_conflicting_columns,
)
from tests.rows import assert_rows_equal, evaluate

EDGE_CASE_ID_ROWS = [
    (None, "a b"),
    (7, "a\tb"),
    (7, "a\tb"),
    (7, "other"),
    (8, "ab"),
    (None, "lone"),
    (None, "lone"),
    (9, None),
]


def test_duplicate_groups_match_reference_sql(spark, corpus_dir):
    assert_rows_equal(
        queries.exact_copies(spark, corpus_dir),
        run_duckdb_query(corpus_dir, "documents", EXACT_DEDUP_SQL),
    )


def test_fingerprint_collisions_do_not_merge_distinct_texts(
    spark, odd_corpus_dir, many_pieces
):
    groups_df = find_duplicate_groups(
        queries.read_table(spark, odd_corpus_dir, "documents"), fingerprint_bits=2
    )
    assert_rows_equal(
        groups_df, run_duckdb_query(odd_corpus_dir, "documents", EXACT_DEDUP_SQL)
    )


def test_keeps_texts_with_different_chunk_order_or_count(spark):
    first, second = "x" * 300 + ".", "y" * 300 + "."
    rows = list(enumerate([first + second, second + first, first + first, first]))
    assert_rows_equal(
        drop_exact_duplicates(documents(spark, rows)).drop("source"), rows
    )


def test_chunking_is_lossless_and_stable_after_insertion(spark):
    texts = [
        generate_text(1, 5000),
        "inserted " * 20 + generate_text(1, 5000),
        "\U0001f600" * 10_000,
        "a\n",
    ]
    chunked_texts = evaluate(spark, split_into_chunks(F.col("x")), texts)
    assert ["".join(chunks) for chunks in chunked_texts] == texts
    assert max(len(chunk) for chunks in chunked_texts for chunk in chunks) == MAX_CHUNK
    assert len(set(chunked_texts[0]) & set(chunked_texts[1])) > 0.8 * len(
        chunked_texts[0]
    )


def test_reports_null_and_duplicate_ids_per_row(spark):
    groups_df = find_duplicate_groups(
        with_conflicting_columns(documents(spark, EDGE_CASE_ID_ROWS))
    ).drop("text_sha256")
    duplicate_rows = [(7, 7, 4, True), (None, None, 2, True)] * 2
    assert_rows_equal(
        groups_df,
        [
            *duplicate_rows,
            (None, 7, 4, False),
            (8, 7, 4, False),
            (7, 7, 1, True),
            (9, 9, 1, True),
        ],
    )


def test_keeps_one_row_per_group_with_all_columns(spark):
    deduplicated_df = drop_exact_duplicates(
        with_conflicting_columns(documents(spark, EDGE_CASE_ID_ROWS))
    )
    expected = [(7, "a\tb"), (7, "other"), (None, "lone"), (9, None)]
    assert_rows_equal(
        deduplicated_df, [(*row, "web", *CONFLICTING_COLUMN_NAMES) for row in expected]
    )
