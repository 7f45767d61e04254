"""Tests for applying keep/drop verdicts to documents without shuffling the text of unaffected rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from flawlake.llm.documents import (
    to_keyed_rows,
    deduplicate_by_verdict,
    split_by_bloom_filter,
)
from tests.llm.corpora import documents
from tests.rows import assert_rows_equal

DOCUMENT_ROWS = [(doc_id, f"text {doc_id}", "web") for doc_id in range(400)]


def test_bloom_filter_separates_candidates_from_unmatched_rows(spark):
    candidates_df, unmatched_df = split_by_bloom_filter(
        to_keyed_rows(documents(spark, DOCUMENT_ROWS)),
        to_keyed_rows(documents(spark, DOCUMENT_ROWS[:10])),
    )
    assert_rows_equal(candidates_df.select("row.*"), DOCUMENT_ROWS[:10])
    assert_rows_equal(unmatched_df.select("row.*"), DOCUMENT_ROWS[10:])


@pytest.mark.parametrize("screen_words", [1, 1 << 20])
def test_saturated_bloom_filter_does_not_change_results(
    spark, many_pieces, monkeypatch, screen_words
):
    monkeypatch.setattr("flawlake.llm.documents._SCREEN_WORDS", screen_words)
    df = documents(spark, DOCUMENT_ROWS + DOCUMENT_ROWS[190:210])
    counts_df = to_keyed_rows(df).groupBy("key").agg(F.count("*").alias("n_rows"))
    assert_rows_equal(
        deduplicate_by_verdict(
            df, counts_df.withColumn("kept", F.col("key.doc_id") < 200)
        ),
        DOCUMENT_ROWS[:200],
    )
