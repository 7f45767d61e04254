"""End-to-end tests for the corpus pipeline."""

from __future__ import annotations

from collections import Counter
from hashlib import sha256

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from flawlake.llm.queries import read_table, resolve_tokenizer_path
from flawlake.sources.scratch import materialize
from tests.llm.corpora import documents, generate_text, with_conflicting_columns


def test_each_stage_removes_expected_documents(spark):
    clean_rows = [
        (doc_id, generate_text(doc_id, 100), ["a", None][doc_id % 2])
        for doc_id in range(20)
    ]
    low_quality_rows = [(30, None), (31, "too short"), (32, "again and " * 50)]
    exact_duplicates = [clean_rows[0], (40, clean_rows[1][1]), (None, clean_rows[2][1])]
    near_duplicates = [
        (50, clean_rows[3][1] + " and more"),
        (51, clean_rows[4][1].upper()),
    ]
    docs_df = with_conflicting_columns(
        documents(
            spark, [*clean_rows, *low_quality_rows, *exact_duplicates, *near_duplicates]
        )
    )
    input_dtypes = docs_df.dtypes
    id_counts_by_stage = []
    for _, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_dtypes
        docs_df = materialize(stage(spark, docs_df, "unused"), "stage")
        id_counts_by_stage.append(Counter(row.doc_id for row in docs_df.collect()))

    assert id_counts_by_stage[:3] == [
        Counter(row[0] for row in rows)
        for rows in (
            [*clean_rows, *exact_duplicates, *near_duplicates],
            [*clean_rows, *near_duplicates],
            clean_rows,
        )
    ]
    assert (
        id_counts_by_stage[3]
        == id_counts_by_stage[4]
        == {doc_id: 2 - doc_id % 2 for doc_id in range(20)}
    )
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path())
    for row in docs_df.collect():
        assert row.token_ids == tokenizer.encode(clean_rows[row.doc_id][1]).ids
        assert (
            row.decoded_sha256
            == sha256(tokenizer.decode(row.token_ids).encode()).hexdigest()
        )


@pytest.mark.parametrize(
    "corpus_dir", ["odd_corpus_dir", "empty_corpus_dir"], indirect=True
)
def test_pipeline_handles_edge_case_and_empty_tables(spark, corpus_dir):
    input_ids = {
        row.doc_id for row in read_table(spark, corpus_dir, "documents").collect()
    }
    tokenized_rows = (
        corpus_pipeline.run(spark, corpus_dir)
        .select("doc_id", "n_tokens", F.size("token_ids"))
        .collect()
    )
    assert bool(tokenized_rows) == bool(input_ids)
    assert all(
        doc_id in input_ids and n_tokens == size > 0
        for doc_id, n_tokens, size in tokenized_rows
    )
