"""Tests for per-document and cross-document quality rules."""

from __future__ import annotations

import re
from random import Random

import pytest

from flawlake.llm import queries
from flawlake.llm.quality_rules import apply_quality_rules, evaluate_quality
from flawlake.llm.reference_sql import QUALITY_VERDICTS_SQL
from tests.llm.corpora import (
    CONFLICTING_COLUMN_NAMES,
    documents,
    generate_text,
    run_duckdb_query,
    with_conflicting_columns,
)
from tests.llm.test_execution import install_pre_write_hook
from tests.rows import assert_rows_equal, get_physical_plan

FOOTER = generate_text(100, 30)


def test_quality_results_match_reference_sql(spark, corpus_dir):
    assert_rows_equal(
        queries.quality_verdicts(spark, corpus_dir),
        run_duckdb_query(corpus_dir, "documents", QUALITY_VERDICTS_SQL),
    )


def test_counts_words_in_overlapping_duplicate_ngrams_once(spark):
    rng = Random(8)
    word_lists = [
        rng.choices("ab" if size % 2 else "abcA", k=size) for size in range(150)
    ]

    def count_repeated_words(words: list[str]) -> int:
        ngrams = [words[start : start + 5] for start in range(len(words) - 4)]
        return len(
            {
                start + offset
                for start, ngram in enumerate(ngrams)
                if ngrams.count(ngram) > 1
                for offset in range(5)
            }
        )

    quality_df = evaluate_quality(
        documents(spark, enumerate(map(" ".join, word_lists)))
    )
    assert_rows_equal(
        quality_df.select("doc_id", "n_repeat_words"),
        enumerate(map(count_repeated_words, word_lists)),
    )


def test_thresholds_are_inclusive(spark):
    repeated_phrase = f"{generate_text(1, 5)} x {generate_text(1, 5)}"
    texts = [
        generate_text(1, 9),
        generate_text(2, 10),
        f"{repeated_phrase} {generate_text(3, 38)}",
        f"{repeated_phrase} {generate_text(3, 39)}",
    ]
    quality_df = evaluate_quality(documents(spark, enumerate(texts))).select(
        "doc_id", "base_failed", "kept"
    )
    assert_rows_equal(
        quality_df,
        [(0, True, False), (1, False, True), (2, True, False), (3, False, True)],
    )


def test_removes_boilerplate_per_host_and_drops_pages_left_too_short(
    spark, many_pieces
):
    footer_rows = [
        (
            seed,
            f"{generate_text(seed, 20)}\n{' ' * seed}{FOOTER.upper()}\n\nend {seed}",
            None,
        )
        for seed in range(8)
    ]
    other_host_rows = [(0, footer_rows[0][1], "other"), (20, FOOTER, "other")]
    short_row = (21, f"tiny\n{FOOTER}", None)
    docs_df = documents(
        spark, [*footer_rows, footer_rows[1], *other_host_rows, short_row, (22, None)]
    )
    filtered_df = apply_quality_rules(with_conflicting_columns(docs_df))
    cleaned_rows = [
        (seed, f"{generate_text(seed, 20)}\n\nend {seed}", None)
        for seed in [*range(8), 1]
    ]
    assert_rows_equal(
        filtered_df,
        [
            (*row, *CONFLICTING_COLUMN_NAMES)
            for row in [*cleaned_rows, *other_host_rows]
        ],
    )


def test_exact_duplicates_and_rare_lines_on_large_host_are_not_boilerplate(spark):
    duplicate_rows = [
        (doc_id, generate_text(1, 20), "web")
        for doc_id in [None, None, *range(300, 400)]
    ]
    unique_rows = [
        (seed, generate_text(seed, 20) + f"\n{FOOTER}" * (seed < 10), "web")
        for seed in range(2, 300)
        if seed != 100
    ]
    assert_rows_equal(
        apply_quality_rules(documents(spark, [*duplicate_rows, *unique_rows])),
        [*duplicate_rows, *unique_rows],
    )


def test_removes_lines_above_document_count_threshold_regardless_of_ratio(spark):
    footers = [f"\n{FOOTER}"] * 11 + [f"\n{generate_text(101, 30)}"] * 10 + [""] * 400
    bodies = [
        f"Every page starts with these words: {generate_text(1000 + i, 60)}"
        for i in range(len(footers))
    ]
    rows = [
        (doc_id, body + footer)
        for doc_id, (body, footer) in enumerate(zip(bodies, footers, strict=True))
    ]
    filtered_df = apply_quality_rules(
        documents(spark, [*rows, (999, f"tiny\n{FOOTER}")])
    )
    assert_rows_equal(
        filtered_df,
        [(doc_id, text.removesuffix(f"\n{FOOTER}"), "web") for doc_id, text in rows],
    )


@pytest.mark.parametrize("n_others", [20, 3000])
def test_whitespace_variants_and_near_duplicates_drop_only_lines_shared_with_unrelated_documents(
    spark, n_others
):
    def generate_variant(index: int) -> str:
        lines = [generate_text(seed, 40).split() for seed in (1, 2, 3)]
        lines[index % 3][index // 3 : index // 3 + index % 2] = [f"edit{index}"]
        return "\n".join(map(" ".join, lines))

    whitespace_variants = [
        f"{generate_text(4, 20)}{' ' * n_spaces}\n{generate_text(5, 20)}"
        for n_spaces in range(30)
    ]
    suffix_variants = [
        f"{generate_text(6, 40)}\n{generate_text(7, 40)}\n{generate_text(200 + i, 8)}"
        for i in range(30)
    ]
    bodies = [
        *map(generate_variant, range(120)),
        *whitespace_variants,
        *suffix_variants,
        *(generate_text(300 + i, 20) for i in range(11)),
    ]
    clean_texts = [generate_text(1000 + i, 20) for i in range(n_others)]
    filtered_df = apply_quality_rules(
        documents(
            spark, enumerate([*(f"{text}\n{FOOTER}" for text in bodies), *clean_texts])
        )
    )
    assert_rows_equal(
        filtered_df.select("doc_id", "text"), enumerate([*bodies, *clean_texts])
    )


@pytest.mark.parametrize("words", [20, 70])
def test_counts_duplicate_rows_ids_and_lines_once_per_text_and_host(
    spark, many_pieces, words
):
    def generate_pages(host: str | None, n_texts: int) -> list[tuple]:
        texts = [
            f"{generate_text(seed, words)}\nthe end\nThe  End"
            for seed in range(n_texts)
        ]
        return [
            (doc_id, text, host)
            for text in [*texts, None, ""]
            for doc_id in (None, 1, 1, 2)
        ]

    # These rows bring the null host to 119 distinct texts. At 120, six texts would not exceed the 5% threshold.
    clean_rows = [(seed, generate_text(seed, 20), None) for seed in range(200, 312)] * 2
    rows = [*generate_pages(None, 6), *generate_pages("", 5), *clean_rows]
    quality_df = evaluate_quality(documents(spark, rows)).select(
        "doc_id", "n_removed_lines", "kept"
    )
    expected = [
        (doc_id, 2 * (host is None and "end" in (text or "")), bool(text))
        for doc_id, text, host in rows
    ]
    assert_rows_equal(quality_df, expected)


def test_pre_aggregates_line_counts_before_shuffle(spark, odd_corpus_dir, monkeypatch):
    plans = []
    install_pre_write_hook(monkeypatch, lambda df: plans.append(get_physical_plan(df)))
    queries.quality_verdicts(spark, odd_corpus_dir)
    (line_partitioning,) = re.findall(
        r"hashpartitioning\(.*line_hash.*", "".join(plans)
    )
    assert "text_hash" not in line_partitioning
