"""Tests for mixing sources according to target weights."""

from __future__ import annotations

from collections import Counter
from fractions import Fraction
from itertools import cycle

import pytest

from flawlake.llm import queries
from flawlake.llm.mixing import Budget, assign_cyclic_weights, mix_sources, plan_mix
from tests.llm.corpora import (
    CONFLICTING_COLUMN_NAMES,
    documents,
    split_words,
    with_conflicting_columns,
)
from tests.rows import assert_rows_equal, create_df, read_rows

WEIGHTS_SCHEMA = "source string, weight double"


def brute_force_targets(source_sizes: Counter) -> dict:
    weights = dict(
        zip(
            sorted(source_sizes, key=lambda source: (source is None, source)),
            cycle([3, 1, 2]),
        )
    )
    targets, remaining_budget = {}, Fraction(3, 2) * source_sizes.total()
    while weights:
        shares = {
            source: remaining_budget * weight / sum(weights.values())
            for source, weight in weights.items()
        }
        allocated = {
            source: 2 * source_sizes[source]
            for source in shares
            if shares[source] > 2 * source_sizes[source]
        } or shares
        targets, remaining_budget = {**targets, **allocated}, remaining_budget - sum(
            allocated.values()
        )
        weights = {
            source: weight
            for source, weight in weights.items()
            if source not in allocated
        }
    return targets


def test_each_source_is_within_half_a_document_of_target(spark, corpus_dir):
    rows = [
        (row["doc_id"], len(split_words(row["text"])), row["source"])
        for row in read_rows(corpus_dir, "documents")
    ]
    source_sizes = Counter()
    for _, size, source in rows:
        source_sizes[source] += size
    plan = queries.source_mix(spark, corpus_dir).collect()
    assert_rows_equal([(row.doc_id, row.size, row.source) for row in plan], rows)
    for source, target in brute_force_targets(source_sizes).items():
        source_rows = [row for row in plan if row.source == source]
        assert all(
            row.source_size == source_sizes[source]
            and row.target == pytest.approx(target)
            for row in source_rows
        )
        assert all(row.taken in (0, row.size, 2 * row.size) for row in source_rows)
        assert (
            abs(sum(row.taken for row in source_rows) - target)
            <= (max(row.size for row in source_rows) + 1) / 2
        )


def test_skewed_sources_meet_targets_exactly_and_smaller_mix_is_subset_of_larger(spark):
    docs_df = documents(
        spark,
        [(doc_id, "word", "hot" if doc_id % 4 else None) for doc_id in range(20_000)],
    )
    weights_df = create_df(spark, WEIGHTS_SCHEMA, [("hot", 1.0), (None, 1.0)])
    small_plan, large_plan = (
        plan_mix(docs_df, weights_df, Budget(fraction)).collect()
        for fraction in (0.3, 1.4)
    )
    for plan, expected in [
        (small_plan, {"hot": 3000, None: 3000}),
        (large_plan, {"hot": 18_000, None: 10_000}),
    ]:
        assert {
            source: sum(row.taken for row in plan if row.source == source)
            for source in expected
        } == expected
    assert Counter({row.doc_id: row.copies for row in small_plan}) <= Counter(
        {row.doc_id: row.copies for row in large_plan}
    )
    assert_rows_equal(
        plan_mix(docs_df.repartition(7), weights_df, Budget(0.3)), small_plan
    )


def test_emits_one_row_per_sampled_copy(spark):
    sampled_rows = [
        (None, "a b", "rare"),
        (1, "c", "rare"),
        (1, "c", "rare"),
        (2, None, "rare"),
    ]
    excluded_rows = [
        (3, "d e f", "unweighted"),
        (4, "g", "zero"),
        (5, "", "empty"),
        (6, "h", "null"),
    ]
    weights_df = create_df(
        spark,
        WEIGHTS_SCHEMA,
        [("rare", 1.0), ("rare", 2.0), ("zero", 0.0), ("empty", 9.0), ("null", None)],
    )
    mixed_df = mix_sources(
        with_conflicting_columns(documents(spark, [*sampled_rows, *excluded_rows])),
        weights_df,
        Budget(5, max_epochs=3),
    )
    assert_rows_equal(
        mixed_df, [(*row, *CONFLICTING_COLUMN_NAMES) for row in sampled_rows] * 3
    )


def test_assigns_weights_in_code_point_order_with_nulls_last(spark, many_pieces):
    sources = [
        *sorted(["", "Z", "Ａ", "\U0001f600", *(f"s{i}" for i in range(100))]),
        None,
    ]
    weights_df = assign_cyclic_weights(
        documents(spark, [(1, "", source) for source in sources * 2]), [3, 1, 2]
    )
    assert_rows_equal(weights_df, zip(sources, cycle([3, 1, 2])))
