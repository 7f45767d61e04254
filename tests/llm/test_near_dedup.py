"""Tests for near-duplicate detection, validated against a brute-force all-pairs comparison."""

from __future__ import annotations

from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from flawlake.llm import crowded_sets, lsh_forest, near_dedup, queries
from flawlake.llm.near_dedup import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from tests.llm.corpora import (
    CONFLICTING_COLUMN_NAMES,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.rows import assert_rows_equal, read_rows


def brute_force(
    rows: list[tuple[int, str | None]], similarity: SimilarityConfig
) -> list[tuple]:
    shingle_sets = {}
    shingle_size = similarity.shingle_words
    for doc_id, text in rows:
        words = (text or "").encode().lower().split()
        starts = range(max(len(words) - shingle_size, 0) + 1)
        shingle_sets[doc_id] = {
            b" ".join(words[start : start + shingle_size]) for start in starts if words
        }
    groups = {doc_id: {doc_id} for doc_id in shingle_sets}
    for (left_id, left_set), (right_id, right_set) in combinations(
        shingle_sets.items(), 2
    ):
        if (
            left_set
            and groups[left_id] is not groups[right_id]
            and 2 * min(len(left_set), len(right_set))
            >= max(len(left_set), len(right_set))
        ):
            intersection_size = len(left_set & right_set)
            if 100 * intersection_size >= similarity.percent * (
                len(left_set) + len(right_set) - intersection_size
            ):
                merged_group = groups[left_id] | groups[right_id]
                groups.update(dict.fromkeys(merged_group, merged_group))
    return [
        (doc_id, len(shingle_sets[doc_id]), min(group), doc_id == min(group))
        for doc_id, group in groups.items()
    ]


def generate_near_duplicates(count: int, edit_counts: range) -> list[str]:
    """Generate variants of one text with a few words deleted or replaced. Variants often share the same edits."""
    rng, texts = Random(7), []
    for _ in range(count):
        words = generate_text(0, 120).split()
        for _ in range(rng.choice(edit_counts)):
            words[5 * rng.randrange(24)] = rng.choice(["", "the"])
        texts.append(" ".join(words))
    return texts


def test_groups_match_brute_force(spark, corpus_dir):
    rows = [(row["doc_id"], row["text"]) for row in read_rows(corpus_dir, "documents")]
    assert_rows_equal(
        queries.near_copies(spark, corpus_dir),
        brute_force(rows, SimilarityConfig(3, 85)),
    )


@pytest.mark.parametrize(
    ("similarity", "edits"),
    [(SimilarityConfig(3, 85), range(1, 10)), (SimilarityConfig(5, 80), range(4, 7))],
)
def test_no_false_negatives_in_dense_cluster_near_threshold(
    spark, monkeypatch, similarity, edits
):
    monkeypatch.setattr(crowded_sets, "_BLOCK_MEMBERS", 20)
    rows = list(enumerate(generate_near_duplicates(700, edits)))
    expected = brute_force(rows, similarity)
    assert 20 < sum(is_retained for *_, is_retained in expected) < 600
    assert_rows_equal(
        find_near_duplicate_groups(documents(spark, rows), similarity), expected
    )


def test_groups_transitive_matches_and_pairs_at_threshold(spark, many_pieces):
    words = generate_text(1, 700).split()
    overlapping_texts = [
        " ".join(words[start : start + 100]) for start in range(0, 600, 10)
    ]
    at_threshold = [
        generate_text(seed, size) for seed in range(2, 30) for size in (104, 84)
    ]
    below_threshold = [
        generate_text(seed, size) for seed in range(30, 40) for size in (104, 83)
    ]
    rows = list(enumerate([*overlapping_texts, *at_threshold, *below_threshold]))
    actual = find_near_duplicate_groups(documents(spark, rows)).collect()
    assert_rows_equal(actual, brute_force(rows, SimilarityConfig()))
    assert sum(row.kept for row in actual) == 1 + 28 + 20


def test_candidate_pairs_are_bounded_for_large_groups_and_shared_passages(
    spark, monkeypatch
):
    pair_counts = []
    original_confirm = near_dedup._confirm
    monkeypatch.setattr(
        near_dedup,
        "_confirm",
        lambda pairs_df, *args: pair_counts.append(pairs_df.distinct().count())
        or original_confirm(pairs_df, *args),
    )
    near_duplicates = [
        f"{generate_text(1, 100)} {generate_text(seed, 2)}" for seed in range(1500)
    ]
    shared_prefix_texts = [
        f"{generate_text(2, 75)} {generate_text(seed, 25)}" for seed in range(10, 1510)
    ]
    assert (
        drop_near_duplicates(
            documents(spark, enumerate([*near_duplicates, *shared_prefix_texts]))
        ).count()
        == 1 + 1500
    )
    assert sum(pair_counts) < 5 * 3000


def test_handles_null_ids_duplicate_ids_and_empty_texts(spark):
    rows = [
        (None, "A b"),
        (3, "a B"),
        (3, "a B"),
        (3, "other"),
        (None, "lone"),
        (4, None),
        (5, ""),
        (5, ""),
    ]
    docs_df = with_conflicting_columns(documents(spark, rows))
    expected = [(None, 1, 3, False), *[(3, 1, 3, True)] * 3, (None, 1, None, True)]
    expected += [(4, 0, 4, True), *[(5, 0, 5, True)] * 2]
    assert_rows_equal(find_near_duplicate_groups(docs_df), expected)
    assert_rows_equal(
        drop_near_duplicates(docs_df),
        [(*row, "web", *CONFLICTING_COLUMN_NAMES) for row in set(rows[1:])],
    )


def test_lsh_forest_splits_only_dense_buckets():
    prefixes = [
        [0],
        [1, 1, 1, 1, 1],
        [1, 1, 1, 1, 2],
        *([2, 2, 2, 2, branch] for branch in (1, 1, 1, 2, 2, 2)),
        [3],
    ]
    labels = [
        np.uint16([*prefix, *[node] * 20][: lsh_forest.MAX_DEPTH])
        for node, prefix in enumerate(prefixes)
    ]
    batch = pa.record_batch(
        {
            "tree": [0] * 10,
            "label": [label.tobytes() for label in labels],
            "node": range(10),
        }
    )
    (result_batch,) = lsh_forest.neighbours([batch])
    pairs = {
        (row["node"], row["peer"], row["crowded"])
        for row in result_batch.to_pylist()
        if row["node"] < row["peer"]
    }
    leaf_pairs = {
        (*pair, True)
        for leaf in ([3, 4, 5], [6, 7, 8])
        for pair in combinations(leaf, 2)
    }
    assert pairs == {(1, 2, False), *leaf_pairs}


def test_signature_collision_rate_reflects_jaccard_similarity():
    texts = [
        generate_text(seed, size).encode() for seed in range(500) for size in (100, 80)
    ]
    (result_batch,) = lsh_forest.sketch(
        [pa.record_batch({"key": range(1000), "text": texts})],
        shingle_words=1,
        trees=20,
    )
    labels = np.frombuffer(
        b"".join(result_batch["signature"].to_pylist()), np.uint16
    ).reshape(500, 2, 20, -1)
    in_same_bucket = (labels[:, 0] == labels[:, 1])[..., : lsh_forest.MIN_DEPTH].all(
        axis=2
    )
    assert in_same_bucket.mean() == pytest.approx(0.8**lsh_forest.MIN_DEPTH, abs=0.02)
    assert in_same_bucket.any(axis=1).all()
