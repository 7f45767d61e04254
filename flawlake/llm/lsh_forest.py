"""Executor-side code for shingling, MinHash signatures and neighbor search in an LSH forest.

Each tree sorts all documents by one slice of their signatures. Similar documents share a long prefix
of that slice and therefore sort close together (Bawa, Condie and Ganesan, 2005).
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash

# Each tree uses MAX_DEPTH two-byte MinHash values. Rows that match on the first MIN_DEPTH form a bucket.
MAX_DEPTH = 12
MIN_DEPTH = 4
LABEL_BYTES = 2 * MAX_DEPTH
PARITY_WORDS = 8

_LEAF_ROWS = 4
_BLOCK_SHINGLES = 512
# An odd multiplier that mixes bits well: 2^64 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def required_tree_count(similarity: float, miss_rate: float) -> int:
    """Return the tree count at which a pair of this similarity shares no bucket with probability <= ``miss_rate``."""
    return (
        1
        if similarity >= 1
        else math.ceil(math.log(miss_rate) / math.log1p(-(similarity**MIN_DEPTH)))
    )


def hash_shingles(text: bytes, shingle_words: int) -> np.ndarray:
    """Return sorted, distinct 64-bit shingle hashes. A non-blank text shorter than ``shingle_words`` is one shingle."""
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, text.lower().split()), np.uint64
    )
    width = min(shingle_words, len(word_hashes))
    if not width:
        return word_hashes
    hashes = np.zeros(len(word_hashes) - width + 1, np.uint64)
    for offset in range(width):
        hashes += word_hashes[offset : offset + len(hashes)]
        hashes *= _HASH_MULTIPLIER
        hashes ^= hashes >> np.uint64(32)
    hashes.sort()
    return hashes[np.concatenate(([True], hashes[1:] != hashes[:-1]))]


def sketch(
    batches: Iterable[pa.RecordBatch], shingle_words: int, trees: int
) -> Iterator[pa.RecordBatch]:
    """Map ``(key, text)`` to ``(key, node, n_shingles, signature)``. ``node`` is the shingle set's 128-bit digest."""
    permutations = np.random.default_rng(0).integers(
        2**32, size=trees * MAX_DEPTH, dtype=np.uint32
    ) | np.uint32(1)
    for batch in batches:
        nodes, sizes, signatures = [], [], []
        for text in batch["text"]:
            shingles = hash_shingles(text.as_py(), shingle_words)
            hashes32 = shingles.astype(np.uint32) | np.uint32(1)
            minhashes = np.full_like(permutations, 2**32 - 1)
            for start in range(0, len(hashes32), _BLOCK_SHINGLES):
                np.minimum(
                    minhashes,
                    (
                        hashes32[start : start + _BLOCK_SHINGLES, None] * permutations
                    ).min(axis=0),
                    out=minhashes,
                )
            nodes.append(xxhash.xxh3_128_digest(shingles.tobytes()))
            sizes.append(len(shingles))
            signatures.append((minhashes >> 1).astype(np.uint16).tobytes())
        yield pa.record_batch(
            {
                "key": batch["key"],
                "node": nodes,
                "n_shingles": sizes,
                "signature": signatures,
            }
        )


def full_sets(
    batches: Iterable[pa.RecordBatch], shingle_words: int
) -> Iterator[pa.RecordBatch]:
    """Map ``(node, crowded, text)`` to ``(node, crowded, shingles, parity)``.

    Each shingle flips one parity bit, so Hamming distance is a lower bound on the size of the symmetric difference.
    """
    n_bits = np.uint64(64 * PARITY_WORDS)
    for batch in batches:
        shingle_sets = [
            hash_shingles(text.as_py(), shingle_words) for text in batch["text"]
        ]
        parities = (
            np.bincount((shingles % n_bits).view(np.int64), minlength=n_bits) & 1
            for shingles in shingle_sets
        )
        yield pa.record_batch(
            {
                "node": batch["node"],
                "crowded": batch["crowded"],
                "shingles": [shingles.view(np.int64) for shingles in shingle_sets],
                "parity": [np.packbits(parity).view(np.int64) for parity in parities],
            }
        )


def neighbours(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Map sorted ``(tree, label, node)`` rows to candidate pairs ``(node, peer, depth, crowded)``.

    Each bucket is split by longer prefixes into leaves of a few rows, which are then paired. A bucket is
    ``crowded`` if similar rows may be separated: it had to be split, or may extend beyond the batch.
    Each crowded row is also paired with the neighbor sharing its longest prefix, or with itself if it has none.
    """
    for batch in batches:
        next_prefix_len = _adjacent_prefix_lengths(batch)
        row_indices = np.arange(len(next_prefix_len))
        prev_prefix_len = np.roll(next_prefix_len, 1)
        bucket = np.cumsum(prev_prefix_len < MIN_DEPTH)
        is_crowded = (
            (np.bincount(bucket)[bucket] > _LEAF_ROWS)
            | (bucket == bucket[0])
            | (bucket == bucket[-1])
        )

        # prefix_lens[k - 1] is the common prefix length of each row and the row k positions later.
        prefix_lens = np.minimum.accumulate(
            [np.roll(next_prefix_len, -offset) for offset in range(_LEAF_ROWS)]
        )
        overflow_depth = np.max(
            [np.roll(prefix_lens[-1], offset) for offset in range(_LEAF_ROWS + 1)],
            axis=0,
        )
        offsets, leaf_rows = np.nonzero(
            prefix_lens >= np.maximum(overflow_depth + 1, MIN_DEPTH)
        )

        max_prefix_len = np.maximum(next_prefix_len, prev_prefix_len)
        nearest_rows = row_indices + np.where(
            next_prefix_len >= prev_prefix_len, 1, -1
        ) * (max_prefix_len >= MIN_DEPTH)
        left_rows = np.concatenate([leaf_rows, row_indices[is_crowded]])
        yield pa.record_batch(
            {
                "node": batch["node"].take(left_rows),
                "peer": batch["node"].take(
                    np.concatenate([leaf_rows + offsets + 1, nearest_rows[is_crowded]])
                ),
                "depth": np.concatenate(
                    [prefix_lens[offsets, leaf_rows], max_prefix_len[is_crowded]]
                ).astype(np.int32),
                "crowded": is_crowded[left_rows],
            }
        )


def _adjacent_prefix_lengths(batch: pa.RecordBatch) -> np.ndarray:
    """Return each row's common prefix length with the next row, or 0 at the end of a tree or the batch."""
    labels = np.frombuffer(
        b"".join(batch["label"].to_numpy(zero_copy_only=False)), np.uint16
    ).reshape(-1, MAX_DEPTH)
    prefix_lens = np.logical_and.accumulate(labels[1:] == labels[:-1], axis=1).sum(
        axis=1
    )
    return np.append(prefix_lens * (np.diff(batch["tree"]) == 0), 0)
