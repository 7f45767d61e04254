"""Executor-side byte-pair encoding (BPE) that splits text at guaranteed token boundaries.

A merge only joins bytes that are adjacent in some token, so text can safely be split at any byte pair
that occurs in no token. The resulting fragments are deduplicated per batch and encoded independently
with vectorized NumPy operations, then their token IDs are concatenated.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from flawlake.llm.bpe_files import read_vocabulary
from flawlake.llm.bpe_pieces import LowercasePreTokenizer, ByteLevelPreTokenizer
from flawlake.llm.documents import run_starts

_NO_MERGE = np.iinfo(np.int64).max


@dataclass(frozen=True)
class Codec:
    """Byte-level BPE encoder and decoder, backed by about 2 MB of lookup tables."""

    tokens: pa.Array
    special_ids: dict[str, int]
    pieces: LowercasePreTokenizer | ByteLevelPreTokenizer
    longest_token: int
    # Token ID of each byte inside a pre-token (row 0) and at its end (row 1).
    byte_ids: np.ndarray
    # Whether two bytes are adjacent in any token.
    joinable: np.ndarray
    # Indexed by rank: each merge's input IDs packed into one integer, and its output ID.
    merge_pairs: pd.Index
    merge_results: np.ndarray

    @staticmethod
    def load(path: str) -> Codec:
        """Build the lookup tables from a file supported by ``read_vocabulary``."""
        vocabulary = read_vocabulary(path)
        id_to_bytes = vocabulary.decoded
        end_marker = ord(vocabulary.pieces.end)
        joinable = np.zeros((256, 256), bool)
        for pair in {
            pair for content in vocabulary.contents for pair in pairwise(content)
        }:
            joinable[pair] = True
        joinable[:, end_marker], joinable[end_marker, :] = True, False

        left, right, merged_ids = np.array(vocabulary.merges).T
        rank_by_id = np.full(max(id_to_bytes) + 1, -1)
        rank_by_id[merged_ids] = np.arange(len(merged_ids))
        if (
            np.maximum(rank_by_id[left], rank_by_id[right])
            >= np.arange(len(merged_ids))
        ).any():
            raise ValueError(f"{path} has a merge that comes before those of its parts")
        return Codec(
            tokens=pa.array(
                [id_to_bytes.get(token_id) for token_id in range(max(id_to_bytes) + 1)]
            ),
            special_ids=vocabulary.special_ids,
            pieces=vocabulary.pieces,
            longest_token=max(map(len, vocabulary.contents)),
            byte_ids=np.array(vocabulary.byte_ids),
            joinable=joinable,
            merge_pairs=pd.Index(left << 32 | right),
            merge_results=merged_ids,
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as a list of token IDs."""
        word_lists = self.pieces.words(texts, self.special_ids)
        words = word_lists.flatten().dictionary_encode()
        fragments = self.fragments(self.pieces.marked(words.dictionary))
        distinct = fragments.values.dictionary_encode()
        word_ids = _concatenate(
            self._merge(distinct.dictionary).take(distinct.indices), fragments.offsets
        )

        special_indices = pc.index_in(
            words.dictionary, pa.array(list(self.special_ids), pa.string())
        )
        special_ids = pa.array(
            [[token_id] for token_id in self.special_ids.values()], word_ids.type
        )
        lookup = pc.coalesce(
            pc.add(special_indices, len(word_ids)), pa.array(np.arange(len(word_ids)))
        )
        return _concatenate(
            pa.concat_arrays([word_ids, special_ids]).take(lookup.take(words.indices)),
            word_lists.offsets,
        )

    def decode(self, token_ids: pa.ListArray) -> pa.Array:
        """Decode each list of token IDs to text, skipping unknown and null IDs."""
        flat_ids = token_ids.flatten().fill_null(-1).to_numpy()
        is_known = (flat_ids >= 0) & (flat_ids < len(self.tokens))
        offsets = token_ids.offsets.to_numpy() - token_ids.offsets[0].as_py()
        offsets -= np.searchsorted(np.flatnonzero(~is_known), offsets).astype(
            offsets.dtype
        )
        return self.pieces.texts(
            pa.ListArray.from_arrays(offsets, self.tokens.take(flat_ids[is_known]))
        )

    def fragments(self, words: pa.Array) -> pa.ListArray:
        """Split words at every byte pair that occurs in no token. Words must already have pre-token end markers."""
        data, offsets = _bytes_and_offsets(words)
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = ~self.joinable[data[:-1], data[1:]]
        bounds = np.flatnonzero(is_boundary).astype(np.int32)
        values = pa.Array.from_buffers(
            pa.binary(),
            len(bounds) - 1,
            [None, pa.py_buffer(bounds), pa.py_buffer(data)],
        )
        return pa.ListArray.from_arrays(np.searchsorted(bounds, offsets), values)

    def _merge(self, fragments: pa.Array) -> pa.ListArray:
        """Return the token IDs of each fragment. Each pass applies every merge with the lowest rank in its window."""
        data, offsets = _bytes_and_offsets(fragments)
        is_marker = data == ord(self.pieces.end)
        ids = self.byte_ids[np.append(is_marker, False)[1:].view(np.uint8), data][
            ~is_marker
        ]
        fragment_idx = np.repeat(
            np.arange(len(fragments), dtype=np.int32), np.diff(offsets)
        )[~is_marker]
        finished = [(fragment_idx[:0], ids[:0])]
        while len(ids):
            is_first = run_starts(fragment_idx)
            starts = np.flatnonzero(is_first)
            ranks = np.append(
                self.merge_pairs.get_indexer(ids[:-1] << 32 | ids[1:]), -1
            )
            ranks[starts - 1] = -1
            ranks[ranks < 0] = _NO_MERGE
            can_merge = ranks != _NO_MERGE
            is_active = np.repeat(
                np.logical_or.reduceat(can_merge, starts),
                np.diff(starts, append=len(ids)),
            )
            finished.append((fragment_idx[~is_active], ids[~is_active]))
            is_local_min = can_merge & (
                ranks == _min_rank_in_window(ranks, is_first, self.longest_token)
            )
            positions = _drop_overlapping_pairs(np.flatnonzero(is_local_min), ranks)
            ids[positions], is_active[positions + 1] = (
                self.merge_results[ranks[positions]],
                False,
            )
            ids = ids[is_active]
            fragment_idx = fragment_idx[is_active]
        fragment_idx, ids = map(np.concatenate, zip(*finished, strict=True))
        ends = np.cumsum(np.bincount(fragment_idx, minlength=len(fragments)))
        return pa.ListArray.from_arrays(
            np.append(0, ends),
            ids[np.argsort(fragment_idx, kind="stable")].astype(np.int32),
        )


def _min_rank_in_window(
    ranks: np.ndarray, is_first: np.ndarray, radius: int
) -> np.ndarray:
    """Return the minimum rank in a window of at least ``radius`` pairs on both sides of each pair, within its fragment.

    A pair can only be broken up by a token built from a lower-ranked pair, and no token is longer than
    ``radius``. Merges across a long fragment can therefore run in one pass and still match merging in rank order.
    """
    is_block_start = is_first.copy()
    is_block_start[::radius] = True
    starts = np.flatnonzero(is_block_start)
    block_min = np.minimum.reduceat(ranks, starts)
    same_fragment = ~is_first[starts[1:]]
    window_min = block_min.copy()
    np.minimum(window_min[1:], block_min[:-1], out=window_min[1:], where=same_fragment)
    np.minimum(window_min[:-1], block_min[1:], out=window_min[:-1], where=same_fragment)
    return np.repeat(window_min, np.diff(starts, append=len(ranks)))


def _drop_overlapping_pairs(positions: np.ndarray, ranks: np.ndarray) -> np.ndarray:
    """Keep every other pair of an overlapping run (as in ``aaaa``) from the left; none if the leftmost is deferred."""
    run_start = np.maximum.accumulate(
        np.where(np.diff(positions, prepend=-2) > 1, positions, 0)
    )
    return positions[
        ((positions - run_start) % 2 == 0) & (ranks[run_start - 1] != ranks[run_start])
    ]


def _bytes_and_offsets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return zero-copy views of the data and offset buffers of a string or binary array, which must not be sliced."""
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int32, len(texts) + 1)
    return np.frombuffer(data or b"", np.uint8, offsets[-1]), offsets


def _concatenate(lists: pa.ListArray, offsets: pa.Array) -> pa.ListArray:
    """Concatenate the lists between consecutive offsets."""
    return pa.ListArray.from_arrays(lists.offsets.take(offsets), lists.values)
