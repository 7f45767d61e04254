"""Read byte-level vocabularies from ``tokenizers`` JSON files and ``tiktoken`` rank files."""

from __future__ import annotations

import base64
import json
import math
from itertools import pairwise
from pathlib import Path
from typing import NamedTuple

from flawlake.llm.bpe_pieces import (
    LowercasePreTokenizer,
    ByteLevelPreTokenizer,
    select_pre_tokenizer,
)

# Bytes that tokenizer files map to their own code point; the rest map to code points starting at U+0100.
_PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))


class Vocabulary(NamedTuple):
    """A parsed BPE vocabulary, independent of its file format."""

    pieces: LowercasePreTokenizer | ByteLevelPreTokenizer
    special_ids: dict[str, int]
    # Raw bytes of each token, and the decoded output for each token ID.
    contents: list[bytes]
    decoded: dict[int, bytes]
    # Token ID of each byte inside a pre-token, and at its end.
    byte_ids: list[list[int]]
    # Merge rules in rank order, as (left ID, right ID, merged ID).
    merges: list[tuple[int, int, int]]


def read_vocabulary(path: str) -> Vocabulary:
    """Read a ``.tiktoken`` file or a tokenizer JSON file supported by ``bpe_pieces``. Other types are rejected."""
    return (
        _read_tiktoken_ranks(Path(path))
        if path.endswith(".tiktoken")
        else _read_tokenizer_json(Path(path))
    )


def _read_tokenizer_json(path: Path) -> Vocabulary:
    config = json.loads(path.read_text(encoding="utf-8"))
    model = config["model"]
    pre_tokenizer = select_pre_tokenizer(config)
    if not pre_tokenizer:
        raise ValueError(
            f"{path} is neither a plain byte-level BPE vocabulary nor a lower-case one with word ends"
        )
    suffix = model.get("end_of_word_suffix") or ""
    vocab = model["vocab"]
    special_ids = {token["content"]: token["id"] for token in config["added_tokens"]}
    extra_code_points = iter(range(0x100, 0x200))
    char_to_byte = {
        chr(byte if byte in _PRINTABLE_BYTES else next(extra_code_points)): byte
        for byte in range(256)
    }
    contents = {
        token: bytes(char_to_byte[char] for char in token.removesuffix(suffix))
        for token in vocab
    }
    id_to_bytes = {
        vocab[token]: pre_tokenizer.decoded_token(token, content)
        for token, content in contents.items()
    }
    return Vocabulary(
        pieces=pre_tokenizer,
        special_ids=special_ids,
        contents=list(contents.values()),
        decoded=id_to_bytes
        | {token_id: token.encode() for token, token_id in special_ids.items()},
        byte_ids=[[vocab[char + end] for char in char_to_byte] for end in ("", suffix)],
        merges=[
            (vocab[left], vocab[right], vocab[left + right])
            for left, right in model["merges"]
        ],
    )


def _read_tiktoken_ranks(path: Path) -> Vocabulary:
    """Read a rank file. It defines no split pattern or special tokens, so byte-level pre-tokenization is assumed."""
    ranks = {
        base64.b64decode(token): int(rank)
        for token, rank in map(bytes.split, path.read_bytes().splitlines())
    }
    merge_pairs = {
        token: _find_merge_pair(token, ranks)
        for token in sorted(ranks, key=ranks.get)
        if len(token) > 1
    }
    byte_ids = [ranks.get(bytes([byte])) for byte in range(256)]
    if None in byte_ids or any(len(parts) != 2 for parts in merge_pairs.values()):
        raise ValueError(f"{path} lacks a byte, or has a token that no merges lead to")
    return Vocabulary(
        pieces=ByteLevelPreTokenizer(),
        special_ids={},
        contents=list(ranks),
        decoded={rank: token for token, rank in ranks.items()},
        byte_ids=[byte_ids, byte_ids],
        merges=[
            (ranks[left], ranks[right], ranks[token])
            for token, (left, right) in merge_pairs.items()
        ],
    )


def _find_merge_pair(token: bytes, ranks: dict[bytes, int]) -> list[bytes]:
    """Run BPE on a token's bytes, stopping before the final merge. Only this pair can produce the token in any text."""
    parts = [bytes([byte]) for byte in token]
    while len(parts) > 2:
        rank, idx = min(
            (ranks.get(left + right, math.inf), idx)
            for idx, (left, right) in enumerate(pairwise(parts))
        )
        if rank == math.inf:
            break
        parts[idx : idx + 2] = [parts[idx] + parts[idx + 1]]
    return parts
