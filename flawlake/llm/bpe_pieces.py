"""The two supported pre-tokenizers. Each splits text into pre-tokens, which no token crosses, and detokenizes.

Both first split text into *words*, which never share a pre-token, so each distinct word is processed once per batch.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
import regex
from tokenizers import Regex, normalizers, pre_tokenizers

# Normalizer config that identifies a tokenizer that lowercases text and drops whitespace.
_LOWERCASE_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
# Default split pattern of the ``ByteLevel`` pre-tokenizer, used when the file defines no pattern of its own.
_BYTE_LEVEL_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
# The Latin blocks behave the same across Unicode versions and regex engines, and NFC leaves them unchanged.
_NON_LATIN_PATTERN = r"[^\x{0}-\x{24F}]"


@dataclass(frozen=True)
class LowercasePreTokenizer:
    """Pre-tokenizer for vocabularies that lowercase text, drop whitespace and use an end-of-word suffix."""

    pattern: str
    # Whitespace is never encoded, so a space is safe to use as the end marker.
    end = b" "

    def words(self, texts: pa.Array, special_tokens: Iterable[str]) -> pa.ListArray:
        """Split texts on ASCII whitespace, isolating special tokens as separate words."""
        for token in special_tokens:
            texts = pc.replace_substring(texts, token, f" {token} ")
        return pc.ascii_split_whitespace(texts)

    def marked(self, words: pa.Array) -> pa.Array:
        """Normalize each word and append the ``end`` marker to every pre-token matched by the pattern."""
        has_non_latin = pc.match_substring_regex(words, _NON_LATIN_PATTERN)
        lines = pc.binary_join_element_wise(
            pc.if_else(has_non_latin, "", words), "", "\n"
        )
        joined = pc.binary_join(pa.ListArray.from_arrays([0, len(lines)], lines), "")[
            0
        ].as_py()
        latin_matches = regex.findall(f"{self.pattern}|\n", joined.lower())
        marked_latin = pc.split_pattern(
            pa.array([" ".join([*latin_matches, ""])]), "\n "
        ).values[:-1]

        # All other scripts require the exact Unicode tables used by the ``tokenizers`` library.
        normalizer = normalizers.Sequence([normalizers.NFC(), normalizers.Lowercase()])
        splitter = pre_tokenizers.Split(Regex(self.pattern), "removed", invert=True)
        marked_non_latin = [
            "".join(
                f"{piece} "
                for piece, _ in splitter.pre_tokenize_str(
                    normalizer.normalize_str(word)
                )
            )
            for word in words.filter(has_non_latin).to_pylist()
        ]
        return pc.replace_with_mask(
            marked_latin, has_non_latin, pa.array(marked_non_latin, pa.string())
        )

    def decoded_token(self, token: str, content: bytes) -> bytes:
        """Return the token as written in the vocabulary, since these files define no decoder."""
        return token.encode()

    def texts(self, tokens: pa.ListArray) -> pa.Array:
        """Join each list of tokens with spaces."""
        return pc.binary_join(tokens, b" ").view(pa.string())


@dataclass(frozen=True)
class ByteLevelPreTokenizer:
    """Pre-tokenizer for vocabularies that encode every input byte, so decoding is lossless."""

    # This byte never occurs in valid UTF-8.
    end = b"\xff"

    def words(self, texts: pa.Array, special_tokens: Iterable[str]) -> pa.ListArray:
        """Split texts into special tokens and words, keeping each word's leading whitespace."""
        pattern = regex.compile(
            "|".join(
                [
                    *(f"({regex.escape(token)})" for token in special_tokens),
                    r"(?<=\S)(?=[ \n])",
                ]
            )
        )
        return pa.array(
            [list(filter(None, pattern.split(text))) for text in texts.to_pylist()],
            pa.list_(pa.string()),
        )

    def marked(self, words: pa.Array) -> pa.Array:
        """Encode each word as UTF-8 and append the ``end`` marker to every pre-token."""
        split = pre_tokenizers.Split(
            Regex(_BYTE_LEVEL_PATTERN), "isolated"
        ).pre_tokenize_str
        marked = [
            b"".join(piece.encode() + self.end for piece, _ in split(word))
            for word in words.to_pylist()
        ]
        return pa.array(marked, pa.binary())

    def decoded_token(self, token: str, content: bytes) -> bytes:
        """Return the token's raw bytes."""
        return content

    def texts(self, tokens: pa.ListArray) -> pa.Array:
        """Concatenate each list of tokens and decode it as UTF-8. Incomplete characters become U+FFFD."""
        joined = pc.binary_join(tokens, b"").to_pylist()
        return pa.array([text.decode(errors="replace") for text in joined], pa.string())


def select_pre_tokenizer(
    config: dict,
) -> LowercasePreTokenizer | ByteLevelPreTokenizer | None:
    """Return the pre-tokenizer for a parsed tokenizer config, or ``None`` if the config is unsupported."""
    normalizer, splitter, decoder = (
        config[step] or {} for step in ("normalizer", "pre_tokenizer", "decoder")
    )
    model = config["model"]
    if model["type"] != "BPE" or any(
        map(model.get, ["dropout", "continuing_subword_prefix", "ignore_merges"])
    ):
        return None
    if model.get("end_of_word_suffix"):
        is_lowercase = (
            normalizer.get("normalizers") == _LOWERCASE_NORMALIZERS and not decoder
        )
        return (
            LowercasePreTokenizer(splitter["pretokenizers"][0]["pattern"]["Regex"])
            if is_lowercase
            else None
        )
    is_byte_level = splitter.get("type") == decoder.get(
        "type"
    ) == "ByteLevel" and splitter.get("use_regex", True)
    return (
        ByteLevelPreTokenizer()
        if is_byte_level and not normalizer and not splitter["add_prefix_space"]
        else None
    )
