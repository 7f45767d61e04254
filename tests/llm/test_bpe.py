"""Tests for byte-pair encoding with forced boundaries, using the ``tokenizers`` library as the reference."""

from __future__ import annotations

import base64
import json
import os
from hashlib import sha256
from pathlib import Path
from random import Random

import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from flawlake.llm import queries
from flawlake.llm.bpe import decode_documents, encode_documents
from flawlake.llm.bpe_codec import Codec
from tests.llm.corpora import documents, with_conflicting_columns
from tests.rows import assert_rows_equal, create_df, read_rows

# Pre-tokenization regex used with the tiktoken rank files.
RANK_FILE_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)


@pytest.fixture(scope="module")
def library() -> Tokenizer:
    return Tokenizer.from_file(queries.resolve_tokenizer_path())


@pytest.fixture(scope="module")
def codec() -> Codec:
    return Codec.load(queries.resolve_tokenizer_path())


@pytest.fixture(scope="module")
def byte_level_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def codec_and_library(request: pytest.FixtureRequest) -> tuple[Codec, Tokenizer]:
    path = os.path.join(os.environ["TOKENIZER_DIR"], request.param)
    return Codec.load(path), Tokenizer.from_file(path)


def assert_same_as_library(
    codec: Codec, tokenizer: Tokenizer, texts: list[str]
) -> None:
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    actual = codec.encode(pa.array(texts))
    assert actual.to_pylist() == expected
    assert codec.decode(actual).to_pylist() == [
        tokenizer.decode(ids, skip_special_tokens=False) for ids in expected
    ]


def test_token_digests_match_reference(spark, corpus_dir, library):
    def compute_digests(text: str) -> tuple:
        ids = library.encode(text, add_special_tokens=False).ids
        hash_inputs = [
            " ".join(map(str, ids)),
            library.decode(ids, skip_special_tokens=False),
        ]
        return len(ids), *(sha256(text.encode()).hexdigest() for text in hash_inputs)

    expected = [
        (row["doc_id"], *compute_digests(row["text"] or ""))
        for row in read_rows(corpus_dir, "documents")
    ]
    assert_rows_equal(queries.token_digests(spark, corpus_dir), expected)


@pytest.mark.parametrize(
    "text",
    [
        "",
        " \n\u00a0",
        "It's HE'LL 'sam 're 12.5% ''s",
        "a<|endoftext|>b <|startoftext|><|endoftext|> <|ENDOFTEXT|> <|endoftext|>\u0338",
        "ΟΔΟΣ İstanbul e\u0301 \u0301e 각 日本語\u3000です \U0001f469\u200d\U0001f4bb",
        "a\x1cb\x85c\0d\x0be",
        "  a  b\n\n c \u00a0  d\x85 \n\x1c  e\u180e  \u3000 f  <|endoftext|>  ",
    ],
)
def test_edge_case_texts_match_reference(codec_and_library, text):
    assert_same_as_library(*codec_and_library, [text])


def test_long_words_and_random_characters_match_reference(codec_and_library):
    rng = Random(4)
    latin_chars = [chr(code_point) for code_point in range(0x250)]
    unicode_chars = [
        chr(code_point)
        for code_point in range(0, 0x34000, 7)
        if not 0xD800 <= code_point < 0xE000
    ]
    texts = [char * length for char in "a!é" for length in (2, 3, 4, 5, 64, 20_001)]
    texts += [f"a{char}1{char}'{char}" for char in latin_chars]
    texts += [
        "".join(rng.choices(alphabet, k=20_000))
        for alphabet in ("aeinst", latin_chars, unicode_chars)
    ]
    assert_same_as_library(*codec_and_library, texts)


def test_repeated_characters_in_long_words_match_reference(codec_and_library):
    rng = Random(9)

    def generate_word(alphabet: list[str]) -> str:
        return "".join(
            rng.choice(alphabet) * rng.choice([1, 1, 2, 3, rng.randrange(700)])
            for _ in range(150)
        )

    alphabets = [list("aeiothn"), list("!.-=*"), ["ha", "o", "the", "in", "a", "z"]]
    assert_same_as_library(
        *codec_and_library,
        [generate_word(alphabet) for alphabet in alphabets for _ in range(4)],
    )


def test_byte_level_vocabulary_round_trips_losslessly(
    spark, corpus_dir, byte_level_file
):
    tokenizer = Tokenizer.from_file(byte_level_file)
    rows = read_rows(corpus_dir, "documents")
    encoded_df = encode_documents(
        queries.read_table(spark, corpus_dir, "documents"), byte_level_file
    )
    expected = {row["doc_id"]: tokenizer.encode(row["text"] or "").ids for row in rows}
    assert {row.doc_id: row.token_ids for row in encoded_df.collect()} == expected
    assert_rows_equal(
        decode_documents(encoded_df, byte_level_file),
        [(row["doc_id"], row["text"] or "") for row in rows],
    )


@pytest.mark.parametrize(
    "name", ["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"]
)
def test_rank_files_match_tiktoken_and_round_trip_losslessly(
    spark, sample_dir, odd_corpus_dir, name
):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    lines = map(bytes.split, Path(path).read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    tokenizer = tiktoken.Encoding(
        name, pat_str=RANK_FILE_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    for data_dir in (sample_dir, odd_corpus_dir):
        texts = {
            row["doc_id"]: row["text"] or "" for row in read_rows(data_dir, "documents")
        }
        actual = encode_documents(
            queries.read_table(spark, data_dir, "documents"), path, with_decoded=True
        ).collect()
        assert {row.doc_id: row.decoded for row in actual} == texts
        assert [
            row.doc_id
            for row in actual
            if row.token_ids != tokenizer.encode_ordinary(row.decoded)
        ] == []


def test_rejects_rank_file_with_unreachable_token(tmp_path):
    tokens = [*(bytes([byte]) for byte in range(256)), b"abc"]
    path = tmp_path / "made_up.tiktoken"
    path.write_bytes(
        b"".join(
            b"%s %d\n" % (base64.b64encode(token), rank)
            for rank, token in enumerate(tokens)
        )
    )
    with pytest.raises(ValueError, match="no merges lead to"):
        Codec.load(str(path))


def test_decoding_random_token_ids_matches_reference(codec_and_library):
    codec, tokenizer = codec_and_library
    id_sequences = [
        Random(limit).choices(range(limit), k=2000)
        for limit in (256, 1000, tokenizer.get_vocab_size())
    ]
    expected = [
        tokenizer.decode(ids, skip_special_tokens=False) for ids in id_sequences
    ]
    assert codec.decode(pa.array(id_sequences)).to_pylist() == expected


def test_splits_words_between_unmergeable_bytes(codec):
    fragments = codec.fragments(pa.array(["hello , ", "!\x01! "]))
    assert fragments.to_pylist() == [[b"hello ", b", "], [b"!", b"\x01", b"! "]]


def test_round_trip_handles_null_and_duplicate_rows(spark):
    df = with_conflicting_columns(
        documents(spark, [(None, None), (1, "Two  words"), (1, "Two  words")])
    )
    decoded_df = decode_documents(
        encode_documents(df, queries.resolve_tokenizer_path()),
        queries.resolve_tokenizer_path(),
    )
    assert_rows_equal(decoded_df, [(None, ""), *[(1, "two</w> words</w>")] * 2])


def test_replaces_invalid_utf8_bytes(spark, library):
    invalid_df = spark.range(1).select(
        F.col("id").alias("doc_id"), F.lit(b"a\xff").cast("string").alias("text")
    )
    assert (
        encode_documents(invalid_df, queries.resolve_tokenizer_path()).first().token_ids
        == library.encode("a\ufffd").ids
    )


def test_decode_skips_unknown_token_ids(spark):
    encoded_df = create_df(
        spark,
        "doc_id bigint, token_ids array<int>",
        [(1, None), (2, [-1, 0, None, 99_999, 1]), (3, [2])],
    )
    assert_rows_equal(
        decode_documents(encoded_df.coalesce(1), queries.resolve_tokenizer_path()),
        [(1, ""), (2, '! "'), (3, "#")],
    )


@pytest.mark.parametrize(
    "change",
    [
        {"normalizer": {"type": "NFKC"}},
        {"decoder": None},
        {"model": {"type": "Unigram"}},
    ],
)
def test_rejects_unsupported_tokenizer_config(byte_level_file, tmp_path, change):
    config_path = tmp_path / "changed.json"
    config_path.write_text(
        json.dumps(json.loads(Path(byte_level_file).read_bytes()) | change)
    )
    with pytest.raises(ValueError, match="word ends"):
        Codec.load(str(config_path))
