"""Encode documents to token IDs and decode them, matching the output of ``tokenizers`` or ``tiktoken``.

The tokenizer file is read on the driver, and its lookup tables are serialized with the tasks. No shuffle is needed.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flawlake.llm.bpe_codec import Codec
from flawlake.llm.documents import column_ddl, slice_batch, text_or_empty

_SLICE_BYTES = 4 * 1024 * 1024
_SLICE_TOKENS = 1_000_000


def encode_documents(
    documents: DataFrame, tokenizer_path: str, with_decoded: bool = False
) -> DataFrame:
    """Tokenize each row and return its ``doc_id``, ``n_tokens`` and ``token_ids``.

    Text is never truncated, and null or blank text yields no tokens. No special tokens are added, but
    those present in the text map to their IDs. Invalid UTF-8 is replaced with U+FFFD. Null and duplicate
    document IDs are passed through. ``with_decoded`` adds the output of ``decode_documents`` in the same pass.
    """
    texts = documents.select("doc_id", F.make_valid_utf8(text_or_empty()).alias("text"))
    schema = f"{column_ddl(texts, 'doc_id')}, n_tokens bigint, token_ids array<int>"
    if with_decoded:
        schema += ", decoded string"
    return texts.mapInArrow(
        partial(
            _encode_batches, codec=Codec.load(tokenizer_path), with_decoded=with_decoded
        ),
        schema,
    )


def decode_documents(encoded: DataFrame, tokenizer_path: str) -> DataFrame:
    """Decode each row's ``token_ids`` and return its ``doc_id`` and ``decoded`` text.

    A plain byte-level vocabulary round-trips exactly; one with an end-of-word suffix yields space-separated
    tokens. Special tokens are included, a null array is treated as empty, and unknown IDs are skipped.
    """
    ids = encoded.select(
        "doc_id",
        F.coalesce(F.col("token_ids").cast("array<bigint>"), F.array()).alias(
            "token_ids"
        ),
    )
    schema = f"{column_ddl(ids, 'doc_id')}, decoded string"
    return ids.mapInArrow(
        partial(_decode_batches, codec=Codec.load(tokenizer_path)), schema
    )


def _encode_batches(
    batches: Iterable[pa.RecordBatch], codec: Codec, with_decoded: bool
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in slice_batch(batch, pc.binary_length(batch["text"]), _SLICE_BYTES):
            ids = codec.encode(chunk["text"].cast(pa.string()))
            encoded = {
                "doc_id": chunk["doc_id"],
                "n_tokens": ids.value_lengths().cast(pa.int64()),
                "token_ids": ids,
            }
            yield pa.record_batch(
                {**encoded, "decoded": codec.decode(ids)} if with_decoded else encoded
            )
            # Arrow's allocator would otherwise retain freed memory for the lifetime of the worker.
            pa.default_memory_pool().release_unused()


def _decode_batches(
    batches: Iterable[pa.RecordBatch], codec: Codec
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in slice_batch(
            batch, batch["token_ids"].value_lengths(), _SLICE_TOKENS
        ):
            yield pa.record_batch(
                {"doc_id": chunk["doc_id"], "decoded": codec.decode(chunk["token_ids"])}
            )
