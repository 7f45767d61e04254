"""Shared operator helpers for document text, word splitting and document keys."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flawlake.functions.bitmaps import bit_mask
from flawlake.sources.scratch import materialize

WHITE_SPACE = r"[\x20\x09-\x0D]"
WORD = r"[^\x20\x09-\x0D]+"

_SCREEN_WORDS = 1 << 20


def text_or_empty(column: str = "text") -> Column:
    """Return a text column with nulls replaced by the empty string."""
    return F.coalesce(F.col(column), F.lit(""))


def words_of(text: Column) -> Column:
    """Split text into words on ASCII whitespace."""
    return F.regexp_extract_all(text, F.lit(WORD), 0)


def document_key() -> Column:
    """Build the ``key`` column used to join results back to documents, even with null or duplicate ids."""
    return F.struct(
        "doc_id", F.xxhash64("doc_id", text_or_empty()).alias("mark")
    ).alias("key")


def to_keyed_rows(documents: DataFrame) -> DataFrame:
    """Select ``key`` and nest all input columns in a ``row`` struct to avoid name collisions with operator columns."""
    return documents.select(document_key(), F.struct("*").alias("row"))


def to_keyed_bytes(documents: DataFrame) -> DataFrame:
    """Select ``key`` and the UTF-8 encoded ``text``."""
    return documents.select(
        document_key(), text_or_empty().cast("binary").alias("text")
    )


def column_ddl(df: DataFrame, column: str) -> str:
    """Return a column's name and type as DDL, for the output schema of a UDF that passes it through."""
    return f"{column} {df.schema[column].dataType.simpleString()}"


def split_by_bloom_filter(
    df: DataFrame, lookup_keys: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows whose ``key`` may be in ``lookup_keys`` and non-matches, which can skip the join shuffle.

    The Bloom filter has at most 2^20 rows of 64 bits, so it is safe to broadcast for any number of keys.
    Beyond about 20 million keys it saturates, and the false positive rate keeps rising.
    """
    word_idx = F.pmod(F.shiftright("key.mark", 6), _SCREEN_WORDS)
    mask = bit_mask(F.col("key.mark"))
    bloom_filter = F.broadcast(
        lookup_keys.groupBy(word_idx.alias("word")).agg(F.bit_or(mask).alias("bits"))
    )
    is_bit_set = (word_idx == F.col("word")) & (mask.bitwiseAND(F.col("bits")) != 0)
    return df.join(bloom_filter, is_bit_set, "left_semi"), df.join(
        bloom_filter, is_bit_set, "left_anti"
    )


def bloom_left_join(df: DataFrame, updates: DataFrame) -> DataFrame:
    """Left join a materialized table on ``key``, shuffling only the rows that may have a match."""
    candidates, unmatched = split_by_bloom_filter(df, updates)
    return candidates.join(updates, "key", "left").unionByName(
        unmatched, allowMissingColumns=True
    )


def deduplicate_by_verdict(documents: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Drop duplicate rows and documents with ``kept`` false in ``verdicts``, a ``(key, kept, n_rows)`` table.

    Only candidates for removal are shuffled.
    """
    affected_keys = materialize(
        verdicts.filter(~F.col("kept") | (F.col("n_rows") > 1)).select("key", "kept"),
        "surplus",
    )
    candidates, unaffected = split_by_bloom_filter(
        to_keyed_rows(documents), affected_keys
    )
    deduplicated = candidates.dropDuplicates(["key"]).join(
        affected_keys.filter(~F.col("kept")), "key", "left_anti"
    )
    return unaffected.unionByName(deduplicated).select("row.*")


def unpack_with_updated_text(
    df: DataFrame, is_changed: Column, text: Column
) -> DataFrame:
    """Unpack the ``row`` struct, replacing its text where ``is_changed`` is true. Update ``n_chars`` if present."""
    row_schema = df.schema["row"].dataType
    row = F.col("row").withField("text", F.coalesce("new_text", "row.text"))
    if "n_chars" in row_schema.names:
        length = F.length("new_text").cast(row_schema["n_chars"].dataType)
        row = row.withField("n_chars", F.coalesce(length, "row.n_chars"))
    return (
        df.withColumn("new_text", F.when(is_changed, text))
        .select(row.alias("row"))
        .select("row.*")
    )


def slice_batch(
    batch: pa.RecordBatch, row_sizes: Iterable[int], limit: int
) -> Iterator[pa.RecordBatch]:
    """Split a batch into slices whose total size exceeds ``limit`` by at most the size of their first row."""
    boundaries = np.flatnonzero(
        np.diff(np.cumsum(row_sizes, dtype=np.int64) // limit, prepend=-1)
    )
    for start, end in pairwise([*boundaries, batch.num_rows]):
        yield batch.slice(start, end - start)


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the start of each run of equal values."""
    starts = np.ones(len(values), bool)
    starts[1:] = values[1:] != values[:-1]
    return starts
