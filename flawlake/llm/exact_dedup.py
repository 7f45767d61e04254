"""Exact deduplication with content-defined chunking, using only DataFrame functions.

Each text is split into chunks and every distinct chunk gets an id. A document's *signature* (the ``recipe``
column) is its ordered list of chunk ids, so two texts are equal if and only if their signatures are. Text is
shuffled once, as short chunks, to check for hash collisions; after that only signatures are shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flawlake.frames import replicate_rows, skew_join
from flawlake.llm.documents import (
    WHITE_SPACE,
    document_key,
    deduplicate_by_verdict,
    text_or_empty,
)
from flawlake.sources.scratch import Workspace, materialize

MIN_CHUNK = 256
MAX_CHUNK = 4096

# Sentence-ending punctuation in Latin, Arabic, Indic and East Asian scripts.
_SENTENCE_TERMINATORS = ".!?؟।。！？"


def find_duplicate_groups(
    documents: DataFrame, fingerprint_bits: int = 63
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for each input row.

    Texts are compared ignoring ASCII whitespace, so null, empty and blank texts form one group. Each group
    keeps its longest original text, with ties broken by lowest id (nulls last). Repeated rows count towards
    ``group_size`` and get the same result. Texts of any length are compared in full.
    Lowering ``fingerprint_bits`` causes more hash collisions to resolve but never changes the result.
    """
    signatures = _build_chunk_signatures(documents, fingerprint_bits)
    flagged = _flag_canonical_documents(
        signatures, _select_canonical_documents(signatures)
    ).select(
        "key.doc_id",
        F.col("keeper.doc_id").alias("keep_id"),
        "group_size",
        "kept",
        "text_sha256",
        "n_rows",
    )
    return replicate_rows(flagged, "n_rows")


def drop_exact_duplicates(
    documents: DataFrame, fingerprint_bits: int = 63
) -> DataFrame:
    """Keep exactly one row, unchanged, from each group found by ``find_duplicate_groups``."""
    signatures = _build_chunk_signatures(documents, fingerprint_bits)
    return deduplicate_by_verdict(
        documents,
        _flag_canonical_documents(
            signatures,
            _select_canonical_documents(signatures).filter(F.col("group_size") > 1),
        ),
    )


def split_into_chunks(
    text: Column, min_chunk: int = MIN_CHUNK, max_chunk: int = MAX_CHUNK
) -> Column:
    """Split text after the first sentence terminator past ``min_chunk`` characters, or else at ``max_chunk``.

    Chunk boundaries are content-defined, so they realign soon after an edit.
    """
    tail_pattern = f".{{0,{max_chunk - min_chunk - 1}}}"
    return F.regexp_extract_all(
        text,
        F.lit(
            f"(?s).{{1,{min_chunk}}}+(?:{tail_pattern}?[{_SENTENCE_TERMINATORS}]|{tail_pattern}+.?)"
        ),
        0,
    )


def _flag_canonical_documents(
    signatures: DataFrame, canonical_documents: DataFrame
) -> DataFrame:
    return skew_join(signatures, canonical_documents, ["recipe"]).withColumn(
        "kept", F.col("key") == F.col("keeper")
    )


def _select_canonical_documents(signatures: DataFrame) -> DataFrame:
    sort_key = F.struct(-F.col("length"), F.col("key.doc_id").isNull(), "key")
    return signatures.groupBy("recipe").agg(
        F.min(sort_key)["key"].alias("keeper"), F.sum("n_rows").alias("group_size")
    )


def _build_chunk_signatures(documents: DataFrame, fingerprint_bits: int) -> DataFrame:
    """Return each document's ``key``, signature (``recipe``), original ``length``, ``text_sha256`` and row count."""
    chunks = _fingerprint_chunks(documents, fingerprint_bits)
    with Workspace(documents.sparkSession, "chunks") as workspace:
        # Materialize the collisions so Spark knows their size and broadcasts them only if they are small enough.
        collisions, _ = workspace.keep(_resolve_hash_collisions(chunks))
        resolved_chunks = chunks.join(collisions, ["fingerprint", "chunk"], "left")
        chunk_entry = F.struct(
            "position", F.coalesce("own_id", "fingerprint").alias("chunk_id")
        )
        signatures = resolved_chunks.groupBy("key", "length", "text_sha256").agg(
            F.sort_array(F.collect_set(chunk_entry))["chunk_id"].alias("recipe"),
            F.count_if(F.coalesce("position", F.lit(0)) == 0).alias("n_rows"),
        )
        return materialize(signatures, "recipes")


def _fingerprint_chunks(documents: DataFrame, fingerprint_bits: int) -> DataFrame:
    """Return one row per chunk with a non-negative fingerprint. An empty text produces one empty chunk."""
    normalized = documents.select(
        document_key(),
        F.length(text_or_empty()).alias("length"),
        F.regexp_replace(text_or_empty(), f"{WHITE_SPACE}+", "").alias("text"),
    ).withColumn("text_sha256", F.sha2("text", 256))
    exploded_chunks = F.posexplode_outer(split_into_chunks(F.col("text"))).alias(
        "position", "chunk"
    )
    return (
        normalized.select("key", "length", "text_sha256", exploded_chunks)
        .withColumn("chunk", text_or_empty("chunk"))
        .withColumn(
            "fingerprint",
            F.shiftrightunsigned(F.xxhash64("chunk"), 64 - fingerprint_bits),
        )
    )


def _resolve_hash_collisions(chunks: DataFrame) -> DataFrame:
    """Find distinct chunks that share a fingerprint and assign each a unique negative ``own_id``."""
    return (
        chunks.groupBy("fingerprint")
        .agg(F.collect_set("chunk").alias("variants"))
        .filter(F.size("variants") > 1)
        .select("fingerprint", F.explode("variants").alias("chunk"))
        .withColumn("own_id", -1 - F.monotonically_increasing_id())
    )
