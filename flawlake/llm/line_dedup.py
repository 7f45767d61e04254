"""Line-level deduplication: remove lines that appear in many documents.

Line hashes are range-partitioned and sorted by document and position, so even a line that makes up a third
of the corpus is spread over many tasks. Each task streams its hashes, seeing first occurrences first. The
result is one small bitmap per document, computed without shuffling any line text.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flawlake.functions.basics import let
from flawlake.functions.bitmaps import bit_mask, has_bit, word_index
from flawlake.llm.documents import (
    column_ddl,
    to_keyed_bytes,
    to_keyed_rows,
    run_starts,
    slice_batch,
    text_or_empty,
    bloom_left_join,
    unpack_with_updated_text,
)
from flawlake.sources.scratch import Workspace, materialize

_HASH_COLUMNS = ("high", "low")
_SLICE_LINES = 200_000


@dataclass(frozen=True)
class LineDedupConfig:
    """Line deduplication settings. Lines are compared after trimming ASCII whitespace and lowercasing A-Z."""

    # A normalized line is dropped if it reaches both this document count and this length in code points.
    min_documents: int = 10
    min_length: int = 1
    # Keep the first occurrence of each line, ordered by ID (nulls first) and position.
    keep_first: bool = False


def build_keep_bitmaps(
    documents: DataFrame, rule: LineDedupConfig = LineDedupConfig()
) -> DataFrame:
    """Return ``key``, ``n_dropped`` and ``keep_bitmap`` for each document with dropped lines.

    Bit ``n % 64`` of word ``n // 64`` is set if line ``n`` is kept. The bitmap is a sparse map from word
    index to word, omitting words whose lines are all kept.
    """
    schema = f"high bigint, low bigint, {column_ddl(to_keyed_bytes(documents), 'key')}, position int"
    with Workspace(documents.sparkSession, "lines") as work:
        lines, _ = work.keep(
            to_keyed_bytes(documents).mapInArrow(
                partial(_hash_lines, rule=rule), schema
            )
        )
        sorted_lines = lines.repartitionByRange(
            *_HASH_COLUMNS, "key"
        ).sortWithinPartitions(*_HASH_COLUMNS, "key", "position")
        flagged, _ = work.keep(
            sorted_lines.mapInArrow(
                partial(_scan_sorted_lines, rule=rule), f"{schema}, undecided boolean"
            )
        )
        dropped = flagged.filter(~F.col("undecided")).union(
            _resolve_boundary_lines(flagged.filter("undecided"), rule)
        )
        return materialize(_aggregate_bitmaps(dropped), "bitmaps")


def report_duplicate_lines(
    documents: DataFrame, rule: LineDedupConfig = LineDedupConfig()
) -> DataFrame:
    """Report each row's ``doc_id``, ``n_lines``, ``n_dropped`` and ``kept_text``.

    Texts of any length are split on ``\\n``; a null or empty text counts as one empty line. Duplicate rows
    count as one document and lose the same lines, while copies with different IDs count separately.
    """
    return _with_bitmaps(documents.select("doc_id", "text"), rule).select(
        "key.doc_id",
        F.size(F.split(text_or_empty("row.text"), "\n"))
        .cast("bigint")
        .alias("n_lines"),
        F.coalesce("n_dropped", F.lit(0)).alias("n_dropped"),
        F.when(F.col("n_dropped") > 0, _kept_text())
        .otherwise(text_or_empty("row.text"))
        .alias("kept_text"),
    )


def drop_duplicate_lines(
    documents: DataFrame, rule: LineDedupConfig = LineDedupConfig()
) -> DataFrame:
    """Return all rows, replacing texts that lose lines with the ``kept_text`` from ``report_duplicate_lines``."""
    return unpack_with_updated_text(
        _with_bitmaps(documents, rule), F.col("n_dropped") > 0, _kept_text()
    )


def _with_bitmaps(documents: DataFrame, rule: LineDedupConfig) -> DataFrame:
    return bloom_left_join(
        to_keyed_rows(documents), build_keep_bitmaps(documents, rule)
    )


def _kept_text() -> Column:
    def filter_lines(lines: Column) -> Column:
        word_indices = F.sequence(F.lit(0), word_index(F.size(lines)))
        dense_bitmap = F.transform(
            word_indices,
            lambda index: F.coalesce(F.col("keep_bitmap")[index], F.lit(-1)),
        )
        return let(
            dense_bitmap,
            lambda words: F.filter(lines, lambda _, position: has_bit(words, position)),
        )

    return F.array_join(
        let(F.split(text_or_empty("row.text"), "\n"), filter_lines), "\n"
    )


def _aggregate_bitmaps(dropped: DataFrame) -> DataFrame:
    bitmap_words = (
        dropped.repartition("key")
        .groupBy("key", word_index(F.col("position")).alias("number"))
        .agg(
            F.bitwise_not(F.bit_or(bit_mask(F.col("position")))).alias("word"),
            F.count("*").alias("n_dropped"),
        )
    )
    bitmap = F.map_from_entries(
        F.sort_array(F.collect_list(F.struct("number", "word")))
    )
    return bitmap_words.groupBy("key").agg(
        F.sum("n_dropped").alias("n_dropped"), bitmap.alias("keep_bitmap")
    )


def _resolve_boundary_lines(undecided: DataFrame, rule: LineDedupConfig) -> DataFrame:
    """Return the lines to drop at partition boundaries. Each boundary adds at most ``min_documents`` documents."""
    window_spec = Window.partitionBy(*_HASH_COLUMNS).orderBy("key", "position")
    ranked = undecided.withColumns(
        {
            "is_first": F.row_number().over(window_spec) == 1,
            "rank": F.dense_rank().over(window_spec.orderBy("key")),
        }
    ).withColumn("documents", F.max("rank").over(Window.partitionBy(*_HASH_COLUMNS)))
    is_exempt = F.col("is_first") & F.lit(rule.keep_first)
    return ranked.filter(
        (F.col("documents") >= rule.min_documents) & ~is_exempt
    ).select(undecided.columns)


def _hash_lines(
    batches: Iterable[pa.RecordBatch], rule: LineDedupConfig
) -> Iterator[pa.RecordBatch]:
    """Map ``(key, text)`` to the 128-bit hash, document key and position of each line that meets ``min_length``."""
    for batch in batches:
        for chunk in slice_batch(
            batch, pc.count_substring(batch["text"], "\n"), _SLICE_LINES
        ):
            hashes = bytearray()
            row_indices = []
            positions = []
            for row_index, text in enumerate(chunk["text"]):
                for position, line in enumerate(
                    map(bytes.strip, text.as_py().lower().split(b"\n"))
                ):
                    if (
                        len(line) >= 4 * rule.min_length
                        or len(line.decode(errors="replace")) >= rule.min_length
                    ):
                        hashes += xxhash.xxh3_128_digest(line)
                        row_indices.append(row_index)
                        positions.append(position)
            if row_indices:
                high, low = np.frombuffer(hashes, np.int64).reshape(-1, 2).T
                yield pa.record_batch(
                    {
                        "high": high,
                        "low": low,
                        "key": chunk["key"].take(row_indices),
                        "position": np.int32(positions),
                    }
                )


def _scan_sorted_lines(
    batches: Iterable[pa.RecordBatch], rule: LineDedupConfig
) -> Iterator[pa.RecordBatch]:
    """Scan a partition's sorted lines and yield those that are dropped or ``undecided``.

    Lines with the same hash form a run. Lines after its first ``min_documents`` documents are always
    dropped, so only the head of a run needs buffering. The partition's first and last runs may
    continue in other partitions, so their heads are marked undecided.
    """
    buffered, in_first_run = None, True
    for batch in batches:
        lines = batch if buffered is None else pa.concat_batches([buffered, batch])
        is_new_run = run_starts(lines["high"].to_numpy()) | run_starts(
            lines["low"].to_numpy()
        )
        is_new_document = is_new_run | run_starts(lines["key"].field("mark").to_numpy())
        # Duplicate input rows produce the same lines, so deduplicate them.
        is_distinct = is_new_document | run_starts(lines["position"].to_numpy())
        lines = lines.filter(is_distinct)
        is_new_run = is_new_run[is_distinct]
        doc_index = np.cumsum(is_new_document[is_distinct])
        run_index = np.cumsum(is_new_run) - 1
        rank = doc_index - doc_index[is_new_run][run_index] + 1
        is_frequent = (
            np.maximum.reduceat(rank, np.flatnonzero(is_new_run)) >= rule.min_documents
        )[run_index]
        in_head = rank <= rule.min_documents
        is_pending = in_head & (run_index == run_index[-1])
        is_undecided = in_head & (run_index == 0) & in_first_run
        is_dropped = is_frequent & ~(is_new_run & rule.keep_first)
        yield lines.append_column("undecided", pa.array(is_undecided)).filter(
            (is_dropped | is_undecided) & ~is_pending
        )
        buffered = lines.filter(is_pending)
        in_first_run = in_first_run and run_index[-1] == 0
    if buffered is not None:
        yield buffered.append_column("undecided", pa.repeat(True, buffered.num_rows))
