"""Per-document and cross-document quality rules, using only DataFrame functions.

A document fails the base rules if it is too short or too repetitive. Lines shared by many documents from
the same host are removed as boilerplate, and documents with too little remaining text are rejected. Texts
are scanned once for counts and line hashes, and again to compare near-duplicate candidates.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flawlake.frames import skew_join, with_column_evaluated_once
from flawlake.functions.basics import let
from flawlake.llm.documents import (
    WORD,
    document_key,
    to_keyed_rows,
    split_by_bloom_filter,
    text_or_empty,
    bloom_left_join,
    unpack_with_updated_text,
    words_of,
)
from flawlake.sources.scratch import materialize

_SYMBOL = "[#*$%&|<>]"
_WINDOW_WORDS = 5
_POSITION_BITS = 32
_ANCHOR_PARTS = 6
_MIN_ORIGINAL_ANCHORS = 10


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds for the quality rules."""

    # A document fails with fewer words, or with a higher percentage of its words in repeated windows (5-grams).
    min_words: int = 10
    max_repeat_percent: int = 20
    # A line is boilerplate if its document frequency within a host exceeds both thresholds.
    max_line_documents: int = 5
    max_line_percent: int = 5
    # A document that loses lines is depleted if its remaining characters fall below either threshold.
    min_left_chars: int = 40
    min_left_percent: int = 20
    # Above this document count within a host, a line is boilerplate regardless of percentage.
    max_line_documents_at_any_share: int = 10
    # Both document counts exclude near duplicates: texts with at least this percentage of windows in earlier texts.
    near_copy_percent: int = 80


def evaluate_quality(
    documents: DataFrame,
    thresholds: QualityThresholds = QualityThresholds(),
    host: str = "source",
) -> DataFrame:
    """Report each row's quality metrics and verdict.

    - ``n_words`` and ``word_chars``: the number of words and their total length in code points.
    - ``n_symbols``: the number of characters from the set ``#*$%&|<>``.
    - ``n_dup_lines``: the number of lines that contain a word and duplicate an earlier line.
    - ``n_repeat_words``: the number of words in five-word windows that occur more than once.
    - ``base_failed``: the text has too few words or too many repeated words.
    - ``kept``: the row is neither ``base_failed`` nor ``depleted`` after losing ``n_removed_lines`` lines.

    Lines are compared after lowercasing and collapsing whitespace. Within a host, exact copies and duplicate
    rows count as one document and a group of near duplicates as about two, so duplication alone does not make
    a text boilerplate. Null hosts are grouped together. A null or empty text gets 0 for every metric and fails.
    A value equal to a threshold passes.
    """
    base_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
    ]
    n_removed = (
        F.coalesce(F.array_size("removed"), F.lit(0))
        .cast("bigint")
        .alias("n_removed_lines")
    )
    return _compute_verdicts(documents, thresholds, host).select(
        "key.doc_id", *base_columns, "kept", n_removed, "depleted"
    )


def apply_quality_rules(
    documents: DataFrame,
    thresholds: QualityThresholds = QualityThresholds(),
    host: str = "source",
) -> DataFrame:
    """Return the rows kept by ``evaluate_quality``, with boilerplate removed. Clean texts are rarely shuffled."""
    changes = _compute_verdicts(documents, thresholds, host).filter(
        ~F.col("kept") | F.col("removed").isNotNull()
    )
    rows = to_keyed_rows(documents).withColumn(
        "key", _with_host(F.col("key"), F.col("row")[host])
    )
    joined = bloom_left_join(
        rows,
        materialize(changes.select("key", "kept", "removed").distinct(), "changes"),
    )

    def remove_boilerplate(lines: Column) -> Column:
        positions = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), "removed")
        return F.array_join(
            F.transform(positions, lambda position: lines[position]), "\n"
        )

    valid_rows = joined.filter(F.coalesce("kept", F.lit(True)))
    return unpack_with_updated_text(
        valid_rows,
        F.col("removed").isNotNull(),
        let(F.split("row.text", "\n"), remove_boilerplate),
    )


def _with_host(key: Column, host: Column) -> Column:
    return key.withField("host", host)


def _compute_verdicts(
    documents: DataFrame, thresholds: QualityThresholds, host: str
) -> DataFrame:
    metrics = materialize(_compute_text_metrics(documents, host), "measures")
    frequent_lines = _find_frequent_lines(
        metrics,
        _flag_original_texts(_select_keyed_texts(documents, host), metrics, thresholds),
        thresholds,
    )
    n_words = F.col("n_words")
    remaining_chars = F.col("line_chars") - F.col("removed_chars")
    base_failed = (n_words < thresholds.min_words) | (
        100 * F.col("n_repeat_words") > thresholds.max_repeat_percent * n_words
    )
    is_depleted = (remaining_chars < thresholds.min_left_chars) | (
        100 * remaining_chars < thresholds.min_left_percent * F.col("line_chars")
    )
    return (
        metrics.drop("lines")
        .join(_find_boilerplate(metrics, frequent_lines), "key", "left")
        .withColumns(
            {
                "base_failed": base_failed,
                "depleted": F.coalesce(is_depleted, F.lit(False)),
            }
        )
        .withColumn("kept", ~F.col("base_failed") & ~F.col("depleted"))
    )


def _find_boilerplate(metrics: DataFrame, frequent_lines: DataFrame) -> DataFrame:
    """Return the ``removed`` line positions and their character count for each document with boilerplate."""
    lines = metrics.select(
        "key", "key.host", F.posexplode("lines").alias("position", "line")
    )
    lines = lines.select(
        "key", "host", "position", "line.line_hash", "line.chars"
    ).filter(F.col("chars") > 0)
    # Materialize the frequent lines so that Spark knows their size and broadcasts them only if they are few.
    matches = skew_join(
        lines, materialize(frequent_lines, "boilerplate"), ["host", "line_hash"]
    )
    grouped = matches.groupBy("key").agg(
        F.sort_array(F.collect_set(F.struct("position", "chars"))).alias("found")
    )
    removed_chars = _array_sum(F.col("found.chars")).alias("removed_chars")
    return grouped.select(
        "key", F.col("found.position").alias("removed"), removed_chars
    )


def _find_frequent_lines(
    metrics: DataFrame, texts: DataFrame, thresholds: QualityThresholds
) -> DataFrame:
    """Return ``host`` and ``line_hash`` for each boilerplate line. ``texts`` comes from ``_flag_original_texts``."""
    host_counts = texts.groupBy("host").agg(F.count("*").alias("host_documents"))
    line_counts = (
        _deduplicate_lines(metrics, texts)
        .groupBy("line_hash", "host")
        .agg(
            F.count("*").alias("documents"),
            F.count_if("is_original").alias("originals"),
        )
    )
    exceeds_count = F.col("originals") > thresholds.max_line_documents
    exceeds_hard_limit = F.col("originals") > thresholds.max_line_documents_at_any_share
    exceeds_percent = 100 * F.col("documents") > thresholds.max_line_percent * F.col(
        "host_documents"
    )
    frequent_lines = skew_join(
        line_counts.filter(exceeds_count | exceeds_hard_limit), host_counts, ["host"]
    ).filter(exceeds_hard_limit | exceeds_percent)
    return frequent_lines.select("host", "line_hash")


def _deduplicate_lines(metrics: DataFrame, texts: DataFrame) -> DataFrame:
    """Return ``host``, ``line_hash`` and the text's ``is_original`` flag for each distinct line of each distinct text.

    Most texts are originals that appear in a single row. Their lines skip the join and are not shuffled here.
    """
    key = F.struct("host", F.col("text_hash").alias("mark")).alias("key")
    duplicates = texts.filter((F.col("n_rows") > 1) | ~F.col("is_original")).select(
        key, "is_original"
    )
    rows = metrics.select(
        "key.host", "text_hash", F.array_distinct("lines.line_hash").alias("hashes")
    )
    candidates, unmatched = split_by_bloom_filter(
        rows.select(key, "hashes"), duplicates
    )
    deduplicated = (
        candidates.dropDuplicates(["key"])
        .join(duplicates, "key", "left")
        .unionByName(unmatched, allowMissingColumns=True)
    )
    return deduplicated.select(
        "key.host", F.explode("hashes").alias("line_hash"), "is_original"
    ).fillna({"is_original": True})


def _flag_original_texts(
    texts: DataFrame, metrics: DataFrame, thresholds: QualityThresholds
) -> DataFrame:
    """Return one row per ``host`` and ``text_hash``, with ``n_rows`` and ``is_original`` (not a near duplicate).

    Anchor hashes identify most originals. The remaining texts are compared with each other on all their windows.
    """
    distinct_texts = materialize(_flag_originals_by_anchors(metrics), "distinct-texts")
    unresolved = materialize(
        distinct_texts.filter(~F.col("is_original")).drop("host", "is_original"),
        "possible-copies",
    )

    def hash_windows(words: Column) -> Column:
        starts = F.sequence(F.lit(1), _last_window_start(words))
        return F.array_distinct(
            F.transform(starts, lambda start: _window_hash(words, start))
        )

    candidates, _ = split_by_bloom_filter(
        texts.withColumn("key", F.struct("key.host", "key.mark")), unresolved
    )
    window_hashes = let(words_of(F.lower("text")), hash_windows)
    text_windows = with_column_evaluated_once(
        candidates.join(unresolved, "key"), "windows", window_hashes
    )
    text_windows = materialize(
        text_windows.select("key.host", "text_hash", "n_rows", "windows"), "windows"
    )
    window_counts = text_windows.withColumn(
        "n_windows", F.size("windows").cast("bigint")
    )
    novel_counts = _count_novel_windows(
        window_counts,
        F.max("n_windows").alias("n_windows"),
        F.max("n_rows").alias("n_rows"),
    )
    is_near_duplicate = 100 * (
        F.col("n_windows") - F.col("n_own")
    ) >= thresholds.near_copy_percent * F.col("n_windows")
    resolved = novel_counts.select(
        "host",
        "text_hash",
        "n_rows",
        ((F.col("n_own") > 0) & ~is_near_duplicate).alias("is_original"),
    )
    return (
        distinct_texts.filter("is_original")
        .drop("key")
        .unionByName(materialize(resolved, "compared-texts"))
    )


def _flag_originals_by_anchors(metrics: DataFrame) -> DataFrame:
    """Return one row per ``host`` and ``text_hash``, with ``n_rows`` and a representative ``key`` (host and mark).

    ``is_original`` is true if nearly all of a text's anchors appear in no earlier text from the same host.
    """
    anchors = metrics.select(
        "key.host", "key.mark", "text_hash", F.col("anchors").alias("windows")
    )
    key = F.struct("host", F.min("mark").alias("mark"))
    texts = _count_novel_windows(
        anchors, F.count("mark").alias("n_rows"), key.alias("key")
    )
    return texts.withColumn(
        "is_original", F.col("n_own") >= _MIN_ORIGINAL_ANCHORS
    ).drop("n_own")


def _count_novel_windows(texts: DataFrame, *aggregates: Column) -> DataFrame:
    """Count as ``n_own`` each text's ``windows`` that appear in no same-host text with a smaller ``text_hash``.

    Returns one row per distinct text. Any ``aggregates`` are computed in the same shuffle and must ignore nulls.
    """
    by_window = texts.withColumn("window", F.explode("windows")).groupBy(
        "host", "window"
    )
    first_occurrences = by_window.agg(F.min("text_hash").alias("text_hash"))
    rows = first_occurrences.unionByName(
        texts.drop("windows"), allowMissingColumns=True
    )
    return rows.groupBy("text_hash", "host").agg(
        F.count("window").alias("n_own"), *aggregates
    )


def _anchor_hashes(words: Column) -> Column:
    """Build edit-tolerant fingerprints by hashing the windows at each segment's minimum and maximum word.

    Short texts get no anchors, since a few edits could change all of them.
    """
    segment_length = (F.size(words) / _ANCHOR_PARTS).cast("int")

    def hash_segment_anchors(index: Column) -> Column:
        segment = F.slice(words, index * segment_length + 1, segment_length)
        positions = [
            F.array_position(segment, selector(segment)).cast("int")
            for selector in (F.array_min, F.array_max)
        ]
        return F.array(
            *[
                _window_hash(words, index * segment_length + position)
                for position in positions
            ]
        )

    segment_indices = F.sequence(F.lit(0), F.lit(_ANCHOR_PARTS - 1))
    return F.when(
        segment_length >= 2 * _WINDOW_WORDS,
        F.flatten(F.transform(segment_indices, hash_segment_anchors)),
    )


def _last_window_start(words: Column) -> Column:
    return F.greatest(F.size(words) - _WINDOW_WORDS + 1, F.lit(1))


def _window_hash(words: Column, start: Column) -> Column:
    return F.xxhash64(F.slice(words, start, _WINDOW_WORDS))


def _select_keyed_texts(documents: DataFrame, host: str) -> DataFrame:
    return documents.select(
        _with_host(document_key(), F.col(host)).alias("key"),
        text_or_empty().alias("text"),
    )


def _compute_text_metrics(documents: DataFrame, host: str) -> DataFrame:
    """Compute the rule inputs for each text: counts, anchors, and the hash and length of each normalized line."""
    text = F.col("text")

    def compute_line_metrics(words: Column) -> Column:
        return let(
            F.array_join(words, " "),
            lambda line: F.struct(
                F.xxhash64(F.lower(line)).alias("line_hash"),
                F.length(line).alias("chars"),
            ),
        )

    def compute_document_metrics(line_words: Column) -> Column:
        return F.struct(
            _array_sum(F.transform(line_words, lambda words: F.size(words))).alias(
                "n_words"
            ),
            F.length(F.array_join(F.flatten(line_words), ""))
            .cast("bigint")
            .alias("word_chars"),
            let(F.flatten(line_words), _count_repeated_words).alias("n_repeat_words"),
            F.transform(line_words, compute_line_metrics).alias("lines"),
            let(
                F.transform(F.flatten(line_words), lambda word: F.lower(word)),
                _anchor_hashes,
            ).alias("anchors"),
        )

    texts = _select_keyed_texts(documents, host)
    metrics = with_column_evaluated_once(
        texts,
        "counts",
        let(F.transform(F.split(text, "\n"), words_of), compute_document_metrics),
    )
    return metrics.select(
        "key",
        "counts.*",
        _array_sum(F.col("counts.lines.chars")).alias("line_chars"),
        # Hash order decides which near duplicate is the original, so use MD5, which any SQL engine can reproduce.
        F.conv(F.substring(F.md5(text), 1, 15), 16, 10)
        .cast("bigint")
        .alias("text_hash"),
        F.regexp_count(text, F.lit(_SYMBOL)).cast("bigint").alias("n_symbols"),
        let(
            F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD)),
            _count_duplicates,
        )
        .cast("bigint")
        .alias("n_dup_lines"),
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by a repeated window, in O(n log n) time.

    Hashes only select candidates; repeats are confirmed by comparing the actual words.
    """

    def get_window(values: Column, start: Column) -> list[Column]:
        return [F.get(values, start + offset) for offset in range(_WINDOW_WORDS)]

    def count_covered_words(starts: Column) -> Column:
        gaps = F.transform(
            starts, lambda start, index: F.get(starts, index + 1) - start
        )
        return _array_sum(
            F.transform(gaps, lambda gap: F.least(gap, F.lit(_WINDOW_WORDS)))
        )

    def count_from_hashes(hashes: Column) -> Column:
        packed = F.transform(
            hashes, lambda value, start: F.shiftleft(value, _POSITION_BITS) + start
        )
        candidates = _find_duplicates_by_key(
            packed, lambda value: F.shiftright(value, _POSITION_BITS)
        )
        starts = F.transform(
            candidates,
            lambda value: value.bitwiseAND(2**_POSITION_BITS - 1).cast("int"),
        )
        ngrams = F.transform(
            starts,
            lambda start: F.struct(
                F.concat_ws(" ", *get_window(words, start)).alias("words"),
                start.alias("start"),
            ),
        )
        repeated_starts = F.sort_array(
            _find_duplicates_by_key(ngrams, lambda entry: entry["words"])["start"]
        )
        return F.when(
            _count_duplicates(hashes) > 0, let(repeated_starts, count_covered_words)
        ).otherwise(0)

    # Windows truncated at the end of the text each have a unique length, so they never count as repeated.
    return let(
        F.transform(words, lambda _, start: F.xxhash64(*get_window(words, start))),
        count_from_hashes,
    )


def _find_duplicates_by_key(
    values: Column, sort_key: Callable[[Column], Column]
) -> Column:
    """Return the values that share a ``sort_key`` with another. The key must be the leading part of their sort order."""

    def select_duplicates(sorted_values: Column) -> Column:
        def matches_neighbor(value: Column, index: Column) -> Column:
            return sort_key(value).isin(
                sort_key(F.get(sorted_values, index - 1)),
                sort_key(F.get(sorted_values, index + 1)),
            )

        return F.filter(sorted_values, matches_neighbor)

    return let(F.sort_array(values), select_duplicates)


def _count_duplicates(values: Column) -> Column:
    return F.size(values) - F.size(F.array_distinct(values))


def _array_sum(numbers: Column) -> Column:
    return F.aggregate(numbers, F.lit(0).cast("bigint"), lambda acc, x: acc + x)
