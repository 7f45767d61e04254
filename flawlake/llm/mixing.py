"""Mix sources according to target weights, without sorting documents.

Each source is repeated for as many full epochs as fit its target. The remainder is sampled from documents
whose hash is below a threshold, found by refining only the boundary bucket of a histogram of word counts
by hash bucket. Thresholds increase with the budget, so a smaller mix is a subset of every larger one.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flawlake.frames import skew_join, union_all
from flawlake.llm.documents import text_or_empty, words_of
from flawlake.operators.scans import split_into_blocks, with_running_aggregates
from flawlake.sources.scratch import Workspace, materialize

_HASH_BITS = 60
_BUCKET_BITS = 12


@dataclass(frozen=True)
class Budget:
    """Size and sampling settings for a mix."""

    # The size of the mix, as a multiple of the corpus word count.
    share: float = 1.0
    # Maximum copies per document. A source's shortfall is redistributed to the others by weight.
    max_epochs: int = 2
    seed: int = 0


def plan_mix(
    documents: DataFrame, weights: DataFrame, budget: Budget = Budget()
) -> DataFrame:
    """Report each row's ``doc_id``, ``size`` in words, ``source_size``, ``target``, words ``taken`` and ``copies``.

    ``weights`` has ``source`` and ``weight`` columns. Positive weights are summed per source, and sources
    without one are excluded. A source deviates from its target by at most half a document plus half a word.
    Null is treated as its own source, and a null or empty text has size 0. Sampling depends only on ID, text
    and seed, so it is deterministic, and duplicate rows are sampled together like one long document.
    """
    doc_sizes = materialize(_compute_document_sizes(documents, budget), "sizes")
    plan = _with_copy_counts(
        doc_sizes, _compute_sampling_thresholds(doc_sizes, weights, budget), budget
    )
    sampled_words = (F.col("copies") * F.col("size")).alias("taken")
    return plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "copies", "source"
    )


def mix_sources(
    documents: DataFrame, weights: DataFrame, budget: Budget = Budget()
) -> DataFrame:
    """Return each row unchanged, once for each copy that ``plan_mix`` assigns to it."""
    with Workspace(documents.sparkSession, "sizes") as work:
        doc_sizes, _ = work.keep(_compute_document_sizes(documents, budget))
        thresholds = _compute_sampling_thresholds(doc_sizes, weights, budget)
    rows = documents.select(
        "source", _sampling_hash(budget), F.struct("*").alias("row")
    )
    exploded_copies = F.explode(F.array_repeat(F.lit(True), F.col("copies")))
    return (
        _with_copy_counts(rows, thresholds, budget)
        .select("row", exploded_copies)
        .select("row.*")
    )


def assign_cyclic_weights(documents: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign the weights in ``cycle`` to sources round-robin, in code point order with nulls last."""
    sources = (
        documents.select("source")
        .distinct()
        .withColumns({"is_null": F.isnull("source"), "number": F.lit(1)})
    )
    sort_keys = ["is_null", "source"]
    numbered = with_running_aggregates(
        split_into_blocks(sources, [], sort_keys), [], sort_keys, {"number": F.sum}
    )
    return numbered.select(
        "source", F.lit(list(cycle))[(F.col("number") - 1) % len(cycle)].alias("weight")
    )


def _sampling_hash(budget: Budget) -> Column:
    return F.shiftrightunsigned(
        F.xxhash64(F.lit(budget.seed), "doc_id", text_or_empty()), 64 - _HASH_BITS
    ).alias("lot")


def _compute_document_sizes(documents: DataFrame, budget: Budget) -> DataFrame:
    return documents.select(
        "doc_id",
        "source",
        _sampling_hash(budget),
        F.size(words_of(text_or_empty())).cast("bigint").alias("size"),
    )


def _with_copy_counts(
    rows: DataFrame, thresholds: DataFrame, budget: Budget
) -> DataFrame:
    """Add ``copies``. The thresholds are materialized, so Spark broadcasts them only if there are few sources."""
    copies = F.col("epochs") + (F.col("lot") < F.col("threshold")).cast("int")
    return skew_join(rows, thresholds, ["source"]).withColumn(
        "copies", F.least(copies, F.lit(budget.max_epochs))
    )


def _compute_sampling_thresholds(
    doc_sizes: DataFrame, weights: DataFrame, budget: Budget
) -> DataFrame:
    """Compute each source's ``source_size``, ``target``, full ``epochs`` and partial-epoch hash ``threshold``."""
    with Workspace(doc_sizes.sparkSession, "thresholds") as work:
        source_sizes = doc_sizes.groupBy("source").agg(
            F.sum("size").alias("source_size")
        )
        positive_weights = (
            weights.filter("weight > 0")
            .groupBy("source")
            .agg(F.sum("weight").cast("double").alias("weight"))
        )
        sources, _ = work.keep(
            skew_join(source_sizes, positive_weights, ["source"], "left").fillna(
                0.0, ["weight"]
            )
        )
        targets = _with_targets(sources, budget)
        target_words = F.round("target").cast("bigint")
        epoch_words = F.greatest("source_size", F.lit(1))
        pending = targets.select(
            "source",
            F.lit(0).cast("bigint").alias("bucket"),
            (target_words % epoch_words).alias("wanted"),
        )
        resolved = []
        for bits in range(_HASH_BITS - _BUCKET_BITS, -1, -_BUCKET_BITS):
            boundaries, n_pending = work.keep(
                _find_boundary_buckets(doc_sizes, pending, bits),
                counting=F.isnull("threshold"),
            )
            resolved.append(
                boundaries.select("source", "threshold").dropna(subset=["threshold"])
            )
            pending = boundaries.filter(F.isnull("threshold")).drop("threshold")
            if not n_pending:
                break
        thresholds = skew_join(targets, union_all(resolved), ["source"], "left").fillna(
            0, ["threshold"]
        )
        return materialize(
            thresholds.withColumn(
                "epochs", F.call_function("div", target_words, epoch_words).cast("int")
            ),
            "thresholds",
        )


def _with_targets(sources: DataFrame, budget: Budget) -> DataFrame:
    """Compute targets by raising the words per unit of weight until uncapped sources absorb all the excess."""
    max_words = (budget.max_epochs * F.col("source_size")).cast("double")
    rate = 0.0
    while True:
        is_capped = rate * F.col("weight") >= max_words
        remaining_words = budget.share * F.sum("source_size") - F.sum(
            F.when(is_capped, max_words).otherwise(0)
        )
        (next_rate,) = sources.agg(
            F.try_divide(remaining_words, F.sum(F.when(~is_capped, F.col("weight"))))
        ).first()
        if next_rate is None or next_rate <= rate:
            return sources.select(
                "source",
                "source_size",
                F.least(max_words, rate * F.col("weight")).alias("target"),
            )
        rate = next_rate


def _find_boundary_buckets(
    doc_sizes: DataFrame, pending: DataFrame, bits: int
) -> DataFrame:
    """Split each source's pending bucket into ranges of ``2 ** bits`` hashes and find where ``wanted`` is reached.

    If that range holds one document, ``threshold`` includes or excludes it, whichever is closer to the target.
    """
    bucketed = doc_sizes.withColumn("bucket", F.shiftright("lot", bits + _BUCKET_BITS))
    candidates = skew_join(bucketed, pending, ["source", "bucket"])
    histogram = candidates.groupBy(
        "source", "wanted", F.shiftright("lot", bits).alias("bucket")
    ).agg(
        F.sum("size").alias("words"),
        F.min("lot").alias("first_lot"),
        F.max("lot").alias("last_lot"),
    )
    preceding_words = F.sum("words").over(
        Window.partitionBy("source").orderBy("bucket")
    ) - F.col("words")
    remaining_words = F.col("wanted")
    has_single_hash = F.col("first_lot") == F.col("last_lot")
    threshold = F.col("first_lot") + (2 * remaining_words >= F.col("words")).cast("int")
    return (
        histogram.withColumn("wanted", remaining_words - preceding_words)
        .filter((remaining_words >= 0) & (remaining_words < F.col("words")))
        .select(
            "source",
            "bucket",
            "wanted",
            F.when(has_single_hash, threshold).alias("threshold"),
        )
    )
