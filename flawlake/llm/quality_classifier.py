"""Score document quality with a byte-level convolutional network trained on labeled documents."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flawlake.llm import byte_network
from flawlake.llm.byte_network import Network
from flawlake.llm.documents import column_ddl, slice_batch, text_or_empty
from flawlake.sources.scratch import Workspace

_SLICE_BYTES = 4 * 1024 * 1024


def train_classifier(
    documents: DataFrame,
    labels: DataFrame,
    max_rows: int = 8000,
    max_bytes: int = 64 * 1024 * 1024,
    steps: int = 500,
    seed: int = 0,
) -> Network:
    """Fit a network to ``labels``, which has ``doc_id`` and a ``label`` of 0 or 1. Text is the only feature.

    Training uses a deterministic, hash-based sample of full texts, bounded by ``max_rows`` and
    ``max_bytes``. Null labels, null IDs and IDs with conflicting labels are ignored, and an ID with
    several rows counts once. With no training examples, the network scores every text 0.5.
    """
    mean_labels = (
        labels.filter(F.col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.avg("label").alias("label"))
    )
    valid_labels = mean_labels.filter(F.col("label").isin(0, 1)).join(
        documents.select("doc_id").distinct(), "doc_id", "left_semi"
    )
    sampled_labels = (
        valid_labels.withColumn("lot", F.xxhash64(F.lit(seed), "doc_id"))
        .orderBy("lot", "doc_id")
        .limit(max_rows)
    )
    # Both broadcasts and the unpartitioned window hold at most max_rows rows and no text.
    labeled_texts = (
        _select_text_bytes(documents)
        .join(F.broadcast(sampled_labels), "doc_id")
        .filter(F.length("text") <= max_bytes)
    )
    with Workspace(documents.sparkSession, "examples") as work:
        examples, _ = work.keep(
            labeled_texts.groupBy("lot", "doc_id", "label").agg(
                F.min("text").alias("text")
            )
        )
        sizes = examples.select("lot", "doc_id", F.length("text").alias("bytes"))
        cumulative_sizes = sizes.withColumn(
            "bytes", F.sum("bytes").over(Window.orderBy("lot", "doc_id"))
        )
        selected = examples.join(
            F.broadcast(cumulative_sizes.filter(F.col("bytes") <= max_bytes)),
            "doc_id",
            "left_semi",
        )
        sample = selected.toArrow().sort_by(
            [("lot", "ascending"), ("doc_id", "ascending")]
        )
    return byte_network.fit(
        sample["text"].to_pylist(), sample["label"].to_pylist(), steps, seed
    )


def score_documents(documents: DataFrame, network: Network) -> DataFrame:
    """Report each row's ``doc_id`` and ``score`` (the probability of label 1) without a shuffle.

    Texts are never truncated, and a null or empty text is scored as one chunk of padding. Identical
    texts get identical scores, and null or duplicate IDs are passed through.
    """
    schema = f"{column_ddl(documents, 'doc_id')}, score double"
    return _select_text_bytes(documents).mapInArrow(
        partial(_score_batches, network=network), schema
    )


def drop_low_scores(
    documents: DataFrame, network: Network, threshold: float = 0.5
) -> DataFrame:
    """Keep the rows that ``score_documents`` scores at least ``threshold``, unchanged and including duplicates."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return _score_texts(texts, network)

    return documents.filter(score(text_or_empty().cast("binary")) >= threshold)


def save_classifier(spark: SparkSession, network: Network, path: str) -> None:
    """Save a network as a small Parquet table so later jobs can reproduce its scores. ``path`` must not exist yet."""
    layers = [
        {
            "layer": name,
            "dtype": weights.dtype.name,
            "shape": weights.shape,
            "weights": weights.ravel().tolist(),
        }
        for name, weights in network._asdict().items()
    ]
    spark.createDataFrame(pa.Table.from_pylist(layers)).write.parquet(path)


def load_classifier(spark: SparkSession, path: str) -> Network:
    """Load a network saved by ``save_classifier``, which writes one row per layer."""
    layers = spark.read.parquet(path).collect()
    return Network(
        **{
            row.layer: np.array(row.weights, row.dtype).reshape(row.shape)
            for row in layers
        }
    )


def _select_text_bytes(documents: DataFrame) -> DataFrame:
    return documents.select("doc_id", text_or_empty().cast("binary").alias("text"))


def _score_batches(
    batches: Iterable[pa.RecordBatch], network: Network
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield pa.record_batch(
            {"doc_id": batch["doc_id"], "score": _score_texts(batch["text"], network)}
        )


def _score_texts(texts: pa.Array, network: Network) -> pa.Array:
    chunks = slice_batch(
        pa.record_batch({"text": texts}), pc.binary_length(texts), _SLICE_BYTES
    )
    scores = [
        byte_network.predict_probabilities(network, chunk["text"].to_pylist())
        for chunk in chunks
    ]
    return pa.chunked_array(scores, pa.float64()).combine_chunks()
