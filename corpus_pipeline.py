"""Pipeline that turns raw documents into a tokenized training mix.

Each stage is a function ``(spark, docs, sf_dir)``. Its output is materialized as Parquet in the shared folder
and read back by the next stage to avoid recomputation. All stages but the last preserve the ``documents``
schema. See each stage's operator for how it handles null, empty and duplicate rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flawlake.llm.bpe import encode_documents
from flawlake.llm.exact_dedup import drop_exact_duplicates
from flawlake.llm.mixing import assign_cyclic_weights, mix_sources
from flawlake.llm.near_dedup import SimilarityConfig, drop_near_duplicates
from flawlake.llm.quality_rules import apply_quality_rules
from flawlake.llm.queries import (
    MIX_BUDGET,
    SOURCE_WEIGHTS,
    read_table,
    resolve_tokenizer_path,
)
from flawlake.sources.scratch import create_scratch_folder, tidy_scratch


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Strip per-source boilerplate lines and drop null, short, repetitive or boilerplate-heavy documents."""
    return apply_quality_rules(docs)


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents that differ only in whitespace, keeping the longest and breaking ties by lowest id."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cluster near-duplicates at 80% five-word shingle similarity and keep the lowest id in each cluster."""
    return drop_near_duplicates(docs, SimilarityConfig(shingle_words=5, percent=80))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each row zero, one or two times so that the sources match their target weights."""
    return mix_sources(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS), MIX_BUDGET)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``token_ids`` and ``decoded_sha256`` (a hash of the decoded text) per row.

    Null or blank text produces no tokens.
    """
    encoded_df = encode_documents(docs, resolve_tokenizer_path(), with_decoded=True)
    return encoded_df.withColumn("decoded_sha256", F.sha2("decoded", 256)).drop(
        "decoded"
    )


STAGES = [
    ("quality_rules", filter_by_quality),
    ("exact_dedup", remove_exact_copies),
    ("near_dedup", remove_near_copies),
    ("source_mixing", mix_to_weights),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``. Only the stage outputs remain on disk."""
    docs = read_table(spark, sf_dir, "documents")
    output_folder = create_scratch_folder(spark, "pipeline")
    for name, stage in STAGES:
        with tidy_scratch():
            stage(spark, docs, sf_dir).write.parquet(f"{output_folder.path}/{name}")
        docs = spark.read.parquet(f"{output_folder.path}/{name}")
    return docs
