"""Entry points that run each operator with its production settings, as functions of ``(spark, data_dir)``.

``data_dir`` contains the Parquet tables ``documents``, ``pages`` and ``labels``.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flawlake.llm.bpe import encode_documents
from flawlake.llm.exact_dedup import find_duplicate_groups
from flawlake.llm.html_extraction import extract_text
from flawlake.llm.line_dedup import LineDedupConfig, report_duplicate_lines
from flawlake.llm.mixing import Budget, assign_cyclic_weights, plan_mix
from flawlake.llm.near_dedup import SimilarityConfig, find_near_duplicate_groups
from flawlake.llm.quality_classifier import score_documents, train_classifier
from flawlake.llm.quality_rules import evaluate_quality
from flawlake.llm.url_filters import ALLOW, BLOCK, evaluate_urls
from flawlake.llm.warc import build_capture_index, read_warc, write_warc
from flawlake.sources.scratch import create_scratch_folder

# Each rule is (host, path, verdict).
URL_RULES = (
    ("com", "/", ALLOW),
    ("example.com", "/en/", BLOCK),
    ("www.example.com", "/en/", ALLOW),
    ("net", "/es/", BLOCK),
    ("net", "/fr/", BLOCK),
)
SOURCE_WEIGHTS = (3, 1, 2)
MIX_BUDGET = Budget(share=1.5, max_epochs=2)
QUALITY_THRESHOLD = 0.3
FOLDS = 5


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a Parquet table from the data directory."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def resolve_tokenizer_path(tokenizer_dir: str | None = None) -> str:
    """Return the path of the production vocabulary in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group exact duplicates, ignoring whitespace, and identify the document to keep in each group."""
    return find_duplicate_groups(read_table(spark, data_dir, "documents"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract and format the visible text of each page."""
    return extract_text(read_table(spark, data_dir, "pages"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page according to the longest rule that matches its URL."""
    rules = spark.range(1).select(
        F.inline(F.array(*[F.struct(*map(F.lit, rule)) for rule in URL_RULES]))
    )
    return evaluate_urls(
        read_table(spark, data_dir, "pages"), rules.toDF("host", "path", "verdict")
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the quality classifier on all but the ``held_out`` fold (20%), then score every document."""
    documents = read_table(spark, data_dir, "documents")
    labels = (
        read_table(spark, data_dir, "labels")
        .filter(~_is_held_out())
        .select("doc_id", F.col("quality").alias("label"))
    )
    predicted = (F.col("score") >= QUALITY_THRESHOLD).cast("int").alias("predicted")
    scores = score_documents(documents, train_classifier(documents, labels))
    return scores.select("doc_id", _is_held_out().alias("held_out"), "score", predicted)


def token_digests(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, and return SHA-256 digests of the token IDs and decoded text."""
    documents = read_table(spark, data_dir, "documents")
    encoded = encode_documents(
        documents, resolve_tokenizer_path(tokenizer_dir), with_decoded=True
    )
    return encoded.select(
        "doc_id",
        "n_tokens",
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC files in shared scratch storage, read them back and build a capture index."""
    warc_dir = create_scratch_folder(spark, "warc")
    try:
        write_warc(read_table(spark, data_dir, "pages"), warc_dir.path)
        return build_capture_index(read_warc(spark, warc_dir.path))
    finally:
        warc_dir.discard()


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop lines that occur in ten or more documents, and return a digest of each document's remaining text."""
    report = report_duplicate_lines(
        read_table(spark, data_dir, "documents"),
        LineDedupConfig(min_documents=10, min_length=1),
    )
    return report.select(
        "doc_id", "n_lines", "n_dropped", F.sha2("kept_text", 256).alias("kept_sha256")
    )


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using an 85% similarity threshold on three-word shingles."""
    return find_near_duplicate_groups(
        read_table(spark, data_dir, "documents"),
        SimilarityConfig(shingle_words=3, percent=85),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quality metrics and apply the quality rules to each document, treating its source as the host."""
    return evaluate_quality(read_table(spark, data_dir, "documents"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan a data mix 1.5 times the size of the corpus, sampling each document at most twice."""
    documents = read_table(spark, data_dir, "documents")
    return plan_mix(
        documents, assign_cyclic_weights(documents, SOURCE_WEIGHTS), MIX_BUDGET
    )


def _is_held_out() -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % FOLDS).eqNullSafe(0)
