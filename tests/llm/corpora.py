"""Helpers for building small test corpora. All text is synthetic."""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence
from random import Random

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.rows import create_df

DOCUMENTS_SCHEMA = "doc_id bigint, text string, source string"
PAGES_SCHEMA = "page_id bigint, url string, html string"

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "key row size kept node lot copies threshold target weight host path rule stack position length removed "
    "new_text n_dropped label score payload content chunk recipe n_rows _label a.b"
).split()


def generate_text(seed: int, num_words: int) -> str:
    """Generate reproducible sentences of random words."""
    rng = Random(seed)
    return " ".join(
        f"w{rng.randrange(10**6)}" + "." * (rng.random() < 0.1)
        for _ in range(num_words)
    )


def split_words(text: str | None) -> list[str]:
    """Split text into words on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a multi-partition DataFrame from ``(doc_id, text)`` or ``(doc_id, text, source)`` rows."""
    return create_df(
        spark, DOCUMENTS_SCHEMA, [(*row, "web")[:3] for row in rows]
    ).repartition(3)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add a literal column for each conflicting name, using the name as its value."""
    return df.select(
        "*", *[F.lit(name).alias(name) for name in CONFLICTING_COLUMN_NAMES]
    )


def run_duckdb_query(data_dir: str, table: str, sql: str) -> list[tuple]:
    """Run a DuckDB query against one Parquet table and return the rows."""
    connection = duckdb.connect()
    connection.execute(f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'")
    return connection.sql(sql).fetchall()
