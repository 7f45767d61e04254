"""Fixtures for edge-case and empty corpora, and Spark settings that partition small data like large data."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import SparkSession

from flawlake.session import scoped_settings
from tests.llm.corpora import generate_text

_SCHEMAS = {
    "documents": {
        "doc_id": "int64",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "int64",
    },
    "pages": {"page_id": "int64", "url": "string", "html": "string"},
    "labels": {"doc_id": "int64", "quality": "int32"},
}

# These texts and the URLs below are synthetic test data.
_EDGE_CASE_TEXTS = [
    None,
    None,
    "",
    " ",
    "\n",
    "\n\n \t\r\x0b\x0c",
    "one",
    "One",
    "o n e",
    "\u00a0one",
    "one\x1c\x85",
    "\0",
    "É\né\nÉ\n É",
    "\U0001f600 \U0001f600",
    "#*$%&|<> ###",
    "a b c d e " * 2,
    "a " * 6,
    "a b c d e x a b c d e y",
    generate_text(1, 30_000),
    generate_text(1, 30_000) + " ",
    generate_text(1, 30_000) + " more",
    "x" * 100_000,
    "same\n" * 5000,
    *[
        f"{generate_text(seed, 40)}\n{' ' * seed}Shared Footer\r\nÉTÉ\n\n"
        for seed in range(2, 26)
    ],
    "shared footer",
    "été\nshared  footer",
    "a b c d e f g h i j\nshared footer",
]
_EDGE_CASE_URLS = [
    None,
    "",
    "example.com/en/",
    "://",
    "http://",
    "http:///en/",
    "http://example.com",
    "http://example.com?/en/",
    "HTTP://WWW.Example.COM/en/x",
    "http://a.www.example.com/en/",
    "http://xwww.example.com/en/#a",
    "a://com/",
    "http://example.com/EN/",
    "http://example.com/en",
    "http://example.com:80/en/",
    "http://example.com./en/",
    "http://badexample.com/en/",
    "http://net/es/",
    "http://a.net/fr/\U0010ffff",
    "http://É.net/es/\n",
    "http://.net/fr/",
    "x?u=http://a.net/es/?v=http://b.com/",
    "http://internet/es/",
    "http://net.org/es/",
]


def _write_tables(output_dir: Path, **tables: Sequence[tuple]) -> str:
    for name, columns in _SCHEMAS.items():
        rows = [dict(zip(columns, row, strict=True)) for row in tables.get(name, [])]
        pq.write_table(
            pa.Table.from_pylist(rows, pa.schema(columns)),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


@pytest.fixture(scope="session")
def odd_corpus_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return a directory of tables that consist mostly of edge cases."""
    sources = ["web", None, "Web"]
    return _write_tables(
        tmp_path_factory.mktemp("odd-corpus"),
        documents=[
            (doc_id, text, None, sources[doc_id % 3], None)
            for doc_id, text in enumerate(_EDGE_CASE_TEXTS, -3)
        ],
        pages=[
            (page_id, url, _EDGE_CASE_TEXTS[page_id % 20])
            for page_id, url in enumerate(_EDGE_CASE_URLS, -3)
        ],
        labels=[(doc_id, [0, 1, None][doc_id % 3]) for doc_id in range(-3, 15)],
    )


@pytest.fixture(scope="session")
def empty_corpus_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return a directory containing every table with no rows."""
    return _write_tables(tmp_path_factory.mktemp("empty-corpus"))


@pytest.fixture(params=["sample_dir", "odd_corpus_dir", "empty_corpus_dir"])
def corpus_dir(request: pytest.FixtureRequest) -> str:
    """Parametrize a test over the sample, edge-case and empty corpus directories."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def many_pieces(spark: SparkSession) -> Iterator[None]:
    """Disable partition coalescing and use tiny Arrow batches, so that groups span partition and batch boundaries."""
    spark_conf = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "37",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with scoped_settings(spark, spark_conf):
        yield
