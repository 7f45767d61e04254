"""Helpers for building small test inputs and comparing results as multisets of rows."""

from __future__ import annotations

import io
from collections import Counter
from collections.abc import Iterable, Mapping, Sequence
from contextlib import redirect_stdout
from pathlib import Path
from typing import Any

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from flawlake.sources.datasets import DATASET_SCHEMAS

Record = dict[str, Any]

_STRING_LIST = pa.list_(pa.string())
_STRING_MAP = pa.map_(pa.string(), pa.string())
_TIMESTAMP = pa.timestamp("us")


def _string_fields(*names: str) -> dict[str, pa.DataType]:
    return dict.fromkeys(names, pa.string())


_RANGE_STRUCT = pa.struct(
    {**_string_fields("type", "repo"), "events": pa.list_(_STRING_MAP)}
)
_AFFECTED_STRUCT = pa.struct(
    {
        "package": pa.struct(_string_fields("name", "ecosystem", "purl")),
        "ranges": pa.list_(_RANGE_STRUCT),
        "versions": _STRING_LIST,
        "database_specific": _STRING_MAP,
    }
)
_METADATA_FIELDS = {
    **_string_fields("summary", "details"),
    "aliases": _STRING_LIST,
    **_string_fields("modified", "published"),
}
_FILE_COLUMNS = {"path": pa.string(), "landed_at": _TIMESTAMP, "value": pa.string()}
_INVENTORY_COLUMNS = {
    "service_id": pa.int64(),
    **_string_fields("ecosystem", "package_name", "installed_version"),
}
_DATASET_COLUMNS = {
    "raw_archives": {
        "path": pa.string(),
        "landed_at": _TIMESTAMP,
        "content": pa.binary(),
    },
    "raw_files": _FILE_COLUMNS,
    "validated_files": _FILE_COLUMNS,
    "advisories": {
        "record_id": pa.int64(),
        "source": pa.string(),
        "load_date": pa.date32(),
        "landed_at": _TIMESTAMP,
        "id": pa.string(),
        **_METADATA_FIELDS,
        "database_specific": _STRING_MAP,
        "refs": pa.list_(pa.struct(_string_fields("type", "url"))),
        "affected": pa.list_(_AFFECTED_STRUCT),
        "schema_version": pa.string(),
        "severity": pa.list_(pa.struct(_string_fields("type", "score"))),
        "withdrawn": pa.string(),
        "related": _STRING_LIST,
    },
    "vulnerabilities": {
        **_string_fields("vulnerability_id"),
        **_METADATA_FIELDS,
        **_string_fields("schema_version", "year", "month", "day"),
    },
    "fixed_versions": _string_fields(
        "vulnerability_id",
        "package_name",
        "ecosystem",
        "fixed_version",
        "introduced_version",
        "year",
        "month",
        "day",
    ),
    "lookup_requests": {
        "request_id": pa.int64(),
        "requested_at": _TIMESTAMP,
        **_string_fields("kind", "term"),
    },
    "package_inventory": _INVENTORY_COLUMNS,
    "system_inventory": _INVENTORY_COLUMNS,
    "commit_log": {
        **_string_fields("commit_id", "repository"),
        "parents": _STRING_LIST,
        "tags": _STRING_LIST,
        "committed_at": _TIMESTAMP,
    },
}


def write_rows(path: Path, dataset: str, rows: Sequence[Record]) -> None:
    """Write rows to a single Parquet file using the dataset's schema. Missing columns are written as null."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(list(rows), pa.schema(_DATASET_COLUMNS[dataset])), path
    )


def write_datasets(data_dir: Path, **datasets: Sequence[Record]) -> str:
    """Write every dataset to ``data_dir`` and return its path. Omitted datasets are written with no rows."""
    for name in DATASET_SCHEMAS:
        write_rows(data_dir / f"{name}.parquet", name, datasets.get(name, []))
    return str(data_dir)


def write_files(root: Path, contents_by_path: Mapping[str, str | bytes]) -> str:
    """Write text or binary files under ``root`` and return its path."""
    for relative_path, content in contents_by_path.items():
        (root / relative_path).parent.mkdir(parents=True, exist_ok=True)
        (root / relative_path).write_bytes(
            content.encode() if isinstance(content, str) else content
        )
    return str(root)


def read_rows(data_dir: str, dataset: str) -> list[Record]:
    """Read a dataset as a list of Python dicts."""
    return pq.read_table(f"{data_dir}/{dataset}.parquet").to_pylist(
        maps_as_pydicts="strict"
    )


def run_duckdb_query(data_dir: str, query: str) -> list[tuple]:
    """Run a DuckDB query against the datasets in ``data_dir`` and return all rows."""
    connection = duckdb.connect()
    for name in DATASET_SCHEMAS:
        connection.execute(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
    return connection.sql(query).fetchall()


def list_data_files(table_dir: str) -> set[Path]:
    """Return the paths of a table's data files, relative to ``table_dir``."""
    relative_paths = (
        path.relative_to(table_dir) for path in Path(table_dir).rglob("part-*")
    )
    return {path for path in relative_paths if not str(path).startswith(("_", "."))}


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan. Once ``df`` has been collected, this is the final executed plan."""
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def create_df(
    spark: SparkSession,
    ddl_or_dataset: str,
    rows: Iterable[Sequence[Any] | Mapping[str, Any]],
) -> DataFrame:
    """Create a DataFrame from tuples or dicts, with the schema given as a DDL string or a dataset name."""
    schema = StructType.fromDDL(DATASET_SCHEMAS.get(ddl_or_dataset, ddl_or_dataset))
    records = [
        row if isinstance(row, Mapping) else dict(zip(schema.names, row, strict=True))
        for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def evaluate(
    spark: SparkSession,
    expression: Column,
    values: Iterable[Any],
    data_type: str = "string",
) -> list[Any]:
    """Evaluate an expression with each value as column ``x`` and return the results in input order.

    Repartitioning forces evaluation in Spark tasks; on a local relation the optimizer would evaluate it instead.
    """
    indexed_df = create_df(
        spark, f"number int, x {data_type}", enumerate(values)
    ).repartition(8)
    return [
        result
        for _, result in sorted(indexed_df.select("number", expression).collect())
    ]


def _normalize_value(value: Any) -> Any:
    if isinstance(value, float):
        return round(value, 9)
    if isinstance(value, list | tuple):
        return tuple(map(_normalize_value, value))
    return value


def assert_rows_equal(
    actual: DataFrame | Iterable[Sequence[Any]], expected: Iterable[Sequence[Any]]
) -> None:
    """Assert that both inputs contain the same rows with the same counts, ignoring order."""
    rows = actual.collect() if isinstance(actual, DataFrame) else actual
    actual_counts = Counter(map(_normalize_value, rows))
    expected_counts = Counter(map(_normalize_value, expected))
    missing = list((expected_counts - actual_counts).elements())
    unexpected = list((actual_counts - expected_counts).elements())
    assert (
        not missing and not unexpected
    ), f"{len(missing)} missing, such as {missing[:3]}\n{len(unexpected)} unexpected, such as {unexpected[:3]}"
