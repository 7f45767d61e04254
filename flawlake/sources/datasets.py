"""Input datasets for the built-in queries.

A data directory stores each dataset as a Parquet file or folder named ``NAME.parquet``. A lake root is also
a valid data directory: if that path does not exist, the reader falls back to the corresponding lake table.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flawlake.frames import empty_frame
from flawlake.functions.dates import partition_date
from flawlake.schema import (
    ADVISORIES_SCHEMA,
    DAY_KEY,
    FIXED_VERSIONS_SCHEMA,
    VULNERABILITIES_SCHEMA,
)
from flawlake.sources.files import FileSystem
from flawlake.sources.folders import zone_path
from flawlake.sources.lake import Lake
from flawlake.sources.tables import write_concurrently

_DOCUMENT_FILES_SCHEMA = "path string, landed_at timestamp_ntz, value string"
_INVENTORY_SCHEMA = (
    "service_id bigint, ecosystem string, package_name string, installed_version string"
)

DATASET_SCHEMAS = {
    "raw_archives": "path string, landed_at timestamp_ntz, content binary",
    "raw_files": _DOCUMENT_FILES_SCHEMA,
    "validated_files": _DOCUMENT_FILES_SCHEMA,
    "advisories": ADVISORIES_SCHEMA,
    "vulnerabilities": VULNERABILITIES_SCHEMA,
    "fixed_versions": FIXED_VERSIONS_SCHEMA,
    "lookup_requests": "request_id bigint, requested_at timestamp_ntz, kind string, term string",
    "package_inventory": _INVENTORY_SCHEMA,
    "system_inventory": _INVENTORY_SCHEMA,
    "commit_log": (
        "commit_id string, repository string, parents array<string>, tags array<string>, committed_at timestamp_ntz"
    ),
}

_LAKE_READERS: dict[str, Callable[[Lake], DataFrame]] = {
    "raw_files": lambda lake: _to_file_rows(lake.raw.read(), "raw"),
    "validated_files": lambda lake: _to_file_rows(lake.validated.read(), "validated"),
    "advisories": lambda lake: lake.advisories.read().drop(*DAY_KEY),
    "vulnerabilities": lambda lake: lake.vulnerabilities.read(),
    "fixed_versions": lambda lake: lake.fixed_versions.read(),
}


def read_dataset(
    spark: SparkSession, data_dir: str, name: str, table_format: str | None = None
) -> DataFrame:
    """Read a dataset with its declared schema. Fails if it does not exist. See ``Lake`` for ``table_format``."""
    path = f"{data_dir}/{name}.parquet"
    if name in _LAKE_READERS and not FileSystem(spark, path).exists(path):
        return _LAKE_READERS[name](Lake(spark, data_dir, table_format))
    return spark.read.schema(DATASET_SCHEMAS[name]).parquet(path)


def read_optional(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an optional dataset, returning an empty DataFrame if it does not exist."""
    exists = FileSystem(spark, data_dir).exists(f"{data_dir}/{name}.parquet")
    return (
        read_dataset(spark, data_dir, name)
        if exists
        else empty_frame(spark, DATASET_SCHEMAS[name])
    )


def copy_to_scratch_lake(
    spark: SparkSession, data_dir: str, *names: str, table_format: str | None = None
) -> Lake:
    """Copy the named published tables (both by default) to a scratch lake that a job can safely modify."""
    lake = Lake.scratch(spark, "tables", table_format)
    source_tables = {
        name: read_dataset(spark, data_dir, name) for name in names or lake.published
    }
    write_concurrently(
        spark,
        *[
            partial(lake.published[name].append, rows)
            for name, rows in source_tables.items()
        ],
    )
    return lake


def _to_file_rows(documents: DataFrame, zone: str) -> DataFrame:
    """Convert documents to file rows. Zones store no arrival time, so ``landed_at`` is the partition day's end."""
    day_end = F.date_add(partition_date(), 1).cast("timestamp_ntz")
    return documents.select(
        zone_path(zone).alias("path"), day_end.alias("landed_at"), "value"
    )
