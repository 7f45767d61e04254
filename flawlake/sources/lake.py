"""The tables that the daily load maintains under one root folder."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from flawlake.schema import (
    ADVISORIES_SCHEMA,
    DAY_KEY,
    DAY_SCHEMA,
    FIXED_VERSIONS_SCHEMA,
    VULNERABILITIES_SCHEMA,
)
from flawlake.sources.folders import FOLDER
from flawlake.sources.keyed_tables import KeyedTable
from flawlake.sources.scratch import create_scratch_folder
from flawlake.sources.tables import Table, write_concurrently

TABLE_FORMAT_SETTING = "spark.flawlake.tableFormat"

_LOCATION_SCHEMA = f"source string, {DAY_SCHEMA}, file string"
_VALIDATION_SCHEMA = "status string, reason string"
_AUDIT_SCHEMA = (
    "source string, run_date string, status string, files bigint, share double"
)
# JSON compresses well and is slow to parse, so zone tables use small files and row groups.
_ZONE_OPTIONS = {
    "partition_by": FOLDER,
    "rows_per_file": 500_000,
    "row_group_bytes": 8 * 1024 * 1024,
}


class Lake:
    """A root folder containing the zones, logs and published tables. Each is created on first write.

    Zones pack documents into Parquet to avoid the small files problem of one file per document.
    The two published tables are stored in ``table_format``, which defaults to the session's
    ``spark.flawlake.tableFormat`` setting, or to Parquet if that is unset.

    Attributes:
        raw: Every document from every daily snapshot.
        staged: The validation result for each file, with the text of those that passed the date filter.
        validated: The accepted documents, unchanged.
        quarantine: The rejected documents and their rejection reasons.
        outcomes: One validation status per checked file.
        audit: File counts per source, day and status.
        archive_log: One status per archive, plus one for each source that delivered no archive.
        intake_log: One outcome per archive and standalone document in a checked zone.
        vulnerabilities: One row per loaded document.
        fixed_versions: One row per range event that specifies a fix.
        advisories: The validated documents with all nested fields, for analysis.
    """

    def __init__(
        self, spark: SparkSession, root: str, table_format: str | None = None
    ) -> None:
        self.spark, self.root = spark, root.rstrip("/")
        table_format = table_format or spark.conf.get(TABLE_FORMAT_SETTING, "parquet")
        self.raw = self.table(
            "raw",
            f"{_LOCATION_SCHEMA}, size_bytes bigint, value string",
            **_ZONE_OPTIONS,
        )
        self.staged = self.table(
            "staged",
            f"{_LOCATION_SCHEMA}, {_VALIDATION_SCHEMA}, value string",
            **_ZONE_OPTIONS,
        )
        self.validated = self.table(
            "validated",
            f"{_LOCATION_SCHEMA}, value string",
            rebalance=False,
            **_ZONE_OPTIONS,
        )
        self.quarantine = self.table(
            "quarantine",
            f"{_LOCATION_SCHEMA}, {_VALIDATION_SCHEMA}, value string",
            **_ZONE_OPTIONS,
        )
        self.outcomes = self.table(
            "outcomes", f"{_LOCATION_SCHEMA}, {_VALIDATION_SCHEMA}", partition_by=FOLDER
        )
        self.audit = self.table("audit", _AUDIT_SCHEMA, partition_by=["run_date"])
        self.archive_log = self.table(
            "archive_log",
            f"{_LOCATION_SCHEMA}, {_VALIDATION_SCHEMA}, members bigint",
            **_ZONE_OPTIONS,
        )
        self.intake_log = self.table(
            "intake_log",
            f"{_LOCATION_SCHEMA}, outcome string, reason string",
            partition_by=FOLDER,
        )
        published_options = {
            "partition_by": DAY_KEY,
            "sort_by": ["vulnerability_id"],
            "format": table_format,
        }
        self.vulnerabilities = self.table(
            "vulnerabilities", VULNERABILITIES_SCHEMA, **published_options
        )
        self.fixed_versions = self.table(
            "fixed_versions",
            FIXED_VERSIONS_SCHEMA,
            rows_per_file=8_000_000,
            **published_options,
        )
        self.advisories = self.table(
            "advisories",
            f"{ADVISORIES_SCHEMA}, {DAY_SCHEMA}",
            partition_by=DAY_KEY,
            sort_by=["id"],
        )

    @classmethod
    def scratch(
        cls, spark: SparkSession, label: str, table_format: str | None = None
    ) -> Lake:
        """Create an empty lake in the cluster's shared folder."""
        return cls(spark, create_scratch_folder(spark, label).path, table_format)

    @property
    def published(self) -> dict[str, Table]:
        """The two published tables by name, in the order a load writes them."""
        return {
            "vulnerabilities": self.vulnerabilities,
            "fixed_versions": self.fixed_versions,
        }

    def read_published(self) -> dict[str, DataFrame]:
        """Read both published tables, keyed by name. A missing table is read as empty."""
        return {
            name: table.read(missing_ok=True) for name, table in self.published.items()
        }

    def change_published(self, update_table: Callable[[str, Table], object]) -> None:
        """Call ``update_table(name, table)`` for both published tables concurrently."""
        write_concurrently(
            self.spark,
            *[
                partial(update_table, name, table)
                for name, table in self.published.items()
            ],
        )

    def table(self, name: str, columns: str, **options: Any) -> Table:
        """Return a table in this lake; see ``Table`` for the layout options."""
        return Table(self.spark, f"{self.root}/{name}", columns, **options)

    def keyed_table(self, name: str, columns: str, keys: Sequence[str]) -> KeyedTable:
        """Return a table in this lake that is bucketed for reads and updates by key."""
        return KeyedTable(self.spark, f"{self.root}/{name}", columns, keys)
