"""Expose the tables and datasets in a lake or data directory as Spark SQL views."""

from __future__ import annotations

import re
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame

from flawlake.jobs import derived
from flawlake.sources.datasets import DATASET_SCHEMAS, read_dataset
from flawlake.sources.files import FileSystem
from flawlake.sources.lake import Lake
from flawlake.streaming import advisories, documents


def get_readers(lake: Lake) -> dict[str, Callable[[], DataFrame]]:
    """Return a reader function for each dataset and table, keyed by view name."""
    tables = {
        "raw": lake.raw,
        "validated": lake.validated,
        "quarantine": lake.quarantine,
        "outcomes": lake.outcomes,
        "audit": lake.audit,
        "archive_log": lake.archive_log,
        "intake_log": lake.intake_log,
        "current_vulnerabilities": derived.current_vulnerabilities(lake),
        "current_fixes": derived.current_fixes(lake),
        "alias_groups": derived.alias_groups(lake),
        "feed_health": documents.feed_health_table(lake),
        "revision_feed": documents.revision_feed_table(lake),
        "current_advisories": advisories.current_advisories_table(lake),
        "hourly_changes": advisories.hourly_changes_table(lake),
        "update_bursts": advisories.update_bursts_table(lake),
        "fix_transitions": advisories.fix_transitions(lake),
        "inventory_alerts": advisories.inventory_alerts_table(lake),
    }
    dataset_readers = {
        name: partial(read_dataset, lake.spark, lake.root, name)
        for name in DATASET_SCHEMAS
    }
    return {**dataset_readers, **{name: table.read for name, table in tables.items()}}


def register_views(lake: Lake, *names: str) -> None:
    """Register the current snapshot of each named table as a temporary view."""
    readers = get_readers(lake)
    for name in names:
        readers[name]().createOrReplaceTempView(name)


def run_sql(lake: Lake, statement: str) -> DataFrame:
    """Run a SQL statement. Only tables named in it are registered, since opening a table triggers a file listing."""
    fs = FileSystem(lake.spark, lake.root)
    referenced_tables = set(re.findall(r"\w+", statement.lower())) & set(
        get_readers(lake)
    )
    register_views(
        lake,
        *[
            name
            for name in referenced_tables
            if fs.find(lake.root, f"{{{name},{name}.parquet}}")
        ],
    )
    return lake.spark.sql(statement)
