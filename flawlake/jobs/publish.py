"""Jobs that load validated documents into the two published tables."""

from __future__ import annotations

import logging
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from flawlake.frames import skew_join
from flawlake.functions.records import entries
from flawlake.jobs.intake import ingest_day, run_gate
from flawlake.operators import gate, snapshots
from flawlake.operators.flatten import to_fixed_version_rows, to_vulnerability_rows
from flawlake.operators.parsing import parse_records, drop_blank_documents
from flawlake.run_date import RunDate
from flawlake.schema import DAY_KEY, DOCUMENT_SCHEMA, REQUIRED_KEYS, SOURCES
from flawlake.session import cached
from flawlake.sources.folders import FOLDER, LOCATION_KEY
from flawlake.sources.lake import Lake
from flawlake.sources.partitions import PartitionScope
from flawlake.sources.scratch import materialize
from flawlake.sources.tables import Table, write_concurrently

log = logging.getLogger(__name__)


@contextmanager
def parsed_once(documents: DataFrame) -> Iterator[DataFrame]:
    """Parse documents with location columns into typed records, drop unused fields and cache for both writes."""
    records = parse_records(drop_blank_documents(documents.select(*DAY_KEY, "value")))
    pruned = records.drop("value", "references", "severity", "database_specific")
    with cached(
        pruned.withColumn("affected", entries("package", "ranges"))
    ) as cached_records:
        yield cached_records


def _log_record_counts(records: DataFrame) -> int:
    record_count = records.count()
    log.info("Loaded %d records", record_count)
    return record_count


def append_records(lake: Lake, records: DataFrame, once_as: str | None = None) -> int:
    """Append typed records with day partition columns to both tables. Returns the record count.

    ``once_as`` is an idempotency key; without it, a repeated call appends duplicate rows.
    """
    record_count = _log_record_counts(records)
    lake.vulnerabilities.append(to_vulnerability_rows(records), once_as)
    lake.fixed_versions.append(to_fixed_version_rows(records), once_as)
    return record_count


def replace_records(lake: Lake, records: DataFrame, days: PartitionScope) -> int:
    """Overwrite the given day partitions of both tables with typed records. Returns the record count.

    Retrying after a failure creates no duplicates, even if only one table was written.
    """
    record_count = _log_record_counts(records)
    write_concurrently(
        lake.spark,
        lambda: lake.vulnerabilities.replace(to_vulnerability_rows(records), days),
        lambda: lake.fixed_versions.replace(to_fixed_version_rows(records), days),
    )
    return record_count


def reload_fixes(lake: Lake, records: DataFrame) -> None:
    """Overwrite the records' day partitions in ``fixed_versions``. A day whose records have no fixes is emptied."""
    lake.fixed_versions.replace(
        to_fixed_version_rows(records), PartitionScope.of(records, DAY_KEY)
    )


def import_partitions(table: Table, df: DataFrame) -> None:
    """Import day partitions from an external copy of a published table. Idempotent.

    Partition type inference reads ``02`` as a number, so the zero padding is restored.
    """
    numeric_columns = [
        name
        for name, data_type in df.dtypes
        if name in DAY_KEY and data_type != "string"
    ]
    table.replace(
        df.withColumns(
            {name: F.format_string("%02d", name) for name in numeric_columns}
        )
    )


def migrate(source: Lake, target: Lake) -> None:
    """Copy both published tables to a lake with another storage format. Idempotent; the source is left intact."""
    if source.root == target.root:
        raise ValueError("A migration needs another folder for the new tables")
    target.change_published(
        lambda table_name, table: table.replace(source.published[table_name].read())
    )


def publish_day(
    lake: Lake, validated: DataFrame, run_date: RunDate, replace: bool = False
) -> int:
    """Publish one day of documents with location columns by append or overwrite. Returns the record count."""
    log.info("Building %s", run_date)
    day = PartitionScope.day(run_date)
    with parsed_once(validated.filter(day.condition)) as records:
        return (
            replace_records(lake, records, day)
            if replace
            else append_records(lake, records)
        )


def run_daily(
    lake: Lake,
    archives: DataFrame,
    run_date: RunDate | None = None,
    now: datetime | None = None,
    sources: Sequence[str] = SOURCES,
    required: Sequence[str] = REQUIRED_KEYS,
) -> int:
    """Ingest and publish archives with location columns, by default for the UTC day before ``now``. Idempotent."""
    run_date = run_date or RunDate.yesterday(now)
    ingest_day(lake, archives, run_date, sources, required)
    return publish_day(
        lake, lake.validated.read(PartitionScope.day(run_date)), run_date, replace=True
    )


def backfill(
    lake: Lake, documents: DataFrame, required: Sequence[str] = REQUIRED_KEYS
) -> int:
    """Validate and publish raw documents with location columns in one batch, equivalent to a daily run per day."""
    days = run_gate(lake, documents, required=required).widened_to(DAY_KEY)
    with parsed_once(lake.validated.read(days)) as records:
        return replace_records(lake, records, days)


def release_quarantine(lake: Lake, required: Sequence[str]) -> DataFrame:
    """Revalidate quarantined documents against the given required keys, then publish and return those that pass.

    They are removed from quarantine last, so an interrupted release is safe to retry.
    """
    incomplete = lake.quarantine.read().filter(F.col("status") == "missing_fields")
    revalidated = gate.judge(incomplete.select(*LOCATION_KEY, "value"), required)
    released = materialize(
        revalidated.filter(F.col("status") == "valid").select(*LOCATION_KEY, "value"),
        "released",
    )
    partitions = _append_new_documents(lake, released)
    still_quarantined = skew_join(
        lake.quarantine.read_to_change(partitions), released, LOCATION_KEY, "left_anti"
    )
    lake.quarantine.rewrite(still_quarantined, partitions)
    return released


def publish_missed_revisions(lake: Lake, documents: DataFrame) -> DataFrame:
    """Publish and return the revisions missed by the date filter, given raw documents with location columns.

    Each is loaded into the partition of the day it was first seen. Idempotent.
    """
    missed = materialize(snapshots.find_missed_documents(documents), "missed")
    _append_new_documents(lake, missed)
    return missed


def _append_new_documents(lake: Lake, documents: DataFrame) -> PartitionScope:
    """Append documents whose location is not yet in the validated zone to both tables. Returns the input's partitions.

    The documents are then upserted into that zone, so rebuilding their day retains them. The append's
    idempotency key is derived from the documents, so retrying after a failure between the steps adds no duplicates.
    """
    partitions = PartitionScope.of(documents, FOLDER)
    if partitions.values:
        unpublished = skew_join(
            documents,
            lake.validated.read_to_change(partitions),
            LOCATION_KEY,
            "left_anti",
        )
        count, digest = unpublished.agg(
            F.count("*"), F.bit_xor(F.xxhash64(*LOCATION_KEY, "value"))
        ).first()
        with parsed_once(unpublished) as records:
            append_records(lake, records, once_as=f"admitted-{count}-{digest}")
        lake.validated.merge(documents, LOCATION_KEY)
    return partitions


def store_typed_records(lake: Lake, files: DataFrame) -> Table:
    """Parse and store ``(path, value)`` rows with the full document schema. Malformed rows retain their raw text."""
    fields = ", ".join(
        f"`{field.name}` {field.dataType.simpleString()}"
        for field in StructType.fromDDL(DOCUMENT_SCHEMA)
    )
    schema = f"path string, malformed boolean, malformed_text string, {fields}"
    table = lake.table("typed_records", schema, rebalance=False)
    records = parse_records(files.select("path", "value"))
    table.replace_all(
        records.withColumn(
            "malformed_text", F.when(F.col("malformed"), F.col("value"))
        ).drop("value")
    )
    return table
