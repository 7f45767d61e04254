"""Ingestion queries: archive extraction, the validation gate and raw snapshot analysis."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flawlake.functions.basics import flatten_arrays
from flawlake.functions.records import fixed_values
from flawlake.jobs import intake, publish
from flawlake.operators import gate, loads, parsing, snapshots
from flawlake.run_date import RunDate
from flawlake.schema import DAY_KEY, SOURCES
from flawlake.sources.archives import unpack
from flawlake.sources.datasets import read_dataset
from flawlake.sources.folders import (
    filter_feed_files,
    locate,
    filter_raw_documents,
    zone_path,
)
from flawlake.sources.lake import Lake

# Queries must be reproducible, so they default to a fixed date, whereas the CLI commands default to yesterday.
DEFAULT_RUN_DATE = RunDate.of(2025, 2, 28)


def _read_raw_documents(
    spark: SparkSession, data_dir: str, run_date: RunDate | None = None
) -> DataFrame:
    return filter_raw_documents(read_dataset(spark, data_dir, "raw_files"), run_date)


def _with_fix_row_count(documents: DataFrame) -> DataFrame:
    """Return one row per raw document, with its path and the number of rows it contributes to the fix table."""
    return parsing.parse_records(documents).select(
        zone_path("raw").alias("path"),
        F.col("id").alias("vulnerability_id"),
        *DAY_KEY,
        F.size(fixed_values(flatten_arrays(F.col("affected.ranges"))))
        .cast("bigint")
        .alias("fix_rows"),
    )


def daily_ingest(
    spark: SparkSession, data_dir: str, run_date: RunDate = DEFAULT_RUN_DATE
) -> DataFrame:
    """Extract and validate one day's archives; list the valid or incomplete documents modified that day.

    Sources send a full snapshot every day, so only this small increment needs loading. A corrupt archive
    is skipped entirely, and a later archive member overwrites an earlier one with the same name.
    """
    lake = Lake.scratch(spark, "daily-ingest")
    intake.ingest_day(
        lake,
        locate(read_dataset(spark, data_dir, "raw_archives"), "raw", run_date),
        run_date,
    )
    modified_documents = lake.staged.read().filter(
        F.col("status").isin("valid", "missing_fields")
    )
    return modified_documents.select("source", "file", "status", "value")


def daily_gate(
    spark: SparkSession, data_dir: str, run_date: RunDate = DEFAULT_RUN_DATE
) -> DataFrame:
    """Route one day's raw documents to the validated zone or quarantine; return each file's status.

    ``status`` is ``valid``, ``skipped`` (modified on another day), ``missing_fields``, ``corrupt``
    or ``error``. It explains why a document was or was not loaded into the tables.
    """
    lake = Lake.scratch(spark, "daily-gate")
    intake.run_gate(lake, _read_raw_documents(spark, data_dir, run_date), run_date)
    return lake.outcomes.read().select("source", "file", "status")


def expand_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the files in all ZIP archives, and the archives that are corrupt or empty.

    Use this to inspect the contents of a download. Each file is returned with its original text; an
    archive with no usable files produces one row, with ``member_no`` 0.
    """
    return unpack(
        read_dataset(spark, data_dir, "raw_archives").filter(
            F.col("path").endswith(".zip")
        )
    ).drop("reason")


def archive_punctuality(
    spark: SparkSession, data_dir: str, grace_hours: float = 6.0
) -> DataFrame:
    """Report per source and day whether archives were on time for the daily run, late or missing.

    An archive is late if it lands more than ``grace_hours`` after its day has ended. In that case the
    daily run missed it and should be rerun.
    """
    archives = filter_feed_files(
        locate(read_dataset(spark, data_dir, "raw_archives"), "raw"), ".zip"
    )
    return loads.check_archive_timeliness(archives, SOURCES, grace_hours)


def validate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accept or quarantine every raw file based on its format and required keys; return each file's status.

    Unlike the validation gate, this ignores paths and dates, so it shows the quality of all data a source sends.
    ``missing_keys`` lists the required keys absent from an incomplete document.
    """
    validation_table = intake.sort_by_form(
        Lake.scratch(spark, "validation"), read_dataset(spark, data_dir, "raw_files")
    )
    return validation_table.read().select("path", "status", "missing_keys")


def validation_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return file counts per source, day and validation status.

    ``share`` is the fraction of the source's files for that day, so a broken feed stands out regardless
    of its size.
    """
    lake = Lake.scratch(spark, "audit")
    intake.write_audit(lake, gate.judge(_read_raw_documents(spark, data_dir)))
    return lake.audit.read()


def replay_quarantine(
    spark: SparkSession,
    data_dir: str,
    required: Sequence[str] = ("id", "affected", "modified"),
) -> DataFrame:
    """Validate all days, then publish and list the quarantined documents that pass with fewer required keys.

    Many otherwise valid advisories have no aliases. ``fix_rows`` is the number of rows each recovered
    document adds to the fix table.
    """
    lake = Lake.scratch(spark, "quarantine-release")
    intake.run_gate(lake, _read_raw_documents(spark, data_dir))
    return _with_fix_row_count(publish.release_quarantine(lake, required))


def parse_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store all raw files as typed records; return one summary row per file, including malformed files.

    A type mismatch discards only the affected field. The summary contains the ID, array lengths
    and severity, which is enough to detect data loss during parsing.
    """
    typed_table = publish.store_typed_records(
        Lake.scratch(spark, "parsing"), read_dataset(spark, data_dir, "raw_files")
    )
    return parsing.summarize_records(typed_table.read())


def schema_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the keys that appear in source data but not in the declared schema.

    Returns one row per source, ``level`` (document, entry or range) and key, with the number of files
    containing it and the date it was first seen. A growing count suggests adding the key to the schema.
    """
    return snapshots.find_undeclared_keys(_read_raw_documents(spark, data_dir))


def missed_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the revisions that no daily run loads because they were not delivered on their modification date.

    Returns one row per source, file and ``modified``, with the date it was first seen.
    Use ``recover_missed_updates`` to publish them.
    """
    return snapshots.find_missed_revisions(_read_raw_documents(spark, data_dir))


def recover_missed_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill and list the revisions missed by daily runs, publishing each under the date it was first seen.

    Without this, an update is missing from the tables until its advisory is modified again.
    """
    lake = Lake.scratch(spark, "missed-updates")
    return _with_fix_row_count(
        publish.publish_missed_revisions(lake, _read_raw_documents(spark, data_dir))
    )


def snapshot_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the files added, changed and removed between each source's consecutive snapshots.

    Full file contents are compared, so this also detects deletions and edits that left ``modified`` unchanged.
    """
    return snapshots.diff_snapshots(_read_raw_documents(spark, data_dir))
