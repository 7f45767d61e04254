"""Flattening, data quality checks and revision tracking for parsed advisories."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flawlake.frames import skew_join
from flawlake.jobs import derived
from flawlake.operators import flatten, quality, revisions
from flawlake.schema import FIX_KEY
from flawlake.sources.datasets import read_dataset
from flawlake.sources.folders import locate
from flawlake.sources.lake import Lake


def load_advisory_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse all validated documents into advisory records and return counts per source and load date.

    Downstream analyses read these records, which retain the ranges, listed versions, severities and
    withdrawals that the published tables drop.
    """
    lake = Lake.scratch(spark, "advisory-records")
    derived.store_advisory_records(
        lake, locate(read_dataset(spark, data_dir, "validated_files"), "validated")
    )
    advisories = read_dataset(spark, lake.root, "advisories")
    return advisories.groupBy("source", "load_date").agg(
        F.count("*").alias("records"),
        F.count_distinct("id").alias("advisory_count"),
        F.count("withdrawn").alias("withdrawn_records"),
    )


def flatten_fixed_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten all parsed advisories into ``fixed_versions`` rows.

    Returns one row per range event with a fixed version, along with its load date. Duplicates are preserved.
    """
    return flatten.to_fixed_version_rows(
        flatten.with_load_day(read_dataset(spark, data_dir, "advisories"))
    )


def unnest_range_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode range events, including each event's position in its record.

    Returns one row per event key, so the nested data can be queried with plain SQL. Positions are
    1-based.
    """
    return flatten.explode_events(read_dataset(spark, data_dir, "advisories"))


def affected_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair each introduced version with the version that ends its affected interval.

    ``fixed_versions`` does not show where a vulnerability was introduced, because introductions and fixes
    are separate events. ``end_kind`` is ``fixed``, ``last_affected`` or ``open``.
    """
    return flatten.explode_intervals(read_dataset(spark, data_dir, "advisories"))


def range_defects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ranges with incomplete, duplicate or conflicting events.

    Returns one row per range and ``defect``: ``no_events``, ``bad_start``, ``not_one_key``,
    ``empty_value``, ``repeated_event``, ``mixed_ends`` or ``bad_semver``. These ranges should be
    reported upstream.
    """
    return quality.find_invalid_ranges(read_dataset(spark, data_dir, "advisories"))


def required_value_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find records with nulls in fields that the schema declares non-nullable.

    Neither validation nor parsing rejects nulls. Returns one row per record and field, with the number
    of occurrences.
    """
    return quality.find_null_violations(read_dataset(spark, data_dir, "advisories"))


def field_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the completeness of each field per source.

    Null and empty values are counted separately. Check ``filled_share`` before relying on a field in a
    report.
    """
    return quality.compute_completeness(read_dataset(spark, data_dir, "advisories"))


def latest_vulnerabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest revision of each advisory in ``vulnerabilities``.

    ``modified`` is compared as a timestamp rather than a string, so UTC offsets and fractional seconds
    sort correctly. ``stored_rows`` is the advisory's row count before deduplication.
    """
    return revisions.get_latest_stored_rows(
        read_dataset(spark, data_dir, "vulnerabilities")
    )


def upsert_current_vulnerabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert records into a table with one row per advisory and return the table.

    Only a newer revision updates a row. ``outcome`` is ``inserted``, ``updated`` or ``unchanged``.
    Records without an ID or a valid ``modified`` timestamp are quarantined in a separate table.
    """
    lake = Lake.scratch(spark, "current-vulnerabilities")
    advisories = read_dataset(spark, data_dir, "advisories")
    derived.seed_current_vulnerabilities(
        lake, read_dataset(spark, data_dir, "vulnerabilities")
    )
    derived.merge_revisions(lake, advisories)
    derived.store_rejected_records(lake, advisories)
    return derived.current_vulnerabilities(lake).read()


def sync_current_fixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync the current fixes table with the latest records and return each fix's change type.

    The append-only ``fixed_versions`` table retains fixes that a later revision removed. This result
    labels each fix ``kept``, ``inserted`` or ``deleted``.
    """
    lake = Lake.scratch(spark, "current-fixes")
    derived.seed_current_fixes(lake, read_dataset(spark, data_dir, "fixed_versions"))
    changes = derived.sync_fixes(lake, read_dataset(spark, data_dir, "advisories"))
    unchanged_fixes = skew_join(
        derived.current_fixes(lake).read(), changes, FIX_KEY, "left_anti"
    )
    return changes.unionByName(unchanged_fixes.withColumn("change", F.lit("kept")))


def vulnerability_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the SCD Type 2 history of each advisory's description and return each version's validity period.

    A new version starts when the summary, details, aliases or withdrawal change. The history supports
    point-in-time queries; ``valid_to`` is exclusive, and null for the current version.
    """
    history = derived.store_history(
        Lake.scratch(spark, "history"), read_dataset(spark, data_dir, "advisories")
    )
    return history.read().select(
        "vulnerability_id", "version_no", "record_id", "valid_from", "valid_to"
    )


def revision_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff each advisory revision's text, aliases and fixes against the previous revision.

    Returns one row per record that has a predecessor. Most reloads contain no meaningful changes; this
    identifies those that do.
    """
    return revisions.diff_revisions(read_dataset(spark, data_dir, "advisories"))
