"""Flatten nested records into rows. None of these transformations requires a shuffle."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flawlake.functions.dates import date_partition_columns
from flawlake.functions.records import entries, version_intervals
from flawlake.schema import DAY_KEY


def with_load_day(advisories: DataFrame) -> DataFrame:
    """Add the ``year``, ``month`` and ``day`` partition columns derived from ``load_date``."""
    return advisories.withColumns(date_partition_columns(F.col("load_date")))


def to_vulnerability_rows(records: DataFrame, *extra_columns: str) -> DataFrame:
    """Project each record to a row of the vulnerabilities table."""
    metadata_cols = (
        "summary",
        "details",
        "aliases",
        "modified",
        "published",
        "schema_version",
    )
    return records.select(
        F.col("id").alias("vulnerability_id"), *metadata_cols, *DAY_KEY, *extra_columns
    )


def to_fixed_version_rows(records: DataFrame) -> DataFrame:
    """Return one fixed_versions row per event with a ``fixed`` value, without deduplicating.

    ``introduced_version`` is read from the same event, so it is almost always null. Use
    ``explode_intervals`` to pair a fix with the version that starts its interval.
    """
    event = F.col("event")
    return (
        records.select("id", *DAY_KEY, F.inline(entries("package", "ranges")))
        .withColumn("events", F.explode("ranges.events"))
        .withColumn("event", F.explode("events"))
        .filter(event["fixed"].isNotNull())
        .select(
            F.col("id").alias("vulnerability_id"),
            F.col("package.name").alias("package_name"),
            "package.ecosystem",
            event["fixed"].alias("fixed_version"),
            event["introduced"].alias("introduced_version"),
            *DAY_KEY,
        )
    )


def explode_ranges(advisories: DataFrame) -> DataFrame:
    """Return one row per non-null range, with 1-based indexes. Null elements still count towards the indexes."""
    return (
        advisories.select(
            "record_id",
            "id",
            F.posexplode(entries("package", "ranges")).alias("entry_index", "entry"),
        )
        .select("*", F.posexplode("entry.ranges").alias("range_index", "range"))
        .filter(F.col("range").isNotNull())
        .select(
            "record_id",
            (F.col("entry_index") + 1).alias("entry_no"),
            (F.col("range_index") + 1).alias("range_no"),
            F.col("id").alias("vulnerability_id"),
            F.col("entry.package.name").alias("package_name"),
            F.col("range.type").alias("range_type"),
            "range.events",
        )
    )


def explode_events(advisories: DataFrame) -> DataFrame:
    """Return one row per key of each range event."""
    events = explode_ranges(advisories).select(
        "*", F.posexplode("events").alias("event_index", "event")
    )
    return events.select(
        "record_id",
        "entry_no",
        "range_no",
        (F.col("event_index") + 1).alias("event_no"),
        F.explode("event").alias("event_kind", "event_value"),
        "vulnerability_id",
        "package_name",
        "range_type",
    )


def explode_intervals(advisories: DataFrame) -> DataFrame:
    """Return one row per ``introduced`` event, with the version that ends its interval."""
    intervals = explode_ranges(advisories).select(
        "*", F.inline(version_intervals(F.col("events")))
    )
    return intervals.select(
        "record_id",
        "entry_no",
        "range_no",
        "event_no",
        "vulnerability_id",
        "package_name",
        "range_type",
        "introduced_version",
        "end_version",
        "end_kind",
    )
