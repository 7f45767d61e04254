"""Select the latest revision of each advisory and track changes between revisions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flawlake.frames import max_row_per_key
from flawlake.functions.basics import distinct_values
from flawlake.functions.dates import parse_utc_timestamp
from flawlake.functions.records import distinct_fixes
from flawlake.functions.text import digest
from flawlake.operators.scans import split_into_blocks, with_running_aggregates
from flawlake.schema import DAY_KEY, ID, LOAD_ORDER


def filter_records_with_id(advisories: DataFrame) -> DataFrame:
    """Rename ``id`` to ``vulnerability_id`` and drop records where it is null."""
    return advisories.withColumnRenamed("id", ID).filter(F.col(ID).isNotNull())


def get_latest_records(advisories: DataFrame, *columns: str | Column) -> DataFrame:
    """Select ``vulnerability_id`` and the given columns or expressions from each advisory's last loaded record."""
    return max_row_per_key(
        filter_records_with_id(advisories), [ID], LOAD_ORDER, columns
    )


def get_active_records(advisories: DataFrame, *columns: str | Column) -> DataFrame:
    """Like ``get_latest_records``, but exclude advisories whose latest record is withdrawn."""
    return (
        get_latest_records(advisories, "withdrawn", *columns)
        .filter(F.col("withdrawn").isNull())
        .drop("withdrawn")
    )


def get_withdrawn_ids(advisories: DataFrame) -> DataFrame:
    """Return the IDs whose latest record is withdrawn; an earlier withdrawal may have been reverted."""
    return (
        get_latest_records(advisories, "withdrawn")
        .filter(F.col("withdrawn").isNotNull())
        .select(ID)
    )


def get_latest_stored_rows(vulnerabilities: DataFrame) -> DataFrame:
    """Return each advisory's stored row with the latest ``modified`` timestamp, plus its ``stored_rows`` count."""
    rows = vulnerabilities.filter(F.col(ID).isNotNull()).withColumn(
        "modified_at", parse_utc_timestamp(F.col("modified"))
    )
    latest_row = F.max(
        F.struct("modified_at", *DAY_KEY, "modified", "summary", "details")
    ).alias("newest")
    return (
        rows.groupBy(ID)
        .agg(latest_row, F.count("*").alias("stored_rows"))
        .select(
            ID,
            "newest.summary",
            "newest.details",
            "newest.modified",
            "newest.modified_at",
            "stored_rows",
        )
    )


def build_description_history(advisories: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of advisory descriptions, valid from ``valid_from`` to ``valid_to`` (exclusive).

    Only the last record of each day is kept, so the window holds at most one row per advisory and day.
    """
    tracked_columns = ("summary", "details", "aliases", "withdrawn")
    daily_latest = max_row_per_key(
        filter_records_with_id(advisories),
        [ID, "load_date"],
        ["record_id"],
        ["record_id", *tracked_columns],
    )
    advisory_window = Window.partitionBy(ID).orderBy("load_date")
    content = F.struct(*tracked_columns)
    changes = daily_latest.withColumn(
        "unchanged", content.eqNullSafe(F.lag(content).over(advisory_window))
    ).filter(~F.col("unchanged"))
    return changes.select(
        ID,
        F.row_number().over(advisory_window).alias("version_no"),
        "record_id",
        F.col("load_date").alias("valid_from"),
        F.lead("load_date").over(advisory_window).alias("valid_to"),
        *tracked_columns,
    )


def diff_revisions(advisories: DataFrame) -> DataFrame:
    """For each record with a previous revision, flag text changes and count added and removed aliases and fixes.

    Text is compared by SHA-256 digest to avoid shuffling it. The previous revision is computed as a running
    maximum in load order, which distributes advisories with very many records across tasks.
    """
    records = filter_records_with_id(advisories).select(
        ID,
        *LOAD_ORDER,
        digest(F.to_json(F.array("summary", "details"))).alias("text"),
        distinct_values(F.col("aliases")).alias("aliases"),
        distinct_fixes().alias("fixes"),
    )
    blocks = split_into_blocks(records, [ID], LOAD_ORDER)
    revision = F.struct(*LOAD_ORDER, "text", "aliases", "fixes")
    revision_pairs = with_running_aggregates(
        blocks.withColumn("older", revision),
        [ID],
        LOAD_ORDER,
        {"older": F.max},
        inclusive=False,
    )
    return revision_pairs.filter(F.col("older").isNotNull()).select(
        "record_id",
        ID,
        F.col("older.record_id").alias("previous_record_id"),
        (F.col("text") != F.col("older.text")).alias("text_changed"),
        F.size(F.array_except("aliases", "older.aliases")).alias("aliases_added"),
        F.size(F.array_except("older.aliases", "aliases")).alias("aliases_removed"),
        F.size(F.array_except("fixes", "older.fixes")).alias("fixes_added"),
        F.size(F.array_except("older.fixes", "fixes")).alias("fixes_removed"),
    )
