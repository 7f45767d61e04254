"""Detect schema drift, revisions and file changes in the raw zone's snapshots that the daily load misses."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from flawlake.frames import skew_join, with_column_evaluated_once
from flawlake.functions.basics import flatten_arrays, let
from flawlake.functions.dates import partition_date_string, extract_date_string
from flawlake.functions.json_text import (
    keys_of,
    missing_keys,
    extract_nested_objects,
    parse_shallow_object,
    extract_string_fields,
)
from flawlake.functions.text import digest
from flawlake.schema import DOCUMENT_SCHEMA, REQUIRED_KEYS
from flawlake.sources.folders import LOCATION_KEY
from flawlake.sources.scratch import materialize


def find_undeclared_keys(documents: DataFrame) -> DataFrame:
    """Find the document, entry and range keys missing from the declared schema, per source.

    ``files`` counts the documents containing the key, and ``first_seen`` is their earliest partition date.
    """
    document_schema = StructType.fromDDL(DOCUMENT_SCHEMA)
    entry_schema = document_schema["affected"].dataType.elementType
    range_schema = entry_schema["ranges"].dataType.elementType

    def find_extra_keys(level: str, objects: Column, schema: StructType) -> Column:
        return F.transform(
            F.array_except(
                flatten_arrays(F.transform(objects, keys_of)), F.lit(schema.names)
            ),
            lambda key: F.struct(F.lit(level).alias("level"), key.alias("json_key")),
        )

    def find_extra_entry_keys(entries: Column) -> Column:
        ranges = flatten_arrays(
            F.transform(entries, lambda entry: extract_nested_objects(entry, "ranges"))
        )
        return F.concat(
            find_extra_keys("entry", entries, entry_schema),
            find_extra_keys("range", ranges, range_schema),
        )

    def find_extra_document_keys(document: Column) -> Column:
        nested_keys = let(
            extract_nested_objects(document, "affected"), find_extra_entry_keys
        )
        return F.concat(
            find_extra_keys("document", F.array(document), document_schema), nested_keys
        )

    undeclared_keys = let(
        parse_shallow_object(F.col("value")), find_extra_document_keys
    )
    return (
        documents.select(
            "source",
            partition_date_string().alias("folder_date"),
            F.inline(undeclared_keys),
        )
        .groupBy("source", "level", "json_key")
        .agg(F.count("*").alias("files"), F.min("folder_date").alias("first_seen"))
    )


def find_missed_revisions(documents: DataFrame) -> DataFrame:
    """Find revisions that have all required keys but were absent from the snapshot for their modification date.

    The date filter skips them on every other day, so they are never published. Revisions modified on
    a date with no snapshot in the raw zone are excluded.
    """
    raw_json = F.col("value")
    modified_date = extract_date_string(F.col("modified"))
    dated_documents = documents.withColumn("folder_date", partition_date_string())
    first_snapshot_date = F.lit(dated_documents.agg(F.min("folder_date")).first()[0])

    def null_if_ineligible(modified: Column) -> Column:
        # Most documents predate the first snapshot, so filter by date before checking required keys.
        return F.when(
            (modified >= first_snapshot_date)
            & (F.size(missing_keys(raw_json, REQUIRED_KEYS)) == 0),
            modified,
        )

    revisions = (
        with_column_evaluated_once(
            dated_documents,
            "modified",
            let(
                extract_string_fields(raw_json, ["modified"])["modified"],
                null_if_ineligible,
            ),
        )
        .filter(F.col("modified").isNotNull())
        .groupBy("source", "file", "modified")
        .agg(
            F.min("folder_date").alias("first_seen"),
            F.count("*").alias("copies"),
            F.bool_or(F.col("folder_date") == modified_date).alias("picked_up"),
        )
    )
    missed_revisions = revisions.filter(~F.col("picked_up")).withColumn(
        "folder_date", modified_date
    )
    missed_with_snapshot = skew_join(
        missed_revisions,
        dated_documents.select("folder_date").distinct(),
        ["folder_date"],
        "left_semi",
    )
    return missed_with_snapshot.drop("picked_up", "folder_date")


def find_missed_documents(documents: DataFrame) -> DataFrame:
    """Return the location and content of the earliest file for each revision from ``find_missed_revisions``.

    The revisions are materialized first so Spark knows their size and can avoid shuffling text when they are few.
    """
    missed_revisions = materialize(find_missed_revisions(documents), "missed-revisions")
    dated_documents = documents.withColumn("first_seen", partition_date_string())
    earliest_files = skew_join(
        dated_documents, missed_revisions, ["source", "file", "first_seen"], "left_semi"
    )
    return earliest_files.select(*LOCATION_KEY, "value")


def diff_snapshots(documents: DataFrame) -> DataFrame:
    """Return the files ``added``, ``changed`` and ``removed`` between each source's consecutive snapshots.

    Text is compared by SHA-256 digest to avoid shuffling it. Paths are unique, so both windows hold
    at most one row per day.
    """
    files = documents.withColumns(
        {"snapshot_date": partition_date_string(), "digest": digest(F.col("value"))}
    )
    source_window = Window.partitionBy("source").orderBy("snapshot_date")
    snapshots = (
        files.select("source", "snapshot_date")
        .distinct()
        .withColumn("previous_date", F.lag("snapshot_date").over(source_window))
        .withColumn("next_date", F.lead("snapshot_date").over(source_window))
    )
    file_window = Window.partitionBy("source", "file").orderBy("snapshot_date")
    file_history = files.select(
        "source",
        "file",
        "snapshot_date",
        F.lag("snapshot_date").over(file_window).alias("last_seen"),
        F.lead("snapshot_date").over(file_window).alias("next_seen"),
        F.lag("digest")
        .over(file_window)
        .eqNullSafe(F.col("digest"))
        .alias("same_text"),
    )
    snapshot_date = F.col("snapshot_date")
    previous_date = F.col("previous_date")
    next_date = F.col("next_date")
    added_or_changed = F.when(
        ~previous_date.eqNullSafe(F.col("last_seen")), "added"
    ).when(~F.col("same_text"), "changed")
    removed = F.when(~next_date.eqNullSafe(F.col("next_seen")), "removed")

    def build_change(from_date: Column, to_date: Column, change_type: Column) -> Column:
        return F.struct(
            to_date.alias("snapshot_date"),
            "file",
            from_date.alias("previous_date"),
            change_type.alias("change"),
        )

    return (
        skew_join(file_history, snapshots, ["source", "snapshot_date"])
        .select(
            "source",
            F.inline(
                F.array(
                    build_change(previous_date, snapshot_date, added_or_changed),
                    build_change(snapshot_date, next_date, removed),
                )
            ),
        )
        .dropna(subset=["previous_date", "change"])
    )
