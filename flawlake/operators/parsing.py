"""Parse raw JSON documents into typed records with the declared schema."""

from __future__ import annotations

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flawlake.frames import with_column_evaluated_once
from flawlake.functions.dates import partition_date
from flawlake.functions.json_text import parse_object
from flawlake.schema import DAY_KEY, DOCUMENT_SCHEMA, WIDE_DOCUMENT_SCHEMA


def parse_records(
    documents: DataFrame, document_type: str = DOCUMENT_SCHEMA
) -> DataFrame:
    """Parse each ``value``, adding the schema's fields and a ``malformed`` flag.

    Anything other than a single strict JSON object is malformed, and all its fields are null. Within an
    object, mistyped values become null, numbers become strings, and duplicate keys keep the last value.
    """
    parsed = with_column_evaluated_once(
        documents, "record", _parsed_value(document_type)
    )
    return parsed.select(
        *documents.columns, F.col("record").isNull().alias("malformed"), "record.*"
    )


@cache
def _parsed_value(document_type: str) -> Column:
    """Return the expression that parses ``value``. Cached because building it takes thousands of JVM calls."""
    return parse_object(F.col("value"), document_type)


def drop_blank_documents(documents: DataFrame) -> DataFrame:
    """Drop documents that are empty or contain only whitespace."""
    return documents.filter(F.col("value").rlike(r"\S"))


def summarize_records(records: DataFrame) -> DataFrame:
    """Return one flat row per parsed file with its id, array sizes and severity."""
    sizes = F.transform(
        "affected.versions",
        lambda versions: F.coalesce(F.array_size(versions), F.lit(0)),
    )
    version_count = F.coalesce(
        F.aggregate(sizes, F.lit(0), lambda total, size: total + size), F.lit(0)
    )
    return records.select(
        "path",
        "malformed",
        "id",
        "modified",
        F.array_size("aliases").alias("alias_count"),
        F.array_size("references").alias("reference_count"),
        F.array_size("affected.versions").alias("entry_count"),
        F.when(~F.col("malformed"), version_count).alias("version_count"),
        F.get("severity.score", 0).alias("first_score"),
        F.col("database_specific")["severity"].alias("severity_label"),
    )


def to_advisory_records(documents: DataFrame) -> DataFrame:
    """Parse documents with ``record_id``, source and day columns into advisory records, dropping malformed ones."""
    with_load_date = documents.select(
        "record_id", "source", partition_date().alias("load_date"), *DAY_KEY, "value"
    )
    records = parse_records(with_load_date, WIDE_DOCUMENT_SCHEMA)
    return (
        records.filter(~F.col("malformed"))
        .drop("malformed", "value")
        .withColumnRenamed("references", "refs")
    )
