"""Data quality checks on typed records."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from flawlake.functions.basics import flatten_arrays, let
from flawlake.functions.versions import is_semver
from flawlake.operators.flatten import explode_ranges

PROFILED_FIELDS = (
    "id",
    "summary",
    "details",
    "aliases",
    "modified",
    "published",
    "database_specific",
    "refs",
    "affected",
    "schema_version",
    "severity",
)

# Non-nullable fields at the record, package and range levels.
_NOT_NULL_IN_RECORD = ("id", "aliases", "modified", "affected", "schema_version")
_NOT_NULL_IN_PACKAGE = ("name", "ecosystem")
_NOT_NULL_IN_RANGE = ("type", "events")


def _explode_named_columns(columns: Mapping[str, Column]) -> Column:
    return F.explode(
        F.map_from_arrays(F.lit(list(columns)), F.array(*columns.values()))
    )


def _completeness_column(records: DataFrame, field: str) -> Column:
    """Return a column that is null or empty when the field is. For struct arrays, only the first subfield is read."""
    data_type = records.schema[field].dataType
    if isinstance(data_type, ArrayType) and isinstance(
        data_type.elementType, StructType
    ):
        return F.col(field)[data_type.elementType.names[0]]
    return F.col(field)


def find_null_violations(advisories: DataFrame) -> DataFrame:
    """Count not-null violations per record and field. These constraints are not enforced on read."""

    def count_nulls(structs: Column, field: str) -> Column:
        return F.size(
            F.filter(
                structs, lambda struct: struct.isNotNull() & struct[field].isNull()
            )
        )

    packages = F.col("affected.package")
    ranges = flatten_arrays(F.col("affected.ranges"))
    counts = {
        **{
            field: _completeness_column(advisories, field).isNull().cast("bigint")
            for field in _NOT_NULL_IN_RECORD
        },
        **{
            f"package.{field}": count_nulls(packages, field)
            for field in _NOT_NULL_IN_PACKAGE
        },
        **{
            f"ranges.{field}": count_nulls(ranges, field)
            for field in _NOT_NULL_IN_RANGE
        },
    }
    field_counts = advisories.select(
        "record_id", "id", _explode_named_columns(counts).alias("field", "violations")
    )
    return field_counts.filter(F.col("violations") > 0).select(
        "record_id", "field", "id", "violations"
    )


def compute_completeness(advisories: DataFrame) -> DataFrame:
    """Count null and empty values per source and field, profiling all fields in a single pass."""
    dtypes = dict(advisories.dtypes)

    def count_missing(field: str) -> Column:
        value = _completeness_column(advisories, field)
        size = F.octet_length(value) if dtypes[field] == "string" else F.size(value)
        null_count = F.count_if(value.isNull())
        empty_count = F.count_if(size == 0)
        return F.struct(
            null_count.alias("null_records"), empty_count.alias("empty_records")
        ).alias(field)

    counts = advisories.groupBy("source").agg(
        F.count("*").alias("records"), *map(count_missing, PROFILED_FIELDS)
    )
    populated_count = F.col("records") - F.col("null_records") - F.col("empty_records")
    return (
        counts.unpivot(["source", "records"], list(PROFILED_FIELDS), "field", "gaps")
        .select("source", "field", "records", "gaps.*")
        .withColumn("filled_share", populated_count / F.col("records"))
    )


def find_invalid_ranges(advisories: DataFrame) -> DataFrame:
    """Validate range events, returning one row per range and ``defect`` type."""
    events = F.col("events")

    def find_defects(pairs: Column) -> Column:
        present = F.filter(pairs, lambda pair: pair["value"].isNotNull())
        checks = {
            "bad_start": events[0]["introduced"].isNull(),
            "not_one_key": F.exists(
                events, lambda event: event.isNull() | (F.size(event) != 1)
            ),
            "empty_value": F.exists(
                pairs["value"], lambda value: value.isNull() | (value == "")
            ),
            "repeated_event": F.size(F.array_distinct(present)) < F.size(present),
            "mixed_ends": F.array_contains(present["key"], "fixed")
            & F.array_contains(present["key"], "last_affected"),
            "bad_semver": (F.col("range_type") == "SEMVER")
            & F.exists(present, _is_invalid_bound),
        }
        return F.array_compact(
            F.array(
                *[F.when(condition, defect) for defect, condition in checks.items()]
            )
        )

    pairs = flatten_arrays(F.transform(events, F.map_entries))
    defects = F.when(F.size(events) > 0, let(pairs, find_defects)).otherwise(
        F.lit(["no_events"])
    )
    return explode_ranges(advisories).select(
        "record_id",
        "entry_no",
        "range_no",
        F.explode(defects).alias("defect"),
        "vulnerability_id",
    )


def _is_invalid_bound(pair: Column) -> Column:
    key, version = pair["key"], pair["value"]
    is_bound = key.isin("fixed", "last_affected") | (
        (key == "introduced") & (version != "0")
    )
    return is_bound & (version != "") & ~is_semver(version)
