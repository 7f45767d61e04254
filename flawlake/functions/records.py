"""Column expressions over the nested fields of a typed advisory record.

An *entry* is an element of ``affected``, a *range* one of an entry's ``ranges``, and an *event* one
of a range's ``events``. Any array, element or value may be null.
"""

from __future__ import annotations

from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F

from flawlake.functions.basics import (
    flatten_arrays,
    distinct_values,
    first_non_null,
    let,
)
from flawlake.functions.cvss import cvss3_base_score, cvss4_base_score, rating
from flawlake.functions.json_text import parse_string_array

SEVERITY_LABELS = ("LOW", "MEDIUM", "HIGH", "CRITICAL")


def entries(*fields: str) -> Column:
    """Project the record's entries to the given fields, so that Parquet scans can prune the other nested columns."""
    return F.arrays_zip(*[F.col(f"affected.{field}").alias(field) for field in fields])


def fixed_values(ranges: Column) -> Column:
    """Return the non-null ``fixed`` values of all events in an array of ranges, including duplicates."""
    return F.array_compact(
        F.transform(flatten_arrays(ranges["events"]), lambda event: event["fixed"])
    )


def has_fix() -> Column:
    """Return whether any event of the record has a non-null ``fixed``."""
    return F.size(fixed_values(flatten_arrays(F.col("affected.ranges")))) > 0


def distinct_fixes() -> Column:
    """Return the record's distinct ``(ecosystem, package_name, fixed_version)`` structs; the package may be null."""

    def extract_fixes(entry: Column) -> Column:
        return F.transform(
            fixed_values(entry["ranges"]),
            lambda fixed: F.struct(
                *package_columns(entry["package"]), fixed.alias("fixed_version")
            ),
        )

    return F.array_distinct(
        flatten_arrays(F.transform(entries("package", "ranges"), extract_fixes))
    )


def distinct_packages() -> Column:
    """Return the record's distinct ``(ecosystem, package_name)`` structs where both fields are non-null."""
    return distinct_values(
        F.transform(
            "affected.package",
            lambda package: F.when(
                has_ecosystem_and_name(package), F.struct(*package_columns(package))
            ),
        )
    )


def package_columns(package: Column) -> list[Column]:
    """Return an entry's package as ``ecosystem`` and ``package_name`` columns."""
    return [
        package["ecosystem"].alias("ecosystem"),
        package["name"].alias("package_name"),
    ]


def has_ecosystem_and_name(package: Column) -> Column:
    """Return whether an entry's package has both an ecosystem and a name."""
    return package["ecosystem"].isNotNull() & package["name"].isNotNull()


def version_intervals(events: Column) -> Column:
    """Convert a range's events to ``(event_no, introduced_version, end_version, end_kind)`` intervals.

    Each ``introduced`` event starts an interval. Among the events before the next start, the first
    ``fixed`` ends it, falling back to the first ``last_affected``; with neither, it stays ``open``.
    """
    start_positions = F.array_compact(
        F.transform(
            events,
            lambda event, index: F.when(event["introduced"].isNotNull(), index + 1),
        )
    )

    def build_interval(event_no: Column, span: Column) -> Column:
        fixed = first_non_null(F.transform(span, lambda event: event["fixed"]))
        last_affected = first_non_null(
            F.transform(span, lambda event: event["last_affected"])
        )
        end_kind = F.when(fixed.isNotNull(), "fixed").when(
            last_affected.isNotNull(), "last_affected"
        )
        return F.struct(
            event_no.alias("event_no"),
            span[0]["introduced"].alias("introduced_version"),
            F.coalesce(fixed, last_affected).alias("end_version"),
            end_kind.otherwise("open").alias("end_kind"),
        )

    def build_intervals(starts: Column) -> Column:
        def build_from_start(start: Column, index: Column) -> Column:
            next_start = F.coalesce(F.get(starts, index + 1), F.size(events) + 1)
            return let(
                F.slice(events, start, next_start - start),
                lambda span: build_interval(start, span),
            )

        return F.transform(starts, build_from_start)

    return let(start_positions, build_intervals)


def severity_label() -> Column:
    """Return the source's severity label in uppercase, or null if it is not in ``SEVERITY_LABELS``."""
    label = F.upper(F.col("database_specific")["severity"])
    return F.when(label.isin(*SEVERITY_LABELS), label)


def severity_vectors(severity_type: str) -> Column:
    """Return the scores of the record's ``severity`` elements of the given type, such as ``CVSS_V3``."""
    return F.filter("severity", lambda element: element["type"] == severity_type)[
        "score"
    ]


@cache
def vector_ratings() -> tuple[Column, ...]:
    """Return the ratings of the record's first valid CVSS 4 and CVSS 3 vectors; null where there is none."""
    scorers = {"CVSS_V4": cvss4_base_score, "CVSS_V3": cvss3_base_score}
    return tuple(
        rating(first_non_null(F.transform(severity_vectors(kind), scorer)))
        for kind, scorer in scorers.items()
    )


def extract_cwe_ids() -> Column:
    """Parse the JSON array stored under ``cwe_ids`` in ``database_specific``; non-string elements become null."""
    return parse_string_array(F.col("database_specific")["cwe_ids"])


def description() -> Column:
    """Concatenate ``summary`` and ``details``, skipping nulls."""
    return F.concat_ws(" ", "summary", "details")
