"""Find the installed package versions affected by active advisories."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flawlake.frames import skew_join, union_all, with_column_evaluated_once
from flawlake.functions.basics import flatten_arrays
from flawlake.functions.records import (
    SEVERITY_LABELS,
    entries,
    fixed_values,
    version_intervals,
    has_ecosystem_and_name,
    package_columns,
    severity_label,
    vector_ratings,
)
from flawlake.functions.versions import (
    ECOSYSTEM_ORDERS,
    ordered_key,
    semver_key,
    version_order,
)
from flawlake.operators.coverage import (
    ADVISORY_COUNTS,
    compute_coverage,
    with_coverage_counts,
    with_extent,
)
from flawlake.operators.revisions import get_active_records
from flawlake.operators.scans import with_running_aggregates
from flawlake.schema import ID, PACKAGE_KEY
from flawlake.sources.scratch import materialize

INSTALL_KEY = (*PACKAGE_KEY, "installed_version")


def compute_semver_exposure(advisories: DataFrame, inventory: DataFrame) -> DataFrame:
    """Count the active advisories whose SEMVER ranges contain each distinct install, and those with a fix.

    Both counts are null for a version that is not strict SemVer.
    """
    sort_key = semver_key(F.col("version"))
    active_intervals = _build_intervals(
        _get_active_ranges(advisories, "SEMVER"), sort_key
    )
    return with_coverage_counts(
        _materialize_installs(inventory, sort_key), active_intervals, PACKAGE_KEY
    )


def compute_ecosystem_exposure(
    advisories: DataFrame,
    inventory: DataFrame,
    orders: Mapping[str, str] = ECOSYSTEM_ORDERS,
) -> DataFrame:
    """Like ``compute_semver_exposure``, but for ECOSYSTEM ranges, using each ecosystem's ``version_order``.

    A bound that is invalid in that ordering has an unknown position and is treated as unbounded. Advisories
    that match an install only through such an interval are reported in ``undecided_count``.
    """
    order = version_order(F.col("ecosystem"), orders)
    sort_key = ordered_key(order, F.col("version"))
    widened_intervals = _build_intervals(
        _get_active_ranges(advisories, "ECOSYSTEM"), sort_key
    ).withColumns(
        {
            "is_certain": F.col("is_placed"),
            "is_placed": F.lit(True),
            "start": F.coalesce("start", F.lit("")),
        }
    )
    counts = {
        **{
            name: f"is_certain AND {predicate}"
            for name, predicate in ADVISORY_COUNTS.items()
        },
        "possible": "true",
    }
    exposure = with_coverage_counts(
        _materialize_installs(inventory, sort_key),
        widened_intervals,
        PACKAGE_KEY,
        counts,
    )
    undecided_count = F.col("possible") - F.col("advisory_count")
    return exposure.withColumns(
        {"version_order": order, "undecided_count": undecided_count}
    ).drop("possible")


def count_findings_by_severity(
    advisories: DataFrame, inventory: DataFrame
) -> DataFrame:
    """Count each service's ``compute_semver_exposure`` findings by severity label, falling back to the CVSS rating.

    A CVSS score of 0 counts as LOW. ``unchecked_installs`` counts the installs that cannot be evaluated
    because their version is not strict SemVer.
    """
    counts = {
        **{
            f"{label.lower()}_findings": f"label = '{label}'"
            for label in reversed(SEVERITY_LABELS)
        },
        "unrated_findings": "label IS NULL",
        "fixable_findings": ADVISORY_COUNTS["fixable_count"],
    }
    sort_key = semver_key(F.col("version"))
    active = get_active_records(
        advisories,
        _ranges_of_type("SEMVER"),
        "severity",
        severity_label().alias("stated"),
    )
    rated = with_column_evaluated_once(
        active, "label", F.coalesce("stated", *vector_ratings())
    ).replace("NONE", "LOW", ["label"])
    ranges = rated.select(ID, "label", F.inline("ranges"))
    installs = with_coverage_counts(
        _materialize_installs(inventory, sort_key),
        _build_intervals(ranges, sort_key),
        PACKAGE_KEY,
        counts,
    )
    return installs.groupBy("service_id").agg(
        F.count("*").alias("installs"),
        F.count_if(F.col("fixable_findings").isNull()).alias("unchecked_installs"),
        *[F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in counts],
    )


def find_exposure_changes(
    advisories: DataFrame, inventory: DataFrame, since: date
) -> DataFrame:
    """Find SemVer installs with advisories added or cleared by loads on or after ``since``.

    Previous and current intervals are counted in a single sweep, along with their union. New advisories
    are the union minus the previous state, and cleared advisories are the union minus the current state.
    """
    sort_key = semver_key(F.col("version"))
    snapshots = {
        "then": advisories.filter(F.col("load_date") < F.lit(since)),
        "now": advisories,
    }
    ranges = union_all(
        _get_active_ranges(df, "SEMVER").withColumn("state", F.lit(name))
        for name, df in snapshots.items()
    )
    counts = {
        "earlier": "state = 'then'",
        "advisory_count": "state = 'now'",
        "either": "true",
    }
    installs = with_coverage_counts(
        _materialize_installs(inventory, sort_key),
        _build_intervals(ranges, sort_key),
        PACKAGE_KEY,
        counts,
    )
    return installs.filter(
        F.col("either") > F.least("earlier", "advisory_count")
    ).select(
        "service_id",
        *INSTALL_KEY,
        (F.col("either") - F.col("earlier")).alias("new_advisories"),
        (F.col("either") - F.col("advisory_count")).alias("cleared_advisories"),
        "advisory_count",
    )


def find_lowest_safe_versions(advisories: DataFrame, inventory: DataFrame) -> DataFrame:
    """For each affected SemVer install, find the lowest fixed version above it that no active advisory affects."""
    sort_key = semver_key(F.col("version"))
    installs = inventory.groupBy(*INSTALL_KEY).agg(
        F.count_distinct("service_id").alias("services")
    )
    installs = _with_version_position(installs, "installed_version", sort_key)
    coverage = compute_coverage(
        _build_intervals(_get_active_ranges(advisories, "SEMVER"), sort_key),
        installs,
        PACKAGE_KEY,
    )
    safe_fix = F.when(
        (F.col("advisory_count") == 0) & F.col("fix").isNotNull(),
        F.struct("position", "fix"),
    )
    next_safe = with_running_aggregates(
        coverage.withColumn("safe", safe_fix),
        PACKAGE_KEY,
        ["position"],
        {"safe": F.min},
        descending=True,
    )
    affected = skew_join(
        installs,
        next_safe.filter(F.col("advisory_count") > 0),
        [*PACKAGE_KEY, "position"],
    )
    return affected.select(
        *INSTALL_KEY, F.col("safe.fix").alias("safe_version"), "services"
    )


def _materialize_installs(inventory: DataFrame, sort_key: Column) -> DataFrame:
    """Return the distinct installs with their position, materialized because the sweep reads them three times."""
    installs = inventory.select("service_id", *INSTALL_KEY).distinct()
    return materialize(
        _with_version_position(installs, "installed_version", sort_key), "installs"
    )


def _with_version_position(
    df: DataFrame, version_col: str, sort_key: Column, output_col: str = "position"
) -> DataFrame:
    """Add the position of ``version_col``. ``sort_key`` is an expression over ``version`` and ``ecosystem``."""
    return with_column_evaluated_once(
        df.withColumn("version", F.col(version_col)), output_col, sort_key
    ).drop("version")


def _get_active_ranges(advisories: DataFrame, range_type: str) -> DataFrame:
    """Return the package and ``events`` of each range of the given type in the active advisories."""
    return get_active_records(advisories, _ranges_of_type(range_type)).select(
        ID, F.inline("ranges")
    )


def _ranges_of_type(range_type: str) -> Column:
    def extract_ranges(entry: Column) -> Column:
        matching_ranges = F.filter(
            entry["ranges"], lambda version_range: version_range["type"] == range_type
        )
        package_ranges = F.transform(
            matching_ranges["events"],
            lambda events: F.struct(
                *package_columns(entry["package"]), events.alias("events")
            ),
        )
        return F.when(has_ecosystem_and_name(entry["package"]), package_ranges)

    return flatten_arrays(
        F.transform(entries("package", "ranges"), extract_ranges)
    ).alias("ranges")


def _build_intervals(ranges: DataFrame, sort_key: Column) -> DataFrame:
    """Explode ranges into one row per interval, with the bounds added by ``with_extent``."""
    intervals = ranges.select("*", F.inline(version_intervals(F.col("events")))).drop(
        "events"
    )
    with_introduced_at = _with_version_position(
        intervals, "introduced_version", sort_key, "introduced_at"
    )
    return with_extent(
        _with_version_position(with_introduced_at, "end_version", sort_key, "end_at")
    )


def compute_listed_exposure(advisories: DataFrame, inventory: DataFrame) -> DataFrame:
    """Count each service's installs, exposed installs and findings, using active advisories' explicit version lists."""
    findings_by_version = (
        get_active_records(advisories, entries("package", "versions").alias("entries"))
        .select(ID, F.inline("entries"))
        .filter(has_ecosystem_and_name(F.col("package")))
        .select(
            ID,
            *package_columns(F.col("package")),
            F.explode("versions").alias("installed_version"),
        )
        .dropna()
        .groupBy(*INSTALL_KEY)
        .agg(F.count_distinct(ID).alias("findings"))
    )
    installs = inventory.select("service_id", *INSTALL_KEY).distinct()
    return (
        skew_join(installs, findings_by_version, INSTALL_KEY, "left")
        .groupBy("service_id")
        .agg(
            F.count("*").alias("installs"),
            F.count("findings").alias("exposed_installs"),
            F.coalesce(F.sum("findings"), F.lit(0)).alias("findings"),
        )
    )


def find_packages_without_fix(advisories: DataFrame) -> DataFrame:
    """Find packages with at least one unfixed active advisory, with total and unfixed advisory counts."""

    def get_fix_status(entry: Column) -> Column:
        is_fixed = F.size(fixed_values(entry["ranges"])) > 0
        return F.struct(*package_columns(entry["package"]), is_fixed.alias("is_fixed"))

    is_unfixed = ~F.col("is_fixed")
    return (
        get_active_records(
            advisories,
            F.transform(entries("package", "ranges"), get_fix_status).alias("packages"),
        )
        .select(ID, F.inline("packages"))
        .dropna()
        .groupBy(ID, *PACKAGE_KEY)
        .agg(F.bool_or("is_fixed").alias("is_fixed"))
        .groupBy(*PACKAGE_KEY)
        .agg(
            F.count("*").alias("advisory_count"),
            F.count_if(is_unfixed).alias("unfixed_count"),
            F.min(F.when(is_unfixed, F.col(ID))).alias("first_unfixed_id"),
        )
        .filter(F.col("unfixed_count") > 0)
    )
