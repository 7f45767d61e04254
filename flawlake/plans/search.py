"""Single and batch lookups and searches."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from flawlake.functions.dates import partition_date_string
from flawlake.operators import lookups, name_matching
from flawlake.sources.datasets import read_dataset


def _read_requests(spark: SparkSession, data_dir: str, kind: str) -> DataFrame:
    return lookups.get_requests_by_kind(
        read_dataset(spark, data_dir, "lookup_requests"), kind
    )


def _filter_by_date_range(
    rows: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """Filter rows to an inclusive date range. On lake tables, this enables partition pruning."""
    is_bounded = (first_day, last_day) != (date.min, date.max)
    return (
        rows.filter(
            partition_date_string().between(first_day.isoformat(), last_day.isoformat())
        )
        if is_bounded
        else rows
    )


def lookup_advisory(
    spark: SparkSession,
    data_dir: str,
    vulnerability_id: str = "VUL-2025-27140",
    first_day: date = date.min,
    last_day: date = date.max,
    table_format: str = "",
) -> DataFrame:
    """Return all stored rows for an advisory, across all dates by default.

    The ID must match exactly. An advisory has one row per load date and source.
    """
    vulnerabilities = read_dataset(spark, data_dir, "vulnerabilities", table_format)
    return lookups.find_advisory_by_id(
        _filter_by_date_range(vulnerabilities, first_day, last_day), vulnerability_id
    )


def search_fixed_packages(
    spark: SparkSession,
    data_dir: str,
    text: str = "golang",
    first_day: date = date.min,
    last_day: date = date.max,
    table_format: str = "",
) -> DataFrame:
    """Return stored fixes for packages whose name contains ``text``, across all dates by default.

    Matching is case-sensitive, and ``%`` and ``_`` are literals rather than wildcards.
    """
    fixes = read_dataset(spark, data_dir, "fixed_versions", table_format)
    return lookups.find_fixes_by_name(
        _filter_by_date_range(fixes, first_day, last_day), text
    )


def batch_lookup_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each advisory lookup against the table as of its request time.

    This reconstructs the results that users saw. Each day is loaded after it ends, so a request sees
    only earlier partitions.
    """
    requests = _read_requests(spark, data_dir, "advisory")
    return lookups.find_advisories_as_of(
        requests, read_dataset(spark, data_dir, "vulnerabilities")
    )


def resolve_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve all advisory lookups by ID or alias, ignoring case and leading or trailing spaces.

    Users often know a vulnerability by another source's ID. Returns the number of matching advisories
    and the best match per request; ID matches take precedence over alias matches.
    """
    requests = _read_requests(spark, data_dir, "advisory")
    return lookups.find_advisories_by_id_or_alias(
        requests, read_dataset(spark, data_dir, "advisories")
    )


def batch_package_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all package searches in one batch and summarize the matches per request.

    Returns counts of the fix rows and packages whose name contains the term, plus the first matching
    name. ``fixed_versions`` is scanned once for the whole batch.
    """
    requests = _read_requests(spark, data_dir, "package")
    return name_matching.summarize_searches(
        requests, read_dataset(spark, data_dir, "fixed_versions")
    )


def suggest_package_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the closest known package name for each search term with no exact match.

    Returns one row per distinct term. The maximum edit distance is 2, and ties go to the package with
    more fixes.
    """
    requests = _read_requests(spark, data_dir, "package")
    return name_matching.find_closest_names(
        requests, read_dataset(spark, data_dir, "fixed_versions")
    )


def search_by_purl(
    spark: SparkSession, data_dir: str, purl_type: str = "golang"
) -> DataFrame:
    """Return the current fixes for all packages with the given package URL (purl) type.

    Package names rarely identify their ecosystem, so a search by name misses most of these.
    """
    return lookups.find_fixes_by_purl_type(
        read_dataset(spark, data_dir, "advisories"), purl_type
    )


def ranked_text_search(
    spark: SparkSession,
    data_dir: str,
    words: Sequence[str] = ("heap", "buffer", "overflow"),
    limit: int = 100,
) -> DataFrame:
    """Rank advisories by full-text relevance to ``words``.

    Returns the top ``limit`` advisories by BM25 over summary and details, which boosts rare terms and
    penalizes long documents.
    """
    return lookups.rank_text_matches(
        read_dataset(spark, data_dir, "advisories"), words, limit
    )
