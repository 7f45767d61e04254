"""Exact and approximate reports on fixes, severity, references and weaknesses."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flawlake.functions.cvss import cvss3_base_score, cvss4_base_score
from flawlake.jobs.derived import store_daily_sketches
from flawlake.operators import advisory_reports, fix_reports, sketches
from flawlake.sources.datasets import read_dataset
from flawlake.sources.lake import Lake


def _read_stored_tables(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_dataset(spark, data_dir, "vulnerabilities"), read_dataset(
        spark, data_dir, "fixed_versions"
    )


def fix_bulletin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct fix with its first-seen date and the advisory summary from that date.

    Every reload of an advisory repeats its fixes, so only the first occurrence is kept. ``days_listed``
    is the number of days on which the fix appears.
    """
    return fix_reports.get_first_seen_fixes(*_read_stored_tables(spark, data_dir))


def highest_fix_per_package(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each package's highest fixed version by SemVer precedence.

    Lexicographic order would rank 1.9.0 above 1.10.0. Commits and other non-SemVer fixes are only
    counted, in ``other_fixes``.
    """
    return fix_reports.get_highest_fixes(
        read_dataset(spark, data_dir, "fixed_versions")
    )


def top_packages(
    spark: SparkSession, data_dir: str, per_ecosystem: int = 10
) -> DataFrame:
    """Rank each ecosystem's packages by their number of advisories with a fix.

    Advisories and versions are deduplicated across loads. Ties are broken by package name, ascending.
    """
    return fix_reports.rank_packages_by_advisories(
        read_dataset(spark, data_dir, "fixed_versions"), per_ecosystem
    )


def fix_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count fixes, advisories and packages by ecosystem, year and month, with subtotals.

    ``level`` is ``month``, ``year``, ``ecosystem`` or ``total``. Advisories and packages are exact
    distinct counts, so they are not additive across levels.
    """
    return fix_reports.compute_fix_subtotals(
        read_dataset(spark, data_dir, "fixed_versions")
    )


def time_to_first_fix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the days from an advisory's publication to its first stored fix, aggregated by ecosystem.

    Returns the mean and the exact median and 90th percentile. Advisories without a fix are excluded;
    see ``open_backlog``.
    """
    return fix_reports.compute_time_to_fix(*_read_stored_tables(spark, data_dir))


def open_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily number of known advisories that have no fix yet.

    An advisory opens when it is first stored and closes with its first fix. A rising ``backlog`` means
    that fixes are falling behind.
    """
    return fix_reports.compute_daily_backlog(*_read_stored_tables(spark, data_dir))


def cvss3_base_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the base score and severity rating of each advisory's CVSS v3 vector.

    Sources provide the vector but not the numeric score used for triage. A malformed vector has no score.
    """
    return advisory_reports.compute_base_scores(
        read_dataset(spark, data_dir, "advisories"), "CVSS_V3", cvss3_base_score
    )


def cvss4_base_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the base score and severity rating of each advisory's CVSS v4 vector.

    Only base metrics are used; threat and environmental metrics are ignored. A malformed vector has no
    score.
    """
    return advisory_reports.compute_base_scores(
        read_dataset(spark, data_dir, "advisories"), "CVSS_V4", cvss4_base_score
    )


def reference_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count advisory references by host and reference type.

    Shows which trackers and mirrors the feed depends on. ``host`` is null for anything other than an
    HTTP or HTTPS URL.
    """
    return advisory_reports.count_links_by_host(
        read_dataset(spark, data_dir, "advisories")
    )


def repository_fixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count advisories and fix commits per source repository.

    Many advisories reference a repository but no package, so package reports miss them.
    ``shared_commits`` counts commits that fix more than one advisory.
    """
    return advisory_reports.summarize_repositories(
        read_dataset(spark, data_dir, "advisories")
    )


def weakness_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count advisories per weakness class and publication year.

    ``share`` is the fraction of that year's classified advisories, and ``previous_count`` is the
    previous year's count.
    """
    return advisory_reports.count_weaknesses_by_year(
        read_dataset(spark, data_dir, "advisories")
    )


def approx_monthly_distincts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write daily sketches and estimate distinct advisories and packages per ecosystem, monthly and overall.

    Distinct counts are not additive, but sketches are mergeable, so any period can be queried without
    rescanning ``fixed_versions``. Estimates are typically within 2%.
    """
    sketch_table = store_daily_sketches(
        Lake.scratch(spark, "sketches"), read_dataset(spark, data_dir, "fixed_versions")
    )
    return sketches.merge_sketches_by_period(
        sketch_table.read(), F.array(F.concat_ws("-", "year", "month"), F.lit("all"))
    )


def approx_update_age(
    spark: SparkSession, data_dir: str, percents: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Estimate the time between advisory publication and modification for each source.

    Returns approximate percentiles of ``modified`` minus ``published``, in seconds. These indicate the
    lookback window that a load needs to capture changes.
    """
    return sketches.estimate_update_age_percentiles(
        read_dataset(spark, data_dir, "advisories"), percents
    )


def approx_heavy_packages(
    spark: SparkSession, data_dir: str, share: float = 0.005
) -> DataFrame:
    """Find the most frequent package names (heavy hitters) in ``fixed_versions``, with estimated row counts.

    Every name with at least ``share`` of the rows is found, in one pass and without a shuffle by name.
    These are the hot keys that cause join skew.
    """
    return sketches.find_frequent_packages(
        read_dataset(spark, data_dir, "fixed_versions"), share
    )
