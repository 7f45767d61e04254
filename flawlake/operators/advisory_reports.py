"""Reports on advisory fields that are not included in the published tables."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flawlake.frames import with_column_evaluated_once
from flawlake.functions.basics import flatten_arrays, distinct_values
from flawlake.functions.cvss import rating
from flawlake.functions.records import fixed_values, severity_vectors, extract_cwe_ids
from flawlake.functions.text import normalize_repository_url, url_host
from flawlake.operators.revisions import get_latest_records
from flawlake.schema import ID


def compute_base_scores(
    advisories: DataFrame, severity_type: str, score_func: Callable[[Column], Column]
) -> DataFrame:
    """Return each advisory's first ``vector`` of ``severity_type``, with its ``base_score`` and ``rating`` if valid."""
    latest_records = get_latest_records(
        advisories, F.slice(severity_vectors(severity_type), 1, 1).alias("vectors")
    )
    first_vectors = latest_records.select(ID, F.explode("vectors").alias("vector"))
    scored = with_column_evaluated_once(
        first_vectors, "base_score", score_func(F.col("vector"))
    )
    return scored.withColumn("rating", rating(F.col("base_score")))


def count_links_by_host(advisories: DataFrame) -> DataFrame:
    """Count links and distinct advisories per host and reference type."""
    return (
        get_latest_records(advisories, "refs")
        .select(ID, F.inline(F.array_compact("refs")))
        .groupBy(url_host(F.col("url")).alias("host"), F.col("type").alias("ref_type"))
        .agg(F.count("*").alias("links"), F.count_distinct(ID).alias("advisory_count"))
    )


def summarize_repositories(advisories: DataFrame) -> DataFrame:
    """Count advisories, fixed advisories, fix commits and shared fix commits for each repository in GIT ranges."""

    def extract_fix_commits(git_range: Column) -> Column:
        commits = F.array_remove(fixed_values(F.array(git_range)), "")
        repo_commits = F.struct(
            normalize_repository_url(git_range["repo"]).alias("repository"),
            commits.alias("commits"),
        )
        return F.when(
            (git_range["type"] == "GIT") & git_range["repo"].isNotNull(), repo_commits
        )

    ranges = F.array_compact(
        F.transform(flatten_arrays(F.col("affected.ranges")), extract_fix_commits)
    )
    # Each group contains only the ranges of a single record.
    per_advisory = (
        get_latest_records(advisories, ranges.alias("ranges"))
        .select(ID, F.inline("ranges"))
        .groupBy(ID, "repository")
        .agg(F.array_distinct(F.flatten(F.collect_list("commits"))).alias("commits"))
    )
    # Count each advisory once per repository: on its first commit, or on a null commit if it has none.
    per_commit = (
        per_advisory.select(
            "repository", F.posexplode_outer("commits").alias("index", "commit")
        )
        .groupBy("repository", "commit")
        .agg(
            F.count("*").alias("naming"),
            F.count_if(F.coalesce("index", F.lit(0)) == 0).alias("advisories"),
        )
    )
    has_commit = F.col("commit").isNotNull()
    return per_commit.groupBy("repository").agg(
        F.sum("advisories").alias("advisory_count"),
        F.sum(F.when(has_commit, F.col("advisories")).otherwise(0)).alias(
            "fixed_count"
        ),
        F.count("commit").alias("commit_count"),
        F.count_if(has_commit & (F.col("naming") > 1)).alias("shared_commits"),
    )


def count_weaknesses_by_year(advisories: DataFrame) -> DataFrame:
    """Count advisories per publication year and CWE, with their share of the year and the previous year's count."""
    year = (
        F.regexp_extract("published", r"\A([0-9]{4})-", 1)
        .try_cast("int")
        .alias("published_year")
    )
    counts = (
        get_latest_records(advisories, year, "database_specific")
        .filter(F.col("published_year").isNotNull())
        .select(
            "published_year",
            F.posexplode(distinct_values(extract_cwe_ids())).alias("index", "weakness"),
        )
        .groupBy("published_year", "weakness")
        .agg(
            F.count("*").alias("advisory_count"),
            F.count_if(F.col("index") == 0).alias("listed_first"),
        )
    )
    # Both windows run over the aggregated counts. Summing listed_first counts each advisory with a CWE exactly once.
    classified_count = F.sum("listed_first").over(Window.partitionBy("published_year"))
    previous_year_window = (
        Window.partitionBy("weakness").orderBy("published_year").rangeBetween(-1, -1)
    )
    return counts.select(
        "published_year",
        "weakness",
        "advisory_count",
        (F.col("advisory_count") / classified_count).alias("share"),
        F.coalesce(F.sum("advisory_count").over(previous_year_window), F.lit(0)).alias(
            "previous_count"
        ),
    )
