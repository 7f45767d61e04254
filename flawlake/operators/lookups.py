"""Single and batch lookups of advisories and fixes."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flawlake.frames import skew_join, union_all
from flawlake.functions.basics import ascii_lower, flatten_arrays, distinct_values, let
from flawlake.functions.dates import partition_date
from flawlake.functions.records import description, entries, fixed_values
from flawlake.functions.text import purl_parts, words
from flawlake.operators.revisions import get_latest_records
from flawlake.schema import ID
from flawlake.sources.scratch import materialize

ADVISORY_BY_ID_SQL = """
    SELECT vulnerability_id, summary, details, modified FROM vulnerabilities WHERE vulnerability_id = :id
"""
FIXES_BY_NAME_SQL = """
    SELECT vulnerability_id, package_name, ecosystem, fixed_version FROM fixed_versions
    WHERE contains(package_name, :text)
"""

# Standard BM25 parameters: term frequency saturation (k1) and document length normalization (b).
_BM25_K1 = 1.2
_BM25_B = 0.75


def find_advisory_by_id(vulnerabilities: DataFrame, vulnerability_id: str) -> DataFrame:
    """Return all stored rows for an advisory. Leaves the ``vulnerabilities`` temp view registered."""
    vulnerabilities.createOrReplaceTempView("vulnerabilities")
    return vulnerabilities.sparkSession.sql(
        ADVISORY_BY_ID_SQL, args={"id": vulnerability_id}
    )


def find_fixes_by_name(fixed_versions: DataFrame, term: str) -> DataFrame:
    """Return all fixes whose package name contains ``term``. Leaves the ``fixed_versions`` temp view registered."""
    fixed_versions.createOrReplaceTempView("fixed_versions")
    return fixed_versions.sparkSession.sql(FIXES_BY_NAME_SQL, args={"text": term})


def get_requests_by_kind(requests: DataFrame, kind: str) -> DataFrame:
    """Return the ``advisory`` or ``package`` requests, deduplicating retries."""
    return (
        requests.filter(F.col("kind") == kind)
        .select("request_id", "requested_at", "term")
        .distinct()
    )


def find_advisories_as_of(requests: DataFrame, vulnerabilities: DataFrame) -> DataFrame:
    """As-of join each request to its advisory's latest row stored before the request date.

    Both sides are first reduced to one row per id and day, then unioned, so a hot key
    costs at most two rows per day instead of requests times revisions.
    """
    history = vulnerabilities.withColumns(
        {"term": F.col(ID), "stored_day": partition_date(), "date": partition_date()}
    )
    latest_revision = F.max(F.struct("stored_day", "modified", "summary")).alias(
        "answer"
    )
    revisions = (
        history.dropna(subset=["term", "date"])
        .groupBy("term", "date")
        .agg(latest_revision)
    )
    dated_requests = requests.withColumn("date", F.col("requested_at").cast("date"))
    request_keys = (
        dated_requests.select("term", "date", F.lit(True).alias("asked"))
        .dropna()
        .distinct()
    )
    window = (
        Window.partitionBy("term")
        .orderBy("date", F.desc_nulls_last("asked"))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    filled = union_all([revisions, request_keys]).withColumn(
        "answer", F.last("answer", ignorenulls=True).over(window)
    )
    return skew_join(
        dated_requests, filled.filter("asked"), ["term", "date"], "left"
    ).select(
        "request_id", "term", F.col("answer").isNotNull().alias("found"), "answer.*"
    )


def find_advisories_by_id_or_alias(
    requests: DataFrame, advisories: DataFrame
) -> DataFrame:
    """Return, per request, the number of advisories whose id or alias matches the term, and the best match.

    Names are aggregated before the join, so a placeholder alias shared by many advisories
    produces one row rather than one per advisory and request.
    """

    def normalize_name(name: Column) -> Column:
        return F.nullif(ascii_lower(F.trim(name)), F.lit(""))

    normalized_id = normalize_name(F.col(ID))
    all_names = distinct_values(
        F.transform(flatten_arrays(F.array(F.array(ID), "aliases")), normalize_name)
    )
    name_index = (
        get_latest_records(advisories, "aliases")
        .select(ID, normalized_id.alias("own_name"), F.explode(all_names).alias("name"))
        .groupBy("name")
        .agg(
            F.count("*").alias("matches"),
            F.min(
                F.struct(
                    (F.col("name") != F.coalesce("own_name", F.lit(""))).alias(
                        "by_alias"
                    ),
                    ID,
                )
            ).alias("best"),
        )
    )
    is_alias_match = F.col("best.by_alias")
    return skew_join(
        requests.withColumn("name", normalize_name(F.col("term"))),
        name_index,
        ["name"],
        "left",
    ).select(
        "request_id",
        F.coalesce("matches", F.lit(0)).alias("matches"),
        f"best.{ID}",
        F.when(is_alias_match, "alias").when(~is_alias_match, "id").alias("matched_by"),
    )


def find_fixes_by_purl_type(advisories: DataFrame, purl_type: str) -> DataFrame:
    """Return the distinct current fixes for all packages whose package URL has the given type."""

    def extract_fixes(entry: Column) -> Column:
        purl = entry["package"]["purl"]
        fixes = F.transform(
            fixed_values(entry["ranges"]),
            lambda version: F.struct(*purl_parts(purl), version.alias("fixed_version")),
        )
        return F.when(purl.startswith(f"pkg:{purl_type}/"), fixes)

    fixes = F.array_distinct(
        flatten_arrays(F.transform(entries("package", "ranges"), extract_fixes))
    )
    return get_latest_records(advisories, fixes.alias("fixes")).select(
        ID, F.inline("fixes")
    )


def rank_text_matches(
    advisories: DataFrame, search_words: Sequence[str], limit: int
) -> DataFrame:
    """Return the top advisories by BM25 relevance of their summary and details, with ``place`` and ``score``.

    Each description is reduced to its length and query term frequencies, so no text is exploded
    into rows. The corpus statistics are collected as a single row.
    """
    query_terms = list(dict.fromkeys(word.lower() for word in search_words))

    def count_terms(tokens: Column) -> Column:
        counts = F.array(
            *[
                F.size(tokens) - F.size(F.array_remove(tokens, term))
                for term in query_terms
            ]
        )
        return F.struct(F.size(tokens).alias("length"), counts.alias("counts"))

    docs = get_latest_records(
        advisories, let(words(description()), count_terms).alias("text")
    ).select(ID, "text.*")
    docs = materialize(docs, "word-counts")
    counts = [F.col("counts")[index] for index in range(len(query_terms))]
    n_docs, avg_len, *doc_freqs = docs.agg(
        F.count("*"), F.avg("length"), *[F.count_if(n > 0) for n in counts]
    ).first()
    length_norm = _BM25_K1 * (
        1 - _BM25_B + _BM25_B * F.try_divide("length", F.lit(avg_len).cast("double"))
    )
    score = sum(
        math.log(1 + (n_docs - doc_freq + 0.5) / (doc_freq + 0.5))
        * (_BM25_K1 + 1)
        * count
        / (count + length_norm)
        for count, doc_freq in zip(counts, doc_freqs)
    )
    sort_keys = [F.round("score", 6).desc(), F.col(ID)]
    top_matches = (
        docs.filter(F.array_max("counts") > 0)
        .withColumn("score", score)
        .orderBy(*sort_keys)
        .limit(limit)
    )
    return top_matches.select(
        ID, F.row_number().over(Window.orderBy(*sort_keys)).alias("place"), "score"
    )
