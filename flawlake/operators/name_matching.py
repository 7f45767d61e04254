"""Bulk substring and edit distance matching of search terms against package names, without a cross join.

Both searches join on blocking keys. Every true match shares at least one key, so the results are exact.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flawlake.frames import skew_join, repartition_by_keys
from flawlake.functions.text import digest
from flawlake.sources.scratch import materialize

# A term's join key (anchor) is its prefix of the largest of these widths that fits.
_ANCHOR_WIDTHS = (0, 1, 2, 4, 8, 16, 32)

MAX_EDITS = 2
# Prefixes are hashed in chunks of this length to avoid rehashing a very long string for every prefix.
_CHUNK_LENGTH = 256


def get_known_names(fixed_versions: DataFrame) -> DataFrame:
    """Return each distinct package name with its row count (``fix_rows``)."""
    named_fixes = fixed_versions.filter(F.col("package_name").isNotNull())
    return named_fixes.groupBy("package_name").agg(F.count("*").alias("fix_rows"))


def find_substring_matches(terms: DataFrame, names: DataFrame) -> DataFrame:
    """Pair each distinct ``term`` with every row of ``names`` whose ``package_name`` contains it.

    Each name's n-grams are joined to the term prefixes to get the candidate term lengths at each
    position. Substrings of those lengths are then joined to the full terms. Both lookups match
    at most one row, so the work per name does not grow with the number of terms.
    """
    name = F.col("package_name")
    term_length = F.length("term")
    width = F.col("width")
    start = F.col("start")
    widths = F.lit(list(_ANCHOR_WIDTHS))
    anchor = F.left(
        "term", F.array_max(F.filter(widths, lambda size: size <= term_length))
    )
    anchors = (
        terms.dropna()
        .groupBy(anchor.alias("anchor"))
        .agg(F.collect_set(term_length).alias("lengths"))
    )
    last_start = F.when(width == 0, 1).otherwise(F.length(name) - width + 1)
    ngrams = (
        repartition_by_keys(names, "package_name")
        .withColumn("width", F.explode(widths))
        .filter(width <= F.length(name))
        .withColumn("start", F.explode(F.sequence(F.lit(1), last_start)))
        .withColumn("anchor", F.substr(name, start, width))
    )
    candidates = (
        skew_join(ngrams, anchors, ["anchor"])
        .withColumn("length", F.explode("lengths"))
        .select(F.substr(name, start, F.col("length")).alias("term"), *names.columns)
    )
    return skew_join(candidates, terms, ["term"], "left_semi").distinct()


def summarize_searches(requests: DataFrame, fixed_versions: DataFrame) -> DataFrame:
    """Summarize each request's substring matches: fix row count, package count and first package name."""
    matches = find_substring_matches(
        requests.select("term").distinct(), get_known_names(fixed_versions)
    )
    term_stats = matches.groupBy("term").agg(
        F.sum("fix_rows").alias("fix_rows"),
        F.count("*").alias("packages"),
        F.min("package_name").alias("first_package"),
    )
    return skew_join(
        requests.select("request_id", "term"), term_stats, ["term"], "left"
    ).fillna(0)


def find_closest_names(requests: DataFrame, fixed_versions: DataFrame) -> DataFrame:
    """Suggest the closest package name within two edits, if any, for each distinct term with no exact match.

    Candidates are ranked by lowest edit distance, then most fix rows, then name in ascending order.
    """
    names = get_known_names(fixed_versions)
    terms = requests.filter(F.col("term") != "").select("term").distinct()
    unmatched_terms = terms.join(
        names, terms["term"] == names["package_name"], "left_anti"
    )
    best_matches = (
        generate_candidate_pairs(unmatched_terms, names)
        .withColumn("distance", F.levenshtein("term", "package_name", MAX_EDITS))
        .filter(F.col("distance") >= 0)
        .groupBy("term")
        .agg(
            F.min(F.struct("distance", -F.col("fix_rows"), "package_name")).alias(
                "best"
            )
        )
    )
    return unmatched_terms.join(best_matches, "term", "left").select(
        "term", F.col("best.package_name").alias("suggestion"), "best.distance"
    )


def generate_candidate_pairs(terms: DataFrame, names: DataFrame) -> DataFrame:
    """Pair each ``term`` with non-identical names from ``get_known_names``: all within two edits, none beyond four."""
    texts = (
        names.select("package_name", "fix_rows")
        .union(terms.select("term", F.lit(None)))
        .toDF("text", "fix_rows")
    )
    with_branches = repartition_by_keys(
        materialize(_with_branch_positions(texts), "forks"), "text"
    )
    keys = with_branches.select("text", "fix_rows", F.explode(_deletion_keys()))
    name_keys = keys.filter(F.isnotnull("fix_rows")).toDF(
        "package_name", "fix_rows", "key"
    )
    term_keys = keys.filter(F.isnull("fix_rows")).drop("fix_rows").toDF("term", "key")
    return name_keys.join(term_keys.hint("merge"), "key")


def _with_branch_positions(texts: DataFrame) -> DataFrame:
    """Add the positions where a term first (``firsts``) and last (``lasts``) differs from some name, and vice versa.

    These are the branch nodes on its path through the prefix and suffix tries. A string has few of them,
    regardless of its length or overlap with other strings. ``fix_rows`` is set for names and null for terms.
    """
    oriented_text = F.col("way")
    start = F.col("start")
    offset = F.col("step")
    chunks = (
        repartition_by_keys(texts, "text")
        .select(
            "*",
            F.posexplode(F.array("text", F.reverse("text"))).alias("backwards", "way"),
        )
        .withColumn(
            "start",
            F.explode(
                F.sequence(F.lit(0), F.length(oriented_text), F.lit(_CHUNK_LENGTH))
            ),
        )
        .select(
            digest(F.col("text")).alias("owner"),
            F.isnull("fix_rows").alias("is_term"),
            "backwards",
            "start",
            F.xxhash64("backwards", F.left(oriented_text, start)).alias("before"),
            F.substr(oriented_text, start + 1, F.lit(_CHUNK_LENGTH)).alias("piece"),
        )
    )
    max_offset = F.least(F.length("piece"), F.lit(_CHUNK_LENGTH - 1))
    prefixes = chunks.withColumn(
        "step", F.explode(F.sequence(F.lit(0), max_offset))
    ).select(
        "owner",
        "is_term",
        "backwards",
        (start + offset).alias("depth"),
        F.xxhash64("before", F.left("piece", offset)).alias("beginning"),
        F.when(offset < F.length("piece"), F.ascii(F.substr("piece", offset + 1)))
        .otherwise(-1)
        .alias("next"),
    )
    variation_flags = [
        (F.min(name) != F.max(name)).alias(name) for name in ("is_term", "next")
    ]
    branches = (
        prefixes.groupBy("beginning").agg(*variation_flags).filter("is_term AND next")
    )
    aggs = [
        F.collect_list(F.when(F.col("backwards") == direction, F.col("depth")))
        for direction in (0, 1)
    ]
    depths = (
        skew_join(prefixes, branches.select("beginning"), ["beginning"], "left_semi")
        .groupBy("owner")
        .agg(*aggs)
    )
    return texts.join(
        depths.toDF("owner", "ahead", "behind"), digest(F.col("text")) == F.col("owner")
    ).select(
        *texts.columns,
        F.transform("ahead", lambda depth: depth + 1).alias("firsts"),
        F.transform("behind", lambda depth: F.length("text") - depth).alias("lasts"),
    )


def _deletion_keys() -> Column:
    """Hash ``text`` with up to two characters deleted, so that a term and a name within two edits share a key.

    For such a pair, one edit can be placed at the first mismatch, and the other right after it or
    at the last mismatch. Deleting at an out-of-range position is a no-op.
    """
    text = F.col("text")
    past_end = F.length(text) + 1

    def make_key(first: Column, last: Column) -> Column:
        without_last = F.when(
            last > first, F.overlay(text, F.lit(""), last, 1)
        ).otherwise(text)
        return F.xxhash64(F.overlay(without_last, F.lit(""), first, 1))

    def make_keys_for_first(first: Column) -> Column:
        return F.transform(
            F.concat("lasts", F.array(first + 1, past_end)),
            lambda last: make_key(first, last),
        )

    last_keys = F.transform(
        F.array_append(F.array_remove("lasts", 0), past_end),
        lambda last: make_key(last, past_end),
    )
    return F.array_union(
        F.flatten(F.transform("firsts", make_keys_for_first)), last_keys
    )
