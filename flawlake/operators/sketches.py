"""Approximate aggregates using fixed-size sketches that tasks build independently and Spark merges."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flawlake.functions.dates import parse_utc_timestamp, whole_seconds_between
from flawlake.schema import DAY_KEY

# 2**14 registers: at most 16 KiB per sketch, and a standard error of 0.8%.
_HLL_BITS = 14
# A percentile's relative rank error is at most 1 / accuracy.
_PERCENTILE_ACCURACY = 2_000
# This many counters keep the count error below 0.03% of the total row count.
_MAX_TRACKED_NAMES = 10_000


def build_daily_sketches(fixed_versions: DataFrame) -> DataFrame:
    """Compute exact ``fix_rows`` counts and HyperLogLog sketches of advisories and packages per ecosystem and day."""

    def build_hll_sketch(column_name: str) -> Column:
        # Hash first so empty strings are counted; the sketch would otherwise ignore them.
        return F.hll_sketch_agg(
            F.when(F.col(column_name).isNotNull(), F.xxhash64(column_name)), _HLL_BITS
        )

    return fixed_versions.groupBy("ecosystem", *DAY_KEY).agg(
        F.count("*").alias("fix_rows"),
        build_hll_sketch("vulnerability_id").alias("advisories"),
        build_hll_sketch("package_name").alias("packages"),
    )


def merge_sketches_by_period(sketches: DataFrame, periods: Column) -> DataFrame:
    """Merge daily sketches per ecosystem and period. ``periods`` is an array of the periods each day belongs to."""
    return (
        sketches.withColumn("period", F.explode(periods))
        .groupBy("ecosystem", "period")
        .agg(
            F.sum("fix_rows").alias("fix_rows"),
            F.hll_sketch_estimate(F.hll_union_agg("advisories")).alias(
                "advisory_estimate"
            ),
            F.hll_sketch_estimate(F.hll_union_agg("packages")).alias(
                "package_estimate"
            ),
        )
    )


def estimate_update_age_percentiles(
    advisories: DataFrame, percentiles: Sequence[int]
) -> DataFrame:
    """Estimate percentiles of the seconds between publication and modification for each source."""
    age_seconds = whole_seconds_between(
        parse_utc_timestamp(F.col("published")), parse_utc_timestamp(F.col("modified"))
    )
    source_stats = (
        advisories.select("source", age_seconds.alias("age"))
        .groupBy("source")
        .agg(
            F.count("age").alias("records"),
            F.percentile_approx(
                "age", [pct / 100 for pct in percentiles], _PERCENTILE_ACCURACY
            ).alias("ages"),
        )
    )
    exploded_percentiles = F.explode(
        F.map_from_arrays(F.lit(list(percentiles)), "ages")
    ).alias("pct", "age_seconds")
    return source_stats.select("source", "records", exploded_percentiles).select(
        "source", "pct", "records", "age_seconds"
    )


def find_frequent_packages(fixed_versions: DataFrame, min_share: float) -> DataFrame:
    """Find frequent package names (heavy hitters) in a single pass, ignoring null names.

    The result includes every name with at least ``min_share`` of the rows, and none with less than half that share.
    """
    if not 0.002 <= min_share <= 1:
        raise ValueError(
            "share must lie between 0.002 and 1; the sketch cannot tell smaller ones apart"
        )
    threshold = 0.75 * min_share
    top_k = F.call_function(
        "approx_top_k",
        F.col("package_name"),
        F.lit(int(1 / threshold) + 1),
        F.lit(_MAX_TRACKED_NAMES),
    )
    return (
        fixed_versions.filter(F.col("package_name").isNotNull())
        .agg(top_k.alias("top"), F.count("*").alias("total_rows"))
        .select(F.inline("top").alias("package_name", "row_estimate"), "total_rows")
        .filter(F.col("row_estimate") >= threshold * F.col("total_rows"))
    )
