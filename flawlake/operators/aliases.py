"""Operators for advisories connected by shared aliases or ``related`` references."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flawlake.frames import max_row_per_key, skew_join
from flawlake.functions.basics import distinct_values
from flawlake.functions.cvss import RATINGS
from flawlake.functions.records import (
    distinct_packages,
    has_fix,
    severity_label,
    vector_ratings,
)
from flawlake.operators.graphs import connected_components, find_nearest_origins
from flawlake.operators.revisions import get_latest_records
from flawlake.schema import ID, LOAD_ORDER
from flawlake.sources.scratch import materialize


def build_alias_edges(df: DataFrame) -> DataFrame:
    """Build ``(node, peer)`` edges from each advisory ID to itself and its aliases, so every identifier is a ``peer``."""
    identifiers = F.array_union(
        F.array(ID), F.array_remove(distinct_values(F.col("aliases")), "")
    )
    return df.filter(F.col(ID).isNotNull()).select(
        F.col(ID).alias("node"), F.explode(identifiers).alias("peer")
    )


def _with_groups(df: DataFrame, id_col: str, edges: DataFrame) -> DataFrame:
    """Add the ``group_id`` (smallest identifier) and ``group_size`` of the alias group for each ``id_col`` value."""
    components = connected_components(edges)
    groups = components.groupBy("component").agg(
        F.min("node").alias("group_id"), F.count("*").alias("group_size")
    )
    members = skew_join(components, groups, ["component"]).select(
        F.col("node").alias(id_col), "group_id", "group_size"
    )
    singleton_defaults = {
        "group_id": F.coalesce("group_id", id_col),
        "group_size": F.coalesce("group_size", F.lit(1)),
    }
    return skew_join(df, members, [id_col], "left").withColumns(singleton_defaults)


def build_alias_groups(edges: DataFrame) -> DataFrame:
    """Return each ``identifier`` from ``build_alias_edges`` with its group and whether it is an advisory ID."""
    edges = materialize(edges, "name-links")
    identifiers = edges.groupBy(F.col("peer").alias("identifier")).agg(
        F.bool_or(F.col("node") == F.col("peer")).alias("is_advisory")
    )
    return _with_groups(identifiers, "identifier", edges).select(
        "identifier", "group_id", "group_size", "is_advisory"
    )


def compute_group_changes(groups: DataFrame, new_edges: DataFrame) -> DataFrame:
    """Return ``old_group_id`` and ``new_group_id`` for new identifiers and for existing groups whose ID changes.

    Each existing group is collapsed to a single node, so the graph size depends only on the new edges.
    ``groups`` only needs to contain the identifiers that those edges reference.
    """
    edges = new_edges.distinct()
    for endpoint in ("node", "peer"):
        edges = skew_join(
            edges, groups.toDF(endpoint, f"{endpoint}_group"), [endpoint], "left"
        )
    edges = materialize(edges, "new-links")
    group_edges = edges.select(
        *[
            F.coalesce(f"{endpoint}_group", endpoint).alias(endpoint)
            for endpoint in ("node", "peer")
        ]
    )
    nodes = (
        edges.select(F.coalesce("peer_group", "peer"), "peer_group")
        .toDF("identifier", "old_group_id")
        .distinct()
    )
    changed = _with_groups(nodes, "identifier", group_edges).filter(
        "group_id IS DISTINCT FROM old_group_id"
    )
    return changed.select(
        "identifier", "old_group_id", F.col("group_id").alias("new_group_id")
    )


def merge_advisories_by_flaw(advisories: DataFrame) -> DataFrame:
    """Merge each alias group into one record. The lead is its latest advisory, preferring those not withdrawn."""
    records = get_latest_records(
        advisories,
        *LOAD_ORDER,
        "source",
        "summary",
        "aliases",
        F.col("withdrawn").isNull().alias("is_live"),
        has_fix().alias("has_fix"),
        distinct_packages().alias("packages"),
    )
    records = materialize(records, "last-records")
    group_members = materialize(
        _with_groups(records, ID, build_alias_edges(records)), "flaws"
    )
    group_packages = group_members.select(
        "group_id", F.explode_outer("packages").alias("package")
    )
    merged = max_row_per_key(
        group_members,
        ["group_id"],
        ["is_live", *LOAD_ORDER],
        [F.col(ID).alias("lead_id"), "summary"],
        advisory_count=F.count("*"),
        source_count=F.count_distinct("source"),
        has_fix=F.bool_or("has_fix"),
        all_withdrawn=~F.bool_or("is_live"),
    ).join(
        group_packages.groupBy("group_id").agg(
            F.count_distinct("package").alias("package_count")
        ),
        "group_id",
    )
    count_cols = ["advisory_count", "source_count", "package_count"]
    return merged.select(
        "group_id", *count_cols, "has_fix", "all_withdrawn", "lead_id", "summary"
    )


def find_rating_conflicts(advisories: DataFrame) -> DataFrame:
    """Find alias groups with conflicting ratings, returning the lowest and highest rating with their advisory IDs.

    Each active advisory contributes its severity label and the ratings of its first valid CVSS 3 and CVSS 4
    vectors, so a single advisory can cause a conflict. Ties on rating are broken by the smallest ID.
    """
    records = get_latest_records(
        advisories, "aliases", "withdrawn", "severity", severity_label().alias("label")
    )
    records = materialize(records, "ratings")
    rating_array = F.array_compact(F.array("label", *vector_ratings()))
    ratings = records.filter(F.col("withdrawn").isNull()).select(
        ID, F.explode(rating_array).alias("rating")
    )
    rank = F.array_position(F.lit(list(RATINGS)), F.col("rating"))
    rating_bounds = (
        _with_groups(ratings, ID, build_alias_edges(records))
        .groupBy("group_id")
        .agg(
            F.min(F.struct(rank, "rating", ID)).alias("low"),
            F.min(F.struct(-rank, "rating", ID)).alias("high"),
        )
    )
    return rating_bounds.filter(F.col("low.rating") != F.col("high.rating")).select(
        "group_id",
        F.col("low.rating").alias("lowest_rating"),
        F.col(f"low.{ID}").alias("lowest_id"),
        F.col("high.rating").alias("highest_rating"),
        F.col(f"high.{ID}").alias("highest_id"),
    )


def compute_distances_to_open_flaws(advisories: DataFrame) -> DataFrame:
    """Count the ``related`` hops from each advisory to the nearest HIGH or CRITICAL advisory without a fix."""
    is_origin = severity_label().isin("HIGH", "CRITICAL") & ~has_fix()
    records = get_latest_records(
        advisories, "related", is_origin.alias("is_origin")
    ).withColumnRenamed(ID, "node")
    records = materialize(records, "related")
    candidate_edges = records.select("node", F.explode("related").alias("peer"))
    edges = skew_join(
        candidate_edges,
        records.select(F.col("node").alias("peer")),
        ["peer"],
        "left_semi",
    )
    return find_nearest_origins(edges, records.filter("is_origin")).toDF(
        ID, "hops", "origin_id"
    )
