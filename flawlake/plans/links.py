"""Queries over advisories that describe the same vulnerability or reference each other."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flawlake.jobs import derived
from flawlake.operators import aliases
from flawlake.operators.revisions import get_latest_records
from flawlake.sources.datasets import read_dataset
from flawlake.sources.lake import Lake


def alias_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group all IDs and aliases that refer to the same vulnerability, directly or transitively.

    Each source uses its own identifier for a vulnerability. Returns one row per identifier; ``group_id``
    is the smallest identifier in its group.
    """
    return aliases.build_alias_groups(
        aliases.build_alias_edges(
            get_latest_records(read_dataset(spark, data_dir, "advisories"), "aliases")
        )
    )


def alias_group_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add new advisories to the stored alias groups; list the identifiers that are new or whose groups merged.

    Consumers that store a ``group_id`` need this list to keep it current. ``old_group_id`` is null for a new identifier.
    """
    lake = Lake.scratch(spark, "alias-groups")
    derived.seed_alias_groups(lake, read_dataset(spark, data_dir, "vulnerabilities"))
    return derived.extend_alias_groups(
        lake, read_dataset(spark, data_dir, "advisories")
    )


def merged_flaw_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge advisories for the same vulnerability into one record to avoid double counting.

    Returns one row per alias group. The summary comes from ``lead_id``, the most recently loaded advisory
    that is not withdrawn, if there is one.
    """
    return aliases.merge_advisories_by_flaw(read_dataset(spark, data_dir, "advisories"))


def related_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find advisories connected by related links to a severe, unfixed advisory, and their distance from it.

    ``hops`` is the number of links to the nearest such advisory, ``origin_id``. Nearby advisories may
    share its root cause and are worth reviewing.
    """
    return aliases.compute_distances_to_open_flaws(
        read_dataset(spark, data_dir, "advisories")
    )


def severity_disagreements(spark: SparkSession, data_dir: str) -> DataFrame:
    """List vulnerabilities whose severity labels and CVSS vectors conflict, so none is triaged by its lowest rating."""
    return aliases.find_rating_conflicts(read_dataset(spark, data_dir, "advisories"))
