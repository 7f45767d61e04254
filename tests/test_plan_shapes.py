"""Physical plan checks that keep queries cheap at scale: pruned scans, few shuffles and no Python UDFs in the hot path."""

from __future__ import annotations

import pytest

from flawlake.operators import flatten
from flawlake.plans.catalog import QUERIES
from flawlake.session import scoped_settings
from flawlake.sources.folders import locate
from tests.rows import get_physical_plan


@pytest.mark.parametrize(
    ("name", "pushed", "unread"),
    [
        ("lookup_advisory", "EqualTo(vulnerability_id,", "aliases"),
        ("search_fixed_packages", "StringContains(package_name,", "introduced_version"),
        ("expand_archives", "StringEndsWith(path,", "landed_at"),
    ],
)
def test_scans_use_predicate_pushdown_and_column_pruning(
    spark, sample_dir, name, pushed, unread
):
    plan = get_physical_plan(QUERIES[name](spark, sample_dir))
    assert pushed in plan and unread not in plan and "Exchange" not in plan


@pytest.mark.parametrize(
    "name",
    [
        "affected_intervals",
        "flatten_fixed_versions",
        "range_defects",
        "required_value_violations",
        "unnest_range_events",
    ],
)
def test_flattening_avoids_shuffles_and_prunes_details_and_versions(
    spark, sample_dir, name
):
    plan = get_physical_plan(QUERIES[name](spark, sample_dir))
    assert not [
        token for token in ("Exchange", "details", "versions:") if token in plan
    ]


@pytest.mark.parametrize(
    "name",
    [
        "batch_lookup_as_of",
        "batch_package_search",
        "fix_bulletin",
        "missed_updates",
        "resolve_aliases",
        "snapshot_changes",
        "suggest_package_names",
        "time_to_first_fix",
    ],
)
def test_queries_use_equi_joins_and_need_no_broadcast(spark, sample_dir, name):
    with scoped_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = get_physical_plan(QUERIES[name](spark, sample_dir))
    assert not [
        token for token in ("Broadcast", "Cartesian", "Python") if token in plan
    ]
