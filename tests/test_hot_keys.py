"""Skew handling that splits large groups across tasks must match the single-task result."""

from __future__ import annotations

from collections import Counter
from itertools import pairwise
from random import Random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from flawlake.frames import replicate_rows, skew_join
from flawlake.operators.graphs import connected_components, find_nearest_origins
from flawlake.operators.scans import split_into_blocks, with_running_aggregates
from flawlake.session import scoped_settings
from flawlake.sources.scratch import Workspace
from tests.brute_force import advisories as brute_force
from tests.rows import assert_rows_equal, create_df, get_physical_plan

# Scale down Spark's size thresholds so that it plans test data as it would a large dataset.
SMALL_CLUSTER_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "64",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
}


def test_skew_join_splits_hot_key_when_joined_to_aggregate(spark):
    key = F.when(F.col("id") % 3 > 0, F.col("id"))
    df = spark.range(0, 90_000, numPartitions=8).select(
        key.alias("key"), F.xxhash64("id").alias("payload")
    )
    with scoped_settings(spark, SMALL_CLUSTER_CONF):
        joined_df = skew_join(df, df.groupBy("key").count(), ["key"], "left")
        assert Counter(row["count"] for row in joined_df.collect()) == {
            30_000: 30_000,
            1: 60_000,
        }
        assert "skew=true" in get_physical_plan(joined_df)


def test_running_aggregates_split_skewed_group_and_match_window_functions(spark):
    group = F.when(F.col("id") % 3 == 0, None).otherwise(F.col("id") % 7)
    value = F.nullif(F.xxhash64("id") % 9, F.lit(0))
    df = spark.range(3000).select(
        "id", group.alias("group"), value.alias("total"), value.alias("peak")
    )
    with scoped_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        blocks_df = split_into_blocks(df, ["group"], ["id"])
    assert max(Counter(row["_block"] for row in blocks_df.collect()).values()) < 600
    for inclusive, descending in [(True, False), (False, False), (True, True)]:
        window = Window.partitionBy("group").orderBy(
            F.desc("id") if descending else "id"
        )
        running_window = window.rowsBetween(
            Window.unboundedPreceding, 0 if inclusive else -1
        )
        expected = df.select(
            "id",
            F.sum("total").over(running_window),
            F.max("peak").over(running_window),
        ).collect()
        actual = with_running_aggregates(
            blocks_df,
            ["group"],
            ["id"],
            {"total": F.sum, "peak": F.max},
            inclusive,
            descending,
        )
        assert_rows_equal(actual.select("id", "total", "peak"), expected)


def test_replicate_rows_spreads_copies_across_partitions(spark):
    replicated_df = replicate_rows(
        create_df(spark, "name string, copies bigint", [("a", 1), (None, 1005)]),
        "copies",
        chunk=10,
    )
    rows = replicated_df.select("name", F.spark_partition_id()).collect()
    assert Counter(name for name, _ in rows) == {"a": 1, None: 1005}
    assert max(Counter(partition_id for _, partition_id in rows).values()) < 335


def generate_skewed_edges() -> list[tuple[str, str]]:
    """Return edges for a hub with a short path, a long chain, small random components, a self-loop and duplicates."""
    rng = Random(3)
    hub_edges = [("hub", f"spoke{i}") for i in range(300)] + list(
        pairwise(["spoke0", "a", "b", "\U0001f600", "Ａ"])
    )
    chain_edges = list(pairwise(f"link{i:03}" for i in range(90)))
    random_edges = [
        (f"n{rng.randrange(600)}", f"n{rng.randrange(600)}") for _ in range(200)
    ]
    return [
        *hub_edges,
        *chain_edges,
        *random_edges,
        *chain_edges[:5],
        ("alone", "alone"),
        ("link001", "link000"),
    ]


@pytest.fixture
def small_batches(spark):
    """Reduce the Arrow batch size to simulate a graph much larger than one batch."""
    with scoped_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "100"}
    ):
        yield


def test_connected_components_across_many_batches(spark, small_batches):
    edges = generate_skewed_edges()
    actual = dict(
        connected_components(
            create_df(spark, "node string, peer string", edges).repartition(8, "peer")
        ).collect()
    )
    expected = brute_force.find_connected_components(
        edge for edge in edges if edge[0] != edge[1]
    )
    assert brute_force.find_connected_components(actual.items()) == expected
    assert len(set(actual.values())) == len(set(expected.values()))


def test_distances_in_large_and_small_components(spark, small_batches):
    edges = generate_skewed_edges()
    origins = ["spoke7", "spoke8", "Ａ", "link000", "link088", "n1", "n2", "unlinked"]
    actual = find_nearest_origins(
        create_df(spark, "node string, peer string", edges),
        create_df(spark, "node string", zip(origins)),
    )
    assert_rows_equal(actual, brute_force.find_nearest_sources(edges, origins))


def test_long_path_in_large_component_converges_in_few_iterations(
    spark, small_batches, monkeypatch
):
    checkpoints, original_keep = [], Workspace.keep
    monkeypatch.setattr(
        Workspace,
        "keep",
        lambda self, df, **kwargs: checkpoints.append(df)
        or original_keep(self, df, **kwargs),
    )
    hub_edges = [
        (hub, f"{hub}-spoke{i}") for hub in ("tail0", "tail9") for i in range(600)
    ]
    branch_edges = [*pairwise(f"side{i}" for i in range(40)), ("side39", "tail39")]
    edges = [*hub_edges, *pairwise(f"tail{i}" for i in range(400)), *branch_edges]
    origins = ["tail0-spoke1", "side0"]
    actual = find_nearest_origins(
        create_df(spark, "node string, peer string", edges),
        create_df(spark, "node string", zip(origins)),
    )
    assert_rows_equal(actual, brute_force.find_nearest_sources(edges, origins))
    assert len(checkpoints) < 50
