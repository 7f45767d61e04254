"""Graph algorithms built on iterative joins. Each iteration is checkpointed to shared storage to avoid recomputation.

Edges are undirected ``(node, peer)`` rows. Graphs of all sizes use the same code path. As in a partial
aggregation, each iteration first processes every batch of edges locally, which reduces the iteration count.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flawlake.frames import skew_join, union_all
from flawlake.functions.spans import united
from flawlake.operators import link_batches
from flawlake.session import scoped_defaults
from flawlake.sources.scratch import Workspace, materialize

# A batch of this many edges uses about 100 MB in a Python worker.
LARGE_BATCH_SETTINGS = {"spark.sql.execution.arrow.maxRecordsPerBatch": "100000"}


class PropagationRule(NamedTuple):
    """How to merge a node's incoming values: ``receive`` folds them within a task, ``combine`` aggregates across tasks."""

    receive: Callable[[tuple | None, tuple], tuple]
    combine: Callable[[Column], Column]


NEAREST_ORIGIN_RULE = PropagationRule(link_batches.nearest, F.min)
SPAN_UNION_RULE = PropagationRule(
    link_batches.all_spans,
    lambda value: F.struct(united(value["spans"]).alias("spans")),
)


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each node that has an edge to another node with its ``component``, identified by a representative member.

    Each iteration merges every node into the nearby node with the smallest hash, shrinking the graph by a
    constant factor on average. Even a long chain therefore takes O(log n) iterations, and a high-degree node's
    edges are never collected in one task (randomised contraction: Bögeholz, Brand and Todor, 2020).
    ``edges`` is read twice, so it should be cheap to compute.
    """
    with Workspace(edges.sparkSession, "components") as workspace:
        *earlier_mappings, components = _contract_graph(edges, workspace)
        for mapping in reversed(earlier_mappings):
            components = relabel(mapping, "component", components)
        return materialize(components, "components")


def find_nearest_origins(edges: DataFrame, origins: DataFrame) -> DataFrame:
    """Return the nearest ``origin`` and its distance in ``hops`` for each ``node`` reachable from an origin.

    Ties are broken by the smallest origin. Nodes merged early in the graph contraction are close together,
    so their merge paths serve as a locality-preserving sort key (``place``) for the edges.
    """
    with Workspace(edges.sparkSession, "search") as workspace:
        edges, _ = workspace.keep(_deduplicate_edges(edges))
        keyed_edges = skew_join(
            _symmetrize_edges(edges),
            _build_merge_paths(_contract_graph(edges, workspace)),
            ["node"],
        )
        initial_value = F.struct(F.lit(0).alias("hops"), F.col("node").alias("origin"))
        origin_values = (
            origins.select("node")
            .dropna()
            .distinct()
            .withColumn("value", initial_value)
        )
        return propagate_values(keyed_edges, origin_values, NEAREST_ORIGIN_RULE).select(
            "node", "value.*"
        )


def propagate_values(
    edges: DataFrame,
    values: DataFrame,
    rule: PropagationRule,
    graph_key: Sequence[str] = (),
) -> DataFrame:
    """Propagate the ``value`` struct from each ``node`` to its ``peer`` repeatedly until convergence.

    The ``graph_key`` columns identify independent graphs. Edges are sorted by ``place``, and each iteration
    follows a path as far as it stays within one batch. If ``place`` preserves locality, the iteration count
    depends on how often a path crosses batch boundaries, not on its length. A graph is excluded from further
    iterations once an iteration leaves it unchanged or processes it entirely within one batch.
    """
    node_key = [*graph_key, "node"]
    sort_cols = [*graph_key, "place", "node", "peer"]
    spark = edges.sparkSession
    propagate_batches = partial(link_batches.better_values, receive=rule.receive)
    converged = []
    with Workspace(spark, "passing") as workspace, scoped_defaults(
        spark, LARGE_BATCH_SETTINGS
    ):
        edges, _ = workspace.keep(edges)
        values, changed_count = workspace.keep(values.select(*node_key, "value"))
        active_edges = edges
        while changed_count:
            current_values = values.select(*node_key, "value")
            candidates = (
                skew_join(active_edges, current_values, node_key, "left")
                .repartitionByRange(*sort_cols)
                .sortWithinPartitions(*sort_cols)
                .select(*node_key, "peer", "value")
                .mapInArrow(
                    propagate_batches,
                    current_values.withColumn("is_cut", F.lit(True)).schema,
                )
            )
            merged = union_all(
                [current_values.withColumn("old", F.col("value")), candidates]
            ).groupBy(*node_key)
            agg_exprs = [
                rule.combine(F.col(name)).alias(name) for name in ("value", "old")
            ]
            merged = merged.agg(*agg_exprs, F.bool_or("is_cut").alias("is_cut"))
            is_new = F.col("is_cut") & ~F.col("value").eqNullSafe(F.col("old"))
            values, changed_count = workspace.keep(
                merged.select(*node_key, "value", is_new.alias("is_new")),
                counting=F.col("is_new"),
            )
            if changed_count and graph_key:
                # At most two graphs per batch cross a batch boundary, so their keys are safe to broadcast.
                changed_graphs = F.broadcast(
                    values.filter("is_new").select(*graph_key).distinct()
                )
                converged.append(
                    skew_join(values, changed_graphs, graph_key, "left_anti")
                )
                values, active_edges = (
                    skew_join(df, changed_graphs, graph_key, "left_semi")
                    for df in (values, edges)
                )
        return materialize(union_all([*converged, values]).drop("is_new"), "passed")


def relabel(df: DataFrame, node_col: str, components: DataFrame) -> DataFrame:
    """Replace each node in ``node_col`` with its component, leaving unmatched nodes unchanged."""
    joined = skew_join(df, components.toDF(node_col, "_label"), [node_col], "left")
    return joined.withColumn(node_col, F.coalesce("_label", node_col)).drop("_label")


def _contract_graph(edges: DataFrame, workspace: Workspace) -> list[DataFrame]:
    """Contract the graph until no edges remain, returning one node-to-``component`` mapping per iteration."""
    edges = _drop_self_loops(edges)
    mappings = []
    remaining = True
    while remaining:
        mapping, _ = workspace.keep(_find_merge_targets(edges, seed=len(mappings)))
        mappings.append(mapping)
        edges, remaining = workspace.keep(
            _deduplicate_edges(
                relabel(relabel(edges, "node", mapping), "peer", mapping)
            )
        )
    return mappings


def _build_merge_paths(mappings: list[DataFrame]) -> DataFrame:
    """Return each node's merge path as ``place``: the components it was merged into, from last iteration to first."""
    paths = mappings[-1].select("node", F.array("component").alias("place"))
    for mapping in reversed(mappings[:-1]):
        joined = skew_join(
            mapping, paths.toDF("component", "place"), ["component"], "left"
        )
        path = F.array_append(F.coalesce("place", F.array()), F.col("component"))
        paths = joined.select("node", path.alias("place"))
    return paths


def _drop_self_loops(edges: DataFrame) -> DataFrame:
    return edges.filter(F.col("node") != F.col("peer"))


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    endpoints = [
        F.least("node", "peer").alias("node"),
        F.greatest("node", "peer").alias("peer"),
    ]
    return _drop_self_loops(edges).select(*endpoints).distinct()


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    reverse_edge = F.struct(F.col("peer").alias("node"), F.col("node").alias("peer"))
    return edges.select(F.inline(F.array(F.struct("node", "peer"), reverse_edge)))


def _find_merge_targets(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to a ``component``: the node with the smallest hash reachable within any one batch of edges."""
    node_type = edges.schema["node"].dataType.simpleString()
    ranks = [
        F.xxhash64(F.lit(seed), endpoint).alias(f"{endpoint}_rank")
        for endpoint in ("node", "peer")
    ]
    candidates = edges.select("node", "peer", *ranks).mapInArrow(
        link_batches.least_reachable,
        f"node {node_type}, rank bigint, component {node_type}",
    )
    return candidates.groupBy("node").agg(
        F.min(F.struct("rank", "component"))["component"].alias("component")
    )
