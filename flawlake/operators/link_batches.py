"""Arrow batch functions that process graph edges locally, without a shuffle."""

from __future__ import annotations

import heapq
import sys
from collections import Counter, defaultdict
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Cap on path weights, which would otherwise keep growing along a cycle and overflow.
_INFINITY = 1 << 60


def least_reachable(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Map edges ``(node, peer, node_rank, peer_rank)`` to connected components ``(node, rank, component)``.

    The component is the lowest-ranked node reachable through edges in the same batch.
    """
    for batch in batches:
        endpoints = pa.concat_arrays([batch["node"], batch["peer"]]).dictionary_encode()
        indices = endpoints.indices.to_numpy()
        ranks = np.empty(len(endpoints.dictionary), np.int64)
        ranks[indices] = np.concatenate([batch["node_rank"], batch["peer_rank"]])
        rank_order = np.argsort(ranks)
        nodes = endpoints.dictionary.take(rank_order)
        roots = _find_component_roots(
            len(nodes), *np.split(np.argsort(rank_order)[indices], 2)
        )
        yield pa.record_batch(
            {
                "node": nodes,
                "rank": ranks[rank_order][roots],
                "component": nodes.take(roots),
            }
        )


def _find_component_roots(
    num_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    roots = np.arange(num_nodes)
    while (left != right).any():
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots != roots[roots]).any():
            roots = roots[roots]
        left, right = roots[left], roots[right]
    return roots


def compress_paths(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Redirect each chain edge ``(node, peer, weight)`` to the first peer outside its batch, summing the weights."""
    for batch in batches:
        successors = (
            pc.index_in(batch["peer"], batch["node"]).fill_null(-1).to_numpy().copy()
        )
        last_edges = np.arange(len(batch))
        weights = batch["weight"].to_numpy().copy()
        for _ in range(len(batch).bit_length()):
            active = np.flatnonzero(successors >= 0)
            next_edges = successors[active]
            weights[active] = np.minimum(
                weights[active] + weights[next_edges], _INFINITY
            )
            last_edges[active], successors[active] = (
                last_edges[next_edges],
                successors[next_edges],
            )
        columns = dict(zip(batch.schema.names, batch.columns, strict=True))
        yield pa.record_batch(
            columns | {"peer": batch["peer"].take(last_edges), "weight": weights}
        )


def min_value(known: tuple | None, passed: tuple) -> tuple:
    """Return the smaller of two values, or ``passed`` if there is no known value."""
    return min(known or passed, passed)


def nearest(known: tuple | None, passed: tuple) -> tuple:
    """Return the smaller of two ``(hops, ...)`` values after adding one hop to ``passed``."""
    return min_value(known, (passed[0] + 1, *passed[1:]))


def all_spans(known: tuple | None, passed: tuple) -> tuple:
    """Return the union of both values' position intervals, merging any overlaps."""
    merged = []
    for span in sorted((known or passed)[0] + passed[0]):
        if not merged or span[0] > merged[-1][1]:
            merged.append(span)
        elif span[1] > merged[-1][1]:
            merged[-1] = [merged[-1][0], span[1]]
    return (merged,)


def _topological_sort(adjacency: dict[tuple, list[tuple]]) -> list[tuple]:
    """Return the nodes in topological order, excluding those reachable from a cycle."""
    in_degree = Counter(peer for neighbors in adjacency.values() for peer in neighbors)
    ordered = [node for node in adjacency if node not in in_degree]
    for node in ordered:
        for peer in adjacency.get(node, ()):
            in_degree[peer] -= 1
            if not in_degree[peer]:
                ordered.append(peer)
    return ordered


def better_values(
    batches: Iterable[pa.RecordBatch], receive: Callable[[tuple | None, tuple], tuple]
) -> Iterator[pa.RecordBatch]:
    """Propagate values along directed edges ``(graph..., node, peer, value)`` within each batch.

    ``value`` is the best known value for ``node``, or null. Propagation runs until convergence; edges not reachable
    from a cycle are traversed only once. Yields ``(graph..., node, value, is_cut)`` for each improved node, where
    ``is_cut`` marks the batch's first and last graph, which may continue in other batches.
    """
    for batch in batches:
        adjacency, node_values, updates = defaultdict(list), {}, {}
        input_values = zip(
            *(field.to_pylist() for field in batch["value"].flatten()), strict=True
        )
        edge_columns = (
            column.to_numpy(zero_copy_only=False).tolist()
            for column in batch.columns[:-1]
        )
        for *graph, node, peer, value in zip(*edge_columns, input_values, strict=True):
            adjacency[*graph, node].append((*graph, peer))
            if value[0] is not None:
                node_values[*graph, node] = value
        for node in _topological_sort(adjacency):
            value = node_values.get(node)
            for peer in adjacency.pop(node, ()):
                if value and (
                    merged := receive(node_values.get(peer), value)
                ) != node_values.get(peer):
                    node_values[peer] = updates[peer] = merged
        queue = sorted(
            (value, node) for node, value in node_values.items() if node in adjacency
        )
        while queue:
            value, node = heapq.heappop(queue)
            for peer in adjacency.get(node, ()) if value == node_values[node] else ():
                if (merged := receive(node_values.get(peer), value)) != node_values.get(
                    peer
                ):
                    node_values[peer] = updates[peer] = merged
                    heapq.heappush(queue, (merged, peer))
        if updates:
            cut_keys = {
                tuple(column[row].as_py() for column in batch.columns[:-3])
                for row in (0, -1)
            }
            columns = [
                *zip(*updates, strict=True),
                list(updates.values()),
                [node[:-1] in cut_keys for node in updates],
            ]
            schema = batch.drop_columns("peer").schema.append(
                pa.field("is_cut", pa.bool_())
            )
            yield pa.record_batch(columns, schema=schema)
