"""Exact set similarity search for oversized LSH forest buckets, avoiding an all-pairs comparison.

With shingles ordered by ascending frequency, two similar sets must share a shingle in their prefixes
(prefix and positional filtering: Xiao, Wang, Lin and Yu, 2008). Frequent shingles sort last, so
boilerplate generates no candidate pairs. In a large near-duplicate cluster, one hub per shingle connects
most members, and sets already in the same connected component are not compared again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flawlake.frames import skew_join, repartition_by_keys
from flawlake.llm.lsh_forest import PARITY_WORDS
from flawlake.operators.graphs import relabel
from flawlake.sources.scratch import Workspace

_BLOCK_MEMBERS = 500


def build_prefix_index(
    shingle_sets: DataFrame, percent: int, workspace: Workspace
) -> DataFrame:
    """Build an inverted index ``(shingle, member, hub)`` over the prefix shingles of each set.

    ``member`` holds the set's ``node``, ``size``, ``parity`` and ``reach``: the largest set size it can match
    if this is the first shared shingle. A shingle's hub is its member with the greatest ``reach``.
    """
    node_shingles = repartition_by_keys(shingle_sets, "node").select(
        "node", F.explode("shingles").alias("shingle")
    )
    shared_shingles = (
        node_shingles.groupBy("shingle")
        .agg(F.count("*").alias("sets"))
        .filter(F.col("sets") > 1)
    )
    suffix_length = (
        F.row_number()
        .over(Window.partitionBy("node").orderBy(F.desc("sets"), "shingle"))
        .cast("bigint")
    )
    size = F.col("size")
    max_match_size = F.col("reach")
    postings, _ = workspace.keep(
        skew_join(node_shingles, shared_shingles, ["shingle"])
        .withColumn("remaining", suffix_length)
        .join(
            shingle_sets.select(
                "node", F.size("shingles").cast("bigint").alias("size"), "parity"
            ),
            "node",
        )
        .withColumn(
            "reach",
            F.call_function("div", F.col("remaining") * (100 + percent), F.lit(percent))
            - size,
        )
        .filter(100 * max_match_size >= percent * size)
        .select("shingle", F.struct("reach", "node", "size", "parity").alias("member"))
    )
    hubs = postings.filter(_can_be_smaller_set()).groupBy("shingle")
    hubs = hubs.agg(
        F.max("member").alias("hub"), F.min("member.size").alias("least_size")
    )
    candidates = skew_join(postings, hubs, ["shingle"]).filter(
        F.col("member.reach") >= F.col("least_size")
    )
    may_match_hub = _may_be_similar(F.col("member"), F.col("hub"), percent).alias(
        "fits_hub"
    )
    hub_columns = [
        F.col("hub.node").alias("hub"),
        F.col("hub.reach").alias("hub_reach"),
    ]
    return workspace.keep(
        candidates.select("shingle", "member", *hub_columns, may_match_hub)
    )[0]


def find_hub_pairs(prefix_index: DataFrame) -> DataFrame:
    """Return ``(node, peer)`` pairs, where ``peer`` is the node's candidate hub with the greatest ``reach``."""
    candidates = prefix_index.filter(
        F.col("fits_hub") & (F.col("hub") != F.col("member.node"))
    )
    return candidates.groupBy("member.node").agg(
        F.max(F.struct("hub_reach", "hub"))["hub"].alias("peer")
    )


def find_cross_component_pairs(
    prefix_index: DataFrame, components: DataFrame, percent: int
) -> DataFrame:
    """Return all candidate pairs ``(node, peer)`` whose nodes are in different connected components.

    For each shingle, members in the hub's component get a separate join key, so they are never paired together.
    Large groups are salted into blocks to spread the filtering across tasks.
    """
    join_keys = ["shingle", "with_hub"]
    postings = relabel(
        prefix_index.withColumn("component", F.col("member.node")),
        "component",
        components,
    )
    postings = relabel(postings, "hub", components).withColumn(
        "with_hub", F.col("component") == F.col("hub")
    )
    smaller_sets = postings.filter(_can_be_smaller_set())
    block_counts = smaller_sets.groupBy(*join_keys).agg(
        F.ceil(F.count("*") / _BLOCK_MEMBERS).alias("blocks")
    )
    smaller_sets = skew_join(smaller_sets, block_counts, join_keys).select(
        *join_keys,
        F.pmod(F.xxhash64("member.node"), "blocks").alias("block"),
        F.col("member").alias("other"),
        F.col("component").alias("other_component"),
    )
    probe_flags = F.when(F.col("with_hub"), F.lit([False])).otherwise(
        F.lit([False, True])
    )
    larger_sets = skew_join(
        postings.withColumn("with_hub", F.explode(probe_flags)), block_counts, join_keys
    )
    larger_sets = larger_sets.withColumn(
        "block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    )
    return (
        skew_join(larger_sets, smaller_sets, [*join_keys, "block"])
        .filter(
            (F.col("other.size") <= F.col("member.size"))
            & (F.col("component") != F.col("other_component"))
        )
        .filter(_may_be_similar(F.col("member"), F.col("other"), percent))
        .select("member.node", F.col("other.node").alias("peer"))
    )


def _can_be_smaller_set() -> Column:
    """Check that ``reach`` is at least ``size``, which must hold for the smaller set of a similar pair."""
    return F.col("member.reach") >= F.col("member.size")


def _may_be_similar(left: Column, right: Column, percent: int) -> Column:
    """Apply the positional and parity filters. There are no false negatives at a pair's first shared shingle."""
    parity_xor = (
        left["parity"][i].bitwiseXOR(right["parity"][i]) for i in range(PARITY_WORDS)
    )
    hamming_distance = sum(map(F.bit_count, parity_xor))
    return (
        (left["reach"] >= right["size"])
        & (right["reach"] >= left["size"])
        & (
            (100 + percent) * hamming_distance
            <= (100 - percent) * (left["size"] + right["size"])
        )
    )
