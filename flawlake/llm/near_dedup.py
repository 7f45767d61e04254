"""Near-duplicate detection with MinHash signatures in an LSH forest.

Documents with the same shingle set become one node. Nodes are sorted once per tree, and neighbors with
a long common prefix become candidate pairs. Each pair is verified on the full shingle sets, and the
resulting edges are grouped into connected components. In crowded buckets the forest proposes only each
node's nearest neighbors, and ``crowded_sets`` recovers the omitted edges with an exact search.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flawlake.frames import skew_join
from flawlake.llm import crowded_sets, lsh_forest
from flawlake.llm.documents import (
    column_ddl,
    to_keyed_bytes,
    deduplicate_by_verdict,
    split_by_bloom_filter,
)
from flawlake.operators.graphs import connected_components, relabel
from flawlake.sources.scratch import Workspace, materialize

_DENSE_REGION_NEIGHBORS = 2


@dataclass(frozen=True)
class SimilarityConfig:
    """Near-duplicate matching settings. Text is tokenized on ASCII whitespace, with A-Z lowercased."""

    shingle_words: int = 5
    # Minimum Jaccard similarity of two shingle sets, as a percentage.
    percent: int = 80
    # False negative rate for a pair exactly at the threshold; it falls quickly at higher similarity.
    miss_rate: float = 1e-6

    def __post_init__(self) -> None:
        if (
            self.shingle_words < 1
            or not 0 < self.percent <= 100
            or not 0 < self.miss_rate < 1
        ):
            raise ValueError(f"Not a usable similarity: {self}")


def find_near_duplicate_groups(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Report each row's ``doc_id``, ``n_shingles``, ``component_id`` (the smallest ID in its component) and ``kept``.

    Texts are shingled in full, and one with too few words is a single shingle. A null, empty or blank text
    has no shingles and matches nothing. Duplicate rows get the same verdict, and null IDs sort last.
    """
    verdicts = _cluster_documents(documents, similarity)
    return verdicts.select(
        "key.doc_id", "n_shingles", F.col("keeper.doc_id").alias("component_id"), "kept"
    )


def drop_near_duplicates(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep exactly one row, unchanged, from each component found by ``find_near_duplicate_groups``."""
    verdicts = (
        _cluster_documents(documents, similarity)
        .groupBy("key", "kept")
        .agg(F.count("*").alias("n_rows"))
    )
    return deduplicate_by_verdict(documents, verdicts)


def _cluster_documents(documents: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    texts = to_keyed_bytes(documents)
    trees = lsh_forest.required_tree_count(
        similarity.percent / 100, similarity.miss_rate
    )
    compute_sketches = partial(
        lsh_forest.sketch, shingle_words=similarity.shingle_words, trees=trees
    )
    schema = (
        f"{column_ddl(texts, 'key')}, node binary, n_shingles bigint, signature binary"
    )
    with Workspace(documents.sparkSession, "forest") as work:
        sketches, _ = work.keep(texts.mapInArrow(compute_sketches, schema))
        candidates, _ = work.keep(_find_candidate_pairs(sketches, trees))
        representatives, _ = work.keep(
            _select_representative_keys(candidates, sketches)
        )
        candidate_texts, _ = split_by_bloom_filter(texts, representatives)
        sets, _ = work.keep(
            _build_shingle_sets(
                candidate_texts.join(representatives, "key"), similarity
            )
        )
        components = _find_components(candidates, sets, similarity.percent, work)
        clustered = relabel(sketches.drop("signature"), "node", components)
        canonical_key = F.min(F.struct(F.isnull("key.doc_id"), "key"))["key"].alias(
            "keeper"
        )
        clusters = (
            clustered.filter(F.col("n_shingles") > 0)
            .groupBy("node")
            .agg(canonical_key, F.count("*").alias("rows"))
        )
        assignments = skew_join(
            clustered, clusters.filter(F.col("rows") > 1), ["node"], "left"
        )
        assignments = assignments.select(
            "key", "n_shingles", F.coalesce("keeper", "key").alias("keeper")
        )
        return materialize(
            assignments.withColumn("kept", F.col("key") == F.col("keeper")),
            "near-copies",
        )


def _find_candidate_pairs(sketches: DataFrame, trees: int) -> DataFrame:
    """Return candidate pairs ``(node, peer, crowded)``. Range partitioning splits buckets of any size evenly."""
    width = lsh_forest.LABEL_BYTES
    labels = F.array(
        *[F.substring("signature", 1 + tree * width, width) for tree in range(trees)]
    )
    nodes = (
        sketches.filter(F.col("n_shingles") > 0).select("node", "signature").distinct()
    )
    # Break ties differently in each tree so that nodes with equal labels get different neighbors.
    sort_keys = ["tree", "label", F.hash("tree", "node")]
    pairs = (
        nodes.select(F.posexplode(labels).alias("tree", "label"), "node")
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .mapInArrow(
            lsh_forest.neighbours,
            "node binary, peer binary, depth int, crowded boolean",
        )
    )
    max_depths = (
        pairs.repartition("node")
        .groupBy("node", "peer", "crowded")
        .agg(F.max("depth").alias("depth"))
    )
    rank = F.row_number().over(
        Window.partitionBy("node", "crowded").orderBy(F.desc("depth"), "peer")
    )
    nearest = max_depths.withColumn("place", rank).filter(
        ~F.col("crowded") | (F.col("place") <= _DENSE_REGION_NEIGHBORS)
    )
    return nearest.select("node", "peer", "crowded")


def _select_representative_keys(
    candidates: DataFrame, sketches: DataFrame
) -> DataFrame:
    """Select one document ``key`` per paired node. Only their shingle sets are stored, as sets are larger than texts."""
    paired_nodes = candidates.select(
        F.explode(F.array("node", "peer")).alias("node"), "crowded"
    )
    paired_nodes = paired_nodes.groupBy("node").agg(
        F.bool_or("crowded").alias("crowded")
    )
    return (
        sketches.groupBy("node")
        .agg(F.min("key").alias("key"))
        .join(paired_nodes, "node")
    )


def _build_shingle_sets(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    node_texts = texts.select("node", "crowded", "text").dropDuplicates(["node"])
    compute_shingles = partial(
        lsh_forest.full_sets, shingle_words=similarity.shingle_words
    )
    return node_texts.mapInArrow(
        compute_shingles,
        "node binary, crowded boolean, shingles array<bigint>, parity array<bigint>",
    )


def _find_components(
    candidates: DataFrame, sets: DataFrame, percent: int, work: Workspace
) -> DataFrame:
    prefix_index = crowded_sets.build_prefix_index(
        sets.filter("crowded"), percent, work
    )
    edges, _ = _confirm(
        candidates.drop("crowded").union(crowded_sets.find_hub_pairs(prefix_index)),
        sets,
        percent,
        work,
    )
    components = connected_components(edges)
    new_edges, n_new_edges = _confirm(
        crowded_sets.find_cross_component_pairs(prefix_index, components, percent),
        sets,
        percent,
        work,
    )
    return (
        connected_components(new_edges.union(components)) if n_new_edges else components
    )


def _confirm(
    pairs: DataFrame, sets: DataFrame, percent: int, work: Workspace
) -> tuple[DataFrame, int]:
    """Return the distinct pairs whose full shingle sets meet the Jaccard threshold, and their count."""
    endpoints = [
        F.least("node", "peer").alias("node"),
        F.greatest("node", "peer").alias("peer"),
    ]
    pairs, n_pairs = work.keep(
        pairs.filter(F.col("node") != F.col("peer")).select(*endpoints).distinct()
    )
    if not n_pairs:
        return pairs, 0
    for endpoint in ("node", "peer"):
        pairs = skew_join(
            pairs,
            sets.select("node", "shingles").toDF(endpoint, f"{endpoint}_set"),
            [endpoint],
        )
    intersection_size = F.size(F.array_intersect("node_set", "peer_set")).cast("bigint")
    total_size = F.size("node_set").cast("bigint") + F.size("peer_set")
    return work.keep(
        pairs.filter(
            (100 + percent) * intersection_size >= percent * total_size
        ).select("node", "peer")
    )
