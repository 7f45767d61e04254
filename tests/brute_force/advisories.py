"""Brute-force reference implementations of graph queries, scoring and name matching over typed records."""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from fractions import Fraction

from tests.brute_force.documents import (
    as_list,
    fixes_of,
    get_objects,
    parse_strict_json,
)
from tests.rows import Record, read_rows

RATINGS = ["NONE", "LOW", "MEDIUM", "HIGH", "CRITICAL"]

# CVSS 3.1 metric weights, scaled by 100. Privileges Required (PR) weights are (scope unchanged, scope changed) pairs.
CVSS3_WEIGHTS = {
    "AV": {"N": 85, "A": 62, "L": 55, "P": 20},
    "AC": {"L": 77, "H": 44},
    "PR": {"N": (85, 85), "L": (62, 68), "H": (27, 50)},
    "UI": {"N": 85, "R": 62},
    "S": {"U": 0, "C": 1},
    **dict.fromkeys("CIA", {"H": 56, "L": 22, "N": 0}),
}


def load_order(record: Record) -> tuple:
    return record["load_date"], record["record_id"]


def last_records(data_dir: str) -> dict[str, Record]:
    records = sorted(read_rows(data_dir, "advisories"), key=load_order)
    return {record["id"]: record for record in records if record["id"] is not None}


def get_database_specific(record: Record, key: str) -> str:
    return (record["database_specific"] or {}).get(key) or ""


def build_adjacency(edges: Iterable[tuple]) -> dict[str, set[str]]:
    adjacency = defaultdict(set)
    for src, dst in edges:
        adjacency[src].add(dst)
        adjacency[dst].add(src)
    return adjacency


def compute_hop_distances(start: str, adjacency: dict[str, set[str]]) -> dict[str, int]:
    distances, queue = {start: 0}, [start]
    for node in queue:
        for neighbour in adjacency.get(node, ()):
            if neighbour not in distances:
                distances[neighbour] = distances[node] + 1
                queue.append(neighbour)
    return distances


def find_connected_components(edges: Iterable[tuple]) -> dict[str, str]:
    """Map each node to the smallest node ID in its connected component."""
    adjacency = build_adjacency(edges)
    component_by_node = {}
    for node in sorted(adjacency):
        if node not in component_by_node:
            component_by_node |= dict.fromkeys(
                compute_hop_distances(node, adjacency), node
            )
    return component_by_node


def find_nearest_sources(edges: Iterable[tuple], sources: Iterable[str]) -> list[tuple]:
    adjacency = build_adjacency(edges)
    candidates_by_node = defaultdict(list)
    for source in sources:
        for node, hops in compute_hop_distances(source, adjacency).items():
            candidates_by_node[node].append((hops, source))
    return [(node, *min(candidates)) for node, candidates in candidates_by_node.items()]


def _build_alias_edges(rows: Iterable[Record], id_column: str = "id") -> list[tuple]:
    ids_with_aliases = [
        (row[id_column], row["aliases"] or [])
        for row in rows
        if row[id_column] is not None
    ]
    return [
        (src, dst)
        for src, aliases in ids_with_aliases
        for dst in [src, *filter(None, aliases)]
    ]


def alias_groups(data_dir: str) -> list[tuple]:
    records = last_records(data_dir)
    groups = find_connected_components(_build_alias_edges(records.values()))
    group_sizes = Counter(groups.values())
    return [
        (node, group_id, group_sizes[group_id], node in records)
        for node, group_id in groups.items()
    ]


def alias_group_changes(data_dir: str) -> list[tuple]:
    existing_edges = _build_alias_edges(
        read_rows(data_dir, "vulnerabilities"), "vulnerability_id"
    )
    old_groups = find_connected_components(existing_edges)
    new_groups = find_connected_components(
        existing_edges + _build_alias_edges(read_rows(data_dir, "advisories"))
    )
    return [
        (node, old_groups.get(node), group_id)
        for node, group_id in new_groups.items()
        if old_groups.get(node) != group_id
    ]


def packages_of(record: Record) -> set[tuple]:
    packages = [
        entry["package"]
        for entry in get_objects(record, "affected")
        if entry.get("package")
    ]
    return {
        package_key
        for package in packages
        if None not in (package_key := (package["ecosystem"], package["name"]))
    }


def flaws(data_dir: str) -> dict[str, list[Record]]:
    """Group the latest record of each advisory by alias group."""
    records = last_records(data_dir)
    records_by_group = defaultdict(list)
    groups = find_connected_components(_build_alias_edges(records.values()))
    for advisory_id, record in records.items():
        records_by_group[groups[advisory_id]].append(record)
    return records_by_group


def merged_flaw_records(data_dir: str) -> Iterator[tuple]:
    for group_id, records in flaws(data_dir).items():
        primary_record = max(
            records,
            key=lambda record: (record["withdrawn"] is None, load_order(record)),
        )
        yield (
            group_id,
            len(records),
            len({record["source"] for record in records}),
            len(set().union(*map(packages_of, records))),
            any(map(fixes_of, records)),
            primary_record["withdrawn"] is not None,
            primary_record["id"],
            primary_record["summary"],
        )


def related_distance(data_dir: str) -> list[tuple]:
    records = last_records(data_dir)
    edges = [
        (src, dst)
        for src, record in records.items()
        for dst in record["related"] or []
        if dst in records
    ]
    severe_records = [
        record
        for record in records.values()
        if get_database_specific(record, "severity").upper() in ("HIGH", "CRITICAL")
    ]
    return find_nearest_sources(
        edges, [record["id"] for record in severe_records if not fixes_of(record)]
    )


def edit_distance(left: str, right: str) -> int:
    costs = list(range(len(right) + 1))
    for i, left_char in enumerate(left, start=1):
        prev_costs, costs = costs, [i]
        for j, right_char in enumerate(right):
            costs.append(
                min(
                    prev_costs[j] + (left_char != right_char),
                    prev_costs[j + 1] + 1,
                    costs[-1] + 1,
                )
            )
    return costs[-1]


def suggest_package_names(data_dir: str) -> Iterator[tuple]:
    package_counts = Counter(
        row["package_name"] for row in read_rows(data_dir, "fixed_versions")
    )
    del package_counts[None]
    terms = {
        row["term"]
        for row in read_rows(data_dir, "lookup_requests")
        if row["kind"] == "package" and row["term"]
    }
    for term in terms - set(package_counts):
        distance, _, name = min(
            (edit_distance(term, name), -count, name)
            for name, count in package_counts.items()
        )
        yield (term, name, distance) if distance <= 2 else (term, None, None)


def cvss3_score(vector: str | None) -> float | None:
    """Compute the CVSS v3 base score using exact arithmetic, or return None for an invalid vector."""
    prefix, *parts = (vector or "").split("/")
    weights = {}
    for metric, weight_by_value in CVSS3_WEIGHTS.items():
        values = [
            part.removeprefix(f"{metric}:")
            for part in parts
            if part.startswith(f"{metric}:")
        ]
        if (
            prefix not in ("CVSS:3.0", "CVSS:3.1")
            or len(values) != 1
            or values[0] not in weight_by_value
        ):
            return None
        weights[metric] = weight_by_value[values[0]]
    scope_changed = weights["S"]
    impact_subscore = 1 - math.prod(
        1 - Fraction(weights[metric], 100) for metric in "CIA"
    )
    exploitability = Fraction(
        822
        * weights["AV"]
        * weights["AC"]
        * weights["PR"][scope_changed]
        * weights["UI"],
        100**5,
    )
    if scope_changed:
        impact = (
            Fraction("7.52") * (impact_subscore - Fraction("0.029"))
            - Fraction("3.25") * (impact_subscore - Fraction("0.02")) ** 15
        )
        raw_score = Fraction("1.08") * (impact + exploitability)
    else:
        impact = Fraction("6.42") * impact_subscore
        raw_score = impact + exploitability
    return math.ceil(min(raw_score, 10) * 10) / 10 if impact > 0 else 0.0


def rating(score: float | None) -> str | None:
    if score is None:
        return None
    return RATINGS[sum(score >= threshold for threshold in (0.1, 4, 7, 9))]


def cvss3_base_scores(data_dir: str) -> Iterator[tuple]:
    for advisory_id, record in last_records(data_dir).items():
        vectors = [
            element["score"]
            for element in get_objects(record, "severity")
            if element.get("type") == "CVSS_V3"
        ]
        if vectors:
            yield advisory_id, vectors[0], cvss3_score(vectors[0]), rating(
                cvss3_score(vectors[0])
            )


def get_cwe_ids(record: Record) -> list[object]:
    return as_list(parse_strict_json(get_database_specific(record, "cwe_ids"))) or []


def weakness_trends(data_dir: str) -> list[tuple]:
    counts, classified_per_year = Counter(), Counter()
    for record in last_records(data_dir).values():
        cwe_ids = {cwe_id for cwe_id in get_cwe_ids(record) if isinstance(cwe_id, str)}
        if cwe_ids and (
            year_match := re.match("([0-9]{4})-", record["published"] or "")
        ):
            classified_per_year[int(year_match[1])] += 1
            counts.update((int(year_match[1]), cwe_id) for cwe_id in cwe_ids)
    return [
        (
            year,
            cwe_id,
            count,
            count / classified_per_year[year],
            counts[year - 1, cwe_id],
        )
        for (year, cwe_id), count in counts.items()
    ]


def disputed_ratings(
    data_dir: str, ratings_by_record: dict[int, list[str]]
) -> Iterator[tuple]:
    for group_id, records in flaws(data_dir).items():
        ids_by_rating = defaultdict(list)
        for record in records:
            for record_rating in (
                ratings_by_record[record["record_id"]]
                if record["withdrawn"] is None
                else ()
            ):
                ids_by_rating[record_rating].append(record["id"])
        if len(ids_by_rating) > 1:
            lowest, *_, highest = sorted(ids_by_rating, key=RATINGS.index)
            yield group_id, lowest, min(ids_by_rating[lowest]), highest, min(
                ids_by_rating[highest]
            )
