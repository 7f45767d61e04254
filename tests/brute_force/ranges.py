"""Brute-force ECOSYSTEM and GIT range matching that checks every version or commit against every interval."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from datetime import datetime
from typing import Any, NamedTuple

from tests.brute_force.advisories import last_records
from tests.brute_force.documents import get_objects
from tests.brute_force.versions import dotted, dpkg
from tests.rows import Record, read_rows

VersionKeyFunc = Callable[[str | None], Any]


class Interval(NamedTuple):
    advisory: str
    introduced: str
    end: str | None
    end_kind: str

    def is_placed(self, place: VersionKeyFunc) -> bool:
        return bool(
            (self.introduced == "0" or place(self.introduced))
            and (self.end is None or place(self.end))
        )

    def contains(self, position: Any, place: VersionKeyFunc) -> bool:
        if not self.is_placed(place) or (
            self.introduced != "0" and position < place(self.introduced)
        ):
            return False
        if self.end_kind == "fixed":
            return position < place(self.end)
        return self.end is None or position <= place(self.end)

    def may_contain(self, position: Any, place: VersionKeyFunc) -> bool:
        widened = self._replace(
            introduced=self.introduced if place(self.introduced) else "0"
        )
        return (
            widened if place(self.end) else widened._replace(end=None, end_kind="open")
        ).contains(position, place)


def extract_intervals(
    advisory_id: str, version_range: Record
) -> Iterator[tuple[Interval, set[str]]]:
    """Yield each interval with the fixes listed in it and in all later intervals of the range."""
    event_groups: list[list[Record]] = []
    for event in get_objects(version_range, "events"):
        if event.get("introduced") is not None:
            event_groups.append([])
        if event_groups:
            event_groups[-1].append(event)
    for index, group in enumerate(event_groups):
        upper_bounds = [
            (event.get(kind), kind)
            for kind in ("fixed", "last_affected")
            for event in group
        ]
        upper_bound = next(
            (bound for bound in upper_bounds if bound[0] is not None), (None, "open")
        )
        fixes = {
            event.get("fixed") for events in event_groups[index:] for event in events
        } - {None}
        yield Interval(advisory_id, group[0]["introduced"], *upper_bound), fixes


def _read_active_entries(data_dir: str) -> list[tuple[str, Record]]:
    active_records = [
        record
        for record in last_records(data_dir).values()
        if record["withdrawn"] is None
    ]
    return [
        (record["id"], entry)
        for record in active_records
        for entry in get_objects(record, "affected")
    ]


def _count_matching_advisories(
    intervals: list[Interval], position: Any, place: VersionKeyFunc
) -> tuple:
    matching = [
        interval for interval in intervals if interval.contains(position, place)
    ]
    fixable = [interval for interval in matching if interval.end_kind == "fixed"]
    return tuple(
        len({interval.advisory for interval in subset})
        for subset in (matching, fixable)
    )


def native_range_exposure(
    data_dir: str, inventory: str = "package_inventory"
) -> Iterator[tuple]:
    intervals_by_package = defaultdict(list)
    for advisory_id, entry in _read_active_entries(data_dir):
        package = entry.get("package") or {}
        for version_range in get_objects(entry, "ranges"):
            if version_range.get("type") == "ECOSYSTEM" and None not in (
                package.get("ecosystem"),
                package.get("name"),
            ):
                intervals_by_package[package["ecosystem"], package["name"]] += dict(
                    extract_intervals(advisory_id, version_range)
                )
    for install in {tuple(row.values()) for row in read_rows(data_dir, inventory)}:
        _, ecosystem, name, version = install
        sort_key = dpkg if ":" in (ecosystem or "") else dotted
        if ecosystem is None or sort_key(version) is None:
            yield *install, None, None, (
                None if ecosystem is None else sort_key.__name__
            ), None
        else:
            intervals = intervals_by_package[ecosystem, name]
            counts = _count_matching_advisories(intervals, sort_key(version), sort_key)
            possible_ids = {
                interval.advisory
                for interval in intervals
                if interval.may_contain(sort_key(version), sort_key)
            }
            yield *install, *counts, sort_key.__name__, len(possible_ids) - counts[0]


def system_package_exposure(data_dir: str) -> Iterator[tuple]:
    return native_range_exposure(data_dir, "system_inventory")


def _read_git_ranges(data_dir: str) -> Iterator[tuple[str, str, Record, set[str]]]:
    for advisory_id, entry in _read_active_entries(data_dir):
        for version_range in get_objects(entry, "ranges"):
            if version_range.get("type") == "GIT" and version_range["repo"] is not None:
                repository = (
                    version_range["repo"].lower().rstrip("/").removesuffix(".git")
                )
                yield repository, advisory_id, version_range, set(
                    filter(None, entry["versions"] or [])
                )


def read_git_intervals(
    data_dir: str,
) -> Iterator[tuple[str, Interval, set[str], set[str]]]:
    """Yield each GIT interval's repository, the interval, the fix commits that end it, and the tags its entry lists."""
    for repository, advisory_id, git_range, tags in _read_git_ranges(data_dir):
        for interval, fixes in extract_intervals(advisory_id, git_range):
            yield repository, interval, fixes, tags


class History:
    """The commit graph of one repository, built from the commit log."""

    def __init__(self) -> None:
        self.commits: dict[str, Record] = {}
        self.children = defaultdict(set)

    def descendants(self, *commits: str) -> set[str]:
        visited, frontier = set(), set(commits) & set(self.commits)
        while frontier:
            visited |= frontier
            frontier = {
                child for commit in frontier for child in self.children[commit]
            } - visited
        return visited

    def tags(self, commit: str) -> set[str]:
        return set(filter(None, self.commits[commit]["tags"] or []))

    def refs(self, commits: Iterable[str]) -> set[tuple[str, str]]:
        return {
            ref
            for commit in commits
            for ref in _build_refs([commit], self.tags(commit))
        }


def _build_refs(
    commits: Iterable[str | None], tags: Iterable[str]
) -> set[tuple[str, str]]:
    return {
        *((commit, "commit") for commit in commits if commit),
        *((tag, "tag") for tag in tags),
    }


def _load_histories(data_dir: str) -> dict[str, History]:
    histories = defaultdict(History)
    for commit in read_rows(data_dir, "commit_log"):
        history = histories[commit["repository"]]
        history.commits[commit["commit_id"]] = commit
        for parent in commit["parents"] or []:
            history.children[parent].add(commit["commit_id"])
    return histories


class Contents(NamedTuple):
    interval: Interval
    is_placed: bool
    inside: set[tuple[str, str]]
    named: set[tuple[str, str]]


def _resolve_interval_contents(
    data_dir: str, histories: dict[str, History]
) -> dict[str, list[Contents]]:
    ends_by_interval = defaultdict(set)
    listed_tags = defaultdict(set)
    contents_by_repo = defaultdict(list)
    for repository, interval, fixes, tags in read_git_intervals(data_dir):
        ends_by_interval[repository, interval] |= fixes | {interval.end} - {None}
        listed_tags[repository, interval] |= tags
    for (repository, interval), end_commits in ends_by_interval.items():
        history = histories[repository]
        start_commits = {interval.introduced} - {"0"}
        affected_refs = _build_refs(
            [*start_commits, interval.end_kind == "last_affected" and interval.end],
            listed_tags[repository, interval],
        )
        if is_resolved := start_commits | end_commits <= set(history.commits):
            reachable = (
                history.descendants(*start_commits)
                if start_commits
                else set(history.commits)
            )
            affected_refs |= history.refs(reachable - history.descendants(*end_commits))
            if interval.end_kind == "last_affected":
                affected_refs |= history.refs([interval.end])
        contents_by_repo[repository].append(
            Contents(
                interval,
                is_resolved,
                affected_refs,
                affected_refs | _build_refs(end_commits, []),
            )
        )
    return contents_by_repo


def commit_range_exposure(data_dir: str) -> Iterator[tuple]:
    histories = _load_histories(data_dir)
    for repository, contents in _resolve_interval_contents(data_dir, histories).items():
        logged_refs = histories[repository].refs(histories[repository].commits)
        for ref in logged_refs.union(*(content.named for content in contents)):
            matching = [
                content.interval for content in contents if ref in content.inside
            ]
            confirmed_ids = {interval.advisory for interval in matching}
            fixable_ids = {
                interval.advisory
                for interval in matching
                if interval.end_kind == "fixed"
            }
            possible_ids = {
                content.interval.advisory
                for content in contents
                if not (content.is_placed and ref in logged_refs)
            }
            yield repository, *ref, len(confirmed_ids), len(fixable_ids), len(
                possible_ids - confirmed_ids
            )


def commit_range_contents(data_dir: str) -> Iterator[tuple]:
    for repository, contents in _resolve_interval_contents(
        data_dir, _load_histories(data_dir)
    ).items():
        for interval, is_resolved, affected_refs, _ in contents:
            tags = sorted(
                (ref for ref, kind in affected_refs if kind == "tag"),
                key=lambda tag: (dotted(tag) or (), tag),
            )
            min_max_tags = tags[:1] + tags[-1:] or [None, None]
            yield interval.advisory, repository, *interval[
                1:
            ], is_resolved, *min_max_tags, len(tags), len(affected_refs) - len(tags)


def first_fixed_releases(data_dir: str) -> Iterator[tuple]:
    histories = _load_histories(data_dir)
    fixes = {
        (advisory_id, repository, event["fixed"])
        for repository, advisory_id, git_range, _ in _read_git_ranges(data_dir)
        for event in get_objects(git_range, "events")
        if event.get("fixed")
    }
    for advisory_id, repository, fix in fixes:
        history = histories[repository]
        if releases := [
            commit for commit in history.descendants(fix) if history.tags(commit)
        ]:
            first_release = min(
                releases,
                key=lambda commit: (
                    history.commits[commit]["committed_at"] or datetime.max,
                    commit,
                ),
            )
            yield advisory_id, repository, fix, "released", first_release, min(
                history.tags(first_release)
            )
        else:
            yield advisory_id, repository, fix, (
                "unreleased" if fix in history.commits else "unknown"
            ), None, None
