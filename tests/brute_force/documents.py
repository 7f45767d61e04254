"""Reference implementations of archive extraction, validation and parsing that process one file at a time."""

from __future__ import annotations

import io
import json
import re
import zipfile
import zlib
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from contextlib import suppress
from dataclasses import dataclass
from datetime import date, datetime, timedelta
from itertools import pairwise
from typing import Any, NamedTuple

from tests.rows import Record, read_rows

RUN_DAY = ("2025", "02", "28")
REQUIRED_FIELDS = frozenset({"id", "aliases", "affected", "modified"})
DECLARED_FIELDS = {
    "document": {
        "id",
        "summary",
        "details",
        "aliases",
        "modified",
        "published",
        "database_specific",
        "references",
        "affected",
        "schema_version",
        "severity",
    },
    "entry": {"package", "ranges", "versions", "database_specific"},
    "range": {"type", "events"},
}
INVALID_JSON = object()


@dataclass(frozen=True)
class JsonNumber:
    """A JSON number that preserves its source text."""

    text: str


class JsonObject(dict):
    """A JSON object. Duplicate keys resolve to the last value, but ``pairs`` keeps them all for serialization."""

    def __init__(self, pairs: list[tuple[str, Any]]) -> None:
        super().__init__(pairs)
        self.pairs = pairs


class RawFile(NamedTuple):
    """A document in the raw zone."""

    source: str
    day: tuple[str, ...]
    name: str
    text: str | None
    landed_at: datetime | None = None

    @property
    def date(self) -> str:
        return "-".join(self.day)


def parse_strict_json(text: str | None) -> Any:
    def reject_constant(constant: str) -> None:
        raise ValueError(constant)

    try:
        return json.loads(
            text or "",
            object_pairs_hook=JsonObject,
            parse_int=JsonNumber,
            parse_float=JsonNumber,
            parse_constant=reject_constant,
        )
    except ValueError:
        return INVALID_JSON


def as_text(value: Any) -> str | None:
    return value if value is None or isinstance(value, str) else _serialize_json(value)


def _serialize_json(value: Any) -> str:
    if isinstance(value, JsonNumber):
        return value.text
    if isinstance(value, JsonObject):
        return (
            "{"
            + ",".join(
                f"{_serialize_json(key)}:{_serialize_json(member)}"
                for key, member in value.pairs
            )
            + "}"
        )
    if isinstance(value, list):
        return "[" + ",".join(map(_serialize_json, value)) + "]"
    return json.dumps(value, ensure_ascii=False)


def as_list(value: Any) -> list[Any] | None:
    return value if isinstance(value, list) else None


def as_object(value: Any) -> Record:
    return value if isinstance(value, dict) else {}


def get_objects(parent: Record, key: str) -> list[Record]:
    return [as_object(element) for element in as_list(parent.get(key)) or []]


def fixes_of(record: Record) -> list[tuple]:
    return [
        tuple(
            map(
                as_text,
                (
                    package.get("name"),
                    package.get("ecosystem"),
                    event["fixed"],
                    event.get("introduced"),
                ),
            )
        )
        for entry in get_objects(record, "affected")
        for package in [as_object(entry.get("package"))]
        for version_range in get_objects(entry, "ranges")
        for event in get_objects(version_range, "events")
        if event.get("fixed") is not None
    ]


def get_validation_status(
    file: RawFile, required: frozenset[str] = REQUIRED_FIELDS
) -> str:
    record = parse_strict_json(file.text)
    if file.text is not None and record is INVALID_JSON:
        return "corrupt"
    if not isinstance(record, dict) or not isinstance(record.get("modified", ""), str):
        return "error"
    if record.get("modified", "").partition("T")[0] != file.date:
        return "skipped"
    return "missing_fields" if required - set(record) else "valid"


def _parse_path(path: str, suffix: str) -> tuple[str, tuple[str, ...], str] | None:
    match = re.fullmatch(
        rf"raw/(Bitnami|Hex|Go|GIT)/([0-9]{{4}})/([0-9]{{2}})/([0-9]{{2}})/([^/]*\.{suffix})",
        path,
    )
    return match and (match[1], match.groups()[1:4], match[5])


def read_feed_files(data_dir: str) -> list[RawFile]:
    rows = read_rows(data_dir, "raw_files")
    return [
        RawFile(*path_parts, row["value"], row["landed_at"])
        for row in rows
        if (path_parts := _parse_path(row["path"], "json"))
    ]


def read_feed_objects(data_dir: str) -> list[tuple[RawFile, Record]]:
    return [
        (file, record)
        for file in read_feed_files(data_dir)
        if isinstance(record := parse_strict_json(file.text), dict)
    ]


def _decode_utf8(content: bytes) -> str | None:
    try:
        return content.decode()
    except UnicodeDecodeError:
        return None


def expand_archives(data_dir: str) -> Iterator[tuple]:
    for row in read_rows(data_dir, "raw_archives"):
        if not row["path"].endswith(".zip"):
            continue
        try:
            archive = zipfile.ZipFile(io.BytesIO(row["content"]))
            members = [
                (info.filename, archive.read(info))
                for info in archive.infolist()
                if not info.is_dir()
            ]
        except (zipfile.BadZipFile, zlib.error, EOFError):
            members = None
        if not members:
            yield row["path"], 0, None, None, None, (
                "corrupt" if members is None else "empty"
            )
        for index, (name, content) in enumerate(members or [], start=1):
            yield row["path"], index, name, len(content), _decode_utf8(content), "ok"


def _extract_archives(data_dir: str) -> Iterable[RawFile]:
    files = {}
    for path, _, name, _, text, _ in sorted(
        expand_archives(data_dir), key=lambda member: member[:2]
    ):
        path_parts = _parse_path(path, "zip")
        if (
            path_parts
            and path_parts[1] == RUN_DAY
            and name
            and name.endswith(".json")
            and "/" not in name
        ):
            files[path_parts[0], name] = RawFile(path_parts[0], RUN_DAY, name, text)
    return files.values()


def daily_ingest(data_dir: str) -> list[tuple]:
    results = [
        (file.source, file.name, get_validation_status(file), file.text)
        for file in _extract_archives(data_dir)
    ]
    return [row for row in results if row[2] in ("valid", "missing_fields")]


def scheduled_daily_run(data_dir: str) -> list[tuple]:
    fix_counts = defaultdict(list)
    for file in _extract_archives(data_dir):
        if get_validation_status(file) == "valid":
            record = parse_strict_json(file.text)
            fix_counts[as_text(record["id"])].append(len(fixes_of(record)))
    return [
        (advisory_id, *RUN_DAY, len(counts), sum(counts))
        for advisory_id, counts in fix_counts.items()
    ]


def daily_gate(data_dir: str) -> list[tuple]:
    return [
        (file.source, file.name, get_validation_status(file))
        for file in read_feed_files(data_dir)
        if file.day == RUN_DAY
    ]


def validate_documents(data_dir: str) -> Iterator[tuple]:
    for row in read_rows(data_dir, "raw_files"):
        record = parse_strict_json(row["value"])
        if isinstance(record, dict):
            missing = ",".join(sorted(REQUIRED_FIELDS - set(record)))
            yield row["path"], "missing_fields" if missing else "valid", missing or None
        elif record is INVALID_JSON:
            yield row["path"], "unreadable" if row["value"] is None else "corrupt", None
        else:
            yield row["path"], "not_object", None


def validation_audit(data_dir: str) -> list[tuple]:
    files = read_feed_files(data_dir)
    partition_counts = Counter((file.source, file.date) for file in files)
    status_counts = Counter(
        (file.source, file.date, get_validation_status(file)) for file in files
    )
    return [
        (*key, count, count / partition_counts[key[:2]])
        for key, count in status_counts.items()
    ]


def _build_accepted_row(file: RawFile, record: Record) -> tuple:
    return (
        "/".join(["raw", file.source, *file.day, file.name]),
        as_text(record["id"]),
        *file.day,
        len(fixes_of(record)),
    )


def replay_quarantine(data_dir: str) -> list[tuple]:
    return [
        _build_accepted_row(file, record)
        for file, record in read_feed_objects(data_dir)
        if "aliases" not in record
        and get_validation_status(file, REQUIRED_FIELDS - {"aliases"}) == "valid"
    ]


def parse_documents(data_dir: str) -> Iterator[tuple]:
    for row in read_rows(data_dir, "raw_files"):
        record = parse_strict_json(row["value"])
        if not isinstance(record, dict):
            yield row["path"], True, *[None] * 8
            continue
        arrays = [
            as_list(record.get(key)) for key in ("aliases", "references", "affected")
        ]
        yield (
            row["path"],
            False,
            as_text(record.get("id")),
            as_text(record.get("modified")),
            *[None if elements is None else len(elements) for elements in arrays],
            sum(
                len(as_list(entry.get("versions")) or [])
                for entry in get_objects(record, "affected")
            ),
            as_text((get_objects(record, "severity") or [{}])[0].get("score")),
            as_text(as_object(record.get("database_specific")).get("severity")),
        )


def schema_drift_report(data_dir: str) -> list[tuple]:
    dates_by_field = defaultdict(list)
    for file, record in read_feed_objects(data_dir):
        entries = get_objects(record, "affected")
        ranges = [
            version_range
            for entry in entries
            for version_range in get_objects(entry, "ranges")
        ]
        for level, objects in (
            ("document", [record]),
            ("entry", entries),
            ("range", ranges),
        ):
            for key in set().union(*objects) - DECLARED_FIELDS[level]:
                dates_by_field[file.source, level, key].append(file.date)
    return [(*key, len(dates), min(dates)) for key, dates in dates_by_field.items()]


def missed_updates(data_dir: str) -> list[tuple]:
    snapshot_dates = {file.date for file in read_feed_files(data_dir)}
    dates_by_revision = defaultdict(list)
    for file, record in read_feed_objects(data_dir):
        if not REQUIRED_FIELDS - set(record) and isinstance(record["modified"], str):
            dates_by_revision[file.source, file.name, record["modified"]].append(
                file.date
            )
    return [
        (*key, min(dates), len(dates))
        for key, dates in dates_by_revision.items()
        if key[2].partition("T")[0] in snapshot_dates - set(dates)
    ]


def recover_missed_updates(data_dir: str) -> list[tuple]:
    first_seen_keys = {
        (source, name, first_seen)
        for source, name, _, first_seen, _ in missed_updates(data_dir)
    }
    objects = read_feed_objects(data_dir)
    return [
        _build_accepted_row(file, record)
        for file, record in objects
        if (file.source, file.name, file.date) in first_seen_keys
    ]


def load_advisory_records(data_dir: str) -> Iterator[tuple]:
    records_by_partition = defaultdict(list)
    for row in read_rows(data_dir, "validated_files"):
        match, record = re.match(
            r"validated/([^/]+)/(\d{4})/(\d\d)/(\d\d)/", row["path"]
        ), parse_strict_json(row["value"])
        if match and isinstance(record, dict):
            with suppress(ValueError):
                records_by_partition[
                    match[1], date(*map(int, match.groups()[1:]))
                ].append(record)
    for partition, records in records_by_partition.items():
        ids = {as_text(record.get("id")) for record in records} - {None}
        yield *partition, len(records), len(ids), sum(
            record.get("withdrawn") is not None for record in records
        )


def snapshot_changes(data_dir: str) -> Iterator[tuple]:
    snapshots_by_source = defaultdict(lambda: defaultdict(dict))
    for file in read_feed_files(data_dir):
        snapshots_by_source[file.source][file.date][file.name] = file.text
    for source, snapshots in snapshots_by_source.items():
        for (previous_date, old), (current_date, new) in pairwise(
            sorted(snapshots.items())
        ):
            for name in {name for name, _ in old.items() ^ new.items()}:
                change_type = (
                    "added"
                    if name not in old
                    else "removed" if name not in new else "changed"
                )
                yield source, current_date, name, previous_date, change_type


def _build_published_rows(text: str, day: tuple[str, ...]) -> Iterator[tuple]:
    record = as_object(parse_strict_json(text))
    advisory_id, summary, details, *metadata = (
        as_text(record.get(key))
        for key in (
            "id",
            "summary",
            "details",
            "modified",
            "published",
            "schema_version",
        )
    )
    aliases = as_list(record.get("aliases"))
    yield "vulnerabilities", advisory_id, summary, details, aliases and list(
        map(as_text, aliases)
    ), *metadata, *[None] * 4, *day
    for fix in fixes_of(record):
        yield "fixed_versions", advisory_id, *[None] * 6, *fix, *day


def build_daily_tables(data_dir: str) -> Iterator[tuple]:
    for row in read_rows(data_dir, "validated_files"):
        if (
            re.match("validated/[^/]+/2025/02/28/", row["path"])
            and (row["value"] or "").strip()
        ):
            yield from _build_published_rows(row["value"], RUN_DAY)


def backfill_days(data_dir: str) -> list[tuple]:
    valid_files = [
        file
        for file in read_feed_files(data_dir)
        if get_validation_status(file) == "valid"
    ]
    return [
        (*row[:3], row[5], *row[8:11], *row[12:])
        for file in valid_files
        for row in _build_published_rows(file.text, file.day)
    ]


def count_by_table_and_day(rows: Iterable[tuple]) -> list[tuple]:
    """Count rows and distinct non-null IDs per table and day. Input rows are ``(table, id, ..., year, month, day)``."""
    ids_by_partition = defaultdict(list)
    for row in rows:
        ids_by_partition[row[0], *row[-3:]].append(row[1])
    return [
        (*key, len(ids), len(set(ids) - {None}))
        for key, ids in ids_by_partition.items()
    ]


def stream_publish(data_dir: str) -> list[tuple]:
    return count_by_table_and_day(backfill_days(data_dir))


def stream_feed_health(data_dir: str) -> list[tuple]:
    counts_by_window = defaultdict(Counter)
    for file in read_feed_files(data_dir):
        record = parse_strict_json(file.text)
        status = (
            "broken"
            if not isinstance(record, dict)
            else "incomplete" if REQUIRED_FIELDS - set(record) else "sound"
        )
        latest_window_start = file.landed_at.replace(
            minute=file.landed_at.minute // 15 * 15, second=0, microsecond=0
        )
        for minutes in (0, 15, 30, 45):
            counts_by_window[
                file.source, latest_window_start - timedelta(minutes=minutes)
            ][status] += 1
    return [
        (*key, counts.total(), counts["broken"], counts["incomplete"])
        for key, counts in counts_by_window.items()
    ]


def stream_new_revisions(data_dir: str) -> set[tuple]:
    revision_keys = [
        (record.get("id"), record.get("modified"))
        for _, record in read_feed_objects(data_dir)
    ]
    return {key for key in revision_keys if all(isinstance(part, str) for part in key)}
