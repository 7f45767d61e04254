"""Small edge-case datasets, skewed toward one hot advisory and one hot package.

All data is synthetic, including the malformed documents and corrupt archives.
"""

from __future__ import annotations

import io
import json
import warnings
import zipfile
from collections.abc import Callable, Iterable
from datetime import date, datetime, timedelta
from random import Random
from typing import Any

from tests.rows import Record

RUN_DAY_TIMESTAMP = "2025-02-28T10:00:00Z"

IDS = [
    *(f"ADV-{i}" for i in range(60)),
    "VUL-2025-27140",
    "adv-1",
    " ADV-2",
    "",
    "é",
    "\U0001f600",
    "Ａ",
]
NAMES = [
    "golang.example/x/net",
    "GoLang/net",
    "a",
    "ab",
    "a%b",
    "a_b",
    "",
    " pad ",
    "né",
    "\U0001f600x",
    "n" * 70,
]
ECOSYSTEMS = ["Go", "Go", "Hex", "go", "Debian:12", "", None]
VERSIONS = [
    "0",
    "0.0.0",
    "0.0.0-0",
    "0.9.0",
    "1.0.0",
    "1.0.0+a",
    "1.0.0+b",
    "1.0.0-rc.2",
    "1.0.0-rc.10",
    "1.0.0-rc",
    "1.9.0",
    "1.10.0",
    "2.0.0",
    "2.0.0-1a",
    "2.0.0-a-b",
    "99999999999999999999.0.0",
    "v1.2.3",
    "1.2",
    "01.0.0",
    "1:0.5-1~a",
    "",
]
TIMES = [
    "2025-02-27T10:00:06Z",
    "2025-02-27T10:00:06.750Z",
    "2025-02-27T12:00:06+02:00",
    "2025-02-27T10:30:06Z",
    "2025-02-27T11:00:06.000001Z",
    "2025-02-27T11:00:06.0000019Z",
    "2025-02-27T23:45:00-00:30",
    "2025-03-09T02:30:00Z",
    "2024-12-31T23:59:59.999999Z",
    "1969-12-31T23:59:59.5Z",
    "2025-02-30T00:00:00Z",
    "2025-02-27T24:00:00Z",
    "2025-02-27T10:00:06",
    "2025-02-27",
    "2025-02-27T10:00:06Z\n",
    "junk",
    "",
    None,
]
TEXTS = [
    "Heap buffer overflow",
    "heap-HEAP overflow2",
    "buffer",
    "Use after free",
    "K overflow",
    " ",
    "",
    None,
]
STORED_DAYS = [
    ("2024", "12", "31"),
    ("2025", "01", "02"),
    ("2025", "02", "27"),
    ("2025", "02", "28"),
    ("2025", "02", "30"),
    ("2025", "2", "1"),
]
URLS = [
    "https://a.example/x",
    " HTTP://User:pw@B.example:80?q=/ ",
    "https://a.example#top",
    "https://x@y@c.example",
    "ftp://a.example/",
    "https:///path",
    "https://:80",
    "a.example",
    "",
    None,
]
REPOSITORIES = [
    "https://a.example/r",
    "https://A.example/r.git//",
    "https://a.example/r.git.git",
    "",
    None,
]
PURLS = [
    "pkg:golang/a/b/c@v1?x=/",
    "pkg:golang/solo#a/b",
    "pkg:golang/",
    "pkg:golang/a/",
    "pkg:Golang/a",
    None,
]
VECTORS = [
    "CVSS:3.1/AV:N/AC:L/PR:N/UI:N/S:U/C:H/I:H/A:H",
    "CVSS:3.0/A:L/I:L/C:L/S:C/UI:R/PR:L/AC:H/AV:P/E:U",
    "CVSS:3.1/AV:N/AC:L/PR:N/UI:N/S:U/C:N/I:N/A:N",
    "CVSS:3.1/AV:N/AV:N/AC:L/PR:N/UI:N/S:U/C:H/I:H/A:H",
    "CVSS:3.1/AV:X/AC:L/PR:N/UI:N/S:U/C:H/I:H/A:H",
    "CVSS:3.1/AV:N",
    "CVSS:2.0/AV:N",
    "",
    None,
]
WEAKNESSES = [
    '["CWE-1"]',
    '["CWE-2", "CWE-1", "CWE-2"]',
    '[7, null, "CWE-3"]',
    "[]",
    '"CWE-1"',
    '["CWE-1"] x',
    None,
]


def make_document(without: str = "", **overrides: Any) -> str:
    """Build JSON from a valid advisory (one fix, modified 2025-02-28), optionally overriding fields or omitting one."""
    events = [{"introduced": "0"}, {"fixed": "1.0.0"}]
    entry = {
        "package": {"name": "pkg", "ecosystem": "Go"},
        "ranges": [{"type": "SEMVER", "events": events}],
    }
    document = {
        "id": "ADV-1",
        "aliases": ["A"],
        "modified": RUN_DAY_TIMESTAMP,
        "affected": [entry],
        **overrides,
    }
    return json.dumps(
        {key: value for key, value in document.items() if key != without},
        indent=1,
        ensure_ascii=False,
    )


def _make_document_with_members(members: str, **overrides: Any) -> str:
    return f"{make_document(**overrides)[:-1]}, {members}}}"


def _make_document_with_events(events: str) -> str:
    return _make_document_with_members(
        f'"affected": [{{"ranges": [{{"events": {events}, "repo": null}}]}}]',
        without="affected",
    )


INVALID_JSON = [
    "",
    " \r\n\t",
    "﻿" + make_document(),
    make_document()[:-9],
    make_document() + " x",
    make_document() + make_document(),
    make_document() + ",",
    make_document() + "}",
    make_document() + "]",
    make_document() + ', "more": 1',
    make_document().replace('"', "'"),
    make_document()[:-1] + ",}",
    _make_document_with_members('"n": NaN'),
    _make_document_with_members('"n": 01'),
    _make_document_with_members('"n": "a\tb"'),
    _make_document_with_members(r'"n": "\x"'),
    _make_document_with_members("n: 1"),
    "/* note */" + make_document(),
    make_document() + "\0",
    "1, 2",
    "<html>",
]
NON_OBJECT_JSON = ["[]", f"[{make_document()}]", "null", "5", '"text"', '""', "true"]
JSON_OBJECTS = [
    make_document(),
    "\r\n "
    + make_document(summary="é \U0001f600", details="a\nb").replace("\n ", "\r\n ")
    + "\n",
    "{}",
    *(make_document(without=key) for key in ("id", "aliases", "affected", "modified")),
    *(
        make_document(**{key: None})
        for key in ("id", "aliases", "affected", "modified")
    ),
    *(
        make_document(modified=text)
        for text in (
            "2025-02-28",
            "2025-02-28T23:00-09:00",
            "2025-02-27T1",
            "2025-02-28 1",
            "",
        )
    ),
    *(
        make_document(modified=value)
        for value in (20250228, True, [RUN_DAY_TIMESTAMP], {"at": RUN_DAY_TIMESTAMP})
    ),
    make_document(without="id", ID="upper", nested={"id": "inner"}),
    make_document(without="aliases", affected=[]),
    make_document(id=17, summary=2.5),
    make_document(aliases="A", references={"url": "x"}, severity=""),
    make_document(
        aliases=[None, 5], references=[None], severity=[None, {"score": "second"}]
    ),
    make_document(affected={"package": {}}, severity=[{"score": 7}]),
    make_document(
        affected=[
            None,
            {},
            {"versions": ["1", None], "extra": 1},
            {"versions": ["2"], "extra": None},
        ]
    ),
    make_document(
        affected=[
            {"versions": "1", "ranges": "none", "Ranges": []},
            json.loads(make_document())["affected"][0],
        ]
    ),
    make_document(
        affected=[
            "text",
            {
                "package": "name",
                "ranges": [5, {"events": [3, {"fixed": "2"}], "note": 1}],
            },
        ]
    ),
    make_document(
        database_specific={"severity": "HIGH", "cpes": ["c"]},
        withdrawn=None,
        related=[],
    ),
    make_document(
        database_specific=[],
        sealed=1,
        damage="key names that a parser might use itself",
        _corrupt_record=1,
    ),
    _make_document_with_members(r'"id": "escaped"', without="id"),
    _make_document_with_members('"id": "last"'),
    _make_document_with_members('"id": null, "affected": []'),
    _make_document_with_members('"aliases": "text"'),
    _make_document_with_members('"id": "last"', aliases="text"),
    _make_document_with_members(
        '"id": "last"',
        affected=[{"versions": "1"}, json.loads(make_document())["affected"][0]],
    ),
    _make_document_with_members('"modified": "2020-01-01T00:00:00Z"'),
    _make_document_with_members(f'"modified": "{RUN_DAY_TIMESTAMP}"', modified=5),
    _make_document_with_members('"modified": {"a": 1, "a": 2}'),
    _make_document_with_members(
        '"database_specific": {"severity": "LOW", "severity": "HIGH"}'
    ),
    _make_document_with_events(
        '[{"fixed": "1", "fixed": "2"}, {"fixed": "3", "fixed": null}]'
    ),
    _make_document_with_events(
        '[null, {}, {"fixed": null}, {"fixed": ""}, {"fixed": 7}, {"fixed": 7}, {"fixed": 1.5}]'
    ),
    _make_document_with_events('[{"fixed": 1.10}, {"fixed": 2.0}, {"fixed": 1e3}]'),
    _make_document_with_events('[{"introduced": "1", "fixed": "2"}]'),
    _make_document_with_events('{"fixed": "1"}'),
]
DOCUMENTS = [None, *INVALID_JSON, *NON_OBJECT_JSON, *JSON_OBJECTS]

INVALID_PATHS = [
    "go/2025/02/28/a.json",
    "Other/2025/02/28/a.json",
    "Go/2025/2/28/a.json",
    "Go/2025/02/28/a.JSON",
    "Go/2025/02/28/a.txt",
    "Go/2025/02/28/sub/a.json",
    "Go/2025/02/28/a.json\n",
    "Go/2025/02/27/2025/02/28/a.json",
    "Go/2025/02/28/with space%20é.json",
    "Go/2025/02/30/a.json",
    "Go/a.json",
]


def make_archive(
    members: Iterable[tuple[str, str | bytes]], compression: int = zipfile.ZIP_DEFLATED
) -> bytes:
    """Build an in-memory ZIP archive. Duplicate member names are allowed."""
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", compression) as writer, warnings.catch_warnings(
        action="ignore"
    ):
        for name, content in members:
            writer.writestr(name, content)
    return buffer.getvalue()


def _make_archives() -> dict[str, bytes]:
    uncompressed_zip = make_archive(
        [("ok.json", make_document()), ("bad.json", "checked text")], zipfile.ZIP_STORED
    )
    return {
        "Go/2025/02/28/all-1.zip": make_archive(
            (f"{i}.json", b"\xff\xfe" if text is None else text)
            for i, text in enumerate(DOCUMENTS)
        ),
        "Hex/2025/02/28/all-10.zip": make_archive(
            [
                ("a.json", make_document(id="lost")),
                ("b.json", make_document(id="hidden")),
            ]
        ),
        "Hex/2025/02/28/all-9.zip": make_archive(
            [
                ("sub/", ""),
                ("sub/c.json", make_document()),
                ("a.json", "{"),
                ("a.json", make_document(id="won")),
                ("b.json", ""),
            ]
        ),
        "Hex/2025/02/28/wrong-checksum.zip": uncompressed_zip.replace(
            b"checked text", b"altered text"
        ),
        "Hex/2025/02/28/cut-off.zip": uncompressed_zip[:-30],
        "Hex/2025/02/28/no-bytes.zip": b"",
        "Hex/2025/02/28/no-members.zip": make_archive([]),
        "Hex/2025/02/28/only-folders.zip": make_archive([("sub/", "")]),
        "Hex/2025/02/28/sub/all.zip": uncompressed_zip,
        "Hex/2025/02/28/all.ZIP": uncompressed_zip,
        "Hex/2025/02/27/all.zip": uncompressed_zip,
        "GIT/2025/02/28/error-page.zip": b"<html>Not found</html>",
        "Other/2025/02/28/all.zip": uncompressed_zip,
    }


def _files(zone: str, rng: Random) -> list[Record]:
    text_by_path = {f"Go/2025/02/28/{i}.json": text for i, text in enumerate(DOCUMENTS)}
    for folder in (
        "Go/2025/02/27",
        "Go/2025/03/02",
        "Hex/2025/02/27",
        "Hex/2025/03/01",
    ):
        for i, text in rng.sample(list(enumerate(DOCUMENTS)), 45):
            text_by_path[f"{folder}/{i}.json"] = (
                text if rng.random() < 0.7 else rng.choice(DOCUMENTS)
            )
    text_by_path |= dict.fromkeys(INVALID_PATHS, make_document())
    start = datetime(2025, 2, 28, 23)
    step = timedelta(minutes=7.5)
    return [
        {
            "path": f"{zone}/{path}",
            "landed_at": start + step * rng.randrange(20),
            "value": text,
        }
        for path, text in text_by_path.items()
    ]


class _RowGenerator:
    """Generates seeded random rows for the typed datasets."""

    def __init__(self, seed: int) -> None:
        self.random = Random(seed)
        self.pick = self.random.choice

    def hot(self, hot_value: str, other_values: list[str]) -> str | None:
        return (
            hot_value
            if self.random.random() < 1 / 3
            else self.pick([*other_values, None])
        )

    def some(
        self, make_element: Callable[[], Any], max_size: int = 3
    ) -> list[Any] | None:
        size = self.pick([None, 0, *range(1, max_size + 1), *range(1, max_size + 1)])
        return (
            None
            if size is None
            else [
                make_element() if self.random.random() < 0.93 else None
                for _ in range(size)
            ]
        )

    def described(self) -> Record:
        return {
            "summary": self.pick(TEXTS),
            "details": self.pick([None, None, "overflow in the heap"]),
            "aliases": self.some(
                lambda: self.pick(
                    [*IDS[::6], *(f"ALIAS-{n}" for n in range(70)), "", " a "]
                ),
                2,
            ),
            "modified": self.pick(TIMES),
            "published": self.pick(TIMES),
            "schema_version": self.pick(["1.6.0", "", None]),
        }

    def event(self) -> Record:
        event_types = [
            "introduced",
            "introduced",
            "introduced",
            "fixed",
            "fixed",
            "last_affected",
            "limit",
        ]
        return {
            self.pick(event_types): self.pick([*VERSIONS, None])
            for _ in range(self.pick([0, 1, 1, 1, 1, 1, 2]))
        }

    def version_range(self) -> Record:
        events = self.some(self.event, 5)
        if events and self.random.random() < 0.9:
            events.append({"fixed": self.pick(VERSIONS)})
        range_type = self.pick(["SEMVER", "SEMVER", "ECOSYSTEM", "GIT", None])
        return {"type": range_type, "repo": self.pick(REPOSITORIES), "events": events}

    def entry(self) -> Record:
        package = {
            "name": self.hot("hot", NAMES),
            "ecosystem": self.pick(ECOSYSTEMS),
            "purl": self.pick(PURLS),
        }
        return {
            "package": package if self.random.random() < 0.9 else None,
            "ranges": self.some(self.version_range, 2),
            "versions": self.some(lambda: self.pick(VERSIONS)),
        }

    def advisory(self, record_id: int) -> Record:
        db_specific = {
            "severity": self.pick(["High", "CRITICAL", "low", "odd", None]),
            "cwe_ids": self.pick(WEAKNESSES),
        }
        return {
            "record_id": record_id,
            "source": self.pick(["Go", "GIT", ""]),
            "load_date": date(2025, 2, self.pick([10, 11, 27, 28])),
            "landed_at": datetime(2025, 3, 1),
            "id": self.hot("ADV-0", IDS),
            **self.described(),
            "database_specific": self.pick(
                [db_specific, db_specific, db_specific, {}, None]
            ),
            "refs": self.some(
                lambda: {
                    "type": self.pick(["WEB", "web", None]),
                    "url": self.pick(URLS),
                }
            ),
            "affected": self.some(self.entry),
            "severity": self.some(
                lambda: {
                    "type": self.pick(["CVSS_V3", "CVSS_V4"]),
                    "score": self.pick(VECTORS),
                }
            ),
            "withdrawn": self.pick([None] * 8 + ["", RUN_DAY_TIMESTAMP]),
            "related": self.some(lambda: self.pick([*IDS, "unknown"]), 1),
        }

    def stored(self) -> Record:
        partition_values = dict(
            zip(("year", "month", "day"), self.pick(STORED_DAYS), strict=True)
        )
        return {
            "vulnerability_id": self.hot("ADV-0", [*IDS[20:], "OLD-1", "OLD-2"]),
            **partition_values,
        }

    def package(self) -> Record:
        return {
            "ecosystem": self.pick(ECOSYSTEMS),
            "package_name": self.hot("hot", NAMES),
        }

    def commit(self, index: int) -> Record:
        """Generate a commit row. Commit IDs reuse the version strings so that range events can reference them."""
        return {
            "commit_id": VERSIONS[index],
            "repository": REPOSITORIES[0] if index % 7 else "",
            "parents": self.some(
                lambda: self.pick(VERSIONS[max(index - 4, 0) : index])
            ),
            "tags": self.some(lambda: self.pick(VERSIONS[-6:]), 1),
            "committed_at": self.pick(
                [None, datetime(1960, 1, 1), datetime(2020, 1, 1), datetime(2020, 1, 2)]
            ),
        }

    def request(self, request_id: int) -> Record:
        similar_names = [
            "hto",
            "ho",
            "hotter",
            "%",
            "_",
            "net",
            "n" * 69 + "x",
            "xx" + "n" * 70,
            "\U0001f601x",
            "né",
        ]
        kind, terms = self.pick(
            [
                ("advisory", [*IDS, "alias-3 ", "A", "É"]),
                ("package", [*NAMES, *similar_names]),
            ]
        )
        requested_at = datetime(
            2025, self.pick([1, 2]), self.pick([1, 2, 27, 28]), self.pick([0, 23])
        )
        return {
            "request_id": request_id,
            "requested_at": requested_at,
            "kind": kind,
            "term": self.hot(terms[0], terms),
        }


def generate_edge_case_datasets(seed: int = 1) -> dict[str, list[Record]]:
    """Generate the rows for every dataset, keyed by dataset name."""
    generator = _RowGenerator(seed)
    vulnerabilities = [generator.stored() | generator.described() for _ in range(200)]
    fixes = [
        generator.stored()
        | generator.package()
        | {"fixed_version": generator.pick(VERSIONS)}
        for _ in range(300)
    ]
    requests = [generator.request(request_id) for request_id in range(250)]
    service_ids = [0, 0, 1, 2, 3, 4]
    inventory = [
        {
            "service_id": generator.pick(service_ids),
            **generator.package(),
            "installed_version": generator.hot("1.0.0", VERSIONS),
        }
        for _ in range(600)
    ]

    def add_retry_duplicates(rows: list[Record]) -> list[Record]:
        with_duplicates = rows + rows[:10]
        return with_duplicates + [
            row
            for row in with_duplicates
            for _ in range({"02": 1, "31": 2}.get(row["day"], 0))
        ]

    return {
        "raw_archives": [
            {
                "path": f"raw/{path}",
                "landed_at": datetime(2025, 3, 1),
                "content": content,
            }
            for path, content in _make_archives().items()
        ],
        "raw_files": _files("raw", generator.random),
        "validated_files": _files("validated", generator.random),
        "advisories": [generator.advisory(record_id) for record_id in range(-5, 400)],
        "vulnerabilities": add_retry_duplicates(vulnerabilities),
        "fixed_versions": add_retry_duplicates(fixes),
        "lookup_requests": requests + requests[:20],
        "package_inventory": inventory,
        "system_inventory": inventory[::2],
        "commit_log": [
            generator.commit(index) for index in range(1, len(VERSIONS) - 2)
        ],
    }
