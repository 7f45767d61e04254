"""Reference version orderings that follow each specification by comparing two versions segment by segment."""

from __future__ import annotations

import re
from collections.abc import Callable
from functools import cmp_to_key
from itertools import zip_longest
from typing import Any


def compare(one: Any, other: Any) -> int:
    return (one > other) - (one < other)


def dotted(version: str | None) -> tuple | None:
    identifiers_pattern = r"[0-9A-Za-z-]+(?:\.[0-9A-Za-z-]+)*"
    match = re.fullmatch(
        rf"v?([0-9]+(?:\.[0-9]+)*)(?:-({identifiers_pattern}))?(?:\+{identifiers_pattern})?",
        version or "",
    )
    if not match:
        return None
    release = list(map(int, match[1].split(".")))
    while release and release[-1] == 0:
        release.pop()
    pre_release = [
        (0, int(part)) if part.isdigit() else (1, part)
        for part in (match[2] or "").split(".")
    ]
    return tuple(release), match[2] is None, tuple(pre_release)


def _compare_dpkg(one: str, other: str) -> int:
    def char_sort_key(char: str) -> int:
        return (
            {"~": -1, "": 0}.get(char)
            if char in ("~", "")
            else ord(char) + (0 if char.isalpha() else 256)
        )

    segments = (re.findall("([^0-9]*)([0-9]*)", text) for text in (one, other))
    for (non_digits, digits), (other_non_digits, other_digits) in zip_longest(
        *segments, fillvalue=("", "")
    ):
        for char, other_char in zip_longest(non_digits, other_non_digits, fillvalue=""):
            if char != other_char:
                return compare(char_sort_key(char), char_sort_key(other_char))
        if comparison := compare(int(digits or 0), int(other_digits or 0)):
            return comparison
    return 0


def _compare_rpm(one: str, other: str) -> int:
    def segment_sort_key(segment: str) -> tuple:
        return (
            (4, int(segment))
            if segment.isdigit()
            else ({"~": 0, "": 1, "^": 2}.get(segment, 3), segment)
        )

    segments = (re.findall("[~^]|[0-9]+|[A-Za-z]+", text) for text in (one, other))
    comparisons = (
        compare(segment_sort_key(left), segment_sort_key(right))
        for left, right in zip_longest(*segments, fillvalue="")
    )
    return next(filter(None, comparisons), 0)


def _build_epoch_version_key(
    version: str | None, comparator: Callable[[str, str], int]
) -> tuple | None:
    match = re.fullmatch(
        r"(?:([0-9]+):)?([0-9][\w.+~^-]*?)(?:-([\w.+~^]+))?", version or ""
    )
    return match and (
        int(match[1] or 0),
        *map(cmp_to_key(comparator), (match[2], match[3] or "")),
    )


def dpkg(version: str | None) -> tuple | None:
    return _build_epoch_version_key(version, _compare_dpkg)


def rpm_sort_key(version: str | None) -> tuple | None:
    return _build_epoch_version_key(version, _compare_rpm)
