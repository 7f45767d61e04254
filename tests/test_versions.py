"""Tests that version sort keys follow each versioning scheme's ordering and equality rules."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from itertools import groupby, product
from typing import Any

import pytest
from flawlake.operators.exposure import compute_ecosystem_exposure
from tests.rows import assert_rows_equal, create_df

HUGE_NUMBER = "9" * 25
PRE_RELEASES = [
    "",
    "-0",
    "-2",
    "-10",
    "-1a",
    "-A",
    "-a",
    "-a-",
    "-a.1",
    "-a.b",
    "-ab",
    "-rc.2",
    "-rc.10",
    f"-{HUGE_NUMBER}",
]


def concat_combinations(*parts: Sequence[str]) -> list[str]:
    return ["".join(combination) for combination in product(*parts)]


def sort_and_group_versions(
    versions: Sequence[str], key: Callable[[str], Any]
) -> list[set[str]]:
    return [set(group) for _, group in groupby(sorted(versions, key=key), key)]


def test_exposure_uses_ecosystem_version_ordering_and_is_undecided_for_unparseable_bound(
    spark,
):
    cases = {
        ("Maven", "a", "5.2.19"): ("0", "5.2.20.RELEASE", 1, 0),
        ("Maven", "b", "2.0-beta9"): ("0", "2.0-beta10", 1, 0),
        ("RubyGems", "c", "6.1.0"): ("0", "7.0.0.rc2", 1, 0),
        ("Alpine:v3.18", "d", "9.1-r0"): ("0", "9.3_p2-r0", 1, 0),
        ("PyPI", "e", "2.0"): ("1.0", "next week", 0, 1),
        ("PyPI", "f", "0.5"): ("1.0", "next week", 0, 0),
    }
    affected_entries = [
        {
            "package": {"ecosystem": ecosystem, "name": name},
            "ranges": [
                {
                    "type": "ECOSYSTEM",
                    "events": [{"introduced": introduced}, {"fixed": fixed}],
                }
            ],
        }
        for (ecosystem, name, _), (introduced, fixed, *_) in cases.items()
    ]
    advisories_df = create_df(
        spark,
        "advisories",
        [{"record_id": 1, "id": "ADV-1", "affected": affected_entries}],
    )
    exposure_df = compute_ecosystem_exposure(
        advisories_df,
        create_df(spark, "package_inventory", [(1, *install) for install in cases]),
    )
    expected = [(name, *case[2:]) for (_, name, _), case in cases.items()]
    assert_rows_equal(
        exposure_df.select("package_name", "advisory_count", "undecided_count"),
        expected,
    )
