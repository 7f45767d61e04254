"""Approximate queries stay within their error bounds, even when the sketches are much smaller than the data."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta
from random import Random

import pytest

from flawlake.plans import reports
from flawlake.plans.catalog import get_equivalent_sql
from tests.rows import assert_rows_equal, read_rows, run_duckdb_query, write_datasets


@pytest.fixture(scope="module")
def crowded_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    rng, start = Random(6), datetime(2024, 1, 1)
    fixes = [
        {
            "vulnerability_id": f"ADV-{rng.randrange(80_000)}",
            "package_name": f"pkg-{int(rng.paretovariate(0.5)) if i % 2 else -i}",
            "ecosystem": rng.choice(["Go", None]),
            "fixed_version": "1.0.0",
            "year": "2024",
            "month": rng.choice(["01", "02"]),
            "day": rng.choice(["01", "02", "03"]),
        }
        for i in range(100_000)
    ]
    advisories = [
        {
            "record_id": i,
            "source": rng.choice(["Go", "GIT"]),
            "load_date": date(2025, 1, 1),
            "published": f"{start.isoformat()}Z",
            "modified": f"{(start + timedelta(days=rng.expovariate(0.01) - 5)).isoformat()}Z",
        }
        for i in range(30_000)
    ]
    return write_datasets(
        tmp_path_factory.mktemp("crowded"), fixed_versions=fixes, advisories=advisories
    )


@pytest.fixture(params=["sample", "awkward", "crowded"])
def data_dir(request: pytest.FixtureRequest) -> str:
    return request.getfixturevalue(f"{request.param}_dir")


def test_approx_distinct_counts_are_within_tolerance(spark, data_dir):
    rows_by_period = defaultdict(list)
    for row in read_rows(data_dir, "fixed_versions"):
        for period in (f"{row['year']}-{row['month']}", "all"):
            rows_by_period[row["ecosystem"], period].append(row)
    actual = reports.approx_monthly_distincts(spark, data_dir).collect()
    assert_rows_equal(
        [row[:3] for row in actual],
        [(*key, len(rows)) for key, rows in rows_by_period.items()],
    )
    for row in actual:
        for column, estimate in (
            ("vulnerability_id", row.advisory_estimate),
            ("package_name", row.package_estimate),
        ):
            exact_count = len({fix[column] for fix in rows_by_period[row[:2]]} - {None})
            assert estimate == pytest.approx(exact_count, rel=0.05)


def test_approx_heavy_hitters_are_within_tolerance(spark, data_dir):
    exact_counts = Counter(
        row["package_name"] for row in read_rows(data_dir, "fixed_versions")
    )
    del exact_counts[None]
    actual = reports.approx_heavy_packages(spark, data_dir).collect()
    total = exact_counts.total()
    assert {row.package_name for row in actual} >= {
        name for name, count in exact_counts.items() if count >= 0.005 * total
    }
    for name, estimate, total_rows in actual:
        assert total_rows == total
        assert exact_counts[name] >= 0.0025 * total
        assert estimate == pytest.approx(exact_counts[name], abs=0.0025 * total)


def test_approx_update_age_percentiles_are_within_tolerance(spark, data_dir):
    query = f"""
        WITH instants AS ({get_equivalent_sql("fragments/instants")})
        SELECT source, list_sort(list(floor(date_diff('microsecond', p.utc, m.utc) / 1e6)::BIGINT))
        FROM advisories JOIN instants p ON p.text = published JOIN instants m ON m.text = modified
        GROUP BY source"""
    ages = dict(run_duckdb_query(data_dir, query))
    actual = reports.approx_update_age(spark, data_dir).collect()
    assert_rows_equal(
        [row[:3] for row in actual],
        [(name, pct, len(ages[name])) for name in ages for pct in (50, 90, 99)],
    )
    for source, pct, count, age in actual:
        min_rank = bisect_left(ages[source], age) + 1
        max_rank = bisect_right(ages[source], age)
        tolerance = 0.005 * count + 1
        assert min_rank <= max_rank
        assert min_rank - tolerance <= count * pct / 100 <= max_rank + tolerance
