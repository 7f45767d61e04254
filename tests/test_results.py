"""Check every exact query against an independent reference implementation on sample, edge-case and empty data."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import Row, SparkSession

from flawlake.plans.catalog import QUERIES, get_equivalent_sql, has_equivalent_sql
from flawlake.sources.scratch import tidy_scratch
from tests.brute_force import advisories, documents, ranges
from tests.rows import assert_rows_equal, run_duckdb_query

BRUTE_FORCE_QUERIES: dict[str, Callable[[str], Iterable[tuple]]] = {
    name: getattr(module, name)
    for module in (advisories, documents, ranges)
    for name in QUERIES
    if hasattr(module, name)
}
QUERIES_WITH_SQL = [name for name in QUERIES if has_equivalent_sql(name)]
# These queries are tested separately because they have no single correct result or are compared with published values.
CHECKED_ELSEWHERE = {
    "approx_heavy_packages",
    "approx_monthly_distincts",
    "approx_update_age",
    "cvss4_base_scores",
    "severity_disagreements",
}

QueryRunner = Callable[[str, str], list[Row]]


@pytest.fixture(scope="module")
def folders(sample_dir: str, awkward_dir: str, empty_dir: str) -> dict[str, str]:
    return {"sample": sample_dir, "awkward": awkward_dir, "empty": empty_dir}


@pytest.fixture(scope="module")
def results(
    request: pytest.FixtureRequest, spark: SparkSession, folders: dict[str, str]
) -> Iterator[QueryRunner]:
    """Submit the selected tests' queries up front and run them concurrently, since each uses only one core."""

    def run_query(name: str, data: str) -> list[Row]:
        with tidy_scratch():
            return QUERIES[name](spark.newSession(), folders[data]).collect()

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if "results" in item.fixturenames
    ]
    with ThreadPoolExecutor(4) as pool:
        futures = {
            (case["name"], case["data"]): pool.submit(run_query, **case)
            for case in selected_cases
        }
        yield lambda name, data: futures[name, data].result()
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("data", ["sample", "awkward"])
@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_sql(results, folders, name, data):
    expected = run_duckdb_query(folders[data], get_equivalent_sql(name))
    assert expected
    assert_rows_equal(results(name, data), expected)


@pytest.mark.parametrize("data", ["sample", "awkward"])
@pytest.mark.parametrize("name", BRUTE_FORCE_QUERIES)
def test_query_matches_brute_force(results, folders, name, data):
    expected = list(BRUTE_FORCE_QUERIES[name](folders[data]))
    assert expected
    assert_rows_equal(results(name, data), expected)


@pytest.mark.parametrize("data", ["empty"])
@pytest.mark.parametrize("name", QUERIES)
def test_empty_input_returns_no_rows(results, name, data):
    assert results(name, data) == []
