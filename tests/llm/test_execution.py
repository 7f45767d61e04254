"""Tests for operator execution: avoiding Python UDFs and shuffles, and recovering from executor loss."""

from __future__ import annotations

import re
from collections.abc import Callable

import pytest
from pyspark.sql import DataFrame, DataFrameWriter

from flawlake.llm import queries
from tests.rows import assert_rows_equal, get_physical_plan
from tests.test_executor_loss import simulate_executor_loss


def install_pre_write_hook(
    monkeypatch: pytest.MonkeyPatch, hook: Callable[[DataFrame], object]
) -> None:
    original_write = DataFrameWriter.parquet

    def write_with_hook(writer: DataFrameWriter, path: str) -> None:
        hook(writer._df)
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", write_with_hook)


@pytest.mark.parametrize(
    "query", [queries.exact_copies, queries.url_verdicts, queries.quality_verdicts]
)
def test_native_operators_avoid_python_udfs_and_use_equi_joins(
    spark, odd_corpus_dir, monkeypatch, query
):
    plans = []
    install_pre_write_hook(monkeypatch, lambda df: plans.append(get_physical_plan(df)))
    plans.append(get_physical_plan(query(spark, odd_corpus_dir)))
    assert len(plans) > 1 and not re.search(
        "Python|Pandas|Arrow|RDD|Cartesian|NestedLoop", "".join(plans)
    )


@pytest.mark.parametrize("query", [queries.page_texts, queries.token_digests])
def test_row_wise_operators_avoid_shuffles_and_prune_columns(
    spark, odd_corpus_dir, query
):
    plan = get_physical_plan(query(spark, odd_corpus_dir))
    assert "Exchange" not in plan and re.search(
        r"ReadSchema: struct<\w+:bigint,\w+:string>", plan
    )


@pytest.mark.parametrize(
    "query", [queries.url_verdicts, queries.repeated_lines, queries.near_copies]
)
def test_range_partitioned_operators_recover_from_executor_loss(
    spark, odd_corpus_dir, monkeypatch, query
):
    expected = query(spark, odd_corpus_dir).collect()
    install_pre_write_hook(monkeypatch, lambda _: simulate_executor_loss(spark))
    actual_df = query(spark, odd_corpus_dir)
    simulate_executor_loss(spark)
    assert_rows_equal(actual_df, expected)
