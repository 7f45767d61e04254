"""Jobs give the same rows if everything that executors hold is lost before each write."""

from __future__ import annotations

from collections.abc import Callable

import pytest
from pyspark.sql import DataFrameWriter, SparkSession

from flawlake.plans.catalog import QUERIES
from tests.brute_force import advisories, documents
from tests.rows import assert_rows_equal


def simulate_executor_loss(spark: SparkSession) -> int:
    """Drop all cached blocks and shuffle outputs of the local executor. Returns the number of cached partitions."""
    context = spark.sparkContext._jsc.sc()
    environment = context.env()
    caches = list(context.getRDDStorageInfo())
    for cache in caches:
        environment.blockManager().master().removeRdd(cache.id(), True)
    environment.mapOutputTracker().removeOutputsOnExecutor(environment.executorId())
    return sum(cache.numCachedPartitions() for cache in caches)


@pytest.mark.parametrize(
    "brute_force",
    [
        documents.scheduled_daily_run,
        documents.stream_new_revisions,
        advisories.alias_group_changes,
    ],
)
def test_lost_data_is_computed_again(spark, awkward_dir, monkeypatch, brute_force):
    lost = []

    def after_a_loss(write: Callable[..., None]) -> Callable[..., None]:
        return lambda *arguments: lost.append(simulate_executor_loss(spark)) or write(
            *arguments
        )

    for method in ("parquet", "save"):
        monkeypatch.setattr(
            DataFrameWriter, method, after_a_loss(getattr(DataFrameWriter, method))
        )
    assert_rows_equal(
        QUERIES[brute_force.__name__](spark, awkward_dir), brute_force(awkward_dir)
    )
    assert any(lost)
