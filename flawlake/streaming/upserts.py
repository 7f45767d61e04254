"""Upsert sink for update-mode streams. Jobs only write to it and keep their state in Spark's state store."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flawlake.sources.lake import Lake
from flawlake.streaming.runner import Batch

_BATCH_COLUMN = "batch"


class UpsertTable:
    """A merge-on-read table that exposes each key's rows from the latest batch containing that key.

    A batch's keys are spread across the whole table, so an in-place merge would rewrite everything each
    time. Instead, each batch writes its own partition, and readers select the latest batch per key. Batch
    numbers are specific to a checkpoint, so a job that starts from a new checkpoint needs a new table.
    """

    def __init__(
        self, lake: Lake, name: str, columns: str, keys: Sequence[str]
    ) -> None:
        self._table = lake.table(
            name,
            f"{columns}, {_BATCH_COLUMN} string",
            partition_by=[_BATCH_COLUMN],
            sort_by=keys,
        )
        self._keys = keys

    def read(self) -> DataFrame:
        """Return the latest rows for each key, or an empty DataFrame before the first batch."""
        df = self._table.read(missing_ok=True)
        latest_first_window = Window.partitionBy(*self._keys).orderBy(
            _batch_number().desc()
        )
        return (
            df.withColumn("_age", F.rank().over(latest_first_window))
            .filter(F.col("_age") == 1)
            .drop("_age", _BATCH_COLUMN)
        )

    def upsert(self, df: DataFrame, batch: Batch) -> None:
        """Write ``df``, superseding all earlier rows with the same keys. A retry overwrites the batch's partition."""
        if (
            batch.number == 0
            and self._table.exists()
            and not self._table.read().filter(_batch_number() > 0).isEmpty()
        ):
            raise ValueError(
                f"{self._table.path} was written by a job with another checkpoint"
            )
        self._table.replace(df.withColumn(_BATCH_COLUMN, F.lit(str(batch.number))))


def _batch_number() -> Column:
    return F.col(_BATCH_COLUMN).cast("bigint")
