"""Hash-bucketed tables, where reads and updates by key touch only the matching buckets."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from flawlake.session import cached
from flawlake.sources.files import FileSystem
from flawlake.sources.partitions import PartitionScope
from flawlake.sources.tables import Table

ROWS_PER_BUCKET_SETTING = "spark.flawlake.rowsPerBucket"

_BUCKET_COLUMNS = ("buckets", "bucket")
_MAX_LISTED_BUCKETS = 1024


@dataclass(frozen=True)
class KeyedTable:
    """A table partitioned by a hash of ``keys``, with the bucket count determined on each full write.

    The target bucket size is 50,000 rows, configurable through ``spark.flawlake.rowsPerBucket``.
    The bucket count is part of the partition path, so it changes together with the data.
    """

    spark: SparkSession
    path: str
    columns: str
    keys: Sequence[str]

    def read(self, missing_ok: bool = False) -> DataFrame:
        """Read all rows."""
        return self._laid_out(1).read(missing_ok=missing_ok)

    def read_to_change(self, keys_df: DataFrame) -> DataFrame:
        """Read the buckets for the keys in ``keys_df`` before an update. A missing table is read as empty."""
        table = self._laid_out(self._buckets())
        return table.read_to_change(table.partitions_of(keys_df))

    def replace_all(self, df: DataFrame) -> None:
        """Overwrite the entire table with ``df``."""
        with cached(df):
            self._laid_out(
                max(self._buckets(), self._buckets_for(df.count()))
            ).replace_all(df)

    def merge(
        self, df: DataFrame, keys: Sequence[str], deletes: DataFrame | None = None
    ) -> None:
        """Upsert and delete rows as in ``Table.merge``. An existing table keeps its bucket count."""
        table = self._laid_out(self._buckets())
        if table.exists():
            table.merge(df, keys, deletes)
        else:
            self.replace_all(df)

    def rebucket(self) -> None:
        """Rewrite the entire table if its row count requires more buckets."""
        current_buckets = self._buckets()
        df = self.read(missing_ok=True)
        required_buckets = self._buckets_for(df.count())
        if required_buckets > current_buckets:
            self._laid_out(required_buckets).rewrite(
                df,
                PartitionScope(
                    _BUCKET_COLUMNS,
                    [
                        *_list_bucket_partitions(current_buckets),
                        *_list_bucket_partitions(required_buckets),
                    ],
                ),
            )

    def _buckets(self) -> int:
        """Recover any interrupted write, then return the current bucket count."""
        self._laid_out(1).recover()
        folders = FileSystem(self.spark, self.path).find(self.path, "buckets=*")
        return max((int(name.partition("=")[2]) for name in folders), default=1)

    def _buckets_for(self, row_count: float) -> int:
        return math.ceil(
            row_count / int(self.spark.conf.get(ROWS_PER_BUCKET_SETTING, "50000"))
        )

    def _laid_out(self, num_buckets: int) -> Table:
        bucket_expr = (
            f"cast(pmod(xxhash64({', '.join(self.keys)}), {num_buckets}) as string)"
        )
        return Table(
            self.spark,
            self.path,
            f"{self.columns}, buckets string, bucket string",
            partition_by=_BUCKET_COLUMNS,
            sort_by=self.keys,
            generated={"buckets": f"'{num_buckets}'", "bucket": bucket_expr},
            listed_values=_MAX_LISTED_BUCKETS,
        )


def _list_bucket_partitions(num_buckets: int) -> list[tuple[str, str]]:
    return [(str(num_buckets), str(bucket)) for bucket in range(num_buckets)]
