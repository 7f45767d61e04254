"""Helpers for identifying, selecting and truncating table partitions."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flawlake.run_date import RunDate
from flawlake.schema import DAY_KEY

Partition = tuple[str, ...]

_SEPARATOR = "\0"
# Matches values that need no escaping in either a folder name or a glob pattern.
_PLAIN_VALUE = re.compile(r"[A-Za-z0-9_.-]+")


@dataclass(frozen=True)
class PartitionScope:
    """A set of table partitions, identified by their values in some or all of the partition columns."""

    columns: Sequence[str]
    values: Sequence[Partition]

    @classmethod
    def of(cls, df: DataFrame, columns: Sequence[str]) -> PartitionScope:
        """Return the distinct partitions in ``df``. Collects one value per partition, regardless of row count."""
        return cls(
            columns, sorted(map(tuple, df.select(*columns).distinct().collect()))
        )

    @classmethod
    def day(cls, run_date: RunDate) -> PartitionScope:
        """Return the scope covering one day."""
        return cls(DAY_KEY, [run_date])

    def widened_to(self, columns: Sequence[str]) -> PartitionScope:
        """Widen the scope to all partitions that match it on the given subset of columns."""
        indices = [self.columns.index(name) for name in columns]
        return PartitionScope(
            columns,
            sorted({tuple(value[index] for index in indices) for value in self.values}),
        )

    @property
    def condition(self) -> Column:
        """A predicate that matches rows in these partitions."""
        return F.concat_ws(_SEPARATOR, *self.columns).isin(
            [_SEPARATOR.join(value) for value in self.values]
        )

    def glob(self, partition_by: Sequence[str], max_values: int) -> str:
        """Build a folder glob covering at least these partitions. An empty string means the table root.

        Spark prunes partitions only after listing them, so without this a daily job would list all days.
        """
        values_by_column = dict(zip(self.columns, map(set, zip(*self.values))))

        def build_segment(name: str) -> str:
            values = sorted(values_by_column.get(name, ()))
            can_enumerate = 0 < len(values) <= max_values and all(
                map(_PLAIN_VALUE.fullmatch, values)
            )
            return f"{name}={{{','.join(values)}}}" if can_enumerate else f"{name}=*"

        segments = list(map(build_segment, partition_by))
        while segments and segments[-1].endswith("*"):
            segments.pop()
        return "/".join(segments)

    def outermost(self, folders: Iterable[str]) -> list[Partition]:
        """Reduce each partition to its shortest prefix not shared with an out-of-scope partition in ``folders``."""
        existing = {
            tuple(unquote(segment.partition("=")[2]) for segment in folder.split("/"))
            for folder in folders
        }
        depths = range(1, len(self.columns) + 1)
        retained_prefixes = {
            other[:depth]
            for other in existing.difference(self.values)
            for depth in depths
        }

        def find_shortest_prefix(partition: Partition) -> Partition:
            return next(
                partition[:depth]
                for depth in depths
                if partition[:depth] not in retained_prefixes
            )

        return sorted(
            {
                find_shortest_prefix(partition) if partition in existing else partition
                for partition in self.values
            }
        )


WHOLE_TABLE = PartitionScope(columns=(), values=[()])


def truncate_partitions(
    table_df: DataFrame, scope: PartitionScope, folders: Iterable[str]
) -> None:
    """Overwrite partitions of a scanned table with zero rows. A dynamic overwrite would skip them.

    ``folders`` lists all of the table's partition folders. If every partition under a parent is in scope,
    a single statement truncates them all.
    """
    spark = table_df.sparkSession
    view = f"emptied_{uuid.uuid4().hex}"
    table_df.createTempView(view)
    try:
        for prefix in scope.outermost(folders):
            static_values = dict(zip(scope.columns, prefix))
            partition_spec = ", ".join(
                f"`{name}` = :{name}" if name in static_values else f"`{name}`"
                for name in scope.columns
            )
            nulls = ", ".join(
                "NULL" for name in table_df.columns if name not in static_values
            )
            spark.sql(
                f"INSERT OVERWRITE {view} PARTITION ({partition_spec}) SELECT {nulls} WHERE false",
                args=static_values,
            )
    finally:
        spark.catalog.dropTempView(view)
