"""Partitioned tables stored as plain files that any Spark reader can open.

Existing rows are only ever removed by Spark's own partition overwrite. A change that is unsafe to
retry, because it reads the rows it replaces or must be appended exactly once, is first written to
a staging folder and recorded in a journal. A table supports one writer at a time.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field, replace
from functools import cached_property

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from flawlake.frames import empty_frame, skew_join, union_all
from flawlake.session import cached, scoped_defaults
from flawlake.sources.files import FileSystem
from flawlake.sources.journal import StagedChange, Journal
from flawlake.sources.partitions import (
    WHOLE_TABLE,
    Partition,
    PartitionScope,
    truncate_partitions,
)

# Repartitions rows so that each task holds the data for one output file per table partition.
LayoutTransform = Callable[[DataFrame], DataFrame]

# Writes have a per-file cost as well as a per-byte cost, so avoid coalescing small shuffle partitions into one task.
_WRITE_SETTINGS = {"spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k"}


def write_concurrently(spark: SparkSession, *writes: Callable[[], object]) -> None:
    """Run writes to different tables concurrently, waiting for all of them before returning or raising."""
    with scoped_defaults(spark, _WRITE_SETTINGS), ThreadPoolExecutor(
        len(writes)
    ) as pool:
        for future in [
            pool.submit(inheritable_thread_target(spark)(write)) for write in writes
        ]:
            future.result()


@dataclass(frozen=True)
class Table:
    """A file-based table stored at ``path``.

    Attributes:
        columns: The declared schema as DDL. Partition columns are non-null strings.
        partition_by: The partition columns.
        sort_by: The sort order within each file, which enables data skipping on these columns.
        generated: SQL expressions for partition columns derived from other columns.
        rows_per_file: The maximum number of rows per file.
        row_group_bytes: The Parquet row group size. Each row group is read by one task.
        rebalance: Whether to shuffle new rows into a few evenly sized files per partition.
        format: Any Spark file format that supports the schema.
        listed_values: The maximum number of values per partition column whose folders a read lists directly.
            Above this, it lists their parent folder.
    """

    spark: SparkSession
    path: str
    columns: str
    partition_by: Sequence[str] = ()
    sort_by: Sequence[str] = ()
    generated: Mapping[str, str] = field(default_factory=dict)
    rows_per_file: int = 2_000_000
    row_group_bytes: int = 128 * 1024 * 1024
    rebalance: bool = True
    format: str = "parquet"
    listed_values: int = 8

    def unshuffled(self) -> Table:
        """Return this table with rebalancing disabled, for writing data that is already well partitioned."""
        return replace(self, rebalance=False)

    def exists(self) -> bool:
        """Return whether the table has been written, even with zero rows."""
        return self._files.exists(self.path)

    def schema(self) -> StructType:
        """Return the declared schema, followed by any columns added through schema evolution."""
        schema_paths = [
            f"{self.path}/{relative_path}"
            for relative_path in self._files.find(
                self.path, "_added_columns/*/*.parquet"
            )
        ]
        added_fields = (
            self.spark.read.option("mergeSchema", "true")
            .parquet(*schema_paths)
            .schema.fields
            if schema_paths
            else []
        )
        return StructType(self._declared.fields + added_fields)

    def read(
        self, scope: PartitionScope = WHOLE_TABLE, missing_ok: bool = False
    ) -> DataFrame:
        """Read the rows in ``scope`` without generated columns. A partially applied change is read as if complete."""
        return self._read(scope, missing_ok).drop(*self.generated)

    def read_to_change(self, scope: PartitionScope = WHOLE_TABLE) -> DataFrame:
        """Recover any interrupted write, then read the rows for an update. A missing table is read as empty."""
        self.recover()
        return self.read(scope, missing_ok=True)

    def read_with_files(self) -> DataFrame:
        """Recover any interrupted write, then read all rows with their file name as ``_file``. For writers only."""
        self.recover()
        return self._scan(
            self.path, extra=[F.col("_metadata.file_name").alias("_file")]
        )

    def append(self, df: DataFrame, once_as: str | None = None) -> None:
        """Append rows, which may include new columns. ``once_as`` is an optional idempotency key."""
        if once_as:
            self._commit(df, [], once_as)
        else:
            self.recover()
            self._write(self._balanced(df), self.path, "append")

    def replace(
        self, df: DataFrame, scope: PartitionScope | None = None
    ) -> PartitionScope:
        """Overwrite the partitions in ``df``, truncate all others in ``scope``, and return the partitions written.

        ``df`` must not read from the partitions it replaces. After a failure, retry the same
        replacement.
        """
        self.recover()
        stale_partitions = (
            PartitionScope.of(self._read(scope), self.partition_by).values
            if scope and self.exists()
            else []
        )
        return self._overwrite(self._balanced(df), stale_partitions)

    def replace_all(self, df: DataFrame) -> None:
        """Overwrite the entire table with ``df``."""
        self.replace(df, WHOLE_TABLE if self.partition_by else None)

    def rewrite(
        self,
        df: DataFrame,
        scope: PartitionScope,
        once_as: str | None = None,
        arrange: LayoutTransform | None = None,
    ) -> None:
        """Replace partitions with rows derived from them. No data is lost if the job is interrupted at any point."""
        if tuple(scope.columns) != tuple(self.partition_by):
            raise ValueError(
                f"A rewrite of {self.path} must name its partitions by {self.partition_by}"
            )
        if scope.values:
            self._commit(df, scope.values, once_as, arrange)

    def merge(
        self, df: DataFrame, keys: Sequence[str], deletes: DataFrame | None = None
    ) -> PartitionScope:
        """Upsert ``df`` on ``keys`` and delete the keys in ``deletes``.

        Key comparison is null-safe. The keys must determine the partition: only the affected partitions
        are read, and they are rewritten only if an existing row is replaced or deleted. Returns the
        affected partitions. The merge is idempotent.
        """
        if not self.exists():
            return self.replace(df)
        with cached(df):
            affected_keys_df = union_all(
                changes_df.select(*keys)
                for changes_df in (df, deletes)
                if changes_df is not None
            ).distinct()
            scope = self.partitions_of(affected_keys_df)
            existing_df = self.read_to_change(scope)
            if skew_join(existing_df, affected_keys_df, keys, "left_semi").isEmpty():
                self.append(df)
            else:
                self.rewrite(
                    union_all(
                        [
                            skew_join(existing_df, affected_keys_df, keys, "left_anti"),
                            df,
                        ]
                    ),
                    scope,
                )
        return scope

    def partitions_of(self, df: DataFrame) -> PartitionScope:
        """Return the partitions that ``df`` would be written to."""
        return PartitionScope.of(self._with_generated(df), self.partition_by)

    def recover(self) -> None:
        """Finish any change left partially applied by an interrupted job. Every write calls this first."""
        if change := self._journal.unfinished():
            self._apply(change)

    @cached_property
    def _files(self) -> FileSystem:
        return FileSystem(self.spark, self.path)

    @cached_property
    def _journal(self) -> Journal:
        return Journal(self._files, self.path)

    @cached_property
    def _declared(self) -> StructType:
        return StructType.fromDDL(self.columns)

    def _read(self, scope: PartitionScope, missing_ok: bool = False) -> DataFrame:
        partition_glob = scope.glob(self.partition_by, self.listed_values)
        is_empty = (
            (partition_glob and not self._files.find(self.path, partition_glob))
            if self.exists()
            else missing_ok
        )
        df = (
            empty_frame(self.spark, self.schema().toDDL())
            if is_empty
            else self._scan(self.path, partition_glob)
        )
        if change := self._journal.unfinished():
            replaced_scope = PartitionScope(self.partition_by, change.replaces)
            df = df.filter(~replaced_scope.condition).union(
                self._scan(change.rows_path)
            )
        return df.filter(scope.condition)

    def _scan(
        self, path: str, partition_glob: str = "", extra: Sequence[Column] = ()
    ) -> DataFrame:
        """Read with an explicit schema so ``02`` stays a string. Restore empty partition values, which Spark stores as null."""
        schema = self.schema()
        df = (
            self.spark.read.schema(schema)
            .option("basePath", path)
            .load(f"{path}/{partition_glob}", self.format)
        )
        df = df.select(*schema.names, *extra)
        return df.fillna("", list(self.partition_by)) if self.partition_by else df

    def _with_generated(self, df: DataFrame) -> DataFrame:
        """Add any missing generated columns. Staged rows already have them and keep their values."""
        return df.withColumns(
            {
                name: F.expr(sql)
                for name, sql in self.generated.items()
                if name not in df.columns
            }
        )

    def _balanced(self, df: DataFrame) -> DataFrame:
        """Rebalance by the partition columns if enabled; adaptive execution splits large partitions across tasks."""
        df = self._with_generated(df)
        return df.hint("rebalance", *self.partition_by) if self.rebalance else df

    def _commit(
        self,
        df: DataFrame,
        replaces: Sequence[Partition],
        change_name: str | None = None,
        arrange: LayoutTransform | None = None,
    ) -> None:
        """Stage the rows, then apply them to the table.

        Appended rows are staged in their final layout, since their files only need to be moved.
        Replacement rows are staged as a plain copy from which the overwrite can be retried.
        """
        self.recover()
        if change_name and self._journal.is_applied(change_name):
            return
        self._admit_columns(df)
        with self._journal.begin(change_name, replaces) as change:
            if replaces:
                self._with_generated(df).write.save(change.rows_path, self.format)
            else:
                self._write(self._balanced(df), change.rows_path, "append")
            self._journal.mark_ready(change)
            self._apply(change, arrange)

    def _apply(
        self, change: StagedChange, arrange: LayoutTransform | None = None
    ) -> None:
        """Apply a committed change to the table. Idempotent, so it is safe to retry after an interruption."""
        if change.replaces:
            self._overwrite(
                (arrange or self._balanced)(self._scan(change.rows_path)),
                change.replaces,
            )
        else:
            self._move_in(change.rows_path)
        self._journal.mark_applied(change)

    def _move_in(self, staging_path: str) -> None:
        """Move staged files into the table. New partitions are moved as whole folders to avoid listing their files."""
        new_folders = [
            folder
            for folder in self._folders(staging_path)
            if not self._files.exists(f"{self.path}/{folder}")
        ]
        self._files.move_all(staging_path, self.path, new_folders)
        self._files.move_all(
            staging_path,
            self.path,
            self._files.find(staging_path, "*/" * len(self.partition_by) + "part-*"),
        )

    def _folders(self, path: str) -> list[str]:
        """List all partition folders under ``path``."""
        pattern = "/".join(f"{name}=*" for name in self.partition_by)
        return self._files.find(path, pattern) if pattern else []

    def _overwrite(
        self, df: DataFrame, stale_partitions: Sequence[Partition]
    ) -> PartitionScope:
        """Overwrite and return the partitions in ``df``, truncating any ``stale_partitions`` that receive no rows."""
        if not self.partition_by:
            self._write(df, self.path, "overwrite")
            return WHOLE_TABLE
        observation = Observation()
        partitions_metric = F.collect_set(F.struct(*self.partition_by)).alias(
            "partitions"
        )
        self._write(df.observe(observation, partitions_metric), self.path, "overwrite")
        written_partitions = sorted(map(tuple, observation.get["partitions"]))
        if partitions_to_truncate := set(stale_partitions).difference(
            written_partitions
        ):
            reader = self.spark.read.schema(self.schema()).option(
                "partitionOverwriteMode", "static"
            )
            scope = PartitionScope(self.partition_by, sorted(partitions_to_truncate))
            truncate_partitions(
                reader.load(self.path, self.format), scope, self._folders(self.path)
            )
        return PartitionScope(self.partition_by, written_partitions)

    def _write(self, df: DataFrame, path: str, mode: str) -> None:
        self._admit_columns(df)
        if sort_columns := [*self.partition_by, *self.sort_by]:
            df = df.sortWithinPartitions(*sort_columns)
        writer = df.write.mode(mode).options(
            partitionOverwriteMode="dynamic", maxRecordsPerFile=self.rows_per_file
        )
        writer = writer.option("parquet.block.size", self.row_group_bytes).partitionBy(
            *self.partition_by
        )
        with scoped_defaults(df.sparkSession, _WRITE_SETTINGS):
            writer.save(path, self.format)

    def _admit_columns(self, df: DataFrame) -> None:
        """Reject column type changes and record new columns in a schema-only file.

        Readers merge the schemas of those few files instead of opening every data file.
        """
        existing_types = {
            column.name: column.dataType.simpleString() for column in self.schema()
        }
        for name, data_type in df.dtypes:
            if existing_types.get(name, data_type) != data_type:
                raise ValueError(
                    f"Column {name} of {self.path} is {existing_types[name]}, not {data_type}"
                )
        if new_columns := [name for name in df.columns if name not in existing_types]:
            schema_path = f"{self.path}/_added_columns/{len(existing_types):05d}-{uuid.uuid4().hex}"
            df.select(*new_columns).limit(0).write.parquet(schema_path)
