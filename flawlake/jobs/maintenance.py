"""Maintenance jobs for the published tables. Each rewrites only the affected partitions and is safe to retry."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flawlake.frames import skew_join, repartition_by_keys
from flawlake.operators import loads
from flawlake.schema import DAY_KEY, DAY_SCHEMA, ID
from flawlake.sources.lake import Lake
from flawlake.sources.partitions import PartitionScope
from flawlake.sources.scratch import materialize
from flawlake.sources.tables import Table

# Leave headroom in compacted files, so that an uneven row distribution does not produce an extra file.
_TARGET_FILL_RATIO = 0.8


def file_counts(table: Table) -> DataFrame:
    """Return each partition's ``row_count`` and the number of ``files`` that hold those rows."""
    per_file = table.read_with_files().groupBy(*table.partition_by, "_file").count()
    return per_file.groupBy(*table.partition_by).agg(
        F.sum("count").alias("row_count"), F.count("*").alias("files")
    )


def compact(table: Table) -> DataFrame:
    """Compact partitions with more files than their row count requires. Returns the pre-compaction ``file_counts``.

    Rows are salted by position rather than content, so even a partition of identical rows is distributed evenly.
    """
    keys = table.partition_by
    counts_before = materialize(file_counts(table), "file-counts")
    target_files = F.ceil(
        F.col("row_count") / (_TARGET_FILL_RATIO * table.rows_per_file)
    )
    to_compact = counts_before.filter(target_files < F.col("files")).select(
        *keys, target_files.alias("_needed")
    )

    def repartition_for_write(df: DataFrame) -> DataFrame:
        with_row_ids = skew_join(
            df.withColumn("_row", F.monotonically_increasing_id()), to_compact, keys
        )
        return repartition_by_keys(
            with_row_ids, *keys, F.pmod(F.xxhash64("_row"), "_needed")
        ).select(*df.columns)

    scope = PartitionScope.of(to_compact, keys)
    table.rewrite(table.read_to_change(scope), scope, arrange=repartition_for_write)
    return counts_before


def remove_duplicate_loads(lake: Lake, repair_name: str) -> DataFrame:
    """Deduplicate day partitions that were appended more than once, keeping one load. Returns the load counts.

    Detection depends on both tables, which change during the repair. The counts are therefore saved under
    ``repair_name`` before either table is modified, and a rerun with the same name resumes from them.
    """
    repair_log = lake.table(
        "load_repairs",
        f"table_name string, {DAY_SCHEMA}, loads bigint, rows_before bigint, repair string",
        partition_by=["repair"],
    )
    load_counts = loads.count_loads(
        lake.vulnerabilities.read(), lake.fixed_versions.read()
    )
    repair_log.append(
        load_counts.withColumn("repair", F.lit(repair_name)), once_as=repair_name
    )
    saved_counts = repair_log.read(PartitionScope(["repair"], [(repair_name,)])).drop(
        "repair"
    )

    def repair_table(table_name: str, table: Table) -> None:
        duplicates = saved_counts.filter(
            (F.col("table_name") == table_name) & (F.col("loads") > 1)
        )
        days = PartitionScope.of(duplicates, DAY_KEY)
        table.rewrite(
            loads.deduplicate_loads(table.read_to_change(days), duplicates),
            days,
            once_as=f"repair-{repair_name}",
        )

    lake.change_published(repair_table)
    return saved_counts


def purge_advisories(lake: Lake, ids: DataFrame) -> DataFrame:
    """Delete the given advisories from both tables. Returns ``deleted_rows`` per table and affected day."""
    ids = materialize(ids.select(ID).dropna(), "purged-ids")
    stored = loads.union_tables(lake.read_published())
    counts = (
        skew_join(stored, ids, [ID], "left_semi")
        .groupBy("table_name", *DAY_KEY)
        .agg(F.count("*").alias("deleted_rows"))
    )
    counts = materialize(counts, "purged-days")

    def delete_rows(table_name: str, table: Table) -> None:
        days = PartitionScope.of(
            counts.filter(F.col("table_name") == table_name), DAY_KEY
        )
        table.rewrite(
            skew_join(table.read_to_change(days), ids, [ID], "left_anti"), days
        )

    lake.change_published(delete_rows)
    return counts
