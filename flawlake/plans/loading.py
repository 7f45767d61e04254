"""Load and maintenance plans for the two published tables."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flawlake.jobs import maintenance, publish
from flawlake.operators import flatten, loads, revisions
from flawlake.plans.intake import DEFAULT_RUN_DATE
from flawlake.run_date import RunDate
from flawlake.schema import DAY_KEY
from flawlake.sources.datasets import copy_to_scratch_lake, read_dataset
from flawlake.sources.folders import locate, filter_raw_documents
from flawlake.sources.lake import Lake

DEFAULT_CLOCK = datetime(2025, 3, 1, 0, 30, tzinfo=timezone.utc)

_TABLE_DAY_KEY = ["table_name", *DAY_KEY]
_ALL_COLUMNS = (
    "table_name",
    "vulnerability_id",
    "summary",
    "details",
    "aliases",
    "modified",
    "published",
    "schema_version",
    "package_name",
    "ecosystem",
    "fixed_version",
    "introduced_version",
    *DAY_KEY,
)


def build_daily_tables(
    spark: SparkSession,
    data_dir: str,
    run_date: RunDate = DEFAULT_RUN_DATE,
    table_format: str = "",
) -> DataFrame:
    """Append one day's validated documents to both tables and return the union of their rows.

    ``table_name`` identifies each row's table. Every file in the day's folders is processed: a file that
    is not a JSON object produces a row of nulls, and a blank file produces no row.
    """
    lake = Lake.scratch(spark, "daily-build", table_format)
    publish.publish_day(
        lake,
        locate(read_dataset(spark, data_dir, "validated_files"), "validated", run_date),
        run_date,
    )
    return loads.union_tables(lake.read_published()).select(*_ALL_COLUMNS)


def migrate_table_format(
    spark: SparkSession,
    data_dir: str,
    old_format: str = "parquet",
    new_format: str = "orc",
    run_date: RunDate = DEFAULT_RUN_DATE,
) -> DataFrame:
    """Migrate both tables to a new file format, append one day's records and return the new tables' rows.

    The source tables are left intact, so readers can cut over when ready. The migration preserves all values.
    """
    target_lake = Lake.scratch(spark, "migrated", new_format)
    publish.migrate(
        copy_to_scratch_lake(spark, data_dir, table_format=old_format), target_lake
    )
    daily_records = read_dataset(spark, data_dir, "advisories").filter(
        F.col("load_date") == str(run_date)
    )
    publish.append_records(target_lake, flatten.with_load_day(daily_records))
    return loads.union_tables(target_lake.read_published()).select(*_ALL_COLUMNS)


def scheduled_daily_run(
    spark: SparkSession, data_dir: str, now: datetime = DEFAULT_CLOCK
) -> DataFrame:
    """Run the daily pipeline for the UTC day before ``now`` and count each advisory's rows in both tables.

    This is the scheduler entry point: extract, validate, then publish. The day's partitions are
    overwritten, so retries are idempotent.
    """
    lake = Lake.scratch(spark, "daily-run")
    publish.run_daily(
        lake, locate(read_dataset(spark, data_dir, "raw_archives"), "raw"), now=now
    )
    is_fix = F.col("table_name") == "fixed_versions"
    return (
        loads.union_tables(lake.read_published())
        .groupBy("vulnerability_id", *DAY_KEY)
        .agg(
            F.count_if(~is_fix).alias("vulnerability_rows"),
            F.count_if(is_fix).alias("fix_rows"),
        )
    )


def backfill_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate and publish every day in the raw zone in one run, and return the rows of both tables.

    Each folder is validated against its own date, so the result matches running the daily load for each
    day but needs only one scan.
    """
    lake = Lake.scratch(spark, "backfill")
    publish.backfill(
        lake, filter_raw_documents(read_dataset(spark, data_dir, "raw_files"))
    )
    return loads.union_tables(lake.read_published()).select(
        "table_name",
        "vulnerability_id",
        "summary",
        "modified",
        "package_name",
        "ecosystem",
        "fixed_version",
        *DAY_KEY,
    )


def append_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append all parsed advisories to both tables and return daily row counts before and after.

    Records are partitioned by load date. Existing rows are never deleted or merged, so a partition can
    contain both old and new rows.
    """
    lake = copy_to_scratch_lake(spark, data_dir)
    publish.append_records(
        lake, flatten.with_load_day(read_dataset(spark, data_dir, "advisories"))
    )
    existing_rows = loads.union_tables(
        {name: read_dataset(spark, data_dir, name) for name in lake.published}
    )
    counts_before = existing_rows.groupBy(*_TABLE_DAY_KEY).agg(
        F.count("*").alias("rows_before")
    )
    counts_after = loads.count_rows_by_day(lake.read_published()).toDF(
        *_TABLE_DAY_KEY, "rows_after", "ids_after"
    )
    return counts_before.join(counts_after, _TABLE_DAY_KEY, "right").fillna(0)


def replace_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the ``fixed_versions`` partitions for the advisories' load dates and return the full table.

    The reload is idempotent and runs twice. A reloaded partition loses all its existing rows, even if
    that day no longer has any fixes. Other partitions are untouched.
    """
    lake = copy_to_scratch_lake(spark, data_dir, "fixed_versions")
    records = flatten.with_load_day(read_dataset(spark, data_dir, "advisories"))
    publish.reload_fixes(lake, records)
    publish.reload_fixes(lake, records)
    return lake.fixed_versions.read()


def append_new_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append advisories with the extra columns ``source`` and ``withdrawn``, and return old and new rows.

    The schema evolves without rewriting existing files, whose rows read as null in the new columns.
    """
    lake = copy_to_scratch_lake(spark, data_dir, "vulnerabilities")
    new_columns = ("source", "withdrawn")
    records = flatten.with_load_day(read_dataset(spark, data_dir, "advisories"))
    lake.vulnerabilities.append(flatten.to_vulnerability_rows(records, *new_columns))
    return lake.vulnerabilities.read().select(
        "vulnerability_id", "modified", "schema_version", *DAY_KEY, *new_columns
    )


def repair_double_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate loads from each partition and return daily row counts before and after.

    A retried append duplicates every row in its partition, whereas source duplicates affect only some.
    ``loads`` is the duplication factor, and only partitions where it exceeds 1 are rewritten.
    """
    lake = copy_to_scratch_lake(spark, data_dir)
    load_stats = maintenance.remove_duplicate_loads(lake, "first")
    counts_after = (
        loads.union_tables(lake.read_published())
        .groupBy(*_TABLE_DAY_KEY)
        .agg(F.count("*").alias("rows_after"))
    )
    return load_stats.join(counts_after, _TABLE_DAY_KEY)


def purge_withdrawn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete withdrawn advisories from both tables and return daily counts of deleted and remaining rows.

    Only an advisory's latest record determines whether it is withdrawn, since withdrawals can be
    reverted.
    """
    lake = copy_to_scratch_lake(spark, data_dir)
    deleted = maintenance.purge_advisories(
        lake, revisions.get_withdrawn_ids(read_dataset(spark, data_dir, "advisories"))
    )
    remaining = (
        loads.union_tables(lake.read_published())
        .groupBy(*_TABLE_DAY_KEY)
        .agg(F.count("*").alias("remaining_rows"))
    )
    return deleted.join(remaining, _TABLE_DAY_KEY, "full").fillna(0)


def reconcile_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the two published tables by load date.

    The tables are written sequentially, so an interrupted run leaves them inconsistent. Returns daily
    counts of each table's rows, advisories without a fix and fixes without an advisory.
    """
    vulnerabilities = read_dataset(spark, data_dir, "vulnerabilities")
    return loads.reconcile(
        vulnerabilities, read_dataset(spark, data_dir, "fixed_versions")
    )


def load_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag days with zero or unusually high load volume.

    Returns one row per calendar day. ``baseline`` is the median of the previous 28 days, and a ``spike``
    is more than five times the baseline.
    """
    return loads.flag_volume_anomalies(read_dataset(spark, data_dir, "vulnerabilities"))
