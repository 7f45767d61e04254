"""Checks on the daily loads of the published tables."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flawlake.frames import replicate_rows, skew_join, union_all
from flawlake.functions.basics import greatest_common_divisor
from flawlake.functions.dates import partition_date, whole_seconds_between
from flawlake.functions.text import digest
from flawlake.schema import DAY_KEY


def union_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Union the tables, tagging each row with ``table_name`` and filling missing columns with null."""
    return union_all(
        df.select(F.lit(name).alias("table_name"), "*") for name, df in tables.items()
    )


def count_rows_by_day(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count rows (``row_count``) and distinct advisories (``id_count``) per table and day."""
    counts = [
        F.count("*").alias("row_count"),
        F.count_distinct("vulnerability_id").alias("id_count"),
    ]
    return union_tables(tables).groupBy("table_name", *DAY_KEY).agg(*counts)


def reconcile(vulnerabilities: DataFrame, fixed_versions: DataFrame) -> DataFrame:
    """Count the total and unmatched records of both tables per day, using aggregation instead of a join."""
    combined = union_tables({"described": vulnerabilities, "fixed": fixed_versions})
    is_fix = F.col("table_name") == "fixed"
    counts_by_id = combined.groupBy(*DAY_KEY, "vulnerability_id").agg(
        F.count_if(~is_fix).alias("described"), F.count_if(is_fix).alias("fixed")
    )
    has_id = F.col("vulnerability_id").isNotNull()
    vulnerability_count = F.col("described")
    fix_count = F.col("fixed")

    def sum_if(count: Column, condition: Column) -> Column:
        return F.sum(F.when(condition, count).otherwise(0))

    return counts_by_id.groupBy(*DAY_KEY).agg(
        F.sum(vulnerability_count).alias("vulnerability_rows"),
        F.sum(fix_count).alias("fix_rows"),
        sum_if(vulnerability_count, ~has_id).alias("null_id_rows"),
        F.count_if(has_id & (fix_count == 0)).alias("ids_without_fix"),
        sum_if(fix_count, has_id & (vulnerability_count == 0)).alias("orphan_fix_rows"),
    )


def fill_calendar(daily_counts: DataFrame, date: str) -> DataFrame:
    """Add a row of zeros for each missing day between the first and last date. Null dates are dropped.

    The unpartitioned window holds only one row per day, regardless of table size.
    """
    gap_end = F.coalesce(F.date_sub(F.lead(date).over(Window.orderBy(date)), 1), date)
    days = daily_counts.withColumn("_until", gap_end).withColumn(
        "_day", F.explode(F.sequence(date, "_until"))
    )
    has_data = F.col("_day") == F.col(date)
    counts = [
        F.when(has_data, F.col(name)).otherwise(0).alias(name)
        for name in daily_counts.columns
        if name != date
    ]
    return days.select(F.col("_day").alias(date), *counts)


def flag_volume_anomalies(
    vulnerabilities: DataFrame, history_days: int = 28, spike_factor: float = 5
) -> DataFrame:
    """Flag each calendar day as ``missing``, ``spike`` or ``normal`` against the trailing median row count."""
    counts = (
        vulnerabilities.groupBy(*DAY_KEY)
        .agg(F.count("*").alias("row_count"))
        .select(partition_date().alias("load_date"), "row_count")
    )
    age = F.col("age")
    lagged = fill_calendar(counts, "load_date").withColumn(
        "age", F.explode(F.sequence(F.lit(0), F.lit(history_days)))
    )
    daily_stats = lagged.groupBy(F.date_add("load_date", age).alias("load_date")).agg(
        F.max(F.when(age == 0, F.col("row_count"))).alias("row_count"),
        F.median(F.when(age > 0, F.col("row_count"))).alias("baseline"),
    )
    row_count = F.col("row_count")
    baseline = F.col("baseline")
    flag = F.when(row_count == 0, "missing").when(
        (baseline > 0) & (row_count > spike_factor * baseline), "spike"
    )
    return daily_stats.filter(row_count.isNotNull()).withColumn(
        "flag", flag.otherwise("normal")
    )


def check_archive_timeliness(
    archives: DataFrame, sources: Sequence[str], grace_hours: float
) -> DataFrame:
    """Check, per source and calendar day, whether all archives landed within ``grace_hours`` of the day's end.

    ``status`` is ``on_time``, ``late`` or ``absent``; a late day must be reloaded.
    """
    day_end = F.date_add("run_date", 1).cast("timestamp_ntz")
    delay_hours = whole_seconds_between(day_end, F.col("landed_at")) / 3600
    deliveries = (
        archives.withColumn("run_date", partition_date())
        .groupBy("source", "run_date")
        .agg(
            F.count("*").alias("archives"),
            F.count_if(delay_hours > grace_hours).alias("late_archives"),
            F.max(delay_hours).alias("hours_to_complete"),
        )
    )
    dates = deliveries.agg(
        F.sequence(F.min("run_date"), F.max("run_date")).alias("days")
    )
    expected = dates.select(F.explode("days").alias("run_date")).withColumn(
        "source", F.explode(F.lit(list(sources)))
    )
    status = (
        F.when(F.col("archives") == 0, "absent")
        .when(F.col("late_archives") > 0, "late")
        .otherwise("on_time")
    )
    daily_stats = expected.join(deliveries, ["source", "run_date"], "left").fillna(
        0, ["archives", "late_archives"]
    )
    return daily_stats.withColumn("status", status)


def _count_duplicates(df: DataFrame) -> DataFrame:
    """Return each day's row count and distinct copy counts. Rows are compared by hash to avoid shuffling text.

    A day with n rows has at most sqrt(2n) distinct copy counts, which bounds the collected set.
    """
    copies = df.groupBy(*DAY_KEY, digest(F.to_json(F.struct(*df.columns)))).count()
    return copies.groupBy(*DAY_KEY).agg(
        F.sum("count").alias("rows_before"), F.collect_set("count").alias("counts")
    )


def count_loads(vulnerabilities: DataFrame, fixed_versions: DataFrame) -> DataFrame:
    """Return the inferred load count (``loads``) and the row count (``rows_before``) per table and day.

    A repeated load duplicates every row, while duplicates in the source data affect only some,
    so ``loads`` is the greatest common divisor of the copy counts. ``fixed_versions`` is written second,
    so it can only have been reloaded along with ``vulnerabilities``, whose counts therefore apply to it too.
    """
    vuln_counts = _count_duplicates(vulnerabilities)
    fix_counts = _count_duplicates(fixed_versions)
    joined = fix_counts.join(
        vuln_counts.select(*DAY_KEY, F.col("counts").alias("partner")),
        list(DAY_KEY),
        "left",
    )
    combined_counts = joined.withColumn(
        "counts", F.concat("counts", F.coalesce("partner", F.array()))
    )
    daily = union_tables(
        {"vulnerabilities": vuln_counts, "fixed_versions": combined_counts}
    )
    return daily.select(
        "table_name",
        *DAY_KEY,
        greatest_common_divisor(F.col("counts")).alias("loads"),
        "rows_before",
    )


def deduplicate_loads(df: DataFrame, load_counts: DataFrame) -> DataFrame:
    """Remove duplicates caused by repeated loads, dividing each row's copy count by its day's ``loads``."""
    copies = df.groupBy(*df.columns).agg(F.count("*").alias("_copies"))
    joined = skew_join(
        copies, load_counts.select(*DAY_KEY, F.col("loads").alias("_loads")), DAY_KEY
    )
    return replicate_rows(
        joined.withColumn("_copies", F.expr("_copies div _loads")).drop("_loads"),
        "_copies",
    )
