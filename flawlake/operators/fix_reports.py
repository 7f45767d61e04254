"""Reports on the published tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flawlake.frames import skew_join, with_column_evaluated_once
from flawlake.functions.dates import parse_utc_timestamp, partition_date
from flawlake.functions.versions import semver_key
from flawlake.operators.loads import fill_calendar
from flawlake.schema import FIX_KEY, ID, PACKAGE_KEY


def _filter_dated_rows(df: DataFrame) -> DataFrame:
    """Add the partition ``date`` and drop rows with a null ID or an invalid date."""
    return df.withColumn("date", partition_date()).dropna(subset=[ID, "date"])


def get_first_seen_fixes(
    vulnerabilities: DataFrame, fixed_versions: DataFrame
) -> DataFrame:
    """Return each distinct fix with its first-seen date and the advisory's summary on that date."""
    fixes = (
        _filter_dated_rows(fixed_versions)
        .groupBy(*FIX_KEY)
        .agg(
            F.min("date").alias("first_day"),
            F.count_distinct("date").alias("days_listed"),
        )
    )
    summaries = (
        _filter_dated_rows(vulnerabilities.filter(F.col("summary").isNotNull()))
        .groupBy(ID, F.col("date").alias("first_day"))
        .agg(F.max("summary").alias("summary"))
    )
    return skew_join(fixes, summaries, [ID, "first_day"], "left")


def get_highest_fixes(fixed_versions: DataFrame) -> DataFrame:
    """Return each package's highest SemVer fix and its counts of distinct SemVer and non-SemVer fixes."""
    versions = fixed_versions.select(*PACKAGE_KEY, "fixed_version").dropna().distinct()
    sort_key = F.col("key")
    return (
        with_column_evaluated_once(versions, "key", semver_key(F.col("fixed_version")))
        .groupBy(*PACKAGE_KEY)
        .agg(
            F.max(F.when(sort_key.isNotNull(), F.struct(sort_key, "fixed_version")))[
                "fixed_version"
            ].alias("highest_fix"),
            F.count(sort_key).alias("semver_fixes"),
            F.count_if(sort_key.isNull()).alias("other_fixes"),
        )
    )


def rank_packages_by_advisories(fixed_versions: DataFrame, top_n: int) -> DataFrame:
    """Return the ``top_n`` packages in each ecosystem by advisory count.

    Spark applies the limit in every task before the shuffle, which avoids ranking a large ecosystem in full.
    """
    packages = (
        fixed_versions.dropna(subset=[ID, *PACKAGE_KEY])
        .groupBy(*PACKAGE_KEY)
        .agg(
            F.count_distinct(ID).alias("advisory_count"),
            F.count_distinct("fixed_version").alias("version_count"),
        )
    )
    rank_window = Window.partitionBy("ecosystem").orderBy(
        F.desc("advisory_count"), "package_name"
    )
    ranked = packages.select(
        *PACKAGE_KEY,
        F.row_number().over(rank_window).alias("place"),
        "advisory_count",
        "version_count",
    )
    return ranked.filter(F.col("place") <= top_n)


def compute_fix_subtotals(fixed_versions: DataFrame) -> DataFrame:
    """Roll up fix row, advisory and package counts by ecosystem, year and month, with a grand total."""
    level = (
        F.when(F.grouping("ecosystem") == 1, "total")
        .when(F.grouping("year") == 1, "ecosystem")
        .when(F.grouping("month") == 1, "year")
        .otherwise("month")
    )
    # Pre-aggregate, because rollups and distinct counts multiply their input rows.
    monthly = fixed_versions.groupBy(
        "ecosystem", "year", "month", ID, "package_name"
    ).count()
    totals = monthly.rollup("ecosystem", "year", "month").agg(
        level.alias("level"),
        F.sum("count").alias("fix_rows"),
        F.count_distinct(ID).alias("advisory_count"),
        F.count_distinct("package_name").alias("package_count"),
    )
    return totals.select(
        "level",
        "ecosystem",
        "year",
        "month",
        "fix_rows",
        "advisory_count",
        "package_count",
    )


def compute_time_to_fix(
    vulnerabilities: DataFrame, fixed_versions: DataFrame
) -> DataFrame:
    """Compute the mean, median and 90th percentile of days from publication to first fix, per ecosystem.

    Percentiles are exact and are computed from a histogram with one row per duration in days.
    """
    published = (
        vulnerabilities.filter(F.col(ID).isNotNull())
        .groupBy(ID)
        .agg(
            F.min(parse_utc_timestamp(F.col("published")))
            .cast("date")
            .alias("published_day")
        )
        .dropna()
    )
    first_fixes = (
        _filter_dated_rows(fixed_versions)
        .groupBy(ID, "ecosystem")
        .agg(F.min("date").alias("date"))
    )
    histogram = (
        first_fixes.join(published, ID)
        .groupBy("ecosystem", F.datediff("date", "published_day").alias("days"))
        .agg(F.count("*").alias("advisories"))
    )
    window = Window.partitionBy("ecosystem")
    cumulative_counts = histogram.withColumns(
        {
            "so_far": F.sum("advisories").over(window.orderBy("days")),
            "total": F.sum("advisories").over(window),
        }
    )

    def percentile(pct: int) -> Column:
        return F.min(
            F.when(F.col("so_far") * 100 >= F.col("total") * pct, F.col("days"))
        )

    return cumulative_counts.groupBy("ecosystem").agg(
        F.sum("advisories").alias("advisory_count"),
        (F.sum(F.col("days") * F.col("advisories")) / F.sum("advisories")).alias(
            "mean_days"
        ),
        percentile(50).alias("median_days"),
        percentile(90).alias("p90_days"),
    )


def compute_daily_backlog(
    vulnerabilities: DataFrame, fixed_versions: DataFrame
) -> DataFrame:
    """Count the advisories opened, closed by a first fix, and still unfixed on each calendar day.

    The running sum processes only one row per day, regardless of table size.
    """
    first_seen = (
        _filter_dated_rows(vulnerabilities)
        .groupBy(ID)
        .agg(F.min("date").alias("opened_on"))
    )
    first_fixes = (
        _filter_dated_rows(fixed_versions)
        .groupBy(ID)
        .agg(F.min("date").alias("fixed_on"))
    )
    closed_on = F.when(
        F.col("fixed_on").isNotNull(), F.greatest("opened_on", "fixed_on")
    )
    daily = (
        first_seen.join(first_fixes, ID, "left")
        .select(
            F.posexplode(F.array("opened_on", closed_on)).alias("closes", "report_date")
        )
        .groupBy("report_date")
        .agg(
            F.sum(1 - F.col("closes")).alias("opened"), F.sum("closes").alias("closed")
        )
    )
    backlog = F.sum(F.col("opened") - F.col("closed")).over(
        Window.orderBy("report_date")
    )
    return fill_calendar(daily, "report_date").withColumn("backlog", backlog)
