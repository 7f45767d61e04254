"""Compute incremental changes to the tables that hold only the current state of each advisory."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flawlake.frames import (
    max_row_per_key,
    skew_join,
    union_all,
    with_column_evaluated_once,
)
from flawlake.functions.dates import parse_utc_timestamp
from flawlake.functions.records import distinct_fixes
from flawlake.operators.revisions import filter_records_with_id, get_latest_records
from flawlake.schema import DAY_KEY, FIX_KEY, ID


def with_modified_at(df: DataFrame) -> DataFrame:
    """Parse ``modified`` into the UTC timestamp ``modified_at``, dropping rows without a valid timestamp."""
    return with_column_evaluated_once(
        df, "modified_at", parse_utc_timestamp(F.col("modified"))
    ).filter(F.col("modified_at").isNotNull())


def get_initial_revisions(vulnerabilities: DataFrame) -> DataFrame:
    """Return each advisory's most recently modified stored row, marked ``unchanged`` with a null ``record_id``."""
    valid_rows = with_modified_at(vulnerabilities.filter(F.col(ID).isNotNull()))
    latest_rows = max_row_per_key(
        valid_rows, [ID], ["modified_at", "summary"], ["summary", "modified_at"]
    )
    return latest_rows.withColumns(
        {"record_id": F.lit(None).cast("bigint"), "outcome": F.lit("unchanged")}
    )


def get_revisions_to_upsert(target: DataFrame, advisories: DataFrame) -> DataFrame:
    """Return the rows to insert or update in the target, as if records were merged one by one in load order.

    Only a strictly later timestamp triggers an update, so ties on ``modified_at`` go to the first record loaded.
    """
    precedence = ["modified_at", -F.unix_date("load_date"), F.bitwise_not("record_id")]
    incoming = max_row_per_key(
        with_modified_at(filter_records_with_id(advisories)),
        [ID],
        precedence,
        ["summary", "modified_at", "record_id"],
    )
    existing = target.select(ID, F.col("modified_at").alias("held_since"), "outcome")
    outcome = F.when(F.col("outcome") != "inserted", "updated").otherwise("inserted")
    return (
        incoming.join(existing, ID, "left")
        .filter(
            F.col("held_since").isNull() | (F.col("modified_at") > F.col("held_since"))
        )
        .select(*incoming.columns, outcome.alias("outcome"))
    )


def unusable_records(advisories: DataFrame) -> DataFrame:
    """Return the records that lack an ID or a valid ``modified`` timestamp, with the rejection ``reason``."""
    reason = F.when(F.col("id").isNull(), "no_id").when(
        parse_utc_timestamp(F.col("modified")).isNull(), "no_instant"
    )
    return advisories.select(
        "record_id", "id", "modified", reason.alias("reason")
    ).dropna(subset=["reason"])


def get_initial_fixes(fixed_versions: DataFrame) -> DataFrame:
    """Return the distinct fixes from each advisory's latest date partition."""
    fixes = (
        fixed_versions.filter(F.col(ID).isNotNull())
        .groupBy(*FIX_KEY)
        .agg(F.max(F.struct(*DAY_KEY)).alias("last_day"))
    )
    latest_days = fixes.groupBy(ID).agg(F.max("last_day").alias("last_day"))
    return skew_join(fixes, latest_days, [ID, "last_day"], "left_semi").select(*FIX_KEY)


def compute_fix_changes(target: DataFrame, advisories: DataFrame) -> DataFrame:
    """Classify each fix in the target or the latest records as ``kept``, ``inserted`` or ``deleted``.

    An advisory's latest record replaces all of its fixes; advisories with no incoming record are unchanged.
    """
    incoming = get_latest_records(advisories, distinct_fixes().alias("fixes")).select(
        ID, F.inline("fixes")
    )
    revised_ids = (
        filter_records_with_id(advisories)
        .select(ID, F.lit(True).alias("revised"))
        .distinct()
    )
    existing = skew_join(target.select(*FIX_KEY), revised_ids, [ID], "left")
    flags = ("held", "offered", "revised")
    fixes = (
        union_all(
            [
                existing.withColumn("held", F.lit(True)),
                incoming.withColumn("offered", F.lit(True)),
            ]
        )
        .groupBy(*FIX_KEY)
        .agg(*[(F.count(flag) > 0).alias(flag) for flag in flags])
    )
    change = (
        F.when(~F.col("held"), "inserted")
        .when(F.col("revised") & ~F.col("offered"), "deleted")
        .otherwise("kept")
    )
    return fixes.select(*FIX_KEY, change.alias("change"))
