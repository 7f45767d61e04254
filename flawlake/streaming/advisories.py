"""Streaming jobs over typed advisory records. Late records are never dropped."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from flawlake.frames import max_row_per_key, skew_join
from flawlake.functions.records import distinct_fixes, distinct_packages, has_fix
from flawlake.operators import activity
from flawlake.operators.current import with_modified_at
from flawlake.operators.revisions import filter_records_with_id
from flawlake.schema import FIX_KEY, FIX_SCHEMA, ID, LOAD_ORDER, PACKAGE_KEY
from flawlake.sources.lake import Lake
from flawlake.sources.scratch import materialize
from flawlake.sources.tables import Table
from flawlake.streaming.repeats import deduplicate_stream
from flawlake.streaming.runner import Batch, StreamConfig
from flawlake.streaming.upserts import UpsertTable

BURST_GAP = timedelta(minutes=30)


def current_advisories_table(lake: Lake) -> UpsertTable:
    """Return the table of each advisory's most recently modified record and total record count."""
    columns = (
        f"{ID} string, record_id bigint, summary string, modified_at timestamp_ntz, "
        "is_withdrawn boolean, records_seen bigint"
    )
    return UpsertTable(lake, "current_advisories", columns, [ID])


def track_current(
    lake: Lake, advisories: DataFrame, run: StreamConfig
) -> StreamingQuery:
    """Upsert the latest record for each advisory into the ``current_advisories`` table.

    The totals are kept in Spark's checkpointed state and each micro-batch contains only changed rows,
    so replaying a batch after a failure does not double-count.
    """
    latest_df = max_row_per_key(
        with_modified_at(filter_records_with_id(advisories)),
        [ID],
        ["modified_at", "record_id"],
        [
            "record_id",
            "summary",
            "modified_at",
            F.col("withdrawn").isNotNull().alias("is_withdrawn"),
        ],
        records_seen=F.count("*"),
    )
    return run.start(latest_df, current_advisories_table(lake).upsert, "update")


def hourly_changes_table(lake: Lake) -> UpsertTable:
    """Return the table of record counts (total, with a fix and withdrawn) per source and modification hour."""
    columns = "source string, hour_start timestamp_ntz, records bigint, with_fix bigint, withdrawn_records bigint"
    return UpsertTable(lake, "hourly_changes", columns, ["source", "hour_start"])


def count_hourly_changes(
    lake: Lake, advisories: DataFrame, run: StreamConfig
) -> StreamingQuery:
    """Maintain the ``hourly_changes`` table. Late records update their window; state is one row per source and hour."""
    counts_df = (
        with_modified_at(
            advisories.select(
                "source", "modified", "withdrawn", has_fix().alias("has_fix")
            )
        )
        .groupBy("source", F.window("modified_at", "1 hour"))
        .agg(
            F.count("*").alias("records"),
            F.count_if("has_fix").alias("with_fix"),
            F.count("withdrawn").alias("withdrawn_records"),
        )
        .withColumn("hour_start", F.col("window.start"))
        .drop("window")
    )
    return run.start(counts_df, hourly_changes_table(lake).upsert, "update")


def update_bursts_table(lake: Lake) -> UpsertTable:
    """Return the table of bursts: per-package sessions of updates, separated by an inactivity gap."""
    columns = "ecosystem string, package_name string, first_at timestamp_ntz, last_at timestamp_ntz, updates bigint"
    return UpsertTable(lake, "update_bursts", columns, PACKAGE_KEY)


def track_bursts(
    lake: Lake, advisories: DataFrame, run: StreamConfig, gap: timedelta = BURST_GAP
) -> StreamingQuery:
    """Sessionize package updates and upsert them into the ``update_bursts`` table.

    A late record can merge two bursts, which Spark's session windows cannot report. Each micro-batch
    therefore emits all bursts held in state for its packages, replacing the stored ones.
    """
    packages_df = advisories.select("modified", distinct_packages().alias("packages"))
    updates_df = with_modified_at(packages_df).select(
        "modified_at", F.inline("packages")
    )
    return run.start(
        activity.sessionize_updates(updates_df, gap),
        update_bursts_table(lake).upsert,
        "update",
    )


def fix_transitions(lake: Lake) -> Table:
    """Return the table of records in which an advisory gained its first fix or lost its last."""
    columns = f"record_id bigint, {ID} string, load_date date, previous_record_id bigint, transition string"
    return lake.table("fix_transitions", columns)


def emit_fix_transitions(
    lake: Lake, advisories: DataFrame, run: StreamConfig
) -> StreamingQuery:
    """Append to the ``fix_transitions`` table. Batches must arrive in ``record_id`` order; rows within a batch need not."""
    records_df = filter_records_with_id(advisories).select(
        ID, *LOAD_ORDER, has_fix().alias("has_fix")
    )

    def write_batch(batch_df: DataFrame, batch: Batch) -> None:
        fix_transitions(lake).append(
            activity.fix_transitions(batch_df), once_as=batch.name
        )

    return run.start(activity.with_latest_records(records_df), write_batch, "update")


def inventory_alerts_table(lake: Lake) -> Table:
    """Return the table of fixes for installed packages, with the number of services using each package."""
    return lake.table(
        "inventory_alerts", f"{FIX_SCHEMA}, services bigint", sort_by=[ID]
    )


def raise_alerts(
    lake: Lake, advisories: DataFrame, run: StreamConfig, inventory: DataFrame
) -> StreamingQuery:
    """Append to the ``inventory_alerts`` table once per fix. The inventory is snapshotted when the job starts."""
    service_count = F.count_distinct("service_id").alias("services")
    installed_df = materialize(
        inventory.dropna(subset=list(PACKAGE_KEY))
        .groupBy(*PACKAGE_KEY)
        .agg(service_count),
        "installed",
    )
    active_df = filter_records_with_id(advisories).filter(F.col("withdrawn").isNull())
    fixes_df = active_df.select("record_id", ID, F.inline(distinct_fixes())).dropna()

    def write_batch(new_fixes_df: DataFrame, batch: Batch) -> None:
        inventory_alerts_table(lake).append(
            skew_join(new_fixes_df, installed_df, PACKAGE_KEY), once_as=batch.name
        )

    return run.start(
        deduplicate_stream(fixes_df, FIX_KEY, origin=["record_id"]).drop("record_id"),
        write_batch,
    )
