"""Sessionization and change detection on update streams, with per-package or per-advisory state in Spark's state store.

A stateful function processes all rows for a key in one task. To mitigate skew, each micro-batch is first
pre-aggregated in parallel, which reduces even a hot key with a third of the records to a few rows.
"""

from __future__ import annotations

import sys
from collections.abc import Iterable, Iterator
from datetime import timedelta
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.internal import InternalFunction
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from flawlake.functions.dates import epoch_micros, from_epoch_micros
from flawlake.schema import ID, PACKAGE_KEY

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# In executor code, timestamps are microseconds and dates are days since the Unix epoch.
_SPAN_COLUMNS = ["first_at", "last_at", "updates"]
_SPAN_SCHEMA = "ecosystem string, package_name string, first_at bigint, last_at bigint, updates bigint"
_BURST_COLUMNS = pd.Index([*PACKAGE_KEY, *_SPAN_COLUMNS])
_RECORD_COLUMNS = ["record_id", "day", "has_fix"]
_RECENCY_ORDER = ["day", "record_id", "has_fix"]


def sessionize_updates(updates: DataFrame, gap: timedelta) -> DataFrame:
    """Emit all sessions ``(first_at, last_at, updates)`` of each package with a ``modified_at`` in the micro-batch.

    A session ends after more than ``gap`` of inactivity. A late update can merge two sessions, so the state keeps
    all of a package's sessions: at most one per ``gap``, regardless of volume. The stream must run in update mode.
    """
    gap_micros = gap // timedelta(microseconds=1)
    events = updates.select(
        *PACKAGE_KEY, epoch_micros(F.col("modified_at")).alias("time")
    )
    sessions = (
        events.mapInArrow(
            partial(_aggregate_time_slots, pause=gap_micros), _SPAN_SCHEMA
        )
        # Pack into one array: Spark converts each column to pandas once per package, and also checks and casts numeric ones.
        .select(*PACKAGE_KEY, F.array(*_SPAN_COLUMNS).alias("span"))
        .groupBy(*PACKAGE_KEY)
        .applyInPandasWithState(
            partial(_merge_spans, pause=gap_micros),
            _SPAN_SCHEMA,
            "bursts array<array<bigint>>",
            "update",
            GroupStateTimeout.NoTimeout,
        )
    )
    return sessions.withColumns(
        {name: from_epoch_micros(F.col(name)) for name in _SPAN_COLUMNS[:2]}
    )


def with_latest_records(records: DataFrame) -> DataFrame:
    """Emit each micro-batch's candidate transitions, plus the two latest records in state for each of its advisories.

    Records from state are ranked by ``place``, 0 being the latest. A batch adds only its latest record per advisory
    to the state, so one of the two is the latest from all earlier batches. The stream must run in update mode.
    """
    projected = records.select(
        ID,
        "record_id",
        F.unix_date("load_date").alias("day"),
        F.col("has_fix").cast("int"),
    )
    run_boundaries = (
        projected.repartitionByRange(ID, "record_id")
        .mapInArrow(_keep_run_boundaries, projected.schema)
        .repartition(ID)
    )
    state_records = (
        run_boundaries.mapInArrow(_keep_latest_per_advisory, projected.schema)
        .groupBy(ID)
        .agg(
            InternalFunction.collect_top_k(
                F.struct(*_RECENCY_ORDER), 2, reverse=False
            ).alias("latest")
        )
        .where(F.size("latest") > 1)
        .select(ID, F.posexplode("latest").alias("place", "record"))
    )
    return run_boundaries.unionByName(
        state_records.select(ID, "record.*", "place"), allowMissingColumns=True
    )


def fix_transitions(records: DataFrame) -> DataFrame:
    """Return records whose ``has_fix`` differs from the advisory's previous record by ``record_id``.

    ``records`` is one micro-batch from ``with_latest_records``. A record is skipped as stale if an earlier
    one has a later ``load_date``. Batches must arrive in ``record_id`` order.
    """
    changes = _with_previous_fix_state(records).where(
        F.col("place").isNull() & (F.col("has_fix") != F.col("had_fix"))
    )
    load_date = F.date_from_unix_date("day").alias("load_date")
    transition = (
        F.when(F.col("has_fix") == 1, "fix_added")
        .otherwise("fix_removed")
        .alias("transition")
    )
    return changes.select("record_id", ID, load_date, "previous_record_id", transition)


def _aggregate_time_slots(
    batches: Iterable[pa.RecordBatch], pause: int
) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate updates into one span per package and ``pause``-wide time bucket, as they always share a session."""
    for batch in batches:
        bucketed = pa.table(batch).append_column(
            "slot", [batch["time"].to_numpy() // pause]
        )
        spans = bucketed.group_by([*PACKAGE_KEY, "slot"]).aggregate(
            [("time", agg_func) for agg_func in ("min", "max", "count")]
        )
        yield from spans.drop_columns("slot").rename_columns(
            [*PACKAGE_KEY, *_SPAN_COLUMNS]
        ).to_batches()


def _merge_spans(
    package: tuple, parts: Iterable[pd.DataFrame], state: GroupState, pause: int
) -> Iterator[pd.DataFrame]:
    sessions = np.array(state.get[0] if state.exists else [[], [], []], np.int64)
    for pdf in parts:
        spans = np.hstack([sessions, np.transpose(pdf["span"].tolist())])
        first_at, last_at, update_counts = spans[:, np.argsort(spans[0])]
        starts = np.flatnonzero(
            np.append(True, first_at[1:] - np.maximum.accumulate(last_at)[:-1] > pause)
        )
        sessions = np.array(
            [
                first_at[starts],
                np.maximum.reduceat(last_at, starts),
                np.add.reduceat(update_counts, starts),
            ]
        )
    key_columns = [[value] * sessions.shape[1] for value in package]
    session_columns = sessions.tolist()
    state.update((session_columns,))
    # A single object array and a prebuilt column index let pandas skip type inference.
    yield pd.DataFrame(
        np.array([*key_columns, *session_columns], object).T,
        columns=_BURST_COLUMNS,
        dtype=object,
    )


def _keep_run_boundaries(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Drop a range partition's stale records, then keep the first and last of each run with the same day and fix state."""
    if not (buffered_batches := list(batches)):
        return
    records = pa.Table.from_batches(buffered_batches).sort_by(
        [(ID, "ascending"), ("record_id", "ascending")]
    )
    advisory_index = (
        pc.dictionary_encode(records[ID])
        .combine_chunks()
        .indices.to_numpy()
        .astype(np.int64)
    )
    # Pack (advisory, day) into one sortable integer so that a single running maximum works across all advisories.
    packed_key = (advisory_index << 32) + records["day"].to_numpy()
    is_fresh = packed_key == np.maximum.accumulate(packed_key)
    has_changed = (
        np.diff((2 * packed_key + records["has_fix"].to_numpy())[is_fresh]) != 0
    )
    yield from records.filter(is_fresh).filter(
        np.append(True, has_changed) | np.append(has_changed, True)
    ).to_batches()


def _keep_latest_per_advisory(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield the latest record per advisory in a partition, deduplicating each Arrow batch as it arrives."""

    def select_latest(records: pa.Table) -> pa.Table:
        ordered = records.sort_by([(name, "descending") for name in _RECENCY_ORDER])
        return ordered.take(pc.index_in(pc.unique(ordered[ID]), ordered[ID]))

    if latest_per_batch := [select_latest(pa.table(batch)) for batch in batches]:
        yield from select_latest(pa.concat_tables(latest_per_batch)).to_batches()


def _with_previous_fix_state(records: DataFrame) -> DataFrame:
    """Drop stale records and state rows added by this batch, then add ``previous_record_id`` and ``had_fix``.

    Records from state are ordered before those of the current batch.
    """
    advisory_window = Window.partitionBy(ID).orderBy(
        F.desc_nulls_last("place"), *_RECORD_COLUMNS
    )
    full_window, running_window = (
        advisory_window.rowsBetween(Window.unboundedPreceding, end)
        for end in (Window.unboundedFollowing, 0)
    )
    record = F.struct(*_RECENCY_ORDER)
    latest_in_batch = F.max(F.when(F.col("place").isNull(), record)).over(full_window)
    return (
        records.withColumn(
            "just_added", F.col("place").eqNullSafe(0) & (record == latest_in_batch)
        )
        .where(~F.col("just_added"))
        .withColumn("is_stale", F.col("day") < F.max("day").over(running_window))
        .where(~F.col("is_stale"))
        .withColumn("previous_record_id", F.lag("record_id").over(advisory_window))
        .withColumn("had_fix", F.lag("has_fix").over(advisory_window))
    )
