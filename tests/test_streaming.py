"""Tests for streaming recovery from mid-batch failures and for late-arriving data. All documents are synthetic."""

from __future__ import annotations

import os
from datetime import date, datetime
from functools import partial
from itertools import pairwise
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql.streaming import StreamingQuery

from flawlake.operators import activity
from flawlake.schema import ID
from flawlake.session import scoped_settings
from flawlake.sources.datasets import DATASET_SCHEMAS
from flawlake.sources.journal import Journal
from flawlake.sources.lake import Lake
from flawlake.sources.tables import Table
from flawlake.streaming import advisories, documents
from flawlake.streaming.landing import read_landing, read_raw_zone
from flawlake.streaming.replay import StreamingJob
from flawlake.streaming.runner import Batch, StreamConfig
from flawlake.streaming.upserts import UpsertTable
from tests.awkward import RUN_DAY_TIMESTAMP, make_document
from tests.rows import (
    Record,
    assert_rows_equal,
    list_data_files,
    create_df,
    get_physical_plan,
    write_files,
    write_rows,
)
from tests.stops import match_table, stopped_after, stopped_at


def deliver(
    lake: Lake, job: StreamingJob, dataset: str, *rows: Record
) -> StreamingQuery:
    """Write any rows to the landing directory and run the job until all available input is processed."""
    landing_dir = Path(lake.root) / "landing"
    if rows:
        write_rows(
            landing_dir / f"{len(list(landing_dir.glob('*')))}.parquet", dataset, rows
        )
    stream_df = read_landing(lake.spark, str(landing_dir), DATASET_SCHEMAS[dataset])
    query = job(lake, stream_df, StreamConfig(f"{lake.root}/checkpoint"))
    query.awaitTermination()
    return query


def get_state_operators(query: StreamingQuery) -> set[str]:
    return {operator.operatorName for operator in query.lastProgress.stateOperators}


def record(
    record_id: int, time: str = "10:00", fixed: str | None = None, day: int = 28
) -> Record:
    affected_entry = {
        "package": {"name": "pkg", "ecosystem": "Go"},
        "ranges": [{"events": [{"fixed": fixed}]}],
    }
    load_metadata = {
        "record_id": record_id,
        "source": "Go",
        "load_date": date(2025, 2, day),
    }
    return {
        **load_metadata,
        "id": "ADV-1",
        "modified": f"2025-02-28T{time}:00Z",
        "affected": [affected_entry],
    }


def make_file_record(name: str, text: str) -> Record:
    return {
        "path": f"raw/Go/2025/02/28/{name}.json",
        "landed_at": datetime(2025, 3, 1),
        "value": text,
    }


def make_timestamp(time: str) -> datetime:
    return datetime.fromisoformat(f"2025-02-28T{time}")


def test_publish_is_exactly_once_after_failure_between_table_writes(lake):
    ingest = partial(deliver, lake, documents.publish_documents, "raw_files")
    with stopped_at(Table, "append", match_table("fixed_versions")):
        ingest(
            make_file_record("a", make_document(id="a")),
            make_file_record("broken", "{"),
        )
    ingest(make_file_record("b", make_document(id="b")))
    for published_df in lake.read_published().values():
        assert_rows_equal(published_df.select("vulnerability_id"), [("a",), ("b",)])
    assert_rows_equal(
        lake.quarantine.read().select("status", "value"), [("corrupt", "{")]
    )


def test_revisions_are_deduplicated_keeping_first_payload(lake):
    ingest = partial(deliver, lake, documents.emit_new_revisions, "raw_files")
    with stopped_at(Journal, "mark_applied"):
        ingest(*[make_file_record(f"copy-{i}", make_document()) for i in range(50)])
    ingest(
        make_file_record("edited", make_document(summary="changed without a new time"))
    )
    assert_rows_equal(
        documents.revision_feed_table(lake).read(),
        [("ADV-1", RUN_DAY_TIMESTAMP, make_document())],
    )


def test_replayed_batch_is_counted_once_and_stale_revision_does_not_overwrite_current(
    lake,
):
    ingest = partial(deliver, lake, advisories.track_current, "advisories")
    with stopped_after(UpsertTable, "upsert"):
        ingest(record(1, "12:00"))
    ingest(record(2, "09:00"))
    assert_rows_equal(
        advisories.current_advisories_table(lake).read(),
        [("ADV-1", 1, None, make_timestamp("12:00"), False, 2)],
    )


def test_late_update_merges_two_bursts_even_when_batch_is_replayed(lake):
    ingest = partial(deliver, lake, advisories.track_bursts, "advisories")
    ingest(record(1, "10:00"), record(2, "11:00"))
    assert advisories.update_bursts_table(lake).read().count() == 2
    with stopped_after(UpsertTable, "upsert"):
        ingest(record(3, "10:30"))
    ingest()
    assert_rows_equal(
        advisories.update_bursts_table(lake).read(),
        [("Go", "pkg", make_timestamp("10:00"), make_timestamp("11:00"), 3)],
    )


def test_sessionize_passes_only_grouping_key_and_one_column_to_stateful_operator(
    lake, tmp_path
):
    schema = "ecosystem string, package_name string, modified_at timestamp_ntz"
    bursts_df = activity.sessionize_updates(
        read_landing(lake.spark, str(tmp_path), schema), advisories.BURST_GAP
    )
    assert "FlatMapGroupsInPandasWithState\nInput [3]" in get_physical_plan(bursts_df)


def test_bursts_count_duplicates_skip_invalid_records_and_preserve_microsecond_precision(
    lake,
):
    ingest = partial(deliver, lake, advisories.track_bursts, "advisories")
    isolated_timestamps = [
        "1969-12-31T23:59:59.999999",
        "2025-02-28T11:00:00.000001",
        "9999-01-01T00:00:00.000001",
    ]
    invalid_overrides = [
        {"modified": None},
        {"modified": ""},
        {"affected": None},
        {"affected": [{"package": {"name": "pkg"}}]},
    ]
    empty_key_override = {
        "affected": [None, {"package": {"name": "", "ecosystem": ""}}]
    }
    with scoped_settings(
        lake.spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "2"}
    ):
        ingest(
            record(1),
            record(1),
            record(2) | empty_key_override,
            *[record(3) | {"modified": f"{ts}Z"} for ts in isolated_timestamps],
        )
        ingest(*[record(4) | fields for fields in invalid_overrides])
        ingest(record(5, "10:30") | {"id": None})
    single_update_bursts = [
        ("Go", "pkg", ts, ts, 1)
        for ts in map(datetime.fromisoformat, isolated_timestamps)
    ]
    expected = [
        ("Go", "pkg", make_timestamp("10:00"), make_timestamp("10:30"), 3),
        ("", "", make_timestamp("10:00"), make_timestamp("10:00"), 1),
        *single_update_bursts,
    ]
    assert_rows_equal(advisories.update_bursts_table(lake).read(), expected)


def test_transitions_are_recovered_after_failure_following_state_update(lake):
    ingest = partial(deliver, lake, advisories.emit_fix_transitions, "advisories")
    ingest(record(1))
    with stopped_at(Table, "append", match_table("fix_transitions")):
        ingest(record(2, fixed="1.0.0", day=27), record(3, fixed="1.0.0"))
    ingest()
    assert_rows_equal(
        advisories.fix_transitions(lake).read(),
        [(3, "ADV-1", date(2025, 2, 28), 1, "fix_added")],
    )


def test_hot_key_is_reduced_to_run_boundaries_before_stateful_operator(lake):
    records = [
        record(record_id, fixed="1.0.0" if 1000 <= record_id < 2000 else None)
        for record_id in range(3000)
    ]
    projected_columns = {
        ID: ["ADV-1"] * 3000,
        "record_id": range(3000),
        "day": [0] * 3000,
        "has_fix": [0] * 1000 + [1] * 2000,
    }
    assert (
        sum(
            map(
                len, activity._keep_run_boundaries([pa.record_batch(projected_columns)])
            )
        )
        == 4
    )
    deliver(lake, advisories.emit_fix_transitions, "advisories", *reversed(records))
    transitions_df = (
        advisories.fix_transitions(lake)
        .read()
        .select("record_id", "previous_record_id", "transition")
    )
    assert_rows_equal(
        transitions_df, [(1000, 999, "fix_added"), (2000, 1999, "fix_removed")]
    )
    assert {path.name for path in Path(lake.root).iterdir()} == {
        "landing",
        "checkpoint",
        "fix_transitions",
    }


def test_aggregation_state_per_advisory_stays_bounded_as_history_grows(lake):
    for start_id in (0, 100, 200):
        alternating_records = [
            record(record_id, fixed="1.0.0" if record_id % 2 else None)
            for record_id in range(start_id, start_id + 100)
        ]
        query = deliver(
            lake, advisories.emit_fix_transitions, "advisories", *alternating_records
        )
    assert get_state_operators(query) == {"stateStoreSave"}
    state_reader = lake.spark.read.format("statestore")
    earlier_state, later_state = (
        state_reader.load(f"{lake.root}/checkpoint", batchId=batch_id).first().value[0]
        for batch_id in (1, 2)
    )
    assert len(later_state) == len(earlier_state)
    transitions_df = (
        advisories.fix_transitions(lake)
        .read()
        .select("previous_record_id", "record_id")
    )
    assert_rows_equal(transitions_df, pairwise(range(300)))


def test_duplicate_stale_and_null_id_records_emit_no_transitions(lake):
    ingest = partial(deliver, lake, advisories.emit_fix_transitions, "advisories")
    history = [record(1, day=26), record(2, fixed="1.0.0", day=27)]
    ingest(*history, *history)
    ingest(record(3) | {"id": None}, record(4, fixed="1.0.0") | {"id": None})
    ingest(*history)
    ingest(record(5, day=25), record(6, fixed="1.0.0", day=26), record(7) | {"id": ""})
    ingest(
        record(8) | {"affected": None},
        record(9, fixed="") | {"id": ""},
        record(10, fixed="1.0.0", day=27),
    )
    transitions_df = advisories.fix_transitions(lake).read().drop("load_date")
    assert_rows_equal(
        transitions_df,
        [
            (2, "ADV-1", 1, "fix_added"),
            (8, "ADV-1", 2, "fix_removed"),
            (9, "", 7, "fix_added"),
        ],
    )


@pytest.mark.parametrize("step", ["mark_ready", "mark_applied"])
def test_alerts_are_emitted_exactly_once(lake, step):
    inventory_df = create_df(
        lake.spark,
        "package_inventory",
        [(1, "Go", "pkg", "0.1.0"), (2, "Go", "pkg", None)],
    )
    ingest = partial(
        deliver,
        lake,
        partial(advisories.raise_alerts, inventory=inventory_df),
        "advisories",
    )
    with stopped_at(Journal, step):
        ingest(record(1, fixed="1.0.0"))
    ingest(record(2, fixed="1.0.0"), record(3, fixed="2.0.0"))
    alerts_df = advisories.inventory_alerts_table(lake).read()
    assert_rows_equal(
        alerts_df,
        [("ADV-1", "Go", "pkg", version, 2) for version in ("1.0.0", "2.0.0")],
    )


def test_feed_health_counts_raw_files_regardless_of_age(lake, tmp_path):
    for name, text, landed_at in (
        ("new", make_document(), "2025-03-01T00:20Z"),
        ("old", "{", "2024-01-01T00:20Z"),
    ):
        root = write_files(tmp_path / "zone", {f"Go/2025/02/28/{name}.json": text})
        os.utime(
            f"{root}/Go/2025/02/28/{name}.json",
            (0, datetime.fromisoformat(landed_at).timestamp()),
        )
        config = StreamConfig(f"{lake.root}/checkpoint")
        documents.watch_feed_health(
            lake, read_raw_zone(lake.spark, root), config
        ).awaitTermination()
    hourly_windows_df = (
        documents.feed_health_table(lake).read().where("minute(window_start) = 0")
    )
    assert_rows_equal(
        hourly_windows_df,
        [("Go", datetime(2025, 3, 1), 1, 0, 0), ("Go", datetime(2024, 1, 1), 1, 1, 0)],
    )


def test_upsert_keeps_latest_value_per_key_and_rejects_different_checkpoint(lake):
    schema, expected = "key string, value int", {}
    table = UpsertTable(lake, "upserts", schema, ["key"])
    for batch_id, changes in enumerate(
        [{"a": 1, None: 1}, {}, {"a": 2, "b": 2}, {None: 3}, {"b": 4}]
    ):
        for _ in range(2):
            table.upsert(
                create_df(lake.spark, schema, changes.items()), Batch("first", batch_id)
            )
        expected |= changes
        assert_rows_equal(table.read(), expected.items())
    assert {file.parent.name for file in list_data_files(f"{lake.root}/upserts")} == {
        f"batch={n}" for n in (0, 2, 3, 4)
    }
    with pytest.raises(ValueError, match="another checkpoint"):
        table.upsert(create_df(lake.spark, schema, []), Batch("second", 0))


def test_upsert_preserves_data_files_from_earlier_batches(lake):
    schema = "key string, value int"
    table = UpsertTable(lake, "upserts", schema, ["key"])
    previous_files = set()
    for batch_id in (9, 15, 16, 256):
        table.upsert(
            create_df(lake.spark, schema, [("a", batch_id)]), Batch("first", batch_id)
        )
        assert previous_files < list_data_files(f"{lake.root}/upserts")
        previous_files = list_data_files(f"{lake.root}/upserts")
    assert_rows_equal(table.read(), [("a", 256)])
