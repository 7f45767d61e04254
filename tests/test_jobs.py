"""Tests for the tables that batch jobs write, including after reruns and interruptions. All documents are synthetic."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from datetime import date, datetime
from zipfile import ZIP_STORED

from pyspark.sql import DataFrame

from flawlake.jobs import derived, maintenance, publish
from flawlake.run_date import RunDate
from flawlake.schema import DAY_KEY
from flawlake.session import scoped_settings
from flawlake.sources.datasets import read_dataset
from flawlake.sources.folders import locate
from flawlake.sources.keyed_tables import ROWS_PER_BUCKET_SETTING
from flawlake.sources.lake import Lake
from flawlake.sources.tables import Table
from tests.awkward import make_archive, make_document
from tests.rows import assert_rows_equal, list_data_files, create_df
from tests.stops import match_table, stopped_at

TODAY = RunDate.of(2025, 2, 28)
YESTERDAY = RunDate.of(2025, 2, 27)
RAW_DOCUMENTS = {
    "Go/2025/02/27/old.json": make_document(id="old", modified="2025-02-27T01:00:00Z"),
    "Go/2025/02/28/old.json": make_document(id="old", modified="2025-02-27T01:00:00Z"),
    "Go/2025/02/28/late.json": make_document(
        id="late", modified="2025-02-27T23:00:00Z"
    ),
    "Go/2025/02/28/sound.json": make_document(id="sound"),
    "Hex/2025/02/28/nameless.json": make_document(id="nameless", without="aliases"),
    "Hex/2025/02/28/cut.json": make_document()[:20],
}


def create_raw_files_df(lake: Lake, contents: Mapping[str, str]) -> DataFrame:
    return locate(
        create_df(
            lake.spark,
            "path string, value string",
            ((f"raw/{p}", t) for p, t in contents.items()),
        ),
        "raw",
    )


def assert_published(lake: Lake, *expected: tuple[str, str]) -> None:
    """Assert that both published tables hold exactly these (id, day) pairs. Every test document has one fix."""
    for df in lake.read_published().values():
        assert_rows_equal(df.select("vulnerability_id", "day"), expected)


def test_validation_and_publish_handle_deep_nesting_and_long_numbers(lake):
    contents = {}
    for name, value in {"deep": "[" * 5000 + "]" * 5000, "long": "1" * 5000}.items():
        for missing_key in ("", "aliases"):
            members = make_document(id=name, aliases=None, without=missing_key)[1:]
            contents[f"Go/2025/02/28/{name}{missing_key}.json"] = (
                f'{{"extra": {value}, {members}'
            )
    publish.backfill(lake, create_raw_files_df(lake, contents))
    assert_published(lake, ("deep", "28"), ("long", "28"))
    assert_rows_equal(
        lake.quarantine.read().select("reason"), [("Missing keys: aliases",)] * 2
    )


def test_daily_run_logs_corrupt_archives_and_can_be_retried(lake, caplog):
    contents = {
        "raw/Go/2025/02/28/all.zip": make_archive(
            [("a.json", make_document(id="a")), ("b.json", make_document(without="id"))]
        ),
        "raw/Hex/2025/02/28/all.zip": b"<html>",
    }
    archives_df = locate(
        create_df(lake.spark, "path string, content binary", contents.items()), "raw"
    )
    now = datetime.fromisoformat("2025-02-28T20:00-05:00")
    with stopped_at(Table, "replace", match_table("quarantine")):
        publish.run_daily(lake, archives_df, now=now)
    assert not lake.vulnerabilities.exists()
    with caplog.at_level(logging.INFO, "flawlake"):
        assert publish.run_daily(lake, archives_df, now=now) == 1
    assert_published(lake, ("a", "28"))
    assert [
        table.read().count() for table in (lake.raw, lake.validated, lake.quarantine)
    ] == [2, 1, 1]
    statuses = {"Go": "ok", "Hex": "corrupt", "GIT": "absent", "Bitnami": "absent"}
    assert_rows_equal(
        lake.archive_log.read().select("source", "status"), statuses.items()
    )
    assert (
        "Hex 2025-02-28: skipped 1 corrupt" in caplog.text
        and "Loaded 1 records" in caplog.text
    )


def test_retry_after_partial_publish_creates_no_duplicates(lake):
    documents_df = create_raw_files_df(lake, RAW_DOCUMENTS).filter("file = 'old.json'")
    publish.publish_day(lake, documents_df, YESTERDAY)
    untouched_files = list_data_files(lake.vulnerabilities.path)
    with stopped_at(Table, "replace", match_table("fixed_versions")):
        publish.publish_day(lake, documents_df, TODAY, replace=True)
    publish.publish_day(lake, documents_df, TODAY, replace=True)
    assert_published(lake, ("old", "27"), ("old", "28"))
    assert untouched_files < list_data_files(lake.vulnerabilities.path)


def test_backfill_release_and_recovery_publish_each_document_once(lake):
    documents_df = create_raw_files_df(lake, RAW_DOCUMENTS)
    relaxed_keys = ["id", "affected", "modified"]
    assert publish.backfill(lake, documents_df) == 2
    assert_published(lake, ("old", "27"), ("sound", "28"))

    for method, table in (("append", "fixed_versions"), ("rewrite", "quarantine")):
        with stopped_at(Table, method, match_table(table)):
            publish.release_quarantine(lake, relaxed_keys)
    publish.release_quarantine(lake, relaxed_keys)
    assert_rows_equal(lake.quarantine.read().select("file"), [("cut.json",)])
    for _ in range(2):
        publish.publish_missed_revisions(lake, documents_df)
    expected = [("old", "27"), ("sound", "28"), ("nameless", "28"), ("late", "28")]
    assert_published(lake, *expected)

    publish.backfill(lake, documents_df)
    assert_published(lake, *expected)


def test_remove_duplicate_loads_is_resumable_and_idempotent(lake):
    documents_df = create_raw_files_df(lake, RAW_DOCUMENTS).filter("source = 'Go'")
    publish.publish_day(lake, documents_df, YESTERDAY)
    untouched_files = list_data_files(lake.fixed_versions.path)
    for _ in range(2):
        publish.publish_day(lake, documents_df, TODAY)
    with stopped_at(Table, "rewrite", match_table("fixed_versions")):
        maintenance.remove_duplicate_loads(lake, "first")
    maintenance.remove_duplicate_loads(lake, "first")
    files_after_dedup = list_data_files(lake.fixed_versions.path)
    assert (
        maintenance.remove_duplicate_loads(lake, "second").filter("loads > 1").isEmpty()
    )
    assert_published(
        lake, ("old", "27"), ("old", "28"), ("late", "28"), ("sound", "28")
    )
    assert (
        untouched_files < files_after_dedup == list_data_files(lake.fixed_versions.path)
    )


def test_purge_rewrites_only_affected_partitions(lake):
    existing = [
        ("gone", "01"),
        ("gone", "02"),
        ("kept", "02"),
        (None, "02"),
        ("kept", "03"),
    ]
    for name, table in lake.published.items():
        rows = [
            {
                "vulnerability_id": id_,
                **dict(zip(DAY_KEY, ("2025", "01", day), strict=True)),
            }
            for id_, day in existing
        ]
        table.append(create_df(lake.spark, name, rows))
    untouched_files = {
        file
        for file in list_data_files(lake.fixed_versions.path)
        if file.parent.name == "day=03"
    }
    maintenance.purge_advisories(
        lake, create_df(lake.spark, "vulnerability_id string", [("gone",), (None,)])
    )
    assert_published(lake, *existing[2:])
    assert untouched_files < list_data_files(lake.fixed_versions.path)


def test_malformed_document_retains_raw_text(lake):
    typed_df = publish.store_typed_records(
        lake, create_raw_files_df(lake, RAW_DOCUMENTS)
    ).read()
    assert_rows_equal(
        typed_df.select("malformed_text").dropna(),
        [(RAW_DOCUMENTS["Hex/2025/02/28/cut.json"],)],
    )
    assert (
        typed_df.filter("affected[0].ranges[0].events[1]['fixed'] = '1.0.0'").count()
        == 5
    )


def test_repeated_merge_rewrites_no_files(spark, lake, awkward_dir):
    advisories_df = read_dataset(spark, awkward_dir, "advisories")
    derived.seed_current_vulnerabilities(
        lake, read_dataset(spark, awkward_dir, "vulnerabilities")
    )
    derived.seed_current_fixes(lake, read_dataset(spark, awkward_dir, "fixed_versions"))
    tables = (
        derived.current_vulnerabilities(lake),
        derived.current_fixes(lake),
        derived.alias_groups(lake),
    )

    def merge_and_list_files() -> list[set]:
        derived.merge_revisions(lake, advisories_df)
        fixes_before = set(tables[1].read().collect())
        changes = derived.sync_fixes(lake, advisories_df).collect()
        assert all(
            (fix[:-1] in fixes_before) == (fix.change == "deleted") for fix in changes
        )
        assert_rows_equal(
            tables[1].read(), fixes_before ^ {fix[:-1] for fix in changes}
        )
        derived.extend_alias_groups(lake, advisories_df)
        return [list_data_files(table.path) for table in tables]

    assert merge_and_list_files() == merge_and_list_files()


def test_derived_tables_are_independent_of_load_order(lake):
    contents = {
        "Go/2025/02/27/a.json": make_document(
            id="B", summary="first", modified="2025-02-27T01:00:00Z", aliases=["A"]
        ),
        "Go/2025/02/28/a.json": make_document(
            id="B", summary="second", affected=[], aliases=["C"], withdrawn="now"
        ),
        "Go/2025/02/28/b.json": make_document(id=None),
    }
    for day in ("28", "27"):
        derived.refresh_derived_tables(
            lake, create_raw_files_df(lake, contents).filter(f"day = '{day}'")
        )
    assert_rows_equal(
        derived.current_vulnerabilities(lake).read().select("summary"), [("second",)]
    )
    assert_rows_equal(derived.current_fixes(lake).read(), [])
    assert_rows_equal(
        derived.alias_groups(lake).read(), [("A", "A"), ("B", "A"), ("C", "A")]
    )
    advisories_df = read_dataset(lake.spark, lake.root, "advisories")
    assert_rows_equal(
        advisories_df.select("id", "withdrawn"),
        [("B", None), ("B", "now"), (None, None)],
    )
    assert advisories_df.select("record_id").distinct().count() == 3


def test_refresh_is_idempotent_and_record_ids_are_stable(lake):
    contents = {
        f"Go/2025/02/28/{name}.json": make_document(id=name)
        for name in ("b", "c", None)
    }

    def refresh_and_collect(documents_df: DataFrame) -> dict[str, list]:
        derived.refresh_derived_tables(lake, documents_df)
        table_names = (
            "advisories",
            "current_vulnerabilities",
            "current_fixes",
            "alias_groups",
            "unusable_records",
        )
        return {
            name: sorted(
                lake.spark.read.parquet(f"{lake.root}/{name}").collect(), key=repr
            )
            for name in table_names
        }

    first_run = refresh_and_collect(create_raw_files_df(lake, contents))
    assert (
        refresh_and_collect(create_raw_files_df(lake, contents).repartition(5))
        == first_run
        and len(first_run["unusable_records"]) == 1
    )
    derived.store_advisory_records(
        lake,
        create_raw_files_df(
            lake, {"Go/2025/02/28/a.json": make_document(id="a"), **contents}
        ),
    )
    advisory_ids = dict(lake.advisories.read().select("record_id", "id").collect())
    assert len(advisory_ids) == 4 and all(
        advisory_ids[row.record_id] == row.id for row in first_run["advisories"]
    )


def test_small_batch_reads_and_rewrites_few_files_of_large_tables(
    spark, lake, monkeypatch
):
    existing = [
        {
            "vulnerability_id": f"ADV-{i}",
            "modified": "2025-01-01T00:00:00Z",
            "fixed_version": "1",
            "day": "01",
        }
        for i in range(2000)
    ]
    record = {
        "record_id": 1,
        "load_date": date(2025, 2, 1),
        "id": "ADV-7",
        "modified": "2025-02-01T00:00:00Z",
    }
    incoming_df = create_df(spark, "advisories", [{**record, "aliases": ["NEW-1"]}])
    tables = (
        derived.current_vulnerabilities(lake),
        derived.current_fixes(lake),
        derived.alias_groups(lake),
    )
    scanned_files, original_read = set(), Table._read

    def spy_read(table: Table, scope, *args) -> DataFrame:
        scanned_files.update(original_read(table, scope, *args).inputFiles())
        return original_read(table, scope, *args)

    with scoped_settings(spark, {ROWS_PER_BUCKET_SETTING: "50"}):
        derived.seed_current_vulnerabilities(
            lake, create_df(spark, "vulnerabilities", existing)
        )
        derived.seed_current_fixes(lake, create_df(spark, "fixed_versions", existing))
        derived.seed_alias_groups(lake, create_df(spark, "vulnerabilities", existing))
        files_before = [list_data_files(table.path) for table in tables]
        monkeypatch.setattr(Table, "_read", spy_read)
        for update in (
            derived.merge_revisions,
            derived.sync_fixes,
            derived.extend_alias_groups,
        ):
            update(lake, incoming_df)
    assert min(map(len, files_before)) >= 40 and len(scanned_files) <= 8
    assert [
        len(list_data_files(table.path) - files)
        for table, files in zip(tables, files_before, strict=True)
    ] == [1, 1, 1]
    assert [table.read().count() for table in tables] == [2000, 1999, 2001]
