"""Tables derived from the loads: typed records, current state, history, alias groups, sketches and models."""

from __future__ import annotations

from datetime import date

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flawlake.frames import skew_join
from flawlake.functions.dates import partition_date_string, partition_date
from flawlake.operators import aliases, current, learning, parsing, revisions, sketches
from flawlake.operators.scans import split_into_blocks, with_running_aggregates
from flawlake.schema import DAY_KEY, DAY_SCHEMA, FIX_KEY, FIX_SCHEMA, ID
from flawlake.sources.folders import LOCATION_KEY
from flawlake.sources.keyed_tables import KeyedTable
from flawlake.sources.lake import Lake
from flawlake.sources.partitions import PartitionScope
from flawlake.sources.scratch import materialize, tidy_scratch
from flawlake.sources.tables import Table

_RECORD_IDS_PER_DAY = 10**12


def refresh_derived_tables(lake: Lake, documents: DataFrame) -> None:
    """Store validated documents as advisory records and merge them into the current-state tables.

    Idempotent, and days may arrive out of order: an advisory's fixes always come from its latest record overall.
    """
    days = store_advisory_records(lake, documents)
    incoming = lake.advisories.read(days)
    merge_revisions(lake, incoming)
    store_rejected_records(lake, incoming)
    # Skip partitions before the earliest incoming day: they cannot hold the latest record of these advisories.
    candidates = lake.advisories.read().filter(
        partition_date_string() >= min(map("-".join, days.values), default="")
    )
    sync_fixes(
        lake,
        skew_join(candidates, incoming.select("id").distinct(), ["id"], "left_semi"),
    )
    extend_alias_groups(lake, incoming)


def rebucket(lake: Lake) -> None:
    """Increase the bucket count of each current-state table that has outgrown it."""
    for get_table in (
        current_vulnerabilities,
        unusable_records,
        current_fixes,
        alias_groups,
    ):
        get_table(lake).rebucket()


def store_advisory_records(lake: Lake, documents: DataFrame) -> PartitionScope:
    """Parse documents with location columns into ``lake.advisories``. Returns the overwritten day partitions."""
    documents = documents.filter(partition_date().isNotNull())
    days = PartitionScope.of(documents, DAY_KEY)
    documents_with_ids = documents.join(
        _assign_record_ids(lake, documents, days), list(LOCATION_KEY)
    )
    lake.advisories.replace(parsing.to_advisory_records(documents_with_ids), days)
    return days


def _assign_record_ids(
    lake: Lake, documents: DataFrame, days: PartitionScope
) -> DataFrame:
    """Assign a stable ``record_id`` to each new file and return the full mapping for the given days.

    IDs increase by day. Within a day, new files are numbered after existing ones, ordered by source and file name.
    """
    schema = f"source string, {DAY_SCHEMA}, file string, record_id bigint"
    table = lake.table("record_numbers", schema, partition_by=DAY_KEY)
    existing = table.read_to_change(days)
    order = ["source", "file"]
    new_files = (
        documents.select(*LOCATION_KEY)
        .subtract(existing.select(*LOCATION_KEY))
        .withColumn("place", F.lit(1))
    )
    max_ids = existing.groupBy(*DAY_KEY).agg(F.max("record_id").alias("highest"))
    record_id = F.coalesce(
        "highest", F.unix_date(partition_date()).cast("bigint") * _RECORD_IDS_PER_DAY
    ) + F.col("place")
    with tidy_scratch():
        ranked = with_running_aggregates(
            split_into_blocks(new_files, DAY_KEY, order),
            DAY_KEY,
            order,
            {"place": F.sum},
        )
        table.append(
            skew_join(ranked, max_ids, DAY_KEY, "left").select(
                *LOCATION_KEY, record_id.alias("record_id")
            )
        )
    return table.read(days)


def current_vulnerabilities(lake: Lake) -> KeyedTable:
    """Return the table with one row per advisory. ``outcome`` records how merges changed the row since seeding."""
    schema = f"{ID} string, summary string, modified_at timestamp_ntz, record_id bigint, outcome string"
    return lake.keyed_table("current_vulnerabilities", schema, [ID])


def seed_current_vulnerabilities(lake: Lake, vulnerabilities: DataFrame) -> None:
    """Initialize the table with the latest stored row for each advisory."""
    current_vulnerabilities(lake).replace_all(
        current.get_initial_revisions(vulnerabilities)
    )


def merge_revisions(lake: Lake, advisories: DataFrame) -> None:
    """Upsert advisories, updating existing rows only with strictly newer revisions. Idempotent."""
    table = current_vulnerabilities(lake)
    existing = table.read_to_change(revisions.filter_records_with_id(advisories))
    table.merge(current.get_revisions_to_upsert(existing, advisories), [ID])


def unusable_records(lake: Lake) -> KeyedTable:
    """Return the table with one row per rejected record."""
    schema = "record_id bigint, id string, modified string, reason string"
    return lake.keyed_table("unusable_records", schema, ["record_id"])


def store_rejected_records(lake: Lake, advisories: DataFrame) -> KeyedTable:
    """Store the records that cannot be merged, along with the rejection ``reason``."""
    table = unusable_records(lake)
    table.merge(current.unusable_records(advisories), ["record_id"])
    return table


def current_fixes(lake: Lake) -> KeyedTable:
    """Return the table with one row per fix currently listed by an advisory."""
    return lake.keyed_table("current_fixes", FIX_SCHEMA, [ID])


def seed_current_fixes(lake: Lake, fixed_versions: DataFrame) -> None:
    """Initialize the table with the fixes from each advisory's latest stored day."""
    current_fixes(lake).replace_all(current.get_initial_fixes(fixed_versions))


def sync_fixes(lake: Lake, advisories: DataFrame) -> DataFrame:
    """Sync each advisory's fixes with its latest record. Returns the changed fixes with their ``change`` type."""
    table = current_fixes(lake)
    change = F.col("change")
    existing = table.read_to_change(revisions.filter_records_with_id(advisories))
    changes = materialize(
        current.compute_fix_changes(existing, advisories).filter(change != "kept"),
        "fix-changes",
    )
    table.merge(
        changes.filter(change == "inserted").drop("change"),
        FIX_KEY,
        deletes=changes.filter(change == "deleted"),
    )
    return changes


def store_history(lake: Lake, advisories: DataFrame) -> Table:
    """Store every version of each advisory's description with its validity period (SCD Type 2)."""
    table = lake.table(
        "vulnerability_history",
        f"{ID} string, version_no int, record_id bigint, valid_from date, valid_to date, "
        "summary string, details string, aliases array<string>, withdrawn string",
        rebalance=False,
    )
    table.replace_all(revisions.build_description_history(advisories))
    return table


def alias_groups(lake: Lake) -> KeyedTable:
    """Return the table that maps each identifier to the smallest identifier in its alias group."""
    return lake.keyed_table(
        "alias_groups", "identifier string, group_id string", ["identifier"]
    )


def seed_alias_groups(lake: Lake, vulnerabilities: DataFrame) -> None:
    """Initialize the alias groups from all stored advisories."""
    groups = aliases.build_alias_groups(aliases.build_alias_edges(vulnerabilities))
    alias_groups(lake).replace_all(groups.select("identifier", "group_id"))


def extend_alias_groups(lake: Lake, advisories: DataFrame) -> DataFrame:
    """Merge the alias edges of new records into the stored groups. Returns the new or reassigned identifiers.

    Only the buckets of the linked identifiers are read, unless an existing group's ID changes: its members
    may be in any bucket, so that requires a full scan.
    """
    table = alias_groups(lake)
    edges = aliases.build_alias_edges(revisions.filter_records_with_id(advisories))
    updates = aliases.compute_group_changes(
        table.read_to_change(edges.select(F.col("peer").alias("identifier"))), edges
    )
    updates = materialize(updates, "renamed-groups")
    changes = updates.filter(F.isnull("old_group_id"))
    merged_groups = updates.dropna().drop("identifier")
    if not merged_groups.isEmpty():
        reassigned = skew_join(
            table.read().toDF("identifier", "old_group_id"),
            merged_groups,
            ["old_group_id"],
        )
        changes = materialize(changes.unionByName(reassigned), "regrouped-names")
    table.merge(
        changes.select("identifier", F.col("new_group_id").alias("group_id")),
        ["identifier"],
    )
    return changes


def store_daily_sketches(lake: Lake, fixed_versions: DataFrame) -> Table:
    """Upsert one row of sketches per ecosystem and day in the input, leaving other days unchanged."""
    table = lake.table(
        "daily_sketches",
        f"ecosystem string, {DAY_SCHEMA}, fix_rows bigint, advisories binary, packages binary",
        partition_by=["year"],
    )
    table.merge(sketches.build_daily_sketches(fixed_versions), DAY_KEY)
    return table


def train_and_classify(
    advisories: DataFrame, label: Column, train_before: date, model_path: str
) -> DataFrame:
    """Train and save a classifier on advisories before ``train_before``, then classify the rest with the saved model.

    ``model_path`` must not exist yet: a saved model is never overwritten.
    """
    descriptions = materialize(
        learning.build_labelled_descriptions(advisories, label, train_before),
        "descriptions",
    )
    model = learning.train_classifier(descriptions.filter("is_training"))
    if model:
        model.save(model_path)
        model = PipelineModel.load(model_path)
    return learning.classify(descriptions.filter("NOT is_training"), model)
