"""Plans that replay a full dataset through each streaming job in batches, restarting between batches."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from flawlake.functions.records import entries
from flawlake.operators.loads import count_rows_by_day
from flawlake.sources.datasets import read_dataset
from flawlake.sources.lake import Lake
from flawlake.streaming import advisories, documents
from flawlake.streaming.replay import StreamingJob, replay


def _replay_files(spark: SparkSession, data_dir: str, job: StreamingJob) -> Lake:
    lake = Lake.scratch(spark, "document-stream")
    replay(lake, read_dataset(spark, data_dir, "raw_files"), "landed_at", job)
    return lake


def _replay_records(
    spark: SparkSession, data_dir: str, job: StreamingJob, *columns: str
) -> Lake:
    """Replay advisory records through ``job``, selecting only the columns it reads."""
    lake = Lake.scratch(spark, "advisory-stream")
    records = read_dataset(spark, data_dir, "advisories").withColumn(
        "affected", entries("package", "ranges")
    )
    replay(lake, records.select("record_id", *columns), "record_id", job)
    return lake


def stream_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate and publish each raw document exactly once on arrival, and return both tables' daily row counts.

    This is the streaming equivalent of the daily load. Files are partitioned by their folder's date,
    however late they arrive.
    """
    return count_rows_by_day(
        _replay_files(spark, data_dir, documents.publish_documents).read_published()
    )


def stream_feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count malformed and incomplete documents per source over one-hour sliding windows.

    Windows are based on arrival time and slide every 15 minutes, so a degraded source is visible within
    minutes.
    """
    return documents.feed_health_table(
        _replay_files(spark, data_dir, documents.watch_feed_health)
    ).read()


def stream_new_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate repeated snapshots into a change feed that emits each revision once.

    A revision is keyed by ID and ``modified``. Unlike the date filter, this does not drop late-arriving
    revisions.
    """
    lake = _replay_files(spark, data_dir, documents.emit_new_revisions)
    return documents.revision_feed_table(lake).read(missing_ok=True).drop("value")


def stream_current_advisories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the latest revision of each advisory from records that may arrive out of order.

    Revisions are ordered by ``modified``, not by arrival. Records without an ID or a valid timestamp
    are ignored.
    """
    lake = _replay_records(
        spark,
        data_dir,
        advisories.track_current,
        "id",
        "summary",
        "modified",
        "withdrawn",
    )
    return advisories.current_advisories_table(lake).read()


def stream_hourly_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain change counts per source and modification hour, including late-arriving records.

    Counts total records, records with a fix and withdrawn records per UTC hour. This reveals bulk
    updates by a source.
    """
    columns = ("source", "modified", "withdrawn", "affected")
    lake = _replay_records(spark, data_dir, advisories.count_hourly_changes, *columns)
    return advisories.hourly_changes_table(lake).read()


def stream_update_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each package's updates into bursts, so its users get one notification per burst.

    An inactivity gap of more than 30 minutes ends a burst. A late-arriving update may merge two bursts.
    """
    lake = _replay_records(
        spark, data_dir, advisories.track_bursts, "modified", "affected"
    )
    return advisories.update_bursts_table(lake).read()


def stream_fix_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an event when an advisory gains a fix after having none, or loses its last one.

    ``transition`` is ``fix_added`` or ``fix_removed``. A record from an earlier load than one already
    processed emits no event.
    """
    lake = _replay_records(
        spark, data_dir, advisories.emit_fix_transitions, "id", "load_date", "affected"
    )
    return advisories.fix_transitions(lake).read(missing_ok=True)


def stream_inventory_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an alert when a fix arrives for a package installed by any service.

    Reloads often repeat fixes, so alerts are deduplicated per fix. ``services`` is the number of services
    with the package installed.
    """
    job = partial(
        advisories.raise_alerts,
        inventory=read_dataset(spark, data_dir, "package_inventory"),
    )
    lake = _replay_records(spark, data_dir, job, "id", "withdrawn", "affected")
    return advisories.inventory_alerts_table(lake).read(missing_ok=True)
