"""Registry of streaming jobs, keyed by name."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from flawlake.sources.datasets import read_dataset
from flawlake.sources.lake import Lake
from flawlake.streaming import advisories, documents
from flawlake.streaming.replay import StreamingJob
from flawlake.streaming.runner import StreamConfig


class Stream(NamedTuple):
    """A streaming job and the dataset that defines its input schema."""

    dataset: str
    start: StreamingJob


def _alert_on_lake_inventory(
    lake: Lake, records: DataFrame, run: StreamConfig
) -> StreamingQuery:
    return advisories.raise_alerts(
        lake, records, run, read_dataset(lake.spark, lake.root, "package_inventory")
    )


STREAMS = {
    "publish": Stream("raw_files", documents.publish_documents),
    "feed_health": Stream("raw_files", documents.watch_feed_health),
    "new_revisions": Stream("raw_files", documents.emit_new_revisions),
    "current_advisories": Stream("advisories", advisories.track_current),
    "hourly_changes": Stream("advisories", advisories.count_hourly_changes),
    "update_bursts": Stream("advisories", advisories.track_bursts),
    "fix_transitions": Stream("advisories", advisories.emit_fix_transitions),
    "inventory_alerts": Stream("advisories", _alert_on_lake_inventory),
}
