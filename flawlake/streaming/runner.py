"""Run streaming jobs with checkpointing so they can stop and resume at any point."""

from __future__ import annotations

import json
import logging
from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from flawlake.session import cached, scoped_defaults, scoped_settings
from flawlake.sources.files import FileSystem
from flawlake.sources.scratch import tidy_scratch

log = logging.getLogger(__name__)

# These jobs never drop late data, so state is never evicted and must be stored on disk rather than on the heap.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
# Spark disables AQE for stateful streams, but batch writes need it to handle skew and size output files.
_BATCH_SETTINGS = {"spark.sql.adaptive.enabled": "true"}


class Batch(NamedTuple):
    """Identifies a micro-batch. A batch retried after a failure has the same number and rows."""

    stream_id: str
    number: int

    @property
    def name(self) -> str:
        """Idempotency key for exactly-once writes, unique across all batches and streams."""
        return f"{self.stream_id}-{self.number}"


@dataclass(frozen=True)
class StreamConfig:
    """Checkpoint location and trigger interval for a streaming job.

    Without an ``interval``, such as ``"5 minutes"``, the job processes all available data and stops.
    """

    checkpoint: str
    interval: str | None = None

    def start(
        self,
        stream_df: DataFrame,
        write_batch: Callable[[DataFrame, Batch], None],
        output_mode: str = "append",
    ) -> StreamingQuery:
        """Start the query and pass each cached micro-batch to ``write_batch``, which must be idempotent."""
        fs = FileSystem(stream_df.sparkSession, self.checkpoint)

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            stream_id = json.loads(fs.read_text(f"{self.checkpoint}/metadata"))["id"]
            with scoped_settings(
                batch_df.sparkSession, _BATCH_SETTINGS
            ), tidy_scratch(), cached(batch_df):
                # Spark only commits state once the batch is fully evaluated, so count it even if already written.
                log.info(
                    "Batch %d of %s has %d rows",
                    batch_id,
                    self.checkpoint,
                    batch_df.count(),
                )
                write_batch(batch_df, Batch(stream_id, batch_id))

        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = stream_df.writeStream.outputMode(output_mode).option(
            "checkpointLocation", self.checkpoint
        )
        with scoped_defaults(stream_df.sparkSession, _STATE_SETTINGS):
            return writer.foreachBatch(process_batch).trigger(**trigger).start()
