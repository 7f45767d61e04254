"""Streaming jobs that consume raw files with columns ``(path, landed_at, value)``."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from flawlake.frames import with_column_evaluated_once
from flawlake.functions.json_text import extract_string_fields
from flawlake.jobs.publish import append_records, parsed_once
from flawlake.operators import gate
from flawlake.schema import ID
from flawlake.sources.folders import LOCATION_KEY, filter_raw_documents
from flawlake.sources.lake import Lake
from flawlake.sources.tables import Table, write_concurrently
from flawlake.streaming.repeats import deduplicate_stream
from flawlake.streaming.runner import Batch, StreamConfig
from flawlake.streaming.upserts import UpsertTable


def publish_documents(
    lake: Lake, files: DataFrame, run: StreamConfig
) -> StreamingQuery:
    """Validate each incoming document and append it exactly once to both output tables, or to quarantine if invalid."""
    status = F.col("status")
    classified_df = gate.judge(
        filter_raw_documents(files).select(*LOCATION_KEY, "value")
    ).filter(status != "skipped")

    def write_batch(batch_df: DataFrame, batch: Batch) -> None:
        with parsed_once(batch_df.filter(status == "valid")) as records_df:
            write_concurrently(
                batch_df.sparkSession,
                lambda: append_records(lake, records_df, once_as=batch.name),
                lambda: lake.quarantine.append(
                    batch_df.filter(status != "valid"), once_as=batch.name
                ),
            )

    return run.start(classified_df, write_batch)


def feed_health_table(lake: Lake) -> UpsertTable:
    """Return the table of total, broken and incomplete file counts per source and one-hour window."""
    schema = "source string, window_start timestamp_ntz, files bigint, broken bigint, incomplete bigint"
    return UpsertTable(lake, "feed_health", schema, ["source", "window_start"])


def watch_feed_health(
    lake: Lake, files: DataFrame, run: StreamConfig
) -> StreamingQuery:
    """Upsert file counts into ``feed_health``, using one-hour windows that slide every 15 minutes.

    There is no watermark, so late files are always counted. State grows by 96 rows per source per day.
    """
    status = F.col("status")
    counts_df = (
        gate.check_form(filter_raw_documents(files))
        .groupBy("source", F.window("landed_at", "1 hour", "15 minutes"))
        .agg(
            F.count("*").alias("files"),
            F.count_if(~status.isin("valid", "missing_fields")).alias("broken"),
            F.count_if(status == "missing_fields").alias("incomplete"),
        )
        .withColumn("window_start", F.col("window.start"))
        .drop("window")
    )
    return run.start(counts_df, feed_health_table(lake).upsert, "update")


def revision_feed_table(lake: Lake) -> Table:
    """Return the table holding one raw document for each distinct ``(id, modified)`` pair ingested."""
    return lake.table(
        "revision_feed", f"{ID} string, modified string, value string", sort_by=[ID]
    )


def emit_new_revisions(
    lake: Lake, files: DataFrame, run: StreamConfig
) -> StreamingQuery:
    """Append each revision to ``revision_feed`` when it is first seen."""
    parsed_df = with_column_evaluated_once(
        filter_raw_documents(files),
        "head",
        extract_string_fields(F.col("value"), ["id", "modified"]),
    )
    revisions_df = parsed_df.select(
        F.col("head.id").alias(ID), "head.modified", "value", "file"
    ).dropna()
    new_revisions_df = deduplicate_stream(
        revisions_df, [ID, "modified"], origin=["file"]
    ).drop("file")
    return run.start(
        new_revisions_df,
        lambda df, batch: revision_feed_table(lake).append(df, once_as=batch.name),
    )
