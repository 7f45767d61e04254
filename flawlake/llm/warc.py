"""Write pages to WARC files, and read WARC files by byte range so that large files are split across tasks."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from flawlake.frames import skew_join, repartition_by_keys, union_all
from flawlake.llm import warc_records
from flawlake.llm.documents import split_by_bloom_filter, text_or_empty
from flawlake.llm.warc_records import DAMAGED, RESPONSE, REVISIT
from flawlake.sources.files import FileSystem, get_task_storage
from flawlake.sources.scratch import Workspace, materialize
from flawlake.sources.task_files import (
    BUFFER_BYTES,
    Storage,
    files_below,
    to_record_batches,
)

RANGE_BYTES = 8 * 1024 * 1024

_SUFFIX = ".warc.gz"
_RECORDS = pa.schema(
    {
        "file": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "record_type": pa.string(),
        "record_id": pa.string(),
        "refers_to_id": pa.string(),
        "url": pa.string(),
        "date": pa.string(),
        "page_id": pa.int64(),
        "payload": pa.binary(),
        "payload_digest": pa.string(),
    }
)


def write_warc(
    pages: DataFrame,
    output_dir: str,
    min_revisit_bytes: int = 0,
    date: datetime | None = None,
) -> int:
    """Add WARC files to ``output_dir`` with one record per ``(page_id, url, html)`` row, and return the record count.

    The payload is the UTF-8 encoded HTML, with no size limit, or empty for null. Identical payloads of at least
    ``min_revisit_bytes`` are deduplicated: the highest ``page_id`` (nulls lowest) is stored as a response and the
    rest as revisits of it. Duplicate rows produce duplicate records. A null URL is written as ``about:blank``,
    and spaces and control characters in URLs are percent-encoded. ``date`` is the capture time (default: now).

    Each task renames its file only once it is complete, and retries use the same final name, so executor
    loss cannot leave partial or duplicate records.
    """
    fs = FileSystem(pages.sparkSession, output_dir)
    fs.make_folder(output_dir)
    write_partition = partial(
        _write_file,
        storage=get_task_storage(pages.sparkSession),
        prefix=f"{fs.resolve(output_dir)}/{uuid.uuid4().hex}",
        date=(date or datetime.now(UTC)).astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ"),
    )
    hashed_pages = pages.select(
        F.col("page_id").cast("bigint"),
        F.make_valid_utf8("url").alias("url"),
        text_or_empty("html").cast("binary").alias("payload"),
    ).withColumn("content", F.unhex(F.sha2("payload", 256)))
    groups = hashed_pages.where(F.length("payload") >= min_revisit_bytes).groupBy(
        "content"
    )
    duplicates = groups.agg(
        F.max("page_id").alias("response_id"), F.count("*").alias("pages")
    ).where(F.col("pages") > 1)
    with Workspace(pages.sparkSession, "revisits") as workspace:
        # Materialize the duplicates so that Spark knows their size and broadcasts them only if they are small enough.
        joined = skew_join(
            hashed_pages, workspace.keep(duplicates)[0], ["content"], "left"
        )
        records = joined.select(
            "page_id",
            "url",
            "payload",
            F.coalesce("response_id", "page_id").alias("response_id"),
        )
        return (
            records.mapInArrow(write_partition, "records bigint")
            .agg(F.sum("records"))
            .first()[0]
            or 0
        )


def read_warc(
    spark: SparkSession, input_dir: str, range_bytes: int = RANGE_BYTES
) -> DataFrame:
    """Read the ``.warc.gz`` files under ``input_dir``, one row per record. ``range_bytes`` does not affect the result.

    Each row has the ``file``, ``offset`` and ``length`` of its gzip member, the main headers, the ``payload``
    and the ``payload_digest`` computed from it. A byte range with no valid record is reported with the
    ``record_type`` ``damaged``. The payload is null for revisits and damaged ranges.

    Files are listed in a task because Spark's file scan skips names that start with a dot or an underscore.
    An empty file yields no records, and a missing directory raises an error.
    """
    storage = get_task_storage(spark)
    uri = FileSystem(spark, input_dir).resolve(input_dir)
    root = spark.range(1, numPartitions=1).select(
        F.lit("").alias("path"), F.lit(uri).alias("uri")
    )
    files = root.mapInArrow(
        partial(files_below, storage=storage), "path string, uri string, length bigint"
    )
    start = F.explode(
        F.sequence(
            F.lit(0), F.greatest(F.col("length") - 1, F.lit(0)), F.lit(range_bytes)
        )
    )
    ranges = files.where(F.col("uri").endswith(_SUFFIX)).select(
        "uri", "length", start.alias("start")
    )
    read_partition = partial(_read_ranges, storage=storage, range_bytes=range_bytes)
    return repartition_by_keys(ranges, "uri", "start").mapInArrow(
        read_partition, from_arrow_schema(_RECORDS)
    )


def build_capture_index(records: DataFrame) -> DataFrame:
    """Index the responses and revisits from ``read_warc`` with their payload size and digest, without shuffling payloads.

    The columns are ``page_id``, ``payload_bytes``, ``payload_digest``, ``record_type``, ``refers_to`` and ``url``.
    A revisit takes its size, digest and ``refers_to`` page ID from its response, or nulls if that is missing.
    """
    metadata = records.where(F.col("record_type").isin(RESPONSE, REVISIT))
    with_sizes = metadata.withColumn(
        "payload_bytes", F.length("payload").cast("bigint")
    )
    metadata = materialize(with_sizes.drop("payload"), "captures")
    payload_info = F.struct("payload_bytes", "payload_digest", "page_id")
    responses, revisits = (
        metadata.where(F.col("record_type") == record_type)
        for record_type in (RESPONSE, REVISIT)
    )
    responses_by_id = responses.dropna(subset=["record_id"]).groupBy(
        F.col("record_id").alias("refers_to_id")
    )
    resolved = skew_join(
        revisits,
        responses_by_id.agg(F.max(payload_info).alias("full")),
        ["refers_to_id"],
        "left",
    )
    refers_to = F.when(F.col("record_type") == REVISIT, F.col("full.page_id")).alias(
        "refers_to"
    )
    captures = responses.withColumn("full", payload_info).unionByName(resolved)
    return captures.select(
        "page_id",
        "full.payload_bytes",
        "full.payload_digest",
        "record_type",
        refers_to,
        "url",
    )


def restore_pages(records: DataFrame) -> DataFrame:
    """Convert each response and revisit from ``read_warc`` back into a ``(page_id, url, html)`` row.

    A revisit gets the HTML of its response, or null if that is missing. Invalid UTF-8 is replaced with U+FFFD.
    Only payloads that a revisit may reference are shuffled, at the cost of scanning the records three times.
    """
    responses, revisits = (
        records.where(F.col("record_type") == record_type)
        for record_type in (RESPONSE, REVISIT)
    )
    revisits = materialize(
        revisits.select("page_id", "url", _record_key("refers_to_id")), "revisits"
    )
    payloads = responses.dropna(subset=["record_id"]).select(
        _record_key("record_id"), "payload"
    )
    candidates, _ = split_by_bloom_filter(payloads, revisits)
    resolved = skew_join(
        revisits,
        candidates.groupBy("key").agg(F.max("payload").alias("payload")),
        ["key"],
        "left",
    )
    html = F.make_valid_utf8(F.col("payload").cast("string")).alias("html")
    return union_all(
        pages.select("page_id", "url", html) for pages in (responses, resolved)
    )


def _record_key(column: str) -> Column:
    return F.struct(
        F.col(column).alias("record_id"), F.xxhash64(column).alias("mark")
    ).alias("key")


def _write_file(
    batches: Iterable[pa.RecordBatch], storage: Storage, prefix: str, date: str
) -> Iterator[pa.RecordBatch]:
    pages = (
        [value.as_py() for value in row]
        for batch in batches
        for row in zip(*batch.columns, strict=True)
    )
    if (first_page := next(pages, None)) is None:
        return
    task_context, record_count = TaskContext.get(), 0
    client, path = storage.locate(f"{prefix}-{task_context.partitionId():05}{_SUFFIX}")
    temp_path = f"{path}.{task_context.taskAttemptId()}.open"
    with client.open_output_stream(
        temp_path, compression=None, buffer_size=BUFFER_BYTES
    ) as file:
        for page in chain([first_page], pages):
            file.write(warc_records.build_page_member(*page, date))
            record_count += 1
    client.move(temp_path, path)
    yield pa.record_batch({"records": [record_count]})


def _read_ranges(
    batches: Iterable[pa.RecordBatch], storage: Storage, range_bytes: int
) -> Iterator[pa.RecordBatch]:
    def read_split(uri: str, length: int, start: int) -> Iterator[tuple]:
        with storage.open(uri) as file:
            for record in warc_records.read_records(
                file, length, start, min(start + range_bytes, length)
            ):
                yield uri, *_record_to_row(record)

    return to_record_batches(
        (
            row
            for batch in batches
            for split in batch.to_pylist()
            for row in read_split(**split)
        ),
        _RECORDS,
    )


def _record_to_row(record: warc_records.Record) -> tuple:
    headers = record.headers
    payload = None if headers["warc-type"] in (REVISIT, DAMAGED) else record.payload
    page_id_match = re.fullmatch(r"-?[0-9]{1,19}", headers.get("page-id", ""))
    return (
        record.start,
        record.end - record.start,
        *(
            headers.get(f"warc-{name}")
            for name in ("type", "record-id", "refers-to", "target-uri", "date")
        ),
        (
            int(page_id_match[0])
            if page_id_match and -(2**63) <= int(page_id_match[0]) < 2**63
            else None
        ),
        payload,
        None if payload is None else warc_records.compute_digest(payload),
    )
