"""Streaming file sources that recursively watch a landing directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from flawlake.functions.text import size_and_text
from flawlake.sources.files import FileSystem
from flawlake.sources.folders import path_in_zone

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
# By default, Spark silently ignores files more than a week older than the newest file it has seen.
_MAX_FILE_AGE = "36500d"


def read_landing(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    max_bytes_per_batch: int | None = None,
) -> DataFrame:
    """Read the Parquet files under ``path`` as a stream."""
    return _build_stream_reader(spark, max_bytes_per_batch).schema(schema).parquet(path)


def read_raw_zone(
    spark: SparkSession, root: str, max_bytes_per_batch: int | None = None
) -> DataFrame:
    """Stream individual documents stored as ``SOURCE/YYYY/MM/DD/FILE`` into ``(path, landed_at, value)`` rows.

    Spark tracks every file name it has seen, so feeds with many millions of documents should land as Parquet.
    """
    binary_df = (
        _build_stream_reader(spark, max_bytes_per_batch)
        .format("binaryFile")
        .schema(_BINARY_FILE_SCHEMA)
        .load(root)
    )
    landed_at = F.expr(
        "timestamp_ntz '1970-01-01' + unix_micros(modificationTime) * interval 1 microsecond"
    )
    path = path_in_zone(FileSystem(spark, root), root, "raw")
    files_df = binary_df.select(
        path.alias("path"),
        landed_at.alias("landed_at"),
        *size_and_text(F.col("content")),
    )
    return files_df.drop("size_bytes")


def _build_stream_reader(
    spark: SparkSession, max_bytes_per_batch: int | None
) -> DataStreamReader:
    reader = spark.readStream.options(
        recursiveFileLookup="true", maxFileAge=_MAX_FILE_AGE
    )
    return (
        reader.option("maxBytesPerTrigger", max_bytes_per_batch)
        if max_bytes_per_batch
        else reader
    )
