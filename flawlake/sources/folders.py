"""Helpers for the ``ZONE/SOURCE/YYYY/MM/DD/FILE`` folder layout in which feeds land.

Files come either from a file system or from a dataset with one row per file. Both are represented as
rows with the location columns ``source``, ``year``, ``month``, ``day`` and ``file``.
"""

from __future__ import annotations

import json
import re
from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flawlake.frames import repartition_by_keys
from flawlake.functions.text import size_and_text
from flawlake.run_date import RunDate
from flawlake.schema import DAY_KEY, SOURCES
from flawlake.sources import task_files
from flawlake.sources.files import FileSystem, get_task_storage
from flawlake.sources.scratch import materialize

FOLDER = ("source", *DAY_KEY)
LOCATION_KEY = (*FOLDER, "file")

_DAY_GLOB = "[0-9][0-9][0-9][0-9]/[0-9][0-9]/[0-9][0-9]"


def locate(
    files_df: DataFrame, zone: str, run_date: RunDate | None = None
) -> DataFrame:
    """Filter to rows whose ``path`` is under a day folder of the zone, and add the location columns.

    ``file`` is the path relative to the day folder, including any subfolders.
    """
    path = F.col("path")
    if run_date:
        files_df = files_df.filter(path.contains(f"/{run_date.folder}/"))
    day_pattern = run_date.folder if run_date else _DAY_GLOB
    parts = F.split(path, "/", len(LOCATION_KEY) + 1)
    return files_df.filter(
        path.rlike(rf"\A{re.escape(zone)}/[^/]+/{day_pattern}/")
    ).withColumns(
        {name: F.get(parts, index) for index, name in enumerate(LOCATION_KEY, start=1)}
    )


def filter_feed_files(
    files_df: DataFrame, suffix: str, sources: Sequence[str] = SOURCES
) -> DataFrame:
    """Filter files by source and suffix using the location columns, excluding subfolders of the day folder."""
    file = F.col("file")
    return files_df.filter(
        F.col("source").isin(*sources) & file.endswith(suffix) & ~file.contains("/")
    )


def filter_raw_documents(
    files_df: DataFrame,
    run_date: RunDate | None = None,
    sources: Sequence[str] = SOURCES,
) -> DataFrame:
    """Filter to rows whose ``path`` is a JSON document in the raw zone."""
    return filter_feed_files(locate(files_df, "raw", run_date), ".json", sources)


def zone_path(zone: str) -> Column:
    """Build a file's path in the given zone from its location columns."""
    return F.concat_ws("/", F.lit(zone), *LOCATION_KEY)


def list_files(
    spark: SparkSession,
    root: str,
    run_date: RunDate | None = None,
    sources: Sequence[str] | None = None,
) -> DataFrame:
    """List a zone's files with their location columns, ``uri`` and ``length``. Defaults to all days and sources.

    A missing root raises an error; a missing source or day folder does not. Executors list the day folders
    and write the result to a table, so file names are never collected on the driver. Unlike a Spark scan,
    this includes empty files and files whose names start with a dot or an underscore.
    """
    fs = FileSystem(spark, root)
    if not fs.exists(root):
        raise FileNotFoundError(f"The zone {root} does not exist")
    day_folders = _list_day_folders(fs, root, run_date, sources)
    folders_json = json.dumps(
        [
            {"path": f"zone/{name}", "uri": fs.resolve(f"{root}/{name}")}
            for name in day_folders
        ]
    )
    folders_df = spark.range(1).select(
        F.inline(
            F.from_json(F.lit(folders_json), "array<struct<path: string, uri: string>>")
        )
    )
    list_folder_files = partial(task_files.files_below, storage=get_task_storage(spark))
    listing_df = repartition_by_keys(folders_df).mapInArrow(
        list_folder_files, "path string, uri string, length bigint"
    )
    return locate(materialize(listing_df, "listing"), "zone").select(
        *LOCATION_KEY, "uri", "length"
    )


def read_texts(listing_df: DataFrame) -> DataFrame:
    """Read the listed files, spread evenly across tasks, into location columns, ``size_bytes`` and text ``value``."""
    read_contents = partial(
        task_files.contents, storage=get_task_storage(listing_df.sparkSession)
    )
    paths_df = repartition_by_keys(
        listing_df.select(zone_path("zone").alias("path"), "uri"), "path"
    )
    return locate(
        paths_df.mapInArrow(read_contents, "path string, content binary"), "zone"
    ).select(*LOCATION_KEY, *size_and_text(F.col("content")))


def read_documents(
    spark: SparkSession,
    root: str,
    run_date: RunDate | None = None,
    sources: Sequence[str] = SOURCES,
) -> DataFrame:
    """Read the JSON files directly under the sources' day folders as text."""
    return read_texts(
        filter_feed_files(list_files(spark, root, run_date, sources), ".json", sources)
    )


def _list_day_folders(
    fs: FileSystem, root: str, run_date: RunDate | None, sources: Sequence[str] | None
) -> list[str]:
    """List day folders one level at a time, because a glob would fail on a source name containing a colon."""
    folders = [
        name for name in fs.subfolders(root) if sources is None or name in sources
    ]
    for level_pattern in run_date or _DAY_GLOB.split("/"):
        children = [
            (folder, name)
            for folder in folders
            for name in fs.subfolders(f"{root}/{folder}")
        ]
        folders = [
            f"{folder}/{name}"
            for folder, name in children
            if re.fullmatch(level_pattern, name)
        ]
    return folders


def path_in_zone(fs: FileSystem, root: str, zone: str) -> Column:
    """Replace the root prefix of a scanned file's full ``path`` with the zone name."""
    return F.regexp_replace(
        "path", rf"\A[^/]*(?://[^/]*)?(?:/[^/]+){{{fs.depth(root)}}}", zone
    )
