"""Intermediate results on shared storage, where they survive executor loss."""

from __future__ import annotations

import atexit
import shutil
import tempfile
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from flawlake.session import is_local
from flawlake.sources.files import FileSystem, ManagedFolder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_cleanup_stack: ContextVar[ExitStack | None] = ContextVar("tidy_block", default=None)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the shared folder configured for intermediate data.

    The setting is optional only in local mode, which falls back to a temporary folder that
    is deleted when the process exits.
    """
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None)
    if folder:
        return folder.rstrip("/")
    if not is_local(spark):
        raise RuntimeError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
        )
    folder = tempfile.mkdtemp(prefix="flawlake-")
    atexit.register(shutil.rmtree, folder, ignore_errors=True)
    spark.conf.set(SHARED_FOLDER_SETTING, folder)
    return folder


def create_scratch_folder(spark: SparkSession, label: str) -> ManagedFolder:
    """Create an empty folder under the shared folder. It is kept unless created inside ``tidy_scratch``."""
    root = get_shared_folder(spark)
    folder = FileSystem(spark, root).new_folder(root, label)
    if stack := _cleanup_stack.get():
        stack.callback(folder.discard)
    return folder


@contextmanager
def tidy_scratch() -> Iterator[None]:
    """Delete the scratch folders created inside the block on exit. Consume their data before then."""
    with ExitStack() as stack:
        stack.callback(_cleanup_stack.reset, _cleanup_stack.set(stack))
        yield


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Write ``rows`` to scratch storage and read them back, to compute them once and truncate their lineage."""
    return _write_and_read(rows, create_scratch_folder(rows.sparkSession, label).path)


def _write_and_read(rows: DataFrame, path: str) -> DataFrame:
    rows.write.mode("append").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


class Workspace:
    """Stores the checkpoints of an iterative computation and deletes them when its ``with`` block exits."""

    def __init__(self, spark: SparkSession, label: str) -> None:
        self._folder = create_scratch_folder(spark, label)
        self._steps = 0

    def keep(
        self, rows: DataFrame, counting: Column | None = None
    ) -> tuple[DataFrame, int]:
        """Checkpoint ``rows`` and return the result with its row count, limited to rows matching ``counting`` if given."""
        self._steps += 1
        observation = Observation()
        observed_df = rows.observe(
            observation,
            F.count_if(F.lit(True) if counting is None else counting).alias("rows"),
        )
        return (
            _write_and_read(observed_df, f"{self._folder.path}/{self._steps}"),
            observation.get["rows"],
        )

    def __enter__(self) -> Workspace:
        return self

    def __exit__(self, *_: object) -> None:
        self._folder.discard()
