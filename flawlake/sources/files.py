"""File operations on any Spark-accessible storage, using the session's credentials."""

from __future__ import annotations

import uuid
from collections.abc import Iterable
from concurrent.futures import ThreadPoolExecutor

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

from flawlake.sources.task_files import Storage

# Maps Arrow S3 client options to Hadoop S3A configuration keys.
_S3_SETTINGS = {
    "access_key": "fs.s3a.access.key",
    "secret_key": "fs.s3a.secret.key",
    "session_token": "fs.s3a.session.token",
    "endpoint_override": "fs.s3a.endpoint",
    "region": "fs.s3a.endpoint.region",
}
_MAX_CONCURRENT_MOVES = 16


def _get_hadoop_conf(spark: SparkSession) -> JavaObject:
    return spark._jsparkSession.sessionState().newHadoopConf()


def get_task_storage(spark: SparkSession) -> Storage:
    """Return the ``Storage`` that tasks use to open resolved paths, with any session S3 credentials and endpoint."""
    hadoop_conf = _get_hadoop_conf(spark)
    return Storage(
        {
            option: value
            for option, key in _S3_SETTINGS.items()
            if (value := hadoop_conf.get(key))
        }
    )


class FileSystem:
    """A wrapper around the Hadoop file system for ``location``."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._hadoop = self._path(location).getFileSystem(_get_hadoop_conf(spark))

    def resolve(self, path: str) -> str:
        """Return the fully qualified URI of an existing path, resolving any mount points."""
        return self._hadoop.resolvePath(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        """Return whether a file or folder exists."""
        return self._hadoop.exists(self._path(path))

    def depth(self, path: str) -> int:
        """Return the depth of the path from the file system root."""
        return self._hadoop.makeQualified(self._path(path)).depth()

    def find(self, folder: str, pattern: str) -> list[str]:
        """Return the paths under ``folder`` that match a glob pattern, relative to that folder."""
        depth = pattern.count("/") + 1
        matches = self._hadoop.globStatus(self._path(f"{folder}/{pattern}")) or []
        return sorted(
            "/".join(match.getPath().toString().split("/")[-depth:])
            for match in matches
        )

    def subfolders(self, folder: str) -> list[str]:
        """Return the names of a folder's immediate subfolders."""
        statuses = self._hadoop.listStatus(self._path(folder))
        return sorted(
            status.getPath().getName() for status in statuses if status.isDirectory()
        )

    def make_folder(self, path: str) -> None:
        """Create a folder and its parents if they do not exist."""
        self._hadoop.mkdirs(self._path(path))

    def move(self, source: str, target: str) -> None:
        """Rename a file or folder, creating the target's parent if needed."""
        self._hadoop.mkdirs(self._path(target).getParent())
        if not self._hadoop.rename(self._path(source), self._path(target)):
            raise OSError(f"Could not move {source} to {target}")

    def move_all(self, source: str, target: str, paths: Iterable[str]) -> None:
        """Move relative paths from ``source`` to ``target`` concurrently, since remote storage has high latency."""
        with ThreadPoolExecutor(_MAX_CONCURRENT_MOVES) as pool:
            for future in [
                pool.submit(self.move, f"{source}/{path}", f"{target}/{path}")
                for path in paths
            ]:
                future.result()

    def read_text(self, path: str) -> str:
        """Read a small UTF-8 file into a string."""
        stream = self._hadoop.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, path: str, text: str) -> None:
        """Write a small UTF-8 file atomically by renaming a temporary file."""
        stream = self._hadoop.create(self._path(f"{path}.partial"))
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.move(f"{path}.partial", path)

    def new_folder(self, parent: str, prefix: str) -> ManagedFolder:
        """Create a uniquely named folder under ``parent``."""
        return ManagedFolder(
            self._hadoop, self._path(f"{parent}/{prefix}-{uuid.uuid4().hex}")
        )


class ManagedFolder:
    """A folder created by the current run. The library never deletes anything else."""

    def __init__(self, hadoop_fs: JavaObject, path: JavaObject) -> None:
        hadoop_fs.mkdirs(path)
        self._hadoop, self._path = hadoop_fs, path
        self.path: str = path.toString()

    def discard(self) -> None:
        """Recursively delete the folder and its contents."""
        self._hadoop.delete(self._path, True)
