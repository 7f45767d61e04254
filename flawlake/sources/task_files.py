"""Executor-side helpers for accessing storage and returning rows of any size to Spark as Arrow batches."""

from __future__ import annotations

import io
import re
import sys
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

BUFFER_BYTES = 16 * 1024 * 1024

_ROW_OVERHEAD_BYTES = 256
_READ_AHEAD_BYTES = 1024 * 1024
_LISTING_SCHEMA = pa.schema(
    {"path": pa.string(), "uri": pa.string(), "length": pa.int64()}
)
_CONTENT_SCHEMA = pa.schema({"path": pa.string(), "content": pa.binary()})


class StorageError(Exception):
    """A file could not be read from storage. This does not imply invalid content, so the task fails."""


class _StoredFile(io.BufferedReader):
    def read(self, size: int | None = -1) -> bytes:
        try:
            return super().read(size)
        except OSError as error:
            raise StorageError(str(error)) from error

    def seek(self, offset: int, whence: int = io.SEEK_SET) -> int:
        """Seek, raising ``OSError`` for a negative position as readers expect from a regular file."""
        try:
            return super().seek(offset, whence)
        except ValueError as error:
            raise OSError(str(error)) from error


@dataclass
class Storage:
    """Opens URIs like ``hdfs://host/folder/file`` inside a task; see ``files.get_task_storage``."""

    s3_options: dict[str, str] = field(default_factory=dict, repr=False)
    _clients: dict[str, tuple[fs.FileSystem, str]] = field(
        default_factory=dict, init=False, repr=False
    )

    def locate(self, uri: str) -> tuple[fs.FileSystem, str]:
        """Resolve a URI to a file system client and a path in that client's format."""
        authority, path = re.fullmatch(
            r"(\w+:(?://[^/]*)?)(.*)", uri, re.DOTALL
        ).groups()
        if authority not in self._clients:
            self._clients[authority] = self._connect(authority)
        client, root = self._clients[authority]
        return client, root.rstrip("/") + path

    def open(self, uri: str) -> io.BufferedReader:
        """Open a file as a seekable stream."""
        try:
            client, path = self.locate(uri)
            return _StoredFile(client.open_input_file(path), _READ_AHEAD_BYTES)
        except (OSError, pa.ArrowException) as error:
            raise StorageError(f"Could not open {uri}") from error

    def _connect(self, authority: str) -> tuple[fs.FileSystem, str]:
        scheme, _, bucket = authority.partition("://")
        if scheme not in ("s3", "s3a"):
            return fs.FileSystem.from_uri(quote(f"{authority}/", safe="/:@"))
        if self.s3_options:
            return fs.S3FileSystem(**self.s3_options), bucket
        return fs.FileSystem.from_uri(f"s3://{bucket}")


def files_below(
    batches: Iterable[pa.RecordBatch], storage: Storage
) -> Iterator[pa.RecordBatch]:
    """Recursively list each ``(path, uri)`` folder as ``(path, uri, length)`` rows, without filtering by file name."""

    def list_folder(path: str, uri: str) -> Iterator[tuple]:
        client, folder = storage.locate(uri)
        for entry in client.get_file_info(fs.FileSelector(folder, recursive=True)):
            if entry.is_file:
                relative_path = entry.path.removeprefix(folder)
                yield path + relative_path, uri + relative_path, entry.size

    return to_record_batches(
        (
            row
            for batch in batches
            for folder in batch.to_pylist()
            for row in list_folder(**folder)
        ),
        _LISTING_SCHEMA,
    )


def contents(
    batches: Iterable[pa.RecordBatch], storage: Storage
) -> Iterator[pa.RecordBatch]:
    """Read each ``(path, uri)`` file into a ``(path, content)`` row."""

    def read_file(path: str, uri: str) -> tuple[str, bytes]:
        client, resolved_path = storage.locate(uri)
        with client.open_input_file(resolved_path) as file:
            return path, file.read()

    return to_record_batches(
        (read_file(**file) for batch in batches for file in batch.to_pylist()),
        _CONTENT_SCHEMA,
    )


def to_record_batches(
    rows: Iterable[tuple], schema: pa.Schema, buffer_bytes: int = BUFFER_BYTES
) -> Iterator[pa.RecordBatch]:
    """Buffer rows into Arrow record batches of about ``buffer_bytes`` each."""
    batch_rows: list[tuple] = []
    batch_bytes = 0
    for row in rows:
        batch_rows.append(row)
        batch_bytes += _ROW_OVERHEAD_BYTES + sum(
            len(value) for value in row if isinstance(value, str | bytes)
        )
        if batch_bytes >= buffer_bytes:
            yield pa.record_batch(list(zip(*batch_rows, strict=True)), schema=schema)
            batch_rows, batch_bytes = [], 0
    if batch_rows:
        yield pa.record_batch(list(zip(*batch_rows, strict=True)), schema=schema)
