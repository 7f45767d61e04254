"""A write-ahead journal of pending table changes, used to recover from interrupted jobs."""

from __future__ import annotations

import json
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from urllib.parse import quote

from flawlake.sources.files import FileSystem
from flawlake.sources.partitions import Partition


@dataclass(frozen=True)
class StagedChange:
    """Rows staged in ``folder`` to be written to a table, replacing the partitions in ``replaces``."""

    name: str | None
    folder: str
    replaces: Sequence[Partition]

    @property
    def rows_path(self) -> str:
        """The path of the staged rows."""
        return f"{self.folder}/rows"


class Journal:
    """Tracks the changes to one table, in subfolders of the table that Spark scans ignore."""

    def __init__(self, files: FileSystem, table_path: str) -> None:
        self._files = files
        self._pending = f"{table_path}/_pending"
        self._receipts = f"{table_path}/_applied"

    @contextmanager
    def begin(
        self, name: str | None, replaces: Sequence[Partition]
    ) -> Iterator[StagedChange]:
        """Create a staging folder. If the block fails after ``mark_ready``, keep it for the next writer to recover."""
        staging_folder = self._files.new_folder(self._pending, "change")
        try:
            yield StagedChange(name, staging_folder.path, replaces)
        finally:
            if not self._files.exists(f"{staging_folder.path}/ready.json"):
                staging_folder.discard()

    def mark_ready(self, change: StagedChange) -> None:
        """Record that all rows are staged. This is the commit point of the change."""
        manifest = json.dumps({"name": change.name, "replaces": list(change.replaces)})
        self._files.write_text(f"{change.folder}/ready.json", manifest)

    def mark_applied(self, change: StagedChange) -> None:
        """Record that the change has been applied to the table. A named change also gets a permanent marker."""
        if change.name:
            self._files.make_folder(self._receipt(change.name))
        self._files.move(f"{change.folder}/ready.json", f"{change.folder}/applied.json")

    def is_applied(self, name: str) -> bool:
        """Return whether a change with this name has been applied."""
        return self._files.exists(self._receipt(name))

    def unfinished(self) -> StagedChange | None:
        """Return the committed but unapplied change, if any. Writers recover it first, so there is at most one."""
        manifest_paths = self._files.find(self._pending, "*/ready.json")
        if not manifest_paths:
            return None
        staging_folder = f"{self._pending}/{manifest_paths[0].partition('/')[0]}"
        manifest = json.loads(self._files.read_text(f"{staging_folder}/ready.json"))
        return StagedChange(
            manifest["name"],
            staging_folder,
            [tuple(partition) for partition in manifest["replaces"]],
        )

    def _receipt(self, name: str) -> str:
        return f"{self._receipts}/{quote(name, safe='')}"
