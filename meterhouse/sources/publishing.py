"""Commit loads by writing to a staging directory and renaming it into place.

Spark's overwrite modes delete existing rows before the new ones are in place, and its append mode
duplicates rows when a load is retried. Loads therefore go through a work directory next to the target::

    _loads/<target>/staging/<attempt>   Spark writes here; a failure leaves the target unchanged
    _loads/<target>/pending/<load>      committed; its directories are being renamed into the target
    _loads/<target>/done/<load>         published; archives the data that the load replaced

The rename from ``staging`` to ``pending`` is the commit. Publishing is idempotent, so the next load
completes an interrupted one. A writer only deletes old versions of files that it published itself, and
only when a retention limit is set. Each target requires a single writer at a time and a file system
with atomic directory renames.
"""

from __future__ import annotations

import uuid
from collections import deque
from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime, timezone
from enum import Enum

from meterhouse.sources.storage import StoragePath


class LoadMode(Enum):
    """How a load handles existing rows in the target."""

    REPLACE = "replace"
    REPLACE_PARTITIONS = "replace-partitions"
    APPEND = "append"


@dataclass(frozen=True)
class PendingRows:
    """Data from a committed load that has not yet been published to the target."""

    mode: LoadMode
    folder: StoragePath


class StagedFolder:
    """A directory updated only through atomically committed loads. ``depth`` is the number of partition levels.

    If ``kept_editions`` is set, files that this instance published and later replaced are deleted, except
    those replaced by its last ``kept_editions`` loads.
    """

    def __init__(self, target: StoragePath, depth: int = 0) -> None:
        self.target = target
        self._depth = depth
        self._work = target.parent / "_loads" / target.name
        self.kept_editions: int | None = None
        self._own_files: dict[str, list[str]] = {}
        self._replaced_by_load: deque[list[StoragePath]] = deque()

    def load(
        self,
        mode: LoadMode,
        write_fn: Callable[[StoragePath], None],
        load_id: str | None = None,
    ) -> None:
        """Stage data with ``write_fn``, then commit and publish it. An already committed ``load_id`` is skipped."""
        self.publish_pending()
        if load_id and self.has_load(load_id):
            return
        attempt_id = f"{datetime.now(timezone.utc):%Y%m%dT%H%M%S}-{uuid.uuid4().hex}"
        staging_dir = self._work / "staging" / attempt_id
        write_fn(staging_dir / mode.value)
        written_files = (
            self._files_by_partition(mode, staging_dir)
            if self.kept_editions is not None
            else {}
        )
        staging_dir.move_to(self._work / "pending" / (load_id or attempt_id))
        self.publish_pending()
        if written_files:
            self._expire_own_editions(
                written_files,
                self._work / "done" / (load_id or attempt_id) / "replaced",
            )

    def has_load(self, load_id: str) -> bool:
        """Return whether a load with this ID has been committed."""
        return any(
            (self._work / state / load_id).exists() for state in ("pending", "done")
        )

    def pending_rows(self) -> PendingRows | None:
        """Return the unpublished data of an interrupted load, if any."""
        for load_id in (self._work / "pending").children():
            for mode in LoadMode:
                data_dir = self._work / "pending" / load_id / mode.value
                if data_dir.exists():
                    return PendingRows(mode, data_dir)
        return None

    def current_edition(self) -> StoragePath:
        """Return the path of the current version: a pending full overwrite if there is one, otherwise the target."""
        pending = self.pending_rows()
        return (
            pending.folder
            if pending and pending.mode is LoadMode.REPLACE
            else self.target
        )

    def publish_pending(self) -> None:
        """Move committed but unpublished data into the target."""
        for load_id in (self._work / "pending").children():
            load_dir = self._work / "pending" / load_id
            if pending := self.pending_rows():
                self._publish(pending, load_dir / "replaced")
            load_dir.move_to(self._work / "done" / load_id)

    def _files_by_partition(
        self, mode: LoadMode, staging_dir: StoragePath
    ) -> dict[str, list[str]]:
        """Return the staged file names for each overwritten partition, or an empty dict for an append."""
        if mode is LoadMode.APPEND:
            return {}
        data_dir = staging_dir / mode.value
        depth = 0 if mode is LoadMode.REPLACE else self._depth
        return {
            partition: (data_dir / partition).children()
            for partition in list_partition_dirs(data_dir, depth)
        }

    def _expire_own_editions(
        self, written_files: dict[str, list[str]], archive_dir: StoragePath
    ) -> None:
        replaced_files = [
            archive_dir / partition / name
            for partition in written_files
            for name in self._own_files.get(partition, [])
        ]
        self._own_files |= written_files
        self._replaced_by_load.append(replaced_files)
        while len(self._replaced_by_load) > self.kept_editions:
            for file in self._replaced_by_load.popleft():
                if not file.is_folder():
                    file.remove_file()

    def _publish(self, pending: PendingRows, archive_dir: StoragePath) -> None:
        depth = 0 if pending.mode is LoadMode.REPLACE else self._depth
        for partition in list_partition_dirs(pending.folder, depth):
            source_dir = pending.folder / partition
            target_dir = self.target / partition
            if not target_dir.exists():
                source_dir.move_to(target_dir)
            elif pending.mode is LoadMode.APPEND:
                for file in source_dir.children():
                    (source_dir / file).move_to(target_dir / file)
            else:
                target_dir.move_to(archive_dir / partition)
                source_dir.move_to(target_dir)
        self.target.make_folder()


def list_partition_dirs(root: StoragePath, depth: int) -> list[str]:
    """List the relative paths ``depth`` levels below ``root``, such as ``source_year=2015/source_month=1``."""
    partition_dirs = [""]
    for _ in range(depth):
        partition_dirs = [
            f"{parent}/{name}".lstrip("/")
            for parent in partition_dirs
            for name in (root / parent).children()
        ]
    return partition_dirs
