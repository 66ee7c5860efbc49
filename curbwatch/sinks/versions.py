"""Versioned Parquet tables updated by a stream, with one numbered subdirectory per micro-batch."""

import time
from collections import deque
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from curbwatch.sinks.base import BatchSink, batch_name
from curbwatch.sinks.tables import ParquetTable
from curbwatch.storage import Folder, OwnedFolder

SNAPSHOT = 99


def parse_version_level(version: str) -> int:
    """Parse the compaction level from a version name."""
    kind = version.split("-")[1]
    return SNAPSHOT if kind == "snapshot" else int(kind.removeprefix("changes") or 0)


class VersionedTable(ParquetTable, BatchSink):
    """A table stored as a sequence of snapshot and delta versions.

    A delta supersedes the lower-level versions immediately before it, and a snapshot supersedes all earlier versions.
    Commits are atomic, so a crash leaves the table unchanged and concurrent readers are unaffected. Superseded
    versions written by this run are deleted after `reader_grace`, giving readers time to finish. Versions from
    earlier runs are not deleted.
    """

    def __init__(
        self,
        folder: Folder,
        schema: StructType | str,
        reader_grace: timedelta = timedelta(0),
    ):
        super().__init__(folder, schema)
        self._reader_grace = reader_grace
        self._in_use: dict[str, OwnedFolder] = {}
        self._retired: deque[tuple[float, OwnedFolder]] = deque()

    def read(self) -> DataFrame:
        return self._read_versions(self._current())

    def has_batch(self, batch_df: DataFrame, batch_id: int) -> bool:
        """Return whether this batch is already committed. Only a stream's last batch is ever retried."""
        return any(
            name.endswith(batch_name(batch_df, batch_id)) for name in self._current()
        )

    def _current(self) -> list[str]:
        """Return the table's active versions, oldest first."""
        versions, level = [], 0
        for name in reversed(self.folder.children()):
            if parse_version_level(name) >= level != SNAPSHOT:
                versions = [name, *versions]
                level = parse_version_level(name)
        return versions

    def _read_versions(self, names: list[str]) -> DataFrame:
        return self._read_folders(*(f"{self.folder.path}/{name}" for name in names))

    def _add_version(
        self, active_versions: list[str], level: int, df: DataFrame, batch_id: int
    ) -> None:
        version_no = (
            int(active_versions[-1].split("-")[0]) + 1 if active_versions else 0
        )
        name = f"{version_no:012}-{'snapshot' if level == SNAPSHOT else f'changes{level}'}-{batch_name(df, batch_id)}"
        version_dir = self.folder.add_table(name, df)
        now = time.monotonic()
        for superseded in [
            v
            for v in self._in_use
            if level == SNAPSHOT or parse_version_level(v) < level
        ]:
            self._retired.append(
                (now + self._reader_grace.total_seconds(), self._in_use.pop(superseded))
            )
        self._in_use[name] = version_dir
        while self._retired and self._retired[0][0] <= now:
            self._retired.popleft()[1].discard()


class BatchStateTable(VersionedTable):
    """A table of pending state carried between micro-batches. Resolved rows are dropped, so it stays small.

    Handlers must write it last, so that a retried batch is either already complete or sees the previous state.
    """

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        if not self.has_batch(batch_df, batch_id):
            self._add_version(
                self._current(), SNAPSHOT, batch_df.select(*self.schema.names), batch_id
            )
