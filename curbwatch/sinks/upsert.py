"""A Parquet table with one row per key, maintained by streaming upserts."""

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from curbwatch.sinks.versions import SNAPSHOT, VersionedTable, parse_version_level
from curbwatch.storage import Folder

_MAX_PENDING_SHARE = 0.25


class UpsertTable(VersionedTable):
    """A merge-on-read table whose upsert cost scales with batch size rather than table size.

    `merge_fn` reduces rows with the table's schema to one per key, and must not depend on row order or on earlier
    merges. Each batch is stored as a delta and merged with the snapshot on read. Every `fan_in` deltas are compacted
    into one at the next level to limit their number. The snapshot is rewritten only when the deltas reach a quarter
    of its size.
    """

    def __init__(
        self,
        folder: Folder,
        schema: StructType | str,
        merge_fn: Callable[[DataFrame], DataFrame],
        fan_in: int = 32,
        reader_grace: timedelta = timedelta(hours=1),
    ):
        super().__init__(folder, schema, reader_grace)
        self._merge = merge_fn
        self._fan_in = fan_in
        self._sizes: dict[str, int] = {}

    def read(self) -> DataFrame:
        versions = self._current()
        df = self._read_versions(versions)
        return self._merge(df) if len(versions) > 1 else df

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        if self.has_batch(batch_df, batch_id):
            return
        versions = self._current()
        level, to_compact = SNAPSHOT, versions
        if not self._is_snapshot_due(versions):
            level, to_compact = 0, []
            while (
                len(
                    deltas := [
                        name for name in versions if parse_version_level(name) == level
                    ]
                )
                + 1
                >= self._fan_in
            ):
                level, to_compact = level + 1, deltas + to_compact
        self._add_version(
            versions,
            level,
            self._merge(batch_df.unionByName(self._read_versions(to_compact))),
            batch_id,
        )

    def _is_snapshot_due(self, versions: list[str]) -> bool:
        # Versions are immutable, so their sizes can be cached.
        self._sizes = {
            name: self._sizes.get(name) or (self.folder / name).size_in_bytes()
            for name in versions
        }
        snapshot_size, *delta_sizes = self._sizes.values() or [0]
        return sum(delta_sizes) >= _MAX_PENDING_SHARE * snapshot_size
