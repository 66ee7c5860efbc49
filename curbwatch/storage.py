"""Shared file system utilities and scratch tables that survive executor loss."""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

_SCRATCH_SCOPE: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


class Folder:
    """A path on any Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self._location = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
        self._files = self._location.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path}/{name}")

    def parent(self) -> Folder:
        return Folder(
            self.spark, self._files.makeQualified(self._location).getParent().toString()
        )

    def exists(self) -> bool:
        return self._files.exists(self._location)

    def is_mounted(self) -> bool:
        """Return whether the path is on a local or mounted file system rather than HDFS or an object store."""
        return self._files.getUri().getScheme() == "file"

    def create(self) -> Folder:
        self._files.mkdirs(self._location)
        return self

    def children(self) -> list[str]:
        """Return the sorted entry names, excluding those Spark treats as hidden. Empty if the folder is missing."""
        if not self.exists():
            return []
        names = (
            status.getPath().getName()
            for status in self._files.listStatus(self._location)
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def size_in_bytes(self) -> int:
        return self._files.getContentSummary(self._location).getLength()

    def move_to(self, target: Folder) -> None:
        if target.exists() or not self._files.rename(self._location, target._location):
            raise OSError(f"Cannot move {self.path} to {target.path}")

    def add_table(
        self, name: str, rows: DataFrame, partition_by: Sequence[str] = ()
    ) -> OwnedFolder:
        """Atomically write `rows` as Parquet to the new subfolder `name`."""
        staging_dir = self / f"_draft-{uuid.uuid4().hex}"
        table_dir = self / name
        rows.write.parquet(staging_dir.path, partitionBy=list(partition_by))
        staging_dir.move_to(table_dir)
        return OwnedFolder(self.spark, table_dir.path)

    def add_note(self, name: str, text: str) -> None:
        """Atomically create a small text file."""
        staging_file = self / f"_draft-{uuid.uuid4().hex}"
        output_stream = self._files.create(staging_file._location, False)
        try:
            output_stream.write(text.encode())
        finally:
            output_stream.close()
        staging_file.move_to(self / name)

    def read_note(self, name: str) -> str:
        input_stream = self._files.open((self / name)._location)
        try:
            return bytes(input_stream.readAllBytes()).decode()
        finally:
            input_stream.close()


class OwnedFolder(Folder):
    """A folder created by the current run. Only these folders support deletion."""

    def discard(self) -> None:
        self._files.delete(self._location, True)

    def keep_only(self, names: Sequence[str]) -> bool:
        """Delete subfolders not in `names`, then this folder if it is empty. Return whether it still exists."""
        for name in set(self.children()).difference(names):
            OwnedFolder(self.spark, f"{self.path}/{name}").discard()
        if not self.children():
            self.discard()
        return self.exists()


class ScratchFolder(OwnedFolder):
    """A unique temporary folder in shared storage, deleted when its `scratch_scope` or the application exits."""

    def __init__(self, spark: SparkSession, label: str):
        super().__init__(spark, f"{get_shared_root(spark)}/{label}-{uuid.uuid4().hex}")
        self.create()
        if scope := _SCRATCH_SCOPE.get():
            scope.callback(self.discard)
        else:
            self._files.deleteOnExit(self._location)

    def hold(self, rows: DataFrame) -> DataFrame:
        """Write `rows` to this folder and read them back to truncate their lineage."""
        return write_table(rows, f"{self.path}/rows")


class RollingTable:
    """The working table of an iterative job. Retains only the latest version to bound lineage and storage use."""

    def __init__(self, label: str):
        self._label = label
        self._current: ScratchFolder | None = None

    def replace(self, rows: DataFrame) -> DataFrame:
        """Write `rows` as the new version and read them back. The previous version is deleted."""
        previous_dir, self._current = self._current, ScratchFolder(
            rows.sparkSession, self._label
        )
        materialized_df = self._current.hold(rows)
        if previous_dir:
            previous_dir.discard()
        return materialized_df


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the scratch folders created in a `with` block on exit. Required in long-running applications."""
    with ExitStack() as scope:
        scope.callback(_SCRATCH_SCOPE.reset, _SCRATCH_SCOPE.set(scope))
        yield


def get_shared_root(spark: SparkSession) -> str:
    """The folder that all executors can reach: `spark.checkpoint.dir`.

    Only a session that runs on one machine may do without the setting.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise ValueError(
            "Set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="curbwatch-"))
    return sc.getCheckpointDir()


def scratch_path(spark: SparkSession, name: str) -> str:
    """Return an unused path in shared storage for this run's temporary output."""
    return f"{ScratchFolder(spark, name).path}/{name}"


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache `rows` for the duration of a `with` block. Partitions lost with an executor are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Materialize `rows` in a scratch table so that downstream steps can reuse them without recomputation."""
    return ScratchFolder(rows.sparkSession, label).hold(rows)


def write_table(rows: DataFrame, path: str | None) -> DataFrame:
    """Write a new Parquet table to `path`, or to scratch storage if no path is given, and read it back.

    Fails if the path already exists; nothing is overwritten.
    """
    path = path or scratch_path(rows.sparkSession, "table")
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
