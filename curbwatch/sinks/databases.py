"""Storage backends for archive tables: a relational database or a directory of Parquet tables."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from curbwatch.functions.values import finite_or_null
from curbwatch.operators.decoding import MESSAGE_ID
from curbwatch.sinks.base import BatchSink
from curbwatch.sinks.tables import BatchTable
from curbwatch.storage import Folder, cached

type ArchiveTable = BatchTable | JdbcTable


class Database(Protocol):
    """A set of named tables that streams append to."""

    def table(self, name: str, schema: StructType) -> ArchiveTable:
        """Return the named table, which is created on first write."""


@dataclass(frozen=True)
class FolderDatabase:
    """A file-based database with one Parquet table per subdirectory."""

    folder: Folder

    def table(self, name: str, schema: StructType) -> BatchTable:
        return BatchTable(self.folder / name, schema)


@dataclass(frozen=True)
class JdbcDatabase:
    """A JDBC database such as PostgreSQL.

    `properties` are Spark's JDBC options: `user`, `password`, `driver`, `batchsize`, `numPartitions` and so on.
    """

    spark: SparkSession
    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)

    def table(self, name: str, schema: StructType) -> JdbcTable:
        return JdbcTable(self, name)

    def storable(self, df: DataFrame) -> DataFrame:
        """Sanitize values that the database rejects, since any of them would fail the batch on every retry.

        PostgreSQL doesn't allow NUL characters in text, so they are replaced with U+FFFD. Most other databases
        don't support NaN or infinity, so those are replaced with null.
        """
        if self.url.startswith("jdbc:postgresql:"):
            string_cols = [name for name, dtype in df.dtypes if dtype == "string"]
            return df.withColumns(
                {
                    name: F.replace(name, F.lit("\0"), F.lit("\ufffd"))
                    for name in string_cols
                }
            )
        return df.withColumns(
            {
                name: finite_or_null(name)
                for name, dtype in df.dtypes
                if dtype == "double"
            }
        )


class JdbcTable(BatchSink):
    """A relational table to which executors append in parallel.

    Writes are idempotent for rows that include their message partition and offset, even if the batch is retried
    after a complete or partial write. Other rows can't be deduplicated and are appended again.
    """

    def __init__(self, database: JdbcDatabase, name: str):
        self._database = database
        self._name = name

    def read(self, predicates: list[str] | None = None) -> DataFrame:
        """Read the table. If `predicates` are given, read the matching rows with one task per predicate."""
        database = self._database
        return database.spark.read.jdbc(
            database.url,
            self._name,
            predicates=predicates,
            properties=dict(database.properties),
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        if not set(MESSAGE_ID) <= set(batch_df.columns):
            self._append(batch_df)
            return
        with cached(batch_df):
            self._append(self._not_yet_stored(batch_df))

    def _not_yet_stored(self, batch_df: DataFrame) -> DataFrame:
        """Anti-join a batch against the stored rows in its offset ranges, one range per topic partition."""
        offset_ranges = (
            batch_df.groupBy("msg_partition")
            .agg(F.min("msg_offset"), F.max("msg_offset"))
            .collect()
        )
        predicates = [
            f'"msg_partition" = {partition} AND "msg_offset" BETWEEN {min_offset} AND {max_offset}'
            for partition, min_offset, max_offset in offset_ranges
        ]
        # Append an empty DataFrame to create the table if it doesn't exist.
        self._append(batch_df.limit(0))
        return batch_df.join(
            self.read(predicates).select(*MESSAGE_ID), list(MESSAGE_ID), "left_anti"
        )

    def _append(self, df: DataFrame) -> None:
        database = self._database
        writer = database.storable(df).write
        writer.jdbc(
            database.url,
            self._name,
            mode="append",
            properties=dict(database.properties),
        )
