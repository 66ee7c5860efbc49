"""Append-only Parquet tables that streams write to."""

import uuid

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructField, StructType

from curbwatch.functions.times import HOUR_US
from curbwatch.operators.spans import TimeSpan
from curbwatch.sinks.base import BatchSink, batch_name
from curbwatch.storage import Folder, OwnedFolder


class ParquetTable:
    """A directory of Parquet files with an explicit schema, which may be given as a DDL string."""

    def __init__(self, folder: Folder, schema: StructType | str):
        self.folder = folder
        fields = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        # Strip field metadata so that a stream's watermark doesn't propagate to readers.
        self.schema = StructType(
            [StructField(field.name, field.dataType) for field in fields]
        )

    def read(self) -> DataFrame:
        """Read the table, returning an empty DataFrame if nothing has been written yet."""
        return self._read_folders(*([self.folder.path] if self.folder.exists() else []))

    def _read_folders(self, *paths: str) -> DataFrame:
        return (
            self.folder.spark.read.schema(self.schema)
            .option("recursiveFileLookup", True)
            .parquet(*paths)
        )


class StreamTable(ParquetTable):
    """A table that a single stream writes to exactly once, using Spark's built-in file sink."""

    def attach(self, writer: DataStreamWriter) -> DataStreamWriter:
        return writer.format("parquet").option("path", self.folder.path)

    def follow(self) -> DataFrame:
        """Read the table as a stream that delivers complete batches in order."""
        return self.folder.spark.readStream.schema(self.schema).parquet(
            self.folder.create().path
        )


class BatchTable(ParquetTable, BatchSink):
    """A table with one subdirectory per micro-batch. Batch writes are idempotent."""

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        name = batch_name(batch_df, batch_id)
        if (self.folder / name).exists():
            # A stateful stream must evaluate the whole batch before it can advance.
            batch_df.write.format("noop").mode("append").save()
        else:
            self.folder.add_table(name, batch_df)


class LookbackTable(ParquetTable, BatchSink):
    """A table that later micro-batches query by time range. Batch writes are idempotent.

    Buffering rows is far cheaper in Parquet than in a state store. Each batch is a directory named after its time
    span. Batches are partitioned by the hour in which they end, so old hourly partitions are never listed.
    """

    def __init__(self, folder: Folder, schema: StructType | str, time_column: str):
        super().__init__(folder, schema)
        self._time_column = time_column
        self._own_folders: dict[OwnedFolder, int] = {}

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        # Observe the time bounds during the write so that the batch is evaluated only once.
        bounds = Observation()
        time_us = F.unix_micros(self._time_column)
        staging_dir = OwnedFolder(
            self.folder.spark, f"{self.folder.path}/_draft-{uuid.uuid4().hex}"
        )
        batch_df.observe(
            bounds, F.min(time_us).alias("first_us"), F.max(time_us).alias("last_us")
        ).write.parquet(staging_dir.path)
        span = TimeSpan(**bounds.get)
        name = f"{span.first_us}_{span.last_us}_{batch_name(batch_df, batch_id)}"
        if (
            span.last_us is None
            or (batch_dir := self._hour_of(span.last_us) / name).exists()
        ):
            staging_dir.discard()
        else:
            staging_dir.move_to(batch_dir)
            self._own_folders[OwnedFolder(batch_dir.spark, batch_dir.path)] = (
                span.last_us
            )

    def _hour_of(self, time_us: int) -> Folder:
        """Return the hourly partition directory for batches ending at `time_us`, creating it if needed."""
        epoch_hour = time_us // HOUR_US
        if not (hour_dir := self.folder / str(epoch_hour)).exists():
            self._own_folders[OwnedFolder(hour_dir.spark, hour_dir.create().path)] = (
                epoch_hour + 1
            ) * HOUR_US - 1
        return hour_dir

    def release_before(self, retained_span: TimeSpan) -> None:
        """Delete the batches and hourly partitions created by this run that end before `retained_span` starts."""
        for folder, last_us in self._own_folders.copy().items():
            if last_us < retained_span.first_us:
                folder.discard()
                del self._own_folders[folder]

    def follow(self) -> DataFrame:
        """Read the table as a stream that delivers complete batches in order."""
        reader = self.folder.spark.readStream.schema(self.schema).option(
            "recursiveFileLookup", True
        )
        return reader.parquet(self.folder.create().path)

    def during(self, span: TimeSpan) -> DataFrame:
        """Return the rows whose timestamp falls within `span`."""
        hour_dirs = [
            self.folder / hour
            for hour in self.folder.children()
            if int(hour) >= span.first_us // HOUR_US
        ]
        batch_paths = [
            f"{hour_dir.path}/{name}"
            for hour_dir in hour_dirs
            for name in hour_dir.children()
            if span.overlaps(TimeSpan(*map(int, name.split("_")[:2])))
        ]
        return self._read_folders(*batch_paths).filter(span.covers(self._time_column))
