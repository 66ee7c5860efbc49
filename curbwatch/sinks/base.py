"""Shared sink interfaces, base classes and helpers."""

from abc import ABC, abstractmethod
from collections.abc import Callable
from functools import partial, reduce
from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from curbwatch.storage import cached, materialize, scratch_scope

# Scratch data written by a handler is deleted after each micro-batch.
type BatchHandler = Callable[[DataFrame, int], None]


class Sink(Protocol):
    """Interface for the output destination of a stream."""

    def attach(self, writer: DataStreamWriter) -> DataStreamWriter:
        """Configure a stream writer to write to this sink."""


class BatchSink(ABC):
    """Base class for `foreachBatch` sinks. The last micro-batch is replayed after a crash."""

    @abstractmethod
    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch."""

    def attach(self, writer: DataStreamWriter) -> DataStreamWriter:
        return writer.foreachBatch(self.write_batch)


class SkipEmptySink(BatchSink):
    """A sink wrapper that skips empty micro-batches, so they don't open connections or create tables."""

    def __init__(self, sink: BatchSink):
        self._sink = sink

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        if not batch_df.isEmpty():
            self._sink.write_batch(batch_df, batch_id)


class CachedBatchSink(BatchSink):
    """A sink that caches each micro-batch for reuse and passes non-empty ones to a handler."""

    def __init__(self, handler: BatchHandler):
        self._handle = handler

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(), cached(batch_df):
            # count() evaluates every partition, which a stateful stream needs in order to commit its state.
            if batch_df.count():
                self._handle(batch_df, batch_id)


class MaterializedBatchSink(CachedBatchSink):
    """A sink for stateful streams that materializes micro-batches to scratch storage instead of caching them.

    A cached batch keeps its lineage, so every task reading it would send metrics for all state partitions to the
    driver. Materializing evaluates each partition once, which commits the state, and truncates the lineage.
    """

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            materialized_df = materialize(batch_df, "batch")
            if not materialized_df.isEmpty():
                self._handle(materialized_df, batch_id)


class MultiplexedStreams(MaterializedBatchSink):
    """A union of several streams, exposed as `rows`, so that they share offsets, a watermark and micro-batches.

    In each micro-batch, every branch's rows are dispatched to its handler, in the order given. Empty branches are
    skipped.
    """

    def __init__(self, *branches: tuple[DataFrame, BatchHandler]):
        super().__init__(self._hand_out)
        self._branches = branches
        tagged_streams = (
            stream.withColumn("_branch", F.lit(index))
            for index, (stream, _) in enumerate(branches)
        )
        self.rows = reduce(
            partial(DataFrame.unionByName, allowMissingColumns=True), tagged_streams
        )

    def _hand_out(self, batch_df: DataFrame, batch_id: int) -> None:
        for index in sorted(batch_df.agg(F.collect_set("_branch")).first()[0]):
            stream, handler = self._branches[index]
            handler(
                batch_df.filter(F.col("_branch") == index).select(*stream.columns),
                batch_id,
            )


def batch_name(batch_df: DataFrame, batch_id: int) -> str:
    """Return a unique micro-batch name that is stable across retries.

    Batch ids restart at 0 with a new checkpoint, so the name includes the streaming query id.
    """
    query_id = (
        batch_df.sparkSession.sparkContext.getLocalProperty("sql.streaming.queryId")
        or "manual"
    )
    return f"batch-{query_id}-{batch_id}"
