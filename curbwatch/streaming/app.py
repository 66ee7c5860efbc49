"""Manage a group of streaming queries that share sources, sinks and a lifecycle."""

from __future__ import annotations

import threading
from collections.abc import Callable, Iterator, Mapping
from contextlib import AbstractContextManager, ExitStack, contextmanager
from dataclasses import dataclass, field
from datetime import timedelta
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, NumericType, StringType
from pyspark.sql.streaming import StreamingQuery

from curbwatch.operators.geofence import ZoneIndex
from curbwatch.schemas import Feed
from curbwatch.session import get_shuffle_parallelism, scheduler_pool, session_options
from curbwatch.sinks.base import Sink
from curbwatch.sinks.databases import Database, FolderDatabase
from curbwatch.sinks.tables import StreamTable
from curbwatch.sinks.topics import FolderTopicSink
from curbwatch.sources.topics import TopicSource
from curbwatch.storage import Folder

DEFAULT_PARTITION_LAG = timedelta(minutes=15)

_END_OF_TIME = "timestamp'9000-01-01 00:00:00Z'"
_END_MARKER_FILE = "end.txt"
_POLL_INTERVAL_S = 0.1
# A query copies the session config on startup, so only one may start at a time.
_START_LOCK = threading.Lock()

# Keep state on local disk instead of the heap, and upload only the changelog with each batch.
_LARGE_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the state row count would cost an extra read for every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # Merge sessions locally first, so a hot key shuffles a few rows instead of all its points.
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
}
# Renames are atomic on a mounted file system. The default manager would spawn several processes per checkpoint file.
_MOUNTED_CHECKPOINT_CONF = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
}
# Update mode emits nothing when the watermark advances, so state eviction can wait for the next batch with data.
_UPDATE_MODE_CONF = {"spark.sql.streaming.noDataMicroBatches.enabled": "false"}


@dataclass(frozen=True)
class _Stream:
    rows: DataFrame
    sink: Sink
    output_mode: str
    trigger_interval: str | None
    is_follower: bool


@dataclass
class StreamApp:
    """Registers and runs the streams defined by jobs. Each has its own checkpoint and progresses independently."""

    spark: SparkSession
    sources: Mapping[Feed, TopicSource]
    checkpoints: Folder
    outputs: Folder
    """Root folder for Parquet tables, and for the file-based fallbacks if no database or topic sink is configured."""
    database: Database | None = None
    topic_sink: Callable[[str], Sink] | None = None
    """Factory that returns the sink for an output topic role, such as `alerts`."""
    danger_zones: Callable[[], DataFrame] | None = None
    partition_lag: timedelta = DEFAULT_PARTITION_LAG
    """Maximum allowed read lag between topic partitions. Added to every watermark delay."""
    state_partitions: int | None = None
    """Number of state store partitions, fixed on first start. Uses the session setting if None."""
    name_suffix: str = ""
    """Query name suffix that avoids collisions with other instances of the same jobs in the session."""
    _streams: dict[str, _Stream] = field(default_factory=dict, init=False, repr=False)
    _inputs: dict[Feed, DataFrame] = field(default_factory=dict, init=False, repr=False)
    _is_stopping: bool = field(default=False, init=False, repr=False)

    def messages(self, feed: Feed) -> DataFrame:
        """Return an input topic's stream. All uses within one query see the same messages in each batch."""
        if feed not in self._inputs:
            self._inputs[feed] = self.sources[feed].stream(
                self.spark, self.checkpoints / "sources" / feed
            )
        return self._inputs[feed]

    def messages_in_any_order(self, feed: Feed) -> DataFrame:
        """Return a rate-limited topic stream for order-independent jobs. A backlog is read in bounded batches."""
        source = self.sources[feed].rate_limited(get_shuffle_parallelism(self.spark))
        return source.stream(self.spark, self.checkpoints / "sources" / feed)

    @cached_property
    def zones(self) -> ZoneIndex:
        if self.danger_zones is None:
            raise ValueError("This job needs a table of danger zones")
        return ZoneIndex(self.danger_zones())

    def archive(self) -> Database:
        """Return the database for archive tables."""
        return self.database or FolderDatabase(self.outputs)

    def topic(self, role: str) -> Sink:
        """Return the sink for an output topic."""
        return (
            self.topic_sink(role)
            if self.topic_sink
            else FolderTopicSink(self.outputs / role)
        )

    def add(
        self,
        name: str,
        df: DataFrame,
        sink: Sink,
        output_mode: str = "append",
        trigger_interval: str | None = None,
        is_follower: bool = False,
    ) -> None:
        """Register a stream. `trigger_interval` defaults to the application's interval.

        A follower reads another stream's output, so `catch_up` runs it after the upstream queries.
        """
        if name in self._streams:
            raise ValueError(f"A stream named {name} has already been declared")
        self._streams[name] = _Stream(
            df, sink, output_mode, trigger_interval, is_follower
        )

    def add_table(
        self,
        name: str,
        df: DataFrame,
        trigger_interval: str | None = None,
        is_follower: bool = False,
    ) -> StreamTable:
        """Register a stream that appends to a Parquet table of the same name."""
        table = StreamTable(self.outputs / name, df.schema)
        self.add(
            name, df, table, trigger_interval=trigger_interval, is_follower=is_follower
        )
        return table

    def with_end_signal(self, df: DataFrame) -> DataFrame:
        """Add an `is_end` column that is true only in the otherwise null sentinel row triggered by `end_input`."""
        sentinel_df = self._end_signal.select(F.lit(True).alias("is_end"))
        return df.withColumn("is_end", F.lit(False)).unionByName(
            sentinel_df, allowMissingColumns=True
        )

    def watermark(self, df: DataFrame, time_col: str, delay: timedelta) -> DataFrame:
        """Apply a watermark of `delay` plus the partition lag, which `end_input` can advance past all rows.

        A watermark only advances with new data, so a stream would otherwise never emit its final windows. End of
        input is signaled by a sentinel row with a far-future timestamp, filtered out right after the watermark.
        """
        sentinel_df = self._end_signal.select(
            *(
                (
                    F.expr(_END_OF_TIME)
                    if col.name == time_col
                    else _sentinel_value(col.dataType)
                )
                for col in df.schema
            )
        )
        total_delay = f"{(delay + self.partition_lag).total_seconds():.0f} seconds"
        return (
            df.union(sentinel_df)
            .withWatermark(time_col, total_delay)
            .filter(f"{time_col} < {_END_OF_TIME}")
        )

    def run(self, trigger_interval: str) -> None:
        """Run all streams concurrently until one terminates or a stop is requested, then stop them all.

        If a stream fails, its exception is propagated.
        """
        with self.running(trigger_interval) as queries:
            while not self._is_stopping:
                if any(query.awaitTermination(_POLL_INTERVAL_S) for query in queries):
                    return

    def request_stop(self) -> None:
        """Make `run`, `catch_up` or `drain` stop their streams and return. Safe to call from a signal handler."""
        self._is_stopping = True

    def running(
        self, trigger_interval: str
    ) -> AbstractContextManager[list[StreamingQuery]]:
        """Return a context manager that starts all streams, yields their queries and stops them on exit."""
        return self._started(list(self._streams), trigger_interval)

    def catch_up(self) -> None:
        """Process all currently available messages, then stop. A later run resumes from the checkpoints."""
        for is_follower in (False, True):
            names = [
                name
                for name, stream in self._streams.items()
                if stream.is_follower == is_follower
            ]
            with self._started(names, trigger_interval=None) as queries:
                while queries and not self._is_stopping:
                    queries = [
                        query
                        for query in queries
                        if not query.awaitTermination(_POLL_INTERVAL_S)
                    ]

    def end_input(self) -> None:
        """Signal that input ends with the next micro-batch, after which all open windows are flushed.

        This is irreversible: queries using these checkpoints will treat any further message as late data.
        """
        if not (self._signals() / _END_MARKER_FILE).exists():
            self._signals().add_note(_END_MARKER_FILE, "end of input\n")

    def drain(self) -> None:
        """Process all currently available messages, flush all open windows and permanently end the input."""
        self.catch_up()
        if not self._is_stopping:
            self.end_input()
            self.catch_up()

    def _signals(self) -> Folder:
        return self.checkpoints / "signals"

    @cached_property
    def _end_signal(self) -> DataFrame:
        return self.spark.readStream.text(self._signals().create().path)

    @contextmanager
    def _started(
        self, names: list[str], trigger_interval: str | None
    ) -> Iterator[list[StreamingQuery]]:
        """Start the named streams and stop each on exit, even if stopping another one fails."""
        if not self._streams:
            raise ValueError("No stream has been declared")
        with ExitStack() as stack:
            queries = []
            for name in names:
                queries.append(self._start(name, trigger_interval))
                stack.callback(queries[-1].stop)
            yield queries

    def _start(self, name: str, trigger_interval: str | None) -> StreamingQuery:
        stream = self._streams[name]
        writer = stream.rows.writeStream.queryName(name + self.name_suffix).outputMode(
            stream.output_mode
        )
        if trigger_interval:
            writer = writer.trigger(
                processingTime=stream.trigger_interval or trigger_interval
            )
        else:
            writer = writer.trigger(availableNow=True)
        with _START_LOCK, session_options(
            self.spark, self._session_options(stream)
        ), scheduler_pool(self.spark, name):
            return stream.sink.attach(
                writer.option("checkpointLocation", (self.checkpoints / name).path)
            ).start()

    def _session_options(self, stream: _Stream) -> dict[str, str]:
        """Return the Spark config for starting a stream. Explicit session settings take precedence over defaults."""
        defaults = {
            **_LARGE_STATE_CONF,
            **(_MOUNTED_CHECKPOINT_CONF if self.checkpoints.is_mounted() else {}),
            **(_UPDATE_MODE_CONF if stream.output_mode == "update" else {}),
        }
        options = {
            key: value
            for key, value in defaults.items()
            if self.spark.conf.get(key, None) is None
        }
        if self.state_partitions:
            options["spark.sql.shuffle.partitions"] = str(self.state_partitions)
        return options


def _sentinel_value(data_type: DataType) -> Column:
    """Return a placeholder that is a valid key or coordinate, so that no filter drops the sentinel row."""
    return F.lit(1 if isinstance(data_type, (StringType, NumericType)) else None).cast(
        data_type
    )
