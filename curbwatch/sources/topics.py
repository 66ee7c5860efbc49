"""Streaming topic sources: Kafka, or a directory of Parquet files that emulates it.

Both use the `curbwatch.schemas.MESSAGE` schema, so jobs can use them interchangeably.
"""

import json
import re
from collections.abc import Mapping
from dataclasses import dataclass, field, replace
from typing import Protocol, Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from curbwatch.schemas import MESSAGE
from curbwatch.storage import Folder

_START_MARKER_FILE = "start.json"
# Per-task input limits for each micro-batch of a rate-limited source.
_MESSAGES_PER_TASK = 500_000
_STORED_BYTES_PER_TASK = 64 * 2**20


class TopicSource(Protocol):
    """Interface for reading a topic's messages as a stream."""

    def stream(self, spark: SparkSession, notes: Folder) -> DataFrame:
        """Stream the topic's messages. `notes` is a writable metadata directory stored with the checkpoints."""

    def rate_limited(self, tasks: int) -> Self:
        """Return this source with a batch size limit scaled to `tasks`, keeping any existing limit.

        With a rate limit, a backlog no longer arrives in timestamp order.
        """


@dataclass(frozen=True)
class KafkaSource:
    """A Kafka topic source. `extra_options` are passed to the connector, for rate limits or authentication."""

    brokers: str
    topic: str
    starting_offsets: str = "latest"
    extra_options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def options(self) -> dict[str, str]:
        return {
            "kafka.bootstrap.servers": self.brokers,
            "subscribe": self.topic,
            "startingOffsets": self.starting_offsets,
            # After an outage longer than the retention period, resume from the earliest available offset.
            "failOnDataLoss": "false",
            **self.extra_options,
        }

    def stream(self, spark: SparkSession, notes: Folder) -> DataFrame:
        return from_kafka_records(
            spark.readStream.format("kafka").options(**self.options()).load()
        )

    def rate_limited(self, tasks: int) -> Self:
        limit = {"maxOffsetsPerTrigger": str(tasks * _MESSAGES_PER_TASK)}
        return replace(self, extra_options={**limit, **self.extra_options})


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Rename the columns of Spark's Kafka source to match the `MESSAGE` schema."""
    return records.select(
        *(F.col(name.removeprefix("msg_")).alias(name) for name in MESSAGE.names)
    )


@dataclass(frozen=True)
class FolderSource:
    """A source that reads messages from a Parquet file, or a directory where files arrive in broker timestamp order.

    It emulates a topic: `latest` skips existing messages on the first start but not after a restart. If `expire`
    is set, files deleted before they are read are ignored. With `max_batch_bytes`, a backlog is split into
    micro-batches of whole files, oldest first.
    """

    path: str
    starting_offsets: str = "earliest"
    max_batch_bytes: int | None = None
    expire: bool = True

    def __post_init__(self):
        if self.starting_offsets not in ("earliest", "latest"):
            raise ValueError(
                f"A folder starts at 'earliest' or 'latest', not at {self.starting_offsets!r}"
            )

    def stream(self, spark: SparkSession, notes: Folder) -> DataFrame:
        reader = spark.readStream.schema(MESSAGE).options(
            recursiveFileLookup=True, ignoreMissingFiles=self.expire
        )
        if self.max_batch_bytes:
            reader = reader.option("maxBytesPerTrigger", self.max_batch_bytes)
        messages = reader.parquet(_to_literal_glob(self.path))
        if not (notes / _START_MARKER_FILE).exists():
            start_position = (
                self._end_of_backlog(spark)
                if self.starting_offsets == "latest"
                else None
            )
            notes.add_note(_START_MARKER_FILE, json.dumps(start_position))
        start_position = json.loads(notes.read_note(_START_MARKER_FILE))
        return (
            messages.filter(_is_after_position(**start_position))
            if start_position
            else messages
        )

    def rate_limited(self, tasks: int) -> Self:
        return replace(
            self, max_batch_bytes=self.max_batch_bytes or tasks * _STORED_BYTES_PER_TASK
        )

    def _end_of_backlog(self, spark: SparkSession) -> dict | None:
        """Return the latest broker timestamp and each partition's last offset at that time, or None if empty."""
        if not Folder(spark, self.path).exists():
            return None
        backlog = (
            spark.read.schema(MESSAGE)
            .option("recursiveFileLookup", True)
            .parquet(self.path)
        )
        broker_us = F.unix_micros("msg_timestamp")
        last_us = backlog.agg(F.max(broker_us)).first()[0]
        if last_us is None:
            return None
        last_offsets = (
            backlog.filter(broker_us == last_us)
            .groupBy("msg_partition")
            .agg(F.max("msg_offset"))
        )
        return {
            "last_us": last_us,
            "last_offsets": [tuple(row) for row in last_offsets.collect()],
        }


def _is_after_position(last_us: int, last_offsets: list[tuple[int, int]]) -> Column:
    offsets = ", ".join(f"{partition}, {offset}L" for partition, offset in last_offsets)
    return F.expr(
        f"msg_timestamp > timestamp_micros({last_us}) OR (msg_timestamp = timestamp_micros({last_us})"
        f" AND coalesce(msg_offset > try_element_at(map({offsets}), msg_partition), true))"
    )


def _to_literal_glob(path: str) -> str:
    """Return a glob matching only this path. Unlike a plain path, it may refer to a file or not exist yet."""
    return re.sub(r"([^/]+)/*$", r"{\1}", path)
