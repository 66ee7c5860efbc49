"""Kafka and file-based topic sinks. Both take `key` and `value` columns and provide at-least-once delivery."""

import uuid
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from curbwatch.sinks.base import BatchSink
from curbwatch.storage import Folder


@dataclass(frozen=True)
class KafkaSink:
    """A Kafka topic sink. `extra_options` are passed to the connector, for authentication or producer tuning."""

    brokers: str
    topic: str
    extra_options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def options(self) -> dict[str, str]:
        return {
            "kafka.bootstrap.servers": self.brokers,
            "topic": self.topic,
            **self.extra_options,
        }

    def attach(self, writer: DataStreamWriter) -> DataStreamWriter:
        return writer.format("kafka").options(**self.options())

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Publish a micro-batch from within a batch handler."""
        batch_df.write.format("kafka").options(**self.options()).save()


class FolderTopicSink(BatchSink):
    """A file-based sink that emulates a topic. As with Kafka, a retried batch produces duplicates."""

    def __init__(self, folder: Folder):
        self._folder = folder.create()

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self._folder.add_table(f"segment-{uuid.uuid4().hex}", batch_df)

    def read(self) -> DataFrame:
        reader = self._folder.spark.read.schema("key string, value string")
        return reader.option("recursiveFileLookup", True).parquet(self._folder.path)
