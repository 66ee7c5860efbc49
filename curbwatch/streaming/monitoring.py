"""Progress logging for streaming queries."""

import logging
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQueryListener
from pyspark.sql.streaming.listener import (
    QueryProgressEvent,
    QueryStartedEvent,
    QueryTerminatedEvent,
)

_LOG = logging.getLogger(__name__)


class ProgressLogger(StreamingQueryListener):
    """Logs one line per micro-batch, and an error if a watermark dropped rows.

    Watermark delays cover all on-time messages. Rows are dropped only when a topic partition falls behind the others
    by more than the allowed partition lag, in which case the output must be rebuilt with a replay.
    """

    def onQueryStarted(self, event: QueryStartedEvent) -> None:
        _LOG.info("Started stream %s with id %s", event.name, event.id)

    def onQueryProgress(self, event: QueryProgressEvent) -> None:
        progress = event.progress
        _LOG.info(
            "Stream %s finished batch %s in %s ms",
            progress.name,
            progress.batchId,
            progress.batchDuration,
        )
        if num_dropped := sum(
            operator.numRowsDroppedByWatermark for operator in progress.stateOperators
        ):
            _LOG.error(
                "Stream %s dropped %s rows as too late in batch %s",
                progress.name,
                num_dropped,
                progress.batchId,
            )

    def onQueryTerminated(self, event: QueryTerminatedEvent) -> None:
        _LOG.info("Stream %s %s", event.id, "failed" if event.exception else "stopped")


@contextmanager
def progress_logged(spark: SparkSession) -> Iterator[None]:
    """Log the progress of the session's streaming queries for the duration of a `with` block."""
    listener = ProgressLogger()
    spark.streams.addListener(listener)
    try:
        yield
    finally:
        spark.streams.removeListener(listener)
