"""Flag trips that are neither completed nor cancelled within two hours of their request."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from curbwatch.functions.times import parse_iso_timestamp
from curbwatch.functions.values import is_not_true
from curbwatch.operators.decoding import decode
from curbwatch.schemas import LIFECYCLE_EVENT, Feed
from curbwatch.sinks.base import MaterializedBatchSink
from curbwatch.sinks.tables import BatchTable
from curbwatch.sinks.versions import BatchStateTable
from curbwatch.storage import cached
from curbwatch.streaming.app import StreamApp
from curbwatch.streaming.replay import replay
from curbwatch.streaming.timeliness import (
    EVENT_TIME_DELAY,
    SLOW_TRIGGER_INTERVAL,
    is_timely,
)

TRIP_TIMEOUT = timedelta(hours=2)

_MILESTONE_STATUSES = {
    "requested_at": ["REQUESTED"],
    "started_at": ["STARTED"],
    "ended_at": ["COMPLETED", "CANCELLED"],
}
_STALLED_TRIP_SCHEMA = (
    "trip_id string, requested_at timestamp, deadline timestamp, was_started boolean"
)


def add_stalled_trips(app: StreamApp) -> BatchTable:
    """Append each trip that missed its deadline to the `stalled_trips` table, even if it has no further events.

    Spark's state store holds the earliest time of each trip milestone, and each batch updates only its own trips. A
    trip is pending from its first request until broker time has advanced so far that no timely end event can still
    arrive. It is then evaluated exactly once.
    """
    milestones = app.with_end_signal(
        _extract_milestones(app.messages(Feed.LIFECYCLE))
    ).withColumn("batch", F.current_timestamp())
    is_first_request = F.min(
        F.when(F.isnotnull("requested_at"), F.col("batch"))
    ).eqNullSafe(F.max("batch"))
    updates = _merge_milestones(milestones, is_waiting=is_first_request)
    pending_trips = BatchStateTable(app.outputs / "waiting_trips", updates.schema)
    stalled_trips = BatchTable(app.outputs / "stalled_trips", _STALLED_TRIP_SCHEMA)
    max_wait = F.lit(TRIP_TIMEOUT + EVENT_TIME_DELAY + app.partition_lag)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        if pending_trips.has_batch(batch, batch_id):
            return
        with cached(
            _merge_milestones(
                batch.unionByName(pending_trips.read()), F.bool_or("is_waiting")
            )
        ) as trips:
            now_us, input_ended = trips.agg(
                F.unix_micros(F.max("heard_at")), F.bool_or("is_end")
            ).first()
            now = F.timestamp_micros(F.lit(now_us))
            is_pending = (
                F.col("is_waiting")
                & (F.col("request_heard_at") + max_wait >= now)
                & F.lit(not input_ended)
            )
            stalled_trips.write_batch(
                _find_overdue_trips(
                    trips.filter(F.col("is_waiting") & ~is_pending), now
                ),
                batch_id,
            )
            # Also retain the latest rows, since they carry the current broker time into the next batch.
            next_state = trips.withColumn("is_waiting", is_pending).filter(
                F.col("is_waiting") | (F.col("heard_at") == now)
            )
            pending_trips.write_batch(next_state, batch_id)

    app.add(
        "stalled_trips",
        updates,
        MaterializedBatchSink(process_batch),
        "update",
        SLOW_TRIGGER_INTERVAL,
    )
    return stalled_trips


def _extract_milestones(messages: DataFrame) -> DataFrame:
    """Extract trip milestones. Messages outside the clock tolerance get a null trip ID and only advance broker time."""
    lifecycle_events = decode(
        messages, LIFECYCLE_EVENT, ["timestamp_utc", "trip_id", "status"]
    )
    status = F.col("status")
    return lifecycle_events.withColumn(
        "event_time", parse_iso_timestamp("timestamp_utc")
    ).select(
        F.when(is_timely(), F.col("trip_id")).alias("trip_id"),
        F.col("msg_timestamp").alias("heard_at"),
        F.when(status == "REQUESTED", F.col("msg_timestamp")).alias("request_heard_at"),
        *(
            F.when(status.isin(statuses), F.col("event_time")).alias(name)
            for name, statuses in _MILESTONE_STATUSES.items()
        ),
    )


def _merge_milestones(milestones: DataFrame, is_waiting: Column) -> DataFrame:
    return milestones.groupBy("trip_id").agg(
        F.max("heard_at").alias("heard_at"),
        *(
            F.min(name).alias(name)
            for name in ("request_heard_at", *_MILESTONE_STATUSES)
        ),
        F.bool_or("is_end").alias("is_end"),
        is_waiting.alias("is_waiting"),
    )


def _find_overdue_trips(trips: DataFrame, now: Column) -> DataFrame:
    """Return trips that did not end by their deadline, skipping deadlines not yet reached when the input ends."""
    deadline = F.col("requested_at") + F.lit(TRIP_TIMEOUT)
    was_started = (F.col("started_at") <= deadline).eqNullSafe(True)
    return trips.filter(
        is_not_true(F.col("ended_at") <= deadline) & (deadline < now)
    ).select(
        "trip_id",
        "requested_at",
        deadline.alias("deadline"),
        was_started.alias("was_started"),
    )


def stalled_trip_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trips that had not ended two hours after their request."""
    return replay(spark, data_dir, [Feed.LIFECYCLE], add_stalled_trips).read()
