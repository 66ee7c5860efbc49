"""Sessionize each driver's GPS activity."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from curbwatch.functions.times import DAY_US, HOUR_US, MINUTE_US, period_number
from curbwatch.operators.skew import join_group_stats
from curbwatch.operators.spans import TimeSpan
from curbwatch.schemas import Feed
from curbwatch.sinks.base import MultiplexedStreams
from curbwatch.sinks.tables import BatchTable, LookbackTable, ParquetTable
from curbwatch.storage import Folder, OwnedFolder, materialize
from curbwatch.streaming.app import StreamApp
from curbwatch.streaming.replay import replay
from curbwatch.streaming.timeliness import (
    EVENT_TIME_DELAY,
    SLOW_TRIGGER_INTERVAL,
    read_timely_events,
)

# An inactivity gap of at least this duration ends a session.
_SESSION_GAP_US = 30 * MINUTE_US
_DRIVER_SLOT_KEYS = ["driver_id", "slot"]
_SESSION_SCHEMA = "driver_id string, session_start timestamp, session_end timestamp"
_NUM_DRIVER_BUCKETS = 256


def add_driver_sessions(app: StreamApp) -> BatchTable:
    """Append each closed session to the `driver_sessions` table, with its distinct point and trip counts.

    A session can last for weeks, so its state holds only two timestamps rather than a set of IDs. The IDs are
    written to a table as they arrive and counted from there when the session closes.
    """
    points = (
        read_timely_events(app, Feed.GEO, ["driver_id", "event_id", "trip_id"])
        .filter("driver_id IS NOT NULL")
        .select("driver_id", "event_time", "event_id", "trip_id")
    )
    # Spark merges session windows that share a boundary, so shorten the gap by one microsecond.
    closed_sessions = (
        app.watermark(
            points.select("driver_id", "event_time"), "event_time", EVENT_TIME_DELAY
        )
        .groupBy(
            "driver_id",
            F.session_window("event_time", f"{_SESSION_GAP_US - 1} microseconds"),
        )
        .agg(
            F.min("event_time").alias("session_start"),
            F.max("event_time").alias("session_end"),
        )
        .drop("session_window")
    )
    activity_store = DriverActivityStore(app.outputs / "driver_activity", points.schema)
    table = BatchTable(
        app.outputs / "driver_sessions",
        f"{_SESSION_SCHEMA}, points bigint, trips bigint",
    )

    def write_session_counts(sessions: DataFrame, batch_id: int) -> None:
        table.write_batch(
            count_session_events_and_trips(
                sessions, activity_store.close(sessions, batch_id)
            ),
            batch_id,
        )

    branches = MultiplexedStreams(
        (points, activity_store.recent.write_batch),
        (closed_sessions, write_session_counts),
    )
    app.add(
        "driver_sessions",
        branches.rows,
        branches,
        trigger_interval=SLOW_TRIGGER_INTERVAL,
    )
    return table


class DriverActivityStore(ParquetTable):
    """Stores the points of open sessions, partitioned so that read cost does not grow with history.

    All points are retained in `recent` for a day, which covers nearly every session. After that, points of sessions
    that are still open are archived by period and driver bucket, and the rest expire. A long-running session reads
    only its own bucket's partitions, which are deleted once no open session in that bucket overlaps them.
    """

    def __init__(self, folder: Folder, schema: StructType | str):
        super().__init__(folder / "lasting", schema)
        self.recent = LookbackTable(folder / "recent", schema, "event_time")
        self._closed = LookbackTable(folder / "closed", _SESSION_SCHEMA, "session_end")
        self._own_periods: list[OwnedFolder] = []

    def close(self, sessions: DataFrame, batch_id: int) -> DataFrame:
        """Mark `sessions` closed and return a superset of their points. They must end after all those closed before."""
        first_end_us = TimeSpan.of(sessions, "session_end", "session_end").first_us
        self._set_aside(until_us=(first_end_us - DAY_US) // HOUR_US * HOUR_US)
        self._closed.write_batch(sessions, batch_id)
        span = TimeSpan.of(sessions, "session_start", "session_end")
        since_us = self._recent_since_us()
        recent_points = self.recent.during(
            TimeSpan(max(span.first_us, since_us), span.last_us)
        )
        periods = [
            self.folder / end_us
            for end_us in self.folder.children()
            if int(end_us) > span.first_us
        ]
        if not periods:
            return recent_points
        long_sessions = sessions.filter(F.unix_micros("session_start") < since_us)
        buckets = {
            f"group={bucket}"
            for bucket in long_sessions.agg(F.collect_set(_driver_bucket())).first()[0]
        }
        paths = [
            f"{period.path}/{bucket}"
            for period in periods
            for bucket in buckets.intersection(period.children())
        ]
        return recent_points.union(self._read_folders(*paths))

    def _recent_since_us(self) -> int:
        """Return the end of the latest archived period, taken from its folder name.

        Defaults to one day before the epoch, which precedes any on-time event.
        """
        return max(map(int, self.folder.children()), default=-DAY_US)

    def _set_aside(self, until_us: int) -> None:
        period = TimeSpan(self._recent_since_us(), until_us - 1)
        expiring_points = self.recent.during(period)
        if period.first_us >= until_us or not expiring_points.inputFiles():
            return
        closed_slots = _explode_sessions_by_slot(
            self._closed.during(TimeSpan(period.first_us, until_us + 2 * DAY_US))
        )
        open_points = expiring_points.withColumn(
            "slot", period_number("event_time", _SESSION_GAP_US)
        ).join(closed_slots, _DRIVER_SLOT_KEYS, "left_anti")
        open_points = open_points.select(
            *self.schema.names, _driver_bucket().alias("group")
        ).hint("rebalance", "group")
        new_dir = self.folder.add_table(
            str(until_us), open_points, partition_by=["group"]
        )
        # A period is longer than the session gap, so every open session has points in the latest period.
        self._own_periods = [
            old_dir
            for old_dir in self._own_periods
            if old_dir.keep_only(new_dir.children())
        ] + [new_dir]
        for table in (self.recent, self._closed):
            table.release_before(TimeSpan(until_us, until_us))


def _driver_bucket() -> Column:
    return F.pmod(F.hash("driver_id"), F.lit(_NUM_DRIVER_BUCKETS))


def _explode_sessions_by_slot(sessions: DataFrame) -> DataFrame:
    """Return one row per session and overlapping time slot."""
    slots = F.sequence(
        period_number("session_start", _SESSION_GAP_US),
        period_number("session_end", _SESSION_GAP_US),
    )
    return sessions.withColumn("slot", F.explode(slots))


def count_session_events_and_trips(sessions: DataFrame, points: DataFrame) -> DataFrame:
    """Add distinct event and trip ID counts to each session.

    Time slots are as long as the session gap, so a driver's sessions never share one and an equi-join on the slot
    finds each point's session. Long sessions are spread across tasks, and the points of a hot slot aren't shuffled.
    """
    slotted_points = points.withColumn(
        "slot", period_number("event_time", _SESSION_GAP_US)
    )
    slot_counts = _explode_sessions_by_slot(sessions).join(
        slotted_points.groupBy(*_DRIVER_SLOT_KEYS).count(), _DRIVER_SLOT_KEYS
    )
    return (
        join_group_stats(
            slotted_points,
            materialize(slot_counts, "session-slots"),
            _DRIVER_SLOT_KEYS,
            "count",
        )
        .groupBy(*sessions.columns)
        .agg(
            F.count_distinct("event_id").alias("points"),
            F.count_distinct("trip_id").alias("trips"),
        )
    )


def driver_sessions_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each driver's working sessions, using a 30-minute GPS inactivity gap."""
    return replay(spark, data_dir, [Feed.GEO], add_driver_sessions).read()
