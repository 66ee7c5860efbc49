"""Alert when a ride moves significantly away from its destination."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbwatch.functions.geo import distance_m, valid_position
from curbwatch.functions.values import is_not_true
from curbwatch.operators.ordered import order_groups, lag_struct, running_max
from curbwatch.operators.skew import get_hot_group_threshold, join_group_stats
from curbwatch.operators.spans import TimeSpan
from curbwatch.operators.tracks import POINT_COLUMNS
from curbwatch.schemas import Feed
from curbwatch.sinks.base import MaterializedBatchSink, Sink
from curbwatch.sinks.tables import LookbackTable
from curbwatch.sinks.versions import BatchStateTable
from curbwatch.storage import materialize
from curbwatch.streaming.app import StreamApp
from curbwatch.streaming.replay import replay
from curbwatch.streaming.timeliness import (
    EVENT_TIME_DELAY,
    SLOW_TRIGGER_INTERVAL,
    emit_elapsed_periods,
    read_timely_events,
)

_ALERT_SCHEMA = "trip_id string, off_course_at timestamp, lat double, lon double, distance_m double, closest_m double"
_JSON_TIMESTAMP_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}
_PROGRESS_COLUMNS = (*POINT_COLUMNS, "distance_m", "closest_m")
_RIDE_STATE_SCHEMA = (
    "trip_id string, start struct<at: timestamp, lat: double, lon: double>, ended_at timestamp, is_open boolean,"
    " progress struct<event_time: timestamp, lat: double, lon: double, distance_m: double, closest_m: double>"
)


def add_course_alerts(app: StreamApp, leeway_m: float = 1000) -> Sink:
    """Publish an alert when a ride is over `leeway_m` farther from its destination than its closest approach so far.

    A ride runs from the trip's first start event with a valid destination to its first end event, and alerts at most
    once. Both distances must hold for two consecutive points, so a single GPS outlier is ignored. Points are staged
    until the watermarks of both topics have passed them, then evaluated in event-time order. Only the latest point
    and the closest approach are persisted as progress between batches, and only while the ride is open.
    """
    geo_events = read_timely_events(app, Feed.GEO, ["trip_id", "lat", "lon"])
    lifecycle_events = read_timely_events(
        app, Feed.LIFECYCLE, ["trip_id", "status", "destination"]
    )
    staging_table = _add_staging_stream(app, geo_events, lifecycle_events)
    events = staging_table.follow()
    geo_events = events.filter("is_report")
    lifecycle_events = events.filter("NOT is_report")
    is_valid_start = (F.col("status") == "STARTED") & valid_position("destination.")
    milestones = lifecycle_events.filter("trip_id IS NOT NULL").select(
        "trip_id",
        F.when(
            is_valid_start,
            F.expr("struct(event_time AS at, destination.lat, destination.lon)"),
        ).alias("start"),
        F.expr(
            "if(status IN ('COMPLETED', 'CANCELLED'), event_time, NULL) AS ended_at"
        ),
    )
    milestones = milestones.dropna(how="all", subset=["start", "ended_at"])
    # The deduplication state retains every trip ID, so a later message can't reopen a finished trip.
    new_trips = (
        milestones.select("trip_id").dropDuplicates().withColumn("is_open", F.lit(True))
    )
    elapsed_periods = emit_elapsed_periods(
        app, [geo_events, lifecycle_events], "event_time", EVENT_TIME_DELAY
    )

    open_rides = BatchStateTable(app.outputs / "open_rides", _RIDE_STATE_SCHEMA)
    topic = app.topic("course_alerts")

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        if open_rides.has_batch(batch, batch_id):
            return
        rides = _merge_ride_updates(open_rides.read(), batch)
        if elapsed_span := TimeSpan.of(batch, "since", "until"):
            points = (
                staging_table.during(elapsed_span)
                .filter(F.isnotnull("trip_id") & valid_position())
                .select("trip_id", *POINT_COLUMNS)
            )
            rides = materialize(
                _update_ride_progress(rides, points, leeway_m), "advanced-rides"
            )
            topic.write_batch(
                _encode_course_alerts(rides.filter("alert IS NOT NULL")), batch_id
            )
            rides = rides.filter(
                F.isnull("alert")
                & is_not_true(F.unix_micros("ended_at") <= elapsed_span.last_us)
            )
        open_rides.write_batch(rides, batch_id)
        if elapsed_span:
            staging_table.release_before(elapsed_span)

    updates = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True),
        (milestones, new_trips, elapsed_periods),
    )
    app.add(
        "course_alerts", updates, MaterializedBatchSink(process_batch), is_follower=True
    )
    return topic


def _add_staging_stream(
    app: StreamApp, geo_events: DataFrame, lifecycle_events: DataFrame
) -> LookbackTable:
    """Stage both topics' events in a separate stream, because Spark re-reads and re-parses a topic for each use."""
    events = geo_events.selectExpr(
        "true AS is_report", "trip_id", *POINT_COLUMNS
    ).unionByName(
        lifecycle_events.selectExpr(
            "false AS is_report", "trip_id", "event_time", "status", "destination"
        ),
        allowMissingColumns=True,
    )
    staging_table = LookbackTable(
        app.outputs / "course_events", events.schema, "event_time"
    )
    app.add(
        "course_events", events, staging_table, trigger_interval=SLOW_TRIGGER_INTERVAL
    )
    return staging_table


def _merge_ride_updates(rides: DataFrame, updates: DataFrame) -> DataFrame:
    """Merge updates into the open rides, adding newly opened rides and keeping the earliest start and end of each."""
    return (
        rides.unionByName(updates, allowMissingColumns=True)
        .groupBy("trip_id")
        .agg(
            *(
                F.min(name).alias(name)
                for name in ("start", "ended_at", "is_open", "progress")
            )
        )
        .filter("is_open")
    )


def _update_ride_progress(
    rides: DataFrame, points: DataFrame, leeway_m: float
) -> DataFrame:
    """Update each ride's `progress` from the given points, and set `alert` to its first off-course point."""
    # Per-ride tables grow with the batch, so never broadcast them, even if their files look small.
    point_counts = points.groupBy("trip_id").count().hint("merge")
    is_hot_key = F.zeroifnull("count") >= get_hot_group_threshold(points.sparkSession)
    # Include trips without an open ride, so that the points of any hot keys among them are dropped before the shuffle.
    trips = materialize(
        rides.join(point_counts, "trip_id", "full").withColumn("is_busy", is_hot_key),
        "rides",
    )
    trips_with_points = trips.filter("count > 0").select(
        "trip_id", "is_busy", "start", "ended_at", "count"
    )
    point_distances = (
        join_group_stats(
            points, trips_with_points, ["trip_id"], "count", many_groups=True
        )
        .filter(
            F.expr("event_time >= start.at")
            & is_not_true(F.expr("event_time >= ended_at"))
        )
        .select(
            "trip_id",
            "is_busy",
            *POINT_COLUMNS,
            distance_m("", "start."),
            F.expr("double(NULL)"),
        )
    )
    previous_progress = trips.filter("progress IS NOT NULL").select(
        "trip_id", "is_busy", "progress.*"
    )
    timeline = materialize(
        previous_progress.union(point_distances), "courses"
    ).distinct()
    pair_max_distance_m = F.expr(
        "if(before IS NULL, closest_m, greatest(distance_m, before.distance_m))"
    )
    # It is safe to include the current pair in `closest_m`: a pair that sets the minimum is on course anyway.
    is_off_course = (
        F.expr("least(distance_m, before.distance_m) - closest_m") > leeway_m
    )
    ride_updates = (
        order_groups(
            timeline, ["trip_id", "is_busy"], POINT_COLUMNS, is_large="is_busy"
        )
        .scan(before=lag_struct("distance_m"))
        .scan(nearness=running_max(-pair_max_distance_m))
        .rows.withColumn("closest_m", -F.col("nearness"))
        .groupBy("trip_id")
        .agg(
            F.min(
                F.when(
                    F.isnotnull("before") & is_off_course, F.struct(*_PROGRESS_COLUMNS)
                )
            ).alias("alert"),
            F.max(F.struct(*_PROGRESS_COLUMNS)).alias("progress"),
        )
    )
    return (
        trips.filter("is_open")
        .drop("progress")
        .join(ride_updates.hint("merge"), "trip_id", "left")
    )


def _encode_course_alerts(rides: DataFrame) -> DataFrame:
    alerts = rides.select("trip_id", "alert.*").withColumnRenamed(
        "event_time", "off_course_at"
    )
    return alerts.select(
        F.col("trip_id").alias("key"),
        F.to_json(F.struct("*"), _JSON_TIMESTAMP_OPTIONS).alias("value"),
    )


def decode_course_alerts(messages: DataFrame) -> DataFrame:
    """Parse the published JSON alert messages into columns."""
    return messages.select(
        F.inline(F.array(F.from_json("value", _ALERT_SCHEMA, _JSON_TIMESTAMP_OPTIONS)))
    )


def off_course_alert_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alerts for rides that moved over 1 km farther from their destination than their closest approach."""
    return decode_course_alerts(
        replay(spark, data_dir, [Feed.GEO, Feed.LIFECYCLE], add_course_alerts).read()
    )
