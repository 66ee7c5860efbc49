"""Upsert tables with the current state of every trip and the last known position of every driver.

Each value is stored with the ordering key of its source event. Merging keeps the value with the highest
key, so late messages are always processed but never overwrite newer data.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from curbwatch.functions.geo import valid_position
from curbwatch.operators.decoding import DELIVERY_ORDER, decode, with_event_time
from curbwatch.schemas import LIFECYCLE_EVENT, Feed
from curbwatch.sinks.upsert import UpsertTable
from curbwatch.streaming.app import StreamApp
from curbwatch.streaming.replay import replay
from curbwatch.streaming.timeliness import read_timely_events

_TRIP_VALUE_COLUMNS = ("status", "driver_id", "estimated_price")
_POSITION_VALUE_COLUMNS = ("trip_id", "lat", "lon", "status")


def add_trip_states(app: StreamApp) -> UpsertTable:
    """Upsert each trip's latest status, driver and price, and its first and last event times, into `trip_states`."""
    messages = app.messages_in_any_order(Feed.LIFECYCLE)
    decoded = decode(
        messages, LIFECYCLE_EVENT, ["timestamp_utc", "trip_id", *_TRIP_VALUE_COLUMNS]
    )
    updates = with_event_time(decoded.dropna(subset=["trip_id", "status"])).select(
        "trip_id",
        F.col("event_time").alias("updated_at"),
        F.col("event_time").alias("first_seen_at"),
        *_TRIP_VALUE_COLUMNS,
        *(
            F.when(F.isnotnull(name), _event_order_key()).alias(f"{name}_from")
            for name in _TRIP_VALUE_COLUMNS
        ),
    )
    table = UpsertTable(app.outputs / "trip_states", updates.schema, _merge_trip_states)
    app.add("trip_states", updates, table)
    return table


def _merge_trip_states(rows: DataFrame) -> DataFrame:
    return rows.groupBy("trip_id").agg(
        F.max("updated_at").alias("updated_at"),
        F.min("first_seen_at").alias("first_seen_at"),
        *(F.max_by(name, f"{name}_from").alias(name) for name in _TRIP_VALUE_COLUMNS),
        *(F.max(f"{name}_from").alias(f"{name}_from") for name in _TRIP_VALUE_COLUMNS),
    )


def add_driver_positions(app: StreamApp) -> UpsertTable:
    """Upsert each driver's latest timely, valid GPS point, by event time, into `driver_positions`."""
    points = read_timely_events(app, Feed.GEO, ["driver_id", *_POSITION_VALUE_COLUMNS])
    updates = points.filter(F.isnotnull("driver_id") & valid_position()).select(
        "driver_id",
        F.col("event_time").alias("seen_at"),
        *_POSITION_VALUE_COLUMNS,
        _event_order_key().alias("position_from"),
    )
    table = UpsertTable(
        app.outputs / "driver_positions", updates.schema, _merge_driver_positions
    )
    app.add("driver_positions", updates, table)
    return table


def _merge_driver_positions(rows: DataFrame) -> DataFrame:
    latest = F.max_by(
        F.struct("seen_at", *_POSITION_VALUE_COLUMNS, "position_from"), "position_from"
    )
    return (
        rows.groupBy("driver_id")
        .agg(latest.alias("latest"))
        .select("driver_id", "latest.*")
    )


def _event_order_key() -> Column:
    return F.struct("event_time", *DELIVERY_ORDER)


def trip_state_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the lifecycle topic in micro-batches and return the current state of every trip."""
    table = replay(
        spark,
        data_dir,
        [Feed.LIFECYCLE],
        add_trip_states,
        keeps_state=False,
        min_batches=3,
    )
    return table.read().select(
        "trip_id",
        "status",
        "updated_at",
        "first_seen_at",
        "driver_id",
        "estimated_price",
    )


def driver_position_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the GPS topic in micro-batches and return every driver's last known position."""
    table = replay(
        spark,
        data_dir,
        [Feed.GEO],
        add_driver_positions,
        keeps_state=False,
        min_batches=3,
    )
    return table.read().drop("position_from")
