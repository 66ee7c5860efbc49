"""An outbox of alert push notifications, throttled per rider.

Delivery is the responsibility of the outbox consumer.
"""

from datetime import timedelta
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from curbwatch.operators.alerts import DEFAULT_THRESHOLD, raises_alert
from curbwatch.operators.decoding import MESSAGE_ID, decode
from curbwatch.operators.spacing import throttle_timelines
from curbwatch.schemas import GEO_EVENT, Feed
from curbwatch.sinks.base import CachedBatchSink
from curbwatch.sinks.tables import BatchTable
from curbwatch.sinks.versions import BatchStateTable
from curbwatch.storage import cached
from curbwatch.streaming.alerts import add_repeatable_alerts
from curbwatch.streaming.app import StreamApp
from curbwatch.streaming.replay import replay

_KEY_COLUMNS = ["user_id", "notified_at"]
_KEY_SCHEMA = "user_id string, notified_at timestamp"
_POINT_COLUMNS = ("source_event_id", "trip_id", "lat", "lon")
_NOTIFICATION_SCHEMA = (
    f"{_KEY_SCHEMA}, source_event_id string, trip_id string, lat double, lon double"
)


class NotificationOutputs(NamedTuple):
    """The outbox table and the suppressed alert counts per batch and notification."""

    outbox: BatchTable
    suppressed: BatchTable

    def read(self) -> DataFrame:
        """Read the outbox, adding `suppressed_before`: alerts suppressed since the rider's previous notification."""
        totals = (
            self.suppressed.read()
            .groupBy(*_KEY_COLUMNS)
            .agg(F.sum("alerts").alias("alerts"))
        )
        # This window holds one row per cooldown period, regardless of the rider's alert volume.
        previous_count = F.lag("alerts").over(
            Window.partitionBy("user_id").orderBy("notified_at")
        )
        joined = self.outbox.read().join(totals, _KEY_COLUMNS, "left")
        return joined.select(
            *_KEY_COLUMNS,
            *_POINT_COLUMNS,
            F.zeroifnull(previous_count).alias("suppressed_before"),
        )


def add_notifications(
    app: StreamApp,
    threshold: float = DEFAULT_THRESHOLD,
    pause: timedelta = timedelta(minutes=10),
) -> NotificationOutputs:
    """Publish every repeatable alert, and append at most one per rider every `pause` to `notification_outbox`.

    Alerts are evaluated in broker-time order within their micro-batch. Late alerts are not dropped: one that arrives
    after a newer notification for the same rider counts as suppressed by that notification. Only cooldowns that may
    still be active are persisted between batches, so they survive restarts.
    """
    add_repeatable_alerts(app, threshold)
    alerts = (
        decode(
            app.messages(Feed.GEO), GEO_EVENT, ["user_id", "event_id", *_POINT_COLUMNS]
        )
        .filter(F.isnotnull("user_id") & raises_alert(threshold))
        .withColumnRenamed("event_id", "source_event_id")
        .select(
            "user_id",
            F.col("msg_timestamp").alias("at"),
            F.struct(*MESSAGE_ID, *_POINT_COLUMNS).alias("point"),
        )
    )
    outputs = NotificationOutputs(
        BatchTable(app.outputs / "notification_outbox", _NOTIFICATION_SCHEMA),
        BatchTable(app.outputs / "suppressed_alerts", f"{_KEY_SCHEMA}, alerts long"),
    )
    cooldowns = BatchStateTable(app.outputs / "notification_pauses", _KEY_SCHEMA)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        if cooldowns.has_batch(batch, batch_id):
            return
        with cached(
            _build_alert_timelines(batch, cooldowns.read())
        ) as timelines, cached(
            _select_notifications(timelines, pause)
        ) as notifications:
            new_notifications = notifications.filter("is_new").select(
                *_KEY_COLUMNS, *(f"point.{name}" for name in _POINT_COLUMNS)
            )
            outputs.outbox.write_batch(new_notifications, batch_id)
            suppressed = notifications.selectExpr(
                *_KEY_COLUMNS, "weight - int(is_new) AS alerts"
            ).filter("alerts > 0")
            outputs.suppressed.write_batch(suppressed, batch_id)
            expiry_cutoff = batch.agg(F.max("at")).scalar() - F.lit(
                pause + app.partition_lag
            )
            latest = notifications.groupBy("user_id").agg(
                F.max("notified_at").alias("notified_at")
            )
            cooldowns.write_batch(
                latest.filter(F.col("notified_at") > expiry_cutoff), batch_id
            )

    app.add("notifications", alerts, CachedBatchSink(process_batch))
    return outputs


def _build_alert_timelines(alerts: DataFrame, cooldowns: DataFrame) -> DataFrame:
    """Return the alert count and first `point` per rider and timestamp, starting at the rider's last notification."""
    new_alerts = alerts.join(cooldowns, "user_id", "left").selectExpr(
        "user_id",
        "greatest(at, notified_at) AS at",
        "1L AS weight",
        "true AS is_new",
        "point",
    )
    return (
        new_alerts.union(cooldowns.selectExpr(*_KEY_COLUMNS, "0L", "false", "NULL"))
        .groupBy("user_id", "at")
        .agg(
            F.sum("weight").alias("weight"),
            F.bool_and("is_new").alias("is_new"),
            F.min("point").alias("point"),
        )
    )


def _select_notifications(timelines: DataFrame, pause: timedelta) -> DataFrame:
    throttled = throttle_timelines(timelines, ["user_id"], pause).join(
        timelines.drop("weight"), ["user_id", "at"]
    )
    return throttled.withColumnRenamed("at", "notified_at")


def alert_notification_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the notification outbox, throttled to at most one alert per rider every ten minutes."""
    return replay(spark, data_dir, [Feed.GEO], add_notifications).read()
