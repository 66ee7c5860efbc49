"""Flag payments made in a danger zone where the driver has no recent GPS activity."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbwatch.functions.values import is_not_true
from curbwatch.operators.decoding import MESSAGE_ID
from curbwatch.operators.skew import join_group_stats
from curbwatch.schemas import Feed
from curbwatch.sinks.base import MaterializedBatchSink
from curbwatch.sinks.tables import BatchTable
from curbwatch.storage import materialize
from curbwatch.streaming.app import StreamApp
from curbwatch.streaming.replay import replay
from curbwatch.streaming.timeliness import EVENT_TIME_DELAY, read_timely_events

_LOOKBACK_MINUTES = 30
_LOOKBACK = f"INTERVAL {_LOOKBACK_MINUTES} MINUTES"
_JOIN_KEYS = ("driver_id", "zone_id", "window")
_PAYMENT_COLUMNS = ("payment_id", "trip_id", "amount", "currency")
_SUSPECT_PAYMENT_SCHEMA = (
    "msg_partition int, msg_offset long, zone_id long, payment_id string, trip_id string, driver_id string,"
    " paid_at timestamp, amount double, currency string"
)


def add_zone_fraud_check(app: StreamApp) -> BatchTable:
    """Append a row to `suspect_payments` per payment and containing zone with no recent GPS point from the driver.

    The streams are joined by window to avoid pairing every payment with every point. Windows span two lookback
    intervals and slide by one, and each payment is assigned to the window whose second half contains it. For each
    driver and zone, only the last GPS timestamp in the first half and the first in the second half are needed. These
    are emitted with the window's payments once the watermarks of both topics pass the window end.
    """
    payments = _read_events_in_zones(
        app, Feed.PAYMENT, *MESSAGE_ID, *_PAYMENT_COLUMNS
    ).withColumn("paid_us", F.unix_micros("event_time"))
    points = _read_events_in_zones(app, Feed.GEO).withColumn(
        "seen_us", F.unix_micros("event_time")
    )
    window = F.window(
        "event_time", f"{2 * _LOOKBACK_MINUTES} minutes", f"{_LOOKBACK_MINUTES} minutes"
    )
    in_second_half = F.expr(f"event_time >= window.start + {_LOOKBACK}")
    windows = (
        payments.unionByName(points, allowMissingColumns=True)
        .withColumn("window", window)
        .filter(F.isnull("paid_us") | in_second_half)
        .groupBy(*_JOIN_KEYS, *MESSAGE_ID, *_PAYMENT_COLUMNS, "paid_us")
        .agg(
            F.max(F.when(~in_second_half, F.col("seen_us"))).alias(
                "last_of_first_half"
            ),
            F.min(F.when(in_second_half, F.col("seen_us"))).alias(
                "first_of_second_half"
            ),
        )
    )
    table = BatchTable(app.outputs / "suspect_payments", _SUSPECT_PAYMENT_SCHEMA)

    def write_suspect_payments(closed_windows: DataFrame, batch_id: int) -> None:
        table.write_batch(
            _find_unmatched_payments(closed_windows).select(*table.schema.names),
            batch_id,
        )

    app.add("suspect_payments", windows, MaterializedBatchSink(write_suspect_payments))
    return table


def _read_events_in_zones(app: StreamApp, feed: Feed, *columns: str) -> DataFrame:
    fields = ["driver_id", "lat", "lon", *columns]
    events = (
        read_timely_events(app, feed, fields)
        .filter("driver_id IS NOT NULL")
        .select("event_time", *fields)
    )
    # Apply the watermark before the zone filter, or it would stall while no payment falls inside a zone.
    events = app.watermark(events, "event_time", EVENT_TIME_DELAY)
    return app.zones.containing(events).select(
        "event_time", "driver_id", "zone_id", *columns
    )


def _find_unmatched_payments(windows: DataFrame) -> DataFrame:
    window_stats = windows.groupBy(*_JOIN_KEYS).agg(
        F.count("paid_us").alias("payments"),
        F.timestamp_micros(F.max("last_of_first_half")).alias("seen_before"),
        F.timestamp_micros(F.min("first_of_second_half")).alias("seen_next"),
    )
    payment_window_stats = materialize(window_stats.filter("payments > 0"), "sightings")
    payments = windows.filter("paid_us IS NOT NULL").withColumn(
        "paid_at", F.timestamp_micros("paid_us")
    )
    joined = join_group_stats(
        payments, payment_window_stats, _JOIN_KEYS, "payments", many_groups=True
    )
    return joined.filter(
        is_not_true(
            F.expr(f"seen_before >= paid_at - {_LOOKBACK} OR seen_next <= paid_at")
        )
    )


def payment_zone_fraud_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return payments made in a danger zone where the driver had no GPS point in the preceding 30 minutes."""
    return replay(
        spark, data_dir, [Feed.PAYMENT, Feed.GEO], add_zone_fraud_check
    ).read()
