"""Windowed streaming aggregations. Each event-time window is appended to its table once, when it closes."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbwatch.functions.geo import grid_cell, valid_position
from curbwatch.functions.times import MINUTE_US, period_number
from curbwatch.operators.alerts import DEFAULT_THRESHOLD, raises_alert
from curbwatch.schemas import Feed
from curbwatch.sinks.tables import StreamTable
from curbwatch.sinks.upsert import UpsertTable
from curbwatch.sources.tables import union_feeds
from curbwatch.streaming.app import StreamApp
from curbwatch.streaming.replay import replay
from curbwatch.streaming.timeliness import EVENT_TIME_DELAY, read_timely_events


def add_alert_rate(app: StreamApp, threshold: float = DEFAULT_THRESHOLD) -> StreamTable:
    """Write the share of GPS points that raise an alert to `alert_rate`, per 1-hour window sliding every 15 minutes."""
    points = read_timely_events(app, Feed.GEO, ["event_id"]).select(
        "event_time", raises_alert(threshold).alias("alerts")
    )
    window_counts = (
        app.watermark(points, "event_time", EVENT_TIME_DELAY)
        .groupBy(F.window("event_time", "1 hour", "15 minutes"))
        .agg(F.count("*").alias("points"), F.count_if("alerts").alias("alerts"))
    )
    columns = [
        "window.start AS window_start",
        "points",
        "alerts",
        "alerts / points AS alert_share",
    ]
    return app.add_table("alert_rate", window_counts.selectExpr(*columns))


def add_topic_throughput(app: StreamApp) -> UpsertTable:
    """Upsert message and byte counts per topic partition and 5-minute broker-time window into `topic_throughput`.

    Each batch is merged into its windows immediately, without a watermark, so late messages are never dropped.
    """
    metrics = {
        "messages": F.sum,
        "payload_bytes": F.sum,
        "max_payload_bytes": F.max,
        "last_offset": F.max,
    }
    keys = ["feed", "msg_partition", "window_start"]

    def merge_metrics(df: DataFrame) -> DataFrame:
        return df.groupBy(*keys).agg(
            *(agg_func(name).alias(name) for name, agg_func in metrics.items())
        )

    window_start = F.timestamp_micros(
        period_number("msg_timestamp", 5 * MINUTE_US) * (5 * MINUTE_US)
    )
    payload_bytes = F.expr("bigint(coalesce(octet_length(msg_value), 0))")
    messages = union_feeds(app.messages_in_any_order)
    updates = messages.select(
        "feed",
        "msg_partition",
        window_start,
        F.expr("1L"),
        payload_bytes,
        payload_bytes,
        "msg_offset",
    )
    updates = updates.toDF(*keys, *metrics)
    table = UpsertTable(app.outputs / "topic_throughput", updates.schema, merge_metrics)
    app.add("topic_throughput", updates, table)
    return table


def add_zone_occupancy(app: StreamApp) -> StreamTable:
    """Write distinct point, trip and driver counts per danger zone and 15-minute window to `zone_occupancy`."""
    points = read_timely_events(
        app, Feed.GEO, ["event_id", "trip_id", "driver_id", "lat", "lon"]
    )
    unpivoted_ids = app.zones.containing(points).selectExpr(
        "event_time",
        "zone_id",
        "stack(3, 'points', event_id, 'trips', trip_id, 'drivers', driver_id) AS (kind, id)",
    )
    counts = count_distinct_per_window(
        app, [unpivoted_ids], ["zone_id"], ["points", "trips", "drivers"]
    )
    return app.add_table(
        "zone_occupancy",
        counts.select("zone_id", "window_start", "points", "trips", "drivers"),
    )


def add_supply_and_demand(app: StreamApp, cells_per_degree: int = 100) -> StreamTable:
    """Write ride request and driver counts, and their ratio, per grid cell and 15-minute window to `supply_demand`."""
    demand = (
        read_timely_events(app, Feed.LIFECYCLE, ["trip_id", "status", "origin"])
        .filter(
            F.expr("status = 'REQUESTED' AND trip_id IS NOT NULL")
            & valid_position("origin.")
        )
        .select(
            "event_time",
            *grid_cell(cells_per_degree, "origin."),
            F.lit("requests").alias("kind"),
            "trip_id"
        )
        .withColumnRenamed("trip_id", "id")
    )
    supply = (
        read_timely_events(app, Feed.GEO, ["driver_id", "lat", "lon"])
        .filter(F.isnotnull("driver_id") & valid_position())
        .select(
            "event_time",
            *grid_cell(cells_per_degree),
            F.lit("drivers").alias("kind"),
            "driver_id"
        )
        .withColumnRenamed("driver_id", "id")
    )
    counts = count_distinct_per_window(
        app, [demand, supply], ["cell_y", "cell_x"], ["requests", "drivers"]
    )
    return app.add_table(
        "supply_demand",
        counts.withColumn("requests_per_driver", F.try_divide("requests", "drivers")),
    )


def count_distinct_per_window(
    app: StreamApp,
    streams: Sequence[DataFrame],
    keys: Sequence[str],
    kinds: Sequence[str],
    window_duration: str = "15 minutes",
) -> DataFrame:
    """Return the exact count of distinct non-null `id` values of each `kind`, per `event_time` window and `keys`.

    Structured Streaming has no exact distinct count, and a set per window would grow without bound. Instead, one
    aggregation deduplicates the IDs and a second counts them. Both use partial aggregation before the shuffle. Each
    stream has its own watermark, so windows wait for the slowest stream.
    """
    events = reduce(
        DataFrame.unionByName,
        (app.watermark(df, "event_time", EVENT_TIME_DELAY) for df in streams),
    )
    return (
        events.groupBy(F.window("event_time", window_duration), *keys, "kind", "id")
        .agg(F.bool_or(F.isnotnull("id")).alias("counts"))
        .groupBy("window", *keys)
        .agg(
            *(
                F.count_if(F.col("counts") & (F.col("kind") == kind)).alias(kind)
                for kind in kinds
            )
        )
        .selectExpr("window.start AS window_start", *keys, *kinds)
    )


def alert_rate_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of GPS points that raise an alert, per 1-hour sliding window."""
    return replay(spark, data_dir, [Feed.GEO], add_alert_rate).read()


def topic_throughput_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return throughput metrics per topic partition and 5-minute window."""
    return replay(
        spark, data_dir, list(Feed), add_topic_throughput, keeps_state=False
    ).read()


def zone_occupancy_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return point, trip and driver counts per danger zone and 15-minute window."""
    return replay(spark, data_dir, [Feed.GEO], add_zone_occupancy).read()


def supply_demand_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ride request and driver counts per grid cell and 15-minute window."""
    return replay(
        spark, data_dir, [Feed.GEO, Feed.LIFECYCLE], add_supply_and_demand
    ).read()
