"""Detect gaps in each trip's GPS signal."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbwatch.functions.geo import valid_position
from curbwatch.operators.tracks import MAX_REPORT_GAP_S, POINT_COLUMNS
from curbwatch.schemas import Feed
from curbwatch.sinks.tables import BatchTable
from curbwatch.streaming.app import StreamApp
from curbwatch.streaming.replay import replay
from curbwatch.streaming.timeliness import (
    EVENT_TIME_DELAY,
    SLOW_TRIGGER_INTERVAL,
    read_timely_events,
)

_SEGMENT_COLUMNS = ("began_us", "last_us", "last_lat", "last_lon")


def add_gps_silences(app: StreamApp) -> BatchTable:
    """Append each gap of over two minutes between a trip's points to the `gps_silences` table.

    Session windows merge points into segments of continuous signal, regardless of arrival order. Even a high-volume
    trip has at most one segment per two minutes. A downstream query reads the segments and finds the gaps between
    them. It retains each trip's segments in the state store indefinitely.
    """
    points = read_timely_events(app, Feed.GEO, ["trip_id", "lat", "lon"]).filter(
        F.isnotnull("trip_id") & valid_position()
    )
    segments = (
        app.watermark(
            points.select("trip_id", *POINT_COLUMNS), "event_time", EVENT_TIME_DELAY
        )
        .groupBy(
            "trip_id", F.session_window("event_time", f"{MAX_REPORT_GAP_S} seconds")
        )
        .agg(
            F.min("event_time").alias("began_at"),
            F.max(F.struct(*POINT_COLUMNS)).alias("last"),
        )
        .select(
            "trip_id",
            F.unix_micros("began_at"),
            F.unix_micros("last.event_time"),
            "last.lat",
            "last.lon",
        )
        .toDF("trip_id", *_SEGMENT_COLUMNS)
    )
    gaps = _find_new_gaps(
        app.add_table(
            "signal_stretches", segments, trigger_interval=SLOW_TRIGGER_INTERVAL
        ).follow()
    )
    table = BatchTable(app.outputs / "gps_silences", gaps.schema)
    app.add("gps_silences", gaps, table, "update", is_follower=True)
    return table


def _find_new_gaps(segments: DataFrame) -> DataFrame:
    """Return the gap preceding each new segment. A micro-batch accesses state only for the trips it contains."""
    # In a streaming query this is the micro-batch timestamp, which is stable across retries.
    batch_timestamp = F.current_timestamp()
    return (
        segments.withColumn("batch", batch_timestamp)
        .groupBy("trip_id")
        .agg(
            F.sort_array(F.collect_list(F.struct(*_SEGMENT_COLUMNS, "batch"))).alias(
                "earlier"
            )
        )
        .withColumn("later", F.slice("earlier", 2, F.size("earlier")))
        .select("trip_id", F.inline(F.arrays_zip("earlier", "later")))
        .filter(F.col("later.batch") == batch_timestamp)
        .selectExpr(
            "trip_id",
            "timestamp_micros(earlier.last_us) AS silent_from",
            "timestamp_micros(later.began_us) AS silent_until",
            "(later.began_us - earlier.last_us) / 1e6 AS silent_s",
            "earlier.last_lat",
            "earlier.last_lon",
        )
    )


def gps_silence_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each trip's GPS signal gaps of more than two minutes, with the last known position."""
    return replay(spark, data_dir, [Feed.GEO], add_gps_silences).read()
