"""Enrichment of alerts with the trip's state at the time of the alert."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from curbwatch.functions.values import status_rank
from curbwatch.operators.alerts import raises_alert
from curbwatch.operators.asof import asof_join
from curbwatch.operators.decoding import with_event_time
from curbwatch.operators.trips import filter_trip_events
from curbwatch.sources.tables import read_table


def add_trip_context(points: DataFrame, lifecycle: DataFrame) -> DataFrame:
    """As-of join each distinct alert to its trip's latest status event at or before it; unmatched alerts get nulls.

    Timestamp ties are broken by the most advanced status, then by ride type and city in ascending order.
    """
    alerts = (
        with_event_time(points.filter(raises_alert()))
        .selectExpr("event_id AS source_event_id", "trip_id", "event_time")
        .distinct()
    )
    dedup_window = Window.partitionBy("trip_id", "event_time").orderBy(
        status_rank("status").desc(),
        F.desc("status"),
        F.asc_nulls_last("ride_type"),
        F.asc_nulls_last("origin_city"),
    )
    trip_states = (
        filter_trip_events(lifecycle.filter("status IS NOT NULL"))
        .withColumn("choice", F.row_number().over(dedup_window))
        .filter("choice = 1")
        .selectExpr(
            "trip_id",
            "status AS trip_status",
            "event_time AS status_at",
            "ride_type",
            "origin_city",
        )
    )
    return asof_join(alerts, trip_states, ["trip_id"], "event_time", "status_at")


def alert_trip_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each alert with its trip's status, ride type and city as of the alert time."""
    return add_trip_context(
        read_table(spark, data_dir, "geo_history"),
        read_table(spark, data_dir, "lifecycle_history"),
    )
