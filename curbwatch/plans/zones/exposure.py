"""Requested pickup and drop-off counts per danger zone."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbwatch.functions.polygons import is_usable_ring
from curbwatch.operators.geofence import ZoneIndex
from curbwatch.sources.tables import read_table


def measure_exposure(lifecycle: DataFrame, zones: DataFrame) -> DataFrame:
    """Return every zone with a polygon validity flag and its distinct pickup, drop-off and rider counts."""
    endpoints = lifecycle.filter(
        "status = 'REQUESTED' AND trip_id IS NOT NULL"
    ).selectExpr(
        "trip_id",
        "user_id",
        "stack(2, true, origin_lat, origin_lon, false, destination_lat, destination_lon) AS (is_pickup, lat, lon)",
    )
    counts = (
        ZoneIndex(zones)
        .containing(endpoints)
        .groupBy("zone_id")
        .agg(
            F.expr("count(DISTINCT if(is_pickup, trip_id, NULL)) AS pickups"),
            F.expr("count(DISTINCT if(is_pickup, NULL, trip_id)) AS dropoffs"),
            F.expr("count(DISTINCT user_id) AS riders"),
        )
    )
    all_zones = zones.select(
        "zone_id", "zone_name", is_usable_ring("ring").alias("usable")
    )
    return all_zones.join(counts, "zone_id", "left").fillna(
        0, ["pickups", "dropoffs", "riders"]
    )


def zone_pickup_dropoff_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count pickups, drop-offs and riders per danger zone, flagging invalid polygons."""
    return measure_exposure(
        read_table(spark, data_dir, "lifecycle_history"),
        read_table(spark, data_dir, "danger_zones"),
    )
