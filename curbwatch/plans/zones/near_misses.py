"""Trips that came close to a danger zone without a GPS point inside it."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbwatch.functions.geo import valid_position
from curbwatch.functions.polygons import edge_distance_m
from curbwatch.operators.geofence import ZoneIndex
from curbwatch.sources.tables import read_table

_EDGE_TOLERANCE_M = 0.001


def find_near_misses(
    points: DataFrame, zones: DataFrame, within_m: float = 200
) -> DataFrame:
    """Return the minimum distance from each trip to each zone it came within `within_m` of but never entered."""
    positions = points.filter(F.isnotnull("trip_id") & valid_position()).select(
        "trip_id", "lat", "lon"
    )
    return (
        ZoneIndex(zones, margin_m=within_m + 1)
        .around(positions)
        .withColumn("edge", F.expr("explode_outer(if(is_inside, NULL, edges))"))
        .withColumn("gap_m", edge_distance_m("edge"))
        .groupBy("trip_id", "zone_id")
        .agg(F.bool_or("is_inside").alias("entered"), F.min("gap_m").alias("closest"))
        .filter(~F.col("entered") & (F.col("closest") <= within_m))
        .selectExpr(
            "trip_id",
            "zone_id",
            f"if(closest < {_EDGE_TOLERANCE_M}, 0, closest) AS distance_m",
        )
    )


def zone_near_misses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trips that passed within 200 metres of a danger zone without entering it."""
    return find_near_misses(
        read_table(spark, data_dir, "geo_history"),
        read_table(spark, data_dir, "danger_zones"),
    )
