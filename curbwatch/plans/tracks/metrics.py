"""Compute the distance, speed and directness of each trip from its GPS track."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbwatch.functions.geo import distance_m
from curbwatch.operators.ordered import lead_struct, position
from curbwatch.operators.tracks import (
    MAX_SPEED_MPS,
    POINT_COLUMNS,
    build_tracks,
    with_leg,
)
from curbwatch.sources.tables import read_table


def compute_track_metrics(points: DataFrame, max_leg_s: float = 600) -> DataFrame:
    """Compute each trip's point count, distance and duration over valid legs, and straight-line distance.

    Legs with zero duration, a duration over `max_leg_s` or an impossible speed are excluded from both totals.
    """
    tracks = (
        build_tracks(points)
        .scan(point_no=position(), after=lead_struct(*POINT_COLUMNS))
        .rows
    )
    legs = with_leg(tracks, "", "after.").withColumn(
        "counts",
        F.expr(
            f"leg_s > 0 AND leg_s <= {max_leg_s} AND try_divide(leg_m, leg_s) <= {MAX_SPEED_MPS}"
        ),
    )
    endpoint_aggs = [
        F.expr(f"max({axis}) FILTER (WHERE {is_endpoint}) AS {endpoint}_{axis}")
        for endpoint, is_endpoint in (
            ("first", "point_no = 1"),
            ("last", "after IS NULL"),
        )
        for axis in ("lat", "lon")
    ]
    trips = legs.groupBy("trip_id").agg(
        F.expr("count(*) AS points"),
        F.expr("min(event_time) AS first_at"),
        F.expr("max(event_time) AS last_at"),
        F.expr("count_if(counts) AS legs"),
        F.expr("sum(if(counts, leg_m, 0)) AS distance_m"),
        F.expr("sum(if(counts, leg_s, 0)) AS tracked_s"),
        *endpoint_aggs,
    )
    return trips.withColumns(
        {
            "mean_speed_mps": F.try_divide("distance_m", "tracked_s"),
            "straight_m": distance_m("first_", "last_"),
        }
    ).drop("first_lat", "first_lon", "last_lat", "last_lon")


def trip_track_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each trip's driven distance, mean speed and straight-line distance."""
    return compute_track_metrics(read_table(spark, data_dir, "geo_history"))
