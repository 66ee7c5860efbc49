"""Trip visits to danger zones, with entry, exit and dwell times."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbwatch.functions.times import seconds_between
from curbwatch.operators.geofence import ZoneIndex
from curbwatch.operators.ordered import (
    lead_struct,
    order_groups,
    position,
    lag_struct,
    running_sum,
)
from curbwatch.operators.tracks import build_tracks
from curbwatch.sources.tables import read_table
from curbwatch.storage import materialize


def find_visits(points: DataFrame, zones: DataFrame) -> DataFrame:
    """Group a trip's consecutive points inside a zone into visits. `left_at` is null if the track ends inside."""
    tracks = (
        build_tracks(points)
        .scan(point_no=position(), after=lead_struct("event_time"))
        .rows
    )
    points_in_zones = materialize(
        ZoneIndex(zones)
        .containing(tracks)
        .selectExpr(
            "trip_id",
            "zone_id",
            "point_no",
            "event_time",
            "after.event_time AS next_time",
        ),
        "points-in-zones",
    )
    new_visit_flag = F.expr("if(before.point_no = point_no - 1, 0, 1)")
    return (
        order_groups(points_in_zones, ["trip_id", "zone_id"], ["point_no"])
        .scan(before=lag_struct("point_no"))
        .scan(visit_no=running_sum(new_visit_flag))
        .rows.groupBy("trip_id", "zone_id", "visit_no")
        .agg(
            F.min("event_time").alias("entered_at"),
            F.max("event_time").alias("last_inside_at"),
            F.max_by("next_time", "point_no").alias("left_at"),
            seconds_between("min(event_time)", "max(event_time)").alias("dwell_s"),
            F.count("*").alias("points"),
        )
    )


def zone_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the times at which each trip entered and left each danger zone."""
    return find_visits(
        read_table(spark, data_dir, "geo_history"),
        read_table(spark, data_dir, "danger_zones"),
    )
