"""Danger zone crossings between consecutive GPS points, which point-in-polygon tests alone would miss."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbwatch.functions.times import seconds_between
from curbwatch.operators.geofence import ZoneIndex
from curbwatch.operators.ordered import lead_struct, position
from curbwatch.operators.tracks import MAX_REPORT_GAP_S, POINT_COLUMNS, build_tracks
from curbwatch.sources.tables import read_table

# Longer legs are treated as GPS errors rather than real movement.
_MAX_LEG_DEGREES = 0.05


def find_crossings(points: DataFrame, zones: DataFrame) -> DataFrame:
    """Return leg-zone pairs where the leg's line segment crosses the zone boundary with both endpoints outside."""
    legs = (
        build_tracks(points)
        .scan(point_no=position(), after=lead_struct(*POINT_COLUMNS))
        .rows.filter(
            seconds_between("event_time", "after.event_time") <= MAX_REPORT_GAP_S
        )
        .filter(
            F.expr("greatest(abs(after.lat - lat), abs(after.lon - lon))")
            <= _MAX_LEG_DEGREES
        )
    )
    return (
        ZoneIndex(zones)
        .crossed_by(legs, "", "after.")
        .selectExpr(
            "trip_id",
            "point_no",
            "zone_id",
            "event_time AS from_time",
            "after.event_time AS to_time",
        )
    )


def zone_crossings_between_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report trip legs that pass through a danger zone between two points outside it."""
    return find_crossings(
        read_table(spark, data_dir, "geo_history"),
        read_table(spark, data_dir, "danger_zones"),
    )
