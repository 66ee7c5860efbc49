"""Detect impossible jumps in driver positions, which may indicate faulty GPS, spoofing or a shared account."""

from pyspark.sql import DataFrame, SparkSession

from curbwatch.operators.ordered import position, lag_struct
from curbwatch.operators.tracks import (
    MAX_SPEED_MPS,
    POINT_COLUMNS,
    build_tracks,
    with_leg,
)
from curbwatch.sources.tables import read_table


def find_jumps(points: DataFrame, min_distance_m: float = 500) -> DataFrame:
    """Return pairs of consecutive points per driver, across trips, whose implied speed exceeds `MAX_SPEED_MPS`.

    `min_distance_m` filters out normal GPS jitter between near-simultaneous points.
    """
    tracks = (
        build_tracks(points, owner="driver_id")
        .scan(point_no=position(), before=lag_struct(*POINT_COLUMNS))
        .rows
    )
    return (
        with_leg(tracks, "before.", "")
        .filter(f"leg_m > greatest({min_distance_m}, {MAX_SPEED_MPS} * leg_s)")
        .selectExpr(
            "driver_id",
            "point_no",
            "before.event_time AS from_time",
            "event_time AS to_time",
            "leg_m AS distance_m",
            "try_divide(leg_m, leg_s) AS speed_mps",
        )
    )


def gps_jump_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return driver position changes that imply an impossible vehicle speed."""
    return find_jumps(read_table(spark, data_dir, "geo_history"))
