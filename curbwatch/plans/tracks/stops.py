"""Vehicle stop detection within trips."""

from pyspark.sql import DataFrame, SparkSession

from curbwatch.operators.tracks import (
    MIN_STOP_S,
    extract_stops,
    build_tracks_with_neighbours,
)
from curbwatch.sources.tables import read_table


def find_stops(points: DataFrame, min_duration_s: float = MIN_STOP_S) -> DataFrame:
    """Return each run of consecutive stationary legs lasting at least `min_duration_s`, located at its first point."""
    return extract_stops(build_tracks_with_neighbours(points), min_duration_s)


def trip_stops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report stops of two minutes or more in each trip."""
    return find_stops(read_table(spark, data_dir, "geo_history"))
