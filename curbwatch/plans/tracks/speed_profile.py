"""Traffic speed by grid cell and hour of day."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from curbwatch.functions.geo import grid_cell
from curbwatch.functions.times import solar_hour_number
from curbwatch.operators.ordered import lead_struct
from curbwatch.operators.tracks import (
    POINT_COLUMNS,
    filter_plausible_legs,
    build_tracks,
)
from curbwatch.sources.tables import read_table


def profile_speeds(
    points: DataFrame, cells_per_degree: int = 100, min_tracked_s: float = 120
) -> DataFrame:
    """Compute the count and mean speed of plausible legs by starting grid cell and local hour of day.

    `free_flow_mps` is the cell's highest mean speed among hours with at least `min_tracked_s` of driving, or null
    if no hour qualifies. `congestion` is the hour's fractional slowdown relative to that speed.
    """
    legs = filter_plausible_legs(
        build_tracks(points).scan(after=lead_struct(*POINT_COLUMNS)).rows, "", "after."
    )
    local_hour = F.pmod(solar_hour_number("event_time", F.col("lon")), F.lit(24)).cast(
        "int"
    )
    hourly_stats = legs.groupBy(
        *grid_cell(cells_per_degree), local_hour.alias("local_hour")
    ).agg(
        F.expr("count(*) AS legs"),
        F.expr("round(sum(leg_s), 6) AS tracked_s"),
        F.expr("sum(leg_m) / sum(leg_s) AS mean_speed_mps"),
    )
    reliable_speed = F.when(
        F.col("tracked_s") >= min_tracked_s, F.col("mean_speed_mps")
    )
    profile = hourly_stats.withColumn(
        "free_flow_mps",
        F.max(reliable_speed).over(Window.partitionBy("cell_y", "cell_x")),
    )
    speed_ratio = F.try_divide(
        F.least("mean_speed_mps", "free_flow_mps"), "free_flow_mps"
    )
    return profile.withColumn("congestion", 1 - speed_ratio)


def road_speed_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report mean speed and congestion per grid cell and local hour of day."""
    return profile_speeds(read_table(spark, data_dir, "geo_history"))
