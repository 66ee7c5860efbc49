"""Grid heatmaps of GPS traffic and alerts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbwatch.functions.geo import grid_cell, valid_position
from curbwatch.operators.alerts import raises_alert
from curbwatch.sources.tables import read_table

ZOOM_LEVELS = (10, 100, 1000)


def build_heatmap(
    points: DataFrame, cells_per_degree: Sequence[int] = ZOOM_LEVELS
) -> DataFrame:
    """Count distinct points, alerting points and trips per zoom level and non-empty grid cell."""
    return (
        points.filter(F.isnotnull("event_id") & valid_position())
        .select("event_id", "trip_id", "lat", "lon")
        .distinct()
        .withColumn("is_alert", raises_alert())
        .withColumn("cells_per_degree", F.explode(F.lit(list(cells_per_degree))))
        .groupBy("cells_per_degree", *grid_cell("cells_per_degree"))
        .agg(
            F.count("*").alias("points"),
            F.count_if("is_alert").alias("alerts"),
            F.count_distinct("trip_id").alias("trips"),
        )
    )


def alert_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count points, alerts and trips per grid cell at three zoom levels."""
    return build_heatmap(read_table(spark, data_dir, "geo_history"))
