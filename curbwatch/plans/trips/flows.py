"""The origin-destination matrix of requested trips."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbwatch.functions.geo import grid_cell, valid_position
from curbwatch.operators.skew import with_group_totals
from curbwatch.sources.tables import read_table
from curbwatch.storage import materialize


def count_flows(lifecycle: DataFrame, cells_per_degree: int = 100) -> DataFrame:
    """Count distinct trips and riders per origin-destination cell pair, with its share of the origin's trips."""
    origin = grid_cell(cells_per_degree, "origin_", "origin")
    destination = grid_cell(cells_per_degree, "destination_", "destination")
    flows = materialize(
        lifecycle.filter("status = 'REQUESTED' AND trip_id IS NOT NULL")
        .filter(valid_position("origin_") & valid_position("destination_"))
        .groupBy(*origin, *destination)
        .agg(
            F.count_distinct("trip_id").alias("trips"),
            F.count_distinct("user_id").alias("riders"),
        ),
        "flows",
    )
    flows_with_totals = with_group_totals(
        flows, ["origin_y", "origin_x"], outgoing=F.sum("trips")
    )
    return flows_with_totals.selectExpr(
        *flows.columns, "trips / outgoing AS origin_share"
    )


def origin_destination_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count requested trips between grid cells about one kilometre wide."""
    return count_flows(read_table(spark, data_dir, "lifecycle_history"))
