"""Detection of arbitrarily shaped traffic hotspots."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbwatch.functions.geo import grid_cell, valid_position
from curbwatch.operators.regions import label_regions
from curbwatch.operators.skew import with_group_totals
from curbwatch.sources.tables import read_table
from curbwatch.storage import materialize


def find_hotspots(
    points: DataFrame, cells_per_degree: int = 500, min_factor: int = 2
) -> DataFrame:
    """Find connected regions of grid cells with at least `min_factor` times the mean trip count of non-empty cells."""
    traffic = materialize(
        points.filter(F.isnotnull("trip_id") & valid_position())
        .groupBy(*grid_cell(cells_per_degree))
        .agg(F.count_distinct("trip_id").alias("trips")),
        "cell-traffic",
    )
    dense_cells = traffic.filter(
        F.col("trips") >= min_factor * traffic.agg(F.avg("trips")).scalar()
    )
    regions = materialize(label_regions(dense_cells), "hotspot-cells")
    regions_with_counts = with_group_totals(
        regions, ["region_y", "region_x"], region_cells=F.count("*")
    )
    return regions_with_counts.select(*regions.columns, "region_cells")


def gps_hotspot_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report high-traffic grid cells, each labelled with its connected hotspot region."""
    return find_hotspots(read_table(spark, data_dir, "geo_history"))
