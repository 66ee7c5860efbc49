"""Comparison of each trip's shortest route with the route that minimizes danger zone exposure."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbwatch.functions.geo import grid_cell, valid_position
from curbwatch.operators.geofence import ZoneIndex
from curbwatch.operators.grid_paths import find_cheapest_routes
from curbwatch.operators.skew import join_group_stats
from curbwatch.sources.tables import read_table
from curbwatch.storage import materialize

_ENDPOINT_KEYS = ["origin_y", "origin_x", "destination_y", "destination_x"]


def compare_routes(
    points: DataFrame,
    lifecycle: DataFrame,
    zones: DataFrame,
    cells_per_degree: int = 500,
    tile_cells: int = 256,
) -> DataFrame:
    """Compute the shortest and safest routes for each requested trip and origin-destination cell pair.

    The grid consists of the cells in which any vehicle was observed, and a cell is dangerous if its centre is inside
    a zone. A route is a path of adjacent grid cells. The safest route minimizes dangerous cells first, then length.
    `shortest_m`, `danger_cells` and `safest_m` are null if no route exists.
    """
    cells = (
        points.filter(valid_position())
        .select(*grid_cell(cells_per_degree))
        .toDF("y", "x")
        .distinct()
    )
    centres = materialize(cells, "map-cells").selectExpr(
        "*",
        f"(y + 0.5D) / {cells_per_degree} AS lat",
        f"(x + 0.5D) / {cells_per_degree} AS lon",
    )
    danger_cells = (
        ZoneIndex(zones)
        .containing(centres)
        .select("y", "x", F.lit(True).alias("has_toll"))
        .distinct()
    )
    grid = centres.select("y", "x").join(danger_cells, ["y", "x"], "left").fillna(False)

    has_valid_endpoints = valid_position("origin_") & valid_position("destination_")
    endpoint_cols = [
        axis
        for end in ("origin", "destination")
        for axis in grid_cell(cells_per_degree, f"{end}_", end)
    ]
    requests = lifecycle.filter(
        F.expr("status = 'REQUESTED' AND trip_id IS NOT NULL") & has_valid_endpoints
    )
    trips = materialize(
        requests.select("trip_id", *endpoint_cols).distinct(), "routed-trips"
    )
    targets = trips.selectExpr(
        "*",
        "destination_y AS y",
        "destination_x AS x",
        "explode(array(true, false)) pays_tolls",
    )

    routes = (
        find_cheapest_routes(
            materialize(grid, "map"), targets, cells_per_degree, tile_cells
        )
        .withColumnsRenamed({"y": "destination_y", "x": "destination_x"})
        .groupBy(*_ENDPOINT_KEYS)
        .agg(
            F.expr("min(length_m) FILTER (WHERE NOT pays_tolls) AS shortest_m"),
            F.expr("max(tolls) AS danger_cells"),
            F.expr("min(length_m) FILTER (WHERE pays_tolls) AS safest_m"),
        )
    )
    route_stats = materialize(
        trips.groupBy(*_ENDPOINT_KEYS).count().join(routes, _ENDPOINT_KEYS, "left"),
        "routes",
    )
    return join_group_stats(trips, route_stats, _ENDPOINT_KEYS, "count").select(
        "trip_id", *routes.columns
    )


def zone_avoiding_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each requested trip's safest and shortest routes through grid cells with observed traffic."""
    table_names = ("geo_history", "lifecycle_history", "danger_zones")
    return compare_routes(*(read_table(spark, data_dir, name) for name in table_names))
