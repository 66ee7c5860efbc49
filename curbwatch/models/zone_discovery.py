"""Propose new danger zones from incident hotspots outside the known zones."""

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from curbwatch.functions.geo import grid_cell
from curbwatch.functions.statistics import poisson_log_likelihood_ratio
from curbwatch.operators.geofence import ZoneIndex
from curbwatch.operators.incidents import (
    INCIDENT_KINDS,
    count_trips_with_incidents,
    find_incidents,
    union_with_traffic,
)
from curbwatch.operators.regions import label_regions
from curbwatch.sources.tables import read_table
from curbwatch.storage import materialize

_ARCHIVES = ("geo_history", "payment_history", "payment_reviews")
_BLOCK_KEY = ["block_y", "block_x"]
_CELLS_PER_DEGREE = 250


def propose_zones(
    points: DataFrame,
    payments: DataFrame,
    reviews: DataFrame,
    zones: DataFrame,
    min_trips: int = 3,
    max_false_positives: float = 0.1,
) -> DataFrame:
    """Return polygons, in the zone table's `ring` format, around cells with more incidents than traffic predicts.

    An incident is a signal loss, long stop or confirmed fraud outside all known zones. Every 2x2 block of cells is
    tested, so hotspots on cell boundaries are also detected. A trip counts once per block, so a single faulty device
    cannot trigger a proposal. `evidence` is a proposal's highest block log-likelihood ratio, against the per-trip
    incident rate outside known zones. `by_chance` estimates the number of false positives this strong across the map.
    It must not exceed `max_false_positives`, so uniformly distributed incidents yield no proposals at any map size.
    """
    zone_index = ZoneIndex(zones)
    incidents = materialize(
        zone_index.outside(find_incidents(points, payments, reviews)), "incidents"
    )
    cell_cols = grid_cell(_CELLS_PER_DEGREE)
    cells = materialize(
        count_trips_with_incidents(
            union_with_traffic(incidents, zone_index.outside(points)), *cell_cols
        ),
        "incident-cells",
    )
    overall_rate, num_tests = cells.agg(
        F.try_divide(F.sum("incidents"), F.sum("trips")), F.count("*")
    ).first()
    min_evidence = math.log(max(num_tests, 1) / max_false_positives)

    candidate_blocks = (
        _explode_to_blocks(incidents.select(*cell_cols, "trip_id"))
        .groupBy(*_BLOCK_KEY)
        .agg(F.count_distinct("trip_id").alias("block_incidents"))
        .filter(F.col("block_incidents") >= min_trips)
    )
    hotspot_cells = (
        _explode_to_blocks(
            cells.withColumn("expected", F.col("trips") * (overall_rate or 0.0))
        )
        .join(candidate_blocks, _BLOCK_KEY)
        .withColumn(
            "block_expected", F.sum("expected").over(Window.partitionBy(*_BLOCK_KEY))
        )
        .groupBy(*cells.columns, "expected")
        .agg(
            F.max(
                poisson_log_likelihood_ratio("block_incidents", "block_expected")
            ).alias("evidence")
        )
        .filter((F.col("incidents") > 0) & (F.col("evidence") >= min_evidence))
    )
    totals = [
        F.sum(name).alias(name) for name in (*INCIDENT_KINDS, "incidents", "expected")
    ]
    return (
        label_regions(materialize(hotspot_cells, "suspect-cells"))
        .groupBy(F.concat_ws(":", "region_y", "region_x").alias("proposal_id"))
        .agg(
            _bounding_octagon().alias("ring"),
            F.count("*").alias("cells"),
            *totals,
            F.max("evidence").alias("evidence"),
        )
        .withColumn("by_chance", num_tests * F.exp(-F.col("evidence")))
    )


def _explode_to_blocks(df: DataFrame) -> DataFrame:
    """Explode each row into the four 2x2 blocks that contain its cell. A block is keyed by its south-west cell."""
    for axis in ("y", "x"):
        df = df.withColumn(
            f"block_{axis}", F.expr(f"explode(array(cell_{axis} - 1, cell_{axis}))")
        )
    return df


def _bounding_octagon() -> Column:
    """Aggregate a region's cells into the smallest bounding octagon with axis-aligned and diagonal edges.

    It needs only eight min/max aggregates, so the cells never have to be collected.
    """
    west = "min(cell_x)"
    east = "(max(cell_x) + 1)"
    south = "min(cell_y)"
    north = "(max(cell_y) + 1)"
    south_west = "min(cell_x + cell_y)"
    north_east = "(max(cell_x + cell_y) + 2)"
    north_west = "(min(cell_x - cell_y) - 1)"
    south_east = "(max(cell_x - cell_y) + 1)"
    corners = [
        (south, f"{south_west} - {south}"),
        (south, f"{south_east} + {south}"),
        (f"{east} - {south_east}", east),
        (f"{north_east} - {east}", east),
        (north, f"{north_east} - {north}"),
        (north, f"{north_west} + {north}"),
        (f"{west} - {north_west}", west),
        (f"{south_west} - {west}", west),
    ]
    vertex_exprs = (
        f"struct(({y}) / {_CELLS_PER_DEGREE} AS lat, ({x}) / {_CELLS_PER_DEGREE} AS lon)"
        for y, x in corners
    )
    return F.expr(f"array_distinct(array({', '.join(vertex_exprs)}))")


def danger_zone_discovery(
    spark: SparkSession, data_dir: str, fleet: str | None = None
) -> DataFrame:
    """Return proposed danger zones with their incident counts. `ring` holds the polygon vertices as JSON.

    If `fleet` is given, that fleet's archives are read instead of the main ones.
    """
    archives = (read_table(spark, data_dir, name, fleet) for name in _ARCHIVES)
    return propose_zones(
        *archives, read_table(spark, data_dir, "danger_zones")
    ).withColumn("ring", F.to_json("ring"))
