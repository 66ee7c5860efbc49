"""Open data export of trips, aggregated into k-anonymous groups to prevent rider re-identification."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbwatch.functions.geo import grid_cell, valid_position
from curbwatch.functions.times import DAY_US, HOUR_US, period_number
from curbwatch.operators.skew import join_group_stats
from curbwatch.operators.trips import filter_trip_events
from curbwatch.sources.tables import read_table
from curbwatch.storage import materialize, write_table

# (time window length, cells per degree), ordered from finest to coarsest.
GENERALIZATION_LEVELS = ((HOUR_US, 100), (DAY_US, 100), (DAY_US, 10))

_TRIP_COLUMNS = (
    "event_time",
    "user_id",
    "origin_lat",
    "origin_lon",
    "destination_lat",
    "destination_lon",
)
_GROUP_KEYS = ["window_start", "origin_y", "origin_x", "destination_y", "destination_x"]


def export_trip_groups(
    lifecycle: DataFrame, min_riders: int = 5, path: str | None = None
) -> DataFrame:
    """Write the publishable groups to `path` and return them with an extra summary row for suppressed trips.

    Trips are deduplicated to their first completion event and grouped by time window, origin cell and destination
    cell. Groups with at least `min_riders` riders are published; the remaining trips are regrouped at the next
    generalization level. The export contains only counts, with no trip, rider or driver ids.
    """
    is_eligible = F.expr("status = 'COMPLETED' AND user_id IS NOT NULL")
    completions = filter_trip_events(
        lifecycle.filter(
            is_eligible & valid_position("origin_") & valid_position("destination_")
        )
    )
    trips = (
        completions.groupBy("trip_id")
        .agg(F.min(F.struct(*_TRIP_COLUMNS)).alias("first"))
        .select("first.*")
    )
    count_exprs = F.count("*").alias("trips"), F.count_distinct("user_id").alias(
        "riders"
    )
    is_publishable = F.col("riders") >= min_riders

    published = []
    for level, (window_us, cells_per_degree) in enumerate(GENERALIZATION_LEVELS, 1):
        window_start = F.timestamp_micros(
            period_number("event_time", window_us) * window_us
        ).alias("window_start")
        cell_cols = [
            axis
            for endpoint in ("origin", "destination")
            for axis in grid_cell(cells_per_degree, f"{endpoint}_", endpoint)
        ]
        binned_trips = materialize(
            trips.select(*_TRIP_COLUMNS, window_start, *cell_cols), "unpublished-trips"
        )
        groups = materialize(
            binned_trips.groupBy(*_GROUP_KEYS).agg(*count_exprs), "trip-groups"
        )
        published.append(
            groups.filter(is_publishable).select(F.lit(level).alias("level"), "*")
        )
        trips = join_group_stats(
            binned_trips, groups.filter(~is_publishable), _GROUP_KEYS, "trips"
        )

    suppressed = trips.groupBy(
        F.lit(len(GENERALIZATION_LEVELS) + 1).alias("level")
    ).agg(*count_exprs)
    return write_table(reduce(DataFrame.union, published), path).unionByName(
        suppressed, allowMissingColumns=True
    )


def trip_open_data_export(
    spark: SparkSession, data_dir: str, min_riders: int = 5, output: str | None = None
) -> DataFrame:
    """Export completed trip counts at the finest k-anonymous level (default five riders) and report suppressed totals."""
    return export_trip_groups(
        read_table(spark, data_dir, "lifecycle_history"), min_riders, output
    )
