"""Detection of overlapping rides recorded for the same driver."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbwatch.functions.times import seconds_between
from curbwatch.operators.ordered import order_groups, running_sum
from curbwatch.operators.trips import first_status_time, filter_trip_events
from curbwatch.sources.tables import read_table
from curbwatch.storage import materialize

_RIDES_PER_BLOCK = 32


def find_overlapping_rides(lifecycle: DataFrame) -> DataFrame:
    """Return each pair of rides by the same driver that overlap for a positive duration.

    With a driver's rides numbered by start time, those that start during a given ride have consecutive
    numbers. A range join on those numbers scales with the number of actual overlaps instead of
    quadratically with the driver's ride count.
    """
    numbered_rides = materialize(
        _number_rides(_build_ride_intervals(lifecycle)), "numbered-rides"
    )
    block_range = f"sequence((ride_no + 1) div {_RIDES_PER_BLOCK}, last_begun div {_RIDES_PER_BLOCK})"
    earlier_rides = numbered_rides.filter("last_begun > ride_no").selectExpr(
        "driver_id",
        f"explode({block_range}) AS block",
        "struct(trip_id, ride_no, last_begun, ends_at) AS earlier",
    )
    return (
        numbered_rides.withColumn("block", F.expr(f"ride_no div {_RIDES_PER_BLOCK}"))
        .join(earlier_rides, ["driver_id", "block"])
        .filter("ride_no > earlier.ride_no AND ride_no <= earlier.last_begun")
        .selectExpr(
            "driver_id",
            "least(trip_id, earlier.trip_id) AS trip_a",
            "greatest(trip_id, earlier.trip_id) AS trip_b",
            "begins_at AS overlap_start",
            "least(ends_at, earlier.ends_at) AS overlap_end",
        )
        .withColumn("overlap_s", seconds_between("overlap_start", "overlap_end"))
    )


def _build_ride_intervals(lifecycle: DataFrame) -> DataFrame:
    """Return each trip's interval from its first start event with a non-null driver to its first completion."""
    first_start = F.expr(
        "min(struct(event_time, driver_id)) FILTER (WHERE status = 'STARTED' AND driver_id IS NOT NULL)"
    )
    return (
        filter_trip_events(lifecycle.filter("status IN ('STARTED', 'COMPLETED')"))
        .groupBy("trip_id")
        .agg(
            first_start.alias("start"), first_status_time("COMPLETED").alias("ends_at")
        )
        .selectExpr(
            "start.driver_id", "trip_id", "start.event_time AS begins_at", "ends_at"
        )
        .filter("ends_at > begins_at")
    )


def _number_rides(rides: DataFrame) -> DataFrame:
    """Add each ride's sequence number (`ride_no`) and that of the last ride to start before it ends (`last_begun`)."""
    endpoints = rides.selectExpr(
        "driver_id", "trip_id", "stack(2, begins_at, 1, ends_at, 0) AS (at, begins)"
    )
    timeline = order_groups(
        materialize(endpoints, "ride-moments"),
        ["driver_id"],
        ["at", "begins", "trip_id"],
    )
    return (
        timeline.scan(begun=running_sum(F.col("begins")))
        .rows.groupBy("driver_id", "trip_id")
        .agg(
            F.min("at").alias("begins_at"),
            F.max("at").alias("ends_at"),
            F.min("begun").alias("ride_no"),
            F.max("begun").alias("last_begun"),
        )
    )


def driver_overlapping_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report pairs of overlapping rides recorded for the same driver."""
    return find_overlapping_rides(read_table(spark, data_dir, "lifecycle_history"))
