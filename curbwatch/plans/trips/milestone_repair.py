"""GPS-based imputation of start and end times for rides with missing lifecycle events."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from curbwatch.functions.times import seconds_between
from curbwatch.functions.values import is_not_true
from curbwatch.operators.trips import first_status_time, filter_trip_events
from curbwatch.sources.tables import read_table

# Points with more clock skew than this relative to the Kafka broker are too unreliable to infer ride times from.
_CLOCK_TOLERANCE_S = 3600
_INACTIVITY_TIMEOUT = "INTERVAL 30 MINUTES"


def repair_milestones(lifecycle: DataFrame, points: DataFrame) -> DataFrame:
    """Impute milestones for trips that have in-progress GPS points but lack a lifecycle start or end event.

    A missing start is taken from the ride's first point. A missing end is taken from its last point, but only if
    the archive extends at least 30 minutes past it; otherwise the ride may still be in progress. GPS times that would
    make the ride end before it starts are rejected. Each source column is `lifecycle`, `gps` or null.
    """
    ride_points = filter_trip_events(points.filter("status = 'PROGRESS'"))
    gps_times = (
        ride_points.filter(
            F.abs(seconds_between("event_time", "kafka_ts")) <= _CLOCK_TOLERANCE_S
        )
        .groupBy("trip_id")
        .agg(
            F.min("event_time").alias("first_seen"),
            F.max("event_time").alias("last_seen"),
        )
    )
    lifecycle_times = (
        filter_trip_events(lifecycle)
        .groupBy("trip_id")
        .agg(
            first_status_time("STARTED").alias("start"),
            first_status_time("COMPLETED", "CANCELLED").alias("ending"),
        )
    )
    is_inactive = (
        F.col("last_seen")
        <= points.agg(F.expr(f"max(kafka_ts) - {_INACTIVITY_TIMEOUT}")).scalar()
    )
    return (
        gps_times.join(lifecycle_times, "trip_id", "left")
        .filter("start IS NULL OR ending IS NULL")
        .withColumn(
            "first_seen",
            F.when(is_not_true(F.expr("first_seen > ending")), F.col("first_seen")),
        )
        .withColumn(
            "last_seen",
            F.when(
                is_inactive & is_not_true(F.expr("last_seen < start")),
                F.col("last_seen"),
            ),
        )
        .select(
            "trip_id",
            F.coalesce("start", "first_seen").alias("started_at"),
            _milestone_source("start", "first_seen").alias("start_source"),
            F.coalesce("ending", "last_seen").alias("ended_at"),
            _milestone_source("ending", "last_seen").alias("end_source"),
        )
    )


def _milestone_source(lifecycle_col: str, gps_col: str) -> Column:
    return F.when(F.isnotnull(lifecycle_col), "lifecycle").when(
        F.isnotnull(gps_col), "gps"
    )


def trip_milestone_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report rides with a missing start or end event, imputing those times from their GPS tracks."""
    return repair_milestones(
        read_table(spark, data_dir, "lifecycle_history"),
        read_table(spark, data_dir, "geo_history"),
    )
