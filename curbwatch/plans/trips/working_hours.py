"""Hourly working time per driver, for utilization reporting and fatigue monitoring."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from curbwatch.functions.times import MINUTE_US, period_number, seconds_between
from curbwatch.plans.trips.facts import summarize_trips
from curbwatch.sources.tables import read_table


def count_working_minutes(
    lifecycle: DataFrame, max_duration: timedelta = timedelta(days=30)
) -> DataFrame:
    """Count working minutes, minutes with a rider and trailing 24-hour working minutes per driver and UTC hour worked.

    Working time runs from a trip's acceptance (falling back to its start) to its first completion or cancellation.
    Each clock minute it overlaps counts once, even across concurrent trips. An hour's minutes are encoded as a
    bitmask, so overlaps merge in a plain aggregation without sorting a driver's trips.

    A duration that is negative or exceeds `max_duration` indicates a clock error, so the trip's minutes are unknown.
    Such trips are counted in `unclear_jobs` for both their start and end hours, since either may be correct.
    """
    trips = (
        summarize_trips(lifecycle)
        .withColumns(
            {
                "began_at": F.least("accepted_at", "started_at"),
                "ended_at": F.least("completed_at", "cancelled_at"),
            }
        )
        .dropna(subset=["driver_id", "began_at", "ended_at"])
        .withColumn(
            "is_possible",
            seconds_between("began_at", "ended_at").between(
                0, max_duration.total_seconds()
            ),
        )
        .withColumns(
            {
                milestone: period_number(f"{milestone}_at", MINUTE_US)
                for milestone in ("began", "started", "ended")
            }
        )
    )
    hour_bounds = "floor(began / 60), floor(ended / 60)"
    hourly_stats = (
        trips.withColumn(
            "hour",
            F.expr(
                f"explode(if(is_possible, sequence({hour_bounds}), array_distinct(array({hour_bounds}))))"
            ),
        )
        .groupBy("driver_id", "hour")
        .agg(
            _count_covered_minutes("began", "ended").alias("working_minutes"),
            _count_covered_minutes("started", "ended").alias("riding_minutes"),
            F.expr("count_if(NOT is_possible) AS unclear_jobs"),
        )
    )
    # This window has at most one row per hour, regardless of the driver's trip count.
    trailing_window = (
        Window.partitionBy("driver_id").orderBy("hour").rangeBetween(-23, 0)
    )
    return hourly_stats.select(
        "driver_id",
        F.timestamp_seconds(F.col("hour") * 3600).alias("hour_start"),
        "working_minutes",
        "riding_minutes",
        F.sum("working_minutes").over(trailing_window).alias("working_minutes_24h"),
        "unclear_jobs",
    )


def _count_covered_minutes(start_col: str, end_col: str) -> Column:
    """Build an aggregate counting the minutes of `hour` covered by any minute range [`start_col`, `end_col`]."""
    low_bit = f"int(greatest({start_col} - 60 * hour, 0))"
    high_bit = f"int(least({end_col} - 60 * hour, 59))"
    bitmask = f"if({start_col} <= least({end_col}, 60 * hour + 59), shiftleft(2L, {high_bit}) - shiftleft(1L, {low_bit}), 0)"
    return F.expr(f"bit_count(bit_or(if(is_possible, {bitmask}, 0)))")


def driver_working_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each driver's working and riding minutes per hour, with trailing 24-hour working minutes."""
    return count_working_minutes(read_table(spark, data_dir, "lifecycle_history"))
