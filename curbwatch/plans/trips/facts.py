"""Trip fact table: one row per trip, with its milestones, durations and outcome."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from curbwatch.functions.times import seconds_between
from curbwatch.functions.values import TRIP_STATUSES
from curbwatch.operators.trips import first_status_time, filter_trip_events
from curbwatch.sources.tables import read_table
from curbwatch.storage import write_table


def summarize_trips(lifecycle: DataFrame) -> DataFrame:
    """Return each trip's latest rider and driver, first timestamp per status, wait and ride durations, and outcome.

    A duration is null if either timestamp is missing or the two are out of order.
    """
    milestones = [
        first_status_time(status).alias(f"{status.lower()}_at")
        for status in TRIP_STATUSES
    ]
    trips = (
        filter_trip_events(lifecycle)
        .groupBy("trip_id")
        .agg(_latest_non_null("user_id"), _latest_non_null("driver_id"), *milestones)
    )
    return trips.withColumns(
        {
            "wait_s": _duration("requested_at", "started_at"),
            "ride_s": _duration("started_at", "completed_at"),
            "outcome": F.when(F.isnotnull("completed_at"), "completed")
            .when(F.isnotnull("cancelled_at"), "cancelled")
            .otherwise("open"),
        }
    )


def _latest_non_null(column: str) -> Column:
    """Build an aggregate for the latest non-null value by event time, breaking ties by smallest value."""
    return F.expr(
        f"min_by({column}, (-unix_micros(event_time), {column})) FILTER (WHERE {column} IS NOT NULL) AS {column}"
    )


def _duration(start_col: str, end_col: str) -> Column:
    return F.when(
        F.col(end_col) >= F.col(start_col), seconds_between(start_col, end_col)
    )


def trip_facts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build the trip fact table with milestones, wait time, ride time and outcome."""
    return write_table(
        summarize_trips(read_table(spark, data_dir, "lifecycle_history")), output
    )
