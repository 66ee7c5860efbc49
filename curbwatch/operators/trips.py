"""Operators for trip status events in the lifecycle archive."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbwatch.functions.values import status_rank
from curbwatch.operators.decoding import with_event_time
from curbwatch.operators.ordered import OrderedGroups, order_groups


def filter_trip_events(lifecycle: DataFrame) -> DataFrame:
    """Keep rows with a non-null `trip_id` and a parseable timestamp, added as `event_time`."""
    return with_event_time(lifecycle.filter("trip_id IS NOT NULL"))


def first_status_time(*statuses: str) -> Column:
    """Return an aggregate for the earliest `event_time` with one of the given statuses, or null if none match."""
    return F.min(F.when(F.col("status").isin(*statuses), F.col("event_time")))


def build_status_histories(lifecycle: DataFrame) -> OrderedGroups:
    """Order each trip's distinct (`event_time`, `status`) pairs by time, breaking ties by lifecycle order."""
    events = (
        filter_trip_events(lifecycle.filter("status IS NOT NULL"))
        .select("trip_id", "event_time", "status")
        .distinct()
    )
    ranked = events.withColumn("step_rank", status_rank("status"))
    return order_groups(ranked, ["trip_id"], ["event_time", "step_rank", "status"])
