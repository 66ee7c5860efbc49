"""Trip status transition counts and durations, which reveal skipped, repeated and invalid transitions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbwatch.functions.times import seconds_between
from curbwatch.operators.medians import exact_medians
from curbwatch.operators.ordered import lead_struct, lag_struct
from curbwatch.operators.trips import build_status_histories
from curbwatch.sources.tables import read_table
from curbwatch.storage import materialize

_TRANSITION_KEYS = ["from_status", "to_status"]


def count_transitions(lifecycle: DataFrame) -> DataFrame:
    """Compute the occurrence count, distinct trip count and median duration in seconds of each status transition.

    A null status marks the start or end of a trip's history.
    """
    histories = build_status_histories(lifecycle).scan(
        before=lag_struct("status", "event_time"), after=lead_struct("status")
    )
    transitions = materialize(
        histories.rows.withColumn(
            "gap_s", seconds_between("before.event_time", "event_time")
        )
        .selectExpr(
            "trip_id",
            "after IS NULL AS is_last",
            "stack(2, before.status, status, gap_s, status, NULL, NULL) AS (from_status, to_status, gap_s)",
        )
        .filter("to_status IS NOT NULL OR is_last"),
        "transitions",
    )
    counts = transitions.groupBy(*_TRANSITION_KEYS).agg(
        F.count("*").alias("transitions"), F.count_distinct("trip_id").alias("trips")
    )
    medians = exact_medians(transitions, _TRANSITION_KEYS, "gap_s").withColumnRenamed(
        "median", "median_s"
    )
    return counts.join(medians, _TRANSITION_KEYS, "left")


def lifecycle_transition_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the count and median duration of each trip status transition."""
    return count_transitions(read_table(spark, data_dir, "lifecycle_history"))
