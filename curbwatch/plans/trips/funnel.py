"""Trip conversion funnel per city and day."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbwatch.functions.times import utc_date
from curbwatch.functions.values import TRIP_STATUSES, nulls_last
from curbwatch.operators.trips import filter_trip_events
from curbwatch.sources.tables import read_table


def build_funnel(lifecycle: DataFrame) -> DataFrame:
    """Count trips at each funnel stage, grouped by the date and city of their first request.

    A stage counts only trips that reached all previous stages. Completed trips are never counted as cancelled.
    """
    status = F.col("status")
    request = F.struct("event_time", *nulls_last("origin_country", "origin_city"))
    trips = (
        filter_trip_events(lifecycle)
        .groupBy("trip_id")
        .agg(
            F.min(F.when(status == "REQUESTED", request)).alias("request"),
            *(
                F.bool_or(status == stage).alias(f"was_{stage.lower()}")
                for stage in TRIP_STATUSES
            ),
        )
        .filter("was_requested")
    )
    return (
        trips.groupBy(
            utc_date("request.event_time").alias("request_date"),
            "request.origin_country",
            "request.origin_city",
        )
        .agg(
            F.expr("count(*) AS requested"),
            F.expr("count_if(was_accepted) AS accepted"),
            F.expr("count_if(was_accepted AND was_started) AS started"),
            F.expr(
                "count_if(was_accepted AND was_started AND was_completed) AS completed"
            ),
            F.expr("count_if(was_cancelled AND NOT was_completed) AS cancelled"),
        )
        .withColumn("completion_rate", F.expr("completed / requested"))
    )


def city_trip_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count requested, accepted, started, completed and cancelled trips per city and day."""
    return build_funnel(read_table(spark, data_dir, "lifecycle_history"))
