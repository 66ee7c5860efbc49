"""Peak number of concurrent rides."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbwatch.functions.times import DAY_US, HOUR_US
from curbwatch.functions.values import nulls_last
from curbwatch.operators.ordered import order_groups, running_sum
from curbwatch.operators.trips import first_status_time, filter_trip_events
from curbwatch.sources.tables import read_table
from curbwatch.storage import materialize

_CITY_KEYS = ("origin_country", "origin_city")


def find_peak_concurrency(lifecycle: DataFrame) -> DataFrame:
    """Compute the active ride count, peak concurrency and earliest peak time per city and hour.

    Rides are clipped to each hour they overlap, so the sweep line runs independently per hour, starting from zero.
    """
    deltas = materialize(
        _build_ride_intervals(lifecycle)
        .withColumn(
            "hour",
            F.expr(
                f"explode(sequence(begins - pmod(begins, {HOUR_US}), ends - 1, {HOUR_US}))"
            ),
        )
        .selectExpr(
            *_CITY_KEYS,
            "hour",
            "stack(2, greatest(begins, hour), 1, ends, -1) AS (at, change)",
        )
        .filter(f"at < hour + {HOUR_US}")
        .groupBy(*_CITY_KEYS, "hour", "at")
        .agg(F.sum("change").alias("net"), F.expr("count_if(change = 1) AS arrivals")),
        "ride-changes",
    )
    concurrency = (
        order_groups(deltas, [*_CITY_KEYS, "hour"], ["at"])
        .scan(under_way=running_sum(F.col("net")))
        .rows
    )
    return (
        concurrency.groupBy(*_CITY_KEYS, "hour")
        .agg(
            F.sum("arrivals").alias("rides"),
            F.max("under_way").alias("peak_rides"),
            F.expr("timestamp_micros(max_by(at, (under_way, -at))) AS peak_at"),
        )
        .selectExpr(
            *_CITY_KEYS,
            "timestamp_micros(hour) AS hour_start",
            "rides",
            "peak_rides",
            "peak_at",
        )
    )


def _build_ride_intervals(lifecycle: DataFrame) -> DataFrame:
    """Return the city, `begins` and `ends` (epoch microseconds) of each ride lasting at most a day."""
    start_event = F.when(
        F.col("status") == "STARTED", F.struct("event_time", *nulls_last(*_CITY_KEYS))
    )
    return (
        filter_trip_events(lifecycle.filter("status IN ('STARTED', 'COMPLETED')"))
        .groupBy("trip_id")
        .agg(
            F.min(start_event).alias("start"),
            F.unix_micros(first_status_time("COMPLETED")).alias("ends"),
        )
        .selectExpr(
            "start.origin_country",
            "start.origin_city",
            "unix_micros(start.event_time) AS begins",
            "ends",
        )
        .filter(f"ends > begins AND ends - begins <= {DAY_US}")
    )


def peak_concurrent_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the peak number of concurrent rides per city and hour."""
    return find_peak_concurrency(read_table(spark, data_dir, "lifecycle_history"))
