"""Fare rollups for completed trips."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbwatch.functions.values import finite_or_null, nulls_last
from curbwatch.operators.trips import filter_trip_events
from curbwatch.sources.tables import read_table

_ROLLUP_COLUMNS = ("currency", "origin_country", "origin_city", "ride_type")


def roll_up_fares(lifecycle: DataFrame) -> DataFrame:
    """Roll up fare count, total, mean and maximum, from `depth` 0 (currency) to 3 (ride type).

    There is no grand total, as it would mix currencies. Trips are deduplicated to their latest priced completion
    event, breaking ties by highest price.
    """
    completions = lifecycle.filter(
        "status = 'COMPLETED' AND currency IS NOT NULL"
    ).filter(finite_or_null("estimated_price") >= 0)
    sort_key = F.struct(
        -F.unix_micros("event_time"),
        -F.col("estimated_price"),
        *nulls_last(*_ROLLUP_COLUMNS)
    )
    fares = (
        filter_trip_events(completions)
        .groupBy("trip_id")
        .agg(
            F.min_by(F.struct(*_ROLLUP_COLUMNS, "estimated_price"), sort_key).alias(
                "fare"
            )
        )
        .select("fare.*")
    )
    grouping_sets = [
        list(_ROLLUP_COLUMNS[: depth + 1]) for depth in range(len(_ROLLUP_COLUMNS))
    ]
    return (
        fares.groupingSets(grouping_sets, *_ROLLUP_COLUMNS)
        .agg(
            (len(_ROLLUP_COLUMNS) - 1 - F.bit_count(F.grouping_id())).alias("depth"),
            F.count("*").alias("trips"),
            F.sum("estimated_price").alias("total_price"),
            F.avg("estimated_price").alias("mean_price"),
            F.max("estimated_price").alias("max_price"),
        )
        .select(
            "depth", *_ROLLUP_COLUMNS, "trips", "total_price", "mean_price", "max_price"
        )
    )


def fare_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report fares of completed trips by currency, country, city and ride type, with subtotals."""
    return roll_up_fares(read_table(spark, data_dir, "lifecycle_history"))
