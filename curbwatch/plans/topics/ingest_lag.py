"""Measure ingest lag: the delay between event time and arrival at the broker."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbwatch.functions.times import seconds_between, utc_hour
from curbwatch.operators.decoding import decode, with_event_time
from curbwatch.schemas import COMMON_FIELDS
from curbwatch.sources.tables import read_all_messages

# The relative rank error of an approximate percentile is at most 1 / accuracy.
_PERCENTILE_ACCURACY = 1000


def measure_ingest_lag(messages: DataFrame) -> DataFrame:
    """Compute exact counts, maximum lag and approximate lag percentiles per `feed` and hour of broker time.

    `over_10s` counts messages whose lag exceeds the default trigger interval.
    """
    events = with_event_time(decode(messages, COMMON_FIELDS, ["timestamp_utc"]))
    return (
        events.withColumn("lag_s", seconds_between("event_time", "msg_timestamp"))
        .groupBy("feed", utc_hour("msg_timestamp").alias("hour_start"))
        .agg(
            F.count("*").alias("messages"),
            F.count_if(F.col("lag_s") > 10).alias("over_10s"),
            F.max("lag_s").alias("max_s"),
            F.percentile_approx("lag_s", [0.5, 0.95, 0.99], _PERCENTILE_ACCURACY).alias(
                "percentiles"
            ),
        )
        .selectExpr(
            "*",
            "percentiles[0] AS p50_s",
            "percentiles[1] AS p95_s",
            "percentiles[2] AS p99_s",
        )
        .drop("percentiles")
    )


def ingest_lag_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly ingest lag percentiles for each topic."""
    return measure_ingest_lag(read_all_messages(spark, data_dir))
