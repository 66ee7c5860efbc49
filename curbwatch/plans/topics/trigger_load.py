"""Profile micro-batch sizes for cluster sizing and `maxOffsetsPerTrigger` tuning."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbwatch.functions.times import SECOND_US, period_number, utc_date
from curbwatch.sources.tables import read_all_messages


def profile_triggers(messages: DataFrame, trigger_interval_s: int = 10) -> DataFrame:
    """Compute the count and sizes of non-empty micro-batches per `feed` and day, assuming no consumer lag.

    `max_partition_messages` is the largest number of messages one partition contributes to a batch. When it
    approaches `max_messages`, only `minPartitions` can spread the batch across multiple tasks.
    """
    batches = (
        messages.withColumn(
            "batch", period_number("msg_timestamp", trigger_interval_s * SECOND_US)
        )
        .groupBy(
            "feed",
            utc_date("msg_timestamp").alias("ingest_date"),
            "batch",
            "msg_partition",
        )
        .agg(
            F.count("*").alias("share"),
            F.sum(F.zeroifnull(F.octet_length("msg_value"))).alias("bytes"),
        )
        .groupBy("feed", "ingest_date", "batch")
        .agg(
            F.sum("share").alias("messages"),
            F.max("share").alias("largest_share"),
            F.sum("bytes").alias("bytes"),
        )
    )
    # A day has at most one batch per second, so exact percentiles are cheap.
    return batches.groupBy("feed", "ingest_date").agg(
        F.count("*").alias("batches"),
        F.percentile("messages", 0.5).alias("p50_messages"),
        F.percentile("messages", 0.99).alias("p99_messages"),
        F.max("messages").alias("max_messages"),
        F.max("largest_share").alias("max_partition_messages"),
        F.max("bytes").alias("max_bytes"),
    )


def trigger_load_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report typical and peak micro-batch sizes per topic and day for a 10-second trigger interval."""
    return profile_triggers(read_all_messages(spark, data_dir))
