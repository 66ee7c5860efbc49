"""Detect hot message keys in a topic, such as the key of a stuck device."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbwatch.functions.times import utc_date
from curbwatch.operators.skew import partition_salt
from curbwatch.schemas import Feed
from curbwatch.sources.tables import read_messages


def find_hot_keys(messages: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Return every key with at least `min_share` of a day's messages, and none with less than half that share.

    A daily frequent-items sketch avoids shuffling all keys. It is sized to keep the error below a fifth of
    `min_share`, and keys are reported when their estimated share reaches three quarters of `min_share`.
    """
    sketch_size = math.ceil(15 / min_share)
    sketches = (
        messages.select(
            utc_date("msg_timestamp").alias("ingest_date"),
            partition_salt().alias("shard"),
            F.make_valid_utf8(F.col("msg_key").cast("string")).alias("key"),
        )
        .groupBy("ingest_date", "shard")
        .agg(
            F.count("*").alias("seen"),
            F.expr(f"approx_top_k_accumulate(key, {sketch_size}) AS sketch"),
        )
        .groupBy("ingest_date")
        .agg(
            F.sum("seen").alias("day_messages"),
            F.expr(f"approx_top_k_combine(sketch, {sketch_size}) AS sketch"),
        )
    )
    return (
        sketches.selectExpr(
            "*",
            f"inline(approx_top_k_estimate(sketch, {sketch_size})) AS (message_key, messages)",
        )
        .filter(
            F.isnotnull("message_key")
            & (F.col("messages") >= 0.75 * min_share * F.col("day_messages"))
        )
        .select("ingest_date", "message_key", "messages", "day_messages")
    )


def hot_keys_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return keys that account for about 1% or more of a day's GPS messages, with their estimated counts."""
    return find_hot_keys(read_messages(spark, data_dir, Feed.GEO))
