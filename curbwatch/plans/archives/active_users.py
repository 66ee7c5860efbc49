"""Approximate distinct counts of active riders, drivers and trips."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbwatch.functions.times import utc_date
from curbwatch.operators.skew import partition_salt
from curbwatch.sources.tables import read_table

_DISTINCT_ID_COLUMNS = {"riders": "user_id", "drivers": "driver_id", "trips": "trip_id"}
# 2^14 registers give a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14


def estimate_active_users(
    points: DataFrame, window_days: Sequence[int] = (1, 7)
) -> DataFrame:
    """Compute exact row counts and approximate distinct ID counts per ingest date and trailing window.

    A single scan builds HyperLogLog sketches per day and ID column. Longer windows merge those
    sketches, so raw IDs are never shuffled.
    """
    # Hash the IDs first: the sketch ignores empty strings, which must count like any other ID.
    sketch_aggs = [
        F.hll_sketch_agg(
            F.when(F.isnotnull(id_col), F.xxhash64(id_col)), _HLL_LG_CONFIG_K
        ).alias(name)
        for name, id_col in _DISTINCT_ID_COLUMNS.items()
    ]
    merge_aggs = [
        F.sum("row_count").alias("row_count"),
        *(F.hll_union_agg(name).alias(name) for name in _DISTINCT_ID_COLUMNS),
    ]
    daily_sketches = (
        points.withColumns({"day": utc_date("kafka_ts"), "shard": partition_salt()})
        .groupBy("day", "shard")
        .agg(F.count("*").alias("row_count"), *sketch_aggs)
    )
    return (
        daily_sketches.withColumn("span_days", F.explode(F.lit(list(window_days))))
        .withColumn("age", F.expr("explode(sequence(0, span_days - 1))"))
        .groupBy(F.date_add("day", F.col("age")).alias("ingest_date"), "span_days")
        .agg(F.min("age").alias("youngest"), *merge_aggs)
        .filter("youngest = 0")
        .select(
            "ingest_date",
            "span_days",
            "row_count",
            *(F.hll_sketch_estimate(name).alias(name) for name in _DISTINCT_ID_COLUMNS)
        )
    )


def active_users_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct riders, drivers and trips in the GPS archive, per day and over the trailing week."""
    return estimate_active_users(read_table(spark, data_dir, "geo_history"))
