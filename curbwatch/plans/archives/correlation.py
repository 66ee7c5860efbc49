"""Consistency audit of trips, riders and drivers across the GPS and lifecycle archives."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbwatch.sources.tables import read_table


def audit_correlation(points: DataFrame, lifecycle: DataFrame) -> DataFrame:
    """Count each trip's rows in each archive, and the riders and drivers that appear only in its GPS rows."""
    id_cols = ["trip_id", "user_id", "driver_id"]
    participant_counts = (
        points.selectExpr(*id_cols, "true AS on_gps")
        .union(lifecycle.selectExpr(*id_cols, "false"))
        .filter("trip_id IS NOT NULL")
        .selectExpr(
            "trip_id",
            "on_gps",
            "stack(2, true, user_id, false, driver_id) AS (is_rider, person)",
        )
        .groupBy("trip_id", "is_rider", "person")
        .agg(
            F.count_if("on_gps").alias("geo"),
            F.count_if(~F.col("on_gps")).alias("lifecycle"),
        )
        .withColumn("is_unknown", F.expr("person IS NOT NULL AND lifecycle = 0"))
    )
    trip_counts = participant_counts.groupBy("trip_id").agg(
        F.expr("sum(geo) FILTER (WHERE is_rider) AS geo_rows"),
        F.expr("sum(lifecycle) FILTER (WHERE is_rider) AS lifecycle_rows"),
        F.expr("count_if(is_unknown AND is_rider) AS unknown_users"),
        F.expr("count_if(is_unknown AND NOT is_rider) AS unknown_drivers"),
    )
    return trip_counts.withColumn(
        "verdict",
        F.when(F.expr("lifecycle_rows = 0"), "no_lifecycle")
        .when(F.expr("geo_rows = 0"), "no_gps")
        .when(F.expr("unknown_users + unknown_drivers > 0"), "mismatch")
        .otherwise("ok"),
    )


def trip_correlation_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each trip's GPS and lifecycle records are consistent."""
    return audit_correlation(
        read_table(spark, data_dir, "geo_history"),
        read_table(spark, data_dir, "lifecycle_history"),
    )
