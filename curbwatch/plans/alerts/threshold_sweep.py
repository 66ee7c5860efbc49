"""Impact analysis of candidate risk thresholds, for review before changing the setting."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbwatch.operators.alerts import repeatable_score
from curbwatch.sources.tables import read_table

THRESHOLDS = (0.0, 0.01, 0.05, 0.10, 0.25, 0.5, 1.0)


def sweep_thresholds(
    points: DataFrame, thresholds: Sequence[float] = THRESHOLDS
) -> DataFrame:
    """Compute the alert count, alert rate and number of affected trips and riders for each threshold.

    A trip or rider is affected if its minimum score is below the threshold, so a single pass covers all
    thresholds and only one row per trip and per rider is shuffled.
    """
    thresholds_by_index = dict(enumerate(map(float, thresholds)))
    score = F.col("score")
    entity_stats = (
        points.withColumn("score", repeatable_score())
        .selectExpr("score", "stack(2, true, trip_id, false, user_id) AS (is_trip, id)")
        .groupBy("is_trip", "id")
        .agg(
            F.min(score).alias("lowest"),
            F.count("*").alias("points"),
            *(
                F.count_if(score < threshold).alias(f"alerts_{index}")
                for index, threshold in thresholds_by_index.items()
            ),
        )
    )
    is_trip = F.col("is_trip")
    min_score = F.when(F.isnotnull("id"), F.col("lowest"))
    metrics = [
        F.struct(
            F.lit(threshold).alias("threshold"),
            F.zeroifnull(F.sum(F.when(is_trip, F.col(f"alerts_{index}")))).alias(
                "alerts"
            ),
            F.count_if(is_trip & (min_score < threshold)).alias("trips"),
            F.count_if(~is_trip & (min_score < threshold)).alias("riders"),
        )
        for index, threshold in thresholds_by_index.items()
    ]
    return (
        entity_stats.agg(
            F.array(*metrics).alias("figures"),
            F.sum(F.when(is_trip, F.col("points"))).alias("points"),
        )
        .select(F.inline("figures"), "points")
        .withColumn("alert_share", F.try_divide("alerts", "points"))
        .drop("points")
    )


def alert_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the alerts and affected trips and riders at each of seven candidate thresholds."""
    return sweep_thresholds(read_table(spark, data_dir, "geo_history"))
