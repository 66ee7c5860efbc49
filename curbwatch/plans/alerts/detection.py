"""Batch alert detection over the GPS archive instead of the live topic."""

from pyspark.sql import DataFrame, SparkSession

from curbwatch.operators.alerts import (
    DEFAULT_SEED,
    DEFAULT_THRESHOLD,
    detect_alerts,
    detect_repeatable_alerts,
)
from curbwatch.sources.tables import read_table


def detect_alerts_batch(
    spark: SparkSession,
    data_dir: str,
    threshold: float = DEFAULT_THRESHOLD,
    seed: int | None = DEFAULT_SEED,
) -> DataFrame:
    """Generate alerts for a random sample of archived points, using the same detector as the streaming job."""
    return detect_alerts(read_table(spark, data_dir, "geo_history"), threshold, seed)


def detect_alerts_repeatable(
    spark: SparkSession,
    data_dir: str,
    threshold: float = DEFAULT_THRESHOLD,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Generate deterministic alerts for archived points, with the same IDs and timestamps on every run."""
    return detect_repeatable_alerts(
        read_table(spark, data_dir, "geo_history"), threshold, seed
    )
