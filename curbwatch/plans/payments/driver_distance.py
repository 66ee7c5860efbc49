"""Compute the distance between each payment and its driver's last known position."""

from pyspark.sql import DataFrame, SparkSession

from curbwatch.functions.geo import distance_m
from curbwatch.operators.asof import asof_join
from curbwatch.operators.payments import filter_valid_payments
from curbwatch.operators.tracks import get_driver_positions
from curbwatch.sources.tables import read_table


def add_driver_distance(payments: DataFrame, points: DataFrame) -> DataFrame:
    """As-of join each distinct payment to its driver's last position, regardless of age, and add the distance."""
    charges = filter_valid_payments(payments).distinct()
    joined = asof_join(
        charges, get_driver_positions(points), ["driver_id"], "paid_at", "seen_at"
    )
    return joined.withColumn("distance_m", distance_m("", "driver_"))


def payment_driver_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each payment with its driver's last known position and the distance between the two."""
    return add_driver_distance(
        read_table(spark, data_dir, "payment_history"),
        read_table(spark, data_dir, "geo_history"),
    )
