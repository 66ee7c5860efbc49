"""Detect riders and drivers paired far more often than dispatch would explain, e.g. staging rides for a bonus."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbwatch.functions.statistics import poisson_log_likelihood_ratio
from curbwatch.operators.skew import join_group_stats
from curbwatch.sources.tables import read_table
from curbwatch.storage import materialize

_PAIR_KEYS = ("currency", "user_id", "driver_id")
_GROUP_KEYS_BY_TOTAL = {
    "rider_trips": ["currency", "user_id"],
    "driver_trips": ["currency", "driver_id"],
    "market_trips": ["currency"],
}


def find_frequent_pairs(
    payments: DataFrame, min_trips: int = 2, max_false_positives: float = 0.1
) -> DataFrame:
    """Return rider-driver pairs with at least `min_trips` paid trips and significantly more than `expected`.

    `expected` distributes each rider's trips among drivers in the same currency, in proportion to their trip counts.
    `evidence` is the Poisson log-likelihood ratio. `by_chance` bounds the expected number of false positives with at
    least that much evidence across all possible pairs, and must not exceed `max_false_positives`. This
    multiple-testing correction keeps false positives from growing with fleet size, so a fleet without collusion
    should yield no rows. Only observed pairs are generated, avoiding a cross join.
    """
    pairs = materialize(
        payments.filter(
            "trip_id != '' AND user_id != '' AND driver_id != '' AND currency != ''"
        )
        .groupBy(*_PAIR_KEYS)
        .agg(F.count_distinct("trip_id").alias("trips")),
        "rider-driver-pairs",
    )
    is_frequent = F.col("trips") >= min_trips
    candidates = pairs.filter(is_frequent)
    for name, keys in _GROUP_KEYS_BY_TOTAL.items():
        totals = pairs.groupBy(*keys).agg(
            F.sum("trips").alias(name), F.count_if(is_frequent).alias("regulars")
        )
        candidates = join_group_stats(
            candidates, totals.filter("regulars > 0"), keys, "regulars"
        ).drop("regulars")
    markets = pairs.groupBy("currency").agg(
        F.expr("double(count(DISTINCT user_id)) * count(DISTINCT driver_id) AS n")
    )
    return (
        candidates.withColumn(
            "expected", F.expr("rider_trips * (driver_trips / market_trips)")
        )
        .withColumn("evidence", poisson_log_likelihood_ratio("trips", "expected"))
        .withColumn(
            "by_chance", markets.agg(F.sum("n")).scalar() * F.exp(-F.col("evidence"))
        )
        .filter(F.col("by_chance") <= max_false_positives)
        .select(
            *_PAIR_KEYS,
            "trips",
            "rider_trips",
            "driver_trips",
            "expected",
            "evidence",
            "by_chance"
        )
    )


def rider_driver_collusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rider-driver pairs with significantly more paid trips than expected by chance."""
    return find_frequent_pairs(read_table(spark, data_dir, "payment_history"))
