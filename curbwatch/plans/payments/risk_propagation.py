"""Propagate risk scores through the payment graph from riders with confirmed fraud."""

from pyspark.sql import DataFrame, SparkSession

from curbwatch.operators.graphs import personalized_pagerank
from curbwatch.operators.payments import get_latest_verdicts
from curbwatch.sources.tables import read_table

# Node prefixes prevent collisions between rider and driver IDs.
_RIDER, _DRIVER = "r", "d"


def propagate_risk(
    payments: DataFrame, reviews: DataFrame, steps: int = 20
) -> DataFrame:
    """Compute a `risk` score for every rider and driver in the graph whose edges are payments.

    Seed nodes are riders with a payment whose latest verdict is fraud. Scores sum to 1, or to 0 without seeds.
    """
    rider_node = f"concat('{_RIDER}', user_id)"
    driver_node = f"concat('{_DRIVER}', driver_id)"
    edges = (
        payments.selectExpr(f"{rider_node} AS a", f"{driver_node} AS b")
        .dropna()
        .distinct()
    )
    payers = (
        payments.selectExpr("payment_id", f"{rider_node} AS node").dropna().distinct()
    )
    seeds = payers.join(get_latest_verdicts(reviews).filter("is_fraud"), "payment_id")
    return personalized_pagerank(edges, seeds, steps).selectExpr(
        f"if(startswith(node, '{_RIDER}'), 'rider', 'driver') AS node_type",
        "substr(node, 2) AS node_id",
        "is_seed",
        "score AS risk",
    )


def fraud_risk_propagation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score riders and drivers by proximity to confirmed fraud, using personalized PageRank over payments."""
    return propagate_risk(
        read_table(spark, data_dir, "payment_history"),
        read_table(spark, data_dir, "payment_reviews"),
    )
