"""Reconcile payments with completed trips."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbwatch.functions.values import finite_or_null
from curbwatch.sources.tables import read_table


def reconcile_payments(payments: DataFrame, lifecycle: DataFrame) -> DataFrame:
    """Return the quote, the amount paid in the quoted currency and a verdict for each completed or charged trip.

    Charges and completions are unioned and aggregated to avoid join fan-out when both sides contain duplicates.
    """
    charges = (
        payments.dropna(subset=["trip_id", "payment_id"])
        .groupBy("trip_id", "payment_id", "currency")
        .agg(F.max(finite_or_null("amount")).alias("amount"))
    )
    completions = lifecycle.filter(
        "status = 'COMPLETED' AND trip_id IS NOT NULL"
    ).select("trip_id", "currency", finite_or_null("estimated_price").alias("price"))
    totals_by_currency = (
        charges.unionByName(completions, allowMissingColumns=True)
        .groupBy("trip_id", "currency")
        .agg(
            F.expr("bool_or(payment_id IS NULL) AS is_quoted"),
            F.expr("count(payment_id) AS charges"),
            F.expr("max(price) AS estimated_price"),
            F.expr("sum(amount) AS paid"),
        )
    )
    trips = totals_by_currency.groupBy("trip_id").agg(
        F.expr("bool_or(is_quoted) AS is_completed"),
        F.expr("sum(charges) AS all_charges"),
        F.expr(
            "min_by(struct(currency, estimated_price, paid, charges), if(is_quoted, currency, NULL)) AS quote"
        ),
    )
    payment_counts = charges.groupBy("trip_id").agg(
        F.count_distinct("payment_id").alias("payments")
    )
    verdict_sql = """
        CASE
            WHEN NOT is_completed THEN 'not_completed'
            WHEN all_charges = 0 THEN 'unpaid'
            WHEN payments > 1 THEN 'multiple'
            WHEN NOT quote.charges <=> all_charges THEN 'currency_mismatch'
            ELSE 'ok'
        END AS verdict
    """
    return trips.join(payment_counts, "trip_id", "left").selectExpr(
        "trip_id",
        "quote.currency",
        "quote.estimated_price",
        "coalesce(payments, 0) AS payments",
        "quote.paid",
        verdict_sql,
    )


def payment_trip_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each trip as unpaid, charged more than once, charged in the wrong currency, not completed or OK."""
    return reconcile_payments(
        read_table(spark, data_dir, "payment_history"),
        read_table(spark, data_dir, "lifecycle_history"),
    )
