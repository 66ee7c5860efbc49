"""Payment validation and analysts' fraud verdicts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbwatch.operators.tracks import filter_located_events


def filter_valid_payments(payments: DataFrame) -> DataFrame:
    """Return payments that have a payment ID, a driver ID, a parseable timestamp (`paid_at`) and a valid position."""
    valid_payments = filter_located_events(
        payments.filter("payment_id IS NOT NULL"), "driver_id"
    )
    return valid_payments.selectExpr(
        "payment_id", "driver_id", "event_time AS paid_at", "lat", "lon"
    )


def get_latest_verdicts(reviews: DataFrame) -> DataFrame:
    """Return the latest non-null `is_fraud` verdict for each payment, ordered by `review_id`."""
    decided_reviews = reviews.dropna(subset=["payment_id", "is_fraud"])
    return decided_reviews.groupBy("payment_id").agg(
        F.max_by("is_fraud", "review_id").alias("is_fraud")
    )
