"""Payment fraud scoring model, trained on analyst review verdicts."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbwatch.functions.geo import distance_m, valid_position
from curbwatch.functions.times import seconds_between
from curbwatch.functions.values import finite_or_null
from curbwatch.models.training import (
    DEFAULT_TRAIN_UNTIL,
    ModelSpec,
    bucketize,
    fit_probability,
    train_and_score,
    traits,
)
from curbwatch.operators.asof import asof_join
from curbwatch.operators.decoding import with_event_time
from curbwatch.operators.payments import get_latest_verdicts
from curbwatch.operators.skew import join_group_stats, with_group_totals
from curbwatch.operators.tracks import get_driver_positions
from curbwatch.sources.tables import read_table
from curbwatch.storage import materialize

_CHARGE_COLUMNS = (
    "trip_id",
    "user_id",
    "driver_id",
    "card_id",
    "amount",
    "currency",
    "lat",
    "lon",
)
# Older positions are too stale to locate the driver at payment time.
_MAX_POSITION_AGE_S = 600


def build_fraud_examples(
    payments: DataFrame,
    reviews: DataFrame,
    lifecycle: DataFrame,
    points: DataFrame,
    train_until: datetime,
) -> DataFrame:
    """Build one example per payment. Review verdicts are used only as labels and never leak into features.

    Features are the distance to the driver, the amount-to-quote ratio, riders per card and cards per rider.
    """
    charges = materialize(
        with_event_time(payments.filter("payment_id IS NOT NULL"))
        .groupBy("payment_id")
        .agg(
            F.min(
                F.struct(F.col("event_time").alias("paid_at"), *_CHARGE_COLUMNS)
            ).alias("first")
        )
        .select("payment_id", "first.*"),
        "charges",
    )
    joined = (
        asof_join(
            charges, get_driver_positions(points), ["driver_id"], "paid_at", "seen_at"
        )
        .join(_compute_amount_to_quote_ratio(charges, lifecycle), "payment_id", "left")
        .join(_build_card_sharing_features(charges), "payment_id", "left")
        .join(get_latest_verdicts(reviews), "payment_id", "left")
    )
    has_usable_positions = valid_position() & (
        seconds_between("seen_at", "paid_at") <= _MAX_POSITION_AGE_S
    )
    bucketed_features = {
        "distance": bucketize("driver_m", 150, 1000),
        "overcharge": bucketize("share_of_quote", 0.8, 1.25),
        "card_sharing": bucketize("riders_of_card", 1, 2, 10),
        "card_hopping": bucketize("cards_of_rider", 2),
    }
    return (
        joined.withColumn(
            "driver_m", F.when(has_usable_positions, distance_m("", "driver_"))
        )
        .withColumns(bucketed_features)
        .select(
            "payment_id",
            "paid_at",
            "is_fraud",
            (F.col("paid_at") < train_until).alias("is_training"),
            traits(*bucketed_features).alias("traits"),
            F.expr("log1p(least(coalesce(driver_m, 0), 5000) / 1000) AS log_km"),
            F.col("is_fraud").cast("double").alias("label"),
        )
    )


def _compute_amount_to_quote_ratio(
    charges: DataFrame, lifecycle: DataFrame
) -> DataFrame:
    """Return the ratio of each payment's amount to the highest quote for its trip in the same currency."""
    join_keys = ["trip_id", "currency"]
    quotes = (
        lifecycle.select(*join_keys, finite_or_null("estimated_price").alias("price"))
        .unionByName(charges.select(*join_keys, "payment_id"), allowMissingColumns=True)
        .groupBy(*join_keys)
        .agg(F.max("price").alias("quote"), F.count("payment_id").alias("charges"))
        .filter("quote > 0")
    )
    with_quotes = join_group_stats(charges, quotes, join_keys, "charges")
    return with_quotes.select(
        "payment_id",
        F.try_divide(finite_or_null("amount"), "quote").alias("share_of_quote"),
    )


def _build_card_sharing_features(charges: DataFrame) -> DataFrame:
    """For each card payment, count the distinct riders using its card and the distinct cards used by its rider."""
    edges = charges.dropna(subset=["user_id", "card_id"]).selectExpr(
        "payment_id",
        "stack(2, true, card_id, user_id, false, user_id, card_id) AS (is_card, id, other)",
    )
    return (
        with_group_totals(edges, ["is_card", "id"], others=F.count_distinct("other"))
        .groupBy("payment_id")
        .agg(
            F.expr("max(others) FILTER (WHERE is_card) AS riders_of_card"),
            F.expr("max(others) FILTER (WHERE NOT is_card) AS cards_of_rider"),
        )
    )


def score_payments(
    payments: DataFrame,
    reviews: DataFrame,
    lifecycle: DataFrame,
    points: DataFrame,
    train_until: datetime = DEFAULT_TRAIN_UNTIL,
    model_path: str | None = None,
) -> DataFrame:
    """Train on reviewed payments before `train_until` and assign a `fraud_score` to every later payment."""
    examples = build_fraud_examples(payments, reviews, lifecycle, points, train_until)
    scored = train_and_score(
        examples, ModelSpec(fit_probability, ["log_km"], untrained=0.5), model_path
    )
    return scored.selectExpr(
        "payment_id", "paid_at", "is_fraud", "prediction AS fraud_score"
    )


def payment_fraud_model(
    spark: SparkSession,
    data_dir: str,
    train_until: datetime = DEFAULT_TRAIN_UNTIL,
    model_path: str | None = None,
) -> DataFrame:
    """Return recent payments with their review verdict, if any, and a fraud score from 0 to 1."""
    tables = ("payment_history", "payment_reviews", "lifecycle_history", "geo_history")
    return score_payments(
        *(read_table(spark, data_dir, name) for name in tables), train_until, model_path
    )
