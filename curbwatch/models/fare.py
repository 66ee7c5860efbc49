"""Predict a ride's expected fare as a baseline for detecting anomalous quotes."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbwatch.functions.geo import valid_position
from curbwatch.functions.values import finite_or_null
from curbwatch.models.requests import (
    DISTANCE_FEATURES,
    with_request_features,
    route_weight,
)
from curbwatch.models.training import (
    DEFAULT_TRAIN_UNTIL,
    ModelSpec,
    fit_robust_regression,
    score,
    train,
    train_and_score,
    traits,
)
from curbwatch.operators.trips import filter_trip_events
from curbwatch.sources.tables import read_table
from curbwatch.storage import materialize

QUOTE_COLUMNS = ("trip_id", "requested_at", "currency", "estimated_price")

_MODEL_SPEC = ModelSpec(
    fit_robust_regression,
    DISTANCE_FEATURES,
    untrained=0,
    categories={"kind": 3, "currency": 0, "city": 10},
)


def build_fare_examples(lifecycle: DataFrame, train_until: datetime) -> DataFrame:
    """Build one example per distinct quote with a valid route and a positive price.

    The label is the log price, so currency, ride type and rush hour have multiplicative effects.
    """
    return (
        _build_quote_features(lifecycle, train_until)
        .groupBy(*QUOTE_COLUMNS, "is_training")
        .agg(
            F.min(F.struct("traits", "kind", "city", *DISTANCE_FEATURES)).alias(
                "inputs"
            )
        )
        .select(
            *QUOTE_COLUMNS,
            "is_training",
            "inputs.*",
            F.log("estimated_price").alias("label")
        )
        .select("*", route_weight())
    )


def _build_quote_features(
    lifecycle: DataFrame, train_until: datetime = DEFAULT_TRAIN_UNTIL
) -> DataFrame:
    quotes = (
        lifecycle.filter("status = 'REQUESTED' AND currency IS NOT NULL")
        .filter(valid_position("origin_") & valid_position("destination_"))
        .filter(finite_or_null("estimated_price") > 0)
    )
    return with_request_features(filter_trip_events(quotes), train_until).withColumn(
        "traits", traits("hour", "weekend")
    )


def train_fare_model(
    lifecycle: DataFrame,
    train_until: datetime = DEFAULT_TRAIN_UNTIL,
    model_path: str | None = None,
) -> str:
    """Train on quotes before `train_until` and return the path of the saved model."""
    examples = materialize(
        build_fare_examples(lifecycle, train_until).filter("is_training"), "examples"
    )
    return train(examples, _MODEL_SPEC, model_path)


def with_predicted_price(lifecycle: DataFrame, model_path: str) -> DataFrame:
    """Return the valid quotes in a batch or streaming DataFrame, with `predicted_price` from a saved model."""
    return score(_build_quote_features(lifecycle), model_path).withColumn(
        "predicted_price", F.exp("prediction")
    )


def predict_fares(
    lifecycle: DataFrame,
    train_until: datetime = DEFAULT_TRAIN_UNTIL,
    model_path: str | None = None,
) -> DataFrame:
    """Train on quotes before `train_until` and return later quotes with a `predicted_price` in their own currency."""
    examples = build_fare_examples(lifecycle, train_until)
    scored = train_and_score(examples, _MODEL_SPEC, model_path)
    return scored.select(*QUOTE_COLUMNS, F.exp("prediction").alias("predicted_price"))


def fare_estimate_model(
    spark: SparkSession,
    data_dir: str,
    train_until: datetime = DEFAULT_TRAIN_UNTIL,
    model_path: str | None = None,
) -> DataFrame:
    """Return recent quotes with the price predicted from their route, ride type and request time."""
    return predict_fares(
        read_table(spark, data_dir, "lifecycle_history"), train_until, model_path
    )
