"""Predict a trip's cancellation probability at request time."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbwatch.models.requests import with_request_features, get_requested_trips
from curbwatch.models.training import (
    DEFAULT_TRAIN_UNTIL,
    ModelSpec,
    bucketize,
    fit_probability,
    train_and_score,
    traits,
)
from curbwatch.sources.tables import read_table

# Last local hour of the night, morning rush, daytime and evening rush buckets. Cancellations are too sparse
# to fit one weight per hour.
_DAY_PARTS = (6, 9, 16, 19)
_MODEL_SPEC = ModelSpec(
    fit_probability, ["log_km"], untrained=0.5, categories={"kind": 50}
)


def build_cancellation_examples(
    lifecycle: DataFrame, train_until: datetime
) -> DataFrame:
    """Build one example per requested trip that has ended, labelled as cancelled unless it was completed."""
    ended_trips = get_requested_trips(lifecycle).filter(
        "completed_at IS NOT NULL OR cancelled_at IS NOT NULL"
    )
    features = with_request_features(ended_trips, train_until).withColumn(
        "day_part", bucketize("hour", *_DAY_PARTS)
    )
    return features.select(
        "trip_id",
        "requested_at",
        F.isnull("completed_at").alias("cancelled"),
        "is_training",
        traits("day_part", "weekend").alias("traits"),
        "kind",
        "log_km",
        F.isnull("completed_at").cast("double").alias("label"),
    )


def predict_cancellations(
    lifecycle: DataFrame,
    train_until: datetime = DEFAULT_TRAIN_UNTIL,
    model_path: str | None = None,
) -> DataFrame:
    """Train on trips requested before `train_until` and predict `cancel_probability` for later trips."""
    examples = build_cancellation_examples(lifecycle, train_until)
    scored = train_and_score(examples, _MODEL_SPEC, model_path)
    return scored.selectExpr(
        "trip_id", "requested_at", "cancelled", "prediction AS cancel_probability"
    )


def trip_cancellation_model(
    spark: SparkSession,
    data_dir: str,
    train_until: datetime = DEFAULT_TRAIN_UNTIL,
    model_path: str | None = None,
) -> DataFrame:
    """Return recent trips with their outcome and the cancellation probability predicted from request features only."""
    return predict_cancellations(
        read_table(spark, data_dir, "lifecycle_history"), train_until, model_path
    )
