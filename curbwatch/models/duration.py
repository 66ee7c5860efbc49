"""Predict ride duration at request time."""

import math
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbwatch.functions.times import seconds_between
from curbwatch.models.requests import (
    DISTANCE_FEATURES,
    with_request_features,
    get_requested_trips,
    route_weight,
)
from curbwatch.models.training import (
    DEFAULT_TRAIN_UNTIL,
    ModelSpec,
    fit_robust_regression,
    train_and_score,
    traits,
)
from curbwatch.sources.tables import read_table

_MAX_RIDE_S = 3 * 3600
_TYPICAL_RIDE_S = 600
_MODEL_SPEC = ModelSpec(
    fit_robust_regression,
    DISTANCE_FEATURES,
    math.log(_TYPICAL_RIDE_S),
    categories={"kind": 20, "city": 10},
)


def build_duration_examples(lifecycle: DataFrame, train_until: datetime) -> DataFrame:
    """Build one example per trip with a plausible ride duration, labelled with the log of that duration in seconds."""
    rides = (
        get_requested_trips(lifecycle)
        .withColumn("ride_s", seconds_between("started_at", "completed_at"))
        .filter(f"ride_s > 0 AND ride_s <= {_MAX_RIDE_S}")
    )
    return with_request_features(rides, train_until).select(
        "trip_id",
        "requested_at",
        "ride_s",
        "is_training",
        traits("hour", "weekend", "has_route").alias("traits"),
        *_MODEL_SPEC.categories,
        route_weight(),
        *DISTANCE_FEATURES,
        F.log("ride_s").alias("label"),
    )


def predict_durations(
    lifecycle: DataFrame,
    train_until: datetime = DEFAULT_TRAIN_UNTIL,
    model_path: str | None = None,
) -> DataFrame:
    """Train on rides requested before `train_until` and predict the duration (`predicted_s`) of later rides."""
    examples = build_duration_examples(lifecycle, train_until)
    scored = train_and_score(examples, _MODEL_SPEC, model_path)
    # Examples only include rides of up to three hours, so capping predictions there can only reduce the error.
    predicted_s = F.least(F.exp("prediction"), F.lit(float(_MAX_RIDE_S)))
    return scored.select(
        "trip_id", "requested_at", "ride_s", predicted_s.alias("predicted_s")
    )


def trip_duration_model(
    spark: SparkSession,
    data_dir: str,
    train_until: datetime = DEFAULT_TRAIN_UNTIL,
    model_path: str | None = None,
) -> DataFrame:
    """Return recent rides with their actual duration and the duration predicted from request features only."""
    return predict_durations(
        read_table(spark, data_dir, "lifecycle_history"), train_until, model_path
    )
