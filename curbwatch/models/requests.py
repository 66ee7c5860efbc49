"""Trip features that are available at request time."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbwatch.functions.geo import distance_m, valid_position
from curbwatch.functions.times import is_weekend, solar_hour_number
from curbwatch.operators.trips import first_status_time, filter_trip_events

# Numeric features added by `with_request_features`. Together they let a model fit a nonlinear distance effect.
DISTANCE_FEATURES = ("log_km", "log_km_with_overhead")

_TYPICAL_KM = 3
_HALF_WEIGHT_KM = 50
_REQUEST_COLUMNS = (
    "event_time",
    "ride_type",
    "origin_lat",
    "origin_lon",
    "destination_lat",
    "destination_lon",
    "origin_country",
    "origin_city",
)


def get_requested_trips(lifecycle: DataFrame) -> DataFrame:
    """Return one row per requested trip, with its first request's fields and the earliest time of each later status."""
    return (
        filter_trip_events(lifecycle)
        .groupBy("trip_id")
        .agg(
            F.min(
                F.when(F.col("status") == "REQUESTED", F.struct(*_REQUEST_COLUMNS))
            ).alias("request"),
            *(
                first_status_time(status).alias(f"{status.lower()}_at")
                for status in ("STARTED", "COMPLETED", "CANCELLED")
            ),
        )
        .filter("request IS NOT NULL")
        .select("trip_id", "request.*", "started_at", "completed_at", "cancelled_at")
    )


def with_request_features(requests: DataFrame, train_until: datetime) -> DataFrame:
    """Add `requested_at`, `is_training`, the distance features, `has_route`, `kind`, `city`, `hour` and `weekend`.

    Missing routes are imputed with a typical distance, so the features are always finite.
    """
    distance_km = distance_m("origin_", "destination_") / 1000
    has_route = (valid_position("origin_") & valid_position("destination_")).eqNullSafe(
        True
    )
    local_hour = solar_hour_number(
        "event_time", F.when(valid_position("origin_"), F.col("origin_lon"))
    )
    imputed_km = F.when(has_route, distance_km).otherwise(_TYPICAL_KM)
    return requests.withColumns(
        {
            "requested_at": F.col("event_time"),
            "is_training": F.col("event_time") < train_until,
            "has_route": has_route,
            "log_km": F.log(imputed_km + 0.1),
            "log_km_with_overhead": F.log(imputed_km + _TYPICAL_KM),
            "kind": _normalize_text("ride_type"),
            "city": F.concat_ws(
                "/", _normalize_text("origin_country"), _normalize_text("origin_city")
            ),
            "hour": F.pmod(local_hour, F.lit(24)),
            "weekend": is_weekend(local_hour),
        }
    )


def route_weight() -> Column:
    """Return a sample `weight` that downweights very long routes, which have high leverage and often bad positions."""
    return (1 / (1 + (F.exp("log_km") / _HALF_WEIGHT_KM) ** 2)).alias("weight")


def _normalize_text(column: str) -> Column:
    return F.upper(F.trim(column))
