"""Score GPS points and convert the selected ones into alerts. Supports both batch and streaming DataFrames.

Risk scores are uniformly distributed and independent of position, so the threshold is the fraction of points that
alert. A score is either random, or hashed from the event id so that reprocessing produces the same alerts.
"""

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from curbwatch.functions.times import format_utc_timestamp
from curbwatch.functions.values import hashed_score, hashed_uuid
from curbwatch.schemas import ALERT_EVENT

# The default alert rate, and the reason and schema version that downstream consumers expect.
DEFAULT_THRESHOLD = 0.10
DEFAULT_REASON = "random_zone_risk_10pct"
ALERT_SCHEMA_VERSION = "1.0"

DEFAULT_SEED = 42


def repeatable_score(seed: int = DEFAULT_SEED) -> Column:
    """Return a deterministic risk score hashed from `event_id`. A null id is treated as an empty string."""
    return hashed_score(F.expr("coalesce(event_id, '')"), seed)


def raises_alert(
    threshold: float = DEFAULT_THRESHOLD, seed: int = DEFAULT_SEED
) -> Column:
    """Return whether a point has an id and its hashed score is below the threshold. Never null."""
    return F.isnotnull("event_id") & _is_below_threshold(
        hashed_score(F.col("event_id"), seed), threshold
    )


def detect_alerts(
    points: DataFrame,
    threshold: float = DEFAULT_THRESHOLD,
    seed: int | None = None,
    reason: str = DEFAULT_REASON,
    decode: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Alert on each point independently with probability `threshold`, using a new UUID and the current time.

    Sampling ignores row contents, so `points` may be raw messages, with `decode` applied only to the sampled rows.
    A seed makes the sample reproducible only if the input partitioning is unchanged.
    """
    sampled = points.withColumn("risk_score", F.rand(seed)).filter(
        _is_below_threshold(F.col("risk_score"), threshold)
    )
    return as_alerts(
        decode(sampled) if decode else sampled,
        F.expr("uuid()"),
        "current_timestamp()",
        F.lit(reason),
    )


def detect_repeatable_alerts(
    points: DataFrame,
    threshold: float = DEFAULT_THRESHOLD,
    seed: int = DEFAULT_SEED,
    reason: str = DEFAULT_REASON,
) -> DataFrame:
    """Generate deterministic alerts: selection, id and timestamp derive from the point alone, so reruns match."""
    sampled = points.withColumn("risk_score", repeatable_score(seed)).filter(
        _is_below_threshold(F.col("risk_score"), threshold)
    )
    alert_id = hashed_uuid(F.expr("concat('alert:', coalesce(source_event_id, ''))"))
    return as_alerts(sampled, alert_id, "kafka_ts", F.lit(reason))


def as_alerts(
    points: DataFrame, alert_id: Column, raised_at: str, reason: Column
) -> DataFrame:
    """Add the alert fields to each point, keeping its original id and timestamp under a `source_` prefix."""
    renamed = points.withColumnsRenamed(
        {name: f"source_{name}" for name in ("event_id", "timestamp_utc")}
    )
    return renamed.withColumns(
        {
            "event_id": alert_id,
            "alert_timestamp_utc": format_utc_timestamp(raised_at),
            "risk_alert": F.lit(True),
            "reason": reason,
            "schema_version": F.lit(ALERT_SCHEMA_VERSION),
        }
    )


def encode_alerts(alerts: DataFrame, schema: StructType = ALERT_EVENT) -> DataFrame:
    """Serialize alerts to a JSON `value` without null fields, with `trip_id` as `key` to preserve per-trip order."""
    return alerts.select(
        F.col("trip_id").alias("key"), F.to_json(F.struct(*schema.names)).alias("value")
    )


def decode_alerts(messages: DataFrame, schema: StructType = ALERT_EVENT) -> DataFrame:
    """Deserialize published alerts into their message key and payload fields."""
    return messages.select("key", F.inline(F.array(F.from_json("value", schema))))


def _is_below_threshold(score: Column, threshold: float) -> Column:
    if math.isnan(threshold):
        raise ValueError(
            "The risk threshold must be a number: with NaN every point would alert"
        )
    return score < threshold
