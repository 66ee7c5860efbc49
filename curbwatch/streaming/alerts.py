"""Publish random, deterministic or geofence alerts from the GPS topic. All jobs are stateless and shuffle-free."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbwatch.functions.values import hashed_uuid
from curbwatch.operators.alerts import (
    DEFAULT_SEED,
    DEFAULT_THRESHOLD,
    as_alerts,
    decode_alerts,
    detect_alerts,
    detect_repeatable_alerts,
    encode_alerts,
)
from curbwatch.operators.decoding import MESSAGE_ID, decode, geo_rows
from curbwatch.schemas import GEO_EVENT, ZONE_ALERT_EVENT, Feed
from curbwatch.sinks.base import Sink
from curbwatch.streaming.app import StreamApp
from curbwatch.streaming.replay import replay


def add_random_alerts(app: StreamApp, threshold: float = DEFAULT_THRESHOLD) -> Sink:
    """Publish an alert for each GPS message with probability `threshold`, regardless of its payload.

    Parsing dominates the cost, so only the sampled messages are parsed.
    """
    alerts = detect_alerts(
        app.messages_in_any_order(Feed.GEO),
        threshold,
        decode=partial(decode, schema=GEO_EVENT),
    )
    return _publish(app, "alerts", encode_alerts(alerts))


def add_repeatable_alerts(
    app: StreamApp, threshold: float = DEFAULT_THRESHOLD, seed: int = DEFAULT_SEED
) -> Sink:
    """Publish alerts derived deterministically from each message.

    A batch replayed after a crash produces identical messages, which consumers can deduplicate.
    Points with a null event ID are skipped because their alerts would be indistinguishable.
    """
    points = geo_rows(app.messages_in_any_order(Feed.GEO)).filter(
        "event_id IS NOT NULL"
    )
    return _publish(
        app, "alerts", encode_alerts(detect_repeatable_alerts(points, threshold, seed))
    )


def add_zone_alerts(app: StreamApp) -> Sink:
    """Publish one alert per GPS message and containing danger zone, with the zone's hazard as the reason.

    The alert ID is derived from the message and zone IDs, so a replayed batch produces identical messages.
    """
    matches = app.zones.containing(
        geo_rows(app.messages_in_any_order(Feed.GEO), keep=MESSAGE_ID)
    )
    alert_id = hashed_uuid(
        F.expr("concat_ws(':', 'zone', msg_partition, msg_offset, zone_id)")
    )
    alerts = as_alerts(matches, alert_id, "kafka_ts", F.col("hazard")).withColumn(
        "risk_score", F.expr("double(NULL)")
    )
    return _publish(app, "zone_alerts", encode_alerts(alerts, ZONE_ALERT_EVENT))


def _publish(app: StreamApp, role: str, messages: DataFrame) -> Sink:
    sink = app.topic(role)
    app.add(role, messages, sink)
    return sink


def alert_stream_publish(
    spark: SparkSession, data_dir: str, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Return the keyed JSON messages from the random alert stream, which samples 10% of the GPS topic by default."""
    job = partial(add_random_alerts, threshold=threshold)
    return replay(spark, data_dir, [Feed.GEO], job, keeps_state=False).read()


def geofence_alert_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the alerts published for GPS messages inside danger zones, one per message and zone."""
    messages = replay(
        spark, data_dir, [Feed.GEO], add_zone_alerts, keeps_state=False
    ).read()
    return decode_alerts(messages, ZONE_ALERT_EVENT).select(
        *MESSAGE_ID,
        "zone_id",
        "event_id",
        "source_event_id",
        "source_timestamp_utc",
        "trip_id",
        "user_id",
        "driver_id",
        "lat",
        "lon",
        "reason",
    )
