import json
import math
import re
import uuid
from datetime import UTC, datetime, timedelta

import pytest

from curbwatch.operators.alerts import (
    decode_alerts,
    detect_alerts,
    detect_repeatable_alerts,
    encode_alerts,
)
from curbwatch.schemas import ALERT_EVENT
from tests.builders import at, point, points_table
from tests.comparison import assert_same_rows, collect_records

parametrize_detectors = pytest.mark.parametrize(
    "detect", [detect_alerts, detect_repeatable_alerts]
)


@pytest.fixture(scope="module")
def many_points(spark):
    return points_table(
        spark, [{}, *(point(second, schema_version="9") for second in range(999))]
    )


@parametrize_detectors
@pytest.mark.parametrize(
    ("threshold", "fewest", "most"), [(0.0, 0, 0), (0.10, 60, 140), (1.0, 1000, 1000)]
)
def test_alert_rate_matches_threshold(many_points, detect, threshold, fewest, most):
    scores = [
        alert["risk_score"]
        for alert in collect_records(detect(many_points, threshold, seed=42))
    ]
    assert fewest <= len(scores) <= most
    assert all(0 <= score < threshold for score in scores)


@parametrize_detectors
def test_alert_preserves_source_point_fields(spark, detect):
    source = point(
        5, 4.7, -74.1, trip_id="trip-9", user_id="rider-3", driver_id="driver-4"
    )
    [alert] = collect_records(detect(points_table(spark, [source]), 1.0))
    assert (alert["source_event_id"], alert["source_timestamp_utc"]) == (
        source["event_id"],
        source["timestamp_utc"],
    )
    assert all(
        alert[name] == source[name]
        for name in ("trip_id", "user_id", "driver_id", "lat", "lon", "status")
    )


@parametrize_detectors
def test_alerts_have_unique_ids_valid_timestamps_and_standard_tags(many_points, detect):
    alerts = collect_records(detect(many_points, 1.0))
    assert len({uuid.UUID(alert["event_id"]) for alert in alerts}) == len(alerts)
    assert all(
        re.fullmatch(r"[\d-]{10} [\d:]{8}(\.\d*[1-9])?", alert["alert_timestamp_utc"])
        for alert in alerts
    )
    tags = {
        (alert["risk_alert"], alert["reason"], alert["schema_version"])
        for alert in alerts
    }
    assert tags == {(True, "random_zone_risk_10pct", "1.0")}


@parametrize_detectors
def test_rejects_nan_threshold(many_points, detect):
    with pytest.raises(ValueError, match="NaN"):
        detect(many_points, math.nan)


def test_random_alerts_use_utc_processing_time(spark):
    [alert] = collect_records(detect_alerts(points_table(spark, [point(0)]), 1.0))
    raised_at = datetime.fromisoformat(alert["alert_timestamp_utc"]).replace(tzinfo=UTC)
    assert abs(datetime.now(UTC) - raised_at) < timedelta(minutes=5)


def test_duplicate_points_are_sampled_independently(spark):
    assert (
        400
        < detect_alerts(points_table(spark, [point(0)] * 1000), 0.5, seed=1).count()
        < 600
    )


def test_repeatable_alerts_depend_on_seed_but_not_partitioning(many_points):
    alerts_df = detect_repeatable_alerts(many_points)
    assert_same_rows(detect_repeatable_alerts(many_points.repartition(5)), alerts_df)
    reseeded_df = detect_repeatable_alerts(many_points, seed=1)
    assert (
        not reseeded_df.select("event_id")
        .subtract(alerts_df.select("event_id"))
        .isEmpty()
    )


def test_messages_are_keyed_by_trip_and_follow_schema_field_order(spark):
    points_df = points_table(spark, [point(0, kafka_ts=at(1.25)), {}])
    alerts_df = detect_repeatable_alerts(points_df, 1.0)
    full_message, minimal_message = collect_records(encode_alerts(alerts_df))
    assert (full_message["key"], list(json.loads(full_message["value"]))) == (
        "trip",
        ALERT_EVENT.names,
    )
    assert (
        json.loads(full_message["value"])["alert_timestamp_utc"]
        == "2025-03-03 00:00:01.25"
    )
    assert minimal_message["key"] is None and "null" not in minimal_message["value"]
    assert_same_rows(
        decode_alerts(encode_alerts(alerts_df)).drop("key"),
        alerts_df.select(*ALERT_EVENT.names),
    )
