import json
import math

from curbwatch.operators.decoding import geo_rows, lifecycle_rows
from curbwatch.schemas import GEO_ARCHIVE, LIFECYCLE_ARCHIVE
from tests.builders import START, messages_table, point, step
from tests.comparison import collect_records


def get_non_null_fields(record: dict) -> dict:
    return {
        name: value
        for name, value in record.items()
        if value is not None and name != "kafka_ts"
    }


def test_decodes_gps_message_fields_and_kafka_timestamp(spark):
    payload = point(0, schema_version="1.0")
    decoded_df = geo_rows(messages_table(spark, [payload]))
    assert decoded_df.schema.simpleString() == GEO_ARCHIVE.simpleString()
    assert collect_records(decoded_df) == [{**payload, "kafka_ts": START}]


def test_malformed_payloads_keep_row_and_null_invalid_fields(spark):
    # Synthetic payloads, intentionally malformed.
    cases = [
        (None, {}),
        (b"", {}),
        (b"service unavailable", {}),
        (b"\x8f\xff\x00", {}),
        (b"null", {}),
        (b'[{"event_id": "a"}]', {}),
        (b'{"event_id": "a", "lat": 1', {}),
        (b'{"Event_ID": "a", "extra": [1]}', {}),
        (b' {"event_id": "a"}{"trip_id": "b"}', {"event_id": "a"}),
        (b'{"event_id": "a", "event_id": "b"}', {"event_id": "b"}),
        (
            b'{"event_id": 7, "status": {"code":2}}',
            {"event_id": "7", "status": '{"code":2}'},
        ),
        (b'{"lat": "1.5", "lon": 3, "trip_id": ""}', {"lon": 3.0, "trip_id": ""}),
        (b'{"lat": "-Infinity", "lon": true}', {"lat": -math.inf}),
        (b'{"lat": 1, "lat": "x", "lon": "x", "lon": 2}', {"lon": 2.0}),
        (b'{"lat": 1, "lat": [2], "lon": 1, "lon": null}', {}),
        (b'{"lat": "+INF", "lon": "Infinity"}', {"lon": math.inf}),
        (b'\n{"lat": "-INF", "lon": "+Infinity", "trip_id": "a"}', {"trip_id": "a"}),
        (b"{'event_id': 'a'}", {}),
        (b'{"event_id": "a", "trip_id": \'b\'}', {}),
        (b'{"event_id": "a\xffb"}', {"event_id": "a�b"}),
    ]
    rows = collect_records(
        geo_rows(messages_table(spark, [payload for payload, _ in cases]))
    )
    assert [get_non_null_fields(row) for row in rows] == [fields for _, fields in cases]


def test_flattens_locations_and_nulls_invalid_ones(spark):
    origin = {"lat": 1.5, "lon": "2.5", "city": "São Brevim", "country": "Corvania"}
    decoded_df = lifecycle_rows(
        messages_table(
            spark, [{"origin": origin, "destination": "unknown", "currency": "AAA"}]
        )
    )
    assert decoded_df.schema.simpleString() == LIFECYCLE_ARCHIVE.simpleString()
    assert len(decoded_df.columns) == 19
    expected = {
        "origin_lat": 1.5,
        "origin_city": "São Brevim",
        "origin_country": "Corvania",
        "currency": "AAA",
    }
    assert [get_non_null_fields(row) for row in collect_records(decoded_df)] == [
        expected
    ]


def test_payload_truncated_at_any_byte_decodes_to_nulls(spark):
    location = {"lat": 1.5, "lon": -2.5, "city": 'A "B"', "country": None}
    payload = json.dumps(
        step(
            0,
            "REQUESTED",
            origin=location,
            destination=location,
            schema_version={"major": 2},
        )
    ).encode()
    rows = collect_records(
        lifecycle_rows(
            messages_table(spark, [payload[:length] for length in range(len(payload))])
        )
    )
    assert [get_non_null_fields(row) for row in rows] == [{}] * len(payload)


def test_duplicate_location_or_coordinate_key_uses_last_value_even_if_invalid(spark):
    # Synthetic payloads, intentionally malformed.
    cases = [
        (
            b'{"origin": {"lat": 1}, "origin": 5, "destination": 5, "destination": {"lat": 2}}',
            {"destination_lat": 2.0},
        ),
        (
            b'{"origin": {"lat": 1, "lat": "x", "lon": 3, "city": "c"}}',
            {"origin_lon": 3.0, "origin_city": "c"},
        ),
        (
            b'{"origin": {"lat": "+INF"}, "estimated_price": 4}',
            {"estimated_price": 4.0},
        ),
    ]
    rows = collect_records(
        lifecycle_rows(messages_table(spark, [payload for payload, _ in cases]))
    )
    assert [get_non_null_fields(row) for row in rows] == [fields for _, fields in cases]
