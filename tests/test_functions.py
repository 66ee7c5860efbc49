import hashlib
import math
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from curbwatch.functions.geo import distance_m, grid_cell, valid_position
from curbwatch.functions.payloads import parse_top_level_fields
from curbwatch.functions.times import (
    is_weekend,
    parse_iso_timestamp,
    solar_hour_number,
    utc_date,
    utc_hour,
    format_utc_timestamp,
)
from curbwatch.functions.values import finite_or_null, hashed_score, hashed_uuid
from tests.builders import table
from tests.comparison import collect_records

NAN, INF = math.nan, math.inf


def evaluate(spark, schema, rows, expression):
    rows = [row if isinstance(row, tuple) else (row,) for row in rows]
    return [
        record["result"]
        for record in collect_records(
            table(spark, schema, rows).select(expression.alias("result"))
        )
    ]


def test_parses_only_complete_iso_timestamps_with_timezone(spark):
    valid = {
        "2025-03-03T10:00:00Z": datetime(2025, 3, 3, 10),
        "2025-03-03T10:00:00.123456+05:30": datetime(2025, 3, 3, 4, 30, 0, 123456),
        "2024-02-29T23:59:59.5-04:00": datetime(2024, 3, 1, 3, 59, 59, 500000),
    }
    invalid = [
        None,
        "",
        "2025-03-03",
        "2025-03-03 10:00:00Z",
        "2025-03-03T10:00:00",
        "2025-03-03T10:00:00Z\n",
        " 2025-03-03T10:00:00Z",
        "2025-03-03T10:00:00.1234567Z",
        "2025-02-30T10:00:00Z",
        "2025-03-03T24:00:00Z",
        "2025-03-03T23:59:60Z",
        "0000-01-01T00:00:00Z",
        "1740363422781",
    ]
    actual = evaluate(
        spark, "text string", [*valid, *invalid], parse_iso_timestamp("text")
    )
    assert actual == [*valid.values()] + [None] * len(invalid)


def test_date_hour_and_formatting_use_utc_before_and_after_epoch(spark):
    timestamps = [
        datetime(2025, 3, 3, 23, 59, 59, 100000),
        datetime(1969, 12, 31, 23, 30),
    ]
    assert evaluate(spark, "t timestamp", timestamps, utc_date("t")) == [
        date(2025, 3, 3),
        date(1969, 12, 31),
    ]
    assert evaluate(spark, "t timestamp", timestamps, format_utc_timestamp("t")) == [
        "2025-03-03 23:59:59.1",
        "1969-12-31 23:30:00",
    ]
    hours = evaluate(spark, "t timestamp", timestamps, utc_hour("t"))
    assert hours == [datetime(2025, 3, 3, 23), datetime(1969, 12, 31, 23)]


def test_weekend_starts_earlier_at_eastern_longitudes(spark):
    friday_evening = datetime(2025, 2, 28, 20)
    rows = [(friday_evening, 0.0), (friday_evening, 135.0)]
    weekend_expr = is_weekend(solar_hour_number("t", F.col("lon")))
    assert evaluate(spark, "t timestamp, lon double", rows, weekend_expr) == [
        False,
        True,
    ]


def test_valid_positions(spark):
    valid = [(90.0, 180.0), (-90.0, -180.0), (0.0, 1.0), (1.0, 0.0)]
    invalid = [
        (0.0, 0.0),
        (-0.0, 0.0),
        (90.1, 0.0),
        (1.0, -180.1),
        (NAN, 1.0),
        (1.0, INF),
        (None, 1.0),
        (1.0, None),
    ]
    actual = evaluate(
        spark, "lat double, lon double", valid + invalid, valid_position()
    )
    assert [bool(value) for value in actual] == [True] * len(valid) + [False] * len(
        invalid
    )


def test_distance_m_returns_great_circle_distance(spark):
    meters_per_degree = math.pi * 6_371_000 / 180
    rows = [
        (0.0, 179.5, 0.0, -179.5),
        (10.0, 20.0, -10.0, -160.0),
        (5.0, 5.0, 5.0, 5.0),
        (None, 1.0, 2.0, 3.0),
    ]
    actual = evaluate(
        spark,
        "a_lat double, a_lon double, b_lat double, b_lon double",
        rows,
        distance_m("a_", "b_"),
    )
    assert actual == [
        pytest.approx(meters_per_degree),
        pytest.approx(180 * meters_per_degree),
        0,
        None,
    ]


def test_grid_cell_floors_negative_coordinates(spark):
    cells = evaluate(
        spark, "lat double, lon double", [(-0.001, 0.019)], F.array(*grid_cell(100))
    )
    assert cells == [[-1, 1]]


def test_hashed_score_and_uuid_are_derived_from_md5(spark):
    keys = ["", "point-1", "青岚"]
    scores = [
        int(hashlib.md5(f"7:{key}".encode()).hexdigest()[:13], 16) / 2**52
        for key in keys
    ]
    assert evaluate(
        spark, "key string", [*keys, None], hashed_score(F.col("key"), 7)
    ) == [*scores, None]
    assert evaluate(spark, "key string", [""], hashed_uuid(F.col("key"))) == [
        "d41d8cd9-8f00-b204-e980-0998ecf8427e"
    ]


def test_finite_or_null_returns_null_for_nan_and_infinity(spark):
    assert evaluate(
        spark, "x double", [-1.5, NAN, INF, -INF, None], finite_or_null("x")
    ) == [-1.5, None, None, None, None]


def test_parse_top_level_fields_distinguishes_strings_from_other_json_types(spark):
    payload = rb'{"a": "1", "a": 1, "b": "{\"x\\", "c": {"d": "e"}, "f": [], "g": null, "h": true, "": "null"} {"z": 0}'
    [fields] = evaluate(
        spark, "payload binary", [payload], parse_top_level_fields("payload")
    )
    assert [tuple(field.values()) for field in fields] == [
        ("a", "string", "1"),
        ("a", "number", None),
        ("b", "string", '{"x\\'),
        ("c", "object", None),
        ("f", "array", None),
        ("g", "null", None),
        ("h", "boolean", None),
        ("", "string", "null"),
    ]


def test_parse_top_level_fields_handles_long_string_with_many_escapes(spark):
    payload = b'{"note": "' + rb"a\"" * 50_000 + b'"}'
    assert evaluate(
        spark,
        "payload binary",
        [payload],
        parse_top_level_fields("payload")["json_type"],
    ) == [["string"]]
