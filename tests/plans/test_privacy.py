"""Tests for dormant rider erasure and the k-anonymous trip export."""

from datetime import UTC

from curbwatch.plans.archives.erasure import erase_dormant_riders
from curbwatch.plans.trips.open_data import export_trip_groups
from curbwatch.schemas import Feed
from tests.builders import (
    HOUR,
    START,
    TICK,
    at,
    lifecycle_table,
    payment,
    payments_table,
    point,
    points_table,
    step,
)
from tests.comparison import assert_same_rows, collect_sorted_rows


def test_erases_dormant_riders_and_is_idempotent(spark, tmp_path):
    # The card ID is synthetic.
    unaffected_points = [
        point(-5, user_id="active"),
        point(-5, user_id=None, trip_id=None),
        {},
        {},
    ]
    archives = {
        Feed.GEO: points_table(
            spark,
            [
                point(-TICK),
                point(9, user_id=None),
                point(-1, trip_id=None),
                *unaffected_points,
            ],
        ),
        Feed.LIFECYCLE: lifecycle_table(
            spark,
            [step(9, "STARTED", timestamp_utc="?", origin_lat=1, origin_city="A")],
        ),
        Feed.PAYMENT: payments_table(
            spark, [payment(-1, card_id="card"), payment(0, user_id="active")]
        ),
    }
    expected = {
        Feed.GEO: points_table(spark, unaffected_points),
        Feed.LIFECYCLE: lifecycle_table(
            spark,
            [step(9, "STARTED", timestamp_utc="?", user_id=None, origin_city="A")],
        ),
        Feed.PAYMENT: payments_table(
            spark, [payment(-1, None, None, user_id=None), payment(0, user_id="active")]
        ),
    }
    for run in ("first", "second"):
        archives = erase_dormant_riders(
            archives, START.replace(tzinfo=UTC), str(tmp_path / run)
        )
        for feed in Feed:
            assert_same_rows(archives[feed], expected[feed])


def test_generalizes_trips_until_group_meets_min_riders(spark, tmp_path):
    rides = [
        ("a", 0, 1.005),
        ("b", 1, 1.005),
        ("a", HOUR, 1.005),
        ("a", HOUR, 1.005),
        ("b", 2 * HOUR, 1.005),
    ]
    rides += [
        ("a", 0, 1.015),
        ("b", 0, 1.025),
        ("a", 0, 5.0),
        ("a", 0, 6.0),
        (None, 0, 6.0),
    ]
    coordinates = {
        "origin_lon": 1.005,
        "destination_lat": 2.005,
        "destination_lon": -2.005,
    }
    events = [
        step(
            time + delay,
            "COMPLETED",
            f"trip-{n}",
            user_id=rider,
            origin_lat=lat,
            **coordinates,
        )
        for n, (rider, time, lat) in enumerate(rides)
        for delay in (0, 9 * HOUR)
    ]
    assert collect_sorted_rows(
        export_trip_groups(
            lifecycle_table(spark, events), min_riders=2, path=str(tmp_path / "export")
        )
    ) == [
        (1, at(0), 100, 100, 200, -201, 2, 2),
        (2, at(0), 100, 100, 200, -201, 3, 2),
        (3, at(0), 10, 10, 20, -21, 2, 2),
        (4, None, None, None, None, None, 2, 1),
    ]
    export_df = spark.read.parquet(str(tmp_path / "export"))
    assert export_df.count() == 3 and not any(
        name.endswith("_id") for name in export_df.columns
    )
