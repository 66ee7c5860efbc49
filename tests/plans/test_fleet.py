"""Tests for the driver, demand, traffic and payment fraud reports, using inputs with known results."""

import random

import pytest

from curbwatch.plans.payments.card_travel import find_impossible_travel
from curbwatch.plans.payments.collusion import find_frequent_pairs
from curbwatch.plans.tracks.speed_profile import profile_speeds
from curbwatch.plans.trips.surges import find_surges
from curbwatch.plans.trips.working_hours import count_working_minutes
from tests.builders import (
    DAY,
    HOUR,
    MINUTE,
    at,
    lifecycle_table,
    payment,
    payments_table,
    point,
    points_table,
    step,
)
from tests.comparison import collect_sorted_rows


def test_overlapping_trips_count_each_minute_once(spark):
    def make_trip_events(trip, final_status="COMPLETED", **event_minutes):
        statuses = {"accepted": "ACCEPTED", "started": "STARTED", "ended": final_status}
        return [
            step(minute * MINUTE + 30, statuses[name], trip, driver_id="driver")
            for name, minute in event_minutes.items()
        ]

    events = [
        *make_trip_events("across-the-hour", accepted=50, started=62, ended=69),
        *make_trip_events("overlapping", started=65, ended=74),
        *make_trip_events("next-day", "CANCELLED", accepted=1440, ended=1444),
        *make_trip_events("never-ends", accepted=200),
        *make_trip_events("wrong-clock", accepted=300, ended=90_000),
    ]
    assert collect_sorted_rows(
        count_working_minutes(lifecycle_table(spark, events * 2)).drop("driver_id")
    ) == [
        (at(0), 10, 0, 10, 0),
        (at(HOUR), 15, 13, 25, 0),
        (at(5 * HOUR), 0, 0, 25, 1),
        (at(DAY), 5, 0, 20, 0),
        (at(1500 * HOUR), 0, 0, 0, 1),
    ]


def test_counts_thirteen_hour_trip_and_flags_negative_duration(spark):
    trips = {"long": (0, 13 * HOUR - 1), "backwards": (20, 10)}
    events = [
        step(start_time, "STARTED", trip, driver_id=trip)
        for trip, (start_time, _) in trips.items()
    ]
    events += [
        step(end_time, "COMPLETED", trip) for trip, (_, end_time) in trips.items()
    ]
    by_driver = count_working_minutes(lifecycle_table(spark, events)).groupBy(
        "driver_id"
    )
    assert collect_sorted_rows(
        by_driver.max("working_minutes_24h", "unclear_jobs")
    ) == [("backwards", 0, 1), ("long", 780, 0)]


def test_surge_detection_flags_spike_but_not_steady_growth(spark):
    def make_requests(lat, counts_per_window):
        return [
            step(
                15 * MINUTE * window,
                "REQUESTED",
                f"trip-{window}-{n}",
                origin_lat=lat,
                origin_lon=1.0,
            )
            for window, count in enumerate(counts_per_window)
            for n in range(count)
        ]

    events = make_requests(1.0, range(1, 20)) + make_requests(2.0, [1, 0, 1, 1, 30, 2])
    surges_df = find_surges(lifecycle_table(spark, events * 2)).select(
        "window_start", "cell_y", "requests", "expected"
    )
    assert collect_sorted_rows(surges_df) == [(at(HOUR), 200, 30, 0.75)]


def test_congestion_baseline_is_fastest_hour_with_enough_legs(spark):
    def make_track(hour, degrees_per_leg, num_legs):
        return [
            point(hour * HOUR + 60 * n, 10 + degrees_per_leg * n, 30.0)
            for n in range(num_legs + 1)
        ]

    points = (
        make_track(0, 0.002, num_legs=3)
        + make_track(6, 0.0005, num_legs=3)
        + make_track(23, 0.009, num_legs=1)
    )
    hourly_df = profile_speeds(points_table(spark, points)).select(
        "local_hour", "legs", "congestion"
    )
    assert collect_sorted_rows(hourly_df) == [
        (1, 1, 0),
        (2, 3, 0),
        (8, 3, pytest.approx(0.75)),
    ]


def test_impossible_travel_is_flagged_only_above_flight_speed(spark):
    # The card ID is synthetic.
    card_uses = [
        (0, 0.5, "rider"),
        (1, 0.6, "rider"),
        (2 * HOUR, 10, "rider"),
        (2 * HOUR + 60, 0.5, "other"),
    ]
    card_payments = [
        payment(time, lat, card_id="card", user_id=rider)
        for time, lat, rider in card_uses
    ]
    cash_payments = [payment(5, 50), payment(6, -50)]
    flagged_df = find_impossible_travel(
        payments_table(spark, card_payments * 2 + cash_payments)
    )
    assert collect_sorted_rows(flagged_df.select("paid_at", "gap_s", "same_rider")) == [
        (at(2 * HOUR + 60), 60, False)
    ]


def test_collusion_detection_flags_frequent_pair_but_not_busy_driver(
    spark, small_groups_are_hot
):
    rides = [(f"rider-{n % 40}", "busy") for n in range(160)] + [
        ("friend", "accomplice")
    ] * 6
    payments = [
        payment(n, trip_id=f"trip-{n}", user_id=pair[0], driver_id=pair[1])
        for n, pair in enumerate(rides)
    ]
    pairs_df = find_frequent_pairs(
        payments_table(spark, payments * 2 + [payment(0, driver_id=None)])
    )
    assert collect_sorted_rows(pairs_df.select("user_id", "driver_id", "trips")) == [
        ("friend", "accomplice", 6)
    ]


def test_randomly_assigned_rides_show_no_collusion(spark):
    rng = random.Random(0)
    pairs = [
        {"user_id": str(rng.randrange(500)), "driver_id": str(rng.randrange(60))}
        for _ in range(9000)
    ]
    payments = [payment(n, trip_id=f"trip-{n}", **pair) for n, pair in enumerate(pairs)]
    assert find_frequent_pairs(payments_table(spark, payments)).isEmpty()
