import math
import random
from itertools import combinations

import pytest

from curbwatch.plans.payments.reconciliation import reconcile_payments
from curbwatch.plans.trips.concurrency import find_peak_concurrency
from curbwatch.plans.trips.nearest_drivers import (
    generate_candidate_pairs,
    find_nearest_drivers,
)
from curbwatch.plans.trips.overlaps import find_overlapping_rides
from curbwatch.plans.trips.status_periods import build_status_periods
from tests.builders import (
    HOUR,
    at,
    lifecycle_table,
    payment,
    payments_table,
    point,
    points_table,
    step,
)
from tests.comparison import great_circle_m, collect_sorted_rows


def build_trip_events(trip_id, start_time, end_time):
    return [
        step(start_time, "STARTED", trip_id, driver_id="driver"),
        step(end_time, "COMPLETED", trip_id),
    ]


def test_status_periods_break_timestamp_ties_by_lifecycle_order(spark):
    events = [
        step(0, "PAUSED"),
        step(0, "ACCEPTED"),
        step(0, "REQUESTED"),
        step(5, "PAUSED"),
        step(9, "ACCEPTED"),
    ]
    assert collect_sorted_rows(
        build_status_periods(lifecycle_table(spark, events * 2)).drop("trip_id")
    ) == [
        (1, "REQUESTED", at(0), at(0), False),
        (2, "ACCEPTED", at(0), at(0), False),
        (3, "PAUSED", at(0), at(9), False),
        (4, "ACCEPTED", at(9), None, True),
    ]


def test_overlaps_for_hot_key_driver_match_brute_force(spark, small_groups_are_hot):
    rng = random.Random(6)
    rides = {
        f"trip-{n:03}": (
            start_time := rng.randrange(300),
            start_time + rng.randrange(1, 6),
        )
        for n in range(150)
    }
    rides["trip-endless"] = (-5, 500)
    lifecycle_df = lifecycle_table(
        spark,
        [
            row
            for trip, interval in rides.items()
            for row in build_trip_events(trip, *interval)
        ],
    )
    overlap_seconds = {
        (a, b): min(rides[a][1], rides[b][1]) - max(rides[a][0], rides[b][0])
        for a, b in combinations(rides, 2)
    }
    overlaps_df = find_overlapping_rides(lifecycle_df).select(
        "trip_a", "trip_b", "overlap_s"
    )
    assert collect_sorted_rows(overlaps_df) == [
        (*pair, seconds) for pair, seconds in overlap_seconds.items() if seconds > 0
    ]


def test_concurrency_counts_rides_in_every_covered_hour_with_exclusive_end(spark):
    events = [
        *build_trip_events("long", 10, 3 * HOUR),
        *build_trip_events("a", 20, 30),
        *build_trip_events("b", 30, 40),
        *build_trip_events("too-long", 0, 25 * HOUR),
    ]
    peaks_df = find_peak_concurrency(lifecycle_table(spark, events)).select(
        "hour_start", "rides", "peak_rides", "peak_at"
    )
    assert collect_sorted_rows(peaks_df) == [
        (at(0), 3, 2, at(20)),
        (at(HOUR), 1, 1, at(HOUR)),
        (at(2 * HOUR), 1, 1, at(2 * HOUR)),
    ]


def test_nearest_drivers_in_dense_cluster_across_antimeridian(
    spark, small_groups_are_hot
):
    rng = random.Random(7)

    def sample_position():
        max_offset = rng.choice([0.002] * 9 + [0.06])
        return -12 + rng.uniform(-max_offset, max_offset), math.remainder(
            180 + rng.uniform(-max_offset, max_offset), 360
        )

    driver_positions = [
        (f"driver-{n}", time, *sample_position())
        for n in range(150)
        for time in rng.sample(range(400), 2)
    ]
    requests = [
        (f"trip-{n}", rng.randrange(330, 360), *sample_position()) for n in range(200)
    ]
    assert_nearest_matches_brute_force(spark, requests, driver_positions)


def test_nearest_drivers_when_most_positions_are_identical(spark):
    rng = random.Random(8)

    def sample_skewed_position():
        return (
            (5.0, 5.0)
            if rng.random() < 0.8
            else (rng.uniform(4.8, 5.2), rng.uniform(4.8, 5.2))
        )

    driver_positions = [
        (f"driver-{n}", time / 8, *sample_skewed_position())
        for n in range(200)
        for time in rng.sample(range(900), 3)
    ]
    driver_positions += [(f"all-at-once-{n}", 500.5, 5.0, 5.0) for n in range(100)]
    requests = [
        (f"trip-{n}", n / 2, *rng.choice([(5.0, 5.0), (5.01, 5.0)]))
        for n in range(-4, 1640)
    ]
    assert_nearest_matches_brute_force(spark, requests, driver_positions)


def build_demand_hotspot(size: int) -> tuple[list[tuple], list[tuple]]:
    """Return `size` tightly clustered requests and `size` driver positions clustered 1.1 km away."""
    rng = random.Random(9)
    requests = [
        (f"trip-{n}", 60 + n % 5, rng.gauss(5, 0.0003), rng.gauss(5, 0.0003))
        for n in range(size)
    ]
    return requests, [
        (f"driver-{n}", n % 50, rng.gauss(5.01, 0.0005), rng.gauss(5, 0.0005))
        for n in range(size)
    ]


def test_nearest_drivers_at_demand_hotspot(spark):
    assert_nearest_matches_brute_force(spark, *build_demand_hotspot(400))


def test_candidate_pairs_grow_subquadratically_with_hotspot_size(spark):
    small_count, large_count = (
        sum(
            level_df.count()
            for level_df in generate_candidate_pairs(
                *build_request_and_position_tables(spark, *build_demand_hotspot(n))
            )
        )
        for n in (1000, 4000)
    )
    assert large_count < 6 * small_count and large_count < 4000**2 / 50


def build_request_and_position_tables(spark, requests, driver_positions):
    return (
        lifecycle_table(
            spark,
            [
                step(t, "REQUESTED", trip, origin_lat=y, origin_lon=x)
                for trip, t, y, x in requests
            ],
        ),
        points_table(
            spark,
            [
                point(time, lat, lon, driver_id=driver)
                for driver, time, lat, lon in driver_positions
            ],
        ),
    )


def assert_nearest_matches_brute_force(spark, requests, driver_positions):
    actual_df = find_nearest_drivers(
        *build_request_and_position_tables(spark, requests, driver_positions)
    )
    expected = []
    for trip, request_time, *origin in requests:
        latest_positions = {
            driver: position
            for driver, time, *position in sorted(driver_positions)
            if request_time - 300 <= time <= request_time
        }
        nearest = sorted(
            (great_circle_m(*origin, *position), driver)
            for driver, position in latest_positions.items()
        )[:3]
        expected += [
            (trip, rank, driver, distance_m)
            for rank, (distance_m, driver) in enumerate(nearest, 1)
            if distance_m <= 3000
        ]
    assert collect_sorted_rows(actual_df.drop("seen_at")) == [
        (*row[:3], pytest.approx(row[3])) for row in sorted(expected)
    ]


def test_payment_reconciliation_assigns_each_verdict(spark):
    trips = ("ok", "unpaid", "multiple", "currency_mismatch")
    completions = [
        step(0, "COMPLETED", trip, currency="AAA", estimated_price=5.0)
        for trip in trips
    ]
    payments = [
        *(
            payment(0, trip_id=trip)
            for trip in ("ok", "ok", "multiple", "currency_mismatch", "not_completed")
        ),
        payment(0, trip_id="ok", amount=math.nan),
        payment(1, trip_id="multiple", amount=-2.0),
        payment(0, trip_id="currency_mismatch", currency=None),
    ]
    reconciled_df = reconcile_payments(
        payments_table(spark, payments), lifecycle_table(spark, completions)
    )
    assert collect_sorted_rows(
        reconciled_df.filter("verdict = trip_id").select("verdict", "payments", "paid")
    ) == [
        ("currency_mismatch", 1, 5.0),
        ("multiple", 2, 3.0),
        ("not_completed", 1, None),
        ("ok", 1, 5.0),
        ("unpaid", 0, None),
    ]
