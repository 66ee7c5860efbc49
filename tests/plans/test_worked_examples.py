"""Test reports against hand-computed results on small inputs, covering ties, nulls and duplicates."""

import json
import math
from datetime import date

import pytest
from pyspark.sql import functions as F

from curbwatch.functions.payloads import mask_json_values
from curbwatch.plans.alerts.driver_ranking import rank_drivers
from curbwatch.plans.alerts.heatmap import build_heatmap
from curbwatch.plans.alerts.threshold_sweep import sweep_thresholds
from curbwatch.plans.alerts.trip_context import add_trip_context
from curbwatch.plans.alerts.zone_agreement import compare_detectors
from curbwatch.plans.archives.correlation import audit_correlation
from curbwatch.plans.payments.card_rings import find_card_rings
from curbwatch.plans.payments.driver_distance import add_driver_distance
from curbwatch.plans.payments.risk_propagation import propagate_risk
from curbwatch.plans.payments.unvisited_zones import check_zone_history
from curbwatch.plans.topics.disorder import count_late_messages
from curbwatch.plans.topics.offset_gaps import find_offset_gaps
from curbwatch.plans.topics.routing import find_misrouted_trips
from curbwatch.plans.topics.schema_drift import profile_payloads
from curbwatch.plans.topics.trigger_load import profile_triggers
from curbwatch.plans.tracks.jumps import find_jumps
from curbwatch.plans.tracks.metrics import compute_track_metrics
from curbwatch.plans.trips.facts import summarize_trips
from curbwatch.plans.trips.fares import roll_up_fares
from curbwatch.plans.trips.flows import count_flows
from curbwatch.plans.trips.funnel import build_funnel
from curbwatch.plans.trips.transitions import count_transitions
from curbwatch.plans.zones.exposure import measure_exposure
from curbwatch.plans.zones.hotspots import find_hotspots
from curbwatch.plans.zones.incident_rates import compute_zone_incident_rates
from curbwatch.schemas import MESSAGE, PAYMENT_REVIEW
from tests.builders import (
    DAY,
    HOUR,
    at,
    generate_event_ids,
    lifecycle_table,
    message,
    payment,
    payments_table,
    point,
    points_table,
    square_zone,
    step,
    table,
    zone,
    zones_table,
)
from tests.comparison import collect_sorted_rows

TODAY = date(2025, 3, 3)
ALERTING = generate_event_ids(alerting=True)
QUIET = generate_event_ids(alerting=False)
ZONE_AROUND_DEFAULT_POSITION = square_zone(1, 9.5, 19.5, 1)


def approx_metres(degrees_of_latitude: float):
    return pytest.approx(math.radians(degrees_of_latitude) * 6_371_000)


def gps_messages_table(spark, messages):
    return table(spark, MESSAGE, messages).withColumn("feed", F.lit("geo"))


def route_fields(origin: tuple, destination: tuple) -> dict:
    return dict(
        zip(
            ("origin_lat", "origin_lon", "destination_lat", "destination_lon"),
            (*origin, *destination),
        )
    )


def test_trip_facts_use_earliest_timestamps_and_latest_driver_with_lowest_id_on_ties(
    spark,
):
    events = [
        step(0, "REQUESTED"),
        step(9, "REQUESTED"),
        step(5, "ACCEPTED", driver_id="a"),
        step(70, "COMPLETED"),
    ]
    events += [
        step(10, "STARTED", driver_id="c"),
        step(10, "STARTED", driver_id="b"),
        step(80, "CANCELLED"),
    ]
    events += [
        step(9, "REQUESTED", "odd"),
        step(5, "STARTED", "odd"),
        step(0, "CANCELLED", "odd", timestamp_utc="?"),
    ]
    assert collect_sorted_rows(
        summarize_trips(
            lifecycle_table(spark, [*events, *events, step(0, "STARTED", None)])
        )
    ) == [
        ("odd", "rider", None, at(9), None, at(5), None, None, None, None, "open"),
        (
            "trip",
            "rider",
            "b",
            at(0),
            at(5),
            at(10),
            at(70),
            at(80),
            10,
            60,
            "completed",
        ),
    ]


def test_fare_rollup_uses_latest_highest_priced_completion_and_separates_nulls_from_subtotals(
    spark,
):
    fares = [
        ("a", 0, 99.0, "X"),
        ("a", 5, 2.0, "X"),
        ("a", 5, 4.0, None),
        ("a", 5, 4.0, "Y"),
        ("b", 0, 0.0, None),
    ]
    fares += [("b", 9, math.nan, "X"), ("c", 0, -1.0, "X")]
    events = [
        step(t, "COMPLETED", trip, estimated_price=p, origin_country=c, currency="AAA")
        for trip, t, p, c in fares
    ]
    detail_rows = [(None, None, None, 1, 0, 0, 0), ("Y", None, None, 1, 4, 4, 4)]
    expected = [
        (0, "AAA", None, None, None, 2, 4, 2, 4),
        *((n, "AAA", *row) for n in (1, 2, 3) for row in detail_rows),
    ]
    assert (
        collect_sorted_rows(roll_up_fares(lifecycle_table(spark, events))) == expected
    )


def test_funnel_counts_stage_only_if_all_prior_stages_were_reached(spark):
    trips = {
        "whole": "ACCEPTED STARTED COMPLETED CANCELLED",
        "skips": "STARTED COMPLETED",
    }
    trips["quits"] = "ACCEPTED CANCELLED"
    events = [
        step(-5, status, trip)
        for trip, statuses in trips.items()
        for status in statuses.split()
    ]
    events += [
        step(0, "REQUESTED", trip, origin_city=city)
        for trip in trips
        for city in (None, "B", "A")
    ]
    events += [step(0, "REQUESTED", "nowhere"), step(0, "COMPLETED", "unasked")]
    expected = [
        (TODAY, None, None, 1, 0, 0, 0, 0, 0),
        (TODAY, None, "A", 3, 2, 1, 1, 1, 1 / 3),
    ]
    assert collect_sorted_rows(build_funnel(lifecycle_table(spark, events))) == expected


def test_flow_shares_are_computed_per_origin(spark):
    outbound = route_fields((1.005, -1.005), (2.005, 2.005))
    round_trip = route_fields((1.005, -1.005), (1.006, -1.006))
    events = [
        step(0, "REQUESTED", "a", **outbound),
        step(0, "REQUESTED", "b", user_id=None, **outbound),
    ] * 2
    events += [
        step(0, "REQUESTED", "a", **round_trip),
        step(0, "REQUESTED", "c", **route_fields((1, 1), (0, 0))),
    ]
    expected = [(100, -101, 100, -101, 1, 1, 1 / 3), (100, -101, 200, 200, 2, 1, 2 / 3)]
    assert collect_sorted_rows(count_flows(lifecycle_table(spark, events))) == expected


def test_transitions_break_ties_by_lifecycle_order_and_interpolate_median_duration(
    spark,
):
    events = [
        step(0, "ACCEPTED", "a"),
        step(0, "REQUESTED", "a"),
        step(0, "REQUESTED", "b"),
        step(5, "ACCEPTED", "b"),
    ]
    assert collect_sorted_rows(
        count_transitions(
            lifecycle_table(spark, [*events, *events, step(2, None, "b")])
        )
    ) == [
        (None, "REQUESTED", 2, 2, None),
        ("ACCEPTED", None, 2, 2, None),
        ("REQUESTED", "ACCEPTED", 2, 2, 2.5),
    ]


def test_track_metrics_skip_zero_duration_legs_and_signal_gaps_and_jumps_flag_impossible_legs(
    spark,
):
    track = [
        point(0, 10),
        point(100, 10.01),
        point(100, 10.02),
        point(701, 10.03),
        point(702, 10.04),
        point(9, 0, 0),
    ]
    points_df = points_table(
        spark, [*track, *track, point(0, trip_id="single", driver_id=None)]
    )
    assert collect_sorted_rows(compute_track_metrics(points_df)) == [
        ("single", 1, at(0), at(0), 0, 0, 0, None, 0),
        (
            "trip",
            5,
            at(0),
            at(702),
            1,
            approx_metres(0.01),
            100,
            approx_metres(0.0001),
            approx_metres(0.04),
        ),
    ]
    assert collect_sorted_rows(find_jumps(points_df)) == [
        ("driver", 3, at(100), at(100), approx_metres(0.01), None),
        ("driver", 5, at(701), at(702), approx_metres(0.01), approx_metres(0.01)),
    ]


def test_offset_gaps_are_detected_between_adjacent_messages_per_partition(spark):
    messages = [
        message(None, 9, 3),
        message(None, 1, 7),
        message(None, 2, 8),
        message(None, 0, 5, partition=1),
    ]
    assert collect_sorted_rows(
        find_offset_gaps(gps_messages_table(spark, messages))
    ) == [("geo", 0, 4, 6, 3, at(9), at(1))]


def test_lateness_is_measured_against_max_prior_plausible_event_time(spark):
    messages = [
        message(point(time), 0, offset)
        for offset, time in enumerate([100, HOUR + 1, 90, 89, 100])
    ]
    late_counts_df = count_late_messages(
        gps_messages_table(spark, messages), [0, 10, 60]
    )
    assert collect_sorted_rows(late_counts_df) == [
        (0, 0, 4, 2),
        (0, 10, 4, 1),
        (0, 60, 4, 0),
    ]


def test_only_trips_with_invalid_key_or_multiple_partitions_are_misrouted(spark):
    routing_cases = [
        ("é", 0, "é".encode()),
        ("split", 0, b"split"),
        ("split", 1, b"split"),
        ("a", 0, None),
        ("a", 0, b"A"),
    ]
    messages = [
        message({"trip_id": trip}, partition=partition, key=key)
        for trip, partition, key in routing_cases
    ]
    misrouted_df = find_misrouted_trips(
        gps_messages_table(spark, [*messages, message({})])
    )
    assert collect_sorted_rows(misrouted_df) == [
        ("a", 2, 1, 1, 1),
        ("split", 2, 0, 0, 2),
    ]


def test_trigger_load_counts_only_non_empty_batches(spark):
    messages = [
        message(b"abc", 0),
        message(None, 9.9),
        message(b"a", 5, partition=1),
        message(b"abcde", 60),
    ]
    assert collect_sorted_rows(
        profile_triggers(gps_messages_table(spark, messages))
    ) == [("geo", TODAY, 2, 2, pytest.approx(2.98), 3, 2, 5)]


def test_schema_drift_uses_last_duplicate_key_and_only_complete_json_objects(spark):
    # Synthetic test payloads, intentionally malformed.
    payloads = [
        b'{"lat": 1, "lat": "1"}',
        b'{"lat": "x", "Lat": null} {"more": 1}',
        b'{"schema_version": 2}',
    ]
    payloads += [b"{'event_id': 'a', 'lat': 1}", b'{"lat": 1', b'[{"lat": 1}]', None]
    assert collect_sorted_rows(
        profile_payloads(gps_messages_table(spark, map(message, payloads, range(9))))
    ) == [
        ("geo", None, "Lat", "null", False, 1, at(1), at(1)),
        ("geo", None, "lat", "string", True, 2, at(0), at(1)),
        ("geo", "2", "schema_version", "number", True, 1, at(2), at(2)),
    ]


def test_json_masking_preserves_structure_and_stops_at_unsupported_syntax(spark):
    expected_by_payload = {
        json.dumps(
            {"a": "x", "v": "1", "b": -1.5, "c": None, "d": {"e": 7}, "f": "y"}
        ): ('{"a": "0", "v": "1", "b": 0, "c": null, "d": {"e": 0}, "f": "0"}'),
        r'{"a": 5, "b": "\"c\": 1", "d": 6}': r'{"a": 0, "b": "\"c\": 1", "d": 6}',
        '{"a": [1], "b": 2}': '{"a": [1], "b": 2}',
        '{"a": 01}': '{"a": 01}',
        '{"a": 5, "b": 12': '{"a": 0, "b": 12',
    }
    payloads_df = table(spark, "payload string", zip(expected_by_payload))
    assert (
        dict(
            collect_sorted_rows(
                payloads_df.select("payload", mask_json_values("payload", "v"))
            )
        )
        == expected_by_payload
    )


def test_trip_context_uses_most_advanced_status_as_of_alert_time(spark):
    points = [point(time, event_id=ALERTING[0]) for time in (-1, 10, 10)] + [
        point(10, event_id=QUIET[0])
    ]
    events = [
        step(10, "ACCEPTED", ride_type="A"),
        step(11, "COMPLETED"),
        step(10, None),
    ]
    events += [
        step(10, "STARTED", ride_type=ride_type) for ride_type in (None, "C", "B")
    ]
    assert collect_sorted_rows(
        add_trip_context(points_table(spark, points), lifecycle_table(spark, events))
    ) == [
        (ALERTING[0], "trip", at(-1), None, None, None, None),
        (ALERTING[0], "trip", at(10), "STARTED", at(10), "B", None),
    ]


def test_alert_zone_agreement_heatmap_and_threshold_sweep(spark):
    in_zone_points = [
        point(0, 10.05, 20.05, event_id=event_id)
        for event_id in (ALERTING[0], ALERTING[0], *QUIET[:3])
    ]
    points_df = points_table(
        spark,
        [*in_zone_points, point(0, -0.05, 20.05, event_id=ALERTING[1], trip_id=None)],
    )
    agreement_df = compare_detectors(
        points_df, zones_table(spark, [ZONE_AROUND_DEFAULT_POSITION])
    )
    assert collect_sorted_rows(agreement_df) == [(TODAY, 5, 2, 4, 1, 0.5, 0.25, 0.625)]
    assert collect_sorted_rows(build_heatmap(points_df, [10])) == [
        (10, -1, 200, 1, 1, 0),
        (10, 100, 200, 4, 1, 1),
    ]
    assert collect_sorted_rows(sweep_thresholds(points_df, [0.0, 0.1, 1.0])) == [
        (0, 0, 0, 0, 0),
        (0.1, 3, 1, 1, 0.5),
        (1, 6, 1, 1, 1),
    ]


def test_driver_ranking_breaks_alert_count_ties_by_id(spark):
    event_ids_by_driver = {
        "b": ALERTING[:1] * 3,
        "": [ALERTING[1], QUIET[0]],
        "c": ALERTING[2:4],
        "a": QUIET[:5],
        None: ALERTING,
    }
    points = [
        point(0, driver_id=driver, event_id=event_id)
        for driver, ids in event_ids_by_driver.items()
        for event_id in ids
    ]
    assert collect_sorted_rows(rank_drivers(points_table(spark, points), places=2)) == [
        (TODAY, 1, "c", 2, 2),
        (TODAY, 2, "", 1, 2),
    ]


def test_correlation_audit_assigns_each_verdict(spark):
    points = [point(0, trip_id="no_lifecycle"), point(0, trip_id="mismatch")]
    points += [point(0, trip_id="ok", driver_id=None)] * 2
    events = [step(0, "REQUESTED", trip) for trip in ("no_gps", "mismatch", "ok", None)]
    assert collect_sorted_rows(
        audit_correlation(points_table(spark, points), lifecycle_table(spark, events))
    ) == [
        ("mismatch", 1, 1, 0, 1, "mismatch"),
        ("no_gps", 0, 1, 0, 0, "no_gps"),
        ("no_lifecycle", 1, 0, 1, 1, "no_lifecycle"),
        ("ok", 2, 1, 0, 0, "ok"),
    ]


def test_two_day_signal_gap_is_an_incident_but_clock_skew_is_not(spark):
    points = [point(time, trip_id="silent", kafka_ts=at(time)) for time in (0, 2 * DAY)]
    points += [point(time, trip_id="wrong-clock") for time in (0, 2000 * DAY)]
    points += [point(time, trip_id="stops") for time in (0, 60, 120)] + [
        point(0, trip_id="acquitted")
    ]
    payments_df = payments_table(
        spark, [payment(0, trip_id="stops"), payment(1, trip_id="acquitted")]
    )
    reviews = [
        (1, "payment-0", None, True),
        (2, "payment-0", None, None),
        (3, "payment-1", None, True),
    ]
    reviews_df = table(spark, PAYMENT_REVIEW, [*reviews, (4, "payment-1", None, False)])
    rates_df = compute_zone_incident_rates(
        points_table(spark, points),
        payments_df,
        reviews_df,
        zones_table(spark, [ZONE_AROUND_DEFAULT_POSITION]),
    )
    assert collect_sorted_rows(rates_df) == [
        (1, 4, 2, 1, 1, 1, 0.5, pytest.approx(0.15, abs=0.001))
    ]


def test_exposure_includes_invalid_zones(spark):
    inside, outside = (10, 20), (50, 20)
    events = [step(0, "REQUESTED", "a", **route_fields(inside, inside))] * 2 + [
        step(0, "STARTED", **route_fields(inside, inside))
    ]
    events += [step(0, "REQUESTED", "b", user_id=None, **route_fields(outside, inside))]
    zones_df = zones_table(
        spark,
        [
            ZONE_AROUND_DEFAULT_POSITION,
            zone(2, None),
            zone(3, [(1, 1), (2, 2), (1, 1)]),
        ],
    )
    expected = [
        (1, None, True, 1, 2, 1),
        (2, None, False, 0, 0, 0),
        (3, None, False, 0, 0, 0),
    ]
    assert (
        collect_sorted_rows(measure_exposure(lifecycle_table(spark, events), zones_df))
        == expected
    )


def test_hotspots_connect_diagonal_cells_and_are_labelled_by_minimum_cell(spark):
    trips_per_cell = {(1, 2): 4, (2, 1): 4, (5, 5): 4} | {(9, x): 1 for x in range(6)}
    points = [
        point(0, y + 0.5, x + 0.5, trip_id=str(n))
        for (y, x), count in trips_per_cell.items()
        for n in range(count)
    ]
    hotspots_df = find_hotspots(points_table(spark, points * 2), cells_per_degree=1)
    assert collect_sorted_rows(hotspots_df) == [
        (1, 2, 4, 1, 2, 2),
        (2, 1, 4, 1, 2, 2),
        (5, 5, 4, 5, 5, 1),
    ]


def test_card_rings_link_riders_transitively_and_ignore_rider_card_id_collisions(spark):
    # The card IDs are synthetic test data.
    rider_cards = [
        ("b", "1"),
        ("c", "1"),
        ("c", "2"),
        ("a", "2"),
        ("a", "3"),
        ("alone", "a"),
        ("x", None),
        ("y", None),
    ]
    payments_df = payments_table(
        spark, [payment(0, user_id=rider, card_id=card) for rider, card in rider_cards]
    )
    assert collect_sorted_rows(find_card_rings(payments_df)) == [
        (rider, "a", 3, 3) for rider in "abc"
    ]


def test_payments_join_latest_driver_position_and_zone_visit_as_of_payment_time(spark):
    points_df = points_table(
        spark, [point(-DAY, 10.02), point(-DAY, 10.01), point(-5, 0, 0), point(1, 10)]
    )
    payments_df = payments_table(
        spark, [payment(0), payment(0), payment(-2 * DAY), payment(0, payment_id=None)]
    )
    assert collect_sorted_rows(
        add_driver_distance(payments_df, points_df).drop(
            "payment_id", "driver_id", "lat", "lon"
        )
    ) == [
        (at(-2 * DAY), None, None, None, None),
        (at(0), at(-DAY), 10.01, 20, approx_metres(0.01)),
    ]
    history_df = check_zone_history(
        payments_df, points_df, zones_table(spark, [ZONE_AROUND_DEFAULT_POSITION])
    )
    expected = [(at(-2 * DAY), 1, None, True), (at(0), 1, at(-DAY), False)]
    assert collect_sorted_rows(history_df.drop("payment_id", "driver_id")) == expected


def test_risk_propagates_from_confirmed_fraud_over_two_iterations(spark):
    payments_df = payments_table(
        spark,
        [
            payment(0, user_id="cheat"),
            payment(1),
            payment(2),
            payment(3, driver_id=None),
        ],
    )
    risk_scores_df = propagate_risk(
        payments_df,
        table(spark, PAYMENT_REVIEW, [(1, "payment-0", None, True)]),
        steps=2,
    )
    assert collect_sorted_rows(risk_scores_df) == [
        ("driver", "driver", False, pytest.approx(0.85 * 0.15)),
        ("rider", "cheat", True, pytest.approx(0.15 + 0.85 * 0.85 / 2)),
        ("rider", "rider", False, pytest.approx(0.85 * 0.85 / 2)),
    ]
