"""Edge case tests for stateful streams. Each stream restarts from its checkpoint between input batches."""

from unittest.mock import patch

import pytest

from curbwatch.operators.alerts import decode_alerts
from curbwatch.operators.screening import validate_geo_messages
from curbwatch.schemas import ZONE_ALERT_EVENT, Feed
from curbwatch.session import session_options
from curbwatch.sinks.tables import BatchTable
from curbwatch.sinks.upsert import UpsertTable
from curbwatch.sinks.versions import BatchStateTable
from curbwatch.sql import load_job_sql
from curbwatch.storage import Folder
from curbwatch.streaming.alerts import add_zone_alerts
from curbwatch.streaming.deduplication import add_geo_deduplication
from curbwatch.streaming.driver_sessions import (
    DriverActivityStore,
    add_driver_sessions,
    count_session_events_and_trips,
)
from curbwatch.streaming.enrichment import add_trip_enrichment
from curbwatch.streaming.fraud import add_zone_fraud_check
from curbwatch.streaming.gps_silence import add_gps_silences
from curbwatch.streaming.notifications import add_notifications
from curbwatch.streaming.off_course import add_course_alerts, decode_course_alerts
from curbwatch.streaming.quarantine import add_geo_validation
from curbwatch.streaming.replay import MIN_BATCHES_SETTING
from curbwatch.streaming.settlement import add_settlements
from curbwatch.streaming.stalled_trips import add_stalled_trips
from curbwatch.streaming.upserts import add_driver_positions, add_trip_states
from curbwatch.streaming.windows import (
    add_alert_rate,
    add_topic_throughput,
    add_zone_occupancy,
    supply_demand_stream,
)
from curbwatch.streaming.zone_entries import add_zone_entries
from tests.builders import (
    DAY,
    HOUR,
    MINUTE,
    TICK,
    at,
    crash_after_write,
    generate_event_ids,
    messages_table,
    payment,
    point,
    square_zone,
    step,
    table,
    zones_table,
)
from tests.comparison import (
    assert_same_rows,
    get_physical_plan,
    collect_sorted_rows,
    run_sql,
)


def test_multi_batch_replay_windows_match_reference_sql(spark, small_data):
    with session_options(spark, {MIN_BATCHES_SETTING: "4"}):
        windows_df = supply_demand_stream(spark, small_data)
    assert_same_rows(
        windows_df, run_sql(load_job_sql(supply_demand_stream), small_data)
    )


def test_validation_reports_first_failed_check_per_message(spark):
    # These payloads are synthetic and intentionally corrupted.
    cases = [
        (None, "empty"),
        (b"", "empty"),
        (b"  ", "malformed"),
        (b'{"event_id": "a", "status": {"code":', "malformed"),
        (b"[]", "malformed"),
        (str(point(0)).encode(), "malformed"),
        ({"lat": "1.5"}, "wrong_type"),
        (point(0, lat="+INF"), "wrong_type"),
        (b'{"lat": 1, "lat": "x"}', "wrong_type"),
        (point(0, lon=[1]), "wrong_type"),
        (point(0, lon=""), "wrong_type"),
        ({}, "missing_id"),
        (point(0, trip_id="", timestamp_utc=None), "missing_id"),
        (point(0, lat=None, timestamp_utc="soon"), "bad_time"),
        (point(0, lat="NaN"), "bad_position"),
        (point(0, lat=None), "bad_position"),
        (point(0, 0, 0), "bad_position"),
        (point(0, 0, 1, event_id=7, extra={"lat": "x"}), "ok"),
    ]
    validated_df = validate_geo_messages(
        messages_table(spark, [payload for payload, _ in cases])
    )
    assert collect_sorted_rows(validated_df.select("msg_offset", "outcome")) == list(
        enumerate(outcome for _, outcome in cases)
    )


def test_crash_between_clean_and_quarantine_writes_causes_no_loss_or_duplicates(topics):
    # The second payload is synthetic and intentionally corrupted.
    topics.send(Feed.GEO, (0, point(0)), (1, b"\xff"))
    app = topics.app()
    clean, quarantine = add_geo_validation(app)
    with crash_after_write(BatchTable):
        app.catch_up()
    app.catch_up()
    assert collect_sorted_rows(clean.read().select("event_id", "event_time")) == [
        ("point-0", at(0))
    ]
    assert collect_sorted_rows(
        quarantine.read().select("msg_offset", "msg_value", "reason")
    ) == [(1, b"\xff", "malformed")]


def test_deduplication_keeps_first_delivery_and_clock_skew_drops_no_valid_events(
    topics,
):
    app = topics.app()
    deduplicated = add_geo_deduplication(app)
    topics.send(
        Feed.GEO,
        (0, point(0, lat=2)),
        (0, point(0, lat=1)),
        (9, point(HOUR + 9)),
        (9, point(2000 * DAY)),
    )
    app.catch_up()
    topics.send(
        Feed.GEO,
        (9, point(9 - HOUR)),
        (10, point(10 - HOUR - TICK)),
        (HOUR, point(0, lat=3)),
    )
    app.drain()
    expected = [(at(9 - HOUR), 10.0), (at(0), 2.0), (at(HOUR + 9), 10.0)]
    assert (
        collect_sorted_rows(deduplicated.read().select("event_time", "lat")) == expected
    )


def test_late_message_fills_null_trip_fields_without_overwriting_newer_values(topics):
    app = topics.app()
    states = add_trip_states(app)
    topics.send(
        Feed.LIFECYCLE,
        (10, step(10, "ACCEPTED", driver_id="first")),
        (30, step(30, "COMPLETED")),
    )
    with crash_after_write(UpsertTable):
        app.catch_up()
    late_events = [
        step(20, "STARTED", driver_id="second"),
        step(0, "REQUESTED", driver_id="none", estimated_price=4.0),
    ]
    topics.send(Feed.LIFECYCLE, *((3 * DAY, payload) for payload in late_events))
    app.catch_up()
    state_df = states.read().select(
        "status", "updated_at", "first_seen_at", "driver_id", "estimated_price"
    )
    assert collect_sorted_rows(state_df) == [
        ("COMPLETED", at(30), at(0), "second", 4.0)
    ]


def test_late_point_merges_sessions_and_exact_30_minute_gap_splits_them(topics):
    app = topics.app()
    sessions = add_driver_sessions(app)
    topics.send(
        Feed.GEO, (0, point(0)), (50 * MINUTE, point(50 * MINUTE, trip_id="other"))
    )
    app.catch_up()
    late_point = point(30 * MINUTE - TICK, event_id="point-0", trip_id=None)
    topics.send(
        Feed.GEO,
        (HOUR, late_point),
        (80 * MINUTE, point(80 * MINUTE)),
        (DAY, point(DAY, event_id=None)),
    )
    app.catch_up()
    closed_sessions = [
        ("driver", at(0), at(50 * MINUTE), 2, 2),
        ("driver", at(80 * MINUTE), at(80 * MINUTE), 1, 1),
    ]
    assert collect_sorted_rows(sessions.read()) == closed_sessions
    app.drain()
    assert collect_sorted_rows(sessions.read()) == [
        *closed_sessions,
        ("driver", at(DAY), at(DAY), 0, 1),
    ]


def test_gps_silences_span_batches_and_account_for_late_points(topics):
    app = topics.app()
    silences = add_gps_silences(app)
    topics.send(
        Feed.GEO,
        (0, point(0)),
        (240, point(240, lat=11)),
        (240, point(240)),
        (400, point(360 + TICK)),
    )
    app.catch_up()
    topics.send(Feed.GEO, (HOUR, point(120)), (DAY, point(DAY, trip_id="other")))
    app.catch_up()
    topics.send(Feed.GEO, (2 * DAY, point(2 * DAY)))
    app.end_input()
    app.catch_up()
    actual = collect_sorted_rows(
        silences.read().select("silent_from", "silent_until", "last_lat")
    )
    assert actual == [
        (at(240), at(360 + TICK), 11.0),
        (at(360 + TICK), at(2 * DAY), 10.0),
    ]


def test_gps_silence_plans_contain_no_python_udfs(topics):
    app = topics.app()
    with patch.object(app, "add") as mock_add:
        add_gps_silences(app)
    plans = [get_physical_plan(call.args[1]) for call in mock_add.call_args_list]
    assert plans and not any(
        node in plan
        for plan in plans
        for node in ("InPandas", "InPySpark", "EvalPython")
    )


def test_gps_silence_is_reported_once_despite_duplicate_and_invalid_messages(topics):
    def send_and_restart(*messages: tuple) -> list[tuple]:
        topics.send(Feed.GEO, *messages)
        app = topics.app()
        silences = add_gps_silences(app)
        app.catch_up()
        return collect_sorted_rows(
            silences.read().select("trip_id", "silent_from", "silent_s")
        )

    def make_duplicates(trip_id: str | None, *times: float) -> list[tuple]:
        return [(time, point(time, trip_id=trip_id)) for time in times * 2]

    # These payloads are synthetic and intentionally corrupted.
    invalid = [
        (100, payload)
        for payload in (
            None,
            b"",
            b'{"lat":',
            point(100, 0, 0),
            point(100, None),
            point(DAY),
        )
    ]
    assert send_and_restart(*invalid) == []
    expected = [("", at(0), 300.0), ("trip", at(0), 200.0)]
    assert (
        send_and_restart(
            *make_duplicates("trip", 0, 200, DAY),
            *make_duplicates("", 0, 300),
            *make_duplicates(None, 0, 400),
        )
        == expected
    )
    expected += [("trip", at(200), DAY - 200.0), ("trip", at(DAY), 121.0)]
    assert (
        send_and_restart(*make_duplicates("trip", DAY, DAY + 121, 2 * DAY)) == expected
    )


def test_retried_batch_writes_each_gps_silence_exactly_once(topics):
    app = topics.app()
    silences = add_gps_silences(app)
    topics.send(Feed.GEO, *((time, point(time)) for time in (0, 200, DAY)))
    with patch.object(Folder, "add_table"), crash_after_write(BatchTable):
        app.catch_up()
    assert silences.read().isEmpty()
    with crash_after_write(BatchTable):
        app.catch_up()
    app.drain()
    assert collect_sorted_rows(
        silences.read().select("silent_from", "silent_until")
    ) == [(at(0), at(200)), (at(200), at(DAY))]


def test_stalled_trips_are_flagged_once_on_timeout(topics):
    app = topics.app()
    stalled = add_stalled_trips(app)
    requests = [
        (0, step(0, "REQUESTED", trip_id))
        for trip_id in ("silent", "just-in-time", "just-too-late")
    ]
    topics.send(
        Feed.LIFECYCLE,
        *requests,
        (3 * HOUR, step(2 * HOUR, "STARTED", "just-too-late")),
    )
    app.catch_up()
    end_events = [
        step(2 * HOUR, "CANCELLED", "just-in-time"),
        step(2 * HOUR + TICK, "COMPLETED", "just-too-late"),
    ]
    topics.send(
        Feed.LIFECYCLE, *((3 * HOUR, event) for event in end_events), (5 * HOUR, None)
    )
    app.catch_up()
    expected = [
        ("just-too-late", at(0), at(2 * HOUR), True),
        ("silent", at(0), at(2 * HOUR), False),
    ]
    assert collect_sorted_rows(stalled.read()) == expected

    new_requests = [
        (DAY, step(DAY, "REQUESTED", trip_id))
        for trip_id in ("silent", "just-in-time", "still-has-time")
    ]
    topics.send(Feed.LIFECYCLE, *new_requests, (DAY + 2 * HOUR, None))
    app.end_input()
    app.catch_up()
    assert collect_sorted_rows(stalled.read()) == expected


def test_enrichment_buffers_points_while_lifecycle_stream_lags(topics):
    app = topics.app()
    enriched = add_trip_enrichment(app)
    times = [-TICK, 0, 2 * HOUR, 2 * HOUR + TICK, 3 * HOUR, DAY]
    topics.send(Feed.GEO, *((time, point(time)) for time in times))
    topics.send(Feed.LIFECYCLE, (-DAY, step(-DAY, "REQUESTED")))
    app.catch_up()
    requests = [
        (5, 0, "first"),
        (6, 0, "resent"),
        (60, 60, "second"),
        (DAY + 1, DAY + 1, "afterwards"),
    ]
    topics.send(
        Feed.LIFECYCLE,
        *(
            (sent_at, step(time, "REQUESTED", ride_type=ride_type))
            for sent_at, time, ride_type in requests
        ),
    )
    app.drain()
    expected = list(zip(map(at, times), [None, "first", "first", "second", None, None]))
    assert (
        collect_sorted_rows(enriched.read().select("event_time", "ride_type"))
        == expected
    )


def test_fraud_check_buffers_payments_while_gps_stream_lags(spark, topics):
    app = topics.app(
        danger_zones=lambda: zones_table(spark, [square_zone(1, 9.99, 19.99, 0.02)])
    )
    suspicious_payments = add_zone_fraud_check(app)
    paid_at = 40 * MINUTE
    gps_times = {
        "too-early": 10 * MINUTE - TICK,
        "earliest": 10 * MINUTE,
        "latest": paid_at,
        "too-late": paid_at + TICK,
    }
    payments = [
        (paid_at, payment(paid_at, driver_id=driver_id))
        for driver_id in (*gps_times, "elsewhere", "unknown")
    ]
    topics.send(
        Feed.PAYMENT,
        *payments,
        (paid_at, payment(paid_at, lat=50)),
        (DAY, payment(DAY, driver_id="last")),
    )
    app.catch_up()
    geo_messages = [
        (time, point(time, driver_id=driver_id))
        for driver_id, time in gps_times.items()
    ]
    topics.send(
        Feed.GEO, *geo_messages, (HOUR, point(paid_at, lat=50, driver_id="elsewhere"))
    )
    app.end_input()
    app.catch_up()
    flagged_ids = [
        driver_id
        for (driver_id,) in collect_sorted_rows(
            suspicious_payments.read().select("driver_id")
        )
    ]
    assert flagged_ids == ["elsewhere", "last", "too-early", "too-late", "unknown"]


@pytest.mark.parametrize("crashing", [BatchTable, BatchStateTable])
def test_notification_cooldown_persists_across_batches_and_crashes(topics, crashing):
    app = topics.app()
    outbox = add_notifications(app, threshold=1.0)
    topics.send(
        Feed.GEO,
        (0, point(0)),
        (0, point(-1)),
        (300, point(300)),
        (500, point(500, user_id="other")),
    )
    with crash_after_write(crashing):
        app.catch_up()
    topics.send(
        Feed.GEO, *((time, point(time)) for time in (600 - TICK, 600, 1100, 1250))
    )
    app.end_input()
    app.catch_up()
    assert collect_sorted_rows(
        outbox.read().select(
            "user_id", "notified_at", "source_event_id", "suppressed_before"
        )
    ) == [
        ("other", at(500), "point-500", 0),
        ("rider", at(0), "point-0", 0),
        ("rider", at(600), "point-600", 3),
        ("rider", at(1250), "point-1250", 1),
    ]


def test_fraud_check_emits_results_when_later_events_are_outside_all_zones(
    spark, topics
):
    app = topics.app(
        danger_zones=lambda: zones_table(spark, [square_zone(1, 9.99, 19.99, 0.02)])
    )
    suspicious_payments = add_zone_fraud_check(app)
    topics.send(Feed.PAYMENT, (0, payment(0)), (DAY, payment(DAY, lat=50)))
    topics.send(Feed.GEO, (DAY, point(DAY, lat=50)))
    app.catch_up()
    assert collect_sorted_rows(suspicious_payments.read().select("payment_id")) == [
        ("payment-0",)
    ]


def test_zone_entry_warns_once_and_reentry_warns_only_after_cooldown(spark, topics):
    def create_app():
        app = topics.app(
            danger_zones=lambda: zones_table(spark, [square_zone(1, 9.99, 19.99, 0.02)])
        )
        return app, add_zone_entries(app)

    def make_points(trip_id: str, **minutes: list[float]) -> list[tuple]:
        samples = [
            (minute * MINUTE, 10 if side == "inside" else 50)
            for side in minutes
            for minute in minutes[side]
        ]
        return [(time, point(time, lat, trip_id=trip_id)) for time, lat in samples]

    app, entries = create_app()
    topics.send(
        Feed.GEO,
        *make_points("stays", inside=[50, 59]),
        *make_points("returns", inside=[50, 55], outside=[49, 52, 58]),
    )
    with crash_after_write(BatchTable):
        app.catch_up()
    assert entries.read().count() == 2
    app, entries = create_app()
    topics.send(
        Feed.GEO,
        *make_points("stays", inside=[61, 200, 561]),
        *make_points("returns", inside=[109, 110], outside=[109.5]),
    )
    app.catch_up()
    expected = [("returns", 50), ("returns", 110), ("stays", 50), ("stays", 561)]
    assert collect_sorted_rows(entries.read().select("trip_id", "warned_at")) == [
        (trip_id, at(n * MINUTE)) for trip_id, n in expected
    ]


def test_upserts_one_settlement_per_trip(topics):
    app = topics.app()
    settlements = add_settlements(app)
    topics.send(
        Feed.LIFECYCLE,
        *(
            (0, step(0, "COMPLETED", trip_id))
            for trip_id in ("retried", "twice", "late", "never")
        ),
    )
    topics.send(
        Feed.PAYMENT,
        *(
            (1, payment(1, trip_id=trip_id))
            for trip_id in ("retried", "twice", "prepaid", "unknown")
        ),
    )
    with crash_after_write(UpsertTable):
        app.catch_up()
    assert collect_sorted_rows(
        settlements.read().where("verdict = 'ok'").select("trip_id")
    ) == [("retried",), ("twice",)]

    topics.send(
        Feed.LIFECYCLE,
        (DAY, step(DAY, "COMPLETED", "prepaid")),
        (DAY, step(DAY, "STARTED", "open")),
    )
    payments = [("twice", DAY), ("retried", 1), ("late", 3 * DAY)]
    topics.send(
        Feed.PAYMENT,
        *((3 * DAY, payment(time, trip_id=trip_id)) for trip_id, time in payments),
    )
    app.catch_up()
    assert collect_sorted_rows(settlements.read().select("trip_id", "verdict")) == [
        ("late", "ok"),
        ("never", "unpaid"),
        ("prepaid", "ok"),
        ("retried", "ok"),
        ("twice", "multiple"),
        ("unknown", "not_completed"),
    ]


def test_ten_minute_partition_lag_drops_no_rows(spark, topics):
    app = topics.app(
        danger_zones=lambda: zones_table(spark, [square_zone(1, 9.99, 19.99, 0.02)])
    )
    jobs = (
        add_topic_throughput,
        add_notifications,
        add_zone_entries,
        add_zone_occupancy,
        add_alert_rate,
    )
    throughput, outbox, entries, occupancy, rates = (job(app) for job in jobs)
    on_time_id, late_id, suppressed_id = generate_event_ids(alerting=True)[:3]
    topics.send(
        Feed.GEO,
        (600, point(600 + HOUR, event_id=on_time_id, trip_id="ahead", user_id="first")),
        (600, None),
    )
    app.catch_up()
    late_points = [
        point(-HOUR, event_id=late_id),
        point(-HOUR, event_id=suppressed_id, user_id="first", driver_id=None),
    ]
    topics.send(Feed.GEO, *((0, payload) for payload in late_points * 2), (600, b"abc"))
    app.end_input()
    app.catch_up()
    assert collect_sorted_rows(
        throughput.read().select("window_start", "messages")
    ) == [(at(0), 4), (at(600), 3)]
    assert collect_sorted_rows(outbox.read().select("source_event_id")) == [
        (on_time_id,),
        (late_id,),
    ]
    assert collect_sorted_rows(outbox.suppressed.read()) == [
        ("first", at(600), 2),
        ("rider", at(0), 1),
    ]
    assert collect_sorted_rows(entries.read().select("trip_id")) == [
        ("ahead",),
        ("trip",),
    ]
    assert collect_sorted_rows(occupancy.read()) == [
        (1, at(-HOUR), 2, 1, 1),
        (1, at(HOUR), 1, 1, 1),
    ]
    assert (
        collect_sorted_rows(rates.read().drop("window_start"))
        == [(1, 1, 1.0)] * 4 + [(4, 4, 1.0)] * 4
    )


def test_cross_batch_state_does_not_grow_with_history(spark, topics):
    app = topics.app(
        danger_zones=lambda: zones_table(spark, [square_zone(1, 9.99, 19.99, 0.02)])
    )
    add_notifications(app, threshold=1.0)
    add_stalled_trips(app)
    add_zone_entries(app)
    daily_keys = [(day * DAY, f"id-{day}") for day in range(500)]
    topics.send(
        Feed.GEO,
        *((time, point(time, trip_id=key, user_id=key)) for time, key in daily_keys),
    )
    topics.send(
        Feed.LIFECYCLE,
        *((time, step(time, "REQUESTED", key)) for time, key in daily_keys),
    )
    app.catch_up()
    for table_name in ("notification_pauses", "waiting_trips", "zone_stays"):
        state_df = spark.read.parquet(
            (app.outputs / table_name).path, recursiveFileLookup=True
        )
        assert {row[0] for row in state_df.collect()} == {"id-499"}


def test_zone_alerts_and_driver_positions_resume_after_restart(spark, topics):
    def restart():
        app = topics.app(
            danger_zones=lambda: zones_table(
                spark, [square_zone(1, 9, 19, 2), square_zone(2, 9.5, 19.5, 1)]
            )
        )
        outputs = add_zone_alerts(app), add_driver_positions(app)
        app.catch_up()
        return outputs

    topics.send(
        Feed.GEO, (60, point(60)), (60, point(0, lat=9, driver_id="on-the-edge"))
    )
    restart()
    late_point = point(30, lat=10.75)
    tied_point = point(60, lat=50, trip_id=None)
    future_point = point(DAY, lat=51)
    topics.send(
        Feed.GEO,
        (70, tied_point),
        (80, late_point),
        (80, future_point),
        (90, point(90, 0, 0)),
    )
    alerts, positions = restart()
    alerts_df = decode_alerts(alerts.read(), ZONE_ALERT_EVENT).select(
        "source_event_id", "zone_id", "reason"
    )
    assert collect_sorted_rows(alerts_df) == [
        ("point-30", 1, "flooding"),
        ("point-60", 1, "flooding"),
        ("point-60", 2, "flooding"),
    ]
    latest_df = positions.read().select("driver_id", "seen_at", "trip_id", "lat")
    assert collect_sorted_rows(latest_df) == [
        ("driver", at(60), None, 50),
        ("on-the-edge", at(0), "trip", 9),
    ]


def test_activity_store_retains_week_long_session_points_and_evicts_closed_sessions(
    spark, tmp_path
):
    schema = "driver_id string, event_time timestamp, event_id string, trip_id string"
    store = DriverActivityStore(Folder(spark, str(tmp_path)), schema)

    def close_sessions(batch_id: int, *sessions: tuple):
        sessions_df = table(
            spark,
            "driver_id string, session_start timestamp, session_end timestamp",
            sessions,
        )
        return sessions_df, store.close(sessions_df, batch_id)

    for day in range(0, 8, 2):
        short_sessions = [
            (f"driver-{n}", at(day * DAY), at(day * DAY)) for n in range(1000)
        ]
        long_session_points = [
            ("tireless", at(day * DAY + 20 * MINUTE * n), f"{day}-{n}", "trip")
            for n in range(144)
        ]
        store.recent.write_batch(
            table(
                spark, schema, long_session_points + [row[:2] for row in short_sessions]
            ),
            day,
        )
        assert close_sessions(day, *short_sessions)[1].count() == 1001
    assert store.recent.read().count() <= 2 * 1144

    long_session_df, points_df = close_sessions(
        8, ("tireless", at(0), long_session_points[-1][1])
    )
    assert points_df.count() <= 4 * 144 + 1000
    assert collect_sorted_rows(
        count_session_events_and_trips(long_session_df, points_df).select(
            "points", "trips"
        )
    ) == [(4 * 144, 1)]
    close_sessions(9, ("driver-0", at(12 * DAY), at(12 * DAY)))
    assert store.read().isEmpty() and store.recent.read().isEmpty()


def test_off_course_alert_fires_once_per_trip_regardless_of_which_stream_lags(topics):
    def make_start(time: float, trip_id: str) -> tuple:
        return time, step(time, "STARTED", trip_id, destination={"lat": 10, "lon": 20})

    def make_points(trip_id: str, time: float, *lat_offsets: float) -> list[tuple]:
        return [
            (time, point(time + n, 10 + offset, trip_id=trip_id))
            for n, offset in enumerate(lat_offsets)
        ]

    def restart(end_input: bool):
        app = topics.app()
        alerts = add_course_alerts(app)
        if end_input:
            app.end_input()
        app.catch_up()
        return collect_sorted_rows(
            decode_course_alerts(alerts.read()).drop("lat", "lon")
        )

    off_course_offsets = (0.002, 0.001, 0.02, 0.03)
    early_points = make_points("early", 0.5, *off_course_offsets) + make_points(
        "spike", 0, 0.02, 0.0, 0.02, 0.02, 0.05, 0.02
    )
    topics.send(
        Feed.GEO,
        *early_points,
        *make_points("ended", 0, *off_course_offsets),
        *make_points("long", 0, *off_course_offsets[:3]),
        (DAY, point(DAY)),
    )
    assert restart(end_input=False) == []
    starts = [make_start(0, trip_id) for trip_id in ("early", "spike", "ended", "long")]
    topics.send(
        Feed.LIFECYCLE,
        *starts,
        (HOUR, step(3, "CANCELLED", "ended")),
        (DAY, step(DAY, "REQUESTED")),
    )
    topics.send(Feed.GEO, (DAY, point(DAY)))
    distances = pytest.approx(3335.85, abs=0.01), pytest.approx(222.39, abs=0.01)
    assert restart(end_input=False) == [("early", at(3.5), *distances)]

    topics.send(
        Feed.LIFECYCLE, make_start(2 * DAY, "early"), make_start(2 * DAY, "ended")
    )
    later_points = make_points("early", 2 * DAY, *off_course_offsets) + make_points(
        "ended", 2 * DAY, *off_course_offsets
    )
    topics.send(Feed.GEO, *later_points, *make_points("long", 2 * DAY, 0.03))
    assert restart(end_input=True) == [
        ("early", at(3.5), *distances),
        ("long", at(2 * DAY), *distances),
    ]
