"""Tests for the archive repair and clustering jobs."""

import json
import random
from datetime import UTC

from pyspark.sql import functions as F

from curbwatch.operators.screening import validate_geo_messages, get_rejected_messages
from curbwatch.plans.archives.by_place import cluster_by_place
from curbwatch.plans.archives.orphans import attribute_orphans
from curbwatch.plans.archives.salvage import geo_quarantine_repair, salvage_points
from curbwatch.plans.trips.milestone_repair import repair_milestones
from curbwatch.schemas import MESSAGE
from curbwatch.session import session_options
from curbwatch.sql import load_job_sql
from curbwatch.streaming.quarantine import geo_quarantine_stream
from tests.builders import (
    DAY,
    HOUR,
    at,
    lifecycle_table,
    message,
    point,
    points_table,
    step,
    table,
)
from tests.comparison import assert_same_rows, collect_sorted_rows, run_sql


def salvage_payloads(spark, payloads, key=b"trip"):
    messages_df = table(
        spark,
        MESSAGE,
        (
            message(payload, 5, offset, key=key)
            for offset, payload in enumerate(payloads)
        ),
    )
    return salvage_points(get_rejected_messages(validate_geo_messages(messages_df)))


def test_recovers_payloads_with_unambiguous_repairs(spark):
    # Synthetic payloads, intentionally malformed.
    valid_payload = point(2, 10.5, -20.25)
    malformed_payloads = [
        json.dumps([valid_payload]).encode(),
        {name.title().replace("_", ""): value for name, value in valid_payload.items()},
        {**valid_payload, "lat": "10.5"},
        {**valid_payload, "lon": 339.75},
        {
            **valid_payload,
            "timestamp_utc": int(at(2).replace(tzinfo=UTC).timestamp() * 1000),
        },
        {**valid_payload, "timestamp_utc": "2025-03-03 00:00:02"},
        {**valid_payload, "trip_id": ""},
    ]
    recovered_df = salvage_payloads(spark, [valid_payload, *malformed_payloads]).drop(
        "msg_partition", "msg_offset", "reason"
    )
    assert (
        collect_sorted_rows(recovered_df)
        == [
            (
                "point-2",
                at(2),
                "trip",
                "rider",
                "driver",
                10.5,
                -20.25,
                "PROGRESS",
                True,
            )
        ]
        * 7
    )


def test_does_not_recover_ambiguous_or_unparseable_payloads(spark):
    # Synthetic payloads, intentionally malformed.
    unrecoverable_payloads = [
        None,
        b"\xff\x00",
        json.dumps(point(2)).encode()[:-20],
        point(2, timestamp_utc="2025-03-03 00:30:02"),
        point(2, timestamp_utc="2025-02-30 00:00:02"),
        point(2, lat="north"),
        point(2, lon=400),
        point(2, trip_id=None),
    ]
    assert collect_sorted_rows(
        salvage_payloads(spark, unrecoverable_payloads, key=b"\xff").select(
            "is_recovered"
        )
    ) == [(False,)] * len(unrecoverable_payloads)


def test_generates_unique_event_ids_when_missing(spark):
    event_ids = collect_sorted_rows(
        salvage_payloads(spark, [point(2, event_id=None)] * 2)
        .filter("is_recovered")
        .select("event_id")
    )
    assert len(set(event_ids)) == 2


def test_repair_covers_every_quarantined_message_in_sample_data(spark, medium_data):
    outcomes_query = f"SELECT msg_partition, msg_offset, outcome AS reason FROM ({load_job_sql(geo_quarantine_stream)})"
    repaired = geo_quarantine_repair(spark, medium_data).toArrow()
    assert_same_rows(
        repaired.select([0, 1, 2]),
        run_sql(f"{outcomes_query} WHERE outcome != 'ok'", medium_data),
    )
    assert set(repaired["is_recovered"].to_pylist()) == {True, False}


def test_orphan_is_attributed_only_if_adjacent_points_agree_on_trip(
    spark, small_groups_are_hot
):
    trip_points = [
        point(0, trip_id="first"),
        point(120, trip_id="second"),
        point(600, driver_id="other"),
    ]
    orphans = [point(time, trip_id=None) for time in (-61, -60, 60, 239, 600)] + [
        point(239, trip_id="")
    ] * 50
    actual_df = attribute_orphans(points_table(spark, trip_points + orphans)).select(
        "event_time", "trip_id", "verdict"
    )
    assert collect_sorted_rows(actual_df) == [
        (at(-61), None, "unknown"),
        (at(-60), "first", "attributed"),
        (at(60), None, "ambiguous"),
        (at(239), "second", "attributed"),
        (at(600), None, "unknown"),
    ]


def test_missing_end_time_is_imputed_only_after_gps_inactivity(spark):
    tracks = {
        "whole": (10, 90),
        "no-start": (10, 90),
        "no-end": (10, 90),
        "under-way": (10, HOUR),
    }
    points = [
        point(time, trip_id=trip, kafka_ts=at(time))
        for trip, times in tracks.items()
        for time in times
    ]
    ignored_points = [
        point(900 * DAY, trip_id="no-end"),
        point(1, trip_id="no-start", status="PICKUP"),
    ]
    events = [step(5, "STARTED", trip) for trip in ("whole", "no-end")]
    events += [step(99, "COMPLETED", trip) for trip in ("whole", "no-start")]
    assert collect_sorted_rows(
        repair_milestones(
            lifecycle_table(spark, events), points_table(spark, points + ignored_points)
        )
    ) == [
        ("no-end", at(5), "lifecycle", at(90), "gps"),
        ("no-start", at(10), "gps", at(99), "lifecycle"),
        ("under-way", at(10), "gps", None, None),
    ]


def test_rejects_gps_time_that_conflicts_with_recorded_milestone(spark):
    points = [
        point(time, trip_id=trip, kafka_ts=at(HOUR))
        for trip in ("early-end", "late-start")
        for time in (10, 90)
    ]
    events = [step(5, "CANCELLED", "early-end"), step(99, "STARTED", "late-start")]
    assert collect_sorted_rows(
        repair_milestones(lifecycle_table(spark, events), points_table(spark, points))
    ) == [
        ("early-end", None, None, at(5), "lifecycle"),
        ("late-start", at(99), "lifecycle", None, None),
    ]


def test_clustering_colocates_nearby_points_and_splits_hotspot_across_files(
    spark, tmp_path
):
    rng = random.Random(2)
    uniform_points = [
        point(n, rng.uniform(-80, 80), rng.uniform(-180, 180)) for n in range(2000)
    ]
    archive_df = points_table(
        spark,
        uniform_points + [point(0, -5, -5)] * 2000 + [point(0, None), point(0, 91)],
    ).repartition(8)
    with session_options(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        clustered_df = cluster_by_place(archive_df, str(tmp_path / "by_place"))
    assert_same_rows(clustered_df.drop("z_cell"), archive_df)

    def count_matching_files(condition: str) -> int:
        return (
            clustered_df.filter(condition)
            .select(F.input_file_name())
            .distinct()
            .count()
        )

    assert (
        count_matching_files("lat BETWEEN 50 AND 70 AND lon BETWEEN 90 AND 130")
        <= 2
        < count_matching_files("lat = -5")
    )
