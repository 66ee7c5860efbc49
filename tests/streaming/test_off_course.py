"""Test off-course alerts on malformed and skewed input, and check for redundant scans."""

from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from unittest.mock import patch

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from curbwatch.operators.ordered import order_groups, position
from curbwatch.schemas import Feed
from curbwatch.session import session_options
from curbwatch.sinks.tables import LookbackTable
from curbwatch.sinks.versions import BatchStateTable
from curbwatch.streaming.off_course import add_course_alerts, decode_course_alerts
from tests.builders import DAY, TopicHarness, at, crash_after_write, point, step
from tests.comparison import get_physical_plan, collect_sorted_rows


def start(trip: str | None, time: float = 0) -> tuple:
    return time, step(time, "STARTED", trip, destination={"lat": 10, "lon": 0})


def build_track_messages(
    trip: str | None, time: float, *lat_offsets: float, lon: float = 0.0
) -> list[tuple]:
    return [
        (time, point(time + n, 10 + lat_offset, lon, trip_id=trip))
        for n, lat_offset in enumerate(lat_offsets)
    ]


def restart_and_collect_alerts(
    topics: TopicHarness, has_ended: bool = True
) -> list[tuple]:
    app = topics.app()
    alerts = add_course_alerts(app)
    if has_ended:
        app.end_input()
    app.catch_up()
    return collect_sorted_rows(
        decode_course_alerts(alerts.read()).selectExpr(
            "trip_id", "off_course_at", "string(lon)"
        )
    )


@contextmanager
def plans_of_writes() -> Iterator[list[str]]:
    plans = []
    original_parquet = DataFrameWriter.parquet

    def capture_plan_and_write(writer, *args, **kwargs):
        plans.append(get_physical_plan(writer._df))
        original_parquet(writer, *args, **kwargs)

    with patch.object(DataFrameWriter, "parquet", capture_plan_and_write):
        yield plans


def find_scan_nodes(substring: str, plans: list[str]) -> list[str]:
    return [
        node
        for plan in plans
        for node in plan.split("\n\n")
        if "ReadSchema" in node and substring in node
    ]


@pytest.mark.parametrize("copies", [2, 100])
def test_duplicate_points_and_invalid_messages_raise_no_false_alerts(
    topics, small_groups_are_hot, copies
):
    off_course_offsets = (0.002, 0.001, 0.02, 0.03)
    spike_messages = build_track_messages(
        "far-spike", 0, 0.002, 0.001, 0.05, 0.001
    ) + build_track_messages("near-spike", 0, 0.02, 0.0, 0.02, 0.02)
    negative_zero_messages = build_track_messages(
        "", 0, *off_course_offsets, lon=-0.0
    ) + build_track_messages("far-spike", 2, 0.05, lon=-0.0)
    unmatched_messages = build_track_messages(
        None, 0, *off_course_offsets
    ) + build_track_messages("never-started", 0, *off_course_offsets)
    # Synthetic test payloads, intentionally malformed.
    invalid_messages = [
        (0, payload)
        for payload in (
            None,
            b'{"lat":',
            point(1.5, 0, 0, trip_id=""),
            point(2.5, None, trip_id=""),
        )
    ]
    topics.send(
        Feed.GEO,
        *(
            spike_messages
            + negative_zero_messages
            + unmatched_messages
            + invalid_messages
        )
        * copies
    )
    topics.send(
        Feed.LIFECYCLE,
        *map(start, ("far-spike", "near-spike", "", None, "no-points") * 2),
        *invalid_messages
    )
    assert restart_and_collect_alerts(topics) == [("", at(3), "0.0")]


def test_ride_state_persists_across_skewed_and_unskewed_batches(
    topics, small_groups_are_hot
):
    near_offsets = [0.001] * 100
    far_offsets = [0.03] * 100
    topics.send(
        Feed.LIFECYCLE, start("busy-first"), start("busy-later"), start("other", DAY)
    )
    topics.send(
        Feed.GEO,
        *build_track_messages("busy-first", 0, *near_offsets, 0.03),
        *build_track_messages("busy-later", 0, *near_offsets[:2]),
        (DAY, point(DAY))
    )
    assert restart_and_collect_alerts(topics, has_ended=False) == []
    topics.send(
        Feed.GEO,
        *build_track_messages("busy-first", DAY, 0.03),
        *build_track_messages("busy-later", DAY, *far_offsets)
    )
    assert restart_and_collect_alerts(topics) == [
        ("busy-first", at(DAY), "0.0"),
        ("busy-later", at(DAY + 1), "0.0"),
    ]


def test_heavily_duplicated_point_is_distributed_across_partitions(
    spark, topics, small_groups_are_hot
):
    rows_per_partition = Counter()

    def order_and_record_partition_sizes(*args, **kwargs):
        groups = order_groups(*args, **kwargs)
        partition_ids_df = groups.scan(place=position()).rows.select(
            F.spark_partition_id(), "place"
        )
        rows_per_partition.update(
            partition_id for partition_id, _ in partition_ids_df.collect()
        )
        return groups

    topics.send(Feed.LIFECYCLE, start("trip"))
    topics.send(Feed.GEO, *build_track_messages("trip", 0, 0.001) * 1000)
    with session_options(
        spark, {"spark.sql.adaptive.coalescePartitions.minPartitionSize": "1b"}
    ):
        with patch(
            "curbwatch.streaming.off_course.order_groups",
            order_and_record_partition_sizes,
        ):
            restart_and_collect_alerts(topics)
    assert max(rows_per_partition.values()) < 800


def test_empty_topics_produce_no_alerts(topics):
    topics.send(Feed.GEO)
    topics.send(Feed.LIFECYCLE)
    assert restart_and_collect_alerts(topics) == []


@pytest.mark.parametrize("crashing", [LookbackTable, BatchStateTable])
def test_alert_is_emitted_exactly_once_after_crash(topics, crashing):
    topics.send(Feed.LIFECYCLE, start("trip"))
    topics.send(Feed.GEO, *build_track_messages("trip", 0, 0.002, 0.001, 0.02, 0.03))
    with crash_after_write(crashing):
        restart_and_collect_alerts(topics)
    assert restart_and_collect_alerts(topics) == [("trip", at(3), "0.0")]


def test_each_topic_is_read_and_parsed_once(topics):
    app = topics.app()
    with patch.object(app, "add") as mock_add:
        add_course_alerts(app)
    plans = "".join(get_physical_plan(call.args[1]) for call in mock_add.call_args_list)
    assert (
        sum(
            ") StreamingRelation" in node and "msg_value" in node
            for node in plans.split("\n\n")
        )
        == 2
    )


def test_ready_points_are_scanned_once_for_count_and_once_per_join_branch(topics):
    topics.send(Feed.LIFECYCLE, start("trip"))
    topics.send(Feed.GEO, *build_track_messages("trip", 0, 0.001))
    with plans_of_writes() as plans:
        restart_and_collect_alerts(topics)
    assert len(find_scan_nodes("/course_events/", plans)) == 3


def test_hot_key_ride_does_not_trigger_rescan_of_other_rides(
    topics, small_groups_are_hot
):
    topics.send(Feed.LIFECYCLE, start("busy"), start("quiet"))
    topics.send(
        Feed.GEO,
        *build_track_messages("busy", 0, *[0.001] * 100),
        *build_track_messages("quiet", 0, 0.001)
    )
    with plans_of_writes() as plans:
        restart_and_collect_alerts(topics)
    scans = find_scan_nodes("/courses-", plans)
    assert (
        len(scans) > 1
        and sum("EqualTo(is_busy,true)" not in scan for scan in scans) == 1
    )
