"""Tests for the physical plan properties that the jobs need in order to scale."""

import re

import pytest

from curbwatch.operators.alerts import detect_alerts, encode_alerts
from curbwatch.operators.decoding import geo_rows, lifecycle_rows, with_event_time
from curbwatch.plans.alerts.driver_ranking import driver_alert_ranking
from curbwatch.plans.topics.offset_gaps import offset_gap_audit
from curbwatch.plans.trips.fares import fare_rollup
from curbwatch.schemas import Feed
from curbwatch.sources.tables import read_messages
from tests.comparison import get_physical_plan


@pytest.mark.parametrize(
    "job",
    [geo_rows, lifecycle_rows, lambda df: encode_alerts(detect_alerts(geo_rows(df)))],
)
def test_core_streams_avoid_shuffles_and_python_udfs(spark, small_data, job):
    plan = get_physical_plan(job(read_messages(spark, small_data, Feed.GEO)))
    assert not re.search("Exchange|Python|Pandas", plan)
    assert "msg_key" not in plan


def test_filtering_on_multiple_fields_parses_payload_once(spark, small_data):
    points_df = with_event_time(geo_rows(read_messages(spark, small_data, Feed.GEO)))
    plan = get_physical_plan(
        points_df.where("lat > 1 AND trip_id = 'a' AND event_time > kafka_ts")
    )
    assert (
        plan.count("from_json(StructField(event_id")
        == plan.count(r"\d{4}-\d\d-\d\dT")
        == 1
    )


def test_offset_gap_audit_prunes_payload_column(spark, small_data):
    assert "msg_value" not in get_physical_plan(offset_gap_audit(spark, small_data))


def test_status_filter_is_pushed_down_to_scan(spark, small_data):
    assert re.search(
        r"PushedFilters: .*EqualTo\(status,COMPLETED\)",
        get_physical_plan(fare_rollup(spark, small_data)),
    )


def test_ranking_applies_window_group_limit_before_shuffle(spark, small_data):
    assert "row_number(), 10, Partial" in get_physical_plan(
        driver_alert_ranking(spark, small_data)
    )
