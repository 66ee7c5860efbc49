"""Task results that stateful streams return to the Spark driver must stay small as topics grow."""

from collections.abc import Iterator
from contextlib import contextmanager
from unittest.mock import patch

import pytest

from curbwatch.schemas import Feed
from curbwatch.session import session_options
from curbwatch.sinks.tables import LookbackTable
from curbwatch.storage import Folder
from curbwatch.streaming.app import StreamApp
from curbwatch.streaming.driver_sessions import add_driver_sessions
from curbwatch.streaming.enrichment import add_trip_enrichment
from curbwatch.streaming.fraud import add_zone_fraud_check
from curbwatch.streaming.off_course import add_course_alerts
from curbwatch.streaming.replay import replay
from curbwatch.streaming.stalled_trips import add_stalled_trips
from tests.builders import TopicHarness, payment, point, square_zone, step, zones_table
from tests.comparison import get_physical_plan


@contextmanager
def plans_of_written_tables() -> Iterator[list[str]]:
    plans, original_add_table = [], Folder.add_table

    def capture_plan_and_add_table(folder, name, df, **options):
        plans.append(get_physical_plan(df))
        return original_add_table(folder, name, df, **options)

    with patch.object(Folder, "add_table", capture_plan_and_add_table):
        yield plans


def run_single_trip(topics: TopicHarness, add_job) -> None:
    app = topics.app(
        danger_zones=lambda: zones_table(
            topics.spark, [square_zone(1, 9.99, 19.99, 0.02)]
        )
    )
    add_job(app)
    topics.send(
        Feed.LIFECYCLE,
        (0, step(0, "REQUESTED")),
        (0, step(0, "STARTED", destination={"lat": 10, "lon": 20})),
    )
    topics.send(Feed.GEO, (1, point(1)))
    topics.send(Feed.PAYMENT, (2, payment(2)))
    app.end_input()
    app.catch_up()


@pytest.mark.parametrize(
    "add_job",
    [
        add_course_alerts,
        add_stalled_trips,
        add_zone_fraud_check,
        add_driver_sessions,
        add_trip_enrichment,
    ],
)
def test_handlers_read_stateful_batch_with_truncated_lineage(topics, add_job):
    with plans_of_written_tables() as plans:
        run_single_trip(topics, add_job)
    assert plans and not any("ExistingRDD" in plan for plan in plans)


@pytest.mark.parametrize("add_job", [add_driver_sessions, add_trip_enrichment])
def test_stateful_batch_is_written_to_lookback_table_with_truncated_lineage(
    topics, add_job
):
    with patch.object(
        LookbackTable,
        "write_batch",
        autospec=True,
        side_effect=LookbackTable.write_batch,
    ) as mock_write:
        run_single_trip(topics, add_job)
    assert mock_write.called and not any(
        "ExistingRDD" in get_physical_plan(call.args[1])
        for call in mock_write.call_args_list
    )


def test_replay_adds_state_partitions_only_above_target_partition_size(spark, tmp_path):
    def get_partition_count(input_mb: int) -> int:
        with patch.object(
            Folder, "size_in_bytes", return_value=input_mb * 2**20
        ), patch.object(StreamApp, "catch_up"):
            return replay(
                spark, str(tmp_path), [Feed.GEO], lambda app: app.state_partitions
            )

    cores = max(spark.sparkContext.defaultParallelism, 4)
    with session_options(spark, {"spark.sql.shuffle.partitions": str(100 * cores)}):
        assert [
            get_partition_count(mb_per_core * cores) for mb_per_core in (2, 20, 320)
        ] == [cores, cores, 10 * cores]


def test_fraud_check_does_not_broadcast_driver_positions(topics):
    with plans_of_written_tables() as plans:
        run_single_trip(topics, add_zone_fraud_check)
    assert plans and all("SortMergeJoin" in plan for plan in plans)
