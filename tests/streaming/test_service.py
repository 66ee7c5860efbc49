"""Tests for running, stopping and recovering the three core streams."""

import json
import os
import shutil
import signal
from datetime import UTC, datetime
from time import monotonic, sleep

import pytest
from pyspark.errors import StreamingQueryException

from curbwatch.cli import main, parse_parameters, run_report, run_streams
from curbwatch.schemas import ALERT_EVENT, GEO_ARCHIVE, LIFECYCLE_ARCHIVE, Feed
from curbwatch.settings import Settings
from curbwatch.sinks.base import CachedBatchSink
from curbwatch.sinks.databases import JdbcTable
from curbwatch.sinks.tables import BatchTable
from curbwatch.sinks.topics import FolderTopicSink
from curbwatch.sql import prepend_shared_ctes
from curbwatch.streaming.alerts import add_repeatable_alerts, alert_stream_publish
from curbwatch.streaming.archiving import add_geo_archive, add_lifecycle_archive
from curbwatch.streaming.monitoring import progress_logged
from curbwatch.streaming.service import add_ride_streams, ride_streams_fan_out
from curbwatch.streaming.windows import add_alert_rate
from tests.builders import DAY, crash_after_write, point, step
from tests.comparison import (
    assert_same_rows,
    collect_records,
    collect_sorted_rows,
    run_sql,
)


def read_event_ids(table) -> list[str]:
    return [
        event_id for (event_id,) in collect_sorted_rows(table.read().select("event_id"))
    ]


def test_publishes_about_ten_percent_of_geo_messages_as_alerts(spark, medium_data):
    published = collect_records(alert_stream_publish(spark, medium_data))
    [(total,)] = collect_sorted_rows(
        run_sql("SELECT count(*) FROM geo_messages", medium_data)
    )
    assert abs(len(published) - 0.1 * total) <= 1.5 * total**0.5
    alerts = [json.loads(message["value"]) for message in published]
    assert [message["key"] for message in published] == [
        alert.get("trip_id") for alert in alerts
    ]
    assert all(
        list(alert) == [name for name in ALERT_EVENT.names if name in alert]
        for alert in alerts
    )
    assert len({alert["event_id"] for alert in alerts}) == len(alerts)


def test_service_row_counts_reconcile_with_source_messages(spark, medium_data):
    counts_df = ride_streams_fan_out(spark, medium_data)
    expected_sql = """-- uses: decoded_messages
        SELECT trip_id, count(*) FILTER (feed = 'geo') AS geo_rows, count(*) FILTER (feed != 'geo') AS lifecycle_rows
        FROM decoded_messages WHERE feed != 'payment' GROUP BY trip_id
    """
    assert_same_rows(
        counts_df.drop("alert_rows"),
        run_sql(prepend_shared_ctes(expected_sql), medium_data),
    )
    trips = collect_records(counts_df)
    point_count = sum(trip["geo_rows"] for trip in trips)
    assert all(trip["alert_rows"] <= trip["geo_rows"] for trip in trips)
    assert (
        abs(sum(trip["alert_rows"] for trip in trips) - 0.1 * point_count)
        <= 1.5 * point_count**0.5
    )


def test_cli_lists_jobs_and_writes_reports(spark, small_data, tmp_path, capsys):
    main(["list"])
    assert "ride_streams: " in capsys.readouterr().out
    run_report(spark, "alert_threshold_sweep", small_data, str(tmp_path / "sweep"))
    assert spark.read.parquet(str(tmp_path / "sweep")).count() == 7


def test_cli_parses_parameters_by_type(capsys):
    assert parse_parameters("detect_alerts_batch", ["threshold=0.5", "seed=7"]) == {
        "threshold": 0.5,
        "seed": 7,
    }
    params = parse_parameters("fare_estimate_model", ["train_until=2025-02-27"])
    assert params == {"train_until": datetime(2025, 2, 27, tzinfo=UTC)}
    with pytest.raises(SystemExit):
        main(["report", "trip_facts", "somewhere", "--set", "colour=red"])
    assert "it takes output" in capsys.readouterr().err


def test_restart_reads_only_new_messages(topics):
    row_counts = []
    for time, has_new_messages in ((0, True), (1, True), (2, False)):
        if has_new_messages:
            topics.send(Feed.GEO, (time, point(time)), (time, None))
            topics.send(Feed.LIFECYCLE, (time, step(time, "REQUESTED")))
        app = topics.app()
        outputs = add_ride_streams(app, threshold=1.0)
        app.catch_up()
        row_counts.append([output.read().count() for output in outputs])
    assert row_counts == [[2, 2, 1], [4, 4, 2], [4, 4, 2]]


def test_one_failing_stream_stops_the_others(spark, topics):
    topics.send(Feed.LIFECYCLE, (0, step(0, "REQUESTED")))
    app = topics.app()
    add_ride_streams(app)
    with crash_after_write(BatchTable):
        app.run("1 second")
    assert spark.streams.active == []


@pytest.mark.parametrize("until", ["stopped", "drained"])
def test_sigterm_stops_streams_and_leaves_them_resumable(
    spark, topics, monkeypatch, until
):
    topics.send(Feed.GEO, (0, point(0)))
    monkeypatch.setattr(
        BatchTable, "write_batch", lambda *_: os.kill(os.getpid(), signal.SIGTERM)
    )
    dirs = {
        "data_dir": topics.data_dir,
        "checkpoint_dir": str(topics.root / "checkpoints"),
    }
    run_streams(
        spark,
        Settings(starting_offsets="earliest", jdbc_url="", **dirs),
        ["geo_archive"],
        until,
    )
    assert spark.streams.active == []
    assert not (topics.root / "checkpoints" / "signals").exists()


def test_two_streams_cannot_share_a_checkpoint(topics):
    app = topics.app()
    add_geo_archive(app)
    with pytest.raises(ValueError, match="geo_events"):
        add_geo_archive(app)


def test_latest_starting_offsets_skip_backlog_only_on_first_start(topics):
    topics.send(Feed.GEO, (1, point(0)), (5, point(1)))
    app = topics.app("latest")
    add_geo_archive(app)
    with app.running("0 seconds") as (query,):
        topics.send(Feed.GEO, (5, point(2)))
        query.processAllAvailable()

    topics.send(Feed.GEO, (9, point(3)))
    app = topics.app("latest")
    archive = add_geo_archive(app)
    app.catch_up()
    assert read_event_ids(archive) == ["point-2", "point-3"]


def test_archive_skips_expired_messages_on_restart(topics, monkeypatch):
    app = topics.app()
    archive = add_lifecycle_archive(app)
    uncommitted_file = topics.send(Feed.LIFECYCLE, (0, step(0, "REQUESTED")))
    with monkeypatch.context() as patcher, pytest.raises(StreamingQueryException):
        patcher.setattr(BatchTable, "write_batch", lambda *_: 1 / 0)
        app.catch_up()

    uncommitted_file.unlink()
    topics.send(Feed.LIFECYCLE, (1, step(1, "ACCEPTED"))).unlink()
    topics.send(Feed.LIFECYCLE, (2, step(2, "STARTED")))
    app.catch_up()
    assert read_event_ids(archive) == ["step-2"]


@pytest.mark.parametrize("kind", [BatchTable, JdbcTable])
def test_batch_retried_after_crash_is_archived_exactly_once(topics, database, kind):
    topics.send(Feed.LIFECYCLE, (0, step(0, "REQUESTED")), (1, step(0, "REQUESTED")))
    app = topics.app(database=database if kind is JdbcTable else None)
    archive = add_lifecycle_archive(app, exactly_once=True)
    with crash_after_write(kind):
        app.catch_up()
    topics.send(Feed.LIFECYCLE, (2, step(2, "ACCEPTED")))
    app.catch_up()
    assert read_event_ids(archive) == ["step-0", "step-0", "step-2"]


def test_batch_from_new_checkpoint_is_not_treated_as_retry(topics):
    for time in (0, 1):
        message_file = topics.send(Feed.GEO, (time, point(time)))
        app = topics.app()
        archive = add_geo_archive(app)
        app.catch_up()
        message_file.unlink()
        shutil.rmtree(topics.root / "checkpoints")
    assert read_event_ids(archive) == ["point-0", "point-1"]


def test_replayed_batch_publishes_identical_alerts(topics):
    topics.send(
        Feed.GEO,
        *((time, point(time)) for time in range(40)),
        (40, point(40, event_id=None))
    )
    app = topics.app()
    topic = add_repeatable_alerts(app, threshold=1.0)
    with crash_after_write(FolderTopicSink):
        app.catch_up()
    app.catch_up()
    assert (
        collect_sorted_rows(
            topic.read().groupBy("key", "value").count().select("count")
        )
        == [(2,)] * 40
    )


def test_each_stream_uses_its_own_scheduler_pool(spark, topics):
    def get_current_pool():
        return spark.sparkContext.getLocalProperty("spark.scheduler.pool")

    topics.send(Feed.GEO, (0, point(0)))
    app, pools = topics.app(), set()
    for name in ("first", "second"):
        app.add(
            name,
            app.messages(Feed.GEO),
            CachedBatchSink(lambda *_: pools.add(get_current_pool())),
        )
    app.catch_up()
    assert pools == {"first", "second"} and get_current_pool() is None


def test_logs_late_rows_dropped_by_watermark(spark, topics, caplog):
    app = topics.app()
    add_alert_rate(app)
    with progress_logged(spark):
        for time in (DAY, 0):
            topics.send(Feed.GEO, (time, point(time)))
            app.catch_up()
        deadline = monotonic() + 30
        while "dropped" not in caplog.text and monotonic() < deadline:
            sleep(0.1)
    assert "Stream alert_rate dropped 4 rows" in caplog.text
