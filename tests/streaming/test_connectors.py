"""Test sources and sinks. These tests run without a broker, so Kafka coverage is limited to options and schemas."""

import math
from datetime import timedelta
from unittest.mock import Mock

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbwatch.operators.spans import TimeSpan
from curbwatch.schemas import MESSAGE, Feed
from curbwatch.settings import Settings
from curbwatch.sinks.base import BatchSink, SkipEmptySink
from curbwatch.sinks.databases import JdbcDatabase
from curbwatch.sinks.tables import BatchTable, LookbackTable
from curbwatch.sinks.upsert import UpsertTable
from curbwatch.sinks.versions import BatchStateTable
from curbwatch.sources.topics import FolderSource, from_kafka_records
from curbwatch.storage import Folder
from curbwatch.streaming.archiving import add_geo_archive
from curbwatch.streaming.replay import replay
from curbwatch.streaming.service import build_app
from tests.builders import DAY, HOUR, START, at, point, table
from tests.comparison import collect_sorted_rows


def test_settings_are_passed_to_kafka_source(spark):
    settings = Settings(
        kafka_brokers="broker:1",
        kafka_options={"maxOffsetsPerTrigger": "9", "minPartitions": "5"},
    )
    session = Mock()
    build_app(spark, settings).sources[Feed.LIFECYCLE].stream(session, notes=None)
    session.readStream.format.assert_called_once_with("kafka")
    assert session.readStream.format().options.call_args.kwargs == {
        "kafka.bootstrap.servers": "broker:1",
        "subscribe": "topic.lifecycle",
        "startingOffsets": "latest",
        "failOnDataLoss": "false",
        "maxOffsetsPerTrigger": "9",
        "minPartitions": "5",
    }


def test_settings_are_passed_to_kafka_sink(spark):
    options = {"kafka.security.protocol": "SSL", "maxOffsetsPerTrigger": "9"}
    writer = Mock()
    build_app(spark, Settings(kafka_options=options)).topic("alerts").attach(writer)
    writer.format.assert_called_once_with("kafka")
    assert writer.format().options.call_args.kwargs == {
        "kafka.bootstrap.servers": "localhost:9092",
        "topic": "topic.alert",
        "kafka.security.protocol": "SSL",
    }


def test_jdbc_connection_limit_has_overridable_default(spark):
    assert build_app(spark, Settings()).database.properties["numPartitions"] == "16"
    assert (
        build_app(
            spark, Settings(jdbc_options={"numPartitions": "3"})
        ).database.properties["numPartitions"]
        == "3"
    )


def test_kafka_records_are_converted_to_message_schema(spark):
    kafka_schema = "key binary, value binary, topic string, partition int, offset long, timestamp timestamp"
    messages_df = from_kafka_records(
        table(spark, kafka_schema, [(b"k", b"v", "topic", 3, 7, START)])
    )
    assert messages_df.schema == MESSAGE
    assert collect_sorted_rows(messages_df) == [(3, 7, START, b"k", b"v")]


def test_folder_source_rejects_explicit_starting_offsets():
    with pytest.raises(ValueError, match="earliest"):
        FolderSource("somewhere", '{"topic": {"0": 5}}')


def test_empty_batch_creates_no_table(spark, tmp_path, database):
    empty_df = spark.range(0)
    file_table = BatchTable(Folder(spark, str(tmp_path / "table")), empty_df.schema)
    database_table = database.table("numbers", empty_df.schema)
    for sink in (file_table, database_table):
        SkipEmptySink(sink).write_batch(empty_df, 0)
    assert not file_table.folder.exists() and file_table.read().isEmpty()
    with pytest.raises(Exception, match="does not exist"):
        database_table.read()


def test_database_retry_completes_partial_batch_without_duplicates(spark, database):
    rows = [(0, 1, "same"), (0, 2, "same"), (1, 1, None), (1, 9, "青")]
    batch_df = table(spark, "msg_partition int, msg_offset long, text string", rows)
    archive = database.table("archive", batch_df.schema)
    archive.write_batch(batch_df.filter("msg_offset = 1"), 0)
    archive.write_batch(batch_df, 0)
    archive.write_batch(batch_df, 0)
    assert collect_sorted_rows(archive.read()) == rows


@pytest.mark.parametrize(
    ("url", "stored"),
    [
        ("jdbc:postgresql://host/db", ("a\ufffdb", math.inf)),
        ("jdbc:derby:db", ("a\0b", None)),
    ],
)
def test_only_values_unsupported_by_database_are_replaced(spark, url, stored):
    rows = table(
        spark, "text string, number double", [("a\0b", math.inf), ("plain", 1.5)]
    )
    assert collect_sorted_rows(JdbcDatabase(spark, url).storable(rows)) == [
        stored,
        ("plain", 1.5),
    ]


def keep_largest(rows: DataFrame) -> DataFrame:
    return rows.groupBy("key").agg(F.max("value").alias("value"))


def test_upserts_with_and_without_pending_changes(spark, tmp_path):
    batches = [
        table(spark, "key string, value int", rows)
        for rows in ([("a", 1), ("b", 5)], [("b", 2), ("c", 3)])
    ]
    folder = Folder(spark, str(tmp_path))
    target = UpsertTable(folder, batches[0].schema, keep_largest)
    assert target.read().isEmpty()
    for batch_id in (0, 1, 1):
        target.write_batch(batches[batch_id], batch_id)
    assert collect_sorted_rows(target.read()) == [("a", 1), ("b", 5), ("c", 3)]

    target.write_batch(batches[0].withColumn("value", F.lit(4)), 2)
    assert collect_sorted_rows(target.read()) == [("a", 4), ("b", 5), ("c", 3)]
    assert ["changes" in name for name in folder.children()] == [False, True, False]


def test_small_upserts_are_compacted_without_rewriting_large_base_table(
    spark, tmp_path
):
    base_df = spark.range(100_000).selectExpr(
        "id AS key", "-abs(xxhash64(id)) AS value"
    )
    target = UpsertTable(
        Folder(spark, str(tmp_path)), base_df.schema, keep_largest, fan_in=3
    )
    target.write_batch(base_df, 0)
    for batch_id in range(1, 11):
        target.write_batch(
            table(spark, base_df.schema, [(batch_id % 4, batch_id)]), batch_id
        )
    rows_per_version = [
        spark.read.parquet(str(version)).count()
        for version in sorted(tmp_path.glob("0*"))
    ]
    assert rows_per_version == [100_000, 1, 1, 3, 1, 1, 3, 1, 1, 4, 1]
    assert len({path.rpartition("/")[0] for path in target.read().inputFiles()}) == 3
    assert collect_sorted_rows(target.read().filter("value > 0")) == [
        (0, 8),
        (1, 9),
        (2, 10),
        (3, 7),
    ]


def test_upsert_table_deletes_only_old_versions_written_by_same_instance(
    spark, tmp_path
):
    folder = Folder(spark, str(tmp_path))
    rows = spark.range(1)
    UpsertTable(folder, rows.schema, DataFrame.distinct).write_batch(rows, 0)
    restarted_table = UpsertTable(
        folder, rows.schema, DataFrame.distinct, reader_grace=timedelta(0)
    )
    for batch_id in (1, 2, 3, 4):
        restarted_table.write_batch(spark.range(batch_id, batch_id + 1), batch_id)
    assert [int(name.split("-")[0]) for name in folder.children()] == [0, 4]
    assert restarted_table.read().count() == 5


def test_default_rate_limit_applies_only_to_order_independent_jobs(spark):
    unlimited_source, limited_source = (
        build_app(spark, Settings(kafka_options=options)).sources[Feed.GEO]
        for options in ({}, {"maxOffsetsPerTrigger": "9"})
    )
    assert "maxOffsetsPerTrigger" not in unlimited_source.options()
    assert (
        unlimited_source.rate_limited(tasks=2).options()["maxOffsetsPerTrigger"]
        == "1000000"
    )
    assert limited_source.rate_limited(tasks=2).options()["maxOffsetsPerTrigger"] == "9"


def test_replay_fails_if_source_file_is_deleted(spark, topics):
    source_files = [topics.send(Feed.GEO, (time, point(time))) for time in range(2)]

    class FileDeletingSink(BatchSink):
        def write_batch(self, rows: DataFrame, batch_id: int) -> None:
            source_files[0].unlink()
            rows.count()

    with pytest.raises(StreamingQueryException, match="FILE_NOT_EXIST"):
        replay(
            spark,
            topics.data_dir,
            [Feed.GEO],
            lambda app: app.add("copy", app.messages(Feed.GEO), FileDeletingSink()),
        )


def test_backlog_is_read_in_batches_of_bounded_size(topics):
    source_files = [topics.send(Feed.GEO, (time, point(time))) for time in range(3)]
    app = topics.app()
    app.sources = {
        Feed.GEO: FolderSource(str(source_files[0].parent), max_batch_bytes=1)
    }
    archive = add_geo_archive(app)
    app.catch_up()
    assert len(archive.folder.children()) == archive.read().count() == 3


def test_lookback_table_prunes_partitions_outside_time_span(spark, tmp_path):
    daily_batches = [
        table(
            spark, "event_time timestamp", [(at(day * DAY),), (at(day * DAY + HOUR),)]
        )
        for day in range(4)
    ]
    lookback_table = LookbackTable(
        Folder(spark, str(tmp_path)), daily_batches[0].schema, "event_time"
    )
    for batch_id in (0, 1, 1, 2, 3):
        lookback_table.write_batch(daily_batches[batch_id], batch_id)
    spans_df = table(
        spark, "since timestamp, until timestamp", [(at(DAY + HOUR), at(2 * DAY))]
    )
    actual_df = lookback_table.during(TimeSpan.of(spans_df, "since", "until"))
    assert collect_sorted_rows(actual_df) == [(at(DAY + HOUR),), (at(2 * DAY),)]
    assert len({path.rpartition("/")[0] for path in actual_df.inputFiles()}) == 2
    assert TimeSpan.of(spans_df.limit(0), "since", "until") is None

    LookbackTable(
        lookback_table.folder, lookback_table.schema, "event_time"
    ).release_before(TimeSpan.of(spans_df, "since", "until"))
    assert lookback_table.read().count() == 8
    lookback_table.release_before(TimeSpan.of(spans_df, "since", "until"))
    assert collect_sorted_rows(lookback_table.read())[0] == (at(DAY),)


def test_lookback_table_leaves_no_folder_for_empty_batch_retry_or_expired_partition(
    spark, tmp_path
):
    lookback_table = LookbackTable(
        Folder(spark, str(tmp_path)), "event_time timestamp", "event_time"
    )
    for batch_id, times in (
        (0, []),
        (1, [None]),
        (2, [at(0)]),
        (3, [at(DAY), None]),
        (3, [at(DAY), None]),
    ):
        lookback_table.write_batch(
            table(spark, lookback_table.schema, [(time,) for time in times]), batch_id
        )
    lookback_table.release_before(
        TimeSpan.of(
            table(spark, lookback_table.schema, [(at(DAY),)]),
            "event_time",
            "event_time",
        )
    )
    assert collect_sorted_rows(lookback_table.read()) == [(None,), (at(DAY),)]
    assert len(list(tmp_path.iterdir())) == 1


def test_batch_state_table_retains_only_latest_batch_and_ignores_retries(
    spark, tmp_path
):
    state_table = BatchStateTable(Folder(spark, str(tmp_path)), "id long")
    assert state_table.read().isEmpty()
    for batch_id in (0, 1, 1):
        state_table.write_batch(
            state_table.read().filter("id > 0").union(spark.range(2)), batch_id
        )
    assert collect_sorted_rows(state_table.read()) == [(0,), (1,), (1,)]
    assert len(state_table.folder.children()) == 1
