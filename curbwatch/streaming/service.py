"""The streaming service: the alert job and both archive jobs, connected to the configured topics and database."""

from datetime import timedelta
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbwatch.operators.alerts import DEFAULT_THRESHOLD, decode_alerts
from curbwatch.schemas import DANGER_ZONE, Feed
from curbwatch.settings import Settings
from curbwatch.sinks.base import Sink
from curbwatch.sinks.databases import ArchiveTable, JdbcDatabase
from curbwatch.sinks.topics import KafkaSink
from curbwatch.sources.tables import table_path
from curbwatch.sources.topics import FolderSource, KafkaSource, TopicSource
from curbwatch.storage import Folder, ScratchFolder, get_shared_root
from curbwatch.streaming.alerts import add_random_alerts
from curbwatch.streaming.app import StreamApp
from curbwatch.streaming.archiving import add_geo_archive, add_lifecycle_archive

# Cap JDBC parallelism, or every task on a large cluster would open its own connection.
_JDBC_LIMITS = {"numPartitions": "16", "batchsize": "5000"}


class RideOutputs(NamedTuple):
    """The sinks of the three core streams."""

    alerts: Sink
    geo_events: ArchiveTable
    lifecycle_events: ArchiveTable


def add_ride_streams(
    app: StreamApp, threshold: float = DEFAULT_THRESHOLD, exactly_once: bool = False
) -> RideOutputs:
    """Add the three core streams, which publish random alerts and archive the GPS and lifecycle topics.

    They read the topics independently, so a slow database can't delay alerts.
    """
    return RideOutputs(
        add_random_alerts(app, threshold),
        add_geo_archive(app, exactly_once),
        add_lifecycle_archive(app, exactly_once),
    )


def build_app(spark: SparkSession, settings: Settings) -> StreamApp:
    """Build a `StreamApp` with the configured sources and sinks, without registering any jobs."""
    zones_path = settings.zones_path or (
        settings.data_dir and table_path(settings.data_dir, "danger_zones")
    )
    return StreamApp(
        spark,
        sources=_build_sources(spark, settings),
        checkpoints=Folder(
            spark,
            settings.checkpoint_dir
            or f"{get_shared_root(spark)}/{settings.app_name}/checkpoints",
        ),
        outputs=Folder(
            spark,
            settings.output_dir
            or f"{get_shared_root(spark)}/{settings.app_name}/outputs",
        ),
        database=_database(spark, settings) if settings.jdbc_url else None,
        topic_sink=None if settings.data_dir else partial(_build_kafka_sink, settings),
        danger_zones=(
            partial(spark.read.schema(DANGER_ZONE).parquet, zones_path)
            if zones_path
            else None
        ),
        partition_lag=timedelta(minutes=settings.partition_lag_minutes),
    )


def _build_sources(spark: SparkSession, settings: Settings) -> dict[Feed, TopicSource]:
    starting_offsets = settings.starting_offsets
    if settings.data_dir:
        return {
            feed: FolderSource(
                table_path(settings.data_dir, f"{feed}_messages"), starting_offsets
            )
            for feed in Feed
        }
    topics = {
        Feed.GEO: settings.topic_geolocation,
        Feed.LIFECYCLE: settings.topic_lifecycle,
        Feed.PAYMENT: settings.topic_payment,
    }
    # By default Kafka is read with one task per partition, so a single hot partition would delay the whole batch.
    options = {
        "minPartitions": str(spark.sparkContext.defaultParallelism),
        **settings.kafka_options,
    }
    return {
        feed: KafkaSource(settings.kafka_brokers, topic, starting_offsets, options)
        for feed, topic in topics.items()
    }


def _build_kafka_sink(settings: Settings, role: str) -> KafkaSink:
    topic = {
        "alerts": settings.topic_alert,
        "zone_alerts": settings.topic_zone_alert,
        "course_alerts": settings.topic_course_alert,
    }[role]
    client_options = {
        key: value
        for key, value in settings.kafka_options.items()
        if key.startswith("kafka.")
    }
    return KafkaSink(settings.kafka_brokers, topic, client_options)


def _database(spark: SparkSession, settings: Settings) -> JdbcDatabase:
    connection_options = {
        "user": settings.jdbc_user,
        "password": settings.jdbc_password,
        "driver": settings.jdbc_driver,
    }
    return JdbcDatabase(
        spark,
        settings.jdbc_url,
        {**connection_options, **_JDBC_LIMITS, **settings.jdbc_options},
    )


def count_rows_per_trip(outputs: RideOutputs) -> DataFrame:
    """Count the rows per trip in each of the three outputs."""
    output_dfs = {
        "geo_rows": outputs.geo_events.read(),
        "lifecycle_rows": outputs.lifecycle_events.read(),
        "alert_rows": decode_alerts(outputs.alerts.read()),
    }
    geo, lifecycle, alerts = (
        df.select("trip_id", F.lit(name).alias("output"))
        for name, df in output_dfs.items()
    )
    counts = [F.count_if(F.col("output") == name).alias(name) for name in output_dfs]
    return geo.union(lifecycle).union(alerts).groupBy("trip_id").agg(*counts)


def ride_streams_fan_out(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the service over both topics from the earliest offsets, and return each output's row count per trip."""
    work_dir = ScratchFolder(spark, "service")
    settings = Settings(
        data_dir=data_dir,
        starting_offsets="earliest",
        jdbc_url="",
        checkpoint_dir=(work_dir / "checkpoints").path,
        output_dir=(work_dir / "outputs").path,
    )
    app = build_app(spark, settings)
    outputs = add_ride_streams(app, settings.risk_threshold)
    app.catch_up()
    return count_rows_per_trip(outputs)
