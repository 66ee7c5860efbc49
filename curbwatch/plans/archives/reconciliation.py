"""Reconcile the GPS archive with its topic to detect missing and duplicate writes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbwatch.operators.decoding import decode
from curbwatch.schemas import GEO_EVENT, Feed
from curbwatch.sources.tables import read_messages, read_table


def reconcile_archive(messages: DataFrame, archive: DataFrame) -> DataFrame:
    """Compare topic and archive row counts per event ID and broker timestamp over their overlapping time range.

    `verdict` indicates whether the archive has the same number of rows as the topic (`match`), fewer (`missing`)
    or more (`excess`).
    """
    overlap_start = messages.agg(F.min("msg_timestamp")).scalar()
    overlap_end = archive.agg(F.max("kafka_ts")).scalar()
    topic_events = decode(
        messages.filter(F.col("msg_timestamp") <= overlap_end), GEO_EVENT, ["event_id"]
    )
    archive_events = archive.filter(F.col("kafka_ts") >= overlap_start)
    return (
        topic_events.selectExpr(
            "event_id", "msg_timestamp AS kafka_ts", "true AS from_topic"
        )
        .union(archive_events.selectExpr("event_id", "kafka_ts", "false"))
        .groupBy("event_id", "kafka_ts")
        .agg(
            F.count_if("from_topic").alias("topic_rows"),
            F.count_if(~F.col("from_topic")).alias("archive_rows"),
        )
        .withColumn(
            "verdict",
            F.when(F.expr("archive_rows < topic_rows"), "missing")
            .when(F.expr("archive_rows > topic_rows"), "excess")
            .otherwise("match"),
        )
    )


def geo_archive_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the GPS archive for missing or duplicate events over the time range it shares with the topic."""
    return reconcile_archive(
        read_messages(spark, data_dir, Feed.GEO),
        read_table(spark, data_dir, "geo_history"),
    )
