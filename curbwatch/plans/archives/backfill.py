"""Batch backfill of the lifecycle topic into daily partitions of nested records."""

from datetime import UTC, date, datetime, time, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbwatch.functions.times import utc_date
from curbwatch.operators.decoding import MESSAGE_ID, decode
from curbwatch.schemas import LIFECYCLE_EVENT, Feed
from curbwatch.sinks.daily import overwrite_daily_partitions
from curbwatch.sources.tables import read_messages
from curbwatch.storage import scratch_path


def backfill_lifecycle(
    messages: DataFrame,
    output: str,
    start_date: date | None = None,
    end_date: date | None = None,
) -> DataFrame:
    """Write one row per message in a UTC date range and return the full table.

    Both bounds are inclusive and optional. Only partitions that receive data are overwritten.
    """
    broker_time = F.col("msg_timestamp")
    if start_date:
        messages = messages.filter(
            broker_time >= datetime.combine(start_date, time(), UTC)
        )
    if end_date:
        messages = messages.filter(
            broker_time < datetime.combine(end_date + timedelta(days=1), time(), UTC)
        )
    records = decode(messages, LIFECYCLE_EVENT).select(
        *MESSAGE_ID,
        utc_date("msg_timestamp").alias("ingest_date"),
        *LIFECYCLE_EVENT.names,
    )
    return overwrite_daily_partitions(records, output)


def flatten_backfill(backfilled: DataFrame) -> DataFrame:
    """Flatten a backfilled table, flagging whether the `origin` and `destination` structs are present."""
    return backfilled.selectExpr(
        *MESSAGE_ID,
        "ingest_date",
        "event_id",
        "trip_id",
        "status",
        "estimated_price",
        "origin IS NOT NULL AS has_origin",
        "destination IS NOT NULL AS has_destination",
        "origin.city AS origin_city",
        "destination.city AS destination_city",
    )


def lifecycle_backfill_by_day(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    rerun_day: date | None = date(2025, 3, 5),
) -> DataFrame:
    """Backfill the lifecycle topic into daily partitions, then reload `rerun_day`. The reload must be idempotent."""
    output = output or scratch_path(spark, "lifecycle_by_day")
    messages = read_messages(spark, data_dir, Feed.LIFECYCLE)
    backfilled = backfill_lifecycle(messages, output)
    if rerun_day:
        backfilled = backfill_lifecycle(messages, output, rerun_day, rerun_day)
    return flatten_backfill(backfilled)
