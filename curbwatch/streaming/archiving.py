"""Archive topics as typed tables with one row per message, including late and malformed messages."""

from pyspark.sql import DataFrame, SparkSession

from curbwatch.operators.decoding import (
    MESSAGE_ID,
    geo_rows,
    lifecycle_rows,
    decode_payments,
)
from curbwatch.schemas import Feed
from curbwatch.sinks.base import SkipEmptySink
from curbwatch.sinks.databases import ArchiveTable
from curbwatch.streaming.app import StreamApp
from curbwatch.streaming.replay import replay


def add_geo_archive(app: StreamApp, exactly_once: bool = False) -> ArchiveTable:
    """Append GPS messages and their broker timestamps to the `geo_events` table.

    `exactly_once` also stores each message's partition and offset so the database can deduplicate retried batches.
    """
    events = geo_rows(
        app.messages_in_any_order(Feed.GEO), keep=MESSAGE_ID if exactly_once else ()
    )
    return _add_archive_stream(app, "geo_events", events)


def add_lifecycle_archive(app: StreamApp, exactly_once: bool = False) -> ArchiveTable:
    """Append lifecycle messages, with origin and destination flattened, to the `lifecycle_events` table.

    `exactly_once` also stores each message's partition and offset so the database can deduplicate retried batches.
    """
    events = lifecycle_rows(
        app.messages_in_any_order(Feed.LIFECYCLE),
        keep=MESSAGE_ID if exactly_once else (),
    )
    return _add_archive_stream(app, "lifecycle_events", events)


def add_payment_archive(app: StreamApp) -> ArchiveTable:
    """Append payment messages to the `payment_events` table.

    Each row includes its partition and offset so that a retried batch doesn't store duplicate charges.
    """
    return _add_archive_stream(
        app,
        "payment_events",
        decode_payments(app.messages_in_any_order(Feed.PAYMENT), keep=MESSAGE_ID),
    )


def _add_archive_stream(app: StreamApp, name: str, df: DataFrame) -> ArchiveTable:
    table = app.archive().table(name, df.schema)
    app.add(name, df, SkipEmptySink(table))
    return table


def geo_archive_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the full GPS topic and return the resulting `geo_events` table."""
    return replay(
        spark, data_dir, [Feed.GEO], add_geo_archive, keeps_state=False
    ).read()


def lifecycle_archive_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the full lifecycle topic and return the resulting `lifecycle_events` table."""
    return replay(
        spark, data_dir, [Feed.LIFECYCLE], add_lifecycle_archive, keeps_state=False
    ).read()


def payment_archive_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the full payment topic and return the resulting `payment_events` table."""
    return replay(
        spark, data_dir, [Feed.PAYMENT], add_payment_archive, keeps_state=False
    ).read()
