"""Deduplicate the GPS stream, keeping the first delivery of each event."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from curbwatch.operators.decoding import DELIVERY_ORDER
from curbwatch.schemas import GEO_EVENT, Feed
from curbwatch.sinks.tables import BatchTable
from curbwatch.streaming.app import StreamApp
from curbwatch.streaming.replay import replay
from curbwatch.streaming.timeliness import EVENT_TIME_DELAY, read_timely_events

_DEDUP_KEYS = ("event_time", "event_id")
_CONTENT_COLUMNS = [
    name for name in GEO_EVENT.names if name not in ("event_id", "timestamp_utc")
]


def deduplicate_messages(
    messages: DataFrame, keys: Sequence[Column | str], content_cols: Sequence[str]
) -> DataFrame:
    """Emit the first message for each key as soon as it arrives. The stream must run in update mode.

    `dropDuplicates` would keep an arbitrary message within a batch, and redelivered messages can differ. An aggregation
    selects the first one instead, and also collapses duplicates before the shuffle. It emits a key in every batch
    that contains it, but the minimum and maximum batch timestamps match only in the first such batch.
    """
    return (
        messages.withColumns(
            {
                "_delivery": F.struct(*DELIVERY_ORDER, *content_cols),
                "_batch": F.current_timestamp(),
            }
        )
        .groupBy(*keys)
        .agg(
            F.min("_delivery").alias("_first"),
            (F.min("_batch") == F.max("_batch")).alias("_is_new"),
        )
        .filter("_is_new")
        .select("*", "_first.*")
        .drop("_first", "_is_new")
    )


def add_geo_deduplication(app: StreamApp) -> BatchTable:
    """Append each on-time event to the `geo_unique` table once, in the batch where it first arrives."""
    events = read_timely_events(app, Feed.GEO, GEO_EVENT.names).filter(
        "event_id IS NOT NULL"
    )
    watermarked_events = app.watermark(
        events.select(*_DEDUP_KEYS, *DELIVERY_ORDER, *_CONTENT_COLUMNS),
        "event_time",
        EVENT_TIME_DELAY,
    )
    unique_events = deduplicate_messages(
        watermarked_events, _DEDUP_KEYS, _CONTENT_COLUMNS
    ).selectExpr(
        "event_id", "event_time", *_CONTENT_COLUMNS, "msg_timestamp AS kafka_ts"
    )
    table = BatchTable(app.outputs / "geo_unique", unique_events.schema)
    app.add("geo_unique", unique_events, table, output_mode="update")
    return table


def geo_dedup_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deduplicated GPS events, excluding those that arrived too late or too early."""
    return replay(spark, data_dir, [Feed.GEO], add_geo_deduplication).read()
