"""Validate the GPS stream: write valid points to a clean table and quarantine invalid messages unmodified."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbwatch.operators.decoding import MESSAGE_ID
from curbwatch.operators.screening import (
    get_valid_points,
    validate_geo_messages,
    get_rejected_messages,
)
from curbwatch.schemas import Feed
from curbwatch.sinks.base import CachedBatchSink
from curbwatch.sinks.tables import BatchTable
from curbwatch.streaming.app import StreamApp
from curbwatch.streaming.replay import replay


class ValidationOutputs(NamedTuple):
    """The output tables for valid and rejected GPS messages."""

    clean: BatchTable
    quarantine: BatchTable


def add_geo_validation(app: StreamApp) -> ValidationOutputs:
    """Route each GPS message to exactly one of the tables `geo_clean` and `geo_quarantine`.

    Both writes are idempotent per batch, so a crash between them causes no data loss or duplicates.
    """
    validated = validate_geo_messages(app.messages_in_any_order(Feed.GEO))
    outputs = ValidationOutputs(
        BatchTable(app.outputs / "geo_clean", get_valid_points(validated).schema),
        BatchTable(
            app.outputs / "geo_quarantine", get_rejected_messages(validated).schema
        ),
    )

    def route_batch(batch: DataFrame, batch_id: int) -> None:
        outputs.clean.write_batch(get_valid_points(batch), batch_id)
        outputs.quarantine.write_batch(get_rejected_messages(batch), batch_id)

    # Drop the raw payload of valid messages before the batch is cached.
    pruned = validated.withColumn(
        "msg_value", F.expr("if(outcome = 'ok', NULL, msg_value)")
    )
    app.add("geo_validation", pruned, CachedBatchSink(route_batch))
    return outputs


def geo_quarantine_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each GPS message's validation outcome: `ok`, or the reason it was quarantined."""
    clean, quarantine = replay(
        spark, data_dir, [Feed.GEO], add_geo_validation, keeps_state=False
    )
    detail_columns = ["event_id", "trip_id", "payload_bytes"]
    accepted = clean.read().selectExpr(*MESSAGE_ID, "'ok' AS outcome", *detail_columns)
    return accepted.union(
        quarantine.read().select(*MESSAGE_ID, "reason", *detail_columns)
    )
