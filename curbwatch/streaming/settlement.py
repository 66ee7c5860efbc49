"""Reconcile completed trips with their payments as events arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbwatch.functions.times import parse_iso_timestamp
from curbwatch.operators.decoding import decode
from curbwatch.schemas import PAYLOAD_SCHEMAS, Feed
from curbwatch.sinks.upsert import UpsertTable
from curbwatch.streaming.app import StreamApp
from curbwatch.streaming.replay import replay

_VERDICT_SQL = """
    CASE
        WHEN first_paid_at IS NULL THEN 'unpaid'
        WHEN completed_at IS NULL THEN 'not_completed'
        WHEN lowest_payment_id != highest_payment_id THEN 'multiple'
        ELSE 'ok'
    END AS verdict
"""


def add_settlements(app: StreamApp) -> UpsertTable:
    """Maintain the `settlements` table: each trip is paid once, paid multiple times, unpaid, or paid but not completed.

    Each trip has one row, whose verdict is updated whenever a completion or payment arrives, however late. A retried
    payment keeps its ID and counts once. Unparseable event timestamps fall back to the broker timestamp.
    """

    def read_events(feed: Feed, field: str) -> DataFrame:
        decoded = decode(
            app.messages_in_any_order(feed),
            PAYLOAD_SCHEMAS[feed],
            ["timestamp_utc", "trip_id", field],
        )
        event_time = F.coalesce(parse_iso_timestamp("timestamp_utc"), "msg_timestamp")
        return decoded.dropna(subset=["trip_id", field]).withColumn("at", event_time)

    completions = read_events(Feed.LIFECYCLE, "status").filter("status = 'COMPLETED'")
    payments = read_events(Feed.PAYMENT, "payment_id").selectExpr(
        "trip_id",
        "at AS first_paid_at",
        "payment_id AS lowest_payment_id",
        "payment_id AS highest_payment_id",
    )
    updates = completions.selectExpr("trip_id", "at AS completed_at").unionByName(
        payments, allowMissingColumns=True
    )
    updates = updates.selectExpr("*", _VERDICT_SQL)
    table = UpsertTable(app.outputs / "settlements", updates.schema, _merge_settlements)
    app.add("settlements", updates, table)
    return table


def _merge_settlements(rows: DataFrame) -> DataFrame:
    min_exprs = (
        F.min(name).alias(name)
        for name in ("completed_at", "first_paid_at", "lowest_payment_id")
    )
    merged = rows.groupBy("trip_id").agg(
        *min_exprs, F.max("highest_payment_id").alias("highest_payment_id")
    )
    return merged.selectExpr("*", _VERDICT_SQL)


def payment_settlement_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each trip was completed and paid exactly once, based on the lifecycle and payment streams."""
    table = replay(
        spark,
        data_dir,
        [Feed.LIFECYCLE, Feed.PAYMENT],
        add_settlements,
        keeps_state=False,
    )
    return table.read().select("trip_id", "completed_at", "first_paid_at", "verdict")
