"""Measure out-of-order GPS events per partition to help choose watermark delays."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbwatch.functions.times import seconds_between
from curbwatch.operators.decoding import MESSAGE_ID, decode, with_event_time
from curbwatch.operators.ordered import order_groups, running_max
from curbwatch.schemas import GEO_EVENT, Feed
from curbwatch.sources.tables import read_messages
from curbwatch.storage import materialize

LATENESS_THRESHOLDS_S = (0, 10, 60, 600, 3600)


def count_late_messages(
    messages: DataFrame, thresholds_s: Sequence[int] = LATENESS_THRESHOLDS_S
) -> DataFrame:
    """Count messages per partition that lag the running maximum event time by more than each threshold.

    Events over an hour ahead of their broker timestamp are excluded, since one skewed clock would make all
    subsequent events appear late.
    """
    events = with_event_time(decode(messages, GEO_EVENT, ["timestamp_utc"]))
    valid_events = events.filter(seconds_between("msg_timestamp", "event_time") <= 3600)
    # Ordering scans its input several times, and reading three materialized columns is far cheaper than parsing JSON.
    event_times = materialize(
        valid_events.select(*MESSAGE_ID, "event_time"), "event-times"
    )
    scanned = order_groups(event_times, ["msg_partition"], ["msg_offset"]).scan(
        newest=running_max(F.col("event_time"))
    )
    lateness_s = seconds_between("event_time", "newest")
    late_counts = [
        F.struct(
            F.lit(threshold).alias("allowance_s"),
            F.count_if(lateness_s > threshold).alias("late_messages"),
        )
        for threshold in thresholds_s
    ]
    return (
        scanned.rows.groupBy("msg_partition")
        .agg(F.count("*").alias("messages"), F.array(*late_counts).alias("late"))
        .select("msg_partition", "messages", F.inline("late"))
        .select("msg_partition", "allowance_s", "messages", "late_messages")
    )


def geo_out_of_order_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count late GPS messages per partition at five lateness thresholds."""
    return count_late_messages(read_messages(spark, data_dir, Feed.GEO))
