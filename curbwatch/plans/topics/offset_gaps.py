"""Detect gaps in topic offsets, which indicate data that the streams silently skipped."""

from pyspark.sql import DataFrame, SparkSession

from curbwatch.operators.ordered import order_groups, lag_struct
from curbwatch.sources.tables import read_all_messages


def find_offset_gaps(messages: DataFrame) -> DataFrame:
    """Return missing offset ranges per `feed` and partition, with the broker timestamps before and after each gap."""
    offsets = messages.select("feed", "msg_partition", "msg_offset", "msg_timestamp")
    return (
        order_groups(offsets, ["feed", "msg_partition"], ["msg_offset"])
        .scan(before=lag_struct("msg_offset", "msg_timestamp"))
        .rows.filter("msg_offset - before.msg_offset > 1")
        .selectExpr(
            "feed",
            "msg_partition",
            "before.msg_offset + 1 AS first_missing",
            "msg_offset - 1 AS last_missing",
            "msg_offset - before.msg_offset - 1 AS missing_count",
            "before.msg_timestamp AS before_ts",
            "msg_timestamp AS after_ts",
        )
    )


def offset_gap_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the missing offset ranges in each partition of the three topics."""
    return find_offset_gaps(read_all_messages(spark, data_dir))
