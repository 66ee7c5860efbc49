"""Check that each trip's messages are keyed by trip ID and co-partitioned across topics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbwatch.operators.decoding import decode
from curbwatch.schemas import COMMON_FIELDS
from curbwatch.sources.tables import read_all_messages


def find_misrouted_trips(messages: DataFrame) -> DataFrame:
    """Return trips whose messages have null or incorrect keys, or span multiple partitions.

    Consumers may receive these trips' messages out of order.
    """
    return (
        decode(messages, COMMON_FIELDS, ["trip_id"])
        .filter("trip_id IS NOT NULL")
        .groupBy("trip_id")
        .agg(
            F.count("*").alias("messages"),
            F.expr("count_if(msg_key IS NULL) AS null_keys"),
            F.expr("count_if(msg_key != cast(trip_id AS binary)) AS wrong_keys"),
            F.count_distinct("msg_partition").alias("partition_count"),
        )
        .filter("null_keys > 0 OR wrong_keys > 0 OR partition_count > 1")
    )


def trip_routing_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trips whose messages are incorrectly keyed or span multiple partitions."""
    return find_misrouted_trips(read_all_messages(spark, data_dir))
