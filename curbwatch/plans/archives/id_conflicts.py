"""Detection of duplicate event IDs in an archive, distinguishing exact duplicates from conflicting versions."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from curbwatch.operators.skew import join_group_stats
from curbwatch.sources.tables import read_table
from curbwatch.storage import materialize


def find_id_conflicts(events: DataFrame) -> DataFrame:
    """Return the row count, distinct version count and sorted differing columns for each duplicated `event_id`.

    Duplicate IDs are rare, so they are found from the ID column alone and only their rows are compared.
    """
    value_cols = sorted(set(events.columns) - {"event_id"})
    counts = (
        events.filter("event_id IS NOT NULL")
        .groupBy("event_id")
        .agg(F.count("*").alias("row_count"))
    )
    duplicate_ids = materialize(counts.filter("row_count > 1"), "repeated-ids")
    return (
        join_group_stats(events, duplicate_ids, ["event_id"], "row_count")
        .distinct()
        .groupBy("event_id", "row_count")
        .agg(
            F.count("*").alias("versions"),
            F.concat_ws(
                ",", *(F.when(_has_multiple_values(name), name) for name in value_cols)
            ).alias("differing_columns"),
        )
    )


def _has_multiple_values(column: str) -> Column:
    """Check whether a column varies within a group, counting null as a value. Much cheaper than a distinct count."""
    return F.expr(
        f"min({column}) != max({column}) OR (count({column}) > 0 AND count({column}) < count(*))"
    )


def event_id_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate event IDs in the GPS and lifecycle archives, ignoring differences in broker timestamp."""
    geo = find_id_conflicts(read_table(spark, data_dir, "geo_history").drop("kafka_ts"))
    lifecycle = find_id_conflicts(read_table(spark, data_dir, "lifecycle_history"))
    return geo.selectExpr("'geo' AS feed", "*").union(
        lifecycle.selectExpr("'lifecycle' AS feed", "*")
    )
