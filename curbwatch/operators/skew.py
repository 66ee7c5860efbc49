"""Skew-resistant joins and aggregations for data with a few hot keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

HOT_GROUP_ROWS_SETTING = "spark.curbwatch.hotGroupRows"

_MAX_HOT_GROUPS = 1000
_NUM_SALTS = 256


def get_hot_group_threshold(spark: SparkSession) -> int:
    """Return the row count at which a group is spread across tasks. This affects performance only, never results."""
    return int(spark.conf.get(HOT_GROUP_ROWS_SETTING, "20000"))


def partition_salt() -> Column:
    """Return a salt based on the partition ID, which splits even identical rows and is stable across task retries."""
    return F.pmod(F.spark_partition_id(), F.lit(_NUM_SALTS))


def join_group_stats(
    df: DataFrame,
    group_stats: DataFrame,
    keys: Sequence[str],
    count_col: str,
    many_groups: bool = False,
) -> DataFrame:
    """Inner-join `df` to `group_stats`, which has one row per key and that key's row count in `count_col`.

    Stats for up to 1,000 of the largest groups are broadcast, so their rows are never shuffled. Every other group
    is below the hot group threshold or holds under 0.1% of the rows, and uses a regular join. `many_groups` forces
    a sort-merge join for those, since Spark may underestimate a large stats table from its compressed file size
    and broadcast all of it.
    """
    keys = list(keys)
    large_groups = group_stats.filter(
        F.col(count_col) >= get_hot_group_threshold(df.sparkSession)
    )
    hot_groups = large_groups.orderBy(F.desc(count_col), *keys).limit(_MAX_HOT_GROUPS)
    cold_rows = df.join(F.broadcast(hot_groups.select(*keys)), keys, "left_anti")
    cold_joined = cold_rows.join(
        group_stats.hint("merge") if many_groups else group_stats, keys
    )
    return df.join(F.broadcast(hot_groups), keys).unionByName(cold_joined)


def with_group_totals(
    df: DataFrame, keys: Sequence[str], **totals: Column
) -> DataFrame:
    """Add per-group aggregates to each row, like a window function but without moving a whole group to one task.

    Rows with a null key are dropped.
    """
    aggregates = [total.alias(name) for name, total in totals.items()]
    group_stats = df.groupBy(*keys).agg(F.count("*").alias("_group_rows"), *aggregates)
    return join_group_stats(df, group_stats, keys, "_group_rows").drop("_group_rows")
