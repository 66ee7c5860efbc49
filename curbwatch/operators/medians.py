"""Exact medians of groups of any size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbwatch.operators.ordered import group_sum, order_groups, running_sum


def exact_medians(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Compute the `median` of each group's non-null values, averaging the middle two for an even count.

    Spark's built-in `median` buffers a group's values in the memory of a single task. This instead computes
    cumulative counts over the sorted values in parallel.
    """
    value_counts = (
        df.filter(F.isnotnull(value_col))
        .groupBy(*keys, value_col)
        .agg(F.count("*").alias("_times"))
    )
    frequency = F.col("_times")
    cumulative_counts = (
        order_groups(value_counts, keys, [value_col])
        .scan(_up_to=running_sum(frequency), _all=group_sum(frequency))
        .rows
    )
    middle_values = cumulative_counts.filter(
        "2 * _up_to >= _all AND 2 * (_up_to - _times) <= _all"
    )
    return middle_values.groupBy(*keys).agg(F.avg(value_col).alias("median"))
