"""Throttling of timelines to enforce a minimum interval between retained timestamps."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbwatch.operators.asof import asof_join
from curbwatch.operators.skew import join_group_stats
from curbwatch.storage import RollingTable, materialize

# Maximum number of timestamps collected into a single array (about 16 MB).
MAX_SEQUENTIAL_INSTANTS = 500_000


def throttle_timelines(
    timelines: DataFrame,
    keys: Sequence[str],
    min_interval: timedelta,
    max_sequential: int = MAX_SEQUENTIAL_INSTANTS,
) -> DataFrame:
    """Retain each timeline's first timestamp, then each one at least `min_interval` after the last retained.

    `timelines` must have non-null keys, one row per timestamp `at`, and a `weight`. The weight of a dropped row is
    added to the preceding retained row. The input is read more than once.

    Each decision depends on the previous one, so timelines are normally processed sequentially. Those with more than
    `max_sequential` timestamps are never collected into an array; a few parallel joins produce the same result.
    """
    timelines = timelines.select(*keys, "at", "weight")
    lengths = timelines.groupBy(*keys).agg(F.count("*").alias("length"))
    is_long = F.col("length") > max_sequential
    if lengths.filter(is_long).isEmpty():
        return _throttle_sequentially(timelines, keys, min_interval)

    with_lengths = materialize(
        join_group_stats(timelines, lengths, keys, "length"), "timelines"
    )
    long_timelines = with_lengths.filter(is_long).drop("length")
    retained = _throttle_by_pointer_doubling(
        long_timelines.drop("weight"), keys, min_interval
    ).withColumnRenamed("at", "kept_at")
    weighted = (
        asof_join(long_timelines, retained, keys, "at", "kept_at")
        .groupBy(*keys, "kept_at")
        .agg(F.sum("weight"))
    )
    return _throttle_sequentially(
        with_lengths.filter(~is_long), keys, min_interval
    ).union(weighted)


def _throttle_sequentially(
    timelines: DataFrame, keys: Sequence[str], min_interval: timedelta
) -> DataFrame:
    """Throttle each timeline with an array fold, tracking the cumulative weight `before` each retained timestamp."""
    last_retained_sql = "try_element_at(walk.kept, -1).at"
    throttle_sql = f"""
        aggregate(
            instants,
            named_struct('total', 0L, 'kept', cast(array() AS array<struct<at: timestamp, before: bigint>>)),
            (walk, now) -> named_struct(
                'total', walk.total + now.weight,
                'kept', if(
                    unix_micros(now.at) - unix_micros({last_retained_sql}) < {min_interval // timedelta.resolution},
                    walk.kept,
                    array_append(walk.kept, named_struct('at', now.at, 'before', walk.total)))),
            walk -> transform(walk.kept, (one, i) -> named_struct(
                'at', one.at, 'weight', coalesce(get(walk.kept, i + 1).before, walk.total) - one.before)))
    """
    return (
        timelines.groupBy(*keys)
        .agg(F.sort_array(F.collect_list(F.struct("at", "weight"))).alias("instants"))
        .select(*keys, F.inline(F.expr(throttle_sql)))
    )


def _throttle_by_pointer_doubling(
    timestamps: DataFrame, keys: Sequence[str], min_interval: timedelta
) -> DataFrame:
    """Find the timestamps to retain using pointer doubling.

    A pointer links a timestamp to the one that would be retained n positions later. Given the first n retained
    timestamps, their pointers yield the next n, and composing two pointers doubles the stride to 2n.
    """
    next_eligible = timestamps.withColumn("to", F.col("at") + F.lit(min_interval))
    pointers = _compose_pointers(
        next_eligible, timestamps.withColumn("to", F.col("at")), keys
    )
    retained = timestamps.groupBy(*keys).agg(F.min("at").alias("at"))
    pointers_table = RollingTable("leaps")
    retained_table = RollingTable("kept-instants")
    while not (pointers := pointers_table.replace(pointers)).isEmpty():
        retained = retained_table.replace(
            retained.union(retained.join(pointers, [*keys, "at"]).drop("at"))
        )
        pointers = _compose_pointers(pointers, pointers, keys)
    return retained


def _compose_pointers(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Extend each pointer in `left` with the earliest pointer in `right` that starts at or after its target."""
    joined = asof_join(
        left, right.toDF(*keys, "via", "end"), keys, "to", "via", "forward"
    )
    return joined.filter("end IS NOT NULL").selectExpr(*keys, "at", "end AS to")
