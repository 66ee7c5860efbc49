import random
import statistics
from collections import Counter

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from curbwatch.operators import ordered
from curbwatch.operators.asof import asof_join
from curbwatch.operators.medians import exact_medians
from curbwatch.operators.skew import with_group_totals
from curbwatch.session import session_options
from tests.builders import at, table
from tests.comparison import assert_same_rows, collect_records, collect_sorted_rows

pytestmark = pytest.mark.usefixtures("small_groups_are_hot")


@pytest.fixture(scope="module")
def skewed(spark):
    """Return a DataFrame with two hot keys (one null, with a constant time), many small groups and mostly null values."""
    rng = random.Random(1)
    keys = (
        ["hot"] * 600 + [None] * 300 + [f"cold-{rng.randrange(60)}" for _ in range(300)]
    )
    rows = [
        (
            key,
            rng.randrange(200) if key else 0,
            serial,
            rng.randrange(-50, 50) if rng.random() < 0.05 else None,
        )
        for serial, key in enumerate(keys)
    ]
    return table(spark, "key string, time long, serial long, value long", rows)


def test_scan_matches_native_window_functions(skewed):
    value = F.col("value")
    scanned = ordered.order_groups(skewed, ["key"], ["time", "serial"]).scan(
        place=ordered.position(),
        before=ordered.lag_struct("serial"),
        after=ordered.lead_struct("serial"),
        total=ordered.running_sum(value),
        largest=ordered.running_max(value),
        latest=ordered.last_non_null(value),
        overall=ordered.group_sum(value),
    )
    window = Window.partitionBy("key").orderBy("time", "serial")
    expected_df = skewed.withColumns(
        {
            "place": F.row_number().over(window).cast("long"),
            "before": F.lag("serial").over(window),
            "after": F.lead("serial").over(window),
            "total": F.zeroifnull(F.sum(value).over(window)),
            "largest": F.max(value).over(window),
            "latest": F.last(value, ignorenulls=True).over(window),
            "overall": F.zeroifnull(F.sum(value).over(Window.partitionBy("key"))),
        }
    )
    actual_df = scanned.rows.withColumns(
        {"before": F.col("before.serial"), "after": F.col("after.serial")}
    )
    assert_same_rows(actual_df, expected_df)


def test_second_scan_carries_lag_across_partitions_emptied_by_filter(skewed):
    groups = ordered.order_groups(skewed, ["key"], ["time", "serial"]).scan(
        place=ordered.position()
    )
    scanned = groups.transform(lambda df: df.filter("value > 20")).scan(
        before=ordered.lag_struct("place")
    )
    window = Window.partitionBy("key").orderBy("time", "serial")
    expected_df = (
        skewed.withColumn("place", F.row_number().over(window).cast("long"))
        .filter("value > 20")
        .withColumn("before", F.lag("place").over(window))
    )
    assert_same_rows(
        scanned.rows.withColumn("before", F.col("before.place")), expected_df
    )


@pytest.mark.parametrize("is_large", ["key = 'hot'", "key IS NULL", "false"])
def test_explicit_hot_key_predicate_does_not_change_results(skewed, is_large):
    groups = ordered.order_groups(skewed, ["key"], ["time", "serial"], is_large)
    scanned = groups.scan(place=ordered.position()).scan(
        total=ordered.running_sum(F.col("place"))
    )
    window = Window.partitionBy("key").orderBy("time", "serial")
    expected_df = skewed.withColumn("place", F.row_number().over(window).cast("long"))
    assert_same_rows(
        scanned.rows, expected_df.withColumn("total", F.sum("place").over(window))
    )


def test_hot_keys_are_split_across_partitions(spark, skewed):
    with session_options(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        scanned = ordered.order_groups(skewed, ["key"], ["time", "serial"]).scan(
            place=ordered.position()
        )
        rows = collect_records(scanned.rows.withColumn("task", F.spark_partition_id()))
    for key in ("hot", None):
        rows_per_partition = Counter(row["task"] for row in rows if row["key"] == key)
        assert max(rows_per_partition.values()) < rows_per_partition.total() / 2


def test_scan_of_empty_input_is_empty(skewed):
    assert (
        ordered.order_groups(skewed.limit(0), ["key"], ["time"])
        .scan(place=ordered.position())
        .rows.isEmpty()
    )


@pytest.mark.parametrize(("direction", "sign"), [("backward", 1), ("forward", -1)])
def test_asof_join_matches_brute_force(spark, direction, sign):
    rng = random.Random(2)
    keys = ["hot"] * 8 + ["a", "b", None]
    left = [
        (rng.choice([*keys, "lonely"]), rng.randrange(400), serial)
        for serial in range(500)
    ]
    right = sorted(
        {(rng.choice(keys), rng.randrange(400)) for _ in range(150)}, key=str
    )
    joined_df = asof_join(
        table(
            spark,
            "key string, asked timestamp, serial long",
            [(key, at(time), n) for key, time, n in left],
        ),
        table(
            spark,
            "key string, offered timestamp, time long",
            [(key, at(time), time) for key, time in right],
        ),
        ["key"],
        "asked",
        "offered",
        direction,
    )

    def find_asof_match(key, time):
        candidate_times = [
            t
            for k, t in right
            if key is not None and k == key and sign * t <= sign * time
        ]
        return max(candidate_times, key=lambda t: sign * t, default=None)

    assert collect_sorted_rows(joined_df.select("serial", "time")) == [
        (serial, find_asof_match(key, time)) for key, time, serial in left
    ]


def test_exact_medians(spark):
    rng = random.Random(3)
    groups = {
        "even": [rng.randrange(10**6) / 8 for _ in range(400)],
        "odd": [rng.randrange(100) / 8 for _ in range(301)],
        "tied": [1.0, 2.0, 2.0, 9.0],
        "single": [5.0],
    }
    rows = [(key, value) for key, values in groups.items() for value in [*values, None]]
    medians_df = exact_medians(
        table(spark, "key string, value double", [*rows, ("empty", None)]),
        ["key"],
        "value",
    )
    assert dict(collect_sorted_rows(medians_df)) == {
        key: statistics.median(values) for key, values in groups.items()
    }


def test_group_totals_match_window_aggregate(skewed):
    expected_df = skewed.filter("key IS NOT NULL").withColumn(
        "top", F.max("serial").over(Window.partitionBy("key"))
    )
    assert_same_rows(
        with_group_totals(skewed, ["key"], top=F.max("serial")), expected_df
    )
