import random
from datetime import timedelta

import pytest

from curbwatch.operators.spacing import MAX_SEQUENTIAL_INSTANTS, throttle_timelines
from tests.builders import TICK, at, table
from tests.comparison import collect_sorted_rows


def throttle_sequentially(rows: list[tuple], min_interval_s: float) -> list[tuple]:
    throttled_rows = []
    for key, time, weight in sorted(rows):
        if (
            throttled_rows
            and throttled_rows[-1][0] == key
            and time - throttled_rows[-1][1] < min_interval_s
        ):
            throttled_rows[-1][2] += weight
        else:
            throttled_rows.append([key, time, weight])
    return [(key, at(time), weight) for key, time, weight in throttled_rows]


@pytest.mark.parametrize("max_walked", [MAX_SEQUENTIAL_INSTANTS, 20])
def test_throttling_matches_sequential_reference_for_short_and_long_timelines(
    spark, small_groups_are_hot, max_walked
):
    rng = random.Random(3)
    timelines = {
        "flood": rng.sample(range(-100, 300), 250),
        "bursts": [*range(30), *range(1000, 1030)],
        "on-the-limit": [0, 60 - TICK, 60, 119, 120],
        "single": [5],
    }
    rows = [
        (key, time, rng.randrange(1, 4))
        for key, times in timelines.items()
        for time in times
    ]
    events_df = table(
        spark,
        "key string, at timestamp, weight long",
        [(key, at(time), weight) for key, time, weight in rows],
    )
    assert collect_sorted_rows(
        throttle_timelines(events_df, ["key"], timedelta(seconds=60), max_walked)
    ) == throttle_sequentially(rows, 60)
