"""Tests that compare approximate jobs against exact results."""

import math
from collections import Counter, defaultdict
from datetime import date

import pytest

from curbwatch.plans.archives.active_users import (
    active_users_approx,
    estimate_active_users,
)
from curbwatch.plans.topics.hot_keys import find_hot_keys, hot_keys_approx
from curbwatch.plans.topics.ingest_lag import ingest_lag_percentiles
from curbwatch.plans.tracks.similar_routes import similar_route_search
from curbwatch.sql import prepend_shared_ctes
from tests.comparison import collect_sorted_rows, run_sql


def test_active_users_on_sample_data(spark, large_data):
    query = """
        SELECT day, span, count(*), count(DISTINCT user_id), count(DISTINCT driver_id), count(DISTINCT trip_id)
        FROM (SELECT DISTINCT kafka_ts::DATE AS day, unnest([1, 7]) AS span FROM geo_history)
        JOIN geo_history ON kafka_ts::DATE > day - span AND kafka_ts::DATE <= day
        GROUP BY ALL
    """
    exact = collect_sorted_rows(run_sql(query, large_data))
    expected = [
        (*row[:3], *(pytest.approx(count, rel=0.05, abs=2) for count in row[3:]))
        for row in exact
    ]
    assert collect_sorted_rows(active_users_approx(spark, large_data)) == expected


def test_active_users_with_high_cardinality_empty_and_null_ids(spark):
    points_df = spark.range(200_000).selectExpr(
        "timestamp'2025-03-03 23:00:00Z' AS kafka_ts",
        "string(id) AS user_id",
        "'' AS driver_id",
        "string(NULL) AS trip_id",
    )
    expected = (date(2025, 3, 3), 1, 200_000, pytest.approx(200_000, rel=0.05), 1, 0)
    assert collect_sorted_rows(estimate_active_users(points_df, [1])) == [expected]


def test_hot_keys_on_sample_data(spark, large_data):
    query = """
        SELECT msg_timestamp::DATE AS day, decode(msg_key, 'replace'), count(*), sum(count(*)) OVER (PARTITION BY day)
        FROM geo_messages GROUP BY 1, 2
    """
    exact = {
        (day, key): (n, int(total))
        for day, key, n, total in collect_sorted_rows(run_sql(query, large_data))
    }
    estimates = {
        (day, key): (n, total)
        for day, key, n, total in collect_sorted_rows(
            hot_keys_approx(spark, large_data)
        )
    }
    assert {
        day_key
        for day_key, (n, total) in exact.items()
        if day_key[1] is not None and n >= 0.01 * total
    } <= set(estimates)
    for day_key, (estimate, total) in estimates.items():
        assert exact[day_key] == (pytest.approx(estimate, abs=0.005 * total), total)
        assert exact[day_key][0] >= 0.005 * total


def test_hot_keys_when_cardinality_exceeds_sketch_capacity(spark):
    key_expr = """
        CASE WHEN id % 1000 < 10 THEN x'61ff' WHEN id % 1000 < 14 THEN binary('warm') WHEN id % 1000 < 100 THEN NULL
        ELSE binary(string(id)) END AS msg_key
    """
    messages_df = spark.range(200_000).selectExpr(
        "timestamp'2025-03-03 00:00:00Z' AS msg_timestamp", key_expr
    )
    assert collect_sorted_rows(find_hot_keys(messages_df)) == [
        (date(2025, 3, 3), "a�", pytest.approx(2000, abs=1000), 200_000)
    ]


def test_lag_percentile_rank_error_is_within_half_a_percent(spark, medium_data):
    query = """-- uses: decoded_messages
        SELECT feed, date_trunc('hour', msg_timestamp),
            list_sort(list((epoch_us(msg_timestamp) - epoch_us(event_time)) / 1e6))
        FROM decoded_messages WHERE event_time IS NOT NULL GROUP BY ALL
    """
    exact = collect_sorted_rows(run_sql(prepend_shared_ctes(query), medium_data))
    for row, (feed, hour, lags) in zip(
        collect_sorted_rows(ingest_lag_percentiles(spark, medium_data)),
        exact,
        strict=True,
    ):
        assert row[:5] == (
            feed,
            hour,
            len(lags),
            sum(lag > 10 for lag in lags),
            lags[-1],
        )
        for quantile, value in zip((0.5, 0.95, 0.99), row[5:]):
            min_rank = max(math.floor((quantile - 0.005) * len(lags)), 1)
            max_rank = min(math.ceil((quantile + 0.005) * len(lags)) + 1, len(lags))
            assert lags[min_rank - 1] <= value <= lags[max_rank - 1]


def test_similar_routes_are_within_tolerance_of_brute_force(spark, large_data):
    query = """-- uses: geo_rows
        SELECT trip_id, list(DISTINCT floor(lat * 200)::INT || '/' || floor(lon * 200)::INT) AS cells
        FROM geo_rows WHERE trip_id IS NOT NULL AND located GROUP BY trip_id HAVING len(cells) >= 5
    """
    routes = {
        trip: set(cells)
        for trip, cells in collect_sorted_rows(
            run_sql(prepend_shared_ctes(query), large_data)
        )
    }
    trips_by_cell = defaultdict(list)
    for trip, cells in routes.items():
        for cell in cells:
            trips_by_cell[cell].append(trip)

    similarity_by_trip = {}
    for trip, cells, other_trip, similarity in collect_sorted_rows(
        similar_route_search(spark, large_data)
    ):
        assert (
            trip != other_trip
            and trip not in similarity_by_trip
            and cells == len(routes[trip])
        )
        assert (
            similarity
            == len(routes[trip] & routes[other_trip])
            / len(routes[trip] | routes[other_trip])
            >= 0.5
        )
        similarity_by_trip[trip] = similarity

    is_close_to_best = []
    for trip, cells in routes.items():
        overlap_counts = Counter(
            other_trip
            for cell in cells
            for other_trip in trips_by_cell[cell]
            if other_trip != trip
        )
        best_similarity = max(
            (
                n / (len(cells) + len(routes[other_trip]) - n)
                for other_trip, n in overlap_counts.items()
            ),
            default=0,
        )
        if best_similarity >= 0.7:
            is_close_to_best.append(
                similarity_by_trip.get(trip, 0) >= best_similarity - 0.1
            )
    assert sum(is_close_to_best) >= 0.98 * len(is_close_to_best) > 0
