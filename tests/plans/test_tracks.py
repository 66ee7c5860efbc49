import math
from collections import defaultdict
from itertools import pairwise

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from curbwatch.plans.tracks.resampling import resample_tracks
from curbwatch.plans.tracks.simplification import douglas_peucker, simplify_tracks
from curbwatch.plans.tracks.stops import find_stops
from curbwatch.plans.zones.crossings import find_crossings
from curbwatch.plans.zones.near_misses import find_near_misses
from curbwatch.plans.zones.visits import find_visits
from curbwatch.sources.tables import read_table
from curbwatch.sql import prepend_shared_ctes
from tests.builders import at, point, points_table, square_zone, zones_table
from tests.comparison import collect_sorted_rows, run_sql

TOLERANCE = 0.0003


def distance_to_segment(coord, start, end) -> float:
    dx, dy = end[0] - start[0], end[1] - start[1]
    fraction = (
        ((coord[0] - start[0]) * dx + (coord[1] - start[1]) * dy) / (dx**2 + dy**2)
        if dx or dy
        else 0
    )
    fraction = min(1, max(0, fraction))
    return math.dist(coord, (start[0] + fraction * dx, start[1] + fraction * dy))


def count_douglas_peucker_points(line, tolerance) -> int:
    """Return the number of points retained by the recursive Douglas-Peucker algorithm."""
    distances = [distance_to_segment(coord, line[0], line[-1]) for coord in line]
    if max(distances) <= tolerance:
        return min(len(line), 2)
    split = distances.index(max(distances))
    return (
        count_douglas_peucker_points(line[: split + 1], tolerance)
        + count_douglas_peucker_points(line[split:], tolerance)
        - 1
    )


def assert_within_tolerance(line, retained_indices, tolerance):
    assert (retained_indices[0], retained_indices[-1]) == (0, len(line) - 1)
    for start, end in pairwise(retained_indices):
        assert start < end
        assert all(
            distance_to_segment(coord, line[start], line[end]) <= tolerance
            for coord in line[start:end]
        )


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.lists(
            st.tuples(st.integers(0, 9), st.integers(0, 9)), min_size=1, max_size=30
        ),
        min_size=1,
    )
)
def test_batched_simplification_keeps_each_line_within_tolerance(lines):
    bounds = np.cumsum([0, *map(len, lines)])
    keep_mask = douglas_peucker(
        np.array([complex(*coord) for line in lines for coord in line]), bounds, 1.51
    )
    for line, (start, end) in zip(lines, pairwise(bounds)):
        assert_within_tolerance(line, np.flatnonzero(keep_mask[start:end]), 1.51)


def test_sectioned_simplification_stays_within_tolerance_with_few_extra_points(
    spark, medium_data
):
    query = prepend_shared_ctes(
        "-- uses: track_points\nSELECT trip_id, point_no, event_time, lat, lon FROM track_points"
    )
    all_rows = collect_sorted_rows(run_sql(query, medium_data))
    simplified_rows = collect_sorted_rows(
        simplify_tracks(
            read_table(spark, medium_data, "geo_history"), TOLERANCE, section_legs=32
        )
    )
    assert set(simplified_rows) <= set(all_rows)
    lines = defaultdict(list)
    retained_indices = defaultdict(list)
    for trip, _, _, lat, lon in all_rows:
        lines[trip].append((lat, lon))
    for trip, point_no, *_ in simplified_rows:
        retained_indices[trip].append(point_no - 1)
    for trip, line in lines.items():
        assert_within_tolerance(line, retained_indices[trip], TOLERANCE)
    assert len(simplified_rows) <= 1.1 * sum(
        count_douglas_peucker_points(line, TOLERANCE) for line in lines.values()
    )


@pytest.mark.parametrize("section_legs", [2048, 3333])
def test_simplification_reduces_stationary_track_to_endpoints_and_preserves_gradual_curve(
    spark, section_legs
):
    stationary_points = [
        point(n, 10 + 1e-5 * (n % 7), trip_id="stuck") for n in range(10_000)
    ]
    curve = [(10 + 1e-6 * n, 20 + 2e-11 * n * n) for n in range(10_000)]
    points_df = points_table(
        spark,
        stationary_points
        + [point(n, *coord, trip_id="curve") for n, coord in enumerate(curve)],
    )
    simplified_rows = collect_sorted_rows(
        simplify_tracks(points_df, TOLERANCE, section_legs).select(
            "trip_id", "point_no"
        )
    )
    assert simplified_rows[-2:] == [("stuck", 1), ("stuck", 10_000)]
    assert_within_tolerance(
        curve, [point_no - 1 for _, point_no in simplified_rows[:-2]], TOLERANCE
    )


def test_resampling_interpolates_across_antimeridian_and_skips_long_gaps(spark):
    points = [
        point(0, 1, 179),
        point(0, 5, 179),
        point(120, 5, -177),
        point(241, 6, -177),
        point(270, 7, -177),
    ]
    assert collect_sorted_rows(
        resample_tracks(points_table(spark, points)).drop("trip_id")
    ) == [
        (at(0), 1, 179, False),
        (at(30), 2, -180, True),
        (at(60), 3, -179, True),
        (at(90), 4, -178, True),
        (at(120), 5, -177, False),
        (at(270), 7, -177, False),
    ]


def test_stops_and_visits_span_multiple_chunks_of_hot_key_trip(
    spark, small_groups_are_hot
):
    lats = [9.0] + [10.0] * 400 + [9.0, 10.0]
    points_df = points_table(
        spark, [point(10 * index, lat) for index, lat in enumerate(lats)]
    )
    assert collect_sorted_rows(find_stops(points_df)) == [
        ("trip", at(10), at(4000), 3990, 400, 10, 20)
    ]
    assert collect_sorted_rows(
        find_visits(points_df, zones_table(spark, [square_zone(1, 9.99, 19.99, 0.02)]))
    ) == [
        ("trip", 1, 1, at(10), at(4000), at(4010), 3990, 400),
        ("trip", 1, 2, at(4020), at(4020), None, 0, 1),
    ]


def test_near_misses_are_detected_across_antimeridian(spark):
    zones_df = zones_table(spark, [square_zone(1, 59.875, 179.75, 0.25)])
    trip_lons = [
        ("across", -179.998),
        ("too-far", -179.996),
        ("on-edge", 179.75),
        ("entered", 179.749),
        ("entered", 179.9),
    ]
    points_df = points_table(
        spark, [point(0, 60, lon, trip_id=trip) for trip, lon in trip_lons]
    )
    assert collect_sorted_rows(find_near_misses(points_df, zones_df)) == [
        ("across", 1, pytest.approx(111.195)),
        ("on-edge", 1, 0),
    ]


def test_crossing_requires_leg_to_fully_traverse_zone(spark):
    unit = 1 / 256
    legs = {
        "through": [(1, -1), (2, 5)],
        "ends-inside": [(1, -1), (2, 3)],
        "along-an-edge": [(0, -1), (0, 5)],
        "over-a-corner": [(-1, 1), (1, -1)],
        "up-to-an-edge": [(1, -1), (1, 0)],
        "too-long": [(1, -9), (2, 9)],
    }
    points = [
        point(60 * index, 10 + y * unit, 20 + x * unit, trip_id=trip)
        for trip, endpoints in legs.items()
        for index, (y, x) in enumerate(endpoints)
    ]
    crossings_df = find_crossings(
        points_table(spark, points),
        zones_table(spark, [square_zone(1, 10, 20, 4 * unit)]),
    )
    assert collect_sorted_rows(crossings_df) == [("through", 1, 1, at(0), at(60))]
