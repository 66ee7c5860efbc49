import math
import random
from fractions import Fraction

import pytest

from curbwatch.functions.polygons import is_usable_ring
from curbwatch.operators.geofence import BROADCAST_LIMIT_BYTES, ZoneIndex
from tests.builders import square_zone, table, zone, zones_table
from tests.comparison import get_physical_plan, collect_sorted_rows

GRID_STEP_DEG = 1 / 512
POLYGONS = {
    1: [(0, 0), (0, 16), (16, 16), (4, 8), (16, 0)],
    2: [(0, 0), (16, 16), (0, 16), (16, 0)],
    3: [(8, 0), (0, 8), (8, 16), (16, 8), (8, 0)],
    4: [(2, 2), (14, 2), (14, 14), (14, 14), (2, 14)],
    5: [(-20_000, -80_000), (30_000, 8), (-20_000, 80_000)],
}


def is_inside(y, x, vertices) -> bool:
    """Return whether a point is strictly inside a polygon, using the even-odd rule with exact arithmetic."""
    inside = False
    for (y1, x1), (y2, x2) in zip(vertices, [*vertices[1:], vertices[0]]):
        is_collinear = (x2 - x1) * (y - y1) == (y2 - y1) * (x - x1)
        if (
            is_collinear
            and min(y1, y2) <= y <= max(y1, y2)
            and min(x1, x2) <= x <= max(x1, x2)
        ):
            return False
        if (y1 > y) != (y2 > y) and x < x1 + Fraction(y - y1) * Fraction(
            x2 - x1
        ) / Fraction(y2 - y1):
            inside = not inside
    return inside


def grid_to_lat_lon(y, x):
    """Convert a grid point to (lat, lon). Points straddle the equator; many lie exactly on edges, vertices and cell borders."""
    return (y - 8) * GRID_STEP_DEG, 1 + (x - 8) * GRID_STEP_DEG


@pytest.mark.parametrize(
    ("limit", "join"),
    [(BROADCAST_LIMIT_BYTES, "BroadcastHashJoin"), (0, "SortMergeJoin")],
)
def test_matches_concave_self_intersecting_and_large_zones_with_and_without_broadcast(
    spark, limit, join
):
    zones_df = zones_table(
        spark,
        [
            zone(zone_id, [grid_to_lat_lon(*vertex) for vertex in polygon])
            for zone_id, polygon in POLYGONS.items()
        ],
    )
    grid = [(y, x) for y in range(-1, 18) for x in range(-1, 18)]
    positions_df = table(
        spark,
        "y int, x int, lat double, lon double",
        [(*point, *grid_to_lat_lon(*point)) for point in grid],
    )
    matches_df = ZoneIndex(zones_df, broadcast_limit=limit).containing(positions_df)
    expected = [
        (*point, zone_id)
        for point in grid
        for zone_id, polygon in POLYGONS.items()
        if is_inside(*point, polygon)
    ]
    assert join in get_physical_plan(matches_df)
    assert collect_sorted_rows(matches_df.select("y", "x", "zone_id")) == expected


def test_matches_irregular_polygon_with_many_vertices(spark):
    rng = random.Random(4)
    polar_coords = [
        (rng.uniform(0.01, 0.03), 2 * math.pi * index / 300) for index in range(300)
    ]
    vertices = [
        (60 + radius * math.sin(angle), -179.9 + radius * math.cos(angle))
        for radius, angle in polar_coords
    ]
    points = [
        (60 + rng.uniform(-0.03, 0.03), -179.9 + rng.uniform(-0.03, 0.03))
        for _ in range(500)
    ]
    matches_df = ZoneIndex(zones_table(spark, [zone(1, vertices)])).containing(
        table(spark, "lat double, lon double", points)
    )
    assert collect_sorted_rows(matches_df.select("lat", "lon")) == sorted(
        point for point in points if is_inside(*point, vertices)
    )


def test_invalid_zones_and_positions_match_nothing(spark):
    invalid_zones = [
        zone(2, None),
        zone(3, []),
        zone(4, [(0.1, 0.1), (0.9, 0.9), (0.1, 0.1)]),
        zone(5, [(0.1, 0.1), (0.1, 0.9), (math.nan, 0.5)]),
        zone(6, [(0.1, 0.1), (0.1, 0.9), (0.9, 0.5), (None, 0.2)]),
        zone(7, [(0.0, 0.0), (0.1, 0.9), (0.9, 0.5)]),
    ]
    zones_df = zones_table(spark, [square_zone(1, -1, -1, 2), *invalid_zones])
    assert collect_sorted_rows(
        zones_df.filter(~is_usable_ring("ring")).select("zone_id")
    ) == [(zone_id,) for zone_id in range(2, 8)]
    positions_df = table(
        spark,
        "lat double, lon double",
        [(0.4, 0.5), (0.0, 0.0), (math.nan, 0.5), (None, 0.5)],
    )
    assert collect_sorted_rows(ZoneIndex(zones_df).containing(positions_df)) == [
        (0.4, 0.5, 1, "flooding")
    ]
    assert ZoneIndex(zones_df.limit(0)).containing(positions_df).isEmpty()
