import heapq
import random
from itertools import product
from unittest.mock import patch

import numpy as np
import pytest

from curbwatch.operators import grid_paths
from curbwatch.plans.zones.safe_routes import compare_routes
from curbwatch.storage import RollingTable
from tests.builders import (
    lifecycle_table,
    point,
    points_table,
    square_zone,
    step,
    table,
    zones_table,
)
from tests.comparison import great_circle_m, collect_sorted_rows


def cell_centre(cell: tuple[int, int]) -> tuple[float, float]:
    return (cell[0] + 0.5) / 500, (cell[1] + 0.5) / 500


def dijkstra(ground: set, dangerous: set, origin: tuple) -> dict:
    costs = {}
    queue = [(int(origin in dangerous), 0.0, origin)]
    while queue:
        danger, length, cell = heapq.heappop(queue)
        if cell in ground and cell not in costs:
            costs[cell] = danger, length
            for further in product(*(range(index - 1, index + 2) for index in cell)):
                leg = great_circle_m(*cell_centre(cell), *cell_centre(further))
                heapq.heappush(
                    queue, (danger + (further in dangerous), length + leg, further)
                )
    return costs


def test_routes_across_tiles_equal_those_of_dijkstra(spark):
    draw = random.Random(1)
    area = list(product(range(20_000, 20_014), range(-7, 7)))
    ground = {cell for cell in area if draw.random() < 0.6}
    dangerous = set(product(range(20_004, 20_010), range(-3, 3)))
    trips = [(f"trip-{n:02}", *draw.choices(area, k=2)) for n in range(80)] + [
        ("trip-still", *[min(ground)] * 2)
    ]
    names = "origin_lat", "origin_lon", "destination_lat", "destination_lon"
    steps = [
        step(
            0, "REQUESTED", trip, **dict(zip(names, (*cell_centre(a), *cell_centre(b))))
        )
        for trip, a, b in trips
    ]
    routes = compare_routes(
        points_table(
            spark, [point(0, *cell_centre(cell)) for cell in ground] + [point(0, None)]
        ),
        lifecycle_table(spark, [*steps, *steps, step(0, "REQUESTED")]),
        zones_table(
            spark,
            [
                square_zone(zone_id, 20_004 / 500, -3 / 500, 6 / 500)
                for zone_id in (1, 2)
            ],
        ),
        tile_cells=8,
    )

    expected = []
    for trip, origin, destination in trips:
        shortest, safest = (
            dijkstra(ground, bad, origin).get(destination, (None, None))
            for bad in (set(), dangerous)
        )
        expected.append(
            (
                trip,
                *origin,
                *destination,
                pytest.approx(shortest[1]),
                safest[0],
                pytest.approx(safest[1]),
            )
        )
    found = collect_sorted_rows(routes)
    assert found == expected
    assert any(row[5] is None for row in found) and any(
        row[5] and row[7] > row[5] + 100 for row in found
    )


def route_all_pairs(
    spark, ground: set, dangerous: set, ends: set, tile_cells: int
) -> list[tuple]:
    cells = table(
        spark,
        "y long, x long, has_toll boolean",
        [(*cell, cell in dangerous) for cell in ground],
    )
    pairs = [
        (*origin, True, *destination) for origin, destination in product(ends, ends)
    ]
    wanted = table(
        spark, "origin_y long, origin_x long, pays_tolls boolean, y long, x long", pairs
    )
    return collect_sorted_rows(
        grid_paths.find_cheapest_routes(cells, wanted, 500, tile_cells).drop(
            "pays_tolls"
        )
    )


def test_origins_behind_one_bridge_share_its_search(spark):
    ground = {
        (y, x) for y, x in product(range(8), range(16)) if x not in (7, 8) or y == 3
    }
    sizes, replace = [], RollingTable.replace

    def replace_and_count(versions, rows):
        stored = replace(versions, rows)
        sizes.append(stored.count())
        return stored

    with patch.object(RollingTable, "replace", replace_and_count):
        assert (
            len(route_all_pairs(spark, ground, set(), ground, tile_cells=8))
            == len(ground) ** 2
        )
    assert max(sizes) == 4


@pytest.mark.parametrize("tile_cells", [32, 64])
def test_routes_from_crowded_tiles_equal_those_of_dijkstra(spark, tile_cells):
    draw = random.Random(2)
    area = list(product(range(20_480, 20_524), range(-44, 0)))
    ground = {cell for cell in area if draw.random() < 0.55}
    dangerous = {cell for cell in sorted(ground) if draw.random() < 0.2}
    ends = {*draw.sample(sorted(ground), 150), (0, 0)}
    with patch.multiple(grid_paths, _ROUTES_PER_TASK=5000):
        found = route_all_pairs(spark, ground, dangerous, ends, tile_cells)

    reached = {
        origin: dijkstra(ground, dangerous, origin) for origin in sorted(ends)[::10]
    }
    expected = [
        (*origin, *end, costs[end][0], pytest.approx(costs[end][1], rel=1e-9))
        for origin, costs in reached.items()
        for end in sorted(ends & costs.keys())
    ]
    assert [row for row in found if row[:2] in reached] == expected


def test_halving_a_tile_finds_the_same_costs_as_a_search_from_each_cell():
    draw = np.random.default_rng(3)
    cells = np.argwhere(draw.random((20, 30)) < 0.5) + (20_000, -9)
    tolls = (draw.random(len(cells)) < 0.2).astype(float)
    numbers = np.arange(len(cells))
    tile = grid_paths._LocalGrid(cells, tolls, 500)
    with patch.multiple(grid_paths, _COSTS_AT_ONCE=1):
        halved = tile.between(
            numbers.repeat(len(cells)), np.tile(numbers, len(cells)), True
        )
    direct = (tile.around(numbers, True) + tolls[:, None]).ravel()
    exists = np.isfinite(direct)
    assert np.array_equal(halved.real, direct.real) and not exists.all()
    assert np.allclose(halved.imag[exists], direct.imag[exists], rtol=1e-12)
