"""Least-cost routing over a map of adjacent grid cells, for many origins at once.

Routes are compared by toll count, then by length. The map is partitioned into square tiles, and a route can leave its
origin tile only through a gate: a boundary cell adjacent to another tile. Searches therefore start from a tile's hubs,
which are its gates or its origins, whichever are fewer. This bounds the number of searches regardless of trip volume,
and a route's cost is the minimum over hubs of the origin-to-hub cost plus the hub-to-destination cost. Routes within a
single tile are found the same way, using the separator lines of a recursive bisection as hubs.

Each iteration independently solves every tile that a search has newly reached, then advances the frontier to the cells
just outside the tile. Only the costs at these boundary crossings are stored, so the number of iterations scales with
the number of tiles on a route, and no task holds more than two tiles.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.group_ops import PandasCogroupedOps

from curbwatch.functions.geo import EARTH_RADIUS_M
from curbwatch.operators.skew import join_group_stats
from curbwatch.session import get_shuffle_parallelism
from curbwatch.storage import RollingTable, materialize

SEARCH_KEYS = ["origin_y", "origin_x", "pays_tolls"]

_ROUTE_KEYS = [*SEARCH_KEYS, "y", "x"]
_ROUTE_COST_SCHEMA = "origin_y long, origin_x long, pays_tolls boolean, y long, x long, tolls long, length_m double"
_TILE_KEYS = ["tile_y", "tile_x"]
_ORIGIN_TILE_KEYS = ["origin_tile_y", "origin_tile_x", "pays_tolls"]
_TILE_PAIR_KEYS = [*_ORIGIN_TILE_KEYS, *_TILE_KEYS]
# Number of tasks that the searches of a hot tile are distributed across.
_NUM_BUCKETS = 8
_ROUTES_PER_TASK = 200_000
_COSTS_AT_ONCE = 1_000_000
_NEIGHBOUR_OFFSETS = np.array(
    [(north, east) for north in (-1, 0, 1) for east in (-1, 0, 1) if north or east]
)


def find_cheapest_routes(
    cells: DataFrame, requests: DataFrame, cells_per_degree: int, tile_cells: int = 256
) -> DataFrame:
    """Return the cost of each requested route that exists, minimizing `tolls` first and then `length_m`.

    `cells` has the columns `y`, `x` and `has_toll`. `requests` has the `SEARCH_KEYS` columns and the destination's `y`
    and `x`. Routes run between cell centres. If `pays_tolls` is true, tolls at both endpoints also count.
    """
    cells = cells.select("y", "x", "has_toll")
    requests = materialize(requests.select(*_ROUTE_KEYS).distinct(), "wanted-routes")
    crossings = _compute_crossing_costs(
        cells, _find_hubs(cells, requests, tile_cells), cells_per_degree, tile_cells
    )
    tile_cols = [*_tile_columns(tile_cells, "origin_"), *_tile_columns(tile_cells)]
    requests = requests.select("*", *tile_cols)
    crossings = crossings.select("*", *tile_cols)

    connected_pairs = crossings.select(
        *_TILE_PAIR_KEYS, F.lit(True).alias("is_linked")
    ).distinct()
    tile_pairs = (
        requests.groupBy(*_TILE_PAIR_KEYS)
        .count()
        .join(connected_pairs, _TILE_PAIR_KEYS, "left")
    )
    tile_pairs = tile_pairs.where(
        "is_linked OR (origin_tile_y = tile_y AND origin_tile_x = tile_x)"
    ).drop("is_linked")
    tile_pairs = materialize(tile_pairs, "tile-pairs")
    num_buckets = F.ceil(F.col("count") / _ROUTES_PER_TASK)
    tasks = tile_pairs.select(
        *_TILE_PAIR_KEYS, F.explode(F.sequence(F.lit(0), num_buckets - 1)).alias("lot")
    )
    routes = join_group_stats(
        requests, tile_pairs, _TILE_PAIR_KEYS, "count"
    ).withColumn("lot", F.pmod(F.hash(*_ROUTE_KEYS), num_buckets))
    entries_and_routes = crossings.join(tasks, _TILE_PAIR_KEYS).unionByName(
        routes.drop("count"), allowMissingColumns=True
    )
    endpoint_tiles = F.array_distinct(
        F.array(F.array(*_ORIGIN_TILE_KEYS[:2]), F.array(*_TILE_KEYS))
    )
    map_cells = cells.withColumn("tile", F.array(*_tile_columns(tile_cells)))
    map_cells = (
        tasks.withColumn("tile", F.explode(endpoint_tiles))
        .join(map_cells, "tile")
        .drop("tile")
    )

    def compute_route_costs(
        key: tuple, places: pd.DataFrame, map_cells: pd.DataFrame
    ) -> pd.DataFrame:
        if map_cells.empty:
            return pd.DataFrame()
        map_cells = map_cells.sort_values(["y", "x"])
        positions = map_cells[["y", "x"]].to_numpy()
        tolls = map_cells["has_toll"].to_numpy(float)
        tile_masks = (
            (positions // tile_cells == tile).all(axis=1)
            for tile in (key[:2], key[3:5])
        )
        start, end = (
            _LocalGrid(positions[mask], tolls[mask], cells_per_degree)
            for mask in tile_masks
        )
        routes = places[places.length_m.isna()]
        entries = places[places.length_m.notna()]
        origins = start.number(routes[SEARCH_KEYS[:2]].to_numpy())
        destinations = end.number(routes[["y", "x"]].to_numpy())
        on_map = (origins >= 0) & (destinations >= 0)
        costs = _compute_costs_via_hubs(
            start, end, entries, origins[on_map], destinations[on_map], key[2]
        )
        if key[:2] == key[3:5]:
            costs = np.minimum(
                costs, start.between(origins[on_map], destinations[on_map], key[2])
            )
        return _with_costs(routes.loc[on_map, _ROUTE_KEYS], costs)

    return _cogroup_by_keys(
        entries_and_routes, map_cells, [*_TILE_PAIR_KEYS, "lot"]
    ).applyInPandas(compute_route_costs, _ROUTE_COST_SCHEMA)


def _tile_columns(tile_size: int, end: str = "") -> list[Column]:
    return [
        F.floor(F.col(end + axis) / tile_size).alias(f"{end}tile_{axis}")
        for axis in "yx"
    ]


def _cogroup_by_keys(
    places: DataFrame, map_cells: DataFrame, keys: list[str]
) -> PandasCogroupedOps:
    """Cogroup on `keys` with a fixed partition count, so AQE cannot coalesce small but compute-heavy partitions."""
    num_partitions = get_shuffle_parallelism(places.sparkSession)
    places, map_cells = (
        df.toDF(*df.columns).repartition(num_partitions, *keys).groupBy(*keys)
        for df in (places, map_cells)
    )
    return places.cogroup(map_cells)


def _replicate_to_adjacent_tiles(cells: DataFrame, tile_size: int) -> DataFrame:
    """Emit each cell once for its own tile and once for every other tile that it borders."""
    for axis in "yx":
        tile_range = f"sequence(floor(({axis} - 1) / {tile_size}), floor(({axis} + 1) / {tile_size}))"
        cells = cells.withColumn(f"tile_{axis}", F.explode(F.expr(tile_range)))
    return cells


def _find_hubs(cells: DataFrame, requests: DataFrame, tile_size: int) -> DataFrame:
    """Return the hubs to search from, as `SEARCH_KEYS` columns. Every route passes one before leaving its tile."""
    boundary_cells = cells.where(
        f"pmod(y + 1, {tile_size}) < 2 OR pmod(x + 1, {tile_size}) < 2"
    ).select("y", "x")
    edges = boundary_cells.toDF("origin_y", "origin_x")
    for axis in "yx":
        edges = edges.withColumn(
            axis, F.expr(f"explode(sequence(origin_{axis} - 1, origin_{axis} + 1))")
        )
    edges = edges.select(
        "*", *_tile_columns(tile_size, "origin_"), *_tile_columns(tile_size)
    )
    exit_edges = edges.where("origin_tile_y != tile_y OR origin_tile_x != tile_x").join(
        boundary_cells, ["y", "x"], "left_semi"
    )
    gates = exit_edges.selectExpr(
        *SEARCH_KEYS[:2], "explode(array(true, false)) AS pays_tolls", "true AS is_gate"
    )
    candidates = (
        gates.union(requests.select(*SEARCH_KEYS, F.lit(False)))
        .distinct()
        .select("*", *_tile_columns(tile_size, "origin_"))
    )
    candidates = materialize(candidates, "route-hubs")
    hub_types = candidates.groupBy(*_ORIGIN_TILE_KEYS).agg(
        F.expr("count_if(is_gate) < count_if(NOT is_gate) AS is_gate")
    )
    return candidates.join(hub_types, hub_types.columns, "left_semi").select(
        *SEARCH_KEYS
    )


def _compute_crossing_costs(
    cells: DataFrame, searches: DataFrame, cells_per_degree: int, tile_size: int
) -> DataFrame:
    """Compute each search's `tolls` and `length_m` at its origin and at every reachable tile entry cell."""
    task_keys = [*_TILE_KEYS, "lot"]
    tiled_cells = materialize(
        _replicate_to_adjacent_tiles(cells, tile_size), "map-tiles"
    )
    tiled_cells = tiled_cells.withColumn(
        "lot", F.explode(F.lit(list(range(_NUM_BUCKETS))))
    )

    def compute_exit_costs(
        key: tuple, entries: pd.DataFrame, map_cells: pd.DataFrame
    ) -> pd.DataFrame:
        map_cells = map_cells.sort_values(["y", "x"])
        positions = map_cells[["y", "x"]].to_numpy()
        exit_indices = np.flatnonzero((positions // tile_size != key[:2]).any(axis=1))
        tile = _LocalGrid(
            positions,
            map_cells["has_toll"].to_numpy(float),
            cells_per_degree,
            dead_ends=exit_indices,
        )
        exits = map_cells[["y", "x"]].iloc[exit_indices]
        results = tile.resume(entries, _COSTS_AT_ONCE // tile.size + 1)
        return pd.concat(
            _with_costs(batch.merge(exits, "cross"), costs[:, exit_indices].ravel())
            for batch, costs in results
        )

    origins = searches.selectExpr(*SEARCH_KEYS, "origin_y AS y", "origin_x AS x").join(
        cells, ["y", "x"]
    )
    initial_cost = (
        "struct(bigint(pays_tolls AND has_toll) AS tolls, 0D AS length_m) AS cost"
    )
    checkpoint = RollingTable("route-costs")
    best_costs = checkpoint.replace(
        origins.selectExpr(*_ROUTE_KEYS, initial_cost, "true AS is_fresh")
    )
    while not best_costs.where("is_fresh").isEmpty():
        entries = best_costs.where("is_fresh").select(
            *_ROUTE_KEYS, *_tile_columns(tile_size), "cost.*"
        )
        entries = entries.withColumn(
            "lot", F.pmod(F.hash(*SEARCH_KEYS), F.lit(_NUM_BUCKETS))
        )
        map_cells = tiled_cells.join(
            entries.select(*task_keys).distinct(), task_keys, "left_semi"
        )
        exit_costs = _cogroup_by_keys(entries, map_cells, task_keys).applyInPandas(
            compute_exit_costs, _ROUTE_COST_SCHEMA
        )
        # Ties resolve to the existing route, so a search continues only where the cost strictly improved.
        candidates = exit_costs.selectExpr(
            *_ROUTE_KEYS, "struct(tolls, length_m) AS cost", "true AS is_fresh"
        )
        candidates = candidates.union(
            best_costs.withColumn("is_fresh", F.lit(False))
        ).groupBy(*_ROUTE_KEYS)
        updated_costs = candidates.agg(
            F.min(F.struct("cost", "is_fresh")).alias("best")
        )
        best_costs = checkpoint.replace(updated_costs.select(*_ROUTE_KEYS, "best.*"))
    return best_costs.select(*_ROUTE_KEYS, "cost.*")


class _LocalGrid:
    """In-memory graph of nearby map cells, addressed by index.

    Costs are complex numbers (real part: tolls, imaginary part: length), which NumPy compares lexicographically.
    """

    def __init__(
        self,
        cells: np.ndarray,
        tolls: np.ndarray,
        cells_per_degree: int,
        dead_ends: np.ndarray | None = None,
    ):
        self.size = len(cells)
        self._cells = cells
        self._tolls = tolls
        self._cells_per_degree = cells_per_degree
        self._corner = cells.min(axis=0) - 1
        self._numbers = np.full(cells.max(axis=0) + 2 - self._corner, -1)
        self._numbers[*(cells - self._corner).T] = np.arange(self.size)
        indices = np.arange(self.size)
        neighbours = self.number(cells + _NEIGHBOUR_OFFSETS[:, None])
        if dead_ends is not None:
            neighbours[:, dead_ends] = -1
        # Replace missing neighbours with self-loops, which never lower a cost.
        neighbours = np.where(neighbours < 0, indices, neighbours)
        self._jumps = neighbours - indices

        lat, lon = np.radians((cells + 0.5) / cells_per_degree).T
        dlat = lat[neighbours] - lat
        dlon = lon[neighbours] - lon
        haversine = (
            np.sin(dlat / 2) ** 2
            + np.cos(lat) * np.cos(lat)[neighbours] * np.sin(dlon / 2) ** 2
        )
        lengths = 2j * EARTH_RADIUS_M * np.arcsin(np.sqrt(haversine.clip(0, 1)))
        self._prices = {False: lengths, True: lengths + tolls[neighbours]}

    def number(self, cells: np.ndarray) -> np.ndarray:
        """Return the index of each cell, or -1 if it is not in this grid."""
        offsets = (cells - self._corner).clip(0, np.array(self._numbers.shape) - 1)
        return self._numbers[offsets[..., 0], offsets[..., 1]]

    def resume(
        self, entries: pd.DataFrame, batch_size: int
    ) -> Iterator[tuple[pd.DataFrame, np.ndarray]]:
        """Resume searches from their entry costs, yielding each batch of searches with its costs at every cell."""
        for (pays_tolls, _), batch in entries.groupby(
            ["pays_tolls", entries.groupby(SEARCH_KEYS[:2]).ngroup() // batch_size]
        ):
            search_ids = batch.groupby(SEARCH_KEYS).ngroup()
            searches = batch.groupby(search_ids)[SEARCH_KEYS].first()
            frontier = search_ids.to_numpy() * self.size + self.number(
                batch[["y", "x"]].to_numpy()
            )
            entry_costs = batch.tolls.to_numpy(float) + 1j * batch.length_m.to_numpy()
            yield searches, self._spread(
                frontier, entry_costs, len(searches), pays_tolls
            )

    def around(self, hubs: np.ndarray, pays_tolls: bool) -> np.ndarray:
        """Return the costs from each hub to every cell, excluding the hub's toll. The reverse routes cost the same."""
        return self._spread(
            np.arange(len(hubs)) * self.size + hubs, 0, len(hubs), pays_tolls
        )

    def between(
        self, origins: np.ndarray, destinations: np.ndarray, pays_tolls: bool
    ) -> np.ndarray:
        """Compute route costs within this grid by recursive bisection.

        Each route either touches the separator line or stays on one side of it.
        """
        split_coords = self._cells[:, np.argmax(self._numbers.shape)]
        sides = np.sign(split_coords - (split_coords.min() + split_coords.max()) // 2)
        separator = np.flatnonzero(sides == 0)
        unique_origins = np.unique(origins)
        batch_size = _COSTS_AT_ONCE // self.size + 1
        has_few_origins = len(unique_origins) <= max(len(separator), batch_size)
        hubs = unique_origins if has_few_origins else separator

        best_costs = np.full(len(origins), complex(np.inf))
        for offset in range(0, len(hubs), batch_size):
            hub_batch = hubs[offset : offset + batch_size]
            for toll, costs in zip(
                pays_tolls * self._tolls[hub_batch], self.around(hub_batch, pays_tolls)
            ):
                np.minimum(
                    best_costs,
                    costs[origins] + costs[destinations] + toll,
                    out=best_costs,
                )
        for cell_mask in () if has_few_origins else (sides < 0, sides > 0):
            if (route_mask := cell_mask[origins] & cell_mask[destinations]).any():
                subgrid = _LocalGrid(
                    self._cells[cell_mask],
                    self._tolls[cell_mask],
                    self._cells_per_degree,
                )
                endpoints = (
                    subgrid.number(self._cells[indices[route_mask]])
                    for indices in (origins, destinations)
                )
                best_costs[route_mask] = np.minimum(
                    best_costs[route_mask], subgrid.between(*endpoints, pays_tolls)
                )
        return best_costs

    def _spread(
        self,
        frontier: np.ndarray,
        initial_costs: np.ndarray | int,
        num_searches: int,
        pays_tolls: bool,
    ) -> np.ndarray:
        """Relax edges until convergence and return a cost matrix with one row per search.

        `frontier` holds flat indices into that matrix.
        """
        costs = np.full(num_searches * self.size, complex(np.inf))
        is_queued = np.zeros(num_searches * self.size, bool)
        costs[frontier] = initial_costs
        while len(frontier):
            cell_indices = frontier % self.size
            frontier_costs = costs[frontier]
            next_frontier = []
            is_queued[frontier] = False
            # Edges in the same direction never share a target, so their cost updates cannot conflict.
            for offsets, weights in zip(self._jumps, self._prices[pays_tolls]):
                targets = frontier + offsets[cell_indices]
                candidate_costs = frontier_costs + weights[cell_indices]
                improved = np.flatnonzero(candidate_costs < costs[targets])
                targets = targets[improved]
                costs[targets] = candidate_costs[improved]
                next_frontier.append(targets[~is_queued[targets]])
                is_queued[targets] = True
            frontier = np.concatenate(next_frontier)
        return costs.reshape(-1, self.size)


def _compute_costs_via_hubs(
    start: _LocalGrid,
    end: _LocalGrid,
    entries: pd.DataFrame,
    origins: np.ndarray,
    destinations: np.ndarray,
    pays_tolls: bool,
) -> np.ndarray:
    """Compute route costs via the origin tile's hubs, given each hub's entry costs into the destination tile."""
    best_costs = np.full(len(origins), complex(np.inf))
    for hubs, hub_costs in end.resume(
        entries, _COSTS_AT_ONCE // max(start.size, end.size) + 1
    ):
        for to_hub, from_hub in zip(
            start.around(start.number(hubs[SEARCH_KEYS[:2]].to_numpy()), pays_tolls),
            hub_costs,
        ):
            np.minimum(
                best_costs, to_hub[origins] + from_hub[destinations], out=best_costs
            )
    return best_costs


def _with_costs(routes: pd.DataFrame, costs: np.ndarray) -> pd.DataFrame:
    """Drop unreachable routes and add `tolls` and `length_m` to the rest."""
    reachable = np.isfinite(costs)
    return routes[reachable].assign(
        tolls=costs[reachable].real.astype(np.int64), length_m=costs[reachable].imag
    )
