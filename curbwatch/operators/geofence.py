"""Spatial join of positions to zones, implemented as an equi-join on grid cells.

Each zone's bounding box is split into grid cells. A cell away from the zone boundary is entirely inside or entirely
outside, so most points need no point-in-polygon test. Boundary cells store only the edges needed to test a point in
that cell, which is a small number even for a detailed polygon. Large zones use coarser grids, which bounds the
number of cells per zone.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbwatch.functions.geo import METRES_PER_DEGREE, valid_position
from curbwatch.functions.polygons import (
    crosses_edge,
    contains_point,
    is_usable_ring,
    ring_edges,
)
from curbwatch.functions.values import evaluate_once
from curbwatch.operators.skew import partition_salt
from curbwatch.storage import materialize

BROADCAST_LIMIT_BYTES = 64 * 2**20

_COARSEST_LEVEL = 4
_MAX_CELLS_PER_ZONE = 4096
_NUM_SALTS = 64
# Cells per degree at a grid level. Powers of two keep cell boundaries exact in floating point.
_CELLS_PER_DEGREE_SQL = "(512D / shiftleft(1, 3 * _level))"


class ZoneIndex:
    """Spatial index of a table's valid zones, for joins with batch or streaming positions.

    The index is materialized once, so a running stream neither rebuilds it nor sees later changes to the table.

    To measure distances across the antimeridian, a zone near it is also indexed as a copy shifted by 360 degrees.
    These `_wrapped` copies never contain a point.
    """

    def __init__(
        self,
        zones: DataFrame,
        margin_m: float = 0,
        broadcast_limit: int = BROADCAST_LIMIT_BYTES,
    ):
        """Build the index. `margin_m` is the buffer distance within which a position outside a zone still matches."""
        self._cells = materialize(
            _build_zone_cells(_build_zone_bounding_boxes(zones, margin_m)), "zone-cells"
        )
        row_bytes = F.expr(
            "96 + 48 * (size(edges) + size(_ray_edges)) + coalesce(octet_length(hazard), 0)"
        )
        levels, total_bytes = self._cells.agg(
            F.collect_set("_level"), F.sum(row_bytes)
        ).first()
        self._levels = sorted(levels) or [0]
        self._fits_in_broadcast = (total_bytes or 0) <= broadcast_limit

    def containing(self, df: DataFrame, prefix: str = "") -> DataFrame:
        """Return one row per valid position and zone that strictly contains it, adding `zone_id` and `hazard`."""
        candidates = self._candidates(df.filter(valid_position(prefix)), prefix)
        return candidates.filter(_is_inside(prefix)).select(
            *df.columns, "zone_id", "hazard"
        )

    def outside(self, df: DataFrame, prefix: str = "") -> DataFrame:
        """Return the rows whose position is valid and not strictly inside any zone."""
        unmatched = df.filter(valid_position(prefix))
        for level in self._levels:
            probe_df = _with_cell(unmatched.withColumn("_level", F.lit(level)), prefix)
            unmatched = self._join(probe_df, "left_anti", _is_inside(prefix))
        return unmatched.select(*df.columns)

    def around(self, df: DataFrame, prefix: str = "") -> DataFrame:
        """Join each position to candidate zones, a superset of those that contain it or lie within the margin.

        Adds `zone_id`, `is_inside` and `edges`, which includes all of the zone's edges within the margin.
        """
        is_inside = _is_inside(prefix).alias("is_inside")
        return self._candidates(df, prefix).select(
            *df.columns, "zone_id", is_inside, "edges"
        )

    def crossed_by(self, df: DataFrame, start: str, end: str) -> DataFrame:
        """Return one row per distinct short segment and zone that it passes through, adding `zone_id`.

        A segment passes through a zone if it crosses the boundary and neither endpoint is inside. The crossing test
        is highly selective, so it runs first, one edge at a time in generated code.
        """
        y1, x1, y2, x2 = (
            f"floor({prefix}{axis} * {_CELLS_PER_DEGREE_SQL})"
            for prefix in (start, end)
            for axis in ("lat", "lon")
        )
        bbox_cells = (
            self._on_each_level(df)
            .withColumn("_y", F.expr(f"explode(sequence({y1}, {y2}))"))
            .withColumn(
                "_cell",
                F.expr(
                    f"explode(sequence({_cell_key('_y', x1)}, {_cell_key('_y', x2)}))"
                ),
            )
        )
        crossings = (
            self._join(bbox_cells)
            .withColumn("edge", F.explode("edges"))
            .filter(crosses_edge("edge", start, end))
            .select(*df.columns, "zone_id", "_level")
            .distinct()
        )
        return self._outside_own_zone(
            self._outside_own_zone(crossings, start), end
        ).drop("_level")

    def _outside_own_zone(self, df: DataFrame, prefix: str) -> DataFrame:
        """Return the rows whose position is not strictly inside the zone given by their `zone_id` and `_level`."""
        probe_df = _with_cell(df.withColumnRenamed("zone_id", "_own_zone"), prefix)
        is_inside = F.expr("zone_id = _own_zone") & _is_inside(prefix)
        return self._join(probe_df, "left_anti", is_inside).withColumnRenamed(
            "_own_zone", "zone_id"
        )

    def _candidates(self, df: DataFrame, prefix: str) -> DataFrame:
        return self._join(_with_cell(self._on_each_level(df), prefix))

    def _on_each_level(self, df: DataFrame) -> DataFrame:
        if len(self._levels) == 1:
            return df.withColumn("_level", F.lit(self._levels[0]))
        return df.withColumn("_level", F.explode(F.lit(self._levels)))

    def _join(
        self, probe_df: DataFrame, how: str = "inner", condition: Column | None = None
    ) -> DataFrame:
        """Join `probe_df` to the index on `_cell`."""
        cells = self._cells.drop("_level").withColumnRenamed("_cell", "_indexed_cell")
        conditions = [
            F.expr("_cell = _indexed_cell"),
            *([] if condition is None else [condition]),
        ]
        if self._fits_in_broadcast:
            return probe_df.join(F.broadcast(cells), conditions, how).drop(
                "_cell", "_indexed_cell"
            )
        # Traffic is skewed towards a few hot cells. Salting spreads their rows, even duplicates, across tasks.
        salted = probe_df.withColumn(
            "_salt",
            F.pmod(F.hash(partition_salt(), *probe_df.columns), F.lit(_NUM_SALTS)),
        )
        replicated_cells = cells.withColumn(
            "_copy", F.expr(f"explode(sequence(0, {_NUM_SALTS - 1}))")
        )
        joined = salted.join(
            replicated_cells.hint("merge"), [*conditions, F.expr("_salt = _copy")], how
        )
        return joined.drop("_cell", "_indexed_cell", "_salt", "_copy")


def _is_inside(prefix: str) -> Column:
    """Check whether a position is strictly inside the zone of its joined index cell."""
    return F.when(F.size("edges") == 0, True).otherwise(
        ~F.col("_wrapped") & contains_point("_ray_edges", prefix)
    )


def _with_cell(df: DataFrame, prefix: str) -> DataFrame:
    cell_key = _cell_key(
        f"floor({prefix}lat * {_CELLS_PER_DEGREE_SQL})",
        f"floor({prefix}lon * {_CELLS_PER_DEGREE_SQL})",
    )
    return df.withColumn("_cell", F.expr(cell_key))


def _cell_key(y: str, x: str) -> str:
    """Return SQL that packs the grid level, row and column into one long. Row and column each need under 20 bits."""
    return f"(shiftleft(bigint(_level), 40) + shiftleft({y}, 20) + {x})"


def _build_zone_bounding_boxes(zones: DataFrame, margin_m: float) -> DataFrame:
    """Compute each valid zone's edges, margin-padded bounding box and finest grid level within the cell limit."""
    margin_deg = margin_m / METRES_PER_DEGREE
    lon_shifts = "-360, 0, 360" if margin_m else "0"
    boxes = (
        zones.filter(is_usable_ring("ring"))
        .selectExpr(
            "zone_id",
            "hazard",
            "ring",
            f"double({margin_deg!r}) AS pad_y",
            f"greatest(array_min(ring.lat) - {margin_deg!r}, -90) AS south",
            f"least(array_max(ring.lat) + {margin_deg!r}, 90) AS north",
            f"explode(array({lon_shifts})) AS shift",
        )
        .withColumn(
            "pad_x",
            F.expr(
                "least(pad_y / cos(radians(greatest(abs(south), abs(north)))), 180)"
            ),
        )
        .withColumns(
            {
                "west": F.expr("greatest(array_min(ring.lon) + shift - pad_x, -180)"),
                "east": F.expr("least(array_max(ring.lon) + shift + pad_x, 180)"),
                "edges": ring_edges("ring", "shift"),
            }
        )
        .filter("west <= east")
    )
    within_cell_limit = f"((north - south) * {_CELLS_PER_DEGREE_SQL} + 2) * ((east - west) * {_CELLS_PER_DEGREE_SQL} + 2) <= {_MAX_CELLS_PER_ZONE}"
    finest_level = f"array_min(filter(sequence(0, {_COARSEST_LEVEL}), _level -> {within_cell_limit}))"
    return boxes.withColumn("_level", F.expr(finest_level))


def _build_zone_cells(boxes: DataFrame) -> DataFrame:
    """Return one row per zone and cell that is inside the zone or near its boundary.

    `edges` holds the edges near the cell. If there are any, `_ray_edges` adds those to the east, for ray casting.
    """
    overlaps_row = (
        f"floor((least(e.y1, e.y2) - pad_y) * {_CELLS_PER_DEGREE_SQL}) <= _y"
        f" AND floor((greatest(e.y1, e.y2) + pad_y) * {_CELLS_PER_DEGREE_SQL}) >= _y"
    )
    not_west_of_cell = (
        f"floor((greatest(e.x1, e.x2) + pad_x) * {_CELLS_PER_DEGREE_SQL}) >= _x"
    )
    not_east_of_cell = (
        f"floor((least(e.x1, e.x2) - pad_x) * {_CELLS_PER_DEGREE_SQL}) <= _x"
    )
    cell_centre = {
        "lat": F.expr(f"(_y + 0.5D) / {_CELLS_PER_DEGREE_SQL}"),
        "lon": F.expr(f"(_x + 0.5D) / {_CELLS_PER_DEGREE_SQL}"),
    }
    return (
        boxes.withColumn(
            "_y",
            F.expr(
                f"explode(sequence(floor(south * {_CELLS_PER_DEGREE_SQL}), floor(north * {_CELLS_PER_DEGREE_SQL})))"
            ),
        )
        .withColumn(
            "in_row", evaluate_once(F.expr(f"filter(edges, e -> {overlaps_row})"))
        )
        .withColumn(
            "_x",
            F.expr(
                f"explode(sequence(floor(west * {_CELLS_PER_DEGREE_SQL}), floor(east * {_CELLS_PER_DEGREE_SQL})))"
            ),
        )
        .withColumn(
            "_ray_edges",
            evaluate_once(F.expr(f"filter(in_row, e -> {not_west_of_cell})")),
        )
        .withColumns(
            {
                "edges": F.expr(f"filter(_ray_edges, e -> {not_east_of_cell})"),
                **cell_centre,
            }
        )
        .filter(
            (F.size("edges") > 0)
            | ((F.col("shift") == 0) & contains_point("_ray_edges"))
        )
        .selectExpr(
            "_level",
            f"{_cell_key('_y', '_x')} AS _cell",
            "zone_id",
            "hazard",
            "shift != 0 AS _wrapped",
            "edges",
            "if(size(edges) > 0, _ray_edges, edges) AS _ray_edges",
        )
    )
