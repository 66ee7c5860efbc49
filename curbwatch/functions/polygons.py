"""Planar geometry for zone polygons, with straight edges in longitude (x) and latitude (y).

An edge is a struct of `x1`, `y1`, `x2` and `y2`. A position is identified by its `lat`/`lon` column prefix.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from curbwatch.functions.geo import METRES_PER_DEGREE, valid_position_sql

_END_CLEARANCE_DEGREES = 1e-9


def is_usable_ring(ring: str) -> Column:
    """Check that all vertices are valid positions and at least three are distinct. Never returns null."""
    is_valid = valid_position_sql("corner.lat", "corner.lon")
    return F.expr(
        f"coalesce(forall({ring}, corner -> {is_valid}) AND size(array_distinct({ring})) >= 3, false)"
    )


def ring_edges(ring: str, lon_offset: str = "0") -> Column:
    """Return the edges of a ring, including the closing edge and excluding zero-length edges."""
    return F.expr(f"""
        filter(
            zip_with(
                {ring},
                concat(slice({ring}, 2, size({ring})), slice({ring}, 1, 1)),
                (a, b) -> named_struct(
                    'x1', a.lon + {lon_offset}, 'y1', a.lat, 'x2', b.lon + {lon_offset}, 'y2', b.lat)),
            e -> e.x1 != e.x2 OR e.y1 != e.y2)
    """)


def contains_point(edges: str, prefix: str = "") -> Column:
    """Check whether a position is strictly inside a polygon, using ray casting (the even-odd rule).

    The ray is cast eastwards, so `edges` may omit edges that lie entirely north, south or west of the position.
    """
    y, x = f"{prefix}lat", f"{prefix}lon"
    cross_product = f"((e.x2 - e.x1) * ({y} - e.y1) - (e.y2 - e.y1) * ({x} - e.x1))"
    intersects_ray = (
        f"((e.y1 > {y}) != (e.y2 > {y}) AND ({cross_product} > 0) = (e.y2 > e.y1))"
    )
    on_edge = (
        f"{cross_product} = 0 AND {y} >= least(e.y1, e.y2) AND {y} <= greatest(e.y1, e.y2)"
        f" AND {x} >= least(e.x1, e.x2) AND {x} <= greatest(e.x1, e.x2)"
    )
    return F.expr(
        f"aggregate({edges}, false, (odd, e) -> odd != {intersects_ray}) AND NOT exists({edges}, e -> {on_edge})"
    )


def crosses_edge(edge: str, start_prefix: str, end_prefix: str) -> Column:
    """Check whether a segment intersects an edge at a single point, away from the endpoints of both."""
    seg_dx = f"({end_prefix}lon - {start_prefix}lon)"
    seg_dy = f"({end_prefix}lat - {start_prefix}lat)"
    edge_dx = f"({edge}.x2 - {edge}.x1)"
    edge_dy = f"({edge}.y2 - {edge}.y1)"
    offset_x = f"({edge}.x1 - {start_prefix}lon)"
    offset_y = f"({edge}.y1 - {start_prefix}lat)"
    cross_product = f"({seg_dx} * {edge_dy} - {seg_dy} * {edge_dx})"
    # Distance from the intersection to the nearer endpoint, as a fraction of length; negative beyond the endpoints.
    seg_margin = f"(0.5D - abs(try_divide({offset_x} * {edge_dy} - {offset_y} * {edge_dx}, {cross_product}) - 0.5D))"
    edge_margin = f"(0.5D - abs(try_divide({offset_x} * {seg_dy} - {offset_y} * {seg_dx}, {cross_product}) - 0.5D))"
    return F.expr(f"""
        {edge_margin} * sqrt({edge_dx} * {edge_dx} + {edge_dy} * {edge_dy}) > {_END_CLEARANCE_DEGREES}
        AND {seg_margin} * sqrt({seg_dx} * {seg_dx} + {seg_dy} * {seg_dy}) > {_END_CLEARANCE_DEGREES}
    """)


def edge_distance_m(edge: str, prefix: str = "") -> Column:
    """Return the shortest distance in metres from a position to an edge, using a local equirectangular projection."""
    lon_scale = f"cos(radians({prefix}lat))"
    start_x = f"(({edge}.x1 - {prefix}lon) * {lon_scale})"
    start_y = f"({edge}.y1 - {prefix}lat)"
    dx = f"(({edge}.x2 - {edge}.x1) * {lon_scale})"
    dy = f"({edge}.y2 - {edge}.y1)"
    projected_t = (
        f"try_divide(-({start_x} * {dx} + {start_y} * {dy}), {dx} * {dx} + {dy} * {dy})"
    )
    clamped_t = f"greatest(0, least(1, {projected_t}))"
    return F.expr(
        f"{METRES_PER_DEGREE} * hypot({start_x} + {clamped_t} * {dx}, {start_y} + {clamped_t} * {dy})"
    )
