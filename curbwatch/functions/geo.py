"""Geospatial column expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_M = 6_371_000
METRES_PER_DEGREE = 111_195


def valid_position_sql(lat: str, lon: str) -> str:
    """Return the `valid_position` predicate as a SQL string, for use inside a larger expression."""
    return f"({lat} BETWEEN -90 AND 90 AND {lon} BETWEEN -180 AND 180 AND ({lat} != 0 OR {lon} != 0))"


def valid_position(prefix: str = "") -> Column:
    """Check that `<prefix>lat` and `<prefix>lon` are in range and not (0, 0), which means no GPS fix.

    NaN is out of range. A null coordinate yields null or false, so a filter drops the row.
    """
    return F.expr(valid_position_sql(f"{prefix}lat", f"{prefix}lon"))


def distance_m(start_prefix: str, end_prefix: str) -> Column:
    """Return the haversine distance in metres between two positions, given their `lat`/`lon` column prefixes."""
    lat1 = f"{start_prefix}lat"
    lon1 = f"{start_prefix}lon"
    lat2 = f"{end_prefix}lat"
    lon2 = f"{end_prefix}lon"
    haversine = (
        f"pow(sin(radians({lat2} - {lat1}) / 2), 2)"
        f" + cos(radians({lat1})) * cos(radians({lat2})) * pow(sin(radians({lon2} - {lon1}) / 2), 2)"
    )
    return F.expr(
        f"CASE WHEN {lat1} + {lon1} + {lat2} + {lon2} IS NOT NULL"
        f" THEN {2 * EARTH_RADIUS_M} * asin(sqrt(least({haversine}, 1))) END"
    )


def grid_cell(
    cells_per_degree: int | str, prefix: str = "", name: str = "cell"
) -> list[Column]:
    """Return a position's row and column index on a lat/lon grid as `<name>_y` and `<name>_x`."""
    return [
        F.expr(f"floor({prefix}lat * {cells_per_degree})").alias(f"{name}_y"),
        F.expr(f"floor({prefix}lon * {cells_per_degree})").alias(f"{name}_x"),
    ]


def z_order(cells_per_degree: int = 4096) -> Column:
    """Return the locality-preserving Z-order (Morton) index of a position's grid cell, or null if it is invalid.

    The row and column bits are interleaved. Parsing a binary string as base 4 spreads out its bits for this.
    """
    row_bits, col_bits = (
        f"bigint(conv(bin(floor(({degrees}) * {cells_per_degree})), 4, 10))"
        for degrees in ("lat + 90", "lon + 180")
    )
    return F.when(valid_position(), F.expr(f"2 * {row_bits} + {col_bits}"))


def cartesian_m(prefix: str = "") -> dict[str, Column]:
    """Convert a position to Earth-centred Cartesian coordinates `x`, `y` and `z`, in metres.

    These are continuous at the poles and the antimeridian, and Euclidean distance increases with surface distance.
    """
    lat = f"radians({prefix}lat)"
    lon = f"radians({prefix}lon)"
    return {
        "x": F.expr(f"{EARTH_RADIUS_M} * cos({lat}) * cos({lon})"),
        "y": F.expr(f"{EARTH_RADIUS_M} * cos({lat}) * sin({lon})"),
        "z": F.expr(f"{EARTH_RADIUS_M} * sin({lat})"),
    }
