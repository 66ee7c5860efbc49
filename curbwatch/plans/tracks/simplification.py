"""Simplify GPS tracks with the Douglas-Peucker algorithm."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbwatch.operators.ordered import lead_struct, order_groups, position
from curbwatch.operators.skew import with_group_totals
from curbwatch.operators.tracks import POINT_COLUMNS, build_tracks
from curbwatch.sources.tables import read_table
from curbwatch.storage import materialize


def simplify_tracks(
    points: DataFrame, tolerance_degrees: float = 0.0003, section_legs: int = 16_384
) -> DataFrame:
    """Simplify each track so that every dropped point is within tolerance of the segment that replaces it.

    Tracks are split into sections with shared endpoints and each is simplified independently, so no task holds an
    entire long track in memory. A second pass then drops section boundary points that are not needed to stay within
    tolerance, measured against the original points.
    """
    # A boundary point belongs to two sections: it ends one and starts the next.
    is_boundary = F.expr(
        f"point_no > 1 AND (point_no - 1) % {section_legs} = 0 AND after IS NOT NULL"
    )
    first_section = F.expr(f"greatest(point_no - 2, 0) div {section_legs}")
    sections = (
        build_tracks(points)
        .scan(point_no=position(), after=lead_struct("event_time"))
        .rows.withColumn("is_border", is_boundary)
        .withColumn(
            "section",
            F.explode(
                F.sequence(first_section, first_section + F.expr("int(is_border)"))
            ),
        )
        .groupBy("trip_id", "section")
        .agg(
            F.sort_array(
                F.collect_list(F.struct("point_no", *POINT_COLUMNS, "is_border"))
            ).alias("points")
        )
    )

    @F.arrow_udf("array<boolean>")
    def compute_keep_mask(lats: pa.Array, lons: pa.Array) -> pa.Array:
        bounds = np.append(0, np.cumsum(pc.list_value_length(lats).to_numpy()))
        positions = lons.flatten().to_numpy() + 1j * lats.flatten().to_numpy()
        return pa.ListArray.from_arrays(
            bounds, douglas_peucker(positions, bounds, tolerance_degrees)
        )

    simplified = sections.withColumn(
        "keep", compute_keep_mask("points.lat", "points.lon")
    ).selectExpr(
        "trip_id",
        "section",
        "filter(points, (point, i) -> keep[i] AND NOT point.is_border) AS corners",
        "if(exists(points, point -> point.is_border), points, NULL) AS points",
    )
    simplified = materialize(simplified, "track-sections")
    boundary_points = _find_required_boundary_points(
        simplified.filter("points IS NOT NULL"), tolerance_degrees
    )
    return (
        simplified.selectExpr("trip_id", "inline(corners)")
        .union(boundary_points)
        .drop("is_border")
    )


def _find_required_boundary_points(sections: DataFrame, tolerance: float) -> DataFrame:
    """Return boundary points between consecutive retained vertices whose connecting segment is out of tolerance."""
    end_vertices = sections.filter("size(corners) > 0")
    end_vertices = end_vertices.selectExpr(
        "trip_id", "section", "corners[0] AS first", "element_at(corners, -1) AS a"
    )
    # Check each segment separately against every section it spans.
    segments = (
        order_groups(end_vertices, ["trip_id"], ["section"])
        .scan(next=lead_struct("section", "first"))
        .rows.filter("next IS NOT NULL")
        .selectExpr(
            "trip_id",
            "a",
            "next.first AS b",
            "explode(sequence(section, next.section)) AS section",
        )
    )
    dx = "(b.lon - a.lon)"
    dy = "(b.lat - a.lat)"
    px = "(p.lon - a.lon)"
    py = "(p.lat - a.lat)"
    projection = f"least(greatest(try_divide({px} * {dx} + {py} * {dy}, {dx} * {dx} + {dy} * {dy}), 0), 1)"
    exceeds_tolerance = f"hypot({px} - {projection} * {dx}, {py} - {projection} * {dy}) > {tolerance!r}D"
    checks = segments.join(sections, ["trip_id", "section"]).selectExpr(
        "trip_id",
        "a.point_no AS line",
        "points[0] AS border",
        f"exists(points, p -> p.point_no > a.point_no AND p.point_no < b.point_no AND {exceeds_tolerance}) AS strays",
    )
    checks = with_group_totals(
        materialize(checks, "track-borders"),
        ["trip_id", "line"],
        is_needed=F.bool_or("strays"),
    )
    return checks.filter(
        "is_needed AND border.is_border AND border.point_no > line"
    ).select("trip_id", "border.*")


def douglas_peucker(
    positions: np.ndarray, bounds: np.ndarray, tolerance: float
) -> np.ndarray:
    """Return a boolean mask of the points to keep for a batch of polylines.

    Polyline i is `positions[bounds[i]:bounds[i + 1]]`, with points encoded as complex numbers x + yj. Each iteration
    splits every segment between two retained points at its farthest point, if that distance exceeds `tolerance`.
    """
    keep_mask = np.zeros(len(positions), dtype=bool)
    keep_mask[bounds[:-1]] = keep_mask[bounds[1:] - 1] = True
    pending_indices = np.flatnonzero(~keep_mask)
    while len(pending_indices):
        kept_indices = np.flatnonzero(keep_mask)
        segment_ids = np.searchsorted(kept_indices, pending_indices)
        start = positions[kept_indices[segment_ids - 1]]
        chord = positions[kept_indices[segment_ids]] - start
        offset = positions[pending_indices] - start
        projection = np.divide(
            offset, chord, out=np.zeros_like(offset), where=chord != 0
        ).real.clip(0, 1)
        error = np.abs(offset - projection * chord)

        max_error = np.zeros(len(kept_indices))
        np.maximum.at(max_error, segment_ids, error)
        must_split = max_error[segment_ids] > tolerance
        farthest = np.flatnonzero(must_split & (error == max_error[segment_ids]))
        _, first_per_segment = np.unique(segment_ids[farthest], return_index=True)
        keep_mask[pending_indices[farthest[first_per_segment]]] = True
        pending_indices = pending_indices[must_split & ~keep_mask[pending_indices]]
    return keep_mask


def route_simplification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simplify each trip's track with a tolerance of about 30 metres."""
    return simplify_tracks(read_table(spark, data_dir, "geo_history"))
