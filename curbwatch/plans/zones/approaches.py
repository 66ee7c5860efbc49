"""Early warnings for trips approaching a danger zone, evaluated against actual entries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbwatch.functions.times import seconds_between
from curbwatch.operators.asof import asof_join
from curbwatch.operators.geofence import ZoneIndex
from curbwatch.operators.ordered import lag_struct
from curbwatch.operators.tracks import (
    POINT_COLUMNS,
    filter_located_events,
    filter_plausible_legs,
    build_tracks,
)
from curbwatch.sources.tables import read_table
from curbwatch.storage import materialize

_TRIP_ZONE_KEYS = ["trip_id", "zone_id"]


def find_zone_approaches(
    points: DataFrame, zones: DataFrame, horizon_s: float = 60
) -> DataFrame:
    """Return a warning whenever a trip is outside a zone but is projected to be inside it after `horizon_s`.

    The position is extrapolated from the latest leg, so a warning uses no data after `warned_at`. `came_true` is set
    if the trip is observed in the zone within `3 * horizon_s`, in which case `lead_s` is the warning's lead time.
    """
    zone_index = ZoneIndex(zones)
    legs = filter_plausible_legs(
        build_tracks(points).scan(before=lag_struct(*POINT_COLUMNS)).rows, "before.", ""
    )
    scale_factor = f"try_divide({horizon_s}, leg_s)"
    projected = legs.withColumns(
        {
            "ahead_lat": F.expr(f"lat + (lat - before.lat) * {scale_factor}"),
            "ahead_lon": F.expr(
                _wrap_longitude(
                    f"lon + {_wrap_longitude('lon - before.lon')} * {scale_factor}"
                )
            ),
        }
    )
    warnings = zone_index.containing(projected, "ahead_").selectExpr(
        *_TRIP_ZONE_KEYS, "event_time AS warned_at"
    )
    in_zone_points = filter_located_events(
        zone_index.containing(points), "trip_id"
    ).selectExpr(*_TRIP_ZONE_KEYS, "event_time AS inside_at")
    warnings, in_zone_points = (
        materialize(df.distinct(), "zone-approaches")
        for df in (warnings, in_zone_points)
    )

    lead_time_s = seconds_between("warned_at", "inside_at")
    is_true_positive = (lead_time_s <= 3 * horizon_s).eqNullSafe(True)
    return (
        asof_join(
            warnings,
            in_zone_points,
            _TRIP_ZONE_KEYS,
            "warned_at",
            "inside_at",
            "forward",
        )
        .filter("NOT inside_at <=> warned_at")
        .select(
            *warnings.columns,
            is_true_positive.alias("came_true"),
            F.when(is_true_positive, lead_time_s).alias("lead_s"),
        )
    )


def _wrap_longitude(degrees: str) -> str:
    return f"(pmod({degrees} + 180, 360) - 180)"


def zone_approach_warnings(
    spark: SparkSession, data_dir: str, horizon_s: float = 60
) -> DataFrame:
    """Report predicted danger zone entries (one minute ahead by default) and whether each occurred."""
    points = read_table(spark, data_dir, "geo_history")
    zones = read_table(spark, data_dir, "danger_zones")
    return find_zone_approaches(points, zones, horizon_s)
