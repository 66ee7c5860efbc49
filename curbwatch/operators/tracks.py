"""GPS tracks: the deduplicated, valid points of a trip or driver, ordered by event time."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbwatch.functions.geo import distance_m, valid_position
from curbwatch.functions.times import seconds_between
from curbwatch.operators.decoding import with_event_time
from curbwatch.operators.ordered import (
    OrderedGroups,
    lead_struct,
    order_groups,
    position,
    lag_struct,
)

# Track point columns, in sort key order.
POINT_COLUMNS = ("event_time", "lat", "lon")
# Maximum plausible speed for a road vehicle; faster legs are GPS errors.
MAX_SPEED_MPS = 55
# A longer gap between two points counts as signal loss: the route between them is unknown.
MAX_REPORT_GAP_S = 120
# Shorter stops are treated as normal traffic.
MIN_STOP_S = 120

_GPS_NOISE_M = 15
_MAX_STATIONARY_SPEED_MPS = 1
# Messages can arrive days late, but a larger offset from the broker timestamp means the device clock is wrong.
_MAX_CLOCK_SKEW_S = 30 * 86_400


def filter_located_events(df: DataFrame, owner: str) -> DataFrame:
    """Keep rows with a non-null `owner` key, a valid position and a parseable timestamp, added as `event_time`."""
    return with_event_time(df.filter(F.isnotnull(owner) & valid_position()))


def build_tracks(points: DataFrame, owner: str = "trip_id") -> OrderedGroups:
    """Build an ordered track of deduplicated points for each `owner` key."""
    return order_groups(
        filter_located_events(points, owner).select(owner, *POINT_COLUMNS).distinct(),
        [owner],
        POINT_COLUMNS,
    )


def build_tracks_with_neighbours(points: DataFrame) -> OrderedGroups:
    """Build each trip's track, adding `point_no` and the previous (`before`) and next (`after`) point to each row."""
    return build_tracks(points).scan(
        point_no=position(),
        before=lag_struct(*POINT_COLUMNS),
        after=lead_struct(*POINT_COLUMNS),
    )


def deduplicate_points_by_time(points: DataFrame, owner: str) -> DataFrame:
    """Keep one point per `owner` key and event time, choosing the one with the smallest coordinates."""
    return (
        filter_located_events(points, owner)
        .groupBy(owner, "event_time")
        .agg(F.min(F.struct("lat", "lon")).alias("position"))
        .select(owner, "event_time", "position.*")
    )


def get_driver_positions(points: DataFrame) -> DataFrame:
    """Return one position (`driver_lat`, `driver_lon`) per driver and `seen_at` timestamp."""
    return deduplicate_points_by_time(points, "driver_id").toDF(
        "driver_id", "seen_at", "driver_lat", "driver_lon"
    )


def with_leg(df: DataFrame, start: str, end: str) -> DataFrame:
    """Add the distance `leg_m` and duration `leg_s` between the points with column prefixes `start` and `end`."""
    return df.withColumns(
        {
            "leg_m": distance_m(start, end),
            "leg_s": seconds_between(f"{start}event_time", f"{end}event_time"),
        }
    )


def filter_plausible_legs(df: DataFrame, start: str, end: str) -> DataFrame:
    """Apply `with_leg` and keep the legs with a positive duration, no signal loss and a plausible speed."""
    legs = with_leg(df, start, end)
    return legs.filter(
        f"leg_s > 0 AND leg_s <= {MAX_REPORT_GAP_S} AND leg_m <= {MAX_SPEED_MPS} * leg_s"
    )


def is_stationary(start: str, end: str) -> Column:
    """Check whether a vehicle was stationary between two track points, with no signal loss. Never null."""
    seconds = seconds_between(f"{start}event_time", f"{end}event_time")
    tolerance_m = F.greatest(F.lit(_GPS_NOISE_M), seconds * _MAX_STATIONARY_SPEED_MPS)
    return (
        (seconds <= MAX_REPORT_GAP_S) & (distance_m(start, end) <= tolerance_m)
    ).eqNullSafe(True)


def is_signal_loss(start: str, end: str) -> Column:
    """Check whether the gap between two track points exceeds `MAX_REPORT_GAP_S`, with no upper bound."""
    return seconds_between(f"{start}event_time", f"{end}event_time") > MAX_REPORT_GAP_S


def drop_clock_skewed_points(points: DataFrame) -> DataFrame:
    """Drop archived points whose event time is too far from the broker timestamp, to avoid false signal gaps."""
    timestamped = with_event_time(points)
    return timestamped.filter(
        F.abs(seconds_between("event_time", "kafka_ts")) <= _MAX_CLOCK_SKEW_S
    ).drop("event_time")


def extract_stops(
    track: OrderedGroups, min_duration_s: float = MIN_STOP_S
) -> DataFrame:
    """Extract stops from the output of `build_tracks_with_neighbours`, locating each at its first point.

    Only boundary points, where a vehicle stops or resumes moving, are kept. These alternate, so each stop
    ends at the next boundary.
    """
    return (
        track.transform(_find_stop_boundaries)
        .scan(departure=lead_struct("event_time", "point_no"))
        .rows.filter("halts")
        .select(
            "trip_id",
            F.col("event_time").alias("stopped_at"),
            F.col("departure.event_time").alias("resumed_at"),
            seconds_between("event_time", "departure.event_time").alias("duration_s"),
            F.expr("departure.point_no - point_no + 1").alias("points"),
            "lat",
            "lon",
        )
        .filter(F.col("duration_s") >= min_duration_s)
    )


def _find_stop_boundaries(track: DataFrame) -> DataFrame:
    return track.withColumn("halts", is_stationary("", "after.")).filter(
        F.col("halts") != is_stationary("before.", "")
    )
