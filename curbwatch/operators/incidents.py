"""Detection and aggregation of incidents that indicate a dangerous location."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbwatch.functions.geo import valid_position
from curbwatch.operators.payments import get_latest_verdicts
from curbwatch.operators.tracks import (
    is_signal_loss,
    extract_stops,
    build_tracks_with_neighbours,
    drop_clock_skewed_points,
)

INCIDENT_KINDS = ("signal_losses", "long_stops", "frauds")


def find_incidents(
    points: DataFrame, payments: DataFrame, reviews: DataFrame
) -> DataFrame:
    """Return the `trip_id`, position and `kind` of every signal loss, long stop and confirmed fraud."""
    tracks = build_tracks_with_neighbours(drop_clock_skewed_points(points))
    located_payments = (
        payments.filter(valid_position())
        .select("payment_id", "trip_id", "lat", "lon")
        .distinct()
    )
    incident_dfs = (
        tracks.rows.filter(is_signal_loss("", "after.")),
        extract_stops(tracks),
        located_payments.join(
            get_latest_verdicts(reviews).filter("is_fraud"), "payment_id"
        ),
    )
    signal_losses, long_stops, frauds = (
        df.select("trip_id", "lat", "lon", F.lit(kind).alias("kind"))
        for kind, df in zip(INCIDENT_KINDS, incident_dfs)
    )
    return signal_losses.union(long_stops).union(frauds)


def union_with_traffic(incidents: DataFrame, points: DataFrame) -> DataFrame:
    """Append all valid trip positions with a null `kind`, as the traffic baseline for incident rates."""
    traffic = points.filter(F.isnotnull("trip_id") & valid_position()).select(
        "trip_id", "lat", "lon"
    )
    return incidents.unionByName(traffic, allowMissingColumns=True)


def count_trips_with_incidents(
    observations: DataFrame, *location_cols: Column | str
) -> DataFrame:
    """Count trips per location: in total (`trips`), with any incident (`incidents`) and with each incident kind.

    Each trip counts once per location, so a single faulty device can't make a location look dangerous.
    """
    trip_flags = observations.groupBy(*location_cols, "trip_id").agg(
        *(
            F.bool_or(F.col("kind").eqNullSafe(kind)).alias(kind)
            for kind in INCIDENT_KINDS
        )
    )
    return trip_flags.groupBy(*trip_flags.columns[: len(location_cols)]).agg(
        F.count("*").alias("trips"),
        F.expr(f"count_if({' OR '.join(INCIDENT_KINDS)}) AS incidents"),
        *(F.count_if(kind).alias(kind) for kind in INCIDENT_KINDS),
    )
