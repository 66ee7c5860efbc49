"""Resample irregularly sampled GPS tracks to a fixed interval."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbwatch.functions.times import SECOND_US
from curbwatch.operators.ordered import lead_struct, order_groups
from curbwatch.operators.tracks import MAX_REPORT_GAP_S, deduplicate_points_by_time
from curbwatch.sources.tables import read_table


def resample_tracks(points: DataFrame, interval_s: int = 30) -> DataFrame:
    """Return each trip's position every `interval_s` seconds, linearly interpolated between adjacent points.

    Sample times within a long gap or outside the track's time range are omitted. Longitude is interpolated along
    the shorter arc to handle antimeridian crossings.
    """
    interval_us = interval_s * SECOND_US
    tracks = deduplicate_points_by_time(points, "trip_id").withColumn(
        "at", F.unix_micros("event_time")
    )
    legs = (
        order_groups(tracks, ["trip_id"], ["at"])
        .scan(after=lead_struct("at", "lat", "lon"))
        .rows
    )
    samples = (
        legs.withColumns(
            {
                "first_tick": F.expr(f"at + pmod(-at, {interval_us})"),
                "reach": F.expr(
                    f"if(after.at - at <= {MAX_REPORT_GAP_S * SECOND_US}, after.at - 1, at)"
                ),
                "wraps": F.expr("abs(after.lon - lon) > 180"),
            }
        )
        .filter("first_tick <= reach")
        .withColumn(
            "tick", F.expr(f"explode(sequence(first_tick, reach, {interval_us}L))")
        )
        .withColumn("share", F.expr("(tick - at) / (after.at - at)"))
        .withColumn(
            "east",
            F.expr(
                "lon + share * (after.lon - lon - if(wraps, 360 * sign(after.lon - lon), 0))"
            ),
        )
    )
    return samples.selectExpr(
        "trip_id",
        "timestamp_micros(tick) AS tick",
        "if(tick = at, lat, lat + share * (after.lat - lat)) AS lat",
        "CASE WHEN tick = at THEN lon WHEN wraps THEN east - 360 * floor((east + 180) / 360) ELSE east END AS lon",
        "tick != at AS interpolated",
    )


def trip_track_resample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each trip's track at 30-second intervals."""
    return resample_tracks(read_table(spark, data_dir, "geo_history"))
