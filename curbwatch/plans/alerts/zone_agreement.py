"""Comparison of score-based and zone-based alerts, to assess the impact of switching to geofencing."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbwatch.functions.geo import valid_position
from curbwatch.functions.times import utc_date
from curbwatch.operators.alerts import DEFAULT_THRESHOLD, raises_alert
from curbwatch.operators.geofence import ZoneIndex
from curbwatch.sources.tables import read_table


def compare_detectors(
    points: DataFrame, zones: DataFrame, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Count, per ingest date, the distinct events with a valid position that alert, fall inside a zone, or both.

    `precision` is the fraction of alerts inside a zone, and `recall` is the fraction of in-zone events that alert.
    A `lift` of 1 means the score identifies in-zone events no better than chance.
    """
    events = points.filter(F.isnotnull("event_id") & valid_position()).select(
        utc_date("kafka_ts").alias("ingest_date"), "event_id", "lat", "lon"
    )
    return (
        events.unionByName(
            ZoneIndex(zones).containing(events), allowMissingColumns=True
        )
        .groupBy("ingest_date", "event_id")
        .agg(F.bool_or(F.isnotnull("zone_id")).alias("is_inside"))
        .withColumn("is_alert", raises_alert(threshold))
        .groupBy("ingest_date")
        .agg(
            F.expr("count(*) AS points"),
            F.expr("count_if(is_alert) AS alerts"),
            F.expr("count_if(is_inside) AS points_in_zones"),
            F.expr("count_if(is_alert AND is_inside) AS alerts_in_zones"),
        )
        .selectExpr(
            "*",
            "try_divide(alerts_in_zones, alerts) AS precision",
            "try_divide(alerts_in_zones, points_in_zones) AS recall",
            "try_divide(alerts_in_zones, alerts * (points_in_zones / points)) AS lift",
        )
    )


def alert_zone_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily precision and recall of score-based alerts against the danger zones."""
    return compare_detectors(
        read_table(spark, data_dir, "geo_history"),
        read_table(spark, data_dir, "danger_zones"),
    )
