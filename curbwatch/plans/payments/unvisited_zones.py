"""Flag payments made in danger zones that the driver had not previously visited."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbwatch.operators.asof import asof_join
from curbwatch.operators.geofence import ZoneIndex
from curbwatch.operators.payments import filter_valid_payments
from curbwatch.operators.tracks import filter_located_events
from curbwatch.sources.tables import read_table
from curbwatch.storage import materialize


def check_zone_history(
    payments: DataFrame, points: DataFrame, zones: DataFrame
) -> DataFrame:
    """Return one row per payment and containing zone, with the driver's last time in that zone as of the payment."""
    zone_index = ZoneIndex(zones)
    charges = zone_index.containing(filter_valid_payments(payments)).select(
        "payment_id", "driver_id", "paid_at", "zone_id"
    )
    zone_visits = filter_located_events(
        zone_index.containing(points), "driver_id"
    ).selectExpr("driver_id", "zone_id", "event_time AS last_seen_at")
    joined = asof_join(
        charges.distinct(),
        materialize(zone_visits.distinct(), "drivers-in-zones"),
        ["driver_id", "zone_id"],
        "paid_at",
        "last_seen_at",
    )
    return joined.withColumn("never_there", F.isnull("last_seen_at"))


def payment_zone_never_visited(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return payments made inside danger zones, flagging those whose driver had no prior visit to the zone."""
    return check_zone_history(
        read_table(spark, data_dir, "payment_history"),
        read_table(spark, data_dir, "geo_history"),
        read_table(spark, data_dir, "danger_zones"),
    )
