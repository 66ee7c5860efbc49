"""Trip incident rates for each manually defined danger zone."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbwatch.functions.statistics import wilson_lower_bound
from curbwatch.operators.geofence import ZoneIndex
from curbwatch.operators.incidents import (
    count_trips_with_incidents,
    find_incidents,
    union_with_traffic,
)
from curbwatch.sources.tables import read_table


def compute_zone_incident_rates(
    points: DataFrame, payments: DataFrame, reviews: DataFrame, zones: DataFrame
) -> DataFrame:
    """Compute the trip count, incident count and incident rate for each zone with traffic.

    A trip has an incident if it lost signal, was stationary or had a fraudulent payment inside the zone.
    Rank zones by `rate_at_least`, the Wilson lower bound of the rate, which accounts for small sample sizes.
    """
    incidents = find_incidents(points, payments, reviews).filter("trip_id IS NOT NULL")
    counts = count_trips_with_incidents(
        ZoneIndex(zones).containing(union_with_traffic(incidents, points)), "zone_id"
    )
    return counts.withColumns(
        {
            "incident_rate": F.expr("incidents / trips"),
            "rate_at_least": wilson_lower_bound("incidents", "trips"),
        }
    )


def zone_incident_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the incident rate of each danger zone, used to decide which zones to keep."""
    table_names = ("geo_history", "payment_history", "payment_reviews", "danger_zones")
    return compute_zone_incident_rates(
        *(read_table(spark, data_dir, name) for name in table_names)
    )
