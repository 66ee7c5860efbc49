"""Trip attribution for orphaned GPS points, which have no trip ID."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbwatch.functions.times import MINUTE_US, period_number
from curbwatch.functions.values import is_null_or_empty
from curbwatch.operators.decoding import with_event_time
from curbwatch.operators.skew import join_group_stats
from curbwatch.sources.tables import read_table
from curbwatch.storage import materialize

_DRIVER_MINUTE_KEYS = ["driver_id", "minute"]


def attribute_orphans(points: DataFrame) -> DataFrame:
    """Infer the trip for each distinct point that has a driver and a timestamp but a null or empty trip ID.

    Candidate trips come from the driver's other points in the same minute and the two adjacent minutes. `verdict` is
    `attributed` for exactly one candidate, `ambiguous` for several and `unknown` for none. `trip_id` is null unless
    the point is attributed.
    """
    timestamped = with_event_time(
        points.filter(~is_null_or_empty("driver_id"))
    ).withColumns(
        {
            "minute": period_number("event_time", MINUTE_US),
            "trip_id": F.expr("nullif(trip_id, '')"),
        }
    )
    candidate_trips = materialize(
        timestamped.groupBy(*_DRIVER_MINUTE_KEYS)
        .agg(
            F.min("trip_id").alias("low"),
            F.max("trip_id").alias("high"),
            F.expr("count_if(trip_id IS NULL) AS lost"),
        )
        .withColumn("shift", F.expr("explode(array(-1, 0, 1))"))
        .groupBy("driver_id", F.expr("minute + shift AS minute"))
        .agg(
            F.min("low").alias("low"),
            F.max("high").alias("high"),
            F.expr("sum(if(shift = 0, lost, 0)) AS orphans"),
        )
        .filter("orphans > 0"),
        "orphan-surroundings",
    )
    orphans = (
        timestamped.filter("trip_id IS NULL")
        .select(*_DRIVER_MINUTE_KEYS, "event_id", "event_time")
        .distinct()
    )
    return join_group_stats(
        orphans, candidate_trips, _DRIVER_MINUTE_KEYS, "orphans"
    ).selectExpr(
        "event_id",
        "driver_id",
        "event_time",
        "if(low = high, low, NULL) AS trip_id",
        "CASE WHEN low = high THEN 'attributed' WHEN low != high THEN 'ambiguous' ELSE 'unknown' END AS verdict",
    )


def geo_orphan_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each archived GPS point without a trip ID to the trip its driver was on at the time."""
    return attribute_orphans(read_table(spark, data_dir, "geo_history"))
