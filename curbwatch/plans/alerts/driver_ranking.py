"""Daily ranking of drivers by alert count."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from curbwatch.functions.times import utc_date
from curbwatch.operators.alerts import raises_alert
from curbwatch.operators.decoding import with_event_time
from curbwatch.sources.tables import read_table


def rank_drivers(points: DataFrame, places: int = 10) -> DataFrame:
    """Return each day's top drivers by number of distinct alerting events, breaking ties by lowest driver ID.

    Spark applies the rank limit within each task before the shuffle, so no task processes a whole day.
    """
    daily_counts = (
        with_event_time(points.dropna(subset=["event_id", "driver_id"]))
        .select(utc_date("event_time").alias("event_date"), "driver_id", "event_id")
        .distinct()
        .groupBy("event_date", "driver_id")
        .agg(F.count_if(raises_alert()).alias("alerts"), F.count("*").alias("points"))
        .filter("alerts > 0")
    )
    rank = F.row_number().over(
        Window.partitionBy("event_date").orderBy(F.desc("alerts"), "driver_id")
    )
    ranked = daily_counts.select(
        "event_date", rank.alias("place"), "driver_id", "alerts", "points"
    )
    return ranked.filter(F.col("place") <= places)


def driver_alert_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten drivers by alert count for each day."""
    return rank_drivers(read_table(spark, data_dir, "geo_history"))
