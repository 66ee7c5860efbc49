"""Detection of local spikes in ride requests, such as when a crowd leaves a venue."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from curbwatch.functions.geo import grid_cell, valid_position
from curbwatch.functions.statistics import poisson_log_likelihood_ratio
from curbwatch.functions.times import MINUTE_US, period_number
from curbwatch.operators.trips import filter_trip_events
from curbwatch.sources.tables import read_table

_SLOT_US = 15 * MINUTE_US
_SLOTS_PER_HOUR = 4
# Lower bound on the baseline, which also applies to cells with no recent requests.
_MIN_EXPECTED_REQUESTS = 0.1


def find_surges(
    lifecycle: DataFrame,
    cells_per_degree: int = 100,
    min_factor: float = 3,
    min_llr: float = 6,
) -> DataFrame:
    """Find grid cells and 15-minute windows whose request count far exceeds the trailing baseline.

    `expected` is the higher of the cell's trailing 1-hour and 24-hour means, so a gradual rush-hour ramp-up is not
    flagged. `min_factor` excludes small increases in busy cells, and `min_llr` (the minimum Poisson log-likelihood
    ratio) excludes random noise in low-volume cells.
    """
    demand = (
        filter_trip_events(
            lifecycle.filter(F.expr("status = 'REQUESTED'") & valid_position("origin_"))
        )
        .groupBy(
            *grid_cell(cells_per_degree, "origin_"),
            period_number("event_time", _SLOT_US).alias("slot")
        )
        .agg(F.count_distinct("trip_id").alias("requests"))
    )
    expected = F.greatest(
        _trailing_mean(hours=1), _trailing_mean(hours=24), F.lit(_MIN_EXPECTED_REQUESTS)
    )
    return (
        demand.withColumn("expected", expected)
        .withColumn("evidence", poisson_log_likelihood_ratio("requests", "expected"))
        .filter(
            (F.col("requests") >= min_factor * F.col("expected"))
            & (F.col("evidence") >= min_llr)
        )
        .withColumn("window_start", F.timestamp_micros(F.col("slot") * _SLOT_US))
        .select("window_start", "cell_y", "cell_x", "requests", "expected", "evidence")
    )


def _trailing_mean(hours: int) -> Column:
    """Average requests per slot, including empty slots. The window has at most one row per slot, even in busy cells."""
    num_slots = hours * _SLOTS_PER_HOUR
    trailing_window = (
        Window.partitionBy("cell_y", "cell_x")
        .orderBy("slot")
        .rangeBetween(-num_slots, -1)
    )
    return F.sum("requests").over(trailing_window) / num_slots


def demand_surge_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report where and when ride requests spiked far above their recent baseline."""
    return find_surges(read_table(spark, data_dir, "lifecycle_history"))
