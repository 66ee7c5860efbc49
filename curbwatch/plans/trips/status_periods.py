"""Trip status history as validity periods (SCD Type 2), for point-in-time lookups."""

from pyspark.sql import DataFrame, SparkSession

from curbwatch.operators.ordered import lead_struct, position, lag_struct
from curbwatch.operators.trips import build_status_histories
from curbwatch.sources.tables import read_table
from curbwatch.storage import write_table


def build_status_periods(lifecycle: DataFrame) -> DataFrame:
    """Collapse consecutive identical statuses into periods. Each is valid until the next; the last is current."""
    return (
        build_status_histories(lifecycle)
        .scan(before=lag_struct("status"))
        .transform(lambda df: df.filter("NOT status <=> before.status"))
        .scan(period_no=position(), after=lead_struct("event_time"))
        .rows.selectExpr(
            "trip_id",
            "period_no",
            "status",
            "event_time AS valid_from",
            "after.event_time AS valid_to",
            "after IS NULL AS is_current",
        )
    )


def trip_status_periods(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build the table of status validity periods for each trip."""
    return write_table(
        build_status_periods(read_table(spark, data_dir, "lifecycle_history")), output
    )
