"""Retention policy that erases dormant riders' identity and location data while preserving accounting data."""

from collections.abc import Mapping
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from curbwatch.functions.times import parse_iso_timestamp
from curbwatch.operators.skew import join_group_stats
from curbwatch.schemas import Feed
from curbwatch.sources.tables import union_feeds, read_table, table_path
from curbwatch.storage import materialize, write_table

DEFAULT_ACTIVE_SINCE = datetime(2025, 2, 27, tzinfo=UTC)

# Maps each report column ("name type") to its candidate source columns.
_REPORT_COLUMNS = {
    "record_id string": ("event_id", "payment_id"),
    "timestamp_utc string": ("timestamp_utc",),
    "trip_id string": ("trip_id",),
    "user_id string": ("user_id",),
    "driver_id string": ("driver_id",),
    "card_id string": ("card_id",),
    "lat double": ("lat", "origin_lat"),
    "lon double": ("lon", "origin_lon"),
    "destination_lat double": ("destination_lat",),
    "destination_lon double": ("destination_lon",),
    "amount double": ("amount", "estimated_price"),
}


def erase_dormant_riders(
    archives: Mapping[Feed, DataFrame],
    active_since: datetime,
    output_dir: str | None = None,
) -> dict[Feed, DataFrame]:
    """Write redacted copies of the three archives as new tables in a data directory and return the written tables.

    A rider is dormant if none of their rows has a parseable timestamp at or after `active_since`. Erasure covers
    their rows and any rows on their trips with a null `user_id`. Affected GPS rows are dropped; in the other feeds,
    the rider ID, card ID and coordinates are set to null. Raises `RuntimeError` if a dormant rider is in the output.
    """
    is_recent = (
        (parse_iso_timestamp("timestamp_utc") >= active_since)
        .eqNullSafe(True)
        .alias("is_recent")
    )
    activity = union_feeds(
        lambda feed: archives[feed].select("user_id", "trip_id", is_recent)
    )
    rider_trips = activity.groupBy("user_id", "trip_id").agg(
        F.count("*").alias("n"), F.max("is_recent").alias("is_recent")
    )
    rider_trips = materialize(rider_trips, "row-owners")
    riders = (
        rider_trips.filter("user_id IS NOT NULL")
        .groupBy("user_id")
        .agg(F.max("is_recent").alias("is_active"))
    )
    dormant_riders = materialize(
        riders.filter("NOT is_active").select("user_id"), "dormant-riders"
    )

    dormant_trips = rider_trips.join(dormant_riders, "user_id", "left_semi")
    null_rider_trips = rider_trips.filter("user_id IS NULL").join(
        dormant_trips.select("trip_id").distinct(), "trip_id", "left_semi"
    )
    affected_keys = dormant_trips.unionByName(null_rider_trips).select(
        _rider_trip_key(), F.lit(True).alias("is_affected")
    )
    erasure_flags = materialize(
        rider_trips.select(_rider_trip_key(), "n").join(affected_keys, "owner", "left"),
        "erasure-verdicts",
    )

    output_tables = {}
    for feed, archive in archives.items():
        flagged = join_group_stats(
            archive.select("*", _rider_trip_key()), erasure_flags, ["owner"], "n"
        )
        pii_cols = [
            name
            for name in archive.columns
            if name in ("user_id", "card_id") or name.endswith(("lat", "lon"))
        ]
        is_unaffected = F.isnull("is_affected")
        masked = flagged.withColumns(
            {name: F.when(is_unaffected, F.col(name)) for name in pii_cols}
        )
        redacted = (
            flagged.filter(is_unaffected) if feed == Feed.GEO else masked
        ).select(*archive.columns)
        output_tables[feed] = write_table(
            redacted, output_dir and table_path(output_dir, f"{feed}_history")
        )

    remaining_riders = (
        union_feeds(lambda feed: output_tables[feed].select("user_id"))
        .select("user_id")
        .distinct()
    )
    if not remaining_riders.join(dormant_riders, "user_id", "left_semi").isEmpty():
        raise RuntimeError("A dormant rider is left in the erased archives")
    return output_tables


def _rider_trip_key() -> Column:
    """Build a null-safe composite join key from the rider and trip IDs."""
    return F.struct("user_id", "trip_id").alias("owner")


def dormant_rider_erasure(
    spark: SparkSession,
    data_dir: str,
    active_since: datetime = DEFAULT_ACTIVE_SINCE,
    output: str | None = None,
) -> DataFrame:
    """Write the three archives to `output` without dormant riders' personal data and return a combined report."""
    archives = {feed: read_table(spark, data_dir, f"{feed}_history") for feed in Feed}
    redacted = erase_dormant_riders(archives, active_since, output)

    def select_report_columns(feed: Feed) -> DataFrame:
        columns = []
        for (name, data_type), candidates in zip(
            map(str.split, _REPORT_COLUMNS), _REPORT_COLUMNS.values()
        ):
            source_col = next(
                (
                    candidate
                    for candidate in candidates
                    if candidate in redacted[feed].columns
                ),
                "NULL",
            )
            columns.append(f"{data_type}({source_col}) AS {name}")
        return redacted[feed].selectExpr("'' AS feed", *columns)

    return union_feeds(select_report_columns)
