"""Recover GPS points from messages that failed validation."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from curbwatch.functions.geo import valid_position
from curbwatch.functions.times import parse_iso_timestamp, seconds_between
from curbwatch.functions.values import hashed_uuid
from curbwatch.operators.decoding import MESSAGE_ID
from curbwatch.operators.screening import validate_geo_messages, get_rejected_messages
from curbwatch.schemas import GEO_EVENT, Feed
from curbwatch.sources.tables import read_messages

# Less than the smallest offset between two time zones, so a local time is never mistaken for UTC.
_MAX_INFERRED_TIME_ERROR_S = 600


def salvage_points(quarantine: DataFrame) -> DataFrame:
    """Reparse quarantined messages leniently and set `is_recovered` on those that yield a complete point.

    Only unambiguous errors are repaired: an object wrapped in an array, differently cased field names, quoted
    numbers, longitudes in the 0 to 360 range, and timestamps in epoch milliseconds or without a time zone. A missing
    trip ID falls back to the message key, and a missing event ID is derived from the partition and offset.
    """
    unwrapped = F.regexp_replace(F.col("msg_value").cast("string"), r"\A\s*\[", "")
    parsed = quarantine.withColumn(
        "entries", F.map_entries(F.from_json(unwrapped, "map<string, string>"))
    )
    raw_fields = parsed.withColumns(
        {name: _extract_field_text(name) for name in GEO_EVENT.names}
    )
    lon = F.col("lon").try_cast("double")
    fallback_time = F.when(
        F.abs(seconds_between("guess", "msg_timestamp")) <= _MAX_INFERRED_TIME_ERROR_S,
        F.col("guess"),
    )
    repaired = raw_fields.withColumn(
        "guess", _parse_timestamp_leniently("timestamp_utc")
    ).select(
        *MESSAGE_ID,
        "reason",
        F.coalesce(
            "event_id", hashed_uuid(F.concat_ws(":", F.lit("geo"), *MESSAGE_ID))
        ).alias("event_id"),
        F.coalesce(parse_iso_timestamp("timestamp_utc"), fallback_time).alias(
            "event_time"
        ),
        F.expr(
            "coalesce(trip_id, nullif(try_validate_utf8(string(msg_key)), '')) AS trip_id"
        ),
        "user_id",
        "driver_id",
        F.col("lat").try_cast("double").alias("lat"),
        F.when((lon > 180) & (lon <= 360), lon - 360).otherwise(lon).alias("lon"),
        "status",
    )
    is_complete = F.isnotnull("event_time") & F.isnotnull("trip_id") & valid_position()
    return repaired.withColumn("is_recovered", is_complete.eqNullSafe(True))


def _extract_field_text(name: str) -> Column:
    """Return a field's last non-empty value, ignoring case and underscores in the field name."""
    predicate = f"replace(lower(entry.key), '_', '') = '{name.replace('_', '')}' AND entry.value != ''"
    return F.expr(f"try_element_at(filter(entries, entry -> {predicate}), -1).value")


def _parse_timestamp_leniently(column_name: str) -> Column:
    value = F.col(column_name)
    return F.when(
        value.rlike(r"\A\d{13}\z"), F.timestamp_millis(value.try_cast("long"))
    ).when(
        value.rlike(r"\A\d{4}-\d\d-\d\d[ T]\d\d:\d\d:\d\d(\.\d+)?\z"),
        F.concat(value, F.lit("Z")).try_cast("timestamp"),
    )


def geo_quarantine_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each GPS message that fails validation, with any point data that can be recovered from it."""
    return salvage_points(
        get_rejected_messages(
            validate_geo_messages(read_messages(spark, data_dir, Feed.GEO))
        )
    )
