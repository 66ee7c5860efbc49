"""Validation of GPS messages. These transformations support both batch and streaming DataFrames."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbwatch.functions.geo import valid_position
from curbwatch.functions.payloads import parse_top_level_fields
from curbwatch.functions.times import parse_iso_timestamp
from curbwatch.functions.values import is_not_true, is_null_or_empty
from curbwatch.operators.decoding import MESSAGE_ID, decode
from curbwatch.schemas import GEO_EVENT, MESSAGE


def validate_geo_messages(messages: DataFrame) -> DataFrame:
    """Decode messages and add `event_time`, `payload_bytes` and `outcome` (the first failed check, or `ok`)."""
    decoded = decode(messages, GEO_EVENT).withColumns(
        {
            "payload_bytes": F.octet_length("msg_value").cast("long"),
            "event_time": parse_iso_timestamp("timestamp_utc"),
            "suspect": F.expr("had_errors OR lat IS NULL OR lon IS NULL"),
        }
    )
    # Re-parse only suspect payloads, to distinguish malformed JSON from type mismatches.
    decoded = decoded.withColumn(
        "fields", F.when(F.col("suspect"), parse_top_level_fields("msg_value"))
    )
    outcome = (
        F.when(is_not_true(F.col("payload_bytes") > 0), "empty")
        .when(F.expr("suspect AND fields IS NULL"), "malformed")
        .when(_is_non_numeric("lat") | _is_non_numeric("lon"), "wrong_type")
        .when(is_null_or_empty("event_id") | is_null_or_empty("trip_id"), "missing_id")
        .when(F.isnull("event_time"), "bad_time")
        .when(is_not_true(valid_position()), "bad_position")
        .otherwise("ok")
    )
    return decoded.withColumn("outcome", outcome).drop(
        "had_errors", "suspect", "fields"
    )


def _is_non_numeric(field_name: str) -> Column:
    """Check whether the last occurrence of a JSON field is neither null nor a double."""
    last_field = F.expr(
        f"try_element_at(filter(fields, field -> field.name = '{field_name}'), -1)"
    )
    return ~last_field["json_type"].isin("null", "number") & is_not_true(
        last_field["text"].isin("NaN", "Infinity", "-Infinity")
    )


def get_valid_points(validated: DataFrame) -> DataFrame:
    """Return typed GPS points from the messages that passed validation."""
    columns = [
        *MESSAGE_ID,
        *GEO_EVENT.names,
        "event_time",
        "msg_timestamp AS kafka_ts",
        "payload_bytes",
    ]
    return validated.filter("outcome = 'ok'").selectExpr(*columns)


def get_rejected_messages(validated: DataFrame) -> DataFrame:
    """Return the raw messages that failed validation, each with its rejection `reason`."""
    columns = [
        *MESSAGE.names,
        "outcome AS reason",
        "event_id",
        "trip_id",
        "payload_bytes",
    ]
    return validated.filter("outcome != 'ok'").selectExpr(*columns)
