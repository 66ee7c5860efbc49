"""Detect schema drift by profiling the fields and types producers send, including those the fixed schemas ignore."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbwatch.functions.payloads import parse_top_level_fields, mask_json_values
from curbwatch.operators.decoding import decode
from curbwatch.schemas import COMMON_FIELDS, PAYLOAD_SCHEMAS
from curbwatch.sources.tables import read_all_messages


def profile_payloads(messages: DataFrame) -> DataFrame:
    """Return message counts and first/last seen times per `feed`, schema version, top-level field and JSON type.

    Millions of messages share the same shape (field names and types), so messages are aggregated by shape first
    and only the distinct shapes are parsed.
    """
    payload_shapes = messages.groupBy(
        "feed", mask_json_values("msg_value", "schema_version").alias("msg_value")
    ).agg(
        F.count("*").alias("n"),
        F.min("msg_timestamp").alias("first"),
        F.max("msg_timestamp").alias("last"),
    )
    fields = (
        decode(payload_shapes, COMMON_FIELDS, ["schema_version"])
        .withColumn("fields", parse_top_level_fields("msg_value"))
        # A non-outer explode adds an inferred filter, which would be pushed down and parse every raw message.
        .selectExpr("*", "posexplode_outer(fields.name) AS (place, field_name)")
        # Keep only the last occurrence of a duplicate field name.
        .filter(
            "array_contains(slice(fields.name, place + 2, size(fields)), field_name) <=> false"
        )
        .withColumn("json_type", F.expr("fields[place].json_type"))
    )
    known_fields = [
        f"{feed}.{name}"
        for feed, schema in PAYLOAD_SCHEMAS.items()
        for name in schema.names
    ]
    is_known = (
        F.concat_ws(".", "feed", "field_name").isin(known_fields).alias("is_known")
    )
    return fields.groupBy(
        "feed", "schema_version", "field_name", "json_type", is_known
    ).agg(
        F.sum("n").alias("messages"),
        F.min("first").alias("first_seen"),
        F.max("last").alias("last_seen"),
    )


def payload_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the payload fields and JSON types observed per topic and schema version."""
    return profile_payloads(read_all_messages(spark, data_dir))
