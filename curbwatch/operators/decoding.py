"""Decode topic messages into typed rows. Supports both batch and streaming DataFrames."""

import math
from collections.abc import Sequence
from functools import reduce
from operator import and_, getitem

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from curbwatch.functions.payloads import (
    STRICT_JSON,
    starts_with_object,
    enforce_strict_types,
)
from curbwatch.functions.times import parse_iso_timestamp
from curbwatch.functions.values import evaluate_once
from curbwatch.schemas import GEO_EVENT, LIFECYCLE_EVENT, PAYMENT_EVENT, get_leaf_fields

# Sort key for stream delivery order; unique within a topic.
DELIVERY_ORDER = ("msg_timestamp", "msg_partition", "msg_offset")
# The columns that identify a message within its topic.
MESSAGE_ID = ("msg_partition", "msg_offset")

_REJECTED = "_rejected"


def decode(
    messages: DataFrame, schema: StructType, fields: Sequence[str] | None = None
) -> DataFrame:
    """Parse each message's JSON payload and add its fields as columns, limited to `fields` if given.

    No message is dropped. A type mismatch makes that field null, and a payload that doesn't begin with a
    complete JSON object makes all fields null. The extra `had_errors` column flags complete objects in
    which a value was rejected.
    """
    selected_fields = [
        field for field in schema if fields is None or field.name in fields
    ]
    parse_schema = StructType([*selected_fields, StructField(_REJECTED, StringType())])
    options = {"columnNameOfCorruptRecord": _REJECTED, **STRICT_JSON}
    parsed = F.from_json(F.col("msg_value").cast("string"), parse_schema, options)
    double_paths = [
        path
        for path, data_type in get_leaf_fields(parse_schema)
        if isinstance(data_type, DoubleType)
    ]

    def validate_record(record: Column) -> Column:
        # The parser returns partial results for some truncated payloads and accepts some invalid doubles, so payloads
        # with a rejected or infinite value are revalidated. Valid payloads are parsed only once.
        finite_checks = (
            ~F.abs(reduce(getitem, path, record)).eqNullSafe(math.inf)
            for path in double_paths
        )
        revalidated = (
            enforce_strict_types(record, "msg_value", parse_schema)
            if double_paths
            else record
        )
        is_valid = reduce(and_, finite_checks, record[_REJECTED].isNull())
        return F.when(is_valid, record).when(
            starts_with_object("msg_value"), revalidated
        )

    # The `inline` generator ensures the payload is parsed once; otherwise each downstream filter would reparse it.
    expanded = messages.select(
        *messages.columns, F.inline(F.transform(F.array(parsed), validate_record))
    )
    return expanded.withColumn("had_errors", F.isnotnull(_REJECTED)).drop(_REJECTED)


def flatten(df: DataFrame) -> DataFrame:
    """Flatten struct fields into top-level columns, so that `origin.lat` becomes `origin_lat`."""
    return df.selectExpr(
        *(
            f"`{'`.`'.join(path)}` AS `{'_'.join(path)}`"
            for path, _ in get_leaf_fields(df.schema)
        )
    )


def geo_rows(messages: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Decode each GPS message into an archive row: the `keep` columns, the nine fields and the broker timestamp."""
    decoded = decode(messages, GEO_EVENT)
    return decoded.selectExpr(*keep, *GEO_EVENT.names, "msg_timestamp AS kafka_ts")


def lifecycle_rows(messages: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Decode each lifecycle message into an archive row: the `keep` columns and the nineteen flattened fields."""
    return flatten(
        decode(messages, LIFECYCLE_EVENT).selectExpr(*keep, *LIFECYCLE_EVENT.names)
    )


def decode_payments(messages: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Decode each payment message into an archive row: the `keep` columns and the eleven fields."""
    return decode(messages, PAYMENT_EVENT).selectExpr(*keep, *PAYMENT_EVENT.names)


def with_event_time(df: DataFrame) -> DataFrame:
    """Add `event_time`, parsed from `timestamp_utc`, and drop rows where it cannot be parsed."""
    return df.withColumn(
        "event_time", evaluate_once(parse_iso_timestamp("timestamp_utc"))
    ).filter("event_time IS NOT NULL")
