"""Schemas of the messages and tables that the library reads and writes."""

from enum import StrEnum

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

_TEXT = StringType()
_DOUBLE = DoubleType()
_INSTANT = TimestampType()


class Feed(StrEnum):
    """The three input topics."""

    GEO = "geo"
    LIFECYCLE = "lifecycle"
    PAYMENT = "payment"


def _build_struct(*base_fields: StructField, **fields: DataType) -> StructType:
    return StructType(
        [*base_fields, *(StructField(name, dtype) for name, dtype in fields.items())]
    )


def get_leaf_fields(schema: StructType) -> list[tuple[tuple[str, ...], DataType]]:
    """Return the path and data type of every non-struct field, including nested ones, in column order."""
    leaf_fields = []
    for field in schema:
        if isinstance(field.dataType, StructType):
            leaf_fields += [
                ((field.name, *path), dtype)
                for path, dtype in get_leaf_fields(field.dataType)
            ]
        else:
            leaf_fields.append(((field.name,), field.dataType))
    return leaf_fields


MESSAGE = _build_struct(
    msg_partition=IntegerType(),
    msg_offset=LongType(),
    msg_timestamp=_INSTANT,
    msg_key=BinaryType(),
    msg_value=BinaryType(),
)

# JSON payload schemas shared with producers and consumers. Field names, types and order define the wire format.
GEO_EVENT = _build_struct(
    event_id=_TEXT,
    timestamp_utc=_TEXT,
    trip_id=_TEXT,
    user_id=_TEXT,
    driver_id=_TEXT,
    lat=_DOUBLE,
    lon=_DOUBLE,
    status=_TEXT,
    schema_version=_TEXT,
)
PLACE = _build_struct(lat=_DOUBLE, lon=_DOUBLE, city=_TEXT, country=_TEXT)
LIFECYCLE_EVENT = _build_struct(
    event_id=_TEXT,
    event_type=_TEXT,
    timestamp_utc=_TEXT,
    trip_id=_TEXT,
    user_id=_TEXT,
    driver_id=_TEXT,
    ride_type=_TEXT,
    status=_TEXT,
    origin=PLACE,
    destination=PLACE,
    estimated_price=_DOUBLE,
    currency=_TEXT,
    schema_version=_TEXT,
)
PAYMENT_EVENT = _build_struct(
    payment_id=_TEXT,
    timestamp_utc=_TEXT,
    trip_id=_TEXT,
    user_id=_TEXT,
    driver_id=_TEXT,
    card_id=_TEXT,
    amount=_DOUBLE,
    currency=_TEXT,
    lat=_DOUBLE,
    lon=_DOUBLE,
    schema_version=_TEXT,
)
ALERT_EVENT = _build_struct(
    event_id=_TEXT,
    source_event_id=_TEXT,
    source_timestamp_utc=_TEXT,
    alert_timestamp_utc=_TEXT,
    trip_id=_TEXT,
    user_id=_TEXT,
    driver_id=_TEXT,
    lat=_DOUBLE,
    lon=_DOUBLE,
    risk_alert=BooleanType(),
    risk_score=_DOUBLE,
    reason=_TEXT,
    schema_version=_TEXT,
)
ZONE_ALERT_EVENT = _build_struct(
    *ALERT_EVENT, zone_id=LongType(), msg_partition=IntegerType(), msg_offset=LongType()
)

PAYLOAD_SCHEMAS = {
    Feed.GEO: GEO_EVENT,
    Feed.LIFECYCLE: LIFECYCLE_EVENT,
    Feed.PAYMENT: PAYMENT_EVENT,
}
COMMON_FIELDS = _build_struct(
    *(
        field
        for field in GEO_EVENT
        if all(field in schema for schema in PAYLOAD_SCHEMAS.values())
    )
)

GEO_ARCHIVE = _build_struct(*GEO_EVENT, kafka_ts=_INSTANT)
LIFECYCLE_ARCHIVE = _build_struct(
    **{"_".join(path): dtype for path, dtype in get_leaf_fields(LIFECYCLE_EVENT)}
)
DANGER_ZONE = _build_struct(
    zone_id=LongType(),
    zone_name=_TEXT,
    city=_TEXT,
    hazard=_TEXT,
    ring=ArrayType(_build_struct(lat=_DOUBLE, lon=_DOUBLE)),
)
PAYMENT_REVIEW = _build_struct(
    review_id=LongType(), payment_id=_TEXT, reviewed_at=_INSTANT, is_fraud=BooleanType()
)

# Each table is stored in the data directory as a Parquet file or directory named `<name>.parquet`.
TABLE_SCHEMAS = {
    "geo_messages": MESSAGE,
    "lifecycle_messages": MESSAGE,
    "payment_messages": MESSAGE,
    "geo_history": GEO_ARCHIVE,
    "lifecycle_history": LIFECYCLE_ARCHIVE,
    "payment_history": PAYMENT_EVENT,
    "danger_zones": DANGER_ZONE,
    "payment_reviews": PAYMENT_REVIEW,
}
