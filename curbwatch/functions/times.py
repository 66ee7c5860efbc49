"""Timestamp parsing and bucketing. All functions use UTC, regardless of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

SECOND_US = 1_000_000
MINUTE_US = 60 * SECOND_US
HOUR_US = 60 * MINUTE_US
DAY_US = 24 * HOUR_US

_ISO_TIMESTAMP_PATTERN = (
    r"\A(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d{1,6})?(?:Z|[+-]\d\d:\d\d)\z"
)


def parse_iso_timestamp(col_name: str) -> Column:
    """Parse an ISO-8601 timestamp with a zone offset, returning null for any other input.

    A plain cast would also accept dates and timestamps without a zone, and infer the missing parts.
    """
    value = F.col(col_name)
    return F.when(value.rlike(_ISO_TIMESTAMP_PATTERN), value.try_cast("timestamp"))


def seconds_between(start: str, end: str) -> Column:
    """Return the fractional seconds from `start` to `end`; negative if `end` is earlier."""
    return F.expr(f"(unix_micros({end}) - unix_micros({start})) / 1e6")


def period_number(timestamp: str, period_us: int) -> Column:
    """Return the index of the fixed-length period containing `timestamp`, counted from the Unix epoch."""
    micros = f"unix_micros({timestamp})"
    return F.expr(f"({micros} - pmod({micros}, {period_us})) div {period_us}")


def utc_hour(timestamp: str) -> Column:
    """Truncate `timestamp` to the start of its UTC hour."""
    return F.timestamp_micros(period_number(timestamp, HOUR_US) * HOUR_US)


def utc_date(timestamp: str) -> Column:
    """Return the UTC date of `timestamp`."""
    return F.date_from_unix_date(period_number(timestamp, DAY_US).cast("int"))


def format_utc_timestamp(timestamp: str) -> Column:
    """Format `timestamp` as `yyyy-MM-dd HH:mm:ss`, plus any fractional seconds without trailing zeros."""
    utc_ntz = f"timestampadd(MICROSECOND, unix_micros({timestamp}), timestamp_ntz'1970-01-01')"
    return F.expr(f"cast({utc_ntz} AS string)")


def solar_hour_number(timestamp: str, lon: Column) -> Column:
    """Return whole epoch hours in local time, approximated by the nearest standard meridian without a zone lookup."""
    return period_number(timestamp, HOUR_US) + F.round(lon / 15).cast("long")


def is_weekend(epoch_hour: Column) -> Column:
    """Check whether an epoch hour falls on a Saturday or Sunday. The epoch, 1970-01-01, was a Thursday."""
    return F.pmod(F.floor(epoch_hour / 24), F.lit(7)).isin(2, 3)
