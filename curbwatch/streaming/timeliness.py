"""Clock skew filtering and watermark delays for event-time streams."""

from collections.abc import Sequence
from datetime import timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbwatch.functions.times import seconds_between
from curbwatch.operators.decoding import decode, with_event_time
from curbwatch.schemas import PAYLOAD_SCHEMAS, Feed
from curbwatch.streaming.app import StreamApp

# Maximum difference between event time and broker time. Beyond it, the event is too late or the device clock is wrong.
CLOCK_TOLERANCE = timedelta(hours=1)
# The latest event may be a full tolerance ahead of broker time and the next a full tolerance behind. Covering both
# ensures that the watermark never drops a timely message, so results don't depend on batch boundaries.
EVENT_TIME_DELAY = 2 * CLOCK_TOLERANCE
# Trigger interval for streams that already have hours of latency and re-read stored rows in every batch.
SLOW_TRIGGER_INTERVAL = "15 minutes"


def is_timely() -> Column:
    """Return whether `event_time` is within `CLOCK_TOLERANCE` of the broker timestamp."""
    return (
        F.abs(seconds_between("event_time", "msg_timestamp"))
        <= CLOCK_TOLERANCE.total_seconds()
    )


def read_timely_events(app: StreamApp, feed: Feed, fields: Sequence[str]) -> DataFrame:
    """Read a topic's messages that are within the clock tolerance, with `event_time` and the given payload fields.

    The filter runs before any watermark, so a device clock set far in the future can't make other messages late.
    """
    decoded = decode(
        app.messages(feed), PAYLOAD_SCHEMAS[feed], ["timestamp_utc", *fields]
    )
    return with_event_time(decoded).filter(is_timely())


def emit_elapsed_periods(
    app: StreamApp, streams: Sequence[DataFrame], time_column: str, delay: timedelta
) -> DataFrame:
    """Emit periods of `time_column` once every stream is `delay` past them, acting as a global timer.

    Each input row falls in exactly one period, from `since` to `until`.
    """
    return (
        reduce(
            DataFrame.union,
            (
                app.watermark(df.select(time_column), time_column, delay)
                for df in streams
            ),
        )
        .groupBy(F.window(time_column, "5 minutes"))
        .agg(F.min(time_column).alias("since"), F.max(time_column).alias("until"))
        .drop("window")
    )
