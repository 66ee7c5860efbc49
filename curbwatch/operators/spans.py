"""Time ranges for filtering reads of stored data."""

from __future__ import annotations

from datetime import timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class TimeSpan(NamedTuple):
    """An inclusive time range from `first_us` to `last_us`, in microseconds since the Unix epoch."""

    first_us: int
    last_us: int

    @classmethod
    def of(cls, df: DataFrame, start_col: str, end_col: str) -> TimeSpan | None:
        """Return the span from the earliest `start_col` to the latest `end_col`, or None if `df` is empty."""
        first_us, last_us = df.agg(
            F.unix_micros(F.min(start_col)), F.unix_micros(F.max(end_col))
        ).first()
        return None if first_us is None else cls(first_us, last_us)

    def widened(self, before: timedelta, after: timedelta) -> TimeSpan:
        return TimeSpan(
            self.first_us - before // timedelta.resolution,
            self.last_us + after // timedelta.resolution,
        )

    def overlaps(self, other: TimeSpan) -> bool:
        return self.first_us <= other.last_us and other.first_us <= self.last_us

    def covers(self, time_col: str) -> Column:
        return F.col(time_col).between(
            *(F.timestamp_micros(F.lit(bound_us)) for bound_us in self)
        )
