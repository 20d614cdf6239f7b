"""Helpers for epoch hours (wall-clock hours since 1970), the granularity at which corrections reread past input."""

from collections.abc import Collection, Iterable
from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickertide.functions.clock import timestamp_ntz_literal
from tickertide.sources.tables import get_partition_values

HOUR = timedelta(hours=1)

_EPOCH = datetime(1970, 1, 1)
_VALID_HOUR_RANGE = range(
    (datetime.min - _EPOCH) // HOUR, (datetime.max - _EPOCH) // HOUR + 1
)


def to_epoch_hour(timestamp: Column) -> Column:
    return F.unix_date(timestamp.cast("date")) * 24 + F.hour(timestamp)


def get_spanned_hours(df: DataFrame, start: Column, end: Column) -> set[int]:
    """Return all epoch hours from each row's ``start`` through its ``end``, within the valid datetime range."""
    hours = df.select(
        F.explode(F.sequence(to_epoch_hour(start), to_epoch_hour(end))).alias("hour")
    )
    return {
        hour
        for hour in get_partition_values(hours, "hour")
        if hour in _VALID_HOUR_RANGE
    }


def expand_to_adjacent_hours(hours: Iterable[int], radius: int) -> set[int]:
    """Return the given hours plus those up to ``radius`` hours before and after each."""
    return {
        h
        for hour in hours
        for h in range(hour - radius, hour + radius + 1)
        if h in _VALID_HOUR_RANGE
    }


def expand_to_day_start(hours: Iterable[int]) -> set[int]:
    """Return the given hours plus all earlier hours of the same days."""
    return {h for hour in hours for h in range(hour - hour % 24, hour + 1)}


def expand_to_full_days(hours: Iterable[int]) -> set[int]:
    """Return every hour of the days that contain the given hours."""
    return expand_to_day_start({hour - hour % 24 + 23 for hour in hours})


def day_of(hour: int) -> date:
    return (_EPOCH + hour * HOUR).date()


def within_hour_bounds(timestamp: Column, hours: Collection[int]) -> Column:
    """Build a range filter from the earliest through the latest of ``hours`` that supports predicate pushdown."""
    start = _EPOCH + min(hours) * HOUR
    end = _EPOCH + ((max(hours) + 1) * HOUR - timedelta.resolution)
    return timestamp.between(timestamp_ntz_literal(start), timestamp_ntz_literal(end))
