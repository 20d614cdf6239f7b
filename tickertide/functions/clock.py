"""Column expressions for local wall-clock timestamps (``timestamp_ntz``).

Built-ins such as ``date_trunc`` and ``date_format`` convert through the session time zone and shift timestamps that
fall into a daylight-saving gap. These expressions avoid that conversion, so results are the same on every cluster.
"""

from datetime import datetime, time, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME_PATTERN = r"[0-9]{2}:[0-9]{2}:[0-9]{2}"


def _to_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def _epoch() -> Column:
    return F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")


def timestamp_ntz_literal(moment: datetime) -> Column:
    """Create a ``timestamp_ntz`` literal. Plain ``lit`` would interpret the datetime in the system time zone."""
    return F.lit(str(moment)).cast("timestamp_ntz")


def capture_day() -> Column:
    """Derive the ``day`` column from the ingestion timestamp."""
    return F.col("ingest_ts").cast("date").alias("day")


def format_day_label(day: Column | str) -> Column:
    """Format a date as ``yyyy_MM_dd`` for file names, subjects and reports."""
    return F.replace(_to_column(day).cast("string"), F.lit("-"), F.lit("_"))


def format_timestamp(moment: Column | str) -> Column:
    """Format a timestamp as ``yyyy-MM-dd HH:mm:ss``."""
    return F.substring(_to_column(moment).cast("string"), 1, 19)


def clock_text(moment: Column | str) -> Column:
    """Format a timestamp as ``HH:mm:ss``."""
    return F.substring(_to_column(moment).cast("string"), 12, 8)


def to_second(moment: Column | str) -> Column:
    """Truncate a timestamp to whole seconds."""
    moment = _to_column(moment)
    truncated = F.timestamp_add("SECOND", epoch_seconds(moment), _epoch())
    return F.when(truncated > moment, truncated - timedelta(seconds=1)).otherwise(
        truncated
    )


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the number of whole seconds from ``start`` to ``end``."""
    return (_to_column(end) - _to_column(start)).cast("long")


def epoch_seconds(moment: Column | str) -> Column:
    """Return the number of whole wall-clock seconds since 1970-01-01 00:00:00."""
    return seconds_between(_epoch(), moment)


def time_bucket(moment: Column | str, width: timedelta = timedelta(hours=1)) -> Column:
    """Return the index of the timestamp's fixed-width bucket. The index is non-decreasing over time."""
    return F.floor(epoch_seconds(moment) / int(width.total_seconds()))


def is_before_time_of_day(moment: Column | str, cutoff: time) -> Column:
    """Check whether the time of day is strictly before ``cutoff``."""
    moment = _to_column(moment)
    since_midnight = timedelta(
        hours=cutoff.hour, minutes=cutoff.minute, seconds=cutoff.second
    )
    return moment < moment.cast("date").cast("timestamp_ntz") + since_midnight


def parse_day(text: Column) -> Column:
    """Parse a date in strict ``yyyy-MM-dd`` format, returning null if it is invalid."""
    return F.when(text.rlike(rf"\A{_DATE_PATTERN}\z"), text.try_cast("date"))


def parse_day_label(text: Column) -> Column:
    """Parse a label produced by :func:`format_day_label`, returning null for an invalid date."""
    return parse_day(F.replace(text, F.lit("_"), F.lit("-")))


def parse_moment(text: Column) -> Column:
    """Parse a timestamp in strict ``yyyy-MM-dd HH:mm:ss`` format, returning null if it is invalid."""
    return F.when(
        text.rlike(rf"\A{_DATE_PATTERN} {_TIME_PATTERN}\z"),
        text.try_cast("timestamp_ntz"),
    )


def to_event_time(moment: Column | str) -> Column:
    """Interpret wall-clock time as UTC. Watermarks need an instant, and this aligns daily windows to local midnight."""
    return F.timestamp_seconds((_to_column(moment) - _epoch()).cast("decimal(18,6)"))


def from_event_time(event_time: Column | str) -> Column:
    """Convert an event time back to wall-clock time; the inverse of :func:`to_event_time`."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(event_time), _epoch())
