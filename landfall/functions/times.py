"""Time arithmetic in UTC, independent of the session time zone."""

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)
MILLISECOND = timedelta(milliseconds=1)
SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

# Options for JSON and CSV. Spark's default formats truncate timestamps to milliseconds.
EXACT_TIME_OPTIONS = {
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def to_micros(duration: timedelta) -> int:
    return duration // timedelta(microseconds=1)


def epoch_micros(moment: datetime) -> int:
    """Return microseconds since the Unix epoch. Naive datetimes are treated as UTC."""
    return to_micros(moment.replace(tzinfo=moment.tzinfo or timezone.utc) - EPOCH)


def from_epoch_micros(micros: int | None) -> datetime | None:
    return None if micros is None else EPOCH + timedelta(microseconds=micros)


def timestamp_literal(moment: datetime) -> Column:
    return F.timestamp_micros(F.lit(epoch_micros(moment)))


def time_bucket(timestamp: Column | str, width: timedelta) -> Column:
    """Return the timestamp's bucket index since the Unix epoch, with ``width`` in whole seconds."""
    return F.floor(F.unix_seconds(timestamp) / int(width.total_seconds()))


def time_bucket_start(timestamp: Column | str, width: timedelta) -> Column:
    """Return the start timestamp of the bucket assigned by :func:`time_bucket`."""
    return F.timestamp_micros(time_bucket(timestamp, width) * to_micros(width))


def to_utc_date(timestamp: Column | str) -> Column:
    return F.date_from_unix_date(time_bucket(timestamp, DAY).cast("int"))


def elapsed_units(start: Column | str, end: Column | str, unit: timedelta) -> Column:
    """Return the number of whole units from ``start`` to ``end``, floored even when negative."""
    elapsed_micros = F.unix_micros(end) - F.unix_micros(start)
    unit_micros = F.lit(to_micros(unit))
    return F.call_function(
        "div", elapsed_micros - F.pmod(elapsed_micros, unit_micros), unit_micros
    )


def gap_exceeds(start: Column | str, end: Column | str, max_gap: timedelta) -> Column:
    """Return whether ``end`` is more than ``max_gap`` after ``start``."""
    return F.unix_micros(end) - F.unix_micros(start) > to_micros(max_gap)
