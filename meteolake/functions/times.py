"""Arithmetic on UTC `TIMESTAMP_NTZ` values that does not depend on the session time zone.

`date_trunc`, `date_format` and `timestampdiff` interpret these values in the session time zone, which shifts those
inside a daylight-saving gap by an hour. The expressions here avoid those functions.
"""

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

_EPOCH = datetime(1970, 1, 1)


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime."""
    return datetime.now(timezone.utc).replace(tzinfo=None)


def time_literal(time: datetime) -> Column:
    """Build a `TIMESTAMP_NTZ` literal in UTC. A naive `time` is assumed to be UTC already."""
    if time.tzinfo is not None:
        time = time.astimezone(timezone.utc).replace(tzinfo=None)
    return F.expr(f"TIMESTAMP_NTZ '{time.isoformat()}'")


def from_epoch(offset: Column, unit: str = "SECOND") -> Column:
    """Return the timestamp `offset` units after the Unix epoch."""
    return F.timestamp_add(unit, offset, time_literal(_EPOCH))


def current_time() -> Column:
    """Return the UTC start time of the current query or micro-batch."""
    return from_epoch(F.unix_micros(F.current_timestamp()), "MICROSECOND")


def epoch_seconds(time: Column) -> Column:
    """Return whole seconds since the Unix epoch, rounded down."""
    # The cast truncates towards zero, so measure from year 1 to keep every difference positive.
    return (time - time_literal(datetime.min)).cast("long") - int(
        (_EPOCH - datetime.min).total_seconds()
    )


def period_number(time: Column, duration: timedelta) -> Column:
    """Return the index of the period of the given `duration` that contains `time`, counted from the Unix epoch."""
    if duration.microseconds or duration <= timedelta(0):
        raise ValueError(
            f"A period must be a positive number of whole seconds, not {duration}"
        )
    return F.floor(epoch_seconds(time) / duration.total_seconds())


def hour_start(time: Column) -> Column:
    """Truncate `time` to the hour."""
    return from_epoch(period_number(time, HOUR), "HOUR")


def seconds_between(start: Column, end: Column) -> Column:
    """Return `end` minus `start` in fractional seconds."""
    return (end - start).cast("decimal(18, 6)").cast("double")


def local_time(time: Column, offset_seconds: Column) -> Column:
    """Convert `time` to local time by adding a UTC offset in seconds. A null offset is treated as 0."""
    return F.timestamp_add("SECOND", F.coalesce(offset_seconds, F.lit(0)), time)


def iso_text(time: Column) -> Column:
    """Format `time` as an ISO 8601 string, e.g. `2024-03-13T08:04:53.412100Z`."""
    text = time.cast("string")
    fraction = F.rpad(text.substr(21, 6), 6, "0")
    return F.concat(
        text.substr(1, 10),
        F.lit("T"),
        text.substr(12, 8),
        F.lit("."),
        fraction,
        F.lit("Z"),
    )
