"""Convert JSON values from strings to typed columns. Invalid input returns null."""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from meteolake.functions.times import from_epoch, time_literal

# Spark's casts also accept "12d", "0x1p3", "Infinity" or "2024", so input is validated against these patterns first.
_NUMBER_PATTERN = r"\A[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d{1,3})?\z"
_ISO_TIME_PATTERN = r"\A(\d{4}-\d\d-\d\d[T ]\d\d:\d\d(?::\d\d(?:\.\d+)?)?)(?:Z|[+-](?:[01]\d|2[0-3])(?::?[0-5]\d)?)?\z"

_MAX_EPOCH_SECONDS = 253_402_300_799


def to_double(text: Column) -> Column:
    """Parse a string as a finite double."""
    value = text.try_cast("double")
    return F.when((F.abs(value) < float("inf")) & text.rlike(_NUMBER_PATTERN), value)


def to_bigint(text: Column) -> Column:
    """Parse a string as a 64-bit integer, rounding half away from zero."""
    return F.when(
        text.rlike(_NUMBER_PATTERN), text.try_cast("decimal(20, 0)").try_cast("bigint")
    )


def to_int(text: Column) -> Column:
    """Parse a string as a 32-bit integer, rounding half away from zero."""
    return to_bigint(text).try_cast("int")


def epoch_to_time(text: Column) -> Column:
    """Parse epoch seconds as a UTC timestamp, limited to years 1970 to 9999 to reject milliseconds sent by mistake."""
    seconds = to_bigint(text)
    return F.when(seconds.between(0, _MAX_EPOCH_SECONDS), from_epoch(seconds))


def iso_to_time(text: Column) -> Column:
    """Parse an ISO datetime with `Z`, an offset or no zone (assumed UTC) as a UTC timestamp in years 1 to 9999."""
    local_time = F.regexp_extract(text, _ISO_TIME_PATTERN, 1)
    zone = F.replace(F.substr(text, F.length(local_time) + 1), F.lit(":"))
    offset_minutes = zone.substr(2, 2).try_cast("int") * 60 + F.rpad(
        zone.substr(4, 2), 2, "0"
    ).try_cast("int")
    minutes_to_utc = (
        F.when(zone.startswith("-"), offset_minutes)
        .when(zone.startswith("+"), -offset_minutes)
        .otherwise(0)
    )
    utc_time = F.timestamp_add(
        "MINUTE", minutes_to_utc, local_time.try_cast("timestamp_ntz")
    )
    return F.when(
        utc_time.between(time_literal(datetime.min), time_literal(datetime.max)),
        utc_time,
    )
