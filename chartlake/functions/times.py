"""HL7 timestamp parsing and date arithmetic, always in UTC regardless of the session time zone."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    concat,
    date_from_unix_date,
    lit,
    pmod,
    regexp_extract,
    substr,
    substring,
    timestamp_micros,
    trunc,
    try_to_timestamp,
    unix_micros,
    when,
    year,
)

from chartlake.functions.values import matches

# Second-precision HL7 timestamp, the only format that the gold tables accept.
HL7_SECONDS_FORMAT = "yyyyMMddHHmmss"

_HL7_TIMESTAMP_PATTERN = (
    r"(?:[0-9]{14}\.[0-9]{1,6}|[0-9]{4}(?:[0-9]{2}){0,5})(?:[+-][0-9]{4})?"
)
_PRECISION_BY_LENGTH = {
    4: "year",
    6: "month",
    8: "day",
    10: "hour",
    12: "minute",
    14: "second",
}
_TIMESTAMP_PADDING = "00000101000000.000000"
_MICROSECOND = timedelta(microseconds=1)


def full_time(text: Column) -> Column:
    """Parse a 14-digit HL7 timestamp as UTC, returning null for any other input."""
    timestamp = try_to_timestamp(concat(text, lit("Z")), lit(HL7_SECONDS_FORMAT + "X"))
    return when(matches(text, "[0-9]{14}"), timestamp)


def any_precision_time(text: Column) -> Column:
    """Parse an HL7 timestamp with any precision and UTC offset, returning null if it is invalid.

    Missing fields default to their minimum value, and a missing offset means UTC. Years before 1000
    and the year 9999 are placeholders in clinical systems and are treated as invalid.
    """
    local_time = _extract_local_time(text)
    offset = _extract_utc_offset(text)
    padded = concat(
        local_time, substr(lit(_TIMESTAMP_PADDING), F.length(local_time) + 1)
    )
    with_offset = concat(padded, when(offset == "", "+0000").otherwise(offset))
    is_valid = matches(text, _HL7_TIMESTAMP_PATTERN) & substring(text, 1, 4).between(
        "1000", "9998"
    )
    return when(
        is_valid, try_to_timestamp(with_offset, lit(HL7_SECONDS_FORMAT + ".SSSSSSxx"))
    )


def time_precision(text: Column) -> Column:
    """Return the precision of a valid HL7 timestamp, from ``year`` to ``fraction``."""
    local_time_length = F.length(_extract_local_time(text))
    cases = [
        when(local_time_length == length, name)
        for length, name in _PRECISION_BY_LENGTH.items()
    ]
    return coalesce(*cases, lit("fraction"))


def has_zone(text: Column) -> Column:
    """Check whether a valid HL7 timestamp ends with a UTC offset."""
    return _extract_utc_offset(text) != ""


def _extract_local_time(text: Column) -> Column:
    return regexp_extract(text, "^[0-9.]*", 0)


def _extract_utc_offset(text: Column) -> Column:
    return regexp_extract(text, "[+-][0-9]{4}$", 0)


def time_bucket(timestamp: Column, width: timedelta) -> Column:
    """Return the index of the fixed-width bucket containing a timestamp, from the Unix epoch."""
    return _floor_to_units(unix_micros(timestamp), width)


def elapsed_units(start: Column, end: Column, unit: timedelta) -> Column:
    """Return the number of whole units from ``start`` to ``end``, rounded down."""
    return _floor_to_units(unix_micros(end) - unix_micros(start), unit)


def add_duration(timestamp: Column, duration: timedelta) -> Column:
    """Add an exact duration to a timestamp, unaffected by daylight saving time."""
    return timestamp_micros(unix_micros(timestamp) + duration // _MICROSECOND)


def utc_date(timestamp: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(time_bucket(timestamp, timedelta(days=1)).cast("int"))


def utc_month(timestamp: Column) -> Column:
    """Return the first day of a timestamp's UTC month."""
    return trunc(utc_date(timestamp), "month")


def utc_year(timestamp: Column) -> Column:
    """Return the UTC year of a timestamp."""
    return year(utc_date(timestamp))


def _floor_to_units(micros: Column, unit: timedelta) -> Column:
    unit_micros = lit(unit // _MICROSECOND)
    return call_function("div", micros - pmod(micros, unit_micros), unit_micros)
