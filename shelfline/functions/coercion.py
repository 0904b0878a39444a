"""Lenient casts from source strings to typed columns. Invalid input yields null, never an error.

A failed cast throws a costly exception inside the JVM, so the format is validated before casting.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    concat,
    left,
    length,
    lit,
    substring,
    timestamp_add,
    when,
    year,
)

_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_TIME_PATTERN = r"\d\d:\d\d(?::\d\d(?:\.\d{1,9})?)?"
_UTC_OFFSET_PATTERN = r"[+-](?:(?:0\d|1[0-7]):[0-5]\d|18:00)"


def cast_if_matches(text: Column, pattern: str, data_type: str) -> Column:
    """Cast ``text`` to ``data_type`` if it fully matches ``pattern``; otherwise return null."""
    return when(text.rlike(rf"\A(?:{pattern})\z"), text.try_cast(data_type))


def coerce_year(text: Column) -> Column:
    """Parse a year of up to four digits, allowing a sign, leading zeros and whitespace padding."""
    return cast_if_matches(text, r"\s*+[+-]?0*\d{1,4}\s*+", "int")


def coerce_date(text: Column) -> Column:
    """Parse a valid date in strict YYYY-MM-DD format."""
    return cast_if_matches(text, _DATE_PATTERN, "date")


def coerce_timestamp(text: Column) -> Column:
    """Parse an ISO 8601 date or timestamp as a UTC ``timestamp_ntz``, ignoring the session zone.

    Values without an offset are treated as UTC. Fractional seconds are truncated to microseconds.
    """
    sign = substring(text, -6, 1)
    has_offset = (length(text) > len("YYYY-MM-DD")) & sign.isin("+", "-")
    hours, minutes = (
        concat(sign, substring(text, pos, 2)).try_cast("int") for pos in (-5, -2)
    )
    local_ts = left(text, length(text) - len("+HH:MM")).try_cast("timestamp_ntz")
    utc_ts = timestamp_add("MINUTE", -(60 * hours + minutes), local_ts)
    # Applying the offset can push a boundary date outside the years 0001-9999.
    in_range = substring(text, 1, 4).between("0002", "9998") | year(utc_ts).between(
        1, 9999
    )
    no_offset_ts = btrim(text, lit("Z")).try_cast("timestamp_ntz")
    is_iso = text.rlike(
        rf"\A{_DATE_PATTERN}(?:[T ]{_TIME_PATTERN}(?:Z|{_UTC_OFFSET_PATTERN})?)?\z"
    )
    return when(is_iso, when(~has_offset, no_offset_ts).when(in_range, utc_ts))
