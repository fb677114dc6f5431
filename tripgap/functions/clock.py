"""Arithmetic on wall-clock (``timestamp_ntz``) timestamps.

``timestampdiff``, ``date_trunc`` and ``date_format`` convert through the session time zone, which shifts timestamps
that fall in a daylight-saving gap. The expressions here avoid that conversion.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    expr,
    lit,
    substring,
    trunc,
    unix_micros,
)

HOURS_PER_WEEK = 168
MINUTES_PER_DAY = 1_440
SECONDS_PER_DAY = 86_400
SECONDS_PER_HOUR = 3_600

_ORIGIN = "TIMESTAMP_NTZ'0001-01-01 00:00:00'"


def second_number(time: Column) -> Column:
    """Return the seconds since ``_ORIGIN``, a midnight preceding all data, truncating fractional seconds."""
    return (time - expr(_ORIGIN)).cast("long")


def seconds_between(start: Column, end: Column) -> Column:
    """Return ``end`` minus ``start``, after truncating each to whole seconds."""
    return second_number(end) - second_number(start)


def minute_number(time: Column) -> Column:
    """Return the number of whole minutes since ``_ORIGIN``."""
    return call_function("div", second_number(time), lit(60))


def hour_number(time: Column) -> Column:
    """Return the number of whole hours since ``_ORIGIN``; ``hour_start`` is the inverse."""
    return call_function("div", second_number(time), lit(SECONDS_PER_HOUR))


def hour_start(hour_index: Column) -> Column:
    """Return the start timestamp of the hour with the given index."""
    return expr(_ORIGIN) + expr("INTERVAL '1' HOUR") * hour_index


def month_start(time: Column) -> Column:
    """Return the first day of the month containing ``time``."""
    return trunc(time.cast("date"), "month")


def format_month(time: Column) -> Column:
    """Format a date or timestamp as ``YYYY-MM``."""
    return substring(time.cast("date").cast("string"), 1, 7)


def to_utc_timestamp_ntz(timestamp: Column) -> Column:
    """Convert a UTC-adjusted timestamp to ``timestamp_ntz``, keeping the stored value without a time zone shift."""
    return expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'") + expr(
        "INTERVAL '0.000001' SECOND"
    ) * unix_micros(timestamp)
