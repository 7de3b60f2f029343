"""Event-time parsing and formatting (the session time zone is UTC)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO-8601 as the producer sends it: a date, optionally a time with up to six
# fraction digits after T or a space, and optionally Z or a +hh:mm offset.
ISO_EVENT_TIME = (
    r"^\d{4}-\d{2}-\d{2}"
    r"([T ]\d{2}:\d{2}(:\d{2}(\.\d{1,6})?)?)?"
    r"(Z|[+-]\d{2}:\d{2})?\z"
)


def parse_event_time(text: Column) -> Column:
    """ISO-8601 text to a UTC timestamp; anything else gives NULL, never an
    error. An offset is converted to UTC, no offset means UTC, and a bare date
    means midnight."""
    return F.when(text.rlike(ISO_EVENT_TIME), text.try_cast("timestamp"))


def format_event_time(ts: Column) -> Column:
    """A timestamp as ISO-8601 UTC text without offset, keeping up to six
    fraction digits and dropping trailing zeros of the fraction."""
    base = F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss")
    frac = F.regexp_replace(F.date_format(ts, "SSSSSS"), "0+$", "")
    return F.when(ts.isNotNull(), F.concat(base, F.when(frac != "", F.concat(F.lit("."), frac)).otherwise(F.lit(""))))


def day_name_padded(ts: Column) -> Column:
    """English weekday name, blank-padded to nine characters ('Monday   ')."""
    return F.rpad(F.date_format(ts, "EEEE"), 9, " ")


def seconds_between(later: Column, earlier: Column) -> Column:
    """``later - earlier`` in seconds as a double, keeping microseconds."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(1_000_000.0)
