"""Strict parsing of the extract's date texts.

A date text is readable when, after trimming spaces, it is ``yyyy-MM-dd`` or
``yyyy-MM-dd HH:mm:ss`` naming a real calendar day and time. Spark's own string casts are
lenient (they take ``2020-1-5`` or a ``T`` separator), so the shape is checked first and the
cast only decides whether the day exists (``2020-02-31`` fails).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted shapes: a date, optionally followed by a 24-hour time of day.
DATE_TEXT_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}( ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])?\z"


def parse_date_text(col: Column | str) -> Column:
    """Timestamp (without zone) of a readable date text, else null. Never raises, even under ANSI."""
    c = F.col(col) if isinstance(col, str) else col
    t = F.trim(c)
    return F.when(t.rlike(DATE_TEXT_PATTERN), t.try_cast("timestamp_ntz"))


def is_readable(col: Column | str) -> Column:
    """True when the text parses under :func:`parse_date_text`; false for null or empty text."""
    return parse_date_text(col).isNotNull()


def _second_of_day(t: Column) -> Column:
    return F.hour(t) * 3600 + F.minute(t) * 60 + F.second(t)


def whole_days_between(start: Column, end: Column) -> Column:
    """Whole days from start to end, floored (15:00 to 12:00 next day is 0); null if either is null.

    Computed from calendar days and times of day, so it does not depend on the session time
    zone (a zone-less interval never gains or loses an hour at a daylight-saving change).
    """
    seconds = (F.datediff(F.to_date(end), F.to_date(start)).cast("long") * 86400
               + (_second_of_day(end) - _second_of_day(start)))
    return F.floor(seconds / F.lit(86400)).cast("int")


def ntz_literal(value: dt.datetime) -> Column:
    """A time without a zone (a Python time given as it is would pass through the machine's time zone)."""
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")
