"""Strict text-to-type conversions for typing CSV cells.

A conversion gives NULL when the text does not convert, so callers can tell
a bad value (text present, result NULL) from a missing one.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

_INTEGER = r"\A[+-]?[0-9]+\z"
# yyyy-MM-dd, optionally followed by HH:mm:ss and one to three fraction digits.
_TIMESTAMP = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}(?: [0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]{1,3})?)?\z"


def to_bigint(c: Column) -> Column:
    """An optional sign and decimal digits within the bigint range, else NULL."""
    return F.when(c.rlike(_INTEGER), c.try_cast("bigint"))


def to_timestamp_ntz(c: Column) -> Column:
    """A real date and time from 'yyyy-MM-dd[ HH:mm:ss[.f{1,3}]]', else NULL."""
    return F.when(c.rlike(_TIMESTAMP), c.try_cast("timestamp_ntz"))


def ntz_literal(value: _dt.datetime) -> Column:
    """A timestamp without time zone holding ``value``'s wall-clock time exactly.

    Built from text, so neither the Python process's nor the session's time
    zone can shift it.
    """
    return F.lit(value.replace(tzinfo=None).isoformat(sep=" ")).cast("timestamp_ntz")
