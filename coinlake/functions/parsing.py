"""Typed values from staged text, without ever failing a row.

Staged files keep numbers and instants as text exactly as delivered. These
helpers turn that text into typed values and yield NULL for anything that
does not parse, so an ANSI-mode cast error can never abort a whole job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from coinlake.functions.rules import numeric_rule

# An ISO-8601 instant in UTC: date, a T or a space, time, an optional
# fraction and an optional Z.
INSTANT_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]+)?Z?\z"


def _as_col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def to_double(c: Column | str) -> Column:
    """Double from text that passes the numeric rule, else NULL."""
    s = _as_col(c).cast("string")
    return F.when(numeric_rule(s), s.try_cast("double"))


def to_int(c: Column | str) -> Column:
    """Integer through double, truncated toward zero (``12.0`` → 12, ``219`` → 219)."""
    return to_double(c).try_cast("int")


def to_instant(c: Column | str) -> Column:
    """UTC timestamp from an ISO-8601 instant, else NULL.

    The text is rewritten with a ``T`` and an explicit ``Z`` before the cast,
    so the result does not depend on the session time zone.
    """
    s = _as_col(c).cast("string")
    canonical = F.concat(F.regexp_replace(F.regexp_replace(s, " ", "T"), "Z$", ""), F.lit("Z"))
    return F.when(s.rlike(INSTANT_PATTERN), canonical.try_cast("timestamp"))


def to_instant_from_epoch(c: Column | str) -> Column:
    """UTC timestamp from seconds since 1970, else NULL, as for instants outside the years 1 to 9999."""
    seconds = to_double(c)
    return F.when(seconds.between(-62135596800, 253402300799), F.timestamp_seconds(seconds))


def null_text_as_null(c: Column | str) -> Column:
    """Read the placeholder text ``null`` as a real NULL."""
    col = _as_col(c)
    return F.when(col != F.lit("null"), col)


def utc_date(ts: Column | str) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    return F.to_date(F.to_utc_timestamp(_as_col(ts), F.current_timezone()))
