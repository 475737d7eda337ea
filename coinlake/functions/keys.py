"""Composite keys, snapshot labels and audit stamps."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def _as_col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def asset_key(user: Column | str, coin_id: Column | str) -> Column:
    """User name followed directly by the coin id; NULL if either is NULL.

    The concatenation is ambiguous (``ab``+``c`` equals ``a``+``bc``); merges
    that must tell such holdings apart key on the pair instead.
    """
    return F.concat(_as_col(user), _as_col(coin_id))


def bridge_key(coin_id: Column | str, other_id: Column | str) -> Column:
    """``<coin_id>_<other_id>``, the key of a coin-category or coin-exchange link."""
    return F.concat(_as_col(coin_id), F.lit("_"), _as_col(other_id))


def snapshot_label(feed: Column | str, date: Column | str) -> Column:
    """``<feed>_YYYY_MM_DD``, the name a staged snapshot file carries."""
    return F.concat(_as_col(feed), F.lit("_"), F.date_format(_as_col(date), "yyyy_MM_dd"))


def audit_date(run_date: dt.date | str | None = None) -> Column:
    """The run date as a DATE literal, or today's UTC date when none is given."""
    if run_date is None:
        return F.to_date(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()))
    return F.lit(str(run_date)).cast("date")


def null_date() -> Column:
    return F.lit(None).cast("date")
