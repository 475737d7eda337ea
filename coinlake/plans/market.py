"""Shared views of staged market rows: valid rows and the current market table."""

from __future__ import annotations

from pyspark.sql import DataFrame

from coinlake.functions.parsing import INSTANT_PATTERN
from coinlake.functions.rules import NUMERIC_PATTERN
from coinlake.operators.keyed import last_row_per_key
from coinlake.operators.quality import MARKET_RULES, drop_invalid_rows
from coinlake.schemas import MARKET_CHECKED_NUMERIC
from coinlake.sources.staged import typed_market_columns

# Arrival order of staged rows: a later snapshot, then a later file, then a
# later line wins.
STAGED_ORDER = ["snapshot_date", "file_name", "row_pos"]


def valid_market_rows(market_rows: DataFrame) -> DataFrame:
    """Staged market rows that pass the market rule set."""
    return drop_invalid_rows(market_rows, MARKET_RULES)


def market_table(market_rows: DataFrame) -> DataFrame:
    """The current market table: the last valid staged row per exact market_id, typed."""
    latest = last_row_per_key(valid_market_rows(market_rows), "market_id", STAGED_ORDER)
    return latest.select(*typed_market_columns())


# DuckDB fragments used by the reference SQL of the jobs below: the numeric
# rule, text to double, text to integer through double, and ISO instants.
NUMERIC_RE = NUMERIC_PATTERN
INSTANT_RE = INSTANT_PATTERN


def sql_numeric_ok(c: str) -> str:
    return f"coalesce(regexp_matches({c}, '{NUMERIC_RE}') AND isfinite(TRY_CAST({c} AS DOUBLE)), false)"


def sql_double(c: str) -> str:
    return f"CASE WHEN {sql_numeric_ok(c)} THEN TRY_CAST({c} AS DOUBLE) END"


def sql_int(c: str) -> str:
    return f"TRY_CAST(trunc({sql_double(c)}) AS INTEGER)"


def sql_instant(c: str) -> str:
    return (
        f"CASE WHEN regexp_matches({c}, '{INSTANT_RE}') "
        f"THEN TRY_CAST(replace(replace({c}, ' ', 'T'), 'Z', '') AS TIMESTAMP) END"
    )


SQL_MARKET_VALID = " AND ".join(["market_id IS NOT NULL"] + [sql_numeric_ok(c) for c in MARKET_CHECKED_NUMERIC])


def sql_typed_market(prefix: str = "") -> str:
    """The 24 typed market columns as DuckDB select items."""
    from coinlake.schemas import MARKET_COLUMNS, MARKET_INSTANT_FIELDS, MARKET_INT_FIELDS, MARKET_NUMERIC_FIELDS

    items = []
    for c in MARKET_COLUMNS:
        src = f"{prefix}{c}"
        if c in MARKET_INT_FIELDS:
            items.append(f"{sql_int(src)} AS {c}")
        elif c in MARKET_NUMERIC_FIELDS:
            items.append(f"{sql_double(src)} AS {c}")
        elif c in MARKET_INSTANT_FIELDS:
            items.append(f"{sql_instant(src)} AS {c}")
        else:
            items.append(f"{src} AS {c}")
    return ", ".join(items)
