"""Data-quality views of staged market rows.

A staged file may be delivered more than once; its copies are identical, so
every view here first keeps one row per (file_name, row_pos). That
deduplication is an aggregate with a map-side partial step: copies collapse
before the shuffle, and the shuffle spreads rows by file and line, never by
coin, so a coin that carries a large share of all rows causes no skew.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coinlake.functions.rules import decimal_rule, non_empty_text_rule, not_null_rule, numeric_rule
from coinlake.operators.quality import MARKET_RULES, Rule, all_pass, custom_rule, validation_errors
from coinlake.plans.market import SQL_MARKET_VALID, sql_numeric_ok
from coinlake.schemas import MARKET_CHECKED_NUMERIC
from coinlake.sources.tables import read_table

ROW_ID = ["file_name", "row_pos"]


def distinct_staged_rows(market_rows: DataFrame) -> DataFrame:
    """One row per (file_name, row_pos): repeated deliveries count once."""
    return market_rows.dropDuplicates(ROW_ID)


def apply_rule(market_rows: DataFrame, column: str, rule: Callable[[Column], Column]) -> DataFrame:
    """file_name, row_pos, value (as stored), passes, once per staged row."""
    return distinct_staged_rows(market_rows.select(*ROW_ID, column)).select(
        *ROW_ID, F.col(column).alias("value"), rule(F.col(column)).alias("passes")
    )


def market_validation_errors(market_rows: DataFrame, rules: Sequence[Rule] = MARKET_RULES) -> DataFrame:
    """One row per failing staged row, column and rule."""
    cols = sorted({r.column for r in rules})
    rows = distinct_staged_rows(market_rows.select(*ROW_ID, *cols))
    return validation_errors(rows, rules, ROW_ID)


def market_validation_summary(market_rows: DataFrame, rules: Sequence[Rule] = MARKET_RULES) -> DataFrame:
    """Per snapshot day and checked column: checked, failed and invalid row counts.

    One aggregation computes every count; the per-column counts are then
    unpivoted, so each day yields one row per checked column, zeros
    included.
    """
    cols = sorted({r.column for r in rules})
    rows = distinct_staged_rows(market_rows.select(*ROW_ID, "snapshot_date", *cols))
    per_col = {}
    for r in rules:
        per_col.setdefault(r.column, F.lit(False))
        per_col[r.column] = per_col[r.column] | ~r.passes()
    aggs = [F.count(F.lit(1)).alias("checked_rows"), F.sum((~all_pass(rules)).cast("long")).alias("invalid_rows")]
    aggs += [F.sum(fail.cast("long")).alias(f"failed__{c}") for c, fail in per_col.items()]
    daily = rows.groupBy("snapshot_date").agg(*aggs)
    order = [r.column for r in rules]
    order = list(dict.fromkeys(order))
    stacked = F.explode(
        F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"failed__{c}").alias("failed_rows")) for c in order])
    )
    return daily.select("snapshot_date", "checked_rows", "invalid_rows", stacked.alias("s")).select(
        "snapshot_date", "s.column_name", "checked_rows", "s.failed_rows", "invalid_rows"
    )


def lowercase_symbol_rule() -> Rule:
    """An example caller-supplied rule: a coin symbol is written in lower case."""
    return custom_rule("market_symbol", lambda c: c.isNull() | (c == F.lower(c)), "is not lower case")


# Jobs over a warehouse folder --------------------------------------------


def check_not_null(spark: SparkSession, root: str) -> DataFrame:
    """The not-null rule on each staged market row's market_id."""
    return apply_rule(read_table(spark, root, "market_rows"), "market_id", not_null_rule)


def check_int(spark: SparkSession, root: str) -> DataFrame:
    """The numeric rule on each staged market row's current_price text."""
    return apply_rule(read_table(spark, root, "market_rows"), "current_price", numeric_rule)


def check_decimal(spark: SparkSession, root: str) -> DataFrame:
    """The decimal-parse rule on each staged market row's current_price text."""
    return apply_rule(read_table(spark, root, "market_rows"), "current_price", decimal_rule)


def check_string(spark: SparkSession, root: str) -> DataFrame:
    """The non-empty text rule on each staged market row's market_name."""
    return apply_rule(read_table(spark, root, "market_rows"), "market_name", non_empty_text_rule)


def validation_errors_market(spark: SparkSession, root: str) -> DataFrame:
    """Every failure of the market rule set on staged market rows."""
    return market_validation_errors(read_table(spark, root, "market_rows"))


def validation_summary(spark: SparkSession, root: str) -> DataFrame:
    """Failing-row counts per snapshot day and checked column."""
    return market_validation_summary(read_table(spark, root, "market_rows"))


def custom_rule_errors(spark: SparkSession, root: str) -> DataFrame:
    """The market rule set plus a caller-supplied rule, run together."""
    rules = (*MARKET_RULES, lowercase_symbol_rule())
    return market_validation_errors(read_table(spark, root, "market_rows"), rules)


# Reference SQL (DuckDB) ---------------------------------------------------

_DISTINCT_ROWS = "(SELECT DISTINCT ON (file_name, row_pos) * FROM market_rows)"

CHECK_NOT_NULL_SQL = f"""
SELECT file_name, row_pos, market_id AS value, market_id IS NOT NULL AS passes
FROM {_DISTINCT_ROWS}
"""

CHECK_INT_SQL = f"""
SELECT file_name, row_pos, current_price AS value, {sql_numeric_ok('current_price')} AS passes
FROM {_DISTINCT_ROWS}
"""

_DEC_DIGITS = "[0-9](_?[0-9])*"
_DEC_RE = (
    rf"^[+-]?(({_DEC_DIGITS}([.]({_DEC_DIGITS})?)?|[.]{_DEC_DIGITS})([eE][+-]?{_DEC_DIGITS})?"
    r"|([sS]?[nN][aA][nN]|[iI][nN][fF]|[iI][nN][fF][iI][nN][iI][tT][yY]))$"
)

CHECK_DECIMAL_SQL = f"""
SELECT file_name, row_pos, current_price AS value,
       coalesce(regexp_matches(regexp_replace(current_price, '^\\s+|\\s+$', '', 'g'), '{_DEC_RE}'), false) AS passes
FROM {_DISTINCT_ROWS}
"""

CHECK_STRING_SQL = f"""
SELECT file_name, row_pos, market_name AS value, coalesce(length(market_name) > 0, true) AS passes
FROM {_DISTINCT_ROWS}
"""

_FAILS = [("market_id", "market_id IS NULL", "field is cannot be null")] + [
    (c, f"NOT {sql_numeric_ok(c)}", "is not integer") for c in MARKET_CHECKED_NUMERIC
]

VALIDATION_ERRORS_SQL = "\nUNION ALL\n".join(
    f"SELECT file_name, row_pos, '{c}' AS column_name, CAST({c} AS VARCHAR) AS value, '{m}' AS message "
    f"FROM {_DISTINCT_ROWS} WHERE {cond}"
    for c, cond, m in _FAILS
)

VALIDATION_SUMMARY_SQL = f"""
WITH r AS (SELECT * FROM {_DISTINCT_ROWS}),
cols AS (SELECT * FROM (VALUES {", ".join(f"('{c}', {i})" for i, (c, _, _) in enumerate(_FAILS))}) v(column_name, i))
SELECT r.snapshot_date, cols.column_name, count(*) AS checked_rows,
       sum(CASE {" ".join(f"WHEN cols.column_name = '{c}' THEN CASE WHEN {cond} THEN 1 ELSE 0 END" for c, cond, _ in _FAILS)} END) AS failed_rows,
       sum(CASE WHEN {SQL_MARKET_VALID} THEN 0 ELSE 1 END) AS invalid_rows
FROM r, cols GROUP BY r.snapshot_date, cols.column_name
"""


CUSTOM_RULE_SQL = VALIDATION_ERRORS_SQL + f"""
UNION ALL
SELECT file_name, row_pos, 'market_symbol' AS column_name, market_symbol AS value, 'is not lower case' AS message
FROM {_DISTINCT_ROWS} WHERE market_symbol IS NOT NULL AND market_symbol <> lower(market_symbol)
"""
