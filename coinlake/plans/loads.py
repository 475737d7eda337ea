"""Trading-table loads: validate staged rows, then upsert them by key.

Every load follows the same plan: keep staged rows that pass the feed's rule
set, pick the last staged row of each key (by snapshot date, then file
name, then line position; NULLs in that row overwrite), type its values, and
upsert it into the table. Keys compare exactly: case and spaces count.

The DataFrame functions return the table a load produces from an empty
table. ``run_load`` applies a load to an existing catalog table and writes
the result as a new table version, so the old version stays readable if the
write fails, and loading the same snapshot twice changes nothing.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coinlake.functions.parsing import to_double, to_instant, to_int
from coinlake.operators.keyed import last_row_per_key
from coinlake.operators.merge import upsert_by_key
from coinlake.operators.quality import CATEGORY_RULES, DERIVATIVES_RULES, EXCHANGE_RULES, drop_invalid_rows
from coinlake.plans.market import (
    SQL_MARKET_VALID,
    STAGED_ORDER,
    sql_double,
    sql_instant,
    sql_int,
    sql_typed_market,
    valid_market_rows,
)
from coinlake.schemas import CATEGORY, COINS, DERIVATIVES, EXCHANGE, MARKET, EXCHANGE_TYPE, TableSpec
from coinlake.sinks.tables import exchange_type_rows, overwrite_table, table_exists, table_row_count
from coinlake.sources.staged import scan_csv_typed, scan_latest_snapshot, typed_market_columns
from coinlake.sources.tables import read_table


@dataclass(frozen=True)
class StagedLoad:
    """How one table is loaded from staged rows.

    ``valid_rows`` keeps the staged rows of this table that pass its rule
    set (still text); ``staged_key`` is their key column; ``typed`` gives
    the table's columns, typed, from a staged row.
    """

    spec: TableSpec
    staged_key: str
    valid_rows: Callable[[DataFrame], DataFrame]
    typed: Callable[[], list[Column]]


def _market_valid(rows: DataFrame) -> DataFrame:
    return valid_market_rows(rows)


def _coins_valid(rows: DataFrame) -> DataFrame:
    """The coin rule set checks only that the id is present."""
    return rows.where(F.col("market_id").isNotNull())


def _exchange_valid(rows: DataFrame) -> DataFrame:
    return drop_invalid_rows(rows.where(F.col("exchange_type") == "spot"), EXCHANGE_RULES)


def _derivatives_valid(rows: DataFrame) -> DataFrame:
    return drop_invalid_rows(rows.where(F.col("exchange_type") == "derivatives"), DERIVATIVES_RULES)


def _category_valid(rows: DataFrame) -> DataFrame:
    return drop_invalid_rows(rows, CATEGORY_RULES)


def _coins_typed() -> list[Column]:
    return [
        F.col("market_id").alias("id"),
        F.col("market_symbol").alias("symbol"),
        F.col("market_name").alias("name"),
        F.col("image"),
    ]


def _exchange_typed() -> list[Column]:
    return [
        F.col("id"),
        F.col("name"),
        to_int("year_established").alias("year_established"),
        F.col("country"),
        F.col("url"),
        F.col("image"),
        to_int("trust_score").alias("trust_score"),
        to_int("trust_score_rank").alias("trust_score_rank"),
        to_double("trade_volume_24h_btc").alias("trade_volume_24h_btc"),
        F.lit("spot").alias("exchange_type"),
    ]


def _derivatives_typed() -> list[Column]:
    return [
        F.col("id"),
        F.col("name"),
        F.lit(None).cast("string").alias("image"),
        to_double("open_interest_btc").alias("open_interest_btc"),
        to_double("trade_volume_24h_btc").alias("trade_volume_24h_btc"),
        to_int("year_established").alias("year_established"),
        F.col("country"),
        F.col("url"),
        F.lit("derivatives").alias("exchange_type"),
    ]


def _category_typed() -> list[Column]:
    return [
        F.col("category_id"),
        F.col("name"),
        to_double("market_cap").alias("market_cap"),
        to_instant("updated_at").alias("updated_at"),
    ]


LOADS: dict[str, StagedLoad] = {
    "market": StagedLoad(MARKET, "market_id", _market_valid, typed_market_columns),
    "coins": StagedLoad(COINS, "market_id", _coins_valid, _coins_typed),
    "exchange": StagedLoad(EXCHANGE, "id", _exchange_valid, _exchange_typed),
    "derivatives": StagedLoad(DERIVATIVES, "id", _derivatives_valid, _derivatives_typed),
    "category": StagedLoad(CATEGORY, "category_id", _category_valid, _category_typed),
}


def latest_staged(rows: DataFrame, how: StagedLoad) -> DataFrame:
    """The last valid staged row per key, typed into the table's columns.

    The winner is picked on the staged text (a partial ``WindowGroupLimit``
    before the shuffle keeps one row per key and map task), and only the
    winners are parsed into typed values.
    """
    last = last_row_per_key(how.valid_rows(rows), how.staged_key, STAGED_ORDER)
    return last.select(*how.typed())


def load(target: DataFrame | None, rows: DataFrame, how: StagedLoad) -> DataFrame:
    """Upsert staged rows into a table: each staged key's last row replaces the stored row."""
    latest = latest_staged(rows, how)
    if target is None:
        return latest
    keys = list(how.spec.key)
    kept = target.select(*how.spec.columns).join(latest.select(*keys), keys, "left_anti")
    return kept.unionByName(latest)


# Jobs over a warehouse folder --------------------------------------------


def load_market(spark: SparkSession, root: str) -> DataFrame:
    """The market table after loading every staged market row."""
    return load(None, read_table(spark, root, "market_rows"), LOADS["market"])


def load_coins(spark: SparkSession, root: str) -> DataFrame:
    """The coins table after loading the coin fields of every staged market row."""
    return load(None, read_table(spark, root, "market_rows"), LOADS["coins"])


def load_exchanges(spark: SparkSession, root: str) -> DataFrame:
    """The exchange table after loading every staged spot-exchange row."""
    return load(None, read_table(spark, root, "venue_rows"), LOADS["exchange"])


def load_derivatives(spark: SparkSession, root: str) -> DataFrame:
    """The derivatives table after loading every staged derivatives-venue row."""
    return load(None, read_table(spark, root, "venue_rows"), LOADS["derivatives"])


def load_categories(spark: SparkSession, root: str) -> DataFrame:
    """The category table after loading every staged category row."""
    return load(None, read_table(spark, root, "category_rows"), LOADS["category"])


def scan_latest_market_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Every staged market row of the most recent snapshot day, unchanged."""
    return scan_latest_snapshot(read_table(spark, root, "market_rows"))


def scan_typed_market_rows(spark: SparkSession, root: str) -> DataFrame:
    """Every staged market row with its values typed, no row dropped."""
    return scan_csv_typed(read_table(spark, root, "market_rows"))


def run_load(spark: SparkSession, table: str, staged: DataFrame, location_root: str, kind: str | None = None) -> int:
    """Upsert staged rows into catalog table ``table`` and commit a new version.

    ``kind`` names the load (market, coins, exchange, derivatives or
    category); by default it is the table's unqualified name. Returns the
    row count of the committed table.
    """
    how = LOADS[kind or table.split(".")[-1]]
    target = spark.table(table) if table_exists(spark, table) else None
    overwrite_table(spark, load(target, staged, how), table, location_root)
    return table_row_count(spark, table)


def run_load_exchange_types(spark: SparkSession, location_root: str) -> int:
    """Upsert the two fixed exchange types into ``exchange_type``."""
    name = EXCHANGE_TYPE.name
    target = spark.table(name) if table_exists(spark, name) else None
    rows = exchange_type_rows(spark).withColumn("__order", F.lit(0))
    out = upsert_by_key(target, rows, list(EXCHANGE_TYPE.key), ["__order"], columns=EXCHANGE_TYPE.columns)
    overwrite_table(spark, out, name, location_root)
    return table_row_count(spark, name)


# Reference SQL (DuckDB) ---------------------------------------------------

_LAST = "QUALIFY row_number() OVER (PARTITION BY {k} ORDER BY snapshot_date DESC, file_name DESC, row_pos DESC) = 1"

LOAD_MARKET_SQL = f"""
SELECT {sql_typed_market()} FROM market_rows WHERE {SQL_MARKET_VALID} {_LAST.format(k='market_id')}
"""

LOAD_COINS_SQL = f"""
SELECT market_id AS id, market_symbol AS symbol, market_name AS name, image
FROM market_rows WHERE market_id IS NOT NULL {_LAST.format(k='market_id')}
"""

LOAD_EXCHANGES_SQL = f"""
SELECT id, name, {sql_int('year_established')} AS year_established, country, url, image,
       {sql_int('trust_score')} AS trust_score, {sql_int('trust_score_rank')} AS trust_score_rank,
       {sql_double('trade_volume_24h_btc')} AS trade_volume_24h_btc, 'spot' AS exchange_type
FROM venue_rows
WHERE exchange_type = 'spot' AND id IS NOT NULL
  AND regexp_matches(trust_score, '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?$')
  AND isfinite(TRY_CAST(trust_score AS DOUBLE))
  AND regexp_matches(trust_score_rank, '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?$')
  AND isfinite(TRY_CAST(trust_score_rank AS DOUBLE))
{_LAST.format(k='id')}
"""

LOAD_DERIVATIVES_SQL = f"""
SELECT id, name, CAST(NULL AS VARCHAR) AS image, {sql_double('open_interest_btc')} AS open_interest_btc,
       {sql_double('trade_volume_24h_btc')} AS trade_volume_24h_btc,
       {sql_int('year_established')} AS year_established, country, url, 'derivatives' AS exchange_type
FROM venue_rows WHERE exchange_type = 'derivatives' AND id IS NOT NULL
{_LAST.format(k='id')}
"""

LOAD_CATEGORIES_SQL = f"""
SELECT category_id, name, {sql_double('market_cap')} AS market_cap, {sql_instant('updated_at')} AS updated_at
FROM category_rows WHERE category_id IS NOT NULL
{_LAST.format(k='category_id')}
"""

SCAN_LATEST_SNAPSHOT_SQL = """
SELECT * FROM market_rows WHERE snapshot_date = (SELECT max(snapshot_date) FROM market_rows)
"""

SCAN_CSV_TYPED_SQL = f"""
SELECT file_name, row_pos, snapshot_date, {sql_typed_market()} FROM market_rows
"""
