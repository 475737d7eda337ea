"""Operational data store (ODS) loads: snapshot merges of staged data.

Each job projects its staged input into the ODS table's shape (the delta),
merges it into the table as it stood before the run (the target) with
``snapshot_merge``, and overwrites the table with the result:

* delta rows whose key already exists are stamped with the run date and
  deduplicated as whole rows,
* delta rows with a new key carry a NULL stamp and keep duplicates,
* target rows whose key is absent from the delta vanish.

Run ``python -m coinlake.cli ods_users --run-date 2026-03-01 ...`` to load a
table; the functions below are the DataFrame parts of those jobs.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coinlake.functions.keys import asset_key
from coinlake.functions.parsing import to_double, to_int
from coinlake.operators.merge import merge_classify, snapshot_merge
from coinlake.operators.skew import DEFAULT_SALTS, salted_join
from coinlake.plans.market import SQL_MARKET_VALID, sql_double, sql_int, valid_market_rows
from coinlake.plans.workspace import shared_work_dir
from coinlake.sources.staged import scan_latest_snapshot
from coinlake.sources.tables import read_table

RunDate = dt.date | str | None


# Deltas -------------------------------------------------------------------


def users_delta(stg_users: DataFrame) -> DataFrame:
    """Staged users as ODS users: the username is both id and name."""
    return stg_users.select(F.col("username").alias("user_id"), F.col("username").alias("user_name"))


def category_delta(category_rows: DataFrame) -> DataFrame:
    """Latest category snapshot as ODS categories; the feed's updated_at is dropped."""
    latest = scan_latest_snapshot(category_rows).where(F.col("category_id").isNotNull())
    return latest.select(
        "category_id", F.col("name").alias("category_name"), to_double("market_cap").alias("market_cap")
    )


def market_order_projection(market_rows: DataFrame) -> DataFrame:
    """Valid staged market rows as ODS quotes."""
    return market_order_projection_by_day(market_rows).drop("snapshot_date")


def market_order_delta(market_rows: DataFrame) -> DataFrame:
    """Valid rows of the latest staged market snapshot as ODS quotes."""
    return market_order_projection(scan_latest_snapshot(market_rows))


def join_holdings_categories(stg_coin_category: DataFrame, stg_up_coins: DataFrame) -> DataFrame:
    """Every (link, holding) pair with coin_id = market_id; repeats multiply.

    Holdings are the large side. A coin held by a large share of users is a
    hot key, so the join deals each coin over several tasks
    (``salted_join``); adaptive execution broadcasts the link table when it
    is measured small.
    """
    links = stg_coin_category.select("category_id", F.col("coin_id").alias("market_id"))
    holdings = stg_up_coins.select("username", "market_id", "market_name")
    joined = salted_join(holdings, links, ["market_id"], "inner")
    return joined.withColumn("coin_id", F.col("market_id"))


def coin_assets_delta(stg_coin_category: DataFrame, stg_up_coins: DataFrame) -> DataFrame:
    """Categorised holdings in the ODS shape."""
    j = join_holdings_categories(stg_coin_category, stg_up_coins)
    return j.select(
        asset_key(F.col("username"), F.col("coin_id")).alias("coin_asset_id"),
        "market_name",
        "category_id",
        F.col("username").alias("user_id"),
        "coin_id",
    )


# Merges ---------------------------------------------------------------------


def merge_ods_users(stg_users: DataFrame, target: DataFrame, run_date: RunDate = None) -> DataFrame:
    return snapshot_merge(target, users_delta(stg_users), "user_id", "updated_date", run_date)


def merge_ods_category(
    category_rows: DataFrame, target: DataFrame, run_date: RunDate = None, keep_missing: bool = False
) -> DataFrame:
    return snapshot_merge(
        target, category_delta(category_rows), "category_id", "updated_date", run_date, keep_missing
    )


def merge_ods_market_order(market_rows: DataFrame, target: DataFrame, run_date: RunDate = None) -> DataFrame:
    return snapshot_merge(target, market_order_delta(market_rows), "mo_id", "last_updated", run_date, salts=DEFAULT_SALTS)


def merge_ods_coin_assets(
    stg_coin_category: DataFrame,
    stg_up_coins: DataFrame,
    target: DataFrame,
    run_date: RunDate = None,
    by_user_coin: bool = False,
) -> DataFrame:
    key = ["user_id", "coin_id"] if by_user_coin else "coin_asset_id"
    delta = coin_assets_delta(stg_coin_category, stg_up_coins)
    out = snapshot_merge(target, delta, key, "updated_date", run_date)
    return out.select("coin_asset_id", "market_name", "category_id", "user_id", "coin_id", "updated_date")


def classify_market_order(market_rows: DataFrame, target: DataFrame) -> DataFrame:
    """Per quote key: matched, new or missing between the latest snapshot and the ODS table."""
    delta_keys = market_order_delta(market_rows).select("mo_id")
    return merge_classify(target.select("mo_id"), delta_keys, "mo_id")


def replay_market_order(
    spark: SparkSession, market_rows: DataFrame, start: DataFrame, work_dir: str
) -> DataFrame:
    """Merge every staged snapshot day in date order, each result feeding the next.

    The valid rows of all days are projected once and written partitioned by
    snapshot day, so each day's merge reads only its own partition instead
    of rescanning the staged rows. Each day's table is then written to
    ``work_dir`` and read back before the next day runs: the plan never
    grows with the number of days, and lineage is cut at every day. Only the
    list of dates (one per day) reaches the driver.
    """
    root = work_dir.rstrip("/")
    deltas_path = f"{root}/deltas"
    projected = market_order_projection_by_day(market_rows)
    projected.write.mode("overwrite").partitionBy("snapshot_date").parquet(deltas_path)
    deltas = spark.read.schema(projected.schema).parquet(deltas_path)
    dates = [r[0] for r in market_rows.select("snapshot_date").distinct().orderBy("snapshot_date").collect()]
    dates = [d for d in dates if d is not None]
    target = start
    for day in dates:
        delta = deltas.where(F.col("snapshot_date") == F.lit(day)).drop("snapshot_date")
        merged = snapshot_merge(target, delta, "mo_id", "last_updated", day, salts=DEFAULT_SALTS)
        path = f"{root}/merged/snapshot_date={day.isoformat()}"
        merged.write.mode("overwrite").parquet(path)
        target = spark.read.schema(merged.schema).parquet(path)
    return target


def market_order_projection_by_day(market_rows: DataFrame) -> DataFrame:
    """Valid staged rows of every day as ODS quotes, with their snapshot day."""
    valid = valid_market_rows(market_rows.where(F.col("snapshot_date").isNotNull()))
    return valid.select(
        F.col("market_id").alias("mo_id"),
        F.col("market_symbol").alias("mo_symbol"),
        F.col("market_name").alias("mo_name"),
        to_double("current_price").alias("mo_price"),
        to_double("market_cap").alias("market_cap"),
        to_int("market_cap_rank").alias("market_rank"),
        to_double("circulating_supply").alias("current_supply"),
        to_double("total_supply").alias("total_supply"),
        "snapshot_date",
    )


# Jobs over a warehouse folder -------------------------------------------


def ods_users(spark: SparkSession, root: str, run_date: RunDate = None) -> DataFrame:
    """Staged users merged into the ODS users table."""
    return merge_ods_users(read_table(spark, root, "stg_users"), read_table(spark, root, "ods_users_prev"), run_date)


def ods_category(spark: SparkSession, root: str, run_date: RunDate = None) -> DataFrame:
    """The latest category snapshot merged into the ODS category table."""
    return merge_ods_category(
        read_table(spark, root, "category_rows"), read_table(spark, root, "ods_category_prev"), run_date
    )


def ods_category_keep_missing(spark: SparkSession, root: str, run_date: RunDate = None) -> DataFrame:
    """As ``ods_category``, but categories absent from the snapshot are kept unchanged."""
    return merge_ods_category(
        read_table(spark, root, "category_rows"),
        read_table(spark, root, "ods_category_prev"),
        run_date,
        keep_missing=True,
    )


def ods_market_order(spark: SparkSession, root: str, run_date: RunDate = None) -> DataFrame:
    """The latest valid market snapshot merged into the ODS quote table."""
    return merge_ods_market_order(
        read_table(spark, root, "market_rows"), read_table(spark, root, "ods_market_order_prev"), run_date
    )


def ods_coin_assets(spark: SparkSession, root: str, run_date: RunDate = None) -> DataFrame:
    """Which categories each user holds, merged into the ODS holdings table."""
    return merge_ods_coin_assets(
        read_table(spark, root, "stg_coin_category"),
        read_table(spark, root, "stg_up_coins"),
        read_table(spark, root, "ods_coin_assets_prev"),
        run_date,
    )


def ods_coin_assets_by_user_coin(spark: SparkSession, root: str, run_date: RunDate = None) -> DataFrame:
    """The holdings merge keyed on (user_id, coin_id) instead of their concatenation."""
    return merge_ods_coin_assets(
        read_table(spark, root, "stg_coin_category"),
        read_table(spark, root, "stg_up_coins"),
        read_table(spark, root, "ods_coin_assets_prev"),
        run_date,
        by_user_coin=True,
    )


def merge_classify_market_order(spark: SparkSession, root: str) -> DataFrame:
    """Matched, new and missing quote keys of the latest snapshot against the ODS table."""
    return classify_market_order(read_table(spark, root, "market_rows"), read_table(spark, root, "ods_market_order_prev"))


def ods_market_order_replay(spark: SparkSession, root: str, work_dir: str | None = None) -> DataFrame:
    """The ODS quote table rebuilt by merging every staged day in order."""
    work = work_dir or shared_work_dir(spark, "ods_market_order_replay")
    return replay_market_order(
        spark, read_table(spark, root, "market_rows"), read_table(spark, root, "ods_market_order_prev"), work
    )


# Reference SQL (DuckDB, tables as views under their names) --------------

ODS_USERS_SQL = """
WITH delta AS (SELECT username AS user_id, username AS user_name FROM stg_users),
tk AS (SELECT DISTINCT user_id FROM ods_users_prev WHERE user_id IS NOT NULL)
SELECT DISTINCT d.user_id, d.user_name, current_date AS updated_date
FROM delta d JOIN tk ON d.user_id = tk.user_id
UNION ALL
SELECT d.user_id, d.user_name, CAST(NULL AS DATE)
FROM delta d WHERE NOT EXISTS (SELECT 1 FROM tk WHERE tk.user_id = d.user_id)
"""

_CATEGORY_DELTA_SQL = f"""
delta AS (
  SELECT category_id, name AS category_name, {sql_double('market_cap')} AS market_cap
  FROM category_rows
  WHERE snapshot_date = (SELECT max(snapshot_date) FROM category_rows) AND category_id IS NOT NULL
),
tk AS (SELECT DISTINCT category_id FROM ods_category_prev WHERE category_id IS NOT NULL)"""

ODS_CATEGORY_SQL = f"""
WITH {_CATEGORY_DELTA_SQL}
SELECT DISTINCT d.*, current_date AS updated_date FROM delta d JOIN tk USING (category_id)
UNION ALL
SELECT d.*, CAST(NULL AS DATE) FROM delta d
WHERE NOT EXISTS (SELECT 1 FROM tk WHERE tk.category_id = d.category_id)
"""

ODS_CATEGORY_KEEP_MISSING_SQL = f"""
WITH {_CATEGORY_DELTA_SQL}
SELECT DISTINCT d.*, current_date AS updated_date FROM delta d JOIN tk USING (category_id)
UNION ALL
SELECT d.*, CAST(NULL AS DATE) FROM delta d
WHERE NOT EXISTS (SELECT 1 FROM tk WHERE tk.category_id = d.category_id)
UNION ALL
SELECT t.category_id, t.category_name, t.market_cap, t.updated_date FROM ods_category_prev t
WHERE t.category_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM delta d WHERE d.category_id = t.category_id)
"""

_MARKET_ORDER_ITEMS = (
    "market_id AS mo_id, market_symbol AS mo_symbol, market_name AS mo_name, "
    f"{sql_double('current_price')} AS mo_price, {sql_double('market_cap')} AS market_cap, "
    f"{sql_int('market_cap_rank')} AS market_rank, {sql_double('circulating_supply')} AS current_supply, "
    f"{sql_double('total_supply')} AS total_supply"
)

ODS_MARKET_ORDER_SQL = f"""
WITH delta AS (
  SELECT {_MARKET_ORDER_ITEMS} FROM market_rows
  WHERE snapshot_date = (SELECT max(snapshot_date) FROM market_rows) AND {SQL_MARKET_VALID}
),
tk AS (SELECT DISTINCT mo_id FROM ods_market_order_prev WHERE mo_id IS NOT NULL)
SELECT DISTINCT d.*, current_date AS last_updated FROM delta d JOIN tk USING (mo_id)
UNION ALL
SELECT d.*, CAST(NULL AS DATE) FROM delta d WHERE NOT EXISTS (SELECT 1 FROM tk WHERE tk.mo_id = d.mo_id)
"""

_COIN_ASSETS_DELTA_SQL = """
delta AS (
  SELECT up.username || cc.coin_id AS coin_asset_id, up.market_name, cc.category_id,
         up.username AS user_id, cc.coin_id
  FROM stg_coin_category cc JOIN stg_up_coins up ON cc.coin_id = up.market_id
)"""

ODS_COIN_ASSETS_SQL = f"""
WITH {_COIN_ASSETS_DELTA_SQL},
tk AS (SELECT DISTINCT coin_asset_id FROM ods_coin_assets_prev WHERE coin_asset_id IS NOT NULL)
SELECT DISTINCT d.*, current_date AS updated_date FROM delta d JOIN tk USING (coin_asset_id)
UNION ALL
SELECT d.*, CAST(NULL AS DATE) FROM delta d
WHERE NOT EXISTS (SELECT 1 FROM tk WHERE tk.coin_asset_id = d.coin_asset_id)
"""

ODS_COIN_ASSETS_BY_USER_COIN_SQL = f"""
WITH {_COIN_ASSETS_DELTA_SQL},
tk AS (SELECT DISTINCT user_id, coin_id FROM ods_coin_assets_prev
       WHERE user_id IS NOT NULL AND coin_id IS NOT NULL)
SELECT DISTINCT d.*, current_date AS updated_date FROM delta d
JOIN tk ON d.user_id = tk.user_id AND d.coin_id = tk.coin_id
UNION ALL
SELECT d.*, CAST(NULL AS DATE) FROM delta d
WHERE NOT EXISTS (SELECT 1 FROM tk WHERE tk.user_id = d.user_id AND tk.coin_id = d.coin_id)
"""

MERGE_CLASSIFY_SQL = f"""
WITH d AS (
  SELECT DISTINCT market_id AS mo_id FROM market_rows
  WHERE snapshot_date = (SELECT max(snapshot_date) FROM market_rows) AND {SQL_MARKET_VALID}
),
t AS (SELECT DISTINCT mo_id FROM ods_market_order_prev WHERE mo_id IS NOT NULL)
SELECT coalesce(t.mo_id, d.mo_id) AS mo_id, t.mo_id IS NOT NULL AS in_target, d.mo_id IS NOT NULL AS in_delta,
       CASE WHEN t.mo_id IS NOT NULL AND d.mo_id IS NOT NULL THEN 'matched'
            WHEN d.mo_id IS NOT NULL THEN 'new' ELSE 'missing' END AS status
FROM t FULL OUTER JOIN d ON t.mo_id = d.mo_id
"""

# The replay law: only the last two snapshot days decide the final table.
ODS_MARKET_ORDER_REPLAY_SQL = f"""
WITH days AS (SELECT DISTINCT snapshot_date AS d FROM market_rows WHERE snapshot_date IS NOT NULL),
last_day AS (SELECT max(d) AS d FROM days),
prev_day AS (SELECT max(d) AS d FROM days WHERE d < (SELECT d FROM last_day)),
delta AS (
  SELECT {_MARKET_ORDER_ITEMS} FROM market_rows
  WHERE snapshot_date = (SELECT d FROM last_day) AND {SQL_MARKET_VALID}
),
tk AS (
  SELECT DISTINCT market_id AS mo_id FROM market_rows
  WHERE snapshot_date = (SELECT d FROM prev_day) AND {SQL_MARKET_VALID}
  UNION
  SELECT DISTINCT mo_id FROM ods_market_order_prev
  WHERE mo_id IS NOT NULL AND (SELECT d FROM prev_day) IS NULL
)
SELECT DISTINCT d.*, (SELECT d FROM last_day) AS last_updated FROM delta d JOIN tk USING (mo_id)
UNION ALL
SELECT d.*, CAST(NULL AS DATE) FROM delta d WHERE NOT EXISTS (SELECT 1 FROM tk WHERE tk.mo_id = d.mo_id)
"""
