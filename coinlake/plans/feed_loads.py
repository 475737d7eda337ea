"""From landed market responses to the tables, by way of the written snapshots.

Ingest writes one valid snapshot a day; the loads below read those snapshots
and nothing else, so a table can be rebuilt, or a day loaded again, without
the responses:

* the market table takes each coin's last element, whatever day it came on;
* the ODS quote table is merged day by day, in order, and committed after
  each day, so a run that stops leaves the table as of its last full day.

Both write new table versions: until a write has succeeded, readers see the
table as it was. Running either job again over the same responses gives the
same tables.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coinlake.operators.keyed import last_row_per_key
from coinlake.operators.merge import snapshot_merge
from coinlake.operators.skew import DEFAULT_SALTS
from coinlake.plans.ingest import ARRIVAL, elements_sql, market_fields_sql, run_ingest_coin_market
from coinlake.plans.market import SQL_MARKET_VALID, sql_double, sql_int, sql_typed_market
from coinlake.plans.workspace import shared_work_dir
from coinlake.schemas import MARKET, ODS_MARKET_ORDER
from coinlake.sinks.snapshots import read_valid_snapshots
from coinlake.sinks.tables import overwrite_table, table_exists
from coinlake.sources.tables import read_table, scan_table

SNAPSHOT_DDL = f"snapshot_date date, requested_at timestamp, response_id long, element_pos int, {MARKET.ddl}"


def market_snapshots(spark: SparkSession, staged_root: str) -> DataFrame:
    """The valid market snapshots that ingest has written, each row with its place in the responses."""
    return read_valid_snapshots(spark, staged_root, "market", SNAPSHOT_DDL)


# The market table -------------------------------------------------------------


def current_market(snapshots: DataFrame) -> DataFrame:
    """Each coin's last element; its missing values overwrite earlier ones."""
    return last_row_per_key(snapshots, list(MARKET.key), ARRIVAL).select(*MARKET.columns)


def run_market_feed_to_table(spark: SparkSession, responses: DataFrame, staged_root: str, table: str, location_root: str) -> DataFrame:
    """Stage the responses and bring the market table up to date; coins that no snapshot holds stay as they are."""
    run_ingest_coin_market(spark, responses, staged_root)
    latest = current_market(market_snapshots(spark, staged_root))
    if table_exists(spark, table):
        kept = scan_table(spark, table).select(*MARKET.columns).join(latest.select(*MARKET.key), list(MARKET.key), "left_anti")
        latest = kept.unionByName(latest)
    overwrite_table(spark, latest, table, location_root)
    return scan_table(spark, table)


# The ODS quote table ----------------------------------------------------------


def quotes(snapshots: DataFrame) -> DataFrame:
    """Market snapshot rows as ODS quotes."""
    return snapshots.select(
        F.col("market_id").alias("mo_id"),
        F.col("market_symbol").alias("mo_symbol"),
        F.col("market_name").alias("mo_name"),
        F.col("current_price").alias("mo_price"),
        "market_cap",
        F.col("market_cap_rank").alias("market_rank"),
        F.col("circulating_supply").alias("current_supply"),
        "total_supply",
    )


def run_market_feed_to_ods(
    spark: SparkSession, responses: DataFrame, staged_root: str, table: str, location_root: str, seed: DataFrame | None = None
) -> DataFrame:
    """Stage the responses and merge each staged day, oldest first, into the ODS quote table.

    ``seed`` is the state from which a table that does not exist yet starts.
    Only the list of days reaches the driver.
    """
    run_ingest_coin_market(spark, responses, staged_root)
    snapshots = market_snapshots(spark, staged_root)
    if not table_exists(spark, table):
        start = seed if seed is not None else spark.createDataFrame([], ODS_MARKET_ORDER.schema)
        overwrite_table(spark, start.select(*ODS_MARKET_ORDER.columns), table, location_root)
    for (day,) in sorted(snapshots.select("snapshot_date").distinct().collect()):
        delta = quotes(snapshots.where(F.col("snapshot_date") == F.lit(day)))
        merged = snapshot_merge(scan_table(spark, table), delta, "mo_id", "last_updated", day, salts=DEFAULT_SALTS)
        overwrite_table(spark, merged.select(*ODS_MARKET_ORDER.columns), table, location_root)
    return scan_table(spark, table)


# Jobs over a warehouse folder -------------------------------------------------


def _fresh_name(table: str) -> str:
    return f"{table}_{uuid.uuid4().hex}"


def market_feed_to_table(spark: SparkSession, root: str, work_dir: str | None = None) -> DataFrame:
    """A new market table loaded from the landed USD market responses."""
    work = work_dir or shared_work_dir(spark, "market_feed_to_table")
    responses = read_table(spark, root, "feed_responses")
    return run_market_feed_to_table(spark, responses, f"{work}/staged", _fresh_name(MARKET.name), f"{work}/tables")


def market_feed_to_ods(spark: SparkSession, root: str, work_dir: str | None = None) -> DataFrame:
    """The ODS quote table after every day of the landed USD market responses."""
    work = work_dir or shared_work_dir(spark, "market_feed_to_ods")
    responses, seed = read_table(spark, root, "feed_responses"), read_table(spark, root, "ods_market_order_prev")
    return run_market_feed_to_ods(spark, responses, f"{work}/staged", _fresh_name(ODS_MARKET_ORDER.name), f"{work}/tables", seed)


# Reference SQL (DuckDB) ---------------------------------------------------------

_VALID_SQL = f"""
{elements_sql('markets', "AND vs_currency = 'usd'")},
m AS (SELECT snapshot_date, requested_at, response_id, element_pos, {market_fields_sql()} FROM x),
v AS (SELECT * FROM m WHERE {SQL_MARKET_VALID})"""

MARKET_FEED_TO_TABLE_SQL = f"""
WITH {_VALID_SQL},
last AS (SELECT *, row_number() OVER (PARTITION BY market_id ORDER BY requested_at DESC, response_id DESC, element_pos DESC) AS n FROM v)
SELECT {sql_typed_market()} FROM last WHERE n = 1
"""

# Each day replaces the table, so only the last two days (or the seed) decide the result.
MARKET_FEED_TO_ODS_SQL = f"""
WITH {_VALID_SQL},
last_day AS (SELECT max(snapshot_date) AS d FROM v),
prev_day AS (SELECT max(snapshot_date) AS d FROM v WHERE snapshot_date < (SELECT d FROM last_day)),
delta AS (
  SELECT market_id AS mo_id, market_symbol AS mo_symbol, market_name AS mo_name, {sql_double('current_price')} AS mo_price,
         {sql_double('market_cap')} AS market_cap, {sql_int('market_cap_rank')} AS market_rank,
         {sql_double('circulating_supply')} AS current_supply, {sql_double('total_supply')} AS total_supply
  FROM v WHERE snapshot_date = (SELECT d FROM last_day)
),
known AS (
  SELECT DISTINCT market_id AS mo_id FROM v WHERE snapshot_date = (SELECT d FROM prev_day)
  UNION
  SELECT DISTINCT mo_id FROM ods_market_order_prev WHERE (SELECT d FROM prev_day) IS NULL
)
SELECT DISTINCT delta.*, (SELECT d FROM last_day) AS last_updated FROM delta JOIN known USING (mo_id)
UNION ALL
SELECT delta.*, CAST(NULL AS DATE) FROM delta WHERE NOT EXISTS (SELECT 1 FROM known WHERE known.mo_id = delta.mo_id)
UNION ALL
SELECT mo_id, mo_symbol, mo_name, mo_price, market_cap, market_rank, current_supply, total_supply, last_updated
FROM ods_market_order_prev WHERE (SELECT d FROM last_day) IS NULL
"""
