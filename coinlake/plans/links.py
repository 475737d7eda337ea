"""Random seed links between coins, categories and exchanges, and coin samples.

All draws are seeded hashes of stable values (see
``coinlake.functions.hashing``): rerunning with the same seed, on any number
of executors, draws the same links. Draws are ordinals into numbered,
deduplicated dimensions, joined back by equality; no coins x categories
product is ever built.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coinlake.functions.keys import bridge_key
from coinlake.operators.merge import upsert_by_key
from coinlake.operators.sampling import draw_one_per_row, draw_pairs, materialized, number_rows, random_top_k
from coinlake.plans.market import valid_market_rows
from coinlake.schemas import COIN_CATEGORY, COIN_EXCHANGE
from coinlake.sinks.tables import overwrite_table, table_exists
from coinlake.sources.tables import read_table

DEFAULT_DRAWS = 100
DEFAULT_SEED = 20211022


def distinct_ids(df: DataFrame, col: str, alias: str) -> DataFrame:
    return df.select(F.col(col).alias(alias)).where(F.col(alias).isNotNull()).distinct()


def coin_ids(market_rows: DataFrame) -> DataFrame:
    return distinct_ids(market_rows, "market_id", "coin_id")


def category_ids(category_rows: DataFrame) -> DataFrame:
    return distinct_ids(category_rows, "category_id", "category_id")


def spot_exchange_ids(venue_rows: DataFrame) -> DataFrame:
    return distinct_ids(venue_rows.where(F.col("exchange_type") == "spot"), "id", "exchange_id")


def draw_links(
    spark: SparkSession, coins: DataFrame, others: DataFrame, other_col: str, n: int, seed: int
) -> DataFrame:
    """``n`` independent draws of (coin, other) with replacement; each pair once."""
    drawn = draw_pairs(
        spark.range(int(n)),
        materialized(number_rows(coins, "coin_id")),
        materialized(number_rows(others, other_col)),
        seed,
        "",
        "",
    )
    keyed = drawn.select(bridge_key("coin_id", other_col).alias("__key"), other_col, "coin_id")
    return keyed.dropDuplicates(["__key"])


def coin_category_links(
    spark: SparkSession, market_rows: DataFrame, category_rows: DataFrame, n: int = DEFAULT_DRAWS, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Random coin-category links, ``active = 1``, at most ``n`` of them."""
    links = draw_links(spark, coin_ids(market_rows), category_ids(category_rows), "category_id", n, seed)
    return links.select(
        F.col("__key").alias("coin_category_id"), "category_id", "coin_id", F.lit(1).alias("active")
    )


def coin_exchange_links(
    spark: SparkSession, market_rows: DataFrame, venue_rows: DataFrame, n: int = DEFAULT_DRAWS, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Random coin-exchange links by exchange id, at most ``n`` of them."""
    links = draw_links(spark, coin_ids(market_rows), spot_exchange_ids(venue_rows), "exchange_id", n, seed)
    return links.select(F.col("__key").alias("coin_exchange_id"), "exchange_id", "coin_id")


def exchange_per_coin(market_rows: DataFrame, venue_rows: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """Every coin linked to one spot exchange drawn for that coin alone."""
    exchanges = materialized(number_rows(spot_exchange_ids(venue_rows), "exchange_id"))
    drawn = draw_one_per_row(coin_ids(market_rows), "coin_id", exchanges, seed, "")
    return drawn.select(bridge_key("coin_id", "exchange_id").alias("coin_exchange_id"), "exchange_id", "coin_id")


def coin_sample(market_rows: DataFrame, k: int = 5, seed: int = DEFAULT_SEED) -> DataFrame:
    """``min(k, n)`` distinct market coins, every subset of that size equally likely."""
    coins = valid_market_rows(market_rows).select("market_id").distinct()
    return random_top_k(coins, "market_id", k, seed)


def run_link_upsert(spark: SparkSession, links: DataFrame, table: str, location_root: str) -> str:
    """Upsert drawn links into ``coin_category`` or ``coin_exchange`` by link key."""
    spec = COIN_CATEGORY if "coin_category_id" in links.columns else COIN_EXCHANGE
    target = spark.table(table) if table_exists(spark, table) else None
    merged = upsert_by_key(target, links.withColumn("__order", F.lit(0)), list(spec.key), ["__order"], spec.columns)
    return overwrite_table(spark, merged, table, location_root)


# Jobs over a warehouse folder --------------------------------------------


def link_coin_categories(spark: SparkSession, root: str, n: int = DEFAULT_DRAWS, seed: int = DEFAULT_SEED) -> DataFrame:
    """Random coin-category links drawn from staged coins and categories."""
    return coin_category_links(spark, read_table(spark, root, "market_rows"), read_table(spark, root, "category_rows"), n, seed)


def link_coin_exchanges(spark: SparkSession, root: str, n: int = DEFAULT_DRAWS, seed: int = DEFAULT_SEED) -> DataFrame:
    """Random coin-exchange links drawn from staged coins and spot exchanges."""
    return coin_exchange_links(spark, read_table(spark, root, "market_rows"), read_table(spark, root, "venue_rows"), n, seed)


def assign_exchange_per_coin(spark: SparkSession, root: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """One randomly chosen spot exchange per staged coin."""
    return exchange_per_coin(read_table(spark, root, "market_rows"), read_table(spark, root, "venue_rows"), seed)


def random_coin_sample(spark: SparkSession, root: str, k: int = 5, seed: int = DEFAULT_SEED) -> DataFrame:
    """k distinct coins chosen at random from the market table."""
    return coin_sample(read_table(spark, root, "market_rows"), k, seed)
