"""Market and portfolio analytics built on the daily closing quotes.

* ``top_movers``: per snapshot day, the k coins with the largest and the
  smallest 24-hour price change among that day's closing quotes.
* ``portfolio_daily_value``: per user and snapshot day, the value of the
  coins the user holds at that day's closing prices (one unit per held
  coin, since holdings carry no quantity).

Both start from ``daily_close``, one row per coin and day, so a coin that
carries many quotes is already reduced to one row per day. The portfolio
join meets holdings and closes on the coin id; a coin held by a large share
of users would make that join skewed, so it is salted for such coins (see
``coinlake.operators.skew``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from coinlake.functions.parsing import to_double, to_instant
from coinlake.operators.keyed import last_row_per_key
from coinlake.operators.skew import DEFAULT_SALTS, salted_join
from coinlake.plans.market import SQL_MARKET_VALID, sql_double, sql_instant, valid_market_rows
from coinlake.plans.reports import daily_close
from coinlake.sources.tables import read_table

TOP_K = 5


def daily_change(market_rows: DataFrame) -> DataFrame:
    """Closing quote per coin and day with its 24-hour price change in percent."""
    v = valid_market_rows(market_rows).withColumn("__lu", to_instant("last_updated"))
    last = last_row_per_key(v, ["market_id", "snapshot_date"], ["__lu", "file_name", "row_pos"])
    return last.select(
        "market_id",
        "snapshot_date",
        to_double("current_price").alias("current_price"),
        to_double("price_change_percent_24h").alias("price_change_percent_24h"),
    )


def top_movers(market_rows: DataFrame, k: int = TOP_K) -> DataFrame:
    """The k biggest gainers and losers of each snapshot day (ties by market_id).

    ``row_number() <= k`` per day is planned with a partial
    ``WindowGroupLimit``, so each map task forwards at most k rows per day
    and direction.
    """
    change = daily_change(market_rows).where(F.col("price_change_percent_24h").isNotNull())
    pct = F.col("price_change_percent_24h")
    gainers = change.withColumn(
        "rank", F.row_number().over(Window.partitionBy("snapshot_date").orderBy(pct.desc(), F.col("market_id")))
    ).where(F.col("rank") <= k).withColumn("direction", F.lit("gainer"))
    losers = change.withColumn(
        "rank", F.row_number().over(Window.partitionBy("snapshot_date").orderBy(pct.asc(), F.col("market_id")))
    ).where(F.col("rank") <= k).withColumn("direction", F.lit("loser"))
    cols = ["snapshot_date", "direction", "rank", "market_id", "price_change_percent_24h", "current_price"]
    return gainers.select(*cols).unionByName(losers.select(*cols))


def daily_portfolio_value(
    holdings: DataFrame, market_rows: DataFrame, salts: int = DEFAULT_SALTS
) -> DataFrame:
    """Per user and snapshot day: held coins with a closing price, and their sum.

    Holdings are first reduced to distinct (user, coin) pairs; a coin counts
    once per user however often it is held. Each pair meets every closing
    quote of its coin, so a coin held by a large share of users would put
    that share times the number of days into one task: the join is salted
    for such coins.
    """
    pairs = holdings.select("username", "market_id").where(F.col("market_id").isNotNull()).distinct()
    close = daily_close(market_rows).select("market_id", "snapshot_date", "current_price")
    valued = salted_join(pairs, close, ["market_id"], "inner", salts)
    return valued.groupBy("username", "snapshot_date").agg(
        F.count("current_price").alias("priced_coins"), F.sum("current_price").alias("value_usd")
    )


# Jobs over a warehouse folder --------------------------------------------


def market_top_movers(spark: SparkSession, root: str, k: int = TOP_K) -> DataFrame:
    """Top-k daily gainers and losers by 24-hour price change."""
    return top_movers(read_table(spark, root, "market_rows"), k)


def portfolio_daily_value(spark: SparkSession, root: str) -> DataFrame:
    """Each user's holdings valued at every snapshot day's closing prices."""
    return daily_portfolio_value(read_table(spark, root, "stg_up_coins"), read_table(spark, root, "market_rows"))


# Reference SQL (DuckDB) ---------------------------------------------------

_CLOSE = f"""
close AS (
  SELECT market_id, snapshot_date, {sql_double('current_price')} AS current_price,
         {sql_double('price_change_percent_24h')} AS price_change_percent_24h
  FROM market_rows WHERE {SQL_MARKET_VALID}
  QUALIFY row_number() OVER (PARTITION BY market_id, snapshot_date
    ORDER BY {sql_instant('last_updated')} DESC NULLS LAST, file_name DESC, row_pos DESC) = 1
)"""

MARKET_TOP_MOVERS_SQL = f"""
WITH {_CLOSE},
c AS (SELECT * FROM close WHERE price_change_percent_24h IS NOT NULL),
g AS (SELECT snapshot_date, 'gainer' AS direction,
             CAST(row_number() OVER (PARTITION BY snapshot_date ORDER BY price_change_percent_24h DESC, market_id) AS INTEGER) AS rank,
             market_id, price_change_percent_24h, current_price FROM c),
l AS (SELECT snapshot_date, 'loser' AS direction,
             CAST(row_number() OVER (PARTITION BY snapshot_date ORDER BY price_change_percent_24h ASC, market_id) AS INTEGER) AS rank,
             market_id, price_change_percent_24h, current_price FROM c)
SELECT * FROM g WHERE rank <= {TOP_K}
UNION ALL
SELECT * FROM l WHERE rank <= {TOP_K}
"""

PORTFOLIO_DAILY_VALUE_SQL = f"""
WITH {_CLOSE},
pairs AS (SELECT DISTINCT username, market_id FROM stg_up_coins WHERE market_id IS NOT NULL)
SELECT p.username, c.snapshot_date, count(c.current_price) AS priced_coins, sum(c.current_price) AS value_usd
FROM pairs p JOIN close c ON p.market_id = c.market_id
GROUP BY p.username, c.snapshot_date
"""
