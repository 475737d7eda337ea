"""Prices over time: the risk of each coin and the growth of each category.

Both start from the closing quotes, one row per coin and day. Whatever share
of the staged quotes a coin has, the windows below hold one row of it per day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from coinlake.functions.parsing import to_double, to_instant
from coinlake.operators.skew import salted_join
from coinlake.plans.co_holdings import distinct_holdings
from coinlake.plans.market import SQL_MARKET_VALID, sql_double, sql_instant, valid_market_rows
from coinlake.plans.reports import daily_close
from coinlake.sources.tables import read_table

#: Stands for a missing or unreadable update time, which sorts before all others.
LONG_AGO = "0001-01-01 00:00:00"


def _by_coin() -> WindowSpec:
    return Window.partitionBy("market_id").orderBy("snapshot_date")


def risk_metrics(market_rows: DataFrame) -> DataFrame:
    """Per coin: closes above zero, volatility of their logarithmic returns, and deepest fall from an earlier high.

    A return compares neighbouring closes, whatever the days between them.
    """
    closes = daily_close(market_rows).where(F.col("current_price") > 0)
    price, earlier = F.col("current_price"), F.lag("current_price").over(_by_coin())
    high = F.max("current_price").over(_by_coin().rowsBetween(Window.unboundedPreceding, Window.currentRow))
    daily = closes.select("market_id", F.log(price / earlier).alias("gain"), (1 - price / high).alias("fall"))
    return daily.groupBy("market_id").agg(
        F.count(F.lit(1)).alias("closes"), F.stddev_samp("gain").alias("volatility"), F.max("fall").alias("max_drawdown")
    )


def category_growth(market_rows: DataFrame, links: DataFrame) -> DataFrame:
    """Per category and day: the price growth of its coins since the day before, weighted by their earlier market cap.

    Only coins with a close on both calendar days count. Each coin's growth is
    found before its categories are joined, so coins in many categories are
    looked at once.
    """
    closes = daily_close(market_rows).select("market_id", "snapshot_date", "current_price", "market_cap")
    before = {f"__{c}": F.lag(c).over(_by_coin()) for c in ("snapshot_date", "current_price", "market_cap")}
    grown = closes.withColumns(before).where(
        (F.date_diff("snapshot_date", "__snapshot_date") == 1) & (F.col("__current_price") > 0) & (F.col("__market_cap") > 0)
    )
    categories = links.select("category_id", F.col("coin_id").alias("market_id")).distinct()
    weight = F.col("__market_cap")
    return grown.join(categories, "market_id").groupBy("category_id", "snapshot_date").agg(
        F.count(F.lit(1)).alias("coins"),
        F.sum("market_cap").alias("market_cap"),
        (F.sum(weight * F.col("current_price") / F.col("__current_price")) / F.sum(weight)).alias("growth"),
    )


def price_steps(market_rows: DataFrame) -> DataFrame:
    """Per coin the price that the landed files gave at any time: ``market_id``, ``since``, ``until`` (open at the end) and ``price``.

    Of what had landed by then, the quote with the latest update counts. Rows
    are reduced to one per coin and landing before any window sees them.
    """
    order = F.struct(F.coalesce(to_instant("last_updated"), F.lit(LONG_AGO).cast("timestamp")), "landed_at", "file_name", "row_pos", to_double("current_price").alias("price"))
    landings = valid_market_rows(market_rows).groupBy("market_id", "landed_at").agg(F.max(order).alias("best"))
    by_time = Window.partitionBy("market_id").orderBy("landed_at")
    known = landings.withColumn("price", F.max("best").over(by_time)["price"])
    return known.select("market_id", F.col("landed_at").alias("since"), F.lead("landed_at").over(by_time).alias("until"), "price")


def value_at_signin(login_requests: DataFrame, holdings: DataFrame, market_rows: DataFrame) -> DataFrame:
    """Per sign-in of a user with holdings: the worth of their coins at the prices known then, and at the sign-in before.

    Prices and sign-ins meet by coin and day, so a sign-in looks at the few
    prices of its day instead of all that the coin ever had.
    """
    pairs = distinct_holdings(holdings)
    requests = login_requests.select("request_id", "username", "requested_at").dropDuplicates(["request_id"])
    held = requests.join(pairs, "username").withColumn("day", F.to_date("requested_at"))
    last = F.to_date(F.lit(requests.agg(F.max("requested_at")).first()[0]))
    days = F.sequence(F.to_date("since"), F.greatest(F.to_date("since"), F.coalesce(F.to_date("until"), last)))
    prices = price_steps(market_rows).withColumn("day", F.explode(days))
    met = salted_join(held.select("request_id", "requested_at", "market_id", "day"), prices, ["market_id", "day"])
    now = (F.col("requested_at") >= F.col("since")) & (F.col("until").isNull() | (F.col("requested_at") < F.col("until")))
    worth = met.where(now).groupBy("request_id").agg(F.count("price").alias("priced_coins"), F.sum("price").alias("value_usd"))
    coins = pairs.groupBy("username").agg(F.count(F.lit(1)).alias("coins"))
    valued = requests.join(coins, "username").join(worth, "request_id", "left").fillna({"priced_coins": 0, "value_usd": 0.0})
    before = F.lag("value_usd").over(Window.partitionBy("username").orderBy("requested_at", "request_id"))
    return valued.select("request_id", "username", "requested_at", "coins", "priced_coins", "value_usd", before.alias("previous_value_usd"))


# Jobs over a warehouse folder ---------------------------------------------------


def coin_risk_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Volatility and deepest fall of every staged coin."""
    return risk_metrics(read_table(spark, root, "market_rows"))


def category_daily_growth(spark: SparkSession, root: str) -> DataFrame:
    """Daily price growth of every category."""
    return category_growth(read_table(spark, root, "market_rows"), read_table(spark, root, "stg_coin_category"))


def portfolio_value_at_signin(spark: SparkSession, root: str) -> DataFrame:
    """Every sign-in with the user's portfolio value at that time."""
    return value_at_signin(*(read_table(spark, root, t) for t in ("login_requests", "stg_up_coins", "market_rows")))


# Reference SQL (DuckDB) -----------------------------------------------------------

_CLOSES = f"""
closes AS (
  SELECT market_id, snapshot_date, {sql_double('current_price')} AS price, {sql_double('market_cap')} AS cap
  FROM market_rows WHERE {SQL_MARKET_VALID}
  QUALIFY row_number() OVER (PARTITION BY market_id, snapshot_date
    ORDER BY {sql_instant('last_updated')} DESC NULLS LAST, file_name DESC, row_pos DESC) = 1
)"""

COIN_RISK_METRICS_SQL = f"""
WITH {_CLOSES},
c AS (SELECT * FROM closes WHERE price > 0),
pairs AS (
  SELECT c.market_id, c.snapshot_date, c.price, max(e.price) AS high, arg_max(e.price, e.snapshot_date) FILTER (e.snapshot_date < c.snapshot_date) AS earlier
  FROM c JOIN c e ON e.market_id = c.market_id AND e.snapshot_date <= c.snapshot_date
  GROUP BY ALL
)
SELECT market_id, count(*) AS closes, stddev_samp(ln(price / earlier)) AS volatility, max(1 - price / high) AS max_drawdown
FROM pairs GROUP BY market_id
"""

CATEGORY_DAILY_GROWTH_SQL = f"""
WITH {_CLOSES},
links AS (SELECT DISTINCT category_id, coin_id FROM stg_coin_category)
SELECT l.category_id, d.snapshot_date, count(*) AS coins, sum(d.cap) AS market_cap, sum(e.cap * d.price / e.price) / sum(e.cap) AS growth
FROM closes d JOIN closes e ON e.market_id = d.market_id AND e.snapshot_date = d.snapshot_date - 1 AND e.price > 0 AND e.cap > 0
JOIN links l ON l.coin_id = d.market_id
GROUP BY l.category_id, d.snapshot_date
"""

PORTFOLIO_VALUE_AT_SIGNIN_SQL = f"""
WITH p AS (SELECT DISTINCT username, market_id FROM stg_up_coins WHERE username IS NOT NULL AND market_id IS NOT NULL),
l AS (SELECT DISTINCT ON (request_id) request_id, username, requested_at FROM login_requests),
m AS (SELECT market_id, landed_at, file_name, row_pos, {sql_instant('last_updated')} AS lu, {sql_double('current_price')} AS price FROM market_rows WHERE {SQL_MARKET_VALID}),
t AS (SELECT DISTINCT p.market_id, l.requested_at FROM l JOIN p USING (username)),
priced AS (
  SELECT t.market_id, t.requested_at, m.price FROM t JOIN m ON m.market_id = t.market_id AND m.landed_at <= t.requested_at
  QUALIFY row_number() OVER (PARTITION BY t.market_id, t.requested_at ORDER BY lu DESC NULLS LAST, landed_at DESC, file_name DESC, row_pos DESC) = 1
),
v AS (
  SELECT l.request_id, l.username, l.requested_at, count(*) AS coins, count(price) AS priced_coins, coalesce(sum(price), 0.0) AS value_usd
  FROM l JOIN p USING (username) LEFT JOIN priced ON priced.market_id = p.market_id AND priced.requested_at = l.requested_at GROUP BY ALL
)
SELECT *, lag(value_usd) OVER (PARTITION BY username ORDER BY requested_at, request_id) AS previous_value_usd FROM v
"""
