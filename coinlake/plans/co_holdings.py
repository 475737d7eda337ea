"""Coins that the same users hold, and what they suggest to others.

The number of pairs in a portfolio grows with the square of its size, and so
does the result: each of those pairs is a row of it. Small portfolios are
paired in one place. A larger one is cut into parts of ``PART`` coins, each of
which meets the whole portfolio in a task of its own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from coinlake.sources.tables import read_table

#: Coins of a portfolio that one task pairs with all its others.
PART = 200
SUGGESTED = 5


def held_pairs(pairs: DataFrame, part: int = PART) -> DataFrame:
    """``username``, ``coin_a`` and ``coin_b`` for every two coins of a user, the first in code point order first.

    ``pairs`` holds distinct users and coins.
    """
    parts = pairs.groupBy("username").agg((F.floor(F.count(F.lit(1)) / part) + 1).cast("int").alias("parts"))
    held = pairs.join(parts, "username")
    left = held.select("username", F.col("market_id").alias("coin_a"), F.pmod(F.xxhash64("market_id"), "parts").cast("int").alias("part"))
    right = held.select("username", F.col("market_id").alias("coin_b"), F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"))
    return left.join(right, ["username", "part"]).where(F.col("coin_a") < F.col("coin_b")).drop("part")


def distinct_holdings(holdings: DataFrame) -> DataFrame:
    return holdings.select("username", "market_id").where(F.col("username").isNotNull() & F.col("market_id").isNotNull()).distinct()


def held_together(holdings: DataFrame, part: int = PART) -> DataFrame:
    """Per pair of coins: users with both, users with each, and how much more often than chance they meet."""
    pairs = distinct_holdings(holdings)
    together = held_pairs(pairs, part).groupBy("coin_a", "coin_b").agg(F.count(F.lit(1)).alias("users"))
    holders = pairs.groupBy("market_id").agg(F.count(F.lit(1)).alias("n"))
    everyone = pairs.agg(F.count_distinct("username").alias("everyone"))  # one row
    found = (
        together.join(holders.select(F.col("market_id").alias("coin_a"), F.col("n").alias("users_a")), "coin_a")
        .join(holders.select(F.col("market_id").alias("coin_b"), F.col("n").alias("users_b")), "coin_b")
        .crossJoin(F.broadcast(everyone))
    )
    lift = F.col("users") * F.col("everyone") / (F.col("users_a").cast("double") * F.col("users_b"))
    return found.select("coin_a", "coin_b", "users", "users_a", "users_b", lift.alias("lift"))


def _offers(pairs: DataFrame, coins: DataFrame, part: int) -> DataFrame:
    """``own``, ``market_id`` and ``users``: how many users hold a coin of ``coins`` together with another one."""
    counted = held_pairs(pairs, part).groupBy("coin_a", "coin_b").agg(F.count(F.lit(1)).alias("users"))
    known = coins.select("market_id").where(F.col("market_id").isNotNull()).distinct()
    both = F.inline(F.array(F.struct(F.col("coin_a").alias("own"), F.col("coin_b").alias("market_id")), F.struct(F.col("coin_b").alias("own"), F.col("coin_a").alias("market_id"))))
    return counted.select("users", both).join(known, "market_id", "left_semi")


def _best(scores: DataFrame, k: int) -> DataFrame:
    """The ``k`` greatest scores of each user, with their ``position``."""
    best = Window.partitionBy("username").orderBy(F.desc("score"), "market_id")
    return scores.withColumn("position", F.row_number().over(best)).where(F.col("position") <= k)


def _length(count: str) -> Column:
    """Binary digits of a count."""
    return F.length(F.bin(count))


def worth_scoring(pairs: DataFrame, offers: DataFrame, k: int) -> DataFrame:
    """``username`` and ``market_id`` of all coins that can be among a user's ``k`` best, and few others.

    The first partners of each own coin give ``k`` coins that reach some
    score. A coin that reaches it too must get its share from at least one own
    coin, however the score is shared out among them.
    """
    order = Window.partitionBy("own").orderBy(F.desc("users"), "market_id")
    first = offers.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= 2 * k)
    met = pairs.withColumnRenamed("market_id", "own").join(first, "own")
    # A held coin adds a NULL, which marks it in the same aggregation.
    sums = met.select("username", "market_id", "users").unionByName(pairs.withColumn("users", F.lit(None).cast("long")))
    totals = sums.groupBy("username", "market_id").agg(F.sum("users").alias("score"), F.count_if(F.col("users").isNull()).alias("held"))
    reached = _best(totals.where(F.col("held") == 0), k).where(F.col("position") == k).select("username", F.col("score").alias("reached"))
    # Common coins answer for more of the score: they have the most partners to leave out.
    weight = F.sqrt("users")
    share = weight / F.sum(weight).over(Window.partitionBy("username"))
    shares = met.where(F.col("rank") == 1).select("username", "own", F.col("users").alias("most"), share.alias("share"))
    # Rounded down by far more than the error of the shares. For users without k such coins every partner counts.
    least = F.greatest(F.lit(1), F.ceil(F.coalesce("reached", F.lit(0)) * F.col("share") * (1 - 1e-9)))
    asked = shares.join(reached, "username", "left").withColumn("least", least).where(F.col("least") <= F.col("most"))
    # Counts of one length meet, so that partners far below the share are never looked at.
    asked = asked.select("username", "own", "least", F.explode(F.sequence(_length("least"), _length("most"))).alias("length"))
    likely = asked.join(offers.withColumn("length", _length("users")), ["own", "length"]).where(F.col("users") >= F.col("least"))
    return likely.select("username", "market_id").distinct().join(pairs, ["username", "market_id"], "left_anti")


def suggestions(holdings: DataFrame, coins: DataFrame, k: int = SUGGESTED, part: int = PART) -> DataFrame:
    """The ``k`` best coins of ``coins`` for each user who does not hold them yet.

    A coin scores by the coins that its holders share with the user. Summed
    over holders, that is the number of users who hold the coin together with
    one of the user's own, summed over those: so pairs of coins are counted
    once, and users never meet one another. A common coin is held together
    with most others; only those that can be among the best are scored.
    """
    pairs = distinct_holdings(holdings)
    offers = _offers(pairs, coins, part)
    own = pairs.withColumnRenamed("market_id", "own")
    scored = worth_scoring(pairs, offers, k).join(own, "username").join(offers, ["own", "market_id"])
    return _best(scored.groupBy("username", "market_id").agg(F.sum("users").alias("score")), k).select("username", "position", "market_id", "score")


def recommend_coins(spark: SparkSession, root: str) -> DataFrame:
    """Five coins for every user of the staged portfolios, from those that the market feed delivers."""
    return suggestions(read_table(spark, root, "stg_up_coins"), read_table(spark, root, "market_rows"))


def coins_held_together(spark: SparkSession, root: str) -> DataFrame:
    """The pairs of coins in all staged portfolios."""
    return held_together(read_table(spark, root, "stg_up_coins"))


COINS_HELD_TOGETHER_SQL = """
WITH p AS (SELECT DISTINCT username, market_id FROM stg_up_coins WHERE username IS NOT NULL AND market_id IS NOT NULL),
h AS (SELECT market_id, count(*) AS n FROM p GROUP BY market_id),
t AS (
  SELECT a.market_id AS coin_a, b.market_id AS coin_b, count(*) AS users
  FROM p a JOIN p b ON a.username = b.username AND a.market_id < b.market_id GROUP BY ALL
)
SELECT coin_a, coin_b, users, ha.n AS users_a, hb.n AS users_b,
       users * (SELECT count(DISTINCT username) FROM p) / (CAST(ha.n AS DOUBLE) * hb.n) AS lift
FROM t JOIN h ha ON ha.market_id = coin_a JOIN h hb ON hb.market_id = coin_b
"""

RECOMMEND_COINS_SQL = f"""
WITH p AS (SELECT DISTINCT username, market_id FROM stg_up_coins WHERE username IS NOT NULL AND market_id IS NOT NULL),
common AS (SELECT a.username AS me, b.username AS other, count(*) AS n FROM p a JOIN p b USING (market_id) GROUP BY ALL),
scores AS (
  SELECT me AS username, p.market_id, CAST(sum(n) AS BIGINT) AS score FROM common JOIN p ON p.username = other
  WHERE p.market_id IN (SELECT market_id FROM market_rows WHERE market_id IS NOT NULL)
    AND NOT EXISTS (SELECT 1 FROM p own WHERE own.username = me AND own.market_id = p.market_id)
  GROUP BY ALL
)
SELECT username, CAST(row_number() OVER (PARTITION BY username ORDER BY score DESC, market_id) AS INTEGER) AS position, market_id, score
FROM scores QUALIFY position <= {SUGGESTED}
"""
