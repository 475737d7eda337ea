"""Risk, growth and pairs of coins against reference SQL and plain Python."""

from __future__ import annotations

import datetime as dt
import math
import statistics
from collections import Counter
from itertools import combinations

import pytest

from coinlake.plans import co_holdings, price_history
from coinlake.schemas import MARKET_CHECKED_NUMERIC, MARKET_ROWS_DDL
from tests.oracle import assert_same_rows

CASES = [
    (price_history.coin_risk_metrics, price_history.COIN_RISK_METRICS_SQL),
    (price_history.category_daily_growth, price_history.CATEGORY_DAILY_GROWTH_SQL),
    (price_history.portfolio_value_at_signin, price_history.PORTFOLIO_VALUE_AT_SIGNIN_SQL),
    (co_holdings.coins_held_together, co_holdings.COINS_HELD_TOGETHER_SQL),
    (co_holdings.recommend_coins, co_holdings.RECOMMEND_COINS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_matches_reference_sql(spark, request, job, sql, which):
    root = request.getfixturevalue(which)
    assert assert_same_rows(job(spark, root), sql, root)


def quotes(spark, *rows):
    """Made-up staged quotes: coin, day of February, price, market cap."""
    columns = [c.split()[0] for c in MARKET_ROWS_DDL.split(", ")]
    out = []
    for i, (coin, day, price, cap) in enumerate(rows):
        values = dict.fromkeys(columns) | dict.fromkeys(MARKET_CHECKED_NUMERIC, "1")
        values |= {"file_name": "f", "row_pos": i, "snapshot_date": dt.date(2026, 2, day), "landed_at": dt.datetime(2026, 2, day)}
        out.append(tuple((values | {"market_id": coin, "current_price": str(price), "market_cap": str(cap)})[c] for c in columns))
    return spark.createDataFrame(out, MARKET_ROWS_DDL)


def test_risk_over_days_with_gaps(spark):
    prices = [10, 12, 6, 9, 3, 20]
    rows = quotes(spark, *(("a", 1 + 3 * i, p, 1) for i, p in enumerate(prices)), ("a", 2, 0, 1), ("b", 1, 5, 1), ("c", 1, 0, 1), ("d", 1, 5, 1), ("d", 9, 6, 1))
    found = {r.market_id: (r.closes, r.volatility, r.max_drawdown) for r in price_history.risk_metrics(rows).collect()}
    gains = [math.log(b / a) for a, b in zip(prices, prices[1:])]
    assert found["a"][0] == 6 and math.isclose(found["a"][1], statistics.stdev(gains)) and math.isclose(found["a"][2], 1 - 3 / 12)
    assert found["b"] == (1, None, 0.0) and found["d"] == (2, None, 0.0) and "c" not in found


def test_growth_needs_the_day_before(spark):
    rows = quotes(spark, ("a", 1, 10, 100), ("a", 2, 11, 110), ("a", 4, 12, 1), ("b", 1, 4, 300), ("b", 2, 2, 150), ("c", 1, 0, 5), ("c", 2, 3, 5), ("d", 1, 3, 0), ("d", 2, 3, 9))
    links = spark.createDataFrame([("x", c) for c in "aabcd"] + [("y", "a")], "category_id string, coin_id string")
    found = {(r.category_id, r.snapshot_date.day): (r.coins, r.market_cap, r.growth) for r in price_history.category_growth(rows, links).collect()}
    assert set(found) == {("x", 2), ("y", 2)}
    assert found["x", 2][:2] == (2, 260.0) and math.isclose(found["x", 2][2], (100 * 1.1 + 300 * 0.5) / 400)


@pytest.mark.parametrize("part", [1, 3, 200])
def test_pairs_with_one_user_who_holds_every_coin(spark, part):
    coins = [f"c{i}" for i in range(30)] + ["é", "Z", "🙂", "￿"]
    held = {"all": coins, "two": coins[:2], "one": coins[:1], "": coins[20:]}
    rows = [(u, c) for u, own in held.items() for c in own]
    found = co_holdings.held_together(spark.createDataFrame(rows + rows[:9], "username string, market_id string"), part).collect()
    together = Counter(p for own in held.values() for p in combinations(sorted(own), 2))
    single = Counter(c for own in held.values() for c in own)
    assert len(found) == len(together)
    for r in found:
        assert r.users == together[r.coin_a, r.coin_b] and (r.users_a, r.users_b) == (single[r.coin_a], single[r.coin_b])
        assert math.isclose(r.lift, r.users * 4 / (r.users_a * r.users_b))


def test_few_partners_of_a_common_coin_are_scored(spark):
    # Made-up portfolios: everyone holds "hub" and a coin of their own, most also some of ten liked coins.
    held = {f"u{i}": {"hub", f"own{i}", *(f"liked{j}" for j in range(10) if i % (j + 2))} for i in range(60)}
    held |= {"new": {"hub"}, "alone": {"rare"}, "some": {"own1", "own2"}}
    holdings = spark.createDataFrame([(u, c) for u, own in held.items() for c in own], "username string, market_id string")
    coins = holdings.select("market_id").where("market_id <> 'liked1'")
    expected = {}
    for user, own in held.items():
        scores = Counter()
        for other in held.values():
            for coin in other - own - {"liked1"}:
                scores[coin] += len(own & other)
        ranked = sorted((-n, c) for c, n in scores.items() if n)[:5]
        expected |= {(user, i + 1): (c, -n) for i, (n, c) in enumerate(ranked)}
    found = {(r.username, r.position): (r.market_id, r.score) for r in co_holdings.suggestions(holdings, coins).collect()}
    assert found == expected
    pairs = co_holdings.distinct_holdings(holdings)
    scored = co_holdings.worth_scoring(pairs, co_holdings._offers(pairs, coins, co_holdings.PART), 5)
    assert scored.where("username = 'new'").count() < 15  # of 69 partners of its only coin
