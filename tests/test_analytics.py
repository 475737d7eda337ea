"""Market and portfolio analytics against reference SQL."""

from __future__ import annotations

import pytest

from coinlake.plans import analytics
from tests.oracle import assert_same_rows

CASES = [
    (analytics.market_top_movers, analytics.MARKET_TOP_MOVERS_SQL),
    (analytics.portfolio_daily_value, analytics.PORTFOLIO_DAILY_VALUE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_matches_reference_sql(spark, request, job, sql, which):
    root = request.getfixturevalue(which)
    assert_same_rows(job(spark, root), sql, root)


def test_top_movers_limits_before_the_shuffle(spark, sf_small):
    plan = analytics.market_top_movers(spark, sf_small)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("WindowGroupLimit") >= 2


def test_salted_join_equals_the_plain_join(spark):
    from coinlake.operators.skew import salted_join

    # Made-up rows for the test: one hot key holding most rows, a NULL key, a key missing on the small side.
    big = spark.createDataFrame(
        [("hot", f"u{i}") for i in range(60)] + [("cold", "u1"), (None, "u2"), ("lonely", "u3"), ("hot", "u1")],
        "k string, user string",
    )
    small = spark.createDataFrame([("hot", 1), ("hot", 2), ("cold", 3), (None, 4)], "k string, day int")
    for how in ["inner", "left", "left_semi", "left_anti"]:
        plain = big.join(small, "k", how)
        salted = salted_join(big, small, ["k"], how, salts=4)
        assert sorted(map(tuple, salted.collect()), key=str) == sorted(map(tuple, plain.collect()), key=str), how


def test_daily_value_with_every_coin_salted_matches_sql(spark, sf_small):
    from coinlake.sources.tables import read_table
    from tests.oracle import assert_same_rows

    df = analytics.daily_portfolio_value(
        read_table(spark, sf_small, "stg_up_coins"), read_table(spark, sf_small, "market_rows"), salts=3
    )
    assert_same_rows(df, analytics.PORTFOLIO_DAILY_VALUE_SQL, sf_small)
