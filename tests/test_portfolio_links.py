"""Portfolio jobs against reference SQL; random draws against their laws."""

from __future__ import annotations

import pytest

from coinlake.plans import links
from tests.oracle import duckdb_result


def _check_starter(rows, users, offer, k=5):
    per_user = {}
    for r in rows:
        per_user.setdefault(r["username"], []).append(r)
    assert set(per_user) == set(users)
    for u, held in per_user.items():
        ids = [h["market_id"] for h in held]
        assert len(ids) == len(set(ids)) == min(k, len(offer))
        for h in held:
            o = offer[h["market_id"]]
            assert (h["market_name"], h["image"]) == (o["market_name"], o["image"])
            assert h["current_price"] == pytest.approx(o["current_price"])


@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_links_follow_their_laws(spark, request, which):
    root = request.getfixturevalue(which)
    coins = set(duckdb_result("SELECT DISTINCT market_id FROM market_rows WHERE market_id IS NOT NULL", root)["market_id"])
    cats = set(duckdb_result("SELECT DISTINCT category_id FROM category_rows WHERE category_id IS NOT NULL", root)["category_id"])
    spot = set(duckdb_result("SELECT DISTINCT id FROM venue_rows WHERE exchange_type = 'spot' AND id IS NOT NULL", root)["id"])

    cc = links.link_coin_categories(spark, root).collect()
    assert 0 < len(cc) <= 100
    assert len({r.coin_category_id for r in cc}) == len(cc)
    for r in cc:
        assert r.coin_id in coins and r.category_id in cats and r.active == 1
        assert r.coin_category_id == f"{r.coin_id}_{r.category_id}"

    ce = links.link_coin_exchanges(spark, root, n=300).collect()
    assert 0 < len(ce) <= 300
    assert len({r.coin_exchange_id for r in ce}) == len(ce)
    assert all(r.coin_id in coins and r.exchange_id in spot for r in ce)

    per_coin = links.assign_exchange_per_coin(spark, root).collect()
    assert sorted(r.coin_id for r in per_coin) == sorted(coins)
    assert all(r.exchange_id in spot for r in per_coin)
    assert len({r.exchange_id for r in per_coin}) > 1

    sample = [r.market_id for r in links.random_coin_sample(spark, root).collect()]
    from coinlake.plans.market import SQL_MARKET_VALID

    valid = set(duckdb_result(f"SELECT DISTINCT market_id FROM market_rows WHERE {SQL_MARKET_VALID}", root)["market_id"])
    assert len(sample) == len(set(sample)) == min(5, len(valid))
    assert set(sample) <= valid
    again = [r.market_id for r in links.random_coin_sample(spark, root).collect()]
    assert sorted(sample) == sorted(again)
