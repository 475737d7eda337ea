"""Market responses through written snapshots into the market table and the ODS quote table."""

from __future__ import annotations

import datetime as dt
import json
import uuid

import pytest
from pyspark.sql import functions as F

from coinlake.plans import feed_loads, ingest
from coinlake.sources.feeds import scan_json_feed
from tests.oracle import assert_same_rows

RESPONSES = "response_id long, feed string, vs_currency string, page int, requested_at timestamp, http_status int, body string"
NUMBERS = dict.fromkeys(["current_price", "market_cap", "market_cap_rank", "total_volume", "high_24h", "low_24h"], 1)


def response(response_id: int, when: dt.datetime, *elements, body: str | None = None) -> tuple:
    """A made-up market response for the tests."""
    return response_id, "markets", "usd", 1, when, 200, body if body is not None else json.dumps(list(elements))


def quote(coin: str | None, **fields) -> dict:
    return NUMBERS | {"id": coin, "symbol": "s", "name": "n"} | fields


def table(name: str) -> str:
    return f"{name}_{uuid.uuid4().hex[:8]}"


@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
@pytest.mark.parametrize(
    "job,sql",
    [(feed_loads.market_feed_to_table, feed_loads.MARKET_FEED_TO_TABLE_SQL), (feed_loads.market_feed_to_ods, feed_loads.MARKET_FEED_TO_ODS_SQL)],
    ids=["table", "ods"],
)
def test_matches_reference_sql(spark, request, which, job, sql):
    root = request.getfixturevalue(which)
    assert_same_rows(job(spark, root), sql, root)


def test_text_with_an_objects_text_is_no_element(spark):
    body = r'["{\"id\":\"false\"}", "{\"id\":1}", 7, null, [1], {"id":"a","name":"{x}","symbol":"\u0001{\"\\"}, {"id":"b \"{c}\""}]'
    rows = spark.createDataFrame([response(1, dt.datetime(2026, 2, 1), body=body)], RESPONSES)
    found = scan_json_feed(rows, "markets", "usd").orderBy("element_pos").collect()
    assert [(r.element_pos, r.id, r.name, r.symbol) for r in found] == [(5, "a", "{x}", '\x01{"\\'), (6, 'b "{c}"', None, None)]


def test_last_element_wins_and_reruns_change_nothing(spark, scratch_dir):
    noon, odd = dt.datetime(2026, 2, 1, 12), ' é "x"\\\r\n,'
    rows = [
        response(5, noon, quote("a", image="old", ath=3), quote(odd, current_price="2.5e1", name=odd), quote("")),
        response(3, noon + dt.timedelta(minutes=1), quote("a", current_price=2), quote("a", current_price=4), quote(None), quote("c", low_24h="1d")),
        response(4, noon + dt.timedelta(minutes=1), quote("b")),
    ]
    responses, name = spark.createDataFrame([*rows, rows[0]], RESPONSES), table("market")
    first = {r.market_id: r for r in feed_loads.run_market_feed_to_table(spark, responses, scratch_dir, name, scratch_dir).collect()}
    assert set(first) == {"a", "b", "", odd} and (first["a"].current_price, first["a"].ath, first["a"].image) == (4.0, None, None)
    assert (first[odd].market_name, first[odd].current_price) == (odd, 25.0)
    again = feed_loads.run_market_feed_to_table(spark, responses, scratch_dir, name, scratch_dir)
    assert {r.market_id: r for r in again.collect()} == first


def test_a_rerun_of_a_day_leaves_none_of_its_old_rows(spark, scratch_dir):
    one, two = dt.datetime(2026, 2, 1, 12), dt.datetime(2026, 2, 2, 12)
    ingest.run_ingest_coin_market(spark, spark.createDataFrame([response(1, one, quote("a")), response(2, two, quote("b"))], RESPONSES), scratch_dir)
    ingest.run_ingest_coin_market(spark, spark.createDataFrame([response(3, one)], RESPONSES), scratch_dir)
    assert [r.market_id for r in feed_loads.market_snapshots(spark, scratch_dir).collect()] == ["b"]
    for part in ("raw/market", "raw/coin", "valid/coin"):
        assert spark.read.parquet(f"{scratch_dir}/{part}").count() == 1


def test_days_are_merged_in_order_and_a_failed_one_keeps_the_table(spark, scratch_dir, monkeypatch):
    days = [dt.datetime(2026, 2, d, 12) for d in (1, 2, 3)]
    rows = [
        response(1, days[1], quote("b"), quote("b"), quote("n"), quote("n")),
        response(2, days[0], quote("a"), quote("b")),
        response(3, days[2], quote("b"), quote("n"), quote("n", name="other"), quote("x"), quote("x")),
    ]
    seed = spark.createDataFrame([("a", None), ("a", None)], "mo_id string, mo_symbol string")
    seed = seed.select("*", *(F.lit(None).cast(f.dataType).alias(f.name) for f in feed_loads.ODS_MARKET_ORDER.schema.fields[2:]))
    name = table("ods")

    def run(some):
        found = feed_loads.run_market_feed_to_ods(spark, spark.createDataFrame(some, RESPONSES), f"{scratch_dir}/{len(some)}", name, scratch_dir, seed)
        return sorted((r.mo_id, r.last_updated and r.last_updated.day) for r in found.collect())

    assert run(rows[1:2]) == [("a", 1), ("b", None)]
    spark.sql(f"DROP TABLE {name}")
    assert run(rows[:2]) == [("b", 2), ("n", None), ("n", None)]
    merge = feed_loads.snapshot_merge
    broken = F.raise_error(F.lit("stop")).cast("double")
    monkeypatch.setattr(feed_loads, "snapshot_merge", lambda *a, **k: merge(*a, **k).withColumn("mo_price", broken))
    with pytest.raises(Exception, match="stop"):
        run(rows)
    assert [(r.mo_id, r.n) for r in spark.table(name).groupBy("mo_id").agg(F.count("*").alias("n")).orderBy("mo_id").collect()] == [("b", 1), ("n", 2)]
    monkeypatch.undo()
    spark.sql(f"DROP TABLE {name}")
    assert run(rows) == [("b", 3), ("n", 3), ("n", 3), ("x", None), ("x", None)]
