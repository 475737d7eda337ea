"""Tickers, catalogue checks and field reports against reference SQL and made-up responses."""

from __future__ import annotations

import datetime as dt
import json
import uuid

import pytest
from pyspark.sql import functions as F

from coinlake.plans import catalog
from coinlake.sources.listings import LISTINGS
from tests.oracle import assert_same_rows

CASES = [
    (catalog.load_derivative_tickers, catalog.LOAD_DERIVATIVE_TICKERS_SQL),
    (catalog.open_interest_history, catalog.OPEN_INTEREST_HISTORY_SQL),
    (catalog.catalog_reconciliation, catalog.CATALOG_RECONCILIATION_SQL),
    (catalog.feed_schema_drift, catalog.FEED_SCHEMA_DRIFT_SQL),
]
DAY = dt.datetime(2026, 2, 1, 12)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_matches_reference_sql(spark, request, job, sql, which):
    root = request.getfixturevalue(which)
    assert assert_same_rows(job(spark, root), sql, root)


def tickers(spark, *responses):
    """Made-up ticker responses: id, minutes after noon, elements."""
    rows = [(i, "derivatives_tickers", DAY + dt.timedelta(minutes=m), 200, json.dumps(e)) for i, m, e in responses]
    return spark.createDataFrame(rows, "response_id long, listing string, requested_at timestamp, http_status int, body string")


def test_tickers_keep_the_newest_quote_across_loads(spark, scratch_dir):
    table = f"tickers_{uuid.uuid4().hex}"
    one = {"market": "M", "symbol": "S", "price": "1.5", "basis": 2, "expired_at": 1769947200, "index": "n/a"}
    first = tickers(spark, (5, 10, [one, one | {"symbol": "T", "expired_at": 1e300}, {"market": "M"}, "text", one | {"market": "m"}]))
    found = {(r.market, r.symbol): r for r in catalog.run_load_derivative_tickers(spark, first, table, scratch_dir).collect()}
    assert set(found) == {("M", "S"), ("M", "T"), ("m", "S")}
    assert found["M", "T"].expired_at is None
    assert (found["M", "S"].price, found["M", "S"].index_price, found["M", "S"].expired_at) == (1.5, None, dt.datetime(2026, 2, 1, 12))
    again = catalog.run_load_derivative_tickers(spark, first, table, scratch_dir).collect()
    assert {(r.market, r.symbol): r for r in again} == found
    late = tickers(spark, (9, 9, [one | {"price": 7}]), (2, 11, [one | {"symbol": "T", "price": None}]), (3, 10, [one | {"market": "m", "price": 8}]))
    found = {(r.market, r.symbol): r.price for r in catalog.run_load_derivative_tickers(spark, late, table, scratch_dir).collect()}
    assert found == {("M", "S"): 1.5, ("M", "T"): None, ("m", "S"): 8.0}


def test_quotes_stand_until_the_next_one_or_their_expiry(spark):
    def quote(symbol, interest, rate=0.1, **more):
        return {"market": "M", "symbol": symbol, "index_id": "X", "contract_type": "perpetual", "open_interest": interest, "funding_rate": rate} | more

    day = 24 * 60
    end = 1769904000 + 2 * 86400  # the last second of 2 February is over
    responses = tickers(
        spark,
        (1, 0, [quote("a", 10), quote("b", 30, 0.5), quote("e", 5, None, expired_at=end), quote("n", 9, index_id=None)]),
        (2, day, [quote("a", 20), quote("f", 7, 9, contract_type="futures")]),
        (3, 2 * day, [quote("b", None)]),
        (4, 4 * day, []),
    )
    found = [(r.day.day, r.contracts, r.open_interest, r.funding_rate and round(r.funding_rate, 9)) for r in catalog.interest_history(responses).orderBy("day").collect()]
    assert found == [(1, 3, 45.0, 0.4), (2, 4, 62.0, 0.34), (3, 3, 27.0, 0.1), (5, 3, 27.0, 0.1)]


def test_field_report_tells_types_apart(spark):
    bodies = [
        r'[{"a":"1","b":1.5,"c":null,"d":true,"e":{"in":1},"f":[],"":"x\"\\","g":"{\"in\":2}"}, "{\"no\":1}", 3]',
        r'[{"a":-1,"b":"\u0001","a":"last"},{"a":"' + 'long \\\\ \\" ' * 3000 + r'"}]',
        "[]",
        '{"a":1}',
    ]
    rows = [(i, "f", DAY + dt.timedelta(days=i), 200, b) for i, b in enumerate(bodies)]
    df = spark.createDataFrame([*rows, rows[1]], "response_id long, feed string, requested_at timestamp, http_status int, body string")
    found = {r.field: tuple(r)[2:] for r in catalog.schema_drift(df).collect()}
    one, two = DAY, DAY + dt.timedelta(days=1)
    assert found == {
        "a": (3, 3, 0, 3, 0, 0, one, two),
        "b": (3, 2, 0, 1, 1, 0, one, two),
        "c": (3, 1, 1, 0, 0, 0, one, one),
        "": (3, 1, 0, 1, 0, 0, one, one),
        "g": (3, 1, 0, 1, 0, 0, one, one),
        **{f: (3, 1, 0, 0, 0, 1, one, one) for f in "def"},
    }


def test_listed_elements_are_read_with_inferred_fields(spark, sf_small):
    found = catalog.scan_listed_elements(spark, sf_small)
    assert {"id", "category_id", "name", "market", "price"} <= set(found.columns)
    counts = {r.listing: r.n for r in found.groupBy("listing").agg(F.count("*").alias("n")).collect()}
    assert set(counts) == set(LISTINGS)
    assert found.where((F.col("listing") == "category_names") & F.col("market").isNotNull()).count() == 0
