"""Feed ingest against reference SQL, and the snapshot writes it performs."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from coinlake.plans import ingest
from coinlake.sinks.snapshots import write_snapshot
from coinlake.sources.feeds import reject_bad_payloads, scan_json_feed
from coinlake.sources.tables import read_table
from tests.oracle import assert_same_rows

CASES = [
    (ingest.ingest_coin_market, ingest.INGEST_COIN_MARKET_SQL),
    (ingest.ingest_exchanges_feed, ingest.INGEST_EXCHANGES_FEED_SQL),
    (ingest.ingest_categories_feed, ingest.INGEST_CATEGORIES_FEED_SQL),
    (ingest.ingest_derivatives_feed, ingest.INGEST_DERIVATIVES_FEED_SQL),
    (ingest.reject_bad_payloads_report, ingest.REJECT_BAD_PAYLOADS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_matches_reference_sql(spark, request, job, sql, which):
    root = request.getfixturevalue(which)
    assert_same_rows(job(spark, root), sql, root)


def test_error_bodies_never_become_records(spark):
    # Made-up responses for the test: one good, one error object, one truncated.
    rows = [
        (1, "categories", None, 1, "2026-02-01 10:00:00", 200, '[{"id":"a","name":"A","market_cap":"12.5"}]'),
        (2, "categories", None, 1, "2026-02-01 11:00:00", 200, '{"error":"rate limited"}'),
        (3, "categories", None, 1, "2026-02-01 12:00:00", 200, '[{"id":"b"'),
        (4, "categories", None, 1, "2026-02-01 13:00:00", 429, None),
        (1, "categories", None, 1, "2026-02-01 10:00:00", 200, '[{"id":"a","name":"A","market_cap":"12.5"}]'),
    ]
    ddl = "response_id bigint, feed string, vs_currency string, page int, requested_at string, http_status int, body string"
    from pyspark.sql import functions as F

    df = spark.createDataFrame(rows, ddl).withColumn("requested_at", F.to_timestamp("requested_at"))
    good = ingest.valid_reference_records(df, "category").collect()
    assert [(r.category_id, r.market_cap, r.element_pos) for r in good] == [("a", 12.5, 0)]
    from coinlake.sources.feeds import reject_bad_payloads

    bad = {r.response_id: r.reason for r in reject_bad_payloads(df).collect()}
    assert bad == {2: "not_array", 3: "not_array", 4: "status"}


def test_ingest_writes_dated_snapshots_and_reruns_replace(spark, sf_small, scratch_dir):
    responses = read_table(spark, sf_small, "feed_responses")
    ingest.run_ingest_coin_market(spark, responses, scratch_dir)
    for part in ["raw/coin", "raw/market", "valid/coin", "valid/market", "rejected/markets"]:
        assert os.path.isdir(os.path.join(scratch_dir, part)), part
    valid = spark.read.parquet(os.path.join(scratch_dir, "valid/market"))
    first = valid.count()
    assert first == ingest.ingest_coin_market(spark, sf_small).count()
    ingest.run_ingest_coin_market(spark, responses, scratch_dir)
    assert spark.read.parquet(os.path.join(scratch_dir, "valid/market")).count() == first
    outcome = ingest.run_ingest_reference_feeds(spark, responses, scratch_dir, os.path.join(scratch_dir, "categories"))
    assert outcome == {"exchange": "ok", "category": "ok", "derivatives": "ok"}
    assert os.path.isdir(os.path.join(scratch_dir, "categories/valid/category"))


def _response(response_id: int, body: str) -> tuple:
    return (response_id, "markets", "usd", 1, dt.datetime(2026, 2, 3, 4), 200, body)


RESPONSE_COLUMNS = "response_id long, feed string, vs_currency string, page int, requested_at timestamp, http_status int, body string"


def test_elements_that_are_no_objects_cost_only_themselves(spark):
    # Made-up bodies: a stray text between two coins, and text after a complete array.
    rows = [_response(1, '[{"id":"a"},"x",{"id":" b "}]'), _response(2, '[{"id":"c"}] junk')]
    responses = spark.createDataFrame(rows, RESPONSE_COLUMNS)
    found = scan_json_feed(responses, "markets", "usd").orderBy("element_pos").collect()
    assert [(r.element_pos, r.id) for r in found] == [(0, "a"), (2, " b ")]
    assert [r.response_id for r in reject_bad_payloads(responses).collect()] == [2]


def test_a_rerun_without_valid_rows_leaves_none_behind(spark, scratch_dir):
    day = dt.date(2026, 2, 3)
    rows = spark.createDataFrame([(day, " a "), (day, "")], "snapshot_date date, name string")
    path = write_snapshot(rows, scratch_dir, "coin", days=[day])
    assert sorted(r.name for r in spark.read.parquet(path).collect()) == ["", " a "]
    write_snapshot(rows.where("name = 'none'"), scratch_dir, "coin", days=[day])
    assert spark.read.parquet(path).count() == 0
