"""Listing scans and the reference-feed summary, checked by round trip and brute force."""

from __future__ import annotations

import json
import os
from dataclasses import replace

from coinlake.plans import ingest
from coinlake.sources.listings import LISTINGS, scan_listings
from coinlake.sources.tables import read_table


def test_listings_round_trip_with_inferred_schemas(spark, scratch_dir):
    # Made-up listing responses for the test, one element per line, some odd.
    content = {
        "coins": [{"id": "btc-x", "symbol": "btc", "name": "Bit"}, {"id": "eth-x", "symbol": None, "name": "Éther"}],
        "category_names": [{"category_id": "layer", "name": "Layer"}],
        "exchange_names": [{"id": "ex1", "name": "Ex One"}, {"id": "ex2", "name": ""}],
        "derivatives_tickers": [{"market": "M", "symbol": "BTCUSD", "price": "123.4", "extra": {"nested": 1}}],
        "venue_names": [],
    }
    for name, rows in content.items():
        os.makedirs(os.path.join(scratch_dir, f"listing={name}"))
        with open(os.path.join(scratch_dir, f"listing={name}", "page1.json"), "w", encoding="utf-8") as fh:
            fh.writelines(json.dumps(row, ensure_ascii=False) + "\n" for row in rows)
    df = scan_listings(spark, scratch_dir)
    got = {}
    for r in df.collect():
        got.setdefault(r.listing, []).append(r.asDict())
    assert set(got) <= set(LISTINGS)
    assert len(got["coins"]) == 2 and {r["name"] for r in got["coins"]} == {"Bit", "Éther"}
    assert [r["category_id"] for r in got["category_names"]] == ["layer"]
    assert sorted(r["name"] for r in got["exchange_names"]) == ["", "Ex One"]
    assert got["derivatives_tickers"][0]["extra"]["nested"] == 1
    assert "venue_names" not in got


def test_reference_feeds_are_staged_and_counted_as_written(spark, sf_small, scratch_dir):
    summary = ingest.ingest_reference_feeds(spark, sf_small, scratch_dir).collect()
    assert {r.outcome for r in summary} == {ingest.OK}
    counts = {(r.feed, r.snapshot_date): (r.raw_rows, r.valid_rows) for r in summary}
    responses = read_table(spark, sf_small, "feed_responses")
    for feed, how in ingest.REFERENCE_FEEDS.items():
        raw = {r.snapshot_date: r["count"] for r in how.elements(responses).groupBy("snapshot_date").count().collect()}
        valid = {r.snapshot_date: r["count"] for r in ingest.valid_reference_records(responses, feed).groupBy("snapshot_date").count().collect()}
        assert {d: (n, valid.get(d, 0)) for d, n in raw.items()} == {d: n for (f, d), n in counts.items() if f == feed}


def test_a_failing_feed_is_reported_and_the_others_are_staged(spark, sf_small, scratch_dir, monkeypatch):
    def fails(_):
        raise ValueError("made-up failure")

    monkeypatch.setitem(ingest.REFERENCE_FEEDS, "category", replace(ingest.REFERENCE_FEEDS["category"], elements=fails))
    outcome = {(r.feed, r.outcome, r.snapshot_date is None) for r in ingest.ingest_reference_feeds(spark, sf_small, scratch_dir).collect()}
    assert outcome == {("exchange", ingest.OK, False), ("derivatives", ingest.OK, False), ("category", "failed: made-up failure", True)}
