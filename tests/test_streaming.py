"""Streams: restarts resume without loss or double effect; late and replayed files change nothing."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from coinlake.schemas import MARKET_ROWS_DDL, UP_COINS
from coinlake.sources.tables import read_table
from coinlake.streaming import feed_ingest, login_registration, market_upsert
from tests.oracle import assert_same_rows

NUMERIC = ["current_price", "market_cap", "market_cap_rank", "total_volume", "high_24h", "low_24h"]


def _quote(spark, file_name, landed, coin, last_updated, price, row_pos=0):
    """A made-up staged market row for the test."""
    cols = [c.split()[0] for c in MARKET_ROWS_DDL.split(", ")]
    row = dict.fromkeys(cols)
    row.update(file_name=file_name, row_pos=row_pos, snapshot_date=landed.date(), landed_at=landed, market_id=coin)
    row.update({c: "1" for c in NUMERIC})
    row.update(current_price=price, last_updated=last_updated)
    return row


def _stage(spark, rows, path):
    spark.createDataFrame(rows, MARKET_ROWS_DDL).coalesce(1).write.mode("overwrite").parquet(path)


def test_market_stream_restart_replay_and_late_file(spark, scratch_dir):
    staging = os.path.join(scratch_dir, "staging")
    table = os.path.join(scratch_dir, "market")
    ckpt = os.path.join(scratch_dir, "ckpt")
    t = dt.datetime(2026, 2, 1, 10)
    f1 = [_quote(spark, "f1", t, "x", "2026-02-01T10:00:00.000Z", "1"), _quote(spark, "f1", t, "y", None, "7", 1)]
    f2 = [_quote(spark, "f2", t + dt.timedelta(hours=1), "x", "2026-02-01T11:00:00.000Z", "2")]
    _stage(spark, f1, f"{staging}/a")
    _stage(spark, f2, f"{staging}/b")
    first = market_upsert.run_to_completion(spark, f"{staging}/*/*.parquet", table, ckpt, max_files_per_trigger=1)
    assert sorted((r.market_id, r.current_price) for r in first.collect()) == [("x", 2.0), ("y", 7.0)]
    # A late file with an older quote, and a replay of the first file, arrive after a restart.
    late = [_quote(spark, "f3", t + dt.timedelta(hours=5), "x", "2026-02-01 09:00:00", "3")]
    _stage(spark, late, f"{staging}/c")
    _stage(spark, f1, f"{staging}/d")
    newer_y = [_quote(spark, "f4", t + dt.timedelta(hours=6), "y", "2026-02-01T12:00:00Z", "8")]
    _stage(spark, newer_y, f"{staging}/e")
    again = market_upsert.run_to_completion(spark, f"{staging}/*/*.parquet", table, ckpt, max_files_per_trigger=1)
    assert sorted((r.market_id, r.current_price) for r in again.collect()) == [("x", 2.0), ("y", 8.0)]


def test_market_stream_batch_replay_is_idempotent(spark, scratch_dir):
    table = os.path.join(scratch_dir, "market")
    t = dt.datetime(2026, 2, 1, 10)
    batch = spark.createDataFrame([_quote(spark, "f1", t, "x", "2026-02-01T10:00:00Z", "1")], MARKET_ROWS_DDL)
    market_upsert.upsert_batch(spark, batch, table)
    market_upsert.upsert_batch(spark, batch, table)
    market_upsert.upsert_batch(spark, batch, table)
    got = market_upsert.current_market_table(spark, table).collect()
    assert [(r.market_id, r.current_price) for r in got] == [("x", 1.0)]


def test_market_stream_with_a_new_checkpoint_goes_on_from_its_table(spark, scratch_dir):
    table = os.path.join(scratch_dir, "market")
    t = dt.datetime(2026, 2, 1, 10)
    for i, price in enumerate("123"):
        staging = os.path.join(scratch_dir, f"staging-{i}")
        _stage(spark, [_quote(spark, f"f{i}", t, "x", f"2026-02-01T1{i}:00:00Z", price), _quote(spark, f"f{i}", t, f"only-{i}", None, "5", 1)], staging)
        got = market_upsert.run_to_completion(spark, staging, table, os.path.join(scratch_dir, f"ckpt-{i}"))
        assert {r.market_id: r.current_price for r in got.collect()} == {"x": float(price)} | {f"only-{k}": 5.0 for k in range(i + 1)}


def test_login_stream_stopped_between_its_writes_gives_no_second_portfolio(spark, sf_small, scratch_dir):
    # Made-up state for the test: holdings were written, the user was not, and the market has other coins since.
    out, requests = os.path.join(scratch_dir, "out"), os.path.join(scratch_dir, "requests")
    held = [("new-user", f"gone-{i}", f"Gone {i}", 1.0, None) for i in range(5)]
    spark.createDataFrame(held, UP_COINS.schema).write.parquet(f"{out}/up_coins")
    spark.createDataFrame([(1, "new-user", dt.datetime(2026, 2, 1))], login_registration.LOGIN_DDL).write.parquet(requests)
    users, market = read_table(spark, sf_small, "stg_users"), read_table(spark, sf_small, "market_rows")
    holdings = login_registration.run_to_completion(spark, requests, users, market, out, os.path.join(scratch_dir, "ckpt"))
    assert sorted(r.market_id for r in holdings.collect()) == [f"gone-{i}" for i in range(5)]
    assert [r.username for r in login_registration.registered_users(spark, out).collect()] == ["new-user"]


def test_feed_stream_counts_each_response_once(spark, sf_small, scratch_dir):
    responses = read_table(spark, sf_small, "feed_responses")
    landing = os.path.join(scratch_dir, "landing")
    # The same responses land twice, in different files and batches.
    responses.coalesce(1).write.parquet(f"{landing}/a")
    responses.coalesce(1).write.parquet(f"{landing}/b")
    out = os.path.join(scratch_dir, "out")
    got = feed_ingest.run_to_completion(
        spark, f"{landing}/*/*.parquet", out, os.path.join(scratch_dir, "ckpt"), max_files_per_trigger=1
    )
    from coinlake.plans.ingest import ingest_coin_market

    want = ingest_coin_market(spark, sf_small)
    assert got.count() == want.count()
    assert got.exceptAll(want.select(*got.columns)).count() == 0


def test_login_stream_gives_one_portfolio_per_new_user(spark, sf_small, scratch_dir):
    requests = os.path.join(scratch_dir, "requests")
    # Made-up sign-ins for the test: a new user signs in twice, in two batches.
    ddl = "request_id bigint, username string, requested_at timestamp"
    t = dt.datetime(2026, 2, 1, 10)
    spark.createDataFrame([(1, "new-user", t), (2, None, t), (3, "", t)], ddl).coalesce(1).write.parquet(f"{requests}/a")
    spark.createDataFrame([(4, "new-user", t), (4, "new-user", t), (5, "other", t)], ddl).coalesce(1).write.parquet(
        f"{requests}/b"
    )
    users = read_table(spark, sf_small, "stg_users")
    market = read_table(spark, sf_small, "market_rows")
    out = os.path.join(scratch_dir, "out")
    holdings = login_registration.run_to_completion(
        spark, f"{requests}/*/*.parquet", users, market, out, os.path.join(scratch_dir, "ckpt"), max_files_per_trigger=1
    )
    per_user = {}
    for r in holdings.collect():
        per_user.setdefault(r.username, set()).add(r.market_id)
    assert set(per_user) == {"new-user", "", "other"}
    assert all(len(v) == 5 for v in per_user.values())
    assert holdings.count() == 15
    registered = login_registration.registered_users(spark, out)
    assert sorted(r.username for r in registered.collect()) == ["", "new-user", "other"]
    assert registered.where(F.col("portfolio_id").isNotNull()).count() == 0


def test_feed_stream_keeps_reference_feeds_current(spark, sf_small, scratch_dir):
    from coinlake.plans import ingest

    landing = os.path.join(scratch_dir, "landing")
    read_table(spark, sf_small, "feed_responses").coalesce(1).write.parquet(f"{landing}/a")
    out = os.path.join(scratch_dir, "out")
    query = feed_ingest.start_feed_ingest(
        spark, f"{landing}/*/*.parquet", out, os.path.join(scratch_dir, "ckpt"), feeds=("exchange", "category", "derivatives")
    )
    query.awaitTermination()
    for feed, job in [
        ("exchange", ingest.ingest_exchanges_feed),
        ("category", ingest.ingest_categories_feed),
        ("derivatives", ingest.ingest_derivatives_feed),
    ]:
        got = feed_ingest.ingested_rows(spark, out, feed)
        want = job(spark, sf_small)
        assert got.count() == want.count() > 0
        assert got.exceptAll(want.select(*got.columns)).count() == 0


def test_market_stream_keeps_as_many_versions_as_asked(spark, scratch_dir):
    table, t = os.path.join(scratch_dir, "market"), dt.datetime(2026, 2, 1, 10)
    market_upsert.upsert_batch(spark, spark.createDataFrame([_quote(spark, "f", t, "old", None, "1")], MARKET_ROWS_DDL), table)
    for i in range(5):
        _stage(spark, [_quote(spark, f"f{i}", t, f"c{i}", None, "1")], f"{scratch_dir}/staging/{i}")
    got = market_upsert.run_to_completion(spark, f"{scratch_dir}/staging/*/*.parquet", table, f"{scratch_dir}/ckpt", max_files_per_trigger=1, keep_versions=2)
    assert got.count() == 6
    # The version of the earlier run is not this run's to delete.
    assert sorted(os.listdir(table)) == ["v=0", "v=4", "v=5"]


def test_reference_streams_go_on_when_one_fails_and_it_catches_up(spark, sf_small, scratch_dir, monkeypatch):
    responses, landing = read_table(spark, sf_small, "feed_responses"), f"{scratch_dir}/landing"
    responses.coalesce(1).write.parquet(f"{landing}/a")
    paths = (f"{landing}/*/*.parquet", f"{scratch_dir}/out", f"{scratch_dir}/ckpt")

    def fails(_):
        raise ValueError("made-up failure")

    monkeypatch.setitem(feed_ingest.STREAM_FEEDS, "category", ("categories", fails))
    outcome = feed_ingest.run_reference_feeds(spark, *paths)
    assert outcome.pop("category").startswith("failed") and set(outcome.values()) == {"ok"}
    monkeypatch.undo()
    counts = {r.feed: r["count"] for r in feed_ingest.ingested_reference_rows(spark, f"{scratch_dir}/out").groupBy("feed").count().collect()}
    assert set(counts) == {"exchanges", "derivatives"}
    # The same responses land once more, and the failed stream takes up what it missed.
    responses.coalesce(1).write.parquet(f"{landing}/b")
    assert set(feed_ingest.run_reference_feeds(spark, *paths).values()) == {"ok"}
    assert assert_same_rows(feed_ingest.ingested_reference_rows(spark, f"{scratch_dir}/out"), feed_ingest.STREAM_REFERENCE_FEEDS_SQL, sf_small) > sum(counts.values())
