"""Table writes: safe overwrites, idempotent loads, ODS runs from the command line."""

from __future__ import annotations

import datetime as dt
import os
import uuid

import pytest
from pyspark.sql import functions as F

from coinlake import cli
from coinlake.operators.merge import snapshot_merge, upsert_by_key
from coinlake.plans import loads
from coinlake.sinks.tables import create_tables, overwrite_table
from coinlake.sources.tables import read_table


def _name(prefix: str) -> str:
    return f"{prefix}_{uuid.uuid4().hex[:8]}"


def test_overwrite_from_itself_and_failed_write_keeps_old_version(spark, scratch_dir):
    table = _name("t")
    overwrite_table(spark, spark.createDataFrame([(1, "a"), (2, "b")], "k int, v string"), table, scratch_dir)
    # The new result reads the table it replaces.
    overwrite_table(spark, spark.table(table).withColumn("v", F.upper("v")), table, scratch_dir)
    assert sorted(tuple(r) for r in spark.table(table).collect()) == [(1, "A"), (2, "B")]
    failing = spark.table(table).withColumn("v", F.when(F.col("k") == 2, F.raise_error(F.lit("boom"))).otherwise(F.col("v")))
    with pytest.raises(Exception):
        overwrite_table(spark, failing, table, scratch_dir)
    assert sorted(tuple(r) for r in spark.table(table).collect()) == [(1, "A"), (2, "B")]


def test_snapshot_merge_hand_sized_case(spark):
    # Made-up target and delta rows for the test; None is a NULL key.
    target = spark.createDataFrame([("a", 1), ("b", 2), ("c", 3), ("e", 6), (None, 9), ("c", 3)], "k string, v int")
    delta = spark.createDataFrame(
        [("b", 2), ("b", 2), ("c", 30), ("c", 31), ("d", 5), ("d", 5), ("e", None), (None, 7)], "k string, v int"
    )
    day = dt.date(2026, 3, 1)
    got = sorted(((r.k, r.v, r.s) for r in snapshot_merge(target, delta, "k", "s", day).collect()), key=str)
    want = [("b", 2, day), ("c", 30, day), ("c", 31, day), ("d", 5, None), ("d", 5, None), ("e", None, day), (None, 7, None)]
    assert got == sorted(want, key=str)
    kept = snapshot_merge(target, delta, "k", "s", day, keep_missing=False).where("k = 'a'").count()
    assert kept == 0
    target_s = target.withColumn("s", F.lit(None).cast("date"))
    with_missing = snapshot_merge(target_s, delta, "k", "s", day, keep_missing=True).where("k = 'a'").collect()
    assert [(r.k, r.v) for r in with_missing] == [("a", 1)]
    assert snapshot_merge(target, delta.limit(0), "k", "s", day).count() == 0


def test_upsert_hand_sized_case(spark):
    target = spark.createDataFrame([("a", 1), ("b", 2), ("c", 3), ("e", 6)], "k string, v int")
    batch = spark.createDataFrame(
        [("b", 2, 1), ("b", 2, 2), ("c", 30, 1), ("c", 31, 2), ("d", 5, 1), ("d", 5, 2), ("e", None, 1)],
        "k string, v int, pos int",
    )
    once = upsert_by_key(target, batch, "k", ["pos"], ["k", "v"])
    twice = upsert_by_key(once, batch, "k", ["pos"], ["k", "v"])
    want = [("a", 1), ("b", 2), ("c", 31), ("d", 5), ("e", None)]
    assert sorted((tuple(r) for r in once.collect()), key=str) == sorted(want, key=str)
    assert sorted((tuple(r) for r in twice.collect()), key=str) == sorted(want, key=str)


def test_load_twice_changes_nothing(spark, sf_small, scratch_dir):
    table = _name("market")
    staged = read_table(spark, sf_small, "market_rows")
    first = loads.run_load(spark, table, staged, scratch_dir, "market")
    snapshot = sorted(map(tuple, spark.table(table).collect()), key=str)
    second = loads.run_load(spark, table, staged, scratch_dir, "market")
    assert first == second == spark.table(table).select("market_id").distinct().count()
    assert sorted(map(tuple, spark.table(table).collect()), key=str) == snapshot


def test_ods_command_line_run_commits_and_counts(spark, sf_small, scratch_dir, capsys):
    table = _name("ods_users")
    seed = os.path.join(sf_small, "ods_users_prev.parquet")
    rows = cli.run_ods(spark, "ods_users", sf_small, table, scratch_dir, dt.date(2026, 3, 1), seed)
    stg = read_table(spark, sf_small, "stg_users").count()
    assert rows == stg
    # A second run stamps every row: new rows of the first run now match.
    cli.run_ods(spark, "ods_users", sf_small, table, scratch_dir, dt.date(2026, 3, 2))
    assert spark.table(table).where(F.col("updated_date").isNull()).count() == 0


def test_create_tables_registers_all_tables(spark, scratch_dir):
    db = _name("db")
    listing = create_tables(spark, scratch_dir, db).collect()
    assert len(listing) == 14
    assert spark.table(f"{db}.market").columns[0] == "market_id"
    again = create_tables(spark, scratch_dir, db).collect()
    assert len(again) == 14


def test_ods_from_exported_csv_equals_ods_from_tables(spark, sf_small, scratch_dir):
    from coinlake.plans import ods, staging

    staging.write_exports(spark, sf_small, scratch_dir)
    cc = staging.read_export(spark, scratch_dir, "stg_coin_category")
    up = staging.read_export(spark, scratch_dir, "stg_up_coins")
    target = read_table(spark, sf_small, "ods_coin_assets_prev")
    from_csv = ods.merge_ods_coin_assets(cc, up, target, dt.date(2026, 3, 1))
    from_tables = ods.merge_ods_coin_assets(
        read_table(spark, sf_small, "stg_coin_category"), read_table(spark, sf_small, "stg_up_coins"), target, dt.date(2026, 3, 1)
    )
    assert from_csv.count() == from_tables.count()
    assert from_csv.exceptAll(from_tables).count() == 0
    users = staging.read_export(spark, scratch_dir, "stg_users")
    assert users.where(F.col("portfolio_id") == "null").count() == 0


def test_link_upsert_keeps_keys_unique(spark, sf_small, scratch_dir):
    from coinlake.plans import links

    table = _name("coin_category")
    drawn = links.link_coin_categories(spark, sf_small, n=50, seed=1)
    links.run_link_upsert(spark, drawn, table, scratch_dir)
    links.run_link_upsert(spark, links.link_coin_categories(spark, sf_small, n=50, seed=2), table, scratch_dir)
    links.run_link_upsert(spark, drawn, table, scratch_dir)
    keys = spark.table(table).select("coin_category_id")
    assert keys.count() == keys.distinct().count() >= drawn.count()


def test_command_line_main_runs_a_load_and_a_merge(spark, sf_small, scratch_dir, capsys):
    market, users = _name("market"), _name("ods_users")
    assert cli.main(["load_market", "--tables-root", sf_small, "--table", market, "--location-root", scratch_dir]) == 0
    assert cli.main(
        ["ods_users", "--tables-root", sf_small, "--table", users, "--location-root", scratch_dir, "--run-date", "2026-03-01"]
    ) == 0
    out = capsys.readouterr().out
    assert f"rows in {market}" in out and f"rows in {users}" in out
    assert spark.table(users).where(F.col("updated_date").isNotNull()).count() == 0


def test_command_line_ingest_and_stream(spark, sf_small, scratch_dir, capsys):
    out = os.path.join(scratch_dir, "snapshots")
    assert cli.main(["ingest_coin_market", "--tables-root", sf_small, "--out-root", out]) == 0
    assert cli.main(["ingest_reference_feeds", "--tables-root", sf_small, "--out-root", out]) == 0
    assert os.path.isdir(os.path.join(out, "valid", "market")) and os.path.isdir(os.path.join(out, "valid", "exchange"))
    landing = os.path.join(scratch_dir, "landing")
    read_table(spark, sf_small, "feed_responses").write.parquet(f"{landing}/a")
    stream_out = os.path.join(scratch_dir, "stream")
    args = ["stream_feed_ingest", "--source", f"{landing}/*/*.parquet", "--out-root", stream_out]
    assert cli.main(args + ["--checkpoint", os.path.join(scratch_dir, "ckpt"), "--available-now"]) == 0
    assert os.path.isdir(os.path.join(stream_out, "valid", "category"))


def test_snapshot_merge_empty_target_and_applied_twice(spark):
    # Made-up delta rows for the test, with a repeated row and a NULL key.
    delta = spark.createDataFrame([("d", 5), ("d", 5), ("x", 1), (None, 2)], "k string, v int")
    empty = spark.createDataFrame([], "k string, v int")
    day1, day2 = dt.date(2026, 3, 1), dt.date(2026, 3, 2)
    first = snapshot_merge(empty, delta, "k", "s", day1)
    assert sorted(((r.k, r.v, r.s) for r in first.collect()), key=str) == sorted(
        [("d", 5, None), ("d", 5, None), ("x", 1, None), (None, 2, None)], key=str
    )
    second = snapshot_merge(first, delta, "k", "s", day2)
    assert sorted(((r.k, r.v, r.s) for r in second.collect()), key=str) == sorted(
        [("d", 5, day2), ("x", 1, day2), (None, 2, None)], key=str
    )


def test_snapshot_merge_with_every_key_salted(spark):
    # Made-up target and delta rows for the test; every key is treated as hot.
    target = spark.createDataFrame([("a", 1), ("b", 2), ("c", 3), (None, 9), ("c", 3)], "k string, v int")
    delta = spark.createDataFrame([("b", 2), ("b", 2), ("c", 30), ("d", 5), ("d", 5), (None, 7)], "k string, v int")
    day = dt.date(2026, 3, 1)
    plain = snapshot_merge(target, delta, "k", "s", day)
    salted = snapshot_merge(target, delta, "k", "s", day, salts=4)
    assert sorted(map(tuple, salted.collect()), key=str) == sorted(map(tuple, plain.collect()), key=str)
