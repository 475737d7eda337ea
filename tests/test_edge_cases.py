"""Edge cases of the staged-data semantics, on small made-up tables."""

from __future__ import annotations

import datetime as dt

import pytest

from coinlake.plans import loads
from coinlake.schemas import DERIVATIVES, EXCHANGE_TYPE_ROWS
from coinlake.sources.staged import NoSnapshotError, align_to_table, scan_csv_glob, scan_latest_snapshot


def test_latest_snapshot_of_an_empty_table_fails_clearly(spark):
    empty = spark.createDataFrame([], "snapshot_date date, market_id string")
    with pytest.raises(NoSnapshotError):
        scan_latest_snapshot(empty)


def test_latest_snapshot_keeps_repeated_rows(spark):
    d1, d2 = dt.date(2026, 2, 1), dt.date(2026, 2, 2)
    df = spark.createDataFrame([(d1, "a"), (d2, "b"), (d2, "b")], "snapshot_date date, market_id string")
    assert sorted(r.market_id for r in scan_latest_snapshot(df).collect()) == ["b", "b"]


def test_align_to_table_orders_casts_and_pads(spark):
    # Made-up staged derivatives row: alphabetical header order, no image column.
    staged = spark.createDataFrame(
        [("Peru", "derivatives", "v1", "Venue", "12.5", "abc", "https://v", "2019")],
        "country string, exchange_type string, id string, name string, open_interest_btc string, "
        "trade_volume_24h_btc string, url string, year_established string",
    )
    out = align_to_table(staged, DERIVATIVES.schema)
    assert out.columns == DERIVATIVES.columns
    row = out.first()
    assert row.image is None and row.open_interest_btc == 12.5 and row.trade_volume_24h_btc is None
    assert row.year_established == 2019


def test_csv_glob_binds_columns_by_header_name(spark, scratch_dir):
    # Two made-up staged files listing the same columns in different orders.
    spark.createDataFrame([("a", "1")], "id string, rank string").write.option("header", True).csv(f"{scratch_dir}/f1")
    spark.createDataFrame([("2", "b")], "rank string, id string").write.option("header", True).csv(f"{scratch_dir}/f2")
    both = scan_csv_glob(spark, f"{scratch_dir}/f*/*.csv").select("id", "rank")
    assert sorted(tuple(r) for r in both.collect()) == [("a", "1"), ("b", "2")]


def test_exchange_types_load_twice_gives_two_rows(spark, scratch_dir):
    assert loads.run_load_exchange_types(spark, scratch_dir) == 2
    assert loads.run_load_exchange_types(spark, scratch_dir) == 2
    got = sorted(tuple(r) for r in spark.table("exchange_type").collect())
    assert got == sorted(EXCHANGE_TYPE_ROWS)
