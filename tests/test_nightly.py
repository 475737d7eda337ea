"""The nightly ODS run: its report, and loads that fail or have nothing to load."""

from __future__ import annotations

import uuid

import pytest

from coinlake.plans import nightly, ods
from coinlake.sources.tables import read_table
from tests.oracle import assert_same_rows


@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_report_matches_reference_sql(spark, request, which):
    root = request.getfixturevalue(which)
    assert assert_same_rows(nightly.nightly_ods_run(spark, root), nightly.NIGHTLY_ODS_RUN_SQL, root) == 4


def test_a_failing_load_keeps_its_table_and_an_empty_feed_is_skipped(spark, sf_small, scratch_dir, monkeypatch):
    root, prefix = f"{scratch_dir}/landed", f"n{uuid.uuid4().hex}_"
    for name in ("stg_users", "stg_up_coins", "stg_coin_category", "market_rows", "category_rows"):
        rows = read_table(spark, sf_small, name)
        (rows.limit(0) if name == "market_rows" else rows).write.parquet(f"{root}/{name}.parquet")

    def run():
        return {r.ods_table: r for r in nightly.run_nightly_ods(spark, root, f"{scratch_dir}/exports", scratch_dir, "2026-03-01", prefix).collect()}

    first = run()
    assert first["ods_market_order"][1:] == (True, 0, 0, 0, 0, 0)
    assert all(r.stamped == 0 and r.added == r.rows_after > 0 for name, r in first.items() if name != "ods_market_order")

    def fails(*_):
        raise ValueError("made-up failure")

    monkeypatch.setattr(ods, "merge_ods_category", fails)
    second = run()
    assert second["ods_category"].rows_after is None
    assert spark.table(f"{prefix}ods_category").count() == first["ods_category"].rows_after
    assert second["ods_users"].stamped == second["ods_users"].rows_after and second["ods_users"].removed_keys == 0
    assert second["ods_coin_assets"].added == 0
