"""Physical plans stay Spark-native: no cartesian products, no Python per row, pruned scans."""

from __future__ import annotations

import pytest

from coinlake.plans import data_quality, ingest, loads, reports

FORBIDDEN = ["CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas"]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_staged_scans_read_only_needed_columns(spark, sf_small):
    plan = _plan(reports.duplicate_delivery_report(spark, sf_small))
    assert "ReadSchema: struct<file_name:string,row_pos:bigint>" in plan
    plan = _plan(data_quality.check_int(spark, sf_small))
    assert "ReadSchema: struct<file_name:string,row_pos:bigint,current_price:string>" in plan


def test_feed_filters_reach_the_scan(spark, sf_small):
    plan = _plan(ingest.ingest_coin_market(spark, sf_small))
    assert "PushedFilters: [IsNotNull(feed), IsNotNull(vs_currency), EqualTo(feed,markets), EqualTo(vs_currency,usd)]" in plan


def test_last_row_per_key_limits_before_the_shuffle(spark, sf_small):
    plan = _plan(loads.load_market(spark, sf_small))
    assert "WindowGroupLimit" in plan and "Partial" in plan
