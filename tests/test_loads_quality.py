"""Table loads and data-quality views against reference SQL."""

from __future__ import annotations

import pytest

from coinlake.plans import data_quality as dq
from coinlake.plans import loads
from tests.oracle import assert_same_rows

CASES = [
    (loads.load_market, loads.LOAD_MARKET_SQL),
    (loads.load_coins, loads.LOAD_COINS_SQL),
    (loads.load_exchanges, loads.LOAD_EXCHANGES_SQL),
    (loads.load_derivatives, loads.LOAD_DERIVATIVES_SQL),
    (loads.load_categories, loads.LOAD_CATEGORIES_SQL),
    (loads.scan_latest_market_snapshot, loads.SCAN_LATEST_SNAPSHOT_SQL),
    (loads.scan_typed_market_rows, loads.SCAN_CSV_TYPED_SQL),
    (dq.check_not_null, dq.CHECK_NOT_NULL_SQL),
    (dq.check_int, dq.CHECK_INT_SQL),
    (dq.check_decimal, dq.CHECK_DECIMAL_SQL),
    (dq.check_string, dq.CHECK_STRING_SQL),
    (dq.validation_errors_market, dq.VALIDATION_ERRORS_SQL),
    (dq.validation_summary, dq.VALIDATION_SUMMARY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_matches_reference_sql(spark, request, job, sql, which):
    root = request.getfixturevalue(which)
    assert_same_rows(job(spark, root), sql, root)


@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_valid_and_failing_rows_partition_the_input(spark, request, which):
    from coinlake.operators.quality import MARKET_RULES, drop_invalid_rows, invalid_rows
    from coinlake.sources.tables import read_table

    root = request.getfixturevalue(which)
    rows = dq.distinct_staged_rows(read_table(spark, root, "market_rows"))
    valid = drop_invalid_rows(rows, MARKET_RULES).select("file_name", "row_pos")
    failing = invalid_rows(rows, MARKET_RULES).select("file_name", "row_pos")
    assert valid.count() + failing.count() == rows.count()
    assert valid.intersect(failing).count() == 0
    with_errors = dq.validation_errors_market(spark, root).select("file_name", "row_pos").distinct()
    assert with_errors.exceptAll(failing).count() == 0
    assert failing.exceptAll(with_errors).count() == 0


def test_rule_set_lookup_rejects_unknown_names():
    from coinlake.operators.quality import rule_set

    assert rule_set("market")[0].column == "market_id"
    with pytest.raises(KeyError):
        rule_set("markets-typo")


def test_numeric_and_decimal_rules_on_edge_values(spark):
    from coinlake.functions.rules import decimal_rule, non_empty_text_rule, not_null_rule, numeric_rule

    values = ["7", "-3", "0.24", "12.0", "2.29e-06", ".5", "5.", "NaN", "inf", "1d", " 7 ", "1_000", "abc", "0.24.1", "", "-", "1e999", None]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = {r.v: (r.n, r.d, r.s, r.z) for r in df.select(
        "v", numeric_rule("v").alias("n"), decimal_rule("v").alias("d"), non_empty_text_rule("v").alias("s"), not_null_rule("v").alias("z")
    ).collect()}
    numeric_ok = {"7", "-3", "0.24", "12.0", "2.29e-06", ".5", "5."}
    decimal_ok = numeric_ok | {"NaN", "inf", " 7 ", "1_000", "1e999"}
    for v in values:
        n, d, s, z = got[v]
        assert n == (v in numeric_ok), v
        assert d == (v in decimal_ok), v
        assert s == (v != ""), v
        assert z == (v is not None), v


def test_python_rule_runs_with_builtin_rules(spark):
    from coinlake.operators.quality import COIN_RULES, drop_invalid_rows, python_rule, validation_errors

    # Made-up coin rows for the test.
    df = spark.createDataFrame(
        [(0, "btc", "bitcoin"), (1, "toolong", "x"), (2, None, None), (3, "eth", "ethereum")],
        "row_pos long, symbol string, id string",
    )
    short = python_rule("symbol", lambda v: v is None or len(v) <= 4, "symbol is too long")
    rules = (*COIN_RULES, short)
    errors = sorted((r.row_pos, r.column_name, r.message) for r in validation_errors(df, rules, ["row_pos"]).collect())
    assert errors == [(1, "symbol", "symbol is too long"), (2, "id", "field is cannot be null")]
    assert sorted(r.row_pos for r in drop_invalid_rows(df, rules).collect()) == [0, 3]
