"""Market and staging reports against reference SQL and brute force."""

from __future__ import annotations

import numpy as np
import pytest

from coinlake.plans import reports
from tests.oracle import assert_same_rows, duckdb_result

CASES = [
    (reports.market_daily_close, reports.MARKET_DAILY_CLOSE_SQL),
    (reports.market_daily_ohlc, reports.MARKET_DAILY_OHLC_SQL),
    (reports.market_snapshot_diff, reports.MARKET_SNAPSHOT_DIFF_SQL),
    (reports.category_market_cap_history, reports.CATEGORY_MARKET_CAP_HISTORY_SQL),
    (reports.late_file_report, reports.LATE_FILE_REPORT_SQL),
    (reports.duplicate_delivery_report, reports.DUPLICATE_DELIVERY_REPORT_SQL),
    (reports.holding_orphans, reports.HOLDING_ORPHANS_SQL),
    (reports.snapshot_label_report, reports.SNAPSHOT_LABEL_SQL),
    (reports.bridge_key_check, reports.BRIDGE_KEY_SQL),
    (reports.dedupe_coin_category, reports.DEDUPE_COIN_CATEGORY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_matches_reference_sql(spark, request, job, sql, which):
    root = request.getfixturevalue(which)
    assert_same_rows(job(spark, root), sql, root)


def test_late_file_report_finds_late_rows(spark, sf_mid):
    assert reports.late_file_report(spark, sf_mid).count() > 0


@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_quantiles_within_one_percent_of_exact_rank(spark, request, which):
    root = request.getfixturevalue(which)
    got = reports.daily_price_quantiles_approx(spark, root).toPandas()
    from coinlake.plans.market import SQL_MARKET_VALID, sql_double

    exact = duckdb_result(
        f"""SELECT DISTINCT ON (file_name, row_pos) market_id, snapshot_date, {sql_double('current_price')} AS p
            FROM market_rows WHERE {SQL_MARKET_VALID}""",
        root,
    )
    groups = {(k[0], str(k[1])[:10]): np.sort(g["p"].to_numpy()) for k, g in exact.groupby(["market_id", "snapshot_date"])}
    assert len(groups) == len(got)
    for row in got.itertuples(index=False):
        values = groups[(row.market_id, str(row.snapshot_date)[:10])]
        n = len(values)
        assert row.quotes == n
        slack = max(1, int(np.ceil(0.01 * n)))
        for q, v in ((0.5, row.p50), (0.95, row.p95)):
            target = q * n
            ranks = np.nonzero(np.isclose(values, v, rtol=0, atol=0))[0]
            assert len(ranks) > 0
            assert min(abs(r + 1 - target) for r in ranks) <= slack + 1
