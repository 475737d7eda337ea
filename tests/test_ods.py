"""ODS snapshot merges against reference SQL, on clean and on odd tables."""

from __future__ import annotations

import pytest

from coinlake.plans import ods
from tests.oracle import assert_same_rows

CASES = [
    (ods.ods_users, ods.ODS_USERS_SQL),
    (ods.ods_category, ods.ODS_CATEGORY_SQL),
    (ods.ods_category_keep_missing, ods.ODS_CATEGORY_KEEP_MISSING_SQL),
    (ods.ods_market_order, ods.ODS_MARKET_ORDER_SQL),
    (ods.ods_coin_assets, ods.ODS_COIN_ASSETS_SQL),
    (ods.ods_coin_assets_by_user_coin, ods.ODS_COIN_ASSETS_BY_USER_COIN_SQL),
    (ods.merge_classify_market_order, ods.MERGE_CLASSIFY_SQL),
    (ods.ods_market_order_replay, ods.ODS_MARKET_ORDER_REPLAY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_matches_reference_sql(spark, request, job, sql, which):
    root = request.getfixturevalue(which)
    assert_same_rows(job(spark, root), sql, root)
