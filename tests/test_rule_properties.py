"""The text rules agree with a plain-Python statement of them on generated strings."""

from __future__ import annotations

import datetime as dt
import math
import re

from hypothesis import given, settings
from hypothesis import strategies as st

from coinlake.functions.rules import decimal_rule, numeric_rule

NUMERIC = re.compile(r"[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?")
DIGITS = r"[0-9](_?[0-9])*"
DECIMAL = re.compile(
    rf"[+-]?(({DIGITS}([.]({DIGITS})?)?|[.]{DIGITS})([eE][+-]?{DIGITS})?|(?i:s?nan|inf|infinity))"
)


def numeric_expected(s: str | None) -> bool:
    if s is None or not NUMERIC.fullmatch(s):
        return False
    return math.isfinite(float(s))


def decimal_expected(s: str | None) -> bool:
    if s is None:
        return False
    return bool(DECIMAL.fullmatch(s.strip(" \t\n\r\x0b\x0c")))


ALPHABET = st.sampled_from(list("0123456789+-.eE_ dnaifNIFsx"))
TEXT = st.one_of(st.none(), st.text(alphabet=ALPHABET, max_size=12), st.floats(allow_nan=True).map(repr))


@settings(max_examples=5, deadline=None)
@given(st.lists(TEXT, min_size=300, max_size=300))
def test_rules_match_plain_python(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    got = {r.i: (r.n, r.d) for r in df.select("i", numeric_rule("v").alias("n"), decimal_rule("v").alias("d")).collect()}
    for i, v in enumerate(values):
        assert got[i][0] == numeric_expected(v), v
        assert got[i][1] == decimal_expected(v), v


def test_late_rows_against_a_quote_that_landed_on_an_earlier_day(spark):
    from coinlake.plans.reports import late_files
    from coinlake.schemas import MARKET_ROWS_DDL

    cols = [c.split()[0] for c in MARKET_ROWS_DDL.split(", ")]

    def row(file_name, pos, landed, lu):
        # Made-up staged quote for the test.
        r = dict.fromkeys(cols)
        r.update(file_name=file_name, row_pos=pos, snapshot_date=landed.date(), landed_at=landed, market_id="x")
        r.update({c: "1" for c in ["current_price", "market_cap", "market_cap_rank", "total_volume", "high_24h", "low_24h"]})
        r.update(last_updated=lu)
        return r

    d1, d2 = dt.datetime(2026, 2, 1, 23), dt.datetime(2026, 2, 2, 1)
    rows = [
        row("a", 0, d1, "2026-02-01T10:00:00Z"),
        row("b", 0, d2, "2026-02-01T09:00:00Z"),
        row("c", 0, d2 + dt.timedelta(hours=1), "2026-02-01T08:00:00Z"),
        row("c", 1, d2 + dt.timedelta(hours=1), "2026-02-01T11:00:00Z"),
    ]
    got = {r.file_name: (r.late_rows, r.max_lag_seconds) for r in late_files(spark.createDataFrame(rows, MARKET_ROWS_DDL)).collect()}
    assert got == {"b": (1, 3600), "c": (1, 7200)}
