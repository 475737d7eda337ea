"""Joins that stay balanced when one key holds a large share of the rows.

Rows of the large side are dealt over a fixed number of sub-keys, and the
rows of the small side are repeated once per sub-key, so the share of a hot
key lands in that many tasks. The caller chooses ``salts`` by what the key means: 1 where
keys are nearly unique, more for keys such as coins that a few values
dominate. The plan is the same at every size and reads each side once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_SALTS = 8


def salted_join(big: DataFrame, small: DataFrame, on: Sequence[str], how: str = "inner", salts: int = DEFAULT_SALTS) -> DataFrame:
    """``big.join(small, on, how)`` with every key of ``big`` dealt over ``salts`` sub-keys.

    ``how`` is one of inner, left, left_semi or left_anti: joins that keep
    ``big``'s rows and look them up in ``small``. The result equals the plain
    join.
    """
    if how not in ("inner", "left", "left_outer", "left_semi", "left_anti"):
        raise ValueError(f"salted_join supports joins that look up big's rows in small, not {how!r}")
    on = list(on)
    if salts == 1:
        return big.join(small, on, how)
    # By row number, not by a hash of the row: identical rows of a hot key spread as well.
    dealt = big.withColumn("__salt", F.pmod(F.monotonically_increasing_id(), F.lit(salts)).cast("int"))
    repeated = small.withColumn("__salt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1))))
    return dealt.join(repeated, [*on, "__salt"], how).drop("__salt")
