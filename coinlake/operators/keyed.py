"""Keyed row selection: last row per key, whole-row and key deduplication.

``last_row_per_key`` is written as ``row_number() == 1`` over a window. Spark
plans it with a partial ``WindowGroupLimit`` before the shuffle, so each map
task forwards at most one row per key: a key that holds a third of all rows
costs no more shuffle than any other key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _keys(key: str | Sequence[str]) -> list[str]:
    return [key] if isinstance(key, str) else list(key)


def last_row_per_key(df: DataFrame, key: str | Sequence[str], order: Sequence[Column | str]) -> DataFrame:
    """The row of each key that sorts last by ``order`` (ascending columns).

    The whole row is kept, NULLs included: a later NULL overwrites an earlier
    value, as replacing rows in arrival order does. Rows tied on the full
    order are interchangeable copies, so any one of them is returned.
    """
    order_desc = [(F.col(o) if isinstance(o, str) else o).desc_nulls_last() for o in order]
    w = Window.partitionBy(*_keys(key)).orderBy(*order_desc)
    return df.withColumn("__rn", F.row_number().over(w)).where(F.col("__rn") == 1).drop("__rn")
