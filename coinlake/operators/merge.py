"""Keyed merges of a delta into a target table.

Two different semantics live here and must not be confused:

* ``snapshot_merge``: the delta *is* the new table. Delta rows whose key is
  in the target are stamped with the run date and deduplicated as whole
  rows; delta rows with a new key get a NULL stamp and keep duplicates.
  Target rows whose key is absent from the delta vanish (unless
  ``keep_missing``). Running it twice differs, since new rows then match.
* ``upsert_by_key``: replace whole rows by key. The batch's last row per key
  wins (NULLs overwrite), target rows absent from the batch stay, and
  applying the same batch twice changes nothing.

Only distinct target keys meet the delta, so repeated target keys never
multiply rows, and the join is a plain left join that Spark can broadcast
when the key set is small (AQE decides from runtime sizes) or shuffle-hash
otherwise.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coinlake.functions.keys import audit_date, null_date
from coinlake.operators.keyed import last_row_per_key
from coinlake.operators.skew import salted_join

_MATCH = "__in_target"
_PRESENT = "__in_delta"


def _keys(key: str | Sequence[str]) -> list[str]:
    return [key] if isinstance(key, str) else list(key)


def _non_null(keys: Sequence[str]) -> Column:
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return cond


def distinct_keys(df: DataFrame, key: str | Sequence[str]) -> DataFrame:
    """Distinct non-NULL keys of a table."""
    keys = _keys(key)
    return df.select(*keys).where(_non_null(keys)).distinct()




def snapshot_merge(
    target: DataFrame,
    delta: DataFrame,
    key: str | Sequence[str],
    stamp: str,
    run_date: dt.date | str | None = None,
    keep_missing: bool = False,
    salts: int = 1,
) -> DataFrame:
    """Merge a delta snapshot into a target table; see the module docstring.

    ``delta`` carries every output column except ``stamp``; ``target`` carries
    at least the key columns (and, with ``keep_missing``, every output
    column).

    The delta is read and joined to the distinct target keys once. One
    aggregation then counts each distinct (row, matched) pair, with a
    map-side partial step that collapses repeated rows before the shuffle:
    a matched row is emitted once (whole-row deduplication), a new row as
    many times as it occurred (duplicates kept). Splitting the joined delta
    into two union branches instead would scan and join it twice.
    """
    keys = _keys(key)
    cols = [c for c in delta.columns if c != stamp]
    # ``salts`` deals each key over several tasks, for keys that hold a large share of the delta.
    flagged = salted_join(
        delta.select(*cols), distinct_keys(target, keys).withColumn(_MATCH, F.lit(True)), keys, "left", salts
    )
    matched = F.coalesce(F.col(_MATCH), F.lit(False))
    counted = flagged.groupBy(*cols, matched.alias(_MATCH)).agg(F.count(F.lit(1)).alias("__n"))
    copies = F.when(F.col(_MATCH), F.lit(1).cast("long")).otherwise(F.col("__n"))
    out = counted.select(
        *cols,
        F.when(F.col(_MATCH), audit_date(run_date)).otherwise(null_date()).alias(stamp),
        F.explode(F.sequence(F.lit(1).cast("long"), copies)).alias("__copy"),
    ).drop("__copy")
    if keep_missing:
        kept = target.where(_non_null(keys)).join(distinct_keys(delta, keys), keys, "left_anti")
        out = out.unionByName(kept.select(*cols, stamp))
    return out


def merge_classify(target_keys: DataFrame, delta_keys: DataFrame, key: str) -> DataFrame:
    """Per distinct key: in_target, in_delta and status matched, new or missing.

    NULL keys are not keys and are left out on both sides.
    """
    t = distinct_keys(target_keys, key).withColumn(_MATCH, F.lit(True))
    d = distinct_keys(delta_keys, key).withColumn(_PRESENT, F.lit(True))
    both = t.join(d, key, "full_outer")
    in_t = F.coalesce(F.col(_MATCH), F.lit(False))
    in_d = F.coalesce(F.col(_PRESENT), F.lit(False))
    return both.select(
        key,
        in_t.alias("in_target"),
        in_d.alias("in_delta"),
        F.when(in_t & in_d, "matched").when(in_d, "new").otherwise("missing").alias("status"),
    )


def upsert_by_key(
    target: DataFrame | None,
    batch: DataFrame,
    key: str | Sequence[str],
    order: Sequence[Column | str],
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Replace whole rows by key: the batch's last row per key wins, others stay.

    ``order`` ranks batch rows of one key (ascending, last wins); the order
    columns need not be table columns. ``columns`` are the table's columns
    (by default the target's). Keys must be non-NULL; the rule sets that run
    before a load guarantee that. Applying the same batch twice gives the
    same table.
    """
    keys = _keys(key)
    cols = list(columns) if columns is not None else (target.columns if target is not None else batch.columns)
    latest = last_row_per_key(batch, keys, order).select(*cols)
    if target is None:
        return latest
    kept = target.select(*cols).join(latest.select(*keys), keys, "left_anti")
    return kept.unionByName(latest)


def newest_wins(
    target: DataFrame | None,
    batch: DataFrame,
    key: str | Sequence[str],
    order: Sequence[Column | str],
) -> DataFrame:
    """Upsert in which the stored row competes with the batch on ``order``.

    Both the stored rows and the batch rows carry the ``order`` columns; the
    greatest row per key wins wherever it comes from. A late batch row older
    than the stored row is therefore dropped, and replaying a batch is a
    no-op.
    """
    keys = _keys(key)
    combined = batch if target is None else target.unionByName(batch.select(*target.columns))
    return last_row_per_key(combined, keys, order)
