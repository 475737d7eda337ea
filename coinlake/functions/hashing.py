"""Seeded, partitioning-independent pseudo-random numbers.

``rand(seed)`` depends on how rows are split into partitions, so a retried
task or a different cluster size would draw differently. These helpers hash
the seed together with stable row attributes instead: the same inputs give
the same draw on any number of executors and on every retry.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def seeded_hash(seed: int, *parts: Column | str) -> Column:
    """A 64-bit hash of the seed and the given columns."""
    cols = [F.col(p) if isinstance(p, str) else p for p in parts]
    return F.xxhash64(F.lit(int(seed)), *cols)


def seeded_ordinal(seed: int, n: Column | int, *parts: Column | str) -> Column:
    """A value in ``[0, n)`` drawn from the seed and the given columns."""
    n_col = n if isinstance(n, Column) else F.lit(int(n))
    return F.pmod(seeded_hash(seed, *parts), n_col.cast("long"))



def distinct_ordinals(seed: int, k: int, n: Column, *parts: Column | str) -> Column:
    """Array of ``min(k, n)`` distinct values in ``[0, n)``, a uniform random subset.

    Draw ``i`` picks uniformly among the ``n - i`` values not taken yet: a raw
    value in ``[0, n - i)`` is stepped past each earlier pick, in ascending
    order, that is not greater than it. This is a Fisher-Yates draw on an
    implicit array, written as SQL higher-order functions so it runs in the
    JVM with no Python and no per-user candidate list.
    """
    cols = [F.col(p) if isinstance(p, str) else p for p in parts]
    n_long = n.cast("long")
    draws = F.least(F.lit(int(k)), n_long)

    def step(acc: Column, i: Column) -> Column:
        raw = F.pmod(F.xxhash64(F.lit(int(seed)), *cols, i), n_long - i)
        picked = F.aggregate(F.array_sort(acc), raw, lambda v, p: F.when(v >= p, v + 1).otherwise(v))
        return F.array_append(acc, picked)

    empty = F.array().cast("array<bigint>")
    return F.when(
        draws > 0,
        F.aggregate(F.sequence(F.lit(0).cast("long"), draws - 1), empty, step),
    ).otherwise(empty)
