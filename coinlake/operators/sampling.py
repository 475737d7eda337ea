"""Reproducible random draws over dimension tables.

Every draw is a pure function of a seed and stable row values (see
``coinlake.functions.hashing``), so a retried task or a different number of
executors draws the same rows. Nothing here builds a users x coins product:
draws produce ordinals, and ordinals meet the numbered dimension through an
equi-join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coinlake.functions.hashing import distinct_ordinals, seeded_hash, seeded_ordinal

ORDINAL = "ordinal"


def number_rows(df: DataFrame, key: str, buckets: int = 256) -> DataFrame:
    """Number the rows of a table with a unique ``key`` as 0..n-1, and add n.

    A global ``row_number()`` would pull every row into one task. Instead each
    row is hashed into one of ``buckets`` buckets, rows are numbered within
    their bucket, and a bucket's offset is the row count of the buckets
    before it. Only the per-bucket counts (at most ``buckets`` rows, a fixed
    bound) are gathered in one place, and they are broadcast back.
    """
    bucket = F.pmod(F.xxhash64(F.col(key)), F.lit(buckets))
    with_bucket = df.withColumn("__bucket", bucket)
    counts = with_bucket.groupBy("__bucket").agg(F.count(F.lit(1)).alias("__n"))
    ordered = Window.orderBy("__bucket")
    offsets = counts.select(
        "__bucket",
        F.coalesce(
            F.sum("__n").over(ordered.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("__offset"),
        F.sum("__n").over(Window.partitionBy()).alias("n_rows"),
    )
    within = Window.partitionBy("__bucket").orderBy(F.col(key))
    return (
        with_bucket.withColumn("__rn", F.row_number().over(within))
        .join(F.broadcast(offsets), "__bucket")
        .withColumn(ORDINAL, (F.col("__offset") + F.col("__rn") - 1).cast("long"))
        .drop("__bucket", "__rn", "__offset")
    )


def materialized(numbered: DataFrame) -> DataFrame:
    """A numbered dimension written once to the shared checkpoint folder.

    Every draw reads the dimension twice, for its size and for the join;
    materializing it keeps the (possibly large) input it was derived from
    from being scanned twice, and cuts its lineage.
    """
    return numbered.checkpoint(eager=True)


def row_count(df: DataFrame) -> Column:
    """The row count of ``df`` as a scalar subquery column."""
    return df.select(F.count(F.lit(1))).scalar()


def random_top_k(df: DataFrame, key: str, k: int, seed: int) -> DataFrame:
    """k distinct rows chosen uniformly at random (all rows if fewer).

    Rows are ranked by a seeded hash of their key; Spark runs this as a
    per-partition top-k followed by a merge of k rows per partition.
    """
    return df.orderBy(seeded_hash(seed, key), F.col(key)).limit(int(k))


def draw_distinct_per_group(
    groups: DataFrame, group_col: str, numbered: DataFrame, k: int, seed: int
) -> DataFrame:
    """For each group row, ``min(k, n)`` distinct rows of ``numbered``, uniformly.

    ``numbered`` comes from ``number_rows``. Each group explodes into at most
    k ordinals, which are equi-joined to the numbered table.
    """
    # The count is materialised as a column first: a scalar subquery may
    # not appear inside the higher-order functions of the draw.
    sized = groups.select(group_col).withColumn("__n", row_count(numbered))
    picks = sized.select(
        group_col, F.explode(distinct_ordinals(seed, k, F.col("__n"), group_col)).alias(ORDINAL)
    )
    return picks.join(numbered.drop("n_rows"), ORDINAL).drop(ORDINAL)


def draw_one_per_row(rows: DataFrame, row_key: str, numbered: DataFrame, seed: int, prefix: str) -> DataFrame:
    """For each row, one row of ``numbered`` chosen uniformly and independently."""
    n = row_count(numbered)
    picks = rows.withColumn(ORDINAL, seeded_ordinal(seed, n, F.col(row_key)))
    other = numbered.drop("n_rows")
    other = other.select(*[F.col(c).alias(c if c == ORDINAL else f"{prefix}{c}") for c in other.columns])
    return picks.join(other, ORDINAL).drop(ORDINAL)


def draw_pairs(
    spark_range: DataFrame, left: DataFrame, right: DataFrame, seed: int, left_prefix: str, right_prefix: str
) -> DataFrame:
    """Independent uniform draws, with replacement, of a left row and a right row.

    ``spark_range`` holds one row per draw in an ``id`` column; ``left`` and
    ``right`` come from ``number_rows``.
    """
    n_left = row_count(left)
    n_right = row_count(right)
    draws = spark_range.select(
        F.col("id").alias("__draw"),
        seeded_ordinal(seed, n_left, F.lit("left"), F.col("id")).alias("__l"),
        seeded_ordinal(seed, n_right, F.lit("right"), F.col("id")).alias("__r"),
    )
    lft = left.drop("n_rows").select(
        *[F.col(c).alias("__l" if c == ORDINAL else f"{left_prefix}{c}") for c in left.drop("n_rows").columns]
    )
    rgt = right.drop("n_rows").select(
        *[F.col(c).alias("__r" if c == ORDINAL else f"{right_prefix}{c}") for c in right.drop("n_rows").columns]
    )
    return draws.join(lft, "__l").join(rgt, "__r").drop("__l", "__r")
