"""Dated snapshot files, one folder per feed and day, and reading them back.

A snapshot is written as ``<root>/<feed>/snapshot_date=YYYY-MM-DD/``. Writes
use dynamic partition overwrite, so rerunning a day replaces that day's
files and leaves every other day alone.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coinlake.sources.files import path_exists


def snapshot_path(root: str, feed: str) -> str:
    return f"{root.rstrip('/')}/{feed}"


def day_path(path: str, date_col: str, day: dt.date) -> str:
    return f"{path}/{date_col}={day.isoformat()}"


def write_snapshot(
    df: DataFrame,
    root: str,
    feed: str,
    date_col: str = "snapshot_date",
    sort_within: Sequence[str] = (),
    days: Sequence[dt.date] = (),
) -> str:
    """Write rows under ``<root>/<feed>`` as Parquet, partitioned by date; a rerun replaces its days.

    ``days`` are the days that the run covers: where one has no row now but a
    snapshot of an earlier run, that is replaced by an empty one.
    ``sort_within`` orders rows inside each file (for example by position).
    """
    path = snapshot_path(root, feed)
    old = [day for day in set(days) if path_exists(df.sparkSession, day_path(path, date_col, day))]
    # Each day goes to one task, which writes one file; adaptive execution
    # splits a day that is too large for that.
    out = df.hint("rebalance", date_col)
    out = out.sortWithinPartitions(date_col, *sort_within) if sort_within else out
    out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(date_col).parquet(path)
    if old:
        held = {r[0] for r in df.select(date_col).where(F.col(date_col).isin(old)).distinct().collect()}
        for day in sorted(set(old) - held):
            df.drop(date_col).limit(0).write.mode("overwrite").parquet(day_path(path, date_col, day))
    return path


def write_raw_snapshot(df: DataFrame, root: str, feed: str, **kwargs) -> str:
    """Unvalidated rows with their position, under ``raw/<feed>``."""
    return write_snapshot(df, f"{root.rstrip('/')}/raw", feed, **kwargs)


def write_valid_snapshot(df: DataFrame, root: str, feed: str, **kwargs) -> str:
    """Rows that passed validation, under ``valid/<feed>`` of any Hadoop filesystem URI."""
    return write_snapshot(df, f"{root.rstrip('/')}/valid", feed, **kwargs)


def read_valid_snapshots(spark: SparkSession, root: str, feed: str, ddl: str) -> DataFrame:
    """All valid snapshots of a feed, or none before the first; ``ddl`` declares ``snapshot_date`` and the written columns."""
    return spark.read.schema(ddl).parquet(snapshot_path(f"{root.rstrip('/')}/valid", feed))
