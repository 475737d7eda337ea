"""Staged snapshot files: CSV globs, typed market rows and the latest snapshot.

Staged files keep every value as text. Columns are always bound by *name*:
headers of different files may list the same columns in different orders,
and binding by position would silently swap values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coinlake.functions.parsing import to_double, to_instant, to_int
from coinlake.schemas import (
    MARKET_COLUMNS,
    MARKET_INSTANT_FIELDS,
    MARKET_INT_FIELDS,
    MARKET_NUMERIC_FIELDS,
)


class NoSnapshotError(RuntimeError):
    """Raised when a loader finds no staged snapshot to read."""


def _matching_files(spark: SparkSession, glob: str) -> list[str]:
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    pattern = jvm.org.apache.hadoop.fs.Path(glob)
    statuses = pattern.getFileSystem(conf).globStatus(pattern) or []
    return sorted(
        st.getPath().toString()
        for st in statuses
        if st.isFile() and not st.getPath().getName().startswith(("_", "."))
    )


def _header_line(spark: SparkSession, path: str) -> str:
    """The first line of a (possibly compressed) file, read through Hadoop."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    stream = hpath.getFileSystem(conf).open(hpath)
    codec = jvm.org.apache.hadoop.io.compress.CompressionCodecFactory(conf).getCodec(hpath)
    if codec is not None:
        stream = codec.createInputStream(stream)
    reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
    try:
        return reader.readLine() or ""
    finally:
        reader.close()


def scan_csv_glob(spark: SparkSession, glob: str, **options: str | bool) -> DataFrame:
    """Every headed CSV matching a glob, all columns as text, bound by header name.

    Files may list the same columns in different orders. Files are grouped
    by their header line (only that line of each file is read on the
    driver); each group is one Spark read, and the groups are unioned by
    column name, so no value is ever bound to the wrong column. Columns a
    group lacks are NULL, and an unnamed index column is dropped. ``options``
    are those of Spark's CSV reader.
    """
    files = _matching_files(spark, glob)
    if not files:
        raise NoSnapshotError(f"no staged file matches {glob}")
    groups: dict[str, list[str]] = {}
    for path in files:
        groups.setdefault(_header_line(spark, path), []).append(path)
    out = None
    for paths in groups.values():
        part = spark.read.options(**options).csv(paths, header=True, enforceSchema=False, inferSchema=False)
        out = part if out is None else out.unionByName(part, allowMissingColumns=True)
    return drop_index_column(out)


def align_to_table(df: DataFrame, schema) -> DataFrame:
    """Columns in the table's order, by name; absent columns padded with typed NULLs.

    Present columns are cast to the table's types with ``try_cast``, integers
    through double (``2019.0`` is 2019), so a staged value that does not fit
    becomes NULL instead of failing the load.
    """
    present = {f.name: f.dataType.typeName() for f in df.schema.fields}

    def aligned(field) -> F.Column:
        if field.name not in present:
            return F.lit(None).cast(field.dataType)
        if field.dataType.typeName() == "integer" and present[field.name] == "string":
            return to_int(field.name)
        return F.col(field.name).try_cast(field.dataType)

    return df.select(*[aligned(f).alias(f.name) for f in schema.fields])


def drop_index_column(df: DataFrame) -> DataFrame:
    """Remove the unnamed leading index column of a staged CSV, if present."""
    return df.drop("_c0")


def typed_market_value(name: str) -> F.Column:
    """The typed value of one market column from its staged text."""
    if name in MARKET_INT_FIELDS:
        return to_int(name).alias(name)
    if name in MARKET_NUMERIC_FIELDS:
        return to_double(name).alias(name)
    if name in MARKET_INSTANT_FIELDS:
        return to_instant(name).alias(name)
    return F.col(name)


def typed_market_columns() -> list[F.Column]:
    """The 24 market columns, typed, in table order."""
    return [typed_market_value(c) for c in MARKET_COLUMNS]


def scan_csv_typed(market_rows: DataFrame) -> DataFrame:
    """Staged market text rows as typed rows; no row is dropped or validated.

    Numbers become double only when their text passes the numeric rule, the
    rank becomes an integer through double, instants parse as UTC ISO-8601;
    anything else becomes NULL.
    """
    return market_rows.select("file_name", "row_pos", "snapshot_date", *typed_market_columns())


def latest_snapshot_date(df: DataFrame, date_col: str = "snapshot_date"):
    """The greatest snapshot date, or a clear error when there is none."""
    latest = df.agg(F.max(date_col)).first()[0]
    if latest is None:
        raise NoSnapshotError("no staged snapshot found: the staged table has no rows")
    return latest


def scan_latest_snapshot(df: DataFrame, date_col: str = "snapshot_date") -> DataFrame:
    """Rows of the most recent snapshot date, unchanged, repeats kept.

    The date is resolved first, then applied as a literal filter, so a table
    partitioned by date reads only that date's partition.
    """
    return df.where(F.col(date_col) == F.lit(latest_snapshot_date(df, date_col)))
