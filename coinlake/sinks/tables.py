"""Writing warehouse tables safely.

Spark refuses to overwrite a Parquet table it is reading from, and
overwriting a bare path deletes the old data before the new data exists.
``overwrite_table`` therefore writes every result to a fresh, versioned
directory and only then points the catalog table at it. Until that last,
metadata-only step the old version stays readable; a failed write leaves
the table exactly as it was.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coinlake.schemas import ALL_TABLES, EXCHANGE_TYPE, EXCHANGE_TYPE_ROWS, TableSpec


def _quote(name: str) -> str:
    return ".".join(f"`{part}`" for part in name.split("."))


def _sql_str(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def new_version_path(location_root: str, table: str) -> str:
    """A fresh directory for the next version of a table."""
    stamp = time.strftime("%Y%m%dT%H%M%S", time.gmtime())
    return f"{location_root.rstrip('/')}/{table.split('.')[-1]}/v_{stamp}_{uuid.uuid4().hex[:8]}"


def table_exists(spark: SparkSession, table: str) -> bool:
    return spark.catalog.tableExists(table)


def overwrite_table(spark: SparkSession, df: DataFrame, table: str, location_root: str) -> str:
    """Replace a table's contents with ``df``, even when ``df`` reads that table.

    Writes ``df`` to a new version directory, then creates the external table
    there or moves its location there, and refreshes cached metadata.
    Returns the new location.
    """
    path = new_version_path(location_root, table)
    df.write.mode("errorifexists").parquet(path)
    if table_exists(spark, table):
        spark.sql(f"ALTER TABLE {_quote(table)} SET LOCATION {_sql_str(path)}")
        spark.catalog.refreshTable(table)
    else:
        spark.sql(f"CREATE TABLE {_quote(table)} USING parquet LOCATION {_sql_str(path)}")
    return path


def table_row_count(spark: SparkSession, table: str) -> int:
    """Rows in a table after a load, as a number."""
    return spark.table(table).count()


def append_rows(spark: SparkSession, df: DataFrame, table: str) -> None:
    """Insert rows without deduplication, matching the table's columns by name."""
    cols = spark.table(table).columns
    df.select(*cols).write.insertInto(table)


def create_table(spark: SparkSession, spec: TableSpec, location_root: str, database: str | None = None) -> str:
    """Create one external Parquet table if it is absent; returns its name."""
    name = f"{database}.{spec.name}" if database else spec.name
    location = f"{location_root.rstrip('/')}/{spec.name}/v_initial"
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {_quote(name)} ({spec.ddl}) USING parquet LOCATION {_sql_str(location)}"
    )
    return name


def create_tables(
    spark: SparkSession,
    location_root: str,
    database: str | None = None,
    specs: Sequence[TableSpec] = ALL_TABLES,
) -> DataFrame:
    """Create the trading, portfolio and ODS tables that are absent.

    Returns the catalog listing of the created tables: name, columns, key.
    """
    if database:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {_quote(database)}")
    rows = []
    for spec in specs:
        name = create_table(spark, spec, location_root, database)
        rows.append((name, len(spec.columns), ",".join(spec.key) or None, spark.table(name).schema.simpleString()))
    return spark.createDataFrame(rows, "table_name string, columns int, key string, schema string")


def exchange_type_rows(spark: SparkSession) -> DataFrame:
    """The two fixed exchange types as a DataFrame."""
    return spark.createDataFrame(EXCHANGE_TYPE_ROWS, EXCHANGE_TYPE.schema)
