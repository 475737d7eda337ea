"""Reading landed tables from a warehouse folder or a catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` in a folder that holds one ``<name>.parquet`` per table."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one landed Parquet table from a warehouse folder.

    Filters and column selections applied afterwards are pushed into the
    Parquet scan by Catalyst, so callers read only the columns and row groups
    they use.
    """
    return spark.read.parquet(table_path(root, name))


def scan_table(spark: SparkSession, table: str, database: str | None = None) -> DataFrame:
    """Read a whole catalog table, optionally qualified by a database."""
    return spark.table(f"{database}.{table}" if database else table)
