"""Sources outside the warehouse: JSON listings and a transactional database."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def scan_json_listing(spark: SparkSession, path: str, multi_line: bool = True) -> DataFrame:
    """Read listing responses with an inferred schema; each array element becomes a row.

    With ``multi_line`` each file is one JSON document (one response);
    without it each line is one response. Listings have no declared schema,
    so Spark infers one across all files.
    """
    return spark.read.json(path, multiLine=multi_line)


def scan_relational(
    spark: SparkSession,
    url: str,
    table: str,
    properties: dict[str, str] | None = None,
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int | None = None,
) -> DataFrame:
    """Read a whole table from a database over JDBC.

    With a numeric ``partition_column`` and bounds the read is split into
    ``num_partitions`` range queries that run in parallel on the executors.
    """
    props = dict(properties or {})
    if partition_column is not None:
        return spark.read.jdbc(
            url,
            table,
            column=partition_column,
            lowerBound=lower_bound,
            upperBound=upper_bound,
            numPartitions=num_partitions or 1,
            properties=props,
        )
    return spark.read.jdbc(url, table, properties=props)
