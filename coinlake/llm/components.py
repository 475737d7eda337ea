"""Connected components of a graph whose edges are rows of a table.

Alternating star contraction: every step points the neighbours of a node at
the smallest node among them, first the larger neighbours, then the smaller
ones, until each component is a star around its smallest node. The number of
steps grows with the logarithm of the graph, each is two aggregations and two
joins, and each is written to a folder so that a lost executor repeats one
step only. No part of the graph reaches the driver; a node with very many
neighbours is a hot key on the streamed side of a join of two plain tables,
which adaptive execution splits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _star(edges: DataFrame, path: str) -> DataFrame:
    """Of edges (a, b): each b and a itself pointed at the smallest of a and all its b."""
    spark = edges.sparkSession
    edges.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("root")).write.parquet(f"{path}-roots")
    roots = spark.read.parquet(f"{path}-roots")
    return edges.join(roots, "a").select("a", "b", "root")


def connected_components(edges: DataFrame, work_dir: str) -> DataFrame:
    """(node, component) for every node of ``edges`` (a, b); the component is its smallest node.

    Edges may repeat, run either way or join a node to itself; those with a
    NULL end are left out.
    """
    spark = edges.sparkSession
    current = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a is not null and b is not null")
    path = f"{work_dir}/edges-0"
    edges.where("a is not null and b is not null").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().write.parquet(path)
    before, step = None, 0
    while True:
        current = spark.read.parquet(path)
        state = current.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before, step = state, step + 1
        both = current.unionByName(current.select(F.col("b").alias("a"), F.col("a").alias("b")))
        _star(both, f"{work_dir}/large-{step}").where("b > a").select(F.col("b").alias("a"), F.col("root").alias("b")).distinct().write.parquet(f"{work_dir}/large-{step}")
        small = _star(spark.read.parquet(f"{work_dir}/large-{step}"), f"{work_dir}/small-{step}")
        path = f"{work_dir}/edges-{step}"
        pointed = small.select(F.explode(F.array("a", "b")).alias("a"), F.col("root").alias("b"))
        pointed.where("a <> b").distinct().write.parquet(path)
    roots = current.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return current.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)
