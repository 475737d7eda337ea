"""Exact deduplication against a persistent index of text digests.

The index is a Parquet table of SHA-256 digests, bucketed and sorted by
digest. New documents are first reduced to one row per digest (with a
map-side partial step, so a text that fills a third of the corpus is one row
per task before the shuffle), then anti-joined with the index by sort-merge,
which reads the index in its buckets and never shuffles it. Digests that the
index lacks are appended. A later batch is deduplicated against everything
that came before.

The index learns a batch before its result is written, so each batch has a
name, and rows learned under the same name do not count as known: a batch
that failed can run again under its name and loses no document.

Texts are equal when they match after all ASCII white space is removed. Of
equal texts in a batch, the one with the most characters stays, then the one with the
smallest id; a text that the index already holds stays where it was first
kept.

Results for odd rows: a NULL text counts as empty; a row with a NULL id can
stay only if no other row of its group with as many characters has an id;
rows repeated whole count each towards the group, and ``keep_new_texts``
returns one of them. An empty table gives an empty result.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from coinlake.plans.workspace import shared_work_dir
from coinlake.sources.tables import read_table

BUCKETS = 64
WHITE_SPACE = " \t\n\x0b\f\r"


def normalised_text(text: Column) -> Column:
    return F.translate(F.coalesce(text, F.lit("")), WHITE_SPACE, "")


def text_digest(text: Column) -> Column:
    """SHA-256 of the text without white space, as 32 bytes."""
    return F.unhex(F.sha2(normalised_text(text), 256))


class DigestIndex:
    """Digests of all texts kept so far, in a folder on a shared file system.

    The session's catalog gets a table over the folder under a name derived
    from it, so any later session opens the same index by its location.
    ``buckets`` must stay as it was when the index was begun.
    """

    def __init__(self, spark: SparkSession, location: str, id_type: str = "bigint", buckets: int = BUCKETS) -> None:
        self.spark = spark
        self.buckets = buckets
        self.table = f"digest_index_{uuid.uuid5(uuid.NAMESPACE_URL, location).hex}"
        path = location.replace("'", "\\'")
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.table} (digest BINARY, keep_id {id_type}, batch STRING) USING parquet "
            f"CLUSTERED BY (digest) SORTED BY (digest) INTO {buckets} BUCKETS LOCATION '{path}'"
        )

    def read(self) -> DataFrame:
        return self.spark.table(self.table)

    def append(self, rows: DataFrame) -> None:
        """Add rows of ``digest``, ``keep_id`` and ``batch``: one sorted file for each bucket."""
        rows.select("digest", "keep_id", "batch").repartition(self.buckets, "digest").write.insertInto(self.table)


def _order(id_col: str) -> list[Column]:
    return [F.col("__chars").desc(), F.col(id_col).asc_nulls_last()]


def assign_copies(docs: DataFrame, index: DigestIndex, batch: str, work_dir: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """For every row of the named batch: which document stays for its text, the size of its group in this batch, and whether it stays.

    Texts are read once; from then on only digests move. They are written to
    ``work_dir`` so that the last join shuffles two plain tables, and
    adaptive execution can split the partition of a text with very many
    copies.
    """
    spark = docs.sparkSession
    docs.select(
        F.col(id_col).alias("id"),
        F.char_length(F.coalesce(F.col(text_col), F.lit(""))).alias("chars"),
        text_digest(F.col(text_col)).alias("digest"),
    ).write.parquet(f"{work_dir}/rows")
    rows = spark.read.parquet(f"{work_dir}/rows")
    groups = rows.groupBy("digest").agg(
        F.min(F.struct((-F.col("chars")).alias("c"), F.col("id").isNull().alias("n"), "id"))["id"].alias("keep_id"),
        F.count(F.lit(1)).alias("group_size"),
    )
    index.append(groups.join(index.read().hint("merge"), "digest", "left_anti").withColumn("batch", F.lit(batch)))
    known = index.read().withColumn("new", F.col("batch") == batch).drop("batch")
    groups.drop("keep_id").join(known.hint("merge"), "digest").write.parquet(f"{work_dir}/groups")
    return rows.join(spark.read.parquet(f"{work_dir}/groups").hint("merge"), "digest").select(
        F.col("id").alias(id_col),
        "keep_id",
        "group_size",
        (F.col("new") & F.col("id").eqNullSafe(F.col("keep_id"))).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def keep_new_texts(docs: DataFrame, index: DigestIndex, batch: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of the named batch whose text neither an earlier batch nor an earlier row holds; the index learns them."""
    columns = docs.columns
    keyed = docs.withColumns({"__chars": F.char_length(text_col), "__digest": text_digest(F.col(text_col))})
    first = Window.partitionBy("__digest").orderBy(*_order(id_col))
    single = keyed.withColumn("__rank", F.row_number().over(first)).where(F.col("__rank") == 1)
    index.append(
        single.select(F.col("__digest").alias("digest"), F.col(id_col).alias("keep_id"), F.lit(batch).alias("batch")).join(
            index.read().hint("merge"), "digest", "left_anti"
        )
    )
    earlier = index.read().where(F.col("batch") != batch).select(F.col("digest").alias("__digest"))
    if earlier.isEmpty():
        return single.select(*columns)
    return single.join(earlier.hint("merge"), "__digest", "left_anti").select(*columns)


def document_copies(spark: SparkSession, root: str) -> DataFrame:
    """Every document with the one that stays for its text, under a new index."""
    docs = read_table(spark, root, "documents")
    work = shared_work_dir(spark, "exact_dedup")
    return assign_copies(docs, DigestIndex(spark, f"{work}/index"), "first", work)


def keep_unique_documents(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """One document of each text, under a new index."""
    return keep_new_texts(docs, DigestIndex(spark, f"{shared_work_dir(spark, 'exact_dedup')}/index"), "first")
