"""From raw documents to packed training windows, one stage after the other.

Each stage is a name and a function of (spark, docs, sf_dir). Its result is
written as Parquet and read again as the next stage's ``docs``, so a lost
executor costs no more than the stage that was running.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from coinlake.llm import exact_dedup, jaccard_join, language_id, packing, secret_scan
from coinlake.plans.workspace import shared_work_dir
from coinlake.sources.tables import read_table

STAGES = [
    ("language ID", lambda spark, docs, sf_dir: language_id.keep_identified(spark, docs)),
    ("exact dedup", lambda spark, docs, sf_dir: exact_dedup.keep_unique_documents(spark, docs)),
    ("near duplicates", lambda spark, docs, sf_dir: jaccard_join.keep_one_of_each_class(spark, docs)),
    ("secret scan", lambda spark, docs, sf_dir: secret_scan.remove_secrets(spark, docs)),
    ("packing", lambda spark, docs, sf_dir: packing.pack_documents(docs)),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of ``sf_dir``."""
    work = shared_work_dir(spark, "corpus_pipeline")
    docs = read_table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{work}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
