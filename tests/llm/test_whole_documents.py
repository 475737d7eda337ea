"""Stages change only what they are meant to: secrets where they were found, repeats, other languages' texts."""

from __future__ import annotations

import os
import random
import uuid

from pyspark.sql import functions as F

import corpus_pipeline
from coinlake.llm import exact_dedup, language_id, secret_scan

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def real_texts(spark):
    """Clean documents of the smallest table set, with their language."""
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs, labels = (spark.read.parquet(f"{root}/{t}.parquet") for t in ("documents", "labels"))
    return docs.join(labels.where("quality = 1"), "doc_id").where("lang is not null").select("text", "lang").collect()


def test_a_secret_goes_only_where_it_was_found(spark):
    # Made-up credentials.
    text = 'secret=cafe99 cafe9900 decafe99 and token = "cafe99"; again secret=cafe99'
    docs = spark.createDataFrame([(1, text, "en", "s", len(text))], DOCS)
    mark = secret_scan.MARK
    (row,) = secret_scan.remove_secrets(spark, docs).collect()
    assert row.text == f'secret={mark} cafe9900 decafe99 and token = "{mark}"; again secret={mark}'
    assert row.n_chars == len(row.text)


def test_a_failed_batch_can_run_again(spark):
    index = exact_dedup.DigestIndex(spark, f"{spark.sparkContext.getCheckpointDir()}/{uuid.uuid4().hex}", buckets=4)
    docs = spark.createDataFrame([(1, "a"), (2, "b"), (3, "a")], "doc_id long, text string")
    lost = exact_dedup.keep_new_texts(docs, index, "monday")  # never written
    assert lost.schema == docs.schema
    assert sorted(r.doc_id for r in exact_dedup.keep_new_texts(docs, index, "monday").collect()) == [1, 2]
    more = spark.createDataFrame([(4, "b"), (5, "c")], "doc_id long, text string")
    assert [r.doc_id for r in exact_dedup.keep_new_texts(more, index, "tuesday").collect()] == [5]
    assert index.read().count() == 3


def test_language_stage_keeps_columns_and_long_texts(spark):
    found = real_texts(spark)
    english = [r.text for r in found if r.lang == "en" and len(r.text) > 300]
    draw = random.Random(2)
    long = "\n".join(draw.choice(english) for _ in range(4000))  # several megabytes
    rows = [(i, r.text, r.lang, "mine", -1.0, "x") for i, r in enumerate(found)] + [(-1, long, "en", "mine", -1.0, "x"), (-2, None, None, "mine", -1.0, "x"), (-3, "12 34", None, "mine", -1.0, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, lang_pred string, score double, accepted string")
    kept = {r.doc_id: r for r in language_id.keep_identified(spark, docs).collect()}
    assert -1 in kept and -2 not in kept and -3 not in kept and len(kept) > 0.97 * len(found)
    assert all(tuple(r) == rows[i] for i, r in kept.items() if i >= 0)


def test_pipeline_over_nulls_repeats_and_long_texts(spark):
    texts = [r for r in real_texts(spark) if len(r.text) > 200]
    rows = [(i, r.text, r.lang, "s", len(r.text)) for i, r in enumerate(texts)]
    near = texts[0].text + " One more line."
    long = " ".join(r.text for r in texts if r.lang == "en") * 20
    # A made-up credential.
    secret = texts[1].text + "\npassword=b7db7aa4a5fcc78305"
    rows += [(1000, texts[0].text, "en", "s", 1), (1001, near, texts[0].lang, None, None), (1002, None, None, None, None), (1003, "", "en", "s", 0)]
    rows += [(1004, long, "en", "s", len(long)), (1005, secret, None, "s", 3), (None, texts[2].text + " No id here.", None, "s", 1)]
    root = f"{spark.sparkContext.getCheckpointDir()}/{uuid.uuid4().hex}"
    spark.createDataFrame(rows, DOCS).write.parquet(f"{root}/documents.parquet")
    pieces = corpus_pipeline.run(spark, root)
    found = {r.doc_id for r in pieces.select("doc_id").distinct().collect()}
    assert 1004 in found and not {1002, 1003} & found and len({0, 1000, 1001} & found) == 1
    whole = pieces.groupBy("doc_id").agg(F.sum("length").alias("n"), F.max("doc_tokens").alias("all")).collect()
    assert all(r.n == r["all"] for r in whole)
    assert len(found) > 0.8 * len(texts)
