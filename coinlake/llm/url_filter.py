"""Allowing or blocking web addresses by rules and by the words inside their names.

Rules name a host and the start of a path; the longest that fits decides. For
other addresses, names are split into words by a unigram Viterbi search
(``cheappills`` becomes ``cheap pills``), and multinomial naive Bayes scores the words of host and
path. It learns from the addresses that the rules judge: what blocked ones have in common counts
against the others.

Word frequencies are counted over the text of all pages. Each name is joined only
with the counted words that occur in it, so no task holds the whole vocabulary.

Results for odd rows: an address that is NULL or lacks ``://`` has an empty
host and path and is allowed; so are all without a rule while the rules block none or allow none. Repeated rows get
equal results and are learned from once; an empty table gives an empty result.
"""

from __future__ import annotations

import functools
import math
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coinlake.plans.workspace import shared_work_dir
from coinlake.sources.tables import read_table

#: Letters by which counted words are looked up inside names; longer words are found by their first ones.
LOOKED_UP = 24
RULES = {"com/": "allow", "example.com/en/": "block", "www.example.com/en/": "allow", "net/es/": "block", "net/fr/": "block"}
#: What is no text in a page: scripts, styles, comments, tags and character references.
MARKUP = r"(?is)<(script|style)\b.*?</\1\s*>|<!--.*?-->|<[^>]*>|&#?\w+;"


def host_and_path(url: Column) -> tuple[Column, Column]:
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    host = F.regexp_extract(F.coalesce(url, F.lit("")), pattern, 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.regexp_extract(F.coalesce(url, F.lit("")), pattern, 2)


def fitting_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule whose host is ``host`` or a parent of it, and whose path begins ``path``; else NULL."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r), r)):
        name, slash, start = rule.partition("/")
        fits = ((host == name) | host.endswith(f".{name}")) & path.startswith(slash + start)
        found = F.when(fits, F.lit(rule)).otherwise(found)
    return found


def segment(name: str, cost: dict[str, float], unknown: float) -> list[str]:
    """The cheapest split of ``name`` into known words and single unknown letters."""
    sizes = sorted({len(word) for word in cost})
    best: list[tuple[float, int]] = [(0.0, 0)]
    for end in range(1, len(name) + 1):
        ways = [(best[end - n][0] + cost[word], end - n) for n in sizes if n <= end and (word := name[end - n : end]) in cost]
        best.append(min([*ways, (best[end - 1][0] + unknown, end - 1)]))
    words, end = [], len(name)
    while end:
        words.append(name[best[end][1] : end])
        end = best[end][1]
    return words[::-1]


def count_words(pages: DataFrame) -> DataFrame:
    """``word`` and ``n``, how often it stands in the text of ``pages``."""
    text = F.lower(F.regexp_replace("html", MARKUP, " "))
    words = pages.select(F.explode(F.split(text, r"\P{L}+")).alias("word")).where(F.length("word") > 1)
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def _parts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Each name's substrings of 2 to ``LOOKED_UP`` letters, a stretch of the name at a time."""
    for batch in batches:
        for key, name in zip(batch["key"], batch["name"]):
            for start in range(0, len(name), 4096):
                found = {name[i : i + n] for i in range(start, min(start + 4096, len(name))) for n in range(2, min(LOOKED_UP, len(name) - i) + 1)}
                yield pd.DataFrame({"key": key, "part": list(found)})


def split_names(names: DataFrame, counts: DataFrame) -> DataFrame:
    """The distinct ``names`` (key, name) with the ``words`` that each is made of, by the frequencies ``counts``."""
    total, rarest = counts.agg(F.sum("n"), F.min("n")).first()
    unknown = math.log((total or 1) / (rarest or 1)) + 3

    @F.pandas_udf("array<string>")
    def split(names: pd.Series, words: pd.Series, numbers: pd.Series) -> pd.Series:
        return pd.Series([segment(name, {word: math.log(total / n) for word, n in zip(w, ns)}, unknown) for name, w, ns in zip(names, words, numbers)], dtype=object)

    inside = names.select("key", "name").mapInPandas(_parts, "key string, part string").join(counts.withColumn("part", F.substring("word", 1, LOOKED_UP)), "part")
    known = inside.groupBy("key").agg(F.collect_set(F.struct("word", "n")).alias("known"))
    empty = F.array().cast("array<struct<word:string,n:bigint>>")
    found = names.join(known, "key", "left").withColumn("known", F.coalesce("known", empty))
    return found.select("key", "name", split("name", F.col("known.word"), F.col("known.n")).alias("words"))


def word_odds(labelled: DataFrame) -> DataFrame:
    """``word`` and the log ``odds`` that it gives for blocking, learned from ``labelled`` (word, times, blocked)."""
    counted = labelled.groupBy("word").agg(F.sum(F.when(F.col("blocked"), F.col("times")).otherwise(0)).alias("bad"), F.sum(F.when(F.col("blocked"), 0).otherwise(F.col("times"))).alias("good"))
    totals = counted.agg(F.sum("bad").alias("all_bad"), F.sum("good").alias("all_good"), F.count(F.lit(1)).alias("kinds"))
    odds = F.log((F.col("bad") + 1) / (F.col("all_bad") + F.col("kinds"))) - F.log((F.col("good") + 1) / (F.col("all_good") + F.col("kinds")))
    return counted.join(F.broadcast(totals)).select("word", odds.alias("odds"))  # one row of totals


def score_addresses(addresses: DataFrame, pages: DataFrame) -> DataFrame:
    """``address`` and ``score`` (log odds for blocking) of the distinct ``addresses`` (address, host, path, ruled), where
    ``address`` is a digest and ``ruled`` the verdict of a rule or NULL."""
    spark = pages.sparkSession
    work = shared_work_dir(spark, "url_filter")
    count_words(pages).write.parquet(f"{work}/words")
    addresses = addresses.distinct()
    labels = {r["ruled"]: r["count"] for r in addresses.where("ruled is not null").groupBy("ruled").count().collect()}  # two rows at most
    if len(labels) < 2:
        return addresses.select("address", F.lit(0.0).alias("score"))
    text = F.lower(F.concat(F.regexp_extract("host", r"(?s)^(.*)\.", 1), F.lit(" "), F.col("path")))
    held = addresses.select("address", "ruled", F.explode(F.regexp_extract_all(text, F.lit(r"\p{L}{2,}"), F.lit(0))).alias("name"))
    held = held.withColumn("key", F.sha2("name", 256))  # long names are not repeated for each of their words
    split_names(held.select("key", "name").distinct(), spark.read.parquet(f"{work}/words")).drop("name").write.parquet(f"{work}/names")
    names = spark.read.parquet(f"{work}/names").select("key", F.explode("words").alias("word")).where(F.length("word") > 1)
    names = names.groupBy("key", "word").agg(F.count(F.lit(1)).alias("times"))
    ruled = held.where("ruled is not null").select("key", (F.col("ruled") == "block").alias("blocked"))
    odds = word_odds(ruled.join(names, "key"))
    scores = names.join(odds, "word").groupBy("key").agg(F.sum(F.col("odds") * F.col("times")).alias("score"))
    prior = math.log(labels["block"] / labels["allow"])
    return held.select("address", "key").join(scores, "key").groupBy("address").agg((F.sum("score") + prior).alias("score"))


def judge_urls(pages: DataFrame, rules: dict[str, str] | None = None) -> DataFrame:
    """``page_id``, ``host``, ``path``, the ``rule`` that decided, ``verdict`` and the classifier's ``score``."""
    rules = RULES if rules is None else rules
    host, path = host_and_path(F.col("url"))
    judged = pages.select("page_id", host.alias("host"), path.alias("path"))
    rule = fitting_rule(F.col("host"), F.col("path"), rules)
    by_rule = functools.reduce(lambda found, r: found.when(F.col("rule") == r, rules[r]), rules, F.when(F.lit(False), ""))
    judged = judged.withColumn("rule", rule).withColumns({"ruled": by_rule, "address": F.sha2(F.concat("host", "path"), 256)})
    judged = judged.join(score_addresses(judged.select("address", "host", "path", "ruled"), pages), "address", "left").withColumn("score", F.coalesce("score", F.lit(0.0)))
    return judged.select("page_id", "host", "path", "rule", F.coalesce("ruled", F.when(F.col("score") > 0, "block").otherwise("allow")).alias("verdict"), "score")


def page_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Every page's address, allowed or blocked."""
    return judge_urls(read_table(spark, root, "pages"))
