"""Language identification by compression.

A text is short when it is compressed with a dictionary of its own language:
the dictionary already holds its common words and endings. Case, digits and
marks are removed first, so that only words count. Each language has
a zstandard raw-content dictionary cut from labelled texts; a text is encoded
with every dictionary, and the language that gives the fewest bytes wins. The
score is the share of bytes that the winner saves against the runner-up,
scaled to 0..1. A text whose score stays below ``MIN_SCORE`` is rejected, but
for those under ``SHORT_CHARS`` characters, where a margin of a few bytes is all there can be.

The dictionaries are fitted on a bounded sample: at most ``SAMPLE_DOCS``
labelled texts of each language with at most ``SAMPLE_CHARS`` characters of
each. Prediction reads whole texts, in pieces of ``PIECE`` bytes whose sizes
are added up: each piece saves anew what the dictionary knows, so the margin
does not shrink as texts grow.

Results for odd rows: a NULL text, or one without any letter, is ``und`` with
score 0 and is rejected; labelled rows with a NULL text or language teach
nothing; without labelled rows every text is ``und``. Repeated rows get equal results, an empty
table gives an empty result, and other columns are passed on untouched.
"""

from __future__ import annotations

import re
from collections import defaultdict

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from coinlake.sources.tables import read_table

SAMPLE_DOCS = 150
SAMPLE_CHARS = 1500
PIECE = 16_000
LEVEL = 3
#: Savings of a tenth count as certain; those below a fiftieth of that are a tie.
FULL_SAVING = 0.1
MIN_SCORE = 0.02
SHORT_CHARS = 500
NO_LETTERS = re.compile(r"[\W\d_]+")
UNKNOWN = "und"


def words_only(text: str) -> bytes:
    return NO_LETTERS.sub(" ", text.lower()).encode()


def fit_dictionaries(labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> dict[str, bytes]:
    """Dictionary content of each language, from a bounded sample of labelled texts; ties go to the most common language, which comes first.

    The sample is chosen by a hash of the id on two narrow columns; only then
    are the chosen texts read.
    """
    named = labelled.where(F.col(lang_col).isNotNull() & F.col(id_col).isNotNull())
    order = Window.partitionBy("lang").orderBy("draw", "id")
    chosen = (
        named.where(F.col(text_col).rlike(r"\p{L}"))
        .select(F.col(id_col).alias("id"), F.col(lang_col).alias("lang"), F.xxhash64(id_col).alias("draw"), F.substring(text_col, 1, SAMPLE_CHARS).alias("part"))
        .withColumn("n", F.row_number().over(order))
        .where(F.col("n") <= SAMPLE_DOCS)
    )
    parts = defaultdict(list)
    for row in chosen.orderBy("lang", "n").collect():  # at most SAMPLE_DOCS short texts a language
        parts[row["lang"]].append(words_only(row["part"]))
    spoken = {r[0]: r[1] for r in named.groupBy(lang_col).count().collect()}
    return {lang: b"\n".join(parts[lang]) for lang in sorted(parts, key=lambda x: (-spoken[x], x))}


def predictor(dictionaries: dict[str, bytes]):
    """A column function: text to a struct of ``lang`` and ``score``."""
    names = list(dictionaries)
    compressors: list[zstandard.ZstdCompressor] = []

    def sizes(text: str) -> list[int]:
        if not compressors:  # built once in each Python worker
            for name in names:
                content = zstandard.ZstdCompressionDict(dictionaries[name], dict_type=zstandard.DICT_TYPE_RAWCONTENT)
                content.precompute_compress(level=LEVEL)
                compressors.append(zstandard.ZstdCompressor(dict_data=content, write_content_size=False, write_checksum=False, write_dict_id=False))
        data = words_only(text)
        pieces = [data[i : i + PIECE] for i in range(0, len(data), PIECE)] or [data]
        return [sum(len(c.compress(p)) for p in pieces) for c in compressors]

    @F.pandas_udf("lang string, score double")
    def predicted(texts: pd.Series) -> pd.DataFrame:
        found = []
        for text in texts:
            if text is None or not names:
                found.append((UNKNOWN, 0.0))
                continue
            size = np.array(sizes(text))
            best = int(size.argmin())
            second = np.partition(size, 1)[1] if len(size) > 1 else size[0] * 2
            found.append((names[best], min(1.0, float(second - size[best]) / float(second) / FULL_SAVING)))
        return pd.DataFrame(found, columns=["lang", "score"])

    return predicted


def with_language(docs: DataFrame, dictionaries: dict[str, bytes], out_col: str, text_col: str = "text") -> DataFrame:
    """``docs`` with a struct ``out_col`` of ``lang``, ``score`` and ``accepted``; a column of that name is replaced."""
    spoken: Column = F.when(F.col(text_col).rlike(r"\p{L}"), F.col(text_col))
    found = docs.withColumn(out_col, predictor(dictionaries)(spoken))
    lang, score = F.col(f"{out_col}.lang"), F.col(f"{out_col}.score")
    accepted = (lang != UNKNOWN) & ((score >= MIN_SCORE) | (F.length(text_col) < SHORT_CHARS))
    return found.withColumn(out_col, F.struct(lang.alias("lang"), score.alias("score"), accepted.alias("accepted")))


def _fold(id_col: str = "doc_id") -> Column:
    return F.crc32(F.col(id_col).cast("string")) % 3


def predicted_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, learned from two thirds of the labelled ones; the last third is held out."""
    docs = read_table(spark, root, "documents")
    dictionaries = fit_dictionaries(docs.where(_fold() != 1))
    found = with_language(docs.select("doc_id", "text"), dictionaries, "found")
    return found.select("doc_id", (_fold() == 1).alias("held_out"), F.col("found.lang").alias("lang_pred"), "found.score", "found.accepted")


def keep_identified(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """The documents whose language is recognised; ``lang`` teaches the dictionaries, and every column stays as it was."""
    return with_language(docs, fit_dictionaries(docs), "__language").where("__language.accepted").select(*docs.columns)
