"""Quality rules that clean line by line first and judge documents after.

Each line is tested on its own, and lines that fail are removed:

* punctuation: a large share of its words carries runs of marks (``word***``),
  or it is short and ends without a closing mark, as headings and stray labels do;
* navigation: separators stand between its words, or it holds menu words only;
* boilerplate: a line of moderate length with a phrase of site notices or licences.

A document is rejected when its words fail the base rules (too few, or too
many in passages that it repeats) or when cleaning took too much of its text.
A good text with a licence line or a menu thus loses the line and stays,
while a page of little else goes.

Everything is judged on whole texts. Words end at ASCII white space, and
repeated passages are compared word for word, never by hash. A text's memory
is a few bytes a word beside the text itself.

Results for odd rows: a NULL or empty text has no words and is rejected; its
cleaned text is empty. Rows repeated whole get equal results, an empty table
gives an empty result, and other columns are passed on; one that has the name
of the new column is replaced.
"""

from __future__ import annotations

import re
from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coinlake.sources.tables import read_table

WHITE_SPACE = " \t\n\v\f\r"
SYMBOLS = "#*$%&|<>"

# Base rules of a document.
MIN_WORDS = 20
REPEAT_WINDOW = 8
FACTOR = np.uint64(6364136223846793005)
MAX_REPEAT_PERCENT = 30
#: Share of the characters in words that cleaning may remove before the document goes.
MAX_LOST_PERCENT = 50

# Rules of a line.
MARKED_PERCENT = 30
HEADING_WORDS = 4
SEPARATOR_PERCENT = 15
NOTICE_WORDS = 40
MARK_RUN = re.compile(r"[^\w\s]{2,}(?=\s|\Z)")
CLOSED = re.compile(r"[.!?…:;。！？।؟][\"'”’»)\]]*\s*\Z")
SEPARATOR = re.compile(r"(?:(?<=\s)|\A)[|>»›·•/\\<«‹–—-]+(?=\s|\Z)")
MENU_WORDS = "about archive back blog cart contact faq forum help home login logout menu more next policy previous privacy register search share shop sitemap subscribe support terms us"
MENU = re.compile(rf"\W*(?:(?:{'|'.join(MENU_WORDS.split())})\b\W*)+", re.IGNORECASE)
NOTICES = [
    "all rights reserved",
    "click here",
    "cookie policy",
    "enable javascript",
    "licensed under",
    "privacy policy",
    "sign up for our newsletter",
    "terms of service",
    "terms of use",
    "this site uses cookies",
    "we use cookies",
]
COPYRIGHT = re.compile(r"©|(?:\(c\)|copyright) ?[0-9]{4}")

CLEANED = (
    "clean_text string, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "lost_chars long, base_failed boolean, kept boolean"
)
_KINDS = {"string": pa.string(), "long": pa.int64(), "boolean": pa.bool_()}


def failed_rule(line: str, words: int) -> str | None:
    """The first rule that a line of this many words fails: punctuation, navigation, boilerplate, or none."""
    if len(MARK_RUN.findall(line)) * 100 > MARKED_PERCENT * words:
        return "punctuation"
    if len(SEPARATOR.findall(line)) * 100 > SEPARATOR_PERCENT * words or MENU.fullmatch(line):
        return "navigation"
    if words <= HEADING_WORDS and not CLOSED.search(line):
        return "punctuation"
    if words <= NOTICE_WORDS:
        low = line.lower()
        if any(notice in low for notice in NOTICES) or COPYRIGHT.search(low):
            return "boilerplate"
    return None


def repeated_words(ids: np.ndarray, window: int = REPEAT_WINDOW) -> int:
    """How many words lie in a run of ``window`` words that the text holds twice or more.

    ``ids`` names each word by a number below the text's length. Runs of 2,
    4, ... words are named in turn by the pair of names of their halves, so
    equal names mean equal runs.
    """
    if len(ids) <= window:
        return 0
    terms, runs = ids.astype(np.uint64), len(ids) - window + 1
    sums = terms[:runs].copy()
    for place in range(1, window):
        sums *= FACTOR
        sums += terms[place : place + runs]
    sums.sort()
    if np.all(sums[1:] != sums[:-1]):  # equal runs have equal sums, so nothing is repeated
        return 0
    names, size = ids.astype(np.int64), 1
    while size < window:
        step = min(size, window - size)
        pairs = names[:-step] * (len(ids) + 1) + names[step:]
        names, size = np.unique(pairs, return_inverse=True)[1], size + step
    starts = np.flatnonzero(np.bincount(names)[names] > 1)
    change = np.zeros(len(ids) + 1, np.int32)
    change[starts] += 1
    change[starts + window] -= 1
    return int(np.count_nonzero(np.cumsum(change)[:-1]))


def _characters(text: str) -> int:
    """Characters other than ASCII white space."""
    return len(text) - sum(map(text.count, WHITE_SPACE))


def clean_document(text: str) -> tuple[str, int, int, int, int, int, int, bool, bool]:
    """The fields of ``CLEANED`` for one text."""
    names: dict[bytes, int] = defaultdict()
    names.default_factory = names.__len__
    ids: list[np.ndarray] = []
    seen: set[str] = set()
    stay: list[str] = []
    repeats = lost = n_words = 0
    for line in text.split("\n"):
        words = line.encode().split()  # bytes split at ASCII white space only
        if not words:
            stay.append(line)
            continue
        repeats += line in seen
        seen.add(line)
        n_words += len(words)
        ids.append(np.fromiter(map(names.__getitem__, words), np.int32, len(words)))
        if failed_rule(line, len(words)):
            lost += _characters(line)
        else:
            stay.append(line)
    chars = _characters(text)
    again = repeated_words(np.concatenate(ids)) if ids else 0
    base_failed = n_words < MIN_WORDS or 100 * again > MAX_REPEAT_PERCENT * n_words
    kept = not base_failed and 100 * lost <= MAX_LOST_PERCENT * chars
    return "\n".join(stay), n_words, chars, sum(map(text.count, SYMBOLS)), repeats, again, lost, base_failed, kept


def with_cleaned_lines(docs: DataFrame, out_col: str = "cleaned", text_col: str = "text") -> DataFrame:
    """``docs`` with a struct ``out_col``: the text without failed lines, the counts behind the verdict, and ``kept``."""
    fields = [f.split() for f in CLEANED.split(", ")]

    @F.arrow_udf(CLEANED)
    def cleaned(texts: pa.Array) -> pa.Array:
        columns = list(zip(*(clean_document(t.as_py() or "") for t in texts))) or [()] * len(fields)
        return pa.StructArray.from_arrays([pa.array(c, _KINDS[kind]) for c, (_, kind) in zip(columns, fields)], [name for name, _ in fields])

    return docs.withColumn(out_col, cleaned(F.col(text_col)))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """The counts and the verdict of every document."""
    judged = with_cleaned_lines(read_table(spark, root, "documents").select("doc_id", "text"))
    return judged.select("doc_id", *(f"cleaned.{c}" for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")))
