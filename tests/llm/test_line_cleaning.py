"""Line rules, document counts against a plain version, and verdicts on made-up texts."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest

from coinlake.llm import line_cleaning

PROSE = "The committee met on Tuesday and agreed on a budget for the coming year. It will be published in two weeks, after review."


def plain_counts(text):
    """Words, their characters, symbols, repeated lines and words of repeated windows, counted one by one."""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = Counter(tuple(words[i : i + 8]) for i in range(len(words) - 7))
    repeated = {i + k for i in range(len(words) - 7) if windows[tuple(words[i : i + 8])] > 1 for k in range(8)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)


def test_counts_equal_a_plain_version(spark):
    draw = random.Random(5)
    texts = ["".join(draw.choice(["a ", "b ", "c", "\n", " ", "é# ", " ", "a b a b a b a b\n"]) for _ in range(draw.randrange(150))) for _ in range(400)]
    texts += ["", None, "x " * 9, "x " * 8, "\n\n", "one two", "w" * 5000, "a\r\na\r\n"]
    docs = spark.createDataFrame([(i, t, "?") for i, t in enumerate(texts)], "doc_id long, text string, cleaned string")
    for row in line_cleaning.with_cleaned_lines(docs).collect():
        c = row.cleaned
        assert (c.n_words, c.word_chars, c.n_symbols, c.n_dup_lines, c.n_repeat_words) == plain_counts(row.text or ""), repr(row.text)
        assert c.base_failed == (c.n_words < 20 or 100 * c.n_repeat_words > 30 * c.n_words)
        assert not (c.kept and c.base_failed)
    assert line_cleaning.with_cleaned_lines(docs.limit(0)).count() == 0


def test_repeated_words_with_other_windows():
    draw = random.Random(6)
    for window in (1, 2, 3, 5, 7, 8, 12):
        for _ in range(60):
            ids = [draw.randrange(3) for _ in range(draw.randrange(60))]
            runs = Counter(tuple(ids[i : i + window]) for i in range(len(ids) - window + 1))
            places = {i + k for i in range(len(ids) - window + 1) if runs[tuple(ids[i : i + window])] > 1 for k in range(window)}
            assert line_cleaning.repeated_words(np.array(ids, np.int32), window) == len(places)


@pytest.mark.parametrize(
    "line,rule",
    [
        (PROSE, None),
        ("He said: “Not today.”", None),
        ("Buy*** now!!! it### is&&& cheap$$$ today.", "punctuation"),
        ("Latest news", "punctuation"),
        ("Home | Products | Prices | Team | Jobs", "navigation"),
        ("Home About Contact", "navigation"),
        ("© 2024 Example Ltd. All rights reserved.", "boilerplate"),
        ("This site uses cookies to improve your visit.", "boilerplate"),
        (PROSE + " Nobody read the terms of use." + " More was said on the matter in the evening." * 4, None),
    ],
)
def test_line_rules(line, rule):
    assert line_cleaning.failed_rule(line, len(line.split())) == rule


def test_a_good_text_loses_its_menu_and_a_page_of_menus_goes():
    menu = "Home | Products | Prices | Team | Jobs | Press | Partners | Events"
    text, *_, kept = line_cleaning.clean_document(f"{menu}\n{PROSE}\nNobody had asked for more money.")
    assert kept and "|" not in text and text.count("\n") == 1
    others = [menu.replace("Team", f"Team {i}").replace("Press", f"Press {i}").replace("Events", f"Events {i}") for i in range(9)]
    assert not line_cleaning.clean_document("\n".join([PROSE, *others]))[-1]
