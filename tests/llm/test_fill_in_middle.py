"""Fill-in-the-middle texts against a plain string version, and back again."""

from __future__ import annotations

import hashlib
import random
import re

from coinlake.llm import fill_in_middle as fim

ODD_TEXTS = ["", None, "a", "é", "aé b", "word", "<P", "x<", "a <S> b", "🙂🙂 ok\n\n", "ß" * 50, "a" * 300, "one two, three's 4th\tcafé", "<<S", "<M"]


def plain_version(doc_id, text):
    """The same result with string slices."""
    text = text or ""
    digest = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[i : i + 8], 16) for i in range(0, 32, 8)]
    units = re.findall(r"[A-Za-z]+|[^A-Za-z]", text)
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 90:
        return text, "plain", len(units), None, None
    a, b = sorted((h[0] % (len(units) + 1), h[1] % (len(units) + 1)))
    prefix, middle, suffix = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    if h[3] % 100 < 20:
        return f"<S>{suffix}<P>{prefix}<M>{middle}", "spm", len(units), len(prefix), len(middle)
    return f"<P>{prefix}<S>{suffix}<M>{middle}", "psm", len(units), len(prefix), len(middle)


def test_equals_string_slices_and_restores(spark):
    draw = random.Random(3)
    rows = [(i, "".join(draw.choice("ab cdé🙂<P>S\n'1") for _ in range(draw.randrange(60)))) for i in range(600)]
    rows += [(1000 + i, t) for i, t in enumerate(ODD_TEXTS)] + [(None, "no id here"), (7, rows[7][1])]
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in rows], "doc_id long, text string, fim string, original int")
    found = fim.with_original(fim.with_arrangement(docs)).collect()
    assert len(found) == len(rows)
    forms = set()
    for row in found:
        output, *rest = plain_version(row.doc_id, row.text)
        assert (row.fim.output, row.fim.form, row.fim.units, row.fim.prefix_chars, row.fim.middle_chars) == (output, *rest)
        assert row.fim.output_sha256 == hashlib.sha256(output.encode()).hexdigest()
        assert row.original.text == (row.text or "")
        assert row.original.text_sha256 == hashlib.sha256((row.text or "").encode()).hexdigest()
        forms.add(row.fim.form)
    assert forms == {"plain", "psm", "spm"}
    assert fim.with_original(fim.with_arrangement(docs.limit(0))).count() == 0


def test_long_texts_are_scanned_in_blocks(monkeypatch):
    text = "naïve words, 12 of them; é " * 40
    whole = [fim.restore_document(*_output(text, i)).joined() for i in range(30)]
    expected = [_output(text, i) for i in range(30)]
    monkeypatch.setattr(fim, "BLOCK", 7)
    assert [_output(text, i) for i in range(30)] == expected
    assert set(whole) == {text.encode()}


def _output(text, doc_id):
    table, form, *_ = fim.arrange_document(text.encode(), str(doc_id))
    return table.joined(), form
