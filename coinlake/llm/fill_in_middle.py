"""Fill-in-the-middle training texts, built and undone with piece tables.

A document is never copied while it is rearranged. A ``PieceTable`` lists
descriptors (buffer, start, end) over buffers that do not change: the
document's own bytes and one buffer of sentinels. Cutting splits a
descriptor in two, an arrangement permutes descriptors, and its inverse
restores the document. Digests read the descriptors one after the other, and
bytes are joined only once, for the text that is returned.

Cuts fall between units, which are words of ASCII letters and any other
single character. Where they fall, and which form a document takes, is drawn
from a digest of the seed and the document's id, so it never depends on how
rows are spread over tasks:

* ``psm``: prefix, suffix, middle, each after its sentinel;
* ``spm``: suffix, prefix, middle;
* ``plain``: the text as it is.

Results for odd rows: a NULL text counts as empty, and an empty text or one
that holds a sentinel stays plain, so that every output can be undone. A NULL
id is drawn as an empty one. Rows repeated whole get equal results, an empty
table gives an empty result, and other columns are passed on; one that has
the name of the new column is replaced. Long texts are scanned in blocks of
``BLOCK`` bytes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coinlake.sources.tables import read_table

PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
SENTINELS = PREFIX + SUFFIX + MIDDLE
PLAIN, PSM, SPM = "plain", "psm", "spm"
#: Of a hundred documents, how many are rearranged, and how many of those begin with the suffix.
FIM_PERCENT = 90
SPM_PERCENT = 20
SEED = 1
BLOCK = 4_000_000

#: Buffers of a table: the document's text comes first, the sentinels second.
MARKS = 1
#: Order of the pieces [<P>, prefix, <S>, suffix, <M>, middle] in each form.
ORDERS = {PSM: (0, 1, 2, 3, 4, 5), SPM: (2, 3, 0, 1, 4, 5)}

ARRANGED = "output string, form string, units long, prefix_chars long, middle_chars long, output_sha256 string"
RESTORED = "text string, text_sha256 string"


class PieceTable:
    """A text as descriptors (buffer, start, end) over buffers that never change."""

    def __init__(self, buffers: Sequence[bytes], pieces: Sequence[tuple[int, int, int]] | None = None) -> None:
        self.buffers = [memoryview(b) for b in buffers]
        self.pieces = list(pieces) if pieces is not None else [(0, 0, len(buffers[0]))]

    def cut(self, piece: int, at: int) -> None:
        """Split a descriptor at an offset of its buffer."""
        buffer, start, end = self.pieces[piece]
        self.pieces[piece : piece + 1] = [(buffer, start, at), (buffer, at, end)]

    def arranged(self, order: Sequence[int]) -> PieceTable:
        """The same buffers with the descriptors in another order; those left out are dropped."""
        return PieceTable(self.buffers, [self.pieces[i] for i in order])

    def spans(self) -> Iterator[memoryview]:
        for buffer, start, end in self.pieces:
            yield self.buffers[buffer][start:end]

    def sha256(self) -> str:
        digest = hashlib.sha256()
        for span in self.spans():
            digest.update(span)
        return digest.hexdigest()

    def joined(self) -> bytes:
        return b"".join(self.spans())


def inverse(order: Sequence[int]) -> list[int]:
    """The permutation that undoes ``order``."""
    back = [0] * len(order)
    for place, piece in enumerate(order):
        back[piece] = place
    return back


def _blocks(data: bytes) -> Iterator[tuple[int, np.ndarray]]:
    for at in range(0, len(data), BLOCK):
        yield at, np.frombuffer(data, np.uint8, min(BLOCK, len(data) - at), at)


def _unit_starts(data: bytes) -> Iterator[tuple[int, np.ndarray]]:
    """For each block, its offset and whether a unit starts at each of its bytes."""
    after_letter = False
    for at, block in _blocks(data):
        letter = ((block | 32) - np.uint8(97)) < 26
        starts = (block & 0xC0) != 0x80
        starts[1:] &= ~(letter[1:] & letter[:-1])
        starts[0] &= not (letter[0] and after_letter)
        after_letter = bool(letter[-1])
        yield at, starts


def count_units(data: bytes) -> int:
    """Words of ASCII letters and other single characters of a UTF-8 text."""
    return sum(int(np.count_nonzero(starts)) for _, starts in _unit_starts(data))


def unit_offsets(data: bytes, units: Sequence[int]) -> list[int]:
    """Where each of these units (numbered from 0, in ascending order) starts; one past the last is the end."""
    found: list[int] = []
    before = 0
    for at, starts in _unit_starts(data):
        if len(found) == len(units):
            break
        places = np.flatnonzero(starts)
        while len(found) < len(units) and units[len(found)] < before + len(places):
            found.append(at + int(places[units[len(found)] - before]))
        before += len(places)
    return found + [len(data)] * (len(units) - len(found))


def count_characters(data: bytes) -> int:
    return sum(int(np.count_nonzero((block & 0xC0) != 0x80)) for _, block in _blocks(data))


def _draws(seed: int, doc_id: str) -> list[int]:
    digest = hashlib.sha256(f"{seed}:{doc_id}".encode()).hexdigest()
    return [int(digest[i : i + 8], 16) for i in (0, 8, 16, 24)]


def arrange_document(data: bytes, doc_id: str, seed: int = SEED, fim_percent: int = FIM_PERCENT, spm_percent: int = SPM_PERCENT) -> tuple[PieceTable, str, int, int | None, int | None]:
    """The arranged table of one document, its form, its units, and the characters of prefix and middle."""
    one, other, rearrange, suffix_first = _draws(seed, doc_id)
    table = PieceTable([data, SENTINELS])
    units = count_units(data)
    if not data or any(mark in data for mark in (PREFIX, SUFFIX, MIDDLE)) or rearrange % 100 >= fim_percent:
        return table, PLAIN, units, None, None
    form = SPM if suffix_first % 100 < spm_percent else PSM
    first, second = unit_offsets(data, sorted((one % (units + 1), other % (units + 1))))
    table.cut(0, second)
    table.cut(0, first)
    prefix, middle, suffix = table.pieces
    marks = [(MARKS, i, i + 3) for i in (0, 3, 6)]
    table.pieces = [marks[0], prefix, marks[1], suffix, marks[2], middle]
    whole = memoryview(data)
    return table.arranged(ORDERS[form]), form, units, count_characters(whole[:first]), count_characters(whole[first:second])


def restore_document(output: bytes, form: str) -> PieceTable:
    """The original text of an arranged one, as a table over the arranged text."""
    table = PieceTable([output])
    if form not in ORDERS:
        return table
    order = ORDERS[form]
    # No piece holds a sentinel, so each is found where it was put.
    for mark in ((PREFIX, SUFFIX, MIDDLE)[i // 2] for i in order[::2]):
        at = output.find(mark)
        if at:
            table.cut(len(table.pieces) - 1, at)
        table.cut(len(table.pieces) - 1, at + len(mark))
    _, prefix, _, suffix, _, middle = inverse(order)
    return table.arranged((prefix, middle, suffix))


def _as_struct(rows: list[tuple], ddl: str) -> pa.Array:
    """Rows as an Arrow struct; the types follow the column's declaration."""
    kinds = {"string": pa.string(), "long": pa.int64()}
    fields = [f.split() for f in ddl.split(", ")]
    columns = list(zip(*rows)) or [()] * len(fields)
    return pa.StructArray.from_arrays([pa.array(c, kinds[kind]) for c, (_, kind) in zip(columns, fields)], [name for name, _ in fields])


def with_arrangement(
    docs: DataFrame, out_col: str = "fim", id_col: str = "doc_id", text_col: str = "text", seed: int = SEED, fim_percent: int = FIM_PERCENT, spm_percent: int = SPM_PERCENT
) -> DataFrame:
    """``docs`` with a struct ``out_col``: ``output`` (the training text), ``form``, ``units``, ``prefix_chars``, ``middle_chars``, ``output_sha256``."""

    @F.arrow_udf(ARRANGED)
    def arranged(ids: pa.Array, texts: pa.Array) -> pa.Array:
        rows = []
        for doc_id, text in zip(ids, texts.cast(pa.binary())):
            table, form, units, prefix, middle = arrange_document(text.as_py() or b"", doc_id.as_py() or "", seed, fim_percent, spm_percent)
            rows.append((table.joined(), form, units, prefix, middle, table.sha256()))
        return _as_struct(rows, ARRANGED)

    return docs.withColumn(out_col, arranged(F.col(id_col).cast("string"), F.col(text_col)))


def with_original(arranged: DataFrame, out_col: str = "original", fim_col: str = "fim") -> DataFrame:
    """``arranged`` with a struct ``out_col``: ``text``, rebuilt from the training text and its form alone, and ``text_sha256``."""

    @F.arrow_udf(RESTORED)
    def restored(outputs: pa.Array, forms: pa.Array) -> pa.Array:
        tables = [restore_document(o.as_py() or b"", f.as_py()) for o, f in zip(outputs.cast(pa.binary()), forms)]
        return _as_struct([(t.joined(), t.sha256()) for t in tables], RESTORED)

    return arranged.withColumn(out_col, restored(F.col(f"{fim_col}.output"), F.col(f"{fim_col}.form")))


def arranged_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document arranged and restored: its form, the sizes of its parts and digests of both texts."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    return with_original(with_arrangement(docs)).select(
        "doc_id",
        F.col("fim.units").alias("n"),
        "fim.form",
        "fim.prefix_chars",
        "fim.middle_chars",
        "fim.output_sha256",
        F.col("original.text_sha256").alias("restored_sha256"),
    )
