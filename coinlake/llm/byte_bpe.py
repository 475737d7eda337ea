"""Byte-level BPE encoding and decoding of whole text columns.

Pre-tokenisation runs without a regular expression. A batch of texts becomes
one array of code points; each code point is mapped to a class (letter, digit,
blank that ends a run, ...), and a slice starts where the class changes. Only
contractions need a look further to the right. So all slices of a batch come from
a few operations on whole arrays instead of a loop over characters. The slices
then go through pair merging, whose results are cached: words repeat, so most slices
cost one dictionary lookup.

Memory is bounded by the size of an Arrow batch (set
``spark.sql.execution.arrow.maxBytesPerBatch`` for tables of very long texts)
and by ``CACHE_SLICES`` cached merges in each Python worker.

Results for odd rows: a NULL text counts as empty, an empty text has no ids,
repeated rows are encoded like any other, and an empty table gives an empty
result. Columns other than the two that are read do not matter.
"""

from __future__ import annotations

import base64
import functools
import os
import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coinlake.sources.tables import read_table

RANK_FILE = "byte_bpe_50k.tiktoken"
#: Merged slices kept by each Python worker before the cache starts afresh.
CACHE_SLICES = 200_000
#: Characters that are scanned at once, beyond which a batch is cut between texts.
SCAN_CHARS = 1_000_000
#: Texts that a worker holds as Python strings, with their ids, at once.
BATCH_ROWS = 1_000
CODE_POINTS = 0x110000

# Classes of characters; a blank before something else is a class of its own, which always starts a slice, and so is a break.
LETTER, DIGIT, MARK, BLANK, LEAD_BLANK, LAST_BLANK, BREAK = range(7)


@functools.cache
def _classes() -> np.ndarray:
    """LETTER, DIGIT, MARK or BLANK of every code point, in the tokeniser library's Unicode version."""
    alphabet = {bytes([b]): b for b in range(256)}
    classes = np.full(CODE_POINTS, MARK, dtype=np.uint8)
    for symbol, pattern in ((LETTER, r"\p{L}+"), (DIGIT, r"\p{N}+"), (BLANK, r"\s+")):
        found = tiktoken.Encoding("class", pat_str=pattern, mergeable_ranks=alphabet, special_tokens={})
        for first in range(0, CODE_POINTS, 0x800):  # few at a time: the library gives a Python number for each byte
            if 0xD800 <= first < 0xE000:
                continue
            members = bytes(found.encode_ordinary("".join(map(chr, range(first, first + 0x800))))).decode()
            classes[np.frombuffer(members.encode("utf-32-le"), dtype=np.uint32)] = symbol
    return classes


def slice_starts(text: str, breaks: np.ndarray) -> np.ndarray:
    """Positions at which slices start; each position in ``breaks`` is a slice of its own.

    A single space leads the word after it, the last blank of a longer run
    stands apart from the run, and a contraction ('s, 'll) is a slice of its
    own whenever a slice can start at its apostrophe.
    """
    points = np.frombuffer(text.encode("utf-32-le"), dtype=np.uint32)
    symbols = _classes()[points]
    symbols[breaks] = BREAK
    ends = np.flatnonzero((symbols[:-1] == BLANK) & (symbols[1:] < BLANK))
    symbols[ends] = np.where(points[ends] == 32, LEAD_BLANK, LAST_BLANK)
    starts = np.ones(len(points) + 3, dtype=bool)  # a contraction may end the text
    starts[1 : len(points)] = ((symbols[1:] != symbols[:-1]) & (symbols[:-1] != LEAD_BLANK)) | (symbols[1:] > BLANK)
    quotes = np.flatnonzero(points == 39)
    quotes = quotes[starts[quotes]]
    if len(quotes):
        after = np.concatenate([points, np.zeros(2, dtype=np.uint32)])
        one, two = after[quotes + 1], after[quotes + 2]
        short = quotes[np.isin(one, [ord(c) for c in "stmd"])]
        pairs = [(ord(a), ord(b)) for a, b in ("re", "ve", "ll")]
        long = quotes[np.any([(one == a) & (two == b) for a, b in pairs], axis=0)]
        starts[short + 1] = starts[long + 1] = starts[long + 2] = False
        starts[short + 2] = starts[long + 3] = True
    return np.flatnonzero(starts[: len(points)])


def _distinct_slices(text: str, starts: np.ndarray) -> tuple[list[str], np.ndarray]:
    """The distinct slices of a text that is cut at ``starts``, and which of them each slice is."""
    data = text.encode()
    if len(data) > len(text):  # positions in characters become positions in bytes
        follows = (np.frombuffer(data, dtype=np.uint8) & 0xC0) == 0x80
        starts = np.flatnonzero(~follows)[starts]
    offsets = np.append(starts, len(data)).astype(np.int64)
    slices = pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(offsets), pa.py_buffer(data)).dictionary_encode()
    return slices.dictionary.to_numpy(zero_copy_only=False).tolist(), slices.indices.to_numpy()


@functools.lru_cache(maxsize=2)
def pieces_of(rank_file: bytes) -> list[bytes]:
    """The bytes of each id: all that decoding needs."""
    ranks = [(base64.b64decode(piece), int(rank)) for piece, rank in (line.split() for line in rank_file.splitlines() if line.strip())]
    pieces = [b""] * (max(rank for _, rank in ranks) + 1)
    for piece, rank in ranks:
        pieces[rank] = piece
    return pieces


def decode_slice(ids: bytes | None, pieces: list[bytes]) -> bytes:
    """The bytes that little-endian 32-bit ids stand for."""
    return b"".join([pieces[i] for i in np.frombuffer(ids or b"", dtype="<u4").tolist()])


class Encoder(dict):
    """Ids of slices, as little-endian 32-bit integers; slices not seen yet are merged and kept."""

    def __init__(self, rank_file: bytes) -> None:
        super().__init__()
        self.pieces = pieces_of(rank_file)
        ranks = {piece: rank for rank, piece in enumerate(self.pieces) if piece}
        # The first pattern takes its whole input, so that it merges a slice and never splits it; the second takes lines.
        self.merger = tiktoken.Encoding("slice", pat_str=r"(?s:.+)", mergeable_ranks=ranks, special_tokens={})
        self.line_merger = tiktoken.Encoding("slices", pat_str=r"[^\n]+|\n", mergeable_ranks=ranks, special_tokens={})
        self.line_end = ranks[b"\n"]

    def __missing__(self, piece: str) -> bytes:
        merged = self.merger.encode_ordinary(piece)
        ids = struct.pack(f"<{len(merged)}I", *merged)
        if len(self) >= CACHE_SLICES:
            self.clear()
        self[piece] = ids
        return ids

    def _learn(self, pieces: list[str]) -> None:
        """Merge those of the distinct ``pieces`` that are not kept yet, all in one call."""
        new = [piece for piece in pieces if piece not in self]
        if len(self) + len(new) > CACHE_SLICES:
            self.clear()
            new = pieces
        lines = [piece for piece in new if "\n" not in piece]
        ids = np.array(self.line_merger.encode_ordinary("\n".join(lines)), dtype="<u4")
        ends = [*(4 * np.flatnonzero(ids == self.line_end)).tolist(), 4 * len(ids)]
        merged = ids.tobytes()
        self.update(zip(lines, (merged[a:b] for a, b in zip([0, *(end + 4 for end in ends)], ends))))

    def encode(self, texts: list[str | None]) -> Iterator[bytes]:
        """The ids of each text, NULL as empty."""
        part: list[str] = []
        chars = 0
        for text in texts:
            part.append(text or "")
            chars += len(part[-1])
            if chars >= SCAN_CHARS:
                yield from self._encode_part(part)
                part, chars = [], 0
        if part:
            yield from self._encode_part(part)

    def _encode_part(self, texts: list[str]) -> Iterator[bytes]:
        joined = "\n".join(texts) + "\n"
        breaks = np.cumsum([len(t) + 1 for t in texts]) - 1
        starts = slice_starts(joined, breaks)
        kinds, kind = _distinct_slices(joined, starts)
        self._learn(kinds)
        found = [self[piece] for piece in kinds]
        sizes = np.fromiter(map(len, found), np.int64, len(found)) // 4
        # Each slice takes the ids of its kind, which lie one after the other in ``known``.
        known = np.frombuffer(b"".join(found), dtype="<u4")
        held = sizes[kind]
        ends = np.cumsum(held)
        ids = known[np.arange(ends[-1]) + np.repeat((np.cumsum(sizes) - sizes)[kind] - (ends - held), held)]
        first = 0
        for last in np.searchsorted(starts, breaks).tolist():  # the slice of a break belongs to no text
            yield ids[first : ends[last] - held[last]].tobytes()
            first = ends[last]


@functools.lru_cache(maxsize=2)
def encoder_of(rank_file: bytes) -> Encoder:
    """One encoder, with its cache, for all tasks of a Python worker."""
    return Encoder(rank_file)


def read_rank_file(tokenizer_dir: str | None = None) -> bytes:
    """The rank file of the vocabulary (under a megabyte), read where the job is submitted."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANK_FILE), "rb") as file:
        return file.read()


def encode_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", tokenizer_dir: str | None = None, offsets: bool = True) -> DataFrame:
    """``id_col``, ``ids`` (binary: little-endian unsigned 32-bit) and ``offsets`` of every text.

    ``offsets`` (same layout) holds the byte at which each token starts in the
    UTF-8 text, so that any range of tokens can be traced to its place; it is
    NULL when not asked for.
    """
    ranks = docs.sparkSession.sparkContext.broadcast(read_rank_file(tokenizer_dir))
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoder_of(ranks.value)
        lengths = np.array([len(p) for p in encoder.pieces], dtype=np.uint32)
        for batch in (b.slice(i, BATCH_ROWS) for b in batches for i in range(0, b.num_rows, BATCH_ROWS)):
            ids = list(encoder.encode(batch.column(1).to_pylist()))
            places: list[bytes | None] = [None] * len(ids)
            for i, x in enumerate(ids if offsets else ()):
                size = lengths[np.frombuffer(x, dtype="<u4")]
                places[i] = (np.cumsum(size, dtype=np.uint32) - size).astype("<u4").tobytes()
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(ids, pa.binary()), pa.array(places, pa.binary())], names=["doc_id", "ids", "offsets"]
            )

    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(run, f"doc_id {kind}, ids binary, offsets binary").withColumnRenamed("doc_id", id_col)


def decode_ids(encoded: DataFrame, ids_col: str = "ids", tokenizer_dir: str | None = None) -> DataFrame:
    """``encoded`` with ``decoded``: the bytes that its ids stand for."""
    ranks = encoded.sparkSession.sparkContext.broadcast(read_rank_file(tokenizer_dir))

    @F.arrow_udf("binary")
    def decoded(ids: pa.Array) -> pa.Array:
        pieces = pieces_of(ranks.value)
        return pa.array((decode_slice(x.as_py(), pieces) for x in ids), pa.binary())

    return encoded.withColumn("decoded", decoded(F.col(ids_col)))


def token_digests(spark: SparkSession, root: str) -> DataFrame:
    """Every document encoded and decoded again: token count and digests of ids and of decoded bytes."""
    encoded = encode_texts(read_table(spark, root, "documents"), offsets=False).drop("offsets")
    return decode_ids(encoded).select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
