"""Packing documents into training windows next to lexically similar ones.

Texts are tokenised once. How many documents hold each token, and how long
they are, is counted over the whole corpus. Documents are then sorted by a few telling
tokens: the rarest that enough documents share to fill a shard. Runs of this order make shards of
about ``SHARD_CHARS`` characters, so similar documents meet in one task whatever the size of the
corpus; groups too large for a shard are split by their next tokens.

Each shard builds an inverted BM25 index over
token ids. A window starts with a seed document; the index ranks the unused
documents of the shard by similarity to the seed, and they fill the window in
that order. The last one is cut where the window ends, and its rest is the
next seed. Whatever remains at the end of a shard is cut into windows whose
lengths are powers of two, so no window needs padding.

Documents longer than a window first give full windows of their own; only
their ends are mixed with neighbours. Every token lies in exactly one piece.

Results for odd rows: a NULL or empty text has only its end mark, repeated
rows are packed like any other, rows with a NULL id keep it, and an empty table gives
an empty result. Columns other than the two that are read do not matter.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coinlake.llm.byte_bpe import BATCH_ROWS, encoder_of, read_rank_file
from coinlake.plans.workspace import shared_work_dir
from coinlake.sources.tables import read_table

WINDOW = 2048
END_ID = 1
#: Characters of a usual shard; none has more than twice its tokens, which bounds the memory of a task.
SHARD_CHARS = 4_000_000
#: Telling tokens by which a document is sorted.
TELLING = 4
#: BM25's saturation of term frequency and its weight of document length.
K1, B = 1.2, 0.75


def distinct_tokens(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The sorted distinct ids of a document, and how often it holds each."""
    ids = np.sort(ids)
    bounds = np.concatenate(([0], np.flatnonzero(ids[1:] != ids[:-1]) + 1, [len(ids)]))
    return ids[bounds[:-1]], bounds[1:] - bounds[:-1]


class Corpus(NamedTuple):
    """What BM25 needs to know of all documents."""

    frequency: np.ndarray  # for each token id the documents that hold it
    documents: int
    tokens: int

    def most_telling(self, group: int) -> np.ndarray:
        """All tokens but the end mark: the rarest first that at least ``group`` documents hold; then the most common of the others."""
        held = self.frequency
        order = np.lexsort((np.where(held >= group, held, -held), held < group))
        return order[order != END_ID]


def telling_tokens(ids: np.ndarray, order: np.ndarray, place: np.ndarray) -> list[int]:
    """The first tokens in ``order`` that a document holds; ``place`` is where each token stands there, the end mark last."""
    left, found = place[ids], []
    while len(found) < TELLING and len(left) and (first := int(left.min())) < len(order):
        found.append(int(order[first]))
        left = left[left != first]
    return found


class LexicalIndex:
    """Inverted BM25 index of one shard: for each token id the documents that hold it, and weights."""

    def __init__(self, documents: list[np.ndarray], corpus: Corpus) -> None:
        self.size = len(documents)
        self.terms, counts = [], []
        for ids in documents:
            terms, n = distinct_tokens(ids)
            self.terms.append(terms)
            counts.append(n)
        held = np.array([len(t) for t in self.terms])
        lengths = np.array([len(d) for d in documents], dtype=np.float64)
        terms = np.concatenate(self.terms)
        owner = np.repeat(np.arange(self.size), held)
        tf = np.concatenate(counts).astype(np.float64)
        frequency = corpus.frequency
        rarity = np.log((corpus.documents - frequency + 0.5) / (frequency + 0.5))
        weight = rarity[terms] * tf * (K1 + 1) / (tf + K1 * (1 - B + B * lengths[owner] * corpus.documents / corpus.tokens))
        # A token that most documents hold says nothing about a neighbour: its weight is not above zero.
        telling = np.flatnonzero(rarity[terms] > 0)
        order = telling[np.argsort(terms[telling], kind="stable")]
        self.owner, self.weight = owner[order], weight[order]
        self.ends = np.cumsum(np.bincount(terms[order], minlength=len(frequency)))

    def scores(self, seed: int) -> np.ndarray:
        """Similarity of every document to the seed's distinct tokens."""
        terms = self.terms[seed]
        stops = self.ends[terms]
        starts = np.where(terms > 0, self.ends[terms - 1], 0)
        sizes = stops - starts
        total = int(sizes.sum())
        if not total:
            return np.zeros(self.size)
        postings = np.arange(total) + np.repeat(starts - np.cumsum(sizes) + sizes, sizes)
        return np.bincount(self.owner[postings], weights=self.weight[postings], minlength=self.size)


def fill_windows(documents: list[np.ndarray], corpus: Corpus, window: int = WINDOW) -> Iterator[tuple[int, int, int, int, int]]:
    """(document, start, length, window number, offset) of every piece of a shard."""
    number = 0
    rest = []  # where the part of each document begins that full windows of its own don't hold
    for d, ids in enumerate(documents):
        full = len(ids) // window
        for i in range(full):
            yield d, i * window, window, number, 0
            number += 1
        rest.append(full * window)
    left = np.array([len(ids) for ids in documents]) - rest
    unused = left > 0
    if not unused.any():
        return
    index = LexicalIndex(documents, corpus)
    queue = np.argsort(-left, kind="stable").tolist()  # seeds: the longest remainder first
    at, seed = 0, -1
    while True:
        if seed < 0:
            while at < len(queue) and not unused[queue[at]]:
                at += 1
            if at == len(queue):
                return
            seed = queue[at]
        if int(left[unused].sum()) < window:  # the last window of the shard
            members = [seed, *(d for d in np.flatnonzero(unused).tolist() if d != seed)]
            yield from _powers_of_two(members, rest, left, number)
            return
        filled, follow = 0, seed
        ranked: Iterator[int] = iter(())
        looked_up = False
        while True:
            take = min(int(left[follow]), window - filled)
            yield follow, int(rest[follow]), take, number, filled
            filled += take
            rest[follow] += take
            left[follow] -= take
            unused[follow] = left[follow] > 0
            if filled == window:
                break
            if not looked_up:
                candidates = np.flatnonzero(unused)
                ranked = iter(candidates[np.argsort(-index.scores(seed)[candidates], kind="stable")].tolist())
                looked_up = True
            follow = next(ranked)
        number += 1
        seed = follow if unused[follow] else -1


def _powers_of_two(members: list[int], rest: list[int], left: np.ndarray, number: int) -> Iterator[tuple[int, int, int, int, int]]:
    """The members' remainders in windows of falling powers of two."""
    total = int(left[members].sum())
    room = offset = 0
    for d in members:
        start, length = int(rest[d]), int(left[d])
        while length:
            if not room:
                room = 1 << (total.bit_length() - 1)
                total -= room
                number, offset = number + 1, 0
            take = min(room, length)
            yield d, start, take, number, offset
            start, length, room, offset = start + take, length - take, room - take, offset + take


def count_corpus(tokenised: DataFrame) -> Corpus:
    """Counts over all rows of ``ids``, of which each has ``tokens``."""

    def holders(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found = np.zeros(0, dtype=np.int64)
        for batch in batches:
            for ids in batch["ids"]:
                terms, _ = distinct_tokens(np.frombuffer(ids, dtype="<u4"))
                if terms[-1] >= len(found):
                    found = np.pad(found, (0, int(terms[-1]) + 1 - len(found)))
                found[terms] += 1
        terms = np.flatnonzero(found)
        yield pd.DataFrame({"token": terms, "n": found[terms]})

    counted = tokenised.select("ids").mapInPandas(holders, "token long, n long").groupBy("token").agg(F.sum("n").alias("n")).toPandas()  # a row for each token id
    frequency = np.zeros(int(counted["token"].max()) + 1 if len(counted) else 1, dtype=np.int64)
    frequency[counted["token"].to_numpy(dtype=np.int64)] = counted["n"]
    documents, size = tokenised.agg(F.count(F.lit(1)), F.sum("tokens")).first()
    return Corpus(frequency, documents, size or 0)


def pack_documents(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = WINDOW, tokenizer_dir: str | None = None
) -> DataFrame:
    """One row per piece: id, ``start``, ``length``, ``ids`` (little-endian uint32), ``doc_tokens``,
    ``sequence_id`` and ``offset``."""
    spark = docs.sparkSession
    ranks = spark.sparkContext.broadcast(read_rank_file(tokenizer_dir))
    rows = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()

    def tokenise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        end = np.array([END_ID], dtype="<u4").tobytes()
        encoder = encoder_of(ranks.value)
        for batch in (b.slice(i, BATCH_ROWS) for b in batches for i in range(0, b.num_rows, BATCH_ROWS)):
            ids = pa.array([x + end for x in encoder.encode(batch.column(1).to_pylist())], pa.binary())
            tokens = pc.divide(pc.binary_length(ids).cast(pa.int64()), 4)
            chars = pc.utf8_length(batch.column(1)).cast(pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0), ids, tokens, chars], names=["doc_id", "ids", "tokens", "chars"])

    path = f"{shared_work_dir(spark, 'packing')}/tokens"
    rows.mapInArrow(tokenise, f"doc_id {kind}, ids binary, tokens long, chars long").write.option("compression", "zstd").parquet(path)
    tokenised = spark.read.parquet(path)
    corpus = count_corpus(tokenised)
    shards = max(1, math.ceil((tokenised.agg(F.sum("chars")).first()[0] or 0) / SHARD_CHARS))
    most = 2 * math.ceil(corpus.tokens / shards)
    group = math.ceil(corpus.documents / shards)
    shared = spark.sparkContext.broadcast(corpus)
    order = corpus.most_telling(group)
    place = np.full(len(corpus.frequency), len(order), dtype=np.int32)
    place[order] = np.arange(len(order))
    ordered = spark.sparkContext.broadcast((order, place))

    @F.pandas_udf("array<int>")
    def telling(texts: pd.Series) -> pd.Series:
        return pd.Series([telling_tokens(np.frombuffer(ids, dtype="<u4"), *ordered.value) for ids in texts], dtype=object)

    def packed(ids: list, texts: list[bytes], first: int) -> pd.DataFrame:
        documents = [np.frombuffer(x, dtype="<u4") for x in texts]
        pieces = pd.DataFrame(fill_windows(documents, shared.value, window), columns=["document", "start", "length", "number", "offset"])
        owner = pieces["document"].to_numpy()
        return pd.DataFrame(
            {
                "doc_id": pd.Series([ids[d] for d in owner], dtype=object),
                "start": pieces["start"],
                "length": pieces["length"],
                "ids": [documents[d][s : s + n].tobytes() for d, s, n in zip(owner, pieces["start"], pieces["length"])],
                "doc_tokens": np.array([len(d) for d in documents])[owner],
                "sequence_id": first + pieces["number"],
                "offset": pieces["offset"],
            }
        )

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        first = TaskContext.get().partitionId() << 32
        ids, texts, size = [], [], 0
        for batch in batches:
            for i, text in zip(batch["doc_id"].astype(object), batch["ids"]):
                if texts and size + len(text) // 4 > most:
                    pieces = packed(ids, texts, first)
                    yield pieces
                    first = int(pieces["sequence_id"].max()) + 1
                    ids, texts, size = [], [], 0
                ids.append(None if pd.isna(i) else i)
                texts.append(text)
                size += len(text) // 4
        if texts:
            yield packed(ids, texts, first)

    # The digest splits groups whose telling tokens are all the same, and gives the same windows if a task runs again.
    keys = ["telling", "digest", "doc_id"]
    sorted_rows = tokenised.select("doc_id", "ids", telling("ids").alias("telling"), F.xxhash64("doc_id", "ids").alias("digest"))
    sorted_rows = sorted_rows.repartitionByRange(shards, *keys).sortWithinPartitions(*keys).select("doc_id", "ids")
    found = sorted_rows.mapInPandas(pack, f"doc_id {kind}, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long")
    return found.withColumnRenamed("doc_id", id_col)


def packed_pieces(spark: SparkSession, root: str) -> DataFrame:
    """All documents packed into windows of 2048 tokens: where each piece lies, and a checksum of its ids."""
    return pack_documents(read_table(spark, root, "documents")).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )
