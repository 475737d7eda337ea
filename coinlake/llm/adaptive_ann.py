"""Approximate nearest neighbours with an adaptive dimension scan inside inverted lists.

Vectors are turned by one random rotation, so that the first columns of a
difference estimate its whole length, and assigned to the nearest of a number of
centres that grows with the table. A query probes the lists of its nearest centres. There it
measures a few candidates whole and looks at the others one block of columns at a time: after
each block, a hypothesis test on the partial distance abandons those that are too far to be
among its nearest, and only the survivors' next columns are read.
Distances of the survivors are then computed in double precision on the
original vectors.

Lists are stored as blocks of at most ``BLOCK_ROWS`` vectors, and the queries
of a list in blocks of their own. Tasks work on pairs of blocks, so a list that
holds a third of all vectors is many small pieces of work. The centres, and how many lists a
query must probe to find its neighbours, are fitted on a bounded sample (``SAMPLE_ROWS``); every
vector is indexed. Sample rows in a query's nearest lists also bound how far its neighbours can be.

Results for odd rows: vectors that are NULL, zero, of another length than most, or
hold a NULL or non-finite component take no part, neither as queries nor as
candidates; equal distances go to the smaller id; with fewer candidates than
``k`` all are returned; rows that repeat an id count once. An empty
table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from coinlake.sources.tables import read_table

#: Rows on which centres and probes are fitted.
SAMPLE_ROWS = 20_000
#: Sample rows for each centre, at least.
ROWS_PER_CENTRE = 16
#: Share of the sample's true neighbours that must lie in the probed lists, and the queries that measure it.
REACHED = 0.97
TRIALS = 256
BLOCK_ROWS = 2048
QUERY_ROWS = 128
COLUMNS = 16
#: Deviations beyond which a partial distance rules a candidate out (error of about one in a thousand).
DEVIATIONS = 2.1
#: Sample rows in the nearest lists of a query, at least, that give its first bound.
HOME_ROWS = 1024
#: Rows of a block that are measured whole, to lower the bound.
PILOT_ROWS = 128
SEED = 7


def rotation(dimensions: int) -> np.ndarray:
    q, r = np.linalg.qr(np.random.default_rng(SEED).normal(size=(dimensions, dimensions)))
    return (q * np.sign(np.diag(r))).astype(np.float32)


def fit_centres(sample: np.ndarray, lists: int, steps: int = 8) -> np.ndarray:
    """Centres of a few k-means steps, begun at distinct sample rows."""
    rng = np.random.default_rng(SEED)
    distinct = np.unique(sample, axis=0)
    centres = distinct[rng.permutation(len(distinct))[:lists]].astype(np.float64)
    for _ in range(steps):
        nearest = _distances(sample, centres).argmin(axis=1)
        for i in range(len(centres)):
            if (own := nearest == i).any():
                centres[i] = sample[own].mean(axis=0)
    return centres


def _distances(rows: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Squared distances up to a constant for each row."""
    return (centres**2).sum(axis=1) - 2 * rows @ centres.T


def probes_needed(sample: np.ndarray, centres: np.ndarray, k: int) -> int:
    """How many of its nearest lists a query must probe to reach most of its ``k`` nearest rows, tried on the sample."""
    trials = np.linspace(0, len(sample) - 1, min(TRIALS, len(sample))).astype(int)
    apart = _distances(sample[trials], sample)
    apart[np.arange(len(trials)), trials] = np.inf
    near = np.argsort(apart, axis=1, kind="stable")[:, : min(k, len(sample) - 1)]
    places = _distances(sample[trials], centres).argsort(axis=1, kind="stable").argsort(axis=1)
    lists = _distances(sample, centres).argmin(axis=1)
    found = np.sort(np.take_along_axis(places, lists[near], axis=1), axis=None)
    return int(found[int(np.ceil(REACHED * len(found))) - 1]) + 1 if len(found) else 1


def scan_block(asked: np.ndarray, rows: np.ndarray, turn: np.ndarray, bound: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Query, row and distance of all pairs of the block that lie within the queries' bounds."""
    dimensions = rows.shape[1]
    turned_asked, turned = asked @ turn, rows @ turn
    q = r = partial = None
    for start in range(0, dimensions, COLUMNS):
        stop = min(start + COLUMNS, dimensions)
        x, y = turned_asked[:, start:stop], turned[:, start:stop]
        reach = bound * (1 + DEVIATIONS / np.sqrt(stop) * (stop < dimensions)) * (1 + 1e-4)
        limit = (reach**2 + 1e-6) * stop / dimensions
        if q is None:
            first = (x**2).sum(axis=1)[:, None] + (y**2).sum(axis=1)[None] - 2 * x @ y.T
            q, r = np.nonzero(first <= limit[:, None])
            partial = first[q, r]
        else:
            partial = partial + ((x[q] - y[r]) ** 2).sum(axis=1)
            near = partial <= limit[q]
            q, r, partial = q[near], r[near], partial[near]
    return q, r, np.sqrt(((rows[r] - asked[q]) ** 2).sum(axis=1))


def distance_bounds(asked: np.ndarray, some: np.ndarray, k: int, counted: np.ndarray | bool = True) -> np.ndarray:
    """For each query a distance within which its ``k`` nearest lie: that of the k-th of its ``counted`` rows of ``some``.

    One more row is counted, as the query may be among them.
    """
    if len(some) <= k:
        return np.full(len(asked), np.inf)
    squares = np.where(counted, _distances(asked, some) + (asked**2).sum(axis=1)[:, None], np.inf)
    return np.sqrt(np.maximum(np.partition(squares, k, axis=1)[:, k], 0)) + 1e-6


def _usable(vector: Column, dimensions: int) -> Column:
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (F.size(vector) == dimensions) & finite & F.exists(vector, lambda x: x != 0)


def nearest_neighbours(
    vectors: DataFrame, queries: Column, k: int = 10, id_col: str = "vec_id", vector_col: str = "embedding", sample_rows: int = SAMPLE_ROWS
) -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``id_col`` and ``score`` (Euclidean distance) of the ``k`` nearest
    rows of each row that meets ``queries``, itself left out."""
    sizes = vectors.select(F.size(vector_col).alias("d")).where("d > 0").groupBy("d").count().orderBy(F.desc("count"), "d").first()
    dimensions, total = (sizes["d"], sizes["count"]) if sizes else (1, 0)
    rows = vectors.where(_usable(F.col(vector_col), dimensions)).select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("v"), queries.alias("asks"))
    sample = rows.orderBy(F.xxhash64("id"), "id").limit(sample_rows).select("id", "v").toPandas().drop_duplicates("id")
    if not len(sample):
        return vectors.sparkSession.createDataFrame([], f"query_id long, rank int, {id_col} long, score double")
    known = np.stack(sample["v"].to_list()).astype(np.float64)
    centres = fit_centres(known, max(1, min(round(total**0.5), len(known) // ROWS_PER_CENTRE)))
    known_lists = _distances(known, centres).argmin(axis=1)
    held = np.bincount(known_lists, minlength=len(centres))
    probes = probes_needed(known, centres, k)
    turn = rotation(dimensions)

    def in_blocks(part: int, own: np.ndarray, limit: int, *columns: np.ndarray) -> Iterator[tuple]:
        for i in range(0, len(own), limit):
            yield part, *(c[own[i : i + limit]].tobytes() for c in columns)

    def store(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Rows to blocks of one list each."""
        for batch in batches:
            if len(batch):
                data, ids = np.stack(batch["v"].to_list()).astype(np.float64), batch["id"].to_numpy()
                nearest = _distances(data, centres).argmin(axis=1)
                found = (b for part in np.unique(nearest) for b in in_blocks(int(part), np.flatnonzero(nearest == part), BLOCK_ROWS, ids, data))
                yield pd.DataFrame(found, columns=["list", "ids", "data"])

    def ask(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Queries to blocks for each list that they probe, with their first bounds."""
        for batch in batches:
            for start in range(0, len(batch), QUERY_ROWS):
                some = batch.iloc[start : start + QUERY_ROWS]
                data, ids = np.stack(some["v"].to_list()).astype(np.float64), some["id"].to_numpy()
                order = np.argsort(_distances(data, centres), axis=1, kind="stable")
                before = np.cumsum(held[order], axis=1) - held[order]
                # Further lists are probed while those before them may hold fewer rows than are asked for.
                chosen = (np.arange(len(centres)) < probes) | (before <= k)
                probed, home = np.zeros(order.shape, dtype=bool), np.zeros(order.shape, dtype=bool)
                np.put_along_axis(probed, order, chosen, axis=1)
                np.put_along_axis(home, order, chosen & (before < HOME_ROWS), axis=1)
                bounds = distance_bounds(data, known, k, home[:, known_lists])
                found = (b for part in np.flatnonzero(probed.any(axis=0)) for b in in_blocks(int(part), np.flatnonzero(probed[:, part]), QUERY_ROWS, ids, data, bounds))
                yield pd.DataFrame(found, columns=["list", "q_ids", "q_data", "bounds"])

    stored = rows.select("id", "v").mapInPandas(store, "list int, ids binary, data binary")
    asked = rows.where("asks").select("id", "v").mapInPandas(ask, "list int, q_ids binary, q_data binary, bounds binary")

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for ids, data, q_ids, q_data, bounds in zip(*(batch[c] for c in ("ids", "data", "q_ids", "q_data", "bounds"))):
                ids, q_ids = np.frombuffer(ids, dtype=np.int64), np.frombuffer(q_ids, dtype=np.int64)
                data, q_data = (np.frombuffer(x, dtype=np.float64).reshape(-1, dimensions) for x in (data, q_data))
                pilots = np.unique(ids[:PILOT_ROWS], return_index=True)[1]  # a repeated id counts once
                bounds = np.minimum(np.frombuffer(bounds), distance_bounds(q_data, data[pilots], k))
                q, r, distance = scan_block(q_data, data, turn, bounds)
                other = q_ids[q] != ids[r]
                pairs = pd.DataFrame({"query_id": q_ids[q[other]], id_col: ids[r[other]], "score": distance[other]})
                yield pairs.sort_values(["query_id", "score", id_col]).drop_duplicates(["query_id", id_col]).groupby("query_id").head(k)

    pairs = f"query_id long, {id_col} long, score double"
    found = stored.join(asked, "list").select("ids", "data", "q_ids", "q_data", "bounds").mapInPandas(search, pairs)
    found = found.groupBy("query_id", id_col).agg(F.min("score").alias("score"))
    order = Window.partitionBy("query_id").orderBy("score", id_col)
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", id_col, "score")


def embedding_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The ten nearest vectors of every hundredth one, searched among all."""
    return nearest_neighbours(read_table(spark, root, "embeddings"), F.col("vec_id") % 100 == 0)
