"""Near-duplicate documents by an exact Jaccard join over word shingles, with PartEnum signatures.

Two sets whose Jaccard similarity reaches the threshold differ in a bounded
number of elements. Documents are put into bands of similar set size, and in
each band the domain of shingle hashes is cut into so many groups that two
similar sets differ by at most one element in some group. Each group has
three parts; a signature is what a set holds in two of them, so whichever
part the one difference lies in, similar sets share a signature.

A signature of two empty parts would be shared by everyone and is not made.
A set that misses more groups that way than its band has to spare also takes the hashes of its
prefix (its smallest shingles), which similar sets share as well; so no link
is lost.

Most documents have no near copy, and signatures are made only for those that
may have one. Two similar sets share a known number of their smallest shingles
(a tenth of a set more than the prefix that any two similar sets share one of),
so a document of which too few smallest shingles occur elsewhere is done. For
those that are left, all shingles are looked up among one another, which also
rules out texts that only quote a passage which many hold.

Documents with equal sets are one class from the start, and one of them stands
for all. The members of a signature are not paired with each other: each is
compared with the smallest member. Only signatures whose members are not yet
connected go on, without those that cannot be similar to another member, as the
Jaccard distance is a metric.

What is left are mostly copies of one text that each have changes of their own, too
many for a link between any two. They share nearly all shingles, so these tell nothing.
Each set is therefore written as its differences from one member of the
group. Similar sets have most of these in common, and only pairs that share one early
in the order of rarity are compared. A group of n near copies thus costs far less than
its pairs. Sets are compared exactly.

Results for odd rows: a document without words has an empty set and is linked
with nothing; fewer words than a shingle make one shingle of the whole text;
rows with a NULL id get the component NULL and link nothing; repeated rows are equal sets. An
empty table gives an empty result. Columns other than the two that are read
do not matter.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from coinlake.llm.components import connected_components
from coinlake.plans.workspace import shared_work_dir
from coinlake.sources.tables import read_table

#: Ratio of the largest to the smallest set size in a band.
BAND = 1.5
PARTS = 3
#: Shingles beyond the usual prefix, in percent of a set, that are looked up elsewhere before signatures are made: first a few, then all.
FEW, ALL = 10, 100
#: Clusters of at most so many documents get their remaining pairs compared without a look at their differences.
SMALL_GROUP = 8
MIX = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x27D4EB2F165667C5)
KEPT_WORDS = 500_000
NO_SIGNATURES = np.empty(0, dtype=np.int64)


class WordHashes(dict):
    """Hashes of words, kept because words repeat."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= KEPT_WORDS:
            self.clear()
        self[word] = value = xxhash.xxh3_64_intdigest(word)
        return value


WORDS = WordHashes()


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(MIX[0])
    return x ^ (x >> np.uint64(29))


def shingle_set(text: str | None, words: int) -> np.ndarray:
    """Sorted distinct hashes of all runs of ``words`` words, A-Z in lower case."""
    split = (text or "").encode().lower().split()  # for bytes both steps know ASCII only
    if not split:
        return np.empty(0, dtype=np.uint64)
    hashes = np.fromiter(map(WORDS.__getitem__, split), np.uint64, len(split))
    size = min(words, len(hashes))
    total = np.full(len(hashes) - size + 1, size, dtype=np.uint64)
    for i in range(size):
        total = _mixed(total + hashes[i : len(hashes) - size + 1 + i])
    return np.unique(total)


def parity_sketch(elements: np.ndarray) -> bytes:
    """About two bits for each element: whether an odd number of elements falls into each of a power of two of cells.

    Two sets differ in at least as many elements as their sketches do in bits.
    """
    cells = max(64, 1 << (2 * len(elements) - 1).bit_length()) if len(elements) else 64
    odd = np.bincount((elements & np.uint64(cells - 1)).astype(np.int64), minlength=cells) & 1
    return np.packbits(odd.astype(np.uint8), bitorder="little").tobytes()


def fewest_differences(a: bytes, b: bytes) -> int:
    """Bits in which two sketches differ, the longer one folded to the length of the other."""
    x, y = sorted((np.frombuffer(a, dtype=np.uint8), np.frombuffer(b, dtype=np.uint8)), key=len)
    return int(np.bitwise_count(x ^ np.bitwise_xor.reduce(y.reshape(-1, len(x)), axis=0)).sum())


def _bands(size: int, percent: int) -> Iterator[int]:
    """Largest set sizes of the bands in which a set of ``size`` may meet a similar one of its size or more, or less."""
    low, top = 1, size * 100 // percent
    while low <= top:
        high = max(low, int(low * BAND))
        if high >= size:
            yield high
        low = high + 1


def signatures(elements: np.ndarray, percent: int) -> np.ndarray:
    """Hashes of which any two sets with a Jaccard similarity of ``percent`` / 100 share one."""
    made = []
    for largest in _bands(len(elements), percent):
        differences = 2 * largest * (100 - percent) // (100 + percent)
        spare = 1 if differences >= 20 else 0
        groups = differences // 2 + 1 + spare
        cells = groups * PARTS
        cell = ((elements >> np.uint64(32)) * np.uint64(cells)) >> np.uint64(32)  # sorted, as the elements are
        held, first = np.unique(cell, return_index=True)
        content = np.zeros(cells, dtype=np.uint64)
        content[held.astype(np.int64)] = np.add.reduceat(_mixed(elements), first)
        content = content.reshape(groups, PARTS)
        pairs = np.stack([content[:, (i + 1) % PARTS] * np.uint64(MIX[1]) + content[:, (i + 2) % PARTS] for i in range(PARTS)], axis=1)
        place = np.arange(cells, dtype=np.uint64).reshape(groups, PARTS) + np.uint64(largest << 24)
        full = pairs != 0
        made.append(_mixed(pairs + _mixed(place + np.uint64(MIX[2])))[full])
        if int((~full).any(axis=1).sum()) > spare:
            prefix = elements[: len(elements) - -(-len(elements) * percent // 100) + 1]
            made.append(_mixed(prefix + np.uint64((MIX[3] + largest) % 2**64)))
    return np.concatenate(made) if made else np.empty(0, dtype=np.uint64)


def _profiles(docs: DataFrame, words: int, percent: int, extra: int) -> DataFrame:
    """(id, n, content, smallest): set size, digest of the whole set, and its smallest elements, ``extra`` percent more than the usual prefix."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingle_set(t.as_py(), words) for t in batch.column(1)]
            sizes = np.array([len(s) for s in sets], dtype=np.int64)
            taken = np.minimum(sizes, sizes - -(-sizes * percent // 100) + sizes * extra // 100 + 1)
            smallest = np.concatenate([NO_SIGNATURES, *(s[:t].view(np.int64) for s, t in zip(sets, taken.tolist()))])
            contents = pa.array([xxhash.xxh3_128_digest(s.tobytes()) for s in sets], pa.binary())
            offsets = pa.array(np.cumsum([0, *taken]), pa.int32())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes), contents, pa.ListArray.from_arrays(offsets, pa.array(smallest))], names=["id", "n", "content", "smallest"]
            )

    return docs.mapInArrow(run, f"id {docs.schema['id'].dataType.simpleString()}, n long, content binary, smallest array<long>")


def _may_have_partners(profiles: DataFrame, percent: int, extra: int) -> DataFrame:
    """``id`` of sets that share enough of their smallest elements with sets other than their copies."""
    named = profiles.where("id is not null").withColumn("set", F.xxhash64("content"))
    held = named.select("id", "n", "set", F.explode("smallest").alias("element"))
    # Copies of one set are no partners, however many there are.
    shared = held.groupBy("element").agg(F.min("set").alias("one"), F.max("set").alias("other")).where("one <> other").select("element")
    # Two similar sets have at least so many elements in common, and so many of their smallest.
    common = F.ceil(F.col("n") * percent / 100)
    least = F.least(common, F.floor(common * extra / 100) + 1)
    return held.join(shared, "element").groupBy("id", "n").agg(F.count(F.lit(1)).alias("found")).where(F.col("found") >= least).select("id")


def _described(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """(id, n, sketch, signatures) of documents with different sets."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingle_set(t.as_py(), words) for t in batch.column(1)]
            found = [signatures(s, percent).view(np.int64) for s in sets]
            ends = np.cumsum([0, *map(len, found)])
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    pa.array([len(s) for s in sets], pa.int64()),
                    pa.array(map(parity_sketch, sets), pa.binary()),
                    pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate([NO_SIGNATURES, *found]))),
                ],
                names=["id", "n", "sketch", "signatures"],
            )

    return docs.mapInArrow(run, f"id {docs.schema['id'].dataType.simpleString()}, n long, sketch binary, signatures array<long>")


def _sets(docs: DataFrame, words: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingle_set(t, words).tobytes() for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sets, pa.binary())], names=["id", "elements"])

    return docs.mapInArrow(run, f"id {docs.schema['id'].dataType.simpleString()}, elements binary")


def _possible(pairs: DataFrame, nodes: DataFrame, percent: int) -> DataFrame:
    """``pairs`` (a, b) without those whose sketches rule out a similarity of ``percent`` / 100."""
    sizes = nodes.where("id is not null")
    left = sizes.select(F.col("id").alias("a"), F.col("n").alias("n_a"), F.col("sketch").alias("s_a"))
    right = sizes.select(F.col("id").alias("b"), F.col("n").alias("n_b"), F.col("sketch").alias("s_b"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            most = ((100 - percent) * (np.asarray(batch.column(2)) + np.asarray(batch.column(3))) // (100 + percent)).tolist()
            near = [fewest_differences(x, y) <= m for x, y, m in zip(batch.column(4).to_pylist(), batch.column(5).to_pylist(), most)]
            yield batch.select([0, 1]).filter(pa.array(near, pa.bool_()))

    kind = pairs.schema["a"].dataType.simpleString()
    joined = pairs.join(left, "a").join(right, "b").select("a", "b", "n_a", "n_b", "s_a", "s_b")
    return joined.mapInArrow(run, f"a {kind}, b {kind}")


def _compared(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """``pairs`` (a, b) with ``common`` and ``united``: the sizes of intersection and union."""
    left = sets.select(F.col("id").alias("a"), F.col("elements").alias("of_a"))
    right = sets.select(F.col("id").alias("b"), F.col("elements").alias("of_b"))
    kind = pairs.schema["a"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            common, united = [], []
            for x, y in zip(batch.column(2), batch.column(3)):
                x, y = (np.frombuffer(v.as_buffer(), dtype=np.uint64) for v in (x, y))
                at = np.minimum(np.searchsorted(y, x), len(y) - 1)
                common.append(int((y[at] == x).sum()))
                united.append(len(x) + len(y) - common[-1])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(common, pa.int64()), pa.array(united, pa.int64())], names=["a", "b", "common", "united"]
            )

    joined = pairs.join(left, "a").join(right, "b").select("a", "b", "of_a", "of_b")
    return joined.mapInArrow(run, f"a {kind}, b {kind}, common long, united long")


def _differences(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """(id, component, cluster, n, d, linked, elements): what the set of each member does not share with that of its cluster's first document.

    ``members`` are (id, component, cluster), ``n`` and ``d`` the sizes of set and difference;
    ``linked`` tells whether the two sets are similar.
    """
    first = sets.groupBy(F.col("id").alias("cluster")).agg(F.min("elements").alias("of_first"))
    kinds = [members.schema[c].dataType.simpleString() for c in ("id", "component", "cluster")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs = [[np.frombuffer(v.as_buffer(), dtype=np.uint64) for v in both] for both in zip(batch.column(3), batch.column(4))]
            found = [np.setxor1d(x, y, assume_unique=True).view(np.int64) for x, y in pairs]
            n, d = np.array([len(x) for x, _ in pairs]), np.array([len(x) for x in found])
            linked = d * (100 + percent) <= (100 - percent) * (n + np.array([len(y) for _, y in pairs]))
            elements = pa.ListArray.from_arrays(pa.array(np.cumsum([0, *d]), pa.int32()), pa.array(np.concatenate([NO_SIGNATURES, *found])))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:3], pa.array(n, pa.int64()), pa.array(d, pa.int64()), pa.array(linked, pa.bool_()), elements],
                names=["id", "component", "cluster", "n", "d", "linked", "elements"],
            )

    joined = members.join(sets, "id").join(first, "cluster").select("id", "component", "cluster", "elements", "of_first")
    schema = "id {}, component {}, cluster {}, n long, d long, linked boolean, elements array<long>".format(*kinds)
    return joined.mapInArrow(run, schema)


def _alike(differences: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) of different components that may be similar, by what they have in common of their ``differences``.

    Two similar sets either share differences or are both similar to the cluster's first document.
    The first difference they share, in any common order, has enough others behind it.
    """
    named = differences.withColumn("set", F.xxhash64("elements"))  # before the list is taken apart: once for each set
    held = named.select("id", "component", "cluster", "n", "d", "set", F.explode("elements").alias("element"))
    known = held.groupBy("cluster", "element").agg(F.count(F.lit(1)).alias("holders"))
    rank = F.row_number().over(Window.partitionBy("id", "set").orderBy("holders", "element"))
    ranked = held.join(known, ["cluster", "element"]).withColumn("behind", F.col("d") - rank)
    ranked = ranked.where("holders > 1").select("cluster", "element", "id", "component", "n", "d", "behind")

    def early(times: int) -> Column:
        return times * (F.col("d") - F.col("behind") - 1) * percent <= (100 - percent) * F.col("n")

    # The set with fewer differences has the first one in common twice as early.
    more, fewer = ranked.where(early(1)), ranked.where(early(2)).toDF("cluster", "element", "b", "c", "n_b", "d_b", "behind_b")
    fewest = F.col("d") + F.col("d_b") - 2 * (1 + F.least("behind", "behind_b"))
    ordered = (F.col("d") > F.col("d_b")) | ((F.col("d") == F.col("d_b")) & (F.col("id") > F.col("b")))
    possible = ordered & (F.col("component") != F.col("c")) & (fewest * (100 + percent) <= (100 - percent) * (F.col("n") + F.col("n_b")))
    to_first = differences.where("linked and id <> cluster").select(F.col("id").alias("a"), F.col("cluster").alias("b"))
    return more.join(fewer, ["cluster", "element"]).where(possible).select(F.col("id").alias("a"), "b").unionByName(to_first).distinct()


def _first_members(nodes: DataFrame) -> DataFrame:
    """The documents of each signature that more than one has, with the smallest id as centre."""
    one = Window.partitionBy("signature")
    members = nodes.select(F.explode("signatures").alias("signature"), "id")
    members = members.withColumns({"centre": F.min("id").over(one), "last": F.max("id").over(one)}).where("centre <> last").drop("last")
    return members.where("id is not null")


def _remove_table(spark: SparkSession, path: str) -> None:
    """Free the room of an intermediate table that this run wrote and no longer reads."""
    location = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    location.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(location, True)


def _connected(docs: DataFrame, nodes: DataFrame, words: int, percent: int, work_dir: str) -> DataFrame | None:
    """(node, component) of all documents that similar pairs connect; None if there are no such pairs.

    Begins with the table ``members-0`` in ``work_dir``.
    """
    spark = docs.sparkSession

    def kept(table: DataFrame, name: str) -> DataFrame:
        table.write.parquet(f"{work_dir}/{name}")
        return spark.read.parquet(f"{work_dir}/{name}")

    members = spark.read.parquet(f"{work_dir}/members-0")
    if members.isEmpty():
        return None
    pairs = kept(members.where("id <> centre").select(F.col("id").alias("a"), F.col("centre").alias("b")).distinct(), "pairs-1")
    sets = kept(_sets(docs.join(members.select("id").distinct(), "id", "left_semi"), words), "sets")
    # Pairs left out here are so far apart that neither is near what is similar to the other.
    near = kept(_possible(pairs, nodes, 2 * percent - 100), "near-1")
    compared = kept(_compared(near, sets), "compared-1")
    linked = F.col("common") * 100 >= F.col("united") * percent
    links = compared.where(linked).select("a", "b")
    component = connected_components(links, f"{work_dir}/components-1")
    # Next to a centre lie its links, and what could still be similar to one of them.
    border = F.col("common") * 100 >= F.col("united") * (2 * percent - 100)
    seen = compared.select(F.col("a").alias("id"), F.col("b").alias("centre"), linked.alias("linked"), (border & ~linked).alias("border"))
    rest = members.where("id <> centre").join(seen, ["id", "centre"], "left").fillna(False, ["linked", "border"])
    mixed = rest.groupBy("signature").agg(F.max("border").alias("mixed"))
    rest = rest.join(mixed, "signature").where("mixed or not linked").select("signature", "id")
    rest = rest.join(component.withColumnRenamed("node", "id"), "id", "left").withColumn("component", F.coalesce("component", "id"))
    by = rest.groupBy("signature").agg(F.min("id").alias("centre"), F.min("component").alias("c0"), F.max("component").alias("c1"))
    still = kept(rest.join(by.where("c0 <> c1").select("signature", "centre"), "signature").select("id", "component", "centre").distinct(), "members-1")
    if not still.isEmpty():
        # Documents that share signatures, if only through others, are one cluster.
        clusters = connected_components(still.select(F.col("id").alias("a"), F.col("centre").alias("b")), f"{work_dir}/clusters")
        grouped = still.select("id", "component").distinct().join(clusters.toDF("id", "cluster"), "id")
        small = grouped.groupBy("cluster").agg(F.count_distinct("id").alias("size")).where(F.col("size") <= SMALL_GROUP).select("cluster")
        few = grouped.join(small, "cluster")
        within = few.join(few.toDF("cluster", "b", "c"), "cluster").where("id > b and component <> c").select(F.col("id").alias("a"), "b")
        differences = kept(_differences(grouped.join(small, "cluster", "left_anti"), sets, percent), "differences")
        pairs = kept(_alike(differences, percent).unionByName(within.distinct()), "pairs-2")
        links = links.unionByName(kept(_compared(pairs, sets), "compared-2").where(linked).select("a", "b"))
        component = connected_components(links, f"{work_dir}/components-2")
    for done in ("members-0", "pairs-1", "near-1", "sets"):
        _remove_table(spark, f"{work_dir}/{done}")
    return component


def near_duplicates(
    docs: DataFrame, work_dir: str, id_col: str = "doc_id", text_col: str = "text", words: int = 5, percent: int = 80
) -> DataFrame:
    """(id, ``n_shingles``, ``component_id``) of every document; intermediate tables go to a new folder in ``work_dir``."""
    spark = docs.sparkSession
    work_dir = f"{work_dir}/{uuid.uuid4().hex}"

    def kept(table: DataFrame, name: str) -> DataFrame:
        table.write.parquet(f"{work_dir}/{name}")
        return spark.read.parquet(f"{work_dir}/{name}")

    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    profiles = kept(_profiles(texts, words, percent, FEW), "profiles")
    # Equal sets are one class, named by the smallest id.
    equal = kept(profiles.where("n > 0 and id is not null").groupBy("content").agg(F.min("id").alias("node")), "equal")
    single = equal.select(F.col("node").alias("id"))
    some = kept(single.join(_may_have_partners(profiles, percent, FEW), "id", "left_semi"), "some")
    some_texts = kept(texts.join(some, "id", "left_semi"), "some-texts")
    whole = kept(_profiles(some_texts, words, percent, ALL), "whole")
    open_texts = some_texts.join(kept(_may_have_partners(whole, percent, ALL), "open"), "id", "left_semi")
    _remove_table(spark, f"{work_dir}/whole")
    described = kept(_described(open_texts, words, percent), "described")
    _first_members(described).write.parquet(f"{work_dir}/members-0")
    component = _connected(open_texts, described.drop("signatures"), words, percent, work_dir)
    classes = equal.withColumnRenamed("node", "component")
    if component is not None:
        classes = kept(equal.join(component, "node", "left").select("content", F.coalesce("component", "node").alias("component")), "classes")
    own = F.when(F.col("n") > 0, F.col("component"))
    return (
        profiles.select("id", "n", "content")
        .join(classes, "content", "left")
        .select(F.col("id").alias(id_col), F.col("n").alias("n_shingles"), F.coalesce(own, "id").alias("component_id"))
    )


def document_components(spark: SparkSession, root: str) -> DataFrame:
    """Every document with its near-duplicate class: four-word shingles, similarity 0.85."""
    docs = read_table(spark, root, "documents")
    return near_duplicates(docs, shared_work_dir(spark, "jaccard_join"), words=4, percent=85)


def keep_one_of_each_class(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """The document with the smallest id of each near-duplicate class (five-word shingles, similarity 0.8)."""
    classes = near_duplicates(docs, shared_work_dir(spark, "jaccard_join"))
    kept = classes.where(F.col("component_id").eqNullSafe(F.col("doc_id"))).select("doc_id").distinct()
    return docs.join(kept, docs["doc_id"].eqNullSafe(kept["doc_id"]), "left_semi")
