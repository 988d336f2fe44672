"""Joining documents by the Jaccard similarity of their word n-grams, with a token-group matrix.

The result is exact: two documents are linked when their sets of shingles have
at least ``PERCENT`` percent in common, and every document gets the smallest
doc_id it can reach over such links.

Partition. Similar sets differ in a known number of shingles at most. When the
shingles are dealt to more parts than that by their hashes, at least one part is
the same in both. Documents that share a part are put in one group, so any two
similar documents meet in a group, and most documents are in none.

Matrix. For every group the union of its shingles is counted, with how many of
its documents have each. What a document shares with the rest of its group can
be no more than the shingles that others have too. Only documents for which this
bound reaches the threshold are opened; those changed too much drop out, however
many there are.

Verification. Opened documents are compared exactly, all with the most typical
one of their group, and those unlike it with others. A bit sketch of the sets tells
beforehand which pairs differ in too many shingles. So a
large group of near copies is linked through one of them and not pair by pair.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newslake.llm.batches import map_rows
from newslake.operators.graph import connected_components
from newslake.session import materialize
from newslake.sources.tables import read_table

SHINGLE_WORDS = 3
PERCENT = 90
#: Longs that hold the parities of a set; enough to tell sets of some thousand shingles apart.
PARITIES = 16

_ODD = np.uint64(0x9E3779B97F4A7C15)
_LOW = np.uint64(0xFFFFFFFF)


def _mix(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def shingle_set(text: str | None, words: int = SHINGLE_WORDS) -> np.ndarray:
    """Hashes of the distinct shingles, sorted; ASCII letters count in lower case."""
    found = (text or "").encode("utf-8", "replace").lower().split()
    if not found:
        return np.zeros(0, np.uint64)
    h = np.array([xxhash.xxh64_intdigest(word) for word in found], np.uint64)
    width = min(words, len(h))
    out = np.full(len(h) - width + 1, width, np.uint64)
    for i in range(width):
        out = _mix(out * _ODD + h[i:len(h) - width + 1 + i])
    return np.unique(out)


def deal(shingles: np.ndarray, parts: int, seed: int) -> np.ndarray:
    """A hash of each part of the set; an empty part has 0."""
    h = _mix(shingles ^ np.uint64(seed << 32))
    part = (h % np.uint64(parts)).astype(np.int64)
    h = _mix(h)
    # Sums of 32-bit halves are exact as floats.
    low, high = (np.bincount(part, x.astype(np.float64), parts).astype(np.uint64) for x in (h & _LOW, h >> np.uint64(32)))
    return low + high * _ODD


class Sizes:
    """Classes of set sizes: similar sets are of the same class or of neighbouring ones."""

    def __init__(self, percent: int):
        self.percent, self.first = percent, [1]

    def of(self, size: int) -> int:
        while self.first[-1] <= size:
            self.first.append(self.first[-1] * 100 // self.percent + 1)
        return bisect_right(self.first, size) - 1

    def most_apart(self, number: int) -> int:
        """In how many shingles a set of this class and a similar one, not smaller, can differ."""
        largest = self.first[number + 1] - 1
        return (largest + largest * 100 // self.percent) * (100 - self.percent) // (100 + self.percent)


def part_keys(shingles: np.ndarray, sizes: Sizes) -> np.ndarray:
    """Keys of which similar, different sets have at least one in common.

    Parts that are empty in both sets say nothing and give no keys. There are
    some parts more than needed to make up for them; a set with even more empty
    ones is dealt a second time.
    """
    out, own = [np.zeros(0, np.uint64)], sizes.of(len(shingles))
    for number in range(max(own - 1, 0), own + 1) if len(shingles) else ():
        apart = sizes.most_apart(number)
        if not apart:
            continue  # only equal sets are similar
        spare = 1 + apart // 500
        parts = apart + 1 + spare
        found = deal(shingles, parts, 1)
        used = np.flatnonzero(found)
        out.append(_mix(found[used] + (used.astype(np.uint64) << np.uint64(16)) + np.uint64(number)))
        if parts - len(used) > spare:
            place = np.arange(parts, dtype=np.uint64) << np.uint64(16)
            out.append(_mix(_mix(deal(shingles, parts, 2) + place) + np.uint64(number)))
    return np.concatenate(out)


def parities(shingles: np.ndarray) -> np.ndarray:
    """For each of many cells, whether an odd number of shingles falls on it.

    Sets differ in at least as many shingles as their parities do in bits.
    """
    odd = np.bincount((shingles % np.uint64(64 * PARITIES)).astype(np.int64), minlength=64 * PARITIES) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def _set_id(shingles: np.ndarray) -> int | None:
    return int(deal(shingles, 1, 3).view(np.int64)[0]) if len(shingles) else None


def _sets(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """(doc_id, n, set, keys) of every document; equal sets have the same number."""
    def make():
        sizes = Sizes(percent)

        def row(doc_id, text):
            shingles = shingle_set(text, words)
            return doc_id, len(shingles), _set_id(shingles), part_keys(shingles, sizes).view(np.int64)
        return row
    kind = docs.schema["doc_id"].dataType.simpleString()
    return map_rows(docs, f"doc_id {kind}, n long, set long, keys array<long>", make)


def _groups(sets: DataFrame) -> DataFrame:
    """(group, set, weight) of different sets that share parts; weight counts the parts.

    All sets that share a part are in the group of the lowest of them.
    """
    keyed = sets.select("set", F.explode("keys").alias("key"))
    shared = keyed.groupBy("key").agg(F.min("set").alias("group"), F.max("set").alias("high")).where("group < high")
    return keyed.join(shared.select("key", "group"), "key").groupBy("group", "set").agg(F.count(F.lit(1)).alias("weight"))


def _shingles(docs: DataFrame, wanted: DataFrame, words: int) -> DataFrame:
    """(set, n, parities, shingles) for sets with the doc_id of a document that has them."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for number, text in zip(batch.column(0), batch.column(1)):
                shingles = shingle_set(text.as_py(), words)
                if _set_id(shingles) == number.as_py():  # ids can be repeated
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([number.as_py()]), pa.array([len(shingles)]), pa.array([parities(shingles)]),
                         pa.array([shingles.view(np.int64)])], names=["set", "n", "parities", "shingles"])
    texts = docs.join(wanted, F.col("doc_id").eqNullSafe(F.col("shown_by"))).select("set", "text")
    return texts.mapInArrow(run, "set long, n long, parities array<long>, shingles array<long>")


def opened(groups: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """(group, set, weight, n, parities, held) of sets that can be similar to another of the group.

    ``sets`` has set, n, parities and shingles. ``held`` counts the shingles that others of
    the group have too.
    """
    cells = groups.join(sets, "set").select("group", "set", F.explode("shingles").alias("shingle"))
    matrix = cells.groupBy(F.xxhash64("group", "shingle")).agg(
        F.count(F.lit(1)).alias("sets"), F.min("group").alias("group"), F.min("set").alias("set"))
    alone = matrix.where("sets = 1").groupBy("group", "set").agg(F.count(F.lit(1)).alias("alone"))
    return groups.join(sets.select("set", "n", "parities").distinct(), "set").join(alone, ["group", "set"], "left").withColumn(
        "held", F.col("n") - F.coalesce("alone", F.lit(0))).drop("alone").where(100 * F.col("held") >= percent * F.col("n"))


def similar_links(rows: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """(src, dst) that connect all similar sets of each group, for rows as ``opened`` gives them.

    All are compared with the set that shares most parts, such as the original of
    many copies. Only those unlike it are compared with others.
    """
    def verified(a: DataFrame, b: DataFrame, name: str) -> DataFrame:
        shared, sizes = F.least("a.held", "b.held", "a.n", "b.n"), F.col("a.n") + F.col("b.n")
        apart = sum(F.bit_count(F.get("a.parities", F.lit(i)).bitwiseXOR(F.get("b.parities", F.lit(i)))) for i in range(PARITIES))
        pairs = a.alias("a").join(b.alias("b"), "group").where(
            (F.col("a.set") != F.col("b.set")) & ((100 + percent) * shared >= percent * sizes)
            & ((100 + percent) * apart <= (100 - percent) * sizes)).select(
            F.greatest("a.set", "b.set").alias("src"), F.least("a.set", "b.set").alias("dst")).distinct()
        x, y = (sets.select(F.col("set").alias(end), F.struct("n", "shingles").alias(side)) for end, side in (("src", "x"), ("dst", "y")))
        both = F.size(F.array_intersect("x.shingles", "y.shingles"))
        return materialize(pairs.join(x, "src").join(y, "dst").where(
            100 * both >= percent * (F.col("x.n") + F.col("y.n") - both)).select("src", "dst").distinct(), name)[0]

    lead = rows.groupBy("group").agg(F.max_by(F.struct("set", "n", "parities", "held"), F.struct("weight", "set")).alias("lead"), F.count(F.lit(1)).alias("size"))
    lead, _folder = materialize(lead.where("size > 1").select("group", "lead.*", "size"), "leading-sets")
    first = verified(rows, lead, "links-to-leaders")
    ends = first.unionByName(first.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    unlike = rows.join(lead.where("size > 2").select("group", F.col("set").alias("dst")), "group").where("set != dst").join(
        ends.withColumnRenamed("src", "set"), ["set", "dst"], "left_anti").drop("dst")
    return first.unionByName(verified(unlike, rows, "links-to-others"))


def similar_documents(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", words: int = SHINGLE_WORDS,
                      percent: int = PERCENT) -> DataFrame:
    """(doc_id, n_shingles, component_id) for every document.

    A text with fewer words than a shingle has one shingle, all its words. Null,
    empty and blank texts have none and are linked with nothing. Repeated rows
    stay repeated; rows with a null id are kept, and a group of such rows alone
    has a null component. Other columns are ignored.
    """
    docs = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    sets, _folder = materialize(_sets(docs, words, percent), "shingle-sets")
    firsts, _folder = materialize(sets.where("n > 0").groupBy("set").agg(F.min("doc_id").alias("first")), "distinct-sets")
    groups, _folder = materialize(_groups(sets), "set-groups")
    shown = groups.select("set").distinct().join(firsts, "set").select("set", F.col("first").alias("shown_by"))
    shingles, _folder = materialize(_shingles(docs, shown, words), "shingles")
    rows, _folder = materialize(opened(groups, shingles, percent), "open-sets")
    links = similar_links(rows, shingles, percent)
    ends = links.select(F.col("src").alias("id")).union(links.select("dst")).distinct()
    linked = firsts.join(connected_components(ends, links).withColumnRenamed("id", "set"), "set", "left").withColumn(
        "component", F.coalesce("component", "set"))
    least = linked.groupBy("component").agg(F.min("first").alias("component_id"))
    labels, _folder = materialize(linked.join(least, "component").select("set", "component_id"), "set-labels")
    return sets.select("doc_id", F.col("n").alias("n_shingles"), "set").join(labels, "set", "left").select(
        "doc_id", "n_shingles", F.when(F.col("n_shingles") == 0, F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id"))


def documents_similar(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shingles of every document, and the smallest document it is linked to by similar ones."""
    return similar_documents(read_table(spark, tables_dir, "documents"))
