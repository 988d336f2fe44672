"""SimHash near-deduplication with anchors from a covering code.

A document's fingerprint has 64 bits; bit b is 1 when more than half of the
hashes of its word shingles have it. Two documents are linked when their
fingerprints differ in at most ``max_distance`` bits, and every document gets
the smallest doc_id it can reach over such links.

No fingerprint is compared with all others. The 64 bits are cut into blocks of
23, 23 and 18 bits, and the codewords of the binary Golay code in each block
serve as anchors: that code is perfect, so every block lies within 3 bits of
exactly one codeword, its home. A fingerprint is sent to every anchor that is
the home of some fingerprint within the maximum distance, that is to anchors
within the covering radius plus that distance. Two linked fingerprints
therefore always meet at the home of either, and are compared only there.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import combinations, product

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newslake.operators.graph import connected_components
from newslake.session import materialize
from newslake.sources.tables import read_table

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
SEED = 42

#: The binary Golay code: word length, covering radius, generator polynomial.
GOLAY_BITS, GOLAY_RADIUS, GOLAY_POLYNOMIAL = 23, 3, 0b110001110101
#: First bit of each block of a fingerprint; the last block's top bits are zero.
BLOCKS = (0, 23, 46)
#: Hashes counted at a time, to bound memory on very long texts.
HASHES_AT_ONCE = 1 << 20
#: Groups up to this size are compared pair by pair, larger ones by shared neighbours.
PAIRWISE = 48
#: Values grouped at a time in a large group.
VALUES_AT_ONCE = 1 << 23
NONE = np.uint64(2**64 - 1)


def fingerprint(text: str | None, words: int = SHINGLE_WORDS) -> int:
    """SimHash of a text; ASCII letters count in lower case, null and blank texts give 0."""
    data = b" ".join((text or "").encode("utf-8", "replace").lower().split())
    if not data:
        return 0
    spaces = np.flatnonzero(np.frombuffer(data, np.uint8) == 32)
    starts = [0, *(spaces + 1).tolist()]
    ends = [*spaces.tolist(), len(data)][words - 1:] or [len(data)]
    total, counts = len(ends), np.zeros(64, np.int64)
    digest = xxhash.xxh64_intdigest
    for at in range(0, total, HASHES_AT_ONCE):
        hashes = np.array([digest(data[a:b], SEED) for a, b in zip(
            starts[at:at + HASHES_AT_ONCE], ends[at:at + HASHES_AT_ONCE])], "<u8")
        counts += np.unpackbits(hashes.view(np.uint8), bitorder="little").reshape(-1, 64).sum(0, dtype=np.int64)
    return int(np.packbits(2 * counts > total, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                 words: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, fingerprint) of every document, the 64 bits as a signed long."""
    ids = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([fingerprint(t.as_py(), words) for t in batch.column(1)], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found.view(np.int64))],
                                             names=["doc_id", "fingerprint"])

    return ids.mapInArrow(run, f"doc_id {ids.schema['doc_id'].dataType.simpleString()}, fingerprint long")


def _syndromes(words: np.ndarray) -> np.ndarray:
    """Remainders of 23-bit words by the generator polynomial; codewords have 0."""
    rest = words.copy()
    for bit in range(GOLAY_BITS - 1, 10, -1):
        rest ^= (rest >> np.uint64(bit) & np.uint64(1)) * np.uint64(GOLAY_POLYNOMIAL << bit - 11)
    return rest.astype(np.int64)


@lru_cache(maxsize=4)
def _patterns(excess: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """What to flip in a word to reach the codewords at covering radius plus ``excess``.

    For excess 0 it is the one codeword within the radius. Returns the patterns
    in order of syndrome, with the first place and the count for each syndrome.
    """
    weights = range(GOLAY_RADIUS + 1) if excess == 0 else [GOLAY_RADIUS + excess]
    flips = np.array([sum(1 << b for b in bits) for w in weights for bits in combinations(range(GOLAY_BITS), w)],
                     np.uint64)
    found = _syndromes(flips)
    order = np.argsort(found, kind="stable")
    counts = np.bincount(found, minlength=2048)
    return flips[order], np.cumsum(counts) - counts, counts


def anchors(prints: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Anchors each fingerprint is sent to: positions in ``prints``, and anchor numbers.

    An anchor may lie beyond the radius by a bit for each bit of distance,
    counted over all blocks. With distance 0 this is the home alone.
    """
    blocks = [prints >> np.uint64(b) & np.uint64((1 << GOLAY_BITS) - 1) for b in BLOCKS]
    syndromes = [_syndromes(b) for b in blocks]
    rows, numbers = [], []
    for spare in product(range(distance + 1), repeat=len(BLOCKS)):
        if sum(spare) > distance:
            continue
        at, number = np.arange(len(prints)), np.zeros(len(prints), np.uint64)
        for block, syndrome, excess in zip(blocks, syndromes, spare):
            flips, first, counts = _patterns(excess)
            n = counts[syndrome[at]]
            inner = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
            at, number = np.repeat(at, n), np.repeat(number, n)
            codeword = block[at] ^ flips[first[syndrome[at]] + inner]
            number = number << np.uint64(12) | codeword >> np.uint64(11)
        rows.append(at)
        numbers.append(number)
    return np.concatenate(rows), np.concatenate(numbers)


def linked_pairs(group: np.ndarray, prints: np.ndarray, distance: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions of pairs of a group that differ in at most ``distance`` bits; a group's members are contiguous."""
    at, lag = np.arange(len(prints)), 0
    while len(at):
        lag += 1
        at = at[at + lag < len(prints)]
        at = at[group[at] == group[at + lag]]
        near = at[np.bitwise_count(prints[at] ^ prints[at + lag]) <= distance]
        yield near, near + lag


def linked_labels(prints: np.ndarray, distance: int) -> np.ndarray:
    """For each of many fingerprints, the smallest one linked to it directly or through others.

    Two of them are within d bits exactly when flipping up to d // 2 bits of one
    and up to d - d // 2 of the other can give the same value. So all are grouped
    by such values, a bounded number at a time, instead of compared in pairs.
    """
    near, far = distance // 2, distance - distance // 2
    flips = np.array([sum(1 << b for b in bits) for w in range(far + 1) for bits in combinations(range(64), w)],
                     np.uint64)
    close = np.bitwise_count(flips) <= near
    parts = 1 + len(prints) * len(flips) // VALUES_AT_ONCE
    label = prints.copy()
    while True:
        before = label.copy()
        for part in range(parts):
            values = prints[:, None] ^ flips
            owner, flip = np.nonzero(values % np.uint64(parts) == part)
            order = np.argsort(value := values[owner, flip], kind="stable")
            value, owner, centre = value[order], owner[order], close[flip[order]]
            first = np.flatnonzero(np.r_[True, value[1:] != value[:-1]])
            run = np.repeat(np.arange(len(first)), np.diff(np.r_[first, len(value)]))
            # One side of every link needs the fewer flips.
            least = np.minimum.reduceat(np.where(centre, label[owner], NONE), first)[run]
            least[centre] = np.minimum.reduceat(label[owner], first)[run][centre]
            np.minimum.at(label, owner, least)
        if (label == before).all():
            return label


def fingerprint_links(prints: DataFrame, distance: int = MAX_DISTANCE) -> DataFrame:
    """Links (src, dst) that connect all distinct fingerprints within ``distance`` bits.

    A small group at an anchor gives its pairs, each pair once in all; a large
    one gives a link to the smallest member for each other member.
    """
    def send(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = batch.column(0).to_numpy().view(np.uint64)
            for at in range(0, len(own), 4096):
                part = own[at:at + 4096]
                rows, numbers = anchors(part, distance)
                home = anchors(part, 0)[1][rows] == numbers
                yield pa.RecordBatch.from_arrays(
                    [pa.array(numbers.view(np.int64)), pa.array(part[rows].view(np.int64)), pa.array(home)],
                    names=["anchor", "fingerprint", "home"])

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, ...]] = []
        for batch in batches:
            rows = batch.column(0).to_numpy(), batch.column(1).to_numpy().view(np.uint64), np.asarray(batch.column(2))
            last = np.searchsorted(rows[0], rows[0][-1])  # the last group may go on
            if last or held and held[-1][0][-1] != rows[0][0]:
                yield _links(*map(np.concatenate, zip(*held, [x[:last] for x in rows])), distance)
                held = []
            held.append(tuple(x[last:] for x in rows))
        if held:
            yield _links(*map(np.concatenate, zip(*held)), distance)

    sent = prints.select("fingerprint").distinct().mapInArrow(send, "anchor long, fingerprint long, home boolean")
    return sent.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(compare, "src long, dst long")


def _links(anchor: np.ndarray, prints: np.ndarray, home: np.ndarray, distance: int) -> pa.RecordBatch:
    """Links of whole groups, sorted by anchor. A group without a fingerprint at home has none of its own."""
    first = np.flatnonzero(np.r_[True, anchor[1:] != anchor[:-1]])
    sizes = np.diff(np.r_[first, len(anchor)])
    sizes = np.where(np.logical_or.reduceat(home, first), sizes, 0)
    src, dst = [], []
    small = np.repeat((sizes > 1) & (sizes <= PAIRWISE), np.diff(np.r_[first, len(anchor)]))
    group, own, home = anchor[small], prints[small], home[small]
    for a, b in linked_pairs(group, own, distance):
        kept = np.where(own[a] < own[b], home[a], home[b])  # a pair counts at the home of its smaller one
        src.append(own[a][kept])
        dst.append(own[b][kept])
    for place in np.flatnonzero(sizes > PAIRWISE):
        members = prints[first[place]:first[place] + sizes[place]]
        label = linked_labels(members, distance)
        src.append(members[label != members])
        dst.append(label[label != members])
    none = np.zeros(0, np.uint64)
    return pa.RecordBatch.from_arrays([pa.array(np.concatenate([none, *x]).view(np.int64)) for x in (src, dst)],
                                      names=["src", "dst"])


def near_copies(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", words: int = SHINGLE_WORDS,
                distance: int = MAX_DISTANCE) -> DataFrame:
    """(doc_id, fingerprint, component_id) for every document.

    component_id is the smallest doc_id reachable over links. Null, empty and
    blank texts have fingerprint zero and link like any other. Rows with a null
    id are kept; a group of such rows alone has a null component. Repeated rows
    stay repeated. Other columns are ignored.
    """
    prints, _folder = materialize(fingerprints(docs, doc_id, text, words), "fingerprints")
    firsts, _folder = materialize(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first")), "distinct")
    links, _folder = materialize(fingerprint_links(firsts, distance), "links")
    ends = links.select(F.col("src").alias("id")).union(links.select("dst")).distinct()
    groups = connected_components(ends, links).withColumnRenamed("id", "fingerprint")
    grouped = firsts.join(groups, "fingerprint", "left").withColumn(
        "component", F.coalesce("component", "fingerprint"))
    least = grouped.groupBy("component").agg(F.min("first").alias("component_id"))
    labels, _folder = materialize(grouped.join(least, "component").select("fingerprint", "component_id"), "labels")
    return prints.join(labels, "fingerprint").select("doc_id", "fingerprint", "component_id")


def drop_near_copies(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", words: int = SHINGLE_WORDS,
                     distance: int = MAX_DISTANCE) -> DataFrame:
    """One document of each group of near copies, the one with the smallest id, with all its columns."""
    gone = near_copies(docs, doc_id, text, words, distance).where("doc_id > component_id").select(
        F.col("doc_id").alias("__gone"))
    dropped, _folder = materialize(gone.distinct(), "dropped")
    return docs.join(dropped, docs[doc_id] == dropped["__gone"], "left_anti")


def documents_near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SimHash fingerprint of every document, and the smallest document it is linked to."""
    found = near_copies(read_table(spark, tables_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
