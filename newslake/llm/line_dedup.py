"""Fuzzy line deduplication by MinHash.

Lines are near copies when the sets of their character shingles have a Jaccard
similarity of ``SIMILARITY`` or more. Every line gets a MinHash signature, cut
into bands; lines that agree on a whole band meet in a bucket (two lines of
similarity 0.8 meet with a probability of 0.996). In a bucket the similarity is
computed exactly, from the lines themselves, and similar lines are linked. Of
the lines connected by links one stays, the first by document and place.

Case and white space do not count. Blank lines are never dropped. A line is only
sent to buckets that it shares, and buckets with the same lines are looked at
once. Short sketches go there first; texts follow only for lines that another of the
bucket can be similar to, by their sketches. In a bucket a line is compared with each group of connected lines until one
is similar, so groups come out as if all pairs had been compared.

Crowded buckets are dealt to several tasks in parts, and two of their lines go to
all parts to connect them. Similar lines that are still in different groups then
share one of their rarest shingles (prefix filter), by which a join finds them.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from newslake.operators.graph import connected_components
from newslake.session import discard, materialize
from newslake.sources.tables import read_table

SHINGLE = 8
SIMILARITY = 0.8
BANDS, ROWS = 8, 3
#: Lines of a bucket that one task compares with each other.
CROWD = 256
#: Cells that count how often keys occur: per key, at most, and in one bitmap.
CELLS_PER_KEY, MOST_CELLS, BLOCK = 4, 1 << 31, 32768
#: The same where each row let through by mistake has a text: per key, and at least.
CELLS_PER_TEXT, LEAST_FOR_TEXTS = 16, 1 << 24
#: Numbers that a task sorts into cells at a time.
NUMBERS_AT_ONCE = 1 << 22
#: Bits of a line's parities, a power of two, and how many lines get theirs at a time, see ``_parities``.
PARITIES, SETS_AT_ONCE = 512, 64
#: Counters for how often shingles occur, a power of two.
SLOTS = 1 << 16
#: Characters hashed at a time, so that the arrays stay in the processor's cache.
CHARACTERS_AT_ONCE = 1 << 16

_MIX = np.uint64(0x9E3779B97F4A7C15)
_ODD = (np.random.default_rng(7).integers(0, 2**31, BANDS * ROWS, dtype=np.uint32) << np.uint32(1)) | np.uint32(1)


def normal_line(line: str) -> str:
    return " ".join(line.lower().split())


def shingle_hashes(text: str) -> np.ndarray:
    """A 64-bit hash for each run of ``SHINGLE`` characters; a shorter text is padded with zeros."""
    h = np.frombuffer(text.ljust(SHINGLE, "\0").encode("utf-32-le", "replace"), np.uint32).astype(np.uint64)
    width, factor = 1, int(_MIX)
    while width < SHINGLE:
        h = h[:-width] * np.uint64(factor) + h[width:]
        width, factor = 2 * width, factor * factor % 2**64
    h ^= h >> np.uint64(29)
    return h * _MIX


def _hashed(lines: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(hashes, starts, ends) of the lines' shingles, for a number of lines at a time."""
    gap, at = "\0" * (SHINGLE - 1), 0
    while at < len(lines):
        parts, size = [], 0
        while at < len(lines) and (not parts or size < CHARACTERS_AT_ONCE):
            parts.append(lines[at].ljust(SHINGLE, "\0"))
            size += len(parts[-1])
            at += 1
        # Shingles that run over into the next line are between an end and a start.
        starts = np.cumsum([0] + [len(p) + SHINGLE - 1 for p in parts])[:-1]
        yield shingle_hashes(gap.join(parts)), starts, starts + np.array([len(p) for p in parts]) - SHINGLE + 1


def signatures(lines: list[str]) -> np.ndarray:
    """One key a band for each line: equal keys mean equal minima."""
    out, first = np.empty((len(lines), BANDS), np.uint64), 0
    for hashes, starts, ends in _hashed(lines):
        h = (hashes >> np.uint64(32)).astype(np.uint32)
        edges = np.stack([starts, np.minimum(ends, len(h) - 1)], 1).ravel()
        keys = np.zeros((len(starts), BANDS), np.uint64)
        for k, odd in enumerate(_ODD):
            mixed = h * odd
            least = np.minimum.reduceat(mixed, edges)[::2]
            if ends[-1] == len(h):  # the last line ends with the data
                least[-1] = mixed[starts[-1]:].min()
            keys[:, k // ROWS] = (keys[:, k // ROWS] + least + np.uint64(k)) * _MIX
            keys[:, k // ROWS] ^= keys[:, k // ROWS] >> np.uint64(31)
        out[first:first + len(keys)] = keys
        first += len(keys)
    return out


def _lines(docs: DataFrame) -> DataFrame:
    """(row, line_no, line, keys) of every line that is not blank; line identifies its normal form."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, places, lines = [], [], []
            for row, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                for place, line in enumerate((text.as_py() or "").split("\n")):
                    if line := normal_line(line):
                        rows.append(row)
                        places.append(place)
                        lines.append(line)
            ids = [xxhash.xxh64_intdigest(x.encode("utf-8", "replace")) for x in lines]
            keys = signatures(lines).view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [pa.array(rows, pa.int64()), pa.array(places, pa.int32()), pa.array(np.array(ids, np.uint64).view(np.int64)),
                 pa.ListArray.from_arrays(pa.array(np.arange(len(lines) + 1) * BANDS, pa.int32()), pa.array(keys.ravel()))],
                names=["row", "line_no", "line", "keys"])
    return docs.mapInArrow(run, "row long, line_no int, line long, keys array<long>")


def shingle_sets(lines: list[str]) -> Iterator[np.ndarray]:
    """The distinct shingle hashes of each line, sorted."""
    for hashes, starts, ends in _hashed(lines):
        for start, end in zip(starts.tolist(), ends.tolist()):
            h = np.sort(hashes[start:end])
            new = np.ones(len(h), bool)
            np.not_equal(h[1:], h[:-1], out=new[1:])
            yield h[new]


def _similar(a: np.ndarray, b: np.ndarray) -> bool:
    """Whether two sorted sets of shingles have the least similarity."""
    if min(len(a), len(b)) < SIMILARITY * max(len(a), len(b)):
        return False
    joined = np.concatenate([a, b])
    joined.sort(kind="stable")
    both = np.count_nonzero(joined[1:] == joined[:-1])
    return both >= SIMILARITY * (len(a) + len(b) - both)


def _bucket_links(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links that connect all similar lines of (bucket, line, text) rows sorted by bucket."""
    bucket, groups = None, []
    for batch in batches:
        src, dst = [], []
        keys, lines, texts = (c.to_pylist() for c in batch.columns)
        for key, line, own in zip(keys, lines, shingle_sets([normal_line(text) for text in texts])):
            if key != bucket:
                bucket, groups = key, []
            joined, apart = [(line, own)], []
            for group in groups:
                similar = next((other for other, shingles in group if _similar(own, shingles)), None)
                if similar is None:
                    apart.append(group)
                else:
                    src.append(line)
                    dst.append(similar)
                    group.extend(joined)
                    joined = group
            groups = [*apart, joined]
        yield pa.RecordBatch.from_arrays([pa.array(src, pa.int64()), pa.array(dst, pa.int64())], names=["src", "dst"])


def _parities(sets: list[np.ndarray]) -> np.ndarray:
    """For each set of shingles, whether an odd number of them falls into each of ``PARITIES`` cells, as bits.

    Two sets differ in as many shingles as their parities do in bits, or in more.
    """
    out = [np.empty((0, PARITIES // 64), np.int64)]
    for at in range(0, len(sets), SETS_AT_ONCE):
        some = sets[at:at + SETS_AT_ONCE]
        cells = (np.concatenate(some) & np.uint64(PARITIES - 1)).astype(np.int64)
        cells += np.repeat(np.arange(len(some)) * PARITIES, [len(own) for own in some])
        odd = np.bincount(cells, minlength=len(some) * PARITIES) % 2
        out.append(np.packbits(odd.astype(np.uint8), bitorder="little").view(np.int64).reshape(len(some), -1))
    return np.concatenate(out)


def _sketches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(row, line_no, sketch) of (row, line_no, text) rows: the parities of a line's shingles, then their number."""
    for batch in batches:
        parities, sizes, held = [], [], []
        for own in shingle_sets([normal_line(text or "") for text in batch.column(2).to_pylist()]):
            sizes.append(len(own))
            held.append(own)
            if len(held) == SETS_AT_ONCE:
                parities.append(_parities(held))
                held = []
        parities.append(_parities(held))
        sketches = np.column_stack([np.concatenate(parities), np.array(sizes, np.int64)])
        yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array([own.tobytes() for own in sketches], pa.binary())],
                                         names=["row", "line_no", "sketch"])


def _whole_buckets(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The rows, sorted by their first column, cut only where its value changes."""
    held = []
    for batch in batches:
        if batch.num_rows:
            buckets = batch.column(0).to_numpy()
            if last := int(np.searchsorted(buckets, buckets[-1])):
                yield pa.Table.from_batches([*held, batch.slice(0, last)])
                held = []
            held.append(batch.slice(last))
    if held:
        yield pa.Table.from_batches(held)


def _near_members(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(bucket, line, row, line_no) of the lines that another one of their bucket can be similar to.

    Takes these columns and ``sketch``, sorted by bucket. Buckets are named anew
    by the lines left in them, so that those with the same lines have one name.
    """
    for table in _whole_buckets(batches):
        buckets, lines = table.column("bucket").to_numpy(), table.column("line").to_numpy()
        sketches = np.frombuffer(b"".join(table.column("sketch").to_pylist()), np.int64).reshape(len(lines), -1)
        parities, sizes = sketches[:, :-1].view(np.uint64), sketches[:, -1]
        near, at, step = np.zeros(len(lines), bool), np.arange(len(lines)), 1
        while len(at := at[:np.searchsorted(at, len(lines) - step)]) and len(at := at[buckets[at] == buckets[at + step]]):
            a, b = sizes[at], sizes[at + step]
            differing = np.bitwise_count(parities[at] ^ parities[at + step]).sum(1, dtype=np.int64)
            can = at[(np.minimum(a, b) >= SIMILARITY * np.maximum(a, b))
                     & (differing <= (1 - SIMILARITY) / (1 + SIMILARITY) * (a + b) + 1e-6)]
            near[can] = near[can + step] = True
            step += 1
        _, bucket = np.unique(buckets[near], return_inverse=True)
        mixed = lines[near].view(np.uint64) * _MIX
        mixed = (mixed ^ (mixed >> np.uint64(29))) * _MIX
        names = np.zeros(len(mixed), np.uint64)
        np.add.at(names, bucket, mixed)
        left = table.select(["line", "row", "line_no"]).filter(pa.array(near))
        yield from left.add_column(0, "bucket", pa.array(names[bucket].view(np.int64))).to_batches()


def _shingle_sets(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(line, text, keys, parities, shingles) of (line, text) rows."""
    for batch in batches:
        lines = [normal_line(text) for text in batch.column(1).to_pylist()]
        sets, kind = list(shingle_sets(lines)), pa.list_(pa.int64())
        yield pa.RecordBatch.from_arrays(
            [*batch.columns, pa.array(list(signatures(lines).view(np.int64)), kind), pa.array(list(_parities(sets)), kind),
             pa.array([own.view(np.int64) for own in sets], kind)], names=["line", "text", "keys", "parities", "shingles"])


def _similar_texts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(src, dst) of the (src, dst, text, text) rows whose texts are similar."""
    for batch in batches:
        a, b = (shingle_sets([normal_line(text) for text in batch.column(k).to_pylist()]) for k in (2, 3))
        alike = pa.array([_similar(x, y) for x, y in zip(a, b)], pa.bool_())
        yield pa.RecordBatch.from_arrays([batch.column(0).filter(alike), batch.column(1).filter(alike)], names=["src", "dst"])


def _cells(rows: int, texts: bool = False) -> int:
    each, fewest = (CELLS_PER_TEXT, LEAST_FOR_TEXTS) if texts else (CELLS_PER_KEY, BLOCK)
    return min(MOST_CELLS, max(fewest, 1 << (rows * each - 1).bit_length()))


def _packed(cells: np.ndarray) -> pa.RecordBatch:
    """(block, places): where in each block cells are, two bytes for each."""
    cells.sort()
    blocks, starts = np.unique(cells // BLOCK, return_index=True)
    places = (cells % BLOCK).astype(np.uint16)
    ends = np.append(starts, len(cells)).astype(np.int32) * places.itemsize
    return pa.RecordBatch.from_arrays(
        [pa.array(blocks.astype(np.int64)),
         pa.Array.from_buffers(pa.binary(), len(blocks), [None, pa.py_buffer(ends), pa.py_buffer(places)])],
        names=["block", "places"])


def _marks(numbers: DataFrame, cells: int, least: int) -> DataFrame:
    """(block, bits) that mark the cells into which ``least`` or more numbers fall.

    ``numbers`` has one column, of whole numbers or lists of them.
    """
    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            column = batch.column(0)
            values = column.flatten() if pa.types.is_list(column.type) else column
            held.append((values.to_numpy() & (cells - 1)).astype(np.uint32))
            size += len(values)
            if size >= NUMBERS_AT_ONCE:
                yield _packed(np.concatenate(held))
                held, size = [], 0
        if size:
            yield _packed(np.concatenate(held))

    def merge(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def marked() -> pa.RecordBatch:
            bits = np.packbits(counts >= least, bitorder="little").view(np.int64)
            return pa.RecordBatch.from_arrays([pa.array([block], pa.int64()), pa.array([bits], pa.list_(pa.int64()))],
                                              names=["block", "bits"])
        block, counts = None, np.zeros(BLOCK, np.int64)
        for batch in batches:
            for own, places in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if own != block:
                    if block is not None:
                        yield marked()
                    block, counts = own, np.zeros(BLOCK, np.int64)
                np.add.at(counts, np.frombuffer(places, np.uint16), 1)
        if block is not None:
            yield marked()

    return numbers.mapInArrow(pack, "block long, places binary").repartition("block").sortWithinPartitions("block").mapInArrow(
        merge, "block long, bits array<long>")


def _marked(rows: DataFrame, number: Column, marks: DataFrame, cells: int) -> DataFrame:
    """The rows whose number falls into a marked cell. All others are left out before anything is shuffled."""
    cell = number.bitwiseAND(F.lit(cells - 1).cast("long"))
    word = F.get("bits", F.shiftright(cell % BLOCK, 6).cast("int"))
    return rows.join(F.broadcast(marks), F.shiftright(cell, BLOCK.bit_length() - 1) == F.col("block")).where(
        F.getbit(word, (cell % 64).cast("int")) == 1).drop("block", "bits")


def _among(rows: DataFrame, number: Column, numbers: DataFrame, count: int, least: int = 1,
           texts: bool = False) -> DataFrame:
    """The rows whose number is ``least`` or more times among ``count`` numbers, and a few others."""
    cells = _cells(count, texts)
    return _marked(rows, number, _marks(numbers, cells, least), cells)


def _places(wanted: DataFrame, lines: DataFrame) -> DataFrame:
    """(line, row, line_no): one of its places for each line wanted."""
    own, _folder = materialize(wanted.select("line").distinct(), "wanted-lines")
    held = _among(lines.select("line", "row", "line_no"), F.col("line"), own, own.count())
    places, _folder = materialize(held.join(own, "line").groupBy("line").agg(F.min(F.struct("row", "line_no")).alias("at")).select(
        "line", "at.row", "at.line_no"), "places")
    return places


def _shown(docs: DataFrame, places: DataFrame) -> DataFrame:
    """(row, line_no, text) of the lines at these places, and of a few others."""
    place = F.xxhash64("row", "line_no")
    # An inner explode would split every text once more, to leave out empty lists.
    shown = docs.select("row", F.posexplode_outer(F.split("text", "\n")).alias("line_no", "text"))
    return _among(shown, place, places.select(place), places.count(), texts=True)


def _texts(wanted: DataFrame, lines: DataFrame, docs: DataFrame) -> DataFrame:
    """The rows wanted, each with the text of its line, as one of the line's places shows it."""
    places = _places(wanted, lines)
    return wanted.join(places, "line").join(_shown(docs, places), ["row", "line_no"]).select(*wanted.columns, "text")


def _near_texts(members: DataFrame, lines: DataFrame, docs: DataFrame) -> DataFrame:
    """(bucket, line, text) for the (bucket, line) rows whose line can be similar to another of the bucket.

    A text is several times as large as a sketch, and most lines that share a
    band are not similar.
    """
    places = _places(members, lines)
    sketches = _shown(docs, places).mapInArrow(_sketches, "row long, line_no int, sketch binary")
    sketched = members.join(places.join(sketches, ["row", "line_no"]), "line").select("bucket", "line", "row", "line_no", "sketch")
    near, _folder = materialize(sketched.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(
        _near_members, "bucket long, line long, row long, line_no int").distinct(), "near-members")
    return near.join(_shown(docs, near), ["row", "line_no"]).select("bucket", "line", "text")


def _shared_bands(lines: DataFrame) -> DataFrame:
    """(line, band, key) for the keys that another line can have. Most lines share no band."""
    place = F.xxhash64("row", "line_no")
    first, _folder = materialize(lines.groupBy("line").agg(F.min(F.struct("row", "line_no")).alias("at")).select(
        F.xxhash64("at.row", "at.line_no").alias("place")), "first-places")
    count = first.count()
    # Copies of a line would make all its keys look shared.
    once = _among(lines, place, first, count)
    bands, folder = materialize(_among(once.select("line", F.posexplode("keys").alias("band", "key")), F.col("key"),
                                       once.select("keys"), count * BANDS, 2), "bands")
    # Other cells tell apart most keys that only shared a cell.
    other = F.xxhash64("band", "key")
    shared, _folder = materialize(_among(bands, other, bands.select(other), bands.count(), 2)
                                  .repartition("band", "key").distinct(), "shared-bands")
    discard(lines.sparkSession, folder)
    return shared


def line_groups(lines: DataFrame, docs: DataFrame) -> DataFrame:
    """(line, component) of lines that similar ones connect, for lines as ``_lines`` gives them."""
    bands = _shared_bands(lines)
    own = F.xxhash64("line")
    buckets, _folder = materialize(
        bands.groupBy("band", "key").agg(F.count(F.lit(1)).alias("n"), F.min("line").alias("low"), F.max("line").alias("high"),
                                         F.bit_xor(own).alias("all")).where("n > 1")
        .groupBy("n", "low", "high", "all").agg(F.min(F.struct("band", "key")).alias("bucket"))
        .select("bucket.band", "bucket.key", "n", "low", "high", F.ceil(F.col("n") / CROWD).alias("parts")), "buckets")
    pairs = buckets.where("n = 2").select("band", "key", "parts", F.lit(0).cast("long").alias("part"),
                                          F.explode(F.array("low", "high")).alias("line"))
    part = F.when(F.col("line").isin(F.col("low"), F.col("high")), F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).otherwise(
        F.array(F.pmod(F.xxhash64("line", F.lit("part")), "parts")))
    more = bands.join(buckets.where("n > 2"), ["band", "key"]).select("band", "key", "parts", F.explode(part).alias("part"), "line")
    members, _folder = materialize(pairs.unionByName(more), "members")
    full = _near_texts(members.select(F.xxhash64("band", "key", "part").alias("bucket"), "line"), lines, docs)
    links, _folder = materialize(full.repartition("bucket").sortWithinPartitions("bucket", F.xxhash64("line", "bucket")).mapInArrow(
        _bucket_links, "src long, dst long"), "line-links")
    crowded = members.where("parts > 1").select("band", "key", "line").distinct()
    ends = links.select(F.col("src").alias("id")).union(links.select("dst")).union(crowded.select("line"))
    groups, _folder = materialize(connected_components(ends, links).withColumnRenamed("id", "line"), "line-groups")
    if crowded.isEmpty():
        return groups
    placed = crowded.join(groups, "line")
    mixed = placed.groupBy("band", "key").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    apart, _folder = materialize(placed.join(mixed.select("band", "key"), ["band", "key"]).select("line", "component").distinct(), "apart")
    sets = _texts(apart.select("line"), lines, docs).mapInArrow(
        _shingle_sets, "line long, text string, keys array<long>, parities array<long>, shingles array<long>")
    sets, _folder = materialize(apart.join(sets, "line"), "shingles")
    between, _folder = materialize(_links_between(sets), "group-links")
    # Only groups are left to connect, not their lines.
    joined = connected_components(between.select(F.col("src").alias("id")).union(between.select("dst")), between)
    return groups.join(joined.select(F.col("id").alias("component"), F.col("component").alias("whole")), "component", "left").select(
        "line", F.coalesce("whole", "component").alias("component"))


def _links_between(lines: DataFrame) -> DataFrame:
    """(src, dst) for components with similar lines, for (line, component, text, keys, parities, shingles).

    With the shingles of all lines in one order, the first that two similar lines
    have in common stands so early in both that enough can follow. Rare ones come
    first, so that few lines share one; how rare is counted by ``SLOTS`` hashes.
    """
    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n = np.zeros(SLOTS, np.int64)
        for batch in batches:
            n += np.bincount(batch.column(0).flatten().to_numpy() & (SLOTS - 1), minlength=SLOTS)
        used = np.flatnonzero(n)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(n[used])], names=["slot", "n"])

    often = np.zeros(SLOTS, np.int64)
    for slot, n in lines.select("shingles").mapInArrow(count, "slot long, n long").groupBy("slot").agg(F.sum("n")).collect():
        often[slot] = n

    def rarest(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for line, component, shingles in zip(batch.column(0), batch.column(1), batch.column(2)):
                own = shingles.values.to_numpy()
                n = often[own & (SLOTS - 1)]
                first = np.lexsort((own, n))[:int(len(own) * (1 - SIMILARITY) + 1e-6) + 1]
                places = np.flatnonzero(n[first] > 1)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(own[first[places]]), pa.array([line.as_py()] * len(places), pa.int64()),
                     pa.array([component.as_py()] * len(places), pa.int64()), pa.array(places),
                     pa.array([len(own)] * len(places), pa.int64())], names=["shingle", "line", "component", "place", "size"])

    rare = lines.select("line", "component", "shingles").mapInArrow(
        rarest, "shingle long, line long, component long, place long, size long")
    shared = rare.groupBy("shingle").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    rare = rare.join(shared.select("shingle"), "shingle")
    a, b = rare.alias("a"), rare.alias("b")
    most = F.least(F.col("a.size") - F.col("a.place"), F.col("b.size") - F.col("b.place"))
    pairs = a.join(b, (F.col("a.shingle") == F.col("b.shingle")) & (F.col("a.component") < F.col("b.component")) & (
        most + 1e-6 >= SIMILARITY / (1 + SIMILARITY) * (F.col("a.size") + F.col("b.size")))).select(
        F.col("a.line").alias("src"), F.col("b.line").alias("dst")).distinct()
    # Only pairs with a common band, and parities near enough, have their texts looked up.
    for end, name in (("src", "x"), ("dst", "y")):
        pairs = pairs.join(lines.select(F.col("line").alias(end), F.struct("keys", "parities", F.size("shingles").alias("size")).alias(name)), end)
    differing = F.aggregate(F.zip_with("x.parities", "y.parities", lambda p, q: F.bit_count(p.bitwiseXOR(q))), F.lit(0), lambda n, more: n + more)
    pairs, _folder = materialize(pairs.where(
        F.exists(F.zip_with("x.keys", "y.keys", lambda k, m: k == m), lambda same: same)
        & (differing <= (1 - SIMILARITY) / (1 + SIMILARITY) * (F.col("x.size") + F.col("y.size")) + 1e-6)).select("src", "dst"), "near-pairs")
    # A text is a fraction of the size of its shingles.
    x, y = (lines.select(F.col("line").alias(end), F.col("component").alias(f"{end}_component"), F.col("text").alias(f"{end}_text"))
            for end in ("src", "dst"))
    return pairs.join(x, "src").join(y, "dst").select("src_component", "dst_component", "src_text", "dst_text").mapInArrow(
        _similar_texts, "src long, dst long").distinct()


def repeated_lines(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, n_lines, dropped) for every document: the numbers, from 0, of lines that an earlier line stands for.

    Earlier means a smaller doc_id, or a smaller place in the same document; a
    null id comes last. Null and empty texts have one blank line. Repeated rows
    are documents of their own. Other columns are ignored.
    """
    # Row numbers depend on how the input is split, which can differ each time it is read.
    breaks = F.octet_length(F.col(text)) - F.octet_length(F.replace(F.col(text), F.lit("\n")))
    ids, _folder = materialize(docs.select(
        F.col(doc_id).alias("doc_id"), F.col(text).alias("text"), F.monotonically_increasing_id().alias("row"),
        (F.coalesce(breaks, F.lit(0)) + 1).alias("n_lines")), "numbered", compression="zstd")
    lines, _folder = materialize(_lines(ids.select("row", "text")), "lines")
    groups, _folder = materialize(line_groups(lines, ids), "line-groups")
    owners = ids.select("doc_id", "row", "n_lines")
    # A line that is neither repeated nor in a group stays.
    numbers = lines.select("line").union(groups.select("line"))
    placed = _among(lines.select("row", "line_no", "line"), F.col("line"), numbers, numbers.count(), 2).join(groups, "line", "left").select(
        "row", "line_no", F.coalesce("component", "line").alias("component"))
    placed, _folder = materialize(placed.join(owners.select("row", "doc_id"), "row"), "placed")
    place = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "row", "line_no")
    first = placed.groupBy("component").agg(F.min(place).alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1")
    dropped = placed.join(first, "component").where(
        (F.col("row") != F.col("first.row")) | (F.col("line_no") != F.col("first.line_no")))
    by_row = dropped.groupBy("row").agg(F.array_sort(F.collect_list("line_no")).alias("dropped"))
    return owners.join(by_row, "row", "left").select(
        "doc_id", "n_lines", F.coalesce("dropped", F.array().cast("array<int>")).alias("dropped"))


def without_lines(text: Column, dropped: Column) -> Column:
    """The text without the lines of the given numbers."""
    return F.array_join(F.filter(F.split(text, "\n"), lambda line, at: ~F.array_contains(dropped, at)), "\n")


def documents_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines of every document that are near copies of an earlier line of any document."""
    return repeated_lines(read_table(spark, tables_dir, "documents")).withColumn(
        "n_dropped", F.size("dropped").cast("long"))
