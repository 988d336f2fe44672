"""Removing repeated passages with a distributed merge sort of suffixes.

A byte goes when a string of ``LENGTH`` bytes that covers it also starts in a
document with a smaller id. Equal strings are found by sorting suffixes, but not
every suffix has to be sorted. Positions are chosen by the text itself: of all
``GRAM``-byte strings inside a window of ``LENGTH`` bytes, the one with the
smallest hash. Equal windows choose the same place, so equal windows always
meet among the chosen suffixes, about one in ten.

1. Each task reads its texts in runs of bounded size and sends out the hashes
   at the chosen places; the ones that occur once in all are left out from here.
2. Each run sorts its suffixes, every one with what stands before it, and sends
   them front-coded: only what differs from the suffix before. Equal suffixes
   of a run are sent once, with the smallest document that has them.
3. A loser tree merges the runs. It knows how much each suffix shares with the
   last one put out, compares only behind that, and so sees which suffixes
   belong together. For each it answers which windows occur in a smaller document.
4. Each run marks the windows in its texts and cuts the bytes they cover.

Texts are never shuffled. They are first written to the shared checkpoint
folder, and every step reads those files, each file as one part; answers to a
part go through the same folder. So parts and runs stay the same however the
input is split when it is read.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSelector, FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newslake.session import materialize
from newslake.sources.tables import read_table

LENGTH, GRAM = 50, 32
#: Places in a window where the chosen string can start.
PLACES = LENGTH - GRAM + 1
#: A suffix as it is sorted: the LENGTH bytes from its start, then the bytes before it, nearest first.
WIDTH = LENGTH + PLACES - 1
#: Bytes of text in a run, and hashed at a time.
RUN_BYTES, HASHED_AT_ONCE = 8 << 20, 1 << 17
#: Bytes that UTF-8 never has: past the ends of a text, and in place of zero bytes.
OUTSIDE, ZERO = 0xFF, 0xFE
NO_ID = 2**63 - 1

_MIX = np.uint64(0x9E3779B97F4A7C15)


def _rolling_hashes(data: np.ndarray) -> np.ndarray:
    """A 32-bit hash of each string of GRAM bytes, good enough to choose by."""
    h = data.astype(np.uint32)
    width, factor = 1, int(_MIX)
    while width < GRAM:
        h = h[:-width] * np.uint32(factor % 2**32) + h[width:]
        width, factor = 2 * width, factor * factor
    h ^= h >> np.uint32(15)
    return h * np.uint32(0x9E3779B1)


def _strings(data: np.ndarray, places: np.ndarray, size: int) -> np.ndarray:
    """The ``size`` bytes from each place, one row a place."""
    every = np.ndarray(len(data) - size + 1, f"V{size}", data, strides=(1,))
    return every[places].view(np.uint8).reshape(-1, size)


def _string_hashes(data: np.ndarray, places: np.ndarray) -> np.ndarray:
    """64-bit hashes of the strings of GRAM bytes at the given places."""
    h = np.zeros(len(places), np.uint64)
    for word in _strings(data, places, GRAM).view("<u8").T:
        h = (h ^ word) * _MIX
        h ^= h >> np.uint64(29)
    return h * _MIX


def _sliding(values: np.ndarray, size: int, pick: np.ufunc) -> np.ndarray:
    """``pick`` of each ``size`` neighbouring values."""
    width = 1
    while 2 * width <= size:
        values = pick(values[:-width], values[width:])
        width *= 2
    rest = size - width
    return pick(values[:-rest], values[rest:]) if rest else values


@dataclass
class Run:
    """Some documents in one buffer, with a margin of OUTSIDE bytes around each."""

    number: int
    ids: list
    data: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray

    def choose(self) -> tuple[np.ndarray, np.ndarray]:
        """Chosen places in the buffer and the hashes of the strings there."""
        places, margin = [np.zeros(0, np.int64)], LENGTH + PLACES
        for at in range(0, len(self.data), HASHED_AT_ONCE):
            low = max(0, at - margin)
            part = self.data[low:at + HASHED_AT_ONCE + margin]
            if len(part) < LENGTH:
                break
            h = _rolling_hashes(part)
            least = np.pad(_sliding(h, PLACES, np.minimum), PLACES - 1)
            chosen = np.flatnonzero(_sliding(least, PLACES, np.maximum) == h)
            places.append(chosen[(chosen >= at - low) & (chosen < at - low + HASHED_AT_ONCE)] + low)
        places = np.concatenate(places)
        doc = self.document(places)
        own = (doc >= 0) & (places + GRAM <= self.starts[doc] + self.sizes[doc]) & (self.sizes[doc] >= LENGTH)
        return places[own], _string_hashes(self.data, places[own])

    def document(self, places: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.starts, places, "right") - 1


def runs(batches: Iterable[pa.RecordBatch]) -> Iterator[Run]:
    """Documents (id, text) in runs; where one ends depends on the texts alone."""
    number, ids, texts, size = 0, [], [], 0
    for batch in batches:
        for doc, text in zip(*batch.columns):
            ids.append(doc.as_py())
            texts.append((text.as_py() or "").encode("utf-8", "replace"))
            size += len(texts[-1]) + 2 * LENGTH
            if size >= RUN_BYTES:
                yield _run(number, ids, texts)
                number, ids, texts, size = number + 1, [], [], 0
    if ids:
        yield _run(number, ids, texts)


def _run(number: int, ids: list, texts: list[bytes]) -> Run:
    gap = bytes([OUTSIDE]) * (2 * LENGTH)
    data = np.frombuffer(bytearray(gap + gap.join(texts) + gap), np.uint8)
    data[data == 0] = ZERO
    sizes = np.array([len(t) for t in texts])
    return Run(number, ids, data, np.cumsum(sizes + len(gap)) - sizes, sizes)


@dataclass
class Suffixes:
    """The distinct suffixes of a run in order, and which places have each."""

    places: np.ndarray
    docs: np.ndarray
    suffix: np.ndarray
    rows: np.ndarray
    hashes: np.ndarray
    first_doc: np.ndarray


def sort_suffixes(run: Run, places: np.ndarray, hashes: np.ndarray) -> Suffixes:
    before = _strings(run.data, places - PLACES + 1, PLACES - 1)[:, ::-1]
    rows = np.hstack([_strings(run.data, places, LENGTH), before])
    order = np.argsort(np.frombuffer(rows, f"S{WIDTH}") if len(rows) else places, kind="stable")
    rows, places, hashes = rows[order], places[order], hashes[order]
    new = np.r_[True, (rows[1:] != rows[:-1]).any(1)] if len(rows) else np.zeros(0, bool)
    ids = np.array([NO_ID if i is None else i for i in run.ids], np.int64)
    docs, first = ids[run.document(places)], np.flatnonzero(new)
    least = np.minimum.reduceat(docs, first) if len(first) else docs
    return Suffixes(places, docs, np.cumsum(new) - 1, rows[first], hashes[first], least)


def front_code(rows: np.ndarray) -> tuple[bytes, bytes]:
    """How much each sorted row shares with the one before, and the rest of each."""
    shared = np.zeros(len(rows), np.uint8)
    shared[1:] = (rows[1:] != rows[:-1]).argmax(1)
    return shared.tobytes(), rows[np.arange(WIDTH) >= shared[:, None]].tobytes()


def _decoded(shared: bytes, rest: bytes) -> Iterator[tuple[bytes, int]]:
    row, at = b"", 0
    for n in shared:
        end = at + WIDTH - n
        row = row[:n] + rest[at:end]
        at = end
        yield row, n


def merge_runs(coded: list[tuple[bytes, bytes]]) -> Iterator[tuple[bytes, int, int]]:
    """Merge front-coded runs with a loser tree: (row, run, how much it shares with the row before).

    Every row in the tree knows what it shares with the last row put out. Of two
    rows the one that shares more comes first; only when both share the same are
    bytes compared, from there on.
    """
    size = 1 << max(0, len(coded) - 1).bit_length()
    sources = [_decoded(*c) for c in coded]
    end = None, -1
    rows, shares = [None] * size, [-1] * size
    for r, source in enumerate(sources):
        rows[r], shares[r] = next(source, end)
    losers = [0] * size

    def play(a: int, b: int) -> tuple[int, int]:
        """Winner and loser of two runs."""
        if shares[a] != shares[b]:
            return (a, b) if shares[a] > shares[b] else (b, a)
        x, y, n = rows[a], rows[b], shares[a]
        if x is None or x == y:
            shares[b] = WIDTH if x is not None else -1
            return a, b
        while x[n] == y[n]:
            n += 1
        if x[n] < y[n]:
            shares[b] = n
            return a, b
        shares[a] = n
        return b, a

    winners = [0] * size + list(range(size))
    for node in range(size - 1, 0, -1):
        winners[node], losers[node] = play(winners[2 * node], winners[2 * node + 1])
    winner = winners[1] if size > 1 else 0
    while rows[winner] is not None:
        yield rows[winner], winner, shares[winner]
        rows[winner], shares[winner] = next(sources[winner], end)
        node = (winner + size) >> 1
        while node:
            other = losers[node]
            if shares[winner] > shares[other]:
                pass
            elif shares[winner] < shares[other]:
                winner, losers[node] = other, winner
            else:
                winner, losers[node] = play(winner, other)
            node >>= 1


def earlier_windows(group: list[tuple[bytes, int]]) -> list[int]:
    """For rows of suffixes that share their chosen string, with their smallest document: the windows that a
    smaller document has too, as bits by the place of the chosen string in the window."""
    least: dict[bytes, int] = {}
    for row, doc in group:
        least[row] = min(doc, least.get(row, doc))
    if len(least) == 1 and OUTSIDE not in group[0][0]:
        first = least[group[0][0]]
        return [(1 << PLACES) - 1 if first < doc else 0 for _, doc in group]
    bits = [0] * len(group)
    for place in range(PLACES):
        cut, end = LENGTH - place, LENGTH + place
        windows = {}
        for row, doc in least.items():
            window = row[:cut] + row[LENGTH:end]
            if doc < windows.get(window, NO_ID + 1):
                windows[window] = doc
        for i, (row, doc) in enumerate(group):
            window = row[:cut] + row[LENGTH:end]
            if windows[window] < doc and OUTSIDE not in window:
                bits[i] |= 1 << place
    return bits


def _part(folder: str, name: str) -> Iterator[pa.RecordBatch]:
    """Documents (id, text) of a stored file, always in the same order."""
    files, root = FileSystem.from_uri(folder)
    with files.open_input_file(f"{root}/{name}") as source:
        yield from pq.ParquetFile(source).iter_batches(1000)


def _answers(folder: str, part: int) -> dict[int, dict[int, bytes]]:
    """What other tasks have answered to a partition of the input: by run and bucket."""
    files, root = FileSystem.from_uri(folder)
    out: dict[int, dict[int, bytes]] = {}
    for file in files.get_file_info(FileSelector(f"{root}/part={part}", allow_not_found=True)):
        if file.is_file and file.base_name.endswith(".parquet"):
            with files.open_input_file(file.path) as source:
                for row in pq.read_table(source).to_pylist():
                    out.setdefault(row["run"], {})[row["bucket"]] = row["answer"]
    return out


def _answered(rows: DataFrame, name: str) -> str:
    """Write answers (part, run, bucket, answer) so that each partition of the input finds its own."""
    _rows, folder = materialize(rows.repartition("part"), name, partition_by="part")
    return folder


def _batch(rows: list[tuple], names: str) -> pa.RecordBatch:
    kinds = {"answer": pa.binary(), "shared": pa.binary(), "rest": pa.binary(), "docs": pa.binary()}
    columns = zip(*rows) if rows else ([] for _ in names.split())
    return pa.RecordBatch.from_arrays([pa.array(c, kinds.get(n, pa.int32())) for n, c in zip(names.split(), columns)],
                                      names=names.split())


def _by_bucket(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[int, list[dict]]]:
    """Rows of each bucket, from rows sorted by it."""
    rows: list[dict] = []
    for batch in batches:
        for row in batch.to_pylist():
            if rows and row["bucket"] != rows[0]["bucket"]:
                yield rows[0]["bucket"], rows
                rows = []
            rows.append(row)
    if rows:
        yield rows[0]["bucket"], rows


def without_repeats(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", with_text: bool = True) -> DataFrame:
    """(doc_id, n_bytes, n_removed, n_spans, kept_sha256) of every document, and the text that is left.

    Null and empty texts are empty. A null id counts as larger than all others;
    documents with equal ids do not remove each other's bytes. What is left can
    start or end inside a character, which is then dropped from ``kept_text``
    but not from the digest. Other columns are ignored. Ids are whole numbers.
    """
    stored, folder = materialize(docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text")), "parts")
    names = sorted(file.rsplit("/", 1)[1] for file in stored.inputFiles())
    spark = docs.sparkSession
    source = spark.range(0, len(names), 1, max(1, len(names)))
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))

    def parts(batches):
        return (part for batch in batches for part in batch.column(0).to_pylist())

    def send_hashes(batches):
        for part in parts(batches):
            for run in runs(_part(folder, names[part])):
                found = np.unique(run.choose()[1])
                yield _batch([(b, part, run.number, found[own].astype("<u4").tobytes())
                              for b, own in _split(found, buckets)], "bucket part run answer")

    def find_repeated(batches):
        for bucket, rows in _by_bucket(batches):
            own = [np.unique(np.frombuffer(r["answer"], "<u4")) for r in rows]
            values = np.sort(np.concatenate(own))
            often = np.r_[values[1:][values[1:] == values[:-1]], np.uint32(2**32 - 1)]
            yield _batch([(r["part"], r["run"], bucket, x[often[np.searchsorted(often[:-1], x)] == x].tobytes())
                          for r, x in zip(rows, own)], "part run bucket answer")

    def kept_suffixes(run: Run, answers: dict[int, bytes]) -> Suffixes:
        places, hashes = run.choose()
        keep = np.zeros(len(places), bool)
        # Strings that two documents of this run share need no other run.
        order = np.argsort(hashes, kind="stable")
        same = hashes[order][1:] == hashes[order][:-1]
        keep[order[1:][same]] = keep[order[:-1][same]] = True
        for bucket, own in _split(hashes, buckets):
            keep[own] |= np.isin(hashes[own].astype(np.uint32), np.frombuffer(answers.get(bucket, b""), "<u4"))
        return sort_suffixes(run, places[keep], hashes[keep])

    def send_suffixes(batches):
        for part in parts(batches):
            answers = _answers(repeated, part)
            for run in runs(_part(folder, names[part])):
                suffixes = kept_suffixes(run, answers.get(run.number, {}))
                yield _batch([(b, part, run.number, *front_code(suffixes.rows[own]), suffixes.first_doc[own].tobytes())
                              for b, own in _split(suffixes.hashes, buckets)], "bucket part run shared rest docs")

    def merge(batches):
        for bucket, rows in _by_bucket(batches):
            docs = [np.frombuffer(r["docs"], np.int64).tolist() for r in rows]
            bits = [[] for _ in rows]
            seen, group, owners = [0] * len(rows), [], []
            for row, run, shared in merge_runs([(r["shared"], r["rest"]) for r in rows]):
                if shared < GRAM and group:
                    for owner, answer in zip(owners, earlier_windows(group)):
                        bits[owner].append(answer)
                    group, owners = [], []
                group.append((row, docs[run][seen[run]]))
                owners.append(run)
                seen[run] += 1
            for owner, answer in zip(owners, earlier_windows(group) if group else ()):
                bits[owner].append(answer)
            yield _batch([(r["part"], r["run"], bucket, np.array(b, "<u4").tobytes()) for r, b in zip(rows, bits)],
                         "part run bucket answer")

    def cut(batches):
        for part in parts(batches):
            strings, windows = _answers(repeated, part), _answers(earlier, part)
            for run in runs(_part(folder, names[part])):
                suffixes = kept_suffixes(run, strings.get(run.number, {}))
                answers, bits = windows.get(run.number, {}), np.zeros(len(suffixes.rows), np.uint32)
                for bucket, own in _split(suffixes.hashes, buckets):
                    bits[own] = np.frombuffer(answers[bucket], "<u4")
                yield _cut_run(run, suffixes, bits, with_text)

    asked = source.mapInArrow(send_hashes, "bucket int, part int, run int, answer binary")
    repeated = _answered(_dealt(asked, buckets).mapInArrow(
        find_repeated, "part int, run int, bucket int, answer binary"), "repeated-strings")
    sorted_runs = source.mapInArrow(send_suffixes, "bucket int, part int, run int, shared binary, rest binary, docs binary")
    earlier = _answered(_dealt(sorted_runs, buckets).mapInArrow(
        merge, "part int, run int, bucket int, answer binary"), "earlier-windows")
    return source.mapInArrow(cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string"
                             + ", kept_text string" * with_text)


def _split(hashes: np.ndarray, buckets: int) -> Iterator[tuple[int, np.ndarray]]:
    """Positions by bucket, in order. Within a bucket the low half of a hash stands for it."""
    bucket = (hashes * _MIX >> np.uint64(33)) % np.uint64(buckets)
    order = np.argsort(bucket, kind="stable")
    first = np.flatnonzero(np.r_[True, bucket[order][1:] != bucket[order][:-1]]) if len(order) else []
    for own in np.split(order, first[1:]) if len(order) else ():
        yield int(bucket[own[0]]), own


def _dealt(rows: DataFrame, buckets: int) -> DataFrame:
    return rows.repartition(buckets, "bucket").sortWithinPartitions("bucket", "part", "run")


def _cut_run(run: Run, suffixes: Suffixes, bits: np.ndarray, with_text: bool) -> pa.RecordBatch:
    """Cut what the windows cover out of a run's texts."""
    starts = np.zeros(len(run.data) + 1, np.int32)
    doc = run.document(suffixes.places)
    low, high = run.starts[doc], run.starts[doc] + run.sizes[doc] - LENGTH
    # The smallest document with a suffix has the answer; the others repeat that document.
    later = suffixes.docs > suffixes.first_doc[suffixes.suffix]
    answer = np.where(later, np.uint32((1 << PLACES) - 1), bits[suffixes.suffix])
    for place in range(PLACES):
        window = suffixes.places - place
        hit = (answer >> np.uint32(place) & np.uint32(1) > 0) & (window >= low) & (window <= high)
        starts[window[hit] + 1] = 1
    passed = np.cumsum(starts, dtype=np.int32)
    gone = passed[1:] > np.r_[np.zeros(LENGTH - 1, np.int32), passed[:-LENGTH]]
    columns = [[] for _ in range(6)]
    for doc_id, start, size in zip(run.ids, run.starts.tolist(), run.sizes.tolist()):
        removed, data = gone[start:start + size], run.data[start:start + size]
        n = int(removed.sum())
        left = (data[~removed] if n else data).tobytes().replace(bytes([ZERO]), b"\0")
        spans = int(removed[:1].sum() + (removed[1:] & ~removed[:-1]).sum()) if n else 0
        for column, value in zip(columns, (doc_id, size, n, spans, hashlib.sha256(left).hexdigest(),
                                           left.decode("utf-8", "ignore") if with_text else None)):
            column.append(value)
    kinds = [pa.int64()] * 4 + [pa.string()] * (1 + with_text)
    names = ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept_text"]
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=names[:len(kinds)])


def documents_repeated_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document repeats a passage of an earlier one, and a digest of the rest."""
    return without_repeats(read_table(spark, tables_dir, "documents"), with_text=False)
