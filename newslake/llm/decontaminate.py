"""Benchmark decontamination with a generalised suffix automaton.

The words of all benchmark items go into one suffix automaton. Each document's
words stream through it once; at every word the automaton knows the longest run
of words, ending there, that also occurs in an item. A run of ``window`` words
or more is contamination, and so is a whole item that has fewer words.

Words are runs of ASCII digits, ASCII letters in lower case, and any characters
beyond ASCII. Items are gathered in blocks of ``BLOCK_WORDS`` words at most, so
the automaton that is broadcast has a bounded size; every document is scanned
against every block.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from newslake.llm.batches import map_rows
from newslake.session import materialize
from newslake.sources.tables import read_table

WINDOW = 10
#: Words of benchmark items in one automaton (about 1 kB of memory each).
BLOCK_WORDS = 200_000
#: A document is dropped whole when more than this share of its words is contaminated.
MAX_COVERAGE = 0.5

#: Bytes of UTF-8: A-Z to lower case, other ASCII that is no digit or letter to a space.
_WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or b >= 97 and b != 127 and not 123 <= b <= 126
                    else 32 for b in range(256))


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "replace").translate(_WORD_BYTES).split()


class ItemAutomaton:
    """Generalised suffix automaton over the words of the items."""

    def __init__(self, items: list[tuple[str, str | None]], window: int = WINDOW):
        self.window = window
        self.next: list[dict[bytes, int]] = [{}]
        self.link = [-1]
        self.longest = [0]
        #: Items by the state that holds one of their windows, with the window's length.
        self.ends: dict[int, dict[int, set[str]]] = {}
        split = [(item, words_of(text)) for item, text in items]
        for _, words in split:
            last = 0
            for word in words:
                last = self._extend(last, word)
        for item, words in split:
            size, state = min(window, len(words)), 0
            length = 0
            for at, word in enumerate(words):
                state, length = self.step(state, length, word)
                if at + 1 >= size:
                    self.ends.setdefault(self._holder(state, size), {}).setdefault(size, set()).add(item)
        # Whether a window can end at a state or at a shorter suffix of it.
        self.ending = [state in self.ends for state in range(len(self.link))]
        for state in sorted(range(1, len(self.link)), key=self.longest.__getitem__):
            self.ending[state] |= self.ending[self.link[state]]

    def _clone(self, state: int, longest: int) -> int:
        self.next.append(dict(self.next[state]))
        self.link.append(self.link[state])
        self.longest.append(longest)
        self.link[state] = len(self.link) - 1
        return self.link[state]

    def _redirect(self, state: int, word: bytes, old: int, new: int) -> None:
        while state >= 0 and self.next[state].get(word) == old:
            self.next[state][word] = new
            state = self.link[state]

    def _extend(self, last: int, word: bytes) -> int:
        known = self.next[last].get(word)
        if known is not None:
            if self.longest[known] == self.longest[last] + 1:
                return known
            copy = self._clone(known, self.longest[last] + 1)
            self._redirect(last, word, known, copy)
            return copy
        self.next.append({})
        self.link.append(0)
        self.longest.append(self.longest[last] + 1)
        made, state = len(self.link) - 1, last
        while state >= 0 and word not in self.next[state]:
            self.next[state][word] = made
            state = self.link[state]
        if state >= 0:
            known = self.next[state][word]
            if self.longest[known] == self.longest[state] + 1:
                self.link[made] = known
            else:
                self.link[made] = copy = self._clone(known, self.longest[state] + 1)
                self._redirect(state, word, known, copy)
        return made

    def _holder(self, state: int, size: int) -> int:
        """The state of the last ``size`` words of what ``state`` stands for."""
        while self.longest[self.link[state]] >= size:
            state = self.link[state]
        return state

    def step(self, state: int, length: int, word: bytes) -> tuple[int, int]:
        """The longest item text that ends with ``word``, and its state."""
        while state > 0 and word not in self.next[state]:
            state = self.link[state]
            length = self.longest[state]
        after = self.next[state].get(word)
        return (0, 0) if after is None else (after, length + 1)

    def scan(self, words: list[bytes]) -> tuple[list[list[int]], set[str]]:
        """Contaminated spans of word positions (end exclusive) and the items they come from."""
        spans: list[list[int]] = []
        items: set[str] = set()
        step, ending, ends, link = self.next, self.ending, self.ends, self.link
        longest, state, length = self.longest, 0, 0
        for at, word in enumerate(words, 1):
            after = step[state].get(word)
            while after is None and state:
                state = link[state]
                length = longest[state]
                after = step[state].get(word)
            if after is None:
                length = 0
                continue
            state = after
            length += 1
            if ending[state]:
                hit, holder = 0, state
                while holder > 0:
                    for size, found in ends.get(holder, {}).items():
                        if size <= length:
                            hit = max(hit, size)
                            items |= found
                    holder = link[holder]
                if hit:
                    start = at - hit
                    while spans and spans[-1][1] >= start:
                        start = min(start, spans.pop()[0])
                    spans.append([start, at])
        return spans, items


def item_blocks(benchmark: DataFrame, item_id: str, text: str, block_words: int) -> Iterator[list[tuple[str, str]]]:
    """Items in blocks of ``block_words`` words at most, or of one longer item."""
    block, size = [], 0
    for item, content in benchmark.select(F.col(item_id).cast("string"), text).where(
            F.col(item_id).isNotNull() & F.col(text).isNotNull()).toLocalIterator():
        n = len(words_of(content))
        if block and size + n > block_words:
            yield block
            block, size = [], 0
        block.append((item, content))
        size += n
    yield block


def merge_spans(spans: list) -> list[list[int]]:
    """Sorted spans without overlaps; spans that touch become one."""
    out: list[list[int]] = []
    for start, end in sorted(map(tuple, spans)):
        if out and start <= out[-1][1]:
            out[-1][1] = max(end, out[-1][1])
        else:
            out.append([start, end])
    return out


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, text: str = "text", item_id: str = "item_id",
                   item_text: str = "text", window: int = WINDOW, block_words: int = BLOCK_WORDS,
                   with_text: bool = True, cut: bool = False) -> DataFrame:
    """Add n_words, hit_spans (word positions, end exclusive) and hit_items to every document.

    Null and empty texts have no words and no hits. Items without an id or
    text are ignored; repeated items count once. Columns of the documents with
    one of the added names are replaced. ``with_text`` says whether the text
    comes back too, ``cut`` whether the spans are cut out of it.
    """
    out = docs.drop("n_words", "hit_spans", "hit_items")
    carried, at = out.schema.fields, out.columns.index(text)
    added = StructType.fromDDL("n_words long, hit_spans array<array<int>>, hit_items array<string>").fields
    blocks = [docs.sparkSession.sparkContext.broadcast((block, window))
              for block in item_blocks(benchmark, item_id, item_text, block_words)]
    for number, shared in enumerate(blocks, 1):
        whole = with_text or number < len(blocks)

        def make(shared=shared, whole=whole, cut=cut and number == len(blocks), width=len(carried)):
            automaton = ItemAutomaton(*shared.value)

            def row(*values):
                words = words_of(values[at])
                spans, items = automaton.scan(words)
                if len(values) > width:
                    spans, items = merge_spans(spans + values[width + 1]), items | set(values[width + 2])
                if cut and spans:
                    values = *values[:at], cut_words(values[at], spans), *values[at + 1:]
                kept = values[:width] if whole else values[:at] + values[at + 1:width]
                return *kept, len(words), spans, sorted(items)
            return row

        if number > 1:  # one automaton in memory at a time
            out, _folder = materialize(out, "hits")
        fields = carried if whole else carried[:at] + carried[at + 1:]
        out = map_rows(out, StructType(fields + added), make)
    return out


def cut_words(text: str, spans: list) -> str:
    """The text without the given spans of words and what stands between the words of a span."""
    raw = text.encode("utf-8", "replace")
    places = [m.span() for m in re.finditer(rb"[^ ]+", raw.translate(_WORD_BYTES))]
    kept, at = [], 0
    for start, end in spans:
        kept.append(raw[at:places[start][0]])
        at = places[end - 1][1]
    return b"".join([*kept, raw[at:]]).decode("utf-8")


def remove_benchmark_text(docs: DataFrame, benchmark: DataFrame, text: str = "text", window: int = WINDOW,
                          max_coverage: float = MAX_COVERAGE) -> DataFrame:
    """Documents without the passages they share with benchmark items.

    Spans of ``window`` words or more (and whole shorter items) are cut out; a
    document is dropped when they cover more than ``max_coverage`` of its words.
    Other documents keep their text as it is. A column n_chars, if there is
    one, follows the new text.
    """
    found = benchmark_hits(docs, benchmark, text, window=window, cut=True)
    covered = F.aggregate("hit_spans", F.lit(0), lambda total, span: total + span[1] - span[0])
    kept = found.where(covered <= F.col("n_words") * max_coverage)
    if "n_chars" in docs.columns:
        size = F.length(text).cast(docs.schema["n_chars"].dataType)
        kept = kept.withColumn("n_chars", F.when(F.size("hit_spans") > 0, size).otherwise(F.col("n_chars")))
    return kept.select(*docs.columns)


def documents_benchmark_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document lie in passages of benchmark items, and which items."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    found = benchmark_hits(docs, read_table(spark, tables_dir, "benchmark"), with_text=False)
    hit = F.aggregate("hit_spans", F.lit(0).cast("long"), lambda total, span: total + span[1] - span[0])
    return found.select("doc_id", "n_words", hit.alias("n_hit"), F.size("hit_items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("hit_items", ","), 256).alias("items_sha256"),
                        (F.size("hit_spans") > 0).alias("contaminated"))
