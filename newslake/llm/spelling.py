"""Grouping of spelling variants by asymmetric q-chunks.

Two words are near when one inserted, deleted or replaced character turns one
into the other. A rare word takes the most frequent of its near words as its
form, if that one is frequent enough, and forms are followed to the last.

No word is compared with all others. One edit leaves one half of a word as it
was. So one word gives two disjoint chunks, the other the grams of the same
lengths at all places that a chunk can have moved to, and words with an equal
chunk and gram, at most one place apart, are joined and verified. A half alone
is shared by very many words. The half with the edit is therefore cut in two in
the same way, and again, until the edit is known to lie in a piece of at most
two characters; what is joined on is all that is left and right of that piece.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from string import ascii_lowercase, ascii_uppercase

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newslake.session import materialize

LETTERS = "[A-Za-zÀ-ÿ]"
LEAST_LENGTH = 6
LEAST_COUNT = 5
#: How many times as frequent as a word its form has to be.
RATIO = 5
#: A word is cut in half, and its pieces again, so many times at most: very long words give no more keys.
CUTS = 4


def word_counts(docs: DataFrame, text: str = "text", least_length: int = LEAST_LENGTH,
                least_count: int = LEAST_COUNT) -> DataFrame:
    """(word, n) of the words of all texts, with A-Z in lower case. Null and empty texts have none."""
    runs = F.regexp_extract_all(F.col(text), F.lit(f"{LETTERS}{{{least_length},}}"), F.lit(0))
    # An inner explode would search every text once more, to leave out those without words.
    counts = docs.select(F.explode_outer(runs).alias("word")).groupBy("word").count().where("word is not null")
    return counts.groupBy(F.translate("word", ascii_uppercase, ascii_lowercase).alias("word")).agg(
        F.sum("count").alias("n")).where(F.col("n") >= least_count)


def pieces(length: int) -> list[tuple[int, int]]:
    """Places where a word of this length is cut: halves of halves, down to two characters."""
    parts = 2 ** min(CUTS, max(0, math.ceil(math.log2(length / 2))))
    cuts = [length * i // parts for i in range(parts + 1)]
    return list(zip(cuts, cuts[1:]))


def chunk_keys(word: str, shorter: int = 0) -> list[int]:
    """For each piece of a word, a key of the chunks before and after it.

    With ``shorter`` 1, the grams that are equal to those chunks if this word has
    one character more: those behind the piece lie one place further on.
    """
    length = len(word) - shorter
    return [xxhash.xxh64_intdigest(f"{length} {a} {word[:a]} {word[b + shorter:]}") - 2**63 for a, b in pieces(length)]


def _keyed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = [(key, word, n, shorter == 1) for word, n in zip(*(c.to_pylist() for c in batch.columns))
                for shorter in (0, 1) if len(word) > shorter for key in chunk_keys(word, shorter)]
        kinds = [("key", pa.int64()), ("word", pa.string()), ("n", pa.int64()), ("longer", pa.bool_())]
        yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], kind) for i, (_, kind) in enumerate(kinds)],
                                         names=[name for name, _ in kinds])


def near_pairs(words: DataFrame) -> DataFrame:
    """(a, b), each with word and n: every pair of near words once."""
    keyed, _folder = materialize(words.select("word", "n").mapInArrow(
        _keyed, "key long, word string, n long, longer boolean"), "word-chunks")
    one = keyed.where("not longer").select("key", F.struct("word", "n").alias("a"))
    other = keyed.select("key", "longer", F.struct("word", "n").alias("b"))
    return one.join(other, "key").where(
        (F.col("longer") | (F.col("a.word") < F.col("b.word")))
        & (F.levenshtein("a.word", "b.word", 1) == 1)).select("a", "b").distinct()


def _roots(forms: DataFrame, hops: int) -> DataFrame:
    """(word, root) for (word, form). Each round doubles how many forms have been followed."""
    roots = forms.select("word", F.col("form").alias("root"))
    for _ in range(math.ceil(math.log2(max(hops, 1)))):
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        roots, _folder = materialize(roots.join(further, "root", "left").select(
            "word", F.coalesce("further", "root").alias("root")), "word-roots")
    return roots


def spelling_groups(words: DataFrame, ratio: int = RATIO) -> DataFrame:
    """(word, form, root, n, n_near, form_n) for distinct words with their counts.

    ``form`` is the near word with the largest count, the first in code-point
    order of equals, if it occurs at least ``ratio`` times as often as the word;
    else null. ``root`` is where forms lead in the end, the word itself if it has
    none. Other columns are ignored.
    """
    if ratio < 2:
        raise ValueError("a form has to be more frequent than its variants")
    words, _folder = materialize(words.select("word", "n"), "words")
    pairs, _folder = materialize(near_pairs(words), "near-words")
    both = pairs.select(F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))).alias("p"))
    best = both.groupBy(F.col("p.a.word").alias("word")).agg(
        F.count(F.lit(1)).alias("n_near"),
        F.min(F.struct((-F.col("p.b.n")).alias("less"), F.col("p.b.word").alias("form"))).alias("best"))
    fits = -F.col("best.less") >= ratio * F.col("n")
    found, _folder = materialize(words.join(best, "word", "left").select(
        "word", F.when(fits, F.col("best.form")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(fits, -F.col("best.less")).alias("form_n")), "word-forms")
    forms = found.where("form is not null")
    # Counts grow by the ratio with every form.
    most, least = found.agg(F.max("n"), F.min("n")).first()
    roots = _roots(forms, math.ceil(math.log((most or 1) / max(least or 1, 1), ratio)) + 1)
    return found.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
