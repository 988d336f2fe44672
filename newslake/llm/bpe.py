"""Byte-pair encoding by dynamic programming over prefixes.

Byte-pair encoding has a useful property: the encoding of a prefix of a word
ends with one certain token, and the encoding of the whole word is found by
following those last tokens back. So a word is encoded left to right. At each
place, an automaton over the vocabulary gives the tokens that end there; the
right one is the only token that could follow the last token of the prefix
before it without a merge across their border. No merge queue is simulated.

The vocabulary file is one of the tokenizers library, with word ends marked by
a suffix: text is normalised (NFC, lower case), split into words, and each word
is encoded on its own. Encodings of frequent words are remembered in each task.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
import unicodedata
from array import array
from collections.abc import Iterable, Iterator
from functools import cached_property

import ahocorasick
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

from newslake.sources.tables import read_table

VOCABULARY = "word_bpe_49k.json"
#: Pieces of text whose encodings a task remembers, and their greatest length.
REMEMBERED, REMEMBERED_LENGTH = 400_000, 64

#: Splits a piece without white space into words.
_WORD = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[^\W\d_²³¹¼½¾]+|[\d²³¹¼½¾]|[\W_]+")
#: Letters and digits below this character are the same in every Unicode version in use.
_SETTLED = "\u0250"
#: Control characters that str.split takes for white space, though Unicode does not.
_SEPARATORS = re.compile("[\x1c-\x1f]")
_SPACE = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]+")


def byte_characters() -> list[str]:
    """The printable character that stands for each byte in vocabulary files."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return [chr(b) if b in shown else chr(256 + hidden.index(b)) for b in range(256)]


class Vocabulary:
    """Tokens and merges of a vocabulary file, with the automaton that finds tokens."""

    def __init__(self, content: str):
        data = json.loads(content)
        model = data["model"]
        self.end = model["end_of_word_suffix"]
        self.special = {t["content"]: t["id"] for t in data["added_tokens"]}
        self.tokens = {i: t for t, i in model["vocab"].items()} | {i: t for t, i in self.special.items()}
        # Inside, a symbol is one character: a byte, or a byte at a word's end 256 higher.
        self.symbols = symbols = {c: b for b, c in enumerate(byte_characters())}
        self.ids = {self._inner(token, symbols): i for token, i in model["vocab"].items()}
        self.merges: dict[tuple[str, str], int] = {}
        self.edges: tuple[dict, dict] = {}, {}
        self.parts: dict[str, tuple[str, str, int]] = {}
        for rank, (left, right) in enumerate(model["merges"]):
            a, b = self._inner(left, symbols), self._inner(right, symbols)
            self.merges[a, b] = rank
            self.parts.setdefault(a + b, (a, b, rank))
        self.found = ahocorasick.Automaton()
        for token in self.ids:
            if self._is_stable(token):
                self.found.add_word(token, token)
        self.found.make_automaton()
        self.fits: dict[tuple[str, str], bool] = {}
        self.special_pattern = re.compile("|".join(map(re.escape, self.special))) if self.special else None

    def _inner(self, token: str, symbols: dict[str, int]) -> str:
        last = token.endswith(self.end) and token != self.end
        places = [symbols[c] for c in (token[:-len(self.end)] if last else token)]
        if last:
            places[-1] += 256
        return "".join(map(chr, places))

    def _edge(self, token: str, side: int) -> list[tuple[str, float]]:
        """Pieces that stand at a token's edge while it is built, each with the rank of the merge that ends it."""
        known = self.edges[side].get(token)
        if known is None:
            known = [(token, float("inf"))]
            if token in self.parts:
                inner = self._edge(self.parts[token][side], side)
                known += [(inner[0][0], self.parts[token][2]), *inner[1:]]
            self.edges[side][token] = known
        return known

    def _border_holds(self, left: str, right: str, before: float = float("inf")) -> bool:
        """No merge across the border of two tokens comes before the merges that build them.

        Of equal merges the leftmost comes first: on the left side the inner one,
        on the right side the one across.
        """
        lefts, merges = self._edge(left, 1), self.merges
        for b, until_b in self._edge(right, 0):
            for a, until_a in lefts:
                rank = merges.get((a, b))
                if rank is not None and rank < min(until_a, before) and rank <= until_b:
                    return False
        return True

    def _is_stable(self, token: str) -> bool:
        """Whether encoding the token's own text gives that token."""
        if token not in self.parts:
            return len(token) == 1
        left, right, rank = self.parts[token]
        return self._border_holds(left, right, rank) and self._is_stable(left) and self._is_stable(right)

    def encode_word(self, word: str) -> list[int]:
        """Token ids of one word, given as one character a byte, by the last token of each of its prefixes."""
        text = word[:-1] + chr(ord(word[-1]) + 256)
        last: list[str | None] = [""] + [None] * len(text)
        fits, holds = self.fits, self._border_holds
        for end, token in self.found.iter(text):
            end += 1
            if last[end] is not None:
                continue
            before = last[end - len(token)]
            if before is None:
                continue
            if before:
                known = fits.get((before, token))
                if known is None:
                    if len(fits) >= REMEMBERED:
                        fits.clear()
                    known = fits[before, token] = holds(before, token)
                if not known:
                    continue
            last[end] = token
        ids, end = [], len(text)
        while end:
            token = last[end]
            ids.append(self.ids[token])
            end -= len(token)
        return ids[::-1]


class Codec(dict):
    """Encodes texts to ids and decodes ids to text.

    As a dict it holds encoded pieces, each as the bytes of its ids, and starts
    afresh when full.
    """

    def __init__(self, content: str):
        super().__init__()
        self.content = content
        self.vocabulary = Vocabulary(content)

    @cached_property
    def rules(self) -> Tokenizer:
        """Only normalises and splits pieces with rare characters, whose classes depend on the Unicode version."""
        return Tokenizer.from_str(self.content)

    def _words(self, piece: str) -> list[str]:
        """The words of a piece, one character a byte."""
        if max(piece) < _SETTLED:
            if not piece.isascii():
                piece = unicodedata.normalize("NFC", piece)
            return [w.encode().decode("latin-1") for w in _WORD.findall(piece.lower())]
        split = self.rules.pre_tokenizer.pre_tokenize_str(self.rules.normalizer.normalize_str(piece))
        return ["".join(chr(self.vocabulary.symbols[c]) for c in word) for word, _ in split]

    def __missing__(self, piece: str) -> bytes:
        # A plain word inside a piece may be known from elsewhere.
        ids = b"".join([self[word] if word != piece and word.isascii() else
                        array("I", self.vocabulary.encode_word(word)).tobytes() for word in self._words(piece)])
        if len(piece) <= REMEMBERED_LENGTH:
            if len(self) >= REMEMBERED:
                self.clear()
            self[piece] = ids
        return ids

    def _encode_plain(self, text: str) -> bytes:
        pieces = filter(None, _SPACE.split(text)) if _SEPARATORS.search(text) else text.split()
        return b"".join(map(self.__getitem__, pieces))

    def encode(self, text: str | None) -> array:
        """Ids of a text. Special tokens written out in it count as those tokens."""
        text, out, at = text or "", [], 0
        pattern = self.vocabulary.special_pattern
        for match in pattern.finditer(text) if pattern else ():
            out += [self._encode_plain(text[at:match.start()]),
                    array("I", [self.vocabulary.special[match[0]]]).tobytes()]
            at = match.end()
        out.append(self._encode_plain(text[at:] if at else text))
        return array("I", b"".join(out))

    def decode(self, ids: Iterable[int]) -> str:
        """The tokens of the ids as the vocabulary file writes them, with spaces between."""
        return " ".join(map(self.vocabulary.tokens.__getitem__, ids))


def tokenizer_path(folder: str | None = None) -> str:
    """The vocabulary file in a folder, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY)


def encoded_documents(docs: DataFrame, vocabulary_path: str, doc_id: str = "doc_id", text: str = "text",
                      with_ids: bool = True) -> DataFrame:
    """Token ids of every document, and digests of the ids and of the text they decode to.

    Returns (doc_id, n_tokens, ids_sha256, decoded_sha256), and the ids as a
    list of integers unless ``with_ids`` is false. Null and empty texts have no
    tokens. Other columns are ignored, repeated rows stay repeated.
    """
    spark = docs.sparkSession
    with open(vocabulary_path, encoding="utf-8") as file:
        shared = spark.sparkContext.broadcast(file.read())
    source = docs.select(doc_id, text)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = Codec(shared.value)
        for batch in batches:
            counts, digests, decoded, lists = [], [], [], []
            for value in batch.column(1):
                ids = codec.encode(value.as_py())
                counts.append(len(ids))
                digests.append(hashlib.sha256(ids.tobytes()).hexdigest())
                decoded.append(hashlib.sha256(codec.decode(ids).encode()).hexdigest())
                if with_ids:
                    lists.append(pa.array(ids, pa.int32()))
            columns = [batch.column(0), pa.array(counts, pa.int64()), pa.array(digests, pa.string()),
                       pa.array(decoded, pa.string())]
            names = ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"]
            if with_ids:
                ends = pa.array([0, *map(int, pc.cumulative_sum(columns[1]))], pa.int32())
                columns.append(pa.ListArray.from_arrays(ends, pa.concat_arrays(lists or [pa.array([], pa.int32())])))
                names.append("ids")
            yield pa.RecordBatch.from_arrays(columns, names=names)

    kind = source.schema[0].dataType.simpleString()
    return source.mapInArrow(run, f"doc_id {kind}, n_tokens long, ids_sha256 string, decoded_sha256 string"
                             + ", ids array<int>" * with_ids)


def documents_token_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of tokens of every document, with digests of its ids and of the decoded text."""
    return encoded_documents(read_table(spark, tables_dir, "documents"), tokenizer_path(), with_ids=False)
