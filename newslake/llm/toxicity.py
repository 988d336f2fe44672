"""Toxicity by a classifier chain.

The categories are degrees of toxicity, each a label of its own: toxic at all,
repeatedly so, and severely so. Linear models predict them one after the other,
and every model also sees the probabilities of the categories before it. While
training, those probabilities come from models that have not seen the document
(out-of-fold predictions), so that a later model does not trust them more than
it should when it meets new text.

Features are words and beginnings of words, which covers inflected forms that no
labelled document has. Training takes a sample of ``SAMPLE`` labelled documents
at most, weighted so that toxic ones have the share they have among all labels;
counting and scoring run over whole texts in Spark.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from newslake.session import materialize
from newslake.sources.tables import read_table

#: Labelled documents to learn from, half of them toxic if there are as many.
SAMPLE = 16_000
#: Words and word beginnings that the models use, and the lengths of the beginnings.
FEATURES, BEGINNINGS = 600, (4, 5, 6)
#: Categories, each with the least number of telling words that a toxic document of it has.
CATEGORIES = {"toxic": 0, "repeated": 3, "severe": 6}
FOLDS = 3
THRESHOLD = 0.5
#: Words whose features a task remembers.
REMEMBERED = 200_000

_WORD = re.compile(r"[^\W\d_]+")


def word_features(word: str) -> list[str]:
    """The word itself and its beginnings, marked as such."""
    return [word, *(word[:n] + "*" for n in BEGINNINGS if len(word) >= n)]


def distinct_words(text: str | None) -> set[str]:
    return set(_WORD.findall((text or "").lower()))


def fit_logistic(x: np.ndarray, y: np.ndarray, penalty: float = 0.1, rounds: int = 200,
                 counts: np.ndarray | None = None) -> np.ndarray:
    """Weights of an L2-penalised logistic regression, the intercept last, by accelerated gradient steps.

    ``counts`` says how many rows each row stands for.
    """
    counts = np.ones(len(x), x.dtype) if counts is None else counts
    if not len(y) or y.min() == y.max():
        share = (y.sum() + 0.01) / (len(y) + 1.0)
        return np.r_[np.zeros(x.shape[1]), np.log(share / (1 - share))]
    rows = np.c_[x, np.ones(len(x), x.dtype)]
    loss = np.r_[np.full(x.shape[1], penalty), 0.0].astype(x.dtype)
    start = np.ones(rows.shape[1], x.dtype)
    for _ in range(20):  # the largest curvature, by power iteration
        start = rows.T @ (counts * (rows @ start))
        size = np.linalg.norm(start)
        start /= size
    step = x.dtype.type(1 / (size / 4 + penalty))
    weights = ahead = np.zeros(rows.shape[1], x.dtype)
    for k in range(rounds):
        error = counts * (1 / (1 + np.exp(-(rows @ ahead))) - y)
        after = ahead - step * (rows.T @ error + loss * ahead)
        ahead = after + x.dtype.type(k / (k + 3)) * (after - weights)
        weights = after
    return weights


@dataclass
class Chain:
    """Linear models in order; model k takes the features and the k probabilities before it."""

    features: dict[str, int]
    categories: list[str]
    weights: list[np.ndarray] = field(default_factory=list)

    def fit(self, x: np.ndarray, labels: np.ndarray, folds: int = FOLDS, counts: np.ndarray | None = None) -> Chain:
        """Learn from rows of features and one label column for each category; a row stands for ``counts`` rows."""
        counts = np.ones(len(x), x.dtype) if counts is None else counts
        fold = np.arange(len(x)) % folds
        for k in range(len(self.categories)):
            self.weights.append(fit_logistic(x, labels[:, k], counts=counts))
            unseen = np.zeros(len(x), x.dtype)
            for f in range(folds):
                part = fit_logistic(x[fold != f], labels[fold != f, k], counts=counts[fold != f])
                unseen[fold == f] = _probability(x[fold == f], part)
            x = np.c_[x, unseen]
        return self

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probabilities by category of rows of features."""
        for weights in self.weights:
            x = np.c_[x, _probability(x, weights)]
        return x[:, len(self.features):]

    def found(self, text: str | None, known: dict[str, list[int]]) -> list[int]:
        """Positions of a text's features; ``known`` remembers those of words."""
        out: set[int] = set()
        for word in distinct_words(text):
            own = known.get(word)
            if own is None:
                if len(known) >= REMEMBERED:
                    known.clear()
                own = known[word] = [self.features[f] for f in word_features(word) if f in self.features]
            out.update(own)
        return sorted(out)

    def rows(self, found: list[list[int]]) -> np.ndarray:
        x = np.zeros((len(found), len(self.features)), np.float32)
        for row, places in zip(x, found):
            row[places] = 1
        return x


def _probability(x: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-(x @ weights[:-1] + weights[-1])))


def _labelled(labels: DataFrame) -> DataFrame:
    return labels.where("doc_id is not null and toxic is not null").groupBy("doc_id").agg(F.max("toxic").alias("__toxic"))


def _sample(docs: DataFrame, labels: DataFrame, size: int) -> DataFrame:
    """(text, toxic) of labelled documents, chosen by a hash of their id; at most half of ``size`` of each label."""
    known = _labelled(labels)
    order = F.xxhash64("doc_id", F.lit("toxicity"))
    ids = [known.where(F.col("__toxic") == label).orderBy(order, "doc_id").limit(size // 2) for label in (0, 1)]
    chosen = ids[0].union(ids[1]).withColumnRenamed("doc_id", "__labelled")
    return docs.select("doc_id", "text").join(F.broadcast(chosen), F.col("doc_id") == F.col("__labelled")).select(
        "doc_id", "text", F.col("__toxic").alias("toxic"))


def fit_toxicity(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE, features: int = FEATURES) -> Chain:
    """Learn a chain from documents (doc_id, text) and labels (doc_id, toxic 0 or 1).

    Without labelled documents of both kinds, all probabilities stay near the
    share of the one there is, and near zero without any.
    """
    rows, _folder = materialize(_sample(docs, labels, sample), "labelled")

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: tuple[Counter, Counter] = Counter(), Counter()
        for batch in batches:
            for text, toxic in zip(*(c.to_pylist() for c in batch.columns)):
                counts[toxic].update({f for word in distinct_words(text) for f in word_features(word)})
        for toxic, found in enumerate(counts):
            yield pa.RecordBatch.from_arrays([pa.array(found.keys(), pa.string()), pa.array([toxic] * len(found), pa.int32()),
                                              pa.array(found.values(), pa.int64())], names=["feature", "toxic", "n"])

    sizes = dict(rows.groupBy("toxic").count().collect())
    clean, toxic = (F.sum(F.when(F.col("toxic") == k, F.col("n")).otherwise(0)) for k in (0, 1))
    shares = rows.select("text", "toxic").mapInArrow(count, "feature string, toxic int, n long").groupBy("feature").agg(
        (clean / max(sizes.get(0, 0), 1)).alias("clean"), (toxic / max(sizes.get(1, 0), 1)).alias("toxic"))
    # Words whose share of documents differs most, in standard deviations.
    telling = (F.col("toxic") - F.col("clean")) / F.sqrt(F.col("toxic") + F.col("clean"))
    best = shares.orderBy(F.abs(telling).desc(), "feature").limit(features).collect()
    chain = Chain({r.feature: i for i, r in enumerate(best)}, list(CATEGORIES))

    def places(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str, list[int]] = {}
        for batch in batches:
            found = [chain.found(text.as_py(), known) for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(2), pa.array(found, pa.list_(pa.int32()))],
                                             names=["doc_id", "toxic", "found"])

    kind = rows.schema["doc_id"].dataType.simpleString()
    learned = sorted(rows.mapInArrow(places, f"doc_id {kind}, toxic int, found array<int>").collect())
    strong = np.array([r.toxic > 20 * r.clean and not r.feature.endswith("*") for r in best], np.float32)
    x = chain.rows([r.found for r in learned])
    flag, marks = np.array([r.toxic for r in learned]), x @ strong
    # Each sampled row stands for as many of its label, so that the threshold means the same at every size.
    known = dict(_labelled(labels).groupBy("__toxic").count().collect())
    counts = np.array([max(1, known.get(label, 0) / (sample // 2)) for label in (0, 1)])[flag.astype(int)]
    counts = (counts / counts.mean() if len(counts) else counts).astype(np.float32)
    return chain.fit(x, np.stack([flag * (marks >= least) for least in CATEGORIES.values()], 1).astype(np.float32), counts=counts)


def score_toxicity(docs: DataFrame, chain: Chain, text: str = "text", prefix: str = "p_") -> DataFrame:
    """Add the probability of each category, as ``prefix`` and its name.

    Null and empty texts have no features and get the models' base rate.
    Columns with the names of the added ones are replaced.
    """
    added = [prefix + c for c in chain.categories]
    kept = docs.drop(*added)
    at, names = kept.columns.index(text), kept.columns + added
    shared = docs.sparkSession.sparkContext.broadcast(chain)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str, list[int]] = {}
        for batch in batches:
            model = shared.value
            scores = model.score(model.rows([model.found(t.as_py(), known) for t in batch.column(at)]))
            yield pa.RecordBatch.from_arrays([*batch.columns, *(pa.array(s.astype(float)) for s in scores.T)], names=names)

    return kept.mapInArrow(run, StructType(kept.schema.fields + [StructField(name, DoubleType()) for name in added]))


def is_toxic(threshold: float = THRESHOLD, prefix: str = "p_"):
    """Whether any category's probability reaches the threshold."""
    return F.greatest(*(prefix + c for c in CATEGORIES)) >= threshold


def drop_toxic(docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """The documents that the chain does not find toxic, with all their columns."""
    scored = score_toxicity(docs, fit_toxicity(docs, labels), prefix="__p_")
    return scored.where(~is_toxic(threshold, "__p_")).select(*docs.columns)


def documents_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Probabilities of each degree of toxicity for every document, and the verdict."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    chain = fit_toxicity(docs, read_table(spark, tables_dir, "labels"))
    return score_toxicity(docs, chain).drop("text").withColumn("toxic", is_toxic())
