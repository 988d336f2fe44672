import random

import numpy as np

from newslake.llm.toxicity import Chain, drop_toxic, fit_logistic, fit_toxicity, is_toxic, score_toxicity

# Made-up words: the toxic ones are nonsense stems with changing endings.
ENDINGS = ["ig", "or", "ant", "esse", "ung", "ade", "ino", "ette"]


def made_up(n, seed):
    rng, rows, labels = random.Random(seed), [], []
    for i in range(n):
        words = ["".join(rng.choices("aeioulnrst", k=rng.randint(2, 8))) for _ in range(rng.randint(20, 80))]
        toxic = int(rng.random() < 0.3)
        for _ in range(rng.randint(1, 9) * toxic):
            words.insert(rng.randrange(len(words)), rng.choice(["Grobz", "fiexk"]) + rng.choice(ENDINGS))
        rows.append((i, " ".join(words), "x"))
        labels.append((i, toxic))
    return rows, labels


def test_unseen_documents(spark):
    rows, labels = made_up(900, 1)
    docs = spark.createDataFrame(rows, "doc_id long, text string, p_toxic string")
    known = spark.createDataFrame(labels[:600], "doc_id long, toxic int")
    scored = score_toxicity(docs, fit_toxicity(docs, known)).withColumn("said", is_toxic()).collect()
    right = [r.said == bool(labels[r.doc_id][1]) for r in scored if r.doc_id >= 600]
    assert len(right) == 300 and np.mean(right) > 0.97
    assert all(r.p_severe <= r.p_toxic + 0.2 for r in scored)
    kept = drop_toxic(docs, known)
    assert kept.columns == docs.columns and 0.6 < kept.count() / 900 < 0.8


def test_share_of_toxic_documents_does_not_depend_on_the_sample(spark):
    docs = spark.createDataFrame([(i, "plain words only") for i in range(1500)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 10 == 0)) for i in range(1500)], "doc_id long, toxic int")
    for sample in (200, 4000):
        assert abs(score_toxicity(docs.limit(1), fit_toxicity(docs, labels, sample)).first().p_toxic - 0.1) < 0.02


def test_odd_rows(spark):
    rows, labels = made_up(300, 2)
    extra = [(1000, None, None), (1001, "", None), (None, "fine text", None), (1, "again", None), (1002, "Grobzung " * 50000, "")]
    docs = spark.createDataFrame(rows + extra, "doc_id long, text string, other string")
    known = spark.createDataFrame(labels + [(5000, 1), (None, 1), (3, None)] + labels[:9], "doc_id long, toxic int")
    kept = {r.doc_id for r in drop_toxic(docs, known).collect()}
    assert {1000, 1001, None} <= kept and 1002 not in kept


def test_without_labels(spark):
    docs = spark.createDataFrame([(1, "some text")], "doc_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    assert drop_toxic(docs, labels).count() == 1
    assert drop_toxic(docs.limit(0), labels).count() == 0


def test_later_models_use_earlier_probabilities():
    rng = np.random.default_rng(0)
    x = (rng.random((800, 3)) < 0.5).astype(np.float32)
    first = ((x[:, 0] + x[:, 1] + rng.random(800)) > 1.5).astype(np.float32)
    chain = Chain({"a": 0, "b": 1, "c": 2}, ["one", "two"]).fit(x, np.stack([first, first], 1))
    assert len(chain.weights[0]) == 4 and len(chain.weights[1]) == 5 and chain.weights[1][3] > 1
    assert np.allclose(fit_logistic(x, np.zeros(800, np.float32))[:3], 0)
