import hashlib
import random

import numpy as np
import pytest

from newslake.llm import repeated_spans
from newslake.llm.repeated_spans import LENGTH, front_code, merge_runs, without_repeats


def brute(docs):
    first = {}
    for doc, text in docs:
        data = (text or "").encode()
        for i in range(len(data) - LENGTH + 1):
            window = data[i:i + LENGTH]
            first[window] = min(first.get(window, 2**63), 2**63 - 1 if doc is None else doc)
    out = []
    for doc, text in docs:
        data = (text or "").encode()
        gone = [False] * len(data)
        for i in range(len(data) - LENGTH + 1):
            if first[data[i:i + LENGTH]] < (2**63 - 1 if doc is None else doc):
                gone[i:i + LENGTH] = [True] * LENGTH
        left = bytes(b for b, g in zip(data, gone) if not g)
        spans = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        out.append((doc, len(data), sum(gone), spans, hashlib.sha256(left).hexdigest(), left.decode("utf-8", "ignore")))
    return sorted(out, key=str)


def made_up(n, seed):
    """Documents of passages that recur whole, cut, joined and with small changes."""
    rng = random.Random(seed)
    passages = ["".join(rng.choices("abcdefgé \n\0", k=rng.choice((20, 49, 51, 60, 90, 200, 700)))) for _ in range(25)]
    passages += ["=" * 120, "ab" * 60]
    docs = []
    for i in range(n):
        parts = []
        for _ in range(rng.randint(0, 5)):
            part = rng.choice(passages)
            low = rng.randrange(len(part)) if rng.random() < 0.4 else 0
            parts.append(part[low:low + rng.choice((49, 50, 70, 1000))])
            parts.append(rng.choice(("", "x", str(rng.random()))))
        docs.append((rng.choice((i, i, i + 5)), "".join(parts)))
    return docs


@pytest.mark.parametrize("seed, size", [(1, 16 << 20), (2, 3000)])
def test_matches_brute_force(spark, tmp_path, monkeypatch, seed, size):
    monkeypatch.setattr(repeated_spans, "RUN_BYTES", size)
    monkeypatch.setattr(repeated_spans, "HASHED_AT_ONCE", 700)
    docs = made_up(250, seed) + [(None, "q" * 60), (900, "q" * 60), (None, None), (901, ""), (3, "z" * 50), (3, "z" * 50)]
    spark.createDataFrame([(*d, 0) for d in docs], "doc_id long, text string, run int").repartition(5).write.parquet(
        f"{tmp_path}/docs")
    rows = spark.read.parquet(f"{tmp_path}/docs")
    assert sorted((tuple(r) for r in without_repeats(rows).collect()), key=str) == brute(docs)
    assert without_repeats(rows, with_text=False).columns[-1] == "kept_sha256"


@pytest.mark.parametrize("count", [1, 2, 3, 7])
def test_merge_of_front_coded_runs(count):
    rng = np.random.default_rng(count)
    runs = []
    for _ in range(count):
        rows = rng.integers(97, 99, (rng.integers(0, 60), repeated_spans.WIDTH), np.uint8)
        rows[:, 8:] = 97 + (rng.random((len(rows), 1)) < 0.5)
        runs.append(np.array(sorted({r.tobytes() for r in rows})))
    coded = [front_code(np.frombuffer(b"".join(r.tolist()), np.uint8).reshape(-1, repeated_spans.WIDTH)) for r in runs]
    merged = list(merge_runs(coded))
    assert [m[0] for m in merged] == sorted(x for r in runs for x in r.tolist())
    for (a, _, _), (b, _, shared) in zip(merged, merged[1:]):
        assert shared == next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), repeated_spans.WIDTH)


def test_empty_table(spark):
    assert without_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_input_split_differently_when_read_again(spark, tmp_path):
    docs = made_up(60, 4)
    spark.createDataFrame(docs, "doc_id long, text string").repartition(8).write.parquet(f"{tmp_path}/docs")
    found = without_repeats(spark.read.parquet(f"{tmp_path}/docs"))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "300")
    try:
        assert sorted(map(tuple, found.collect()), key=str) == brute(docs)
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
