import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from newslake.llm import line_dedup
from newslake.llm.line_dedup import SHINGLE, normal_line, repeated_lines, signatures, without_lines
from newslake.session import checkpoint_root


def shingles(line):
    line = normal_line(line).ljust(SHINGLE, "\0")
    return {line[i:i + SHINGLE] for i in range(len(line) - SHINGLE + 1)}


def brute(docs):
    """All pairs of lines that share a band, then the smallest place of each connected group."""
    lines = [(d is None, d or 0, r, i, line) for r, (d, text) in enumerate(docs)
             for i, line in enumerate((text or "").split("\n")) if line.strip()]
    lines.sort(key=lambda x: x[:4])
    sets, root = [shingles(x[4]) for x in lines], list(range(len(lines)))
    changed, keys = True, signatures([normal_line(x[4]) for x in lines])
    links = [(a, b) for a in range(len(lines)) for b in np.flatnonzero((keys[:a] == keys[a]).any(1))
             if len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b])]
    while changed:
        changed = False
        for a, b in links:
            low = min(root[a], root[b])
            changed |= root[a] != low or root[b] != low
            root[a] = root[b] = low
    out = {r: [] for r in range(len(docs))}
    for i, x in enumerate(lines):
        if root[i] != i:
            out[x[2]].append(x[3])
    return sorted(((docs[r][0], len((docs[r][1] or "").split("\n")), sorted(v)) for r, v in out.items()), key=str)


def made_up(n, seed):
    rng = random.Random(seed)
    base = [" ".join("".join(rng.choices("aeiounrst", k=rng.randint(2, 8))) for _ in range(rng.randint(15, 60)))
            for _ in range(40)]
    docs = []
    for i in range(n):
        lines = []
        for _ in range(rng.randint(1, 6)):
            words = rng.choice(base).split(" ")
            if rng.random() < 0.5:
                words[rng.randrange(len(words))] = "changed"
            lines.append(rng.choice([" ".join(words), "  ".join(words).upper(), "", "}", str(rng.random())]))
        docs.append((i, "\n".join(lines)))
    return docs


def test_matches_brute_force(spark):
    docs = made_up(120, 3) + [(500, None), (501, ""), (502, "\n\n"), (5, "repeated row"), (5, "repeated row"),
                              (None, "repeated row"), (503, "long words " * 20000 + "\nlong words " * 2)]
    rows = spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, line int").repartition(1)
    got = sorted(((r.doc_id, r.n_lines, r.dropped) for r in repeated_lines(rows).collect()), key=str)
    want = brute(docs)
    assert [g[:2] for g in got] == [w[:2] for w in want]
    assert got == want and sum(len(x[2]) for x in want) > 200


@pytest.mark.parametrize("crowd", [256, 5])
def test_lines_connected_by_others_only(spark, monkeypatch, crowd):
    monkeypatch.setattr(line_dedup, "CROWD", crowd)
    rng, lines = random.Random(5), []
    for _ in range(12):  # each line has one more word changed than the one before
        words = ["".join(rng.choices("aeiounrst", k=6)) for _ in range(30)]
        for at in rng.sample(range(30), 12):
            lines.append(" ".join(words))
            words[at] = "".join(rng.choices("bcdfg", k=6))
    rng.shuffle(lines)
    docs = list(enumerate(lines))
    got = repeated_lines(spark.createDataFrame(docs, "doc_id long, text string")).collect()
    assert sorted(map(tuple, got), key=str) == brute(docs)


def test_signatures_do_not_depend_on_neighbours(monkeypatch):
    lines = [t for _, text in made_up(30, 1) for t in text.split("\n")] + ["ab", "x" * 500]
    whole = signatures(lines)
    monkeypatch.setattr(line_dedup, "CHARACTERS_AT_ONCE", 100)
    assert (signatures(lines) == whole).all()
    assert all((signatures([line])[0] == own).all() for line, own in zip(lines, whole))
    assert len(np.unique(whole[:, 0])) > 30


def test_removal_and_empty_table(spark):
    docs = spark.createDataFrame([("a\n\nb\nc", [0, 3])], "text string, dropped array<int>")
    assert docs.select(without_lines(F.col("text"), F.col("dropped"))).first()[0] == "\nb"
    assert repeated_lines(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_input_split_differently_when_read_again(spark, tmp_path):
    docs = [(i, f"line number {i % 20} of the document\n{i}") for i in range(40)]
    spark.createDataFrame(docs, "doc_id long, text string").repartition(8).write.parquet(str(tmp_path / "docs"))
    found = repeated_lines(spark.read.parquet(str(tmp_path / "docs")))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "300")
    try:
        assert sorted(map(tuple, found.collect()), key=str) == brute(docs)
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_unlike_lines_take_little_room(spark):
    def stored():
        return sum(f.stat().st_size for f in Path(checkpoint_root(spark).removeprefix("file:")).rglob("*.parquet"))
    rng = random.Random(2)
    docs = [(i, "\n".join("".join(rng.choices("abcdefghijklmnopqrstuvwxyz ", k=300)) for _ in range(10))) for i in range(1500)]
    before = stored()
    assert all(not r.dropped for r in repeated_lines(spark.createDataFrame(docs, "doc_id long, text string")).collect())
    assert stored() - before < 1.3 * sum(len(text) for _, text in docs)


def test_texts_go_to_all_rows_that_want_them(spark):
    docs = spark.createDataFrame([(0, "One line\nother"), (1, "third\none  LINE\n")], "row long, text string")
    lines = line_dedup._lines(docs)
    ids = {(r.row, r.line_no): r.line for r in lines.collect()}
    wanted = spark.createDataFrame([(7, ids[1, 1]), (8, ids[0, 0]), (8, ids[1, 0])], "bucket long, line long")
    got = {tuple(r) for r in line_dedup._texts(wanted, lines, docs).collect()}
    assert got == {(7, ids[0, 0], "One line"), (8, ids[0, 0], "One line"), (8, ids[1, 0], "third")}


def test_texts_follow_only_for_lines_that_can_be_similar(spark):
    rng = random.Random(4)
    texts = [" ".join("".join(rng.choices("aeiounrst", k=6)) for _ in range(30)) for _ in range(4)]
    texts.append(texts[0] + " more")
    docs = spark.createDataFrame([*enumerate(texts), (5, None)], "row long, text string")
    lines = line_dedup._lines(docs)
    ids = {r.row: r.line for r in lines.collect()}
    # Buckets 1 and 3 have the same similar lines, bucket 2 has none.
    members = [(1, ids[0]), (1, ids[1]), (1, ids[4]), (2, ids[2]), (2, ids[3]), (3, ids[4]), (3, ids[0])]
    got = line_dedup._near_texts(spark.createDataFrame(members, "bucket long, line long"), lines, docs).collect()
    assert sorted((r.line, r.text) for r in got) == sorted((ids[k], texts[k]) for k in (0, 4))
    assert len({r.bucket for r in got}) == 1


@pytest.mark.parametrize("rows", [1, 7, 1000])
def test_sketches_rule_out_no_similar_lines(rows):
    texts = sorted({normal_line(t) for _, text in made_up(60, 8) for t in text.split("\n")} - {""})
    buckets = np.sort(np.random.default_rng(3).integers(-4, 4, len(texts)))
    sets, places = [shingles(t) for t in texts], range(len(texts))
    similar = {a for a in places for b in places if a != b and buckets[a] == buckets[b]
               and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b])}
    plain = pa.RecordBatch.from_pydict({"row": [*places, 0], "line_no": pa.array([*places, None], pa.int32()), "text": [*texts, None]})
    sketch = next(line_dedup._sketches([plain])).column("sketch")[:-1]
    batch = pa.RecordBatch.from_pydict({"bucket": buckets, "line": list(places), "row": list(places),
                                        "line_no": pa.array(places, pa.int32()), "sketch": sketch})
    cut = [batch.slice(at, rows) for at in range(0, len(texts), rows)]
    kept = [line for out in line_dedup._near_members(cut) for line in out.column("line").to_pylist()]
    assert len(similar) > 10 and similar <= set(kept) and len(kept) == len(set(kept)) < len(texts)
