import random
import re

import numpy as np
import pytest
import xxhash

from newslake.llm import simhash
from newslake.llm.simhash import anchors, drop_near_copies, fingerprint, fingerprint_links, linked_labels, near_copies


def brute_fingerprint(text):
    low = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", low)
    if not words:
        return 0
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64(s.encode(), seed=42).intdigest() for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def brute_labels(prints, distance):
    label = {p: p for p in prints}
    while True:
        new = {p: min(label[q] for q in prints if (p ^ q).bit_count() <= distance) for p in prints}
        if new == label:
            return label
        label = new


def clustered(n, seed, spread=4):
    """Made-up fingerprints in clusters, so that many lie a few bits apart."""
    rng, out = random.Random(seed), set()
    while len(out) < n:
        centre = rng.getrandbits(64)
        for _ in range(rng.choice((1, 3, 30))):
            out.add(centre ^ sum(1 << b for b in rng.sample(range(64), rng.randint(0, spread))))
    return sorted(out)


@pytest.mark.parametrize("text", [None, "", " \t ", "One", "One two", "a B c", "é Ü x\x0by z\xa0w v " * 50])
def test_fingerprint(text, monkeypatch):
    monkeypatch.setattr(simhash, "HASHES_AT_ONCE", 7)
    assert fingerprint(text) == brute_fingerprint(text)


def test_neighbours_meet_at_home():
    rng = random.Random(3)
    for _ in range(200):
        x = rng.getrandbits(64)
        y = x ^ sum(1 << b for b in rng.sample(range(64), rng.randint(0, 2)))
        own, other = np.array([x], np.uint64), np.array([y], np.uint64)
        home = anchors(own, 0)[1]
        assert len(home) == 1 and home[0] in anchors(other, 2)[1]


@pytest.mark.parametrize("distance", [0, 1, 2, 3])
def test_labels_of_a_large_group(distance, monkeypatch):
    monkeypatch.setattr(simhash, "VALUES_AT_ONCE", 5000)
    prints = clustered(150, distance)
    want = brute_labels(prints, distance)
    assert linked_labels(np.array(prints, np.uint64), distance).tolist() == [want[p] for p in prints]


@pytest.mark.parametrize("pairwise", [48, 4])
def test_links_connect_all_neighbours(spark, pairwise, monkeypatch):
    monkeypatch.setattr(simhash, "PAIRWISE", pairwise)
    prints = clustered(400, 9)
    rows = spark.createDataFrame([(p - (p >> 63 << 64),) for p in prints], "fingerprint long")
    links = [(a % 2**64, b % 2**64) for a, b in fingerprint_links(rows, 2).collect()]
    label = {p: p for p in prints}
    for _ in range(40):
        for a, b in links:
            label[a] = label[b] = min(label[a], label[b])
    assert label == brute_labels(prints, 2)


def test_near_copies(spark):
    base = "the quick brown fox jumps over the lazy dog and runs into the deep dark wood " * 8
    rows = [(4, base), (2, base.upper()), (9, base + "end"), (7, None), (8, ""), (6, "other words here"), (6, "other words here")]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, fingerprint string")
    got = {r.doc_id: r for r in near_copies(docs).collect()}
    assert got[4].component_id == got[2].component_id == got[9].component_id == 2
    assert got[8].component_id == 7 and got[7].fingerprint == 0 and got[6].component_id == 6
    kept = drop_near_copies(docs)
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == [2, 6, 6, 7]
    assert near_copies(docs.limit(0)).count() == 0
