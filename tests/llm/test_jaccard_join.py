import random
from itertools import combinations

import numpy as np

from newslake.llm.jaccard_join import Sizes, part_keys, similar_documents


def shingles(text):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").split()
    return {" ".join(words[i:i + 3]) for i in range(len(words) - 2)} or ({" ".join(words)} if words else set())


def brute(docs, percent=90):
    sets, root = [shingles(t) for _, t in docs], list(range(len(docs)))

    def top(i):
        while root[i] != i:
            i = root[i]
        return i
    for i, j in combinations(range(len(docs)), 2):
        if sets[i] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]):
            root[top(i)] = top(j)
    least = {}
    for i, (d, _) in enumerate(docs):
        least[top(i)] = min([x for x in (least.get(top(i)), d) if x is not None], default=None)
    return sorted(((d, len(sets[i]), least[top(i)]) for i, (d, _) in enumerate(docs)), key=str)


def copies(seed, base_words, n, changes):
    """Made-up texts: copies of one text with words changed, of copies again at times."""
    rng = random.Random(seed)
    texts = [[rng.choice("abcdefghijklmnop") + rng.choice("aeiou") * rng.randint(1, 3) for _ in range(base_words)]]
    while len(texts) < n:
        words = list(rng.choice(texts[:3] + texts[-2:]))
        for _ in range(rng.choice(changes)):
            at = rng.randrange(len(words))
            words[at:at + 1] = rng.choice([[], ["new", str(rng.random())], [str(rng.random())]])
        texts.append(words)
    return [" ".join(t) for t in texts]


def test_matches_brute_force(spark):
    texts = copies(1, 200, 90, [0, 1, 2, 3, 8]) + copies(2, 40, 60, [0, 1, 1, 2]) + copies(3, 12, 60, [0, 1]) + copies(4, 2500, 12, [5, 60])
    texts += [None, "", " \n", "one", "ONE", "one two", "one two three", "a a a a a a", "a a a", "É é", "é é"] * 2
    random.Random(0).shuffle(texts)
    docs = [(i * 7 % 1000, t) for i, t in enumerate(texts)] + [(None, "only without an id"), (None, texts[3]), (5, "twice"), (5, "twice")]
    got = similar_documents(spark.createDataFrame([(*d, 1, 2) for d in docs], "doc_id long, text string, set int, n int"))
    assert got.columns == ["doc_id", "n_shingles", "component_id"]
    want = brute(docs)
    assert sorted(map(tuple, got.collect()), key=str) == want
    assert 60 < len({row[2] for row in want}) < len(docs) - 60


def test_similar_sets_share_a_part():
    rng, sizes = np.random.default_rng(1), Sizes(90)
    for size in [*range(10, 60), 100, 999, 5000, 40000] * 4:
        own = rng.integers(0, 2**63, size, dtype=np.uint64)
        apart = int((2 * size) * 10 // 190)
        removed = int(rng.integers(0, apart + 1))
        other = np.r_[own[removed:], rng.integers(0, 2**63, max(0, apart - removed - 1), dtype=np.uint64)]
        both, union = size - removed, size + max(0, apart - removed - 1)
        if 100 * both >= 90 * union and union > both:
            assert np.isin(part_keys(own, sizes), part_keys(other, sizes)).any()


def test_empty_table(spark):
    assert similar_documents(spark.createDataFrame([], "doc_id long, text string")).count() == 0
