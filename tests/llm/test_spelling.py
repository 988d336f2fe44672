import random
import re
from collections import Counter
from string import ascii_lowercase, ascii_uppercase

import pytest

from newslake.llm.spelling import pieces, spelling_groups, word_counts

LOWER = str.maketrans(ascii_uppercase, ascii_lowercase)


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def brute(words):
    out = {}
    for word, n in words.items():
        near = sorted((-m, other) for other, m in words.items() if one_edit(word, other))
        form = near[0][1] if near and -near[0][0] >= 5 * n else None
        out[word] = [word, form, None, n, len(near), words[form] if form else None]
    for word in out:
        root = word
        while out[root][1]:
            root = out[root][1]
        out[word][2] = root
    return {tuple(row) for row in out.values()}


def test_groups_match_brute_force(spark):
    rng, words = random.Random(1), Counter()
    for _ in range(60):  # made-up words and misspellings of misspellings
        word = "".join(rng.choices("abé", k=rng.choice([1, 2, 3, 5, 8, 9, 17, 40])))
        for _ in range(12):
            words[word] = rng.choice([5, 6, 30, 31, 160, 900, 5000])
            at = rng.randrange(len(word))
            word = word[:at] + rng.choice(["", "a", "b", "ab"]) + word[at + rng.randint(0, 1):] or "a"
    words["x" * 3000], words["x" * 3001] = 5, 25
    got = spelling_groups(spark.createDataFrame([(w, n, 0) for w, n in words.items()], "word string, n long, form int"))
    want = brute(words)
    assert got.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    assert set(map(tuple, got.collect())) == want and got.count() == len(want)
    assert max(len({row[1] for row in want if row[2] == root}) for root in words) > 2


def test_words_of_texts(spark):
    texts = [None, "", "Éclair éclair ÉCLAIR Straße×straße ab1abcdef", "ABCDEF abcdef\nabcdefg " * 3, "abcdef_" * 20000]
    got = word_counts(spark.createDataFrame([(t, 1) for t in texts], "text string, word int"), least_count=1)
    want = Counter(w.translate(LOWER) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or "") if len(w) >= 6)
    assert {r.word: r.n for r in got.collect()} == want


def test_no_words(spark):
    empty = spark.createDataFrame([], "text string")
    assert spelling_groups(word_counts(empty)).count() == 0


@pytest.mark.parametrize("length", [1, 2, 3, 5, 6, 31, 32, 33, 5000])
def test_pieces_cover_a_word(length):
    cut = pieces(length)
    assert cut[0][0] == 0 and cut[-1][1] == length and all(a[1] == b[0] for a, b in zip(cut, cut[1:]))
    assert length > 32 or max(b - a for a, b in cut) <= 2
