import random
import re

from newslake.llm.decontaminate import (ItemAutomaton, benchmark_hits, remove_benchmark_text, words_of)

WORDS = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")


def plain_words(text):
    return WORDS.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute(text, items, window):
    words, hit, found = plain_words(text), set(), set()
    for item, content in items:
        own = plain_words(content)
        n = min(window, len(own))
        for k in range(len(own) - n + 1 if own else 0):
            for i in range(len(words) - n + 1):
                if words[i:i + n] == own[k:k + n]:
                    hit.update(range(i, i + n))
                    found.add(item)
    return len(words), hit, found


def test_words():
    text = "It's A-1 naïve\x7fÉté_x y {z}~ 中文"
    assert [w.decode() for w in words_of(text)] == plain_words(text)
    assert words_of(None) == []


def test_automaton_matches_brute_force():
    rng = random.Random(5)
    for _ in range(300):
        items = [(str(i), " ".join(rng.choice("abc") for _ in range(rng.randint(0, 9)))) for i in range(4)]
        text = " ".join(rng.choice("abcd") for _ in range(30))
        spans, found = ItemAutomaton(items, 4).scan(words_of(text))
        n, hit, want = brute(text, items, 4)
        assert {i for a, b in spans for i in range(a, b)} == hit and found == want
        assert sum(b - a for a, b in spans) == len(hit)


# Made-up rows: a passage from the first item, a whole short item, nulls, and a clashing column.
ITEMS = [(1, "one two three four five six seven eight nine ten eleven twelve"), (2, "short item"), (3, None),
         (None, "five six"), (1, "one two three four five six seven eight nine ten eleven twelve"), (20, "")]
DOCS = [(1, "Start, ONE two three; four five six seven eight nine ten eleven - " + "and more " * 20, "a"),
        (2, "nothing here", "b"), (3, None, "c"), (4, "", "d"), (5, "short item", "e"),
        (6, "a short, item b " + "word " * 9, "f")]


def test_hits_and_blocks(spark):
    docs = spark.createDataFrame(DOCS, "doc_id int, text string, hit_items string")
    items = spark.createDataFrame(ITEMS, "item_id int, text string")
    known = [(str(i), t) for i, t in ITEMS if i and t]
    for size in (200_000, 5):
        for r in benchmark_hits(docs, items, block_words=size).collect():
            n, hit, found = brute(r.text, known, 10)
            assert (r.n_words, {i for a, b in r.hit_spans for i in range(a, b)}, set(r.hit_items)) == (n, hit, found)


def test_removal(spark):
    docs = spark.createDataFrame(DOCS, "doc_id int, text string, n_chars string").withColumn("n_chars", docs_length())
    items = spark.createDataFrame(ITEMS, "item_id int, text string")
    out = {r.doc_id: r for r in remove_benchmark_text(docs, items).collect()}
    assert sorted(out) == [1, 2, 3, 4, 6]
    assert out[1].text == "Start,  - " + "and more " * 20 and out[1].n_chars == len(out[1].text)
    assert out[6].text == "a  b " + "word " * 9 and out[2].text == "nothing here" and out[3].text is None
    assert remove_benchmark_text(docs, items.limit(0)).count() == 6


def docs_length():
    from pyspark.sql import functions as F
    return F.length("text")
