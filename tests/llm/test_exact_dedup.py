import hashlib
import re

from newslake.llm.exact_dedup import drop_exact_copies, exact_copies

# Made-up rows: white-space variants, nulls, empty texts, a repeated row and a null id.
ROWS = [(5, "a  b\tc", "x"), (3, "a b c", "y"), (9, "a b c", "z"), (4, None, "n"), (6, "", "e"), (7, " ", "s"),
        (8, "alone", "q"), (8, "alone", "q"), (None, "a b c", "w"), (10, "a b c", "nb"), (11, "A b c", "up"),
        (12, "long " * 30000, "l"), (13, "long\n" * 30000, "l2")]


def brute(rows):
    groups = {}
    for i, (doc, text, _) in enumerate(rows):
        norm = re.sub(r"[\x20\x09-\x0D]+", " ", text or "")
        groups.setdefault(hashlib.sha256(norm.encode()).hexdigest(), []).append((doc is None, doc or 0, i, doc))
    out = []
    for sha, members in groups.items():
        first = min(members)
        out += [(m[3], first[3], len(members), m == first, sha) for m in members]
    return sorted(out, key=str)


def test_copies_match_brute_force(spark):
    docs = spark.createDataFrame(ROWS, "doc_id long, text string, text_sha256 string").repartition(3)
    got = sorted((tuple(r) for r in exact_copies(docs).collect()), key=str)
    assert got == brute(ROWS)


def test_a_full_filter_loses_nothing(spark):
    rows = [(i, f"text {i % 70000}", "") for i in range(100000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, again string")
    out = exact_copies(docs, max_filter_bits=32768)
    assert out.count() == 100000 and out.where("kept").count() == 70000
    assert out.where("group_size = 2 and keep_id >= 30000").count() == 0


def test_kept_documents_keep_their_columns(spark):
    docs = spark.createDataFrame(ROWS, "doc_id long, text string, kept string")
    out = drop_exact_copies(docs)
    assert out.columns == docs.columns
    assert sorted((r.doc_id, r.kept) for r in out.collect()) == [
        (3, "y"), (4, "n"), (7, "s"), (8, "q"), (10, "nb"), (11, "up"), (12, "l")]


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert exact_copies(docs).count() == 0 and drop_exact_copies(docs).count() == 0
