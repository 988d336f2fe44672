import datetime as dt
import unicodedata
from collections import defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from table_checks import assert_same_rows, rows_of_spark, sf_dir

from newslake import model
from newslake.operators import graph
from newslake.plans import names


def load(folder, table):
    return pq.read_table(f"{folder}/{table}.parquet").to_pylist()


def stories_once(folder):
    seen = {}
    for r in load(folder, "materia"):
        seen.setdefault(r["CODMATERIA"], r)
    return list(seen.values())


def norm(t):
    if t is None:
        return None
    k = " ".join(unicodedata.normalize("NFC", t).split()).upper()
    return k or None


def loc_key(t):
    if t is None:
        return None
    d = "".join(c for c in unicodedata.normalize("NFD", t) if unicodedata.category(c) != "Mn")
    k = " ".join(d.split()).upper()
    return k or None


def blank(t):
    return t is None or t.strip(" \t\r\n") == ""


class UnionFind:
    def __init__(self):
        self.p = {}

    def find(self, x):
        self.p.setdefault(x, x)
        while self.p[x] != x:
            self.p[x] = self.p[self.p[x]]
            x = self.p[x]
        return x

    def union(self, a, b):
        ra, rb = self.find(a), self.find(b)
        if ra != rb:
            self.p[max(ra, rb)] = min(ra, rb)


def groups_of(uf, members):
    comp = defaultdict(list)
    for m in members:
        comp[uf.find(m)].append(m)
    return comp


FOLDER = "odd"


def test_namesakes(spark):
    d = sf_dir(FOLDER)
    g = defaultdict(list)
    for r in load(d, "usuario"):
        k = norm(r["US_NOME"])
        if k:
            g[k].append((r["CODUSUARIO"], r["US_NOME"]))
    exp = [(k, tuple(sorted({i for i, _ in v})), len({i for i, _ in v}), len({n for _, n in v}))
           for k, v in g.items() if len({i for i, _ in v}) >= 2]
    assert exp
    assert_same_rows(rows_of_spark(names.namesake_staff(spark, d)), exp)


def test_location_spelling_variants(spark):
    d = sf_dir(FOLDER)
    raw, rows = defaultdict(set), defaultdict(int)
    for r in load(d, "materia"):
        k = loc_key(r["MA_LOCAL"])
        if k:
            raw[k].add(r["MA_LOCAL"])
            rows[k] += 1
    exp = [(k, tuple(sorted(v)), rows[k]) for k, v in raw.items() if len(v) >= 2]
    assert exp
    assert_same_rows(rows_of_spark(names.location_spelling_variants(spark, d)), exp)


def test_slug_words_and_reuse(spark):
    import re
    d = sf_dir(FOLDER)
    s = stories_once(d)
    words = defaultdict(int)
    for r in s:
        if r["MA_DATA"] is None or r["MA_RETRANCA"] is None:
            continue
        k = norm(r["MA_RETRANCA"]) or ""
        for w in set(re.findall(r"[^\W_]+", k)):
            words[(r["MA_DATA"].year, w)] += 1
    assert_same_rows(rows_of_spark(names.slug_word_counts(spark, d)), [(y, w, n) for (y, w), n in words.items()])
    g = defaultdict(list)
    for r in s:
        if not blank(r["MA_RETRANCA"]):
            g[norm(r["MA_RETRANCA"])].append(r)
    exp = []
    for k, v in g.items():
        if len(v) >= 2:
            dates = [r["MA_DATA"] for r in v if r["MA_DATA"] is not None]
            exp.append((k, len(v), min(dates) if dates else None, max(dates) if dates else None,
                        len({r["MA_RETRANCA"] for r in v})))
    assert_same_rows(rows_of_spark(names.slug_reuse(spark, d)), exp)


def test_likely_duplicates(spark):
    d = sf_dir(FOLDER)
    g = defaultdict(list)
    for r in stories_once(d):
        if r["CODREPORTER"] is None or r["MA_DATA"] is None or blank(r["MA_RETRANCA"]):
            continue
        g[(r["CODREPORTER"], r["MA_DATA"].date(), norm(r["MA_RETRANCA"]))].append(r["CODMATERIA"])
    exp = [(i, min(v), len(v)) for v in g.values() if len(v) >= 2 for i in v]
    assert_same_rows(rows_of_spark(names.likely_duplicate_stories(spark, d)), exp)


def test_likely_duplicates_leave_out_odd_stories(spark, tmp_path):
    day, no_break_spaces = dt.datetime(2024, 5, 1, 9), "\u00a0\u00a0"
    stories = [(1, 7, day, "Chuva"), (2, 7, day.replace(hour=20), " chuva "), (2, 7, day.replace(hour=20), " chuva "),
               (3, 7, day, no_break_spaces), (4, 7, day, no_break_spaces), (5, None, day, "Chuva"), (6, None, day, "Chuva"),
               (7, 7, None, "Chuva"), (8, 7, None, "Chuva"), (9, 7, day, None), (10, 7, day, None), (11, 8, day, "Chuva"), (11, 8, day, "Chuva")]
    rows = [(story, reporter, None, None, None, None, None, date, None, slug, "I", day) for story, reporter, date, slug in stories]
    spark.createDataFrame(rows, model.SCHEMAS[model.STORY_TABLE]).write.parquet(str(tmp_path / "materia.parquet"))
    found = names.likely_duplicate_stories(spark, str(tmp_path))
    assert sorted(map(tuple, found.collect())) == [(1, 1, 2), (2, 1, 2)]


def test_likely_duplicates_normalise_each_slug_once(spark):
    plan = names.likely_duplicate_stories(spark, sf_dir("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("ArrowEvalPython") == 1
    assert plan.count("FileScan") == 2      # for the slugs and for the stories


@pytest.mark.parametrize("gap_hours", [72, 24 * 20])
def test_follow_up_chains_against_all_pairs(spark, gap_hours):
    d = sf_dir(FOLDER)
    g = defaultdict(list)
    for r in stories_once(d):
        if r["MA_DATA"] is None or r["CODMUNICIPIO"] is None or blank(r["MA_RETRANCA"]):
            continue
        g[(norm(r["MA_RETRANCA"]), r["CODMUNICIPIO"])].append((r["MA_DATA"], r["CODMATERIA"]))
    uf = UnionFind()
    members = []
    for v in g.values():
        for i, (ta, a) in enumerate(v):
            members.append(a)
            for tb, b in v[i + 1:]:
                if abs((ta - tb).total_seconds()) <= gap_hours * 3600:
                    uf.union(a, b)
    exp = [(i, min(c), len(c)) for c in groups_of(uf, members).values() if len(c) >= 2 for i in c]
    assert exp
    got = names.story_follow_up_chains(spark, d, gap_seconds=gap_hours * 3600)
    assert_same_rows(rows_of_spark(got), exp)


def lev1(a, b):
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    if len(a) > len(b):
        a, b = b, a
    return any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def test_location_clusters_against_all_pairs(spark):
    d = sf_dir(FOLDER)
    keys = sorted({k for r in load(d, "materia") if (k := loc_key(r["MA_LOCAL"])) and len(k) >= 5})
    uf = UnionFind()
    for i, a in enumerate(keys):
        for b in keys[i + 1:]:
            if lev1(a, b):
                uf.union(a, b)
    exp = [(k, min(c), len(c)) for c in groups_of(uf, keys).values() if len(c) >= 2 for k in c]
    assert exp
    assert_same_rows(rows_of_spark(names.location_variant_clusters(spark, d)), exp)


def test_long_keys_emit_variants_only_where_another_key_can_differ(spark):
    long = "".join(chr(97 + i * i % 23) for i in range(3000))
    near = [long, long[:1500] + "?" + long[1501:], long + "!", "ABCDE", "ABXDE", "BCDE9", "CDE9", "AABCDE"]
    alone = [str(i) * 2000 for i in range(10)]
    keys = spark.createDataFrame([(k,) for k in near + alone], "k string").withColumn("id", F.md5("k"))
    names_of = {r.id: r.k for r in keys.collect()}
    pieces = names._shared_pieces(keys).collect()
    assert {names_of[r.id] for r in pieces} == set(near)
    found = {frozenset((names_of[r.src], names_of[r.dst])) for r in names.edit_distance_one_edges(keys).collect()}
    assert found == {frozenset(p) for p in ((near[0], near[1]), (near[0], near[2]), ("ABCDE", "ABXDE"),
                                            ("BCDE9", "CDE9"), ("ABCDE", "AABCDE"))}


def test_crew_components_against_union_find(spark):
    d = sf_dir(FOLDER)
    staff = {r["CODUSUARIO"] for r in load(d, "usuario")}
    uf = UnionFind()
    for s in staff:
        uf.find(s)
    for r in stories_once(d):
        ids = [r[c] for c in ("CODREPORTER", "CODPRODUTOR", "CODCINEGRAFISTA") if r[c] in staff]
        for a in ids:
            for b in ids:
                uf.union(a, b)
    comps = groups_of(uf, staff)
    exp = [(i, min(c), len(c)) for c in comps.values() for i in c]
    assert_same_rows(rows_of_spark(names.crew_components(spark, d)), exp)


def test_pagerank_rounds_send_no_scores_through_the_driver(spark):
    trans = spark.createDataFrame([(1, 2, 1.0), (2, 1, 0.5), (2, 3, 0.5), (3, 2, 1.0)], "src long, dst long, p double")
    scores = spark.createDataFrame([(1, 0.25), (2, 0.5), (3, 0.25)], "v long, score double")
    after = graph._next_scores(trans, scores, 0.05, 0.85)
    assert "Broadcast" not in after._jdf.queryExecution().executedPlan().toString()
    assert {r.v: (round(r.score, 9), r.before) for r in after.collect()} == {
        1: (0.2625, 0.25), 2: (0.475, 0.5), 3: (0.2625, 0.25)}


def test_pagerank_against_numpy(spark):
    d = sf_dir(FOLDER)
    staff = {r["CODUSUARIO"] for r in load(d, "usuario")}
    w = defaultdict(float)
    for r in stories_once(d):
        a, b = r["CODREPORTER"], r["CODCINEGRAFISTA"]
        if a in staff and b in staff and a != b:
            w[(min(a, b), max(a, b))] += 1
    verts = sorted({v for e in w for v in e})
    ix = {v: i for i, v in enumerate(verts)}
    n = len(verts)
    m = np.zeros((n, n))
    for (a, b), x in w.items():
        m[ix[a], ix[b]] += x
        m[ix[b], ix[a]] += x
    p = m / m.sum(axis=1, keepdims=True)
    s = np.full(n, 1.0 / n)
    for _ in range(1000):
        s = 0.15 / n + 0.85 * (p.T @ s)
    got = {r.CODUSUARIO: r.SCORE for r in names.staff_pagerank(spark, d).collect()}
    assert set(got) == set(verts)
    assert abs(sum(got.values()) - 1) < 1e-9
    assert max(abs(got[v] - s[ix[v]]) for v in verts) < 1e-9
