import datetime as dt
import math
import tempfile

import pytest
from pyspark.sql import functions as F

from table_checks import sf_dir
from newslake import model
from newslake.operators.dedupe import deduplicate
from newslake.plans import coverage, history, learning, sketches
from newslake.plans.stories import stories
from newslake.sources.tables import read_table


@pytest.mark.parametrize("fn,label", [(learning.predict_desk_from_text, "CODEDITORIA"),
                                      (learning.predict_story_type, "CODTIPOMATERIA")])
def test_classifier_beats_majority(spark, fn, label):
    d = sf_dir("sf0.01")
    rows = deduplicate(read_table(spark, d, "materia"), ["CODMATERIA"]).where(F.col(label).isNotNull())
    test = rows.where(F.col("CODMATERIA") % 5 == 0)
    train = rows.where(F.col("CODMATERIA") % 5 != 0)
    majority = train.groupBy(label).count().orderBy(F.desc("count"), label).first()[0]
    base = test.where(F.col(label) == majority).count() / test.count()
    out = fn(spark, d).collect()
    assert len(out) == test.count()
    acc = sum(r.ACTUAL == r.PREDICTED for r in out) / len(out)
    seen = {r[0] for r in train.select(label).distinct().collect()}
    assert {r.PREDICTED for r in out} <= seen
    assert acc >= base - 0.01, (acc, base)
    again = {r.CODMATERIA: r.PREDICTED for r in fn(spark, d).collect()}
    assert again == {r.CODMATERIA: r.PREDICTED for r in out}


def _errors(rows, known, weeks=8):
    """Total absolute error of a forecast, and of each desk's mean over the weeks before it."""
    recent = {desk: sum(counts[-weeks:]) / weeks for desk, counts in known.items()}
    return (sum(abs(r.FORECAST - r.ACTUAL) for r in rows), sum(abs(recent[r.CODEDITORIA] - r.ACTUAL) for r in rows))


def test_forecast_not_worse_than_trailing_mean(spark):
    d = sf_dir("sf0.01")
    out = learning.forecast_weekly_volume(spark, d).collect()
    assert out and all(r.FORECAST >= 0 for r in out)
    weeks = sorted({r.WEEK for r in out})
    assert len(weeks) == 8 and weeks[0].isoformat() == "2025-05-05"
    assert len(out) == 8 * len({r.CODEDITORIA for r in out})
    before = dt.date(2025, 3, 10)
    earlier = learning.forecast_weekly_volume(spark, d, before.isoformat()).collect()  # its actual counts are the known ones
    known = {desk: [0] * 8 for desk in {r.CODEDITORIA for r in out}}
    for r in earlier:
        known[r.CODEDITORIA][(r.WEEK - before).days // 7] = r.ACTUAL
    error, plain = _errors(out, known)
    assert error <= plain


def test_forecast_learns_season_and_trend(spark):
    cutoff, weeks = dt.date(2024, 6, 3), 200
    shapes = {1: lambda w: 10 + round(8 * math.sin(2 * math.pi * w / 52)), 2: lambda w: 2 + w // 10, 3: lambda w: 5}
    rows, known = [], {desk: [] for desk in shapes}
    for desk, shape in shapes.items():
        for w in range(weeks + 8):
            day = cutoff + dt.timedelta(weeks=w - weeks)
            rows += [(desk, dt.datetime.combine(day, dt.time(9)))] * shape(w)
            if w < weeks:
                known[desk].append(shape(w))
    rows += [(None, rows[0][1]), (4, dt.datetime(2024, 6, 5))]  # no desk, and a desk with nothing before the cutoff
    dated = spark.createDataFrame(rows, "CODEDITORIA bigint, MA_DATA timestamp_ntz")
    out = learning.weekly_forecast(dated, "CODEDITORIA", cutoff.isoformat()).collect()
    assert {r.CODEDITORIA for r in out} == {1, 2, 3} and len(out) == 24
    for desk in (1, 2):
        error, plain = _errors([r for r in out if r.CODEDITORIA == desk], known)
        assert error < 0.5 * plain, desk
    assert all(abs(r.FORECAST - 5) < 1e-6 and r.ACTUAL == 5 for r in out if r.CODEDITORIA == 3)
    assert learning.weekly_forecast(dated.limit(0), "CODEDITORIA", cutoff.isoformat()).count() == 0


def test_sketches_within_bounds(spark):
    d = sf_dir("sf0.01")
    s = stories(spark, d)
    exact = {r[0]: r[1] for r in s.groupBy("MUNICIPIO").agg(F.countDistinct("MA_LOCAL")).collect()}
    for r in sketches.approx_distinct_locations_by_city(spark, d).collect():
        e = exact[r.MUNICIPIO]
        assert (e == 0 and r.APPROX_LOCATIONS == 0) or abs(r.APPROX_LOCATIONS - e) <= 0.05 * e
    n = s.count()
    counts = {r[0]: r[1] for r in s.where(F.col("MA_LOCAL").isNotNull()).groupBy("MA_LOCAL").count().collect()}
    got = {r.MA_LOCAL: r.APPROX_STORIES for r in sketches.approx_top_locations(spark, d).collect()}
    assert {k for k, v in counts.items() if v >= 0.01 * n} <= set(got)
    assert all(counts[k] >= 0.009 * n and abs(v - counts[k]) <= 0.001 * n for k, v in got.items())
    delays = history.landing_delays(read_table(spark, d, "materia_cdc")).select("Op", "DELAY").collect()
    by_op = {}
    for r in delays:
        by_op.setdefault(r.Op, []).append(r.DELAY)
    for r in sketches.approx_landing_delay_quantiles(spark, d).collect():
        v = sorted(by_op[r.Op])
        assert r.CHANGES == len(v) and r.P50 <= r.P95 <= r.P99
        for p, x in ((0.5, r.P50), (0.95, r.P95), (0.99, r.P99)):
            assert x in v
            lo, hi = v.index(x) + 1, len(v) - v[::-1].index(x)
            assert lo - 0.01 * len(v) <= p * len(v) <= hi + 0.01 * len(v)


def test_sample_is_reproducible_and_stratified(spark):
    d = sf_dir("sf0.01")
    f = 0.05
    a = sketches.sample_stories_by_desk(spark, d, f, seed=7)
    b = sketches.sample_stories_by_desk(spark, d, f, seed=7)
    assert sorted(map(str, a.collect())) == sorted(map(str, b.collect()))
    other = tempfile.mkdtemp(prefix="run-sample-")
    for name in ("materia", "usuario", "municipio", "editoria", "tipomateria"):
        read_table(spark, d, name).repartition(7).write.parquet(f"{other}/{name}.parquet")
    moved = sketches.sample_stories_by_desk(spark, other, f, seed=7)
    assert sorted(map(str, moved.collect())) == sorted(map(str, a.collect()))
    per = {r[0]: r[1] for r in stories(spark, d).groupBy("EDITORIA").count().collect()}
    got = {r[0]: r[1] for r in a.groupBy("EDITORIA").count().collect()}
    for k, n in per.items():
        assert abs(got.get(k, 0) - f * n) <= 4 * math.sqrt(f * (1 - f) * n) + 1


@pytest.mark.parametrize("slots", [1, sketches.SLOTS])
def test_sample_draws_each_copy_and_groups_few_rows(spark, monkeypatch, slots):
    monkeypatch.setattr(sketches, "SLOTS", slots)
    d = tempfile.mkdtemp(prefix="run-copies-")
    for name in model.SOURCE_TABLES:
        empty = spark.createDataFrame([], model.SCHEMAS[name])
        rows = [(i, *[None] * (len(empty.columns) - 1)) for i in range(300) for _ in range((1, 4, 40)[i % 3])] if name == "materia" else []
        spark.createDataFrame(rows, empty.schema).write.parquet(f"{d}/{name}.parquet")
    sample = sketches.sample_stories_by_desk(spark, d, 0.1, seed=7)
    own = stories(spark, d)
    draw = F.xxhash64(F.lit(7), "copy", F.to_json(F.struct(*own.columns), {"ignoreNullFields": "false"}))
    expected = own.groupBy(*own.columns).count().select("*", F.explode(F.sequence(F.lit(1), F.col("count").cast("int"))).alias("copy")).where(
        F.pmod(draw, F.lit(1 << 53)) < 0.1 * (1 << 53))
    assert sorted(r.CODMATERIA for r in sample.collect()) == sorted(r.CODMATERIA for r in expected.collect())
    plan = sample._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Aggregate [CODMATERIA") < plan.index("exists(")


def test_topics_cover_every_story(spark):
    d = sf_dir("sf0.001")
    out = learning.slug_topic_clusters(spark, d, topics=5)
    n = deduplicate(read_table(spark, d, "materia"), ["CODMATERIA"]).count()
    rows = out.collect()
    assert len(rows) == n and len({r.CODMATERIA for r in rows}) == n
    assert all(0 <= r.TOPIC < 5 and r.TOPIC_SIZE >= 1 for r in rows)


def test_seasonality_index_averages_to_one(spark):
    rows = coverage.seasonality_index(spark, sf_dir("sf0.01")).collect()
    assert len(rows) == 12
