"""Comparing, profiling, sharing and summing up tables, on rows worked out by hand."""

import datetime as dt
import hashlib
import hmac
from itertools import chain, combinations

import pytest
from table_checks import assert_same_rows, duck_views, rows_of_duck, rows_of_spark, sf_dir

from newslake import model
from newslake.operators.differences import differences
from newslake.plans import activity, coverage, history, profile, sharing
from newslake.sources.tables import read_star


def test_differences(spark):
    old = [(1, "a", None), (2, "a", 1), (3, None, 2), (4, "é", 3), (5, "gone", 0)]
    new = [(1, "a", None), (2, "A", 1), (3, "", None), (4, "é", 3), (6, "new", 0)]
    old, new = (spark.createDataFrame(x, "id long, s string, n int") for x in (old, new))

    def found(a, b):
        return {r.id: (r.CHANGE, r.CHANGED_COLUMNS) for r in differences(a, b, "id", ["s", "n"]).collect()}
    same = {2: ("changed", ["s"]), 3: ("changed", ["s", "n"]), 4: ("changed", ["s"])}
    assert found(old, new) == same | {5: ("removed", []), 6: ("added", [])}
    assert found(new, old) == same | {5: ("added", []), 6: ("removed", [])}


@pytest.mark.parametrize("job, sql", [(history.compare_snapshots, history.COMPARE_SNAPSHOTS_SQL),
                                      (coverage.dashboard_summary, coverage.DASHBOARD_SUMMARY_SQL)])
def test_matches_sql(spark, duck, job, sql):
    assert_same_rows(rows_of_spark(job(spark, sf_dir())), rows_of_duck(duck_views(duck, sf_dir()), sql))


def test_profile(spark):
    t = dt.datetime
    rows = [(9, "b", True, t(2024, 5, 1, 10, 0, 0)), (10, " \n", False, t(2024, 5, 1, 10, 0, 0, 120000)), (-10, "", None, None),
            (None, None, True, t(999, 1, 1)), (9, "é", True, None), (9, "B", True, None)]
    df = spark.createDataFrame(rows, "n int, s string, b boolean, t timestamp_ntz")
    got = {r.column_name: tuple(r)[1:] for r in profile.profile(df).collect()}
    assert got == {"n": (6, 1, None, 3, "-10", "10"), "s": (6, 1, 2, 5, "", "é"), "b": (6, 1, None, 2, "false", "true"),
                   "t": (6, 3, None, 3, "0999-01-01 00:00:00", "2024-05-01 10:00:00.12")}
    empty = {r.column_name: tuple(r)[1:] for r in profile.profile(df.limit(0)).collect()}
    assert empty == {c: (0, 0, 0 if c == "s" else None, 0, None, None) for c in "nsbt"}
    assert profile.profile_source_tables(spark, sf_dir("sf0.001")).count() == 23


def test_profile_sorts_no_values(spark):
    df = spark.createDataFrame([(1, "a")], "n int, s string")
    plan = profile.profile(df)._jdf.queryExecution().executedPlan().toString()
    assert "Sort [" not in plan and "Generate" not in plan


def test_every_subset_of_dimensions(spark):
    rows = [(2024, "X", None, "T", "Ana", "Bo"), (2024, "X", None, "T", "Ana", "Cy"), (None, "X", "D", "T", None, "Bo"), (2024, "X", None, "T", "Ana", "Bo")]
    got = coverage.subtotals(spark.createDataFrame(rows, "ANO int, MUNICIPIO string, EDITORIA string, TIPO_MATERIA string, REPORTER string, CINEGRAFISTA string"))
    want, names = set(), coverage.DASHBOARD_DIMENSIONS
    for subset in chain.from_iterable(combinations(range(4), n) for n in range(5)):
        for group in {tuple(r[i] for i in subset) for r in rows}:
            own = [r for r in rows if tuple(r[i] for i in subset) == group]
            shown = [dict(zip(subset, group)).get(i) for i in range(4)]
            want.add((",".join(names[i] for i in subset), *shown, len(own), len({r[4] for r in own} - {None}), len({r[5] for r in own} - {None})))
    assert sorted(map(tuple, got.collect()), key=str) == sorted(want, key=str)


def test_pseudonyms(spark, tmp_path):
    star, secret = read_star(spark, sf_dir("sf0.001")), b"made up for this test only"
    shared = sharing.stories_without_names(star, secret)
    assert shared.columns == list(sharing.SHARED_COLUMNS) and "made up" not in shared._jdf.queryExecution().toString()
    stories = star[model.STORY_TABLE]
    for code, name in (("CODREPORTER", "REPORTER"), ("CODPRODUTOR", "PRODUTOR")):
        want = {None if c is None else hmac.new(secret, str(c).encode(), hashlib.sha256).hexdigest()[:32]: n
                for c, n in stories.join(star["editoria"], "CODEDITORIA", "left").groupBy(code).count().collect()}
        assert {r[0]: r[1] for r in shared.groupBy(name).count().collect()} == want
    other = sharing.share_stories_without_names(spark, sf_dir("sf0.001"), folder=str(tmp_path / "shared"))
    assert other.select("REPORTER").intersect(shared.select("REPORTER")).where("REPORTER is not null").isEmpty()
    with pytest.raises(ValueError):
        sharing.stories_without_names(star, b"short")


def test_account_findings(spark):
    end = dt.datetime(2025, 6, 30)
    stories = [(1, 1, 1, None, end - dt.timedelta(days=180)), (1, 1, 1, None, end - dt.timedelta(days=180)), (2, 2, None, 3, end - dt.timedelta(days=181)),
               (3, 4, None, None, end + dt.timedelta(days=1)), (4, 5, 5, 5, end), (5, None, None, 2, dt.datetime(1900, 1, 1))]
    stories = spark.createDataFrame([(*r, end) for r in stories], "CODMATERIA long, CODREPORTER long, CODPRODUTOR long, CODCINEGRAFISTA long, "
                                    "MA_DATA timestamp_ntz, TIMESTAMP timestamp_ntz")
    staff = spark.createDataFrame([(i, None, f"u{i}", i not in (1, 3, 5) if i < 6 else None) for i in range(1, 7)], model.SCHEMAS[model.STAFF_TABLE])
    got = {r.CODUSUARIO: tuple(r)[3:] for r in activity.account_findings(stories, staff).collect()}
    assert got == {1: ("inactive_in_use", 1, end - dt.timedelta(days=180)), 2: ("idle", 0, end - dt.timedelta(days=181)),
                   4: ("idle", 0, None), 5: ("inactive_in_use", 1, end)}
    assert {r.FINDING for r in activity.account_findings(stories.limit(0), staff).collect()} == {"idle"}


def test_subtotals_multiply_rows_only_after_moving_them(spark):
    rows = spark.createDataFrame([(2024, "A", "B", "C", "ANA", "RUI")],
                                 "ANO int, MUNICIPIO string, EDITORIA string, TIPO_MATERIA string, REPORTER string, CINEGRAFISTA string")
    plan = coverage.subtotals(rows)._jdf.queryExecution().executedPlan().toString()
    assert "Expand" not in plan
    assert plan.count("hashpartitioning(REPORTER") == plan.count("hashpartitioning(CINEGRAFISTA") == 1


def test_staff_are_counted_by_name(spark, duck, tmp_path):
    staff = [(1, "Ana"), (2, "Ana"), (3, "ana"), (4, None), (5, "Rui"), (5, "Eva"), (6, "Eva"), (7, None), (None, "Ana")]
    numbered = [r.US_NOME for r in coverage.number_names(spark.createDataFrame(
        [(i, name, None, True) for i, name in staff], model.SCHEMAS[model.STAFF_TABLE]).coalesce(1)).orderBy("CODUSUARIO", "US_NOME").collect()]
    assert numbered.count(None) == 2 and len(set(numbered) - {None}) == 4

    day = dt.datetime(2024, 5, 1)
    stories = [(1, 1, 5), (1, 1, 5), (2, 2, 6), (3, 3, 4), (4, 4, None), (5, None, 99), (6, 5, 5), (7, 7, 1)]
    tables = {model.STORY_TABLE: [(story, reporter, None, operator, 1, 6, 1, day, None, None, "I", day) for story, reporter, operator in stories],
              model.STAFF_TABLE: [(i, name, None, True) for i, name in staff], model.CITY_TABLE: [(1, "X", "SP")],
              model.DESK_TABLE: [(6, "A"), (6, "B")], model.TYPE_TABLE: [(2, "T")]}
    for name, rows in tables.items():
        spark.createDataFrame(rows, model.SCHEMAS[name]).write.parquet(str(tmp_path / f"{name}.parquet"))
        duck.execute(f"CREATE OR REPLACE VIEW {name} AS SELECT * FROM read_parquet('{tmp_path}/{name}.parquet/*.parquet')")
    got = rows_of_spark(coverage.dashboard_summary(spark, str(tmp_path)))
    assert_same_rows(got, rows_of_duck(duck, coverage.DASHBOARD_SUMMARY_SQL))
    assert [r[-2:] for r in got if r[0] == ""] == [(4, 3)]      # Ana, ana, Rui and Eva; Rui, Eva and Ana
