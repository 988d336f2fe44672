import random
import tempfile

from pyspark.sql import functions as F
from newslake import model
from newslake.operators.dedupe import deduplicate, fill_missing
from newslake.operators.partitioning import spread
from newslake.operators.ranking import preview
from newslake.operators.star import rename
from newslake.sources.tables import read_table


def test_deduplicate_by_order_keeps_first_row_per_key(spark):
    # Made-up rows: key 1 has three versions, key 2 one, key 3 a null order value.
    df = spark.createDataFrame([(1, 3, "c"), (1, 1, "a"), (1, 2, "b"), (2, 5, "x"), (3, None, "n"), (3, 0, "z")],
                               "k INT, t INT, v STRING")
    out = {r.k: (r.t, r.v) for r in deduplicate(df, ["k"], order_by=["t"]).collect()}
    assert out == {1: (1, "a"), 2: (5, "x"), 3: (None, "n")}
    assert deduplicate(df, ["k"], order_by=["t"]).columns == df.columns


def test_fill_missing_with_per_column_defaults(spark):
    df = spark.createDataFrame([(None, " \t"), ("x", " y ")], "a STRING, b STRING")
    out = fill_missing(df, {"a": "?", "b": "-"}).collect()
    assert [(r.a, r.b) for r in out] == [("?", "-"), ("x", " y ")]


def test_preview_and_rename(spark):
    df = spark.range(100).withColumnRenamed("id", "n")
    assert [r.n for r in preview(df, 5, [F.col("n").desc()]).collect()] == [99, 98, 97, 96, 95]
    assert preview(df, 7).count() == 7
    assert rename(df, {"n": "m"}).columns == ["m"]


def test_components_of_a_long_path_take_few_rounds(spark, monkeypatch):
    from newslake.operators import graph
    rng, n, rounds, step = random.Random(1), 2000, [], graph._stars
    ids = rng.sample(range(n), n)
    monkeypatch.setattr(graph, "_stars", lambda e: rounds.append(1) or step(e))
    edges = spark.createDataFrame(list(zip(ids, ids[1:])) + [(n, n), (n + 1, n + 2), (n + 2, n + 1)], "src long, dst long")
    got = graph.connected_components(spark.range(n + 4), edges).collect()
    assert sorted(map(tuple, got)) == [(i, 0) for i in range(n)] + [(n, n), (n + 1, n + 1), (n + 2, n + 1), (n + 3, n + 3)]
    assert len(rounds) < 24


def test_spread_does_not_run_a_shuffle_to_count_its_partitions(spark):
    rows = spark.range(8).select(F.when(F.col("id") < 8, F.raise_error(F.lit("was run"))).cast("string").alias("x")).distinct()
    assert spread(rows) is rows
    few = spark.range(8, numPartitions=1)
    assert spread(few, 4).rdd.getNumPartitions() == 4
