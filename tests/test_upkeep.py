import datetime as dt
import os

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F
from table_checks import assert_same_rows, duck_views, rows_of_duck, rows_of_spark, sf_dir

from newslake import model
from newslake.plans import upkeep
from newslake.session import materialize
from newslake.sources.tables import read_star, read_table
from newslake.streaming.state import BucketedTable


@pytest.mark.parametrize("runs", [1, 4])
def test_any_split_of_the_feed_gives_the_same_table(spark, duck, tmp_path, runs):
    folder = sf_dir("sf0.001")
    table, star = upkeep.curated_table(spark, str(tmp_path / "curated"), buckets=4), read_star(spark, folder)
    upkeep.start_curated(table, star)
    changes = read_table(spark, folder, model.CHANGE_TABLE)
    landed = sorted(r[0] for r in changes.select("LANDED_AT").collect())
    for run in range(1, runs + 1):
        until = landed[len(landed) * run // runs - 1]
        assert upkeep.update_curated(table, star, changes.where(F.col("LANDED_AT") <= F.lit(until).cast("timestamp_ntz"))) > 0
    want = rows_of_duck(duck_views(duck, folder), upkeep.UPDATED_STORIES_SQL)
    assert_same_rows(rows_of_spark(table.read().select(*model.CURATED_COLUMNS)), want)
    files = {f for _, _, names in os.walk(tmp_path) for f in names}
    assert upkeep.update_curated(table, star, changes) == 0
    assert files == {f for _, _, names in os.walk(tmp_path) for f in names}


def test_late_and_repeated_changes(spark, tmp_path):
    star = {name: spark.createDataFrame([], schema) for name, schema in model.SCHEMAS.items() if name in model.SOURCE_TABLES}
    table = upkeep.curated_table(spark, str(tmp_path), buckets=2)
    upkeep.start_curated(table, star)

    def changed(*rows):
        feed = [(seq, op, None, story, None, None, None, None, None, None, None, None, slug, dt.datetime(2025, 1, day))
                for seq, op, story, slug, day in rows]
        n = upkeep.update_curated(table, star, spark.createDataFrame(feed, model.SCHEMAS[model.CHANGE_TABLE]))
        return n, sorted((r.CODMATERIA, r.MA_RETRANCA) for r in table.read().collect())

    assert changed((5, "U", 1, "new", 2), (3, "I", 2, "b", 2)) == (2, [(1, "new"), (2, "b")])
    assert changed((4, "U", 1, "old", 3), (3, "I", 2, "b", 3)) == (0, [(1, "new"), (2, "b")])
    assert changed((6, "D", 1, None, 4)) == (1, [(2, "b")])
    assert changed((5, "U", 1, "new", 5), (4, "I", 3, "c", 5)) == (1, [(2, "b"), (3, "c")])
    assert changed((9, "I", 3, "before the last run", 1)) == (0, [(2, "b"), (3, "c")])


def test_only_stories_with_applied_changes_are_compared(spark, tmp_path, monkeypatch):
    folder, stored = sf_dir("sf0.001"), {}
    table, star = upkeep.curated_table(spark, str(tmp_path), buckets=2), read_star(spark, folder)
    upkeep.start_curated(table, star)

    def store(df, name):
        stored[name] = df._jdf.queryExecution().executedPlan().toString()
        return materialize(df, name)
    monkeypatch.setattr(upkeep, "materialize", store)
    assert upkeep.update_curated(table, star, read_table(spark, folder, model.CHANGE_TABLE)) > 0
    assert list(stored) == ["fresh-changes"]
    assert "IsNotNull(LAST_CHANGE_SEQ)" in stored["fresh-changes"]


def test_a_stopped_update_leaves_the_old_rows(spark, tmp_path):
    table = BucketedTable(spark, str(tmp_path), "id", "id BIGINT, x STRING", buckets=3)
    table.init(spark.range(20).withColumn("x", F.lit("old")))
    broken = spark.range(20).withColumn("x", F.lit("new")).withColumn("DELETED", F.lit(False))
    write = table._write

    def stop_midway(rows, progress):
        write(rows.withColumn("x", F.when(F.col("id") == 13, F.raise_error(F.lit("stopped")).cast("string")).otherwise(F.col("x"))), progress)
    table._write = stop_midway
    with pytest.raises(SparkRuntimeException):
        table.upsert(broken)
    assert {(r.id, r.x) for r in table.read().collect()} == {(i, "old") for i in range(20)}
    table._write = write
    table.upsert(broken.where("id < 5"))
    assert {(r.id, r.x) for r in table.read().collect()} == {(i, "new" if i < 5 else "old") for i in range(20)}
