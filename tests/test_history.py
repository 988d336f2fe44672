import pytest

from table_checks import assert_same_rows, duck_views, rows_of_duck, rows_of_spark, sf_dir
from newslake.plans import history

CASES = [
    (history.apply_story_changes, history.APPLY_STORY_CHANGES_SQL),
    (history.stories_as_of, history.STORIES_AS_OF_SQL),
    (history.changes_per_story, history.CHANGES_PER_STORY_SQL),
    (history.story_versions, history.STORY_VERSIONS_SQL),
    (history.change_landing_delay, history.CHANGE_LANDING_DELAY_SQL),
    (history.reporter_reassignments, history.REPORTER_REASSIGNMENTS_SQL),
]


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_history_matches_sql(spark, duck, fn, sql, folder):
    d = sf_dir(folder)
    duck_views(duck, d)
    assert_same_rows(rows_of_spark(fn(spark, d)), rows_of_duck(duck, sql))


def test_changes_apply_in_sequence_order(spark):
    cols = "CODMATERIA BIGINT, CODREPORTER BIGINT, CODPRODUTOR BIGINT, CODCINEGRAFISTA BIGINT, " \
           "CODMUNICIPIO BIGINT, CODEDITORIA BIGINT, CODTIPOMATERIA BIGINT, MA_DATA TIMESTAMP_NTZ, " \
           "MA_LOCAL STRING, MA_RETRANCA STRING"
    base = spark.createDataFrame([(1, 10, None, None, None, None, None, None, "A", "S1"),
                                  (2, 20, None, None, None, None, None, None, "B", "S2")], cols)
    ch_cols = "CHANGE_SEQ BIGINT, Op STRING, TIMESTAMP TIMESTAMP_NTZ, " + cols + ", LANDED_AT TIMESTAMP_NTZ"

    def ch(seq, op, id_, rep):
        return (seq, op, None, id_, rep, None, None, None, None, None, None, None, "x", None)
    # Made-up changes for the test, delivered out of order and twice: delete
    # then re-insert of 1, update of unknown 3, delete of 2.
    changes = spark.createDataFrame([ch(5, "I", 1, 11), ch(3, "D", 1, None), ch(3, "D", 1, None),
                                     ch(4, "U", 3, 33), ch(6, "D", 2, None), ch(1, "U", 2, 22)], ch_cols)
    out = {r.CODMATERIA: (r.CODREPORTER, r.LAST_CHANGE_SEQ)
           for r in history.apply_changes(base, changes).collect()}
    assert out == {1: (11, 5), 3: (33, 4)}
    again = history.apply_changes(history.apply_changes(base, changes), changes)
    assert {r.CODMATERIA: (r.CODREPORTER, r.LAST_CHANGE_SEQ) for r in again.collect()} == out


def test_story_table_replaced_and_rerun_is_stable(spark):
    import tempfile
    d = sf_dir("odd")
    table = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/stories"
    first = rows_of_spark(history.apply_story_changes(spark, d, None))
    from newslake.operators.dedupe import deduplicate
    from newslake.sources.tables import read_table
    from pyspark.sql import functions as F
    export = deduplicate(read_table(spark, d, "materia").select(*history.model.STORY_COLUMNS))
    export.withColumn("LAST_CHANGE_SEQ", F.lit(None).cast("bigint")).write.parquet(table)
    once = rows_of_spark(history.apply_story_changes(spark, d, table))
    twice = rows_of_spark(history.apply_story_changes(spark, d, table))
    assert_same_rows(once, first)
    assert_same_rows(twice, first)
