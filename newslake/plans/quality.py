"""Data-quality jobs on the exported stories: counts, ordinals, copies,
missing labels, key integrity, validity rules and stage reconciliation.

Each check is one aggregation pass (``count_if`` per rule) whose single row
is unpivoted into one row per rule.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newslake import model
from newslake.functions.dates import ntz
from newslake.functions.text import is_blank
from newslake.operators.dedupe import deduplicate, fill_missing
from newslake.operators.ordinal import with_ordinal
from newslake.plans.stories import stories, with_stories
from newslake.sources.tables import read_table

FILLED_COLUMNS = ("PRODUTOR", "REPORTER", "CINEGRAFISTA", "MUNICIPIO", "TIPO_MATERIA",
                  "EDITORIA", "MA_LOCAL")


def _materia(spark, tables_dir):
    return read_table(spark, tables_dir, model.STORY_TABLE)


def count_stories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of exported story rows, repeats included (0 for an empty table)."""
    return _materia(spark, tables_dir).agg(F.count(F.lit(1)).alias("TOTAL"))


def number_stories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every story row with a gapless 0-based ``index`` in story-id order."""
    return with_ordinal(_materia(spark, tables_dir), "CODMATERIA", "index")


def deduplicate_stories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per story id; repeated export rows are exact copies."""
    return deduplicate(_materia(spark, tables_dir), ["CODMATERIA"])


def fill_missing_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Curated stories with null or blank labels and locations made explicit."""
    return fill_missing(stories(spark, tables_dir), FILLED_COLUMNS)


def _unpivot_one_row(df: DataFrame, names, key: str, value: str) -> DataFrame:
    return df.unpivot([], list(names), key, value)


def check_key_integrity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per story code: null codes, codes with no dimension row, repeated dimension keys.

    One pass over the stories with each dimension's distinct keys joined
    (size-checked broadcasts) gives all null and orphan counts; repeated keys
    come from one small aggregation per dimension. Nothing runs until the
    result is used.
    """
    fact = _materia(spark, tables_dir)
    stats = []
    joined = fact.select(*model.CODE_COLUMNS)
    for lk in model.LOOKUPS:
        keys = (read_table(spark, tables_dir, lk.table)
                               .select(F.col(lk.key).alias(f"__k_{lk.code}")).distinct()
                               .withColumn(f"__hit_{lk.code}", F.lit(True)))
        joined = joined.join(keys, joined[lk.code] == keys[f"__k_{lk.code}"], "left")
        stats += [
            F.count_if(F.col(lk.code).isNull()).alias(f"{lk.code}__nulls"),
            F.count_if(F.col(lk.code).isNotNull() & F.col(f"__hit_{lk.code}").isNull()).alias(f"{lk.code}__orphans"),
        ]
    counts = joined.agg(*stats)
    per_code = counts.select(F.explode(F.array(*[
        F.struct(F.lit(lk.code).alias("relation"), F.lit(lk.table).alias("table"),
                 F.col(f"{lk.code}__nulls").alias("nulls"), F.col(f"{lk.code}__orphans").alias("orphans"))
        for lk in model.LOOKUPS])).alias("r")).select("r.*")
    dups = None
    for table, key in sorted({(lk.table, lk.key) for lk in model.LOOKUPS}):
        d = (read_table(spark, tables_dir, table).groupBy(key).count().where(F.col("count") > 1)
             .agg(F.count(F.lit(1)).alias("duplicate_keys")).select(F.lit(table).alias("table"), "duplicate_keys"))
        dups = d if dups is None else dups.unionByName(d)
    return per_code.join(dups, "table").select(
        "relation", F.col("nulls").cast("bigint"), F.col("orphans").cast("bigint"),
        F.col("duplicate_keys").cast("bigint"))


VALIDITY_RULES = ("null_date", "date_out_of_range", "null_reporter", "blank_location",
                  "blank_slug", "repeated_id")


def check_story_validity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows breaking each validity rule; a row may break several."""
    m = _materia(spark, tables_dir)
    late = F.col("TIMESTAMP") + F.expr(f"INTERVAL {model.MAX_DAYS_AFTER_EXPORT} DAYS")
    per_row = m.agg(
        F.count_if(F.col("MA_DATA").isNull()).alias("null_date"),
        F.count_if((F.col("MA_DATA") < ntz(model.EARLIEST_STORY_DATE)) | (F.col("MA_DATA") > late)).alias("date_out_of_range"),
        F.count_if(F.col("CODREPORTER").isNull()).alias("null_reporter"),
        F.count_if(is_blank(F.col("MA_LOCAL"))).alias("blank_location"),
        F.count_if(is_blank(F.col("MA_RETRANCA"))).alias("blank_slug"),
    )
    repeated = (m.groupBy("CODMATERIA").agg(F.count(F.lit(1)).alias("n"))
                .agg(F.coalesce(F.sum(F.when(F.col("n") > 1, F.col("n"))), F.lit(0)).cast("bigint").alias("repeated_id")))
    rules = _unpivot_one_row(per_row, VALIDITY_RULES[:-1], "rule", "violations")
    rep = _unpivot_one_row(repeated, ["repeated_id"], "rule", "violations")
    return rules.unionByName(rep).select("rule", F.col("violations").cast("bigint"))


def reconcile(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Compare the multisets of ``key`` on two sides without joining them.

    Both sides are tagged and aggregated per key in one shuffle; missing and
    extra count surplus copies on one side.
    """
    tagged = (left.select(F.col(key).alias("__k"), F.lit(1).alias("__l"), F.lit(0).alias("__r"))
              .unionByName(right.select(F.col(key).alias("__k"), F.lit(0).alias("__l"), F.lit(1).alias("__r"))))
    per_key = tagged.groupBy("__k").agg(F.sum("__l").alias("l"), F.sum("__r").alias("r"))
    return per_key.agg(
        F.coalesce(F.sum("l"), F.lit(0)).cast("bigint").alias("left_rows"),
        F.coalesce(F.sum("r"), F.lit(0)).cast("bigint").alias("right_rows"),
        F.coalesce(F.sum(F.greatest(F.col("l") - F.col("r"), F.lit(0))), F.lit(0)).cast("bigint").alias("missing"),
        F.coalesce(F.sum(F.greatest(F.col("r") - F.col("l"), F.lit(0))), F.lit(0)).cast("bigint").alias("extra"),
    )


def reconcile_stages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Story ids of the export against the curated stories."""
    return reconcile(_materia(spark, tables_dir), stories(spark, tables_dir), "CODMATERIA")


# ---- Expected-result SQL (DuckDB dialect) ----

COUNT_STORIES_SQL = "SELECT COUNT(*) AS TOTAL FROM materia"

NUMBER_STORIES_SQL = (
    "SELECT *, CAST(row_number() OVER (ORDER BY CODMATERIA) - 1 AS BIGINT) AS \"index\" FROM materia")

DEDUPLICATE_STORIES_SQL = "SELECT DISTINCT * FROM materia"


def _blank_sql(col: str) -> str:
    return f"({col} IS NULL OR regexp_replace({col}, '[ \\t\\r\\n]', '', 'g') = '')"


FILL_MISSING_LABELS_SQL = with_stories(
    "SELECT CODMATERIA, "
    + ", ".join(
        f"CASE WHEN {_blank_sql(c)} THEN '{model.UNSPECIFIED}' ELSE {c} END AS {c}"
        for c in ("PRODUTOR", "REPORTER", "CINEGRAFISTA", "MUNICIPIO", "TIPO_MATERIA", "EDITORIA"))
    + ", MA_DATA, "
    + f"CASE WHEN {_blank_sql('MA_LOCAL')} THEN '{model.UNSPECIFIED}' ELSE MA_LOCAL END AS MA_LOCAL, "
    "MA_RETRANCA FROM stories")


def _integrity_sql(code: str, table: str, key: str) -> str:
    return (f"SELECT '{code}' AS relation, "
            f"(SELECT COUNT(*) FROM materia WHERE {code} IS NULL) AS nulls, "
            f"(SELECT COUNT(*) FROM materia WHERE {code} IS NOT NULL AND {code} NOT IN "
            f"(SELECT {key} FROM {table} WHERE {key} IS NOT NULL)) AS orphans, "
            f"(SELECT COUNT(*) FROM (SELECT {key} FROM {table} GROUP BY {key} HAVING COUNT(*) > 1)) AS duplicate_keys")


CHECK_KEY_INTEGRITY_SQL = " UNION ALL ".join(
    _integrity_sql(lk.code, lk.table, lk.key) for lk in model.LOOKUPS)

CHECK_STORY_VALIDITY_SQL = (
    "SELECT 'null_date' AS rule, COUNT(*) FILTER (WHERE MA_DATA IS NULL) AS violations FROM materia "
    "UNION ALL SELECT 'date_out_of_range', COUNT(*) FILTER (WHERE MA_DATA < TIMESTAMP '2000-01-01' "
    "OR MA_DATA > \"TIMESTAMP\" + INTERVAL 366 DAY) FROM materia "
    "UNION ALL SELECT 'null_reporter', COUNT(*) FILTER (WHERE CODREPORTER IS NULL) FROM materia "
    f"UNION ALL SELECT 'blank_location', COUNT(*) FILTER (WHERE {_blank_sql('MA_LOCAL')}) FROM materia "
    f"UNION ALL SELECT 'blank_slug', COUNT(*) FILTER (WHERE {_blank_sql('MA_RETRANCA')}) FROM materia "
    "UNION ALL SELECT 'repeated_id', COALESCE(SUM(n), 0) FROM "
    "(SELECT COUNT(*) AS n FROM materia GROUP BY CODMATERIA HAVING COUNT(*) > 1)")

RECONCILE_STAGES_SQL = with_stories(
    "SELECT SUM(l) AS left_rows, SUM(r) AS right_rows, "
    "SUM(greatest(l - r, 0)) AS missing, SUM(greatest(r - l, 0)) AS extra FROM ("
    "SELECT k, SUM(l) AS l, SUM(r) AS r FROM ("
    "SELECT CODMATERIA AS k, 1 AS l, 0 AS r FROM materia "
    "UNION ALL SELECT CODMATERIA, 0, 1 FROM stories) GROUP BY k)")
