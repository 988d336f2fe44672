"""Story history from the export and the change feed.

The feed may deliver a change twice and out of order; changes are applied
by sequence number, never by arrival. The state of a story after all changes
is its highest-sequence change (or its export row when it has none), so
merging is one partial aggregation (``max_by``) over export rows and changes
together, instead of replaying changes one by one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from newslake import model
from newslake.functions.dates import ntz, seconds_between
from newslake.operators.dedupe import deduplicate
from newslake.operators.differences import differences
from newslake.operators.ordinal import rank_within_groups
from newslake.sources.tables import read_table

STORY_FIELDS = model.STORY_COLUMNS[1:]          # the nine columns a change sets
DEFAULT_AS_OF = "2025-10-01 00:00:00"


def collapse_changes(changes: DataFrame) -> DataFrame:
    """One row per CHANGE_SEQ (repeated deliveries are exact copies)."""
    return deduplicate(changes, ["CHANGE_SEQ"])


def apply_changes(stories: DataFrame, changes: DataFrame) -> DataFrame:
    """Merge a change feed into a story table.

    ``stories`` has the ten story columns and optionally LAST_CHANGE_SEQ
    (null when absent). Each story ends in the state of its highest-sequence
    event, where a table row ranks by its LAST_CHANGE_SEQ (lowest when null)
    and a change by its CHANGE_SEQ: I and U set the story (inserting unknown
    ids), D removes it. Repeated rows and deliveries are copies, so they need
    no separate dedupe, and reapplying the same changes changes nothing.

    The whole merge is one aggregation (``max_by``, combined map-side) over
    the union of table rows and changes: one shuffle, and a story changed
    many times never needs its changes in one place.
    """
    if "LAST_CHANGE_SEQ" not in stories.columns:
        stories = stories.withColumn("LAST_CHANGE_SEQ", F.lit(None).cast("bigint"))
    table_rows = stories.select(
        "CODMATERIA", F.coalesce(F.col("LAST_CHANGE_SEQ"), F.lit(-(2 ** 63))).alias("__rank"),
        F.lit("T").alias("__op"), *STORY_FIELDS, "LAST_CHANGE_SEQ")
    change_rows = changes.select(
        "CODMATERIA", F.col("CHANGE_SEQ").alias("__rank"), F.col("Op").alias("__op"), *STORY_FIELDS,
        F.col("CHANGE_SEQ").alias("LAST_CHANGE_SEQ"))
    events = table_rows.unionByName(change_rows)
    last = events.groupBy("CODMATERIA").agg(
        F.max_by(F.struct("__op", *STORY_FIELDS, "LAST_CHANGE_SEQ"), F.col("__rank")).alias("e"))
    return last.where(F.col("e.__op") != "D").select(
        "CODMATERIA", *[F.col(f"e.{c}").alias(c) for c in STORY_FIELDS], F.col("e.LAST_CHANGE_SEQ"))


def _export(spark, tables_dir):
    return deduplicate(read_table(spark, tables_dir, model.STORY_TABLE), ["CODMATERIA"])


def _changes(spark, tables_dir):
    return read_table(spark, tables_dir, model.CHANGE_TABLE)


MERGED_SCHEMA = (", ".join(f.strip() for f in model.SCHEMAS[model.STORY_TABLE].split(",")
                           if f.split()[0] not in model.LOAD_COLUMNS) + ", LAST_CHANGE_SEQ BIGINT")


def apply_story_changes(spark: SparkSession, tables_dir: str, story_table: str | None = None) -> DataFrame:
    """Merge the whole change feed into the story table at ``story_table``.

    The table is replaced by the merged result; running it again with the same
    changes leaves it unchanged. Without a table, the exported stories and the
    changes are merged into a new one, which is written once.
    """
    from newslake.session import work_dir
    from newslake.sources.lake import write_parquet
    if story_table is not None:
        return merge_into_table(spark, story_table, _changes(spark, tables_dir))
    story_table = work_dir(spark, "stories")
    export = read_table(spark, tables_dir, model.STORY_TABLE).select(*model.STORY_COLUMNS)
    write_parquet(apply_changes(export, _changes(spark, tables_dir)), story_table)
    return spark.read.schema(MERGED_SCHEMA).parquet(story_table)


def merge_into_table(spark: SparkSession, story_table: str, changes: DataFrame) -> DataFrame:
    """Replace the Parquet story table at ``story_table`` with the merged result.

    The current table is checkpointed first so the folder can be overwritten.
    """
    from newslake.session import checkpoint_root
    from newslake.sources.lake import write_parquet
    checkpoint_root(spark)
    current = spark.read.schema(MERGED_SCHEMA).parquet(story_table)
    merged = apply_changes(current, changes).checkpoint(eager=True)
    write_parquet(merged, story_table)
    return spark.read.schema(MERGED_SCHEMA).parquet(story_table)


def stories_as_of(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The story table as it stood at ``as_of``: export rows and changes committed by then."""
    t = ntz(as_of)
    export = read_table(spark, tables_dir, model.STORY_TABLE).where(F.col("TIMESTAMP") <= t)
    changes = _changes(spark, tables_dir).where(F.col("TIMESTAMP") <= t)
    return apply_changes(export.select(*model.STORY_COLUMNS), changes)


def compare_snapshots(spark: SparkSession, tables_dir: str, old=DEFAULT_AS_OF, new="2025-11-01 00:00:00") -> DataFrame:
    """Stories added, removed or changed between two moments, and in which columns."""
    return differences(stories_as_of(spark, tables_dir, old), stories_as_of(spark, tables_dir, new), "CODMATERIA", STORY_FIELDS)


def changes_per_story(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per story in the feed: counts per operation, first and last change, last
    operation, and whether the export holds the story."""
    c = collapse_changes(_changes(spark, tables_dir))
    per = c.groupBy("CODMATERIA").agg(
        F.count_if(F.col("Op") == "I").alias("INSERTS"),
        F.count_if(F.col("Op") == "U").alias("UPDATES"),
        F.count_if(F.col("Op") == "D").alias("DELETES"),
        F.min("TIMESTAMP").alias("FIRST_CHANGE"),
        F.max("TIMESTAMP").alias("LAST_CHANGE"),
        F.max_by("Op", "CHANGE_SEQ").alias("LAST_OP"))
    ids = read_table(spark, tables_dir, model.STORY_TABLE).select(F.col("CODMATERIA").alias("__id")).distinct()
    joined = per.join(ids.withColumn("__in", F.lit(True)), per["CODMATERIA"] == ids["__id"], "left")
    return joined.select("CODMATERIA", "INSERTS", "UPDATES", "DELETES", "FIRST_CHANGE", "LAST_CHANGE",
                         "LAST_OP", F.coalesce(F.col("__in"), F.lit(False)).alias("IN_EXPORT"))


def versions(export: DataFrame, changes: DataFrame) -> DataFrame:
    """Dated versions of every story (type-2 history).

    Events per story: the export row (at its TIMESTAMP), then changes by
    sequence. Export rows and I/U changes open a version; every event closes
    the version before it.
    """
    ev_export = export.select(
        "CODMATERIA", *STORY_FIELDS, F.col("TIMESTAMP").alias("__t"),
        F.lit(None).cast("bigint").alias("CHANGE_SEQ"), F.lit(True).alias("__opens"), F.lit(0).alias("__kind"))
    ev_changes = collapse_changes(changes).select(
        "CODMATERIA", *STORY_FIELDS, F.col("TIMESTAMP").alias("__t"), "CHANGE_SEQ",
        F.col("Op").isin("I", "U").alias("__opens"), F.lit(1).alias("__kind"))
    events = ev_export.unionByName(ev_changes)
    w = Window.partitionBy("CODMATERIA").orderBy("__kind", "CHANGE_SEQ")
    events = events.withColumn("VALID_TO", F.lead("__t").over(w))
    opened = events.where(F.col("__opens"))
    wv = Window.partitionBy("CODMATERIA").orderBy("__kind", "CHANGE_SEQ")
    return opened.select(
        "CODMATERIA", F.row_number().over(wv).cast("int").alias("VERSION"), *STORY_FIELDS,
        F.col("__t").alias("VALID_FROM"), "VALID_TO", F.col("VALID_TO").isNull().alias("IS_CURRENT"),
        "CHANGE_SEQ")


def story_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Full dated history of every story from the export and the change feed."""
    return versions(_export(spark, tables_dir), _changes(spark, tables_dir))


def reassignments(versions_df: DataFrame) -> DataFrame:
    """Per desk and month: story version transitions, how many changed the
    reporter or the camera operator, and how many stories were reassigned.

    A transition is a version after a story's first; its desk and month are
    those of the new version (its CODEDITORIA and VALID_FROM).
    """
    w = Window.partitionBy("CODMATERIA").orderBy("VERSION")
    steps = versions_df.select(
        "CODMATERIA", "VERSION", "CODEDITORIA", F.trunc("VALID_FROM", "month").alias("MONTH"),
        (~F.col("CODREPORTER").eqNullSafe(F.lag("CODREPORTER").over(w))).alias("__rep"),
        (~F.col("CODCINEGRAFISTA").eqNullSafe(F.lag("CODCINEGRAFISTA").over(w))).alias("__cam"))
    steps = steps.where(F.col("VERSION") > 1)
    return steps.groupBy("CODEDITORIA", "MONTH").agg(
        F.count(F.lit(1)).alias("TRANSITIONS"),
        F.count_if("__rep").alias("REPORTER_CHANGES"),
        F.count_if("__cam").alias("CAMERA_CHANGES"),
        F.countDistinct(F.when(F.col("__rep") | F.col("__cam"), F.col("CODMATERIA"))).alias("STORIES_REASSIGNED"))


def reporter_reassignments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often stories change reporter or camera operator after export."""
    return reassignments(story_versions(spark, tables_dir))


def landing_delays(changes: DataFrame) -> DataFrame:
    return collapse_changes(changes).withColumn(
        "DELAY", seconds_between(F.col("LANDED_AT"), F.col("TIMESTAMP")))


def change_landing_delay(spark: SparkSession, tables_dir: str, late_seconds: float = 3600.0) -> DataFrame:
    """Per commit day: changes, nearest-rank p50/p95 and max delay, late changes.

    The nearest-rank p-th percentile of n delays is the k-th smallest with
    k = ceil(p * n / 100). Exact ranks within each day come from
    :func:`rank_within_groups`, which spreads a busy day over many tasks.
    """
    d = landing_delays(_changes(spark, tables_dir)).select(F.to_date("TIMESTAMP").alias("DAY"), "DELAY")
    ranked = rank_within_groups(d, "DAY", "DELAY", "__r")
    per_day = d.groupBy("DAY").agg(
        F.count(F.lit(1)).alias("CHANGES"),
        F.max("DELAY").cast("double").alias("MAX_SECONDS"),
        F.count_if(F.col("DELAY") > late_seconds).alias("LATE"))

    def kth(p):
        return ((F.col("CHANGES") * p + 99) / 100).cast("bigint")

    targets = per_day.select("DAY", kth(50).alias("__k50"), kth(95).alias("__k95"))
    picked = (ranked.join(targets, "DAY")
              .where((F.col("__r") == F.col("__k50")) | (F.col("__r") == F.col("__k95")))
              .groupBy("DAY").agg(
                  F.max(F.when(F.col("__r") == F.col("__k50"), F.col("DELAY"))).alias("P50_SECONDS"),
                  F.max(F.when(F.col("__r") == F.col("__k95"), F.col("DELAY"))).alias("P95_SECONDS")))
    return per_day.join(picked, "DAY").select(
        "DAY", "CHANGES", F.col("P50_SECONDS").cast("double"), F.col("P95_SECONDS").cast("double"),
        "MAX_SECONDS", "LATE")


# ---- Expected-result SQL (DuckDB dialect) ----

_CHANGES_SQL = "SELECT DISTINCT * FROM materia_cdc"
_FIELDS = ", ".join(STORY_FIELDS)


def _apply_sql(export_where: str = "TRUE", change_where: str = "TRUE") -> str:
    return (
        f"WITH e AS (SELECT DISTINCT {', '.join(model.STORY_COLUMNS)} FROM materia WHERE {export_where}), "
        f"c AS (SELECT DISTINCT * FROM materia_cdc WHERE {change_where}), "
        "l AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY CODMATERIA ORDER BY CHANGE_SEQ DESC) "
        "AS rn FROM c) WHERE rn = 1) "
        f"SELECT CODMATERIA, {_FIELDS}, CAST(NULL AS BIGINT) AS LAST_CHANGE_SEQ FROM e "
        "WHERE CODMATERIA NOT IN (SELECT CODMATERIA FROM l) "
        f"UNION ALL SELECT CODMATERIA, {_FIELDS}, CHANGE_SEQ FROM l WHERE Op IN ('I', 'U')")


APPLY_STORY_CHANGES_SQL = _apply_sql()
STORIES_AS_OF_SQL = _apply_sql(f"\"TIMESTAMP\" <= TIMESTAMP '{DEFAULT_AS_OF}'",
                               f"\"TIMESTAMP\" <= TIMESTAMP '{DEFAULT_AS_OF}'")

_CHANGED_SQL = "list_filter([" + ", ".join(f"CASE WHEN o.{c} IS DISTINCT FROM n.{c} THEN '{c}' END" for c in STORY_FIELDS) + "], lambda x: x IS NOT NULL)"
COMPARE_SNAPSHOTS_SQL = (
    f"WITH o AS ({STORIES_AS_OF_SQL}), n AS ({STORIES_AS_OF_SQL.replace(DEFAULT_AS_OF, '2025-11-01 00:00:00')}) "
    "SELECT CODMATERIA, CASE WHEN o.CODMATERIA IS NULL THEN 'added' WHEN n.CODMATERIA IS NULL THEN 'removed' ELSE 'changed' END AS CHANGE, "
    f"CASE WHEN o.CODMATERIA IS NULL OR n.CODMATERIA IS NULL THEN [] ELSE {_CHANGED_SQL} END AS CHANGED_COLUMNS "
    "FROM o FULL JOIN n USING (CODMATERIA) "
    f"WHERE o.CODMATERIA IS NULL OR n.CODMATERIA IS NULL OR len({_CHANGED_SQL}) > 0")

CHANGES_PER_STORY_SQL = (
    f"WITH c AS ({_CHANGES_SQL}) SELECT CODMATERIA, "
    "COUNT(*) FILTER (WHERE Op = 'I') AS INSERTS, COUNT(*) FILTER (WHERE Op = 'U') AS UPDATES, "
    "COUNT(*) FILTER (WHERE Op = 'D') AS DELETES, MIN(\"TIMESTAMP\") AS FIRST_CHANGE, "
    "MAX(\"TIMESTAMP\") AS LAST_CHANGE, arg_max(Op, CHANGE_SEQ) AS LAST_OP, "
    "CODMATERIA IN (SELECT CODMATERIA FROM materia) AS IN_EXPORT FROM c GROUP BY CODMATERIA")

STORY_VERSIONS_SQL = (
    f"WITH e AS (SELECT DISTINCT * FROM materia), c AS ({_CHANGES_SQL}), "
    f"ev AS (SELECT CODMATERIA, {_FIELDS}, \"TIMESTAMP\" AS t, CAST(NULL AS BIGINT) AS CHANGE_SEQ, "
    "TRUE AS opens, 0 AS kind FROM e "
    f"UNION ALL SELECT CODMATERIA, {_FIELDS}, \"TIMESTAMP\", CHANGE_SEQ, Op IN ('I', 'U'), 1 FROM c), "
    "ew AS (SELECT *, lead(t) OVER (PARTITION BY CODMATERIA ORDER BY kind, CHANGE_SEQ) AS VALID_TO FROM ev) "
    "SELECT CODMATERIA, CAST(row_number() OVER (PARTITION BY CODMATERIA ORDER BY kind, CHANGE_SEQ) AS INTEGER) "
    f"AS VERSION, {_FIELDS}, t AS VALID_FROM, VALID_TO, VALID_TO IS NULL AS IS_CURRENT, CHANGE_SEQ "
    "FROM ew WHERE opens")

CHANGE_LANDING_DELAY_SQL = (
    f"WITH c AS ({_CHANGES_SQL}), d AS (SELECT CAST(\"TIMESTAMP\" AS DATE) AS DAY, "
    "(epoch_us(LANDED_AT) - epoch_us(\"TIMESTAMP\")) / 1e6 AS DELAY FROM c), "
    "r AS (SELECT DAY, DELAY, COUNT(*) OVER (PARTITION BY DAY) AS n, COUNT(*) OVER (PARTITION BY DAY "
    "ORDER BY DELAY RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS c FROM d) "
    "SELECT DAY, COUNT(*) AS CHANGES, MIN(DELAY) FILTER (WHERE c * 100 >= n * 50) AS P50_SECONDS, "
    "MIN(DELAY) FILTER (WHERE c * 100 >= n * 95) AS P95_SECONDS, MAX(DELAY) AS MAX_SECONDS, "
    "COUNT(*) FILTER (WHERE DELAY > 3600) AS LATE FROM r GROUP BY DAY")

REPORTER_REASSIGNMENTS_SQL = (
    f"WITH v AS ({STORY_VERSIONS_SQL}), "
    "s AS (SELECT CODMATERIA, VERSION, CODEDITORIA, CAST(date_trunc('month', VALID_FROM) AS DATE) AS MONTH, "
    "CODREPORTER IS DISTINCT FROM lag(CODREPORTER) OVER (PARTITION BY CODMATERIA ORDER BY VERSION) AS rep, "
    "CODCINEGRAFISTA IS DISTINCT FROM lag(CODCINEGRAFISTA) OVER (PARTITION BY CODMATERIA ORDER BY VERSION) AS cam "
    "FROM v) "
    "SELECT CODEDITORIA, MONTH, COUNT(*) AS TRANSITIONS, COUNT(*) FILTER (WHERE rep) AS REPORTER_CHANGES, "
    "COUNT(*) FILTER (WHERE cam) AS CAMERA_CHANGES, "
    "COUNT(DISTINCT CASE WHEN rep OR cam THEN CODMATERIA END) AS STORIES_REASSIGNED "
    "FROM s WHERE VERSION > 1 GROUP BY 1, 2")
