"""Keeping the curated table current from the change feed.

The first run curates all exported stories. Each later run takes the changes that
landed since the last one, keeps the newest change of each story, and resolves
and cleans only those stories. Every curated row carries the sequence number of
the change it comes from, and deleted stories leave one behind, so a change that
lands late never overrides a newer one and one that lands twice changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newslake import model
from newslake.functions.dates import ntz
from newslake.operators.dedupe import deduplicate
from newslake.plans.history import APPLY_STORY_CHANGES_SQL
from newslake.plans.stories import STORIES_SQL, curate
from newslake.session import materialize, work_dir
from newslake.sources.tables import read_star, read_table
from newslake.streaming.changes import latest_per_story
from newslake.streaming.state import BucketedTable

APPLIED = "LAST_CHANGE_SEQ"


def curated_table(spark: SparkSession, folder: str, buckets: int = 64) -> BucketedTable:
    """The table at ``folder``. Choose buckets so that one is a file of a good size."""
    return BucketedTable(spark, folder, "CODMATERIA", f"{model.CURATED_SCHEMA}, {APPLIED} BIGINT", buckets)


def start_curated(table: BucketedTable, star: dict[str, DataFrame]) -> None:
    """Curate all exported stories, once each, unless the table exists."""
    if not table.exists():
        stories = deduplicate(star[model.STORY_TABLE], ["CODMATERIA"])
        table.init(curate(star | {model.STORY_TABLE: stories}).withColumn(APPLIED, F.lit(None).cast("bigint")))


def update_curated(table: BucketedTable, star: dict[str, DataFrame], changes: DataFrame) -> int:
    """Apply the changes that landed since the last run; the number of stories changed.

    Changes that landed at the very moment up to which the last run read are looked
    at again, in case not all of them were there.
    """
    since = table.progress()
    landed = changes if since is None else changes.where(F.col("LANDED_AT") >= ntz(since))
    # Stories that no change has touched yet carry no number, so there is nothing to compare.
    applied = table.of_keys(landed).where(F.col(APPLIED).isNotNull()).groupBy("CODMATERIA").agg(F.max(APPLIED).alias("applied"))
    fresh, _folder = materialize(latest_per_story(landed).join(applied, "CODMATERIA", "left").where(
        F.col("applied").isNull() | (F.col(APPLIED) > F.col("applied"))).drop("applied"), "fresh-changes")
    count = fresh.count()
    if count:
        live = curate(star | {model.STORY_TABLE: fresh.where("not DELETED")}, keep=(APPLIED, "DELETED"))
        gone = fresh.where("DELETED").select("CODMATERIA", APPLIED, "DELETED")
        until = landed.agg(F.max("LANDED_AT").cast("string")).first()[0]
        table.upsert(live.unionByName(gone, allowMissingColumns=True), until)
    return count


def update_curated_stories(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """The curated stories after all changes of the feed, without curating unchanged ones again."""
    table, star = curated_table(spark, folder or work_dir(spark, "curated-current")), read_star(spark, tables_dir)
    start_curated(table, star)
    update_curated(table, star, read_table(spark, tables_dir, model.CHANGE_TABLE))
    return table.read().select(*model.CURATED_COLUMNS)


# ---- Expected-result SQL (DuckDB dialect) ----

UPDATED_STORIES_SQL = f"WITH merged AS ({APPLY_STORY_CHANGES_SQL}) " + STORIES_SQL.replace("FROM materia m", "FROM merged m")
