"""Loading the curated zone with valid, normalised stories only.

Every story is read once, resolved and judged. Valid ones go to the curated zone,
the others to a quarantine table with all their reasons. How many were read, kept
and rejected is counted while they are written.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from newslake import model
from newslake.functions.dates import ntz
from newslake.functions.text import clean_location, name_key_udf
from newslake.operators.dedupe import deduplicate
from newslake.operators.star import denormalize
from newslake.session import discard, materialize, work_dir
from newslake.sources.lake import read_parquet, write_parquet
from newslake.sources.tables import read_star

REASONS = "REASONS"


@dataclass(frozen=True)
class Loaded:
    read: int
    kept: int
    rejected: int


def _labels(df: DataFrame, key: str, label: str) -> DataFrame:
    """One normalised label for each key, never null: the smallest that is not empty, or the placeholder."""
    return df.select(key, name_key_udf(label).alias(label)).groupBy(key).agg(
        F.coalesce(F.min(label), F.lit(model.UNSPECIFIED)).alias(label))


def judged(star: dict[str, DataFrame]) -> DataFrame:
    """Curated stories, one per id and normalised, with the list of reasons to reject each."""
    dims = {lk.table: _labels(star[lk.table], lk.key, lk.label) for lk in model.LOOKUPS}
    rows = denormalize(deduplicate(star[model.STORY_TABLE], ["CODMATERIA"]), dims, model.LOOKUPS,
                       [*model.CURATED_COLUMNS, *model.CODE_COLUMNS, "TIMESTAMP"])
    date = F.col("MA_DATA")
    latest = F.col("TIMESTAMP") + F.expr(f"INTERVAL {model.MAX_DAYS_AFTER_EXPORT} DAYS")
    # A known code always has a label.
    reasons = [F.when(date.isNull(), "no date"), F.when(date < ntz(model.EARLIEST_STORY_DATE), "date too early"),
               F.when(date > latest, "date too late"),
               *(F.when(F.col(lk.code).isNotNull() & F.col(lk.name).isNull(), f"unknown {lk.code}") for lk in model.LOOKUPS)]
    rows = rows.withColumn(REASONS, F.array_compact(F.array(*reasons)))
    texts = {c: name_key_udf(c) for c in ("MA_LOCAL", "MA_RETRANCA")}
    filled = {c: F.coalesce(c, F.lit(model.UNSPECIFIED)) for c in (*model.LABEL_COLUMNS, "MA_LOCAL", "MA_RETRANCA")}
    return rows.withColumns(texts).withColumn("MA_LOCAL", clean_location("MA_LOCAL")).withColumns(filled).select(
        *model.CURATED_COLUMNS, REASONS)


def load_validated(star: dict[str, DataFrame], curated_dir: str, quarantine_dir: str) -> Loaded:
    """Write valid stories to one folder and rejected ones, with their reasons, to another."""
    seen, valid = Observation(), F.size(REASONS) == 0
    counted = judged(star).observe(seen, F.count(F.lit(1)).alias("read"), F.count_if(valid).alias("kept"), F.count_if(~valid).alias("rejected"))
    rows, folder = materialize(counted, "judged")
    write_parquet(rows.where(valid).drop(REASONS), curated_dir)
    write_parquet(rows.where(~valid), quarantine_dir)
    discard(rows.sparkSession, folder)
    return Loaded(**(seen.get or {"read": 0, "kept": 0, "rejected": 0}))


def build_validated_stories(spark: SparkSession, tables_dir: str, lake_dir: str | None = None) -> DataFrame:
    """The valid stories as loaded into the curated zone."""
    lake_dir = lake_dir or work_dir(spark, "validated")
    load_validated(read_star(spark, tables_dir), f"{lake_dir}/curated", f"{lake_dir}/quarantine")
    return read_parquet(spark, f"{lake_dir}/curated")
