"""Streaming curation of story files as they land.

Landed lines arrive as a file stream in landing order. Each micro-batch:

1. classifies its data lines; invalid ones go to the quarantine table;
2. keeps, per story id, the line landed first by (landed_at, file_name,
   line_no), and drops ids already landed in earlier batches, so a
   redelivered file adds nothing;
3. appends the new stories, their curated rows (joined to the dimensions),
   and adds them to the running counts per reporter and per (day, desk).

Every output is written as the batch's own partition, so a batch that runs
again after a failure rewrites exactly what it wrote before; the checkpoint
makes a restart read only unprocessed files.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newslake import model
from newslake.functions.csvline import classify, typed_fields
from newslake.plans.landing import earliest_landed
from newslake.plans.stories import curate
from newslake.session import work_dir
from newslake.sources.tables import read_table
from newslake.streaming.changes import _run, table_source
from newslake.streaming.files import LINES_SCHEMA, file_lines, store_numbered
from newslake.streaming.state import BatchTable, VersionedTable

LANDED_SCHEMA = (
    "CODMATERIA BIGINT, file_name STRING, line_no BIGINT, CODREPORTER BIGINT, CODPRODUTOR BIGINT, "
    "CODCINEGRAFISTA BIGINT, CODMUNICIPIO BIGINT, CODEDITORIA BIGINT, CODTIPOMATERIA BIGINT, "
    "MA_DATA TIMESTAMP_NTZ, MA_LOCAL STRING, MA_RETRANCA STRING, Op STRING, TIMESTAMP TIMESTAMP_NTZ, "
    "landed_at TIMESTAMP_NTZ")
QUARANTINE_SCHEMA = "file_name STRING, line_no BIGINT, line STRING, reason STRING"
REPORTER_COUNTS_SCHEMA = "CODREPORTER BIGINT, STORIES BIGINT"
DESK_DAY_COUNTS_SCHEMA = "DAY DATE, CODEDITORIA BIGINT, STORIES BIGINT"


@dataclass
class LandingTables:
    lines: BatchTable
    stories: BatchTable
    quarantine: BatchTable
    curated: BatchTable
    reporter_counts: VersionedTable
    desk_day_counts: VersionedTable

    @classmethod
    def under(cls, spark: SparkSession, root: str) -> "LandingTables":
        root = root.rstrip("/")
        t = cls(BatchTable(spark, f"{root}/lines", LINES_SCHEMA),
                BatchTable(spark, f"{root}/stories", LANDED_SCHEMA),
                BatchTable(spark, f"{root}/quarantine", QUARANTINE_SCHEMA),
                BatchTable(spark, f"{root}/curated", model.CURATED_SCHEMA),
                VersionedTable(spark, f"{root}/reporter_counts", REPORTER_COUNTS_SCHEMA),
                VersionedTable(spark, f"{root}/desk_day_counts", DESK_DAY_COUNTS_SCHEMA))
        for part in (t.lines, t.stories, t.quarantine, t.curated, t.reporter_counts, t.desk_day_counts):
            part.init()
        return t


def _add_counts(table: VersionedTable, delta: DataFrame, keys, batch_id: int) -> None:
    prev = table.read(before=batch_id)
    total = prev.unionByName(delta).groupBy(*keys).agg(F.sum("STORIES").cast("bigint").alias("STORIES"))
    table.write(total, batch_id)


def process_batch(lines: DataFrame, batch_id: int, tables: LandingTables,
                  dims: dict[str, DataFrame] | None) -> None:
    """One micro-batch of landed lines."""
    c = classify(lines.where(F.col("line_no") > 1)).persist()
    try:
        tables.quarantine.write(c.where(F.col("reason").isNotNull())
                                .select("file_name", "line_no", "line", "reason"), batch_id)
        parsed = c.where(F.col("reason").isNull()).select(
            "file_name", "line_no", *typed_fields(), "landed_at")
        first = earliest_landed(parsed)
        # Ids grow over time, so their range lets the scan skip the files of most earlier batches.
        low, high = first.agg(F.min("CODMATERIA"), F.max("CODMATERIA")).first()
        seen = tables.stories.read(before=batch_id).select("CODMATERIA").where(F.col("CODMATERIA").between(low, high))
        new = first.join(seen, "CODMATERIA", "left_anti").select(
            *[f.split()[0] for f in LANDED_SCHEMA.split(", ")])
        tables.stories.write(new, batch_id)
        # Continue from the written partition: it cuts the lineage that reads
        # the stories folder this batch just changed.
        new = tables.stories.read_batch(batch_id)
        if dims is not None:
            star = dict(dims)
            star[model.STORY_TABLE] = new
            tables.curated.write(curate(star), batch_id)
        _add_counts(tables.reporter_counts,
                    new.groupBy("CODREPORTER").agg(F.count(F.lit(1)).alias("STORIES")), ["CODREPORTER"], batch_id)
        dated = new.where(F.col("MA_DATA").isNotNull())
        _add_counts(tables.desk_day_counts,
                    dated.groupBy(F.to_date("MA_DATA").alias("DAY"), "CODEDITORIA")
                    .agg(F.count(F.lit(1)).alias("STORIES")), ["DAY", "CODEDITORIA"], batch_id)
    finally:
        c.unpersist()


def landed_lines(spark: SparkSession, source: str, max_files: int | None = None) -> DataFrame:
    """Stream of rows that hold landed lines (file_name, line_no, line, landed_at) already."""
    reader = spark.readStream.schema(model.SCHEMAS[model.LANDING_TABLE])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    return reader.parquet(source)


def run_landing(spark: SparkSession, source: str, root: str, checkpoint: str,
                dims: dict[str, DataFrame] | None = None, max_files: int | None = None,
                continuous: bool = False, source_format: str = "parquet") -> LandingTables:
    """Process landed files from ``source`` into the tables under ``root``.

    With ``source_format`` "csv", ``source`` holds the story files themselves,
    whose lines are also kept, unchanged, in the table ``lines``. With
    "parquet", it holds lines that already have their numbers.
    """
    tables = LandingTables.under(spark, root)

    def process_files(lines: DataFrame, batch_id: int) -> None:
        numbered = store_numbered(lines, batch_id, tables.lines)
        process_batch(numbered.withColumn("line", F.regexp_replace("line", r"\r\z", "")), batch_id, tables, dims)

    if source_format == "csv":
        writer = file_lines(spark, source, max_files).writeStream.foreachBatch(process_files)
    else:
        writer = landed_lines(spark, source, max_files).writeStream.foreachBatch(
            lambda df, bid: process_batch(df, bid, tables, dims))
    _run(writer, checkpoint, continuous)
    return tables


def _dims(spark, tables_dir):
    return {n: read_table(spark, tables_dir, n) for n in model.SOURCE_TABLES if n != model.STORY_TABLE}


def refresh_landed_stories(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Curated stories of the landed files, kept current as files land."""
    folder = folder or work_dir(spark, "stream-landing")
    tables = run_landing(spark, table_source(tables_dir, model.LANDING_TABLE), f"{folder}/tables",
                         f"{folder}/checkpoint", dims=_dims(spark, tables_dir))
    return tables.curated.read()


def stream_reporter_counts(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Running count of newly landed stories per reporter id."""
    folder = folder or work_dir(spark, "stream-reporters")
    tables = run_landing(spark, table_source(tables_dir, model.LANDING_TABLE), f"{folder}/tables",
                         f"{folder}/checkpoint")
    return tables.reporter_counts.read()


def stream_desk_daily_counts(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Daily counts of newly landed stories per desk code by story date."""
    folder = folder or work_dir(spark, "stream-desks")
    tables = run_landing(spark, table_source(tables_dir, model.LANDING_TABLE), f"{folder}/tables",
                         f"{folder}/checkpoint")
    return tables.desk_day_counts.read()
