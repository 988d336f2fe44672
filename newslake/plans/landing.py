"""Landed story files: typed rows, quarantined lines and a per-file manifest.

Landed files arrive as raw lines (file, line number, text, landing time).
Line 1 of each file is the header. Every data line is either parsed into a
typed story row or quarantined with the first reason it fails, never both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newslake import model
from newslake.functions.csvline import classify, typed_fields
from newslake.sources.tables import read_table


def data_lines(lines: DataFrame) -> DataFrame:
    return lines.where(F.col("line_no") > 1)


def parse_lines(lines: DataFrame) -> DataFrame:
    """Valid data lines as typed rows with file_name and line_no."""
    c = classify(data_lines(lines))
    return c.where(F.col("reason").isNull()).select("file_name", "line_no", *typed_fields())


def quarantine_lines(lines: DataFrame) -> DataFrame:
    """Invalid data lines with the first reason each fails."""
    c = classify(data_lines(lines))
    return c.where(F.col("reason").isNotNull()).select("file_name", "line_no", "line", "reason")


def parse_landing_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed rows of every valid landed story line, redelivered files included."""
    return parse_lines(read_table(spark, tables_dir, model.LANDING_TABLE))


QUARANTINE_SCHEMA = "file_name STRING, line_no BIGINT, line STRING, reason STRING"


def quarantine_landing_lines(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Every landed story line that cannot be loaded, with its reason, written
    to the quarantine table at ``output`` (a new folder when not given)."""
    from newslake.session import work_dir
    from newslake.sources.lake import write_parquet
    output = output or work_dir(spark, "quarantine")
    write_parquet(quarantine_lines(read_table(spark, tables_dir, model.LANDING_TABLE)), output)
    return spark.read.schema(QUARANTINE_SCHEMA).parquet(output)


def earliest_landed(parsed: DataFrame) -> DataFrame:
    """One row per story id: the line landed first by (landed_at, file_name, line_no)."""
    best = parsed.groupBy("CODMATERIA").agg(
        F.min_by(F.struct(*[c for c in parsed.columns if c != "CODMATERIA"]),
                 F.struct("landed_at", "file_name", "line_no")).alias("b"))
    return best.select("CODMATERIA", "b.*")


def manifest(lines: DataFrame) -> DataFrame:
    """Per file: landing time, line counts, valid and invalid data lines, and
    the earliest other identical file it repeats.

    Files are compared by an order-aware fingerprint (line count plus two
    independent sums of per-line hashes of (line_no, line)), so no file's
    lines are ever gathered in one place.
    """
    c = classify(lines).withColumn("__data", F.col("line_no") > 1)
    h1 = F.xxhash64(F.col("line_no"), F.col("line")).cast("decimal(38,0)")
    h2 = F.xxhash64(F.col("line"), F.col("line_no"), F.lit("second")).cast("decimal(38,0)")
    per_file = c.groupBy("file_name").agg(
        F.min("landed_at").alias("landed_at"),
        F.count(F.lit(1)).alias("lines"),
        F.count_if("__data").alias("data_lines"),
        F.count_if(F.col("__data") & F.col("reason").isNull()).alias("valid_lines"),
        F.count_if(F.col("__data") & F.col("reason").isNotNull()).alias("invalid_lines"),
        F.sum(h1).alias("__h1"), F.sum(h2).alias("__h2"))
    fp = ["lines", "__h1", "__h2"]
    first = per_file.groupBy(*fp).agg(F.min(F.struct("landed_at", "file_name")).alias("__first"))
    joined = per_file.join(first, fp, "inner")
    dup = F.when(F.col("__first.file_name") != F.col("file_name"), F.col("__first.file_name"))
    return joined.select("file_name", "landed_at", "lines", "data_lines", "valid_lines", "invalid_lines",
                         dup.alias("duplicate_of"))


def landing_file_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summary of each landed story file."""
    return manifest(read_table(spark, tables_dir, model.LANDING_TABLE))


def freshness(lines: DataFrame) -> DataFrame:
    """Per landed file: valid story lines, the newest export time among them
    and how long after it the file landed (seconds; null without valid lines)."""
    from newslake.functions.dates import seconds_between
    c = classify(data_lines(lines))
    per_file = c.groupBy("file_name").agg(
        F.min("landed_at").alias("landed_at"),
        F.count_if(F.col("reason").isNull()).alias("STORIES"),
        F.max(F.when(F.col("reason").isNull(), F.col("TIMESTAMP"))).alias("NEWEST_EXPORT"))
    return per_file.select("file_name", "landed_at", "STORIES", "NEWEST_EXPORT",
                           seconds_between(F.col("landed_at"), F.col("NEWEST_EXPORT")).alias("LAG_SECONDS"))


def landing_freshness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How fresh each landed story file is: lag from its newest export to landing."""
    return freshness(read_table(spark, tables_dir, model.LANDING_TABLE))
