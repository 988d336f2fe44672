"""Streaming jobs over the story change feed.

The feed is read as a file stream; each job keeps its progress in a
checkpoint folder, so a restart neither skips nor repeats changes. Repeated
deliveries are dropped by Spark's streaming deduplication (state keyed by
CHANGE_SEQ), and the story table follows the highest sequence per story
(state keyed by story id), so arrival order never matters.

Each ``run_*`` function takes its locations and returns the result table as
it stands when all available input has been processed
(``trigger(availableNow=True)``); ``continuous=True`` keeps it running.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newslake import model
from newslake.functions.dates import ntz, seconds_between
from newslake.plans.history import STORY_FIELDS
from newslake.session import work_dir
from newslake.streaming.state import BatchTable, BucketedTable, VersionedTable

LATE_SECONDS = 3600
TOO_LATE = "7 days"
TOO_LATE_SECONDS = 7 * 86400


def table_source(tables_dir: str, name: str) -> str:
    """Stream path of a table kept as ``<name>.parquet`` (file or folder)."""
    return f"{tables_dir.rstrip('/')}/{name}.parque[t]"


def read_changes(spark: SparkSession, source: str, max_files: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(model.SCHEMAS[model.CHANGE_TABLE])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    return reader.parquet(source)


def _run(writer, checkpoint: str, continuous: bool = False):
    writer = writer.option("checkpointLocation", checkpoint)
    query = (writer.trigger(processingTime="1 minute") if continuous
             else writer.trigger(availableNow=True)).start()
    if not continuous:
        query.awaitTermination()
        if query.exception() is not None:
            raise query.exception()
    return query


def distinct_changes(changes: DataFrame) -> DataFrame:
    """Each CHANGE_SEQ once, across batches and restarts (streaming state)."""
    return changes.dropDuplicates(["CHANGE_SEQ"])


def run_dedupe(spark: SparkSession, source: str, output: str, checkpoint: str,
               max_files: int | None = None, continuous: bool = False) -> DataFrame:
    """Append each distinct change once to the Parquet table at ``output``."""
    stream = distinct_changes(read_changes(spark, source, max_files))
    _run(stream.writeStream.format("parquet").option("path", output), checkpoint, continuous)
    return spark.read.schema(model.SCHEMAS[model.CHANGE_TABLE]).parquet(output)


def late_alerts(changes: DataFrame, late_seconds: float = LATE_SECONDS) -> DataFrame:
    delay = seconds_between(F.col("LANDED_AT"), F.col("TIMESTAMP"))
    late = changes.withColumn("DELAY_SECONDS", delay).where(F.col("DELAY_SECONDS") > late_seconds)
    # Only late changes are remembered, not the whole feed.
    return (distinct_changes(late)
            .select("CHANGE_SEQ", "CODMATERIA", "Op", "TIMESTAMP", "LANDED_AT", "DELAY_SECONDS"))


def run_late_alerts(spark: SparkSession, source: str, output: str, checkpoint: str,
                    max_files: int | None = None, continuous: bool = False) -> DataFrame:
    """Append an alert for every change that landed more than an hour after commit."""
    stream = late_alerts(read_changes(spark, source, max_files))
    _run(stream.writeStream.format("parquet").option("path", output), checkpoint, continuous)
    return spark.read.parquet(output)


HOURLY_SCHEMA = "WINDOW_START TIMESTAMP_NTZ, WINDOW_END TIMESTAMP_NTZ, Op STRING, CHANGES BIGINT"


def hourly_counts(changes: DataFrame) -> DataFrame:
    """Changes per commit hour and operation, dropping changes that landed
    more than a week after commit. The watermark on commit time lets Spark
    drop the state of hours that can no longer change."""
    delay = seconds_between(F.col("LANDED_AT"), F.col("TIMESTAMP"))
    counted = distinct_changes(changes).where(delay <= TOO_LATE_SECONDS)
    # Watermarks need a zoned timestamp. The wall-clock commit time is mapped
    # to the instant with the same reading in UTC and back, so hours align
    # with the wall clock whatever the session time zone.
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    timed = counted.withColumn("__t", F.timestamp_micros(F.timestamp_diff("MICROSECOND", epoch, F.col("TIMESTAMP"))))
    agg = (timed.withWatermark("__t", f"{TOO_LATE} 1 hour")
           .groupBy(F.window("__t", "1 hour").alias("w"), "Op").agg(F.count(F.lit(1)).alias("CHANGES")))

    def wall_clock(c):
        return F.timestamp_add("MICROSECOND", F.unix_micros(c), epoch)
    return agg.select(wall_clock(F.col("w.start")).alias("WINDOW_START"),
                      wall_clock(F.col("w.end")).alias("WINDOW_END"), "Op", "CHANGES")


def run_hourly(spark: SparkSession, source: str, output: str, checkpoint: str,
               max_files: int | None = None, continuous: bool = False) -> DataFrame:
    """Hourly change counts: each hour is appended to ``output``/closed once, when it
    can no longer change; the hours that still can are kept in ``output``/open."""
    closed = BatchTable(spark, f"{output}/closed", HOURLY_SCHEMA)
    still_open = VersionedTable(spark, f"{output}/open", HOURLY_SCHEMA)
    for table in (closed, still_open):
        table.init()

    def merge(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        before = still_open.read(before=batch_id)
        hours = before.join(batch.select("WINDOW_START", "Op"), ["WINDOW_START", "Op"], "left_anti").unionByName(batch)
        # The next batch drops changes this much older than the newest one known before this batch.
        newest = before.agg(F.max("WINDOW_START")).first()[0]
        final = F.lit(False) if newest is None else (
            F.col("WINDOW_END") <= ntz(str(newest - dt.timedelta(seconds=TOO_LATE_SECONDS + 3600))))
        closed.write(hours.where(final), batch_id)
        still_open.write(hours.where(~final), batch_id)
        batch.unpersist()

    stream = hourly_counts(read_changes(spark, source, max_files))
    _run(stream.writeStream.outputMode("update").foreachBatch(merge), checkpoint, continuous)
    return closed.read().unionByName(still_open.read())


def latest_per_story(changes: DataFrame) -> DataFrame:
    """Highest-sequence change per story, kept in streaming state."""
    agg = changes.groupBy("CODMATERIA").agg(
        F.max_by(F.struct("CHANGE_SEQ", "Op", *STORY_FIELDS), F.col("CHANGE_SEQ")).alias("c"))
    return agg.select("CODMATERIA", *[F.col(f"c.{c}").alias(c) for c in STORY_FIELDS],
                      F.col("c.CHANGE_SEQ").alias("LAST_CHANGE_SEQ"), (F.col("c.Op") == "D").alias("DELETED"))


def run_story_changes(spark: SparkSession, export: DataFrame, source: str, table_path: str,
                      checkpoint: str, max_files: int | None = None, buckets: int = 64,
                      continuous: bool = False) -> DataFrame:
    """Merge arriving changes into the story table at ``table_path``.

    The table starts as ``export`` (one row per story). Each micro-batch
    upserts the latest change of every story it touched, rewriting only the
    table buckets those stories fall in.
    """
    schema = ", ".join(f.strip() for f in model.SCHEMAS[model.STORY_TABLE].split(",")
                       if f.split()[0] not in model.LOAD_COLUMNS) + ", LAST_CHANGE_SEQ BIGINT"
    table = BucketedTable(spark, table_path, "CODMATERIA", schema, buckets)
    table.init(export.select(*model.STORY_COLUMNS).withColumn("LAST_CHANGE_SEQ", F.lit(None).cast("bigint")))

    def merge(batch: DataFrame, batch_id: int) -> None:
        table.upsert(batch)

    stream = latest_per_story(read_changes(spark, source, max_files))
    _run(stream.writeStream.outputMode("update").foreachBatch(merge), checkpoint, continuous)
    return table.read().select(*model.STORY_COLUMNS, "LAST_CHANGE_SEQ")


# ---- Jobs over the change-feed table of a tables folder ----

def stream_dedupe_changes(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Each story change passed on once, from a feed with repeated deliveries."""
    folder = folder or work_dir(spark, "stream-dedupe")
    return run_dedupe(spark, table_source(tables_dir, model.CHANGE_TABLE), f"{folder}/out", f"{folder}/checkpoint")


def stream_late_change_alerts(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Alerts for changes that reach the lake more than an hour after commit."""
    folder = folder or work_dir(spark, "stream-late")
    return run_late_alerts(spark, table_source(tables_dir, model.CHANGE_TABLE), f"{folder}/out",
                           f"{folder}/checkpoint")


def stream_hourly_changes(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Changes per commit hour and operation, as they stream in."""
    folder = folder or work_dir(spark, "stream-hourly")
    return run_hourly(spark, table_source(tables_dir, model.CHANGE_TABLE), f"{folder}/out",
                      f"{folder}/checkpoint")


def stream_story_changes(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """The story table kept current as changes stream in."""
    from newslake.operators.dedupe import deduplicate
    from newslake.sources.tables import read_table
    folder = folder or work_dir(spark, "stream-stories")
    export = deduplicate(read_table(spark, tables_dir, model.STORY_TABLE), ["CODMATERIA"])
    return run_story_changes(spark, export, table_source(tables_dir, model.CHANGE_TABLE),
                             f"{folder}/stories", f"{folder}/checkpoint")


# ---- Expected-result SQL (DuckDB dialect): final tables after the whole feed ----

_DELAY_SQL = "(epoch_us(LANDED_AT) - epoch_us(\"TIMESTAMP\")) / 1e6"

DEDUPED_CHANGES_SQL = "SELECT DISTINCT * FROM materia_cdc"

LATE_ALERTS_SQL = (
    f"SELECT CHANGE_SEQ, CODMATERIA, Op, \"TIMESTAMP\", LANDED_AT, {_DELAY_SQL} AS DELAY_SECONDS "
    f"FROM (SELECT DISTINCT * FROM materia_cdc) WHERE {_DELAY_SQL} > {LATE_SECONDS}")

HOURLY_CHANGES_SQL = (
    "SELECT date_trunc('hour', \"TIMESTAMP\") AS WINDOW_START, "
    "date_trunc('hour', \"TIMESTAMP\") + INTERVAL 1 HOUR AS WINDOW_END, Op, COUNT(*) AS CHANGES "
    f"FROM (SELECT DISTINCT * FROM materia_cdc) WHERE {_DELAY_SQL} <= {TOO_LATE_SECONDS} GROUP BY 1, 2, 3")
