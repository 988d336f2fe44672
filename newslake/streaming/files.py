"""Lines of text files that land in a folder, numbered within their file.

Spark cuts a large file into blocks that different tasks read, so no task knows
how many lines came before its own. Each line therefore notes its block and its
place in the task's output. Once a batch is stored, the first place and the
number of lines of every block give the line numbers: a file of any size is
read once, by as many tasks as it has blocks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from newslake.session import discard, materialize
from newslake.streaming.state import BatchTable

LINES_SCHEMA = "file_name STRING, line_no BIGINT, line STRING, landed_at TIMESTAMP_NTZ"


def file_lines(spark: SparkSession, source: str, max_files: int | None = None) -> DataFrame:
    """Stream of the lines of new files under ``source``, with the block each one starts in.

    Lines end with a line feed; all else in them is kept. A file has landed when it was last modified.
    """
    reader = spark.readStream.format("text").option("lineSep", "\n").option("recursiveFileLookup", "true")
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    return reader.load(source).select(
        F.col("_metadata.file_path").alias("file_name"), F.col("_metadata.file_block_start").alias("block"),
        F.col("value").alias("line"), F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("landed_at"))


def store_numbered(lines: DataFrame, batch_id: int, table: BatchTable) -> DataFrame:
    """Write one batch of ``file_lines`` to ``table`` with line numbers from 1, and read it back."""
    stored, folder = materialize(lines.withColumn("place", F.monotonically_increasing_id()), "landed-lines")
    blocks = stored.groupBy("file_name", "block").agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("n"))
    before = Window.partitionBy("file_name").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    starts = blocks.select("file_name", "block", (F.coalesce(F.sum("n").over(before), F.lit(0)) + 1 - F.col("first")).alias("shift"))
    table.write(stored.join(starts, ["file_name", "block"]).select(
        "file_name", (F.col("place") + F.col("shift")).alias("line_no"), "line", "landed_at"), batch_id)
    discard(lines.sparkSession, folder)
    return table.read_batch(batch_id)
