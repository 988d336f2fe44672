"""Result tables that streaming jobs keep up to date, without a table format.

``VersionedTable`` suits small results (counts per reporter, per hour): each
micro-batch writes the whole result as partition ``v=<batch id>`` and readers
take the highest version. Rewriting a version is idempotent, so a batch that
is run again after a failure gives the same table. Of the versions that a run
writes, the last two stay.

``BucketedTable`` suits large keyed tables (the story table): rows live in
``bucket=<hash(key) mod B>`` partitions and an update writes only the buckets
its keys fall in, to new folders. Deleted keys stay as tombstones so a bucket never
empties and an older change arriving late cannot resurrect a newer delete.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from newslake.session import discard, materialize, removable


def _exists(spark: SparkSession, path: str, schema) -> bool:
    try:
        spark.read.schema(schema).parquet(path).limit(0).collect()
        return True
    except AnalysisException:
        return False


class VersionedTable:
    def __init__(self, spark: SparkSession, path: str, schema: str):
        self.spark, self.path, self.schema = spark, path.rstrip("/"), schema
        self._schema_v = f"{schema}, v BIGINT"
        self._written: list[str] = []

    def init(self) -> None:
        if not _exists(self.spark, self.path, self._schema_v):
            (self.spark.createDataFrame([], self._schema_v).write.mode("overwrite")
             .partitionBy("v").parquet(self.path))

    def read(self, before: int | None = None) -> DataFrame:
        """The latest version, or the latest one older than ``before``."""
        df = self.spark.read.schema(self._schema_v).parquet(self.path)
        scoped = df.where(F.col("v") < before) if before is not None else df
        top = scoped.agg(F.max("v")).first()[0]
        if top is None:
            return self.spark.createDataFrame([], self.schema)
        return df.where(F.col("v") == top).drop("v")

    def write(self, df: DataFrame, version: int) -> None:
        (df.withColumn("v", F.lit(version).cast("bigint")).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("v").parquet(self.path))
        folder = f"{self.path}/v={version}"
        if folder not in self._written:
            self._written.append(folder)
            removable(folder)
        # The version before this one is what a repeated batch starts from.
        while len(self._written) > 2:
            discard(self.spark, self._written.pop(0))


class BucketedTable:
    """Rows by key, in buckets that are replaced together.

    New contents of a bucket go to a new folder. A commit, one small file written
    last, names the current folder of each bucket it changes. So readers see all
    of an update or nothing of it, and what a stopped run left is never read.
    """

    def __init__(self, spark: SparkSession, path: str, key: str, schema: str, buckets: int = 64):
        self.spark, self.path, self.key, self.buckets = spark, path.rstrip("/"), key, buckets
        self._schema_b = f"{schema}, DELETED BOOLEAN, bucket INT, v STRING"
        self._commits = "n BIGINT, bucket INT, v STRING, progress STRING"
        self._written: dict[int, list[str]] = {}

    def _bucket(self) -> F.Column:
        return F.pmod(F.xxhash64(F.col(self.key)), F.lit(self.buckets)).cast("int")

    def _read_commits(self) -> DataFrame:
        return self.spark.read.schema(self._commits).parquet(f"{self.path}/commits")

    def _current(self, buckets: list[int] | None = None) -> DataFrame:
        """Current rows, tombstones included, of some buckets or of all."""
        newest = self._read_commits().where("bucket is not null").groupBy("bucket").agg(F.max_by("v", "n").alias("v")).collect()
        folders = [f"{self.path}/rows/bucket={r.bucket}/v={r.v}" for r in newest if buckets is None or r.bucket in buckets]
        if not folders:
            return self.spark.createDataFrame([], self._schema_b)
        return self.spark.read.schema(self._schema_b).option("basePath", f"{self.path}/rows").parquet(*folders)

    def _write(self, rows: DataFrame, progress: str | None) -> None:
        """Write whole buckets and make them current. The rows of a bucket should be in few tasks."""
        version = uuid.uuid4().hex
        rows.drop("v").withColumn("v", F.lit(version)).write.mode("append").partitionBy(
            "bucket", "v").parquet(f"{self.path}/rows")
        written = self.spark.read.schema(self._schema_b).parquet(f"{self.path}/rows").where(F.col("v") == version)
        changed = [r.bucket for r in written.select("bucket").distinct().collect()]
        n = self._read_commits().agg(F.max("n")).first()[0] + 1 if self.exists() else 0
        self.spark.createDataFrame([(b, version, progress) for b in changed or [None]], "bucket INT, v STRING, progress STRING").coalesce(
            1).write.parquet(f"{self.path}/commits/n={n}")
        for b in changed:
            folders = self._written.setdefault(b, [])
            folders.append(f"{self.path}/rows/bucket={b}/v={version}")
            removable(folders[-1])
            while len(folders) > 2:  # one who started to read before this commit can finish
                discard(self.spark, folders.pop(0))

    def exists(self) -> bool:
        return _exists(self.spark, f"{self.path}/commits", self._commits)

    def init(self, df: DataFrame) -> None:
        """Write the starting rows (with DELETED = false) unless the table exists."""
        if not self.exists():
            self._write(df.withColumn("DELETED", F.lit(False)).withColumn("bucket", self._bucket()).hint("rebalance", "bucket"), None)

    def read(self) -> DataFrame:
        """Live rows (tombstones dropped)."""
        return self._current().where(~F.col("DELETED")).drop("DELETED", "bucket", "v")

    def progress(self) -> str | None:
        """What the newest update that noted its progress has noted."""
        return self._read_commits().where("progress is not null").agg(F.max_by("progress", "n")).first()[0]

    def touched(self, rows: DataFrame) -> list[int]:
        return [r[0] for r in rows.select(self._bucket()).distinct().collect()]

    def of_keys(self, rows: DataFrame) -> DataFrame:
        """Current rows, tombstones included, of the buckets that the keys in ``rows`` fall in."""
        return self._current(self.touched(rows))

    def upsert(self, rows: DataFrame, progress: str | None = None) -> None:
        """Replace the rows of the keys in ``rows`` (which carry DELETED)."""
        rows, folder = materialize(rows.withColumn("bucket", self._bucket()), "upsert")
        touched = self.touched(rows)
        if touched:
            # The rows of a bucket meet once: to leave out replaced ones, and to be written.
            both = self._current(touched).drop("v").withColumn("__new", F.lit(False)).unionByName(
                rows.withColumn("__new", F.lit(True))).repartition("bucket")
            replaced = F.max("__new").over(Window.partitionBy("bucket", self.key)) & F.col(self.key).isNotNull()
            self._write(both.withColumn("__replaced", replaced).where("__new or not __replaced").drop("__new", "__replaced"), progress)
        discard(self.spark, folder)


class BatchTable:
    """Append-only table with one partition per micro-batch (``batch_id``).

    Rewriting a batch's partition is idempotent, and reads can be limited to
    earlier batches.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self.spark, self.path, self.schema = spark, path.rstrip("/"), schema
        self._schema_b = f"{schema}, batch_id BIGINT"

    def init(self) -> None:
        if not _exists(self.spark, self.path, self._schema_b):
            (self.spark.createDataFrame([], self._schema_b).write.mode("overwrite")
             .partitionBy("batch_id").parquet(self.path))

    def read(self, before: int | None = None) -> DataFrame:
        df = self.spark.read.schema(self._schema_b).parquet(self.path)
        if before is not None:
            df = df.where(F.col("batch_id") < before)
        return df.drop("batch_id")

    def read_batch(self, batch_id: int) -> DataFrame:
        df = self.spark.read.schema(self._schema_b).parquet(self.path)
        return df.where(F.col("batch_id") == batch_id).drop("batch_id")

    def write(self, df: DataFrame, batch_id: int) -> None:
        (df.withColumn("batch_id", F.lit(batch_id).cast("bigint")).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(self.path))
