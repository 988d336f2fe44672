"""Session helpers: a tuned SparkSession and a shared work folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

#: Folders that this process has made and may remove.
_made: set[str] = set()


def build_session(app: str = "newslake", master: str | None = None,
                  shuffle_partitions: int | None = None,
                  extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs are tuned for.

    Adaptive execution stays on so joins are re-planned at run time (skewed
    keys split, small shuffles coalesced). Timestamps are read without zone
    shifts. The web UI is off.
    """
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.ui.enabled": "false",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        # Narrowed to key and label, a million staff fit; larger dimensions are shuffled.
        "spark.sql.autoBroadcastJoinThreshold": "64m",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this must be set to shared storage. When it is unset and
    Spark runs in local mode (tests, a laptop), a fresh folder is created
    and registered so that ``DataFrame.checkpoint`` works.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if current:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(current)
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage")
    folder = tempfile.mkdtemp(prefix="newslake-ckpt-")
    sc.setCheckpointDir(folder)
    return folder


def materialize(df: DataFrame, name: str, partition_by: str | None = None,
                compression: str | None = None) -> tuple[DataFrame, str]:
    """Write rows to a new folder under the checkpoint root and read them back.

    Cuts the plan like a checkpoint does, and survives lost executors; unlike
    it, the rows read back carry their real size, not an estimate. Returns the
    rows and their folder, which ``discard`` removes. ``partition_by`` names a
    column whose values get folders of their own, ``compression`` a codec other
    than the session's.
    """
    spark = df.sparkSession
    folder = f"{checkpoint_root(spark)}/newslake/{name}-{uuid.uuid4().hex[:12]}"
    _made.add(folder)
    df.write.parquet(folder, partitionBy=partition_by, compression=compression)
    return spark.read.schema(df.schema).parquet(folder), folder


def removable(folder: str) -> None:
    """Note a folder that this process has made, so that ``discard`` may remove it."""
    _made.add(folder)


def discard(spark: SparkSession, folder: str) -> None:
    """Remove a folder that this process has made; no other."""
    _made.remove(folder)
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the checkpoint root for one job run."""
    root = checkpoint_root(spark)
    if "://" in root and not root.startswith("file:"):
        return f"{root}/newslake/{name}-{uuid.uuid4().hex[:12]}"
    local = root[len("file:"):] if root.startswith("file:") else root
    path = os.path.join(local, "newslake", f"{name}-{uuid.uuid4().hex[:12]}")
    os.makedirs(os.path.dirname(path), exist_ok=True)
    return path
