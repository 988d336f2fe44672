"""Gapless global ordinals without a single-task sort.

The key range is cut into buckets at approximate quantiles; each bucket is
numbered by a window inside its own task, and a bucket's offset is the count
of rows in all lower buckets (a list with one number per bucket). The result
is a pure function of the data, so recomputing a lost partition gives the
same numbers.
"""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def with_ordinal(df: DataFrame, order_by: str, name: str = "index", buckets: int | None = None,
                 relative_error: float = 0.001) -> DataFrame:
    """Add ``name`` running over 0..n-1 in ascending ``order_by`` order.

    Rows with equal ``order_by`` values get consecutive numbers in an
    arbitrary order. Null keys sort first.
    """
    spark = df.sparkSession
    if buckets is None:
        buckets = max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    key = F.col(order_by).cast("double")
    keyed = df.withColumn("__key", key)
    cuts = []
    if buckets > 1:
        probs = [i / buckets for i in range(1, buckets)]
        cuts = sorted(set(keyed.approxQuantile("__key", probs, relative_error)))
    if cuts:
        splits = [float("-inf")] + cuts + [float("inf")]
        bucketed = Bucketizer(splits=splits, inputCol="__key", outputCol="__bucket",
                              handleInvalid="keep").transform(keyed)
    else:
        bucketed = keyed.withColumn("__bucket", F.lit(0.0))
    # Null keys land in the extra "invalid" bucket; put them first.
    bucketed = bucketed.withColumn(
        "__bucket", F.when(F.col("__key").isNull(), F.lit(-1.0)).otherwise(F.col("__bucket")))
    sizes = bucketed.groupBy("__bucket").agg(F.count(F.lit(1)).alias("__n")).collect()
    offsets, running = [], 0
    for row in sorted(sizes, key=lambda r: r["__bucket"]):
        offsets.append((row["__bucket"], running))
        running += row["__n"]
    offset_df = F.broadcast(spark.createDataFrame(offsets, "__b DOUBLE, __offset BIGINT"))
    w = Window.partitionBy("__bucket").orderBy(F.col(order_by).asc_nulls_first())
    numbered = bucketed.withColumn("__local", F.row_number().over(w) - 1)
    out = numbered.join(offset_df, numbered["__bucket"] == offset_df["__b"], "inner")
    return out.withColumn(name, (F.col("__offset") + F.col("__local")).cast("bigint")).drop(
        "__key", "__bucket", "__b", "__offset", "__local")


def rank_within_groups(df: DataFrame, group: str, value: str, name: str = "__rank",
                       partitions: int | None = None) -> DataFrame:
    """Add ``name`` = 1-based position of each row within its ``group`` when
    ordered by ``value`` (ties in arbitrary order), exactly.

    Rows are range-partitioned on (group, value), so a large group is spread
    over many tasks instead of being sorted in one. Each task numbers its
    rows per group; a group's offset in a task is the count of its rows in
    all lower tasks (a table with one row per task and group). The ranged
    rows are checkpointed first so both passes see the same partitions.
    """
    from newslake.session import checkpoint_root
    spark = df.sparkSession
    checkpoint_root(spark)
    partitions = partitions or max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    ranged = (df.repartitionByRange(partitions, group, value)
              .withColumn("__pid", F.spark_partition_id()).checkpoint(eager=True))
    per_task = ranged.groupBy("__pid", group).agg(F.count(F.lit(1)).alias("__n"))
    before = Window.partitionBy(group).orderBy("__pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_task.select("__pid", group, F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__offset"))
    local = Window.partitionBy("__pid", group).orderBy(value)
    numbered = ranged.withColumn("__local", F.row_number().over(local))
    out = numbered.join(offsets, ["__pid", group])
    return out.withColumn(name, (F.col("__offset") + F.col("__local")).cast("bigint")).drop(
        "__pid", "__offset", "__local")
