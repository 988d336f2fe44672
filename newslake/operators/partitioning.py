"""Keeping enough tasks busy.

A large table arrives in many file splits, one task each. A small or
unsplittable input (one file, one row group) arrives as a single partition,
and every per-row step after it (joins, text cleaning) then runs on one core.
``spread`` redistributes such an input round-robin across the session's
parallelism; an input that already has enough partitions passes unchanged,
so on a cluster it costs nothing. So does one that is shuffled anyway: to count its
partitions, Spark would have to run the shuffle, and run it again for the result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def spread(df: DataFrame, target: int | None = None) -> DataFrame:
    # Spark wraps a plan like this when it holds a shuffle.
    if df._jdf.queryExecution().executedPlan().toString().startswith("AdaptiveSparkPlan"):
        return df
    spark = df.sparkSession
    target = target or spark.sparkContext.defaultParallelism
    current = df.rdd.getNumPartitions()
    if current * 2 <= target:
        return df.repartition(target)
    return df
