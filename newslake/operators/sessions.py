"""Chaining events that follow each other within a gap, per key.

Events of a key sorted by time form one chain while consecutive events are at
most ``gap_seconds`` apart (in one dimension, linking every pair within the
gap gives the same groups as linking neighbours). Time is cut into buckets as
wide as the gap: all events of a key in one bucket are linked already, so only
one row per (key, bucket) is put in order and a hot key stays small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def chained(df: DataFrame, keys, ts: str, event: str, gap_seconds: int, chain: str, size: str) -> DataFrame:
    """(event, chain, size) of every event: the smallest event of its chain and the chain's size.

    Events with a null key or time belong to no chain and are left out.
    """
    keys, width = list(keys), max(1, gap_seconds * 1_000_000)
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    timed = df.select(*keys, event, F.timestamp_diff("MICROSECOND", epoch, F.col(ts)).alias("__t"))
    timed = timed.withColumn("__bucket", F.col("__t") - F.pmod("__t", F.lit(width)))
    buckets = timed.where(F.col("__t").isNotNull()).groupBy(*keys, "__bucket").agg(
        F.min("__t").alias("__first"), F.max("__t").alias("__last"), F.min(event).alias("__least"),
        F.count(F.lit(1)).alias("__n"))
    in_order = Window.partitionBy(*keys).orderBy("__bucket")
    follows = F.col("__first") - F.lag("__last").over(in_order) <= gap_seconds * 1_000_000
    numbered = buckets.withColumn("__new", F.when(follows, 0).otherwise(1)).withColumn(
        "__chain", F.sum("__new").over(in_order))
    whole = Window.partitionBy(*keys, "__chain")
    chains = numbered.select(*keys, "__bucket", F.min("__least").over(whole).alias(chain),
                             F.sum("__n").over(whole).cast("bigint").alias(size))
    return timed.join(chains, [*keys, "__bucket"]).select(event, chain, size)
