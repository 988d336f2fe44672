"""Counting, ordering and ranking.

Ties are broken by the group keys ascending with nulls last, so results are
deterministic. Ranks are computed without moving all groups into one task:
the number of distinct totals is at most sqrt(2 * rows), so a histogram of
totals is ranked instead and joined back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def count_by(df: DataFrame, *keys, name: str = "TOTAL") -> DataFrame:
    """``COUNT(*)`` per group; a null key is one group."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def order_desc(measure: str, ties=()) -> list[Column]:
    return [F.col(measure).desc()] + [F.col(t).asc_nulls_last() for t in ties]


def ranked(df: DataFrame, measure: str, ties=()) -> DataFrame:
    """Sort by ``measure`` descending, then ``ties`` ascending, nulls last."""
    return df.orderBy(*order_desc(measure, ties))


def top_k(df: DataFrame, measure: str, k: int, ties=()) -> DataFrame:
    """The first ``k`` rows of :func:`ranked` (a top-k report by design)."""
    return ranked(df, measure, ties).limit(k)


def preview(df: DataFrame, n: int = 20, order_by=()) -> DataFrame:
    """The first ``n`` rows, in ``order_by`` order when given (any rows otherwise).

    With an order this is a top-k (each task keeps its best ``n``); without
    one Spark stops reading as soon as ``n`` rows are found.
    """
    return (df.orderBy(*order_by) if order_by else df).limit(n)


def rank_desc(df: DataFrame, measure: str, partition_by=(), name: str = "RANK") -> DataFrame:
    """Add ``name`` = 1 + number of rows of the same partition with a larger measure.

    ``measure`` is a row count per group (as from :func:`count_by`). Ties
    share a rank. Ranks come from a histogram of measure values per
    partition, which stays small even when the groups are many.
    """
    parts = list(partition_by)
    hist = df.groupBy(*parts, measure).agg(F.count(F.lit(1)).alias("__n"))
    w = (Window.partitionBy(*parts) if parts else Window.partitionBy(F.lit(0)))
    w = w.orderBy(F.col(measure).desc()).rowsBetween(Window.unboundedPreceding, -1)
    keys = [*parts, measure]
    hist = hist.select(*[F.col(c).alias(f"__h_{c}") for c in keys],
                       (F.coalesce(F.sum("__n").over(w), F.lit(0)) + 1).cast("int").alias(name))
    # Distinct counts in a partition of N rows number at most sqrt(2N) (they
    # are distinct positive integers summing to at most N), so the histogram
    # is small by construction and safe to broadcast.
    hist = F.broadcast(hist)
    cond = None
    for c in keys:
        eq = df[c].eqNullSafe(hist[f"__h_{c}"])
        cond = eq if cond is None else cond & eq
    return df.join(hist, cond, "left").drop(*[f"__h_{c}" for c in keys])


def top_k_per_group(df: DataFrame, partition_by, measure: str, k: int, ties=(),
                    name: str = "RANK") -> DataFrame:
    """1-based position within each partition by measure desc, ties by keys; keep <= k."""
    w = Window.partitionBy(*partition_by).orderBy(*order_desc(measure, ties))
    return df.withColumn(name, F.row_number().over(w)).where(F.col(name) <= k)
