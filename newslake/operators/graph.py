"""Graph algorithms as iterated DataFrame joins.

Connected components alternate two star steps. The large step links every
neighbour above a vertex to the smallest neighbour, the small step links the
neighbours below it; both keep the components and shorten every path, so the
edges become one star per component after a number of rounds that grows with
the logarithm of the longest path, whatever the order of the ids. Each round's
edges are written to the shared checkpoint folder and read back: the plan stays
short, its size estimates start afresh, and a lost executor repeats one round.

PageRank is a weighted power iteration with the same checkpointing.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newslake.session import checkpoint_root, discard, materialize


def _stars(e: DataFrame) -> DataFrame:
    """One round over edges (hi, lo) with hi > lo."""
    both = e.select(F.col("hi").alias("u"), F.col("lo").alias("v")).unionByName(
        e.select(F.col("lo").alias("u"), F.col("hi").alias("v")))
    least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    large = (both.where(F.col("v") > F.col("u")).join(least, "u")
             .select(F.col("v").alias("hi"), F.col("m").alias("lo")).distinct())
    low = large.groupBy("hi").agg(F.min("lo").alias("m"))
    small = (large.join(low, "hi").where(F.col("lo") > F.col("m"))
             .select(F.col("lo").alias("hi"), F.col("m").alias("lo")))
    return small.unionByName(low.select("hi", F.col("m").alias("lo"))).distinct()


def _all_stars(e: DataFrame) -> bool:
    """No vertex has two lower neighbours, or both a lower and a higher one."""
    ends = e.select(F.col("hi").alias("v"), F.lit(1).alias("up")).unionByName(
        e.select(F.col("lo").alias("v"), F.lit(0).alias("up")).distinct())
    twice = ends.groupBy("v").agg(F.count(F.lit(1)).alias("n"), F.sum("up").alias("ups")).where(
        (F.col("ups") > 1) | ((F.col("ups") == 1) & (F.col("n") > 1)))
    return twice.isEmpty()


def connected_components(vertices: DataFrame, edges: DataFrame, vertex: str = "id") -> DataFrame:
    """Label every vertex with the smallest vertex of its component.

    ``vertices`` has column ``vertex``; ``edges`` has ``src`` and ``dst`` of the
    same type. Returns (``vertex``, ``component``).
    """
    e, folder = materialize(edges.where(F.col("src") != F.col("dst")).select(
        F.greatest("src", "dst").alias("hi"), F.least("src", "dst").alias("lo")).distinct(), "edges")
    while not _all_stars(e):
        after, written = materialize(_stars(e), "edges")
        discard(e.sparkSession, folder)
        e, folder = after, written
    labels = e.select(F.col("hi").alias("__v"), F.col("lo").alias("__root"))
    ids = vertices.select(vertex).distinct()
    return ids.join(labels, ids[vertex] == labels["__v"], "left").select(
        vertex, F.coalesce("__root", vertex).alias("component"))


def _next_scores(trans: DataFrame, scores: DataFrame, base: float, damping: float) -> DataFrame:
    """(v, score, before) after one more round, for steps (src, dst, p) and (v, score).

    The scores are shuffled to the steps: broadcasting them would send them all
    through the driver in every round.
    """
    given = trans.join(scores.hint("merge"), trans["src"] == scores["v"]).select(
        F.col("dst").alias("v"), (F.col("p") * F.col("score")).alias("s"), F.lit(0.0).alias("before"))
    kept = scores.select("v", F.lit(0.0).alias("s"), F.col("score").alias("before"))
    return given.unionByName(kept).groupBy("v").agg(
        (F.lit(base) + F.lit(damping) * F.sum("s")).alias("score"), F.sum("before").alias("before"))


def pagerank(edges: DataFrame, damping: float = 0.85, tol: float = 1e-10) -> DataFrame:
    """PageRank of a weighted undirected graph given as (src, dst, weight) with
    both directions present. Returns (v, score); scores sum to 1.

    score(v) = (1 - d) / V + d * sum_u score(u) * w(u, v) / W(u)

    A round shrinks the distance to the answer by the damping factor at least,
    and it starts below 2, so the rounds needed follow from the two settings.
    """
    spark = edges.sparkSession
    checkpoint_root(spark)
    out_w = edges.groupBy("src").agg(F.sum("weight").alias("W"))
    trans, _folder = materialize(edges.join(out_w, "src").select("src", "dst", (F.col("weight") / F.col("W")).alias("p")), "steps")
    # Kept by source and sorted, so that no round shuffles the steps again.
    trans = trans.repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), "src").sortWithinPartitions("src").persist()
    verts = trans.select(F.col("src").alias("v")).distinct()
    n = verts.count()
    if n == 0:
        return verts.withColumn("score", F.lit(0.0))
    scores = verts.withColumn("score", F.lit(1.0 / n)).checkpoint(eager=True)
    base = (1.0 - damping) / n
    for _ in range(math.ceil(math.log(tol / 2) / math.log(damping)) + 1):
        new, _folder = materialize(_next_scores(trans, scores, base, damping), "ranks")
        delta = new.agg(F.sum(F.abs(F.col("score") - F.col("before")))).first()[0]
        scores = new.select("v", "score")
        if delta < tol:
            break
    trans.unpersist()
    return scores
