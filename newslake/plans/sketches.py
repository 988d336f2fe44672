"""Approximate answers in bounded memory, and reproducible samples.

Distinct counts use HyperLogLog++ (``approx_count_distinct``), quantiles the
Greenwald-Khanna summary behind ``percentile_approx``; both merge partial
sketches across tasks, so a hot group never needs its values in one place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from newslake import model
from newslake.plans.history import landing_delays
from newslake.plans.stories import location_counts, stories
from newslake.sources.tables import read_table

# Relative standard error of the distinct-count sketch (5% bound at ~5 sigma).
DISTINCT_RSD = 0.01
# Rank accuracy of the quantile summary: error at most n / accuracy.
QUANTILE_ACCURACY = 10_000
# Heavy hitters are reported from this share of rows on; halfway between the
# "must report" (1%) and "must not report" (0.9%) shares, so rows with a null
# location (a few percent at most) cannot move a value across either bound.
HEAVY_SHARE = 0.0095
# Counts of repeated rows that a sample keeps at most.
SLOTS = 1 << 16
# Rows with more copies than this are grouped without trying each copy first.
MANY_COPIES = 10


def approx_distinct_locations_by_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per city: exact story rows and the estimated number of distinct locations."""
    return location_counts(spark, tables_dir, ["MUNICIPIO"]).groupBy("MUNICIPIO").agg(
        F.sum("TOTAL").cast("bigint").alias("EXACT_STORIES"),
        F.approx_count_distinct("MA_LOCAL", DISTINCT_RSD).cast("double").alias("APPROX_LOCATIONS"))


def approx_landing_delay_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per operation: change count and approximate p50/p95/p99 landing delays."""
    d = landing_delays(read_table(spark, tables_dir, model.CHANGE_TABLE))
    q = F.percentile_approx("DELAY", [0.5, 0.95, 0.99], QUANTILE_ACCURACY)
    agg = d.groupBy("Op").agg(F.count(F.lit(1)).alias("CHANGES"), q.alias("q"))
    return agg.select("Op", "CHANGES", *[F.col("q")[i].cast("double").alias(n)
                                         for i, n in enumerate(("P50", "P95", "P99"))])


def heavy_hitters(counts: DataFrame, column: str, share: float = HEAVY_SHARE) -> DataFrame:
    """Values of ``column`` holding at least ``share`` of all rows, from
    (``column``, TOTAL, PRESENT) counts that include the null group.

    Counting is a partial (map-side) aggregation, so each task sends one row
    per value it saw; the threshold is a scalar subquery over the row total.
    """
    total = counts.select(F.sum("TOTAL")).scalar()
    kept = counts.where(F.col("PRESENT") & (F.col("TOTAL") >= total * F.lit(share)))
    return kept.select(column, F.col("TOTAL").cast("double").alias("APPROX_STORIES"))


def approx_top_locations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned locations that each account for at least one percent of stories."""
    return heavy_hitters(location_counts(spark, tables_dir, ()), "MA_LOCAL")


def sample_stories_by_desk(spark: SparkSession, tables_dir: str, fraction: float = 0.01,
                           seed: int = 42) -> DataFrame:
    """Each story row kept independently with probability ``fraction``, so every
    desk is sampled at that rate; the same seed and rows give the same sample.

    A row's draw is a hash of the seed, its values and, for repeated rows, the
    number of the copy. How the table is stored or split plays no part.

    Only rows of which a copy can be drawn are grouped to number their copies. How
    many copies there can be is counted by a hash of the row, and kept as the
    largest count among all hashes that fall into one of ``SLOTS``.
    """
    rows = stories(spark, tables_dir)
    shown = F.to_json(F.struct(*rows.columns), {"ignoreNullFields": "false"})

    def drawn(copy: Column) -> Column:
        return F.pmod(F.xxhash64(F.lit(seed), copy, shown), F.lit(1 << 53)) / F.lit(float(1 << 53)) < fraction

    own = F.xxhash64(*rows.columns)
    most = rows.groupBy(own.alias("hash")).count().where("count > 1").groupBy(F.pmod("hash", F.lit(SLOTS)).alias("slot")).agg(
        F.max("count").alias("most"))
    copies = F.coalesce("most", F.lit(1))
    chosen = rows.join(F.broadcast(most), F.pmod(own, F.lit(SLOTS)) == F.col("slot"), "left").where(
        (copies > MANY_COPIES) | F.exists(F.sequence(F.lit(1), F.least(copies, F.lit(MANY_COPIES)).cast("int")), drawn))
    numbered = chosen.groupBy(*rows.columns).count().withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("count").cast("int"))))
    return numbered.where(drawn(F.col("copy"))).select(*rows.columns)
