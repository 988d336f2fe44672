"""Learning from the stories: predict a story's desk or type from its other
fields, forecast weekly volume per desk, and group stories into topics.

Features are built with built-in functions (word runs of slug and location,
staff, city and time tokens) and hashed into sparse vectors; models come from
Spark ML, so training is a distributed aggregation over the stories.
"""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
from pyspark.ml import Pipeline
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import IDF, HashingTF, IndexToString, Normalizer, StringIndexer
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from newslake import model
from newslake.functions.dates import plausible_date, week_start
from newslake.functions.forecast import blended_forecast
from newslake.operators.dedupe import deduplicate
from newslake.session import materialize
from newslake.sources.tables import read_table

HASH_FEATURES = 1 << 18
TEST_MODULUS = 5          # stories whose id is a multiple of this are held out
FORECAST_WEEKS = 8
DEFAULT_CUTOFF = "2025-05-05"


def _words(col: str, prefix: str) -> Column:
    parts = F.coalesce(F.split(F.upper(F.col(col)), r"[^\p{L}\p{Nd}]+"), F.array().cast("array<string>"))
    return F.transform(F.filter(parts, lambda w: w != ""), lambda w: F.concat(F.lit(prefix), w))


def story_tokens(exclude: str) -> Column:
    """Tokens describing a story from every field except ``exclude``."""
    codes = [c for c in ("CODREPORTER", "CODPRODUTOR", "CODCINEGRAFISTA", "CODMUNICIPIO",
                         "CODEDITORIA", "CODTIPOMATERIA") if c != exclude]
    singles = [F.concat(F.lit(c + "="), F.col(c).cast("string")) for c in codes]
    singles += [F.concat(F.lit("hour="), F.hour("MA_DATA").cast("string")),
                F.concat(F.lit("dow="), F.dayofweek("MA_DATA").cast("string"))]
    merged = F.concat(_words("MA_RETRANCA", "s:"), _words("MA_LOCAL", "l:"), F.array(*singles))
    return F.filter(merged, lambda t: t.isNotNull())


def classify_stories(df: DataFrame, label: str) -> DataFrame:
    """Train on labelled stories outside the held-out set; predict the held-out ones."""
    labelled = df.where(F.col(label).isNotNull()).withColumn("tokens", story_tokens(label))
    labelled = labelled.withColumn("__label", F.col(label).cast("string"))
    held_out = (F.col("CODMATERIA") % TEST_MODULUS) == 0
    train, test = labelled.where(~held_out), labelled.where(held_out)
    if not train.take(1):
        return df.sparkSession.createDataFrame([], "CODMATERIA BIGINT, ACTUAL BIGINT, PREDICTED BIGINT")
    indexer = StringIndexer(inputCol="__label", outputCol="__y", handleInvalid="keep")
    tf = HashingTF(inputCol="tokens", outputCol="features", numFeatures=HASH_FEATURES)
    nb = NaiveBayes(featuresCol="features", labelCol="__y", modelType="multinomial", smoothing=1.0)
    fitted = Pipeline(stages=[indexer, tf, nb]).fit(train)
    labels = fitted.stages[0].labels
    back = IndexToString(inputCol="prediction", outputCol="__pred", labels=labels)
    scored = back.transform(fitted.transform(test))
    return scored.select("CODMATERIA", F.col(label).alias("ACTUAL"),
                         F.col("__pred").cast("bigint").alias("PREDICTED"))


def _stories_rows(spark, tables_dir):
    return deduplicate(read_table(spark, tables_dir, model.STORY_TABLE), ["CODMATERIA"])


def predict_desk_from_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted desk for every held-out story, learnt from the other stories."""
    return classify_stories(_stories_rows(spark, tables_dir), "CODEDITORIA")


def predict_story_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted story type for every held-out story, learnt from the other stories."""
    return classify_stories(_stories_rows(spark, tables_dir), "CODTIPOMATERIA")


def weekly_forecast(dated: DataFrame, key: str, cutoff: str, weeks: int = FORECAST_WEEKS) -> DataFrame:
    """Forecast each key's weekly count for ``weeks`` weeks from ``cutoff`` (a Monday), and set it against what happened.

    For each key, the recent mean, the yearly mean and median, a trend and the
    season of earlier years are weighed by their errors before the cutoff. One
    task handles a key's weekly counts, which are as many as weeks have passed.
    """
    c = dt.date.fromisoformat(cutoff)
    weekly = (dated.where(F.col(key).isNotNull())
              .groupBy(key, week_start(F.col("MA_DATA")).alias("WEEK")).agg(F.count(F.lit(1)).alias("n")))

    def predict(known: pd.DataFrame) -> pd.DataFrame:
        ago = np.array([(c - week).days // 7 for week in known["WEEK"]])
        counts = np.zeros(max(ago.max(), weeks))
        counts[len(counts) - ago] = known["n"]
        return pd.DataFrame({key: known[key].iloc[0], "WEEK": [c + dt.timedelta(weeks=i) for i in range(weeks)],
                             "FORECAST": blended_forecast(counts, weeks)})

    ahead = weekly.where(F.col("WEEK") < F.lit(c)).groupBy(key).applyInPandas(
        predict, f"{key} {dated.schema[key].dataType.simpleString()}, WEEK date, FORECAST double")
    happened = weekly.where(F.col("WEEK").between(F.lit(c), F.lit(c + dt.timedelta(weeks=weeks - 1))))
    return ahead.join(happened, [key, "WEEK"], "left").select(
        key, "WEEK", "FORECAST", F.coalesce("n", F.lit(0)).cast("bigint").alias("ACTUAL"))


def forecast_weekly_volume(spark: SparkSession, tables_dir: str, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """Eight-week desk volume forecast from ``cutoff``, back-tested against actuals."""
    rows = _stories_rows(spark, tables_dir)
    dated = rows.where(plausible_date(F.col("MA_DATA"), F.col("TIMESTAMP")))
    return weekly_forecast(dated, "CODEDITORIA", cutoff)


def slug_topic_clusters(spark: SparkSession, tables_dir: str, topics: int = 20, seed: int = 42,
                        terms: int = 5) -> DataFrame:
    """Group stories into topics by their slug and location words (TF-IDF,
    k-means); each topic is described by its most frequent words."""
    s = _stories_rows(spark, tables_dir).select(
        "CODMATERIA", F.concat(_words("MA_RETRANCA", ""), _words("MA_LOCAL", "@")).alias("tokens"))
    if not s.take(1):
        return spark.createDataFrame(
            [], "CODMATERIA BIGINT, TOPIC INT, TOPIC_SIZE BIGINT, TOPIC_TERMS ARRAY<STRING>")
    stages = [HashingTF(inputCol="tokens", outputCol="tf", numFeatures=1 << 14),
              IDF(inputCol="tf", outputCol="tfidf"),
              Normalizer(inputCol="tfidf", outputCol="features"),
              KMeans(featuresCol="features", predictionCol="TOPIC", k=topics, seed=seed, maxIter=20)]
    # Stories get their topic once, not again for every use.
    clustered, _folder = materialize(Pipeline(stages=stages).fit(s).transform(s).select(
        "CODMATERIA", F.col("TOPIC").cast("int"), "tokens"), "story-topics")
    words = (clustered.select("TOPIC", F.explode(F.array_distinct("tokens")).alias("w"))
             .where(~F.col("w").startswith("@"))
             .groupBy("TOPIC", "w").agg(F.count(F.lit(1)).alias("n")))
    w = Window.partitionBy("TOPIC").orderBy(F.col("n").desc(), F.col("w"))
    top = (words.withColumn("r", F.row_number().over(w)).where(F.col("r") <= terms)
           .groupBy("TOPIC").agg(F.transform(F.array_sort(F.collect_list(F.struct("r", "w"))),
                                             lambda x: x["w"]).alias("TOPIC_TERMS")))
    sizes = clustered.groupBy("TOPIC").agg(F.count(F.lit(1)).alias("TOPIC_SIZE"))
    return clustered.join(sizes, "TOPIC").join(top, "TOPIC", "left").select(
        "CODMATERIA", "TOPIC", "TOPIC_SIZE", "TOPIC_TERMS")
