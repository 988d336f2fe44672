"""From raw documents to token ids, in five stages.

Toxic documents go first, then exact copies, near copies and passages of
benchmarks; what stays is encoded. Each stage's rows are written and read back
before the next one starts, so a lost executor repeats at most one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from newslake.llm.bpe import encoded_documents, tokenizer_path
from newslake.llm.decontaminate import remove_benchmark_text
from newslake.llm.exact_dedup import drop_exact_copies
from newslake.llm.simhash import drop_near_copies
from newslake.llm.toxicity import drop_toxic
from newslake.session import materialize
from newslake.sources.tables import read_table


def without_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return drop_toxic(docs, read_table(spark, tables_dir, "labels"))


def without_exact_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return drop_exact_copies(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return drop_near_copies(docs)


def without_benchmark_text(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return remove_benchmark_text(docs, read_table(spark, tables_dir, "benchmark"))


def as_token_ids(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return encoded_documents(docs, tokenizer_path())


STAGES = [
    ("toxicity", without_toxic),
    ("exact dedup", without_exact_copies),
    ("near dedup", without_near_copies),
    ("decontamination", without_benchmark_text),
    ("token ids", as_token_ids),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token ids of the documents that pass all stages."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs, _folder = materialize(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
