"""Profile of the source tables: what every column holds.

Each column is read and grouped by itself, so that a task holds distinct values
of one column only, and as they are stored. The counts of the distinct values are
then summed up without grouping, which needs no sorting and next to no memory.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StringType, StructField, TimestampNTZType, TimestampType

from newslake.sources.tables import read_star

PROFILE = ("rows", "nulls", "blanks", "distinct_values", "min_value", "max_value")


def _profile_column(df: DataFrame, field: StructField) -> DataFrame:
    column, kind = F.col(field.name), field.dataType
    times = isinstance(kind, (TimestampType, TimestampNTZType))
    # Numbers and times sort as they are; all else is told apart and sorted as text.
    own = column if times or isinstance(kind, IntegralType) else column.cast("string")
    counts = df.groupBy(own.alias("value")).agg(F.count(F.lit(1)).alias("n"))
    null, blank = F.col("value").isNull(), F.col("value").rlike(r"\A[ \t\r\n]*\z")

    def rows(where: Column) -> Column:
        return F.coalesce(F.sum(F.when(where, F.col("n"))), F.lit(0).cast("bigint"))

    def edge(value: Column) -> Column:
        return F.regexp_replace(F.date_format(value, "yyyy-MM-dd HH:mm:ss.SSSSSS"), r"\.?0*$", "") if times else value.cast("string")

    return counts.agg(
        rows(F.lit(True)).alias("rows"), rows(null).alias("nulls"),
        (rows(blank) if isinstance(kind, StringType) else F.lit(None).cast("bigint")).alias("blanks"),
        F.count("value").alias("distinct_values"), edge(F.min("value")).alias("min_value"),
        edge(F.max("value")).alias("max_value")).select(F.lit(field.name).alias("column_name"), *PROFILE)


def profile(df: DataFrame) -> DataFrame:
    """One row per column, in any order: rows, nulls, blanks, distinct values and range.

    Blanks are texts that are empty or hold only spaces, tabs and line breaks; null
    for other types. The range is given as text: times without trailing zeros of
    their fraction, texts as they are.
    """
    return reduce(DataFrame.unionByName, [_profile_column(df, field) for field in df.schema.fields])


def profile_source_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing, blank and distinct values and the range of every column of the source tables."""
    parts = [profile(df).select(F.lit(name).alias("table_name"), "column_name", *PROFILE)
             for name, df in read_star(spark, tables_dir).items()]
    return reduce(DataFrame.unionByName, parts)
