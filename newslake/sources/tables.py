"""Reading the source tables.

Each table is one Parquet dataset named ``<name>.parquet`` inside a tables
folder. Reads are lazy, so Catalyst prunes columns and pushes filters into
the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from newslake import model


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A source table, columns in stored order.

    Known tables are read with the model's schema, which spares a footer
    read for schema inference on every query.
    """
    schema = model.SCHEMAS.get(name)
    reader = spark.read.schema(schema) if schema else spark.read
    return reader.parquet(table_path(tables_dir, name))


def read_star(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    """The five tables of the star, by name."""
    return {name: read_table(spark, tables_dir, name) for name in model.SOURCE_TABLES}


def empty_like(spark: SparkSession, schema: str) -> DataFrame:
    return spark.createDataFrame([], schema)
