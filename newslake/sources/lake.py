"""Lake zones and their file formats.

``landing`` holds headed CSV as exported from the source database,
``processed`` one Parquet dataset per table, ``curated`` the flattened
stories. CSV options are chosen so a write followed by a read with the
table's schema gives back every value: null differs from the empty string,
outer spaces, quotes, commas, backslashes and line breaks survive, and
timestamps keep microseconds.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"

# Written nulls are empty unquoted fields; empty strings are written as "".
CSV_WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": TIMESTAMP_FORMAT,
    "timestampFormat": TIMESTAMP_FORMAT,
    "encoding": "UTF-8",
    "lineSep": "\n",
}

# On read, an empty unquoted field maps to a marker no writer emits, which
# is then turned into null, while a quoted "" stays the empty string.
# multiLine lets quoted values hold line breaks (it makes files unsplittable,
# so the landing writer keeps many moderate files).
CSV_READ_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "nullValue": "\u0000",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": TIMESTAMP_FORMAT,
    "timestampFormat": TIMESTAMP_FORMAT,
    "encoding": "UTF-8",
    "mode": "FAILFAST",
}


@dataclass(frozen=True)
class Zones:
    """The three zone roots of one lake."""

    landing: str
    processed: str
    curated: str

    @classmethod
    def under(cls, root: str) -> "Zones":
        root = root.rstrip("/")
        return cls(f"{root}/landing", f"{root}/processed", f"{root}/curated")

    def table(self, zone: str, name: str) -> str:
        return f"{getattr(self, zone).rstrip('/')}/{name}"


def write_csv(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    df.write.mode(mode).options(**CSV_WRITE_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, schema=None) -> DataFrame:
    """Headed CSV; with a schema no inference pass is made and a value that
    does not fit its type fails the read instead of becoming null."""
    reader = spark.read.options(**CSV_READ_OPTIONS)
    if schema:
        reader = reader.schema(schema)
    else:
        reader = reader.option("inferSchema", "true")
    return reader.csv(path)


def write_parquet(df: DataFrame, path: str, partition_by=(), mode: str = "overwrite") -> None:
    """Write ``df`` as Parquet. Overwriting replaces the whole folder, every
    partition included, whatever the session's partition overwrite mode;
    jobs that replace single partitions ask for dynamic overwrite themselves."""
    writer = df.write.mode(mode)
    if mode == "overwrite":
        writer = writer.option("partitionOverwriteMode", "static")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def write_compact(df: DataFrame, path: str, files: int = 1) -> None:
    """Overwrite ``path`` with exactly ``files`` data files.

    ``repartition`` (a shuffle) rather than ``coalesce`` keeps the upstream
    work parallel; only the final write narrows to ``files`` tasks.
    """
    df.repartition(files).write.mode("overwrite").parquet(path)
