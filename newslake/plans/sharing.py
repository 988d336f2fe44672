"""Curated stories for outside use, without names.

Staff codes become pseudonyms: a keyed hash (HMAC-SHA256) of the code under a
secret. There are few codes, so without a key all could be tried. The secret goes
to Spark's workers inside a function, never as a value in a query, whose text
ends up in plans and logs.
"""

from __future__ import annotations

import hashlib
import hmac
import secrets
from functools import reduce

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newslake import model
from newslake.plans.stories import curate
from newslake.session import work_dir
from newslake.sources.lake import read_parquet, write_parquet
from newslake.sources.tables import read_star

ROLE_CODES = tuple(lk.code for lk in model.LOOKUPS if lk.table == model.STAFF_TABLE)
#: Free text may name people.
SHARED_COLUMNS = tuple(c for c in model.CURATED_COLUMNS if c not in ("MA_LOCAL", "MA_RETRANCA"))
LEAST_SECRET = 16


def pseudonyms(codes: DataFrame, code: str, name: str, secret: bytes) -> DataFrame:
    """(code, name) with a pseudonym for each code; the same under the same secret, always."""
    if len(secret) < LEAST_SECRET:
        raise ValueError(f"the secret needs {LEAST_SECRET} bytes at least")

    @F.pandas_udf("string")
    def pseudonym(values: pd.Series) -> pd.Series:
        return values.map(lambda v: hmac.new(secret, str(v).encode(), hashlib.sha256).hexdigest()[:32])

    return codes.select(code, pseudonym(code).alias(name))


def stories_without_names(star: dict[str, DataFrame], secret: bytes) -> DataFrame:
    """The curated stories with pseudonyms of the staff codes, and without free text."""
    stories = star[model.STORY_TABLE]
    codes = reduce(DataFrame.union, [stories.select(F.col(c).alias("CODUSUARIO")) for c in ROLE_CODES]).where(
        "CODUSUARIO is not null").distinct()
    staff = pseudonyms(codes, "CODUSUARIO", "US_NOME", secret)
    return curate(star | {model.STAFF_TABLE: staff}, clean=False).select(*SHARED_COLUMNS)


def share_stories_without_names(spark: SparkSession, tables_dir: str, secret: bytes | None = None,
                                folder: str | None = None) -> DataFrame:
    """Write the shared table to a folder of its own.

    Without a secret, one is made for this run and forgotten: pseudonyms then
    cannot be matched with those of other runs.
    """
    folder = folder or work_dir(spark, "shared")
    write_parquet(stories_without_names(read_star(spark, tables_dir), secret or secrets.token_bytes(32)), folder)
    return read_parquet(spark, folder)
