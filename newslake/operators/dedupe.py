"""Removing copies and filling gaps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newslake import model
from newslake.functions.text import is_blank


def deduplicate(df: DataFrame, keys=None, order_by=()) -> DataFrame:
    """One row per key (or per whole row when ``keys`` is None).

    Without ``order_by`` this is meant for rows sharing a key being exact
    copies, so the kept row equals every copy. With ``order_by`` (columns,
    ascending, nulls first) the first row of each key in that order is kept. Both run as
    hash aggregates with map-side combine, so a key with very many rows
    never has to gather them in one task.
    """
    if not keys:
        return df.dropDuplicates()
    keys = list(keys)
    if not order_by:
        return df.dropDuplicates(keys)
    rest = [c for c in df.columns if c not in keys]
    best = df.groupBy(*keys).agg(
        F.min_by(F.struct(*rest), F.struct(*[F.col(c) for c in order_by])).alias("__row"))
    return best.select(*keys, "__row.*").select(*df.columns)


def fill_missing(df: DataFrame, columns, placeholder: str = model.UNSPECIFIED) -> DataFrame:
    """Null or blank values become a placeholder; other values stay.

    ``columns`` is either a list (all filled with ``placeholder``) or a
    mapping of column -> its own default.
    """
    defaults = dict(columns) if isinstance(columns, dict) else {c: placeholder for c in columns}
    fills = {c: F.when(is_blank(F.col(c)), F.lit(v)).otherwise(F.col(c)) for c, v in defaults.items()}
    return df.withColumns(fills)
