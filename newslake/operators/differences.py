"""Comparing two states of a keyed table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CHANGE, COLUMNS = "CHANGE", "CHANGED_COLUMNS"


def differences(old: DataFrame, new: DataFrame, key: str, columns) -> DataFrame:
    """(key, CHANGE, CHANGED_COLUMNS) of the keys that differ.

    ``CHANGE`` is added, removed or changed; the list names the columns whose
    values differ, in the given order, and is empty unless a key is in both. Nulls
    are equal to each other and to nothing else. Keys are unique on either side.
    """
    before = old.select(F.col(key), F.struct(*columns).alias("old"))
    after = new.select(F.col(key), F.struct(*columns).alias("new"))
    differ = F.array_compact(F.array(*(F.when(~F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}")), F.lit(c)) for c in columns)))
    both = F.col("old").isNotNull() & F.col("new").isNotNull()
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").when(F.size(differ) > 0, "changed")
    return before.join(after, key, "full").select(
        key, change.alias(CHANGE), F.when(both, differ).otherwise(F.array().cast("array<string>")).alias(COLUMNS)).where(
        F.col(CHANGE).isNotNull())
