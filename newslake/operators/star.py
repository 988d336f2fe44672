"""Star-schema joins: resolve codes to labels with left outer equi-joins.

Spark picks the join for each dimension by its size in bytes: those under
``spark.sql.autoBroadcastJoinThreshold`` are broadcast, larger ones shuffled,
where adaptive execution splits skewed keys such as a reporter on a tenth of
all stories.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def rename(df: DataFrame, mapping: dict[str, str]) -> DataFrame:
    """Rename columns (old name -> new name); other columns pass unchanged."""
    return df.withColumnsRenamed(mapping)


def denormalize(fact: DataFrame, dims: dict[str, DataFrame], lookups, columns) -> DataFrame:
    """Fold left lookups over ``fact``, then keep ``columns`` in order.

    ``dims`` maps a table name to its DataFrame. A null or unmatched code keeps
    the fact row with a null label; a key held k times by the dimension yields
    k rows. The same projection is used for every lookup that names a
    dimension, so its broadcast is reused.
    """
    out = fact
    for lk in lookups:
        side = dims[lk.table].select(F.col(lk.key).alias(f"__key_{lk.name}"), F.col(lk.label).alias(lk.name))
        out = out.join(side, out[lk.code] == side[f"__key_{lk.name}"], "left")
    # The final projection also drops the join keys.
    return out.select(*columns)
