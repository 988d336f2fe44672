"""Arrow batches in Python tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def map_rows(df: DataFrame, schema: StructType | str, make: Callable[[], Callable[..., tuple]],
             rows_per_batch: int = 2000) -> DataFrame:
    """Apply a function of one row's values, giving one row's values, in Arrow batches.

    ``make`` runs once in each task and returns the function, so models and
    tables it needs are built there once.
    """
    kind = schema if isinstance(schema, StructType) else StructType.fromDDL(schema)
    arrow = to_arrow_schema(kind)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = make()
        for batch in batches:
            for at in range(0, batch.num_rows, rows_per_batch):
                part = batch.slice(at, rows_per_batch)
                out = [row(*values) for values in zip(*(c.to_pylist() for c in part.columns))]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(values, field.type) for values, field in zip(zip(*out), arrow)], schema=arrow)

    return df.mapInArrow(run, kind)
