"""Helpers shared by the tests: where the tables are, and comparing rows."""

import math
import os
from collections import Counter
from datetime import date, datetime
from decimal import Decimal

TABLES = ("materia", "usuario", "municipio", "editoria", "tipomateria",
          "materia_cdc", "materia_landing")


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def sf_dir(name: str = "sf0.01") -> str:
    return os.path.join(data_root(), name)


def duck_views(con, folder: str):
    for t in TABLES:
        con.execute(f"CREATE OR REPLACE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, Decimal):
        return round(float(v), 6)
    if isinstance(v, bool):
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, date):
        return v
    return v


def rows_of_spark(df):
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def rows_of_duck(con, sql):
    return [tuple(_norm(v) for v in r) for r in con.execute(sql).fetchall()]


def assert_same_rows(left, right, ordered=False):
    if ordered:
        assert left == right
    else:
        lc, rc = Counter(left), Counter(right)
        missing = list((rc - lc).items())[:5]
        extra = list((lc - rc).items())[:5]
        assert lc == rc, f"missing {missing} extra {extra} ({len(left)} vs {len(right)})"
