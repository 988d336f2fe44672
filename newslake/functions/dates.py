"""Date expressions. Bounds are built in the column's own type so filters
reach the Parquet scan as ranges instead of wrapping the column in a function."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from newslake import model


def ntz(value) -> Column:
    """A TIMESTAMP_NTZ literal from a date, datetime or ISO string."""
    if isinstance(value, (dt.date, dt.datetime)):
        value = value.isoformat(sep=" ") if isinstance(value, dt.datetime) else value.isoformat()
    return F.lit(str(value)).cast("timestamp_ntz")


def in_year(col: Column, year: int) -> Column:
    """Half-open range [Y-01-01, Y+1-01-01); null dates are in no year."""
    return (col >= ntz(f"{year:04d}-01-01")) & (col < ntz(f"{year + 1:04d}-01-01"))


def in_range(col: Column, start=None, end=None) -> Column:
    """start <= col < end; with no bound every row counts, nulls included."""
    cond = None
    if start is not None:
        cond = col >= ntz(start)
    if end is not None:
        upper = col < ntz(end)
        cond = upper if cond is None else cond & upper
    return F.lit(True) if cond is None else cond


def year_of(col: Column) -> Column:
    return F.year(col).cast("int")


def week_start(col: Column) -> Column:
    """Monday of the week holding the date."""
    return F.date_trunc("week", col).cast("date")


def period_start(col: Column, grain: str) -> Column:
    grains = {"day": "day", "week": "week", "month": "month",
              "quarter": "quarter", "year": "year"}
    if grain not in grains:
        raise ValueError(f"unknown grain {grain!r}; use one of {sorted(grains)}")
    return F.date_trunc(grains[grain], col).cast("date")


def plausible_date(date_col: Column, export_col: Column) -> Column:
    """Story date present, not before 2000 and at most 366 days after export."""
    return (date_col.isNotNull()
            & (date_col >= ntz(model.EARLIEST_STORY_DATE))
            & (date_col <= export_col + F.expr(f"INTERVAL {model.MAX_DAYS_AFTER_EXPORT} DAYS")))


def seconds_between(later: Column, earlier: Column) -> Column:
    """Difference in seconds as a double, microseconds kept."""
    return F.timestamp_diff("MICROSECOND", earlier, later).cast("double") / F.lit(1e6)
