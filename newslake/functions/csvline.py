"""Parsing raw CSV lines of landed story files with JVM expressions.

A line is checked against a strict grammar (comma-separated fields, a field
either unquoted without quotes or commas, or double-quoted with doubled
quotes inside) by one regular expression; fields are then split by
``from_csv``. Empty unquoted fields are null, quoted fields keep their inner
text exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newslake import model

# One CSV field: quoted (doubled quotes inside, written as an unrolled loop
# so long fields never backtrack) or unquoted without quotes or commas.
FIELD = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^,"]*+)'
INTEGER = r"^[+-]?[0-9]+$"
TIMESTAMP = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]{1,6})?$"

CODE_FIELDS = ("CODMATERIA", "CODREPORTER", "CODPRODUTOR", "CODCINEGRAFISTA",
               "CODMUNICIPIO", "CODEDITORIA", "CODTIPOMATERIA")
TIME_FIELDS = ("TIMESTAMP", "MA_DATA")

# Reasons a landed line cannot be loaded, in the order they are checked.
REASONS = ("empty", "field_count", "bad_integer", "bad_timestamp")

# Typed columns of a parsed story line, after file_name and line_no.
PARSED_COLUMNS = (*model.STORY_COLUMNS, "Op", "TIMESTAMP")

_READ_OPTIONS = {"quote": '"', "escape": '"', "nullValue": "\u0000",
                 "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
                 "mode": "PERMISSIVE"}


def structure_pattern(n_fields: int) -> str:
    """Regex matching a whole line of exactly ``n_fields`` well-formed fields."""
    return f"^{FIELD}(?:,{FIELD}){{{n_fields - 1}}}\\z"


def split_fields(line: Column, names=model.LANDING_HEADER) -> Column:
    """A struct of string fields named ``names``."""
    schema = ", ".join(f"`{n}` STRING" for n in names)
    return F.from_csv(line, F.lit(schema), _READ_OPTIONS)


def _int_ok(v: Column) -> Column:
    return v.rlike(INTEGER) & v.try_cast("bigint").isNotNull()


def _ts_ok(v: Column) -> Column:
    return v.rlike(TIMESTAMP) & v.try_cast("timestamp_ntz").isNotNull()


def _reason(line: Column, f: Column, names) -> Column:
    """First reason the line fails, or null; ``f`` holds its split fields."""
    structured = line.rlike(structure_pattern(len(names)))
    codes_ok = _int_ok(f["CODMATERIA"])
    for c in CODE_FIELDS[1:]:
        codes_ok = codes_ok & (f[c].isNull() | _int_ok(f[c]))
    times_ok = None
    for c in TIME_FIELDS:
        ok = f[c].isNull() | _ts_ok(f[c])
        times_ok = ok if times_ok is None else times_ok & ok
    return (F.when(line == "", F.lit("empty"))
            .when(~structured, F.lit("field_count"))
            .when(~F.coalesce(codes_ok, F.lit(False)), F.lit("bad_integer"))
            .when(~F.coalesce(times_ok, F.lit(False)), F.lit("bad_timestamp")))


def _typed(f: Column) -> list[Column]:
    out = []
    for c in PARSED_COLUMNS:
        if c in CODE_FIELDS:
            out.append(f[c].try_cast("bigint").alias(c))
        elif c in TIME_FIELDS:
            out.append(f[c].try_cast("timestamp_ntz").alias(c))
        else:
            out.append(f[c].alias(c))
    return out


def classify(lines: DataFrame, line: str = "line", names=model.LANDING_HEADER) -> DataFrame:
    """Add ``reason`` (null for a valid line) and the typed story columns.

    The line is split once: the split fields are bound to a lambda variable
    and the outcome leaves through ``inline``, so later filters on
    ``reason`` stay above it instead of re-running the parse.
    """
    raw = F.col(line)
    outcome = F.transform(F.array(split_fields(raw, names)),
                          lambda f: F.struct(_reason(raw, f, names).alias("reason"), *_typed(f)))
    return lines.select("*", F.inline(outcome))


def typed_fields() -> list[Column]:
    """The typed story columns of a classified line."""
    return [F.col(c) for c in PARSED_COLUMNS]
