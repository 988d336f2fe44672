"""Column expressions over free text.

Location cleaning is one ``CASE`` of substring tests and two short regular
expressions, evaluated in the JVM inside whole-stage code generation. Unicode
normalisation (NFC/NFD), which Spark SQL has no built-in for, runs in
vectorised pandas UDFs; callers apply them to distinct values only.
"""

from __future__ import annotations

import re
import sys
import unicodedata

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from newslake import model

# Unicode word characters (letters, decimal digits, underscore) and their
# complement. Written out instead of \b so that accented letters count as
# word characters whatever the regex engine's default.
WORD = r"[\p{L}\p{Nd}_]"
NON_WORD = r"[^\p{L}\p{Nd}_]"

_REGEX_SPECIAL = set("\\.^$|?*+()[]{}")


def regex_literal(text: str) -> str:
    """Escape regex metacharacters so the text matches itself."""
    return "".join("\\" + ch if ch in _REGEX_SPECIAL else ch for ch in text)


def mask_pattern(runs=model.MASK_RUNS, substrings=model.MASK_SUBSTRINGS,
                 words=model.MASK_WORDS, infixes=model.MASK_INFIXES) -> str:
    """One regex that matches a value any masking rule applies to."""
    parts = [regex_literal(ch) * 2 for ch in runs]
    parts += [regex_literal(s) for s in substrings]
    if words:
        alternatives = "|".join(regex_literal(w) for w in words)
        parts.append(f"(?:^|{NON_WORD})(?:{alternatives})(?:$|{NON_WORD})")
    if infixes:
        alternatives = "|".join(regex_literal(i) for i in infixes)
        parts.append(f"{WORD}(?:{alternatives}){WORD}")
    return "|".join(parts)


def apply_synonyms(col: Column, synonyms: dict = model.LOCATION_SYNONYMS) -> Column:
    """Replace whole values found in ``synonyms``; others pass unchanged."""
    expr = None
    for raw, canonical in synonyms.items():
        expr = (F.when(col == F.lit(raw), F.lit(canonical)) if expr is None
                else expr.when(col == F.lit(raw), F.lit(canonical)))
    return col if expr is None else expr.otherwise(col)


def mask_condition(col: Column, runs=model.MASK_RUNS, substrings=model.MASK_SUBSTRINGS,
                   words=model.MASK_WORDS, infixes=model.MASK_INFIXES) -> Column:
    """True when any masking rule matches anywhere in the value.

    Literal rules (runs, substrings) are plain substring searches; only the
    word and infix rules need a regex, each a short alternation. This is the
    same predicate as ``col.rlike(mask_pattern())`` at a fraction of the cost.
    """
    literals = [ch * 2 for ch in runs] + list(substrings)
    cond = None
    for text in literals:
        c = col.contains(text)
        cond = c if cond is None else cond | c
    if words:
        alternatives = "|".join(regex_literal(w) for w in words)
        c = col.rlike(f"(?:^|{NON_WORD})(?:{alternatives})(?:$|{NON_WORD})")
        cond = c if cond is None else cond | c
    if infixes:
        alternatives = "|".join(regex_literal(i) for i in infixes)
        c = col.rlike(f"{WORD}(?:{alternatives}){WORD}")
        cond = c if cond is None else cond | c
    return F.lit(False) if cond is None else cond


def _sql_string(text: str) -> str:
    """A Spark SQL string literal (backslashes and quotes escaped)."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def location_rule(col: Column, synonyms: dict = model.LOCATION_SYNONYMS) -> Column:
    """Which cleaning rule decides a raw location: ``synonym``, ``run``,
    ``substring``, ``word``, ``infix`` (masked by that kind of rule, first
    kind that matches), ``kept``, ``empty`` or ``null``."""
    def any_of(tests):
        cond = None
        for t in tests:
            cond = t if cond is None else cond | t
        return F.lit(False) if cond is None else cond
    words = "|".join(regex_literal(w) for w in model.MASK_WORDS)
    infixes = "|".join(regex_literal(i) for i in model.MASK_INFIXES)
    return (F.when(col.isNull(), F.lit("null"))
            .when(col.isin(*synonyms), F.lit("synonym"))
            .when(any_of([col.contains(ch * 2) for ch in model.MASK_RUNS]), F.lit("run"))
            .when(any_of([col.contains(t) for t in model.MASK_SUBSTRINGS]), F.lit("substring"))
            .when(col.rlike(f"(?:^|{NON_WORD})(?:{words})(?:$|{NON_WORD})"), F.lit("word"))
            .when(col.rlike(f"{WORD}(?:{infixes}){WORD}"), F.lit("infix"))
            .when(col == "", F.lit("empty"))
            .otherwise(F.lit("kept")))


def clean_location_sql(column: str, synonyms: dict = model.LOCATION_SYNONYMS,
                       sentinel: str = model.UNSPECIFIED) -> str:
    """The cleaning of :func:`clean_location` as Spark SQL text over ``column``."""
    c = f"`{column}`"
    branches = [f"WHEN {c} = {_sql_string(raw)} THEN {_sql_string(canonical)}"
                for raw, canonical in synonyms.items()]
    tests = [f"contains({c}, {_sql_string(ch * 2)})" for ch in model.MASK_RUNS]
    tests += [f"contains({c}, {_sql_string(t)})" for t in model.MASK_SUBSTRINGS]
    words = "|".join(regex_literal(w) for w in model.MASK_WORDS)
    infixes = "|".join(regex_literal(i) for i in model.MASK_INFIXES)
    tests.append(f"{c} RLIKE {_sql_string(f'(?:^|{NON_WORD})(?:{words})(?:$|{NON_WORD})')}")
    tests.append(f"{c} RLIKE {_sql_string(f'{WORD}(?:{infixes}){WORD}')}")
    branches.append(f"WHEN {' OR '.join(tests)} THEN {_sql_string(sentinel)}")
    return f"CASE {' '.join(branches)} ELSE {c} END"


def clean_location(col, synonyms: dict = model.LOCATION_SYNONYMS,
                   sentinel: str = model.UNSPECIFIED) -> Column:
    """Synonyms first, then masking. Null and empty values stay as they are.

    Canonical names match no masking rule (the cleaning is idempotent), so a
    synonym's result is final and the mask is tested on the raw value: one
    flat CASE in which every branch reads the column directly. Given a column
    name with the standard rules, the CASE is parsed from SQL text in one call.
    """
    if isinstance(col, str):
        if synonyms is model.LOCATION_SYNONYMS and sentinel == model.UNSPECIFIED:
            return F.expr(clean_location_sql(col))
        col = F.col(col)
    expr = None
    for raw, canonical in synonyms.items():
        expr = (F.when(col == F.lit(raw), F.lit(canonical)) if expr is None
                else expr.when(col == F.lit(raw), F.lit(canonical)))
    masked = mask_condition(col)
    expr = F.when(masked, F.lit(sentinel)) if expr is None else expr.when(masked, F.lit(sentinel))
    return expr.otherwise(col)


def is_blank(col: Column) -> Column:
    """True for null, empty, or only spaces, tabs and line breaks."""
    return col.isNull() | (F.regexp_replace(col, r"[ \t\r\n]", "") == F.lit(""))


def is_unfilled(col: Column, sentinel: str = model.UNSPECIFIED) -> Column:
    """Blank, or exactly the placeholder."""
    return is_blank(col) | (col == F.lit(sentinel))


# ---- Unicode keys (Python helpers, applied batch-wise through Arrow) ----

# The helpers below run in Python workers. Their module is shipped with the
# functions (pickled by value), so executors need no copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

def _collapse_upper(text: str) -> str:
    return " ".join(text.split()).upper()


def name_key(text):
    """NFC, outer space trimmed, inner runs collapsed, upper-cased; None if blank."""
    if text is None:
        return None
    key = _collapse_upper(unicodedata.normalize("NFC", text))
    return key or None


def accentless_key(text):
    """NFD with combining marks (Mn) dropped, trimmed, collapsed, upper-cased."""
    if text is None:
        return None
    decomposed = unicodedata.normalize("NFD", text)
    stripped = "".join(ch for ch in decomposed if unicodedata.category(ch) != "Mn")
    key = _collapse_upper(stripped)
    return key or None


_WORD_RUN = re.compile(r"[^\W_]+")


def words_of(text):
    """Distinct maximal runs of Unicode letters and digits of a name key."""
    key = name_key(text)
    if key is None:
        return []
    return sorted(set(_WORD_RUN.findall(key)))


@F.pandas_udf(T.StringType())
def name_key_udf(values: pd.Series) -> pd.Series:
    return values.map(name_key, na_action="ignore").astype(object)


@F.pandas_udf(T.StringType())
def accentless_key_udf(values: pd.Series) -> pd.Series:
    return values.map(accentless_key, na_action="ignore").astype(object)


@F.pandas_udf(T.ArrayType(T.StringType()))
def words_udf(values: pd.Series) -> pd.Series:
    return values.map(lambda v: words_of(v) if isinstance(v, str) else [])
