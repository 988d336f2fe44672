"""The curated stories: the newsroom star flattened into one table.

Six left outer lookups (three staff roles, city, desk, story type) resolve
codes to labels; the free-text location is cleaned; codes and load columns
are dropped. Nothing is deduplicated: a repeated export row stays repeated
and a dimension key held twice yields two rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newslake import model
from newslake.functions.text import NON_WORD, WORD, clean_location, location_rule, mask_pattern, regex_literal
from newslake.operators.partitioning import spread
from newslake.operators.star import denormalize
from newslake.sources.tables import read_star, read_table


def curate(tables: dict[str, DataFrame], keep=(), clean: bool = True) -> DataFrame:
    """Curated stories from the five star tables (keyed by table name).

    ``keep`` names story-table columns to carry after the curated ones
    (for example the export time, which date checks need). ``clean=False``
    leaves MA_LOCAL raw, for reports that aggregate first and clean each
    distinct value once (see :func:`location_counts`).
    """
    columns = list(model.CURATED_COLUMNS) + [c for c in keep if c not in model.CURATED_COLUMNS]
    joined = denormalize(spread(tables[model.STORY_TABLE]), tables, model.LOOKUPS, columns)
    return joined.withColumn("MA_LOCAL", clean_location("MA_LOCAL")) if clean else joined


def stories(spark: SparkSession, tables_dir: str, keep=()) -> DataFrame:
    """Curated stories computed from the tables in ``tables_dir`` (lazy)."""
    return curate(read_star(spark, tables_dir), keep=keep)


def location_counts(spark: SparkSession, tables_dir: str, by=("MUNICIPIO",)) -> DataFrame:
    """Curated story rows per ``by`` and cleaned location.

    Rows are first counted per raw location, so cleaning runs once per
    distinct (``by``, raw location) instead of once per story. ``PRESENT``
    (not null) and ``FILLED`` (not null, blank or the placeholder) come out
    of the aggregation: filtering on them keeps the filter above it, where a
    filter on the cleaned value itself would be pushed down to every story.
    """
    raw = curate(read_star(spark, tables_dir), clean=False)
    per_raw = raw.groupBy(*by, "MA_LOCAL").agg(F.count(F.lit(1)).alias("n"))
    cleaned = per_raw.withColumn("MA_LOCAL", clean_location("MA_LOCAL"))
    present = F.col("MA_LOCAL").isNotNull()
    filled = present & (F.trim(F.col("MA_LOCAL")) != "") & (F.col("MA_LOCAL") != model.UNSPECIFIED)
    return cleaned.groupBy(*by, "MA_LOCAL").agg(
        F.sum("n").cast("bigint").alias("TOTAL"), F.bool_or(present).alias("PRESENT"),
        F.bool_or(filled).alias("FILLED"))


def clean_locations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct raw location (null included) with its cleaned form."""
    raw = read_table(spark, tables_dir, model.STORY_TABLE).select("MA_LOCAL").distinct()
    return raw.select("MA_LOCAL", clean_location("MA_LOCAL").alias("CLEANED"))


def location_rule_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which cleaning rule decides the stories' locations: per rule kind, the
    story rows and distinct raw values it decides (for tuning the rules).

    Rows are counted per raw location first, so the rules run once per
    distinct value.
    """
    m = read_table(spark, tables_dir, model.STORY_TABLE)
    per_value = m.groupBy("MA_LOCAL").agg(F.count(F.lit(1)).alias("n"))
    ruled = per_value.withColumn("RULE", location_rule(F.col("MA_LOCAL")))
    return ruled.groupBy("RULE").agg(F.sum("n").cast("bigint").alias("ROWS"),
                                     F.count(F.lit(1)).cast("bigint").alias("VALUES"))


# ---- Expected-result SQL (DuckDB dialect) over the source tables ----

def _sql_literal(text: str) -> str:
    return "'" + text.replace("'", "''") + "'"


def _synonym_case(column: str) -> str:
    whens = " ".join(f"WHEN {_sql_literal(k)} THEN {_sql_literal(v)}"
                     for k, v in model.LOCATION_SYNONYMS.items())
    return f"CASE {column} {whens} ELSE {column} END"


CLEAN_LOCATION_SQL_TEMPLATE = (
    "CASE WHEN regexp_matches(({syn}), {pat}) THEN {sentinel} ELSE ({syn}) END")


def clean_location_sql(column: str) -> str:
    syn = _synonym_case(column)
    return CLEAN_LOCATION_SQL_TEMPLATE.format(
        syn=syn, pat=_sql_literal(mask_pattern()), sentinel=_sql_literal(model.UNSPECIFIED))


CLEAN_LOCATIONS_SQL = (
    "SELECT MA_LOCAL, " + clean_location_sql("MA_LOCAL") + " AS CLEANED "
    "FROM (SELECT DISTINCT MA_LOCAL FROM materia)")

def stories_sql(extra=()) -> str:
    """The curated stories as one SELECT over the source tables; ``extra``
    names story-table columns carried after the curated ones."""
    carried = "".join(f', m."{c}"' for c in extra)
    return (
        "SELECT m.CODMATERIA, p.US_NOME AS PRODUTOR, r.US_NOME AS REPORTER, "
        "c.US_NOME AS CINEGRAFISTA, mu.MU_NOME AS MUNICIPIO, t.TM_DESCRICAO AS TIPO_MATERIA, "
        "e.ED_DESCRICAO AS EDITORIA, m.MA_DATA, "
        + clean_location_sql("m.MA_LOCAL") + " AS MA_LOCAL, m.MA_RETRANCA" + carried + " "
        "FROM materia m "
        "LEFT JOIN usuario r ON m.CODREPORTER = r.CODUSUARIO "
        "LEFT JOIN usuario p ON m.CODPRODUTOR = p.CODUSUARIO "
        "LEFT JOIN usuario c ON m.CODCINEGRAFISTA = c.CODUSUARIO "
        "LEFT JOIN municipio mu ON m.CODMUNICIPIO = mu.CODMUNICIPIO "
        "LEFT JOIN editoria e ON m.CODEDITORIA = e.CODEDITORIA "
        "LEFT JOIN tipomateria t ON m.CODTIPOMATERIA = t.CODTIPOMATERIA")


STORIES_SQL = stories_sql()


def with_stories(select: str, extra=()) -> str:
    """Prefix a query over ``stories`` with the curated-stories CTE."""
    return f"WITH stories AS ({stories_sql(extra)}) {select}"


CURATE_STORIES_SQL = with_stories("SELECT * FROM stories")


def _rule_sql() -> str:
    def any_contains(items):
        return " OR ".join(f"contains(MA_LOCAL, {_sql_literal(t)})" for t in items)
    words = "|".join(regex_literal(w) for w in model.MASK_WORDS)
    infixes = "|".join(regex_literal(i) for i in model.MASK_INFIXES)
    synonyms = ", ".join(_sql_literal(k) for k in model.LOCATION_SYNONYMS)
    return (
        "CASE WHEN MA_LOCAL IS NULL THEN 'null' "
        f"WHEN MA_LOCAL IN ({synonyms}) THEN 'synonym' "
        f"WHEN {any_contains([c * 2 for c in model.MASK_RUNS])} THEN 'run' "
        f"WHEN {any_contains(model.MASK_SUBSTRINGS)} THEN 'substring' "
        f"WHEN regexp_matches(MA_LOCAL, {_sql_literal(f'(?:^|{NON_WORD})(?:{words})(?:$|{NON_WORD})')}) THEN 'word' "
        f"WHEN regexp_matches(MA_LOCAL, {_sql_literal(f'{WORD}(?:{infixes}){WORD}')}) THEN 'infix' "
        "WHEN MA_LOCAL = '' THEN 'empty' ELSE 'kept' END")


LOCATION_RULE_HITS_SQL = (
    f"SELECT {_rule_sql()} AS RULE, SUM(n) AS ROWS, COUNT(*) AS \"VALUES\" FROM "
    "(SELECT MA_LOCAL, COUNT(*) AS n FROM materia GROUP BY MA_LOCAL) GROUP BY 1")
