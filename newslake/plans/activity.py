"""Who does the work: rankings of reporters, producers and camera operators,
year-on-year change, first years, weekly streaks, gaps between stories,
crew loyalty, city reach and workload across roles.

Per-person windows run over small per-person series (years, weeks, month
buckets), never over all of one person's stories, so a reporter on a tenth
of all stories does not end up in one task with all of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from newslake import model
from newslake.functions.dates import in_range, plausible_date, seconds_between, week_start, year_of
from newslake.operators.dedupe import deduplicate
from newslake.operators.ranking import count_by, rank_desc, ranked, top_k_per_group
from newslake.plans.stories import stories, with_stories
from newslake.sources.tables import read_table


def _stories_rows(spark, tables_dir):
    """Export rows collapsed to one per story."""
    return deduplicate(read_table(spark, tables_dir, model.STORY_TABLE), ["CODMATERIA"])


def _dated(spark, tables_dir):
    """Export rows with a plausible date; repeated rows stay."""
    return read_table(spark, tables_dir, model.STORY_TABLE).where(
        plausible_date(F.col("MA_DATA"), F.col("TIMESTAMP")))


def most_active(df: DataFrame, role: str, start=None, end=None) -> DataFrame:
    """Rank the values of ``role`` by stories in [start, end) (all stories
    without bounds); ties share a rank."""
    counted = df.where(in_range(F.col("MA_DATA"), start, end))
    counts = count_by(counted, role)
    return ranked(rank_desc(counts, "TOTAL"), "TOTAL", [role]).select(role, "TOTAL", "RANK")


def active_reporters(spark: SparkSession, tables_dir: str, start=None, end=None) -> DataFrame:
    """Reporters ranked by stories over a date range."""
    return most_active(stories(spark, tables_dir), "REPORTER", start, end)


def active_camera_operators(spark: SparkSession, tables_dir: str, start=None, end=None) -> DataFrame:
    """Camera operators ranked by stories over a date range."""
    return most_active(stories(spark, tables_dir), "CINEGRAFISTA", start, end)


def active_producers(spark: SparkSession, tables_dir: str, start=None, end=None) -> DataFrame:
    """Producers ranked by stories over a date range."""
    return most_active(stories(spark, tables_dir), "PRODUTOR", start, end)


def account_findings(stories: DataFrame, staff: DataFrame, days: int = 180) -> DataFrame:
    """Active accounts that no recent story names ('idle'), and inactive ones still named ('inactive_in_use').

    Recent are the last ``days`` before the newest export. A story counts once for
    an account, in whatever roles and repeated rows it names it.
    """
    end = stories.agg(F.max("TIMESTAMP")).first()[0]
    until = F.lit(end).cast("timestamp_ntz")
    dated = stories.where((F.col("MA_DATA") >= F.lit(model.EARLIEST_STORY_DATE).cast("timestamp_ntz")) & (F.col("MA_DATA") <= until))
    codes = ("CODREPORTER", "CODPRODUTOR", "CODCINEGRAFISTA")
    named = deduplicate(dated.select("CODMATERIA", "MA_DATA", *codes), ["CODMATERIA"]).select(
        "MA_DATA", F.explode(F.array_distinct(F.array(*codes))).alias("named"))
    use = named.groupBy("named").agg(
        F.count_if(F.col("MA_DATA") >= F.timestamp_add("SECOND", F.lit(-86400 * days), until)).alias("RECENT"),
        F.max("MA_DATA").alias("LAST_STORY"))
    recent = F.coalesce("RECENT", F.lit(0))
    finding = (F.when(F.col("US_ATIVO") & (recent == 0), "idle")
               .when(~F.col("US_ATIVO") & (recent > 0), "inactive_in_use"))
    return staff.join(use, F.col("CODUSUARIO") == F.col("named"), "left").select(
        "CODUSUARIO", "US_NOME", "US_LOGIN", finding.alias("FINDING"), recent.alias("RECENT"), "LAST_STORY").where("FINDING is not null")


def audit_staff_accounts(spark: SparkSession, tables_dir: str, days: int = 180) -> DataFrame:
    """Under-use of the newsroom system by account."""
    return account_findings(read_table(spark, tables_dir, model.STORY_TABLE), read_table(spark, tables_dir, model.STAFF_TABLE), days)


def _with_year(df):
    return df.where(F.col("MA_DATA").isNotNull()).withColumn("ANO", year_of(F.col("MA_DATA")))


def reporter_rank_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reporters ranked by stories within every year."""
    counts = count_by(_with_year(stories(spark, tables_dir)), "ANO", "REPORTER")
    return rank_desc(counts, "TOTAL", ["ANO"]).select("ANO", "REPORTER", "TOTAL", "RANK")


def top_crews_by_year(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The k most frequent (reporter, camera operator) pairs of every year."""
    counts = count_by(_with_year(stories(spark, tables_dir)), "ANO", "REPORTER", "CINEGRAFISTA")
    top = top_k_per_group(counts, ["ANO"], "TOTAL", k, ["REPORTER", "CINEGRAFISTA"])
    return top.select("ANO", "REPORTER", "CINEGRAFISTA", "TOTAL", F.col("RANK").cast("int"))


def reporter_year_over_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each reporter's stories per year against the year before (0 when none)."""
    s = _with_year(stories(spark, tables_dir)).where(F.col("REPORTER").isNotNull())
    counts = count_by(s, "REPORTER", "ANO")
    w = Window.partitionBy("REPORTER").orderBy("ANO")
    prev_year, prev_total = F.lag("ANO").over(w), F.lag("TOTAL").over(w)
    prev = F.when(prev_year == F.col("ANO") - 1, prev_total).otherwise(F.lit(0)).cast("bigint")
    out = counts.withColumn("PREV_TOTAL", prev)
    return out.select("REPORTER", "ANO", "TOTAL", "PREV_TOTAL",
                      (F.col("TOTAL") - F.col("PREV_TOTAL")).alias("CHANGE"))


def new_reporters_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reporters whose earliest plausibly dated story falls in each year."""
    firsts = (_dated(spark, tables_dir).where(F.col("CODREPORTER").isNotNull())
              .groupBy("CODREPORTER").agg(F.min("MA_DATA").alias("first")))
    return count_by(firsts.select(year_of(F.col("first")).alias("ANO")), "ANO", name="NEW_REPORTERS")


def reporter_active_streaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each reporter's active weeks and longest run of consecutive active weeks.

    Weeks are first reduced to distinct (reporter, week) pairs, so the
    gaps-and-islands window runs over at most one row per calendar week.
    """
    weeks = (_dated(spark, tables_dir).where(F.col("CODREPORTER").isNotNull())
             .select("CODREPORTER", week_start(F.col("MA_DATA")).alias("WEEK")).distinct())
    idx = F.floor(F.datediff("WEEK", F.lit("1970-01-05").cast("date")) / 7)
    w = Window.partitionBy("CODREPORTER").orderBy("WEEK")
    runs = weeks.withColumn("__island", idx - F.row_number().over(w))
    streaks = runs.groupBy("CODREPORTER", "__island").agg(
        F.count(F.lit(1)).alias("len"), F.min("WEEK").alias("start"))
    per = streaks.groupBy("CODREPORTER").agg(
        F.sum("len").cast("bigint").alias("ACTIVE_WEEKS"),
        F.max(F.struct(F.col("len"), F.negative(F.datediff("start", F.lit("1970-01-05").cast("date"))).alias("neg"),
                       F.col("start"))).alias("best"))
    return per.select("CODREPORTER", "ACTIVE_WEEKS",
                      F.col("best.len").cast("bigint").alias("LONGEST_STREAK_WEEKS"),
                      F.col("best.start").alias("STREAK_START"))


def reporter_story_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count, longest and mean gap (days) between a reporter's consecutive stories.

    Stories are first split by (reporter, day): consecutive gaps inside a day
    come from a window over that day's stories only; the gap across days comes
    from a second window over per-day first and last times, one row per active
    day.
    """
    d = (deduplicate(_dated(spark, tables_dir), ["CODMATERIA"]).where(F.col("CODREPORTER").isNotNull())
         .select("CODREPORTER", "MA_DATA", F.to_date("MA_DATA").alias("__d")))
    w_in = Window.partitionBy("CODREPORTER", "__d").orderBy("MA_DATA")
    inner = d.withColumn("__gap", seconds_between(F.col("MA_DATA"), F.lag("MA_DATA").over(w_in)))
    days = inner.groupBy("CODREPORTER", "__d").agg(
        F.count(F.lit(1)).alias("n"), F.min("MA_DATA").alias("first"), F.max("MA_DATA").alias("last"),
        F.max("__gap").alias("inner_gap"))
    w_d = Window.partitionBy("CODREPORTER").orderBy("__d")
    days = days.withColumn("cross_gap", seconds_between(F.col("first"), F.lag("last").over(w_d)))
    per = days.groupBy("CODREPORTER").agg(
        F.sum("n").cast("bigint").alias("N_STORIES"),
        F.max(F.greatest("inner_gap", "cross_gap")).alias("max_gap"),
        F.min("first").alias("first"), F.max("last").alias("last"))
    mean = F.when(F.col("N_STORIES") > 1,
                  seconds_between(F.col("last"), F.col("first")) / (F.col("N_STORIES") - 1) / 86400.0)
    return per.select("CODREPORTER", "N_STORIES",
                      F.when(F.col("N_STORIES") > 1, F.col("max_gap") / 86400.0).cast("double").alias("MAX_GAP_DAYS"),
                      mean.cast("double").alias("MEAN_GAP_DAYS"))


def concentration(pairs: DataFrame, who: str, what: str, total: str, distinct: str,
                  top: str, share: str) -> DataFrame:
    """Per ``who``: rows, distinct ``what``, the most frequent ``what`` (smallest
    on ties) and its share. One partial aggregation per level."""
    per_pair = pairs.groupBy(who, what).agg(F.count(F.lit(1)).alias("__n"))
    per = per_pair.groupBy(who).agg(
        F.sum("__n").cast("bigint").alias(total),
        F.count(F.lit(1)).cast("bigint").alias(distinct),
        F.max(F.struct(F.col("__n"), F.negative(F.col(what)).alias("__neg"), F.col(what).alias("__v"))).alias("__best"))
    return per.select(who, total, distinct, F.col("__best.__v").alias(top),
                      (F.col("__best.__n") / F.col(total)).cast("double").alias(share))


def crew_loyalty(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much each reporter relies on one camera operator."""
    s = _stories_rows(spark, tables_dir).where(
        F.col("CODREPORTER").isNotNull() & F.col("CODCINEGRAFISTA").isNotNull())
    return concentration(s, "CODREPORTER", "CODCINEGRAFISTA", "STORIES", "CAMERAS", "TOP_CAMERA", "TOP_SHARE")


def reporter_city_reach(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many cities each reporter covers and the share of the top city."""
    cities = (read_table(spark, tables_dir, model.CITY_TABLE)
                             .select(F.col("CODMUNICIPIO").alias("__city")).distinct())
    s = _stories_rows(spark, tables_dir).where(F.col("CODREPORTER").isNotNull())
    s = s.join(cities, s["CODMUNICIPIO"] == cities["__city"], "left_semi")
    return concentration(s, "CODREPORTER", "CODMUNICIPIO", "STORIES", "CITIES", "TOP_CITY", "TOP_CITY_SHARE")


ROLE_CODES = {"AS_REPORTER": "CODREPORTER", "AS_PRODUCER": "CODPRODUTOR", "AS_CAMERA": "CODCINEGRAFISTA"}


def staff_workload_all_roles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per staff id: distinct stories as reporter, producer, camera operator and in any role."""
    s = _stories_rows(spark, tables_dir)
    codes = list(ROLE_CODES.values())
    people = s.select(*codes, F.explode(F.array_distinct(F.array_compact(F.array(*codes)))).alias("id"))
    per_id = people.groupBy("id").agg(
        *[F.count_if(F.col(code) == F.col("id")).alias(name) for name, code in ROLE_CODES.items()],
        F.count(F.lit(1)).alias("STORIES"))
    staff = read_table(spark, tables_dir, model.STAFF_TABLE).select("CODUSUARIO", "US_NOME")
    out = staff.join(per_id, staff["CODUSUARIO"] == per_id["id"], "left")
    return out.select("CODUSUARIO", "US_NOME",
                      *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                        for c in (*ROLE_CODES, "STORIES")])


# ---- Expected-result SQL (DuckDB dialect) ----

def _most_active_sql(role: str) -> str:
    return with_stories(
        f"SELECT {role}, COUNT(*) AS TOTAL, CAST(rank() OVER (ORDER BY COUNT(*) DESC) AS INTEGER) AS RANK "
        f"FROM stories GROUP BY {role} ORDER BY TOTAL DESC, {role} ASC NULLS LAST")


ACTIVE_REPORTERS_SQL = _most_active_sql("REPORTER")
ACTIVE_CAMERA_OPERATORS_SQL = _most_active_sql("CINEGRAFISTA")
ACTIVE_PRODUCERS_SQL = _most_active_sql("PRODUTOR")

REPORTER_RANK_BY_YEAR_SQL = with_stories(
    "SELECT CAST(year(MA_DATA) AS INTEGER) AS ANO, REPORTER, COUNT(*) AS TOTAL, "
    "CAST(rank() OVER (PARTITION BY year(MA_DATA) ORDER BY COUNT(*) DESC) AS INTEGER) AS RANK "
    "FROM stories WHERE MA_DATA IS NOT NULL GROUP BY year(MA_DATA), REPORTER")

TOP_CREWS_BY_YEAR_SQL = with_stories(
    "SELECT * FROM (SELECT CAST(year(MA_DATA) AS INTEGER) AS ANO, REPORTER, CINEGRAFISTA, COUNT(*) AS TOTAL, "
    "CAST(row_number() OVER (PARTITION BY year(MA_DATA) ORDER BY COUNT(*) DESC, REPORTER ASC NULLS LAST, "
    "CINEGRAFISTA ASC NULLS LAST) AS INTEGER) AS RANK "
    "FROM stories WHERE MA_DATA IS NOT NULL GROUP BY year(MA_DATA), REPORTER, CINEGRAFISTA) WHERE RANK <= 10")

REPORTER_YEAR_OVER_YEAR_SQL = with_stories(
    ", c AS (SELECT REPORTER, CAST(year(MA_DATA) AS INTEGER) AS ANO, COUNT(*) AS TOTAL FROM stories "
    "WHERE MA_DATA IS NOT NULL AND REPORTER IS NOT NULL GROUP BY 1, 2) "
    "SELECT c.REPORTER, c.ANO, c.TOTAL, COALESCE(p.TOTAL, 0) AS PREV_TOTAL, "
    "c.TOTAL - COALESCE(p.TOTAL, 0) AS CHANGE FROM c LEFT JOIN c p "
    "ON p.REPORTER = c.REPORTER AND p.ANO = c.ANO - 1")

_DATED_SQL = (
    "SELECT DISTINCT * FROM materia WHERE MA_DATA IS NOT NULL AND MA_DATA >= TIMESTAMP '2000-01-01' "
    "AND MA_DATA <= \"TIMESTAMP\" + INTERVAL 366 DAY")

NEW_REPORTERS_BY_YEAR_SQL = (
    f"WITH dated AS ({_DATED_SQL}) SELECT CAST(year(f) AS INTEGER) AS ANO, COUNT(*) AS NEW_REPORTERS "
    "FROM (SELECT CODREPORTER, MIN(MA_DATA) AS f FROM dated WHERE CODREPORTER IS NOT NULL "
    "GROUP BY 1) GROUP BY 1")

REPORTER_ACTIVE_STREAKS_SQL = (
    f"WITH dated AS ({_DATED_SQL}), "
    "w AS (SELECT DISTINCT CODREPORTER, CAST(date_trunc('week', MA_DATA) AS DATE) AS WEEK FROM dated "
    "WHERE CODREPORTER IS NOT NULL), "
    "i AS (SELECT *, (WEEK - DATE '1970-01-05') // 7 - row_number() OVER (PARTITION BY CODREPORTER "
    "ORDER BY WEEK) AS isl FROM w), "
    "s AS (SELECT CODREPORTER, isl, COUNT(*) AS len, MIN(WEEK) AS start FROM i GROUP BY 1, 2), "
    "r AS (SELECT *, row_number() OVER (PARTITION BY CODREPORTER ORDER BY len DESC, start ASC) AS rn, "
    "SUM(len) OVER (PARTITION BY CODREPORTER) AS ACTIVE_WEEKS FROM s) "
    "SELECT CODREPORTER, CAST(ACTIVE_WEEKS AS BIGINT) AS ACTIVE_WEEKS, len AS LONGEST_STREAK_WEEKS, "
    "start AS STREAK_START FROM r WHERE rn = 1")

REPORTER_STORY_GAPS_SQL = (
    f"WITH dated AS ({_DATED_SQL}), "
    "g AS (SELECT CODREPORTER, MA_DATA, epoch_us(MA_DATA) - epoch_us(lag(MA_DATA) OVER "
    "(PARTITION BY CODREPORTER ORDER BY MA_DATA)) AS gap FROM dated WHERE CODREPORTER IS NOT NULL) "
    "SELECT CODREPORTER, COUNT(*) AS N_STORIES, MAX(gap) / 86400e6 AS MAX_GAP_DAYS, "
    "CASE WHEN COUNT(*) > 1 THEN (epoch_us(MAX(MA_DATA)) - epoch_us(MIN(MA_DATA))) / 86400e6 / (COUNT(*) - 1) "
    "END AS MEAN_GAP_DAYS FROM g GROUP BY 1")


def _concentration_sql(who, what, total, distinct, top, share, where):
    return (
        "WITH s AS (SELECT DISTINCT * FROM materia), "
        f"p AS (SELECT {who}, {what}, COUNT(*) AS n FROM s WHERE {where} GROUP BY 1, 2), "
        f"r AS (SELECT *, row_number() OVER (PARTITION BY {who} ORDER BY n DESC, {what} ASC) AS rn, "
        f"SUM(n) OVER (PARTITION BY {who}) AS t, COUNT(*) OVER (PARTITION BY {who}) AS d FROM p) "
        f"SELECT {who}, CAST(t AS BIGINT) AS {total}, d AS {distinct}, {what} AS {top}, "
        f"n / t AS {share} FROM r WHERE rn = 1")


CREW_LOYALTY_SQL = _concentration_sql(
    "CODREPORTER", "CODCINEGRAFISTA", "STORIES", "CAMERAS", "TOP_CAMERA", "TOP_SHARE",
    "CODREPORTER IS NOT NULL AND CODCINEGRAFISTA IS NOT NULL")

REPORTER_CITY_REACH_SQL = _concentration_sql(
    "CODREPORTER", "CODMUNICIPIO", "STORIES", "CITIES", "TOP_CITY", "TOP_CITY_SHARE",
    "CODREPORTER IS NOT NULL AND CODMUNICIPIO IN (SELECT CODMUNICIPIO FROM municipio)")

STAFF_WORKLOAD_ALL_ROLES_SQL = (
    "WITH s AS (SELECT DISTINCT * FROM materia), "
    "r AS (SELECT CODREPORTER AS id, CODMATERIA, 1 AS rep, 0 AS prod, 0 AS cam FROM s "
    "UNION ALL SELECT CODPRODUTOR, CODMATERIA, 0, 1, 0 FROM s "
    "UNION ALL SELECT CODCINEGRAFISTA, CODMATERIA, 0, 0, 1 FROM s), "
    "ps AS (SELECT id, CODMATERIA, MAX(rep) AS rep, MAX(prod) AS prod, MAX(cam) AS cam FROM r "
    "WHERE id IS NOT NULL GROUP BY 1, 2), "
    "pi AS (SELECT id, SUM(rep) AS a, SUM(prod) AS b, SUM(cam) AS c, COUNT(*) AS n FROM ps GROUP BY 1) "
    "SELECT u.CODUSUARIO, u.US_NOME, CAST(COALESCE(a, 0) AS BIGINT) AS AS_REPORTER, "
    "CAST(COALESCE(b, 0) AS BIGINT) AS AS_PRODUCER, CAST(COALESCE(c, 0) AS BIGINT) AS AS_CAMERA, "
    "CAST(COALESCE(n, 0) AS BIGINT) AS STORIES FROM usuario u LEFT JOIN pi ON u.CODUSUARIO = pi.id")
