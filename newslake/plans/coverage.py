"""Coverage and volume reports over the curated stories: places, cities,
story types, desks, calendar periods, seasonality, weekly rhythm, daily
volume, under-use of fields and unusual days.

Shares divide by a scalar subquery (one number computed once), not by a
window over all groups. Calendars (days, months, the 7 x 24 week grid) are
generated from the data's own span so empty periods count as zero.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from newslake import model
from newslake.functions.dates import period_start, plausible_date, year_of
from newslake.functions.text import is_unfilled
from newslake.operators.dedupe import deduplicate
from newslake.operators.ranking import count_by, top_k_per_group
from newslake.plans.stories import curate, location_counts, stories, with_stories
from newslake.session import materialize
from newslake.sources.tables import read_star, read_table

UNDERUSE_FIELDS = ("REPORTER", "PRODUTOR", "CINEGRAFISTA", "MUNICIPIO", "TIPO_MATERIA",
                   "EDITORIA", "MA_LOCAL", "MA_RETRANCA")


def dated_stories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export rows with a plausible story date, collapsed to one per story."""
    m = read_table(spark, tables_dir, model.STORY_TABLE)
    return deduplicate(m.where(plausible_date(F.col("MA_DATA"), F.col("TIMESTAMP"))), ["CODMATERIA"])


def distribution(df: DataFrame, column: str) -> DataFrame:
    """Rows and share of all rows per value of ``column``."""
    counts = count_by(df, column)
    total = counts.select(F.sum("TOTAL")).scalar()
    return counts.select(column, "TOTAL", (F.col("TOTAL") / total).cast("double").alias("SHARE"))


def city_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stories and share of all stories per city."""
    return distribution(stories(spark, tables_dir), "MUNICIPIO")


def type_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stories and share of all stories per story type."""
    return distribution(stories(spark, tables_dir), "TIPO_MATERIA")


DASHBOARD_DIMENSIONS = ("ANO", "MUNICIPIO", "EDITORIA", "TIPO_MATERIA")


def subtotals(df: DataFrame, dimensions=DASHBOARD_DIMENSIONS) -> DataFrame:
    """Stories, reporters and camera operators for every subset of the dimensions.

    ``GROUPED`` names the dimensions of a row's subset, so that a story without a
    label differs from a dimension left out; both are null in the dimension's own
    column. Stories with equal labels are counted first, once by reporter and once by
    camera operator, and only these counts are multiplied by the subsets.
    """
    names = {1 << i: c for i, c in enumerate(dimensions)}
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def per_subset(role: str, *measures) -> DataFrame:
        equal = df.groupBy(*dimensions, role).agg(F.count(F.lit(1)).alias("n"))
        # With a name's rows in one place, its subsets are found without moving them again. A given
        # number of parts keeps them small: each row becomes one for every subset there.
        every = equal.repartition(parts, role).select("*", F.explode(F.array(*map(F.lit, range(1 << len(names))))).alias("subset"))
        kept = [F.when(F.col("subset").bitwiseAND(F.lit(bit)) != 0, F.col(c)).alias(c) for bit, c in names.items()]
        people = every.select("subset", *kept, role, "n").groupBy("subset", *dimensions, role).agg(F.sum("n").alias("n"))
        return people.groupBy("subset", *dimensions).agg(*measures)

    reporters = per_subset("REPORTER", F.sum("n").alias("TOTAL"), F.count("REPORTER").alias("REPORTERS"), F.lit(0).cast("bigint").alias("CAMERA_OPERATORS"))
    operators = per_subset("CINEGRAFISTA", F.lit(0).cast("bigint").alias("TOTAL"), F.lit(0).cast("bigint").alias("REPORTERS"),
                           F.count("CINEGRAFISTA").alias("CAMERA_OPERATORS"))
    grouped = F.concat_ws(",", *(F.when(F.col("subset").bitwiseAND(F.lit(bit)) != 0, F.lit(c)) for bit, c in names.items()))
    return reporters.unionByName(operators).groupBy("subset", *dimensions).agg(
        *(F.sum(c).alias(c) for c in ("TOTAL", "REPORTERS", "CAMERA_OPERATORS"))).select(
        grouped.alias("GROUPED"), *dimensions, "TOTAL", "REPORTERS", "CAMERA_OPERATORS")


def number_names(staff: DataFrame) -> DataFrame:
    """Staff ids with a number in place of the name, equal for equal names only."""
    rows = staff.select("CODUSUARIO", "US_NOME", F.monotonically_increasing_id().alias("__row"))
    first = F.min("__row").over(Window.partitionBy("US_NOME"))
    # Stored, so that a name has the same number wherever the staff are read.
    numbered, _folder = materialize(
        rows.select("CODUSUARIO", F.when(F.col("US_NOME").isNotNull(), first).alias("US_NOME")), "numbered-staff")
    return numbered


def dashboard_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The dashboards' table: stories and staff by year, city, desk and story type, with every subtotal."""
    star = read_star(spark, tables_dir)
    # Staff are only counted, and numbers are much shorter to move and compare than names.
    rows = curate(star | {model.STAFF_TABLE: number_names(star[model.STAFF_TABLE])}, clean=False)
    return subtotals(rows.withColumn("ANO", year_of(F.col("MA_DATA"))))


def top_locations(counts: DataFrame, k: int = 10) -> DataFrame:
    """Most frequent cleaned locations per city from :func:`location_counts`,
    leaving out missing and masked locations."""
    kept = counts.where(F.col("FILLED"))
    return top_k_per_group(kept, ["MUNICIPIO"], "TOTAL", k, ["MA_LOCAL"]).select(
        "MUNICIPIO", "MA_LOCAL", "TOTAL", F.col("RANK").cast("int"))


def top_locations_by_city(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The k most frequent cleaned locations of each city."""
    return top_locations(location_counts(spark, tables_dir, ["MUNICIPIO"]), k)


def volume(df: DataFrame, grain: str = "month", by=("TIPO_MATERIA",)) -> DataFrame:
    """Rows per period (first day of the period holding MA_DATA) and ``by``."""
    dated = df.where(F.col("MA_DATA").isNotNull())
    counts = count_by(dated.withColumn("PERIOD", period_start(F.col("MA_DATA"), grain)), "PERIOD", *by)
    return counts.select("PERIOD", *by, "TOTAL")


def volume_by_period(spark: SparkSession, tables_dir: str, grain: str = "month") -> DataFrame:
    """Stories per calendar period and story type."""
    return volume(stories(spark, tables_dir), grain)


def seasonality(df: DataFrame) -> DataFrame:
    """Mean stories per calendar month over the mean of all months in the span,
    empty months counted as zero."""
    monthly = count_by(df.withColumn("M", F.trunc(F.col("MA_DATA"), "month")), "M")
    filled = fill_gaps(monthly, "M", "MONTH").select(F.month("M").alias("MONTH"), "TOTAL")
    overall = filled.select(F.avg("TOTAL")).scalar()
    per_month = filled.groupBy("MONTH").agg(F.avg("TOTAL").cast("double").alias("MEAN_TOTAL"))
    return per_month.select(F.col("MONTH").cast("int"), "MEAN_TOTAL",
                            (F.col("MEAN_TOTAL") / overall).cast("double").alias("SEASONAL_INDEX"))


def seasonality_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seasonal index per calendar month over plausibly dated stories."""
    s = stories(spark, tables_dir, keep=("TIMESTAMP",))
    return seasonality(s.where(plausible_date(F.col("MA_DATA"), F.col("TIMESTAMP"))))


def desk_type_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stories per (desk, story type) and each type's share within its desk."""
    counts = count_by(stories(spark, tables_dir), "EDITORIA", "TIPO_MATERIA")
    desk_total = F.sum("TOTAL").over(Window.partitionBy("EDITORIA"))
    return counts.select("EDITORIA", "TIPO_MATERIA", "TOTAL",
                         (F.col("TOTAL") / desk_total).cast("double").alias("SHARE_OF_DESK"))


def weekday_hour_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stories in each of the 168 (weekday, hour) cells, Monday = 1, zeros included."""
    s = stories(spark, tables_dir).where(F.col("MA_DATA").isNotNull())
    counts = count_by(s.select((F.weekday("MA_DATA") + 1).alias("WEEKDAY"),
                               F.hour("MA_DATA").alias("HOUR")), "WEEKDAY", "HOUR")
    grid = s.sparkSession.range(7 * 24).select(
        (F.floor(F.col("id") / 24) + 1).cast("int").alias("WEEKDAY"), (F.col("id") % 24).cast("int").alias("HOUR"))
    return grid.join(counts, ["WEEKDAY", "HOUR"], "left").select(
        "WEEKDAY", "HOUR", F.coalesce(F.col("TOTAL"), F.lit(0)).cast("bigint").alias("TOTAL"))


def fill_gaps(counts: DataFrame, period: str, step: str) -> DataFrame:
    """Counts per period with every missing period in between added as 0.

    Each period's row expands to itself plus the empty periods before the
    next one (``lead`` over the periods, then ``sequence``), so the calendar
    needs no separate span query or join. The window runs over one row per
    active period, a calendar-sized series whatever the data volume.
    """
    with_next = counts.withColumn("__next", F.lead(period).over(Window.orderBy(period)))
    last = F.coalesce(F.col("__next") - F.expr(f"INTERVAL 1 {step}"), F.col(period))
    expanded = with_next.select(F.col(period).alias("__p"), "TOTAL",
                                F.explode(F.sequence(F.col(period), last, F.expr(f"INTERVAL 1 {step}"))).alias(period))
    return expanded.select(period, F.when(F.col(period) == F.col("__p"), F.col("TOTAL"))
                           .otherwise(F.lit(0)).cast("bigint").alias("TOTAL"))


def daily_totals(dated: DataFrame) -> DataFrame:
    """Rows per calendar day for every day from the first to the last, zeros included."""
    return fill_gaps(count_by(dated.select(F.to_date("MA_DATA").alias("DAY")), "DAY"), "DAY", "DAY")


def daily_volume_moving_average(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stories per day with a trailing seven-day mean.

    The series has one row per calendar day, so its window runs over a
    calendar-sized table whatever the data volume.
    """
    series = daily_totals(dated_stories(spark, tables_dir))
    w = Window.orderBy("DAY").rowsBetween(-6, 0)
    return series.select("DAY", "TOTAL", F.avg("TOTAL").over(w).cast("double").alias("AVG_7D"))


def cumulative_stories_by_desk(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stories per desk per month with a running total since the desk's first month."""
    s = stories(spark, tables_dir).where(F.col("MA_DATA").isNotNull())
    counts = count_by(s.withColumn("MONTH", F.trunc("MA_DATA", "month")), "EDITORIA", "MONTH")
    w = Window.partitionBy("EDITORIA").orderBy("MONTH").rowsBetween(Window.unboundedPreceding, 0)
    return counts.select("EDITORIA", "MONTH", "TOTAL", F.sum("TOTAL").over(w).cast("bigint").alias("CUMULATIVE"))


def underuse(df: DataFrame, fields=UNDERUSE_FIELDS) -> DataFrame:
    """Share of rows per year whose field is null, blank or the placeholder."""
    agg = df.groupBy(year_of(F.col("MA_DATA")).alias("ANO")).agg(
        F.count(F.lit(1)).alias("TOTAL"),
        *[F.count_if(is_unfilled(F.col(f))).alias(f) for f in fields])
    long = agg.unpivot(["ANO", "TOTAL"], list(fields), "FIELD", "UNFILLED")
    return long.select("ANO", "FIELD", "TOTAL", F.col("UNFILLED").cast("bigint"),
                       (F.col("UNFILLED") / F.col("TOTAL")).cast("double").alias("SHARE"))


def system_underuse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per year and field, how often the field was left empty."""
    return underuse(stories(spark, tables_dir))


def _median_of_sorted(arr: str) -> F.Column:
    # Mean of the 14th and 15th smallest of 28 values (1-based positions).
    return (F.try_element_at(F.col(arr), F.lit(14)) + F.try_element_at(F.col(arr), F.lit(15))) / F.lit(2.0)


def anomalies(series: DataFrame, days: int = 28, threshold: float = 3.5) -> DataFrame:
    """Days far from the median of the previous ``days`` days (robust z-score)."""
    w = Window.orderBy("DAY")
    prev = F.collect_list("TOTAL").over(w.rowsBetween(-days, -1))
    step = (series.withColumn("__prev", F.array_sort(prev))
            .where(F.size("__prev") == days)
            .withColumn("MEDIAN_28D", _median_of_sorted("__prev")))
    step = step.withColumn("__dev", F.array_sort(F.transform(
        "__prev", lambda x: F.abs(x - F.col("MEDIAN_28D")))))
    step = step.withColumn("__mad", _median_of_sorted("__dev"))
    z = (F.col("TOTAL") - F.col("MEDIAN_28D")) / (F.lit(1.4826) * F.col("__mad"))
    step = step.withColumn("Z", F.when(F.col("__mad") != 0, z).cast("double"))
    flagged = (F.abs(F.col("Z")) > threshold) | ((F.col("__mad") == 0) & (F.col("TOTAL") != F.col("MEDIAN_28D")))
    return step.where(flagged).select("DAY", "TOTAL", F.col("MEDIAN_28D").cast("double"), "Z")


def volume_anomaly_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days whose story volume departs sharply from the previous four weeks."""
    return anomalies(daily_totals(dated_stories(spark, tables_dir)))


# ---- Expected-result SQL (DuckDB dialect) ----

DASHBOARD_SUMMARY_SQL = with_stories(
    "SELECT concat_ws(',', " + ", ".join(f"CASE WHEN grouping({c}) = 0 THEN '{c}' END" for c in DASHBOARD_DIMENSIONS) + ") AS GROUPED, "
    + ", ".join(DASHBOARD_DIMENSIONS) + ", COUNT(*) AS TOTAL, COUNT(DISTINCT REPORTER) AS REPORTERS, "
    "COUNT(DISTINCT CINEGRAFISTA) AS CAMERA_OPERATORS FROM (SELECT *, CAST(year(MA_DATA) AS INTEGER) AS ANO FROM stories) "
    f"GROUP BY CUBE ({', '.join(DASHBOARD_DIMENSIONS)}) HAVING COUNT(*) > 0")

CITY_COVERAGE_SQL = with_stories(
    "SELECT MUNICIPIO, COUNT(*) AS TOTAL, COUNT(*) / (SELECT COUNT(*) FROM stories) AS SHARE "
    "FROM stories GROUP BY MUNICIPIO")

TYPE_DISTRIBUTION_SQL = with_stories(
    "SELECT TIPO_MATERIA, COUNT(*) AS TOTAL, COUNT(*) / (SELECT COUNT(*) FROM stories) AS SHARE "
    "FROM stories GROUP BY TIPO_MATERIA")

TOP_LOCATIONS_BY_CITY_SQL = with_stories(
    "SELECT MUNICIPIO, MA_LOCAL, TOTAL, CAST(RANK AS INTEGER) AS RANK FROM ("
    "SELECT MUNICIPIO, MA_LOCAL, COUNT(*) AS TOTAL, row_number() OVER (PARTITION BY MUNICIPIO "
    "ORDER BY COUNT(*) DESC, MA_LOCAL ASC) AS RANK FROM stories "
    f"WHERE MA_LOCAL IS NOT NULL AND trim(MA_LOCAL) <> '' AND MA_LOCAL <> '{model.UNSPECIFIED}' "
    "GROUP BY MUNICIPIO, MA_LOCAL) WHERE RANK <= 10")

VOLUME_BY_PERIOD_SQL = with_stories(
    "SELECT CAST(date_trunc('month', MA_DATA) AS DATE) AS PERIOD, TIPO_MATERIA, COUNT(*) AS TOTAL "
    "FROM stories WHERE MA_DATA IS NOT NULL GROUP BY 1, 2")

DESK_TYPE_MATRIX_SQL = with_stories(
    "SELECT EDITORIA, TIPO_MATERIA, COUNT(*) AS TOTAL, "
    "COUNT(*) / SUM(COUNT(*)) OVER (PARTITION BY EDITORIA) AS SHARE_OF_DESK "
    "FROM stories GROUP BY EDITORIA, TIPO_MATERIA")

WEEKDAY_HOUR_PROFILE_SQL = with_stories(
    "SELECT CAST(g.WEEKDAY AS INTEGER) AS WEEKDAY, CAST(g.HOUR AS INTEGER) AS HOUR, "
    "COALESCE(c.TOTAL, 0) AS TOTAL FROM "
    "(SELECT w AS WEEKDAY, h AS HOUR FROM range(1, 8) t(w), range(0, 24) u(h)) g "
    "LEFT JOIN (SELECT isodow(MA_DATA) AS WEEKDAY, hour(MA_DATA) AS HOUR, COUNT(*) AS TOTAL "
    "FROM stories WHERE MA_DATA IS NOT NULL GROUP BY 1, 2) c "
    "ON g.WEEKDAY = c.WEEKDAY AND g.HOUR = c.HOUR")

_DATED_SQL = (
    "SELECT DISTINCT * FROM materia WHERE MA_DATA IS NOT NULL AND MA_DATA >= TIMESTAMP '2000-01-01' "
    "AND MA_DATA <= \"TIMESTAMP\" + INTERVAL 366 DAY")

_DAILY_SQL = (
    f"WITH dated AS ({_DATED_SQL}), "
    "daily AS (SELECT CAST(MA_DATA AS DATE) AS DAY, COUNT(*) AS TOTAL FROM dated GROUP BY 1), "
    "days AS (SELECT CAST(d AS DATE) AS DAY FROM (SELECT unnest(generate_series("
    "(SELECT MIN(DAY) FROM daily), (SELECT MAX(DAY) FROM daily), INTERVAL 1 DAY)) AS d)), "
    "series AS (SELECT days.DAY, COALESCE(daily.TOTAL, 0) AS TOTAL FROM days "
    "LEFT JOIN daily ON days.DAY = daily.DAY) ")

DAILY_VOLUME_MOVING_AVERAGE_SQL = (
    _DAILY_SQL + "SELECT DAY, TOTAL, AVG(TOTAL) OVER (ORDER BY DAY ROWS BETWEEN 6 PRECEDING "
    "AND CURRENT ROW) AS AVG_7D FROM series")

CUMULATIVE_STORIES_BY_DESK_SQL = with_stories(
    "SELECT EDITORIA, CAST(date_trunc('month', MA_DATA) AS DATE) AS MONTH, COUNT(*) AS TOTAL, "
    "SUM(COUNT(*)) OVER (PARTITION BY EDITORIA ORDER BY CAST(date_trunc('month', MA_DATA) AS DATE) "
    "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS CUMULATIVE "
    "FROM stories WHERE MA_DATA IS NOT NULL GROUP BY 1, 2")


def _unfilled_sql(col: str) -> str:
    return (f"({col} IS NULL OR regexp_replace({col}, '[ \\t\\r\\n]', '', 'g') = '' "
            f"OR {col} = '{model.UNSPECIFIED}')")


SYSTEM_UNDERUSE_SQL = with_stories(" UNION ALL ".join(
    f"SELECT CAST(year(MA_DATA) AS INTEGER) AS ANO, '{f}' AS FIELD, COUNT(*) AS TOTAL, "
    f"COUNT(*) FILTER (WHERE {_unfilled_sql(f)}) AS UNFILLED, "
    f"COUNT(*) FILTER (WHERE {_unfilled_sql(f)}) / COUNT(*) AS SHARE FROM stories GROUP BY 1"
    for f in UNDERUSE_FIELDS))

SEASONALITY_INDEX_SQL = with_stories(
    ", dated AS (SELECT * FROM stories WHERE MA_DATA IS NOT NULL AND MA_DATA >= TIMESTAMP '2000-01-01' "
    "AND MA_DATA <= \"TIMESTAMP\" + INTERVAL 366 DAY), "
    "monthly AS (SELECT date_trunc('month', MA_DATA) AS M, COUNT(*) AS TOTAL FROM dated GROUP BY 1), "
    "months AS (SELECT unnest(generate_series((SELECT MIN(M) FROM monthly), (SELECT MAX(M) FROM monthly), "
    "INTERVAL 1 MONTH)) AS M), "
    "filled AS (SELECT months.M, COALESCE(monthly.TOTAL, 0) AS TOTAL FROM months "
    "LEFT JOIN monthly ON months.M = monthly.M) "
    "SELECT CAST(month(M) AS INTEGER) AS MONTH, AVG(TOTAL) AS MEAN_TOTAL, "
    "AVG(TOTAL) / (SELECT AVG(TOTAL) FROM filled) AS SEASONAL_INDEX FROM filled GROUP BY 1",
    extra=("TIMESTAMP",)).replace(") , dated AS", "), dated AS")

VOLUME_ANOMALY_DAYS_SQL = (
    _DAILY_SQL + ", w AS (SELECT DAY, TOTAL, list_sort(list(TOTAL) OVER (ORDER BY DAY "
    "ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING)) AS prev FROM series), "
    "m AS (SELECT DAY, TOTAL, prev, (prev[14] + prev[15]) / 2.0 AS MEDIAN_28D FROM w WHERE len(prev) = 28), "
    "d AS (SELECT *, list_sort(list_transform(prev, lambda x: abs(x - MEDIAN_28D))) AS dev FROM m), "
    "z AS (SELECT DAY, TOTAL, MEDIAN_28D, (dev[14] + dev[15]) / 2.0 AS mad FROM d) "
    "SELECT DAY, TOTAL, MEDIAN_28D, CASE WHEN mad <> 0 THEN (TOTAL - MEDIAN_28D) / (1.4826 * mad) END AS Z "
    "FROM z WHERE (mad <> 0 AND abs((TOTAL - MEDIAN_28D) / (1.4826 * mad)) > 3.5) "
    "OR (mad = 0 AND TOTAL <> MEDIAN_28D)")
