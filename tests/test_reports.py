import pytest

from table_checks import assert_same_rows, duck_views, rows_of_duck, rows_of_spark, sf_dir
from newslake.plans import activity, coverage, quality, stories

CASES = [
    (stories.clean_locations, stories.CLEAN_LOCATIONS_SQL),
    (stories.location_rule_hits, stories.LOCATION_RULE_HITS_SQL),
    (quality.count_stories, quality.COUNT_STORIES_SQL),
    (quality.number_stories, quality.NUMBER_STORIES_SQL),
    (quality.deduplicate_stories, quality.DEDUPLICATE_STORIES_SQL),
    (quality.fill_missing_labels, quality.FILL_MISSING_LABELS_SQL),
    (quality.check_key_integrity, quality.CHECK_KEY_INTEGRITY_SQL),
    (quality.check_story_validity, quality.CHECK_STORY_VALIDITY_SQL),
    (quality.reconcile_stages, quality.RECONCILE_STAGES_SQL),
    (coverage.city_coverage, coverage.CITY_COVERAGE_SQL),
    (coverage.type_distribution, coverage.TYPE_DISTRIBUTION_SQL),
    (coverage.top_locations_by_city, coverage.TOP_LOCATIONS_BY_CITY_SQL),
    (coverage.volume_by_period, coverage.VOLUME_BY_PERIOD_SQL),
    (coverage.seasonality_index, coverage.SEASONALITY_INDEX_SQL),
    (coverage.desk_type_matrix, coverage.DESK_TYPE_MATRIX_SQL),
    (coverage.weekday_hour_profile, coverage.WEEKDAY_HOUR_PROFILE_SQL),
    (coverage.daily_volume_moving_average, coverage.DAILY_VOLUME_MOVING_AVERAGE_SQL),
    (coverage.cumulative_stories_by_desk, coverage.CUMULATIVE_STORIES_BY_DESK_SQL),
    (coverage.system_underuse, coverage.SYSTEM_UNDERUSE_SQL),
    (coverage.volume_anomaly_days, coverage.VOLUME_ANOMALY_DAYS_SQL),
    (activity.active_reporters, activity.ACTIVE_REPORTERS_SQL),
    (activity.active_camera_operators, activity.ACTIVE_CAMERA_OPERATORS_SQL),
    (activity.active_producers, activity.ACTIVE_PRODUCERS_SQL),
    (activity.reporter_rank_by_year, activity.REPORTER_RANK_BY_YEAR_SQL),
    (activity.top_crews_by_year, activity.TOP_CREWS_BY_YEAR_SQL),
    (activity.reporter_year_over_year, activity.REPORTER_YEAR_OVER_YEAR_SQL),
    (activity.new_reporters_by_year, activity.NEW_REPORTERS_BY_YEAR_SQL),
    (activity.reporter_active_streaks, activity.REPORTER_ACTIVE_STREAKS_SQL),
    (activity.reporter_story_gaps, activity.REPORTER_STORY_GAPS_SQL),
    (activity.crew_loyalty, activity.CREW_LOYALTY_SQL),
    (activity.reporter_city_reach, activity.REPORTER_CITY_REACH_SQL),
    (activity.staff_workload_all_roles, activity.STAFF_WORKLOAD_ALL_ROLES_SQL),
]


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_report_matches_sql(spark, duck, fn, sql, folder):
    d = sf_dir(folder)
    duck_views(duck, d)
    got = fn(spark, d)
    assert_same_rows(rows_of_spark(got), rows_of_duck(duck, sql))


def test_ordinal_is_gapless_and_ordered(spark):
    d = sf_dir("odd")
    rows = quality.number_stories(spark, d).select("CODMATERIA", "index").collect()
    by_index = sorted(rows, key=lambda r: r["index"])
    assert [r["index"] for r in by_index] == list(range(len(rows)))
    keys = [r["CODMATERIA"] for r in by_index]
    assert keys == sorted(keys)


@pytest.mark.parametrize("buckets", [1, 37])
def test_ordinal_with_many_buckets(spark, buckets):
    from newslake.operators.ordinal import with_ordinal
    from newslake.sources.tables import read_table
    df = read_table(spark, sf_dir("sf0.01"), "materia")
    rows = with_ordinal(df, "CODMATERIA", "index", buckets=buckets).select("CODMATERIA", "index").collect()
    by_index = sorted(rows, key=lambda r: r["index"])
    assert [r["index"] for r in by_index] == list(range(df.count()))
    keys = [r["CODMATERIA"] for r in by_index]
    assert keys == sorted(keys)


def test_volume_grains(spark):
    d = sf_dir("sf0.01")
    total = coverage.volume_by_period(spark, d, "year").groupBy().sum("TOTAL").collect()[0][0]
    weekly = coverage.volume_by_period(spark, d, "week")
    assert weekly.groupBy().sum("TOTAL").collect()[0][0] == total
    assert {r[0] for r in weekly.selectExpr("dayofweek(PERIOD)").distinct().collect()} == {2}


def test_rank_within_groups_splits_a_hot_group(spark):
    from pyspark.sql import functions as F
    from newslake.operators.ordinal import rank_within_groups
    # Made-up values: group 0 holds most rows, with ties; groups 1-3 are small.
    rows = [(0, float(i % 97)) for i in range(3000)] + [(g, float(i)) for g in (1, 2, 3) for i in range(7)]
    df = spark.createDataFrame(rows, "g INT, v DOUBLE")
    out = rank_within_groups(df, "g", "v", "r", partitions=13).collect()
    by_group = {}
    for r in out:
        by_group.setdefault(r.g, []).append((r.r, r.v))
    for g, items in by_group.items():
        items.sort()
        assert [r for r, _ in items] == list(range(1, len(items) + 1))
        values = [v for _, v in items]
        assert values == sorted(values)
    parts = df.repartitionByRange(13, "g", "v").select(F.spark_partition_id().alias("p"), "g")
    assert parts.where("g = 0").select("p").distinct().count() > 1
