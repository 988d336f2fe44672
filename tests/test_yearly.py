import pytest

from table_checks import assert_same_rows, duck_views, rows_of_duck, rows_of_spark, sf_dir
from newslake.plans.stories import CURATE_STORIES_SQL, stories


def test_curated_rows_match_sql(spark, duck):
    d = sf_dir("odd")
    duck_views(duck, d)
    assert_same_rows(rows_of_spark(stories(spark, d)), rows_of_duck(duck, CURATE_STORIES_SQL))
