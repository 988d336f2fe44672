import glob
import os
import tempfile

import pytest

from table_checks import assert_same_rows, rows_of_spark, sf_dir
from newslake import model
from newslake.plans.stories import stories
from newslake.sources.tables import read_table


def _scratch():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def _data_files(folder):
    return [p for p in glob.glob(os.path.join(folder, "**", "*.parquet"), recursive=True)]


def test_command_line_jobs(spark):
    from newslake import cli
    d = sf_dir("sf0.001")
    root = _scratch()
    assert cli.main(["export", "--tables", d, "--landing", root + "/landing",
                     "--loaded-at", "2025-01-01 00:00:00"]) == 0
    assert cli.main(["promote", "--landing", root + "/landing", "--processed", root + "/promoted"]) == 0
    assert cli.main(["curate", "--landing", root + "/landing", "--processed", root + "/processed",
                     "--curated", root + "/curated", "--files", "2"]) == 0
    assert len(_data_files(root + "/curated")) == 2
    assert_same_rows(rows_of_spark(spark.read.parquet(root + "/curated")), rows_of_spark(stories(spark, d)))
