"""Reports and histories of a few made-up stories, with results worked out by hand."""

from datetime import datetime

import pytest

from newslake import model
from newslake.plans import history
from newslake.plans.stories import curate


def at(text):
    return datetime.fromisoformat(text)


@pytest.fixture(scope="module")
def curated(spark):
    def story(number, reporter, camera, desk, date):
        return (number, reporter, None, camera, 1, desk, 1, date and at(date), "CENTRO", "S", "I", at("2024-02-01"))
    rows = {
        "materia": [
            story(1, 1, 3, 1, "2023-01-01 00:00:00"),
            story(2, 2, 3, 1, "2023-06-01 12:00:00"),
            story(3, 3, 1, 6, "2023-12-31 23:59:59.999999"),
            story(4, None, 3, 99, "2023-03-03 08:00:00"),
            story(5, 4, 3, 1, "2023-04-04 08:00:00"),
            story(6, 1, 3, 1, "2024-01-01 00:00:00"),
            story(7, 1, 3, 1, None),
        ],
        # Two people are called ANA, one has no name; desk 6 is there twice, desk 99 is not.
        "usuario": [(1, "ANA", "a", True), (2, "ANA", "b", True), (3, "BIA", "c", True), (4, None, "d", True)],
        "municipio": [(1, "CIDADE", "PA")],
        "editoria": [(1, "GERAL"), (6, "ESPORTE"), (6, "ESPORTES")],
        "tipomateria": [(1, "VT")],
    }
    return curate({name: spark.createDataFrame(r, model.SCHEMAS[name]) for name, r in rows.items()})


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_versions_around_a_delete(spark):
    exported, changed, deleted, again = map(at, ("2025-01-01", "2025-01-02", "2025-01-03", "2025-01-05"))
    empty = [None] * 8
    export = spark.createDataFrame([(1, 10, *empty, "I", exported)], model.SCHEMAS["materia"])
    changes = [(3, "D", deleted, 1, None, *empty, deleted), (2, "U", changed, 1, 20, *empty, changed),
               (5, "I", again, 1, 30, *empty, again), (2, "U", changed, 1, 20, *empty, changed)]
    found = history.versions(export, spark.createDataFrame(changes, model.SCHEMAS["materia_cdc"]))
    assert rows(found.orderBy("VERSION").select(
        "VERSION", "CODREPORTER", "VALID_FROM", "VALID_TO", "IS_CURRENT", "CHANGE_SEQ")) == [
        (1, 10, exported, changed, False, None), (2, 20, changed, deleted, False, 2), (3, 30, again, None, True, 5)]
