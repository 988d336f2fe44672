import datetime as dt
import unicodedata

import pytest
from table_checks import assert_same_rows, duck_views, rows_of_duck, rows_of_spark, sf_dir

from newslake import model
from newslake.plans import  validated
from newslake.plans.stories import clean_location_sql
from newslake.sources.tables import read_star


def normal(text):
    return " ".join(unicodedata.normalize("NFC", text or "").split()).upper() or None


def test_valid_and_rejected_stories_add_up(spark, duck, tmp_path):
    """Against plain Python over the odd tables; only the cleaning of locations is SQL."""
    folder = sf_dir("odd")
    found = validated.load_validated(read_star(spark, folder), f"{tmp_path}/curated", f"{tmp_path}/quarantine")
    duck_views(duck, folder)
    labels = {}
    for lk in model.LOOKUPS:
        labels[lk.table] = own = {}
        for key, label in duck.execute(f"SELECT {lk.key}, {lk.label} FROM {lk.table}").fetchall():
            own[key] = min(filter(None, (own.get(key), normal(label))), default=None)
    columns = [*model.STORY_COLUMNS, "TIMESTAMP"]
    kept, rejected = [], set()
    for row in duck.execute(f"SELECT DISTINCT {', '.join(columns)} FROM materia").fetchall():
        r = dict(zip(columns, row))
        known = all(r[lk.code] is None or r[lk.code] in labels[lk.table] for lk in model.LOOKUPS)
        date = r["MA_DATA"]
        if not (known and date and dt.datetime(2000, 1, 1) <= date <= r["TIMESTAMP"] + dt.timedelta(days=366)):
            rejected.add(r["CODMATERIA"])
            continue
        names = {lk.name: labels[lk.table].get(r[lk.code]) for lk in model.LOOKUPS}
        place = duck.execute(f"SELECT {clean_location_sql('x')} FROM (SELECT CAST(? AS VARCHAR) AS x)", [normal(r["MA_LOCAL"])]).fetchone()[0]
        shown = r | names | {"MA_LOCAL": place, "MA_RETRANCA": normal(r["MA_RETRANCA"])}
        kept.append(tuple(model.UNSPECIFIED if shown[c] is None else shown[c] for c in model.CURATED_COLUMNS))
    assert found == validated.Loaded(len(kept) + len(rejected), len(kept), len(rejected)) and rejected
    assert_same_rows(rows_of_spark(spark.read.parquet(f"{tmp_path}/curated")), kept)
    quarantined = spark.read.parquet(f"{tmp_path}/quarantine").collect()
    assert {r.CODMATERIA for r in quarantined} == rejected and all(r.REASONS for r in quarantined)


def test_nothing_to_load(spark, tmp_path):
    star = {name: spark.createDataFrame([], model.SCHEMAS[name]) for name in model.SOURCE_TABLES}
    assert validated.load_validated(star, f"{tmp_path}/a", f"{tmp_path}/b") == validated.Loaded(0, 0, 0)
