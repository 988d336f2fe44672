import unicodedata

import pytest
from pyspark.sql import functions as F

from newslake import model
from newslake.functions.text import clean_location, mask_pattern

MASK = model.UNSPECIFIED
# Location strings chosen to trigger each rule once, plus values that must
# stay unchanged (made up for the test, in the style of staff-typed places).
CASES = [
    ("POLÍCIA", "DELEGACIA"), ("POLICIA", "DELEGACIA"),
    ("ESTÁDIO BARBALHÃO", "ESTÁDIO COLOSSO DO TAPAJÓS"),
    ("COLOSSO DO TAPAJÓS", "ESTÁDIO COLOSSO DO TAPAJÓS"), ("CÂMARA", "CÂMARA DE VEREADORES"),
    ("SÉCULO XXI", MASK), ("PIZZARIA", MASK), ("ORLA,,", MASK), (";;", MASK), ("--", MASK),
    ("VER NA PAUTA", MASK), ("NA PAURTA", MASK), ("NA ´PAUTA", MASK), ("N APAUTA", MASK),
    ("NA OPAUTA", MASK), ("VER PAUTA", MASK), ("LOCAL INDEFINIDO", MASK), ("A DEFINIR", MASK),
    ("PORTO DE SANTARÉM", MASK), ("SANTAREM", MASK), ("STM", MASK), ("ESTÚDIO DA TV", MASK),
    ("VÁRIOS BAIRROS", MASK), ("PERUAS", MASK), ("AAA", MASK), ("GGG", MASK), ("LLLL", MASK),
    ("RRR", MASK), ("SSS", MASK), ("CENTRO / ORLA", MASK), ("AV. CENTRAL", MASK), ("*", MASK),
    ("BR-163", MASK), ("SÉ;ÁREA", MASK), ("S", MASK), ("SS", MASK), ("R", MASK), ("RR", MASK),
    ("OLHO D'ÁGUA", MASK), ("BLOCO Q", MASK), ("AA", MASK), ("RUA NOVA", MASK), ("VÍDEO", MASK),
    ("VARIOS", MASK), ("N PAUTA", MASK),
    (None, None), ("", ""), ("CENTRO", "CENTRO"), ("SÃO JOSÉ", "SÃO JOSÉ"),
    ("RIO TAPAJÓS", "RIO TAPAJÓS"), ("RÁDIO RURAL", "RÁDIO RURAL"), ("CENTRO - ORLA", "CENTRO - ORLA"),
    ("-", "-"), ("na pauta", "na pauta"), ("VIDEO", "VIDEO"), ("POLICIA CIVIL", "POLICIA CIVIL"),
    ("CÂMARA ", "CÂMARA "), ("ARRUAMENTO", "ARRUAMENTO"), ("LLL", "LLL"),
    ("PRAÇA, CENTRO", "PRAÇA, CENTRO"), (MASK, MASK),
    # A combining accent is not a word character: in decomposed form "S" plus
    # an acute stands alone as the word S, and "E" plus an acute before a
    # hyphen is no longer an infix; the precomposed forms behave the other way.
    (unicodedata.normalize("NFD", "Ś"), MASK), ("Ś", "Ś"),
    (unicodedata.normalize("NFD", "É-X"), unicodedata.normalize("NFD", "É-X")),
    ("É-X", MASK),
    (unicodedata.normalize("NFD", "SÃO JOSÉ"), unicodedata.normalize("NFD", "SÃO JOSÉ")),
]


@pytest.fixture(scope="module")
def cases_df(spark):
    return spark.createDataFrame(CASES, "raw STRING, expected STRING")


def test_golden_cases(spark, cases_df):
    out = cases_df.select("raw", "expected", clean_location(F.col("raw")).alias("got")).collect()
    bad = [(r.raw, r.expected, r.got) for r in out if r.got != r.expected]
    assert not bad


def test_single_regex_agrees(spark, cases_df):
    pat = mask_pattern()
    out = cases_df.select(clean_location(F.col("raw")).alias("a"),
                          F.when(F.col("raw").isin(*model.LOCATION_SYNONYMS), F.col("expected"))
                          .when(F.col("raw").rlike(pat), F.lit(MASK)).otherwise(F.col("raw")).alias("b")).collect()
    assert all(r.a == r.b for r in out)


def test_idempotent(spark, cases_df):
    once = cases_df.select(clean_location(F.col("raw")).alias("x"))
    twice = once.select(F.col("x"), clean_location(F.col("x")).alias("y")).collect()
    assert all(r.x == r.y for r in twice)


def test_sql_text_form_agrees(spark, cases_df):
    out = cases_df.select(clean_location("raw").alias("a"), clean_location(F.col("raw")).alias("b"),
                          "expected").collect()
    assert all(r.a == r.b == r.expected for r in out)
