"""The newsroom's data model: tables, schemas, lookups and cleaning rules.

Operators know no column names; everything newsroom-specific lives here.
"""

from __future__ import annotations

from dataclasses import dataclass

# Source tables, in the order the pipeline handles them.
STORY_TABLE = "materia"
STAFF_TABLE = "usuario"
CITY_TABLE = "municipio"
DESK_TABLE = "editoria"
TYPE_TABLE = "tipomateria"
CHANGE_TABLE = "materia_cdc"
LANDING_TABLE = "materia_landing"
SOURCE_TABLES = (STORY_TABLE, STAFF_TABLE, CITY_TABLE, DESK_TABLE, TYPE_TABLE)

STORY_COLUMNS = (
    "CODMATERIA", "CODREPORTER", "CODPRODUTOR", "CODCINEGRAFISTA",
    "CODMUNICIPIO", "CODEDITORIA", "CODTIPOMATERIA",
    "MA_DATA", "MA_LOCAL", "MA_RETRANCA",
)
CODE_COLUMNS = STORY_COLUMNS[1:7]
LOAD_COLUMNS = ("Op", "TIMESTAMP")

SCHEMAS = {
    STORY_TABLE: (
        "CODMATERIA BIGINT, CODREPORTER BIGINT, CODPRODUTOR BIGINT, "
        "CODCINEGRAFISTA BIGINT, CODMUNICIPIO BIGINT, CODEDITORIA BIGINT, "
        "CODTIPOMATERIA BIGINT, MA_DATA TIMESTAMP_NTZ, MA_LOCAL STRING, "
        "MA_RETRANCA STRING, Op STRING, TIMESTAMP TIMESTAMP_NTZ"),
    STAFF_TABLE: "CODUSUARIO BIGINT, US_NOME STRING, US_LOGIN STRING, US_ATIVO BOOLEAN",
    CITY_TABLE: "CODMUNICIPIO BIGINT, MU_NOME STRING, MU_UF STRING",
    DESK_TABLE: "CODEDITORIA BIGINT, ED_DESCRICAO STRING",
    TYPE_TABLE: "CODTIPOMATERIA BIGINT, TM_DESCRICAO STRING",
    CHANGE_TABLE: (
        "CHANGE_SEQ BIGINT, Op STRING, TIMESTAMP TIMESTAMP_NTZ, CODMATERIA BIGINT, "
        "CODREPORTER BIGINT, CODPRODUTOR BIGINT, CODCINEGRAFISTA BIGINT, "
        "CODMUNICIPIO BIGINT, CODEDITORIA BIGINT, CODTIPOMATERIA BIGINT, "
        "MA_DATA TIMESTAMP_NTZ, MA_LOCAL STRING, MA_RETRANCA STRING, "
        "LANDED_AT TIMESTAMP_NTZ"),
    LANDING_TABLE: "file_name STRING, line_no BIGINT, line STRING, landed_at TIMESTAMP_NTZ",
}

# Column order of a landed story CSV file (its header line).
LANDING_HEADER = (
    "Op", "TIMESTAMP", "CODMATERIA", "CODREPORTER", "CODPRODUTOR",
    "CODCINEGRAFISTA", "CODMUNICIPIO", "CODEDITORIA", "CODTIPOMATERIA",
    "MA_DATA", "MA_LOCAL", "MA_RETRANCA",
)


@dataclass(frozen=True)
class Lookup:
    """A story code resolved to a label through a dimension table."""

    code: str        # column of the story table
    table: str       # dimension table
    key: str         # dimension key column
    label: str       # dimension label column
    name: str        # name of the label in the curated table


# The six lookups of the star: three staff roles, city, desk and story type.
LOOKUPS = (
    Lookup("CODREPORTER", STAFF_TABLE, "CODUSUARIO", "US_NOME", "REPORTER"),
    Lookup("CODPRODUTOR", STAFF_TABLE, "CODUSUARIO", "US_NOME", "PRODUTOR"),
    Lookup("CODCINEGRAFISTA", STAFF_TABLE, "CODUSUARIO", "US_NOME", "CINEGRAFISTA"),
    Lookup("CODMUNICIPIO", CITY_TABLE, "CODMUNICIPIO", "MU_NOME", "MUNICIPIO"),
    Lookup("CODEDITORIA", DESK_TABLE, "CODEDITORIA", "ED_DESCRICAO", "EDITORIA"),
    Lookup("CODTIPOMATERIA", TYPE_TABLE, "CODTIPOMATERIA", "TM_DESCRICAO", "TIPO_MATERIA"),
)

# The curated table's columns, in order.
CURATED_COLUMNS = (
    "CODMATERIA", "PRODUTOR", "REPORTER", "CINEGRAFISTA", "MUNICIPIO",
    "TIPO_MATERIA", "EDITORIA", "MA_DATA", "MA_LOCAL", "MA_RETRANCA",
)
LABEL_COLUMNS = ("PRODUTOR", "REPORTER", "CINEGRAFISTA", "MUNICIPIO",
                 "TIPO_MATERIA", "EDITORIA")
CURATED_SCHEMA = (
    "CODMATERIA BIGINT, PRODUTOR STRING, REPORTER STRING, CINEGRAFISTA STRING, "
    "MUNICIPIO STRING, TIPO_MATERIA STRING, EDITORIA STRING, "
    "MA_DATA TIMESTAMP_NTZ, MA_LOCAL STRING, MA_RETRANCA STRING")

# Placeholder for a location that says nothing (no tilde, on purpose).
UNSPECIFIED = "NAO ESPECIFICADO"

# Location cleaning rules. Synonyms replace a whole value; then the value is
# masked with UNSPECIFIED when any masking rule matches anywhere in it.
# Matching is exact: case, accents and spaces matter, nothing is trimmed.

# Whole-value synonyms: raw location -> canonical name.
LOCATION_SYNONYMS = {
    "POLÍCIA": "DELEGACIA",
    "POLICIA": "DELEGACIA",
    "ESTÁDIO BARBALHÃO": "ESTÁDIO COLOSSO DO TAPAJÓS",
    "COLOSSO DO TAPAJÓS": "ESTÁDIO COLOSSO DO TAPAJÓS",
    "CÂMARA": "CÂMARA DE VEREADORES",
}

# Characters whose run of two or more masks a location.
MASK_RUNS = ("X", "Z", ",", ";", "-")

# Substrings that mask a location wherever they occur (placeholders, too
# generic places, filler and punctuation). The accent in "NA ´PAUTA" is U+00B4.
MASK_SUBSTRINGS = (
    "NA PAUTA", "NA PAURTA", "NA ´PAUTA", "N APAUTA", "NA OPAUTA",
    "VER PAUTA", "INDEFINIDO", "A DEFINIR",
    "SANTARÉM", "SANTAREM", "STM", "TV", "VÁRIOS", "RUAS",
    "AAA", "GGG", "LLLL", "RRR", "SSS",
    "/", ".", "*",
)

# Whole words that mask a location.
MASK_WORDS = ("S", "SS", "R", "RR", "D", "Q", "AA", "RUA", "VÍDEO", "VARIOS", "N PAUTA")

# Characters that mask a location when they stand between two word characters.
MASK_INFIXES = ("-", ";")

# A story date is plausible from this day on, and up to this many days after
# the row was exported.
EARLIEST_STORY_DATE = "2000-01-01"
MAX_DAYS_AFTER_EXPORT = 366
