import datetime as dt
import re

import pyarrow.parquet as pq
import pytest

from table_checks import assert_same_rows, rows_of_spark, sf_dir
from newslake.plans import landing

CODES = ("CODMATERIA", "CODREPORTER", "CODPRODUTOR", "CODCINEGRAFISTA", "CODMUNICIPIO",
         "CODEDITORIA", "CODTIPOMATERIA")
HEADER = ("Op", "TIMESTAMP", "CODMATERIA", "CODREPORTER", "CODPRODUTOR", "CODCINEGRAFISTA",
          "CODMUNICIPIO", "CODEDITORIA", "CODTIPOMATERIA", "MA_DATA", "MA_LOCAL", "MA_RETRANCA")
TS = re.compile(r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?$")


def split_csv(line):
    """Brute-force tokenizer: a list of fields (None for empty unquoted) or None if malformed."""
    fields, i, n = [], 0, len(line)
    while True:
        if i < n and line[i] == '"':
            j, buf = i + 1, []
            while True:
                if j >= n:
                    return None
                if line[j] == '"':
                    if j + 1 < n and line[j + 1] == '"':
                        buf.append('"')
                        j += 2
                        continue
                    j += 1
                    break
                buf.append(line[j])
                j += 1
            fields.append("".join(buf))
            i = j
            if i == n:
                return fields
            if line[i] != ",":
                return None
            i += 1
        else:
            j = i
            while j < n and line[j] not in ',"':
                j += 1
            if j < n and line[j] == '"':
                return None
            fields.append(line[i:j] if j > i else None)
            if j == n:
                return fields
            i = j + 1


def to_int(v):
    if v is None or not re.fullmatch(r"[+-]?[0-9]+", v):
        return "bad"
    x = int(v)
    return x if -2 ** 63 <= x < 2 ** 63 else "bad"


def to_ts(v):
    if v is None or not TS.match(v):
        return "bad"
    try:
        date, time = v.split(" ")
        frac = time.split(".")[1] if "." in time else ""
        base = dt.datetime.strptime(f"{date} {time.split('.')[0]}", "%Y-%m-%d %H:%M:%S")
        return base.replace(microsecond=int(frac.ljust(6, "0")) if frac else 0)
    except ValueError:
        return "bad"


def expected_lines(folder):
    rows = pq.read_table(f"{folder}/materia_landing.parquet").to_pylist()
    parsed, bad = [], []
    for r in rows:
        if r["line_no"] <= 1:
            continue
        line = r["line"]
        if line == "":
            bad.append((r["file_name"], r["line_no"], line, "empty"))
            continue
        f = split_csv(line)
        if f is None or len(f) != 12:
            bad.append((r["file_name"], r["line_no"], line, "field_count"))
            continue
        rec = dict(zip(HEADER, f))
        ints = {c: (None if (rec[c] is None and c != "CODMATERIA") else to_int(rec[c])) for c in CODES}
        if any(v == "bad" for v in ints.values()):
            bad.append((r["file_name"], r["line_no"], line, "bad_integer"))
            continue
        times = {c: (None if rec[c] is None else to_ts(rec[c])) for c in ("TIMESTAMP", "MA_DATA")}
        if any(v == "bad" for v in times.values()):
            bad.append((r["file_name"], r["line_no"], line, "bad_timestamp"))
            continue
        parsed.append((r["file_name"], r["line_no"], *[ints[c] for c in CODES], times["MA_DATA"],
                       rec["MA_LOCAL"], rec["MA_RETRANCA"], rec["Op"], times["TIMESTAMP"]))
    return parsed, bad


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_parse_and_quarantine_match_brute_force(spark, folder):
    d = sf_dir(folder)
    parsed, bad = expected_lines(d)
    assert bad, "the landing table holds invalid lines"
    assert_same_rows(rows_of_spark(landing.parse_landing_csv(spark, d)), parsed)
    assert_same_rows(rows_of_spark(landing.quarantine_landing_lines(spark, d)), bad)


def test_quarantine_reasons_on_made_up_lines(spark):
    # Made-up landed lines for the test, one per failure kind plus valid ones.
    ok = 'I,2025-07-01 18:04:40.286441,7,-1,,3,4,5,6,2025-07-01 06:23:12,"PRAÇA, CENTRO","SLUG ""X"""'
    lines = [
        ("f.csv", 1, ",".join(HEADER)),
        ("f.csv", 2, ok),
        ("f.csv", 3, ""),
        ("f.csv", 4, ok + ",extra"),
        ("f.csv", 5, 'I,2025-07-01 18:04:40,8,1,2,3,4,5,6,,"unclosed'),
        ("f.csv", 6, "I,2025-07-01 18:04:40,8A,1,2,3,4,5,6,,X,Y"),
        ("f.csv", 7, "I,2025-07-01 18:04:40,,1,2,3,4,5,6,,X,Y"),
        ("f.csv", 8, "I,2025-07-01 18:04:40,9,1,2,3,4,5,6,01/07/2025 10:00,X,Y"),
        ("f.csv", 9, "I;2025-07-01 18:04:40;9;1;2;3;4;5;6;;X;Y"),
        ("f.csv", 10, "I,,10,,,,,,,,,"),
    ]
    df = spark.createDataFrame([(*l, dt.datetime(2025, 7, 1)) for l in lines],
                               "file_name STRING, line_no BIGINT, line STRING, landed_at TIMESTAMP_NTZ")
    reasons = {r.line_no: r.reason for r in landing.quarantine_lines(df).collect()}
    assert reasons == {3: "empty", 4: "field_count", 5: "field_count", 6: "bad_integer",
                       7: "bad_integer", 8: "bad_timestamp", 9: "field_count"}
    parsed = {r.line_no: r for r in landing.parse_lines(df).collect()}
    assert set(parsed) == {2, 10}
    assert parsed[2].MA_LOCAL == "PRAÇA, CENTRO" and parsed[2].MA_RETRANCA == 'SLUG "X"'
    assert parsed[2].CODREPORTER == -1 and parsed[2].CODPRODUTOR is None
    assert parsed[10].MA_LOCAL is None and parsed[10].TIMESTAMP is None


def test_manifest_matches_brute_force(spark):
    d = sf_dir("odd")
    rows = pq.read_table(f"{d}/materia_landing.parquet").to_pylist()
    _, bad = expected_lines(d)
    bad_keys = {(b[0], b[1]) for b in bad}
    files = {}
    for r in rows:
        f = files.setdefault(r["file_name"], {"landed_at": r["landed_at"], "lines": {}})
        f["lines"][r["line_no"]] = r["line"]
    expected = []
    ordered = sorted(files.items(), key=lambda kv: (kv[1]["landed_at"], kv[0]))
    for name, f in files.items():
        content = sorted(f["lines"].items())
        dup = None
        for other, g in ordered:
            if other != name and sorted(g["lines"].items()) == content and (g["landed_at"], other) <= (f["landed_at"], name):
                dup = other
                break
        data = [n for n in f["lines"] if n > 1]
        invalid = sum(1 for n in data if (name, n) in bad_keys)
        expected.append((name, f["landed_at"], len(f["lines"]), len(data), len(data) - invalid, invalid, dup))
    got = rows_of_spark(landing.landing_file_manifest(spark, d))
    assert_same_rows(got, expected)
    assert any(r[-1] is not None for r in got)


def test_freshness_matches_brute_force(spark):
    d = sf_dir("odd")
    rows = pq.read_table(f"{d}/materia_landing.parquet").to_pylist()
    parsed, _ = expected_lines(d)
    landed = {}
    for r in rows:
        landed.setdefault(r["file_name"], r["landed_at"])
    newest, count = {}, {}
    for p in parsed:
        f, ts = p[0], p[-1]
        count[f] = count.get(f, 0) + 1
        if ts is not None and (newest.get(f) is None or ts > newest[f]):
            newest[f] = ts
    expected = []
    for f, at in landed.items():
        n = newest.get(f)
        lag = None if n is None else (at - n).total_seconds()
        expected.append((f, at, count.get(f, 0), n, lag))
    assert_same_rows(rows_of_spark(landing.landing_freshness(spark, d)), expected)
