import os
import tempfile
from urllib.parse import unquote

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from table_checks import assert_same_rows, rows_of_spark, sf_dir
from newslake import model
from newslake.operators.dedupe import deduplicate
from newslake.plans import history, landing
from newslake.plans.stories import curate
from newslake.sources.tables import read_table
from newslake.streaming import changes as sc
from newslake.streaming import landing as sl

FOLDER = "odd"


def _scratch():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def _split_table(src_file, dest, parts, key, reverse=False):
    """Write a table as several files, so a stream sees it in pieces."""
    t = pq.read_table(src_file)
    rows = t.to_pylist()
    rows.sort(key=lambda r: r[key], reverse=reverse)
    size = (len(rows) + parts - 1) // parts
    os.makedirs(dest, exist_ok=True)
    paths = []
    for i in range(parts):
        chunk = rows[i * size:(i + 1) * size]
        path = os.path.join(dest, f"part-{i:03d}.parquet")
        pq.write_table(t.schema.empty_table().from_pylist(chunk, schema=t.schema), path)
        paths.append(path)
    return paths


def test_change_streams_equal_batch_results(spark):
    d = sf_dir(FOLDER)
    folder = _scratch()
    dedup = sc.stream_dedupe_changes(spark, d, folder + "/dedupe")
    cdc = read_table(spark, d, "materia_cdc")
    assert_same_rows(rows_of_spark(dedup), rows_of_spark(cdc.dropDuplicates()))
    late = sc.stream_late_change_alerts(spark, d, folder + "/late")
    exp_late = history.landing_delays(cdc).where(F.col("DELAY") > 3600).select(
        "CHANGE_SEQ", "CODMATERIA", "Op", "TIMESTAMP", "LANDED_AT", "DELAY")
    assert_same_rows(rows_of_spark(late), rows_of_spark(exp_late))
    hourly = sc.stream_hourly_changes(spark, d, folder + "/hourly")
    kept = history.landing_delays(cdc).where(F.col("DELAY") <= 7 * 86400)
    exp_hourly = kept.groupBy(F.date_trunc("hour", "TIMESTAMP").alias("s"), "Op").count().select(
        F.col("s").cast("timestamp_ntz"), (F.col("s") + F.expr("INTERVAL 1 HOUR")).cast("timestamp_ntz"),
        "Op", "count")
    assert_same_rows(rows_of_spark(hourly), rows_of_spark(exp_hourly))
    stories = sc.stream_story_changes(spark, d, folder + "/stories")
    assert_same_rows(rows_of_spark(stories), rows_of_spark(history.apply_story_changes(spark, d)))


def test_story_stream_survives_restart_and_disorder(spark):
    d = sf_dir(FOLDER)
    root = _scratch()
    src = root + "/feed"
    # Deliver the feed newest-first, in 6 files, over two runs of the same job.
    files = _split_table(f"{d}/materia_cdc.parquet", root + "/all", 6, "CHANGE_SEQ", reverse=True)
    os.makedirs(src)
    export = deduplicate(read_table(spark, d, "materia"), ["CODMATERIA"])
    for i, f in enumerate(files):
        os.link(f, os.path.join(src, os.path.basename(f)))
        if i in (2, 5):
            out = sc.run_story_changes(spark, export, src, root + "/stories", root + "/ck", max_files=1,
                                       buckets=8)
    assert_same_rows(rows_of_spark(out), rows_of_spark(history.apply_story_changes(spark, d)))
    dedup = sc.run_dedupe(spark, src, root + "/dedupe", root + "/ck2", max_files=2)
    assert dedup.count() == read_table(spark, d, "materia_cdc").dropDuplicates(["CHANGE_SEQ"]).count()


def _batch_landed(spark, d):
    parsed = landing.parse_lines(read_table(spark, d, "materia_landing").where(F.col("line_no") > 1))
    lines = read_table(spark, d, "materia_landing").select("file_name", "line_no", "landed_at")
    return landing.earliest_landed(parsed.join(lines, ["file_name", "line_no"]))


def test_landing_streams_equal_batch_results(spark):
    d = sf_dir(FOLDER)
    folder = _scratch()
    landed = _batch_landed(spark, d)
    star = {n: read_table(spark, d, n) for n in model.SOURCE_TABLES}
    star["materia"] = landed
    curated = sl.refresh_landed_stories(spark, d, folder + "/refresh")
    assert_same_rows(rows_of_spark(curated), rows_of_spark(curate(star)))
    counts = sl.stream_reporter_counts(spark, d, folder + "/reporters")
    assert_same_rows(rows_of_spark(counts),
                     rows_of_spark(landed.groupBy("CODREPORTER").agg(F.count(F.lit(1)))))
    desks = sl.stream_desk_daily_counts(spark, d, folder + "/desks")
    exp = landed.where(F.col("MA_DATA").isNotNull()).groupBy(
        F.to_date("MA_DATA"), "CODEDITORIA").agg(F.count(F.lit(1)))
    assert_same_rows(rows_of_spark(desks), rows_of_spark(exp))
    q = sl.LandingTables.under(spark, folder + "/refresh/tables").quarantine.read()
    assert_same_rows(rows_of_spark(q), rows_of_spark(landing.quarantine_landing_lines(spark, d)))


def test_landing_stream_restarts_without_repeats(spark):
    d = sf_dir(FOLDER)
    root = _scratch()
    src = root + "/landing"
    files = _split_table(f"{d}/materia_landing.parquet", root + "/all", 5, "landed_at")
    os.makedirs(src)
    for i, f in enumerate(files):
        os.link(f, os.path.join(src, os.path.basename(f)))
        if i in (1, 4):
            tables = sl.run_landing(spark, src, root + "/tables", root + "/ck", max_files=1)
    # Running again with nothing new changes nothing.
    tables = sl.run_landing(spark, src, root + "/tables", root + "/ck", max_files=1)
    landed = _batch_landed(spark, d)
    got = tables.stories.read().select("CODMATERIA", "CODREPORTER")
    assert_same_rows(rows_of_spark(got), rows_of_spark(landed.select("CODMATERIA", "CODREPORTER")))
    assert_same_rows(rows_of_spark(tables.reporter_counts.read()),
                     rows_of_spark(landed.groupBy("CODREPORTER").agg(F.count(F.lit(1)))))


def test_landed_csv_files_are_read_once(spark):
    d = sf_dir(FOLDER)
    root = _scratch()
    src = root + "/landing"
    os.makedirs(src)
    rows = pq.read_table(f"{d}/materia_landing.parquet").to_pylist()
    names = sorted({r["file_name"] for r in rows if r["file_name"]})[:6]
    for i, name in enumerate(names):
        lines = sorted({(r["line_no"], r["line"]) for r in rows if r["file_name"] == name and r["line"] is not None})
        with open(f"{src}/{i}.csv", "w", encoding="utf-8", newline="") as out:
            out.write("".join(line + ("\r\n" if i % 2 else "\n") for _, line in lines))
        if i in (2, 5):
            tables = sl.run_landing(spark, src, root + "/tables", root + "/ck", source_format="csv")
    valid = landing.parse_lines(read_table(spark, d, "materia_landing").where(F.col("file_name").isin(names)))
    ids = {r[0] for r in valid.select("CODMATERIA").collect()}
    got = [r[0] for r in tables.stories.read().select("CODMATERIA").collect()]
    assert len(got) == len(set(got)) and set(got) == ids and ids


def test_lines_of_a_file_read_in_many_blocks_keep_their_numbers(spark):
    root = _scratch()
    os.makedirs(root + "/landing/late")
    # Made-up lines: empty ones, outer blanks, carriage returns, quotes and characters of several bytes.
    odd = ["", " a ", "b\r", '"c,', "é🙂" * 9, "x" * 300]
    texts = {"a b+%.csv": [f"{i}{odd[i % 6]}" if i % 7 else "" for i in range(900)], "late/b.csv": odd, "c.csv": []}
    split = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        spark.conf.set("spark.sql.files.maxPartitionBytes", "1000")
        for name, lines in texts.items():
            with open(f"{root}/landing/{name}", "w", encoding="utf-8", newline="") as out:
                out.write("".join(line + "\n" for line in lines))
            tables = sl.run_landing(spark, root + "/landing", root + "/tables", root + "/ck", source_format="csv")
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", split)
    got = tables.lines.read().collect()
    for name, lines in texts.items():
        mine = sorted((r.line_no, r.line) for r in got if unquote(r.file_name).endswith("/landing/" + name))
        assert mine == list(enumerate(lines, 1))
    assert len(got) == sum(map(len, texts.values())) and len({(r.file_name, r.landed_at) for r in got}) == 2
    assert all(r.landed_at for r in got)


def test_hours_are_closed_once_and_old_versions_go(spark):
    d = sf_dir(FOLDER)
    root = _scratch()
    src = root + "/feed"
    _split_table(f"{d}/materia_cdc.parquet", src, 5, "LANDED_AT")
    out = sc.run_hourly(spark, src, root + "/hourly", root + "/ck", max_files=1)
    assert_same_rows(rows_of_spark(out), rows_of_spark(sc.stream_hourly_changes(spark, d, root + "/whole")))
    closed = spark.read.parquet(root + "/hourly/closed")
    assert closed.count() == closed.select("WINDOW_START", "Op").distinct().count() > 0
    assert closed.select("batch_id").distinct().count() > 1
    assert len([v for v in os.listdir(root + "/hourly/open") if v.startswith("v=")]) <= 2


def test_hourly_windows_follow_the_wall_clock_in_any_session_zone(spark):
    d = sf_dir(FOLDER)
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        got = rows_of_spark(sc.stream_hourly_changes(spark, d, _scratch() + "/hourly"))
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    starts = {r[0] for r in got}
    assert all(s.minute == 0 and s.second == 0 for s in starts)
    cdc = read_table(spark, d, "materia_cdc")
    kept = history.landing_delays(cdc).where(F.col("DELAY") <= 7 * 86400)
    exp = kept.groupBy(F.date_trunc("hour", "TIMESTAMP").alias("s"), "Op").count().select(
        F.col("s").cast("timestamp_ntz"), "Op", "count")
    assert_same_rows([(r[0], r[2], r[3]) for r in got], rows_of_spark(exp))


def test_command_line_streams(spark):
    from newslake import cli
    d = sf_dir(FOLDER)
    root = _scratch()
    assert cli.main(["refresh-landed", "--source", sc.table_source(d, "materia_landing"), "--tables", d,
                     "--source-format", "parquet",
                     "--out", root + "/landed", "--checkpoint", root + "/ck1"]) == 0
    curated = sl.LandingTables.under(spark, root + "/landed").curated.read()
    star = {n: read_table(spark, d, n) for n in model.SOURCE_TABLES}
    star["materia"] = _batch_landed(spark, d)
    assert_same_rows(rows_of_spark(curated), rows_of_spark(curate(star)))
    assert cli.main(["stream-stories", "--source", sc.table_source(d, "materia_cdc"), "--tables", d,
                     "--stories", root + "/stories", "--checkpoint", root + "/ck2"]) == 0
