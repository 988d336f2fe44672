"""Command-line entry for the jobs that run as submitted Spark applications.

    spark-submit newslake/cli.py curate --landing L --processed P --curated C [--files N]
    spark-submit newslake/cli.py export --tables T --landing L [--table-like PATTERN]
    spark-submit newslake/cli.py export-database --url U --landing L [--schema-like S] [--table-like T] [--driver D]
    spark-submit newslake/cli.py rebuild --source U --staging U --lake L --results R [--run NAME] [--driver D]
    spark-submit newslake/cli.py promote --landing L --processed P
    spark-submit newslake/cli.py preview --table T [--rows N]
    spark-submit newslake/cli.py update-curated --tables T --changes C --curated O
    spark-submit newslake/cli.py refresh-landed --source S --tables T --out O --checkpoint C [--continuous]
    spark-submit newslake/cli.py stream-stories --source S --tables T --stories O --checkpoint C [--continuous]

Every location is an argument; the session comes from ``spark-submit``.
"""

from __future__ import annotations

import argparse
import sys


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="newslake")
    sub = p.add_subparsers(dest="command", required=True)

    c = sub.add_parser("curate", help="landing -> processed -> curated")
    c.add_argument("--landing", required=True)
    c.add_argument("--processed", required=True)
    c.add_argument("--curated", required=True)
    c.add_argument("--files", type=int, default=1, help="curated data files (0: one per task)")
    c.add_argument("--landing-format", choices=("csv", "parquet"), default="csv")

    e = sub.add_parser("export", help="full load of the source tables into landing CSV")
    e.add_argument("--tables", required=True, help="folder with one <table>.parquet per source table")
    e.add_argument("--landing", required=True)
    e.add_argument("--table-like", default="%")
    e.add_argument("--loaded-at", default=None)

    d = sub.add_parser("export-database", help="full load of a database's matching tables into landing CSV")
    d.add_argument("--url", required=True)
    d.add_argument("--landing", required=True)
    d.add_argument("--schema-like", default="%")
    d.add_argument("--table-like", default="%")
    d.add_argument("--driver", default=None, help="class of the JDBC driver")

    b = sub.add_parser("rebuild", help="source database -> staging -> landing -> processed -> curated -> results")
    b.add_argument("--source", required=True, help="URL of the source database")
    b.add_argument("--staging", required=True, help="URL of the staging database")
    b.add_argument("--lake", required=True, help="folder of the three zones")
    b.add_argument("--results", required=True)
    b.add_argument("--run", default=None, help="name of the run; that of a stopped one to go on with it")
    b.add_argument("--files", type=int, default=1)
    b.add_argument("--driver", default=None, help="class of the JDBC driver")

    v = sub.add_parser("preview", help="print some rows of a lake table in full")
    v.add_argument("--table", required=True, help="its folder")
    v.add_argument("--rows", type=int, default=20)

    u = sub.add_parser("update-curated", help="apply newly landed changes to the curated table")
    u.add_argument("--tables", required=True, help="folder with the exported stories and the lookup tables")
    u.add_argument("--changes", required=True, help="folder of the change feed")
    u.add_argument("--curated", required=True)

    r = sub.add_parser("promote", help="landing CSV -> processed Parquet")
    r.add_argument("--landing", required=True)
    r.add_argument("--processed", required=True)

    f = sub.add_parser("refresh-landed", help="curate story files continuously as they land")
    f.add_argument("--source", required=True, help="folder where story files land")
    f.add_argument("--source-format", choices=("csv", "parquet"), default="csv",
                   help="csv: the files themselves; parquet: their numbered lines")
    f.add_argument("--tables", required=True, help="folder with the lookup tables")
    f.add_argument("--out", required=True, help="root of the curated, quarantine and count tables")
    f.add_argument("--checkpoint", required=True)
    f.add_argument("--max-files", type=int, default=None)
    f.add_argument("--continuous", action="store_true")

    s = sub.add_parser("stream-stories", help="keep the story table current from the change feed")
    s.add_argument("--source", required=True, help="folder of change-feed files")
    s.add_argument("--tables", required=True, help="folder with the exported stories table")
    s.add_argument("--stories", required=True)
    s.add_argument("--checkpoint", required=True)
    s.add_argument("--continuous", action="store_true")
    return p


def main(argv=None) -> int:
    args = _parser().parse_args(argv)
    from newslake import model
    from newslake.session import build_session
    from newslake.sources.tables import read_table
    spark = build_session("newslake-" + args.command)

    if args.command == "curate":
        from newslake.plans.lake import run_pipeline
        run_pipeline(spark, args.landing, args.processed, args.curated,
                     files=args.files or None, landing_format=args.landing_format)
    elif args.command == "export":
        from newslake.plans.lake import export_snapshot
        tables = {n: read_table(spark, args.tables, n) for n in model.SOURCE_TABLES}
        export_snapshot(spark, tables, args.landing, args.loaded_at, args.table_like).show(truncate=False)
    elif args.command == "export-database":
        from newslake.plans.lake import export_matching_tables
        export_matching_tables(spark, args.url, args.landing, args.schema_like, args.table_like,
                               properties={"driver": args.driver} if args.driver else None).show(1000, truncate=False)
    elif args.command == "rebuild":
        from newslake.plans.rebuild import rebuild
        from newslake.sources.lake import Zones
        rebuild(spark, args.source, args.staging, Zones.under(args.lake), args.results, run=args.run, files=args.files,
                properties={"driver": args.driver} if args.driver else None).show(100, truncate=False)
    elif args.command == "preview":
        from newslake.operators.ranking import preview
        preview(spark.read.parquet(args.table), args.rows).show(args.rows, truncate=False)
    elif args.command == "update-curated":
        from newslake.plans.upkeep import curated_table, start_curated, update_curated
        from newslake.sources.tables import read_star
        table, star = curated_table(spark, args.curated), read_star(spark, args.tables)
        start_curated(table, star)
        changes = spark.read.schema(model.SCHEMAS[model.CHANGE_TABLE]).parquet(args.changes)
        print(update_curated(table, star, changes), "stories changed")
    elif args.command == "promote":
        from newslake.plans.lake import promote
        promote(spark, args.landing, args.processed).show(truncate=False)
    elif args.command == "refresh-landed":
        from newslake.streaming.landing import run_landing
        dims = {n: read_table(spark, args.tables, n) for n in model.SOURCE_TABLES if n != model.STORY_TABLE}
        run_landing(spark, args.source, args.out, args.checkpoint, dims=dims,
                    max_files=args.max_files, continuous=args.continuous, source_format=args.source_format)
    elif args.command == "stream-stories":
        from newslake.operators.dedupe import deduplicate
        from newslake.streaming.changes import run_story_changes
        export = deduplicate(read_table(spark, args.tables, model.STORY_TABLE), ["CODMATERIA"])
        run_story_changes(spark, export, args.source, args.stories, args.checkpoint,
                          continuous=args.continuous)
    if getattr(args, "continuous", False):
        spark.streams.awaitAnyTermination()
    return 0


if __name__ == "__main__":
    sys.exit(main())
