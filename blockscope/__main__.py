"""Command line: run a report over a table folder, or a job on archive, lake and index.

    python -m blockscope report blocking_summary_country_app --tables /data/tables --out /data/out/summary
    python -m blockscope daily --archive s3a://archive/ --lake s3a://bucket/lake --index s3a://bucket/index [--day 20240105]
    python -m blockscope catch-up --archive ... --lake ... --index ... --log s3a://bucket/loaded_files
    python -m blockscope manifests --archive ... --manifests s3a://bucket/manifests --year 2024
    python -m blockscope backfill --archive ... --manifests ... --lake ... --year 2024
    python -m blockscope reindex --lake ... --index ... --from 2024-01-01 --to 2024-12-31 [--bulk s3a://bucket/bulk]
    python -m blockscope compact --lake ... [--from 2024-01-01 --to 2024-12-31]

Run it with spark-submit (or any Python with pyspark) so the session picks up the cluster's
configuration; loads need ``spark.checkpoint.dir`` set to a shared folder.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from blockscope.plans import loads, reports
from blockscope.sources.archive import ObjectStore
from blockscope.sources.index_sink import DocumentStore, write_bulk_ndjson
from blockscope.sources.listing import day_prefixes, list_prefixes


def _report_names() -> list[str]:
    return sorted(
        n for n, f in vars(reports).items()
        if inspect.isfunction(f) and f.__module__ == reports.__name__ and not n.startswith("_")
    )


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="blockscope")
    sub = parser.add_subparsers(dest="command", required=True)
    rep = sub.add_parser("report", help="run a report over a folder of tables")
    rep.add_argument("name", choices=_report_names())
    rep.add_argument("--tables", required=True, help="folder holding <table>.parquet files")
    rep.add_argument("--out", help="write the result as Parquet here (default: print rows)")
    rep.add_argument("--show", type=int, default=20, help="rows to print when --out is not given")
    for name in ("daily", "catch-up"):
        p = sub.add_parser(name, help=f"{name} load from an object store into lake and index")
        p.add_argument("--archive", required=True, help="archive root holding raw/YYYYMMDD/...")
        p.add_argument("--lake", required=True)
        p.add_argument("--index", required=True, help="document store folder")
        p.add_argument("--day", help="archive day YYYYMMDD (default: yesterday in UTC)")
        if name == "catch-up":
            p.add_argument("--log", required=True, help="file log (Parquet with a path column)")
    for name, places in (
        ("manifests", ["archive", "manifests"]),
        ("backfill", ["archive", "manifests", "lake"]),
        ("reindex", ["lake", "index"]),
        ("compact", ["lake"]),
    ):
        p = sub.add_parser(name)
        for place in places:
            p.add_argument(f"--{place}", required=True)
        if "archive" in places:
            p.add_argument("--year", type=int, required=True)
        else:
            p.add_argument("--from", dest="date_from", help="first measurement date, YYYY-MM-DD")
            p.add_argument("--to", dest="date_to", help="last measurement date, YYYY-MM-DD")
        if name == "reindex":
            p.add_argument("--apps", nargs="*", help="applications to copy (default: all)")
            p.add_argument("--bulk", help="also write the documents as bulk-API files here, for a search engine to load")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"blockscope-{args.command}").getOrCreate()
    if args.command == "report":
        df = getattr(reports, args.name)(spark, args.tables)
        if args.out:
            df.write.mode("overwrite").parquet(args.out)
        else:
            df.show(args.show, truncate=False)
        return
    if args.command == "compact":
        loads.compact_lake(spark, args.lake, date_from=args.date_from, date_to=args.date_to)
        return
    if args.command == "reindex":
        store = DocumentStore(spark, args.index)
        docs = loads.reindex_lake_slice(spark, args.lake, store, args.date_from, args.date_to, applications=args.apps)
        if args.bulk:
            write_bulk_ndjson(docs, args.bulk)
        return
    archive = ObjectStore(spark, args.archive)
    if args.command == "manifests":
        days = day_prefixes(spark, f"{args.year}-01-01", f"{args.year}-12-31", archive.root)
        loads.extract_file_manifests(list_prefixes(days), args.manifests, [args.year])
        return
    if args.command == "backfill":
        loads.backfill_year(spark, archive, args.manifests, args.lake, args.year, archive_root=archive.root)
        return
    index = DocumentStore(spark, args.index)
    if args.command == "daily":
        loads.daily_refresh(spark, archive, args.lake, index, args.day, archive_root=archive.root)
    else:
        log = spark.read.parquet(args.log)
        done = loads.catch_up_missed_days(
            spark, archive, args.lake, index, log, args.day, log_root=args.log, archive_root=archive.root
        )
        print("loaded days:", ", ".join(done) or "none")


if __name__ == "__main__":
    main()
