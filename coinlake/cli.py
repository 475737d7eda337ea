"""Command-line entry points for the loads, taking the run date as an argument.

Example::

    python -m coinlake.cli ods_coin_assets \\
        --tables-root hdfs:///landing/2026-03-01 --table ods.ods_coin_assets \\
        --location-root hdfs:///warehouse/ods --run-date 2026-03-01

Each ODS job reads the named catalog table as it stands before the run (or
``--seed-path`` when the table does not exist yet), merges the staged input
from ``--tables-root``, writes the result as a new table version, and prints
the row count of the committed table.
"""

from __future__ import annotations

import argparse
import datetime as dt
import sys

from pyspark.sql import DataFrame, SparkSession

from coinlake.plans import feed_loads, ingest, loads, nightly, ods, staging
from coinlake.schemas import ODS_CATEGORY, ODS_COIN_ASSETS, ODS_MARKET_ORDER, ODS_USERS, TableSpec
from coinlake.session import build_session
from coinlake.sinks.tables import overwrite_table, table_exists, table_row_count
from coinlake.sources.tables import read_table

def _staged(spark: SparkSession, tables_root: str, exports_root: str | None, name: str) -> DataFrame:
    """A staging export: read back from headed CSV when ``exports_root`` is given."""
    if exports_root and name in staging.EXPORT_TYPES:
        return staging.read_export(spark, exports_root, name)
    return read_table(spark, tables_root, name)


ODS_JOBS = {
    "ods_users": (
        ODS_USERS,
        lambda s, root, exp, target, d: ods.merge_ods_users(_staged(s, root, exp, "stg_users"), target, d),
    ),
    "ods_category": (
        ODS_CATEGORY,
        lambda s, root, exp, target, d: ods.merge_ods_category(read_table(s, root, "category_rows"), target, d),
    ),
    "ods_category_keep_missing": (
        ODS_CATEGORY,
        lambda s, root, exp, target, d: ods.merge_ods_category(
            read_table(s, root, "category_rows"), target, d, keep_missing=True
        ),
    ),
    "ods_market_order": (
        ODS_MARKET_ORDER,
        lambda s, root, exp, target, d: ods.merge_ods_market_order(read_table(s, root, "market_rows"), target, d),
    ),
    "ods_coin_assets": (
        ODS_COIN_ASSETS,
        lambda s, root, exp, target, d: ods.merge_ods_coin_assets(
            _staged(s, root, exp, "stg_coin_category"), _staged(s, root, exp, "stg_up_coins"), target, d
        ),
    ),
    "ods_coin_assets_by_user_coin": (
        ODS_COIN_ASSETS,
        lambda s, root, exp, target, d: ods.merge_ods_coin_assets(
            _staged(s, root, exp, "stg_coin_category"), _staged(s, root, exp, "stg_up_coins"), target, d, by_user_coin=True
        ),
    ),
}

LOAD_SOURCES = {
    "market": "market_rows",
    "coins": "market_rows",
    "exchange": "venue_rows",
    "derivatives": "venue_rows",
    "category": "category_rows",
}


def _target(spark: SparkSession, spec: TableSpec, table: str, seed_path: str | None) -> DataFrame:
    if table_exists(spark, table):
        return spark.table(table)
    if seed_path:
        return spark.read.parquet(seed_path)
    return spark.createDataFrame([], spec.schema)


def run_ods(
    spark: SparkSession,
    job: str,
    tables_root: str,
    table: str,
    location_root: str,
    run_date,
    seed_path: str | None = None,
    exports_root: str | None = None,
) -> int:
    """Run one ODS merge and commit it; returns the committed row count."""
    spec, merge = ODS_JOBS[job]
    result = merge(spark, tables_root, exports_root, _target(spark, spec, table, seed_path), run_date)
    overwrite_table(spark, result.select(*spec.columns), table, location_root)
    return table_row_count(spark, table)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="coinlake")
    sub = parser.add_subparsers(dest="job", required=True)
    for job in ODS_JOBS:
        p = sub.add_parser(job)
        p.add_argument("--tables-root", required=True)
        p.add_argument("--table", required=True)
        p.add_argument("--location-root", required=True)
        p.add_argument("--run-date", type=dt.date.fromisoformat, default=None)
        p.add_argument("--seed-path", default=None)
        p.add_argument("--exports-root", default=None, help="read staging exports from headed CSV here")
    for table in LOAD_SOURCES:
        p = sub.add_parser(f"load_{table}")
        p.add_argument("--tables-root", required=True)
        p.add_argument("--table", required=True)
        p.add_argument("--location-root", required=True)
    for job in ("ingest_coin_market", "ingest_reference_feeds"):
        p = sub.add_parser(job)
        p.add_argument("--tables-root", required=True, help="folder holding feed_responses.parquet")
        p.add_argument("--out-root", required=True, help="where raw, valid and rejected snapshots go")
        p.add_argument("--category-root", default=None, help="separate destination for valid categories")
    p = sub.add_parser("nightly_ods_run", help="export the portfolio data and merge all four ODS tables")
    p.add_argument("--tables-root", required=True)
    p.add_argument("--exports-root", required=True, help="where the staging exports go")
    p.add_argument("--location-root", required=True)
    p.add_argument("--table-prefix", default="", help="stands before the ODS tables' names, for example a database and a dot")
    p.add_argument("--run-date", type=dt.date.fromisoformat, default=None)
    for job in ("market_feed_to_table", "market_feed_to_ods"):
        p = sub.add_parser(job, help="stage the landed market responses and load them into a table")
        p.add_argument("--tables-root", required=True, help="folder holding feed_responses.parquet")
        p.add_argument("--out-root", required=True, help="where the dated snapshots go")
        p.add_argument("--table", required=True)
        p.add_argument("--location-root", required=True)
    for job in ("stream_market_upsert", "stream_feed_ingest"):
        p = sub.add_parser(job)
        p.add_argument("--source", required=True, help="folder or glob of arriving Parquet files")
        p.add_argument("--out-root", required=True)
        p.add_argument("--checkpoint", required=True)
        p.add_argument("--available-now", action="store_true", help="process what is there, then stop")
        p.add_argument("--max-files-per-trigger", type=int, default=None)
        if job == "stream_market_upsert":
            p.add_argument("--keep-versions", type=int, default=None, help="delete older table versions of this run")
    args = parser.parse_args(argv)
    spark = build_session(f"coinlake-{args.job}")
    if args.job.startswith("stream_"):
        return run_stream(spark, args)
    if args.job == "ingest_coin_market":
        ingest.run_ingest_coin_market(spark, read_table(spark, args.tables_root, "feed_responses"), args.out_root)
        print(f"{args.job}: snapshots written under {args.out_root}")
        return 0
    if args.job == "ingest_reference_feeds":
        outcome = ingest.run_ingest_reference_feeds(
            spark, read_table(spark, args.tables_root, "feed_responses"), args.out_root, args.category_root
        )
        print(f"{args.job}: {outcome}")
        return 0 if all(v == "ok" for v in outcome.values()) else 1
    if args.job == "nightly_ods_run":
        report = nightly.run_nightly_ods(spark, args.tables_root, args.exports_root, args.location_root, args.run_date, args.table_prefix).collect()
        print(*report, sep="\n")
        return 0 if all(r.rows_after is not None for r in report) else 1
    if args.job.startswith("market_feed_to_"):
        run = feed_loads.run_market_feed_to_table if args.job == "market_feed_to_table" else feed_loads.run_market_feed_to_ods
        loaded = run(spark, read_table(spark, args.tables_root, "feed_responses"), args.out_root, args.table, args.location_root)
        print(f"{args.job}: {loaded.count()} rows in {args.table}")
        return 0
    if args.job in ODS_JOBS:
        rows = run_ods(
            spark, args.job, args.tables_root, args.table, args.location_root, args.run_date, args.seed_path, args.exports_root
        )
    else:
        kind = args.job[len("load_") :]
        staged = read_table(spark, args.tables_root, LOAD_SOURCES[kind])
        rows = loads.run_load(spark, args.table, staged, args.location_root, kind)
    print(f"{args.job}: {rows} rows in {args.table}")
    return 0


def run_stream(spark: SparkSession, args: argparse.Namespace) -> int:
    """Start a stream; with ``--available-now`` it stops once the files present are done."""
    from coinlake.streaming import feed_ingest, market_upsert

    if args.job == "stream_market_upsert":
        query = market_upsert.start_market_upsert(
            spark,
            args.source,
            args.out_root,
            args.checkpoint,
            max_files_per_trigger=args.max_files_per_trigger,
            available_now=args.available_now,
            processing_time=None if args.available_now else "1 minute",
            keep_versions=args.keep_versions,
        )
    else:
        query = feed_ingest.start_feed_ingest(
            spark,
            args.source,
            args.out_root,
            args.checkpoint,
            max_files_per_trigger=args.max_files_per_trigger,
            available_now=args.available_now,
            feeds=tuple(feed_ingest.STREAM_FEEDS),
        )
    query.awaitTermination()
    print(f"{args.job}: stopped")
    return 0


if __name__ == "__main__":
    sys.exit(main())
