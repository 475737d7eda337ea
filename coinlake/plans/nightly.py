"""The nightly ODS load as one run.

The portfolio data is exported to staging, all four ODS tables are merged, and
each load reports what it changed. A load that fails leaves its table as it
was, is logged, and reports no counts; the others run all the same.
"""

from __future__ import annotations

import datetime as dt
import logging
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coinlake.plans import ods
from coinlake.plans.staging import read_export, write_exports
from coinlake.plans.workspace import shared_work_dir
from coinlake.schemas import ODS_TABLES
from coinlake.sinks.tables import overwrite_table, table_exists
from coinlake.sources.tables import read_table, scan_table

log = logging.getLogger(__name__)

RunDate = dt.date | str | None
REPORT = "ods_table string, skipped boolean, rows_before long, rows_after long, stamped long, added long, removed_keys long"


def nightly_merges(spark: SparkSession, root: str, export_root: str, run_date: RunDate) -> dict[str, tuple[DataFrame | None, Callable[[DataFrame], DataFrame]]]:
    """Per ODS table, the staged rows without which its load is skipped, and its merge into the old state."""
    categories, market = read_table(spark, root, "category_rows"), read_table(spark, root, "market_rows")

    def exported(name: str) -> DataFrame:
        return read_export(spark, export_root, name)

    return {
        "ods_users": (None, lambda old: ods.merge_ods_users(exported("stg_users"), old, run_date)),
        "ods_category": (categories, lambda old: ods.merge_ods_category(categories, old, run_date)),
        "ods_market_order": (market, lambda old: ods.merge_ods_market_order(market, old, run_date)),
        "ods_coin_assets": (None, lambda old: ods.merge_ods_coin_assets(exported("stg_coin_category"), exported("stg_up_coins"), old, run_date)),
    }


def run_nightly_ods(spark: SparkSession, root: str, export_root: str, location_root: str, run_date: RunDate = None, prefix: str = "") -> DataFrame:
    """Export, merge and overwrite; one row of counts for each ODS table.

    The tables are named ``prefix`` followed by their own names, so a prefix
    can hold a database. One that does not exist yet starts empty.
    """
    write_exports(spark, root, export_root)
    merges, report = nightly_merges(spark, root, export_root, run_date), []
    for spec in ODS_TABLES:
        table, key, stamp = f"{prefix}{spec.name}", spec.key[0], spec.columns[-1]
        needed, merge = merges[spec.name]
        old = scan_table(spark, table) if table_exists(spark, table) else spark.createDataFrame([], spec.schema)
        before = old.count()
        if needed is not None and needed.isEmpty():
            report.append((spec.name, True, before, before, 0, 0, 0))
            continue
        try:
            old_keys = old.select(key).where(F.col(key).isNotNull()).distinct()
            overwrite_table(spark, merge(old).select(*spec.columns), table, location_root)
            new = scan_table(spark, table)
            after, stamped = new.agg(F.count(F.lit(1)), F.count(stamp)).first()
            removed = old_keys.join(new.select(key), key, "left_anti").count()
            report.append((spec.name, False, before, after, stamped, after - stamped, removed))
        except Exception:  # one load's failure must not stop the others
            log.exception("the load of %s failed", table)
            report.append((spec.name, False, before, None, None, None, None))
    return spark.createDataFrame(report, REPORT)


def nightly_ods_run(spark: SparkSession, root: str, run_date: RunDate = None, work_dir: str | None = None) -> DataFrame:
    """A nightly run over new ODS tables that start as the landed ones."""
    work, prefix = work_dir or shared_work_dir(spark, "nightly_ods_run"), f"nightly_{uuid.uuid4().hex}_"
    for spec in ODS_TABLES:
        overwrite_table(spark, read_table(spark, root, f"{spec.name}_prev").select(*spec.columns), f"{prefix}{spec.name}", f"{work}/tables")
    return run_nightly_ods(spark, root, f"{work}/exports", f"{work}/tables", run_date, prefix)


# Reference SQL (DuckDB) -------------------------------------------------------------


def _report_sql(name: str, merged_sql: str, key: str, stamp: str, source: str | None = None) -> str:
    skipped = f"(SELECT count(*) FROM {source}) = 0" if source else "false"
    return f"""
SELECT '{name}' AS ods_table, {skipped} AS skipped, b AS rows_before, CASE WHEN {skipped} THEN b ELSE a END AS rows_after,
       CASE WHEN {skipped} THEN 0 ELSE s END AS stamped, CASE WHEN {skipped} THEN 0 ELSE a - s END AS added,
       CASE WHEN {skipped} THEN 0 ELSE r END AS removed_keys
FROM (SELECT count(*) AS a, count({stamp}) AS s FROM ({merged_sql})), (SELECT count(*) AS b FROM {name}_prev),
     (SELECT count(DISTINCT {key}) AS r FROM {name}_prev WHERE {key} NOT IN (SELECT {key} FROM ({merged_sql}) WHERE {key} IS NOT NULL))"""


NIGHTLY_ODS_RUN_SQL = "\nUNION ALL\n".join(
    [
        _report_sql("ods_users", ods.ODS_USERS_SQL, "user_id", "updated_date"),
        _report_sql("ods_category", ods.ODS_CATEGORY_SQL, "category_id", "updated_date", "category_rows"),
        _report_sql("ods_market_order", ods.ODS_MARKET_ORDER_SQL, "mo_id", "last_updated", "market_rows"),
        _report_sql("ods_coin_assets", ods.ODS_COIN_ASSETS_SQL, "coin_asset_id", "updated_date"),
    ]
)
