"""The nightly user run: from sign-ins to the ODS users table.

Unknown usernames that signed in are appended to the users table, the table
is exported as a headed staging file, and that file is merged into the ODS
users table. Usernames pass through every step exactly as stored. A run that
stops can be started again: known users are not appended twice, the export is
written anew, and the ODS table changes only with its last step.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coinlake.functions.parsing import null_text_as_null
from coinlake.plans.ods import merge_ods_users
from coinlake.plans.portfolio import run_register_users
from coinlake.plans.staging import EXPORT_TYPES, read_export_files, write_export
from coinlake.plans.workspace import shared_work_dir
from coinlake.schemas import ODS_USERS, USERS
from coinlake.sinks.tables import overwrite_table, table_exists
from coinlake.sources.tables import read_table, scan_table


def run_signins_to_ods_users(
    spark: SparkSession,
    login_requests: DataFrame,
    users_table: str,
    ods_table: str,
    export_dir: str,
    location_root: str,
    run_date: dt.date | str | None = None,
) -> DataFrame:
    """Register, export and merge; returns the ODS users table."""
    run_register_users(spark, login_requests, users_table)
    # Only these two columns leave the users table, whatever else it may hold.
    write_export(scan_table(spark, users_table).select(*USERS.columns), export_dir)
    exported = read_export_files(spark, f"{export_dir}/*.csv", EXPORT_TYPES["stg_users"])
    known = scan_table(spark, ods_table) if table_exists(spark, ods_table) else spark.createDataFrame([], ODS_USERS.schema)
    users = exported.where(F.col("username").isNotNull()).dropDuplicates(["username"])
    overwrite_table(spark, merge_ods_users(users, known, run_date).select(*ODS_USERS.columns), ods_table, location_root)
    return scan_table(spark, ods_table)


def signins_to_ods_users(spark: SparkSession, root: str, run_date: dt.date | str | None = None, work_dir: str | None = None) -> DataFrame:
    """The ODS users table after a nightly run over new tables that start as the landed ones."""
    work = work_dir or shared_work_dir(spark, "signins_to_ods_users")
    users, ods = (f"{name}_{uuid.uuid4().hex}" for name in (USERS.name, ODS_USERS.name))
    registered = read_table(spark, root, "stg_users").select("username", null_text_as_null("portfolio_id").alias("portfolio_id"))
    overwrite_table(spark, registered, users, f"{work}/tables")
    overwrite_table(spark, read_table(spark, root, "ods_users_prev").select(*ODS_USERS.columns), ods, f"{work}/tables")
    return run_signins_to_ods_users(spark, read_table(spark, root, "login_requests"), users, ods, f"{work}/export", f"{work}/tables", run_date)


SIGNINS_TO_ODS_USERS_SQL = """
WITH users AS (
  SELECT username FROM stg_users WHERE username IS NOT NULL
  UNION
  SELECT username FROM login_requests WHERE username IS NOT NULL
)
SELECT username AS user_id, username AS user_name,
       CASE WHEN username IN (SELECT user_id FROM ods_users_prev WHERE user_id IS NOT NULL) THEN current_date END AS updated_date
FROM users
"""
