"""Staging exports for the ODS jobs, and the table catalogue.

``export_ods_staging`` writes the portfolio app's users and holdings and the
coin-category links as headed CSV files, the inputs the ODS jobs read.
Passwords are never exported; the placeholder text ``null`` is written as a
real NULL. ``create_tables`` registers every trading, portfolio and ODS table
that is absent, as an external Parquet table.

Exports read back exactly. As in the text exports of many databases, ``\\N``
stands for NULL, and a backslash, a line break and a NUL character are written
as ``\\\\``, ``\\n``, ``\\r`` and ``\\0``; the empty text is a pair of quotes. A record
thus never spans lines, and large files can be read in many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coinlake.functions.parsing import null_text_as_null
from coinlake.plans.workspace import shared_work_dir
from coinlake.sinks.tables import create_tables
from coinlake.sources.staged import scan_csv_glob
from coinlake.sources.tables import read_table


def export_frames(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The three staging exports as DataFrames, in the columns the ODS jobs read."""
    users = read_table(spark, root, "stg_users").select(
        "username", null_text_as_null("portfolio_id").alias("portfolio_id")
    )
    holdings = read_table(spark, root, "stg_up_coins").select(
        "username", "market_id", "market_name", "current_price", "image"
    )
    links = read_table(spark, root, "stg_coin_category").select("coin_category_id", "category_id", "coin_id", "active")
    return {"stg_users": users, "stg_up_coins": holdings, "stg_coin_category": links}


#: How exported CSV files are written and read: doubled quotes, and NULL apart from the empty text.
CSV_FORMAT = {"quote": '"', "escape": '"', "nullValue": r"\N", "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
ESCAPES = {"\\": r"\\", "\n": r"\n", "\r": r"\r", "\0": r"\0"}


def escaped_text(text: Column) -> Column:
    """Text without line breaks, from which ``unescaped_text`` gives the original."""
    for plain, written in ESCAPES.items():
        text = F.replace(text, F.lit(plain), F.lit(written))
    return text


def unescaped_text(text: Column) -> Column:
    # Between doubled backslashes, each one that is left begins an escape.
    def restored(part: Column) -> Column:
        for plain, written in list(ESCAPES.items())[1:]:
            part = F.replace(part, F.lit(written), F.lit(plain))
        return part

    return F.when(F.contains(text, F.lit("\\")), F.array_join(F.transform(F.split(text, r"\\\\"), restored), "\\")).otherwise(text)


def write_export(df: DataFrame, path: str) -> str:
    """Write a table as headed CSV files that ``read_export_files`` reads back exactly."""
    texts = {f.name: escaped_text(F.col(f.name)) for f in df.schema.fields if f.dataType.typeName() == "string"}
    df.withColumns(texts).write.options(**CSV_FORMAT, emptyValue='""', header=True).mode("overwrite").csv(path)
    return path


def read_export_files(spark: SparkSession, glob: str, types: dict[str, str]) -> DataFrame:
    """The columns of ``types`` from headed export files, bound by name and typed."""
    raw = scan_csv_glob(spark, glob, **CSV_FORMAT, emptyValue="")
    return raw.select(*[(unescaped_text(F.col(c)) if t == "string" else F.col(c).try_cast(t)).alias(c) for c, t in types.items()])


def write_exports(spark: SparkSession, root: str, out_dir: str) -> dict[str, str]:
    """Write each export as headed CSV under ``out_dir/<name>``; returns the paths."""
    return {name: write_export(df, f"{out_dir.rstrip('/')}/{name}") for name, df in export_frames(spark, root).items()}


def export_ods_staging(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Export the staging files and report each one as read back: name, rows, header."""
    out = out_dir or shared_work_dir(spark, "export_ods_staging")
    paths = write_exports(spark, root, out)
    parts = []
    for name, path in paths.items():
        back = read_export_files(spark, f"{path}/*.csv", EXPORT_TYPES[name])
        parts.append(
            back.agg(F.count(F.lit(1)).alias("rows")).select(
                F.lit(name).alias("export"), F.lit(path).alias("path"), "rows", F.lit(",".join(back.columns)).alias("header")
            )
        )
    out_df = parts[0]
    for p in parts[1:]:
        out_df = out_df.unionByName(p)
    return out_df


def create_all_tables(spark: SparkSession, root: str, location_root: str | None = None, database: str = "coinlake") -> DataFrame:
    """Create the fourteen tables that are absent; lists name, column count, key and schema.

    ``root`` is unused: table definitions come from ``coinlake.schemas``.
    """
    del root
    return create_tables(spark, location_root or shared_work_dir(spark, "tables"), database)


# Types of the exported columns, restored by name when an export is read back.
EXPORT_TYPES = {
    "stg_users": {"username": "string", "portfolio_id": "string"},
    "stg_up_coins": {
        "username": "string",
        "market_id": "string",
        "market_name": "string",
        "current_price": "double",
        "image": "string",
    },
    "stg_coin_category": {"coin_category_id": "string", "category_id": "string", "coin_id": "string", "active": "int"},
}


def read_export(spark: SparkSession, export_root: str, name: str) -> DataFrame:
    """Read one staging export back as it was written.

    Columns are bound by header name, so exports whose headers list them in
    different orders read alike.
    """
    return read_export_files(spark, f"{export_root.rstrip('/')}/{name}*/*.csv", EXPORT_TYPES[name])
