"""Keep the market table current from staged market files arriving as a stream.

Staged files are read as a file stream with a declared schema. Each
micro-batch keeps valid rows, types them, and upserts them into the market
table by market_id. The stored row competes with the batch rows: the
greatest row by parsed last_updated (NULL lowest), then landed_at, file
name and line wins. So a late file never replaces a newer quote, replaying
a file changes nothing, and the table is the only state: no watermark and
no state store are needed.

The market table holds one row per coin; each batch merges into the newest
version and writes the next one (see ``coinlake.streaming.versions``). A
replayed batch meets its own rows again and changes nothing, and a stream
that starts over with a new checkpoint goes on from the table it finds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from coinlake.functions.parsing import to_instant
from coinlake.operators.keyed import last_row_per_key
from coinlake.operators.merge import newest_wins
from coinlake.plans.market import SQL_MARKET_VALID, sql_instant, sql_typed_market, valid_market_rows
from coinlake.schemas import MARKET, MARKET_COLUMNS, MARKET_ROWS_DDL
from coinlake.sources.staged import typed_market_columns
from coinlake.streaming.versions import latest_version, read_current, read_version, remove_version, write_version

# Declared schema of staged market files (a DDL string needs no session).
STAGED_MARKET_SCHEMA = MARKET_ROWS_DDL
ORDER = ["__lu", "landed_at", "file_name", "row_pos"]


def typed_batch(rows: DataFrame) -> DataFrame:
    """The newest valid staged row per coin in a batch, typed, with its ranking columns.

    Only last_updated is parsed before the pick; the other values are typed
    for the winners alone.
    """
    valid = valid_market_rows(rows).withColumn("__lu", to_instant("last_updated"))
    winners = last_row_per_key(valid, "market_id", ORDER)
    return winners.select("__lu", "landed_at", "file_name", "row_pos", *typed_market_columns())


def upsert_batch(spark: SparkSession, batch: DataFrame, table_root: str) -> int:
    """Merge one micro-batch into the newest committed table version; returns the number of the next one, which it writes."""
    newest = latest_version(spark, table_root)
    merged = newest_wins(read_version(spark, table_root, newest), typed_batch(batch), "market_id", ORDER)
    number = 0 if newest is None else newest + 1
    write_version(merged, table_root, number)
    return number


def start_market_upsert(
    spark: SparkSession,
    staging_path: str,
    table_root: str,
    checkpoint: str,
    fmt: str = "parquet",
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    processing_time: str | None = None,
    keep_versions: int | None = None,
) -> StreamingQuery:
    """Start the stream; returns the running query.

    ``available_now`` processes every file present and stops; otherwise the
    query keeps running with ``processing_time`` triggers. Progress is kept
    in ``checkpoint``, so a restarted query resumes where it stopped.

    Every batch leaves a whole table version behind. With ``keep_versions``
    (two or more, so that readers can finish) older ones are deleted as new
    ones commit, but only those that this query has written since it started.
    """
    if keep_versions is not None and keep_versions < 2:
        raise ValueError("keep_versions must leave at least two versions")
    written: list[int] = []

    def upsert(batch: DataFrame, _: int) -> None:
        written.append(upsert_batch(batch.sparkSession, batch, table_root))
        while keep_versions and len(written) > keep_versions:
            remove_version(batch.sparkSession, table_root, written.pop(0))

    reader = spark.readStream.schema(STAGED_MARKET_SCHEMA).format(fmt)
    if fmt == "csv":
        reader = reader.option("header", True)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    stream = reader.load(staging_path)
    writer = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(upsert)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def current_market_table(spark: SparkSession, table_root: str) -> DataFrame:
    """The market table as of the newest committed batch, in table columns."""
    current = read_current(spark, table_root)
    if current is None:
        return spark.createDataFrame([], MARKET.schema)
    return current.select(*MARKET_COLUMNS)


def run_to_completion(spark: SparkSession, staging_path: str, table_root: str, checkpoint: str, **kwargs) -> DataFrame:
    """Process every staged file present, then return the market table."""
    query = start_market_upsert(spark, staging_path, table_root, checkpoint, available_now=True, **kwargs)
    query.awaitTermination()
    return current_market_table(spark, table_root)



# Reference SQL (DuckDB): the table the stream converges to, whatever the
# order in which files arrive.
STREAM_MARKET_UPSERT_SQL = f"""
SELECT {sql_typed_market()} FROM market_rows WHERE {SQL_MARKET_VALID}
QUALIFY row_number() OVER (PARTITION BY market_id
  ORDER BY {sql_instant('last_updated')} DESC NULLS LAST, landed_at DESC, file_name DESC, row_pos DESC) = 1
"""
