"""Ingest landed feed responses continuously, with the batch jobs' results.

Landed responses are read as a file stream with a declared schema. Each
micro-batch keeps good USD market responses once each, drops responses that
earlier batches already ingested, explodes and validates the rest exactly
as the batch ingest does, and appends the valid rows to dated snapshots.
Bad responses are appended, with their body, as they arrive.

The output is its own ledger: a response whose rows are already in the
snapshots is skipped, so a response that arrives twice, in one batch or in
two, and a batch replayed after a restart, add nothing. Responses with no
valid element add no rows either way, so they need no ledger entry.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from coinlake.functions.parsing import utc_date
from coinlake.plans.ingest import (
    INGEST_CATEGORIES_FEED_SQL,
    INGEST_DERIVATIVES_FEED_SQL,
    INGEST_EXCHANGES_FEED_SQL,
    market_elements,
    valid_market_records,
    valid_reference_records,
)
from coinlake.sources.feeds import reject_bad_payloads
from coinlake.sources.files import path_exists

log = logging.getLogger(__name__)

RESPONSES_DDL = (
    "response_id bigint, feed string, vs_currency string, page int, requested_at timestamp, http_status int, body string"
)
RESPONSES_SCHEMA = RESPONSES_DDL


def _seen(spark: SparkSession, path: str, days: list) -> DataFrame | None:
    """response_id of every response already written under ``path`` on the given days.

    A response stored twice carries the same request time, so it can only
    have been written under its own request day: reading just the batch's
    days prunes every other date partition of the output.
    """
    if not path_exists(spark, path) or not days:
        return None
    # A declared schema: a batch with no rows leaves a folder with no data file.
    written = spark.read.schema("response_id bigint, snapshot_date date").parquet(path)
    return written.where(F.col("snapshot_date").isin(days)).select("response_id").distinct()


def _unseen(batch: DataFrame, seen: DataFrame | None) -> DataFrame:
    return batch if seen is None else batch.join(seen, "response_id", "left_anti")


# Output name -> (landed feed name, valid typed rows of that feed's responses).
STREAM_FEEDS: dict[str, tuple[str, Callable[[DataFrame], DataFrame]]] = {
    "market": ("markets", lambda responses: valid_market_records(market_elements(responses, "usd"))),
    "exchange": ("exchanges", lambda responses: valid_reference_records(responses, "exchange")),
    "category": ("categories", lambda responses: valid_reference_records(responses, "category")),
    "derivatives": ("derivatives", lambda responses: valid_reference_records(responses, "derivatives")),
}


def ingest_batch(spark: SparkSession, batch: DataFrame, out_root: str, feeds: Sequence[str] = ("market",)) -> None:
    """Append one micro-batch's new valid rows and new bad responses, per feed."""
    root = out_root.rstrip("/")
    landed = sorted({STREAM_FEEDS[name][0] for name in feeds})
    stamped = batch.where(F.col("feed").isin(landed)).withColumn("__day", utc_date(F.col("requested_at"))).persist()
    try:
        for name in feeds:
            feed, valid_rows_of = STREAM_FEEDS[name]
            valid_path = f"{root}/valid/{name}"
            rejected_path = f"{root}/rejected/{feed}"
            responses = stamped.where(F.col("feed") == feed)
            # The request days of one micro-batch: a handful of dates.
            days = [r[0] for r in responses.select("__day").distinct().collect()]
            fresh = _unseen(responses.drop("__day"), _seen(spark, valid_path, days))
            valid_rows_of(fresh).write.mode("append").partitionBy("snapshot_date").parquet(valid_path)
            unseen_bad = _unseen(responses, _seen(spark, rejected_path, days))
            bad = reject_bad_payloads(unseen_bad.drop("__day"))
            stamp = unseen_bad.select("response_id", F.col("__day").alias("snapshot_date")).dropDuplicates(["response_id"])
            bad.join(stamp, "response_id").write.mode("append").partitionBy("snapshot_date").parquet(rejected_path)
    finally:
        stamped.unpersist()


def start_feed_ingest(
    spark: SparkSession,
    landing_path: str,
    out_root: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    feeds: Sequence[str] = ("market",),
) -> StreamingQuery:
    """Start ingesting landed responses; ``feeds`` names the outputs to keep current."""
    reader = spark.readStream.schema(RESPONSES_SCHEMA).format("parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    writer = (
        reader.load(landing_path)
        .writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(lambda df, batch_id: ingest_batch(df.sparkSession, df, out_root, feeds))
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def ingested_rows(spark: SparkSession, out_root: str, feed: str = "market") -> DataFrame:
    """Every valid row of one feed ingested so far, in the batch ingest's columns."""
    path = f"{out_root.rstrip('/')}/valid/{feed}"
    _, valid_rows_of = STREAM_FEEDS[feed]
    empty_schema = valid_rows_of(spark.createDataFrame([], RESPONSES_SCHEMA)).schema
    if not path_exists(spark, path):
        return spark.createDataFrame([], empty_schema)
    return spark.read.schema(empty_schema).parquet(path).select(*empty_schema.fieldNames())


def run_to_completion(spark: SparkSession, landing_path: str, out_root: str, checkpoint: str, **kwargs) -> DataFrame:
    """Ingest every landed file present, then return the market rows ingested."""
    query = start_feed_ingest(spark, landing_path, out_root, checkpoint, available_now=True, **kwargs)
    query.awaitTermination()
    return ingested_rows(spark, out_root)


# Reference feeds ------------------------------------------------------------------

REFERENCE_FEEDS = ("exchange", "category", "derivatives")
REFERENCE_COLUMNS = [
    "feed",
    "snapshot_date",
    "response_id",
    "element_pos",
    "id",
    "name",
    "exchange_type",
    "year_established",
    "country",
    "url",
    "image",
    "trust_score",
    "trust_score_rank",
    "trade_volume_24h_btc",
    "open_interest_btc",
    "market_cap",
    "updated_at",
]


def run_reference_feeds(spark: SparkSession, landing_path: str, out_root: str, checkpoint: str, **kwargs) -> dict[str, str]:
    """Ingest the landed files of each reference feed with a stream of its own; per feed ``ok`` or what went wrong.

    Each stream has its own checkpoint, so one that fails takes up its own
    files again on the next run and holds up no other.
    """
    queries = {f: start_feed_ingest(spark, landing_path, out_root, f"{checkpoint}/{f}", feeds=(f,), **kwargs) for f in REFERENCE_FEEDS}
    outcome = {}
    for feed, query in queries.items():
        try:
            query.awaitTermination()
            outcome[feed] = "ok"
        except StreamingQueryException as exc:
            log.exception("the stream of feed %s failed", feed)
            outcome[feed] = f"failed: {exc}"
    return outcome


def ingested_reference_rows(spark: SparkSession, out_root: str) -> DataFrame:
    """The valid rows of all reference feeds ingested so far; columns that a feed lacks are NULL."""
    rows = None
    for feed in REFERENCE_FEEDS:
        part = ingested_rows(spark, out_root, feed).withColumn("feed", F.lit(STREAM_FEEDS[feed][0]))
        part = part.withColumnRenamed("category_id", "id")
        rows = part if rows is None else rows.unionByName(part, allowMissingColumns=True)
    return rows.select(*REFERENCE_COLUMNS)


def _reference_sql(feed: str, sql: str, own: dict[str, str]) -> str:
    columns = ", ".join(f"{own.get(c, 'NULL')} AS {c}" for c in REFERENCE_COLUMNS[1:])
    return f"SELECT '{feed}' AS feed, {columns} FROM ({sql})"


_SHARED = {c: c for c in REFERENCE_COLUMNS[1:11]}

STREAM_REFERENCE_FEEDS_SQL = "\nUNION ALL\n".join(
    [
        _reference_sql("exchanges", INGEST_EXCHANGES_FEED_SQL, _SHARED | {c: c for c in ("trust_score", "trust_score_rank", "trade_volume_24h_btc")}),
        _reference_sql("derivatives", INGEST_DERIVATIVES_FEED_SQL, _SHARED | {"image": "NULL", "trade_volume_24h_btc": "trade_volume_24h_btc", "open_interest_btc": "open_interest_btc"}),
        _reference_sql("categories", INGEST_CATEGORIES_FEED_SQL, {c: c for c in REFERENCE_COLUMNS[1:4]} | {"id": "category_id", "name": "name", "market_cap": "market_cap", "updated_at": "updated_at"}),
    ]
)
