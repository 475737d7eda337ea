"""Feed ingest: landed API responses to raw and validated snapshot rows.

For each feed the job keeps good responses once each (status 200, body a
complete JSON array; a response stored twice counts once), turns every array
element into a row with its position, writes the unvalidated rows as the
raw snapshot of its request day, validates them with the feed's rule set,
and writes the rows that pass as the valid snapshot. Bad responses are set
aside with their body. Reruns of a day replace that day's snapshots only.

The USD market feed fans out to two snapshots, coins and markets, validated
independently: a coin row needs only an id, a market row also needs six
finite numbers.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coinlake.functions.parsing import to_double, to_instant, to_int, utc_date
from coinlake.operators.quality import (
    CATEGORY_RULES,
    COIN_RULES,
    DERIVATIVES_RULES,
    EXCHANGE_RULES,
    MARKET_RULES,
    Rule,
    drop_invalid_rows,
)
from coinlake.plans.market import SQL_MARKET_VALID, sql_double, sql_instant, sql_int, sql_numeric_ok, sql_typed_market
from coinlake.plans.workspace import shared_work_dir
from coinlake.schemas import MARKET_FEED_RENAMES
from coinlake.sinks.snapshots import write_raw_snapshot, write_snapshot, write_valid_snapshot
from coinlake.sources.feeds import FEED_FIELDS, reject_bad_payloads, request_days, scan_json_feed
from coinlake.sources.staged import typed_market_columns
from coinlake.sources.tables import read_table

log = logging.getLogger(__name__)

OK = "ok"

POSITION = ["snapshot_date", "response_id", "element_pos"]
#: Order in which elements arrived: a later request, response and array position wins.
ARRIVAL = ["requested_at", "response_id", "element_pos"]


# Element projections --------------------------------------------------------


def market_elements(responses: DataFrame, vs_currency: str = "usd") -> DataFrame:
    """Market feed elements with the market table's column names, all text."""
    elements = scan_json_feed(responses, "markets", vs_currency)
    return elements.select("snapshot_date", *ARRIVAL, *[F.col(f).alias(MARKET_FEED_RENAMES.get(f, f)) for f in FEED_FIELDS["markets"]])


def coin_records(market_elems: DataFrame) -> DataFrame:
    """The coin part of market elements: id, symbol, name, image."""
    return market_elems.select(
        *POSITION,
        F.col("market_id").alias("id"),
        F.col("market_symbol").alias("symbol"),
        F.col("market_name").alias("name"),
        "image",
    )


def valid_market_records(market_elems: DataFrame, origin: Sequence[str] = POSITION) -> DataFrame:
    """Market elements that pass the market rule set, typed, with the columns that say where they came from."""
    return drop_invalid_rows(market_elems, MARKET_RULES).select(*origin, *typed_market_columns())


def exchange_elements(responses: DataFrame) -> DataFrame:
    return scan_json_feed(responses, "exchanges")


def typed_exchanges(elems: DataFrame) -> DataFrame:
    return elems.select(
        *POSITION,
        "id",
        "name",
        to_int("year_established").alias("year_established"),
        "country",
        "url",
        "image",
        to_int("trust_score").alias("trust_score"),
        to_int("trust_score_rank").alias("trust_score_rank"),
        to_double("trade_volume_24h_btc").alias("trade_volume_24h_btc"),
        F.lit("spot").alias("exchange_type"),
    )


def category_elements(responses: DataFrame) -> DataFrame:
    return scan_json_feed(responses, "categories").withColumnRenamed("id", "category_id")


def typed_categories(elems: DataFrame) -> DataFrame:
    return elems.select(
        *POSITION,
        "category_id",
        "name",
        to_double("market_cap").alias("market_cap"),
        to_instant("updated_at").alias("updated_at"),
    )


def derivatives_elements(responses: DataFrame) -> DataFrame:
    return scan_json_feed(responses, "derivatives")


def typed_derivatives(elems: DataFrame) -> DataFrame:
    return elems.select(
        *POSITION,
        "id",
        "name",
        to_double("open_interest_btc").alias("open_interest_btc"),
        to_double("trade_volume_24h_btc").alias("trade_volume_24h_btc"),
        to_int("year_established").alias("year_established"),
        "country",
        "url",
        F.lit("derivatives").alias("exchange_type"),
    )


@dataclass(frozen=True)
class ReferenceFeed:
    """A reference feed: its name in the responses, its elements, its rule set and its types."""

    landed: str
    elements: Callable[[DataFrame], DataFrame]
    rules: tuple[Rule, ...]
    typed: Callable[[DataFrame], DataFrame]


REFERENCE_FEEDS: dict[str, ReferenceFeed] = {
    "exchange": ReferenceFeed("exchanges", exchange_elements, EXCHANGE_RULES, typed_exchanges),
    "category": ReferenceFeed("categories", category_elements, CATEGORY_RULES, typed_categories),
    "derivatives": ReferenceFeed("derivatives", derivatives_elements, DERIVATIVES_RULES, typed_derivatives),
}


def valid_reference_records(responses: DataFrame, feed: str) -> DataFrame:
    how = REFERENCE_FEEDS[feed]
    return how.typed(drop_invalid_rows(how.elements(responses), how.rules))


# Writing jobs --------------------------------------------------------------


def run_ingest_coin_market(spark: SparkSession, responses: DataFrame, out_root: str, vs_currency: str = "usd") -> dict:
    """Write raw and valid coin and market snapshots, and the rejected responses.

    Every day with a good response is replaced, also one whose responses
    hold no element now. The parsed elements feed four writes, so they are
    persisted once; if an executor holding them is lost, Spark recomputes the
    lost blocks from the landed responses.
    """
    days = request_days(responses, "markets", vs_currency)
    elems = market_elements(responses, vs_currency).persist()
    try:
        coins = coin_records(elems)
        valid = valid_market_records(elems, ["snapshot_date", *ARRIVAL])
        how = {"sort_within": POSITION[1:], "days": days}
        write_raw_snapshot(coins, out_root, "coin", **how)
        write_raw_snapshot(elems, out_root, "market", **how)
        write_valid_snapshot(drop_invalid_rows(coins, COIN_RULES), out_root, "coin", **how)
        write_valid_snapshot(valid, out_root, "market", **how)
        write_rejected(responses.where(F.col("feed") == "markets"), out_root, "markets")
    finally:
        elems.unpersist()
    return {"raw": f"{out_root}/raw", "valid": f"{out_root}/valid"}


def run_ingest_reference_feeds(
    spark: SparkSession, responses: DataFrame, out_root: str, category_root: str | None = None
) -> dict[str, str]:
    """Stage and validate the exchange, category and derivatives feeds.

    Each feed runs on its own: a failure in one is logged and reported, and
    the others still run. Valid categories go to ``category_root`` when
    given. Returns each feed's outcome, ``ok`` or the error text.
    """
    outcome: dict[str, str] = {}
    for feed, how in REFERENCE_FEEDS.items():
        try:
            days = request_days(responses, how.landed)
            elems = how.elements(responses).persist()
            valid_root = category_root if (feed == "category" and category_root) else out_root
            write_raw_snapshot(elems, out_root, feed, sort_within=POSITION[1:], days=days)
            write_valid_snapshot(how.typed(drop_invalid_rows(elems, how.rules)), valid_root, feed, sort_within=POSITION[1:], days=days)
            write_rejected(responses.where(F.col("feed") == how.landed), out_root, how.landed)
            elems.unpersist()
            outcome[feed] = OK
        except Exception as exc:  # one feed's failure must not stop the others
            log.exception("ingest of feed %s failed", feed)
            outcome[feed] = f"failed: {exc}"
    return outcome


def write_rejected(responses: DataFrame, out_root: str, feed: str) -> str:
    """Write bad responses, with their body, under ``rejected/<feed>`` by request day."""
    stamped = responses.withColumn("snapshot_date", utc_date(F.col("requested_at")))
    bad = reject_bad_payloads(responses)
    stamp = stamped.select("response_id", "snapshot_date").dropDuplicates(["response_id"])
    days = [r[0] for r in stamped.select("snapshot_date").distinct().collect()]
    return write_snapshot(bad.join(stamp, "response_id"), f"{out_root.rstrip('/')}/rejected", feed, days=days)


# Jobs over a warehouse folder --------------------------------------------


def ingest_coin_market(spark: SparkSession, root: str) -> DataFrame:
    """Valid USD market rows from the landed market responses."""
    return valid_market_records(market_elements(read_table(spark, root, "feed_responses")))


def ingest_exchanges_feed(spark: SparkSession, root: str) -> DataFrame:
    """Valid spot-exchange rows from the landed exchange responses."""
    return valid_reference_records(read_table(spark, root, "feed_responses"), "exchange")


def ingest_categories_feed(spark: SparkSession, root: str) -> DataFrame:
    """Valid category rows from the landed category responses."""
    return valid_reference_records(read_table(spark, root, "feed_responses"), "category")


def ingest_derivatives_feed(spark: SparkSession, root: str) -> DataFrame:
    """Valid derivatives-venue rows from the landed derivatives responses."""
    return valid_reference_records(read_table(spark, root, "feed_responses"), "derivatives")


def ingest_reference_feeds(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Stage and validate the three reference feeds; per feed and staged day, its outcome and its rows as written.

    A feed that fails gives one row without a day.
    """
    out = (out_root or shared_work_dir(spark, "ingest_reference_feeds")).rstrip("/")
    outcome = run_ingest_reference_feeds(spark, read_table(spark, root, "feed_responses"), out)
    found = spark.createDataFrame(list(outcome.items()), "feed string, outcome string")
    counts = None
    for feed in (f for f, how in outcome.items() if how == OK):
        for kind in ("raw", "valid"):
            # A declared schema: a feed without any response leaves a folder with no data file.
            rows = spark.read.schema("snapshot_date date, response_id long").parquet(f"{out}/{kind}/{feed}")
            part = rows.select(F.lit(feed).alias("feed"), "snapshot_date", F.lit(kind).alias("kind"))
            counts = part if counts is None else counts.unionByName(part)
    if counts is None:
        counts = spark.createDataFrame([], "feed string, snapshot_date date, kind string")
    daily = counts.groupBy("feed", "snapshot_date").agg(F.count_if(F.col("kind") == "raw").alias("raw_rows"), F.count_if(F.col("kind") == "valid").alias("valid_rows"))
    return found.join(daily, "feed", "left").select("feed", "outcome", "snapshot_date", "raw_rows", "valid_rows")


def reject_bad_payloads_report(spark: SparkSession, root: str) -> DataFrame:
    """Landed responses that carry no usable data, once each, with their body."""
    return reject_bad_payloads(read_table(spark, root, "feed_responses"))


# Reference SQL (DuckDB) ---------------------------------------------------


def elements_sql(feed: str, extra: str = "") -> str:
    return f"""
r AS (
  SELECT DISTINCT ON (response_id) response_id, requested_at, body FROM feed_responses
  WHERE feed = '{feed}' {extra} AND http_status = 200 AND body IS NOT NULL
    AND CASE WHEN json_valid(body) THEN json_type(body) = 'ARRAY' ELSE false END
),
e AS (
  SELECT CAST(requested_at AS DATE) AS snapshot_date, requested_at, response_id,
         CAST(unnest(range(CAST(json_array_length(body) AS BIGINT))) AS INTEGER) AS element_pos, body
  FROM r
),
x AS (SELECT snapshot_date, requested_at, response_id, element_pos, json_extract(body, '$[' || element_pos || ']') AS el FROM e)"""


def _fields(pairs: list[tuple[str, str]]) -> str:
    return ", ".join(f"json_extract_string(el, '$.{src}') AS {dst}" for src, dst in pairs)


def market_fields_sql() -> str:
    """The market feed's fields of ``el`` under the market table's column names."""
    return _fields([(f, MARKET_FEED_RENAMES.get(f, f)) for f in FEED_FIELDS["markets"]])


INGEST_COIN_MARKET_SQL = f"""
WITH {elements_sql('markets', "AND vs_currency = 'usd'")},
m AS (SELECT snapshot_date, response_id, element_pos,
             {market_fields_sql()} FROM x)
SELECT snapshot_date, response_id, element_pos, {sql_typed_market()} FROM m WHERE {SQL_MARKET_VALID}
"""

INGEST_EXCHANGES_FEED_SQL = f"""
WITH {elements_sql('exchanges')},
m AS (SELECT snapshot_date, response_id, element_pos, {_fields([(f, f) for f in FEED_FIELDS['exchanges']])} FROM x)
SELECT snapshot_date, response_id, element_pos, id, name, {sql_int('year_established')} AS year_established,
       country, url, image, {sql_int('trust_score')} AS trust_score, {sql_int('trust_score_rank')} AS trust_score_rank,
       {sql_double('trade_volume_24h_btc')} AS trade_volume_24h_btc, 'spot' AS exchange_type
FROM m WHERE id IS NOT NULL AND {sql_numeric_ok('trust_score')} AND {sql_numeric_ok('trust_score_rank')}
"""

INGEST_CATEGORIES_FEED_SQL = f"""
WITH {elements_sql('categories')},
m AS (SELECT snapshot_date, response_id, element_pos, {_fields([('id', 'category_id'), ('name', 'name'), ('market_cap', 'market_cap'), ('updated_at', 'updated_at')])} FROM x)
SELECT snapshot_date, response_id, element_pos, category_id, name, {sql_double('market_cap')} AS market_cap,
       {sql_instant('updated_at')} AS updated_at
FROM m WHERE category_id IS NOT NULL
"""

INGEST_DERIVATIVES_FEED_SQL = f"""
WITH {elements_sql('derivatives')},
m AS (SELECT snapshot_date, response_id, element_pos, {_fields([(f, f) for f in FEED_FIELDS['derivatives']])} FROM x)
SELECT snapshot_date, response_id, element_pos, id, name, {sql_double('open_interest_btc')} AS open_interest_btc,
       {sql_double('trade_volume_24h_btc')} AS trade_volume_24h_btc, {sql_int('year_established')} AS year_established,
       country, url, 'derivatives' AS exchange_type
FROM m WHERE id IS NOT NULL
"""

REJECT_BAD_PAYLOADS_SQL = """
SELECT DISTINCT ON (response_id) response_id, feed, http_status,
       CASE WHEN http_status <> 200 THEN 'status' WHEN body IS NULL THEN 'no_body' ELSE 'not_array' END AS reason,
       body
FROM feed_responses
WHERE NOT coalesce(http_status = 200 AND CASE WHEN json_valid(body) THEN json_type(body) = 'ARRAY' ELSE false END, false)
"""
