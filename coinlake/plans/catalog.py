"""What the source lists and delivers: tickers, catalogue checks and changes of the feeds' fields."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from coinlake.functions.parsing import to_double, to_instant_from_epoch, utc_date
from coinlake.operators.keyed import last_row_per_key
from coinlake.plans.ingest import ARRIVAL
from coinlake.plans.market import sql_double
from coinlake.plans.workspace import shared_work_dir
from coinlake.schemas import DERIVATIVE_TICKERS
from coinlake.sinks.tables import overwrite_table, table_exists
from coinlake.sources.feeds import is_good_response, tagged_fields
from coinlake.sources.listings import LISTINGS, listing_fields, listing_objects, scan_listings
from coinlake.sources.tables import read_table, scan_table

# Derivatives tickers --------------------------------------------------------------

#: Ticker table column -> field of the listing, for the numbers.
TICKER_NUMBERS = {
    "price": "price",
    "price_percent_change_24h": "price_percentage_change_24h",
    "index_price": "index",
    "basis": "basis",
    "spread": "spread",
    "funding_rate": "funding_rate",
    "open_interest": "open_interest",
    "volume_24h": "volume_24h",
}
TICKER_TEXTS = ["market", "symbol", "index_id", "contract_type"]
TICKER_TIMES = ["last_traded_at", "expired_at"]


def ticker_rows(listing_responses: DataFrame) -> DataFrame:
    """Valid elements of the ticker responses, typed, with their place in the responses."""
    objects = listing_objects(listing_responses, ["derivatives_tickers"])
    found = listing_fields(objects, [*TICKER_TEXTS, *TICKER_NUMBERS.values(), *TICKER_TIMES], *ARRIVAL)
    return found.where(F.col("market").isNotNull() & F.col("symbol").isNotNull()).select(
        *ARRIVAL,
        *TICKER_TEXTS,
        *(to_double(field).alias(name) for name, field in TICKER_NUMBERS.items()),
        *(to_instant_from_epoch(c).alias(c) for c in TICKER_TIMES),
        F.col("requested_at").alias("quoted_at"),
    )


def run_load_derivative_tickers(spark: SparkSession, listing_responses: DataFrame, table: str, location_root: str) -> DataFrame:
    """Bring the table of contracts up to date: per venue and symbol the newest quote stays.

    Contracts that the responses lack stay, and so does a stored quote that is
    newer than the responses; loading the same responses again changes nothing.
    """
    rows = ticker_rows(listing_responses)
    if table_exists(spark, table):
        # Of equally new quotes the one from the responses wins, as it sorts after the stored one.
        place = {"requested_at": F.col("quoted_at"), "response_id": F.lit(None).cast("long"), "element_pos": F.lit(None).cast("int")}
        rows = rows.unionByName(scan_table(spark, table).withColumns(place))
    latest = last_row_per_key(rows, list(DERIVATIVE_TICKERS.key), ARRIVAL)
    overwrite_table(spark, latest.select(*DERIVATIVE_TICKERS.columns), table, location_root)
    return scan_table(spark, table)


def interest_history(listing_responses: DataFrame) -> DataFrame:
    """Per day and underlying: contracts with a standing quote, their open interest and the mean funding rate.

    A response holds only some contracts, so a quote stands until the next one
    of its contract, or until the contract expires. Only the list of days, one
    value each, reaches the driver.
    """
    good = listing_responses.where((F.col("listing") == "derivatives_tickers") & is_good_response())
    days = sorted(r[0] for r in good.select(utc_date("requested_at")).distinct().collect())
    daily = last_row_per_key(ticker_rows(listing_responses).withColumn("day", utc_date("requested_at")), [*DERIVATIVE_TICKERS.key, "day"], ARRIVAL)
    following = F.lead("day").over(Window.partitionBy(*DERIVATIVE_TICKERS.key).orderBy("day"))
    calendar = F.array(*map(F.lit, days)).cast("array<date>")

    def stands(day: Column) -> Column:
        open_still = F.col("expired_at").isNull() | (F.col("expired_at") >= F.date_add(day, 1).cast("timestamp"))
        return (day >= F.col("day")) & (F.col("next").isNull() | (day < F.col("next"))) & open_still

    quoted = daily.withColumn("next", following).where(F.col("index_id").isNotNull())
    standing = quoted.withColumn("on", F.explode(F.filter(calendar, stands)))
    weight = F.when((F.col("contract_type") == "perpetual") & (F.col("open_interest") > 0) & F.col("funding_rate").isNotNull(), F.col("open_interest"))
    return standing.groupBy(F.col("on").alias("day"), "index_id").agg(
        F.count(F.lit(1)).alias("contracts"),
        F.sum("open_interest").alias("open_interest"),
        (F.sum(weight * F.col("funding_rate")) / F.sum(weight)).alias("funding_rate"),
    )


# The catalogue against the snapshots ------------------------------------------------

#: Kind of id -> (listing, its id field).
LISTED = {"coin": ("coins", "id"), "category": ("category_names", "category_id"), "exchange": ("exchange_names", "id"), "venue": ("venue_names", "id")}


def reconcile_catalog(listing_responses: DataFrame, market_rows: DataFrame, category_rows: DataFrame, venue_rows: DataFrame) -> DataFrame:
    """Per kind and id, whether it is listed, staged or both, and when last.

    Both sides go into one aggregation instead of a join, so an id that holds
    a large share of the staged rows is one row per task before the shuffle.
    """
    kind, name = F.lit(None).cast("string"), F.lit(None).cast("string")
    for k, (listing, field) in LISTED.items():
        here = F.col("listing") == listing
        kind, name = F.when(here, k).otherwise(kind), F.when(here, F.col(field)).otherwise(name)
    objects = listing_objects(listing_responses, [listing for listing, _ in LISTED.values()])
    listed = listing_fields(objects, ["id", "category_id"], "listing", "requested_at").select(
        kind.alias("kind"), name.alias("id"), F.col("requested_at").alias("last_listed"), F.lit(None).cast("date").alias("last_staged")
    )
    venue_kind = F.when(F.col("exchange_type") == "spot", "exchange").when(F.col("exchange_type") == "derivatives", "venue")
    both = listed
    for rows, staged_kind, staged_id in ((market_rows, F.lit("coin"), "market_id"), (category_rows, F.lit("category"), "category_id"), (venue_rows, venue_kind, "id")):
        both = both.unionByName(
            rows.select(staged_kind.alias("kind"), F.col(staged_id).alias("id"), F.lit(None).cast("timestamp").alias("last_listed"), F.col("snapshot_date").alias("last_staged"))
        )
    found = both.where(F.col("kind").isNotNull() & F.col("id").isNotNull()).groupBy("kind", "id").agg(F.max("last_listed").alias("last_listed"), F.max("last_staged").alias("last_staged"))
    status = F.when(F.col("last_staged").isNull(), "listed_only").when(F.col("last_listed").isNull(), "staged_only").otherwise("both")
    return found.select("kind", "id", status.alias("status"), "last_listed", "last_staged")


# Fields that the feeds deliver --------------------------------------------------------


def schema_drift(feed_responses: DataFrame) -> DataFrame:
    """Per feed and top-level field: how often it is there, with which JSON types, and since when.

    A field that an object names twice counts once, with its last value.
    """
    good = feed_responses.where(is_good_response()).dropDuplicates(["response_id"])
    fields = tagged_fields(good, "feed", "requested_at")
    # One more entry without a name counts the objects in the same pass.
    entries = F.array_append("fields", F.struct(F.lit(None).cast("string").alias("name"), F.lit(None).cast("string").alias("kind")))
    counted = fields.select("feed", "requested_at", F.inline(entries)).groupBy("feed", F.col("name").alias("field")).agg(
        F.count(F.lit(1)).alias("present"),
        *(F.count_if(F.col("kind") == kind).alias(f"{kind}_values") for kind in ("null", "text", "number", "other")),
        F.min("requested_at").alias("first_seen"),
        F.max("requested_at").alias("last_seen"),
    )
    objects = counted.where(F.col("field").isNull()).select("feed", F.col("present").alias("objects"))
    named = counted.where(F.col("field").isNotNull())
    return named.join(objects, "feed").select("feed", "field", "objects", *(c for c in named.columns if c not in ("feed", "field")))


# Jobs over a warehouse folder -----------------------------------------------------------


def scan_listed_elements(spark: SparkSession, root: str, work_dir: str | None = None) -> DataFrame:
    """Every element of the five landed listings, with the fields that Spark finds in them."""
    work = work_dir or shared_work_dir(spark, "scan_listed_elements")
    objects = listing_objects(read_table(spark, root, "listing_responses"), LISTINGS)
    objects.select("listing", F.col("element").alias("value")).write.partitionBy("listing").text(f"{work}/elements")
    return scan_listings(spark, f"{work}/elements")


def load_derivative_tickers(spark: SparkSession, root: str, work_dir: str | None = None) -> DataFrame:
    """A new table of contracts loaded from the landed ticker responses."""
    work = work_dir or shared_work_dir(spark, "load_derivative_tickers")
    return run_load_derivative_tickers(spark, read_table(spark, root, "listing_responses"), f"{DERIVATIVE_TICKERS.name}_{uuid.uuid4().hex}", work)


def open_interest_history(spark: SparkSession, root: str) -> DataFrame:
    """Daily open interest and funding rate of every underlying in the landed ticker responses."""
    return interest_history(read_table(spark, root, "listing_responses"))


def catalog_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """The listed coins, categories, exchanges and venues against the staged ones."""
    return reconcile_catalog(*(read_table(spark, root, t) for t in ("listing_responses", "market_rows", "category_rows", "venue_rows")))


def feed_schema_drift(spark: SparkSession, root: str) -> DataFrame:
    """The fields of all landed feed responses."""
    return schema_drift(read_table(spark, root, "feed_responses"))


# Reference SQL (DuckDB) -------------------------------------------------------------------


def objects_sql(table: str, columns: str, where: str = "true") -> str:
    """Common tables that end in ``o``: ``columns``, requested_at, response_id, element_pos and ``el`` of each object."""
    return f"""
r AS (
  SELECT DISTINCT ON (response_id) {columns}, requested_at, response_id, body FROM {table}
  WHERE {where} AND http_status = 200 AND CASE WHEN json_valid(body) THEN json_type(body) = 'ARRAY' ELSE false END
),
e AS (SELECT *, unnest(range(CAST(json_array_length(body) AS BIGINT))) AS element_pos FROM r),
o AS (
  SELECT {columns}, requested_at, response_id, element_pos, json_extract(body, '$[' || element_pos || ']') AS el
  FROM e WHERE json_type(body, '$[' || element_pos || ']') = 'OBJECT'
)"""


_TICKER_FIELDS = ", ".join(f"json_extract_string(el, '$.{f}') AS {f}_" for f in [*TICKER_TEXTS, *TICKER_NUMBERS.values(), *TICKER_TIMES])

LOAD_DERIVATIVE_TICKERS_SQL = f"""
WITH {objects_sql("listing_responses", "listing", "listing = 'derivatives_tickers'")},
f AS (SELECT requested_at, response_id, element_pos, {_TICKER_FIELDS} FROM o),
last AS (
  SELECT *, row_number() OVER (PARTITION BY market_, symbol_ ORDER BY requested_at DESC, response_id DESC, element_pos DESC) AS n
  FROM f WHERE market_ IS NOT NULL AND symbol_ IS NOT NULL
)
SELECT {", ".join(f"{c}_ AS {c}" for c in TICKER_TEXTS)},
       {", ".join(f"{sql_double(field + '_')} AS {name}" for name, field in TICKER_NUMBERS.items())},
       {", ".join(f"to_timestamp({sql_double(c + '_')}) AS {c}" for c in TICKER_TIMES)},
       requested_at AS quoted_at
FROM last WHERE n = 1
"""

OPEN_INTEREST_HISTORY_SQL = f"""
WITH {objects_sql("listing_responses", "listing", "listing = 'derivatives_tickers'")},
days AS (SELECT DISTINCT CAST(requested_at AS DATE) AS day FROM r),
f AS (SELECT requested_at, response_id, element_pos, {_TICKER_FIELDS} FROM o),
q AS (
  SELECT day, f.*, {sql_double('open_interest_')} AS oi, {sql_double('funding_rate_')} AS fr, {sql_double('expired_at_')} AS expiry
  FROM days JOIN f ON CAST(f.requested_at AS DATE) <= day
  WHERE market_ IS NOT NULL AND symbol_ IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY day, market_, symbol_ ORDER BY requested_at DESC, response_id DESC, element_pos DESC) = 1
)
SELECT day, index_id_ AS index_id, count(*) AS contracts, sum(oi) AS open_interest,
       sum(oi * fr) FILTER (contract_type_ = 'perpetual' AND oi > 0 AND fr IS NOT NULL)
         / sum(oi) FILTER (contract_type_ = 'perpetual' AND oi > 0 AND fr IS NOT NULL) AS funding_rate
FROM q WHERE index_id_ IS NOT NULL AND (expiry IS NULL OR to_timestamp(expiry) >= CAST(day + 1 AS TIMESTAMP))
GROUP BY day, index_id_
"""

_LISTED_IDS = " ".join(f"WHEN '{listing}' THEN json_extract_string(el, '$.{field}')" for listing, field in LISTED.values())
_LISTED_KINDS = " ".join(f"WHEN '{listing}' THEN '{kind}'" for kind, (listing, _) in LISTED.items())

CATALOG_RECONCILIATION_SQL = f"""
WITH {objects_sql("listing_responses", "listing", "listing <> 'derivatives_tickers'")},
listed AS (SELECT CASE listing {_LISTED_KINDS} END AS kind, CASE listing {_LISTED_IDS} END AS id, max(requested_at) AS last_listed FROM o GROUP BY 1, 2),
staged AS (
  SELECT kind, id, max(snapshot_date) AS last_staged FROM (
    SELECT 'coin' AS kind, market_id AS id, snapshot_date FROM market_rows
    UNION ALL SELECT 'category', category_id, snapshot_date FROM category_rows
    UNION ALL SELECT CASE exchange_type WHEN 'spot' THEN 'exchange' ELSE 'venue' END, id, snapshot_date FROM venue_rows
  ) GROUP BY 1, 2
)
SELECT coalesce(l.kind, s.kind) AS kind, coalesce(l.id, s.id) AS id,
       CASE WHEN s.id IS NULL THEN 'listed_only' WHEN l.id IS NULL THEN 'staged_only' ELSE 'both' END AS status, last_listed, last_staged
FROM (SELECT * FROM listed WHERE id IS NOT NULL) l
FULL JOIN (SELECT * FROM staged WHERE id IS NOT NULL) s ON l.kind = s.kind AND l.id = s.id
"""

FEED_SCHEMA_DRIFT_SQL = f"""
WITH {objects_sql("feed_responses", "feed")},
k AS (SELECT feed, requested_at, el, unnest(json_keys(el)) AS field FROM o),
t AS (SELECT feed, requested_at, field, json_type(json_extract(el, '$."' || field || '"')) AS kind FROM k),
n AS (SELECT feed, count(*) AS objects FROM o GROUP BY feed)
SELECT feed, field, any_value(objects) AS objects, count(*) AS present,
       count(*) FILTER (kind = 'NULL') AS null_values, count(*) FILTER (kind = 'VARCHAR') AS text_values,
       count(*) FILTER (kind IN ('UBIGINT', 'BIGINT', 'HUGEINT', 'DOUBLE')) AS number_values,
       count(*) FILTER (kind IN ('BOOLEAN', 'ARRAY', 'OBJECT')) AS other_values,
       min(requested_at) AS first_seen, max(requested_at) AS last_seen
FROM t JOIN n USING (feed) GROUP BY feed, field
"""
