"""Landed API responses: one row per HTTP call, the body a JSON array on success.

A response is good when its status is 200 and its body parses as a JSON
array (an empty array is good). Error objects sent with status 200,
truncated JSON and NULL bodies are bad; they are set aside with their body
for inspection, never turned into all-NULL records.

Good bodies are parsed with a declared schema in which every field is text:
a JSON number keeps its digits, a number sent as a string keeps its text,
so the validation rules treat both the same way. Unknown fields are
ignored and missing fields become NULL.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from coinlake.functions.parsing import utc_date

# Fields read from each feed's elements, in the order the feed documents them.
FEED_FIELDS: dict[str, list[str]] = {
    "markets": [
        "id",
        "symbol",
        "name",
        "image",
        "current_price",
        "market_cap",
        "market_cap_rank",
        "total_volume",
        "high_24h",
        "low_24h",
        "price_change_24h",
        "price_change_percentage_24h",
        "market_cap_change_24h",
        "market_cap_change_percentage_24h",
        "circulating_supply",
        "total_supply",
        "max_supply",
        "ath",
        "ath_change_percentage",
        "ath_date",
        "atl",
        "atl_change_percentage",
        "atl_date",
        "last_updated",
    ],
    "exchanges": [
        "id",
        "name",
        "year_established",
        "country",
        "url",
        "image",
        "trust_score",
        "trust_score_rank",
        "trade_volume_24h_btc",
    ],
    "categories": ["id", "name", "market_cap", "updated_at"],
    "derivatives": [
        "id",
        "name",
        "open_interest_btc",
        "trade_volume_24h_btc",
        "year_established",
        "country",
        "url",
    ],
}


def element_schema(fields: Sequence[str]) -> T.StructType:
    """A struct with every field as text."""
    return T.StructType([T.StructField(f, T.StringType()) for f in fields])


def is_good_response() -> F.Column:
    """Status 200 and a body that is one complete JSON array, with nothing after it."""
    # Inside brackets, an array is one element only if nothing follows it.
    alone = F.json_array_length(F.concat(F.lit("["), F.col("body"), F.lit("]"))) == 1
    return F.coalesce((F.col("http_status") == 200) & F.col("body").rlike(r"\A[ \t\r\n]*\[") & alone, F.lit(False))


def object_elements(good: DataFrame, *columns: str) -> DataFrame:
    """``columns`` of good responses with ``element_pos`` and ``element``, the JSON text of each element that is an object.

    Spark hands elements over as text, in which a string that holds an
    object's text looks like an object. Such strings are therefore marked in
    the body, behind their opening quote, and the mark is taken off again
    where it stands inside a real object.
    """
    marked = F.regexp_replace("body", r'(?<!\\)"(?=\{|\\u00)', r'"\\u0001')
    parts = good.select(*columns, F.posexplode(F.from_json(marked, "array<string>")).alias("element_pos", "element"))
    inner = F.regexp_replace("element", r'(?<!\\)"\\u0001', '"')
    element = F.when(F.contains("element", F.lit(r"\u0001")), inner).otherwise(F.col("element"))
    return parts.where(F.col("element").startswith("{")).withColumn("element", element)


def tagged_fields(good: DataFrame, *columns: str) -> DataFrame:
    """``columns`` of good responses with ``fields``: name and JSON kind of every top-level field of each object.

    ``kind`` is null, text, number or other. Spark hands over the values of an
    object with unknown fields as text, so every string of the body is marked
    first: a value without the mark was no string. Of a name that an object
    holds twice, the last field counts.
    """
    marked = F.regexp_replace("body", r'"([^"\\]*+(?:\\.[^"\\]*+)*+)"', r'"\\u0001$1"')
    parts = good.select(*columns, F.explode(F.from_json(marked, "array<string>")).alias("element")).where(F.col("element").startswith("{"))
    entries = F.map_entries(F.from_json("element", "map<string,string>"))

    def named(entry: F.Column) -> F.Column:
        value = entry["value"]
        kind = F.when(value.isNull(), "null").when(value.startswith("\x01"), "text").when(value.rlike("^-?[0-9]"), "number").otherwise("other")
        return F.struct(F.substring(entry["key"], F.lit(2), F.length(entry["key"])).alias("name"), kind.alias("kind"))

    fields = parts.select(*columns, F.transform(entries, named).alias("fields"))
    last = F.filter("fields", lambda f, i: ~F.exists(F.slice("fields", i + 2, F.size("fields")), lambda later: later["name"] == f["name"]))
    repeated = F.size(F.array_distinct("fields.name")) < F.size("fields")
    return fields.withColumn("fields", F.when(repeated, last).otherwise(F.col("fields")))


def select_feed(responses: DataFrame, feed: str, vs_currency: str | None = None) -> DataFrame:
    """Responses of one feed (and quote currency); cheap column tests, pushed to the scan."""
    cond = F.col("feed") == F.lit(feed)
    if vs_currency is not None:
        cond = cond & (F.col("vs_currency") == F.lit(vs_currency))
    return responses.where(cond)


def reject_bad_payloads(responses: DataFrame) -> DataFrame:
    """Bad responses, once each: response_id, feed, http_status, reason, body.

    reason is ``status`` for a non-200 status, else ``no_body`` for a NULL
    body, else ``not_array`` for anything that is not a complete JSON array.
    """
    # Copies of a response are identical, so they are all bad or all good:
    # filtering first means only bad bodies are shuffled to drop the copies.
    bad = responses.where(~is_good_response()).dropDuplicates(["response_id"])
    reason = (
        F.when(F.col("http_status") != 200, "status")
        .when(F.col("body").isNull(), "no_body")
        .otherwise("not_array")
    )
    return bad.select("response_id", "feed", "http_status", reason.alias("reason"), "body")


def scan_json_feed(responses: DataFrame, feed: str, vs_currency: str | None = None) -> DataFrame:
    """One row per object in every good response of a feed.

    Columns: snapshot_date (UTC date of the request), requested_at,
    response_id, element_pos (zero-based position in the array, other
    elements counted), then the feed's fields as text.
    """
    fields = FEED_FIELDS[feed]
    # The feed test runs before the body is checked for a JSON array, and
    # copies are dropped last, so only good bodies of this feed are shuffled.
    good = select_feed(responses, feed, vs_currency).where(is_good_response()).dropDuplicates(["response_id"])
    parsed = object_elements(good, "requested_at", "response_id").withColumn("e", F.from_json("element", element_schema(fields)))
    return parsed.select(
        utc_date(F.col("requested_at")).alias("snapshot_date"),
        "requested_at",
        "response_id",
        "element_pos",
        *[F.col(f"e.{f}").alias(f) for f in fields],
    )


def request_days(responses: DataFrame, feed: str, vs_currency: str | None = None) -> list[dt.date]:
    """The UTC days on which a feed gave a good response, one without any element included."""
    good = select_feed(responses, feed, vs_currency).where(is_good_response())
    return sorted(r[0] for r in good.select(utc_date(F.col("requested_at"))).distinct().collect())
