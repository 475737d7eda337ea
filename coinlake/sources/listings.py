"""Landed listings: coins, categories, exchanges, derivatives venues and tickers.

A listing response holds a JSON array like the other feeds, but its elements
have no declared fields. ``listing_objects`` gives their JSON text, from which
a job that knows its fields reads them; ``scan_listing`` lets Spark infer them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coinlake.sources.external import scan_json_listing
from coinlake.sources.feeds import element_schema, is_good_response, object_elements

LISTINGS = ["coins", "category_names", "exchange_names", "derivatives_tickers", "venue_names"]


def listing_objects(responses: DataFrame, listings: Sequence[str]) -> DataFrame:
    """``listing``, ``requested_at``, ``response_id``, ``element_pos`` and ``element`` of the objects in good responses, once each."""
    good = responses.where(F.col("listing").isin(list(listings))).where(is_good_response()).dropDuplicates(["response_id"])
    return object_elements(good, "listing", "requested_at", "response_id")


def listing_fields(objects: DataFrame, fields: Sequence[str], *columns: Column | str) -> DataFrame:
    """``columns`` of ``listing_objects`` with these fields of each object, all as text."""
    return objects.withColumn("e", F.from_json("element", element_schema(fields))).select(*columns, *(F.col(f"e.{f}") for f in fields))


def scan_listings(spark: SparkSession, root: str, listings: Sequence[str] = LISTINGS) -> DataFrame:
    """Listings written as JSON lines under ``root/listing=<name>``, one row per element, with a schema that Spark infers.

    One pass over all listings finds the fields, so a field that a listing lacks is NULL there.
    """
    return scan_json_listing(spark, root, multi_line=False).where(F.col("listing").isin(list(listings)))
