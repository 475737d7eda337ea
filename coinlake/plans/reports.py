"""Market and staging reports over staged snapshot rows.

Skew is the main concern: one coin may carry a large share of all quotes.
Every per-coin result here is therefore an aggregate with a map-side partial
step (``groupBy().agg``, or ``row_number() == 1``, which Spark plans with a
partial ``WindowGroupLimit``) so a hot coin collapses to one row per map
task before any shuffle. Where rows must first be deduplicated by
(file_name, row_pos), that shuffle is spread by file and line, not by coin.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from coinlake.functions.keys import bridge_key, snapshot_label
from coinlake.functions.parsing import to_double, to_instant, utc_date
from coinlake.operators.keyed import last_row_per_key
from coinlake.operators.skew import salted_join
from coinlake.plans.market import SQL_MARKET_VALID, sql_double, sql_instant, valid_market_rows
from coinlake.sources.tables import read_table

ROW_ID = ["file_name", "row_pos"]


# Daily prices -------------------------------------------------------------


def daily_close(market_rows: DataFrame) -> DataFrame:
    """Per coin and snapshot day, the newest valid quote (by parsed last_updated, file, line)."""
    v = valid_market_rows(market_rows).withColumn("__lu", to_instant("last_updated"))
    last = last_row_per_key(v, ["market_id", "snapshot_date"], ["__lu", "file_name", "row_pos"])
    return last.select(
        "market_id",
        "snapshot_date",
        to_double("current_price").alias("current_price"),
        to_double("market_cap").alias("market_cap"),
        to_double("total_volume").alias("total_volume"),
        F.col("__lu").alias("last_updated"),
    )


def daily_ohlc(market_rows: DataFrame) -> DataFrame:
    """Open, high, low, close and quote count per coin and UTC day of last_updated."""
    v = (
        valid_market_rows(market_rows)
        .select(*ROW_ID, "market_id", to_instant("last_updated").alias("lu"), to_double("current_price").alias("p"))
        .where(F.col("lu").isNotNull())
        .dropDuplicates(ROW_ID)
    )
    order = F.struct("lu", "file_name", "row_pos")
    return v.groupBy("market_id", utc_date(F.col("lu")).alias("day")).agg(
        F.min_by("p", order).alias("open"),
        F.max("p").alias("high"),
        F.min("p").alias("low"),
        F.max_by("p", order).alias("close"),
        F.count(F.lit(1)).alias("quotes"),
    )


def daily_price_quantiles(market_rows: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 95th percentile of each coin's price per snapshot day.

    ``percentile_approx`` keeps a bounded sketch per group and merges sketches
    across map tasks, so its memory does not grow with a hot coin's quote
    count; with ``accuracy`` a rank error of at most 1/accuracy of the group
    size.
    """
    v = (
        valid_market_rows(market_rows)
        .select(*ROW_ID, "market_id", "snapshot_date", to_double("current_price").alias("p"))
        .dropDuplicates(ROW_ID)
    )
    q = F.percentile_approx("p", [0.5, 0.95], accuracy)
    return (
        v.groupBy("market_id", "snapshot_date")
        .agg(q.alias("q"), F.count(F.lit(1)).alias("quotes"))
        .select("market_id", "snapshot_date", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p95"), "quotes")
    )


def snapshot_diff(market_rows: DataFrame) -> DataFrame:
    """Coins new, dropped, changed or unchanged between the two latest snapshot days.

    The two dates are resolved first and applied as a literal filter; the
    closing quotes of both days then meet in one aggregation per coin
    instead of a self-join.
    """
    days = [r[0] for r in market_rows.select("snapshot_date").distinct().orderBy(F.desc("snapshot_date")).limit(2).collect()]
    latest = days[0] if days else None
    previous = days[1] if len(days) > 1 else None
    close = daily_close(market_rows.where(F.col("snapshot_date").isin(days)))
    on_latest = F.col("snapshot_date") == F.lit(latest)
    on_previous = F.col("snapshot_date") == F.lit(previous)
    per_coin = close.groupBy("market_id").agg(
        F.max(F.when(on_previous, F.col("current_price"))).alias("previous_price"),
        F.max(F.when(on_latest, F.col("current_price"))).alias("latest_price"),
        F.max(F.coalesce(on_previous, F.lit(False))).alias("__p"),
        F.max(F.coalesce(on_latest, F.lit(False))).alias("__l"),
    )
    status = (
        F.when(~F.col("__p"), "new")
        .when(~F.col("__l"), "dropped")
        .when(F.col("previous_price") != F.col("latest_price"), "changed")
        .otherwise("unchanged")
    )
    return per_coin.select("market_id", status.alias("status"), "previous_price", "latest_price")


def category_cap_history(category_rows: DataFrame) -> DataFrame:
    """Per category and snapshot day, the name and market cap of its last staged row."""
    rows = category_rows.where(F.col("category_id").isNotNull())
    last = last_row_per_key(rows, ["category_id", "snapshot_date"], ROW_ID)
    return last.select("category_id", "snapshot_date", "name", to_double("market_cap").alias("market_cap"))


# Delivery reports -----------------------------------------------------------


def late_files(market_rows: DataFrame) -> DataFrame:
    """Files holding quotes older than a quote of the same coin that landed earlier.

    For each (coin, landed_at) the newest quote that landed strictly earlier
    is a running maximum over landing time. It is computed in two levels so
    no window holds all of one coin's files: a running maximum within each
    landing day, and a running maximum of day maxima across days.

    Only landings whose oldest quote is below that maximum can hold late
    rows. Those few landings are the build side of the join back to the
    rows, so it stays small (and adaptive execution can broadcast it) instead
    of shuffling every row against every landing.
    """
    v = (
        valid_market_rows(market_rows)
        .select(*ROW_ID, "market_id", "landed_at", to_instant("last_updated").alias("lu"))
        .where(F.col("lu").isNotNull())
    )
    per_landing = v.groupBy("market_id", "landed_at").agg(
        F.max("lu").alias("landing_max"), F.min("lu").alias("landing_min")
    )
    per_landing = per_landing.withColumn("__day", F.to_date("landed_at"))
    within_day = Window.partitionBy("market_id", "__day").orderBy("landed_at").rowsBetween(Window.unboundedPreceding, -1)
    per_day = per_landing.groupBy("market_id", "__day").agg(F.max("landing_max").alias("day_max"))
    across_days = Window.partitionBy("market_id").orderBy("__day").rowsBetween(Window.unboundedPreceding, -1)
    prior_days = per_day.select("market_id", "__day", F.max("day_max").over(across_days).alias("prior_days_max"))
    flagged = (
        per_landing.withColumn("prior_in_day", F.max("landing_max").over(within_day))
        .join(prior_days, ["market_id", "__day"])
        .select(
            "market_id",
            "landed_at",
            "landing_min",
            F.greatest("prior_in_day", "prior_days_max").alias("prior_max"),
        )
        .where(F.col("landing_min") < F.col("prior_max"))
        .drop("landing_min")
    )
    late = v.join(flagged, ["market_id", "landed_at"]).where(F.col("lu") < F.col("prior_max"))
    lag = F.floor((F.unix_micros("prior_max") - F.unix_micros("lu")) / F.lit(1_000_000)).cast("long")
    return late.groupBy("file_name").agg(
        F.min("landed_at").alias("landed_at"),
        F.count_distinct("row_pos").alias("late_rows"),
        F.max(lag).alias("max_lag_seconds"),
    )


def duplicate_deliveries(market_rows: DataFrame) -> DataFrame:
    """Files whose rows arrived more than once, with the number of deliveries."""
    per_file = market_rows.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("total_rows"), F.count_distinct("row_pos").alias("distinct_rows")
    )
    return per_file.where(F.col("total_rows") > F.col("distinct_rows")).select(
        "file_name", "total_rows", "distinct_rows", F.floor(F.col("total_rows") / F.col("distinct_rows")).cast("long").alias("deliveries")
    )


def orphan_holdings(stg_up_coins: DataFrame, stg_users: DataFrame, market_rows: DataFrame) -> DataFrame:
    """Holdings whose user or coin is unknown, once per (user, coin) pair, with their count."""
    pairs = stg_up_coins.groupBy("username", "market_id").agg(F.count(F.lit(1)).alias("holdings"))
    users = stg_users.select("username").where(F.col("username").isNotNull()).distinct().withColumn("__u", F.lit(True))
    coins = market_rows.select("market_id").where(F.col("market_id").isNotNull()).distinct().withColumn("__c", F.lit(True))
    j = salted_join(pairs.join(users, "username", "left"), coins, ["market_id"], "left")
    reason = (
        F.when(F.col("__u").isNull() & F.col("__c").isNull(), "both")
        .when(F.col("__u").isNull(), "unknown_user")
        .when(F.col("__c").isNull(), "unknown_coin")
    )
    return j.select("username", "market_id", reason.alias("reason"), "holdings").where(F.col("reason").isNotNull())


def snapshot_labels(market_rows: DataFrame, venue_rows: DataFrame, category_rows: DataFrame) -> DataFrame:
    """Each staged (feed, day) with its label and number of files."""
    feeds = (
        market_rows.select(F.lit("market").alias("feed"), "snapshot_date", "file_name")
        .unionByName(
            venue_rows.select(
                F.when(F.col("exchange_type") == "spot", "exchange")
                .when(F.col("exchange_type") == "derivatives", "derivatives")
                .alias("feed"),
                "snapshot_date",
                "file_name",
            ).where(F.col("feed").isNotNull())
        )
        .unionByName(category_rows.select(F.lit("category").alias("feed"), "snapshot_date", "file_name"))
    )
    per_day = feeds.groupBy("feed", "snapshot_date").agg(F.count_distinct("file_name").alias("files"))
    return per_day.select("feed", "snapshot_date", snapshot_label("feed", "snapshot_date").alias("label"), "files")


def link_keys(stg_coin_category: DataFrame) -> DataFrame:
    """Each coin-category link with its rebuilt key and whether it equals the stored key."""
    key = bridge_key("coin_id", "category_id")
    return stg_coin_category.select(
        "coin_category_id",
        "coin_id",
        "category_id",
        key.alias("bridge_key"),
        (key == F.col("coin_category_id")).alias("consistent"),
    )


def dedupe_links(stg_coin_category: DataFrame) -> DataFrame:
    """One row per link key; the greatest active, the smallest non-NULL ids."""
    return stg_coin_category.groupBy("coin_category_id").agg(
        F.min("category_id").alias("category_id"), F.min("coin_id").alias("coin_id"), F.max("active").alias("active")
    )


# Jobs over a warehouse folder --------------------------------------------


def market_daily_close(spark: SparkSession, root: str) -> DataFrame:
    """Closing quote of each coin on each snapshot day."""
    return daily_close(read_table(spark, root, "market_rows"))


def market_daily_ohlc(spark: SparkSession, root: str) -> DataFrame:
    """Daily open, high, low, close and quote count of each coin."""
    return daily_ohlc(read_table(spark, root, "market_rows"))


def daily_price_quantiles_approx(spark: SparkSession, root: str) -> DataFrame:
    """Approximate daily median and 95th percentile of each coin's price."""
    return daily_price_quantiles(read_table(spark, root, "market_rows"))


def market_snapshot_diff(spark: SparkSession, root: str) -> DataFrame:
    """Coins that appeared, disappeared or changed price between the two latest days."""
    return snapshot_diff(read_table(spark, root, "market_rows"))


def category_market_cap_history(spark: SparkSession, root: str) -> DataFrame:
    """Daily market cap of each category."""
    return category_cap_history(read_table(spark, root, "category_rows"))


def late_file_report(spark: SparkSession, root: str) -> DataFrame:
    """Staged market files that landed after newer quotes of their coins."""
    return late_files(read_table(spark, root, "market_rows"))


def duplicate_delivery_report(spark: SparkSession, root: str) -> DataFrame:
    """Staged market files delivered more than once."""
    return duplicate_deliveries(read_table(spark, root, "market_rows"))


def holding_orphans(spark: SparkSession, root: str) -> DataFrame:
    """Holdings pointing to an unknown user or a never-delivered coin."""
    return orphan_holdings(
        read_table(spark, root, "stg_up_coins"), read_table(spark, root, "stg_users"), read_table(spark, root, "market_rows")
    )


def snapshot_label_report(spark: SparkSession, root: str) -> DataFrame:
    """Label and file count of each staged snapshot."""
    return snapshot_labels(
        read_table(spark, root, "market_rows"), read_table(spark, root, "venue_rows"), read_table(spark, root, "category_rows")
    )


def bridge_key_check(spark: SparkSession, root: str) -> DataFrame:
    """Rebuilt coin-category link keys checked against the stored keys."""
    return link_keys(read_table(spark, root, "stg_coin_category"))


def dedupe_coin_category(spark: SparkSession, root: str) -> DataFrame:
    """Repeated coin-category links collapsed to one row per key."""
    return dedupe_links(read_table(spark, root, "stg_coin_category"))


# Reference SQL (DuckDB) ---------------------------------------------------

_VALID = f"(SELECT *, {sql_instant('last_updated')} AS lu FROM market_rows WHERE {SQL_MARKET_VALID})"

MARKET_DAILY_CLOSE_SQL = f"""
SELECT market_id, snapshot_date, {sql_double('current_price')} AS current_price,
       {sql_double('market_cap')} AS market_cap, {sql_double('total_volume')} AS total_volume, lu AS last_updated
FROM {_VALID}
QUALIFY row_number() OVER (PARTITION BY market_id, snapshot_date
                           ORDER BY lu DESC NULLS LAST, file_name DESC, row_pos DESC) = 1
"""

MARKET_DAILY_OHLC_SQL = f"""
WITH v AS (
  SELECT DISTINCT ON (file_name, row_pos) file_name, row_pos, market_id, lu, {sql_double('current_price')} AS p
  FROM {_VALID} WHERE lu IS NOT NULL
)
SELECT market_id, CAST(lu AS DATE) AS day,
       arg_min(p, (lu, file_name, row_pos)) AS open, max(p) AS high, min(p) AS low,
       arg_max(p, (lu, file_name, row_pos)) AS close, count(*) AS quotes
FROM v GROUP BY market_id, CAST(lu AS DATE)
"""

MARKET_SNAPSHOT_DIFF_SQL = f"""
WITH days AS (SELECT DISTINCT snapshot_date AS d FROM market_rows),
l AS (SELECT max(d) AS d FROM days),
p AS (SELECT max(d) AS d FROM days WHERE d < (SELECT d FROM l)),
close AS (
  SELECT market_id, snapshot_date, {sql_double('current_price')} AS price FROM {_VALID}
  WHERE snapshot_date IN ((SELECT d FROM l), (SELECT d FROM p))
  QUALIFY row_number() OVER (PARTITION BY market_id, snapshot_date
                             ORDER BY lu DESC NULLS LAST, file_name DESC, row_pos DESC) = 1
),
cur AS (SELECT market_id, price FROM close WHERE snapshot_date = (SELECT d FROM l)),
prev AS (SELECT market_id, price FROM close WHERE snapshot_date = (SELECT d FROM p))
SELECT coalesce(prev.market_id, cur.market_id) AS market_id,
       CASE WHEN prev.market_id IS NULL THEN 'new' WHEN cur.market_id IS NULL THEN 'dropped'
            WHEN prev.price <> cur.price THEN 'changed' ELSE 'unchanged' END AS status,
       prev.price AS previous_price, cur.price AS latest_price
FROM prev FULL OUTER JOIN cur ON prev.market_id = cur.market_id
"""

CATEGORY_MARKET_CAP_HISTORY_SQL = f"""
SELECT category_id, snapshot_date, name, {sql_double('market_cap')} AS market_cap
FROM category_rows WHERE category_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY category_id, snapshot_date ORDER BY file_name DESC, row_pos DESC) = 1
"""

LATE_FILE_REPORT_SQL = f"""
WITH v AS (SELECT file_name, row_pos, market_id, landed_at, lu FROM {_VALID} WHERE lu IS NOT NULL),
late AS (
  SELECT a.file_name, a.row_pos, a.landed_at, a.lu, max(b.lu) AS newer
  FROM v a JOIN v b ON a.market_id = b.market_id AND b.landed_at < a.landed_at AND b.lu > a.lu
  GROUP BY a.file_name, a.row_pos, a.landed_at, a.lu
)
SELECT file_name, min(landed_at) AS landed_at, count(DISTINCT row_pos) AS late_rows,
       max(CAST(floor((epoch_us(newer) - epoch_us(lu)) / 1000000.0) AS BIGINT)) AS max_lag_seconds
FROM late GROUP BY file_name
"""

DUPLICATE_DELIVERY_REPORT_SQL = """
SELECT file_name, count(*) AS total_rows, count(DISTINCT row_pos) AS distinct_rows,
       CAST(floor(count(*) / count(DISTINCT row_pos)) AS BIGINT) AS deliveries
FROM market_rows GROUP BY file_name HAVING count(*) > count(DISTINCT row_pos)
"""

HOLDING_ORPHANS_SQL = """
WITH pairs AS (SELECT username, market_id, count(*) AS holdings FROM stg_up_coins GROUP BY ALL),
f AS (
  SELECT p.*, EXISTS (SELECT 1 FROM stg_users u WHERE u.username = p.username) AS uk,
         EXISTS (SELECT 1 FROM market_rows m WHERE m.market_id = p.market_id) AS ck
  FROM pairs p
)
SELECT username, market_id,
       CASE WHEN NOT uk AND NOT ck THEN 'both' WHEN NOT uk THEN 'unknown_user' ELSE 'unknown_coin' END AS reason,
       holdings
FROM f WHERE NOT (uk AND ck)
"""

SNAPSHOT_LABEL_SQL = """
WITH f AS (
  SELECT 'market' AS feed, snapshot_date, file_name FROM market_rows
  UNION ALL
  SELECT CASE exchange_type WHEN 'spot' THEN 'exchange' WHEN 'derivatives' THEN 'derivatives' END,
         snapshot_date, file_name FROM venue_rows
  UNION ALL
  SELECT 'category', snapshot_date, file_name FROM category_rows
)
SELECT feed, snapshot_date, feed || '_' || strftime(snapshot_date, '%Y_%m_%d') AS label,
       count(DISTINCT file_name) AS files
FROM f WHERE feed IS NOT NULL GROUP BY feed, snapshot_date
"""

BRIDGE_KEY_SQL = """
SELECT coin_category_id, coin_id, category_id, coin_id || '_' || category_id AS bridge_key,
       (coin_id || '_' || category_id) = coin_category_id AS consistent
FROM stg_coin_category
"""

DEDUPE_COIN_CATEGORY_SQL = """
SELECT coin_category_id, min(category_id) AS category_id, min(coin_id) AS coin_id, max(active) AS active
FROM stg_coin_category GROUP BY coin_category_id
"""
