"""Register users and seed their portfolios from the stream of sign-in requests.

Each micro-batch finds signed-in usernames that are not registered yet
(neither in the users export nor registered by an earlier batch), draws
their starter portfolios from the market table, appends the holdings and
then the users. Holdings go first, and users who already have some get no
others: if a batch stops between the two writes, its replay only
registers the users, even if the market table has changed since. A user registered in an earlier batch is known and
gets no second portfolio; a request logged twice changes nothing.

The numbered market offer is computed once per run and checkpointed to the
shared checkpoint folder, so batches do not recompute it from the staged
rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from coinlake.operators.sampling import draw_distinct_per_group, materialized, number_rows
from coinlake.plans.portfolio import DEFAULT_SEED, STARTER_COINS, market_offer, signed_in_usernames
from coinlake.schemas import UP_COINS, USERS
from coinlake.sources.files import path_exists

LOGIN_DDL = "request_id bigint, username string, requested_at timestamp"
LOGIN_SCHEMA = LOGIN_DDL


def _paths(out_root: str) -> tuple[str, str]:
    root = out_root.rstrip("/")
    return f"{root}/users", f"{root}/up_coins"


def registration_batch(
    spark: SparkSession,
    batch: DataFrame,
    users: DataFrame,
    numbered_offer: DataFrame,
    out_root: str,
    seed: int = DEFAULT_SEED,
) -> None:
    users_path, holdings_path = _paths(out_root)
    known = users.select("username")
    if path_exists(spark, users_path):
        known = known.unionByName(spark.read.schema(USERS.ddl).parquet(users_path).select("username"))
    new = signed_in_usernames(batch).join(known.distinct(), "username", "left_anti").checkpoint(eager=True)
    without = new
    if path_exists(spark, holdings_path):
        without = new.join(spark.read.schema(UP_COINS.ddl).parquet(holdings_path).select("username"), "username", "left_anti")
    drawn = draw_distinct_per_group(without, "username", numbered_offer, STARTER_COINS, seed).select(*UP_COINS.columns)
    drawn.write.mode("append").parquet(holdings_path)
    new.withColumn("portfolio_id", F.lit(None).cast("string")).select(*USERS.columns).write.mode("append").parquet(users_path)


def start_login_registration(
    spark: SparkSession,
    requests_path: str,
    users: DataFrame,
    market_rows: DataFrame,
    out_root: str,
    checkpoint: str,
    seed: int = DEFAULT_SEED,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    numbered = materialized(number_rows(market_offer(market_rows), "market_id"))
    reader = spark.readStream.schema(LOGIN_SCHEMA).format("parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    writer = (
        reader.load(requests_path)
        .writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(lambda df, batch_id: registration_batch(df.sparkSession, df, users, numbered, out_root, seed))
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def seeded_holdings(spark: SparkSession, out_root: str) -> DataFrame:
    _, holdings_path = _paths(out_root)
    if not path_exists(spark, holdings_path):
        return spark.createDataFrame([], UP_COINS.schema)
    return spark.read.schema(UP_COINS.ddl).parquet(holdings_path).select(*UP_COINS.columns)


def registered_users(spark: SparkSession, out_root: str) -> DataFrame:
    users_path, _ = _paths(out_root)
    if not path_exists(spark, users_path):
        return spark.createDataFrame([], USERS.schema)
    return spark.read.schema(USERS.ddl).parquet(users_path).select(*USERS.columns)


def run_to_completion(
    spark: SparkSession, requests_path: str, users: DataFrame, market_rows: DataFrame, out_root: str, checkpoint: str, **kwargs
) -> DataFrame:
    query = start_login_registration(spark, requests_path, users, market_rows, out_root, checkpoint, **kwargs)
    query.awaitTermination()
    return seeded_holdings(spark, out_root)
