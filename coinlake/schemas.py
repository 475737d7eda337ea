"""Table and feed specifications.

Each feed and table is described once, as data: its columns, types, key and
the names its source uses. Jobs are written against these specifications
instead of repeating a projection per feed.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

# Numeric market fields, in table order, with the feed's long names where they
# differ: the feed says "percentage", the tables say "percent".
MARKET_NUMERIC_FIELDS = [
    "current_price",
    "market_cap",
    "market_cap_rank",
    "total_volume",
    "high_24h",
    "low_24h",
    "price_change_24h",
    "price_change_percent_24h",
    "market_cap_change_24h",
    "market_cap_change_percent_24h",
    "circulating_supply",
    "total_supply",
    "max_supply",
    "ath",
    "ath_change_percent",
    "atl",
    "atl_change_percent",
]
MARKET_INSTANT_FIELDS = ["ath_date", "atl_date", "last_updated"]
MARKET_INT_FIELDS = ["market_cap_rank"]
MARKET_TEXT_FIELDS = ["market_id", "market_symbol", "market_name", "image"]

# Market table columns, in table order.
MARKET_COLUMNS = [
    "market_id",
    "market_symbol",
    "market_name",
    "image",
    "current_price",
    "market_cap",
    "market_cap_rank",
    "total_volume",
    "high_24h",
    "low_24h",
    "price_change_24h",
    "price_change_percent_24h",
    "market_cap_change_24h",
    "market_cap_change_percent_24h",
    "circulating_supply",
    "total_supply",
    "max_supply",
    "ath",
    "ath_change_percent",
    "ath_date",
    "atl",
    "atl_change_percent",
    "atl_date",
    "last_updated",
]

# Feed field name -> market table column name, for the fields that are renamed.
MARKET_FEED_RENAMES = {
    "id": "market_id",
    "symbol": "market_symbol",
    "name": "market_name",
    "price_change_percentage_24h": "price_change_percent_24h",
    "market_cap_change_percentage_24h": "market_cap_change_percent_24h",
    "ath_change_percentage": "ath_change_percent",
    "atl_change_percentage": "atl_change_percent",
}

# Market fields that the market rule set checks with the numeric rule.
MARKET_CHECKED_NUMERIC = ["current_price", "market_cap", "market_cap_rank", "total_volume", "high_24h", "low_24h"]


def market_column_type(name: str) -> T.DataType:
    if name in MARKET_INT_FIELDS:
        return T.IntegerType()
    if name in MARKET_NUMERIC_FIELDS:
        return T.DoubleType()
    if name in MARKET_INSTANT_FIELDS:
        return T.TimestampType()
    return T.StringType()


@dataclass(frozen=True)
class TableSpec:
    """A table: its columns in order, their Spark types and its key."""

    name: str
    ddl: str
    key: tuple[str, ...] = field(default_factory=tuple)

    @property
    def schema(self) -> T.StructType:
        return T.StructType.fromDDL(self.ddl)

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]


_MARKET_DDL = ", ".join(f"{c} {market_column_type(c).simpleString()}" for c in MARKET_COLUMNS)

# Trading tables.
COINS = TableSpec("coins", "id string, symbol string, name string, image string", ("id",))
MARKET = TableSpec("market", _MARKET_DDL, ("market_id",))
COIN_CATEGORY = TableSpec(
    "coin_category", "coin_category_id string, category_id string, coin_id string, active int", ("coin_category_id",)
)
EXCHANGE_TYPE = TableSpec(
    "exchange_type", "exch_type_id int, exch_type_name string, exch_type_value string", ("exch_type_id",)
)
DERIVATIVES = TableSpec(
    "derivatives",
    "id string, name string, image string, open_interest_btc double, trade_volume_24h_btc double, "
    "year_established int, country string, url string, exchange_type string",
    ("id",),
)
EXCHANGE = TableSpec(
    "exchange",
    "id string, name string, year_established int, country string, url string, image string, "
    "trust_score int, trust_score_rank int, trade_volume_24h_btc double, exchange_type string",
    ("id",),
)
CATEGORY = TableSpec(
    "category", "category_id string, name string, market_cap double, updated_at timestamp", ("category_id",)
)
DERIVATIVE_TICKERS = TableSpec(
    "derivative_tickers",
    "market string, symbol string, index_id string, contract_type string, price double, price_percent_change_24h double, "
    "index_price double, basis double, spread double, funding_rate double, open_interest double, volume_24h double, "
    "last_traded_at timestamp, expired_at timestamp, quoted_at timestamp",
    ("market", "symbol"),
)
COIN_EXCHANGE = TableSpec(
    "coin_exchange", "coin_exchange_id string, exchange_id string, coin_id string", ("coin_exchange_id",)
)

# Portfolio tables. No password column: passwords are never stored.
USERS = TableSpec("users", "username string, portfolio_id string", ("username",))
UP_COINS = TableSpec(
    "up_coins", "username string, market_id string, market_name string, current_price double, image string"
)

# Operational data store tables. Their keys are merge keys, not constraints.
ODS_USERS = TableSpec("ods_users", "user_id string, user_name string, updated_date date", ("user_id",))
ODS_CATEGORY = TableSpec(
    "ods_category", "category_id string, category_name string, market_cap double, updated_date date", ("category_id",)
)
ODS_MARKET_ORDER = TableSpec(
    "ods_market_order",
    "mo_id string, mo_symbol string, mo_name string, mo_price double, market_cap double, market_rank int, "
    "current_supply double, total_supply double, last_updated date",
    ("mo_id",),
)
ODS_COIN_ASSETS = TableSpec(
    "ods_coin_assets",
    "coin_asset_id string, market_name string, category_id string, user_id string, coin_id string, updated_date date",
    ("coin_asset_id",),
)

TRADING_TABLES = [COINS, MARKET, COIN_CATEGORY, EXCHANGE_TYPE, DERIVATIVES, EXCHANGE, CATEGORY, COIN_EXCHANGE]
PORTFOLIO_TABLES = [USERS, UP_COINS]
ODS_TABLES = [ODS_USERS, ODS_CATEGORY, ODS_MARKET_ORDER, ODS_COIN_ASSETS]
ALL_TABLES = TRADING_TABLES + PORTFOLIO_TABLES + ODS_TABLES

# The two exchange types and their descriptions, as the trading schema seeds them.
EXCHANGE_TYPE_ROWS = [
    (1, "spot", "direct coins/tokens currency etc."),
    (2, "derivatives", "futures/options/etf and index form of assets"),
]

# Staged market rows: position, provenance and every market field as text.
MARKET_ROWS_DDL = (
    "file_name string, row_pos bigint, snapshot_date date, landed_at timestamp, "
    + ", ".join(f"{c} string" for c in MARKET_COLUMNS)
)
