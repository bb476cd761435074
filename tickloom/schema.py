"""Tick data model. Parsing, validation and all storage schemas derive from ``TICKER_FIELDS``."""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DecimalType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TEXT = StringType()
FLAG = BooleanType()
TIME = TimestampType()
PRICE = DecimalType(20, 8)
VOLUME = DecimalType(30, 8)
SPREAD = DecimalType(10, 6)

MAX_TEXT_LENGTH = 500
UNBOUNDED_TEXT_COLUMNS = ("trade_url",)

# A series is the unit of charting and monitoring; a snapshot is one observation of one market.
SERIES_KEY = ("base", "target", "market_name")
SNAPSHOT_KEY = ("base", "target", "market_identifier", "timestamp")


class TickerField(NamedTuple):
    """A tick column's name, dotted source path in the ticker object, and storage type."""

    column: str
    path: str
    type: DataType

    @property
    def is_number(self) -> bool:
        return isinstance(self.type, DecimalType)


# Fields of the provider's ticker object, in tick table column order.
TICKER_FIELDS = (
    TickerField("base", "base", TEXT),
    TickerField("target", "target", TEXT),
    TickerField("market_name", "market.name", TEXT),
    TickerField("market_identifier", "market.identifier", TEXT),
    TickerField("has_trading_incentive", "market.has_trading_incentive", FLAG),
    TickerField("last_price", "last", PRICE),
    TickerField("volume", "volume", VOLUME),
    TickerField("converted_last_btc", "converted_last.btc", PRICE),
    TickerField("converted_last_eth", "converted_last.eth", PRICE),
    TickerField("converted_last_usd", "converted_last.usd", PRICE),
    TickerField("converted_last_usd_v2", "converted_last.usd_v2", PRICE),
    TickerField("converted_volume_btc", "converted_volume.btc", VOLUME),
    TickerField("converted_volume_eth", "converted_volume.eth", VOLUME),
    TickerField("converted_volume_usd", "converted_volume.usd", VOLUME),
    TickerField("converted_volume_usd_v2", "converted_volume.usd_v2", VOLUME),
    TickerField("trust_score", "trust_score", TEXT),
    TickerField("bid_ask_spread_percentage", "bid_ask_spread_percentage", SPREAD),
    TickerField("timestamp", "timestamp", TIME),
    TickerField("last_traded_at", "last_traded_at", TIME),
    TickerField("last_fetch_at", "last_fetch_at", TIME),
    TickerField("is_anomaly", "is_anomaly", FLAG),
    TickerField("is_stale", "is_stale", FLAG),
    TickerField("trade_url", "trade_url", TEXT),
    TickerField("coin_id", "coin_id", TEXT),
    TickerField("target_coin_id", "target_coin_id", TEXT),
)
NESTED_OBJECTS = tuple(
    dict.fromkeys(f.path.split(".")[0] for f in TICKER_FIELDS if "." in f.path)
)

TICK_SCHEMA = StructType(
    [
        StructField("id", LongType()),
        *(StructField(f.column, f.type) for f in TICKER_FIELDS),
    ]
)
TICK_COLUMNS = tuple(TICK_SCHEMA.names)


def build_ticker_type(get_type: Callable[[TickerField], str]) -> str:
    """Build the DDL for the nested ticker struct, with leaf types given by ``get_type``."""
    members: dict[str, str | list[str]] = {}
    for field in TICKER_FIELDS:
        parent, _, leaf = field.path.rpartition(".")
        if parent:
            members.setdefault(parent, []).append(f"`{leaf}`: {get_type(field)}")
        else:
            members[leaf] = get_type(field)
    field_definitions = (
        f"`{name}`: {member if isinstance(member, str) else 'struct<' + ', '.join(member) + '>'}"
        for name, member in members.items()
    )
    return f"struct<{', '.join(field_definitions)}>"


def _get_fetched_type(field: TickerField) -> str:
    if field.is_number:
        return "double"
    return "boolean" if field.type == FLAG else "string"


RESPONSE_SCHEMA = (
    "response_id bigint, run_id bigint, coin_id string, fetched_at timestamp, "
    "http_status int, body string"
)
FETCH_BATCH_SCHEMA = (
    "batch_id bigint, fetched_at timestamp, "
    f"coins array<struct<coin_id: string, tickers: array<{build_ticker_type(_get_fetched_type)}>>>"
)
TRACKED_COIN_SCHEMA = "coin_id string, symbol string"
MONITOR_RUN_SCHEMA = (
    "attempt_id bigint, scheduled_at timestamp, try_number int, started_at timestamp"
)
