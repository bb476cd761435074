"""Builders of small inputs. All coins, markets and prices are made up for the tests."""

import json
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tickloom.schema import RESPONSE_SCHEMA, TICK_SCHEMA, TICKER_FIELDS

NOON = datetime(2025, 2, 10, 12, tzinfo=UTC)
MICROSECOND = timedelta(microseconds=1)

_NUMERIC_COLUMNS = {field.column for field in TICKER_FIELDS if field.is_number}


def at_minute(offset: float, day: int = 0) -> datetime:
    """An instant some minutes and days after ``NOON``."""
    return NOON + timedelta(days=day, minutes=offset)


def day(offset: int = 0) -> date:
    """A date some days after that of ``NOON``."""
    return at_minute(0, offset).date()


def make_daily_ticks(*prices, **fields) -> list[dict]:
    """One tick a day, from ``NOON`` on."""
    return [
        tick(at_minute(0, offset), price, **fields)
        for offset, price in enumerate(prices)
    ]


def windows(*prices, **fields) -> list[dict]:
    """One tick per five-minute window, from ``NOON`` on."""
    return [
        tick(at_minute(5 * offset), price, **fields)
        for offset, price in enumerate(prices)
    ]


def tick(timestamp: datetime | None, price=100, volume=10, **fields) -> dict:
    row = {
        "base": "AAA",
        "target": "USD",
        "market_name": "Alpha",
        "market_identifier": "alpha",
    }
    row |= {"timestamp": timestamp, "last_price": price, "volume": volume, **fields}
    return {
        k: Decimal(str(v)) if k in _NUMERIC_COLUMNS and v is not None else v
        for k, v in row.items()
    }


def ticker(timestamp: datetime = NOON, **fields) -> dict:
    times = dict.fromkeys(
        ("timestamp", "last_traded_at", "last_fetch_at"), timestamp.isoformat()
    )
    market = {"name": "Alpha", "identifier": "alpha"}
    return {
        "base": "AAA",
        "target": "USD",
        "market": market,
        "last": 100,
        **times,
        **fields,
    }


def response(number: int, body: list | str | None, **fields) -> dict:
    """A response with a list of tickers, or with any other body."""
    text = (
        json.dumps({"name": "Made up", "tickers": body})
        if isinstance(body, list)
        else body
    )
    row = {
        "response_id": number,
        "run_id": number,
        "coin_id": "aaa",
        "fetched_at": NOON,
    }
    return row | {"http_status": 200, "body": text, **fields}


def make_arrow_table(rows: list[dict], schema: StructType | str) -> pa.Table:
    columns = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return pa.Table.from_pylist(rows, to_arrow_schema(columns))


def make_df(rows: list[dict], schema: StructType | str) -> DataFrame:
    return SparkSession.active().createDataFrame(make_arrow_table(rows, schema), schema)


def ticks(*rows: dict, first_id: int = 1) -> DataFrame:
    """A tick table. Rows without an id are numbered in the order given."""
    return make_df(
        [{"id": number, **row} for number, row in enumerate(rows, first_id)],
        TICK_SCHEMA,
    )


def make_responses_df(*rows: dict) -> DataFrame:
    return make_df(list(rows), RESPONSE_SCHEMA)
