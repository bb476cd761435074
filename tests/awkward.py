"""Small synthetic test dataset with ties, nulls, duplicates, boundary values and malformed text."""

import json
from datetime import UTC, datetime, timedelta
from pathlib import Path
from random import Random

import pyarrow.parquet as pq

from tests.building import (
    MICROSECOND,
    make_arrow_table,
    at_minute,
    response,
    tick,
    ticker,
)
from tickloom.sources.dataset import SCHEMAS, get_table_location

# The data is skewed: the first series holds over a third of the ticks.
_SERIES = [("VNTX", "USD", "Alpha", "alpha")] * 6 + [
    ("VNTX", "USD", "alpha ", "alpha"),
    ("VNTX", "USD", None, None),
    ("VNTX", "USD", "None", "none"),
    ("VNTX", "ELQR", 'B|"é\\', "beta"),
    ("ELQR", "USD", "", ""),
    ("ELQR", "USD", "Alpha", "alpha"),
    ("007", "VNTX", "Alpha", "alpha"),
    ("", "007", "Gamma", "gamma"),
    ("vntx", "A/B:C.D=%", "Gamma", "gamma"),
]
_PRICES = [
    100,
    100,
    100,
    102,
    98,
    "101.99996",
    "104.04",
    51,
    150,
    0,
    -100,
    "0.00000001",
]
_VOLUMES = [10, 10, "10.2", "9.8", "10.199996", 0, 7, "123456789012345.12345678"]
_START = datetime(2025, 2, 3, tzinfo=UTC)
_DAYS = 34


def write_tables(data_dir: Path, **tables: list[dict]) -> str:
    """Write every table to ``data_dir`` as Parquet. Omitted tables are written empty."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), schema),
            get_table_location(str(data_dir), name),
        )
    return str(data_dir)


def write_edge_case_tables(data_dir: Path, seed: int = 0) -> str:
    rng = Random(seed)
    rows = _random_ticks(rng)
    existing_ticks = [row for row in rows if rng.random() < 0.9]
    new_ticks = rng.sample(rows[-600:], 200) + rng.sample(rows[:50], 10)
    new_ticks = [{**row, "is_stale": True, "volume": None} for row in new_ticks]
    start_times = [
        None,
        *(_random_timestamp(rng, rng.randrange(_DAYS)) for _ in range(40)),
    ]
    start_times += [_START + timedelta(days=_DAYS - 1, hours=2, minutes=10)] * 2
    return write_tables(
        data_dir,
        ticks=rng.sample(existing_ticks, len(existing_ticks)),
        new_ticks=new_ticks + new_ticks[:30],
        api_responses=[
            _random_response(rng, response_id)
            for response_id in rng.sample(range(500), 120)
        ],
        fetch_batches=[_random_batch(rng, batch_id) for batch_id in range(30)],
        tracked_coins=[
            {"coin_id": c} for c in ("VNTX", "VNTX", "ELQR", "007", "a/b c", "gone")
        ],
        monitor_runs=[
            _make_attempt(attempt_id, start)
            for attempt_id, start in enumerate(start_times)
        ],
    )


def _random_timestamp(rng: Random, day: int) -> datetime:
    """Return a timestamp near 00:00 or 02:00 UTC, often exactly on a window boundary."""
    boundary = timedelta(days=day, minutes=rng.choice([*range(-15, 30, 5), 120, 125]))
    offset = rng.choice(
        [timedelta(0), -MICROSECOND, timedelta(seconds=rng.randrange(300))]
    )
    return _START + boundary + offset


def _random_ticks(rng: Random) -> list[dict]:
    rows = []
    for day in (day for day in range(_DAYS) for _ in range(80)):
        base, target, name, identifier = rng.choice(_SERIES)
        timestamp = _random_timestamp(rng, max(0, day - (rng.random() < 0.05)))
        price = 7 if base == "007" and day % 9 else rng.choice(_PRICES)
        row = tick(
            timestamp,
            price,
            rng.choice(_VOLUMES),
            market_name=name,
            market_identifier=identifier,
            has_trading_incentive=day % 10 > 6,
            converted_last_usd=rng.choice([price, price, 10000, 10200]),
            converted_volume_usd=rng.choice(_VOLUMES),
            bid_ask_spread_percentage=rng.randrange(-5, 300) / 100,
            trust_score=rng.choice(["green", "yellow", "red", "Green"]),
            last_fetch_at=timestamp
            + timedelta(minutes=rng.choice([0, 0, 0, -1, 5, 60])),
            is_anomaly=rng.random() < 0.1,
            is_stale=rng.random() < 0.1,
            coin_id=base,
            target_coin_id=None if target == "USD" else target,
        )
        row = {column: value for column, value in row.items() if rng.random() > 0.04}
        rows += [{**row, "base": base, "target": target}] * rng.choice([1, 1, 1, 2, 5])
    # IDs start negative and have large gaps, so they cross every boundary used to bucket them.
    return [{**row, "id": (n - 100) * n * 700_001} for n, row in enumerate(rows, 51)]


def _make_attempt(attempt_id: int, start: datetime | None) -> dict:
    scheduled_at = _START + ((start or _START) - _START) // timedelta(
        minutes=5
    ) * timedelta(minutes=5)
    return {
        "attempt_id": attempt_id,
        "scheduled_at": scheduled_at,
        "try_number": 1,
        "started_at": start,
    }


def _random_ticker(rng: Random, invalid_overrides: list[dict]) -> dict | None:
    base, target, name, identifier = rng.choice(_SERIES)
    market = {"name": name, "identifier": identifier}
    payload = ticker(_random_timestamp(rng, 0), base=base, target=target, market=market)
    payload |= {
        "last": float(rng.choice(_PRICES)),
        "volume": rng.choice([10.0, 10.2, None]),
    }
    if rng.random() < 0.02:
        return None
    return payload | (rng.choice(invalid_overrides) if rng.random() < 0.2 else {})


_INVALID_OVERRIDES = [
    {"base": None},
    {"market": None},
    {"is_stale": None},
    {"is_anomaly": True},
    {"timestamp": "2025-02-30T00:00:00+00:00"},
    {"timestamp": "2025-02-02T19:05:00-05:00"},
    {"last_traded_at": "2025-02-03T00:05:00"},
    {"last_fetch_at": "soon"},
    {"last": 1e12},
    {"trust_score": "x" * 501},
    {"converted_last": {"usd": 1.5e-8, "btc": None}},
]
_INVALID_JSON_OVERRIDES = [
    *_INVALID_OVERRIDES,
    {"last": "102"},
    {"volume": "n/a"},
    {"is_stale": 1},
    {"extra": {"a": [1]}},
]


def _random_response(rng: Random, response_id: int) -> dict:
    tickers = [
        _random_ticker(rng, _INVALID_JSON_OVERRIDES) for _ in range(rng.randrange(8))
    ]
    malformed_bodies = [
        None,
        "",
        "<html>",
        "[]",
        '{"tickers": null}',
        json.dumps({"tickers": tickers})[:-1],
    ]
    return response(
        response_id,
        tickers if rng.random() < 0.85 else rng.choice(malformed_bodies),
        run_id=response_id // 10,
        coin_id=rng.choice(["VNTX", "vntx", "007", "a/b c"]),
        fetched_at=_random_timestamp(rng, rng.randrange(2)),
        http_status=200 if rng.random() < 0.95 else 429,
    )


def _random_batch(rng: Random, batch_id: int) -> dict:
    def make_coin() -> dict | None:
        tickers = [
            _random_ticker(rng, _INVALID_OVERRIDES) for _ in range(rng.randrange(8))
        ]
        return rng.choice(
            [None, {"tickers": None}, *[{"coin_id": "a", "tickers": tickers}] * 5]
        )

    coins = [make_coin() for _ in range(rng.randrange(4))] if batch_id else None
    return {
        "batch_id": batch_id,
        "fetched_at": at_minute(rng.randrange(9)),
        "coins": coins,
    }
