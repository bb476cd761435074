"""Fuzz test of ticker validation against a brute-force reference, using corrupted responses."""

import json
import re
from datetime import UTC, datetime
from decimal import ROUND_HALF_UP, Context, Decimal
from random import Random

from tests.building import response, make_responses_df, ticker
from tests.comparing import assert_same_rows
from tickloom.operators.tickers import VALID, check_tickers
from tickloom.schema import FLAG, TICKER_FIELDS, TIME, TickerField
from tickloom.workspace import checkpoint_dataframe

VALUES = """null true 0 -0.0 12 1e2147483647 1e-2147483647 1E+11 9.9999999999e11 1e12 0.000000005
    10000 1e22 "" "7" "-1.5e3" "1.2.3" "Infinity" "true" "{" [] {} {"usd":1e-8} "2025-02-10"
    "2024-02-29T23:59:59.5-11:00" "2025-02-29T00:00:00Z" "é\\n\\u0000" NaN 01 1. +1""".split()


class RawJsonNumber(str):
    """A JSON number preserved as its original text."""


def generate_fuzzed_bodies(count: int) -> list[str]:
    rng, bodies = Random(0), []
    for _ in range(count):
        field = rng.choice(TICKER_FIELDS)
        value = rng.choice(VALUES)
        parent, _, leaf = field.path.rpartition(".")
        overrides = {parent: {leaf: "@"}} if parent else {leaf: "@"}
        body = json.dumps(
            {"tickers": [ticker(), ticker() | overrides]}, indent=rng.choice([0, 2])
        )
        body = body.replace('"@"', value)
        if rng.random() < 0.3:
            offset = rng.choice(
                [match.start() for match in re.finditer(r"[][{},\n]|$", body)]
            )
            body = body[:offset] + rng.choice(["", *'[]{},:"\\ ']) + body[offset + 1 :]
        bodies.append(body)
    return bodies


def expected_column_value(raw_ticker: dict, field: TickerField):
    """Return the expected column value, or raise if the ticker's field is invalid."""
    parent, _, leaf = field.path.rpartition(".")
    value = (raw_ticker.get(parent, {}) if parent else raw_ticker).get(leaf, ...)
    if value is None or value is ...:
        assert field.type != TIME and field.column not in ("base", "target")
        return False if field.type == FLAG and value is ... else None
    if field.type == FLAG:
        assert isinstance(value, bool)
        return value
    if field.type == TIME:
        assert type(value) is str
        timestamp = datetime.fromisoformat(value)
        return timestamp.replace(tzinfo=timestamp.tzinfo or UTC)
    if field.is_number:
        assert isinstance(value, str)
        decimal_context = Context(field.type.precision, ROUND_HALF_UP)
        return Decimal(value).quantize(
            Decimal(10) ** -field.type.scale, context=decimal_context
        )
    assert type(value) is str
    return value


def valid_tickers(response_id: int, body: str) -> list[dict]:
    try:
        document = json.loads(
            body, parse_float=RawJsonNumber, parse_int=RawJsonNumber, parse_constant=int
        )
    except ValueError:
        return []
    rows = []
    for ticker_no, raw_ticker in enumerate(document["tickers"], 1):
        try:
            values = {
                field.column: expected_column_value(raw_ticker, field)
                for field in TICKER_FIELDS
            }
        except (AssertionError, ArithmeticError, ValueError):
            continue
        rows.append({"response_id": response_id, "ticker_no": ticker_no, **values})
    return rows


def test_ticker_validation_matches_reference_on_fuzzed_bodies(spark):
    bodies = dict(enumerate(generate_fuzzed_bodies(4000)))
    expected = [
        row
        for response_id, body in bodies.items()
        for row in valid_tickers(response_id, body)
    ]
    checked_df = checkpoint_dataframe(
        check_tickers(make_responses_df(*map(response, bodies, bodies.values())))
    )
    assert len(bodies) / 2 < len(expected) < 2 * len(bodies)
    assert_same_rows(checked_df.filter(VALID).select(*expected[0]), expected)
