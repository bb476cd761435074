"""Tests for API response parsing and validation. Malformed bodies and values are synthetic."""

import json
from datetime import UTC, datetime
from decimal import Decimal

import pytest

from tests.building import NOON, make_df, response, make_responses_df, ticker
from tests.comparing import collect_rows, collect_sorted_values
from tickloom.functions.clock import iso_time
from tickloom.operators.tickers import check_tickers


def with_members(members: str) -> str:
    """Build a response body from one valid ticker, adding or overriding the given JSON members."""
    overrides = json.loads(f"{{{members}}}")
    base_json = json.dumps(
        {key: value for key, value in ticker().items() if key not in overrides}
    )
    return f'{{"tickers": [{base_json[:-1]}, {members}}}]}}'


VALID_BODY = json.dumps({"tickers": [ticker()]})
ACCEPTED_CASES = {
    '"last": 0.123456785': ("last_price", Decimal("0.12345679")),
    '"last": -0.123456785': ("last_price", Decimal("-0.12345679")),
    '"last": "17.5"': ("last_price", Decimal("17.5")),
    '"last": 5e-9': ("last_price", Decimal("0.00000001")),
    '"last": 4.9999999999999999999E-9': ("last_price", 0),
    '"last": 1e-999999999': ("last_price", 0),
    '"last": 999999999999.999999994': ("last_price", Decimal("999999999999.99999999")),
    '"last": 0.000000004' + "9" * 40: ("last_price", 0),
    '"last": null': ("last_price", None),
    '"volume" :\n 1.23456789e+17': ("volume", 123456789 * 10**9),
    '"volume": 1234567890123456789012.5': (
        "volume",
        Decimal("1234567890123456789012.5"),
    ),
    '"bid_ask_spread_percentage": 0.0000005': (
        "bid_ask_spread_percentage",
        Decimal("0.000001"),
    ),
    '"converted_last": {"usd_v2": 3}': ("converted_last_usd_v2", 3),
    '"unknown": {"is_stale": true}': ("is_stale", False),
    '"IS_STALE": true': ("is_stale", False),
    '"is_stale": null': ("is_stale", None),
    '"is_stale": true': ("is_stale", True),
    '"is_stale": false, "is_stale": true': ("is_stale", True),
    '"market": null': ("has_trading_incentive", False),
    '"market": {"has_trading_incentive": null}': ("has_trading_incentive", None),
    '"market": {"name": "[x] \\"a\\": 1e5"}': ("market_name", '[x] "a": 1e5'),
    '"market": {"name": "' + "😀" * 500 + '"}': ("market_name", "😀" * 500),
    '"trade_url": "' + "u" * 3000 + '"': ("trade_url", "u" * 3000),
    '"base": ""': ("base", ""),
    '"base": "1.10"': ("base", "1.10"),
    '"base": "true"': ("base", "true"),
    '"market": {}': ("market_name", None),
    '"volume"'
    + " " * 100
    + ": 1.2345678901234567891e15": (
        "volume",
        Decimal("1234567890123456.7891"),
    ),
    '"timestamp": "2025-02-10T07:00:00-05:00"': ("timestamp", NOON),
}
REJECTED_CASES = {
    with_members('"base": null, "timestamp": "x"'): (1, "missing_pair"),
    '{"tickers": [null]}': (1, "missing_pair"),
    '{"tickers": [7]}': (1, "missing_pair"),
    with_members('"timestamp": null, "last": "x"'): (1, "bad_time"),
    with_members('"last_fetch_at": 20250210'): (1, "bad_time"),
    with_members('"coin_id": "' + "c" * 501 + '", "last": "x"'): (1, "too_long"),
    with_members('"last": 999999999999.999999995'): (1, "bad_value"),
    with_members('"last": 1e999999999'): (1, "bad_value"),
    with_members('"last": "1,5"'): (1, "bad_value"),
    with_members('"last": "NaN"'): (1, "bad_value"),
    with_members('"last": ""'): (1, "bad_value"),
    with_members('"last": true'): (1, "bad_value"),
    with_members('"last": [1]'): (1, "bad_value"),
    with_members('"is_anomaly": "maybe"'): (1, "bad_value"),
    with_members('"trust_score": {"a": 1}'): (1, "bad_value"),
    with_members('"market": "Alpha"'): (1, "bad_value"),
    with_members('"market": [1]'): (1, "bad_value"),
    with_members('"converted_last": 5'): (1, "bad_value"),
    with_members('"base": 1.10'): (1, "bad_value"),
    with_members('"base": 1e5'): (1, "bad_value"),
    with_members('"base": true'): (1, "bad_value"),
    None: (0, "bad_body"),
    "": (0, "bad_body"),
    "<html>": (0, "bad_body"),
    '{"error": "made up"}': (0, "bad_body"),
    '{"tickers": {}}': (0, "bad_body"),
    f"[{VALID_BODY}]": (0, "bad_body"),
    VALID_BODY[:-2]: (0, "bad_body"),
    VALID_BODY + " x": (0, "bad_body"),
    VALID_BODY + "]": (0, "bad_body"),
    VALID_BODY + ", 1": (0, "bad_body"),
    VALID_BODY.replace('"', "'"): (0, "bad_body"),
}


@pytest.fixture(scope="module")
def checked(spark):
    bodies = [*map(with_members, ACCEPTED_CASES), *REJECTED_CASES]
    responses_df = make_responses_df(
        *(response(i, body) for i, body in enumerate(bodies))
    )
    return {
        bodies[row["response_id"]]: row
        for row in collect_rows(check_tickers(responses_df))
    }


@pytest.mark.parametrize("members", ACCEPTED_CASES, ids=lambda members: members[:40])
def test_accepts_valid_values(checked, members):
    row, (column, expected) = checked[with_members(members)], ACCEPTED_CASES[members]
    assert (row["reason"], row[column]) == (None, expected)


@pytest.mark.parametrize("body", REJECTED_CASES, ids=lambda body: str(body)[-40:])
def test_rejected_records_report_first_failed_check(checked, body):
    row = checked[body]
    assert (row["ticker_no"], row["reason"]) == REJECTED_CASES[body]


@pytest.mark.parametrize("body", REJECTED_CASES, ids=lambda body: str(body)[-40:])
def test_rejected_records_preserve_payload(checked, body):
    row = checked[body]
    if row["ticker_no"] == 0:
        assert row["payload"] == body
    else:
        assert json.loads(row["payload"]) == json.loads(body)["tickers"][0]


def test_http_error_rejects_entire_response_despite_valid_body(spark):
    rejected_df = check_tickers(
        make_responses_df(response(1, VALID_BODY, http_status=500))
    )
    assert collect_sorted_values(rejected_df, "ticker_no", "reason", "payload") == [
        (0, "http_error", VALID_BODY)
    ]


def test_timestamp_parsing_matches_python_fromisoformat(spark):
    valid = [
        "2025-02-10T12:34:56Z",
        "2025-02-10T12:34:56.789+05:30",
        "2025-02-10T12:34:56.1234567-0330",
        "2025-02-10T12:34:56,5+01",
        "2025-02-10 12:34:56",
        "2025-02-10T12:34Z",
        "2025-02-10T12",
        "2025-02-10",
        "20250210T123456Z",
    ]
    invalid = [
        "2025-02-30T00:00:00Z",
        "2025-02-10T25:00:00Z",
        "2025",
        "12:34",
        "now",
        "",
    ]
    invalid += [
        "2025-2-1T00:00:00Z",
        "2025-02-10T12:00:00 UTC",
        "2025-02-10T12:00:00Z\n",
    ]
    input_df = make_df([{"text": text} for text in valid + invalid], "text string")

    expected = {text: datetime.fromisoformat(text) for text in valid}
    expected = {
        text: ts.replace(tzinfo=ts.tzinfo or UTC) for text, ts in expected.items()
    }
    assert dict(
        collect_sorted_values(input_df, "text", iso_time("text"))
    ) == expected | dict.fromkeys(invalid)
