"""Tests for daily OHLCV bars using hand-written ticks."""

from datetime import UTC, datetime

import pytest

from tests.building import MICROSECOND, NOON, at_minute, tick, ticks
from tests.comparing import collect_sorted_values
from tickloom.operators.bars import MEASURES, daily_bars
from tickloom.sources.table import Table

MIDNIGHT = datetime(2025, 2, 11, tzinfo=UTC)


def test_open_is_lowest_price_unless_first_is_requested(spark):
    ticks_df = ticks(
        tick(at_minute(2), 9), tick(at_minute(0), 5), tick(at_minute(1), 3)
    )
    assert collect_sorted_values(daily_bars(ticks_df), *MEASURES) == [(3, 9, 3, 9, 30)]
    assert collect_sorted_values(daily_bars(ticks_df, "first"), *MEASURES) == [
        (5, 9, 3, 9, 30)
    ]


def test_close_is_null_when_latest_price_is_null(spark):
    ticks_df = ticks(tick(at_minute(0), 5), tick(at_minute(1), None, None))
    assert collect_sorted_values(daily_bars(ticks_df), *MEASURES) == [
        (5, 5, 5, None, 10)
    ]


def test_close_orders_by_timestamp_then_id_across_int64_range(spark):
    min_id, max_id = -(2**63), 2**63 - 1
    rows = [tick(NOON, 1, id=max_id), tick(NOON + MICROSECOND, 2, id=min_id)]
    rows += [tick(None, 3, id=max_id - 1), tick(None, 4, id=min_id + 1)]
    assert collect_sorted_values(daily_bars(ticks(*rows)), "close_price") == [2, 3]


def test_days_end_at_midnight_utc(spark):
    ticks_df = ticks(tick(MIDNIGHT - MICROSECOND), tick(MIDNIGHT), tick(None))
    assert collect_sorted_values(daily_bars(ticks_df), "day") == [
        None,
        at_minute(-720),
        MIDNIGHT,
    ]
