"""Tests for the alert rule's edge cases and the messages that monitoring publishes."""

import json
from datetime import date
from unittest.mock import patch

import pytest
from pyspark.sql import DataFrameWriter

from tests.building import MICROSECOND, NOON, at_minute, tick, ticks
from tests.comparing import assert_same_rows, collect_rows, collect_sorted_values
from tickloom.functions.clock import MINUTE
from tickloom.jobs.monitor import backfill, monitor
from tickloom.operators.changes import Rule, changes_at, changes_at_marks
from tickloom.operators.messages import decode_messages, encode_messages, latest_alerts
from tickloom.sources.topics import Kafka, to_kafka_records

PREVIOUS, CURRENT = at_minute(-8), at_minute(-3)

# Case name -> (previous window volumes, current window volumes, percent change, should alert).
CASES = {
    "exactly two percent": ([100], [102], 2, True),
    "two percent down": ([100], [98], -2, True),
    "just below": ([100], ["101.99996"], 1.99996, False),
    "two percent between thirds": ([33, 33, 34], [34, 34, 34], 2, True),
    "equal means": (["0.1"], ["0.1"] * 3, 0, False),
    "nulls are skipped": ([100, None], [None, 150], 50, True),
    "no previous window": ([], [100], 0, False),
    "previous all null": ([None], [100], 0, False),
    "current all null": ([100], [None], None, False),
    "previous zero": ([0], [100], None, False),
}


def test_computes_percent_change_and_alert_flags(spark):
    rows = [
        tick(timestamp, volume=volume, base=name)
        for name, case in CASES.items()
        for timestamp, volumes in zip((PREVIOUS, CURRENT), case, strict=False)
        for volume in volumes
    ]
    actual = {row["base"]: row for row in collect_rows(changes_at(ticks(*rows), NOON))}
    for name, (_, _, change, should_alert) in CASES.items():
        expected = change and pytest.approx(change, abs=0, rel=1e-14)
        assert actual[name]["percent_change_volume"] == expected, name
        assert (actual[name]["volume_alert"], actual[name]["price_alert"]) == (
            should_alert,
            False,
        ), name


def test_windows_include_their_start_and_exclude_their_end(spark):
    boundary_times = [at_minute(-10) - MICROSECOND, at_minute(-10), at_minute(-5), NOON]
    changes_df = changes_at(ticks(*map(tick, boundary_times, (1, 100, 110, 1))), NOON)
    assert collect_sorted_values(
        changes_df, "avg_last_price", "percent_change_last_price"
    ) == [(110, 10)]


def test_null_market_name_does_not_match_previous_window(spark):
    null_market_df = ticks(
        tick(PREVIOUS, 100, market_name=None), tick(CURRENT, 200, market_name=None)
    )
    changes_df = changes_at(null_market_df, NOON)
    assert collect_sorted_values(
        changes_df, "percent_change_last_price", "price_alert"
    ) == [(0, False)]


def test_series_with_empty_current_window_is_omitted(spark):
    assert changes_at(ticks(tick(PREVIOUS)), NOON).isEmpty()


def test_window_and_threshold_are_configurable(spark):
    slow_rise_df = ticks(tick(at_minute(-90), 100), tick(at_minute(-30), "100.5"))
    changes_df = changes_at(
        slow_rise_df, NOON, Rule(window=60 * MINUTE, threshold="0.5")
    )
    assert collect_sorted_values(changes_df, "price_alert") == [True]


def test_latest_alerts_deduplicates_redelivered_messages(spark):
    name = 'a|"b"'
    ticks_df = ticks(
        *(
            tick(at_minute(5 * n), p, market_name=name)
            for n, p in enumerate([100, 110, 55])
        )
    )
    messages_df = encode_messages(changes_at_marks(ticks_df), dated=True).drop("as_of")
    assert collect_sorted_values(decode_messages(messages_df), "max(as_of)") == [
        at_minute(15)
    ]

    latest_df = latest_alerts(messages_df.unionByName(messages_df))
    assert collect_sorted_values(
        latest_df, "market_name", "n_alerts", "last_change"
    ) == [(name, 2, -50)]


def test_kafka_broker_writes_records_with_producer_options(spark):
    messages_df = encode_messages(changes_at(ticks(tick(CURRENT)), NOON))
    with patch.object(DataFrameWriter, "save", autospec=True) as mock_save:
        # Dummy address: the write is mocked, so no connection is opened.
        Kafka("broker.invalid:9092", {"kafka.client.id": "monitor"}).send(messages_df)
    (writer,), options = mock_save.call_args
    assert_same_rows(writer._df, to_kafka_records(messages_df))
    assert options == {
        "format": "kafka",
        "mode": "append",
        "kafka.client.id": "monitor",
        "kafka.bootstrap.servers": "broker.invalid:9092",
    }
