"""Tests for alerts, alert backtests and per-series models against hand-computed results."""

from math import log

from pytest import approx

from tests.building import MICROSECOND, NOON, day, at_minute, tick, windows
from tests.comparing import collect_sorted_values
from tickloom.jobs.monitor import monitor_scheduled
from tickloom.plans import models, monitoring
from tickloom.schema import MONITOR_RUN_SCHEMA


def make_attempts(*minutes: tuple) -> list[dict]:
    """Build monitor run attempts from (scheduled minute, start minute) pairs."""
    return [
        {
            "attempt_id": n,
            "scheduled_at": at_minute(scheduled),
            "started_at": start and at_minute(start),
        }
        for n, (scheduled, start) in enumerate(minutes, 1)
    ]


def test_tick_level_windows_include_end_and_exclude_start(answer):
    rows = (
        *windows(100, 101),
        tick(at_minute(5), 103),
        tick(at_minute(6), None),
        tick(at_minute(10), 102),
    )
    alerts_df = answer(
        monitoring.tick_level_alerts, *rows, *windows(1, 2, market_name=None)
    )
    actual = collect_sorted_values(
        alerts_df, "as_of", "current_mean", "previous_mean", "percent_change"
    )
    assert actual == [(at_minute(5), 102, 100, 2), (at_minute(6), 102, 100, 2)]


def test_episode_spans_consecutive_alerts_in_either_direction(answer):
    episodes_df = answer(monitoring.alert_episodes, *windows(100, 110, 55, 55, 66))
    actual = collect_sorted_values(
        episodes_df, "first_as_of", "last_as_of", "n_alerts", "peak_change"
    )
    assert actual == [
        (at_minute(10), at_minute(15), 2, 50),
        (at_minute(25), at_minute(25), 1, 20),
    ]


def test_digest_assigns_midnight_to_previous_day_and_breaks_ties_by_name(answer):
    rows = [
        tick(at_minute(minute), minute * minute, base=base)
        for base in "aBCDEFGHIJK"
        for minute in (710, 719)
    ]
    digest_df = answer(monitoring.alert_daily_digest, *rows, *windows(1, 2, base="K"))
    assert collect_sorted_values(digest_df, "place", "base") == list(
        enumerate("KBCDEFGHIJ", 1)
    )
    assert set(collect_sorted_values(digest_df, "day", "day_alerts")) == {(day(), 12)}


def test_market_wide_alert_requires_majority_of_at_least_three_series(answer):
    prices = {"A": [110, 110, 90], "B": [110, 110, 100, 100], "C": [90, 90]}
    series = [
        windows(100, p, base=b, market_name=str(n))
        for b in prices
        for n, p in enumerate(prices[b])
    ]
    alerts_df = answer(
        monitoring.market_wide_alerts, *sum(series, windows(0, 5, base="C"))
    )
    assert collect_sorted_values(
        alerts_df, "base", "n_series", "n_up", "n_down", "market_wide"
    ) == [
        ("A", 3, 2, 1, True),
        ("B", 4, 2, 0, False),
        ("C", 2, 0, 2, False),
    ]


def test_replays_each_attempt_at_its_start_time(answer):
    runs = make_attempts((5, 5), (5, 6), (5, 6), (10, None), (20, 20))
    replayed_df = answer(
        monitoring.monitor_replay_runs, *windows(100, 150), monitor_runs=runs
    )
    actual = collect_sorted_values(
        replayed_df, "attempt_id", "avg_last_price", "percent_change_last_price"
    )
    assert actual == [(1, 100, 0), (2, 150, 50), (3, 150, 50)]


def test_each_run_logs_at_latest_start_time_even_when_shared(answer):
    runs = make_attempts((0, 1), (0, 6), (5, 6), (10, None))
    log_df = answer(
        monitoring.scheduled_alert_log, *windows(100, 102), monitor_runs=runs
    )
    line = "Alert: a significant percentual change in price was detected for AAA!"
    actual = collect_sorted_values(
        log_df, "scheduled_at", "as_of", "metric", "percent_change", "alert_text"
    )
    assert actual == [
        (scheduled_at, at_minute(6), "price", 2, line)
        for scheduled_at in (NOON, at_minute(5))
    ]


def test_clean_alerts_exclude_duplicate_and_flagged_ticks(answer):
    excluded = (
        tick(at_minute(5), 90),
        tick(at_minute(6), 1, is_anomaly=True),
        tick(at_minute(6), 1),
    )
    alerts_df = answer(monitoring.monitor_clean_ticks, *windows(100, 102), *excluded)
    assert collect_sorted_values(alerts_df, "as_of", "metric", "percent_change") == [
        (at_minute(10), "price", 2)
    ]


def test_recent_averages_use_five_minute_lookback_without_upper_bound(answer):
    rows = (
        tick(NOON - MICROSECOND, 1),
        tick(NOON, 2, None),
        tick(at_minute(0, 9), 4, None),
        tick(None),
    )
    averages_df = answer(
        monitoring.recent_averages, *rows, monitor_runs=make_attempts((0, 1), (5, 5))
    )
    assert collect_sorted_values(averages_df, "avg_price", "avg_volume") == [(3, None)]


def test_sweep_thresholds_are_inclusive(answer):
    # The five-minute changes are 0%, 0% and 5%; the only fifteen-minute change is also 5%.
    sweep_df = answer(monitoring.alert_threshold_sweep, *windows(100, 100, 100, 105))
    columns = ("window_minutes", "double(threshold)", "n_compared", "n_alerts")
    assert collect_sorted_values(sweep_df.filter("metric = 'price'"), *columns) == [
        (window_minutes, threshold, n_compared, int(n_compared > 0 and threshold <= 5))
        for window_minutes, n_compared in ((5, 3), (15, 1), (60, 0))
        for threshold in (0.5, 1, 2, 5, 10)
    ]


def test_tick_fetched_at_window_end_is_late(answer):
    late_fields = {"last_fetch_at": at_minute(10)}
    missed_rows = tick(NOON), tick(at_minute(5), 110, **late_fields)
    spurious_rows = *windows(100, 110, base="B"), tick(
        at_minute(6), 90, base="B", **late_fields
    )
    errors_df = answer(
        monitoring.alerts_missed_by_lateness,
        *missed_rows,
        *spurious_rows,
        *windows(1, 2, base="C")
    )
    assert collect_sorted_values(errors_df, "base", "verdict") == [
        ("AAA", "missed"),
        ("B", "spurious"),
    ]


def test_alerts_are_missed_when_no_run_started(answer):
    runs = make_attempts((10, None), (10, 11), (15, None))
    missed_df = answer(
        monitoring.alerts_missed_by_downtime, *windows(1, 2, 3, 4), monitor_runs=runs
    )
    assert collect_sorted_values(
        missed_df, "n_marks", "n_watched", "n_alerts", "n_missed"
    ) == [(4, 1, 3, 2)]


def test_follow_through_classifies_outcome_after_fifteen_minutes(answer):
    later_prices = {"faded": "101.99", "held": 102, "reversed": 98, "unknown": None}
    rows = sum(
        (
            windows(100, 110, None, None, p, base=name)
            for name, p in later_prices.items()
        ),
        [],
    )
    outcomes_df = answer(monitoring.alert_follow_through, *rows)
    assert collect_sorted_values(outcomes_df, "base", "outcome") == [
        (name, name) for name in later_prices
    ]


def test_learned_threshold_requires_thirty_training_samples(answer):
    def make_change_ticks(percent_changes, day_offset, **fields):
        price_points = (
            (20 * n + offset, p)
            for n, change in enumerate(percent_changes)
            for offset, p in ((0, 100), (5, 100 + change))
        )
        return [
            tick(at_minute(minute, day_offset), price, **fields)
            for minute, price in price_points
        ]

    rows = (
        make_change_ticks(range(1, 31), 0)
        + make_change_ticks(range(1, 30), 0, base="B")
        + make_change_ticks([1, 2, 29, 30], 20)
    )
    thresholds_df = answer(models.learn_alert_thresholds, *rows)
    actual = collect_sorted_values(
        thresholds_df,
        "n_train",
        "threshold",
        "n_test",
        "learned_alerts",
        "fixed_alerts",
    )
    assert actual == [(29, 2, 0, 0, 0), (30, 29, 4, 1, 3)]


def test_volume_forecast_extrapolates_daily_doubling(answer):
    # Day 19 is March 1. The shorter series has only nine day-over-day changes before that date.
    rows = [
        tick(at_minute(0, n), volume=2**n - 1 if n < 19 else 0) for n in range(8, 20)
    ]
    rows += [tick(at_minute(0, n), volume=n, base="B") for n in range(9, 20)]
    forecast_df = answer(models.forecast_daily_volume, *rows)
    ((forecast_day, *values),) = collect_sorted_values(
        forecast_df, *forecast_df.columns[3:]
    )
    assert (forecast_day, values) == (day(19), approx([1, log(2), 19 * log(2), 0]))
