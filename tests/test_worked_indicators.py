"""Tests for technical indicators and OHLCV bars against hand-computed results."""

from math import log, sqrt

from pytest import approx

from tests.building import NOON, make_daily_ticks, day, at_minute, tick
from tests.comparing import collect_sorted_values
from tickloom.plans import bars, indicators


def test_moving_average_skips_null_close_and_breaks_ties_by_id(answer):
    rows = (
        tick(NOON, 99),
        tick(at_minute(-1, 2), 99),
        *make_daily_ticks(1, 2, None, 3, 4, 5, 6, 7, 15),
    )
    averages_df = answer(indicators.moving_average_close, *rows, tick(None, 99))
    expected = [(1, 1), (2, 1.5), (3, 2), (4, 2.5), (5, 3), (6, 3.5), (7, 4), (7, 6)]
    assert collect_sorted_values(averages_df, "n_bars", "moving_average") == expected


def test_simple_rsi_requires_fourteen_changes_with_at_least_one_nonzero(answer):
    rsi_df = answer(indicators.rsi_simple, *make_daily_ticks(10, 13, *[12] * 15))
    # The window contains a gain of 3 and a loss of 1, then only the loss, then neither.
    assert [value for _, value in collect_sorted_values(rsi_df, "day", "rsi")] == [
        None
    ] * 14 + [75, 0, None]


def test_bollinger_bands_are_two_population_stddevs_from_mean(answer):
    rows = (
        make_daily_ticks(*[1, 9] * 10)
        + make_daily_ticks(*["0.1"] * 20, base="B")
        + make_daily_ticks(*[1] * 19, base="C")
    )
    bands_df = answer(indicators.bollinger_bands, *rows)
    wide, flat = collect_sorted_values(
        bands_df, "lower_band", "middle_band", "upper_band"
    )
    assert wide == approx((-3, 5, 13)) and flat == (0.1, 0.1, 0.1)


def test_equal_averages_neither_trigger_nor_mask_crossover(answer):
    # Short vs. long average from the 20th close onward: above, equal, above, equal, below.
    crossovers_df = answer(
        indicators.moving_average_crossovers,
        *make_daily_ticks(*[20] * 19, 27, 13, 27, 13, 6),
    )
    actual = collect_sorted_values(
        crossovers_df, "day", "direction", "short_average", "long_average"
    )
    assert actual == [(day(23), "down", 18, approx(19.3))]


def test_returns_require_previous_calendar_day_and_positive_closes(answer):
    returns_df = answer(
        indicators.return_volatility,
        *make_daily_ticks(1, 2, 2, None, 4, 0),
        tick(at_minute(0, 15)),
    )
    volatility = approx(log(2) / sqrt(2))
    assert collect_sorted_values(
        returns_df, "day", "log_return", "n_returns", "volatility"
    ) == [
        (day(0), None, 0, None),
        (day(1), approx(log(2)), 1, None),
        (day(2), 0, 2, volatility),
        (day(4), None, 2, volatility),
        (day(5), None, 2, volatility),
        (day(15), None, 1, None),
    ]


def test_true_range_includes_previous_close(answer):
    ranges_df = answer(
        indicators.average_true_range,
        tick(at_minute(-1), 3),
        *make_daily_ticks(10, *[31] * 14),
    )
    actual = [
        row[1:]
        for row in collect_sorted_values(
            ranges_df, "day", "true_range", "average_range"
        )
    ]
    assert actual == [(7, None), (21, None), *[(0, None)] * 11, (0, 2), (0, 1.5)]


def test_stochastic_oscillator_is_null_for_zero_range(answer):
    oscillator_df = answer(
        indicators.stochastic_oscillator, *make_daily_ticks(0, 20, 40, *[30] * 14)
    )
    actual = [
        row[1:]
        for row in collect_sorted_values(oscillator_df, "day", "percent_k", "percent_d")
    ]
    assert actual == [(75, None), (50, None), (0, approx(125 / 3)), (None, None)]


def test_max_drawdown_returns_earliest_on_tie(answer):
    excluded = (
        tick(at_minute(1), 1, is_anomaly=True),
        tick(at_minute(2), 0),
        tick(None, 1),
    )
    drawdowns_df = answer(
        indicators.max_drawdown,
        *make_daily_ticks(8, 6, 20, 15),
        *excluded,
        *make_daily_ticks(1, 2, base="B"),
    )
    actual = collect_sorted_values(
        drawdowns_df, "drawdown_percent", "peak_price", "trough_price", "trough_at"
    )
    assert actual == [(0, 1, 1, NOON), (25, 8, 6, at_minute(0, 1))]


def test_twap_weights_by_time_until_next_price_or_midnight(answer):
    rows = (
        tick(NOON, 99),
        tick(NOON, 10),
        tick(at_minute(60), None),
        tick(at_minute(540), 30),
    )
    twap_df = answer(bars.time_weighted_price, *rows, tick(at_minute(719, 1), 7))
    assert collect_sorted_values(twap_df, "twap", "held_seconds", "n_prices") == [
        (7, 60, 1),
        (15, 43_200, 2),
    ]


def test_revisions_include_only_inserted_and_updated_bars(answer):
    new_ticks = [
        tick(NOON, 1, id=1),
        tick(at_minute(-1), 5, None, id=10),
        *[tick(at_minute(1, 1), None, 2, id=11)] * 2,
        tick(None, 7, 3, id=12),
    ]
    revisions_df = answer(
        bars.ohlcv_revisions, *make_daily_ticks(5, 6), new_ticks=new_ticks
    )
    columns = (
        "change_type",
        "old_close",
        "new_close",
        "old_volume",
        "new_volume",
        "new_high",
    )
    assert collect_sorted_values(revisions_df, *columns) == [
        ("inserted", None, 7, None, 3, 7),
        ("updated", 6, None, 10, 12, 6),
    ]


def test_forward_fills_close_over_missing_days_and_nulls(answer):
    filled_df = answer(
        bars.ohlcv_gap_filled,
        *make_daily_ticks(None, 5),
        tick(at_minute(0, 3), None, None),
    )
    assert collect_sorted_values(
        filled_df, "day", "close_price", "close_day", "n_ticks", "total_volume"
    ) == [
        (day(0), None, None, 1, 10),
        (day(1), 5, day(1), 1, 10),
        (day(2), 5, day(1), 0, 0),
        (day(3), 5, day(1), 1, 0),
    ]


def test_monday_midnight_starts_weekly_but_not_monthly_bar(answer):
    monday = at_minute(-720)
    bars_df = answer(
        bars.ohlcv_multi_interval,
        tick(at_minute(-721), 3),
        tick(monday, 4),
        tick(monday, None),
    )
    assert collect_sorted_values(
        bars_df, "resolution", "bar_start", "open_price", "close_price", "n_ticks"
    ) == [
        ("5min", at_minute(-725), 3, 3, 1),
        ("5min", monday, 4, 4, 2),
        ("hour", at_minute(-780), 3, 3, 1),
        ("hour", monday, 4, 4, 2),
        ("month", at_minute(-720, -9), 3, 4, 3),
        ("week", at_minute(-720, -7), 3, 3, 1),
        ("week", monday, 4, 4, 2),
    ]


def test_clean_snapshots_use_quality_flags_of_first_tick(answer):
    rows = (
        tick(NOON, 1, is_stale=True),
        tick(NOON, 2),
        tick(at_minute(1), 3),
        tick(at_minute(1), 4),
    )
    clean_df = answer(
        bars.ohlcv_clean_snapshots, *rows, tick(at_minute(0, 1), is_anomaly=True)
    )
    columns = (
        "open_price",
        "high_price",
        "total_volume",
        "n_clean",
        "n_raw",
        "raw_volume",
    )
    assert collect_sorted_values(clean_df, *columns) == [(3, 3, 10, 1, 4, 40)]
