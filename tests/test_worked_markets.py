"""Tests for cross-market views and feed quality audits against hand-computed results."""

from math import exp

from pytest import approx

from tests.building import (
    MICROSECOND,
    NOON,
    day,
    at_minute,
    response,
    tick,
    ticker,
    windows,
)
from tests.comparing import collect_sorted_values
from tickloom.plans import feeds, ingest, markets


def quote(market, usd, usd_volume=1, at=NOON, **fields) -> dict:
    defaults = {
        "converted_last_usd": usd,
        "converted_volume_usd": usd_volume,
        "coin_id": "aaa",
    }
    return tick(
        at, usd, market_name=market, market_identifier=market, **defaults | fields
    )


def test_coin_price_counts_each_series_once(answer):
    rows = (
        quote("a", 99, 99),
        quote("a", 10, 3),
        quote(None, 20, 1),
        quote("c", 5, is_anomaly=True),
    )
    prices_df = answer(markets.coin_daily_usd_price, *rows, quote("d", 5, 0))
    columns = "n_series", "usd_volume", "usd_price", "min_usd", "max_usd"
    assert collect_sorted_values(prices_df, *columns) == [(2, 4, 12.5, 10, 20)]


def test_volume_share_counts_markets_outside_top_n_and_breaks_ties_by_identifier(
    answer,
):
    rows = (
        quote("b", 1, 99),
        quote("b", 1, 2),
        quote("b", 1, 3, target="EUR"),
        quote("a", 1, 2),
    )
    shares_df = answer(
        markets.market_volume_share, *rows, quote("Z", 1, 2), quote("c", 1, 1)
    )
    actual = collect_sorted_values(
        shares_df, "place", "market_identifier", "share_percent", "n_markets"
    )
    assert actual == [(1, "b", 50, 4), (2, "Z", 20, 4), (3, "a", 20, 4)]


def test_price_gap_of_exactly_two_percent_is_wide(answer):
    rows = map(quote, "badc", (100, 100, 102, 102))
    excluded = quote("e", 1, is_stale=True), quote("f", 1, at=at_minute(5))
    gaps_df = answer(markets.cross_market_price_gap, *rows, *excluded)
    columns = "n_markets", "low_market", "high_market", "gap_percent", "wide"
    assert collect_sorted_values(gaps_df, *columns) == [(4, "a", "c", 2, True)]


def test_outlier_deviation_uses_interpolated_median(answer):
    too_few_quotes = quote("a", 1, at=at_minute(5)), quote("b", 9, at=at_minute(5))
    outliers_df = answer(
        markets.price_outliers,
        *map(quote, "abcd", (98, 99, 101, "101.99")),
        *too_few_quotes,
    )
    columns = "id", "consensus_usd", "n_quotes", "deviation_percent"
    assert collect_sorted_values(outliers_df, *columns) == [(1, 100, 4, -2)]


def test_correlation_is_minus_one_for_opposite_returns_and_null_for_constant_price(
    answer,
):
    prices = {
        "a": [1, 2] * 6,
        "b": [2, 1] * 6,
        "flat": [5] * 11,
        "short": [1, 2] * 5,
        "x": [1] * 12,
    }
    rows = [
        quote("m", p, at=at_minute(0, n), coin_id=c)
        for c in prices
        for n, p in enumerate(prices[c])
    ]
    tracked = [{"coin_id": coin} for coin in ("a", "a", "b", "flat", "short", "X")]
    correlations_df = answer(
        markets.coin_return_correlation, *rows, tracked_coins=tracked
    )
    assert collect_sorted_values(correlations_df, *correlations_df.columns) == [
        ("a", "b", 11, approx(-1)),
        ("a", "flat", 10, None),
        ("b", "flat", 10, None),
    ]


def test_lead_lag_detects_one_window_lead(answer):
    prices = [f"{exp(n * n % 7 / 10):.8f}" for n in range(14)]
    rows = *windows(*prices[1:], market_name="early"), *windows(
        *prices[:-1], market_name="late"
    )
    early, late = collect_sorted_values(
        answer(markets.market_lead_lag, *rows), "market_name", "leads", "follows"
    )
    assert (early[1], late[2]) == approx((1, 1)) and early[2] == approx(late[1]) != 1


def test_triangular_arbitrage_uses_latest_quote_in_either_pair_direction(answer):
    def make_leg(pair, price, spread, at=NOON, **fields):
        return tick(
            at,
            price,
            base=pair[0],
            target=pair[1],
            bid_ask_spread_percentage=spread,
            **fields,
        )

    rows = (
        make_leg("BA", 9, 9),
        make_leg("AB", 2, 1),
        make_leg("CB", 4, -2),
        make_leg("CA", 3, 4),
        make_leg("CD", 1, 0),
    )
    excluded = (
        make_leg("AB", 7, 0, is_stale=True),
        make_leg("AD", 1, 0, at_minute(5)),
        make_leg("AA", 1, 0),
    )
    arbitrage_df = answer(markets.triangular_arbitrage, *rows, *excluded)
    # Conversion path: 1 A -> 2 B -> 0.5 C -> 1.5 A.
    assert collect_sorted_values(arbitrage_df, *arbitrage_df.columns) == [
        ("alpha", NOON, "A", "B", "C", 1.5, 3)
    ]


def test_quality_report_includes_duplicates_in_defect_counts_at_every_level(answer):
    rows = (
        *[tick(NOON, 0, None)] * 3,
        tick(None, None),
        tick(NOON, last_fetch_at=at_minute(-1)),
    )
    report_df = answer(feeds.tick_quality_report, *rows)
    columns = (
        "n_ticks",
        "n_copies",
        "n_null_price",
        "n_null_volume",
        "n_zero_price",
        "n_future",
    )
    assert collect_sorted_values(report_df, "level", "day", *columns) == [
        ("market", None, 5, 2, 1, 3, 3, 1),
        ("market_day", None, 1, 0, 1, 0, 0, 0),
        ("market_day", day(), 4, 2, 0, 3, 3, 1),
        ("total", None, 5, 2, 1, 3, 3, 1),
    ]


def test_lateness_is_measured_across_markets_with_exclusive_thresholds(answer):
    rows = (
        tick(NOON, market_identifier=None),
        tick(at_minute(-5)),
        tick(at_minute(-10) - MICROSECOND),
    )
    late_df = answer(feeds.late_ticks, *rows, tick(None))
    assert collect_sorted_values(late_df, *late_df.columns) == [
        (None, 1, 0, 0, 0, 0),
        ("alpha", 2, 1, 1, 0, 600),
    ]


def test_feed_gap_must_exceed_ten_minutes(answer):
    timestamps = NOON, at_minute(10), at_minute(20) + MICROSECOND, at_minute(35), None
    gaps_df = answer(feeds.feed_gaps, *map(tick, timestamps))
    assert collect_sorted_values(gaps_df, "gap_start", "empty_windows") == [
        (timestamps[1], 1),
        (timestamps[2], 2),
    ]


def test_reverted_market_name_starts_new_version(answer):
    names = (NOON, "A"), (NOON, "A"), (at_minute(1), None), (at_minute(1), "A")
    rows = (
        tick(ts, market_name=name, has_trading_incentive=False) for ts, name in names
    )
    history_df = answer(
        feeds.market_name_history, *rows, tick(at_minute(2), market_name="ignored")
    )
    assert collect_sorted_values(
        history_df, "version", "market_name", "valid_from", "valid_to", "n_ticks"
    ) == [
        (1, "A", NOON, at_minute(1), 2),
        (2, None, at_minute(1), at_minute(1), 1),
        (3, "A", at_minute(1), None, 1),
    ]


def test_price_is_frozen_when_unchanged_for_at_least_one_hour(answer):
    frozen = (
        tick(NOON, 9),
        tick(NOON, 5, is_stale=True),
        tick(at_minute(30), None),
        tick(at_minute(60), 5),
    )
    too_short = tick(at_minute(61), 6), tick(at_minute(121) - MICROSECOND, 6)
    runs_df = answer(feeds.frozen_price_runs, *frozen, *too_short)
    assert collect_sorted_values(runs_df, *runs_df.columns[3:]) == [
        (NOON, at_minute(60), 5, 2, 1)
    ]


def test_skipped_entries_leave_gaps_in_positions_but_not_ids(answer):
    irregular = ticker(
        market=None, last_traded_at="2025-02-10T13:00+01:00", last_fetch_at="soon"
    )
    coins = [
        None,
        {"tickers": None},
        {"tickers": [None, irregular, ticker(base=None), irregular]},
    ]
    batches = [
        {"batch_id": 1, "fetched_at": at_minute(1), "coins": coins},
        {"batch_id": 2, "fetched_at": NOON, "coins": [{"tickers": [ticker()]}]},
        {"batch_id": 3, "fetched_at": NOON, "coins": None},
    ]
    flattened_df = answer(ingest.flatten_fetch_batches, fetch_batches=batches).filter(
        "batch_id = 1"
    )
    columns = (
        "coin_no",
        "ticker_no",
        "has_trading_incentive",
        "last_traded_at",
        "last_fetch_at",
    )
    assert collect_sorted_values(flattened_df, *columns) == [
        (3, 2, False, NOON, None),
        (3, 3, False, NOON, NOON),
        (3, 4, False, NOON, None),
    ]
    ids_df = answer(ingest.assign_row_ids, tick(NOON, id=40), fetch_batches=batches)
    assert collect_sorted_values(ids_df, "id", "batch_id", "ticker_no") == [
        (41, 2, 1),
        (42, 1, 2),
        (43, 1, 4),
    ]


def test_snapshot_counts_as_new_only_on_day_first_polled(answer):
    polls = [
        response(
            1,
            [ticker(at_minute(-1)), ticker(at_minute(-1)), ticker(at_minute(-3)), None],
        ),
        response(2, [ticker(at_minute(-1))], fetched_at=at_minute(0, 1)),
    ]
    yield_df = answer(ingest.polling_yield, api_responses=polls)
    assert collect_sorted_values(yield_df, *yield_df.columns[1:]) == [
        (day(), 3, 2, 120),
        (day(1), 1, 0, None),
    ]


def test_schema_drift_distinguishes_absent_null_and_unknown_fields(answer):
    changed = ticker(last="7", market=None, extra={"deep": []})
    polls = [
        response(1, [ticker(), 5]),
        response(2, [changed], fetched_at=at_minute(5)),
    ]
    drift_df = answer(ingest.payload_field_drift, api_responses=polls)
    filtered_df = drift_df.filter(
        "path IN ('last', 'market', 'market.name', 'extra.deep')"
    )
    assert collect_sorted_values(
        filtered_df, "path", "kind", "known", "n_tickers", "first_seen"
    ) == [
        ("extra.deep", "array", False, 1, at_minute(5)),
        ("last", "number", True, 1, NOON),
        ("last", "string", True, 1, at_minute(5)),
        ("market", "null", True, 1, at_minute(5)),
        ("market", "object", True, 1, NOON),
        ("market.name", "absent", True, 1, at_minute(5)),
        ("market.name", "string", True, 1, NOON),
    ]


def test_failed_or_empty_poll_does_not_delist_pairs(answer):
    a, b = ticker(base="A"), ticker(base="B")
    bodies = [a, a], [], None, [ticker(base=7)], [b], [a, b]
    polls = [
        response(n, body, fetched_at=at_minute(n)) for n, body in enumerate(bodies)
    ]
    changes_df = answer(
        ingest.listing_changes, api_responses=[*polls, response(9, [a], coin_id="z")]
    )
    assert collect_sorted_values(
        changes_df, "response_id", "base", "change_type", "last_seen_at"
    ) == [
        (0, "A", "new", None),
        (4, "A", "dropped", NOON),
        (4, "B", "new", None),
        (5, "A", "returned", NOON),
        (9, "A", "new", None),
    ]
