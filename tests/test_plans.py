"""Tests that each built-in query returns the same rows as its reference SQL."""

from random import Random

import pytest

from tests.awkward import write_tables
from tests.building import at_minute, tick
from tests.comparing import assert_same_rows, run_sql
from tickloom.operators import listings
from tickloom.plans import (
    bars,
    feeds,
    indicators,
    ingest,
    markets,
    models,
    monitoring,
    storage,
    streams,
)

STATEMENTS = {
    ingest.ingest_quarantine: ingest.REJECTION_REASONS_SQL,
    ingest.ingest_responses: ingest.VALID_TICKERS_SQL,
    ingest.ingest_all_or_nothing: ingest.RUN_STATUSES_SQL,
    ingest.ingest_resume: ingest.RESPONSE_YIELD_SQL,
    ingest.responses_to_daily_bars: ingest.RESPONSE_BARS_SQL,
    ingest.run_all_jobs: ingest.DAILY_OUTPUTS_SQL,
    ingest.coin_fan_out: ingest.COIN_DELIVERIES_SQL,
    ingest.flatten_fetch_batches: ingest.FLAT_BATCHES_SQL,
    ingest.assign_row_ids: ingest.SERIAL_IDS_SQL,
    ingest.response_health: ingest.RESPONSE_OUTCOMES_SQL,
    ingest.polling_yield: ingest.POLLING_YIELD_SQL,
    ingest.payload_field_drift: ingest.SCHEMA_DRIFT_SQL,
    storage.dedup_snapshots: storage.DEDUPLICATED_TICKS_SQL,
    storage.append_new_ticks: storage.APPENDED_TICKS_SQL,
    storage.upsert_snapshots: storage.LATEST_FETCHES_SQL,
    storage.partition_by_month_and_asset: storage.MONTH_AND_ASSET_INVENTORY_SQL,
    storage.weekly_store_range_read: storage.ASSET_RANGE_SQL,
    storage.archive_old_ticks: storage.TIER_INVENTORY_SQL,
    bars.ohlcv_daily: bars.DAILY_BARS_SQL,
    bars.ohlcv_view_refresh: bars.DAILY_BARS_SQL,
    bars.ohlcv_incremental_refresh: bars.REFRESHED_BARS_SQL,
    bars.ohlcv_revisions: bars.BAR_REVISIONS_SQL,
    bars.ohlcv_true_open: bars.TRUE_OPEN_BARS_SQL,
    bars.ohlcv_clean_snapshots: bars.CLEAN_BARS_SQL,
    bars.ohlcv_multi_interval: bars.CHART_BARS_SQL,
    bars.ohlcv_gap_filled: bars.FORWARD_FILLED_CLOSES_SQL,
    bars.time_weighted_price: bars.TIME_WEIGHTED_PRICES_SQL,
    indicators.moving_average_close: indicators.MOVING_AVERAGE_SQL,
    indicators.rsi_simple: indicators.SIMPLE_RSI_SQL,
    indicators.rsi_wilder: indicators.WILDER_RSI_SQL,
    indicators.ema_macd: indicators.MACD_SQL,
    indicators.bollinger_bands: indicators.BOLLINGER_BANDS_SQL,
    indicators.moving_average_crossovers: indicators.CROSSOVERS_SQL,
    indicators.return_volatility: indicators.RETURN_VOLATILITY_SQL,
    indicators.average_true_range: indicators.AVERAGE_TRUE_RANGE_SQL,
    indicators.stochastic_oscillator: indicators.STOCHASTIC_OSCILLATOR_SQL,
    indicators.max_drawdown: indicators.MAX_DRAWDOWN_SQL,
    monitoring.monitor_window_change: monitoring.WINDOW_CHANGE_SQL,
    monitoring.recent_averages: monitoring.RECENT_AVERAGES_SQL,
    monitoring.alert_texts: monitoring.ALERT_TEXTS_SQL,
    monitoring.monitor_replay_runs: monitoring.ATTEMPT_CHANGES_SQL,
    monitoring.monitor_backfill: monitoring.CHANGES_AT_MARKS_SQL,
    monitoring.monitor_clean_ticks: monitoring.CLEAN_ALERTS_SQL,
    monitoring.tick_level_alerts: monitoring.TICK_LEVEL_ALERTS_SQL,
    monitoring.alert_threshold_sweep: monitoring.THRESHOLD_SWEEP_SQL,
    monitoring.alerts_missed_by_lateness: monitoring.LATE_DATA_ERRORS_SQL,
    monitoring.alerts_missed_by_downtime: monitoring.DOWNTIME_LOSSES_SQL,
    monitoring.alert_episodes: monitoring.ALERT_EPISODES_SQL,
    monitoring.alert_daily_digest: monitoring.DAILY_DIGEST_SQL,
    monitoring.market_wide_alerts: monitoring.MARKET_WIDE_MOVES_SQL,
    monitoring.alert_follow_through: monitoring.FOLLOW_THROUGH_SQL,
    markets.coin_daily_usd_price: markets.COIN_USD_PRICES_SQL,
    markets.market_volume_share: markets.VOLUME_SHARES_SQL,
    markets.cross_market_price_gap: markets.PRICE_GAPS_SQL,
    markets.price_outliers: markets.OUTLIER_QUOTES_SQL,
    markets.market_lead_lag: markets.LEAD_LAG_CORRELATIONS_SQL,
    markets.coin_return_correlation: markets.RETURN_CORRELATIONS_SQL,
    markets.usd_conversion_check: markets.CONVERSION_CHECK_SQL,
    feeds.tick_quality_report: feeds.QUALITY_REPORT_SQL,
    feeds.late_ticks: feeds.LATENESS_SQL,
    feeds.market_name_history: feeds.MARKET_VERSIONS_SQL,
    feeds.feed_gaps: feeds.FEED_GAPS_SQL,
    feeds.frozen_price_runs: feeds.CONSTANT_PRICE_RUNS_SQL,
    feeds.approx_heavy_pairs: feeds.FREQUENT_PAIRS_SQL,
    streams.stream_ingest: streams.INGESTED_QUOTES_SQL,
    streams.stream_responses_to_alerts: streams.RESPONSE_PRICE_ALERTS_SQL,
    streams.stream_dedup: streams.DEDUPLICATED_TIMESTAMPED_TICKS_SQL,
    streams.stream_window_change: streams.REVISED_CHANGES_SQL,
    streams.stream_ohlcv_daily: bars.DAILY_BARS_SQL,
    streams.stream_latest_quotes: streams.LATEST_QUOTES_SQL,
    streams.stream_alert_routing: streams.CLOSED_MESSAGES_SQL,
    streams.stream_alert_cooldown: streams.SENT_ALERTS_SQL,
    streams.stream_feed_sessions: streams.CLOSED_SESSIONS_SQL,
    models.learn_alert_thresholds: models.LEARNED_THRESHOLDS_SQL,
    models.forecast_daily_volume: models.VOLUME_FORECASTS_SQL,
    monitoring.monitor_publish: monitoring.PUBLISHED_FIELDS_SQL,
    monitoring.scheduled_alert_log: monitoring.SCHEDULED_ALERTS_SQL,
    ingest.listing_changes: ingest.LISTING_CHANGES_SQL,
}
JSON_COLUMNS = ("payload", "message_value")


@pytest.mark.parametrize("query", STATEMENTS, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(spark, awkward_dir, query):
    expected = run_sql(STATEMENTS[query], awkward_dir)
    assert expected
    assert_same_rows(query(spark, awkward_dir).drop(*JSON_COLUMNS), expected)


def test_triangular_arbitrage_matches_reference_sql(spark, tmp_path):
    rng = Random(0)
    rows = [
        tick(
            at_minute(rng.randrange(20)),
            rng.randrange(9),
            id=row_id,
            base=rng.choice("ABCDEFGé"),
            target=rng.choice("AAABCDEFé"),
            market_identifier=rng.choice(["one", "two", None]),
            bid_ask_spread_percentage=rng.choice([None, -1, "0.25", 2, 3]),
            is_stale=rng.choice([None, False, False, True]),
        )
        for row_id in range(500)
    ]
    data_dir = write_tables(tmp_path, ticks=rows)
    expected = run_sql(markets.TRIANGULAR_ARBITRAGE_SQL, data_dir)
    assert len(expected) > 50
    assert_same_rows(markets.triangular_arbitrage(spark, data_dir), expected)


def test_listing_changes_match_reference_sql_at_min_block_size(
    spark, sample_dir, monkeypatch
):
    monkeypatch.setattr(listings, "POLLS_PER_BLOCK", 2)
    expected = run_sql(ingest.LISTING_CHANGES_SQL, sample_dir)
    assert {row["change_type"] for row in expected} == {"new", "dropped", "returned"}
    assert_same_rows(ingest.listing_changes(spark, sample_dir), expected)
