"""Replay historical data through the streaming jobs, restarting each job between deliveries."""

from pyspark.sql import DataFrame, SparkSession

from tickloom.jobs.views import read_view
from tickloom.operators.messages import decode_messages
from tickloom.plans.ingest import VALID_TICKERS_SQL
from tickloom.plans.monitoring import (
    ALERTS_SQL,
    CHANGES_AT_MARKS_SQL,
    ROUTED_MESSAGES_SQL,
)
from tickloom.plans.storage import (
    DEDUPLICATED_TICKS_SQL,
    SERIES_TICK_COLUMNS,
    SNAPSHOT_TICK_COLUMNS,
)
from tickloom.schema import SERIES_KEY
from tickloom.sources.dataset import load
from tickloom.sources.table import Table
from tickloom.sources.ticks import TickTable
from tickloom.sources.topics import Topics
from tickloom.streaming import alerts, ingest, sessions, tables
from tickloom.streaming.replay import (
    ARRIVAL_ORDER,
    EVENT_TIME_ORDER,
    replay_responses,
    replay_ticks,
    with_delivery,
)
from tickloom.workspace import make_output_path

_WATERMARK_SQL = "(SELECT max(timestamp) - INTERVAL 10 MINUTE FROM ticks)"


def _load_tick_deliveries(
    spark: SparkSession,
    data_dir: str,
    order: str,
    columns: tuple[str, ...] = SERIES_TICK_COLUMNS,
) -> DataFrame:
    return with_delivery(load(spark, data_dir, "ticks").selectExpr(*columns), order)


def stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tick table after streaming ingestion writes each valid ticker exactly once."""
    table_path = make_output_path(spark, "ticks")
    quarantine_path = make_output_path(spark, "quarantine")
    responses = load(spark, data_dir, "api_responses")
    replay_responses(
        responses,
        lambda stream: ingest.ingest_stream(stream, table_path, quarantine_path),
    )
    columns = (
        "response_id",
        "ticker_no",
        *SERIES_KEY,
        "last_price",
        "volume",
        "timestamp",
    )
    return TickTable.at(spark, table_path).read().selectExpr(*columns)


INGESTED_QUOTES_SQL = f"""
SELECT response_id, ticker_no, base, target, market_name, last_price, volume, timestamp
FROM ({VALID_TICKERS_SQL})
"""


def stream_responses_to_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all responses through the end-to-end pipeline and return the final price alerts."""
    output_dir = make_output_path(spark, "live")
    output_paths = [
        f"{output_dir}/{name}" for name in ("ticks", "quarantine", "changes", "alerts")
    ]
    responses = load(spark, data_dir, "api_responses")
    replay_responses(
        responses, lambda stream: ingest.ingest_and_alert(stream, *output_paths)
    )
    return tables.read_price_alerts(spark, output_paths[-1]).drop("alert_text")


RESPONSE_PRICE_ALERTS_SQL = f"""
WITH ticks AS MATERIALIZED ({VALID_TICKERS_SQL})
SELECT as_of, base, target, market_name, percent_change FROM ({ALERTS_SQL}) WHERE metric = 'price'
"""


def stream_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the tick stream by snapshot key."""
    table_path = make_output_path(spark, "ticks")
    deliveries = _load_tick_deliveries(spark, data_dir, ARRIVAL_ORDER, columns=("*",))
    replay_ticks(
        deliveries, lambda ticks: tables.deduplicate_tick_stream(ticks, table_path)
    )
    return TickTable.at(spark, table_path).read().selectExpr(*SNAPSHOT_TICK_COLUMNS)


DEDUPLICATED_TIMESTAMPED_TICKS_SQL = f"""
SELECT * EXCLUDE (copies, conflicting) FROM ({DEDUPLICATED_TICKS_SQL}) WHERE timestamp IS NOT NULL
"""


def stream_window_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update each window's monitoring result, correcting for late-arriving ticks."""
    changes_path = make_output_path(spark, "changes")
    deliveries = _load_tick_deliveries(spark, data_dir, ARRIVAL_ORDER)
    replay_ticks(deliveries, lambda ticks: tables.maintain_changes(ticks, changes_path))
    return tables.read_changes(spark, changes_path).drop("price_alert", "volume_alert")


REVISED_CHANGES_SQL = (
    f"SELECT * EXCLUDE (price_alert, volume_alert) FROM ({CHANGES_AT_MARKS_SQL})"
)


def stream_ohlcv_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the daily OHLCV view incrementally from the stream instead of rebuilding it daily."""
    view_path = make_output_path(spark, "daily-view")
    deliveries = _load_tick_deliveries(spark, data_dir, ARRIVAL_ORDER)
    replay_ticks(deliveries, lambda ticks: tables.maintain_daily_view(ticks, view_path))
    return read_view(spark, view_path)


def stream_latest_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest quote per series after streaming ``ticks`` and then ``new_ticks``."""
    quotes_path = make_output_path(spark, "quotes")
    columns = (*SERIES_KEY, *tables.QUOTE_COLUMNS)
    last_delivery_expr = f"{2**31 - 1} AS delivery"
    new_ticks = load(spark, data_dir, "new_ticks").selectExpr(
        *columns, last_delivery_expr
    )
    deliveries = _load_tick_deliveries(
        spark, data_dir, ARRIVAL_ORDER, columns
    ).unionByName(new_ticks)
    replay_ticks(
        deliveries, lambda ticks: tables.upsert_latest_quotes(ticks, quotes_path)
    )
    return Table(spark, quotes_path).read()


LATEST_QUOTES_SQL = """
SELECT base, target, market_name, id, timestamp, last_price, volume, is_stale
FROM (SELECT *, false AS is_new FROM ticks UNION ALL SELECT *, true FROM new_ticks)
WHERE timestamp IS NOT NULL AND last_price IS NOT NULL
QUALIFY row_number()
    OVER (PARTITION BY base, target, market_name ORDER BY timestamp DESC, id DESC, is_new) = 1
"""


def stream_alert_routing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each closed window's results to their topics once and return the messages."""
    publisher = Topics(make_output_path(spark, "topics"))
    deliveries = _load_tick_deliveries(spark, data_dir, EVENT_TIME_ORDER)
    replay_ticks(deliveries, lambda ticks: alerts.route_alerts(ticks, publisher))
    return decode_messages(publisher.read(spark)).selectExpr(
        "topic",
        "as_of",
        *SERIES_KEY,
        "message_key",
        "percent_change_volume",
        "percent_change_last_price",
    )


CLOSED_MESSAGES_SQL = f"""
WITH changes AS (FROM ({CHANGES_AT_MARKS_SQL}) WHERE as_of <= {_WATERMARK_SQL})
SELECT topic, as_of, base, target, market_name, message_key,
       percent_change_volume, percent_change_last_price
{ROUTED_MESSAGES_SQL}
"""


def stream_alert_cooldown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the streaming price alerts sent with a 30-minute cooldown per series."""
    sent_path = make_output_path(spark, "sent")
    cooldowns_path = make_output_path(spark, "silences")
    deliveries = _load_tick_deliveries(spark, data_dir, EVENT_TIME_ORDER)
    replay_ticks(
        deliveries,
        lambda ticks: alerts.alert_with_cooldown(ticks, sent_path, cooldowns_path),
    )
    return Table(spark, sent_path).read()


SENT_ALERTS_SQL = f"""
WITH RECURSIVE alerts AS MATERIALIZED (
    SELECT *, row_number() OVER in_order AS n,
           count(*) OVER (in_order RANGE BETWEEN CURRENT ROW AND INTERVAL 29 MINUTE FOLLOWING)
               AS covered
    FROM ({ALERTS_SQL}) WHERE metric = 'price' AND as_of <= {_WATERMARK_SQL}
    WINDOW in_order AS (PARTITION BY base, target, market_name ORDER BY as_of)
), sent AS (
    SELECT *, 0::BIGINT AS n_suppressed FROM alerts WHERE n = 1
    UNION ALL
    SELECT a.*, s.covered - 1 FROM sent s JOIN alerts a USING (base, target, market_name)
    WHERE a.n = s.n + s.covered
)
SELECT base, target, market_name, as_of, percent_change, n_suppressed FROM sent
"""


def stream_feed_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the closed uptime sessions of each market's feed."""
    sessions_path = make_output_path(spark, "sessions")
    columns = ("market_identifier", "timestamp", "is_stale")
    deliveries = _load_tick_deliveries(spark, data_dir, EVENT_TIME_ORDER, columns)
    replay_ticks(
        deliveries, lambda ticks: sessions.track_sessions(ticks, sessions_path)
    )
    return Table(spark, sessions_path).read()


CLOSED_SESSIONS_SQL = """
WITH marked AS (
    SELECT *, timestamp > lag(timestamp) OVER (PARTITION BY market_identifier ORDER BY timestamp)
                  + INTERVAL 15 MINUTE AS starts
    FROM ticks WHERE timestamp IS NOT NULL
)
SELECT market_identifier, min(timestamp) AS session_start, max(timestamp) AS session_end,
       count(*) AS n_ticks, count(*) FILTER (is_stale) AS n_stale
FROM (SELECT *, count(*) FILTER (starts) OVER (PARTITION BY market_identifier ORDER BY timestamp)
                    AS session
      FROM marked)
GROUP BY market_identifier, session
HAVING session_end <= (SELECT max(timestamp) - INTERVAL 25 MINUTE FROM ticks)
"""
