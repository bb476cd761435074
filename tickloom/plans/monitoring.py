"""Window-over-window changes, threshold alerts, and backtests of the alert rule."""

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tickloom.functions.clock import EPOCH, from_epoch_micros
from tickloom.jobs.monitor import backfill, monitor, monitor_scheduled
from tickloom.operators import alerts, backtests, changes
from tickloom.operators.changes import CHANGE_COLUMNS, DEFAULT_RULE
from tickloom.operators.messages import (
    format_alert_lines,
    anomaly_topics,
    decode_messages,
)
from tickloom.operators.snapshots import clean_quotes
from tickloom.plans.bars import CLEAN_TICKS_SQL
from tickloom.schema import SERIES_KEY
from tickloom.sources.dataset import load, get_table_location
from tickloom.sources.topics import Topics
from tickloom.streaming.replay import split_into_deliveries
from tickloom.workspace import make_output_path


def _latest_run_start(spark: SparkSession, data_dir: str) -> datetime | None:
    runs = load(spark, data_dir, "monitor_runs")
    start_micros = runs.selectExpr("unix_micros(max(started_at))").first()[0]
    return None if start_micros is None else from_epoch_micros(start_micros)


def _at_latest_run(
    spark: SparkSession,
    data_dir: str,
    compute: Callable[[DataFrame, datetime], DataFrame],
) -> DataFrame:
    """Evaluate ``compute`` as of the latest run's start time. Empty if no run has started."""
    ticks = load(spark, data_dir, "ticks")
    as_of = _latest_run_start(spark, data_dir)
    return compute(ticks, as_of) if as_of else compute(ticks, EPOCH).limit(0)


# Represent each mean as an integer sum (in units of 1e-8) and a count, so comparisons are exact.
_TOTALS = """
    {'s': (sum(last_price) * 100000000)::HUGEINT, 'n': count(last_price)} AS price,
    {'s': (sum(volume) * 100000000)::HUGEINT, 'n': count(volume)} AS volume
"""
_SAME_SERIES = (
    "c.base = p.base AND c.target = p.target AND c.market_name = p.market_name"
)


def _mean(totals: str) -> str:
    return f"({totals}.s / {totals}.n / 1e8)"


def _percent_change(curr: str, prev: str) -> str:
    return f"(100 * ({curr}.s * {prev}.n - {prev}.s * {curr}.n) / nullif({prev}.s * {curr}.n, 0))"


def _meets_threshold(curr: str, prev: str, threshold_permille: str = "20") -> str:
    scaled_diff = f"1000 * abs({curr}.s * {prev}.n - {prev}.s * {curr}.n)"
    return f"coalesce({prev}.s != 0 AND {scaled_diff} >= {threshold_permille} * abs({prev}.s) * {curr}.n, false)"


_RESULT_PROJECTION = f"""
    c.as_of, c.base, c.target, c.market_name,
    {_mean("c.volume")} AS avg_volume, {_mean("c.price")} AS avg_last_price,
    if(p.volume.s IS NULL, 0, {_percent_change("c.volume", "p.volume")}) AS percent_change_volume,
    if(p.price.s IS NULL, 0, {_percent_change("c.price", "p.price")}) AS percent_change_last_price,
    {_meets_threshold("c.price", "p.price")} AS price_alert,
    {_meets_threshold("c.volume", "p.volume")} AS volume_alert
"""
CHANGES_AT_RUNS_SQL = f"""
WITH windows AS (
    SELECT as_of, timestamp >= as_of - INTERVAL 5 MINUTE AS is_current,
           base, target, market_name, {_TOTALS}
    FROM ticks JOIN (SELECT DISTINCT started_at AS as_of FROM monitor_runs)
        ON timestamp >= as_of - INTERVAL 10 MINUTE AND timestamp < as_of
    GROUP BY ALL
)
SELECT {_RESULT_PROJECTION}
FROM (FROM windows WHERE is_current) c
LEFT JOIN (FROM windows WHERE NOT is_current) p ON {_SAME_SERIES} AND c.as_of = p.as_of
"""
LATEST_CHANGES_SQL = f"""
FROM ({CHANGES_AT_RUNS_SQL}) WHERE as_of = (SELECT max(started_at) FROM monitor_runs)
"""
WINDOW_TOTALS_SQL = f"""
SELECT time_bucket(INTERVAL 5 MINUTE, timestamp) + INTERVAL 5 MINUTE AS as_of,
       base, target, market_name, {_TOTALS}
FROM ticks WHERE timestamp IS NOT NULL GROUP BY ALL
"""
COMPARISONS_SQL = f"""
WITH windows AS (
    SELECT *, unnest(['price', 'volume']) AS metric, unnest([price, volume]) AS totals
    FROM ({WINDOW_TOTALS_SQL})
)
SELECT c.as_of, c.base, c.target, c.market_name, c.metric,
       {_mean("c.totals")} AS current_mean, {_mean("p.totals")} AS previous_mean,
       {_percent_change("c.totals", "p.totals")} AS percent_change,
       {_meets_threshold("c.totals", "p.totals")} AS alerting, p.totals AS previous
FROM windows c JOIN windows p
    ON {_SAME_SERIES} AND c.metric = p.metric AND p.as_of = c.as_of - INTERVAL 5 MINUTE
WHERE c.totals.n > 0 AND p.totals.s != 0
"""
ALERTS_SQL = (
    f"SELECT * EXCLUDE (alerting, previous) FROM ({COMPARISONS_SQL}) WHERE alerting"
)


def monitor_window_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-series means and percent changes for the five minutes before the latest run."""
    return _at_latest_run(spark, data_dir, changes.changes_at).selectExpr(
        *CHANGE_COLUMNS
    )


WINDOW_CHANGE_SQL = (
    f"SELECT * EXCLUDE (as_of, price_alert, volume_alert) {LATEST_CHANGES_SQL}"
)


def monitor_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the latest monitoring run's messages and read them back from their topics."""
    publisher = Topics(make_output_path(spark, "topics"))
    if as_of := _latest_run_start(spark, data_dir):
        monitor(spark, get_table_location(data_dir, "ticks"), publisher, as_of)
    return decode_messages(publisher.read(spark)).drop("as_of")


# Routes rows of the `changes` relation to topics. Omits the JSON payload, as its formatting
# differs between engines.
ROUTED_MESSAGES_SQL = """
FROM (SELECT unnest(['tickers_agg', if(price_alert, 'tickers_agg_price_anomalies', NULL),
                     if(volume_alert, 'tickers_agg_volume_anomalies', NULL)]) AS topic,
             base || '|' || target || '|' || coalesce(market_name, 'None') AS message_key,
             * EXCLUDE (price_alert, volume_alert)
      FROM changes)
WHERE topic IS NOT NULL
"""
PUBLISHED_FIELDS_SQL = f"""
WITH changes AS ({LATEST_CHANGES_SQL}) SELECT * EXCLUDE (as_of) {ROUTED_MESSAGES_SQL}
"""


def recent_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-series means since five minutes before the latest run, with no upper bound."""

    def compute_averages(ticks: DataFrame, as_of: datetime) -> DataFrame:
        return changes.averages_since(ticks, as_of - DEFAULT_RULE.window)

    return _at_latest_run(spark, data_dir, compute_averages)


RECENT_AVERAGES_SQL = """
SELECT base, target, market_name, avg(volume) AS avg_volume, avg(last_price) AS avg_price
FROM ticks WHERE timestamp >= (SELECT max(started_at) FROM monitor_runs) - INTERVAL 5 MINUTE
GROUP BY ALL
"""


def alert_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return human-readable alert messages for the latest monitoring run."""
    formatted_alerts = alerts.with_alert_text(
        _at_latest_run(spark, data_dir, alerts.alerts_at)
    )
    return formatted_alerts.selectExpr(
        *SERIES_KEY, "metric", "percent_change", "alert_text"
    )


ALERT_TEXTS_SQL = f"""
SELECT base, target, market_name, metric, percent_change,
       format('Alert: a significant percentual change in {{}} was detected for {{}}!', metric, base)
           AS alert_text
FROM (SELECT *, unnest(['price', 'volume']) AS metric,
             unnest([percent_change_last_price, percent_change_volume]) AS percent_change,
             unnest([price_alert, volume_alert]) AS alerting
      {LATEST_CHANGES_SQL})
WHERE alerting
"""


def scheduled_alert_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored alert log after processing out-of-order and duplicate runs."""
    publisher = Topics(make_output_path(spark, "topics"))
    ticks_path = get_table_location(data_dir, "ticks")
    runs = load(spark, data_dir, "monitor_runs")
    early, middle, late = split_into_deliveries(runs, "unix_micros(scheduled_at)", 3)
    for attempts in (middle, late, early, middle):
        monitor_scheduled(attempts, ticks_path, publisher)
    return format_alert_lines(publisher.read(spark, anomaly_topics().values()))


SCHEDULED_ALERTS_SQL = f"""
SELECT scheduled_at, as_of, base, target, market_name, metric, percent_change,
       format('Alert: a significant percentual change in {{}} was detected for {{}}!', metric, base)
           AS alert_text
FROM (SELECT *, unnest(['price', 'volume']) AS metric,
             unnest([percent_change_last_price, percent_change_volume]) AS percent_change,
             unnest([price_alert, volume_alert]) AS alerting
      FROM ({CHANGES_AT_RUNS_SQL}))
JOIN (SELECT scheduled_at, max(started_at) AS as_of FROM monitor_runs GROUP BY ALL) USING (as_of)
WHERE alerting
"""


def monitor_replay_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monitoring results for every recorded attempt, as of its unaligned start time."""
    ticks = load(spark, data_dir, "ticks")
    runs = load(spark, data_dir, "monitor_runs")
    return changes.changes_at_attempts(ticks, runs).drop("price_alert", "volume_alert")


ATTEMPT_CHANGES_SQL = f"""
SELECT attempt_id, c.* EXCLUDE (price_alert, volume_alert)
FROM ({CHANGES_AT_RUNS_SQL}) c JOIN monitor_runs ON as_of = started_at
"""


def monitor_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill monitoring results and alerts for every five-minute window and read them back."""
    return backfill(
        spark, get_table_location(data_dir, "ticks"), make_output_path(spark, "history")
    ).read()


CHANGES_AT_MARKS_SQL = f"""
SELECT {_RESULT_PROJECTION}
FROM ({WINDOW_TOTALS_SQL}) c
LEFT JOIN ({WINDOW_TOTALS_SQL}) p ON {_SAME_SERIES} AND p.as_of = c.as_of - INTERVAL 5 MINUTE
"""


def monitor_clean_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute alerts after removing duplicate snapshots and provider-flagged ticks."""
    return alerts.alerts_at_marks(clean_quotes(load(spark, data_dir, "ticks")))


CLEAN_ALERTS_SQL = f"WITH ticks AS ({CLEAN_TICKS_SQL}) {ALERTS_SQL}"


def tick_level_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the price alert rule at every tick instead of every five minutes."""
    return alerts.alerts_at_ticks(load(spark, data_dir, "ticks"))


TICK_LEVEL_ALERTS_SQL = f"""
WITH windows AS (
    SELECT c.*, timestamp > as_of - INTERVAL 5 MINUTE AS is_current, {_TOTALS}
    FROM (SELECT DISTINCT base, target, market_name, timestamp AS as_of FROM ticks) c
    JOIN ticks p ON {_SAME_SERIES} AND timestamp > as_of - INTERVAL 10 MINUTE AND timestamp <= as_of
    GROUP BY ALL
)
SELECT c.base, c.target, c.market_name, c.as_of, {_mean("c.price")} AS current_mean,
       {_mean("p.price")} AS previous_mean, {_percent_change("c.price", "p.price")} AS percent_change
FROM windows c JOIN windows p ON {_SAME_SERIES} AND c.as_of = p.as_of
WHERE c.is_current AND NOT p.is_current AND {_meets_threshold("c.price", "p.price")}
"""


def alert_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest alert counts over a grid of thresholds and window lengths."""
    return backtests.sweep_thresholds(load(spark, data_dir, "ticks"))


THRESHOLD_SWEEP_SQL = f"""
WITH windows AS (
    SELECT *, unnest(['price', 'volume']) AS metric, unnest([price, volume]) AS totals
    FROM (SELECT window_minutes, time_bucket(to_minutes(window_minutes), timestamp) AS start,
                 base, target, market_name, {_TOTALS}
          FROM (SELECT *, unnest([5, 15, 60]) AS window_minutes FROM ticks) GROUP BY ALL)
), compared AS (
    SELECT c.*, p.totals AS previous
    FROM windows c JOIN windows p ON {_SAME_SERIES} AND c.metric = p.metric
        AND c.window_minutes = p.window_minutes AND p.start = c.start - to_minutes(c.window_minutes)
    WHERE c.totals.n > 0 AND p.totals.s != 0
), settings AS (
    SELECT *, unnest([0.5, 1, 2, 5, 10])::DECIMAL(3,1) AS threshold
    FROM (SELECT *, unnest(['price', 'volume']) AS metric
          FROM (SELECT unnest([5, 15, 60]) AS window_minutes))
)
SELECT window_minutes, metric, threshold, count(base) AS n_compared,
       count(*) FILTER (alerting) AS n_alerts,
       count(DISTINCT (base, target, market_name)) FILTER (alerting) AS n_series
FROM (SELECT *, {_meets_threshold("totals", "previous", "(threshold * 10)::INT")} AS alerting
      FROM settings LEFT JOIN compared USING (window_minutes, metric))
GROUP BY ALL
"""


def alerts_missed_by_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find alerts a live run would have missed or falsely raised due to late-arriving ticks."""
    return backtests.find_late_data_errors(load(spark, data_dir, "ticks"))


LATE_DATA_ERRORS_SQL = f"""
WITH placed AS (
    SELECT *, time_bucket(INTERVAL 5 MINUTE, timestamp) + to_minutes(age) AS as_of,
           unnest(['missed', 'spurious']) AS verdict
    FROM (SELECT *, unnest([5, 10]) AS age FROM ticks)
), windows AS (
    SELECT *, unnest(['price', 'volume']) AS metric, unnest([price, volume]) AS totals
    FROM (SELECT as_of, age, verdict, base, target, market_name, {_TOTALS} FROM placed
          WHERE verdict = 'missed' OR last_fetch_at IS NULL OR last_fetch_at < as_of GROUP BY ALL)
)
SELECT as_of, base, target, market_name, metric, min(verdict) AS verdict
FROM windows c JOIN windows p USING (as_of, base, target, market_name, metric, verdict)
WHERE c.age = 5 AND p.age = 10 AND {_meets_threshold("c.totals", "p.totals")}
GROUP BY ALL HAVING count(*) = 1
"""


def alerts_missed_by_downtime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily counts of monitored windows and of alerts missed during downtime."""
    ticks = load(spark, data_dir, "ticks")
    runs = load(spark, data_dir, "monitor_runs")
    return backtests.compute_downtime_losses(ticks, runs)


DOWNTIME_LOSSES_SQL = f"""
WITH marks AS (
    SELECT as_of, sum(price_alert::INT + volume_alert::INT) AS alerts,
           as_of IN (SELECT scheduled_at FROM monitor_runs WHERE started_at IS NOT NULL) AS watched
    FROM ({CHANGES_AT_MARKS_SQL}) GROUP BY as_of
)
SELECT (as_of - INTERVAL 5 MINUTE)::DATE AS day, count(*) AS n_marks,
       count(*) FILTER (watched) AS n_watched, sum(alerts)::BIGINT AS n_alerts,
       sum(if(watched, 0, alerts))::BIGINT AS n_missed
FROM marks GROUP BY ALL
"""


def alert_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge consecutive alerts into episodes, so a sustained move counts as one incident."""
    return alerts.merge_alert_episodes(
        alerts.alerts_at_marks(load(spark, data_dir, "ticks"))
    )


ALERT_EPISODES_SQL = f"""
WITH starts AS (
    SELECT *, lag(as_of) OVER (PARTITION BY base, target, market_name, metric ORDER BY as_of)
                  IS DISTINCT FROM as_of - INTERVAL 5 MINUTE AS is_first
    FROM ({ALERTS_SQL})
)
SELECT base, target, market_name, metric, first_as_of, max(as_of) AS last_as_of,
       count(*) AS n_alerts, max(abs(percent_change)) AS peak_change
FROM (SELECT *, max(if(is_first, as_of, NULL))
                    OVER (PARTITION BY base, target, market_name, metric ORDER BY as_of)
                    AS first_as_of
      FROM starts)
GROUP BY ALL
"""


def alert_daily_digest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten series by alert count for each day."""
    return alerts.build_daily_digest(
        alerts.alerts_at_marks(load(spark, data_dir, "ticks"))
    )


DAILY_DIGEST_SQL = f"""
SELECT day, (row_number() OVER (PARTITION BY day ORDER BY price_alerts + volume_alerts DESC,
                                base, target, market_name))::INT AS place,
       * EXCLUDE (day),
       (sum(price_alerts + volume_alerts) OVER (PARTITION BY day))::BIGINT AS day_alerts
FROM (SELECT (as_of - INTERVAL 5 MINUTE)::DATE AS day, base, target, market_name,
             count(*) FILTER (metric = 'price') AS price_alerts,
             count(*) FILTER (metric = 'volume') AS volume_alerts
      FROM ({ALERTS_SQL}) GROUP BY ALL)
QUALIFY place <= 10
"""


def market_wide_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether the move was market-wide for each asset and window with a price alert."""
    return alerts.detect_market_wide_moves(load(spark, data_dir, "ticks"))


MARKET_WIDE_MOVES_SQL = f"""
SELECT base, as_of, count(*) AS n_series,
       count(*) FILTER (alerting AND current_mean > previous_mean) AS n_up,
       count(*) FILTER (alerting AND current_mean < previous_mean) AS n_down,
       n_series >= 3 AND greatest(n_up, n_down) > n_series / 2 AS market_wide
FROM ({COMPARISONS_SQL}) WHERE metric = 'price' GROUP BY base, as_of HAVING bool_or(alerting)
"""


def alert_follow_through(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each price alert by whether the move still held 15 minutes later."""
    return backtests.classify_follow_through(load(spark, data_dir, "ticks"))


FOLLOW_THROUGH_SQL = f"""
SELECT c.base, c.target, c.market_name, c.as_of, percent_change, {_mean("p.price")} AS later_mean,
       CASE WHEN later_mean IS NULL THEN 'unknown'
            WHEN NOT {_meets_threshold("p.price", "previous")} THEN 'faded'
            WHEN (later_mean > previous_mean) = (current_mean > previous_mean) THEN 'held'
            ELSE 'reversed' END AS outcome
FROM ({COMPARISONS_SQL}) c
LEFT JOIN ({WINDOW_TOTALS_SQL}) p ON {_SAME_SERIES} AND p.as_of = c.as_of + INTERVAL 15 MINUTE
WHERE metric = 'price' AND alerting
"""
