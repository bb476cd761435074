"""Data quality and profiling queries for the tick table."""

from pyspark.sql import DataFrame, SparkSession

from tickloom.operators import feeds, prices, profiles, renamings
from tickloom.plans.bars import PRICES_BY_INSTANT_SQL
from tickloom.sources.dataset import load


def tick_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicates, nulls, flagged ticks and future timestamps per market and day, with subtotals."""
    return feeds.build_quality_report(load(spark, data_dir, "ticks"))


QUALITY_REPORT_SQL = """
SELECT ['market_day', 'market', NULL, 'total'][grouping(market_identifier, day) + 1] AS level,
       market_identifier, day, count(*) AS n_ticks, count(*) - count(DISTINCT content) AS n_copies,
       count(*) - count(last_price) AS n_null_price, count(*) - count(volume) AS n_null_volume,
       count(*) FILTER (last_price <= 0) AS n_zero_price, count(*) FILTER (is_stale) AS n_stale,
       count(*) FILTER (is_anomaly) AS n_anomaly,
       count(*) FILTER (timestamp > last_fetch_at) AS n_future
FROM (SELECT *, content, timestamp::DATE AS day FROM (SELECT * EXCLUDE (id) FROM ticks) content)
GROUP BY ROLLUP (market_identifier, day) HAVING count(*) > 0
"""


def late_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how late out-of-order ticks arrive per market, to tune the allowed lateness for alerts."""
    return feeds.compute_lateness(load(spark, data_dir, "ticks"))


LATENESS_SQL = """
SELECT market_identifier, count(*) AS n_ticks, count(*) FILTER (late > 300e6) AS late_5min,
       count(*) FILTER (late > 600e6) AS late_10min, count(*) FILTER (late > 3600e6) AS late_1h,
       max(late) // 1000000 AS max_late_seconds
FROM (SELECT *, max(epoch_us(timestamp)) OVER (ORDER BY id) - epoch_us(timestamp) AS late
      FROM ticks WHERE timestamp IS NOT NULL)
GROUP BY ALL
"""


def market_name_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each market's name and incentive flag history, to trace series split by a rename."""
    return renamings.build_market_versions(load(spark, data_dir, "ticks"))


MARKET_VERSIONS_SQL = """
WITH marked AS (
    SELECT *, market_name IS DISTINCT FROM lag(market_name) OVER in_order
              OR has_trading_incentive IS DISTINCT FROM lag(has_trading_incentive) OVER in_order
              AS starts
    FROM ticks
    WHERE market_identifier IS NOT NULL AND timestamp IS NOT NULL
        AND has_trading_incentive IS NOT NULL
    WINDOW in_order AS (PARTITION BY market_identifier ORDER BY timestamp, id)
)
SELECT market_identifier, version, market_name, has_trading_incentive, min(timestamp) AS valid_from,
       lead(valid_from) OVER (PARTITION BY market_identifier ORDER BY version) AS valid_to,
       count(*) AS n_ticks
FROM (SELECT *, (sum(starts::INT) OVER (PARTITION BY market_identifier ORDER BY timestamp, id))::INT
                    AS version
      FROM marked)
GROUP BY market_identifier, version, market_name, has_trading_incentive
"""


def feed_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps of over ten minutes between a series' ticks, during which no alert could fire."""
    return feeds.find_feed_gaps(load(spark, data_dir, "ticks"))


FEED_GAPS_SQL = """
SELECT base, target, market_name,
       lag(timestamp) OVER (PARTITION BY base, target, market_name ORDER BY timestamp) AS gap_start,
       timestamp AS gap_end,
       date_diff('minute', time_bucket(INTERVAL 5 MINUTE, gap_start),
                           time_bucket(INTERVAL 5 MINUTE, gap_end)) // 5 - 1 AS empty_windows
FROM ticks QUALIFY gap_end > gap_start + INTERVAL 10 MINUTE
"""


def frozen_price_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs where the price was constant for at least an hour, with their stale tick counts."""
    return prices.find_constant_price_runs(load(spark, data_dir, "ticks"))


CONSTANT_PRICE_RUNS_SQL = f"""
SELECT base, target, market_name, min(timestamp) AS run_start, max(timestamp) AS run_end,
       last_price, count(*) AS n_ticks, count(*) FILTER (is_stale) AS n_stale
FROM (SELECT *, row_number() OVER (PARTITION BY base, target, market_name ORDER BY timestamp)
              - row_number() OVER (PARTITION BY base, target, market_name, last_price
                                   ORDER BY timestamp) AS run
      FROM ({PRICES_BY_INSTANT_SQL}))
GROUP BY base, target, market_name, last_price, run HAVING run_end >= run_start + INTERVAL 1 HOUR
"""


def approx_spread_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail quantiles of each market's bid-ask spread."""
    return profiles.spread_quantiles(load(spark, data_dir, "ticks"))


SORTED_SPREADS_SQL = """
SELECT market_identifier, list_sort(list(bid_ask_spread_percentage)) AS spreads
FROM ticks WHERE bid_ask_spread_percentage IS NOT NULL GROUP BY ALL
"""


def approx_distinct_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct snapshots per day and active series over the trailing seven days."""
    return profiles.estimate_distinct_counts(load(spark, data_dir, "ticks"))


DISTINCT_COUNTS_SQL = """
SELECT *, (SELECT count(DISTINCT (base, target, market_name)) FROM ticks
           WHERE timestamp::DATE BETWEEN day - 6 AND day) AS n_series_7d
FROM (SELECT timestamp::DATE AS day, count(*) AS n_ticks,
             count(DISTINCT (base, target, market_identifier, timestamp)) AS n_snapshots
      FROM ticks WHERE timestamp IS NOT NULL GROUP BY ALL)
"""


def approx_heavy_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trading pairs that account for at least one percent of all ticks."""
    return profiles.find_frequent_pairs(load(spark, data_dir, "ticks"))


FREQUENT_PAIRS_SQL = """
SELECT base, target, count(*) AS est_ticks, (SELECT count(*) FROM ticks) AS total_ticks
FROM ticks GROUP BY base, target HAVING est_ticks * 100 >= (SELECT count(*) FROM ticks)
"""
