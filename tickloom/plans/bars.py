"""Daily and intraday OHLCV bars."""

from pyspark.sql import DataFrame, SparkSession

from tickloom.functions.expressions import is_in
from tickloom.jobs.merge import append_ticks, append_unseen_ticks
from tickloom.jobs.views import read_view, refresh_changed_days, refresh_view
from tickloom.operators import bars, prices
from tickloom.sources.dataset import load, get_table_location
from tickloom.sources.table import Table
from tickloom.workspace import make_output_path


def ohlcv_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily view's bars on demand without materializing them."""
    return bars.daily_bars(load(spark, data_dir, "ticks"))


def ohlcv_view_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the materialized daily view, run one full refresh and return the result."""
    table_location = get_table_location(data_dir, "ticks")
    view_path = make_output_path(spark, "daily-view")
    refresh_view(spark, table_location, view_path)
    refresh_view(spark, table_location, view_path)
    return read_view(spark, view_path)


DAILY_BARS_SQL = """
SELECT base, target, market_name,
       min(last_price) AS open_price, max(last_price) AS high_price, min(last_price) AS low_price,
       last(last_price ORDER BY timestamp, id) AS close_price, sum(volume) AS total_volume,
       date_trunc('day', timestamp) AS day
FROM ticks GROUP BY ALL
"""


def ohlcv_incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally refresh the materialized view with ``new_ticks``; ``refreshed`` flags rebuilt days."""
    output_dir = make_output_path(spark, "incremental-view")
    table_path = f"{output_dir}/ticks"
    view_path = f"{output_dir}/view"
    append_ticks(load(spark, data_dir, "ticks"), table_path)
    refresh_view(spark, table_path, view_path)
    append_unseen_ticks(load(spark, data_dir, "new_ticks"), table_path)
    refreshed_days = refresh_changed_days(spark, table_path, view_path)
    is_refreshed = is_in(Table(spark, view_path).partition_of_row, refreshed_days)
    return read_view(spark, view_path).selectExpr("*", f"{is_refreshed} AS refreshed")


ADDED_TICKS_SQL = (
    "SELECT DISTINCT * FROM new_ticks WHERE id NOT IN (SELECT id FROM main.ticks)"
)
UPDATED_BARS_SQL = (
    f"WITH ticks AS (FROM main.ticks UNION ALL {ADDED_TICKS_SQL}) {DAILY_BARS_SQL}"
)
REFRESHED_BARS_SQL = f"""
SELECT *, EXISTS (FROM ({ADDED_TICKS_SQL})
                  WHERE date_trunc('day', timestamp) IS NOT DISTINCT FROM day) AS refreshed
FROM ({UPDATED_BARS_SQL})
"""


def ohlcv_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily bars inserted or updated by ``new_ticks``, with their old and new values."""
    return bars.bar_revisions(
        load(spark, data_dir, "ticks"), load(spark, data_dir, "new_ticks")
    )


BAR_REVISIONS_SQL = f"""
SELECT n.base, n.target, n.market_name, n.day,
       if(o.base IS NULL, 'inserted', 'updated') AS change_type,
       o.high_price AS old_high, n.high_price AS new_high,
       o.low_price AS old_low, n.low_price AS new_low,
       o.close_price AS old_close, n.close_price AS new_close,
       o.total_volume AS old_volume, n.total_volume AS new_volume
FROM (({UPDATED_BARS_SQL}) EXCEPT ({DAILY_BARS_SQL})) n
LEFT JOIN ({DAILY_BARS_SQL}) o ON n.base = o.base AND n.target = o.target
    AND n.market_name IS NOT DISTINCT FROM o.market_name AND n.day IS NOT DISTINCT FROM o.day
"""


def ohlcv_true_open(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily bars using the day's first price as the open instead of its lowest."""
    return bars.daily_bars(load(spark, data_dir, "ticks"), open_rule="first")


TRUE_OPEN_BARS_SQL = """
SELECT base, target, market_name, first(last_price ORDER BY timestamp, id) AS open_price,
       max(last_price) AS high_price, min(last_price) AS low_price,
       last(last_price ORDER BY timestamp, id) AS close_price, sum(volume) AS total_volume,
       date_trunc('day', timestamp) AS day
FROM ticks GROUP BY ALL
"""


def ohlcv_clean_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily bars from deduplicated, unflagged snapshots, plus the polling-inflated raw volume."""
    return bars.clean_daily_bars(load(spark, data_dir, "ticks"))


CLEAN_TICKS_SQL = """
FROM (FROM main.ticks
      QUALIFY id = min(id) OVER (PARTITION BY base, target, market_identifier, timestamp))
WHERE timestamp IS NOT NULL AND is_anomaly IS NOT TRUE AND is_stale IS NOT TRUE
"""
_PRICED_MEASURES = """
    first(last_price ORDER BY timestamp, id) FILTER (last_price IS NOT NULL) AS open_price,
    max(last_price) AS high_price, min(last_price) AS low_price,
    last(last_price ORDER BY timestamp, id) FILTER (last_price IS NOT NULL) AS close_price,
    sum(volume) AS total_volume
"""
CLEAN_BARS_SQL = f"""
WITH clean AS (
    SELECT base, target, market_name, timestamp::DATE AS day, {_PRICED_MEASURES},
           count(*) AS n_clean
    FROM ({CLEAN_TICKS_SQL}) GROUP BY ALL
), raw AS (
    SELECT base, target, market_name, timestamp::DATE AS day,
           count(*) AS n_raw, sum(volume) AS raw_volume
    FROM ticks GROUP BY ALL
)
SELECT c.*, n_raw, raw_volume FROM clean c JOIN raw r USING (base, target, day)
WHERE c.market_name IS NOT DISTINCT FROM r.market_name
"""


def ohlcv_multi_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute five-minute, hourly, weekly and monthly bars in one table for multi-resolution charts."""
    return bars.chart_bars(load(spark, data_dir, "ticks"))


CHART_BARS_SQL = f"""
SELECT resolution, base, target, market_name,
       CASE resolution WHEN '5min' THEN time_bucket(INTERVAL 5 MINUTE, timestamp)
                       ELSE date_trunc(resolution, timestamp) END AS bar_start,
       {_PRICED_MEASURES}, count(*) AS n_ticks
FROM (SELECT *, unnest(['5min', 'hour', 'week', 'month']) AS resolution FROM ticks)
WHERE timestamp IS NOT NULL GROUP BY ALL
"""


def ohlcv_gap_filled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a continuous daily calendar per series, forward-filling missing closing prices."""
    return bars.forward_fill_closes(load(spark, data_dir, "ticks"))


FORWARD_FILLED_CLOSES_SQL = """
WITH own AS (
    SELECT base, target, market_name, timestamp::DATE AS day, count(*) AS n, sum(volume) AS volume,
           last(last_price ORDER BY timestamp, id) AS close
    FROM ticks WHERE timestamp IS NOT NULL GROUP BY ALL
), calendar AS (
    SELECT base, target, market_name,
           unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day
    FROM own GROUP BY base, target, market_name
)
SELECT c.*, last_value(close IGNORE NULLS) OVER so_far AS close_price,
       max(if(close IS NULL, NULL, c.day)) OVER so_far AS close_day,
       coalesce(n, 0) AS n_ticks, coalesce(volume, 0) AS total_volume
FROM calendar c LEFT JOIN own o ON c.base = o.base AND c.target = o.target AND c.day = o.day
    AND c.market_name IS NOT DISTINCT FROM o.market_name
WINDOW so_far AS (PARTITION BY c.base, c.target, c.market_name ORDER BY c.day)
"""


def time_weighted_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily time-weighted average price (TWAP) per series, avoiding polling-rate bias."""
    return prices.time_weighted_prices(load(spark, data_dir, "ticks"))


PRICES_BY_INSTANT_SQL = """
FROM ticks WHERE timestamp IS NOT NULL AND last_price IS NOT NULL
QUALIFY id = max(id) OVER (PARTITION BY base, target, market_name, timestamp)
"""
TIME_WEIGHTED_PRICES_SQL = f"""
WITH held AS (
    SELECT *, timestamp::DATE AS day,
           least(lead(epoch_us(timestamp)) OVER in_order, epoch_us(timestamp::DATE + 1))
               - epoch_us(timestamp) AS micros
    FROM ({PRICES_BY_INSTANT_SQL})
    WINDOW in_order AS (PARTITION BY base, target, market_name ORDER BY timestamp)
)
SELECT base, target, market_name, day, sum(last_price::DOUBLE * micros) / sum(micros) AS twap,
       sum(micros) / 1e6 AS held_seconds, count(*) AS n_prices
FROM held GROUP BY ALL
"""
