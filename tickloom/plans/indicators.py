"""Technical indicators computed per series."""

from pyspark.sql import DataFrame, SparkSession

from tickloom.operators import indicators, prices
from tickloom.operators.bars import daily_closes
from tickloom.sources.dataset import load


def _load_daily_closes(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily_closes(load(spark, data_dir, "ticks"))


_BY_DAY = "PARTITION BY base, target, market_name ORDER BY day"
DAILY_CLOSES_SQL = f"""
SELECT *, row_number() OVER ({_BY_DAY}) AS n, lag(close_price) OVER ({_BY_DAY}) AS before
FROM (SELECT base, target, market_name, timestamp::DATE AS day,
             last(last_price ORDER BY timestamp, id) AS close_price,
             max(last_price) AS high_price, min(last_price) AS low_price
      FROM ticks WHERE timestamp IS NOT NULL GROUP BY ALL)
WHERE close_price IS NOT NULL
"""
_NEXT_CLOSE = """c.base = p.base AND c.target = p.target
    AND c.market_name IS NOT DISTINCT FROM p.market_name AND c.n = p.n + 1"""


def moving_average_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 7-bar simple moving average of the daily close."""
    return indicators.moving_average(_load_daily_closes(spark, data_dir))


MOVING_AVERAGE_SQL = f"""
SELECT base, target, market_name, day, close_price,
       avg(close_price) OVER ({_BY_DAY} ROWS 6 PRECEDING) AS moving_average,
       least(n, 7)::INT AS n_bars
FROM ({DAILY_CLOSES_SQL})
"""


def rsi_simple(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 14-bar relative strength index (RSI) from rolling sums of gains and losses."""
    return indicators.simple_rsi(_load_daily_closes(spark, data_dir))


DAILY_MOVES_SQL = f"""
SELECT *, sum(gain) OVER recent::DOUBLE AS gains, sum(loss) OVER recent::DOUBLE AS losses
FROM (SELECT *, greatest(close_price - before, 0) AS gain, greatest(before - close_price, 0) AS loss
      FROM ({DAILY_CLOSES_SQL}))
WINDOW recent AS ({_BY_DAY} ROWS 13 PRECEDING)
"""
SIMPLE_RSI_SQL = f"""
SELECT base, target, market_name, day, close_price,
       if(n > 14, 100 * gains / nullif(gains + losses, 0), NULL) AS rsi
FROM ({DAILY_MOVES_SQL})
"""


def rsi_wilder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 14-bar RSI with Wilder's smoothing over the full history."""
    return indicators.wilder_rsi(_load_daily_closes(spark, data_dir))


WILDER_RSI_SQL = f"""
WITH RECURSIVE moves AS MATERIALIZED ({DAILY_MOVES_SQL}), smoothed AS (
    SELECT *, NULL::DOUBLE AS avg_gain, NULL::DOUBLE AS avg_loss FROM moves WHERE n = 1
    UNION ALL
    SELECT c.*, if(c.n = 15, c.gains / 14, (13 * avg_gain + c.gain) / 14),
                if(c.n = 15, c.losses / 14, (13 * avg_loss + c.loss) / 14)
    FROM smoothed p JOIN moves c ON {_NEXT_CLOSE}
)
SELECT base, target, market_name, day, close_price, avg_gain, avg_loss,
       100 * avg_gain / nullif(avg_gain + avg_loss, 0) AS rsi
FROM smoothed
"""


def ema_macd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exponential moving averages of the close, the MACD line and its signal line."""
    return indicators.macd(_load_daily_closes(spark, data_dir))


MACD_SQL = f"""
WITH RECURSIVE closes AS MATERIALIZED ({DAILY_CLOSES_SQL}), averages AS (
    SELECT *, close_price::DOUBLE AS ema_12, close_price::DOUBLE AS ema_26, 0::DOUBLE AS signal
    FROM closes WHERE n = 1
    UNION ALL
    SELECT c.*, ema_12 + (c.close_price - ema_12) * 2 / 13 AS fast,
                ema_26 + (c.close_price - ema_26) * 2 / 27 AS slow,
                signal + (fast - slow - signal) * 2 / 10
    FROM averages p JOIN closes c ON {_NEXT_CLOSE}
)
SELECT base, target, market_name, day, close_price, ema_12, ema_26, ema_12 - ema_26 AS macd,
       signal AS macd_signal
FROM averages
"""


def bollinger_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Bollinger Bands: the 20-bar moving average plus or minus two standard deviations."""
    return indicators.bollinger_bands(_load_daily_closes(spark, data_dir))


BOLLINGER_BANDS_SQL = f"""
SELECT base, target, market_name, day, close_price, avg(close_price) OVER recent AS middle_band,
       middle_band + 2 * stddev_pop(close_price) OVER recent AS upper_band,
       middle_band - 2 * stddev_pop(close_price) OVER recent AS lower_band
FROM ({DAILY_CLOSES_SQL}) WINDOW recent AS ({_BY_DAY} ROWS 19 PRECEDING) QUALIFY n >= 20
"""


def moving_average_crossovers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the days on which the 7-bar and 20-bar moving averages cross."""
    return indicators.crossovers(_load_daily_closes(spark, data_dir))


CROSSOVERS_SQL = f"""
WITH sums AS (
    SELECT *, sum(close_price) OVER ({_BY_DAY} ROWS 6 PRECEDING) AS short,
              sum(close_price) OVER ({_BY_DAY} ROWS 19 PRECEDING) AS long
    FROM ({DAILY_CLOSES_SQL})
)
SELECT base, target, market_name, day, if(short * 20 > long * 7, 'up', 'down') AS direction,
       short::DOUBLE / 7 AS short_average, long::DOUBLE / 20 AS long_average
FROM sums WHERE n >= 20 AND short * 20 != long * 7
QUALIFY direction != lag(direction) OVER ({_BY_DAY})
"""


def return_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily log returns and their 14-day rolling volatility."""
    return indicators.return_volatility(_load_daily_closes(spark, data_dir))


RETURN_VOLATILITY_SQL = f"""
SELECT *, (count(log_return) OVER recent)::INT AS n_returns,
       stddev_samp(log_return) OVER recent AS volatility
FROM (SELECT base, target, market_name, day,
             CASE WHEN lag(day) OVER ({_BY_DAY}) = day - 1 AND close_price > 0 AND before > 0
                  THEN ln(close_price::DOUBLE / before::DOUBLE) END AS log_return
      FROM ({DAILY_CLOSES_SQL}))
WINDOW recent AS ({_BY_DAY} RANGE INTERVAL 13 DAY PRECEDING)
"""


def average_true_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily true range and its 14-bar simple moving average (ATR)."""
    return indicators.average_true_range(_load_daily_closes(spark, data_dir))


AVERAGE_TRUE_RANGE_SQL = f"""
SELECT base, target, market_name, day, close_price,
       greatest(high_price - low_price, abs(high_price - before), abs(low_price - before))::DOUBLE
           AS true_range,
       if(n >= 14, avg(true_range) OVER ({_BY_DAY} ROWS 13 PRECEDING), NULL) AS average_range
FROM ({DAILY_CLOSES_SQL})
"""


def stochastic_oscillator(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 14-bar stochastic oscillator (%K) and its 3-bar moving average (%D)."""
    return indicators.stochastic_oscillator(_load_daily_closes(spark, data_dir))


STOCHASTIC_OSCILLATOR_SQL = f"""
SELECT *, (percent_k + lag(percent_k) OVER by_day + lag(percent_k, 2) OVER by_day) / 3 AS percent_d
FROM (SELECT base, target, market_name, day, close_price,
             100 * (close_price - min(low_price) OVER recent)::DOUBLE
                 / nullif(max(high_price) OVER recent - min(low_price) OVER recent, 0) AS percent_k
      FROM ({DAILY_CLOSES_SQL}) WINDOW recent AS ({_BY_DAY} ROWS 13 PRECEDING) QUALIFY n >= 14)
WINDOW by_day AS ({_BY_DAY})
"""


def max_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the maximum peak-to-trough drawdown of each series over all its ticks."""
    return prices.max_drawdowns(load(spark, data_dir, "ticks"))


MAX_DRAWDOWN_SQL = """
SELECT base, target, market_name,
       100 * (((peak - last_price) * 100000000)::HUGEINT / (peak * 100000000)::HUGEINT)
           AS drawdown_percent,
       peak AS peak_price, last_price AS trough_price, timestamp AS trough_at
FROM (SELECT *, max(last_price) OVER (PARTITION BY base, target, market_name
                                      ORDER BY timestamp, id) AS peak
      FROM ticks WHERE timestamp IS NOT NULL AND last_price > 0 AND is_anomaly IS NOT TRUE)
QUALIFY row_number() OVER (PARTITION BY base, target, market_name
                           ORDER BY drawdown_percent DESC, timestamp, id) = 1
"""
