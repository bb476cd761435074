"""Cross-market price and volume analytics for each coin."""

from pyspark.sql import DataFrame, SparkSession

from tickloom.operators import arbitrage, conversion, markets
from tickloom.sources.dataset import load

_LATEST_FIRST = "ORDER BY timestamp DESC, id DESC"


def coin_daily_usd_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the volume-weighted USD price per coin and day across all markets and pairs."""
    return markets.coin_usd_prices(load(spark, data_dir, "ticks"))


COIN_USD_PRICES_SQL = f"""
SELECT coin_id, day, count(*) AS n_series, sum(converted_volume_usd) AS usd_volume,
       weighted_avg(converted_last_usd::DOUBLE, converted_volume_usd::DOUBLE) AS usd_price,
       min(converted_last_usd) AS min_usd, max(converted_last_usd) AS max_usd
FROM (SELECT *, timestamp::DATE AS day FROM ticks
      WHERE coin_id IS NOT NULL AND timestamp IS NOT NULL AND converted_last_usd > 0
          AND converted_volume_usd > 0 AND is_anomaly IS NOT TRUE
      QUALIFY row_number()
          OVER (PARTITION BY coin_id, day, base, target, market_name {_LATEST_FIRST}) = 1)
GROUP BY ALL
"""


def market_volume_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three markets by USD volume per coin and day, with their volume shares."""
    return markets.volume_shares(load(spark, data_dir, "ticks"))


VOLUME_SHARES_SQL = f"""
WITH volumes AS (
    SELECT coin_id, day, market_identifier, sum(converted_volume_usd) AS usd_volume
    FROM (SELECT *, timestamp::DATE AS day FROM ticks
          WHERE coin_id IS NOT NULL AND market_identifier IS NOT NULL AND timestamp IS NOT NULL
              AND converted_volume_usd > 0
          QUALIFY row_number()
              OVER (PARTITION BY coin_id, day, market_identifier, base, target {_LATEST_FIRST}) = 1)
    GROUP BY ALL
)
SELECT coin_id, day,
       (row_number() OVER (coin_day ORDER BY usd_volume DESC, market_identifier))::INT AS place,
       market_identifier, usd_volume,
       100 * usd_volume::DOUBLE / sum(usd_volume) OVER coin_day AS share_percent,
       count(*) OVER coin_day AS n_markets
FROM volumes WINDOW coin_day AS (PARTITION BY coin_id, day) QUALIFY place <= 3
"""


def cross_market_price_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cross-market price gap for each pair and five-minute window."""
    return markets.compute_price_gaps(load(spark, data_dir, "ticks"))


PRICE_GAPS_SQL = f"""
SELECT base, target, window_start, count(*) AS n_markets,
       first(market_name ORDER BY last_price, market_name) AS low_market,
       min(last_price) AS low_price,
       first(market_name ORDER BY last_price DESC, market_name) AS high_market,
       max(last_price) AS high_price,
       100 * (high_price - low_price)::DOUBLE / low_price AS gap_percent,
       (high_price - low_price) * 50 >= low_price AS wide
FROM (SELECT *, time_bucket(INTERVAL 5 MINUTE, timestamp) AS window_start FROM ticks
      WHERE market_name IS NOT NULL AND timestamp IS NOT NULL AND last_price > 0
          AND is_anomaly IS NOT TRUE AND is_stale IS NOT TRUE
      QUALIFY row_number()
          OVER (PARTITION BY base, target, market_name, window_start {_LATEST_FIRST}) = 1)
GROUP BY base, target, window_start HAVING n_markets >= 2
"""


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return USD quotes that deviate from their coin's median, with the provider's anomaly flag."""
    return markets.find_outlier_quotes(load(spark, data_dir, "ticks"))


OUTLIER_QUOTES_SQL = f"""
WITH quotes AS (
    SELECT *, time_bucket(INTERVAL 5 MINUTE, timestamp) AS window_start FROM ticks
    WHERE coin_id IS NOT NULL AND timestamp IS NOT NULL AND converted_last_usd > 0
    QUALIFY row_number()
        OVER (PARTITION BY coin_id, window_start, base, target, market_name {_LATEST_FIRST}) = 1
), medians AS (
    SELECT coin_id, window_start, count(*) AS n_quotes,
           list(converted_last_usd ORDER BY converted_last_usd) AS sorted,
           sorted[(n_quotes + 1) // 2] + sorted[n_quotes // 2 + 1] AS twice
    FROM quotes GROUP BY coin_id, window_start
)
SELECT id, coin_id, base, target, market_name, window_start, converted_last_usd,
       twice::DOUBLE / 2 AS consensus_usd, n_quotes,
       100 * (2 * converted_last_usd - twice)::DOUBLE / twice AS deviation_percent, is_anomaly
FROM quotes JOIN medians USING (coin_id, window_start)
WHERE n_quotes >= 3 AND abs(2 * converted_last_usd - twice) * 50 >= twice
"""


def market_lead_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute lead-lag correlations per pair to find the markets that give the earliest alerts."""
    return markets.lead_lag_correlations(load(spark, data_dir, "ticks"))


LEAD_LAG_CORRELATIONS_SQL = """
WITH levels AS (
    SELECT base, target, market_name, floor(epoch_us(timestamp) / 300e6) AS mark,
           ln(avg(last_price)) AS level
    FROM ticks WHERE last_price > 0 AND is_anomaly IS NOT TRUE GROUP BY ALL
), moves AS (
    SELECT c.*, c.level - p.level AS move FROM levels c JOIN levels p USING (base, target)
    WHERE c.mark = p.mark + 1 AND c.market_name IS NOT DISTINCT FROM p.market_name
), compared AS (
    SELECT c.*, avg(o.move) AS others FROM moves c JOIN moves o USING (base, target, mark)
    WHERE c.market_name IS DISTINCT FROM o.market_name GROUP BY ALL
)
SELECT base, target, c.market_name, count(*) AS n_windows,
       CASE WHEN least(stddev_pop(p.move), stddev_pop(c.others)) > 1e-14
            THEN corr(p.move, c.others) END AS leads,
       CASE WHEN least(stddev_pop(p.others), stddev_pop(c.move)) > 1e-14
            THEN corr(p.others, c.move) END AS follows
FROM compared c JOIN compared p USING (base, target)
WHERE c.mark = p.mark + 1 AND c.market_name IS NOT DISTINCT FROM p.market_name
GROUP BY ALL HAVING n_windows >= 10
"""


def coin_return_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations of the tracked coins' daily USD log returns."""
    ticks = load(spark, data_dir, "ticks")
    tracked_coins = load(spark, data_dir, "tracked_coins")
    return markets.return_correlations(ticks, tracked_coins)


RETURN_CORRELATIONS_SQL = """
WITH prices AS (
    SELECT coin_id, timestamp::DATE AS day, avg(converted_last_usd) AS price FROM ticks
    WHERE coin_id IN (SELECT coin_id FROM tracked_coins) AND converted_last_usd > 0
        AND is_anomaly IS NOT TRUE
    GROUP BY ALL
), moves AS (
    SELECT c.coin_id, c.day, ln(c.price / p.price) AS move
    FROM prices c JOIN prices p ON c.coin_id = p.coin_id AND c.day = p.day + 1
)
SELECT a.coin_id AS coin_a, b.coin_id AS coin_b, count(*) AS n_days,
       CASE WHEN least(stddev_pop(a.move), stddev_pop(b.move)) > 1e-14
            THEN corr(a.move, b.move) END AS correlation
FROM moves a JOIN moves b ON a.day = b.day AND a.coin_id < b.coin_id
GROUP BY ALL HAVING n_days >= 10
"""


def usd_conversion_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each tick's USD price against the as-of rate of its quote currency."""
    return conversion.check_conversions(load(spark, data_dir, "ticks"))


CONVERSION_CHECK_SQL = """
WITH rates AS (
    SELECT coin_id AS coin, timestamp AS rated_at, max(id) AS rate_id,
           max_by(converted_last_usd, id) AS rate
    FROM ticks WHERE converted_last_usd > 0 AND is_anomaly IS NOT TRUE GROUP BY ALL
), rated AS (
    SELECT id, converted_last_usd, rate_id, rated_at >= timestamp - INTERVAL 1 HOUR AS fresh,
           if(fresh, last_price::DECIMAL(38,8) * rate, NULL) AS implied
    FROM ticks ASOF LEFT JOIN rates ON target_coin_id = coin AND timestamp >= rated_at
    WHERE timestamp IS NOT NULL AND last_price IS NOT NULL AND target_coin_id IS NOT NULL
)
SELECT id, if(fresh, rate_id, NULL) AS rate_id, implied::DOUBLE AS implied_usd, converted_last_usd,
       abs(converted_last_usd - implied) * 50 >= abs(nullif(implied, 0)) AS mismatch
FROM rated
"""


def usd_conversion_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each asset's daily USD price from its shortest conversion paths over traded pairs."""
    return conversion.derive_cross_prices(load(spark, data_dir, "ticks"))


def triangular_arbitrage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute triangular arbitrage round-trip rates to check each market's price consistency."""
    return arbitrage.compute_triangular_arbitrage(load(spark, data_dir, "ticks"))


TRIANGULAR_ARBITRAGE_SQL = f"""
WITH quotes AS (
    SELECT market_identifier, time_bucket(INTERVAL 5 MINUTE, timestamp) AS window_start,
           least(base, target) AS low, greatest(base, target) AS high,
           if(base < target, last_price::DOUBLE, 1 / last_price::DOUBLE) AS rate,
           bid_ask_spread_percentage AS spread
    FROM ticks
    WHERE last_price > 0 AND base != target AND is_anomaly IS NOT TRUE AND is_stale IS NOT TRUE
    QUALIFY row_number()
        OVER (PARTITION BY market_identifier, window_start, low, high {_LATEST_FIRST}) = 1
)
SELECT market_identifier, window_start,
       ab.low AS symbol_a, ab.high AS symbol_b, bc.high AS symbol_c,
       ab.rate * bc.rate / ac.rate AS round_trip, ab.spread + bc.spread + ac.spread AS total_spread
FROM quotes ab
JOIN quotes bc USING (market_identifier, window_start)
JOIN quotes ac USING (market_identifier, window_start)
WHERE bc.low = ab.high AND ac.low = ab.low AND ac.high = bc.high
"""
