"""Models trained on ticks before the ``split`` cutoff and applied to the remaining ticks."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from tickloom.functions.clock import timestamp_literal
from tickloom.learning import (
    anomalies,
    clusters,
    forecasts,
    outliers,
    thresholds,
    trust,
)
from tickloom.plans.monitoring import COMPARISONS_SQL
from tickloom.sources.dataset import load
from tickloom.sources.ticks import filter_time_range

TRAIN_TEST_CUTOFF = datetime(2025, 3, 1, tzinfo=UTC)


def learn_anomaly_flag(
    spark: SparkSession, data_dir: str, split: datetime = TRAIN_TEST_CUTOFF
) -> DataFrame:
    """Predict the probability that the provider flags each test-period tick as an anomaly."""
    ticks = load(spark, data_dir, "ticks")
    model = anomalies.fit_anomaly_model(filter_time_range(ticks, None, split))
    predictions = anomalies.score_anomalies(
        filter_time_range(ticks, split, None), model
    )
    return predictions.select("id", "is_anomaly", "score")


def learn_trust_score(
    spark: SparkSession, data_dir: str, split: datetime = TRAIN_TEST_CUTOFF
) -> DataFrame:
    """Predict a trust score for every tick outside the training set."""
    ticks = load(spark, data_dir, "ticks")
    train_filter = f"(timestamp < {timestamp_literal(split)} AND {trust.IS_RATED})"
    model = trust.fit_trust_model(ticks.filter(train_filter))
    predictions = trust.predict_trust(
        ticks.filter(f"{train_filter} IS NOT TRUE"), model
    )
    return predictions.select("id", "trust_score", "predicted")


def learn_alert_thresholds(
    spark: SparkSession, data_dir: str, split: datetime = TRAIN_TEST_CUTOFF
) -> DataFrame:
    """Learn a price threshold per series and compare test-period alerts with the fixed rule's."""
    return thresholds.learn_thresholds(load(spark, data_dir, "ticks"), split)


LEARNED_THRESHOLDS_SQL = f"""
WITH changes AS (
    SELECT *, abs(percent_change) AS change, as_of > '{TRAIN_TEST_CUTOFF}' AS is_test
    FROM ({COMPARISONS_SQL}) WHERE metric = 'price'
), learned AS (
    SELECT base, target, market_name, count(*) FILTER (NOT is_test) AS n_train,
           if(n_train < 30, 2, quantile_disc(change, 0.95) FILTER (NOT is_test)) AS threshold
    FROM changes GROUP BY base, target, market_name
)
SELECT learned.*, count(*) FILTER (is_test) AS n_test,
       count(*) FILTER (is_test AND change - threshold > 0.000001) AS learned_alerts,
       count(*) FILTER (is_test AND alerting) AS fixed_alerts
FROM learned JOIN changes USING (base, target, market_name) GROUP BY ALL
"""


def forecast_daily_volume(
    spark: SparkSession, data_dir: str, split: datetime = TRAIN_TEST_CUTOFF
) -> DataFrame:
    """Forecast daily log volume from the previous day as a baseline for volume alerts."""
    return forecasts.forecast_volume(load(spark, data_dir, "ticks"), split.date())


VOLUME_FORECASTS_SQL = f"""
WITH steps AS (
    SELECT *, lag(level) OVER by_day AS earlier
    FROM (SELECT base, target, market_name, timestamp::DATE AS day, ln(1 + avg(volume)) AS level
          FROM ticks WHERE timestamp IS NOT NULL AND volume >= 0 GROUP BY ALL)
    WINDOW by_day AS (PARTITION BY base, target, market_name ORDER BY day)
    QUALIFY lag(day) OVER by_day = day - 1
), lines AS (
    SELECT base, target, market_name,
           regr_slope(level, earlier) AS slope, regr_intercept(level, earlier) AS intercept
    FROM steps WHERE day < '{TRAIN_TEST_CUTOFF.date()}'
    GROUP BY ALL HAVING count(*) >= 10 AND min(earlier) < max(earlier)
)
SELECT base, target, s.market_name, day, slope, intercept,
       intercept + slope * earlier AS forecast_level, level AS actual_level
FROM steps s JOIN lines l USING (base, target)
WHERE s.market_name IS NOT DISTINCT FROM l.market_name AND day >= '{TRAIN_TEST_CUTOFF.date()}'
"""


def forecast_next_window_price(
    spark: SparkSession, data_dir: str, split: datetime = TRAIN_TEST_CUTOFF
) -> DataFrame:
    """Forecast each series' next five-minute mean price from its own and peer price changes."""
    return forecasts.forecast_price(load(spark, data_dir, "ticks"), split)


def forecast_warning_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision and recall of price forecast warnings in spike and non-spike periods."""
    return forecasts.evaluate_warnings(forecast_next_window_price(spark, data_dir))


def cluster_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the series into four clusters by spread, USD volume and staleness."""
    return clusters.cluster_by_features(load(spark, data_dir, "ticks"))


def learn_window_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a multivariate outlier score per five-minute window from price, volume and spread."""
    return outliers.score_windows(load(spark, data_dir, "ticks"))
