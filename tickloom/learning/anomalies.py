"""Predict the provider's anomaly flag, to score ticks whose flag is missing or delayed."""

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.sql import DataFrame

from tickloom.functions.clock import DAY, MINUTE, period_number
from tickloom.functions.expressions import aliased_exprs, named_columns
from tickloom.learning.grid import linear_score, quantize, aggregate_weighted_examples
from tickloom.operators.joins import broadcast_if_small, null_safe_join
from tickloom.schema import SERIES_KEY

LOG_PRICE = "ln(nullif(abs(double(last_price)), 0))"
LOG_SPREAD = "ln(0.01 + abs(double(bid_ask_spread_percentage)))"

FEATURES = {
    "price_jump": quantize(
        f"ln(0.01 + abs({LOG_PRICE} - usual_price))", -5, 0, 0.25, missing=-4
    ),
    "spread_jump": quantize(f"{LOG_SPREAD} - usual_spread", 0, 3, 0.25, missing=0),
    "spread": quantize(LOG_SPREAD, -5, 4, 0.5, missing=-1),
    "distrusted": "double(trust_score <=> 'red')",
    "stale": "double(is_stale IS TRUE)",
}


def with_anomaly_features(ticks: DataFrame) -> DataFrame:
    """Add ``FEATURES``, including price and spread deviations from the series' daily baseline.

    The baseline is the median of the day's five-minute means. This limits the median to 288
    values, and a bad tick affects only one of them however often it is duplicated.
    """
    series_day_key = ("day", *SERIES_KEY)
    ticks_with_day = ticks.selectExpr("*", f"{period_number('timestamp', DAY)} AS day")
    baselines = (
        ticks_with_day.groupBy(
            *series_day_key,
            *named_columns(window=period_number("timestamp", 5 * MINUTE)),
        )
        .agg(*named_columns(price=f"avg({LOG_PRICE})", spread=f"avg({LOG_SPREAD})"))
        .groupBy(*series_day_key)
        .agg(*named_columns(usual_price="median(price)", usual_spread="median(spread)"))
    )
    ticks_with_baselines = null_safe_join(
        ticks_with_day, broadcast_if_small(baselines), series_day_key
    )
    return ticks_with_baselines.selectExpr(*ticks.columns, *aliased_exprs(FEATURES))


def fit_anomaly_model(ticks: DataFrame) -> LogisticRegressionModel | None:
    """Fit a logistic regression on the labeled ticks, or return None if there are none."""
    examples = with_anomaly_features(ticks).filter("is_anomaly IS NOT NULL")
    weighted_examples = aggregate_weighted_examples(
        examples, FEATURES, "double(is_anomaly)"
    )
    if weighted_examples.isEmpty():
        return None
    regression = LogisticRegression(
        weightCol="weight", family="binomial", regParam=1e-3, tol=1e-4
    )
    return regression.fit(weighted_examples)


def score_anomalies(
    ticks: DataFrame, model: LogisticRegressionModel | None
) -> DataFrame:
    """Add ``score``, the predicted anomaly probability, without using the ``is_anomaly`` label."""
    log_odds = linear_score(model, FEATURES) if model else "0"
    score = f"1 / (1 + exp(-({log_odds}))) AS score"
    return with_anomaly_features(ticks).selectExpr(*ticks.columns, score)
