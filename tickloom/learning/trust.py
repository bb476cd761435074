"""Learn the provider's trust rating from a tick's spread, dollar volume and flags."""

from pyspark.ml.classification import (
    DecisionTreeClassificationModel,
    DecisionTreeClassifier,
)
from pyspark.sql import DataFrame

from tickloom.functions.expressions import aliased_exprs
from tickloom.learning.anomalies import LOG_SPREAD
from tickloom.learning.grid import (
    quantize,
    aggregate_weighted_examples,
    assemble_features,
)

# The provider's ratings, from best to worst.
RATINGS = ("green", "yellow", "red")
IS_RATED = f"trust_score IN {RATINGS}"

# Missing values map to a sentinel below all other values, so a tree split can isolate them.
FEATURES = {
    "spread": quantize(LOG_SPREAD, -5, 4, 0.1, missing=-5),
    "usd_volume": quantize(
        "log1p(abs(double(converted_volume_usd)))", -1, 30, 0.5, missing=-1
    ),
    "stale": "double(is_stale IS TRUE)",
    "anomalous": "double(is_anomaly IS TRUE)",
}


def fit_trust_model(
    ticks: DataFrame, max_depth: int = 6
) -> DecisionTreeClassificationModel | None:
    """Fit a decision tree on the rated ticks, or return None if there are none."""
    examples = ticks.filter(IS_RATED).selectExpr(
        "trust_score", *aliased_exprs(FEATURES)
    )
    train_df = aggregate_weighted_examples(
        examples, FEATURES, f"array_position(array{RATINGS}, trust_score) - 1"
    )
    if train_df.isEmpty():
        return None
    # With this many bins MLlib uses every row instead of sampling, so the fit is deterministic.
    tree = DecisionTreeClassifier(
        weightCol="weight",
        maxDepth=max_depth,
        maxBins=160,
        minWeightFractionPerNode=0.004,
        seed=0,
    )
    return tree.fit(train_df)


def predict_trust(
    ticks: DataFrame, model: DecisionTreeClassificationModel | None
) -> DataFrame:
    """Add the ``predicted`` rating, defaulting to the middle rating if there is no model."""
    if model is None:
        return ticks.selectExpr("*", f"'{RATINGS[1]}' AS predicted")
    predictions = model.transform(
        assemble_features(ticks.selectExpr("*", *aliased_exprs(FEATURES)), FEATURES)
    )
    return predictions.selectExpr(
        *ticks.columns, f"array{RATINGS}[int(prediction)] AS predicted"
    )
