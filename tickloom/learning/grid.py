"""Reduce the full tick history to a small weighted training set.

Features are quantized to a bounded grid, and identical examples are collapsed into weighted rows.
One aggregation scans the ticks once, and training iterations read only the aggregated rows.
"""

from collections.abc import Iterable

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegressionModel
from pyspark.sql import DataFrame

from tickloom.functions.expressions import named_columns
from tickloom.workspace import checkpoint_dataframe


def quantize(value: str, low: float, high: float, step: float, missing: float) -> str:
    """Return SQL that clamps ``value`` to a range and rounds it to a multiple of ``step``."""
    clamped = f"least(greatest(coalesce({value}, {missing}), {low}), {high})"
    return f"rint({clamped} / {step}D) * {step}D"


def assemble_features(df: DataFrame, feature_cols: Iterable[str]) -> DataFrame:
    """Add the ``features`` vector column that MLlib expects."""
    return VectorAssembler(
        inputCols=list(feature_cols), outputCol="features"
    ).transform(df)


def linear_score(
    model: LinearRegressionModel | LogisticRegressionModel, feature_cols: Iterable[str]
) -> str:
    """Convert a fitted linear model to SQL, so that scoring avoids building a vector per row."""
    weights = zip(model.coefficients.toArray(), feature_cols, strict=True)
    return " + ".join(
        [f"double('{model.intercept}')", *(f"{w}D * {name}" for w, name in weights)]
    )


def aggregate_weighted_examples(
    examples: DataFrame, feature_cols: Iterable[str], label: str
) -> DataFrame:
    """Return each distinct pair of ``features`` and ``label``, with its count as ``weight``."""
    feature_cols = list(feature_cols)
    weighted_examples = examples.groupBy(
        *feature_cols, *named_columns(label=label)
    ).agg(*named_columns(weight="double(count(*))"))
    return assemble_features(
        checkpoint_dataframe(
            weighted_examples.sortWithinPartitions(*feature_cols, "label")
        ),
        feature_cols,
    )
