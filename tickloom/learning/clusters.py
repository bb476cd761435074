"""Cluster series by liquidity and staleness, so that alerts can be configured per cluster."""

from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame

from tickloom.functions.exact import Mean, totals
from tickloom.functions.expressions import named_columns
from tickloom.learning.grid import assemble_features
from tickloom.schema import SERIES_KEY
from tickloom.workspace import checkpoint_dataframe

CLUSTER_FEATURES = ("log_spread", "log_volume", "stale_share")

_SEEDS = range(10)
_MAX_ITERATIONS = 1000


def compute_series_features(ticks: DataFrame) -> DataFrame:
    """Compute each series' log mean spread, log mean USD volume and fraction of stale ticks."""
    return (
        ticks.groupBy(*SERIES_KEY)
        .agg(
            *named_columns(
                **totals("spread", "abs(bid_ask_spread_percentage)"),
                **totals("usd", "abs(converted_volume_usd)"),
                stale_share="count_if(is_stale) / count(*)",
            )
        )
        .filter("spread_count > 0 AND usd_count > 0")
        .selectExpr(
            *SERIES_KEY,
            f"log1p({Mean.stored('spread').canonical_value}) AS log_spread",
            f"log1p({Mean.stored('usd').canonical_value}) AS log_volume",
            "stale_share",
        )
    )


def cluster_by_features(ticks: DataFrame, groups: int = 4) -> DataFrame:
    """Return the output of ``compute_series_features`` with a k-means ``cluster`` column.

    K-means runs to convergence on the standardized features. It retries with a new seed if a
    cluster is empty or it fails to converge, and raises ``RuntimeError`` if every seed fails.
    """
    features = checkpoint_dataframe(compute_series_features(ticks))
    n_distinct, *feature_stats = features.selectExpr(
        f"count(DISTINCT {', '.join(CLUSTER_FEATURES)})",
        *(
            f"array(avg({col}), if(min({col}) < max({col}), stddev_pop({col}), 0))"
            for col in CLUSTER_FEATURES
        ),
    ).first()
    if n_distinct < 2:
        return features.selectExpr("*", "0 AS cluster")

    scaled_exprs = {
        f"scaled_{col}": f"({col} - {mean}D) / {stddev}D" if stddev else "0D"
        for col, (mean, stddev) in zip(CLUSTER_FEATURES, feature_stats, strict=True)
    }
    vectors = assemble_features(
        features.select("*", *named_columns(**scaled_exprs)), scaled_exprs
    )
    n_clusters = min(groups, n_distinct)
    for seed in _SEEDS:
        kmeans = KMeans(
            k=n_clusters,
            seed=seed,
            initSteps=2 + seed,
            tol=1e-12,
            maxIter=_MAX_ITERATIONS,
        )
        model = kmeans.fit(vectors)
        n_nonempty = sum(map(bool, model.summary.clusterSizes))
        if n_nonempty == n_clusters and model.summary.numIter < _MAX_ITERATIONS:
            return model.transform(vectors).selectExpr(
                *features.columns, "prediction AS cluster"
            )
    raise RuntimeError(
        f"k-means did not settle on {n_clusters} clusters in {len(_SEEDS)} starts"
    )
