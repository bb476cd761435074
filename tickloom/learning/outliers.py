"""Score five-minute windows for multivariate outliers, without labels or a fixed threshold."""

from datetime import timedelta

import numpy as np
from pyspark.sql import DataFrame

from tickloom.functions.clock import shift_timestamp
from tickloom.functions.exact import Mean
from tickloom.functions.expressions import named_columns, over
from tickloom.learning.anomalies import LOG_SPREAD
from tickloom.operators.changes import DEFAULT_RULE, window_totals, with_previous_window
from tickloom.schema import SERIES_KEY
from tickloom.workspace import checkpoint_dataframe

# Signal -> (SQL expression, minimum scale). The minimum avoids false outliers in a flat series.
SIGNALS = {
    "price": ("log_price - previous_log_price", 0.002),
    "volume": ("log_volume - previous_log_volume", 0.005),
    "spread": ("log_spread", 0.1),
}

_NORMAL_IQR = 1.349
_RIDGE = 0.01


def score_windows(
    ticks: DataFrame, window: timedelta = DEFAULT_RULE.window
) -> DataFrame:
    """Return an outlier ``score`` per series and non-empty window; higher is more anomalous.

    Each signal is first standardised within its series (``<signal>_z``). The score is the
    Mahalanobis distance of those z-scores relative to all windows, so a rare combination scores
    high even if each value is common. ``main_signal`` names the largest absolute z-score, and
    ``rarity`` is the fraction of the series' windows that score at least as high.
    """
    z_scores_df = checkpoint_dataframe(_robust_z_scores(ticks, window))
    # The asinh transform keeps a few extreme windows from dominating the covariance.
    score = _mahalanobis(z_scores_df, [f"asinh({name}_z)" for name in SIGNALS])
    magnitudes = ", ".join(
        f"struct(abs({name}_z) AS size, '{name}' AS name)" for name in SIGNALS
    )
    return z_scores_df.selectExpr(
        "*", f"greatest({magnitudes}).name AS main_signal", f"{score} AS score"
    ).selectExpr("*", f"cume_dist() {over(SERIES_KEY, 'score DESC')} AS rarity")


def _robust_z_scores(ticks: DataFrame, window: timedelta) -> DataFrame:
    """Compute each signal's z-score from its series' median and IQR, filling nulls with 0."""
    levels = window_totals(ticks, window, log_spread=f"avg({LOG_SPREAD})").selectExpr(
        *SERIES_KEY,
        "as_of",
        "n_ticks",
        "log_spread",
        f"ln(1e-8 + abs({Mean.stored('price').value})) AS log_price",
        f"log1p(abs({Mean.stored('volume').value})) AS log_volume",
    )
    quartiles, z_scores = {}, {}
    for name, (expr, min_scale) in SIGNALS.items():
        quartiles[name] = (
            f"percentile({expr}, array(0.25, 0.5, 0.75)) {over(SERIES_KEY)}"
        )
        scale = f"greatest(({name}[2] - {name}[0]) / {_NORMAL_IQR}, {min_scale})"
        z_scores[f"{name}_z"] = f"coalesce(({expr} - {name}[1]) / {scale}, 0)"
    return (
        with_previous_window(
            levels, ("log_price", "log_volume"), shift_timestamp("as_of", -window)
        )
        .select("*", *named_columns(**quartiles))
        .select(*SERIES_KEY, "as_of", "n_ticks", *named_columns(**z_scores))
    )


def _mahalanobis(df: DataFrame, exprs: list[str]) -> str:
    """Build SQL for the Mahalanobis distance of ``exprs`` from their distribution in ``df``."""
    means, covariance = df.selectExpr(
        f"array({', '.join(f'coalesce(avg({a}), 0)' for a in exprs)})",
        f"array({', '.join(f'coalesce(covar_pop({a}, {b}), 0)' for a in exprs for b in exprs)})",
    ).first()
    matrix = np.reshape(covariance, (len(exprs), -1)) + _RIDGE * np.eye(len(exprs))
    whitened_exprs = (
        " + ".join(
            f"{w}D * ({x} - {m}D)"
            for w, x, m in zip(weights, exprs, means, strict=True)
        )
        for weights in np.linalg.inv(np.linalg.cholesky(matrix))
    )
    return f"sqrt({' + '.join(f'pow({expr}, 2)' for expr in whitened_exprs)})"
