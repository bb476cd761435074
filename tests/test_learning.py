"""Tests for the models, evaluated on held-out data."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from tests.awkward import write_tables
from tests.building import NOON, at_minute, tick, ticks
from tests.comparing import assert_same_rows, collect_rows, collect_sorted_values
from tickloom.functions.clock import timestamp_literal
from tickloom.learning import anomalies, clusters, forecasts, outliers, trust
from tickloom.operators.changes import Rule
from tickloom.plans import models
from tickloom.schema import SERIES_KEY
from tickloom.sources.dataset import load


def roc_auc(scores: pd.Series, labels: pd.Series) -> float:
    n_pos = labels.sum()
    return (scores.rank()[labels].sum() - n_pos * (n_pos + 1) / 2) / (
        n_pos * (~labels).sum()
    )


@pytest.fixture(scope="module")
def planted_dir(spark, tmp_path_factory):
    """Write synthetic ticks where anomalies are price jumps and the spread sets the trust score.

    The data includes null fields and duplicate rows.
    """
    rng, rows = np.random.default_rng(0), []
    for step in range(1500):
        market = step % 12
        is_anomaly = bool(rng.random() < 0.06)
        spread = 0.05 * (market + 1) ** 1.5 * rng.lognormal(0, 0.3)
        row = tick(
            at_minute(step % 150, day=14 + step // 150),
            f"{100 * rng.lognormal(0.2 * is_anomaly, 0.003):.4f}",
            market_name=str(market),
            bid_ask_spread_percentage=f"{spread:.4f}",
            converted_volume_usd=10 ** (market % 5),
            trust_score=trust.RATINGS[(spread > 0.4) + (spread > 1.2)],
            is_anomaly=is_anomaly,
        )
        null_fields = {name: None for name in list(row)[2:] if rng.random() < 0.03}
        rows += [row | null_fields] * (9 if step % 97 == 0 else 1)
    rows_with_ids = [{**row, "id": row_id} for row_id, row in enumerate(rows)]
    return write_tables(tmp_path_factory.mktemp("planted"), ticks=rows_with_ids)


@pytest.fixture(params=["sample_dir", "planted_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_anomaly_model_meets_min_auc_on_held_out_ticks(spark, data_dir):
    scored_pdf = models.learn_anomaly_flag(spark, data_dir).dropna().toPandas()
    assert roc_auc(scored_pdf.score, scored_pdf.is_anomaly) >= 0.8


def test_trust_model_meets_min_accuracy_on_held_out_ticks(spark, data_dir):
    rated_df = models.learn_trust_score(spark, data_dir).where(trust.IS_RATED)
    assert (
        collect_sorted_values(rated_df, "avg(int(predicted = trust_score))")[0] >= 0.75
    )


def test_anomaly_model_scores_every_tick_without_label_leakage(spark, awkward_dir):
    ticks_df = load(spark, awkward_dir, "ticks")
    model = anomalies.fit_anomaly_model(ticks_df)
    scored_df = anomalies.score_anomalies(ticks_df, model).select("id", "score")
    assert scored_df.where("score BETWEEN 0 AND 1").count() == ticks_df.count()
    flipped_df = ticks_df.withColumn("is_anomaly", ~col("is_anomaly"))
    assert_same_rows(
        anomalies.score_anomalies(flipped_df, model).select("id", "score"), scored_df
    )


def test_trust_model_rates_every_tick_without_label_leakage(spark, awkward_dir):
    ticks_df = load(spark, awkward_dir, "ticks")
    model = trust.fit_trust_model(ticks_df)
    rated_df = trust.predict_trust(ticks_df, model).select("id", "predicted")
    assert rated_df.where(f"predicted IN {trust.RATINGS}").count() == ticks_df.count()
    relabelled_df = ticks_df.withColumn("trust_score", lit("red"))
    assert_same_rows(
        trust.predict_trust(relabelled_df, model).select("id", "predicted"), rated_df
    )


@pytest.mark.parametrize(
    "flag, rating", [(None, None), (False, "green"), (True, "red")]
)
def test_models_handle_single_class_or_unlabelled_data(spark, flag, rating):
    ticks_df = ticks(
        *(
            tick(at_minute(n), 100 + n, is_anomaly=flag, trust_score=rating)
            for n in range(3)
        )
    )
    scored_df = anomalies.score_anomalies(
        ticks_df, anomalies.fit_anomaly_model(ticks_df)
    )
    assert set(collect_sorted_values(scored_df, "score")) == {
        0.5 if flag is None else float(flag)
    }
    rated_df = trust.predict_trust(ticks_df, trust.fit_trust_model(ticks_df))
    assert set(collect_sorted_values(rated_df, "predicted")) == {rating or "yellow"}


def test_clustering_has_low_inertia_and_assigns_nearest_centroid(spark, data_dir):
    series_pdf = models.cluster_series(spark, data_dir).toPandas()
    features = series_pdf[list(clusters.CLUSTER_FEATURES)]
    points = ((features - features.mean()) / features.std(ddof=0)).fillna(0)
    centroids = points.groupby(series_pdf.cluster).mean()
    distances = ((points.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)

    assert list(centroids.index) == [0, 1, 2, 3]
    assert list(distances.argmin(axis=1)) == list(series_pdf.cluster)
    assert distances.min(axis=1).sum() <= 0.6 * (points.to_numpy() ** 2).sum()


@pytest.mark.parametrize(
    "spreads, expected", [([1, 1], 1), ([1, 1, 2], 2), ([1] * 9 + [2, 3, 99], 4)]
)
def test_cluster_count_matches_distinct_points_for_small_inputs(
    spark, spreads, expected
):
    rows = [
        tick(
            NOON,
            base=str(index),
            bid_ask_spread_percentage=spread,
            converted_volume_usd=5,
        )
        for index, spread in enumerate(spreads)
    ]
    assert (
        len(
            set(
                collect_sorted_values(
                    clusters.cluster_by_features(ticks(*rows)), "cluster"
                )
            )
        )
        == expected
    )


def test_multivariate_outlier_scores_highest(spark):
    rng = np.random.default_rng(0)
    price_moves = rng.normal(0, 0.01, 400)
    volume_moves = 3 * price_moves + rng.normal(0, 0.003, 400)
    price_moves[200], volume_moves[200] = 0.015, -0.045
    levels = zip(
        np.exp(price_moves.cumsum()), np.exp(volume_moves.cumsum()), strict=True
    )
    rows = [
        tick(at_minute(5 * n), f"{p:.8f}", f"{1e4 * v:.8f}")
        for n, (p, v) in enumerate(levels)
    ]
    rows.append(tick(NOON, None, None, market_name=None))

    scored_rows = collect_rows(outliers.score_windows(ticks(*rows)))
    top_outlier = max(scored_rows, key=lambda window: window["score"])
    assert len(scored_rows) == 401
    assert (top_outlier["as_of"], top_outlier["rarity"]) == (
        at_minute(5 * 201),
        1 / 400,
    )


def test_unsupervised_outlier_scores_agree_with_provider_flags(spark, sample_dir):
    labels_df = (
        load(spark, sample_dir, "ticks")
        .groupBy(*SERIES_KEY, F.window("timestamp", "5 minutes").end.alias("as_of"))
        .agg(expr("bool_or(is_anomaly IS TRUE) AS flagged"))
    )
    scored_df = models.learn_window_outliers(spark, sample_dir).join(
        labels_df, [*SERIES_KEY, "as_of"]
    )
    windows_pdf = scored_df.select("score", "flagged").toPandas()
    assert roc_auc(windows_pdf.score, windows_pdf.flagged) >= 0.8


def test_price_forecast_beats_naive_baseline_on_held_out_windows(spark, sample_dir):
    forecast_df = models.forecast_next_window_price(spark, sample_dir)
    mse_exprs = (
        f"avg(pow(ln({prefix}_price / actual_price), 2))"
        for prefix in ("forecast", "mean")
    )
    ((model_mse, baseline_mse),) = collect_sorted_values(forecast_df, *mse_exprs)
    assert model_mse < 0.8 * baseline_mse


def test_forecast_uses_leading_market_without_lookahead(spark):
    prices = [
        f"{p:.8f}"
        for p in np.exp(np.random.default_rng(0).normal(0, 0.01, 301).cumsum())
    ]
    rows = [tick(at_minute(5 * n), prices[n + 1]) for n in range(300)]
    rows += [
        tick(at_minute(5 * n), prices[n], market_name="Lagging") for n in range(300)
    ]
    history_df = ticks(*rows)
    split_time = at_minute(1000)
    cutoff = timestamp_literal(at_minute(1200))

    forecast_df = forecasts.forecast_price(history_df, split_time)
    corr_expr = "corr(forecast_change, actual_price / mean_price)"
    assert (
        collect_sorted_values(forecast_df.where("market_name = 'Lagging'"), corr_expr)[
            0
        ]
        > 0.9
    )
    assert_same_rows(
        forecasts.forecast_price(
            history_df.where(f"timestamp < {cutoff}"), split_time
        ).drop("actual_price"),
        forecast_df.where(f"as_of <= {cutoff}").drop("actual_price"),
    )


@pytest.mark.parametrize(
    "query, figure",
    [
        (models.learn_window_outliers, "score"),
        (models.forecast_next_window_price, "forecast_price"),
    ],
)
def test_outputs_are_finite_for_zero_negative_and_null_inputs(
    spark, awkward_dir, query, figure
):
    values = query(spark, awkward_dir).select(figure).toPandas()[figure]
    assert len(values) and np.isfinite(values).all()


def test_clustering_raises_when_it_does_not_converge(spark, sample_dir, monkeypatch):
    monkeypatch.setattr(clusters, "_SEEDS", range(1))
    monkeypatch.setattr(clusters, "_MAX_ITERATIONS", 1)
    with pytest.raises(RuntimeError, match="did not settle"):
        models.cluster_series(spark, sample_dir)


def test_warns_of_ordinary_moves_predicted_by_leading_market(spark):
    prices = np.exp(
        np.random.default_rng(0).choice([-0.035, 0, 0, 0.035], 401).cumsum()
    )
    rows = [tick(at_minute(5 * n), f"{prices[n + 1]:.8f}") for n in range(400)]
    rows += [
        tick(at_minute(5 * n), f"{prices[n]:.8f}", market_name="Lagging")
        for n in range(400)
    ]
    rule = Rule(threshold=1)
    forecast_df = forecasts.forecast_price(ticks(*rows), at_minute(1200), rule)
    metrics_df = forecasts.evaluate_warnings(
        forecast_df.where("market_name = 'Lagging'"), rule
    )
    (metrics,) = collect_rows(metrics_df.where("kind = 'ordinary_move'"))
    assert metrics["n_small_moves"] == metrics["n_moves"] > 20
    assert metrics["precision"] > 0.9 and metrics["recall"] > 0.9


def test_spike_warnings_are_labelled_and_evaluated_separately(spark, sample_dir):
    forecast_df = models.forecast_next_window_price(spark, sample_dir)
    metrics = {
        row["kind"]: row
        for row in collect_rows(forecasts.evaluate_warnings(forecast_df))
    }
    kinds = collect_sorted_values(
        forecast_df.where("warning AND actual_price IS NOT NULL"), "warning_kind"
    )
    assert all(row["n_warnings"] == kinds.count(kind) for kind, row in metrics.items())
    assert (
        metrics["spike_reversal"]["precision"]
        > 0.5
        < metrics["spike_reversal"]["recall"]
    )
