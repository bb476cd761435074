"""Forecast next-day volume and next-window price."""

from datetime import date, datetime, timedelta

from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame

from tickloom.functions.clock import timestamp_literal, period_number, utc_date
from tickloom.functions.exact import Mean, percent_literal, totals
from tickloom.functions.expressions import named_columns, over
from tickloom.learning.grid import linear_score, assemble_features
from tickloom.operators.changes import DEFAULT_RULE, Rule, window_totals
from tickloom.schema import SERIES_KEY
from tickloom.workspace import checkpoint_dataframe

PRICE_FEATURES = ("own_move", "peer_move", "stretch", "spike")

# Log returns above this magnitude are mostly bad ticks that revert in the next window.
_SPIKE_THRESHOLD = 0.05
_RECENT_WINDOWS = 6
_WARNING_STEPS = 50


def forecast_volume(
    ticks: DataFrame, train_before: date, min_samples: int = 10
) -> DataFrame:
    """Forecast each day's log volume, ln(1 + mean volume), from the previous day's value.

    Fits a least-squares regression per series on consecutive-day pairs before ``train_before``,
    and returns one row per remaining pair. Series with fewer than ``min_samples`` training pairs
    or a constant predictor are omitted.
    """
    daily_window = over(SERIES_KEY, "day")
    series_window = over(SERIES_KEY)
    train_x = f"CASE WHEN day < DATE '{train_before}' THEN earlier END"
    return (
        ticks.filter("timestamp IS NOT NULL AND volume >= 0")
        .groupBy(*SERIES_KEY, *named_columns(day=utc_date("timestamp")))
        .agg(*named_columns(**totals("volume", "volume")))
        .selectExpr(
            *SERIES_KEY,
            "day",
            f"log1p({Mean.stored('volume').canonical_value}) AS level",
        )
        .selectExpr(
            "*",
            f"lag(level) {daily_window} AS earlier",
            f"lag(day) {daily_window} AS earlier_day",
        )
        .filter("datediff(day, earlier_day) = 1")
        .selectExpr(
            "*",
            f"regr_slope(level, {train_x}) {series_window} AS slope",
            f"regr_intercept(level, {train_x}) {series_window} AS intercept",
            f"count({train_x}) {series_window} AS n_steps",
            f"min({train_x}) {series_window} < max({train_x}) {series_window} AS varies",
        )
        .filter(f"day >= DATE '{train_before}' AND n_steps >= {min_samples} AND varies")
        .selectExpr(
            *SERIES_KEY,
            "day",
            "slope",
            "intercept",
            "intercept + slope * earlier AS forecast_level",
            "level AS actual_level",
        )
    )


def forecast_price(
    ticks: DataFrame, train_until: datetime, rule: Rule = DEFAULT_RULE
) -> DataFrame:
    """Forecast each series' next-window mean price at every window end from ``train_until`` on.

    One ridge regression, shared by all series, is fitted to the windows that end by
    ``train_until``. ``actual_price`` is the observed mean, or null if the next window is empty.

    ``warning`` flags a predicted move that meets the rule. Prices that are ``in_spike`` revert
    predictably, so their warnings have ``warning_kind`` set to ``spike_reversal``. Forecasts of an
    ``ordinary_move`` are much smaller than the actual moves, so their warning threshold is tuned
    on the training data.
    """
    features = checkpoint_dataframe(_build_price_features(ticks, rule.window))
    examples = features.filter(
        f"as_of < {timestamp_literal(train_until)} AND label IS NOT NULL"
    )
    # Exclude spike onsets: they are unpredictable, and their magnitude would dominate the fit.
    examples = examples.filter(f"spike != 0 OR abs(label) < {_SPIKE_THRESHOLD}")
    prediction = "0D"
    if not examples.isEmpty():
        ridge = LinearRegression(solver="normal", regParam=1e-4)
        model = ridge.fit(assemble_features(examples, PRICE_FEATURES))
        prediction = linear_score(model, PRICE_FEATURES)
    magnitude = f"abs(100 * expm1(prediction)) / {percent_literal(rule.threshold)}"
    non_spike_examples = examples.filter("spike = 0").selectExpr(
        "label", f"{prediction} AS prediction"
    )
    warning = f"{magnitude} >= if(spike = 0, {_tune_warning_threshold(non_spike_examples, magnitude, rule)}D, 1)"
    holdout = features.filter(f"as_of >= {timestamp_literal(train_until)}")
    return holdout.selectExpr("*", f"{prediction} AS prediction").selectExpr(
        *SERIES_KEY,
        "as_of",
        "mean_price",
        "mean_price * exp(prediction) AS forecast_price",
        "100 * expm1(prediction) AS forecast_change",
        f"{warning} AS warning",
        f"if({warning}, if(spike = 0, 'ordinary_move', 'spike_reversal'), NULL) AS warning_kind",
        "spike != 0 AS in_spike",
        "actual_price",
    )


def _tune_warning_threshold(examples: DataFrame, magnitude: str, rule: Rule) -> float:
    """Return the ``magnitude`` threshold, at most 1, that maximizes the warnings' F1 score."""
    meets_rule = f"abs(100 * expm1(label)) >= {percent_literal(rule.threshold)}"
    buckets = examples.groupBy(
        *named_columns(step=f"floor(least({magnitude}, 1) * {_WARNING_STEPS})")
    ).agg(
        *named_columns(
            n="count(*)",
            moves=f"count_if({meets_rule})",
            hits=f"count_if({meets_rule} AND label * prediction > 0)",
        )
    )
    buckets = buckets.collect()

    def score_threshold(min_step: int) -> float:
        warning_buckets = [row for row in buckets if row.step >= min_step]
        denominator = sum(row.n for row in warning_buckets) + sum(
            row.moves for row in buckets
        )
        return sum(row.hits for row in warning_buckets) / max(denominator, 1)

    return max(range(_WARNING_STEPS, 0, -1), key=score_threshold) / _WARNING_STEPS


def evaluate_warnings(forecast: DataFrame, rule: Rule = DEFAULT_RULE) -> DataFrame:
    """Compute precision and recall of ``forecast_price`` warnings for spike and non-spike windows.

    A hit (true positive) is a warning followed by a move that meets the rule in the forecast
    direction. Moves and hits below the spike threshold are also counted separately.
    """
    actual_change = "100 * (actual_price / mean_price - 1)"
    meets_rule = f"abs({actual_change}) >= {percent_literal(rule.threshold)}"
    is_small = f"abs({actual_change}) < {100 * _SPIKE_THRESHOLD}"
    is_hit = (
        f"warning AND {meets_rule} AND sign({actual_change}) = sign(forecast_change)"
    )
    return (
        forecast.filter("actual_price IS NOT NULL")
        .groupBy(*named_columns(kind="if(in_spike, 'spike_reversal', 'ordinary_move')"))
        .agg(
            *named_columns(
                n_windows="count(*)",
                n_warnings="count_if(warning)",
                n_moves=f"count_if({meets_rule})",
                n_hits=f"count_if({is_hit})",
                n_small_moves=f"count_if({meets_rule} AND {is_small})",
                n_small_hits=f"count_if({is_hit} AND {is_small})",
            )
        )
        .selectExpr(
            "*",
            "try_divide(n_hits, n_warnings) AS precision",
            "try_divide(n_hits, n_moves) AS recall",
        )
    )


def _build_price_features(ticks: DataFrame, window: timedelta) -> DataFrame:
    """Build point-in-time features per series and window, with the next log return as ``label``.

    ``own_move`` is the series' latest log return, and ``peer_move`` is the mean log return of the
    asset's other series. The log price's deviation from its rolling median is reported as
    ``stretch`` if below the spike threshold, and as ``spike`` otherwise.
    """
    series_window = over(SERIES_KEY, "mark")
    rolling_window = over(
        SERIES_KEY, "mark", f"RANGE BETWEEN {_RECENT_WINDOWS} PRECEDING AND CURRENT ROW"
    )
    peer_window = over(("mark", "base"))
    rolling_median = (
        "(recent[(size(recent) - 1) div 2] + recent[size(recent) div 2]) / 2"
    )

    def get_adjacent_value(offset_func: str, value: str) -> str:
        return f"if(abs({offset_func}(mark) {series_window} - mark) = 1, {offset_func}({value}) {series_window}, NULL)"

    return (
        window_totals(ticks.filter("last_price > 0"), window)
        .selectExpr(*SERIES_KEY, "as_of", f"{Mean.stored('price').value} AS mean_price")
        .selectExpr(
            "*", f"{period_number('as_of', window)} AS mark", "ln(mean_price) AS level"
        )
        .selectExpr(
            "*",
            f"level - {get_adjacent_value('lag', 'level')} AS move",
            f"{get_adjacent_value('lead', 'mean_price')} AS actual_price",
            f"sort_array(collect_list(level) {rolling_window}) AS recent",
        )
        .selectExpr(
            "*",
            f"if(abs(move) < {_SPIKE_THRESHOLD}, move, NULL) AS calm_move",
            f"level - {rolling_median} AS distance",
        )
        .selectExpr(
            *SERIES_KEY,
            "as_of",
            "mean_price",
            "actual_price",
            "ln(actual_price / mean_price) AS label",
            "coalesce(calm_move, 0) AS own_move",
            f"""coalesce(try_divide(sum(calm_move) {peer_window} - coalesce(calm_move, 0),
                count(calm_move) {peer_window} - int(calm_move IS NOT NULL)), 0) AS peer_move""",
            f"if(abs(distance) < {_SPIKE_THRESHOLD}, distance, 0) AS stretch",
            f"if(abs(distance) < {_SPIKE_THRESHOLD}, 0, distance) AS spike",
        )
    )
