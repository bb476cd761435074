"""Cross-market analytics: consensus prices, price gaps, volume shares and correlations.

Each operator first aggregates ticks to one quote per series and period, so downstream work scales
with the number of series rather than the polling frequency.
"""

from datetime import timedelta

from pyspark.sql import DataFrame

from tickloom.functions.clock import period_start, shift_timestamp, utc_date
from tickloom.functions.exact import Mean, Percent, totals, values_differ
from tickloom.functions.expressions import named_columns, over
from tickloom.functions.ordering import latest
from tickloom.operators.changes import DEFAULT_RULE, window_totals, with_previous_window
from tickloom.operators.prices import VALID_PRICE
from tickloom.schema import SERIES_KEY

USD_QUOTED = "coin_id IS NOT NULL AND timestamp IS NOT NULL AND converted_last_usd > 0"

_DAY = utc_date("timestamp")


def coin_usd_prices(ticks: DataFrame) -> DataFrame:
    """Compute the volume-weighted USD price per coin and day.

    Volume is a trailing 24-hour total, so only the latest tick of each series is used.
    """
    return (
        ticks.filter(
            f"{USD_QUOTED} AND converted_volume_usd > 0 AND is_anomaly IS NOT TRUE"
        )
        .groupBy("coin_id", *named_columns(day=_DAY), *SERIES_KEY)
        .agg(
            *named_columns(
                price=latest("converted_last_usd"),
                weight=latest("converted_volume_usd"),
            )
        )
        .groupBy("coin_id", "day")
        .agg(
            *named_columns(
                n_series="count(*)",
                usd_volume="sum(weight)",
                usd_price="sum(double(price) * double(weight)) / double(sum(weight))",
                min_usd="min(price)",
                max_usd="max(price)",
            )
        )
    )


def volume_shares(ticks: DataFrame, top_n: int = 3) -> DataFrame:
    """Return the ``top_n`` markets by USD volume per coin and day, with their volume shares."""
    partition_cols = ("coin_id", "day")
    rank_window = over(partition_cols, "usd_volume DESC, market_identifier")
    return (
        ticks.dropna(subset=["coin_id", "market_identifier", "timestamp"])
        .filter("converted_volume_usd > 0")
        .groupBy(
            "coin_id", *named_columns(day=_DAY), "market_identifier", "base", "target"
        )
        .agg(*named_columns(volume=latest("converted_volume_usd")))
        .groupBy(*partition_cols, "market_identifier")
        .agg(*named_columns(usd_volume="sum(volume)"))
        .selectExpr(
            *partition_cols,
            f"row_number() {rank_window} AS place",
            "market_identifier",
            "usd_volume",
            f"100 * double(usd_volume) / double(sum(usd_volume) {over(partition_cols)}) AS share_percent",
            f"count(*) {over(partition_cols)} AS n_markets",
        )
        .filter(f"place <= {top_n}")
    )


def compute_price_gaps(
    ticks: DataFrame, window: timedelta = DEFAULT_RULE.window, threshold: Percent = 2
) -> DataFrame:
    """Compute the gap between the lowest- and highest-priced markets per pair and window."""
    return (
        ticks.filter(
            "market_name IS NOT NULL AND timestamp IS NOT NULL AND last_price > 0"
        )
        .filter("is_anomaly IS NOT TRUE AND is_stale IS NOT TRUE")
        .groupBy(
            *SERIES_KEY, *named_columns(window_start=period_start("timestamp", window))
        )
        .agg(*named_columns(price=latest("last_price")))
        .groupBy("base", "target", "window_start")
        .agg(
            *named_columns(
                n_markets="count(*)",
                low_market="min(struct(price, market_name)).market_name",
                low_price="min(price)",
                high_market="min(struct(-price, market_name)).market_name",
                high_price="max(price)",
            )
        )
        .filter("n_markets >= 2")
        .selectExpr(
            "*",
            "100 * double(high_price - low_price) / double(low_price) AS gap_percent",
            f"{values_differ('high_price', 'low_price', threshold)} AS wide",
        )
    )


def find_outlier_quotes(
    ticks: DataFrame,
    window: timedelta = DEFAULT_RULE.window,
    threshold: Percent = 2,
    min_quotes: int = 3,
) -> DataFrame:
    """Find USD quotes at least ``threshold`` percent from their coin's exact median in a window."""
    quote_col = "converted_last_usd"
    partition_cols = ("coin_id", "window_start")
    unbounded_window = over(
        partition_cols,
        quote_col,
        "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING",
    )

    def quote_at_rank(rank: str) -> str:
        return f"max(CASE WHEN place = {rank} THEN {quote_col} END) {unbounded_window}"

    median = f"({quote_at_rank('(n_quotes + 1) div 2')} + {quote_at_rank('n_quotes div 2 + 1')}) * 0.5"
    return (
        ticks.filter(USD_QUOTED)
        .groupBy(
            "coin_id",
            *SERIES_KEY,
            *named_columns(window_start=period_start("timestamp", window)),
        )
        .agg(
            *named_columns(
                **{name: latest(name) for name in ("id", quote_col, "is_anomaly")}
            )
        )
        .selectExpr(
            "*",
            f"row_number() {over(partition_cols, quote_col)} AS place",
            f"count(*) {unbounded_window} AS n_quotes",
        )
        .filter(f"n_quotes >= {min_quotes}")
        .selectExpr("*", f"{median} AS median")
        .filter(values_differ(quote_col, "median", threshold))
        .selectExpr(
            "id",
            "coin_id",
            *SERIES_KEY,
            "window_start",
            quote_col,
            "double(median) AS consensus_usd",
            "n_quotes",
            f"100 * double({quote_col} - median) / double(median) AS deviation_percent",
            "is_anomaly",
        )
    )


def lead_lag_correlations(
    ticks: DataFrame, window: timedelta = DEFAULT_RULE.window, min_windows: int = 10
) -> DataFrame:
    """Measure whether each series leads or lags the other markets of its pair.

    Log returns are computed from the mean prices of adjacent windows. ``leads`` correlates the
    series' return with the other markets' mean return one window later, and ``follows`` does the
    reverse. That mean uses the pair's total minus the series' own return, avoiding a pairwise join.
    """
    pair_window = over(("as_of", "base", "target"))
    previous_as_of = shift_timestamp("as_of", -window)
    log_prices = window_totals(ticks.filter(VALID_PRICE), window).selectExpr(
        *SERIES_KEY, "as_of", f"ln({Mean.stored('price').value}) AS level"
    )
    returns = (
        with_previous_window(log_prices, ["level"], previous_as_of)
        .selectExpr(*SERIES_KEY, "as_of", "level - previous_level AS move")
        .filter("move IS NOT NULL")
        .selectExpr(
            "*",
            f"try_divide(sum(move) {pair_window} - move, count(*) {pair_window} - 1) AS others",
        )
        .filter("others IS NOT NULL")
    )
    return (
        with_previous_window(returns, ["move", "others"], previous_as_of)
        .filter("previous_move IS NOT NULL")
        .groupBy(*SERIES_KEY)
        .agg(
            *named_columns(
                n_windows="count(*)",
                leads=_correlation("previous_move", "others"),
                follows=_correlation("previous_others", "move"),
            )
        )
        .filter(f"n_windows >= {min_windows}")
    )


def return_correlations(
    ticks: DataFrame, coins: DataFrame, min_days: int = 10
) -> DataFrame:
    """Compute pairwise correlations of daily USD returns for the configured ``coins``.

    Ticks are aggregated to one return per coin and day before the self-join, so its size depends
    on the number of coins and days rather than the number of ticks.
    """
    by_day = over(["coin_id"], "day")
    returns = (
        ticks.filter(f"{USD_QUOTED} AND is_anomaly IS NOT TRUE")
        .groupBy("coin_id", *named_columns(day=_DAY))
        .agg(*named_columns(**totals("usd", "converted_last_usd")))
        .join(coins.select("coin_id").distinct(), "coin_id")
        .selectExpr("coin_id", "day", f"{Mean.stored('usd').canonical_value} AS price")
        .selectExpr(
            "coin_id",
            "day",
            f"ln(price / lag(price) {by_day}) AS move",
            f"datediff(day, lag(day) {by_day}) AS days_apart",
        )
        .filter("days_apart = 1")
    )
    return (
        returns.selectExpr("day", "coin_id AS coin_a", "move AS a")
        .join(returns.selectExpr("day", "coin_id AS coin_b", "move AS b"), "day")
        .filter("coin_a < coin_b")
        .groupBy("coin_a", "coin_b")
        .agg(*named_columns(n_days="count(*)", correlation=_correlation("a", "b")))
        .filter(f"n_days >= {min_days}")
    )


def _correlation(x_col: str, y_col: str) -> str:
    """Build a SQL aggregate for the Pearson correlation of two log return columns.

    The result is null if either column is constant apart from rounding error.
    """
    both_vary = " AND ".join(
        f"max({column}) - min({column}) > 1e-14" for column in (x_col, y_col)
    )
    pearson = f"try_divide(covar_pop({x_col}, {y_col}), stddev_pop({x_col}) * stddev_pop({y_col}))"
    return f"CASE WHEN {both_vary} THEN greatest(-1, least(1, {pearson})) END"
