"""Technical indicators over ``bars.daily_closes``.

A series has at most one close per calendar day regardless of its tick count, so window partitions
and collected arrays stay within a few thousand rows and high-frequency series cause no skew.
"""

from pyspark.sql import DataFrame

from tickloom.functions.expressions import trailing_frame, named_columns, over
from tickloom.functions.recurrence import recurrence
from tickloom.schema import SERIES_KEY

_CLOSE_COLUMNS = (*SERIES_KEY, "day", "close_price")
_BY_DAY = over(SERIES_KEY, "day")


def _trailing_window(num_rows: int) -> str:
    return over(SERIES_KEY, "day", trailing_frame(num_rows))


def moving_average(closes: DataFrame, bars: int = 7) -> DataFrame:
    """Compute the simple moving average of up to ``bars`` closes; ``n_bars`` is the number used."""
    bar_count = f"count(*) {_trailing_window(bars)}"
    return closes.selectExpr(
        *_CLOSE_COLUMNS,
        f"double(sum(close_price) {_trailing_window(bars)}) / {bar_count} AS moving_average",
        f"int({bar_count}) AS n_bars",
    )


def bollinger_bands(
    closes: DataFrame, bars: int = 20, num_stddevs: float = 2
) -> DataFrame:
    """Compute Bollinger Bands over ``bars`` closes using the population standard deviation."""
    return (
        closes.select(
            "*",
            *named_columns(
                n=f"count(*) {_trailing_window(bars)}",
                middle_band=f"double(sum(close_price) {_trailing_window(bars)}) / {bars}",
                width=f"{num_stddevs} * stddev_pop(close_price) {_trailing_window(bars)}",
            ),
        )
        .filter(f"n = {bars}")
        .selectExpr(
            *_CLOSE_COLUMNS,
            "middle_band",
            "middle_band + width AS upper_band",
            "middle_band - width AS lower_band",
        )
    )


def crossovers(closes: DataFrame, short: int = 7, long: int = 20) -> DataFrame:
    """Find the days on which the short moving average crosses the long one.

    Direction is determined from exact sums. Days on which the averages are equal are skipped.
    """
    return (
        closes.select(
            "*",
            *named_columns(
                n=f"count(*) {_trailing_window(long)}",
                short_sum=f"sum(close_price) {_trailing_window(short)}",
                long_sum=f"sum(close_price) {_trailing_window(long)}",
            ),
        )
        .filter(f"n = {long} AND short_sum * {long} != long_sum * {short}")
        .selectExpr(
            "*",
            f"if(short_sum * {long} > long_sum * {short}, 'up', 'down') AS direction",
        )
        .selectExpr("*", f"lag(direction) {_BY_DAY} AS side_before")
        .filter("direction != side_before")
        .selectExpr(
            *SERIES_KEY,
            "day",
            "direction",
            f"double(short_sum) / {short} AS short_average",
            f"double(long_sum) / {long} AS long_average",
        )
    )


def return_volatility(closes: DataFrame, days: int = 14) -> DataFrame:
    """Compute daily log returns and their rolling sample standard deviation over ``days``.

    Returns are only computed between consecutive calendar days.
    """
    previous_close = f"lag(close_price) {_BY_DAY}"
    log_return = f"""CASE
        WHEN datediff(day, lag(day) {_BY_DAY}) = 1 AND close_price > 0 AND {previous_close} > 0
        THEN ln(double(close_price) / double({previous_close})) END"""
    rolling_window = over(
        SERIES_KEY, "day", f"RANGE BETWEEN {days - 1} PRECEDING AND CURRENT ROW"
    )
    return closes.selectExpr(
        *SERIES_KEY, "day", f"{log_return} AS log_return"
    ).selectExpr(
        "*",
        f"int(count(log_return) {rolling_window}) AS n_returns",
        f"stddev_samp(log_return) {rolling_window} AS volatility",
    )


def average_true_range(closes: DataFrame, bars: int = 14) -> DataFrame:
    """Compute the daily true range and its mean over the last ``bars`` bars.

    The true range is the high-low range extended to include the previous close.
    """
    previous_close = f"lag(close_price) {_BY_DAY}"
    true_range = (
        f"greatest(high_price, {previous_close}) - least(low_price, {previous_close})"
    )
    mean_range = f"double(sum(span) {_trailing_window(bars)}) / {bars}"
    return closes.selectExpr(*_CLOSE_COLUMNS, f"{true_range} AS span").selectExpr(
        *_CLOSE_COLUMNS,
        "double(span) AS true_range",
        f"CASE WHEN row_number() {_BY_DAY} >= {bars} THEN {mean_range} END AS average_range",
    )


def stochastic_oscillator(
    closes: DataFrame, bars: int = 14, smoothing: int = 3
) -> DataFrame:
    """Compute the close's percentage position in the high-low range of the last ``bars`` bars.

    ``percent_k`` is null if the range is zero. ``percent_d`` is its mean over ``smoothing`` bars,
    and is null unless all of them have a ``percent_k``.
    """
    low = f"min(low_price) {_trailing_window(bars)}"
    high = f"max(high_price) {_trailing_window(bars)}"
    percent_k = f"100 * try_divide(double(close_price - {low}), double({high} - {low}))"
    has_full_window = f"count(percent_k) {_trailing_window(smoothing)} = {smoothing}"
    return (
        closes.selectExpr(
            *_CLOSE_COLUMNS, f"{percent_k} AS percent_k", f"row_number() {_BY_DAY} AS n"
        )
        .filter(f"n >= {bars}")
        .drop("n")
        .selectExpr(
            "*",
            f"if({has_full_window}, avg(percent_k) {_trailing_window(smoothing)}, NULL) AS percent_d",
        )
    )


def _with_gains_and_losses(closes: DataFrame, bars: int) -> DataFrame:
    """Add ``gain`` and ``loss``, plus their rolling sums once ``bars`` price changes exist."""
    price_change = f"close_price - lag(close_price) {_BY_DAY}"
    has_full_window = f"row_number() {_BY_DAY} > {bars}"
    return closes.selectExpr(
        "*",
        f"greatest({price_change}, 0) AS gain",
        f"greatest(-({price_change}), 0) AS loss",
    ).selectExpr(
        "*",
        f"CASE WHEN {has_full_window} THEN double(sum(gain) {_trailing_window(bars)}) END AS gains",
        f"CASE WHEN {has_full_window} THEN double(sum(loss) {_trailing_window(bars)}) END AS losses",
    )


def simple_rsi(closes: DataFrame, bars: int = 14) -> DataFrame:
    """Compute the relative strength index (RSI) from sums of the last ``bars`` gains and losses."""
    rsi = "100 * try_divide(gains, gains + losses)"
    return _with_gains_and_losses(closes, bars).selectExpr(
        *_CLOSE_COLUMNS, f"{rsi} AS rsi"
    )


def wilder_rsi(closes: DataFrame, bars: int = 14) -> DataFrame:
    """Compute the RSI with Wilder's smoothing over the full history, seeded with simple means."""

    def build_smoothing_expr(average_col: str, change_col: str, seed_col: str) -> str:
        next_average = (
            f"({bars - 1} * before.{average_col} + double(item.{change_col})) / {bars}"
        )
        return f"coalesce({next_average}, item.{seed_col} / {bars})"

    averages = _apply_daily_recurrence(
        _with_gains_and_losses(closes, bars).selectExpr(
            *_CLOSE_COLUMNS, "gain", "loss", "gains", "losses"
        ),
        avg_gain=build_smoothing_expr("avg_gain", "gain", "gains"),
        avg_loss=build_smoothing_expr("avg_loss", "loss", "losses"),
    )
    return averages.selectExpr(
        "*", "100 * try_divide(avg_gain, avg_gain + avg_loss) AS rsi"
    )


def macd(
    closes: DataFrame, fast: int = 12, slow: int = 26, signal: int = 9
) -> DataFrame:
    """Compute the fast and slow EMAs of the close, their difference (MACD) and its signal line."""

    def build_ema_expr(name: str, value: str, span: int) -> str:
        return f"coalesce(before.{name} + ({value} - before.{name}) * 2 / {span + 1}, {value})"

    emas = {
        f"ema_{span}": build_ema_expr(f"ema_{span}", "item.close", span)
        for span in (fast, slow)
    }
    macd_line = f"({emas[f'ema_{fast}']} - {emas[f'ema_{slow}']})"
    return _apply_daily_recurrence(
        closes.selectExpr(*_CLOSE_COLUMNS, "double(close_price) AS close"),
        **emas,
        macd=macd_line,
        macd_signal=build_ema_expr("macd_signal", macd_line, signal),
    )


def _apply_daily_recurrence(closes: DataFrame, **update_exprs: str) -> DataFrame:
    """Evaluate ``update_exprs`` for each close of a series in day order.

    Expressions reference the current row as ``item`` and the previous state as ``before``.
    """
    row_struct = f"struct({', '.join(name for name in closes.columns if name not in SERIES_KEY)})"
    state_fields = {
        name: (f"history[0].{name}", f"item.{name}") for name in ("day", "close_price")
    }
    state_fields |= {name: ("double(NULL)", sql) for name, sql in update_exprs.items()}
    return (
        closes.groupBy(*SERIES_KEY)
        .agg(*named_columns(history=f"sort_array(collect_list({row_struct}))"))
        .selectExpr(*SERIES_KEY, f"inline({recurrence('history', state_fields)})")
    )
