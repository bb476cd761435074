"""Order-dependent price metrics: time-weighted averages, drawdowns and constant-price runs."""

from datetime import timedelta

from pyspark.sql import DataFrame

from tickloom.functions.clock import (
    DAY,
    HOUR,
    elapsed_micros,
    to_micros,
    period_end,
    utc_date,
)
from tickloom.functions.expressions import (
    PRECEDING_FRAME,
    CUMULATIVE_FRAME,
    named_columns,
    over,
)
from tickloom.functions.ordering import ratio_sort_key
from tickloom.operators.joins import broadcast_if_small, null_safe_join
from tickloom.operators.slices import (
    SERIES_SLICE,
    number_runs,
    choose_slice_length,
    with_time_slice,
    sliced_prices,
)
from tickloom.schema import SERIES_KEY

VALID_PRICE = "timestamp IS NOT NULL AND last_price > 0 AND is_anomaly IS NOT TRUE"

_NEXT_IN_SLICE = f"lead(timestamp) {over(SERIES_SLICE, 'timestamp')}"


def time_weighted_prices(ticks: DataFrame) -> DataFrame:
    """Compute the daily time-weighted average price (TWAP) of each series.

    A price is valid until the next price or the end of its UTC day. The last price in each slice
    is weighted in a second step, using the first timestamp of the next slice.
    """

    def weighted_sum(price: str, duration: str) -> str:
        return f"sum({price} * CAST({duration} AS DECIMAL(11,0)))"

    next_slice_start = f"lead(first_at) {over((*SERIES_KEY, 'day'), 'slice')}"
    valid_until = f"coalesce({next_slice_start}, {period_end('last_at', DAY)})"
    return (
        sliced_prices(ticks)
        .selectExpr(
            "*", f"coalesce({elapsed_micros('timestamp', _NEXT_IN_SLICE)}, 0) AS held"
        )
        .groupBy(*SERIES_SLICE)
        .agg(
            *named_columns(
                inside=weighted_sum("last_price", "held"),
                first_at="min(timestamp)",
                last_at="max(timestamp)",
                closing="max_by(last_price, timestamp)",
                n="count(*)",
            )
        )
        .selectExpr("*", f"{utc_date('first_at')} AS day")
        .selectExpr("*", f"{valid_until} AS last_until")
        .groupBy(*SERIES_KEY, "day")
        .agg(
            *named_columns(
                inside="double(sum(inside))",
                across=f"double({weighted_sum('closing', elapsed_micros('last_at', 'last_until'))})",
                held=elapsed_micros("min(first_at)", "max(last_until)"),
                n_prices="sum(n)",
            )
        )
        .selectExpr(
            *SERIES_KEY,
            "day",
            "(inside + across) / held AS twap",
            "held / 1e6 AS held_seconds",
            "n_prices",
        )
    )


def max_drawdowns(ticks: DataFrame) -> DataFrame:
    """Compute the maximum drawdown of each series, breaking ties by the earliest trough.

    Most slices are pruned using their highs and lows, so only the ticks in the remaining candidate
    slices are sorted.
    """
    valid_ticks = with_time_slice(ticks.filter(VALID_PRICE), choose_slice_length(ticks))
    peak = f"greatest(earlier_high, max(last_price) {over(SERIES_SLICE, 'timestamp, id', CUMULATIVE_FRAME)})"
    max_drawdown = f"min(struct({ratio_sort_key('last_price', 'peak')}, timestamp, id, peak, last_price))"
    return (
        null_safe_join(
            valid_ticks,
            broadcast_if_small(_drawdown_candidates(valid_ticks)),
            SERIES_SLICE,
        )
        # Among ticks with the same timestamp and price, keep the first (which can set a peak)
        # and the last (which has the largest drawdown).
        .groupBy(*SERIES_SLICE, "earlier_high", "timestamp", "last_price")
        .agg(*named_columns(ids="array_distinct(array(min(id), max(id)))"))
        .selectExpr("*", "explode(ids) AS id")
        .selectExpr("*", f"{peak} AS peak")
        .groupBy(*SERIES_KEY)
        .agg(*named_columns(fall=max_drawdown))
        .selectExpr(
            *SERIES_KEY,
            "100 * double(fall.peak - fall.last_price) / double(fall.peak) AS drawdown_percent",
            "fall.peak AS peak_price",
            "fall.last_price AS trough_price",
            "fall.timestamp AS trough_at",
        )
    )


def _drawdown_candidates(ticks: DataFrame) -> DataFrame:
    """Return the slices that may contain a series' maximum drawdown, each with its prior high.

    The drop from the high of all earlier slices to a slice's low is a lower bound on its drawdown;
    including the slice's own high gives an upper bound. The first slice is always kept to cover
    series with no drawdown.
    """
    min_known_ratio = f"min(double(low) / double(earlier_high)) {over(SERIES_KEY)}"
    return (
        ticks.groupBy(*SERIES_SLICE)
        .agg(*named_columns(high="max(last_price)", low="min(last_price)"))
        .selectExpr(
            "*",
            f"max(high) {over(SERIES_KEY, 'slice', PRECEDING_FRAME)} AS earlier_high",
        )
        .selectExpr(
            "*", f"{min_known_ratio} AS certain", "greatest(high, earlier_high) AS top"
        )
        .filter(
            "earlier_high IS NULL OR low < top AND double(low) / top <= certain * (1 + 1e-12)"
        )
        .selectExpr(*SERIES_SLICE, "earlier_high")
    )


def find_constant_price_runs(
    ticks: DataFrame, min_duration: timedelta = HOUR
) -> DataFrame:
    """Find constant-price runs lasting at least ``min_duration`` and count their stale ticks.

    Only the first and last segment of a slice can continue into another slice. Interior segments
    are complete runs, so short ones are filtered out before merging across slices.
    """
    meets_min_duration = (
        f"{elapsed_micros('run_start', 'run_end')} >= {to_micros(min_duration)}"
    )
    is_last = f"{_NEXT_IN_SLICE} IS NULL AS is_last"
    prices = sliced_prices(ticks).selectExpr("*", is_last)
    segments = (
        number_runs(prices, SERIES_SLICE, "timestamp", "last_price", "piece")
        .groupBy(*SERIES_SLICE, "piece", "last_price")
        .agg(
            *named_columns(
                run_start="min(timestamp)",
                run_end="max(timestamp)",
                n_ticks="count(*)",
                n_stale="count_if(is_stale)",
                is_last="bool_or(is_last)",
            )
        )
        .filter(f"piece = 1 OR is_last OR {meets_min_duration}")
    )
    return (
        number_runs(
            segments, SERIES_KEY, "run_start", "last_price", "run", breaks="piece > 1"
        )
        .groupBy(*SERIES_KEY, "run")
        .agg(
            *named_columns(
                run_start="min(run_start)",
                run_end="max(run_end)",
                last_price="min(last_price)",
                n_ticks="sum(n_ticks)",
                n_stale="sum(n_stale)",
            )
        )
        .filter(meets_min_duration)
        .drop("run")
    )
