"""Use predicate pushdown to prune historical data to the rows an incremental batch can affect."""

from datetime import timedelta
from itertools import pairwise

from pyspark.sql import DataFrame

from tickloom.functions.clock import to_micros, period_number

_MAX_RANGES = 32
_BLOCK_BITS = 22


def value_range(df: DataFrame, expr: str) -> tuple[int, int] | None:
    """Return the min and max of the integer expression ``expr``, or None if it has no non-null values."""
    min_value, max_value = df.selectExpr(f"min({expr})", f"max({expr})").first()
    return None if min_value is None else (min_value, max_value)


def prune_by_range(
    stored: DataFrame, increment: DataFrame, sequence_col: str
) -> DataFrame:
    """Filter ``stored`` to the range of ``sequence_col`` values in ``increment``.

    Sequence numbers increase in arrival order, so Parquet statistics skip nearly all historical data.
    """
    bounds = value_range(increment, sequence_col)
    return stored.filter(
        f"{sequence_col} BETWEEN {bounds[0]} AND {bounds[1]}" if bounds else "false"
    )


def prune_by_blocks(
    stored: DataFrame, increment: DataFrame, sequence_col: str
) -> DataFrame:
    """Prune like ``prune_by_range``, but by block, so a few outliers do not force a wide range scan."""
    block_rows = (
        increment.selectExpr(f"shiftright({sequence_col}, {_BLOCK_BITS})")
        .distinct()
        .collect()
    )
    range_filters = (
        f"{sequence_col} BETWEEN {first << _BLOCK_BITS} AND {(last + 1 << _BLOCK_BITS) - 1}"
        for first, last in _covering_ranges(sorted(block for (block,) in block_rows))
    )
    return stored.filter(" OR ".join(["false", *range_filters]))


def prune_by_periods(
    stored: DataFrame,
    increment: DataFrame,
    period_length: timedelta,
    time_col: str = "timestamp",
) -> DataFrame:
    """Filter ``stored`` to cover every period present in ``increment``, treating null as a period.

    Only the distinct periods are collected to the driver. To keep the predicate short, ranges are
    merged across the smallest gaps, so the result may include rows from other periods.
    """
    period_rows = (
        increment.selectExpr(period_number(time_col, period_length))
        .distinct()
        .collect()
    )
    periods = sorted(period for (period,) in period_rows if period is not None)
    range_filters = [
        f"{time_col} >= timestamp_micros({first * to_micros(period_length)}) "
        f"AND {time_col} < timestamp_micros({(last + 1) * to_micros(period_length)})"
        for first, last in _covering_ranges(periods)
    ]
    null_filter = f"{time_col} IS NULL" if len(periods) < len(period_rows) else "false"
    return stored.filter(" OR ".join([null_filter, *range_filters]))


def _covering_ranges(sorted_values: list[int]) -> list[tuple[int, int]]:
    gaps = [(low, high) for low, high in pairwise(sorted_values) if high > low + 1]
    widest_gaps = sorted(gaps, key=lambda gap: gap[0] - gap[1])[: _MAX_RANGES - 1]
    bounds = sorted(
        [
            *sorted_values[:1],
            *(bound for gap in widest_gaps for bound in gap),
            *sorted_values[-1:],
        ]
    )
    return list(zip(bounds[::2], bounds[1::2], strict=True))
