"""Mitigate data skew in ordered operations by splitting hot keys into time slices.

One series or coin can account for a third of all ticks, so a key's ticks are never sorted in a
single task. Operators first aggregate ticks that share a timestamp, then process each slice, and
handle slice boundaries with one summary row per slice or a short overlap.
"""

from collections.abc import Iterable
from datetime import timedelta
from math import ceil

from pyspark.sql import DataFrame, SparkSession

from tickloom.functions.clock import period_number
from tickloom.functions.expressions import CUMULATIVE_FRAME, named_columns, over
from tickloom.schema import SERIES_KEY

# Spark sorts fastest on a high-cardinality numeric leading key, so the slice comes first.
SERIES_SLICE = ("slice", *SERIES_KEY)

MAX_SLICE_TICKS = 20_000_000

# A full tick row takes about 500 bytes in a sort, many times its size in a file or a shuffle.
MAX_TASK_ROWS = 250_000
_MIN_TASK_ROWS = 10_000

# Each length divides a day evenly, and the shortest spans at most a million distinct timestamps.
_SLICE_LENGTHS = tuple(timedelta(seconds=seconds) for seconds in (3600, 600, 60, 10, 1))


def choose_task_count(spark: SparkSession, rows: int) -> int:
    """Choose a task count that caps rows per task at ``MAX_TASK_ROWS``, using all cores if worthwhile."""
    useful_parallelism = min(
        spark.sparkContext.defaultParallelism, rows // _MIN_TASK_ROWS
    )
    return max(1, useful_parallelism, ceil(rows / MAX_TASK_ROWS))


def choose_slice_length(ticks: DataFrame) -> timedelta:
    """Return the longest slice length at which no slice exceeds ``MAX_SLICE_TICKS`` ticks.

    Per-second tick counts are computed once and then rolled up to each candidate length.
    """
    if ticks.count() <= MAX_SLICE_TICKS:
        return _SLICE_LENGTHS[0]
    candidate_seconds = ", ".join(
        str(length // _SLICE_LENGTHS[-1]) for length in _SLICE_LENGTHS
    )
    longest_seconds = (
        with_time_slice(ticks.filter("timestamp IS NOT NULL"), _SLICE_LENGTHS[-1])
        .groupBy("slice")
        .count()
        .selectExpr("*", f"explode(array({candidate_seconds})) AS length")
        .groupBy("length", *named_columns(start="slice - pmod(slice, length)"))
        .agg(*named_columns(size="sum(count)"))
        .groupBy("length")
        .agg(*named_columns(fits=f"max(size) <= {MAX_SLICE_TICKS}"))
        .selectExpr("max(length) FILTER (WHERE fits)")
        .first()[0]
    )
    return (longest_seconds or 1) * _SLICE_LENGTHS[-1]


def with_time_slice(rows: DataFrame, length: timedelta) -> DataFrame:
    """Add a ``slice`` column that buckets timestamps into intervals of ``length``."""
    return rows.selectExpr("*", f"{period_number('timestamp', length)} AS slice")


def sliced_prices(ticks: DataFrame) -> DataFrame:
    """Return the price, stale flag and slice of the highest-id priced tick per series and timestamp."""
    latest_prices = (
        ticks.filter("timestamp IS NOT NULL AND last_price IS NOT NULL")
        .groupBy(*SERIES_KEY, "timestamp")
        .agg(
            *named_columns(
                last_price="max_by(last_price, id)", is_stale="max_by(is_stale, id)"
            )
        )
    )
    return with_time_slice(latest_prices, choose_slice_length(ticks))


def number_runs(
    rows: DataFrame,
    keys: Iterable[str],
    order_by: str,
    value: str,
    name: str,
    breaks: str = "false",
) -> DataFrame:
    """Number runs of consecutive rows with equal ``value`` (gaps and islands), starting at 1 per key.

    A row matching the ``breaks`` predicate starts a new run regardless of its value.
    """
    keys = tuple(keys)
    value_changed = (
        f"NOT struct({value}) <=> lag(struct({value})) {over(keys, order_by)}"
    )
    return (
        rows.selectExpr("*", f"{breaks} OR {value_changed} AS _starts")
        .selectExpr(
            "*", f"count_if(_starts) {over(keys, order_by, CUMULATIVE_FRAME)} AS {name}"
        )
        .drop("_starts")
    )
