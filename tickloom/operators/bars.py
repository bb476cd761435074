"""Open, high, low, close and volume (OHLCV) bars.

Bars are built with a single hash aggregation. Each task partially aggregates its ticks to one row
per bar before the shuffle, so high-frequency series do not cause shuffle skew.
"""

from collections.abc import Iterable
from functools import reduce
from typing import Literal

from pyspark.sql import DataFrame

from tickloom.functions.clock import (
    DAY,
    HOUR,
    MINUTE,
    trunc_date,
    midnight,
    period_start,
    utc_date,
)
from tickloom.functions.expressions import CUMULATIVE_FRAME, named_columns, over
from tickloom.functions.ordering import TICK_ORDER, earliest, latest
from tickloom.operators.joins import null_safe_join
from tickloom.operators.pruning import prune_by_periods
from tickloom.operators.snapshots import clean_quotes, filter_new_ticks
from tickloom.schema import SERIES_KEY

OpenRule = Literal["lowest", "first"]

MEASURES = ("open_price", "high_price", "low_price", "close_price", "total_volume")
DAILY_BAR_COLUMNS = (*SERIES_KEY, *MEASURES, "day")

_BAR_KEYS = ("day", *SERIES_KEY)
_DAY = period_start("timestamp", DAY)
_HAS_PRICE = "last_price IS NOT NULL"
_EXTREMES = {"high_price": "max(last_price)", "low_price": "min(last_price)"}
_OPEN_RULES = {"lowest": "min(last_price)", "first": earliest("last_price")}


def _measures(open_price: str, close_price: str) -> dict[str, str]:
    return {
        "open_price": open_price,
        **_EXTREMES,
        "close_price": close_price,
        "total_volume": "sum(volume)",
    }


_CHART_MEASURES = _measures(
    earliest("last_price", _HAS_PRICE), latest("last_price", _HAS_PRICE)
)


def daily_bars(ticks: DataFrame, open_rule: OpenRule = "lowest") -> DataFrame:
    """Build one bar per series and UTC day; ticks with a null timestamp form a bar with a null day.

    The close is the latest tick's price, even if that is null. The open is the day's ``lowest``
    price, as the daily view defines it, or the price of its ``first`` tick.
    """
    return (
        ticks.groupBy(*SERIES_KEY, *named_columns(day=_DAY))
        .agg(*named_columns(**_measures(_OPEN_RULES[open_rule], latest("last_price"))))
        .selectExpr(*DAILY_BAR_COLUMNS)
    )


def partial_daily_bars(ticks: DataFrame) -> DataFrame:
    """Build daily bars that include the closing tick's sort key, so they can be merged incrementally."""
    measures = _measures(_OPEN_RULES["lowest"], latest("last_price"))
    return ticks.groupBy(*SERIES_KEY, *named_columns(day=_DAY)).agg(
        *named_columns(**measures, close_order=f"max({TICK_ORDER})")
    )


def merge_daily_bars(parts: DataFrame) -> DataFrame:
    """Merge ``partial_daily_bars`` computed from disjoint sets of ticks."""
    return parts.groupBy(*SERIES_KEY, "day").agg(
        *named_columns(
            open_price="min(open_price)",
            high_price="max(high_price)",
            low_price="min(low_price)",
            close_price="max_by(close_price, close_order)",
            total_volume="sum(total_volume)",
            close_order="max(close_order)",
        )
    )


def daily_closes(ticks: DataFrame) -> DataFrame:
    """Return the close, high and low per series and ``day``, excluding days with a null close."""
    return (
        ticks.filter("timestamp IS NOT NULL")
        .groupBy(*SERIES_KEY, *named_columns(day=utc_date("timestamp")))
        .agg(*named_columns(close_price=latest("last_price"), **_EXTREMES))
        .filter("close_price IS NOT NULL")
    )


def clean_daily_bars(ticks: DataFrame) -> DataFrame:
    """Build daily bars from deduplicated, unflagged snapshots and add the raw tick count and volume."""
    keys = (*SERIES_KEY, *named_columns(day=utc_date("timestamp")))
    clean_bars = (
        clean_quotes(ticks)
        .groupBy(*keys)
        .agg(*named_columns(**_CHART_MEASURES, n_clean="count(*)"))
    )
    raw_totals = (
        ticks.filter("timestamp IS NOT NULL")
        .groupBy(*keys)
        .agg(*named_columns(n_raw="count(*)", raw_volume="sum(volume)"))
    )
    return null_safe_join(clean_bars, raw_totals, _BAR_KEYS)


def chart_bars(ticks: DataFrame) -> DataFrame:
    """Build one table of bars at ``5min``, ``hour``, ``week`` and ``month`` resolutions.

    Open and close skip null prices. The ticks are read once; coarser bars roll up finer ones.
    """
    five_minute_bars = (
        ticks.filter("timestamp IS NOT NULL")
        .groupBy(
            *SERIES_KEY, *named_columns(bar_start=period_start("timestamp", 5 * MINUTE))
        )
        .agg(*named_columns(**_CHART_MEASURES, n_ticks="count(*)"))
        .selectExpr("'5min' AS resolution", "*")
    )
    hourly_bars = _roll_up(
        five_minute_bars, [("hour", period_start("bar_start", HOUR))]
    )
    calendar_bars = _roll_up(
        hourly_bars,
        [(unit, midnight(trunc_date("bar_start", unit))) for unit in ("week", "month")],
    )
    return reduce(DataFrame.unionByName, (five_minute_bars, hourly_bars, calendar_bars))


def _roll_up(bars: DataFrame, period_starts: Iterable[tuple[str, str]]) -> DataFrame:
    periods = ", ".join(
        f"struct('{name}' AS name, {start} AS start)" for name, start in period_starts
    )
    return (
        bars.selectExpr("*", f"inline(array({periods}))")
        .withColumnRenamed("bar_start", "part")
        .groupBy(
            *named_columns(resolution="name"),
            *SERIES_KEY,
            *named_columns(bar_start="start"),
        )
        .agg(
            *named_columns(
                open_price="min_by(open_price, part) FILTER (WHERE open_price IS NOT NULL)",
                high_price="max(high_price)",
                low_price="min(low_price)",
                close_price="max_by(close_price, part) FILTER (WHERE close_price IS NOT NULL)",
                total_volume="sum(total_volume)",
                n_ticks="sum(n_ticks)",
            )
        )
    )


def forward_fill_closes(ticks: DataFrame) -> DataFrame:
    """Return one row per day in each series' date range, forward-filling the last known close."""
    cumulative_spec = over(SERIES_KEY, "active_day", CUMULATIVE_FRAME)
    return (
        ticks.filter("timestamp IS NOT NULL")
        .groupBy(*SERIES_KEY, *named_columns(active_day=utc_date("timestamp")))
        .agg(
            *named_columns(
                close=latest("last_price"), n="count(*)", volume="sum(volume)"
            )
        )
        .select(
            "*",
            *named_columns(
                close_price=f"last(close, true) {cumulative_spec}",
                close_day=f"max(CASE WHEN close IS NOT NULL THEN active_day END) {cumulative_spec}",
                quiet_until=f"date_sub(lead(active_day) {over(SERIES_KEY, 'active_day')}, 1)",
            ),
        )
        .selectExpr(
            "*",
            "explode(sequence(0, coalesce(datediff(quiet_until, active_day), 0))) AS later",
        )
        .selectExpr(
            *SERIES_KEY,
            "date_add(active_day, later) AS day",
            "close_price",
            "close_day",
            "if(later = 0, n, 0) AS n_ticks",
            "coalesce(CASE WHEN later = 0 THEN volume END, 0) AS total_volume",
        )
    )


def bar_revisions(ticks: DataFrame, incoming_ticks: DataFrame) -> DataFrame:
    """Return the daily bars that ``incoming_ticks`` would insert or update, with old and new values.

    The scan of stored ticks is pruned to the range around the incoming ticks' days.
    """
    old_bars = partial_daily_bars(
        prune_by_periods(ticks, incoming_ticks, DAY)
    ).selectExpr(
        *SERIES_KEY,
        "day",
        "high_price AS old_high",
        "low_price AS old_low",
        "close_price AS old_close",
        "total_volume AS old_volume",
        "close_order AS old_order",
    )
    # Adding two precision-38 decimals would reduce the result's scale by one.
    combined_volume = (
        "CAST(old_volume AS DECIMAL(37,8)) + CAST(total_volume AS DECIMAL(37,8))"
    )
    new_values = {
        "high": "greatest(old_high, high_price)",
        "low": "least(old_low, low_price)",
        "close": "if(old_order > close_order, old_close, close_price)",
        "volume": f"coalesce({combined_volume}, old_volume, total_volume)",
    }
    diff_columns = (
        sql
        for name, expr in new_values.items()
        for sql in (f"old_{name}", f"{expr} new_{name}")
    )
    is_unchanged = " AND ".join(f"old_{name} <=> new_{name}" for name in new_values)
    return (
        null_safe_join(
            partial_daily_bars(filter_new_ticks(incoming_ticks, ticks)),
            old_bars,
            _BAR_KEYS,
            "left",
        )
        .selectExpr(
            *SERIES_KEY,
            "day",
            "if(old_order IS NULL, 'inserted', 'updated') AS change_type",
            *diff_columns,
        )
        .filter(f"change_type = 'inserted' OR NOT ({is_unchanged})")
    )
