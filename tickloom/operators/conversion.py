"""Derive USD prices from tick data to validate or replace the provider's conversions."""

from datetime import timedelta
from functools import reduce

from pyspark.sql import DataFrame

from tickloom.functions.clock import HOUR, elapsed_micros, to_micros, utc_date
from tickloom.functions.exact import Percent, to_unscaled, values_differ
from tickloom.functions.expressions import (
    PRECEDING_FRAME,
    CUMULATIVE_FRAME,
    named_columns,
    over,
    text,
)
from tickloom.functions.ordering import latest
from tickloom.operators.prices import VALID_PRICE
from tickloom.operators.slices import choose_slice_length, with_time_slice
from tickloom.schema import SERIES_KEY
from tickloom.workspace import checkpoint_dataframe

_NEEDS_RATE = (
    "timestamp IS NOT NULL AND last_price IS NOT NULL AND target_coin_id IS NOT NULL"
)
_PROVIDES_RATE = (
    "timestamp IS NOT NULL AND converted_last_usd > 0 AND is_anomaly IS NOT TRUE"
)


def _aggregate_coin_timestamps(ticks: DataFrame) -> DataFrame:
    """Aggregate ticks to one row per coin and timestamp.

    ``id`` and ``usd`` come from the tick providing the rate; ``wanted`` is true if a tick needs one.
    """
    unpivot_expr = f"""stack(2,
        if({_PROVIDES_RATE}, coin_id, NULL), id, converted_last_usd,
        if({_NEEDS_RATE}, target_coin_id, NULL), NULL, NULL) AS (coin, rate_id, rate)"""
    return (
        ticks.selectExpr("timestamp", unpivot_expr)
        .filter("coin IS NOT NULL")
        .groupBy("coin", "timestamp")
        .agg(
            *named_columns(
                id="max(rate_id)",
                usd="max_by(rate, rate_id)",
                wanted="any(rate_id IS NULL)",
            )
        )
    )


def _rates_as_of(ticks: DataFrame, max_age: timedelta) -> DataFrame:
    """Return the latest USD rate within ``max_age`` for each target coin and tick timestamp.

    Rates are forward-filled per coin and time slice, seeded with the last rate before the slice.
    """
    coin_timestamps = with_time_slice(
        _aggregate_coin_timestamps(ticks), choose_slice_length(ticks)
    )
    rates = coin_timestamps.selectExpr("*", "nvl2(id, timestamp, NULL) AS at")
    last_rate = "last(nvl2(id, struct(at, id, usd), NULL), true)"
    # Seed rows have a null timestamp, so they sort first within their slice.
    seed_rates = (
        rates.groupBy("slice", "coin")
        .agg(
            *named_columns(
                at="max(at)",
                id="max_by(id, at)",
                usd="max_by(usd, at)",
                asked="any(wanted)",
            )
        )
        .selectExpr(
            "*", f"{last_rate} {over(['coin'], 'slice', PRECEDING_FRAME)} AS earlier"
        )
        .filter("asked")
        .select("slice", "coin", "earlier.*")
    )
    cumulative_window = over(
        ("slice", "coin"), "timestamp NULLS FIRST", CUMULATIVE_FRAME
    )
    return (
        rates.unionByName(seed_rates, allowMissingColumns=True)
        .selectExpr("*", f"{last_rate} {cumulative_window} AS known")
        .filter(
            f"wanted AND {elapsed_micros('known.at', 'timestamp')} <= {to_micros(max_age)}"
        )
        .selectExpr(
            "coin AS target_coin_id",
            "timestamp",
            "known.id AS rate_id",
            "known.usd AS rate",
        )
    )


def check_conversions(
    ticks: DataFrame, max_age: timedelta = HOUR, threshold: Percent = 2
) -> DataFrame:
    """Compare each tick's USD price with its price times the latest rate of its target coin.

    The as-of lookup runs on distinct timestamps. Rates are then attached to ticks with a
    many-to-one equi-join, which adaptive query execution can split on skewed timestamps.
    """
    reported_usd = f"{to_unscaled('converted_last_usd')} * {10**8}"
    implied_usd = f"({to_unscaled('last_price')} * {to_unscaled('rate')})"
    # No stored price comes near 1e15, and the exact product of larger factors could overflow.
    mismatch = f"""CASE
        WHEN converted_last_usd IS NULL OR implied_usd = 0 THEN NULL
        WHEN abs(implied_usd) > 1e15 THEN true
        ELSE {values_differ(reported_usd, implied_usd, threshold)} END"""
    return (
        ticks.filter(_NEEDS_RATE)
        .join(_rates_as_of(ticks, max_age), ["timestamp", "target_coin_id"], "left")
        .selectExpr("*", "double(last_price) * double(rate) AS implied_usd")
        .selectExpr(
            "id",
            "rate_id",
            "implied_usd",
            "converted_last_usd",
            f"{mismatch} AS mismatch",
        )
    )


def _daily_pair_edges(ticks: DataFrame) -> DataFrame:
    """Return the edge count and sum of log exchange rates per day and ordered symbol pair."""
    bidirectional_edges = (
        "stack(2, base, target, worth, target, base, -worth) AS (symbol, via, worth)"
    )
    return (
        ticks.filter(VALID_PRICE)
        .filter("base != target")
        .groupBy(*named_columns(day=utc_date("timestamp")), *SERIES_KEY)
        .agg(*named_columns(worth=f"ln({latest('last_price')})"))
        .selectExpr("day", bidirectional_edges)
        .groupBy("day", "symbol", "via")
        .agg(*named_columns(n_links="count(*)", log_worth="sum(worth)"))
    )


def derive_cross_prices(ticks: DataFrame, anchor: str = "USD") -> DataFrame:
    """Derive each symbol's daily price from its shortest paths of traded pairs to ``anchor``.

    Runs a breadth-first search over all days at once, one join per hop, until no new symbol is
    found. Edges are bidirectional, so only the last two levels need checking for visited symbols.
    """
    edges = checkpoint_dataframe(_daily_pair_edges(ticks))
    symbols = edges.select("day", "symbol").distinct()
    anchor_nodes = symbols.filter(f"symbol = {text(anchor)}")
    levels = [anchor_nodes.selectExpr("*", "0 AS hops", "0D AS log_price")]
    while True:
        frontier = levels[-1].selectExpr("day", "symbol AS via", "log_price")
        recently_visited = reduce(DataFrame.unionByName, levels[-2:]).select(
            "day", "symbol"
        )
        mean_log_price = "sum(log_worth + n_links * log_price) / sum(n_links)"
        next_level = checkpoint_dataframe(
            edges.join(frontier, ["day", "via"])
            .join(recently_visited, ["day", "symbol"], "left_anti")
            .groupBy("day", "symbol")
            .agg(*named_columns(hops=str(len(levels)), log_price=mean_log_price))
        )
        if next_level.isEmpty():
            break
        levels.append(next_level)
    prices = reduce(DataFrame.unionByName, levels)
    return symbols.join(prices, ["day", "symbol"], "left").selectExpr(
        "day", "symbol", "hops", "exp(log_price) AS usd_price"
    )
