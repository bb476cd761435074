"""Triangular arbitrage across three trading pairs in the same market."""

from datetime import timedelta

from pyspark.sql import DataFrame

from tickloom.functions.clock import period_start
from tickloom.functions.expressions import named_columns, over
from tickloom.functions.ordering import latest
from tickloom.operators.changes import DEFAULT_RULE
from tickloom.workspace import checkpoint_dataframe

_MARKET_WINDOW_KEYS = ("window_start", "market_identifier")


def compute_triangular_arbitrage(
    ticks: DataFrame, window: timedelta = DEFAULT_RULE.window
) -> DataFrame:
    """Compute the round-trip exchange rate of each triangle of symbols, per market and window.

    Each quote is an edge directed towards its higher-degree symbol. A hub such as USD then has few
    outgoing edges, which avoids joining its thousands of pairs with each other.
    """
    edges = checkpoint_dataframe(_orient_by_degree(_latest_pair_quotes(ticks, window)))

    def alias_edges(src: str, dst: str) -> DataFrame:
        return edges.selectExpr(
            *_MARKET_WINDOW_KEYS,
            f"start AS {src}",
            f"end AS {dst}",
            f"quote AS {src}{dst}",
        )

    # After sorting, a triangle's quotes are ordered (a, b), (a, c), (b, c).
    return (
        alias_edges("x", "y")
        .join(alias_edges("y", "z"), [*_MARKET_WINDOW_KEYS, "y"])
        .join(alias_edges("x", "z"), [*_MARKET_WINDOW_KEYS, "x", "z"])
        .selectExpr(*_MARKET_WINDOW_KEYS, "sort_array(array(xy, yz, xz)) AS quotes")
        .selectExpr(
            *reversed(_MARKET_WINDOW_KEYS),
            "quotes[0].low AS symbol_a",
            "quotes[0].high AS symbol_b",
            "quotes[1].high AS symbol_c",
            "quotes[0].rate * quotes[2].rate / quotes[1].rate AS round_trip",
            "quotes[0].spread + quotes[1].spread + quotes[2].spread AS total_spread",
        )
    )


def _latest_pair_quotes(ticks: DataFrame, window: timedelta) -> DataFrame:
    """Return each pair's latest ``rate`` from ``low`` to ``high``, regardless of which is the base."""
    pair_keys = named_columns(low="least(base, target)", high="greatest(base, target)")
    rate = "if(base < target, double(last_price), 1 / double(last_price))"
    return (
        ticks.filter(
            "market_identifier IS NOT NULL AND timestamp IS NOT NULL AND base != target"
        )
        .filter("last_price > 0 AND is_anomaly IS NOT TRUE AND is_stale IS NOT TRUE")
        .groupBy(
            *named_columns(window_start=period_start("timestamp", window)),
            "market_identifier",
            *pair_keys,
        )
        .agg(
            *named_columns(
                rate=latest(rate), spread=latest("bid_ask_spread_percentage")
            )
        )
    )


def _orient_by_degree(quotes: DataFrame) -> DataFrame:
    """Orient quotes from lower-degree ``start`` to higher-degree ``end``, dropping degree-1 symbols."""
    sort_key = "struct(degree, symbol)"
    return (
        quotes.selectExpr(
            *_MARKET_WINDOW_KEYS,
            "struct(low, high, rate, spread) AS quote",
            "explode(array(low, high)) AS symbol",
        )
        .selectExpr("*", f"count(*) {over((*_MARKET_WINDOW_KEYS, 'symbol'))} AS degree")
        .groupBy(*_MARKET_WINDOW_KEYS, "quote")
        .agg(*named_columns(lesser=f"min({sort_key})", greater=f"max({sort_key})"))
        .filter("lesser.degree > 1")
        .selectExpr(
            *_MARKET_WINDOW_KEYS,
            "quote",
            "lesser.symbol AS start",
            "greater.symbol AS end",
        )
    )
