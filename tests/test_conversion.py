"""Tests for multi-hop USD price conversion and as-of rate lookups."""

from collections import defaultdict
from statistics import geometric_mean

import pytest

from tests.building import MICROSECOND, NOON, at_minute, tick, ticks
from tests.comparing import assert_same_rows, collect_rows, collect_sorted_values
from tickloom.operators.conversion import check_conversions, derive_cross_prices
from tickloom.plans.markets import usd_conversion_paths
from tickloom.sources.dataset import load


def brute_force_prices(rows: list[dict]) -> list[dict]:
    valid_rows = [r for r in rows if r["timestamp"] and (r["last_price"] or 0) > 0]
    latest_prices = {
        (r["timestamp"].date(), r["base"], r["target"], r["market_name"]): float(
            r["last_price"]
        )
        for r in sorted(valid_rows, key=lambda r: (r["timestamp"], r["id"]))
        if r["base"] != r["target"] and not r["is_anomaly"]
    }
    graph = defaultdict(list)
    for (day, base, target, _), price in latest_prices.items():
        graph[day, base].append(((day, target), price))
        graph[day, target].append(((day, base), 1 / price))

    visited = {node: (0, 1.0) for node in graph if node[1] == "USD"}
    for hops in range(1, len({symbol for _, symbol in graph})):
        frontier = {
            node: price for node, (level, price) in visited.items() if level == hops - 1
        }
        for node in graph.keys() - visited.keys():
            if usd_prices := [
                rate * frontier[via] for via, rate in graph[node] if via in frontier
            ]:
                visited[node] = hops, geometric_mean(usd_prices)
    columns = ("day", "symbol", "hops", "usd_price")
    return [
        dict(zip(columns, node + visited.get(node, (None, None)), strict=True))
        for node in graph
    ]


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir"])
def test_usd_prices_match_brute_force(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    expected = brute_force_prices(collect_rows(load(spark, data_dir, "ticks")))
    assert_same_rows(usd_conversion_paths(spark, data_dir), expected)


def test_handles_long_paths_cycles_and_disconnected_components(spark):
    cycle = ["USD", *"ABCDEFGHIJKL"]
    rows = [
        tick(NOON, 2 + i, base=base, target=cycle[i - 1])
        for i, base in enumerate(cycle)
    ]
    rows += [tick(NOON, base="X", target="Y"), tick(NOON, base="Z", target="Z")]
    rows += [tick(at_minute(0, 1), base="A", target="B")]
    prices = collect_rows(derive_cross_prices(ticks(*rows)))
    assert_same_rows(prices, brute_force_prices(collect_rows(ticks(*rows))))
    assert {row["hops"] for row in prices} == {None, *range(7)}


def test_rate_is_valid_for_exactly_one_hour(spark):
    def make_quote(timestamp, reported_usd):
        return tick(timestamp, 2, target_coin_id="bbb", converted_last_usd=reported_usd)

    rate = tick(at_minute(30), coin_id="bbb", converted_last_usd=50)
    rows = [
        make_quote(at_minute(30) - MICROSECOND, 100),
        make_quote(at_minute(30), "101.99999999"),
    ]
    rows += [
        make_quote(at_minute(90), 102),
        make_quote(at_minute(90) + MICROSECOND, 100),
    ]
    assert collect_sorted_values(
        check_conversions(ticks(*rows, rate)), "id", "rate_id", "mismatch"
    ) == [
        (1, None, None),
        (2, 5, False),
        (3, 5, True),
        (4, None, None),
    ]
