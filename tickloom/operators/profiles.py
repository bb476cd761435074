"""Lightweight profiling of the tick table. Only sketches and counts are shuffled, never raw ticks."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.functions.clock import utc_date
from tickloom.functions.expressions import named_columns, row_hash
from tickloom.schema import SERIES_KEY, SNAPSHOT_KEY

QUANTILES = {"p50": 0.5, "p95": 0.95, "p99": 0.99}


def reconciliation_summary(ticks: DataFrame, *keys: str | Column) -> DataFrame:
    """Return the tick count, id range and total volume per group, for reconciling two stores."""
    return ticks.groupBy(*keys).agg(
        *named_columns(
            n_ticks="count(*)",
            min_id="min(id)",
            max_id="max(id)",
            total_volume="sum(volume)",
        )
    )


def daily_coverage(ticks: DataFrame, *keys: str | Column) -> DataFrame:
    """Return the tick count, series count and total volume by UTC day and any additional ``keys``."""
    return ticks.groupBy(*named_columns(day=utc_date("timestamp")), *keys).agg(
        *named_columns(
            n_ticks="count(*)",
            n_series=f"count(DISTINCT struct({', '.join(SERIES_KEY)}))",
            total_volume="sum(volume)",
        )
    )


def response_yield(stored_ticks: DataFrame) -> DataFrame:
    """Summarize the ticks that each ingested response added to the tick table."""
    return stored_ticks.groupBy("response_id").agg(
        *named_columns(
            n_ticks="count(*)",
            price_sum="CAST(sum(last_price) AS DECIMAL(38,8))",
            last_timestamp="max(timestamp)",
        )
    )


def spread_quantiles(ticks: DataFrame, accuracy: int = 2000) -> DataFrame:
    """Estimate bid-ask spread quantiles per market, with a rank error of about 1 / ``accuracy``."""
    percentiles = ", ".join(map(str, QUANTILES.values()))
    quantiles_expr = f"percentile_approx(bid_ask_spread_percentage, array({percentiles}), {accuracy})"
    return (
        ticks.filter("bid_ask_spread_percentage IS NOT NULL")
        .groupBy("market_identifier")
        .agg(*named_columns(n_ticks="count(*)", quantiles=quantiles_expr))
        .selectExpr(
            "*",
            *(f"quantiles[{index}] AS {name}" for index, name in enumerate(QUANTILES)),
        )
        .drop("quantiles")
    )


def estimate_distinct_counts(
    ticks: DataFrame, days: int = 7, precision: int = 14
) -> DataFrame:
    """Estimate distinct snapshots per day and distinct series over a trailing window of ``days``.

    Builds daily HyperLogLog sketches with 2**``precision`` registers (14 gives a standard error of
    0.8 percent), then merges the series sketches within each window.
    """

    def hll_sketch_expr(columns: tuple[str, ...]) -> str:
        return f"hll_sketch_agg({row_hash(columns)}, {precision})"

    aggregations = {
        "n_ticks": "max(n_ticks) FILTER (WHERE age = 0)",
        "est_snapshots": "max(least(snapshots, n_ticks)) FILTER (WHERE age = 0)",
        f"est_series_{days}d": "hll_sketch_estimate(hll_union_agg(series))",
    }
    return (
        ticks.filter("timestamp IS NOT NULL")
        .groupBy(*named_columns(seen_on=utc_date("timestamp")))
        .agg(
            *named_columns(
                n_ticks="count(*)",
                snapshots=f"hll_sketch_estimate({hll_sketch_expr(SNAPSHOT_KEY)})",
                series=hll_sketch_expr(SERIES_KEY),
            )
        )
        .selectExpr("*", f"explode(sequence(0, {days - 1})) AS age")
        .groupBy(*named_columns(day="date_add(seen_on, age)"))
        .agg(*named_columns(**aggregations))
        .filter("n_ticks IS NOT NULL")
    )


def find_frequent_pairs(ticks: DataFrame, inverse_support: int = 100) -> DataFrame:
    """Return the trading pairs that account for at least 1 / ``inverse_support`` of all ticks.

    Pair cardinality is low, so exact counts cost no more than a frequent-items sketch. The counts
    are also merged in parallel, whereas sketches would all be merged in a single task.
    """
    pair_counts = ticks.groupBy("base", "target").agg(
        *named_columns(est_ticks="count(*)")
    )
    total = pair_counts.agg(F.sum("est_ticks")).scalar()
    return pair_counts.withColumn("total_ticks", total).filter(
        f"est_ticks * {inverse_support} >= total_ticks"
    )
