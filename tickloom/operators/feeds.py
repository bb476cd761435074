"""Feed health metrics for the tick table: data quality, lateness and gaps."""

from datetime import timedelta

from pyspark.sql import DataFrame

from tickloom.functions.clock import (
    HOUR,
    MINUTE,
    elapsed_micros,
    to_micros,
    period_number,
    utc_date,
)
from tickloom.functions.expressions import named_columns, over
from tickloom.operators.changes import DEFAULT_RULE
from tickloom.operators.numbering import with_preceding_max
from tickloom.schema import SERIES_KEY, TICKER_FIELDS

QUALITY_CHECKS = {
    "n_null_price": "last_price IS NULL",
    "n_null_volume": "volume IS NULL",
    "n_zero_price": "last_price <= 0",
    "n_stale": "is_stale",
    "n_anomaly": "is_anomaly",
    "n_future": "timestamp > last_fetch_at",
}
LATENESS_THRESHOLDS = {
    "late_5min": 5 * MINUTE,
    "late_10min": 10 * MINUTE,
    "late_1h": HOUR,
}


def build_quality_report(ticks: DataFrame) -> DataFrame:
    """Count duplicates and failed quality checks per market and day, per market, and in total."""
    count_exprs = {
        "n_ticks": "sum(count)",
        "n_copies": "sum(count - 1)",
        **{
            name: f"sum(if({condition}, count, 0))"
            for name, condition in QUALITY_CHECKS.items()
        },
    }
    rollup_level = "CASE grouping_id() WHEN 0 THEN 'market_day' WHEN 1 THEN 'market' ELSE 'total' END"
    return (
        ticks.groupBy(*(field.column for field in TICKER_FIELDS))
        .count()
        .groupBy("market_identifier", *named_columns(day=utc_date("timestamp")))
        .agg(*named_columns(**count_exprs))
        .rollup("market_identifier", "day")
        .agg(
            *named_columns(
                level=rollup_level, **{name: f"sum({name})" for name in count_exprs}
            )
        )
        .selectExpr("level", "market_identifier", "day", *count_exprs)
    )


def compute_lateness(ticks: DataFrame) -> DataFrame:
    """Summarize per market how far ticks lag behind the latest event time ingested before them."""
    timestamped_ticks = ticks.filter("timestamp IS NOT NULL").select(
        "id", "market_identifier", "timestamp"
    )
    late_counts = {
        name: f"count_if(late > {to_micros(lag)})"
        for name, lag in LATENESS_THRESHOLDS.items()
    }
    return (
        with_preceding_max(timestamped_ticks, "timestamp", "newest")
        .selectExpr(
            "market_identifier",
            f"greatest({elapsed_micros('timestamp', 'newest')}, 0) AS late",
        )
        .groupBy("market_identifier")
        .agg(
            *named_columns(
                n_ticks="count(*)",
                **late_counts,
                max_late_seconds="max(late) div 1000000",
            )
        )
    )


def find_feed_gaps(
    ticks: DataFrame,
    gap_threshold: timedelta = 10 * MINUTE,
    window: timedelta = DEFAULT_RULE.window,
) -> DataFrame:
    """Find gaps between consecutive ticks of a series and count their empty monitoring windows.

    Only gaps longer than ``gap_threshold`` are reported. Such a gap cannot fit inside a period of
    that length, so only the first and last tick of each period are needed.
    """
    empty_windows = (
        f"{period_number('gap_end', window)} - {period_number('gap_start', window)} - 1"
    )
    return (
        ticks.filter("timestamp IS NOT NULL")
        .groupBy(
            *SERIES_KEY,
            *named_columns(period=period_number("timestamp", gap_threshold)),
        )
        .agg(*named_columns(gap_end="min(timestamp)", last_at="max(timestamp)"))
        .selectExpr("*", f"lag(last_at) {over(SERIES_KEY, 'period')} AS gap_start")
        .filter(
            f"{elapsed_micros('gap_start', 'gap_end')} > {to_micros(gap_threshold)}"
        )
        .selectExpr(
            *SERIES_KEY, "gap_start", "gap_end", f"{empty_windows} AS empty_windows"
        )
    )
