"""Compare each series' mean price and volume between consecutive windows.

A *comparison* is a row with a series key, an ``as_of`` timestamp, and exact sums and counts for the
windows ``[as_of - w, as_of)`` and ``[as_of - 2w, as_of - w)``. Comparisons can be built for one
timestamp, for many, or for every *mark* (the end of a tumbling window). ``evaluate_comparisons``
turns any of them into means, percent changes and alerts, so batch and streaming jobs share one rule.
"""

from collections.abc import Iterable
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame

from tickloom.functions.clock import (
    MINUTE,
    timestamp_literal,
    period_end,
    period_number,
    shift_timestamp,
)
from tickloom.functions.exact import (
    Mean,
    Percent,
    means_differ,
    percent_literal,
    percent_change,
    totals,
)
from tickloom.functions.expressions import named_columns, over
from tickloom.operators.joins import broadcast_if_small
from tickloom.schema import SERIES_KEY

METRICS = {"price": "last_price", "volume": "volume"}
CHANGE_COLUMNS = (
    *SERIES_KEY,
    "avg_volume",
    "avg_last_price",
    "percent_change_volume",
    "percent_change_last_price",
)
RESULT_COLUMNS = ("as_of", *CHANGE_COLUMNS, "price_alert", "volume_alert")


@dataclass(frozen=True)
class Rule:
    """Alert when a mean changes by at least ``threshold`` percent from one window to the next."""

    window: timedelta = 5 * MINUTE
    threshold: Percent = 2

    def __post_init__(self) -> None:
        percent_literal(self.threshold)
        if self.window <= timedelta(0):
            raise ValueError(f"a window has a positive length: {self.window}")

    def is_met(self, current: Mean, previous: Mean) -> str:
        return means_differ(current, previous, percent_literal(self.threshold))


DEFAULT_RULE = Rule()


def metric_means(metric: str) -> tuple[Mean, Mean]:
    """Return the current and previous means of a metric in a comparison."""
    return Mean.stored(metric), Mean.stored(f"previous_{metric}")


def metric_totals(prefix: str = "", where: str | None = None) -> dict[str, str]:
    """Build the sum and count aggregate expressions for every metric."""
    return {
        name: sql
        for metric, column in METRICS.items()
        for name, sql in totals(prefix + metric, column, where).items()
    }


def comparison_aggregates(is_current: str) -> list[Column]:
    """Build a comparison's aggregate columns over the ticks in its current and previous windows."""
    return named_columns(
        n_ticks=f"count_if({is_current})",
        **metric_totals(where=is_current),
        **metric_totals("previous_", f"NOT ({is_current})"),
    )


def compare_at(ticks: DataFrame, as_of: datetime, window: timedelta) -> DataFrame:
    """Build comparisons at ``as_of`` with a single scan of both windows and no join."""
    return (
        ticks.filter(
            f"timestamp >= {timestamp_literal(as_of - 2 * window)} AND timestamp < {timestamp_literal(as_of)}"
        )
        .groupBy(*SERIES_KEY)
        .agg(
            *comparison_aggregates(f"timestamp >= {timestamp_literal(as_of - window)}")
        )
        .selectExpr(f"{timestamp_literal(as_of)} AS as_of", "*")
    )


def compare_at_instants(
    ticks: DataFrame, instants: DataFrame, window: timedelta
) -> DataFrame:
    """Build comparisons at every distinct ``as_of`` in ``instants``, whether window-aligned or not.

    Each timestamp is exploded into the three time buckets its windows can overlap, which turns the
    range join into an equi-join.
    """
    period = period_number("as_of", window)
    bucketed_instants = (
        instants.filter("as_of IS NOT NULL")
        .select("as_of")
        .distinct()
        .selectExpr("as_of", f"explode(sequence({period} - 2, {period})) AS period")
    )
    return (
        ticks.selectExpr("*", f"{period_number('timestamp', window)} AS period")
        .join(broadcast_if_small(bucketed_instants), "period")
        .filter(
            f"timestamp >= {shift_timestamp('as_of', -2 * window)} AND timestamp < as_of"
        )
        .groupBy("as_of", *SERIES_KEY)
        .agg(
            *comparison_aggregates(f"timestamp >= {shift_timestamp('as_of', -window)}")
        )
    )


def window_totals(ticks: DataFrame, window: timedelta, **extra: str) -> DataFrame:
    """Aggregate sums and counts per series and tumbling window, keyed by the window end ``as_of``."""
    return (
        ticks.filter("timestamp IS NOT NULL")
        .groupBy(*SERIES_KEY, *named_columns(as_of=period_end("timestamp", window)))
        .agg(*named_columns(n_ticks="count(*)", **metric_totals(), **extra))
    )


def with_previous_window(
    windows: DataFrame,
    columns: Iterable[str],
    previous_window_end: str,
    keys: Iterable[str] = SERIES_KEY,
) -> DataFrame:
    """Add ``previous_<column>`` from the row at ``previous_window_end``; null if that window is empty.

    A series has at most one row per time window, which bounds partition size and limits skew.
    """
    window_spec = over(keys, "as_of")
    is_adjacent = f"lag(as_of) {window_spec} = {previous_window_end}"
    return windows.selectExpr(
        "*",
        *(
            f"if({is_adjacent}, lag({c}) {window_spec}, NULL) AS previous_{c}"
            for c in columns
        ),
    )


def compare_at_marks(ticks: DataFrame, window: timedelta) -> DataFrame:
    """Build comparisons at the end of every non-empty tumbling window."""
    return with_previous_window(
        window_totals(ticks, window), metric_totals(), shift_timestamp("as_of", -window)
    )


def partial_comparisons(ticks: DataFrame, window: timedelta) -> DataFrame:
    """Build partial aggregates in which each window contributes to its own comparison and the next."""
    agg_columns = list(metric_totals())
    return (
        window_totals(ticks, window)
        .selectExpr("*", "explode(array(true, false)) AS is_current")
        .selectExpr(
            f"if(is_current, as_of, {shift_timestamp('as_of', window)}) AS as_of",
            *SERIES_KEY,
            "if(is_current, n_ticks, 0) AS n_ticks",
            *(f"if(is_current, {name}, NULL) AS {name}" for name in agg_columns),
            *(
                f"if(is_current, NULL, {name}) AS previous_{name}"
                for name in agg_columns
            ),
        )
    )


def merge_comparisons(parts: DataFrame) -> DataFrame:
    """Merge ``partial_comparisons`` computed from disjoint sets of ticks."""
    agg_columns = ("n_ticks", *metric_totals(), *metric_totals("previous_"))
    return parts.groupBy("as_of", *SERIES_KEY).agg(
        *named_columns(**{name: f"sum({name})" for name in agg_columns})
    )


def with_alert_flags(comparisons: DataFrame, rule: Rule) -> DataFrame:
    """Add each metric's current mean, percent change and alert flag.

    A series with a null market name is never compared with its previous window. Its change is 0, as
    for a series with no previous mean. Otherwise, the change is null and raises no alert if the
    current mean is null or the previous mean is 0.
    """
    columns = {}
    for metric, column in METRICS.items():
        current, previous = metric_means(metric)
        has_baseline = f"market_name IS NOT NULL AND {previous.total} IS NOT NULL"
        change = percent_change(current, previous)
        columns[f"avg_{column}"] = current.value
        columns[f"percent_change_{column}"] = f"if({has_baseline}, {change}, 0D)"
        columns[f"{metric}_alert"] = (
            f"{has_baseline} AND {rule.is_met(current, previous)}"
        )
    return comparisons.select("*", *named_columns(**columns))


def evaluate_comparisons(comparisons: DataFrame, rule: Rule) -> DataFrame:
    """Return the monitoring result: one row per comparison with a non-empty current window."""
    return with_alert_flags(comparisons.filter("n_ticks > 0"), rule).selectExpr(
        *RESULT_COLUMNS
    )


def changes_at(
    ticks: DataFrame, as_of: datetime, rule: Rule = DEFAULT_RULE
) -> DataFrame:
    """Return the monitoring result at a single ``as_of`` timestamp."""
    return evaluate_comparisons(compare_at(ticks, as_of, rule.window), rule)


def changes_at_marks(ticks: DataFrame, rule: Rule = DEFAULT_RULE) -> DataFrame:
    """Return the monitoring result at every tumbling window end in the tick history."""
    return evaluate_comparisons(compare_at_marks(ticks, rule.window), rule)


def changes_at_attempts(
    ticks: DataFrame, runs: DataFrame, rule: Rule = DEFAULT_RULE
) -> DataFrame:
    """Return the monitoring result as of the start time of each recorded run attempt."""
    attempts = runs.selectExpr("attempt_id", "started_at AS as_of")
    changes = evaluate_comparisons(
        compare_at_instants(ticks, attempts, rule.window), rule
    )
    return changes.join(attempts, "as_of").selectExpr("attempt_id", *RESULT_COLUMNS)


def averages_since(ticks: DataFrame, start: datetime) -> DataFrame:
    """Return each series' mean volume and price from ``start`` onwards, with no upper time bound."""
    return (
        ticks.filter(f"timestamp >= {timestamp_literal(start)}")
        .groupBy(*SERIES_KEY)
        .agg(*named_columns(**metric_totals()))
        .selectExpr(
            *SERIES_KEY,
            *(f"{Mean.stored(m).value} AS avg_{m}" for m in ("volume", "price")),
        )
    )
