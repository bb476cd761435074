"""Backtest the alert rule against historical ticks."""

from collections.abc import Sequence
from decimal import Decimal
from math import gcd

from pyspark.sql import DataFrame

from tickloom.functions.clock import (
    MINUTE,
    to_micros,
    period_end,
    period_number,
    shift_timestamp,
    utc_date,
)
from tickloom.functions.exact import (
    Mean,
    Percent,
    means_differ,
    percent_literal,
    percent_change,
)
from tickloom.functions.expressions import named_columns, over
from tickloom.operators.alerts import CAN_ALERT, CURRENT, PREVIOUS, unpivot_metrics
from tickloom.operators.changes import (
    DEFAULT_RULE,
    METRICS,
    Rule,
    changes_at_marks,
    compare_at_marks,
    metric_means,
    metric_totals,
    window_totals,
    with_previous_window,
)
from tickloom.operators.slices import SERIES_SLICE, choose_task_count
from tickloom.schema import SERIES_KEY

_WINDOWS_PER_SLICE = 168


def sweep_thresholds(
    ticks: DataFrame,
    window_minutes: Sequence[int] = (5, 15, 60),
    thresholds: Sequence[Percent] = (Decimal("0.5"), 1, 2, 5, 10),
) -> DataFrame:
    """Count comparisons, alerts and alerting series per window length, metric and threshold.

    Ticks are pre-aggregated once, at the greatest common divisor of the window lengths. Windows are
    then compared within time slices, with the partition count scaled to the number of ticks. Each
    slice evaluates the windows that end in it and includes a lookback of twice the longest window.
    """
    lengths_expr = (
        f"explode(array({', '.join(map(str, set(window_minutes)))})) AS window_minutes"
    )
    threshold_literals = [
        percent_literal(value)
        for value in sorted({Decimal(str(t)) for t in thresholds})
    ]
    window_micros = f"(window_minutes * {to_micros(MINUTE)}L)"
    window_end = f"timestamp_micros(unix_micros(as_of) + pmod(-unix_micros(as_of), {window_micros}))"
    keys = (*SERIES_SLICE, "window_minutes")

    max_window = max(window_minutes) * MINUTE
    source_slice = period_number("as_of", _WINDOWS_PER_SLICE * max_window)
    last_slice = period_number(
        shift_timestamp("as_of", 2 * max_window), _WINDOWS_PER_SLICE * max_window
    )
    spark = ticks.sparkSession
    num_partitions = max(
        spark.sparkContext.defaultParallelism, choose_task_count(spark, ticks.count())
    )

    windows = (
        window_totals(ticks.filter(CAN_ALERT), gcd(*window_minutes) * MINUTE)
        .selectExpr("*", f"explode(sequence({source_slice}, {last_slice})) AS slice")
        .repartition(num_partitions, *SERIES_SLICE)
        .selectExpr("*", lengths_expr)
        .groupBy(*keys, *named_columns(as_of=window_end))
        .agg(*named_columns(**{name: f"sum({name})" for name in metric_totals()}))
    )
    previous_window_end = f"timestamp_micros(unix_micros(as_of) - {window_micros})"
    count_exprs = ", ".join(
        f"count_if({means_differ(CURRENT, PREVIOUS, t)})" for t in threshold_literals
    )
    sum_exprs = ", ".join(f"sum(alerts[{i}])" for i in range(len(threshold_literals)))
    series_counts = (
        unpivot_metrics(
            with_previous_window(windows, metric_totals(), previous_window_end, keys)
        )
        .filter(
            f"slice = {source_slice} AND {CURRENT.total} IS NOT NULL AND {PREVIOUS.total} != 0"
        )
        .groupBy(*keys, "metric")
        .agg(*named_columns(compared="count(*)", alerts=f"array({count_exprs})"))
        .groupBy(*SERIES_KEY, "window_minutes", "metric")
        .agg(*named_columns(compared="sum(compared)", alerts=f"array({sum_exprs})"))
    )
    # Emit a row for every parameter combination, even if it has no comparisons.
    parameter_grid = spark.sql(f"SELECT {lengths_expr}").selectExpr(
        "*", f"explode(array({', '.join(map(repr, METRICS))})) AS metric"
    )
    return (
        series_counts.unionByName(parameter_grid, allowMissingColumns=True)
        .selectExpr(
            "*",
            f"posexplode(array({', '.join(threshold_literals)})) AS (level, threshold)",
        )
        .groupBy("window_minutes", "metric", "threshold")
        .agg(
            *named_columns(
                n_compared="coalesce(sum(compared), 0)",
                n_alerts="coalesce(sum(alerts[level]), 0)",
                n_series="count_if(alerts[level] > 0)",
            )
        )
    )


def find_late_data_errors(ticks: DataFrame, rule: Rule = DEFAULT_RULE) -> DataFrame:
    """Find the ``missed`` and ``spurious`` alerts that late-arriving data would cause in a live run.

    A live run sees only ticks fetched before the window end. A single aggregation sums each window
    three ways: all ticks, those fetched before its end, and those fetched before the next window's end.
    """
    window_end = period_end("timestamp", rule.window)

    def available_at(cutoff: str) -> str:
        return f"last_fetch_at IS NULL OR last_fetch_at < {cutoff}"

    on_time_aggs = metric_totals("on_time_", available_at(window_end))
    next_run_aggs = metric_totals(
        "by_next_", available_at(shift_timestamp(window_end, rule.window))
    )
    windows = window_totals(
        ticks.filter(CAN_ALERT), rule.window, **on_time_aggs, **next_run_aggs
    )
    comparisons = with_previous_window(
        windows,
        (*metric_totals(), *next_run_aggs),
        shift_timestamp("as_of", -rule.window),
    )

    def build_stack_row(metric: str) -> str:
        live_means = Mean.stored(f"on_time_{metric}"), Mean.stored(
            f"previous_by_next_{metric}"
        )
        return f"'{metric}', {rule.is_met(*metric_means(metric))}, {rule.is_met(*live_means)}"

    has_late_data = " OR ".join(
        f"{m}_count != on_time_{m}_count OR previous_{m}_count != previous_by_next_{m}_count"
        for m in METRICS
    )
    stack_expr = f"stack({len(METRICS)}, {', '.join(map(build_stack_row, METRICS))})"
    return (
        comparisons.filter(has_late_data)
        .selectExpr(
            "as_of", *SERIES_KEY, f"{stack_expr} AS (metric, in_hindsight, live)"
        )
        .filter("in_hindsight != live")
        .selectExpr(
            "as_of", *SERIES_KEY, "metric", "if(live, 'spurious', 'missed') AS verdict"
        )
    )


def compute_downtime_losses(
    ticks: DataFrame, runs: DataFrame, rule: Rule = DEFAULT_RULE
) -> DataFrame:
    """Count each day's non-empty windows, those whose run started, and the alerts missed in the rest."""
    run_starts = runs.groupBy(*named_columns(as_of="scheduled_at")).agg(
        *named_columns(starts="count(started_at)")
    )
    return (
        changes_at_marks(ticks, rule)
        .groupBy("as_of")
        .agg(*named_columns(alerts="count_if(price_alert) + count_if(volume_alert)"))
        .join(run_starts, "as_of", "left")
        .groupBy(*named_columns(day=utc_date(shift_timestamp("as_of", -rule.window))))
        .agg(
            *named_columns(
                n_marks="count(*)",
                n_watched="count_if(starts > 0)",
                n_alerts="sum(alerts)",
                n_missed="sum(if(starts > 0, 0, alerts))",
            )
        )
    )


def classify_follow_through(
    ticks: DataFrame, rule: Rule = DEFAULT_RULE, lookahead_windows: int = 3
) -> DataFrame:
    """Classify each price alert as ``held``, ``faded``, ``reversed`` or ``unknown`` after the lookahead."""
    current, previous = metric_means("price")
    later = Mean.stored("later")
    frame_bound = f"{to_micros(lookahead_windows * rule.window)} FOLLOWING"
    lookahead_spec = over(
        SERIES_KEY,
        "unix_micros(as_of)",
        f"RANGE BETWEEN {frame_bound} AND {frame_bound}",
    )
    outcome = f"""CASE
        WHEN {later.total} IS NULL THEN 'unknown'
        WHEN NOT {rule.is_met(later, previous)} THEN 'faded'
        WHEN ({later.value} > {previous.value}) = ({current.value} > {previous.value}) THEN 'held'
        ELSE 'reversed' END"""
    return (
        compare_at_marks(ticks.filter(CAN_ALERT), rule.window)
        .selectExpr(
            "*",
            f"first({current.total}) {lookahead_spec} AS {later.total}",
            f"first({current.count}) {lookahead_spec} AS {later.count}",
        )
        .filter(rule.is_met(current, previous))
        .select(
            *SERIES_KEY,
            "as_of",
            *named_columns(
                percent_change=percent_change(current, previous),
                later_mean=later.value,
                outcome=outcome,
            ),
        )
    )
