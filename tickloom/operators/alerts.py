"""Alert detection, with one row per alert, and reports on alert history."""

from collections.abc import Iterable
from datetime import datetime, timedelta

from pyspark.sql import DataFrame

from tickloom.functions.clock import to_micros, period_number, shift_timestamp, utc_date
from tickloom.functions.exact import Mean, percent_change, totals
from tickloom.functions.expressions import PRECEDING_FRAME, named_columns, over
from tickloom.operators.changes import (
    DEFAULT_RULE,
    METRICS,
    Rule,
    compare_at,
    compare_at_marks,
    metric_means,
)
from tickloom.operators.slices import SERIES_SLICE, choose_slice_length
from tickloom.schema import SERIES_KEY

# Alert message template, formatted with the metric and the base asset.
ALERT_TEXT = "Alert: a significant percentual change in %s was detected for %s!"

CURRENT = Mean.stored("current")
PREVIOUS = Mean.stored("previous")
CAN_ALERT = "market_name IS NOT NULL"

_CHANGE_EXPRS = {
    "current_mean": CURRENT.value,
    "previous_mean": PREVIOUS.value,
    "percent_change": percent_change(CURRENT, PREVIOUS),
}


def unpivot_metrics(
    comparisons: DataFrame, metrics: Iterable[str] = METRICS
) -> DataFrame:
    """Unpivot to one row per comparison and ``metric``, with the ``CURRENT`` and ``PREVIOUS`` means."""
    stack_rows = [
        f"'{m}', {', '.join(column for mean in metric_means(m) for column in mean)}"
        for m in metrics
    ]
    stack_aliases = ", ".join(("metric", *CURRENT, *PREVIOUS))
    cast_exprs = {
        mean.total: f"CAST({mean.total} AS DECIMAL(38,8))"
        for m in metrics
        for mean in metric_means(m)
    }
    passthrough_columns = [
        name for name in comparisons.columns if name not in cast_exprs
    ]
    return comparisons.select(
        *passthrough_columns, *named_columns(**cast_exprs)
    ).selectExpr(
        "*", f"stack({len(stack_rows)}, {', '.join(stack_rows)}) AS ({stack_aliases})"
    )


def detect_alerts(
    comparisons: DataFrame, rule: Rule, metrics: Iterable[str] = METRICS
) -> DataFrame:
    """Return one row per comparison and metric that meets the rule."""
    return (
        unpivot_metrics(comparisons.filter(CAN_ALERT), metrics)
        .filter(rule.is_met(CURRENT, PREVIOUS))
        .select("as_of", *SERIES_KEY, "metric", *named_columns(**_CHANGE_EXPRS))
    )


def alerts_at(
    ticks: DataFrame, as_of: datetime, rule: Rule = DEFAULT_RULE
) -> DataFrame:
    """Return the alerts at a single ``as_of`` timestamp."""
    return detect_alerts(compare_at(ticks, as_of, rule.window), rule)


def alerts_at_marks(ticks: DataFrame, rule: Rule = DEFAULT_RULE) -> DataFrame:
    """Return the alerts at every tumbling window end in the tick history."""
    return detect_alerts(compare_at_marks(ticks, rule.window), rule)


def alert_text(metric: str) -> str:
    return f"format_string('{ALERT_TEXT}', {metric}, base)"


def with_alert_text(alerts: DataFrame, metric: str = "metric") -> DataFrame:
    return alerts.selectExpr("*", f"{alert_text(metric)} AS alert_text")


def alerts_at_ticks(ticks: DataFrame, rule: Rule = DEFAULT_RULE) -> DataFrame:
    """Return price alerts at every tick timestamp, using trailing windows with an inclusive end.

    Window sums are derived from running sums. A sliding frame would re-aggregate its rows for every
    tick, which is quadratic on a high-frequency series.
    """
    timestamp_totals = (
        ticks.filter(f"{CAN_ALERT} AND timestamp IS NOT NULL")
        .groupBy(*SERIES_KEY, "timestamp")
        .agg(*named_columns(**totals("price", "last_price")))
    )
    slice_length = choose_slice_length(ticks)
    add_window_sums = (
        _sums_by_overlap if slice_length >= 2 * rule.window else _sums_by_carry
    )
    alerts = add_window_sums(timestamp_totals, rule.window, slice_length).filter(
        rule.is_met(CURRENT, PREVIOUS)
    )
    return alerts.select(
        *SERIES_KEY, *named_columns(as_of="timestamp", **_CHANGE_EXPRS)
    )


def _running_sum(column: str, window: str) -> str:
    sql_type = "DECIMAL(37,8)" if column.endswith("_sum") else "BIGINT"
    return f"coalesce(CAST(sum({column}) {window} AS {sql_type}), 0)"


def _sums_by_overlap(
    instants: DataFrame, window: timedelta, length: timedelta
) -> DataFrame:
    """Compute window sums for long slices, replicating rows within the next slice's lookback into it."""

    def running_sum_up_to(column: str, windows_back: int) -> str:
        frame = f"RANGE BETWEEN UNBOUNDED PRECEDING AND {to_micros(windows_back * window)} PRECEDING"
        return _running_sum(column, over(SERIES_SLICE, "position", frame))

    sum_exprs = {
        name: f"{running_sum_up_to(column, offset)} - {running_sum_up_to(column, offset + 1)}"
        for offset, mean in enumerate((CURRENT, PREVIOUS))
        for name, column in zip(mean, Mean.stored("price"), strict=True)
    }
    source_slice = period_number("timestamp", length)
    last_slice = period_number(shift_timestamp("timestamp", 2 * window), length)
    return (
        instants.selectExpr("*", "unix_micros(timestamp) AS position")
        .selectExpr("*", f"explode(sequence({source_slice}, {last_slice})) AS slice")
        .select("*", *named_columns(**sum_exprs))
        .filter(f"slice = {source_slice}")
    )


def _sums_by_carry(
    instants: DataFrame, window: timedelta, length: timedelta
) -> DataFrame:
    """Compute window sums for bursts, where slices are shorter than the two-window lookback.

    Each row becomes three signed deltas: its prices enter the current window, move to the previous
    window one window length later, and expire after two. The running sum of these deltas within a
    slice is offset by the total of all preceding slices.
    """
    signs = {CURRENT: "array(1, -1, 0)[step]", PREVIOUS: "array(0, 1, -1)[step]"}
    delta_exprs = {
        name: f"CASE {sign} WHEN 1 THEN {column} WHEN -1 THEN -{column} END"
        for mean, sign in signs.items()
        for name, column in zip(mean, Mean.stored("price"), strict=True)
    }
    delta_timestamp = (
        f"timestamp_micros(unix_micros(timestamp) + step * {to_micros(window)}L)"
    )
    deltas = (
        instants.selectExpr("*", "explode(array(0, 1, 2)) AS step")
        .select(
            *SERIES_KEY,
            "step",
            *named_columns(timestamp=delta_timestamp, **delta_exprs),
        )
        .selectExpr("*", f"{period_number('timestamp', length)} AS slice")
    )
    preceding_spec = over(SERIES_KEY, "slice", PRECEDING_FRAME)
    cumulative_spec = over(SERIES_SLICE, "timestamp")
    slice_offsets = (
        deltas.groupBy(*SERIES_SLICE)
        .agg(*named_columns(**{name: f"sum({name})" for name in delta_exprs}))
        .selectExpr(
            *SERIES_SLICE,
            *(f"{_running_sum(n, preceding_spec)} AS carried_{n}" for n in delta_exprs),
        )
    )
    sum_exprs = {
        name: f"carried_{name} + {_running_sum(name, cumulative_spec)}"
        for name in delta_exprs
    }
    return (
        deltas.join(slice_offsets.hint("shuffle_hash"), [*SERIES_SLICE])
        .select(*SERIES_KEY, "step", "timestamp", *named_columns(**sum_exprs))
        .filter("step = 0")
    )


def merge_alert_episodes(
    alerts: DataFrame, window: timedelta = DEFAULT_RULE.window
) -> DataFrame:
    """Merge each series and metric's alerts in consecutive windows into episodes (gaps and islands)."""
    keys = (*SERIES_KEY, "metric")
    episode_id = (
        f"{period_number('as_of', window)} - row_number() {over(keys, 'as_of')}"
    )
    return (
        alerts.selectExpr("*", f"{episode_id} AS episode")
        .groupBy(*keys, "episode")
        .agg(
            *named_columns(
                first_as_of="min(as_of)",
                last_as_of="max(as_of)",
                n_alerts="count(*)",
                peak_change="max(abs(percent_change))",
            )
        )
        .drop("episode")
    )


def build_daily_digest(
    alerts: DataFrame, top_n: int = 10, window: timedelta = DEFAULT_RULE.window
) -> DataFrame:
    """Return each day's ``top_n`` series by alert count, along with the day's total.

    The total is aggregated separately so that each task can limit its ranking to ``top_n`` rows
    before the shuffle.
    """
    counts = alerts.groupBy(
        *SERIES_KEY, *named_columns(day=utc_date(shift_timestamp("as_of", -window)))
    ).agg(
        *named_columns(
            **{
                f"{metric}_alerts": f"count_if(metric = '{metric}')"
                for metric in METRICS
            }
        )
    )
    total_alerts = "price_alerts + volume_alerts"
    ranking_spec = over(["day"], f"{total_alerts} DESC, {', '.join(SERIES_KEY)}")
    return (
        counts.selectExpr("*", f"row_number() {ranking_spec} AS place")
        .filter(f"place <= {top_n}")
        .join(
            counts.groupBy("day").agg(
                *named_columns(day_alerts=f"sum({total_alerts})")
            ),
            "day",
        )
        .selectExpr(
            "day", "place", *SERIES_KEY, "price_alerts", "volume_alerts", "day_alerts"
        )
    )


def detect_market_wide_moves(
    ticks: DataFrame, rule: Rule = DEFAULT_RULE, min_series: int = 3
) -> DataFrame:
    """For each asset and window with a price alert, flag whether most series moved in the same direction."""
    current, previous = metric_means("price")
    is_alert = rule.is_met(current, previous)
    return (
        compare_at_marks(ticks.filter(CAN_ALERT), rule.window)
        .filter(f"{current.total} IS NOT NULL AND {previous.total} != 0")
        .selectExpr(
            "*",
            f"if({is_alert}, sign({current.value} - {previous.value}), 0) AS direction",
        )
        .groupBy("base", "as_of")
        .agg(
            *named_columns(
                n_series="count(*)",
                n_up="count_if(direction > 0)",
                n_down="count_if(direction < 0)",
            )
        )
        .filter("n_up + n_down > 0")
        .selectExpr(
            "*",
            f"n_series >= {min_series} AND 2 * greatest(n_up, n_down) > n_series AS market_wide",
        )
    )
