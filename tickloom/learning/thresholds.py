"""Learn a per-series alert threshold from historical price changes."""

from datetime import datetime

from pyspark.sql import DataFrame

from tickloom.functions.clock import timestamp_literal
from tickloom.functions.exact import percent_literal, percent_change
from tickloom.functions.expressions import named_columns, over
from tickloom.operators.alerts import CAN_ALERT
from tickloom.operators.changes import (
    DEFAULT_RULE,
    Rule,
    compare_at_marks,
    metric_means,
)
from tickloom.schema import SERIES_KEY

# Rounding tolerance: a change must exceed a learned threshold by more than this to alert.
_MARGIN = 1e-6


def learn_thresholds(
    ticks: DataFrame,
    train_until: datetime,
    rule: Rule = DEFAULT_RULE,
    percentile: int = 95,
    min_changes: int = 30,
) -> DataFrame:
    """Learn a threshold per series and compare its alert count with that of ``rule``.

    The threshold is the exact ``percentile`` of the absolute price changes up to ``train_until``,
    falling back to the rule's threshold if there are fewer than ``min_changes``. Alerts are counted
    after ``train_until``. A series has at most one change per mark.
    """
    current, previous = metric_means("price")
    series_window = over(SERIES_KEY)
    quantile = (
        f"max(CASE WHEN place = (n_train * {percentile} + 99) div 100 THEN change END)"
    )
    threshold = f"if(n_train < {min_changes}, {percent_literal(rule.threshold)}, {quantile} {series_window})"
    return (
        compare_at_marks(ticks.filter(CAN_ALERT), rule.window)
        .filter(f"{current.total} IS NOT NULL AND {previous.total} != 0")
        .selectExpr(
            *SERIES_KEY,
            f"as_of > {timestamp_literal(train_until)} AS is_test",
            f"abs({percent_change(current, previous)}) AS change",
            f"{rule.is_met(current, previous)} AS meets_rule",
        )
        .selectExpr(
            "*",
            f"row_number() {over(SERIES_KEY, 'is_test, change')} AS place",
            f"count_if(NOT is_test) {series_window} AS n_train",
        )
        .selectExpr("*", f"{threshold} AS threshold")
        .groupBy(*SERIES_KEY)
        .agg(
            *named_columns(
                n_train="max(n_train)",
                threshold="max(threshold)",
                n_test="count_if(is_test)",
                learned_alerts=f"count_if(is_test AND change - threshold > {_MARGIN})",
                fixed_alerts="count_if(is_test AND meets_rule)",
            )
        )
    )
