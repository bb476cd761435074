"""Throttle alerts by suppressing a series for a cooldown period after each sent alert.

The cooldown state has one row per series, holding the timestamp of its last sent alert and the
number of alerts suppressed since.
"""

from datetime import timedelta

from pyspark.sql import DataFrame

from tickloom.functions.clock import elapsed_micros, to_micros
from tickloom.functions.expressions import named_columns
from tickloom.functions.recurrence import recurrence
from tickloom.schema import SERIES_KEY

_SERIES_FIELDS = ", ".join(f"{name} string" for name in SERIES_KEY)

COOLDOWN_STATE_SCHEMA = f"{_SERIES_FIELDS}, last_sent timestamp, n_held bigint"
SENT_SCHEMA = (
    f"{_SERIES_FIELDS}, as_of timestamp, percent_change double, n_suppressed bigint"
)


def apply_cooldown(
    alerts: DataFrame, cooldown_state: DataFrame, cooldown: timedelta
) -> DataFrame:
    """Return each alert in a batch with its series' cooldown state after that alert.

    Whether an alert is sent depends on the previous sent alert, so each series is processed
    sequentially. A series has at most one alert per ``as_of``, regardless of its tick count.
    """
    in_cooldown = (
        f"{elapsed_micros('before.last_sent', 'item.as_of')} < {to_micros(cooldown)}"
    )
    state_fields = {
        "as_of": ("timestamp(NULL)", "item.as_of"),
        "percent_change": ("double(NULL)", "item.percent_change"),
        "n_suppressed": ("0L", "before.n_held"),
        "last_sent": ("last_sent", f"if({in_cooldown}, before.last_sent, item.as_of)"),
        "n_held": ("coalesce(n_held, 0)", f"if({in_cooldown}, before.n_held + 1, 0)"),
    }
    return (
        alerts.groupBy(*SERIES_KEY)
        .agg(
            *named_columns(
                alerts="sort_array(collect_list(struct(as_of, percent_change)))"
            )
        )
        .join(cooldown_state, list(SERIES_KEY), "left")
        .selectExpr(*SERIES_KEY, f"inline({recurrence('alerts', state_fields)})")
    )


def filter_sent_alerts(evaluated_alerts: DataFrame) -> DataFrame:
    """Return the alerts ``apply_cooldown`` allowed, each with the number suppressed before it."""
    return evaluated_alerts.filter("as_of = last_sent").drop("last_sent", "n_held")


def update_cooldown_state(
    evaluated_alerts: DataFrame, cooldown_state: DataFrame
) -> DataFrame:
    """Merge the output of ``apply_cooldown`` into the state, keeping the latest row per series."""
    return (
        evaluated_alerts.selectExpr(*cooldown_state.columns)
        .unionByName(cooldown_state)
        .groupBy(*SERIES_KEY)
        .agg(*named_columns(silence="max(struct(last_sent, n_held))"))
        .selectExpr(*SERIES_KEY, "silence.*")
    )
