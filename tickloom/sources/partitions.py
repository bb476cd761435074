"""Table partitioning schemes.

A partition spec maps each partition column to a SQL expression that yields a date, a number or a
path-safe string. A partition is named by its relative path, such as ``utc_day=2025-01-15``.
"""

from datetime import date, datetime
from typing import Literal

from tickloom.functions.clock import (
    HOUR,
    epoch_micros,
    trunc_date,
    from_epoch_micros,
    period_number,
    utc_date,
)

PartitionSpec = dict[str, str]
Period = Literal["day", "week", "month"]

UNPARTITIONED: PartitionSpec = {"part": "'all'"}

# Spark's placeholder for a null partition value.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def partition_by_period(period: Period, timestamp_expr: str) -> PartitionSpec:
    """Return a spec that partitions by UTC period start date. Nulls get their own partition."""
    return {
        f"utc_{period}": (
            utc_date(timestamp_expr)
            if period == "day"
            else trunc_date(timestamp_expr, period)
        )
    }


def partition_by_hour(timestamp_expr: str) -> PartitionSpec:
    """Return a spec that partitions by epoch hour, for tables too large to rewrite by day."""
    return {"epoch_hour": period_number(timestamp_expr, HOUR)}


def build_partition_name_sql(spec: PartitionSpec) -> str:
    """Build a SQL expression for a row's partition name."""
    levels = (
        f"'{name}=' || coalesce(string({sql}), '{_NULL_PARTITION}')"
        for name, sql in spec.items()
    )
    return f"concat_ws('/', {', '.join(levels)})"


def parse_partition_date(partition: str) -> date | None:
    """Parse the date from a partition name's first level. Return None for the null partition."""
    value = partition.split("/")[0].partition("=")[2]
    if value == _NULL_PARTITION:
        return None
    # Spark supports dates outside Python's range of years 1 to 9999, so clamp them.
    if value.startswith(("-", "0000")):
        return date.min
    return date.max if value.startswith("+") else date.fromisoformat(value)


def get_date_bounds(start: datetime | None, end: datetime | None) -> tuple[date, date]:
    """Return the first and last UTC dates that overlap ``[start, end)``."""
    return (
        date.min if start is None else from_epoch_micros(epoch_micros(start)).date(),
        date.max if end is None else from_epoch_micros(epoch_micros(end) - 1).date(),
    )


def filter_partitions_by_date(
    partitions: list[str], first: date, last: date
) -> list[str]:
    """Return the partitions dated between ``first`` and ``last``, inclusive."""
    return [
        name
        for name in partitions
        if (day := parse_partition_date(name)) and first <= day <= last
    ]
