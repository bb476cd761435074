"""Helpers for null-safe joins and size-based broadcasting."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from tickloom.workspace import checkpoint_dataframe

BROADCAST_BYTES = 64 * 2**20


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Iterable[str], how: str = "inner"
) -> DataFrame:
    """Equi-join on ``keys``, treating nulls (such as missing market names) as equal."""
    right_aliases = {key: f"_their_{key}" for key in keys}
    join_condition = " AND ".join(
        f"{key} <=> {alias}" for key, alias in right_aliases.items()
    )
    return left.join(
        right.withColumnsRenamed(right_aliases), expr(join_condition), how
    ).drop(*right_aliases.values())


def broadcast_if_small(df: DataFrame, limit: int = BROADCAST_BYTES) -> DataFrame:
    """Checkpoint an aggregate to be joined to ticks, adding a broadcast hint if it is small enough.

    Spark cannot estimate an aggregate's size up front and would shuffle the ticks before measuring
    it. An aggregate larger than ``limit`` bytes as JSON falls back to that shuffle.
    """
    checkpointed = checkpoint_dataframe(df)
    size_bytes = (
        checkpointed.selectExpr("sum(octet_length(to_json(struct(*))))").first()[0] or 0
    )
    return broadcast(checkpointed) if size_bytes <= limit else checkpointed
