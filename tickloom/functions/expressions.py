"""Helpers for building SQL expressions and using them with the DataFrame API."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import expr

CUMULATIVE_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"
PRECEDING_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"


def aliased_exprs(expressions: Mapping[str, str]) -> list[str]:
    """Format each entry as ``<sql> AS <name>`` for ``selectExpr``."""
    return [f"{sql} AS `{name}`" for name, sql in expressions.items()]


def named_columns(**expressions: str) -> list[Column]:
    """Build one aliased column per keyword argument, for ``select``, ``groupBy`` and ``agg``."""
    return [expr(sql) for sql in aliased_exprs(expressions)]


def over(partition_keys: Iterable[str], order_by: str = "", frame: str = "") -> str:
    """Build the ``OVER`` clause of a window function."""
    order_clause = f"ORDER BY {order_by}" if order_by else ""
    return f"OVER (PARTITION BY {', '.join(partition_keys)} {order_clause} {frame})"


def trailing_frame(n_rows: int) -> str:
    """Build a window frame of ``n_rows`` rows ending at the current row."""
    return f"ROWS BETWEEN {n_rows - 1} PRECEDING AND CURRENT ROW"


def text(value: str) -> str:
    """Build a SQL string literal, hex-encoded so that no character needs escaping."""
    return f"CAST(X'{value.encode().hex()}' AS STRING)"


def is_in(value: str, allowed_values: Iterable[str]) -> str:
    """Build a SQL ``IN`` predicate, or ``false`` if ``allowed_values`` is empty."""
    literals = ", ".join(map(text, allowed_values))
    return f"{value} IN ({literals})" if literals else "false"


def folder_name(value: str) -> str:
    """Return SQL for a short, portable directory name: a readable prefix and a hash of the value.

    Raw symbols are unsafe as paths: they can be empty, be very long, contain separators or differ
    only by case. Readers still filter on the original column, so a hash collision is harmless.
    """
    prefix = f"left(regexp_replace({value}, '[^A-Za-z0-9]', ''), 24)"
    return f"concat({prefix}, '-', hex(xxhash64({value})))"


def row_hash(columns: Iterable[str]) -> str:
    """Return SQL for a 64-bit hash of ``columns``, with null flags since Spark skips nulls."""
    return f"xxhash64({', '.join(f'{name}, {name} IS NULL' for name in columns)})"
