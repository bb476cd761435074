"""Sort keys for selecting the first, last or top-ranked row in an aggregation."""

from tickloom.functions.exact import to_unscaled

_NULL_TIME_SENTINEL = -4 * 10**18


def time_id_sort_key(timestamp: str = "timestamp") -> str:
    """Build a numeric sort key that orders ticks by ``timestamp`` (nulls first), then by id.

    ``struct(timestamp, id)`` gives the same order, but a hash aggregation buffer cannot hold a
    struct, so ``max_by`` on it sorts the whole input. A 38-digit decimal fits both components.
    """
    return (
        f"(CAST(coalesce(unix_micros({timestamp}), {_NULL_TIME_SENTINEL}) AS DECIMAL(19,0))"
        f" * {2**64} + id)"
    )


TICK_ORDER = time_id_sort_key()


def latest(value: str, where: str | None = None) -> str:
    """Build an aggregate for the latest tick's ``value``, breaking ties by highest id."""
    return f"max_by({value}, {TICK_ORDER})" + (
        f" FILTER (WHERE {where})" if where else ""
    )


def earliest(value: str, where: str | None = None) -> str:
    """Build an aggregate for the earliest tick's ``value``, breaking ties by lowest id."""
    return f"min_by({value}, {TICK_ORDER})" + (
        f" FILTER (WHERE {where})" if where else ""
    )


def ratio_sort_key(price: str, higher_price: str) -> str:
    """Build a sort key that orders ratios of two positive prices exactly.

    Distinct ratios of 20-digit numbers differ within 40 decimal places; the key stores 51.
    """
    remainder = to_unscaled(price)
    divisor = to_unscaled(higher_price)
    digit_groups = []
    for _ in range(3):
        digit_groups.append(f"({remainder} * {10**17}) div {divisor}")
        remainder = f"(({remainder} * {10**17}) % {divisor})"
    return f"array({', '.join(digit_groups)})"
