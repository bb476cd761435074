"""Percent changes and threshold comparisons that are robust to rounding errors.

With doubles, a change of exactly 2 percent can fall on either side of the threshold, and Spark's
decimal division keeps as few as six decimal places, which turns 1.99996 percent into 2. Means are
therefore represented as an exact sum and a count, and compared as fractions.
"""

from decimal import Decimal
from typing import NamedTuple

Percent = Decimal | int | float | str

_DECIMAL_SCALE_FACTOR = 10**8
_RATIO_SCALE = 10**6


class Mean(NamedTuple):
    """A mean represented by SQL expressions for its sum (a decimal with scale 8) and count."""

    total: str
    count: str

    @classmethod
    def stored(cls, prefix: str) -> "Mean":
        """Build a mean from the columns ``<prefix>_sum`` and ``<prefix>_count``."""
        return cls(f"{prefix}_sum", f"{prefix}_count")

    @property
    def value(self) -> str:
        return f"try_divide(double({self.total}), {self.count})"

    @property
    def canonical_value(self) -> str:
        """Like ``value``, but equal means yield identical doubles regardless of their counts."""
        return f"(double({self.whole}) + double({self.rest}) / {self.count} / {_DECIMAL_SCALE_FACTOR})"

    @property
    def whole(self) -> str:
        """The integer part of the mean."""
        divisible_total = f"({self.total} - {self.total} % {self.count})"
        return f"CAST({divisible_total} / {self.count} AS DECIMAL(23,0))"

    @property
    def rest(self) -> str:
        """The remainder of the sum divided by the count, as an unscaled integer."""
        return to_unscaled(f"{self.total} % {self.count}")


def totals(prefix: str, value: str, where: str | None = None) -> dict[str, str]:
    """Return the sum and count aggregate expressions used by ``Mean.stored(prefix)``."""
    filter_sql = f" FILTER (WHERE {where})" if where else ""
    return {
        f"{prefix}_sum": f"sum({value}){filter_sql}",
        f"{prefix}_count": f"count({value}){filter_sql}",
    }


def to_unscaled(value: str) -> str:
    """Return SQL for the unscaled integer of a scale-8 decimal, so that products stay exact."""
    return f"CAST(({value}) * {_DECIMAL_SCALE_FACTOR} AS DECIMAL(28,0))"


def percent_literal(threshold: Percent) -> str:
    """Validate a percentage threshold and format it as an exact SQL decimal literal."""
    percent = Decimal(str(threshold))
    if not 0 < percent < 10**6 or percent != round(percent, 4):
        raise ValueError(
            f"a threshold is a positive percentage of up to 4 decimals: {threshold}"
        )
    return f"{percent:f}BD"


def percent_change(current: Mean, previous: Mean) -> str:
    """Return SQL for ``100 * (current - previous) / previous``.

    The result is null if either mean is null or ``previous`` is 0. Subtraction uses decimals, so
    equal means give exactly 0 and small changes keep their precision. Sums too large to
    cross-multiply are divided first, which loses no precision at that magnitude.
    """

    def cross_multiply(total: str, count: str) -> str:
        return (
            f"try_cast({total} AS DECIMAL(26,8)) * try_cast({count} AS DECIMAL(10,0))"
        )

    def to_decimal(mean: Mean) -> str:
        return f"CAST(try_divide({mean.total}, {mean.count}) AS DECIMAL(30,8))"

    scaled_diff = f"""coalesce(
        double({cross_multiply(current.total, previous.count)} - {cross_multiply(previous.total, current.count)}),
        double({to_decimal(current)} - {to_decimal(previous)}) * {current.count} * {previous.count})"""
    return f"(try_divide(100 * {scaled_diff}, double({previous.total}) * {current.count}) + 0D)"


def means_differ(current: Mean, previous: Mean, threshold: str) -> str:
    """Return SQL testing whether the mean changed by at least ``threshold`` percent.

    The result is false, never null, if either mean is null or ``previous`` is 0. Changes clearly
    above or below the threshold are decided with doubles; borderline cases must lie on or outside
    the exact upper or lower bound.
    """
    threshold_ppm = f"bigint({threshold} * {_RATIO_SCALE // 100})"
    excess = f"(abs(try_divide({current.value}, {previous.value}) - 1) * {_RATIO_SCALE} - {threshold_ppm})"
    # A SQL lambda keeps the long, rarely needed exact arithmetic out of Spark's generated code.
    comparison = _compare_scaled_means(
        current, previous, f"({_RATIO_SCALE} + way * {threshold_ppm})"
    )
    reaches_bound = (
        f"exists(array(1, -1), way -> way * sign({previous.total}) * {comparison} >= 0)"
    )
    return f"if({excess} > -0.001D, {excess} > 0.001D OR {reaches_bound}, false)"


def _compare_scaled_means(current: Mean, previous: Mean, ratio_ppm: str) -> str:
    """Return SQL for the sign of ``current - previous * ratio_ppm / _RATIO_SCALE``.

    Cross-multiplying the sums would overflow 38 digits on a series with many ticks. Instead, the
    integer parts of the means are compared separately, and their difference is clamped to a
    magnitude the fractional parts cannot offset. This preserves the sign and bounds the product.
    """
    limit = f"({_RATIO_SCALE} + abs({ratio_ppm}))"
    integer_diff = f"{current.whole} * {_RATIO_SCALE} - {previous.whole} * {ratio_ppm}"
    clamped = f"greatest(least({integer_diff}, {limit}), -{limit})"
    return f"""sign(
        {clamped} * {_DECIMAL_SCALE_FACTOR} * {current.count} * {previous.count}
        + {current.rest} * {_RATIO_SCALE} * {previous.count}
        - {previous.rest} * {ratio_ppm} * {current.count})"""


def values_differ(value: str, baseline: str, threshold: Percent) -> str:
    """Return SQL testing whether a decimal is at least ``threshold`` percent from ``baseline``."""
    threshold_ppm = (
        f"CAST({percent_literal(threshold)} * {_RATIO_SCALE // 100} AS DECIMAL(10,0))"
    )
    return f"abs({value} - {baseline}) * {_RATIO_SCALE} >= abs({baseline}) * {threshold_ppm}"
