"""Test alert arithmetic against exact results from Python's ``Fraction``."""

from decimal import Decimal
from fractions import Fraction
from random import Random

import pytest

from tests.building import make_df
from tests.comparing import collect_rows, collect_sorted_values
from tickloom.functions.exact import Mean, means_differ, percent_literal, percent_change
from tickloom.functions.ordering import ratio_sort_key

NOW = Mean.stored("now")
PAST = Mean.stored("past")
COMPARISON = (
    "now_sum decimal(38,8), now_count bigint, past_sum decimal(38,8), past_count bigint"
)


def decimal_from_units(units: int) -> Decimal:
    return Decimal(f"{units}E-8")


def threshold_boundary_cases(threshold: str) -> list[dict]:
    """Generate sums of varied magnitude at both threshold bounds and at zero change, +/- 1e-8."""
    rng, rows = Random(1), []
    for _ in range(300):
        counts = [rng.choice([1, 3, 7, 299, 10**7 + 19]) for _ in range(2)]
        past_sum = rng.choice([1, 1, -1]) * rng.randrange(1, 10 ** rng.randrange(1, 23))
        past_sum *= rng.choice([1, counts[1] * 10**6])
        for sign in (1, 0, -1):
            bound = Fraction(past_sum * counts[0], counts[1]) * (
                1 + sign * Fraction(threshold) / 100
            )
            for offset in (-1, 0, 1):
                values = (
                    decimal_from_units(int(bound) + offset),
                    counts[0],
                    decimal_from_units(past_sum),
                    counts[1],
                )
                rows.append(dict(zip((*NOW, *PAST), values, strict=True)))
    return rows


@pytest.mark.parametrize("threshold", ["2", "0.5", "0.0001", "150"])
def test_threshold_boundary_cases_match_exact_fractions(spark, threshold):
    result_df = make_df(threshold_boundary_cases(threshold), COMPARISON).selectExpr(
        "*",
        f"{means_differ(NOW, PAST, percent_literal(threshold))} AS alerts",
        f"{percent_change(NOW, PAST)} AS change",
    )
    for row in collect_rows(result_df):
        current_mean, past_mean = (
            Fraction(row[mean.total]) / row[mean.count] for mean in (NOW, PAST)
        )
        change = 100 * (current_mean - past_mean) / past_mean
        assert row["alerts"] == (abs(change) >= Fraction(threshold)), row
        assert row["change"] == pytest.approx(float(change), rel=1e-12, abs=1e-14), row
        assert change != 0 or row["change"] == 0, row


def test_equal_means_yield_same_double_regardless_of_count(spark):
    rows = [
        {"now_sum": Decimal("0.1") * count, "now_count": count}
        for count in range(1, 60)
    ]
    assert (
        len(set(collect_sorted_values(make_df(rows, COMPARISON), NOW.canonical_value)))
        == 1
    )


def test_sort_key_orders_ratios_beyond_double_precision(spark):
    max_units = 10**20 - 1
    rows = [
        {
            "step": n,
            "a": decimal_from_units(max_units - n - 1),
            "b": decimal_from_units(max_units - n),
        }
        for n in (0, 1)
    ]
    pairs_df = make_df(rows, "step int, a decimal(20,8), b decimal(20,8)")
    assert collect_sorted_values(
        pairs_df, f"min_by(step, {ratio_sort_key('a', 'b')})"
    ) == [1]
    assert collect_sorted_values(
        pairs_df, f"max_by(step, {ratio_sort_key('a', 'b')})"
    ) == [0]


@pytest.mark.parametrize("threshold", [0, -2, "0.00001", 10**6])
def test_rejects_invalid_thresholds(threshold):
    with pytest.raises(ValueError):
        percent_literal(threshold)
