"""Test sketch-based estimates against exact counts and ranks."""

from bisect import bisect_left, bisect_right

import pytest

from tests.comparing import collect_rows, run_sql
from tickloom.plans import feeds


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_spread_quantiles_are_observed_values_within_rank_tolerance(spark, data_dir):
    spreads = dict(row.values() for row in run_sql(feeds.SORTED_SPREADS_SQL, data_dir))
    estimates = collect_rows(feeds.approx_spread_quantiles(spark, data_dir))
    assert len(estimates) == len(spreads)
    for row in estimates:
        values = spreads[row["market_identifier"]]
        tolerance = 0.005 * len(values) + 1
        assert row["n_ticks"] == len(values)
        for name, quantile in {"p50": 0.5, "p95": 0.95, "p99": 0.99}.items():
            min_rank = bisect_left(values, row[name]) + 1
            max_rank = bisect_right(values, row[name])
            assert min_rank <= max_rank
            assert (
                min_rank - tolerance <= quantile * len(values) <= max_rank + tolerance
            )


def test_distinct_estimates_are_within_five_percent(spark, data_dir):
    exact_counts = {
        row["day"]: row for row in run_sql(feeds.DISTINCT_COUNTS_SQL, data_dir)
    }
    estimates = collect_rows(feeds.approx_distinct_snapshots(spark, data_dir))
    assert len(estimates) == len(exact_counts)
    for row in estimates:
        expected = exact_counts[row["day"]]
        assert row["n_ticks"] == expected["n_ticks"]
        assert row["est_snapshots"] == pytest.approx(
            expected["n_snapshots"], rel=0.05, abs=2
        )
        assert row["est_series_7d"] == pytest.approx(
            expected["n_series_7d"], rel=0.05, abs=2
        )
