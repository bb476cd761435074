"""Test recursive indicators against pandas over several years of closing prices."""

import numpy as np
import pandas as pd
import pytest

from tests.building import at_minute, tick, ticks
from tickloom.operators.bars import daily_closes
from tickloom.operators.indicators import macd, wilder_rsi

PRICES = pd.Series(
    100 * np.exp(np.random.default_rng(0).normal(0, 0.03, 3000).cumsum())
).round(8)


def compute_indicator(indicator, days: int) -> pd.DataFrame:
    closes_df = daily_closes(
        ticks(*(tick(at_minute(0, day), PRICES[day]) for day in range(days)))
    )
    return indicator(closes_df).orderBy("day").toPandas()


@pytest.mark.parametrize("days", [1, 32, 33, len(PRICES)])
def test_macd_uses_full_history(spark, days):
    fast, slow = (
        PRICES[:days].ewm(span=span, adjust=False).mean() for span in (12, 26)
    )
    signal = (fast - slow).ewm(span=9, adjust=False).mean()
    np.testing.assert_allclose(
        compute_indicator(macd, days).macd_signal, signal, atol=1e-10
    )


def test_wilder_gains_are_seeded_with_a_mean_and_then_smoothed(spark):
    gains = PRICES.diff().clip(lower=0)
    gains[14] = gains[1:15].mean()
    gains[:14] = np.nan
    smoothed = gains.ewm(alpha=1 / 14, adjust=False).mean()
    np.testing.assert_allclose(
        compute_indicator(wilder_rsi, len(PRICES)).avg_gain, smoothed
    )
