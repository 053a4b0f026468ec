"""MRR forecast: the trend and interval equal a direct least-squares fit of the
trailing months, and a backtest forecasts the months after its cut-off."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pytest

from meterwise.operators import forecast, usage as usage_ops
from meterwise.plans import usage


def _series(spark, data_dir):
    return usage_ops.priced_monthly_usage(usage._billing(spark, data_dir))


def _num(m: dt.date) -> int:
    return m.year * 12 + m.month


def _direct_fit(points: list[tuple[dt.date, float]], months: int, horizon: int):
    last = max(m for m, _ in points)
    num = _num
    kept = [(num(m), v) for m, v in points if num(m) > num(last) - months and v is not None]
    x = np.array([p[0] for p in kept], dtype=float)
    y = np.array([p[1] for p in kept], dtype=float)
    slope, intercept = np.polyfit(x, y, 1)
    resid = y - (intercept + slope * x)
    sigma = math.sqrt(float(resid @ resid) / (len(x) - 2))
    sxx = float(((x - x.mean()) ** 2).sum())
    out = []
    for h in range(1, horizon + 1):
        x0 = num(last) + h
        point = intercept + slope * x0
        spread = forecast.Z_95 * sigma * math.sqrt(1 + 1 / len(x) + (x0 - x.mean()) ** 2 / sxx)
        out.append((h, max(point, 0.0), max(point - spread, 0.0), max(point + spread, 0.0)))
    return out


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_matches_direct_least_squares(spark, request, which):
    data_dir = request.getfixturevalue(which)
    points = [(r["month"], r["mrr"]) for r in _series(spark, data_dir).collect()]
    got = usage.mrr_forecast(spark, data_dir).orderBy("months_ahead").collect()
    want = _direct_fit(points, forecast.HISTORY_MONTHS, forecast.HORIZON_MONTHS)
    assert [r["months_ahead"] for r in got] == [w[0] for w in want]
    for row, (_, point, low, high) in zip(got, want):
        assert row["mrr_forecast"] == pytest.approx(point, rel=1e-6, abs=1e-6)
        assert row["mrr_low"] == pytest.approx(low, rel=1e-6, abs=1e-6)
        assert row["mrr_high"] == pytest.approx(high, rel=1e-6, abs=1e-6)
        assert row["mrr_low"] <= row["mrr_forecast"] <= row["mrr_high"]


def test_backtest_forecasts_months_after_cutoff(spark, small_dir):
    cut = dt.date(2024, 6, 1)
    rows = forecast.mrr_forecast(_series(spark, small_dir), as_of=cut).orderBy("months_ahead").collect()
    assert [r["forecast_month"] for r in rows] == [dt.date(2024, 7, 1), dt.date(2024, 8, 1), dt.date(2024, 9, 1)]
    assert all(r["fitted_months"] <= forecast.HISTORY_MONTHS for r in rows)
