"""Recurring-revenue forecast from the monthly usage-priced revenue history.

The history is the priced monthly series (one row per month: the raw usage
is reduced by partial aggregation long before it gets here). A straight-line
trend is fitted by least squares to the trailing months with Spark's
regression aggregates, and projected forward with a 95% prediction interval
from the residual spread. The trend is the growth the run rate ignores; the
interval says how far the months have strayed from a line.
"""

from __future__ import annotations

import datetime as dt

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Months of history the trend is fitted to, and months forecast past the last one.
HISTORY_MONTHS = 12
HORIZON_MONTHS = 3
# Two-sided 95% normal quantile for the prediction interval.
Z_95 = 1.959963984540054


def _month_number(month: Column) -> Column:
    return F.year(month) * 12 + F.month(month)


def mrr_forecast(priced: DataFrame, history_months: int = HISTORY_MONTHS, horizon: int = HORIZON_MONTHS,
                 as_of: dt.date | None = None) -> DataFrame:
    """Forecast MRR for the ``horizon`` months after the last month of ``priced``
    (or after ``as_of``, to backtest against months already seen).

    ``priced`` has (month, mrr); months with NULL MRR are left out of the fit.
    Returns (forecast_month, months_ahead, mrr_forecast, mrr_low, mrr_high,
    last_mrr, fitted_months). The forecast and bounds are floored at 0; the
    bounds are NULL with fewer than three fitted months.
    """
    series = priced.select("month", F.col("mrr").cast("double").alias("mrr"))
    if as_of is not None:
        series = series.filter(F.col("month") <= F.lit(as_of))
    x = _month_number(F.col("month")).cast("double")
    last = series.agg(F.max("month").alias("last_month"))
    window = series.join(last, F.col("month") > F.add_months(F.col("last_month"), -history_months))
    fit = window.agg(
        F.max("last_month").alias("last_month"),
        F.max(F.when(F.col("month") == F.col("last_month"), F.col("mrr"))).alias("last_mrr"),
        F.regr_count("mrr", x).alias("n"),
        F.regr_slope("mrr", x).alias("slope"),
        F.regr_intercept("mrr", x).alias("intercept"),
        F.regr_avgx("mrr", x).alias("mean_x"),
        F.regr_sxx("mrr", x).alias("sxx"),
        F.regr_syy("mrr", x).alias("syy"),
        F.regr_sxy("mrr", x).alias("sxy"),
    )
    ahead = fit.select("*", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("months_ahead"))
    month = F.add_months(F.col("last_month"), F.col("months_ahead"))
    x0 = _month_number(month).cast("double")
    # A single fitted month gives a flat line at its value.
    point = F.coalesce(F.col("intercept") + F.col("slope") * x0, F.when(F.col("n") == 1, F.col("last_mrr")))
    sigma = F.sqrt(F.greatest(F.col("syy") - F.col("sxy") * F.col("sxy") / F.col("sxx"), F.lit(0.0)) / (F.col("n") - 2))
    spread = F.when(
        F.col("n") >= 3,
        F.lit(Z_95) * sigma * F.sqrt(1 + 1 / F.col("n") + (x0 - F.col("mean_x")) ** 2 / F.col("sxx")),
    )
    floor = F.lit(0.0)
    return ahead.select(
        month.alias("forecast_month"),
        F.col("months_ahead"),
        F.greatest(point, floor).alias("mrr_forecast"),
        F.greatest(point - spread, floor).alias("mrr_low"),
        F.greatest(point + spread, floor).alias("mrr_high"),
        F.col("last_mrr"),
        F.col("n").cast("int").alias("fitted_months"),
    )


def mrr_forecast_backtest(priced: DataFrame, history_months: Sequence[int] = (3, 6, 12, 24)) -> DataFrame:
    """Error of the trailing trend's forecast for each month that has a full history before it.

    ``priced`` has (month, mrr), one row per month, so the windows are small whatever the
    data size. Returns one row per history length and held-out month.
    """
    series = priced.filter(F.col("mrr").isNotNull()).select("month", "mrr", _month_number(F.col("month")).alias("_x"))
    forecasts = []
    for n in history_months:
        before = Window.orderBy("_x").rangeBetween(-n, -1)
        x = F.col("_x").cast("double")
        line = F.regr_intercept("mrr", x).over(before) + F.regr_slope("mrr", x).over(before) * x
        forecasts.append(F.struct(F.lit(n).cast("int").alias("history_months"), line.alias("forecast_mrr"), F.count("mrr").over(before).alias("_months")))
    error = F.col("forecast_mrr") - F.col("mrr")
    return (
        series.select("month", "mrr", F.array(*forecasts).alias("_forecasts"))
        .select("month", "mrr", F.inline("_forecasts"))
        .filter(F.col("_months") == F.col("history_months"))
        .select(
            "history_months", "month", "forecast_mrr", F.col("mrr").alias("actual_mrr"), F.round(error, 2).alias("forecast_error"),
            F.round(F.abs(error) / F.nullif(F.abs("mrr"), F.lit(0.0)), 6).alias("relative_error"),
        )
    )
