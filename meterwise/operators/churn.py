"""Churn propensity: the chance that an active customer entity is not active next month.

Features and labels come from entity-months (one row per entity and month, a
partial aggregate of the raw usage), so every window below is partitioned by
entity and holds at most one row per calendar month of that entity: a hot
organization with a large share of raw rows is still a few dozen rows here.
Windows use month-number ranges, so a silent month counts as a gap, not as the
previous row. Each feature of month m reads only usage of months up to m; only
the label looks one month ahead.

The model is a Spark ML logistic regression: training is a distributed
gradient aggregation over the labelled rows, and the fitted model (a handful
of coefficients) scores the rows in place.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterwise.operators.usage import ACTIVE_THRESHOLD

# Entity-months scored from this month on; the model learns from the months before it.
SCORE_FROM = dt.date(2024, 7, 1)

FEATURES = (
    "log_usage",
    "log_margin",
    "log_prev_1",
    "log_prev_2",
    "log_change",
    "active_last_3",
    "active_last_6",
    "log_tenure",
    "was_active_last_month",
    "log_peak_6",
)


def _month_number(month: Column) -> Column:
    return F.year(month) * 12 + F.month(month)


def _log(c: Column) -> Column:
    return F.log1p(F.greatest(F.coalesce(c, F.lit(0.0)), F.lit(0.0)))


def churn_features(entity_months: DataFrame, threshold: float = ACTIVE_THRESHOLD) -> DataFrame:
    """Per active entity-month: the features, and ``label`` (1.0 when next month
    is not active, 0.0 when it is, NULL when next month lies after the latest
    usage month).

    ``entity_months`` has (entity_id, month, usage_total); a NULL total is no usage.
    """
    last_month = entity_months.agg(F.max(_month_number(F.col("month")))).scalar()
    u = F.coalesce(F.col("usage_total"), F.lit(0.0))
    base = entity_months.select(
        "entity_id",
        "month",
        "usage_total",
        _month_number(F.col("month")).alias("mn"),
        (u >= F.lit(threshold)).cast("double").alias("active"),
    )
    by_entity = Window.partitionBy("entity_id").orderBy("mn")

    def back(lo: int, hi: int):
        return by_entity.rangeBetween(lo, hi)

    feats = base.select(
        "entity_id",
        "month",
        "mn",
        "usage_total",
        "active",
        F.sum("usage_total").over(back(-1, -1)).alias("prev_1"),
        F.sum("usage_total").over(back(-2, -2)).alias("prev_2"),
        F.sum("usage_total").over(back(1, 1)).alias("next_1"),
        F.sum("active").over(back(-1, -1)).alias("active_prev"),
        F.sum("active").over(back(-2, 0)).alias("active_last_3"),
        F.sum("active").over(back(-5, 0)).alias("active_last_6"),
        F.max("usage_total").over(back(-5, 0)).alias("peak_6"),
        F.min("mn").over(by_entity.rowsBetween(Window.unboundedPreceding, 0)).alias("first_mn"),
    )
    label = (
        F.when(F.col("mn") >= F.lit(last_month), F.lit(None).cast("double"))
        .when(F.coalesce(F.col("next_1"), F.lit(0.0)) >= F.lit(threshold), F.lit(0.0))
        .otherwise(F.lit(1.0))
    )
    return feats.filter(F.col("active") == 1.0).select(
        "entity_id",
        "month",
        _log(F.col("usage_total")).alias("log_usage"),
        F.log(F.col("usage_total") / F.lit(threshold)).alias("log_margin"),
        _log(F.col("prev_1")).alias("log_prev_1"),
        _log(F.col("prev_2")).alias("log_prev_2"),
        (_log(F.col("usage_total")) - _log(F.col("prev_1"))).alias("log_change"),
        F.col("active_last_3"),
        F.col("active_last_6"),
        F.log1p((F.col("mn") - F.col("first_mn")).cast("double")).alias("log_tenure"),
        F.coalesce(F.col("active_prev"), F.lit(0.0)).alias("was_active_last_month"),
        _log(F.col("peak_6")).alias("log_peak_6"),
        label.alias("label"),
    )


def scored_months(entity_months: DataFrame, score_from: dt.date = SCORE_FROM,
                  threshold: float = ACTIVE_THRESHOLD, reg_param: float = 0.01) -> DataFrame:
    """(entity_id, month, churn_probability, label) for every active entity-month from ``score_from`` on.

    Trained on the labelled active entity-months before ``score_from``. The fit
    is deterministic (L-BFGS from a zero start), so the same input gives the same scores.
    ``label`` is null for the last observed month, whose outcome is not known yet.
    """
    feats = churn_features(entity_months, threshold)
    since = F.lit(score_from)
    train = feats.filter((F.col("month") < since) & F.col("label").isNotNull())
    model = Pipeline(stages=[
        VectorAssembler(inputCols=list(FEATURES), outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", regParam=reg_param, maxIter=100),
    ]).fit(train)
    scored = model.transform(feats.filter(F.col("month") >= since))
    return scored.select(
        "entity_id",
        "month",
        vector_to_array(F.col("probability"))[1].alias("churn_probability"),
        "label",
    )


def churn_propensity(entity_months: DataFrame, score_from: dt.date = SCORE_FROM,
                     threshold: float = ACTIVE_THRESHOLD, reg_param: float = 0.01) -> DataFrame:
    """(entity_id, month, churn_probability) for every active entity-month from ``score_from`` on."""
    return scored_months(entity_months, score_from, threshold, reg_param).select(
        "entity_id", "month", "churn_probability"
    )


# Calibration bins: [0, 0.1), [0.1, 0.2), ..., [0.9, 1.0]; probability 1.0 falls in the last bin.
CALIBRATION_BINS = 10


def calibration(scored: DataFrame, bins: int = CALIBRATION_BINS) -> DataFrame:
    """Observed churn against predicted churn per fixed-width probability bin.

    Takes (churn_probability, label) rows and keeps those with a known outcome.
    One row per non-empty bin: bounds, scored entity-months, mean predicted
    probability, observed churn rate and their difference. A grouped aggregate
    over at most ``bins`` keys, so Spark combines partial sums map-side and the
    shuffle carries a few rows per task, however the scores are spread.
    """
    known = scored.filter(F.col("label").isNotNull() & F.col("churn_probability").isNotNull())
    b = F.least(F.floor(F.col("churn_probability") * F.lit(bins)), F.lit(bins - 1)).cast("int")
    per_bin = known.groupBy(b.alias("probability_bin")).agg(
        F.count(F.lit(1)).alias("scored_months"),
        F.avg("churn_probability").alias("mean_churn_probability"),
        F.avg("label").alias("observed_churn_rate"),
    )
    return per_bin.select(
        "probability_bin",
        (F.col("probability_bin") / F.lit(bins)).alias("bin_low"),
        ((F.col("probability_bin") + 1) / F.lit(bins)).alias("bin_high"),
        "scored_months",
        "mean_churn_probability",
        "observed_churn_rate",
        (F.col("observed_churn_rate") - F.col("mean_churn_probability")).alias("calibration_gap"),
    )
