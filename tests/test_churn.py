"""Churn propensity: the scored rows and the training labels are checked against
plain SQL, the scores repeat exactly, and they rank held-out months well."""

from __future__ import annotations

import math
import os

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from meterwise.operators import churn
from meterwise.plans import usage
from tests.compare import duck, rows_of_spark, same_rows

# Active entity-months with their label: does the next calendar month fall below 100?
LABELS_SQL = """
WITH em AS (
  SELECT CASE WHEN account_id IS NULL OR account_id = '' THEN organization_id ELSE account_id END AS entity_id,
         CAST(date_trunc('month', timestamp_hour) AS DATE) AS month, sum(usage_total) AS u
  FROM usage_hours GROUP BY ALL),
last AS (SELECT max(month) AS m FROM em)
SELECT a.entity_id, a.month,
       CASE WHEN a.month = (SELECT m FROM last) THEN NULL
            WHEN coalesce(n.u, 0) >= 100 THEN 0.0 ELSE 1.0 END AS label
FROM em a LEFT JOIN em n ON n.entity_id = a.entity_id AND n.month = a.month + INTERVAL 1 MONTH
WHERE a.u >= 100
"""


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_labels_match_sql(spark, request, which):
    data_dir = request.getfixturevalue(which)
    feats = churn.churn_features(usage._entity_months(spark, data_dir)).select("entity_id", "month", "label")
    expected = duck(data_dir).sql(LABELS_SQL).fetchall()
    ok, why = same_rows(rows_of_spark(feats), expected)
    assert ok, why


def test_scores_cover_active_months_and_repeat(spark, odd_dir):
    first = usage.churn_propensity(spark, odd_dir)
    assert first.columns == ["entity_id", "month", "churn_probability"]
    expected = duck(odd_dir).sql(
        f"SELECT entity_id, month FROM ({LABELS_SQL}) WHERE month >= DATE '2024-07-01'"
    ).fetchall()
    ok, why = same_rows([r[:2] for r in rows_of_spark(first)], expected)
    assert ok, why
    assert first.filter(~F.col("churn_probability").between(0.0, 1.0)).count() == 0
    again = {(r[0], r[1]): r[2] for r in usage.churn_propensity(spark, odd_dir).collect()}
    assert {(r[0], r[1]): r[2] for r in first.collect()} == again


def test_ranks_held_out_months(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.1")
    scores = usage.churn_propensity(spark, data_dir)
    labels = churn.churn_features(usage._entity_months(spark, data_dir)).select("entity_id", "month", "label")
    judged = scores.join(labels, ["entity_id", "month"]).filter(F.col("label").isNotNull())
    auc = BinaryClassificationEvaluator(rawPredictionCol="churn_probability", labelCol="label").evaluate(judged)
    assert auc >= 0.65


def _calibration_by_hand(rows, bins=10):
    groups = {}
    for p, label in rows:
        if p is None or label is None:
            continue
        groups.setdefault(min(math.floor(p * bins), bins - 1), []).append((p, label))
    out = {}
    for b, items in groups.items():
        mean_p = sum(p for p, _ in items) / len(items)
        rate = sum(lab for _, lab in items) / len(items)
        out[b] = (b / bins, (b + 1) / bins, len(items), mean_p, rate, rate - mean_p)
    return out


def test_calibration_matches_brute_force(spark):
    # Made-up scores with edge probabilities, unknown outcomes and a missing score.
    rows = [
        (0.0, 0.0), (0.05, 1.0), (0.1, 0.0), (0.1, 1.0), (0.3, 1.0), (0.7, 0.0),
        (0.7, 1.0), (0.7, 1.0), (0.999, 1.0), (1.0, 1.0), (0.42, None), (None, 1.0),
    ]
    scored = spark.createDataFrame(rows, "churn_probability double, label double")
    got = {r[0]: tuple(r[1:]) for r in churn.calibration(scored).collect()}
    expected = _calibration_by_hand(rows)
    assert set(got) == set(expected)
    for b, want in expected.items():
        assert got[b][2] == want[2]
        assert all(math.isclose(g, w, abs_tol=1e-12) for g, w in zip(got[b][:2] + got[b][3:], want[:2] + want[3:]))


def test_calibration_covers_every_known_outcome(spark, odd_dir):
    report = usage.churn_propensity_calibration(spark, odd_dir)
    assert report.columns == [
        "probability_bin", "bin_low", "bin_high", "scored_months",
        "mean_churn_probability", "observed_churn_rate", "calibration_gap",
    ]
    expected = duck(odd_dir).sql(
        f"SELECT count(*), sum(label) FROM ({LABELS_SQL}) WHERE month >= DATE '2024-07-01' AND label IS NOT NULL"
    ).fetchall()[0]
    rows = report.collect()
    assert sum(r["scored_months"] for r in rows) == expected[0]
    churned = sum(r["scored_months"] * r["observed_churn_rate"] for r in rows)
    assert math.isclose(churned, float(expected[1] or 0), abs_tol=1e-6)
    assert all(0 <= r["probability_bin"] < 10 for r in rows)
