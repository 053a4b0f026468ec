"""Meter-row validation: the clean table holds every usable row once, the
quarantine holds every other input row, and together they add up to the input."""

from __future__ import annotations

import datetime as dt
import os
import uuid
from collections import Counter

import pytest
from pyspark.sql import functions as F

from meterwise.operators import quality
from meterwise.plans.usage import usage_quarantine
from meterwise.sources.tables import read_table

UTC = dt.timezone.utc
SCHEMA = (
    "timestamp_hour timestamp, organization_id string, account_id string, billing_status string, "
    "usage_total double, usage_compute double, usage_storage double, usage_backup double, "
    "usage_transfer double, recorded_at timestamp"
)


def _row(hour: int, total, parts=(1.0, 1.0, 1.0, 1.0), org="o1", account="a1"):
    at = dt.datetime(2024, 1 + hour % 2, 1, hour, tzinfo=UTC)
    return (at, org, account, "PAID", total, *parts, at + dt.timedelta(minutes=5))


def test_small_rows_by_reason(spark):
    rows = [
        _row(1, 4.0),
        _row(1, 4.0),  # a repeat
        _row(1, 4.0),  # and another
        _row(2, None),  # no total: both copies rejected as null_total
        _row(2, None),
        _row(3, 3.0, (1.0, None, 1.0, 1.0)),  # missing SKU part
        _row(4, -2.0, (-2.0, 0.0, 0.0, 0.0)),  # a correction stays clean
        _row(5, 4.0, account=None),
        _row(5, 4.0, account=""),  # differs from the row above only in account
    ]
    classified = quality.classify_meter_rows(spark.createDataFrame(rows, SCHEMA))
    found = quality.sorted_meter_rows(classified).collect()
    rejected = Counter((r["timestamp_hour"].hour, r["reason"]) for r in found if r["outcome"] == "quarantine")
    assert rejected == Counter({(1, "repeated"): 2, (2, "null_total"): 2, (3, "missing_sku"): 1})
    clean = [r for r in found if r["outcome"] == "clean"]
    kept = sorted(((r["timestamp_hour"].hour, r["account_id"]) for r in clean), key=lambda t: (t[0], t[1] is None, t[1]))
    assert kept == [(1, "a1"), (4, "a1"), (5, ""), (5, None)]
    assert {r["usage_month"] for r in clean} == {dt.date(2024, 1, 1), dt.date(2024, 2, 1)}


def test_tables_add_up_to_input(spark, scratch, odd_dir):
    out = os.path.join(scratch, f"quarantine-{uuid.uuid4().hex}")
    quarantine = usage_quarantine(spark, odd_dir, out)
    raw = read_table(spark, odd_dir, "usage_hours")
    clean = spark.read.parquet(f"{out}/outcome=clean")
    assert clean.count() + quarantine.count() == raw.count()
    assert any(name.startswith("usage_month=") for name in os.listdir(f"{out}/outcome=clean"))
    # The clean rows are exactly the input minus one row per rejected copy.
    key = quality.QUARANTINE_COLUMNS
    input_keys = Counter(tuple(r) for r in raw.select(*key).collect())
    left = input_keys - Counter(tuple(r) for r in quarantine.select(*key).collect())
    assert left == Counter(tuple(r) for r in clean.select(*key).collect())
    assert clean.filter(F.col("usage_total").isNull()).count() == 0


@pytest.mark.parametrize("total,clean", [(4.0, 2), (None, 0)])
def test_all_rows_clean_or_all_rejected(spark, scratch, total, clean):
    folder = os.path.join(scratch, f"meter-{uuid.uuid4().hex}")
    spark.createDataFrame([_row(1, total), _row(2, total)], SCHEMA).write.parquet(f"{folder}/usage_hours.parquet")
    quarantine = usage_quarantine(spark, folder, f"{folder}/out")
    assert quarantine.count() == 2 - clean
    assert spark.read.parquet(f"{folder}/out").filter("outcome = 'clean'").count() == clean
