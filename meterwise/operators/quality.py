"""Validation of raw meter rows before they feed billing and growth reports.

Each distinct raw row is classified once: rows with no total or a missing SKU
part are unusable, and exact copies of a row beyond its first are repeats.
Negative totals are corrections and stay usable.

Classification groups identical rows after one range shuffle on (month,
organization, hour). The grouping reuses that shuffle, and each task then holds
a contiguous slice of months, so the month-partitioned clean table gets about
one file per task plus one per month instead of one per task and month. A hot
month or organization is split over tasks by the range bounds (organization,
then hour); copies of a row share all three keys and so meet in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterwise.functions.calendar import month_start

# Reasons a meter row is quarantined, in the order they are checked.
NULL_TOTAL = "null_total"
MISSING_SKU = "missing_sku"
REPEATED = "repeated"

CLEAN, QUARANTINE = "clean", "quarantine"

SKU_PARTS = ("usage_compute", "usage_storage", "usage_backup", "usage_transfer")
QUARANTINE_COLUMNS = ("timestamp_hour", "organization_id", "account_id", "recorded_at")


def classify_meter_rows(usage: DataFrame) -> DataFrame:
    """One row per distinct input row, with ``copies`` (how many times it occurs)
    and ``reason`` (NULL when the row is usable).

    ``null_total`` and ``missing_sku`` apply to every copy of such a row;
    ``repeated`` only to the copies beyond the first of an otherwise usable row.
    """
    columns = usage.columns
    missing_sku = F.lit(False)
    for part in SKU_PARTS:
        missing_sku = missing_sku | F.col(part).isNull()
    # usage_month depends on timestamp_hour only, so grouping by it too leaves the groups as they are.
    by_month = usage.withColumn("usage_month", month_start(F.col("timestamp_hour"))).repartitionByRange(
        "usage_month", "organization_id", "timestamp_hour"
    )
    return by_month.groupBy("usage_month", *columns).agg(F.count(F.lit(1)).alias("copies")).withColumn(
        "reason",
        F.when(F.col("usage_total").isNull(), F.lit(NULL_TOTAL)).when(missing_sku, F.lit(MISSING_SKU)),
    )


def sorted_meter_rows(classified: DataFrame) -> DataFrame:
    """One row per input row, with its ``outcome`` ('clean' or 'quarantine') and ``reason``.

    A usable row is clean once and its further copies are quarantined; every copy of an
    unusable row is quarantined.
    """
    rejected = F.when(F.col("reason").isNotNull(), F.col("copies")).otherwise(F.col("copies") - 1)
    rejections = F.array_repeat(F.coalesce(F.col("reason"), F.lit(REPEATED)), rejected.cast("int"))
    usable = F.when(F.col("reason").isNull(), F.array(F.lit(None).cast("string"))).otherwise(F.array().cast("array<string>"))
    columns = [c for c in classified.columns if c not in ("copies", "reason")]
    rows = classified.select(*columns, F.explode(F.concat(usable, rejections)).alias("reason"))
    return rows.withColumn("outcome", F.when(F.col("reason").isNull(), CLEAN).otherwise(QUARANTINE))
