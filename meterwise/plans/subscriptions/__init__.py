"""Subscription ARR accounting jobs over ``subscription_snapshots``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meterwise.operators import subscriptions as ops
from meterwise.session import use_utc
from meterwise.sources.tables import read_table

PAIR_INPUT = [
    "dt", "account_id", "subscription_id", "arr", "is_internal", "trial_status", "upgrade_status",
    "subscription_state", "trial_ends_at", "expires_at",
]


def _snapshots(spark: SparkSession, data_dir: str, columns: list[str]) -> DataFrame:
    use_utc(spark)
    return read_table(spark, data_dir, "subscription_snapshots", columns)


def month_boundaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last days of each snapshot-calendar month and of the month before."""
    return ops.month_boundaries(_snapshots(spark, data_dir, ["dt"]))


def normalize_subscription_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned snapshots: zero-filled raw MRR/ARR, trial and upgrade zeroing, billing-cycle label."""
    cols = ["dt", "account_id", "subscription_id", "mrr", "arr", "trial_ends_at", "upgrade_status",
            "interval_unit", "interval_length"]
    return ops.normalize_subscription_history(_snapshots(spark, data_dir, cols))


def month_end_subscription_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each month-end snapshot paired with the previous month end, for month-over-month ARR."""
    return ops.month_end_subscription_pairs(_snapshots(spark, data_dir, PAIR_INPUT))


def arr_accounting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Month-end ARR movement per subscription: new, expansion, contraction, churn, retained, upgraded."""
    return ops.arr_accounting(_snapshots(spark, data_dir, PAIR_INPUT))


def monthly_arr_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    """ARR waterfall per month end and movement bucket."""
    return ops.monthly_arr_movements(ops.arr_accounting(_snapshots(spark, data_dir, PAIR_INPUT)))


def subscription_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per period in which a subscription's state and recurring revenue stayed the same."""
    cols = ["dt", "account_id", "subscription_id", *ops.STATE_COLUMNS]
    return ops.subscription_history(_snapshots(spark, data_dir, cols))


def revenue_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Twelve-month net and gross revenue retention per month."""
    cols = ["dt", "account_id", "subscription_id", "arr", "is_internal", "trial_ends_at", "upgrade_status"]
    return ops.revenue_retention(_snapshots(spark, data_dir, cols))


def trial_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month of trial start, how many trials became paying subscriptions, how fast, and their MRR."""
    cols = ["dt", "account_id", "subscription_id", "mrr", "is_internal", "trial_status", "trial_started_at"]
    return ops.trial_conversion(_snapshots(spark, data_dir, cols))
