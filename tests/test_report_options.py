"""Options of the reports that change which rows count."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from meterwise.operators import credits, subscriptions, usage

MONTHS = "entity_id string, month date, usage_total double"


def month(n: int) -> dt.date:
    return dt.date(2024, n, 1)


def test_customers_that_fall_silent_churn(spark):
    rows = spark.createDataFrame([("a", month(1), 150.0), ("a", month(4), 120.0), ("b", month(2), 200.0), ("c", month(5), None)], MONTHS)
    filled = {(r["entity_id"], r["month"].month): r["usage_total"] for r in usage.with_silent_months(rows).collect()}
    assert filled == {("a", 1): 150.0, ("a", 2): 0.0, ("a", 3): 0.0, ("a", 4): 120.0, ("a", 5): 0.0,
                      ("b", 2): 200.0, ("b", 3): 0.0, ("b", 4): 0.0, ("b", 5): 0.0, ("c", 5): None}
    churned = lambda df: {r["month"].month: r["churning_customers"] for r in usage.customer_acquisition_history(df).collect() if r["churning_customers"]}
    assert churned(rows) == {}
    assert churned(usage.with_silent_months(rows)) == {3: 1, 5: 1}


def test_strict_movements_see_expired_subscriptions_churn(spark):
    columns = ("dt date, account_id string, subscription_id string, arr decimal(18,2), is_internal boolean, trial_status string, "
               "upgrade_status string, subscription_state string, trial_ends_at timestamp, expires_at timestamp")
    rows = spark.createDataFrame(
        [(dt.date(2024, 1, 31), "a", "s", 12, False, "paying", None, "active", None, None),
         (dt.date(2024, 2, 29), "a", "s", 0, False, "paying", None, "canceled", None, dt.datetime(2024, 2, 10))],
        columns.replace("decimal(18,2)", "int"),
    ).withColumn("arr", F.col("arr").cast("decimal(18,2)"))
    bucket = lambda strict: {r["dt"].month: r["curr_arr_bucket"] for r in subscriptions.arr_accounting(rows, strict).collect()}
    assert bucket(False) == {1: "new", 2: None}
    assert bucket(True) == {1: "new", 2: "churn"}


def test_payments_of_one_account(spark):
    payment = "struct<session_id: bigint, type: string, state: string, prepaid_credit_value_spent: decimal(18,2), live_minutes_value_spent: decimal(18,2)>"
    orders = spark.createDataFrame([([(1, "P", "done", None, None), (2, "P", "done", None, None), (3, "P", "done", None, None)],)], f"payments array<{payment}>")
    sessions = spark.createDataFrame([(1, 7), (2, 8)], "session_id bigint, account_id bigint")
    count = lambda account: credits.payment_totals_by_type(orders, sessions, account).collect()[0]["payments"]
    assert (count(None), count(7)) == (2, 1)
