"""Prepaid-credit accounting over credit orders and their nested documents.

An order row carries its line items, invoices and payments as arrays. Figures
that belong to one order (its invoice totals, its number of study line items)
are computed inside the row with higher-order array functions, so they need no
shuffle; figures across orders (per payment type, per credit) explode the
payments and aggregate with partial aggregation before the shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterwise.operators.ordered import greatest_so_far

# Orders created before this instant are outside the accounting scope.
ACCOUNTING_SINCE = dt.datetime(2019, 1, 17, tzinfo=dt.timezone.utc)
COMPLETED = "completed"
STUDY_ITEM = "Study"
PREPAID_PAYMENT = "PrepaidCreditPayment"
REFUND_CREDIT = "refund"
PREPAID_ORDER = "PrepaidCreditOrder"
# Account-owner e-mails of the accounts the export covers contain this text, in any case.
OWNER_EMAIL_MARK = "accounts."

TOTAL = "decimal(28,2)"


def _sum_skipping_nulls(items: Column, field: str) -> Column:
    """Sum of one decimal field over an array of structs; NULLs skipped, NULL if all are."""
    start = F.lit(None).cast(TOTAL)
    return F.aggregate(
        items,
        start,
        lambda acc, x: F.when(x[field].isNull(), acc)
        .when(acc.isNull(), x[field].cast(TOTAL))
        .otherwise((acc + x[field]).cast(TOTAL)),
    )


def invoice_totals(orders: DataFrame) -> DataFrame:
    """(order_id, credit_total, dollar_total) per row of ``orders`` whose invoice list is non-empty."""
    return orders.filter(F.size("invoices") > 0).select(
        "order_id",
        _sum_skipping_nulls(F.col("invoices"), "credit_total").alias("credit_total"),
        _sum_skipping_nulls(F.col("invoices"), "dollar_total").alias("dollar_total"),
    )


def invoice_totals_by_order(orders: DataFrame) -> DataFrame:
    """Credit and dollar invoice totals per order (order ids are unique, so per row)."""
    return invoice_totals(orders)


def payment_totals_by_type(orders: DataFrame, study_sessions: DataFrame, account_id: int | None = None) -> DataFrame:
    """Prepaid and live-minute value spent on known sessions, per payment type and state;
    only on the sessions of one account when its id is given."""
    payments = orders.select(F.inline("payments")).filter(F.col("session_id").isNotNull())
    known = study_sessions if account_id is None else study_sessions.filter(F.col("account_id") == account_id)
    known = known.select("session_id")
    return (
        payments.join(known, "session_id", "left_semi")
        .groupBy("type", "state")
        .agg(
            F.count("*").alias("payments"),
            F.sum("prepaid_credit_value_spent").cast(TOTAL).alias("prepaid_credit_value_spent"),
            F.sum("live_minutes_value_spent").cast(TOTAL).alias("live_minutes_value_spent"),
        )
    )


def _qualifying(orders: DataFrame, since: dt.datetime) -> DataFrame:
    return orders.filter((F.col("state") == COMPLETED) & (F.col("created_at") >= F.lit(since)))


def study_item_count(line_items: Column) -> Column:
    """Number of line items whose product type is exactly 'Study' (0 for NULL lists)."""
    return F.coalesce(F.size(F.filter(line_items, lambda li: li["product_type"] == STUDY_ITEM)), F.lit(0))


def prepaid_spend_by_order(
    orders: DataFrame, since: dt.datetime = ACCOUNTING_SINCE, dedupe_orders: bool = False, account_id: int | None = None
) -> DataFrame:
    """Prepaid credit value spent per (order, credit) for completed orders with a Study item, of one account or all.

    Each prepaid payment counts once per Study line item of its order, as the
    order-to-line-item join it stands for repeats it; ``dedupe_orders`` counts it once.
    """
    studies = study_item_count(F.col("line_items"))
    multiplier = F.lit(1) if dedupe_orders else F.col("_studies")
    if account_id is not None:
        orders = orders.filter(F.col("account_id") == account_id)
    payments = (
        _qualifying(orders, since)
        .select("order_id", studies.alias("_studies"), F.explode("payments").alias("p"))
        .filter((F.col("_studies") >= 1) & (F.col("p.type") == PREPAID_PAYMENT))
        .select("order_id", "_studies", F.col("p.prepaid_credit_id").alias("prepaid_credit_id"),
                F.col("p.prepaid_credit_value_spent").alias("_spent"))
    )
    # The Study count is a property of the order, so it rides along as a key.
    return payments.groupBy("order_id", "prepaid_credit_id", "_studies").agg(
        (F.sum("_spent") * multiplier).cast(TOTAL).alias("prepaid_spent")
    ).drop("_studies")


def credit_attributes(orders: DataFrame) -> DataFrame:
    """(prepaid_credit_id, credit_type, credit_expires_at) as written on payment entries."""
    return (
        orders.select(F.inline("payments"))
        .filter(F.col("prepaid_credit_id").isNotNull())
        .select("prepaid_credit_id", "credit_type", "credit_expires_at")
        .distinct()
    )


def non_refund_credit_spend(spend: DataFrame, credits: DataFrame) -> DataFrame:
    """Distinct (order, spend, expiration date) of spend not paid from refund credits;
    spend whose credit is unknown or untyped stays."""
    joined = spend.join(credits, "prepaid_credit_id", "left")
    return (
        joined.filter(~F.col("credit_type").eqNullSafe(REFUND_CREDIT))
        .select("order_id", "prepaid_spent", F.to_date("credit_expires_at").alias("expiration_date"))
        .distinct()
    )


def monthly_credit_accounting(
    orders: DataFrame,
    credit_spend: DataFrame,
    order_type: str = PREPAID_ORDER,
    owner_email_mark: str = OWNER_EMAIL_MARK,
    since: dt.datetime = ACCOUNTING_SINCE,
    dedupe_orders: bool = False,
) -> DataFrame:
    """Credits used and invoiced per completion month and orderer e-mail.

    Orders are completed orders of ``order_type`` created at or after ``since``
    whose account owner's e-mail contains ``owner_email_mark`` in any case.
    Each order repeats once per row of ``credit_spend`` for it (once if none),
    as the join to the spend table does; ``dedupe_orders`` counts it once.
    The invoice total is the order's own, computed within its row.
    """
    owner_matches = F.lower(F.col("account_owner_email")).contains(owner_email_mark.lower())
    picked = _qualifying(orders, since).filter((F.col("type") == order_type) & F.coalesce(owner_matches, F.lit(False)))
    per_order = picked.select(
        "order_id",
        F.trunc("completed_at", "month").alias("order_completion_month"),
        "orderer_email",
        F.col("credit_total").alias("_credits"),
        F.when(F.size("invoices") > 0, _sum_skipping_nulls(F.col("invoices"), "credit_total")).alias("_invoiced"),
    )
    if not dedupe_orders:
        per_order = per_order.join(credit_spend.select("order_id"), "order_id", "left")
    return per_order.groupBy("order_completion_month", "orderer_email").agg(
        F.sum("_credits").cast(TOTAL).alias("credits_used"),
        F.sum("_invoiced").cast(TOTAL).alias("invoiced_credits"),
    )


def account_credit_statement(orders: DataFrame, study_sessions: DataFrame, since: dt.datetime = ACCOUNTING_SINCE) -> DataFrame:
    """Per customer account and completion month: credits ordered, dollars invoiced, and value spent on sessions.

    What an order bought belongs to the account that placed it; what its payments spent
    belongs to the account of the payment's session.
    """
    names = ["credits_ordered", "invoiced_dollars", "prepaid_spent", "live_minutes_spent"]
    kept = _qualifying(orders, since).withColumn("month", F.trunc(F.to_date("completed_at"), "month"))

    def entries(rows: DataFrame, **amounts: Column) -> DataFrame:
        return rows.select("account_id", "month", *(F.coalesce(amounts.get(n, F.lit(None)).cast(TOTAL), F.lit(0).cast(TOTAL)).alias(n) for n in names))

    ordered = entries(kept, credits_ordered=F.col("credit_total"), invoiced_dollars=_sum_skipping_nulls(F.col("invoices"), "dollar_total"))
    payments = kept.select("month", F.inline("payments")).filter(F.col("type") == PREPAID_PAYMENT)
    spent = entries(
        payments.join(study_sessions.select("session_id", "account_id"), "session_id"),
        prepaid_spent=F.col("prepaid_credit_value_spent"), live_minutes_spent=F.col("live_minutes_value_spent"),
    )
    return ordered.unionByName(spent).groupBy("account_id", "month").agg(*(F.sum(n).cast(TOTAL).alias(n) for n in names))


def sessions_after_last_order(sessions: DataFrame, orders: DataFrame) -> DataFrame:
    """Each session with the latest order that its account had completed by the time it was created.

    Sessions and orders are put in one order of time for each account, and every session takes
    the greatest (completed_at, order_id) before it. An account with very many sessions is
    spread over many tasks.
    """
    order = F.struct(F.col("completed_at").alias("order_completed_at"), "order_id", "credit_total")
    done = orders.filter((F.col("state") == COMPLETED) & F.col("completed_at").isNotNull()).select(
        "account_id", F.col("completed_at").alias("_at"), F.lit(0).alias("_kind"), order.alias("_order")
    )
    asked = sessions.select("account_id", F.col("created_at").alias("_at"), F.lit(1).alias("_kind"), "session_id", "created_at")
    matched = greatest_so_far(done.unionByName(asked, allowMissingColumns=True), "account_id", ["_at", "_kind"], {"_last": "_order"})
    days = F.floor((F.unix_micros("created_at") - F.unix_micros("_last.order_completed_at")) / F.lit(86_400_000_000)).cast("bigint")
    return matched.filter("_kind = 1").select(
        "session_id", "account_id", "created_at", "_last.order_id", "_last.order_completed_at", "_last.credit_total", days.alias("days_since_order")
    )
