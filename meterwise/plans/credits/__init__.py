"""Prepaid-credit accounting jobs over ``credit_orders`` and ``study_sessions``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DateType, DecimalType, StringType, StructField, StructType

from meterwise.operators import credits as ops
from meterwise.session import run_folder, use_utc
from meterwise.sources.sinks import write_csv
from meterwise.sources.tables import read_csv, read_table

ACCOUNTING_SCHEMA = StructType([
    StructField("order_completion_month", DateType()),
    StructField("orderer_email", StringType()),
    StructField("credits_used", DecimalType(28, 2)),
    StructField("invoiced_credits", DecimalType(28, 2)),
])


def _orders(spark: SparkSession, data_dir: str, columns: list[str]) -> DataFrame:
    use_utc(spark)
    return read_table(spark, data_dir, "credit_orders", columns)


def _spend(spark: SparkSession, data_dir: str, dedupe_orders: bool = False, account_id: int | None = None) -> DataFrame:
    orders = _orders(spark, data_dir, ["order_id", "account_id", "state", "created_at", "line_items", "payments"])
    return ops.prepaid_spend_by_order(orders, dedupe_orders=dedupe_orders, account_id=account_id)


def _non_refund(spark: SparkSession, data_dir: str) -> DataFrame:
    credits = ops.credit_attributes(_orders(spark, data_dir, ["payments"]))
    return ops.non_refund_credit_spend(_spend(spark, data_dir), credits)


def invoice_totals_by_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credit and dollar invoice totals per order."""
    return ops.invoice_totals_by_order(_orders(spark, data_dir, ["order_id", "invoices"]))


def payment_totals_by_type(spark: SparkSession, data_dir: str, account_id: int | None = None) -> DataFrame:
    """Prepaid and live-minute value spent on sessions, of one account or all, per payment type and state."""
    sessions = read_table(spark, data_dir, "study_sessions", ["session_id", "account_id"])
    return ops.payment_totals_by_type(_orders(spark, data_dir, ["payments"]), sessions, account_id)


def prepaid_spend_by_order(spark: SparkSession, data_dir: str, dedupe_orders: bool = False, account_id: int | None = None) -> DataFrame:
    """Prepaid credit spent per order and credit for completed orders with Study items, of one account or all.

    A payment counts once for each Study item of its order, or once with ``dedupe_orders``.
    """
    return _spend(spark, data_dir, dedupe_orders, account_id)


def non_refund_credit_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepaid spend per order with the credit's expiration date, refund credits excluded."""
    return _non_refund(spark, data_dir)


def monthly_credit_accounting(spark: SparkSession, data_dir: str, export_dir: str | None = None) -> DataFrame:
    """Credits used and invoiced per completion month and orderer, exported as CSV with a header.

    The export goes to ``export_dir`` (a new folder), or to a fresh folder under
    the session's checkpoint root; the returned DataFrame reads the export back.
    """
    cols = ["order_id", "state", "type", "created_at", "completed_at", "orderer_email", "account_owner_email",
            "credit_total", "invoices"]
    report = ops.monthly_credit_accounting(_orders(spark, data_dir, cols), _non_refund(spark, data_dir))
    target = export_dir or run_folder(spark, "monthly_credit_accounting")
    write_csv(report, target)
    return read_csv(spark, target, ACCOUNTING_SCHEMA)


STATEMENT_SCHEMA = "account_id bigint, month date, " + ", ".join(
    f"{c} {ops.TOTAL}" for c in ("credits_ordered", "invoiced_dollars", "prepaid_spent", "live_minutes_spent")
)


def account_credit_statement(spark: SparkSession, data_dir: str, export_dir: str | None = None) -> DataFrame:
    """Monthly credit statement per customer account, exported as CSV with a header.

    The export goes where ``monthly_credit_accounting`` puts its own.
    """
    cols = ["account_id", "state", "created_at", "completed_at", "credit_total", "invoices", "payments"]
    sessions = read_table(spark, data_dir, "study_sessions", ["session_id", "account_id"])
    target = export_dir or run_folder(spark, "account_credit_statement")
    write_csv(ops.account_credit_statement(_orders(spark, data_dir, cols), sessions), target)
    return read_csv(spark, target, STATEMENT_SCHEMA)


def sessions_after_last_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every study session beside the latest order its account had completed before it."""
    orders = _orders(spark, data_dir, ["order_id", "account_id", "state", "completed_at", "credit_total"])
    return ops.sessions_after_last_order(read_table(spark, data_dir, "study_sessions", ["session_id", "account_id", "created_at"]), orders)
