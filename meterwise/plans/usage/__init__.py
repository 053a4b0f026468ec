"""Customer growth and run-rate jobs over ``usage_hours``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterwise.functions.calendar import day_calendar
from meterwise.operators import churn, forecast, quality
from meterwise.operators import usage as ops
from meterwise.session import run_folder, use_utc
from meterwise.sources.tables import read_table

USAGE_COLUMNS = ["timestamp_hour", "organization_id", "account_id", "usage_total"]
SKU_COLUMNS = ["usage_compute", "usage_storage", "usage_backup", "usage_transfer"]


def _entity_months(spark: SparkSession, data_dir: str, densify: bool = False) -> DataFrame:
    """Usage per entity and month; with ``densify``, months without usage count as 0."""
    use_utc(spark)
    months = ops.monthly_entity_usage(read_table(spark, data_dir, "usage_hours", USAGE_COLUMNS))
    return ops.with_silent_months(months) if densify else months


def _billing(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    usage = read_table(spark, data_dir, "usage_hours", ["timestamp_hour", "billing_status", "usage_total", *SKU_COLUMNS])
    return ops.usage_by_billing_status(usage)


def monthly_entity_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total metered usage per customer entity and calendar month."""
    return _entity_months(spark, data_dir)


def qualifying_entity_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Entity-months at or above the activity threshold: months the entity is an active customer."""
    return ops.qualifying_entity_months(_entity_months(spark, data_dir))


def first_customer_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Earliest month each entity became an active customer."""
    return ops.first_customer_period(ops.qualifying_entity_months(_entity_months(spark, data_dir)))


def monthly_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active customer entities in every month of the usage calendar, zero-filled."""
    return ops.monthly_active_customers(_entity_months(spark, data_dir))


def customer_activity_levels(spark: SparkSession, data_dir: str, densify: bool = False) -> DataFrame:
    """Per entity and observed month: usage now and in the two previous observed
    months, threshold-crossing flags, and first and last active months. With
    ``densify``, months without usage are observed too."""
    return ops.customer_activity_levels(_entity_months(spark, data_dir, densify))


def customer_lifecycle_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Acquisition, churn and soft-churn flags per observed entity-month."""
    flags = ops.customer_lifecycle_flags(ops.customer_activity_levels(_entity_months(spark, data_dir)))
    return flags.drop("is_curr_period_customer")


def customer_acquisition_history(spark: SparkSession, data_dir: str, densify: bool = False) -> DataFrame:
    """Monthly active, newly acquired, churning and soft-churning customers. With
    ``densify``, customers that just stop sending usage churn too."""
    return ops.customer_acquisition_history(_entity_months(spark, data_dir, densify))


def usage_by_billing_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly usage per billing status, split into four SKUs, with a revenue flag."""
    return _billing(spark, data_dir)


def priced_monthly_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly dollars per SKU at list credit prices, and their sum as MRR."""
    return ops.priced_monthly_usage(_billing(spark, data_dir))


def monthly_run_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """MRR with simple and three-month-average annualized run rates and a trailing 12-month total."""
    return ops.monthly_run_rate(ops.priced_monthly_usage(_billing(spark, data_dir)))


def run_rate_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each month's simple and three-month-average ARR forecasts against the revenue of the next twelve months."""
    return ops.run_rate_accuracy(monthly_run_rate(spark, data_dir))


def usage_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each monthly acquisition cohort active again N months later."""
    return ops.usage_cohort_retention(_entity_months(spark, data_dir))


def approx_usage_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of hourly usage rows per month."""
    use_utc(spark)
    return ops.approx_usage_percentiles(read_table(spark, data_dir, "usage_hours", ["timestamp_hour", "usage_total"]))


class QuarantineMismatch(RuntimeError):
    """Clean and quarantined rows do not add up to the input rows."""


def usage_quarantine(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Validate raw meter rows and split them into a clean and a quarantine table.

    Both are written in one pass, as partitions of ``out_dir``: usable rows go, each once,
    to ``outcome=clean`` and rejected rows, with their reason, to ``outcome=quarantine``,
    each by ``usage_month`` so that monthly reports read only their months. The run fails
    if the rows written differ in number from the input rows. ``out_dir`` defaults to a
    fresh folder under the session's checkpoint root. Returns the quarantine table.
    """
    use_utc(spark)
    folder = (out_dir or run_folder(spark, "usage_quarantine")).rstrip("/")
    raw = read_table(spark, data_dir, "usage_hours")
    rows = quality.sorted_meter_rows(quality.classify_meter_rows(raw))
    rows.write.mode("errorifexists").partitionBy("outcome", "usage_month").parquet(folder)
    tables = spark.read.schema(rows.schema).parquet(folder)
    written, given = tables.count(), raw.count()  # read from the files' footers
    if written != given:
        raise QuarantineMismatch(f"{given} input rows but {written} clean and quarantined")
    return tables.filter(F.col("outcome") == quality.QUARANTINE).select(*quality.QUARANTINE_COLUMNS, "reason")


def churn_propensity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chance that each active entity is not active next month, for months from July 2024 on,
    learned from the months before."""
    return churn.churn_propensity(_entity_months(spark, data_dir))


def churn_propensity_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well churn propensity is calibrated: per tenth of predicted probability, the
    scored entity-months whose next month is known and the share of them that churned."""
    return churn.calibration(churn.scored_months(_entity_months(spark, data_dir)))


def mrr_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """MRR for the next three months: the trailing year's trend with a 95% prediction interval."""
    return forecast.mrr_forecast(ops.priced_monthly_usage(_billing(spark, data_dir)))


def customer_count_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly bridge from opening to closing customers, with those who just stop sending usage."""
    return ops.customer_count_bridge(_entity_months(spark, data_dir))


def month_close_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much each month's recurring revenue still changes after the books close."""
    use_utc(spark)
    return ops.month_close_restatement(read_table(spark, data_dir, "usage_hours", ["timestamp_hour", "billing_status", "recorded_at", *SKU_COLUMNS]))


def mrr_forecast_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Error of the trailing-trend MRR forecast per held-out month and history length."""
    return forecast.mrr_forecast_backtest(ops.priced_monthly_usage(_billing(spark, data_dir)))


def date_spine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every day of the metered period, for daily reports that keep days without usage."""
    use_utc(spark)
    return day_calendar(read_table(spark, data_dir, "usage_hours", ["timestamp_hour"]), "timestamp_hour")


def customer_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of customers still active N months after joining."""
    return ops.customer_survival(_entity_months(spark, data_dir))


def usage_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days on which a customer's usage strays far from its own weekly pattern."""
    use_utc(spark)
    return ops.usage_anomalies(read_table(spark, data_dir, "usage_hours", USAGE_COLUMNS))
