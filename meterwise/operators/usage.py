"""Metered usage: customer entities, activity thresholds, acquisition and churn,
billing-status totals and run rate.

Raw usage is hourly rows per organization. Everything here first reduces it to
one row per (entity, month) with a partial (map-side) aggregate, so a hot
organization holding a large share of the rows costs no more than any other:
its rows are combined inside each input task before the shuffle. All windows
then run over entity-months, at most one row per entity and month.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterwise.functions.calendar import month_start, with_missing_months
from meterwise.functions.keys import entity_id

# Monthly usage, in credits, at or above which an entity counts as an active customer.
ACTIVE_THRESHOLD = 100.0

# Billing statuses that earn revenue, compared exactly; NULL is not revenue.
REVENUE_STATUSES = ("EMPLOYEE", "PAID", "PREPAID", "", "NO_BILLING", "REVIEW_MANUALLY")

# List price in dollars per credit of each product SKU.
CREDIT_PRICES = {"compute": 1.0, "storage": 0.4, "backup": 0.1, "transfer": 0.6}

SKUS = ("compute", "storage", "backup", "transfer")


def monthly_entity_usage(usage: DataFrame) -> DataFrame:
    """Total usage per (entity_id, month); NULL totals skipped, NULL if all are NULL."""
    return (
        usage.select(
            entity_id(F.col("account_id"), F.col("organization_id")).alias("entity_id"),
            month_start(F.col("timestamp_hour")).alias("month"),
            F.col("usage_total"),
        )
        .groupBy("entity_id", "month")
        .agg(F.sum("usage_total").alias("usage_total"))
    )


def qualifying_entity_months(entity_months: DataFrame, threshold: float = ACTIVE_THRESHOLD) -> DataFrame:
    """Entity-months whose total reaches the threshold (NULL totals never qualify)."""
    return entity_months.filter(F.col("usage_total") >= F.lit(threshold))


def first_customer_period(qualifying: DataFrame) -> DataFrame:
    """Earliest active month per entity."""
    return qualifying.groupBy("entity_id").agg(F.min("month").alias("first_customer_month"))


def monthly_active_customers(entity_months: DataFrame, threshold: float = ACTIVE_THRESHOLD) -> DataFrame:
    """Active entities per calendar month, 0 for months without any (not cumulative)."""
    active = F.count_if(F.col("usage_total") >= F.lit(threshold))
    return with_missing_months(entity_months.groupBy("month").agg(active.alias("active_customers")))


def _ge(x: Column, t: float) -> Column:
    return F.coalesce(x >= F.lit(t), F.lit(False))


def _lt(x: Column, t: float) -> Column:
    return F.coalesce(x < F.lit(t), F.lit(False))


def with_silent_months(entity_months: DataFrame) -> DataFrame:
    """``entity_months`` with a total of 0 for each month without usage after an entity's first one.

    The months run to the last one of any entity, so customers that stop sending usage
    can churn in the reports on activity.
    """
    by_entity = Window.partitionBy("entity_id").orderBy("month")
    last = entity_months.agg(F.max("month")).scalar()
    until = F.coalesce(F.add_months(F.lead("month").over(by_entity), -1), last)
    filled = entity_months.withColumn("_until", until).withColumn("_month", F.explode(F.sequence("month", "_until", F.expr("interval 1 month"))))
    total = F.when(F.col("_month") == F.col("month"), F.col("usage_total")).otherwise(F.lit(0.0))
    return filled.select("entity_id", F.col("_month").alias("month"), total.alias("usage_total"))


def customer_activity_levels(entity_months: DataFrame, threshold: float = ACTIVE_THRESHOLD) -> DataFrame:
    """Per observed entity-month: this and the two previous observed totals
    (0 when there is no such month), six threshold flags, and the entity's first
    and last active months over all time.

    One window partitioned by entity over its months (a few dozen rows per
    entity at most), so no partition grows with the raw row count.
    """
    by_entity = Window.partitionBy("entity_id")
    ordered = by_entity.orderBy("month")
    u = F.col("usage_total")
    p = F.col("prev_usage_total")
    p2 = F.col("prev2_usage_total")
    active_month = F.when(_ge(u, threshold), F.col("month"))
    return (
        entity_months.select(
            "entity_id",
            "month",
            "usage_total",
            F.lag(u, 1, 0.0).over(ordered).alias("prev_usage_total"),
            F.lag(u, 2, 0.0).over(ordered).alias("prev2_usage_total"),
            F.min(active_month).over(by_entity).alias("first_active_month"),
            F.max(active_month).over(by_entity).alias("last_active_month"),
        )
        .select(
            "entity_id",
            "month",
            "usage_total",
            "prev_usage_total",
            "prev2_usage_total",
            _ge(u, threshold).alias("is_curr_period_customer"),
            _ge(p, threshold).alias("is_prev_period_customer"),
            (_lt(p, threshold) & _ge(u, threshold)).alias("crossed_active_threshold_curr_period"),
            (_ge(p, threshold) & _lt(u, threshold)).alias("crossed_churn_threshold_curr_period"),
            (_lt(p, threshold) & _lt(u, threshold)).alias("below_threshold_two_periods"),
            (_lt(p2, threshold) & _lt(p, threshold) & _lt(u, threshold)).alias("below_threshold_three_periods"),
            "first_active_month",
            "last_active_month",
        )
    )


def customer_lifecycle_flags(levels: DataFrame) -> DataFrame:
    """Acquisition, churn and soft-churn flags per observed entity-month."""
    month = F.col("month")
    churn_month = F.add_months(F.col("last_active_month"), 1)
    is_churn = F.coalesce(month == churn_month, F.lit(False))
    return levels.select(
        "entity_id",
        "month",
        F.coalesce(month == F.col("first_active_month"), F.lit(False)).alias("is_customer_acq_period"),
        is_churn.alias("is_customer_churn_period"),
        (F.col("crossed_churn_threshold_curr_period") & ~is_churn).alias("is_customer_soft_churn_period"),
        "is_curr_period_customer",
    )


def customer_acquisition_history(entity_months: DataFrame, threshold: float = ACTIVE_THRESHOLD) -> DataFrame:
    """Per calendar month: active, newly acquired, churning and soft-churning customers.

    Rows are already unique per entity and month, so conditional counts need no
    distinct. Months without usage rows get zeros.
    """
    flags = customer_lifecycle_flags(customer_activity_levels(entity_months, threshold))
    counts = flags.groupBy("month").agg(
        F.count_if(F.col("is_curr_period_customer")).alias("active_customers"),
        F.count_if(F.col("is_customer_acq_period")).alias("net_new_customers"),
        F.count_if(F.col("is_customer_churn_period")).alias("churning_customers"),
        F.count_if(F.col("is_customer_soft_churn_period")).alias("soft_churning_customers"),
    )
    return with_missing_months(counts)


def usage_by_billing_status(usage: DataFrame, revenue_statuses: Sequence[str] = REVENUE_STATUSES) -> DataFrame:
    """Monthly usage per billing status (NULL its own group), split by SKU, with a revenue flag."""
    status = F.col("billing_status")
    return (
        usage.groupBy(month_start(F.col("timestamp_hour")).alias("month"), status)
        .agg(
            F.sum("usage_total").alias("usage_total"),
            *[F.sum(f"usage_{s}").alias(f"usage_{s}") for s in SKUS],
        )
        .select(
            "month",
            "billing_status",
            F.coalesce(status.isin(*revenue_statuses), F.lit(False)).alias("is_revenue"),
            "usage_total",
            *[f"usage_{s}" for s in SKUS],
        )
    )


def priced_monthly_usage(by_status: DataFrame, prices: Mapping[str, float] = CREDIT_PRICES) -> DataFrame:
    """Dollars per SKU and month from revenue statuses at list prices; MRR is their sum.

    A non-revenue group adds 0; a revenue group with a NULL SKU sum adds NULL,
    which the monthly sum skips. MRR is NULL when any SKU revenue is NULL.
    """
    contrib = {
        s: F.when(F.col("is_revenue"), F.col(f"usage_{s}") * F.lit(float(prices[s]))).otherwise(F.lit(0.0))
        for s in SKUS
    }
    monthly = by_status.groupBy("month").agg(*[F.sum(c).alias(f"{s}_revenue") for s, c in contrib.items()])
    mrr = F.col("compute_revenue") + F.col("storage_revenue") + F.col("backup_revenue") + F.col("transfer_revenue")
    return monthly.select("month", *[f"{s}_revenue" for s in SKUS], mrr.alias("mrr"))


def monthly_run_rate(priced: DataFrame) -> DataFrame:
    """Simple and three-row-average annualized run rates and a trailing twelve-row total.

    Frames count rows (months present in the data), not calendar months. The
    window has no partition key, but its input is one row per month (a few
    hundred at most), so the single partition is bounded by the calendar, not
    by the data volume.
    """
    by_month = Window.orderBy("month")
    mrr = F.col("mrr")
    return priced.select(
        "month",
        "mrr",
        (mrr * 12).alias("simple_arr_forecast"),
        (F.avg(mrr).over(by_month.rowsBetween(-2, 0)) * 12).alias("avg_l90_arr_forecast"),
        F.sum(mrr).over(by_month.rowsBetween(-11, 0)).alias("trailing_12_month_total"),
    )


# The accuracy the run-rate forecasts are expected to reach: within 15% of the
# revenue that actually follows.
RUN_RATE_TOLERANCE = 0.15


def run_rate_accuracy(run_rate: DataFrame, tolerance: float = RUN_RATE_TOLERANCE) -> DataFrame:
    """How close each month's annualized run rates came to the next twelve months' revenue.

    ``run_rate`` is ``monthly_run_rate`` output. The actual is the MRR summed over
    the twelve calendar months after the month, reported only when all twelve
    are present with an MRR (``months_observed`` says how many are); the errors
    are (forecast - actual) / actual, and the flags say whether they are within
    ``tolerance``. Like the run rate itself, the frame runs over one row per
    month, so its single window partition is bounded by the calendar.
    """
    idx = (F.year("month") * 12 + F.month("month")).alias("_idx")
    ahead = Window.orderBy("_idx").rangeBetween(1, 12)
    with_actual = run_rate.select("*", idx).select(
        "month",
        "simple_arr_forecast",
        "avg_l90_arr_forecast",
        F.sum("mrr").over(ahead).alias("_ahead"),
        F.count("mrr").over(ahead).alias("months_observed"),
    )
    actual = F.when(F.col("months_observed") == 12, F.col("_ahead"))

    def error(forecast: str) -> Column:
        return F.when(actual != 0, (F.col(forecast) - actual) / actual)

    return with_actual.select(
        "month",
        "simple_arr_forecast",
        "avg_l90_arr_forecast",
        actual.alias("next_12_month_revenue"),
        "months_observed",
        error("simple_arr_forecast").alias("simple_relative_error"),
        error("avg_l90_arr_forecast").alias("avg_l90_relative_error"),
        (F.abs(error("simple_arr_forecast")) <= F.lit(tolerance)).alias("simple_within_tolerance"),
        (F.abs(error("avg_l90_arr_forecast")) <= F.lit(tolerance)).alias("avg_l90_within_tolerance"),
    )


def usage_cohort_retention(entity_months: DataFrame, threshold: float = ACTIVE_THRESHOLD) -> DataFrame:
    """Share of each acquisition cohort active again N months after its first active month.

    An entity's cohort is taken over its own months, so the entity-months are read once;
    everything after that runs on one row per cohort and month. Months in which no entity
    of a cohort has usage count 0.
    """
    active = F.col("usage_total") >= F.lit(threshold)
    cohort = F.min(F.when(active, F.col("month"))).over(Window.partitionBy("entity_id"))
    counts = (
        entity_months.select("month", active.alias("_active"), cohort.alias("cohort_month"))
        .groupBy("cohort_month", "month")
        .agg(F.count_if("_active").alias("active_entities"))
        .withColumn("_last", F.max("month").over(Window.partitionBy(F.lit(1))))
        .filter(F.col("month") >= F.col("cohort_month"))
    )
    in_cohort = Window.partitionBy("cohort_month").orderBy("month")
    until = F.coalesce(F.add_months(F.lead("month").over(in_cohort), -1), F.col("_last"))
    months = counts.select(
        "cohort_month",
        "month",
        "active_entities",
        F.first("active_entities").over(in_cohort).cast("bigint").alias("cohort_size"),
        until.alias("_until"),
    ).withColumn("_month", F.explode(F.sequence("month", "_until", F.expr("interval 1 month"))))
    again = F.when(F.col("_month") == F.col("month"), F.col("active_entities")).otherwise(0).cast("bigint")
    return months.select(
        "cohort_month",
        F.months_between("_month", "cohort_month").cast("int").alias("months_since"),
        "cohort_size",
        again.alias("active_entities"),
        (again / F.col("cohort_size")).alias("retention_rate"),
    )


def approx_usage_percentiles(usage: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of hourly usage rows per month.

    ``percentile_approx`` keeps a mergeable sketch per group, so the aggregate is
    partial and a month with billions of rows still reduces inside each task.
    With ``accuracy`` 10,000 the rank error is at most 0.01% of the rows.
    """
    q = F.percentile_approx("usage_total", [0.5, 0.9, 0.99], accuracy)
    return (
        usage.filter(F.col("usage_total").isNotNull())
        .groupBy(month_start(F.col("timestamp_hour")).alias("month"))
        .agg(F.count("usage_total").alias("rows"), q.alias("q"))
        .select("month", "rows", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"))
    )


def customer_count_bridge(entity_months: DataFrame, threshold: float = ACTIVE_THRESHOLD) -> DataFrame:
    """Per calendar month, how the customer count came from the one of the month before.

    An active entity-month counts in its own month as a new, returning or kept customer and
    opens the next month, where the customer may be lost, silently when it has no usage row
    at all. So customers who just stop sending usage are counted, without rows for the
    months that they lack.
    """
    by_entity = Window.partitionBy("entity_id").orderBy("month")
    active = F.coalesce(F.col("usage_total") >= F.lit(threshold), F.lit(False))
    rows = entity_months.select("entity_id", "month", active.alias("_active")).select(
        "month",
        "_active",
        F.max(F.when(F.col("_active"), F.col("month"))).over(by_entity.rowsBetween(Window.unboundedPreceding, -1)).alias("_before"),
        F.lead("month").over(by_entity).alias("_next"),
        F.lead("_active").over(by_entity).alias("_next_active"),
    )
    following = F.add_months("month", 1)
    seen = F.coalesce(F.col("_next") == following, F.lit(False))
    names = ["opening_customers", "new_customers", "returning_customers", "lost_customers", "silent_customers", "closing_customers", "_rows"]

    def entry(month: Column, **counts: Column) -> Column:
        return F.struct(month.alias("month"), *(counts.get(n, F.lit(False)).cast("bigint").alias(n) for n in names))

    now = entry(
        F.col("month"),
        new_customers=F.col("_active") & F.col("_before").isNull(),
        returning_customers=F.col("_active") & F.coalesce(F.col("_before") < F.add_months("month", -1), F.lit(False)),
        closing_customers=F.col("_active"),
        _rows=F.lit(True),
    )
    then = entry(
        following,
        opening_customers=F.col("_active"),
        lost_customers=F.col("_active") & ~(seen & F.coalesce("_next_active", F.lit(False))),
        silent_customers=F.col("_active") & ~seen,
    )
    months = rows.select(F.inline(F.array(now, then))).groupBy("month").agg(*(F.sum(n).alias(n) for n in names))
    last = F.max(F.when(F.col("_rows") > 0, F.col("month"))).over(Window.partitionBy(F.lit(1)))
    return with_missing_months(months.withColumn("_last", last).filter("month <= _last").drop("_last", "_rows"))


CLOSE_DAYS = (0, 5, 15, 30)


def month_close_restatement(
    usage: DataFrame, close_days: Sequence[int] = CLOSE_DAYS, prices: Mapping[str, float] = CREDIT_PRICES,
    revenue_statuses: Sequence[str] = REVENUE_STATUSES,
) -> DataFrame:
    """Each month's recurring revenue as booked at the close, and as it is now.

    The books close some days after the month ends. A row is put under the first close
    that it was recorded before; the sums per month, status and close are small, and each
    close then adds up those of the closes up to its own.
    """
    month = month_start(F.col("timestamp_hour"))
    closes = sorted(close_days)
    ends = [F.to_timestamp(F.date_add(F.add_months(month, 1), days)) for days in closes]
    first = F.coalesce(*(F.when(F.col("recorded_at") < end, F.lit(n)) for n, end in enumerate(ends)), F.lit(len(closes)))
    sums = usage.groupBy(month.alias("month"), "billing_status", first.alias("_first")).agg(
        F.count("*").alias("_rows"), *(F.sum(f"usage_{s}").alias(f"usage_{s}") for s in SKUS)
    )
    # The last entry has all rows and stands for the final revenue.
    upto = sums.withColumn("_close", F.explode(F.sequence(F.col("_first"), F.lit(len(closes)))))
    by_status = upto.groupBy("month", "_close", "billing_status").agg(
        F.sum("_rows").alias("_rows"), *(F.sum(f"usage_{s}").alias(f"usage_{s}") for s in SKUS)
    )
    revenue = F.coalesce(F.col("billing_status").isin(*revenue_statuses), F.lit(False))
    priced = by_status.groupBy("month", "_close").agg(
        F.sum("_rows").alias("_rows"),
        *(F.sum(F.when(revenue, F.col(f"usage_{s}") * F.lit(float(prices[s]))).otherwise(F.lit(0.0))).alias(s) for s in SKUS),
    ).withColumn("_mrr", sum((F.col(s) for s in SKUS[1:]), F.col(SKUS[0])))
    months = priced.groupBy("month").agg(F.map_from_entries(F.collect_list(F.struct("_close", F.struct("_mrr", "_rows")))).alias("_at"))
    days = F.posexplode(F.array(*(F.lit(d) for d in closes))).alias("_n", "close_days")
    booked, final = F.try_element_at("_at", F.col("_n")), F.element_at("_at", F.lit(len(closes)))
    return months.select("month", "_at", days).select(
        "month",
        F.col("close_days").cast("int").alias("close_days"),
        booked["_mrr"].alias("booked_mrr"),
        final["_mrr"].alias("final_mrr"),
        F.round(final["_mrr"] - booked["_mrr"], 2).alias("restated_mrr"),
        (final["_rows"] - F.coalesce(booked["_rows"], F.lit(0))).alias("late_rows"),
    )


def customer_survival(entity_months: DataFrame, threshold: float = ACTIVE_THRESHOLD) -> DataFrame:
    """Share of customers still active N months after their first active month (Kaplan-Meier).

    A customer churns in the month after its last active one, unless that is the latest month
    with any usage: then all that is known is that it has stayed so far. Such customers count
    as at risk for as long as they were observed.
    """
    index = F.year("month") * 12 + F.month("month")
    latest = entity_months.agg(F.max(index).alias("_latest"))
    active = qualifying_entity_months(entity_months, threshold).groupBy("entity_id").agg(F.min(index).alias("_first"), F.max(index).alias("_last"))
    stays = F.col("_last") == F.col("_latest")
    left = active.join(F.broadcast(latest)).select(  # one row
        (F.col("_last") - F.col("_first") + F.when(stays, 0).otherwise(1)).alias("months_since"), (~stays).alias("_churned")
    )
    ages = left.groupBy("months_since").agg(F.count("*").alias("_left"), F.count_if("_churned").alias("churned"))
    # From here on there is one row for each month of age.
    every = ages.agg(F.max("months_since").alias("_most")).filter("_most is not null").select(F.explode(F.sequence(F.lit(0), "_most")).alias("months_since"))
    at_risk = F.sum(F.coalesce("_left", F.lit(0))).over(Window.orderBy(F.col("months_since").desc()))
    counted = every.join(ages, "months_since", "left").select("months_since", at_risk.alias("at_risk"), F.coalesce("churned", F.lit(0)).alias("churned"))
    return counted.withColumn("survival_rate", F.product(1 - F.col("churned") / F.col("at_risk")).over(Window.orderBy("months_since")))


def usage_anomalies(usage: DataFrame, weeks: int = 8, least: int = 4, limit: float = 5.0) -> DataFrame:
    """Entity-days whose total is far from the same weekday's in the weeks before.

    ``expected`` is the median of up to ``weeks`` earlier totals and ``spread`` their median
    distance from it. Days with fewer than ``least`` earlier totals aren't judged; later days
    have no influence. The windows hold one row for each day, not raw rows.
    """
    daily = (
        usage.select(entity_id(F.col("account_id"), F.col("organization_id")).alias("entity_id"), F.to_date("timestamp_hour").alias("day"), "usage_total")
        .groupBy("entity_id", "day")
        .agg(F.round(F.sum("usage_total"), 6).alias("usage_total"))
        .filter(F.col("usage_total").isNotNull())
    )
    number = F.unix_date("day")
    before = Window.partitionBy("entity_id", F.dayofweek("day")).orderBy(number).rangeBetween(-7 * weeks, -7)
    judged = daily.withColumn("_earlier", F.collect_list("usage_total").over(before)).filter(F.size("_earlier") >= least)
    expected = judged.withColumn("expected", _median("_earlier"))
    spread = expected.withColumn("_apart", F.transform("_earlier", lambda x: F.abs(x - F.col("expected")))).withColumn("spread", _median("_apart"))
    return spread.filter(F.abs(F.col("usage_total") - F.col("expected")) > limit * F.col("spread")).select("entity_id", "day", "usage_total", "expected", "spread")


def _median(values: str) -> Column:
    """Median of a short array: the mean of the middle two for an even number."""
    ordered, size = F.sort_array(values), F.size(values)
    return (F.element_at(ordered, F.floor((size + 1) / 2).cast("int")) + F.element_at(ordered, F.floor(size / 2).cast("int") + 1)) / 2
