"""Subscription ARR accounting from periodic snapshots.

Snapshots are keyed by (dt, account_id, subscription_id). Month-over-month
comparison pairs each month-end snapshot with the previous month-end snapshot
of the same subscription through one equi-join on
(account_id, subscription_id, previous month end), so both sides shuffle once
on the subscription key and no window has to hold a subscription's history.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterwise.functions.calendar import epoch_millis_of_date, midnight, month_calendar, month_start, with_missing_months

MONEY = "decimal(18,2)"
UPGRADE = "upgrade"


def month_boundaries(snapshots: DataFrame) -> DataFrame:
    """First and last day of every month of the snapshot calendar, and of the month before."""
    months = month_calendar(snapshots, "dt", "first_of_curr_month")
    first = F.col("first_of_curr_month")
    return months.select(
        first,
        F.last_day(first).alias("end_of_curr_month"),
        F.add_months(first, -1).alias("first_of_prev_month"),
        F.date_sub(first, 1).alias("end_of_prev_month"),
    )


def _zeroed(amount: Column) -> Column:
    """Recurring revenue that counts: 0 through the trial's last day or during an upgrade."""
    in_trial = F.coalesce(F.col("dt") <= F.to_date("trial_ends_at"), F.lit(False))
    upgrading = F.coalesce(F.col("upgrade_status") == F.lit(UPGRADE), F.lit(False))
    return F.when(in_trial | upgrading, F.lit(0).cast(MONEY)).otherwise(F.coalesce(amount, F.lit(0).cast(MONEY)))


def subscription_cycle(unit: Column, length: Column) -> Column:
    """'monthly', 'annual', or '<length> <unit>'; NULL when either part is NULL."""
    return (
        F.when((unit == "months") & (length == 1), "monthly")
        .when((unit == "months") & (length == 12), "annual")
        .otherwise(F.concat(length.cast("string"), F.lit(" "), unit))
    )


def normalize_subscription_history(snapshots: DataFrame) -> DataFrame:
    """Zero-filled raw MRR/ARR, MRR/ARR zeroed during trials and upgrades, and a billing-cycle label."""
    return snapshots.select(
        "dt",
        "account_id",
        "subscription_id",
        F.coalesce("mrr", F.lit(0).cast(MONEY)).alias("raw_mrr"),
        _zeroed(F.col("mrr")).alias("mrr"),
        F.coalesce("arr", F.lit(0).cast(MONEY)).alias("raw_arr"),
        _zeroed(F.col("arr")).alias("arr"),
        subscription_cycle(F.col("interval_unit"), F.col("interval_length")).alias("subscription_cycle"),
    )


def _month_end_pairs(snapshots: DataFrame, expired: bool = False) -> DataFrame:
    """Non-internal month-end snapshots beside the previous month end's snapshots.

    The previous row attaches only when the current row has not expired before
    its own date, or to any current row when ``expired`` ones count too. Carries the current row's state columns for classification.
    """
    norm_arr = _zeroed(F.col("arr"))
    current = snapshots.filter((F.col("dt") == F.last_day("dt")) & (F.col("is_internal") == F.lit(False))).select(
        "dt",
        "account_id",
        "subscription_id",
        norm_arr.alias("curr_arr"),
        "trial_status",
        "upgrade_status",
        "subscription_state",
        "trial_ends_at",
        "expires_at",
        F.date_sub(F.trunc("dt", "month"), 1).alias("_prev_month_end"),
    )
    previous = snapshots.filter(F.col("dt") == F.last_day("dt")).select(
        F.col("dt").alias("prev_dt"),
        F.col("account_id").alias("_p_account"),
        F.col("subscription_id").alias("_p_subscription"),
        norm_arr.alias("prev_arr"),
    )
    cond = (
        (current["account_id"] == previous["_p_account"])
        & (current["subscription_id"] == previous["_p_subscription"])
        & (current["_prev_month_end"] == previous["prev_dt"])
    )
    if not expired:
        cond = cond & (current["expires_at"].isNull() | (current["expires_at"] >= midnight(current["dt"])))
    return current.join(previous, cond, "left").select(
        "dt",
        "prev_dt",
        "account_id",
        "subscription_id",
        "curr_arr",
        "prev_arr",
        epoch_millis_of_date(F.col("dt")).alias("dt_epoch"),
        epoch_millis_of_date(F.col("prev_dt")).alias("prev_dt_epoch"),
        "trial_status",
        "upgrade_status",
        "subscription_state",
        "trial_ends_at",
    )


PAIR_COLUMNS = ["dt", "prev_dt", "account_id", "subscription_id", "curr_arr", "prev_arr", "dt_epoch", "prev_dt_epoch"]


def month_end_subscription_pairs(snapshots: DataFrame) -> DataFrame:
    """Each month-end snapshot beside its previous month-end snapshot; identical rows once."""
    return _month_end_pairs(snapshots).select(*PAIR_COLUMNS).distinct()


def arr_bucket(strict: bool = False) -> Column:
    """The ARR movement of a pair; the first rule that holds, else NULL.

    With ``strict`` a trial turning paid is 'new' and any fall to 0 that is not an
    upgrade is 'churn' (checked before contraction).
    """
    curr, prev = F.col("curr_arr"), F.col("prev_arr")
    upgraded = (F.col("trial_status") == "paying") & (F.col("upgrade_status") == UPGRADE)
    new = (curr > 0) & F.col("prev_dt").isNull()
    if strict:
        new = new | ((curr > 0) & (prev == 0))
    active = F.col("subscription_state") == "active"
    bucket = F.when(upgraded, "upgraded").when(new, "new").when((curr == prev) & (prev > 0), "retained")
    if strict:
        bucket = bucket.when((curr == 0) & (prev > 0), "churn")
    return (
        bucket.when((curr > prev) & active, "expansion")
        .when((curr < prev) & active, "contraction")
        .when((curr == 0) & (prev > 0), "churn")
    )


ARR_COLUMNS = PAIR_COLUMNS[:6] + ["curr_arr_bucket", "arr_change", "arr_change_adjusted"]


def arr_accounting(snapshots: DataFrame, strict_movements: bool = False) -> DataFrame:
    """Month-end ARR movement per subscription: bucket, change, and trial-adjusted change.

    With ``strict_movements`` the rules of ``arr_bucket`` are strict, and a subscription that
    has expired is still compared with its previous month end, so its churn is seen.
    """
    zero = F.lit(0).cast(MONEY)
    change = F.coalesce("curr_arr", zero) - F.coalesce("prev_arr", zero)
    trial_later = (F.col("trial_status") == "trial") & (F.trunc("trial_ends_at", "month") > F.trunc("dt", "month"))
    return (
        _month_end_pairs(snapshots, expired=strict_movements)
        .select(
            *PAIR_COLUMNS[:6],
            arr_bucket(strict_movements).alias("curr_arr_bucket"),
            change.alias("arr_change"),
            F.when(F.coalesce(trial_later, F.lit(False)), F.lit(0).cast("decimal(19,2)"))
            .otherwise(change)
            .alias("arr_change_adjusted"),
        )
        .distinct()
    )


def monthly_arr_movements(accounting: DataFrame) -> DataFrame:
    """ARR waterfall per month end and bucket: subscriptions moving, net changes and ending ARR."""
    return accounting.groupBy("dt", "curr_arr_bucket").agg(
        F.count_distinct("account_id", "subscription_id").alias("subscriptions"),
        F.sum("arr_change").alias("arr_change"),
        F.sum("arr_change_adjusted").alias("arr_change_adjusted"),
        F.sum("curr_arr").alias("ending_arr"),
    )


STATE_COLUMNS = ["subscription_state", "trial_status", "mrr", "arr"]


def subscription_history(snapshots: DataFrame) -> DataFrame:
    """One row per period in which a subscription's state, trial status, MRR and ARR stayed the same.

    Each day has one state, the greatest by arr, mrr, state and trial status. A window then
    holds one row per day of a subscription, however often the day was snapshotted.
    """
    key = ["account_id", "subscription_id"]
    state = F.max(F.struct("arr", "mrr", "subscription_state", "trial_status")).alias("state")
    by_day = Window.partitionBy(*key).orderBy("dt")
    days = snapshots.groupBy(*key, "dt").agg(state)
    changed = F.row_number().over(by_day).eqNullSafe(1) | ~F.col("state").eqNullSafe(F.lag("state").over(by_day))
    periods = days.withColumn("_changed", changed).filter("_changed").withColumn("valid_to", F.lead("dt").over(by_day))
    return periods.select(
        *key, F.col("dt").alias("valid_from"), "valid_to", F.col("valid_to").isNull().alias("is_current"),
        *(F.col(f"state.{c}").alias(c) for c in STATE_COLUMNS),
    )


def revenue_retention(snapshots: DataFrame, months: int = 12) -> DataFrame:
    """Per month, what the accounts that paid ``months`` earlier pay now, and the retention rates.

    An account's ARR counts once in its own month and once, as the start, in the month that
    looks back on it, so the comparison is one aggregate per account and month.
    """
    latest = F.max(F.struct("dt", _zeroed(F.col("arr")).alias("arr"))).alias("_latest")
    per_subscription = (
        snapshots.filter(F.col("is_internal") == F.lit(False))
        .groupBy("account_id", "subscription_id", month_start(F.col("dt")).alias("month"))
        .agg(latest)
    )
    per_account = per_subscription.groupBy("account_id", "month").agg(F.sum("_latest.arr").alias("arr"))
    none = F.lit(None).cast("decimal(28,2)")
    entries = F.array(
        F.struct("month", none.alias("then"), F.col("arr").alias("now"), F.lit(1).alias("_rows")),
        F.struct(F.add_months("month", months).alias("month"), F.col("arr").alias("then"), none.alias("now"), F.lit(0).alias("_rows")),
    )
    compared = per_account.select("account_id", F.inline(entries)).groupBy("account_id", "month").agg(
        F.sum("then").alias("then"), F.coalesce(F.sum("now"), F.lit(0)).alias("now"), F.max("_rows").alias("_rows")
    )
    paid, more = F.col("then") > 0, F.col("now") - F.col("then")

    def total(value: Column, condition: Column) -> Column:
        return F.coalesce(F.sum(F.when(paid & condition, value)), F.lit(0)).cast("decimal(38,2)")

    sums = compared.groupBy("month").agg(
        total(F.col("then"), F.lit(True)).alias("starting_arr"),
        total(more, more > 0).alias("expansion_arr"),
        total(F.col("then"), F.col("now") == 0).alias("churned_arr"),
        total(-more, (more < 0) & (F.col("now") != 0)).alias("contraction_arr"),
        total(F.col("now"), F.lit(True)).alias("ending_arr"),
        F.max("_rows").alias("_rows"),
    )
    everywhere = Window.partitionBy(F.lit(1))  # one row per month
    seen = F.when(F.col("_rows") > 0, F.col("month"))
    bounded = with_missing_months(sums).select("*", F.min(seen).over(everywhere).alias("_first"), F.max(seen).over(everywhere).alias("_last"))
    start = F.nullif(F.col("starting_arr"), F.lit(0)).cast("double")
    return bounded.filter((F.col("month") >= F.add_months("_first", months)) & (F.col("month") <= F.col("_last"))).select(
        "month", "starting_arr", "expansion_arr", "contraction_arr", "churned_arr", "ending_arr",
        (F.col("ending_arr").cast("double") / start).alias("net_retention"),
        ((F.col("starting_arr") - F.col("contraction_arr") - F.col("churned_arr")).cast("double") / start).alias("gross_retention"),
    )


def trial_conversion(snapshots: DataFrame) -> DataFrame:
    """Per month of trial start: trials, how they ended, the MRR they brought and the median days to paying.

    A trial converts on its first day after the start date with a paying row. One that hasn't is
    open while its latest day shows a trial, else lost. Snapshots are first reduced to one row for
    each subscription and day.
    """
    key = ["account_id", "subscription_id"]
    paying = F.col("trial_status") == "paying"
    days = (
        snapshots.filter(F.col("is_internal") == F.lit(False))
        .groupBy(*key, "dt")
        .agg(
            F.min("trial_started_at").alias("_started_at"),
            F.max(F.when(paying, F.coalesce("mrr", F.lit(0)))).alias("_mrr"),
            F.max(F.coalesce(F.col("trial_status") == "trial", F.lit(False))).alias("_on_trial"),
        )
        .withColumn("started", F.to_date(F.min("_started_at").over(Window.partitionBy(*key))))
        .filter("started is not null")
    )
    conversion = F.min(F.when((F.col("dt") > F.col("started")) & F.col("_mrr").isNotNull(), F.struct("dt", "_mrr")))
    trials = days.groupBy(*key, "started").agg(conversion.alias("_paid"), F.max(F.struct("dt", "_on_trial"))["_on_trial"].alias("_open"))
    converted = F.col("_paid").isNotNull()
    return trials.groupBy(month_start(F.col("started")).alias("trial_month")).agg(
        F.count("*").alias("trials"),
        F.count_if(converted).alias("converted"),
        F.count_if(~converted & F.col("_open")).alias("open_trials"),
        F.count_if(~converted & ~F.col("_open")).alias("lost_trials"),
        (F.count_if(converted) / F.count("*")).alias("conversion_rate"),
        F.coalesce(F.sum("_paid._mrr"), F.lit(0)).cast("decimal(28,2)").alias("converted_mrr"),
        F.median(F.date_diff("_paid.dt", "started")).alias("median_days_to_paying"),
    )
