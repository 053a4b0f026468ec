"""Marketing funnel: website visitors per Sunday week and channel, and the CRM
contacts and deals that convert after visiting.

Visits are first reduced to distinct (week_start, channel, visitor) rows, the
grain every conversion count needs, before they meet contacts and deals. That
keeps the visit x contact x deal fan-out at one row per week and channel a
person visited, instead of one per session.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterwise.functions.calendar import sunday_week
from meterwise.functions.text import (
    channel_grouping as channel_rule,
    email_domain,
    epoch_millis_text_to_timestamp,
    is_bot_agent,
    is_freemail,
)

STAGES = ("lead", "mql", "pql", "sql", "opportunity", "customer", "subscriber", "evangelist", "other")
WEBSITE_PAGE = "website_page"


def bot_visitors(page_views: DataFrame) -> DataFrame:
    """Distinct non-NULL device ids with a bot or uptime-monitor user agent."""
    return (
        page_views.filter(F.col("anonymous_id").isNotNull() & is_bot_agent(F.col("context_user_agent")))
        .select("anonymous_id")
        .distinct()
    )


def channel_grouping(attribution: DataFrame) -> DataFrame:
    """Each attribution row with one of eight marketing channels."""
    return attribution.select(
        "blended_user_id",
        "referrer_source",
        "referrer_medium",
        channel_rule(F.col("referrer_medium"), F.col("referrer_source")).alias("channel_grouping"),
    )


def website_visits(sessions: DataFrame, channels: DataFrame, bots: DataFrame) -> DataFrame:
    """(day, Sunday week, channel, visitor) of every non-bot website session.

    A visitor joins every one of its attribution rows; without one its channel
    is NULL. Sessions with a NULL device id never count.
    """
    counted = sessions.filter(
        (F.col("first_event") == WEBSITE_PAGE) & F.col("anonymous_id").isNotNull()
    ).join(bots, "anonymous_id", "left_anti")
    day = F.to_date("session_start_tstamp")
    return (
        counted.select(day.alias("pageview_date"), "blended_user_id")
        .join(channels.select("blended_user_id", "channel_grouping"), "blended_user_id", "left")
        .select("pageview_date", sunday_week(F.col("pageview_date")).alias("week_start"), "channel_grouping",
                "blended_user_id")
    )


def weekly_visits(sessions: DataFrame, channels: DataFrame, bots: DataFrame) -> DataFrame:
    """The distinct rows of ``website_visits``."""
    return website_visits(sessions, channels, bots).distinct()


def visitor_weeks(visits: DataFrame) -> DataFrame:
    """Distinct (week_start, channel, visitor): the cohort grain of every conversion count."""
    return visits.select("week_start", "channel_grouping", "blended_user_id").distinct()


def weekly_unique_visitors(visits: DataFrame) -> DataFrame:
    return visitor_weeks(visits).groupBy("week_start", "channel_grouping").agg(
        F.count("*").alias("unique_users")
    )


def approx_weekly_unique_visitors(visits: DataFrame, rsd: float = 0.015) -> DataFrame:
    """HyperLogLog++ estimate of distinct visitors. ``visits`` may repeat rows: sketches
    are made where they are read, and only one per group and task is shuffled."""
    return visits.groupBy("week_start", "channel_grouping").agg(
        F.approx_count_distinct("blended_user_id", rsd).alias("approx_unique_users")
    )


def contact_lifecycle(contacts: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Email domain, freemail flag and the nine stage times of each CRM contact, and columns to ``keep``."""
    domain = email_domain(F.col("email"))
    return contacts.select(
        "contact_id",
        "created_at",
        "user_id",
        domain.alias("email_domain"),
        is_freemail(domain).alias("is_freemail"),
        *[epoch_millis_text_to_timestamp(F.col(f"{s}_ms")).alias(f"{s}_at") for s in STAGES],
        *keep,
    )


def filter_contacts(lifecycle: DataFrame, freemail: Sequence[bool] = (True, False)) -> DataFrame:
    """Contacts whose freemail flag is among the selected values; none for an empty selection."""
    keep = F.col("is_freemail").isin(*freemail) if freemail else F.lit(False)
    return lifecycle.filter(keep)


def _matched(visits: DataFrame, lifecycle: DataFrame, stage: str) -> DataFrame:
    """Visits joined to contacts whose stage time and creation are on or after the week start."""
    week = F.to_timestamp("week_start")
    contacts = lifecycle.filter(F.col(f"{stage}_at").isNotNull() & F.col("user_id").isNotNull()).withColumn(
        "blended_user_id", F.col("user_id").cast("string")
    )
    return visitor_weeks(visits).join(contacts, "blended_user_id").filter(
        (F.col(f"{stage}_at") >= week) & (F.col("created_at") >= week)
    )


def stage_conversions(visits: DataFrame, lifecycle: DataFrame, stages: Sequence[str] = ("lead", "mql", "pql")) -> DataFrame:
    """Distinct contacts reaching each stage after visiting, per week and channel."""
    week = F.to_timestamp("week_start")
    per_stage = F.inline(
        F.array(*[F.struct(F.lit(s).alias("stage"), F.col(f"{s}_at").alias("stage_at")) for s in stages])
    )
    contacts = lifecycle.filter(F.col("user_id").isNotNull()).select(
        "contact_id", F.col("user_id").cast("string").alias("blended_user_id"), "created_at", per_stage
    ).filter(F.col("stage_at").isNotNull())
    return (
        visitor_weeks(visits)
        .join(contacts, "blended_user_id")
        .filter((F.col("stage_at") >= week) & (F.col("created_at") >= week))
        .groupBy("week_start", "channel_grouping", "stage")
        .agg(F.count_distinct("contact_id").alias("contacts"))
    )


def sales_qualified_conversions(visits: DataFrame, lifecycle: DataFrame) -> DataFrame:
    """Contacts becoming sales-qualified after visiting, split by whether they had a lead date."""
    has_lead = F.col("lead_at").isNotNull()
    return (
        _matched(visits, lifecycle, "sql")
        .groupBy("week_start", "channel_grouping")
        .agg(
            F.count_distinct(F.when(has_lead, F.col("contact_id"))).alias("sql_leads"),
            F.count_distinct(F.when(~has_lead, F.col("contact_id"))).alias("sql_non_leads"),
            F.count_distinct("contact_id").alias("sql_contacts"),
        )
    )


def contact_deals(contacts: DataFrame) -> DataFrame:
    """The contact-deal bridge: one row per deal entry of a contact."""
    return contacts.select("contact_id", F.inline("deals")).select(
        "contact_id", "deal_id", "deal_created_at", "is_deleted"
    )


def _deal_matches(visits: DataFrame, lifecycle: DataFrame, deals: DataFrame, stage: str) -> DataFrame:
    return _matched(visits, lifecycle, stage).join(deals, "contact_id")


def sales_qualified_deals(visits: DataFrame, lifecycle: DataFrame, deals: DataFrame) -> DataFrame:
    """Distinct undeleted deals of contacts who became sales-qualified after visiting."""
    return (
        _deal_matches(visits, lifecycle, deals.filter(F.col("is_deleted") == F.lit(False)), "sql")
        .groupBy("week_start", "channel_grouping")
        .agg(F.count_distinct("deal_id").alias("sql_deals"))
    )


def _since_week(col: str) -> Column:
    return F.coalesce(F.col(col) >= F.to_timestamp("week_start"), F.lit(False))


def opportunity_conversions(visits: DataFrame, lifecycle: DataFrame, deals: DataFrame) -> DataFrame:
    """Distinct undeleted deals reaching opportunity after a visit, by sales-qualified pathway."""
    live = deals.filter(F.col("is_deleted") == F.lit(False))
    return (
        _deal_matches(visits, lifecycle, live, "opportunity")
        .filter(F.to_date("opportunity_at") >= F.to_date("deal_created_at"))
        .groupBy("week_start", "channel_grouping")
        .agg(
            F.count_distinct("deal_id").alias("opps"),
            F.count_distinct(F.when(_since_week("sql_at"), F.col("deal_id"))).alias("opps_from_sqls"),
            F.count_distinct(F.when(~_since_week("sql_at"), F.col("deal_id"))).alias("opps_from_other_pathways"),
        )
    )


def customer_deal_conversions(
    visits: DataFrame, lifecycle: DataFrame, deals: DataFrame, exclude_deleted: bool = False
) -> DataFrame:
    """Distinct deals won as customers after a visit, split by the stage the contact came through.

    Deleted deals count unless ``exclude_deleted`` is set.
    """
    if exclude_deleted:
        deals = deals.filter(F.col("is_deleted") == F.lit(False))
    other = ~_since_week("opportunity_at")
    deal = F.col("deal_id")
    return (
        _deal_matches(visits, lifecycle, deals, "customer")
        .filter(F.to_date("customer_at") >= F.to_date("deal_created_at"))
        .groupBy("week_start", "channel_grouping")
        .agg(
            F.count_distinct(deal).alias("customer_deals"),
            F.count_distinct(F.when(_since_week("opportunity_at"), deal)).alias("from_opp_stage"),
            F.count_distinct(F.when(other, deal)).alias("from_other_pathways"),
            F.count_distinct(F.when(other & _since_week("sql_at"), deal)).alias("direct_from_sql"),
            F.count_distinct(F.when(other & _since_week("pql_at"), deal)).alias("direct_from_pql"),
            F.count_distinct(F.when(other & _since_week("lead_at"), deal)).alias("direct_from_lead"),
        )
    )


FUNNEL_KEYS = ["week_start", "channel_grouping"]


def _funnel_marks() -> tuple[dict[str, Column], dict[str, Column]]:
    """What a contact, and one of its deals, counts for in a week that its visitor came.

    ``deal`` is an entry of the contact's ``deals``.
    """
    def reached(stage: str) -> Column:
        return _since_week(f"{stage}_at") & _since_week("created_at")

    def after_deal(stage: str) -> Column:
        return reached(stage) & (F.to_date(f"{stage}_at") >= F.to_date("deal.deal_created_at"))

    live = F.col("deal.is_deleted") == F.lit(False)
    contact = {
        "leads": reached("lead"),
        "mqls": reached("mql"),
        "pqls": reached("pql"),
        "sql_contacts": reached("sql"),
        "sql_leads": reached("sql") & F.col("lead_at").isNotNull(),
        "sql_non_leads": reached("sql") & F.col("lead_at").isNull(),
    }
    deal = {
        "sql_deals": reached("sql") & live,
        "opps": after_deal("opportunity") & live,
        "opps_from_sqls": after_deal("opportunity") & live & _since_week("sql_at"),
        "opps_from_other_pathways": after_deal("opportunity") & live & ~_since_week("sql_at"),
        "customer_deals": after_deal("customer"),
        "customer_deals_from_opps": after_deal("customer") & _since_week("opportunity_at"),
        "customer_deals_from_other_pathways": after_deal("customer") & ~_since_week("opportunity_at"),
    }
    return contact, deal


def funnel_conversion_rates(visits: DataFrame, contacts: DataFrame) -> DataFrame:
    """The weekly funnel dashboard: visitors, stage and deal conversions, and seven rates.

    ``contacts`` is a contact lifecycle with its ``deals``. Visitors meet their contacts
    once; each visitor, contact and deal of a week and channel then becomes one row that
    says what it counts for, and the rows are summed. A count without any match in its
    group of counts is NULL (not 0), and a rate is NULL when its denominator is 0 or NULL.
    Visitors with no attribution row form the NULL channel, which has no conversions.
    """
    contact_marks, deal_marks = _funnel_marks()
    names = [*contact_marks, *deal_marks]
    people = contacts.filter(F.col("user_id").isNotNull()).withColumn("blended_user_id", F.col("user_id").cast("string"))
    met = visitor_weeks(visits).join(people, "blended_user_id", "left")

    def marked(kind: str, key: str, marks: dict[str, Column]) -> Column:
        return F.struct(F.lit(kind).alias("kind"), F.col(key).cast("string").alias("id"), *(F.coalesce(marks.get(n, F.lit(False)), F.lit(False)).alias(n) for n in names))

    # An entry without a deal stands for the visitor and the contact themselves.
    deals = F.concat(F.array(F.lit(None)), F.coalesce("deals", F.array()))
    entries = met.withColumn("deal", F.explode(deals))
    own = F.array(marked("visitor", "blended_user_id", {}), marked("contact", "contact_id", contact_marks))
    rows = entries.select(
        *FUNNEL_KEYS,
        F.inline(F.when(F.col("deal").isNull(), own).otherwise(F.array(marked("deal", "deal.deal_id", deal_marks)))),
    ).filter(F.col("id").isNotNull())
    distinct = rows.groupBy(*FUNNEL_KEYS, "kind", "id").agg(*(F.max(n).alias(n) for n in names))
    counts = distinct.groupBy(*FUNNEL_KEYS).agg(
        F.count_if(F.col("kind") == "visitor").alias("unique_users"), *(F.count_if(n).alias(n) for n in names)
    )
    whole = {n: n for n in names} | dict.fromkeys(("sql_leads", "sql_non_leads"), "sql_contacts")
    whole |= dict.fromkeys(("opps_from_sqls", "opps_from_other_pathways"), "opps")
    whole |= dict.fromkeys(("customer_deals_from_opps", "customer_deals_from_other_pathways"), "customer_deals")
    base = counts.select(
        *FUNNEL_KEYS,
        "unique_users",
        *(F.when(F.col("channel_grouping").isNotNull() & (F.col(whole[n]) > 0), F.col(n)).alias(n) for n in names),
    )

    def rate(num: str, den: str) -> Column:
        return F.try_divide(F.col(num).cast("double"), F.nullif(F.col(den), F.lit(0)).cast("double"))

    return base.select(
        *FUNNEL_KEYS,
        F.col("unique_users").alias("visitors"),
        "leads",
        "mqls",
        "pqls",
        (F.col("mqls") + F.col("pqls")).alias("mqls_plus_pqls"),
        "sql_leads",
        "sql_non_leads",
        "sql_contacts",
        "sql_deals",
        "opps_from_sqls",
        "opps_from_other_pathways",
        "customer_deals_from_opps",
        "customer_deals_from_other_pathways",
        rate("leads", "unique_users").alias("lead_conversion_rate"),
        rate("mqls", "leads").alias("mql_conversion_rate"),
        rate("pqls", "leads").alias("pql_conversion_rate"),
        rate("sql_leads", "leads").alias("sql_lead_conversion_rate"),
        rate("sql_non_leads", "unique_users").alias("sql_direct_conversion_rate"),
        rate("opps_from_sqls", "sql_deals").alias("opp_conversion_rate"),
        rate("customer_deals_from_opps", "opps_from_sqls").alias("customer_deal_conversion_rate"),
    )


def lead_cohort_conversion(lifecycle: DataFrame) -> DataFrame:
    """Per month of becoming a lead, the contacts that reached each later stage, and the median days to customer."""
    def reached(stage: str) -> Column:
        return F.coalesce(F.col(f"{stage}_at") >= F.col("lead_at"), F.lit(False))

    counts = {"mqls": "mql", "pqls": "pql", "sqls": "sql", "opportunities": "opportunity", "customers": "customer"}
    days = (F.unix_micros("customer_at") - F.unix_micros("lead_at")) / F.lit(86_400_000_000)
    return (
        lifecycle.filter(F.col("lead_at").isNotNull())
        .groupBy(F.trunc("lead_at", "month").alias("cohort_month"))
        .agg(
            F.count("*").alias("leads"),
            *(F.count_if(reached(stage)).alias(name) for name, stage in counts.items()),
            F.median(F.when(reached("customer"), days)).alias("median_days_to_customer"),
        )
        .select("cohort_month", "leads", *counts, (F.col("customers") / F.col("leads")).alias("customer_rate"), "median_days_to_customer")
    )


def peak_concurrent_sessions(sessions: DataFrame) -> DataFrame:
    """Most sessions open at the same moment of each hour.

    Starts and ends are first added up for each instant. A running sum over the hours tells how
    many sessions are open when an hour begins, and one within each hour finds its peak; so no
    window holds more than the instants of one hour or the hours of the calendar.
    """
    start, end = F.col("session_start_tstamp"), F.col("session_end_tstamp")
    steps = F.array(F.struct(start.alias("at"), F.lit(1).alias("step")), F.struct(end.alias("at"), F.lit(-1).alias("step")))
    hour = F.date_trunc("hour", "at")
    changes = sessions.filter(start < end).select(F.inline(steps)).groupBy("at").agg(F.sum("step").alias("step")).withColumn("hour", hour)
    hourly = changes.groupBy("hour").agg(F.sum("step").alias("step"), F.max("at").alias("last"))
    # An end on the hour leaves no session open in it.
    until = F.date_trunc("hour", F.max("last") - F.expr("interval 1 microsecond"))
    hours = hourly.agg(F.min("hour").alias("lo"), until.alias("hi")).filter("lo is not null").select(F.explode(F.sequence("lo", "hi", F.expr("interval 1 hour"))).alias("hour"))
    before = F.sum(F.coalesce("step", F.lit(0))).over(Window.orderBy("hour").rowsBetween(Window.unboundedPreceding, -1))
    opening = hours.join(hourly.drop("last"), "hour", "left").select("hour", F.col("hour").alias("at"), F.coalesce(before, F.lit(0)).alias("step"))
    # The sessions open before the hour are one more step at its first instant.
    instants = changes.join(hours, "hour", "left_semi").select("hour", "at", "step").unionByName(opening).groupBy("hour", "at").agg(F.sum("step").alias("step"))
    open_now = instants.withColumn("open", F.sum("step").over(Window.partitionBy("hour").orderBy("at")))
    return open_now.groupBy("hour").agg(F.max("open").alias("peak_sessions"))


def weekly_visitor_sketches(visits: DataFrame, log2_buckets: int = 14) -> DataFrame:
    """One HyperLogLog sketch of the visitors of each week and channel: (week_start, channel_grouping, sketch)."""
    return visits.groupBy("week_start", "channel_grouping").agg(F.hll_sketch_agg("blended_user_id", log2_buckets).alias("sketch"))


def visitors_of_week_ranges(sketches: DataFrame) -> DataFrame:
    """Distinct visitors of each channel from any of its weeks to any later one, from the weekly sketches.

    Each first week merges the later sketches one by one. The rows grow with the square of the
    weeks, not with the visits.
    """
    later = sketches.select(F.col("channel_grouping").alias("_channel"), F.col("week_start").alias("last_week"), "sketch")
    same_channel = F.col("channel_grouping").eqNullSafe(F.col("_channel"))
    ranges = sketches.select("channel_grouping", F.col("week_start").alias("first_week")).join(later, same_channel & (F.col("first_week") <= F.col("last_week")))
    so_far = Window.partitionBy("channel_grouping", "first_week").orderBy("last_week")
    return ranges.withColumn("_merged", F.hll_union_agg("sketch").over(so_far)).select(
        "channel_grouping", "first_week", "last_week", F.hll_sketch_estimate("_merged").alias("approx_visitors")
    )
