"""Marketing funnel jobs over web sessions, attribution, page views and CRM contacts."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from meterwise.operators import funnel as ops
from meterwise.session import use_utc
from meterwise.sources.sinks import overwrite_table
from meterwise.sources.tables import read_table

# Table that visitor_sketches rebuilds in full on each run.
SKETCH_TABLE = "weekly_visitor_sketches"

STAGE_TEXT = [f"{s}_ms" for s in ops.STAGES]


def _bots(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.bot_visitors(read_table(spark, data_dir, "web_page_views", ["anonymous_id", "context_user_agent"]))


def _channels(spark: SparkSession, data_dir: str) -> DataFrame:
    attribution = read_table(
        spark, data_dir, "visitor_attribution", ["blended_user_id", "referrer_source", "referrer_medium"]
    )
    return ops.channel_grouping(attribution)


def _visits(spark: SparkSession, data_dir: str, visits: Callable[..., DataFrame] = ops.weekly_visits) -> DataFrame:
    use_utc(spark)
    sessions = read_table(
        spark, data_dir, "web_sessions", ["session_start_tstamp", "blended_user_id", "anonymous_id", "first_event"]
    )
    return visits(sessions, _channels(spark, data_dir), _bots(spark, data_dir))


def _contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "crm_contacts", ["contact_id", "created_at", "email", "user_id", *STAGE_TEXT])


def _lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return ops.contact_lifecycle(_contacts(spark, data_dir))


def _deals(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.contact_deals(read_table(spark, data_dir, "crm_contacts", ["contact_id", "deals"]))


def bot_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Device ids of website visitors whose user agent marks a bot or uptime monitor."""
    return _bots(spark, data_dir)


def channel_grouping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each visitor attribution row with its marketing channel."""
    return _channels(spark, data_dir)


def weekly_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct website-visit days per visitor, Sunday week and channel, bots excluded."""
    return _visits(spark, data_dir)


def weekly_unique_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct non-bot website visitors per Sunday week and channel."""
    return ops.weekly_unique_visitors(_visits(spark, data_dir))


def approx_weekly_unique_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct non-bot visitors per Sunday week and channel, for large dashboards."""
    return ops.approx_weekly_unique_visitors(_visits(spark, data_dir, ops.website_visits))


def contact_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """CRM contacts with email domain, freemail flag and nine lifecycle stage times."""
    return _lifecycle(spark, data_dir)


def freemail_filtered_contacts(spark: SparkSession, data_dir: str, freemail: tuple[bool, ...] = (False,)) -> DataFrame:
    """Parsed contacts whose freemail flag is among the selected values (business addresses by default)."""
    return ops.filter_contacts(_lifecycle(spark, data_dir), freemail).select("contact_id", "email_domain", "is_freemail")


def stage_conversions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per week and channel, distinct contacts reaching lead, MQL and PQL after visiting."""
    return ops.stage_conversions(_visits(spark, data_dir), _lifecycle(spark, data_dir))


def sales_qualified_conversions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per week and channel, contacts becoming sales-qualified after visiting, leads first or not."""
    return ops.sales_qualified_conversions(_visits(spark, data_dir), _lifecycle(spark, data_dir))


def sales_qualified_deals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per week and channel, undeleted deals of contacts who became sales-qualified after visiting."""
    return ops.sales_qualified_deals(_visits(spark, data_dir), _lifecycle(spark, data_dir), _deals(spark, data_dir))


def opportunity_conversions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per week and channel, undeleted deals reaching opportunity after a visit, by pathway."""
    return ops.opportunity_conversions(_visits(spark, data_dir), _lifecycle(spark, data_dir), _deals(spark, data_dir))


def customer_deal_conversions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per week and channel, deals won as customers after a visit, by the stage the contact came through."""
    return ops.customer_deal_conversions(_visits(spark, data_dir), _lifecycle(spark, data_dir), _deals(spark, data_dir))


def funnel_conversion_rates(spark: SparkSession, data_dir: str, freemail: tuple[bool, ...] = (True, False)) -> DataFrame:
    """The weekly marketing funnel dashboard per channel, over contacts whose freemail
    flag is among the selected values (all by default)."""
    columns = ["contact_id", "created_at", "email", "user_id", *STAGE_TEXT, "deals"]
    contacts = ops.contact_lifecycle(read_table(spark, data_dir, "crm_contacts", columns), keep=["deals"])
    return ops.funnel_conversion_rates(_visits(spark, data_dir), ops.filter_contacts(contacts, freemail))


def lead_cohort_conversion(spark: SparkSession, data_dir: str, freemail: tuple[bool, ...] = (False,)) -> DataFrame:
    """Per month of becoming a lead, how many business contacts reach each later stage."""
    return ops.lead_cohort_conversion(ops.filter_contacts(_lifecycle(spark, data_dir), freemail))


def peak_concurrent_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Most web sessions open at once in each hour, for capacity planning."""
    use_utc(spark)
    return ops.peak_concurrent_sessions(read_table(spark, data_dir, "web_sessions", ["session_start_tstamp", "session_end_tstamp"]))


def visitor_sketches(spark: SparkSession, data_dir: str, table: str = SKETCH_TABLE) -> DataFrame:
    """Distinct visitors per channel for any range of weeks, answered from stored weekly summaries."""
    overwrite_table(ops.weekly_visitor_sketches(_visits(spark, data_dir, ops.website_visits)), table)
    return ops.visitors_of_week_ranges(spark.table(table))
