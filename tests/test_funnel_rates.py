"""The funnel dashboard: hand-worked weeks, and agreement with the single conversion counts."""

from __future__ import annotations

import datetime as dt

import pytest

from meterwise.operators import funnel as ops
from meterwise.plans import funnel

SUNDAY = dt.date(2024, 3, 3)
CONTACTS = (
    "contact_id bigint, created_at timestamp, email string, user_id bigint, " + ", ".join(f"{s}_ms string" for s in ops.STAGES)
    + ", deals array<struct<deal_id: bigint, deal_created_at: timestamp, is_deleted: boolean>>"
)


def at(day: int) -> dt.datetime:
    return dt.datetime(2024, 3, day, 12)


def contact(number: int, deals=None, email="a@firm.test", created=4, **stages: int):
    """A made-up contact of user ``number`` that reached ``stages`` on days of March."""
    millis = [str(int((at(stages[s]) - dt.datetime(1970, 1, 1)).total_seconds() * 1000)) if s in stages else None for s in ops.STAGES]
    return (number, at(created), email, number, *millis, deals)


def dashboard(spark, visitors, contacts, freemail=(True, False)):
    visits = spark.createDataFrame([(SUNDAY, SUNDAY, c, v) for c, v in visitors], "pageview_date date, week_start date, channel_grouping string, blended_user_id string")
    people = ops.contact_lifecycle(spark.createDataFrame(contacts, CONTACTS), keep=["deals"])
    return {r["channel_grouping"]: r for r in ops.funnel_conversion_rates(visits, ops.filter_contacts(people, freemail)).collect()}


def test_hand_worked_week(spark):
    visitors = [("Email", str(n)) for n in range(1, 9)] + [("Direct", "1"), ("Display", "99"), (None, "2")]
    contacts = [
        contact(1, lead=5, mql=6, sql=7, opportunity=9, customer=12, deals=[(70, at(6), False), (71, at(6), True), (70, at(6), False)]),
        contact(2, lead=5, pql=6),
        contact(3, sql=5, deals=[(70, at(6), False), (72, at(5), None)]),
        contact(4, lead=5, created=2),  # created before the week
        contact(5, opportunity=8, customer=8, deals=[(73, at(7), False), (74, at(9), False)]),  # deal 74 is younger than both stages
        contact(6, lead=5, email="b@gmail.com"),
        contact(500, lead=5),  # never visited
    ]
    found = dashboard(spark, visitors, contacts)
    email = found["Email"].asDict()
    assert {k: v for k, v in email.items() if isinstance(v, int)} == {
        "visitors": 8, "leads": 3, "mqls": 1, "pqls": 1, "mqls_plus_pqls": 2, "sql_leads": 1, "sql_non_leads": 1, "sql_contacts": 2,
        "sql_deals": 1, "opps_from_sqls": 1, "opps_from_other_pathways": 1, "customer_deals_from_opps": 3, "customer_deals_from_other_pathways": 0,
    }
    rates = {k: v for k, v in email.items() if k.endswith("_rate")}
    assert rates == {
        "lead_conversion_rate": 3 / 8, "mql_conversion_rate": 1 / 3, "pql_conversion_rate": 1 / 3, "sql_lead_conversion_rate": 1 / 3,
        "sql_direct_conversion_rate": 1 / 8, "opp_conversion_rate": 1.0, "customer_deal_conversion_rate": 3.0,
    }
    assert dashboard(spark, visitors, contacts, freemail=(False,))["Email"]["leads"] == 2
    # No conversions: counts are missing, not zero, and so are their rates.
    for channel in ("Display", None):
        assert found[channel]["visitors"] == 1
        assert all(v is None for k, v in found[channel].asDict().items() if k not in ("week_start", "channel_grouping", "visitors"))


def test_zero_denominator_gives_no_rate(spark):
    found = dashboard(spark, [("Email", "5")], [contact(5, opportunity=8, customer=9, deals=[(73, at(7), False)])])["Email"]
    assert (found["opps_from_sqls"], found["opps_from_other_pathways"], found["customer_deals_from_opps"]) == (0, 1, 1)
    assert found["customer_deal_conversion_rate"] is None and found["opp_conversion_rate"] is None


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_counts_equal_the_single_reports(spark, request, which):
    data_dir = request.getfixturevalue(which)
    rows = {(r["week_start"], r["channel_grouping"]): r for r in funnel.funnel_conversion_rates(spark, data_dir).collect()}
    visitors = {(r["week_start"], r["channel_grouping"]): r["unique_users"] for r in funnel.weekly_unique_visitors(spark, data_dir).collect()}
    assert {k: r["visitors"] for k, r in rows.items()} == visitors
    reports = [
        (funnel.sales_qualified_conversions, {"sql_leads": "sql_leads", "sql_non_leads": "sql_non_leads", "sql_contacts": "sql_contacts"}),
        (funnel.sales_qualified_deals, {"sql_deals": "sql_deals"}),
        (funnel.opportunity_conversions, {"opps_from_sqls": "opps_from_sqls", "opps_from_other_pathways": "opps_from_other_pathways"}),
        (funnel.customer_deal_conversions, {"from_opp_stage": "customer_deals_from_opps", "from_other_pathways": "customer_deals_from_other_pathways"}),
    ]
    for report, names in reports:
        want = {(r["week_start"], r["channel_grouping"]): r for r in report(spark, data_dir).collect() if r["channel_grouping"] is not None}
        for key, row in rows.items():
            for theirs, ours in names.items():
                assert row[ours] == (want[key][theirs] if key in want else None), (key, ours)
    stages = {(r["week_start"], r["channel_grouping"], r["stage"]): r["contacts"] for r in funnel.stage_conversions(spark, data_dir).collect()}
    for (week, channel), row in rows.items():
        for stage in ("lead", "mql", "pql"):
            assert row[f"{stage}s"] == (stages.get((week, channel, stage)) if channel is not None else None)


def test_stage_text_beyond_the_range_of_instants(spark):
    row = (1, at(4), "a@b.test", 1, "99999999999999999", "-99999999999999999", "1709553600000", *[None] * 6, None)
    found = ops.contact_lifecycle(spark.createDataFrame([row], CONTACTS)).collect()[0]
    assert (found["lead_at"], found["mql_at"]) == (None, None) and found["pql_at"] is not None
