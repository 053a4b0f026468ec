"""Approximate reports against the exact counts, with the errors that their readers accept."""

from __future__ import annotations

import pytest

from meterwise.plans import funnel, geo, usage
from meterwise.sources.tables import read_table


def _near(estimate: int, exact: int) -> bool:
    return abs(estimate - exact) <= (2 if exact < 40 else 0.05 * exact)


@pytest.fixture(scope="module")
def large_dir(data_root) -> str:
    return f"{data_root}/sf0.1"


def test_weekly_unique_visitors(spark, large_dir):
    key = lambda r: (r["week_start"], r["channel_grouping"])
    exact = {key(r): r["unique_users"] for r in funnel.weekly_unique_visitors(spark, large_dir).collect()}
    found = {key(r): r["approx_unique_users"] for r in funnel.approx_weekly_unique_visitors(spark, large_dir).collect()}
    assert found.keys() == exact.keys()
    assert all(_near(found[k], n) for k, n in exact.items())


def test_country_weekly_visitors(spark, large_dir):
    key = lambda r: (r["week_start"], r["country_code"], r["page_views"])
    exact = {key(r): r["visitors"] for r in geo.country_weekly_visitors(spark, large_dir).collect()}
    found = {key(r): r["approx_visitors"] for r in geo.approx_country_weekly_visitors(spark, large_dir).collect()}
    assert found.keys() == exact.keys()
    assert all(_near(found[k], n) for k, n in exact.items())


def test_usage_percentiles(spark, small_dir):
    values: dict = {}
    for r in read_table(spark, small_dir, "usage_hours", ["timestamp_hour", "usage_total"]).collect():
        if r["usage_total"] is not None:
            values.setdefault(r["timestamp_hour"].date().replace(day=1), []).append(r["usage_total"])
    rows = usage.approx_usage_percentiles(spark, small_dir).collect()
    assert {r["month"]: r["rows"] for r in rows} == {month: len(v) for month, v in values.items()}
    for r in rows:
        of_month = values[r["month"]]
        for q, name in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            assert r[name] in of_month
            below = sum(v < r[name] for v in of_month)
            upto = sum(v <= r[name] for v in of_month)
            slack = 0.01 * len(of_month) + 1
            assert below - slack <= q * len(of_month) <= upto + slack
