"""Visit patterns, the A/B test and visitor sketches against direct counts."""

from __future__ import annotations

import datetime as dt
import re
from collections import Counter
from itertools import combinations
from statistics import NormalDist

import pytest
from pyspark.sql import functions as F

from meterwise.operators.identity import ab_test_results, visit_path_patterns, visit_steps, visitor_sessions
from meterwise.plans import funnel, identity

START = dt.datetime(2024, 3, 1)


def test_steps_of_visits(spark):
    # Made-up visits: one visitor, who comes back after exactly half an hour without an event.
    urls = ["https://a.test", "https://a.test/p?q=1", "/plain?x", None, "https://a.test/x/#y"]
    minutes = [0, 10, 20, 25, 55]
    rows = [("v", f"{m:03}", START + dt.timedelta(minutes=m), "sign_up" if u is None else "website_page", u) for m, u in zip(minutes, urls)]
    table = spark.createDataFrame(rows + rows[:2], "mapped_visitor_id string, event_id string, received_at timestamp, event string, url string")
    assert [r.steps for r in visit_steps(table).orderBy("session_number").collect()] == [["/", "/p", "/plain?x", "sign_up"], ["/x/"]]


def attributed(spark, rows):
    """Made-up events (visitor, minute, id, event, device) in the shape of attributed events."""
    schema = "mapped_visitor_id string, event_id string, event_uuid string, received_at timestamp, event string, anonymous_id string"
    at = [None if r[1] is None else START + dt.timedelta(minutes=r[1]) for r in rows]
    return spark.createDataFrame([(v, t and f"{t}_{i}", i, t, event, device) for t, (v, _, i, event, device) in zip(at, rows)], schema)


def test_sessions_of_odd_events(spark):
    rows = [
        ("v", 0, "a", "website_page", "d1"), ("v", 0, "a", None, "d2"), ("v", 0, "a", None, "d2"),  # copies that differ
        ("v", 29, "b", "sign_up", None), ("v", 31, "a", "website_page", "d1"), ("v", 61, "c", "sign_up", "d3"),
        ("v", None, "x", "sign_up", "d4"), ("v", None, "y", "website_page", "d5"),  # without a time they are one event
        ("w", 31, "a", "sign_up", None),
    ]
    found = visitor_sessions(attributed(spark, rows)).orderBy("mapped_visitor_id", "session_number").collect()
    at = lambda m: START + dt.timedelta(minutes=m)
    assert [tuple(r) for r in found] == [
        ("v", 1, None, None, 1, 1, 2), ("v", 2, at(0), at(31), 3, 2, 2), ("v", 3, at(61), at(61), 1, 0, 1), ("w", 1, at(31), at(31), 1, 0, 0),
    ]
    assert visitor_sessions(attributed(spark, rows).limit(0)).collect() == []


def test_sessions_spread_events_without_their_long_ids(spark):
    plan = visitor_sessions(attributed(spark, [("v", 0, "a", "sign_up", "d")]))._jdf.queryExecution().executedPlan().toString()
    dealt = re.findall(r"Exchange hashpartitioning\((.*?), \d+\)", re.sub(r"#\d+L?", "", plan))
    assert dealt[-1].startswith("mapped_visitor_id, received_at, ")  # so a visitor's busy half hour is not one task
    assert not any("event_id" in keys for keys in re.findall(r"keys=\[(.*?)\]", plan))


def test_steps_of_odd_events(spark):
    rows = [
        ("v", 31, "a", "late", None), ("v", 0, "b", "second", None), ("v", 0, "a", "first", None), ("v", 0, "a", "other", None),  # copies that differ
        ("v", 29, "z", None, None), ("v", 31, "a", "late", None), ("v", 61, "c", "next", None),
        ("v", None, "x", "timeless", None), ("v", None, "y", "undated", None),  # without a time they are one event
        ("w", 0, "a", "first", None),
    ]
    table = attributed(spark, rows).withColumn("url", F.lit(None).cast("string"))
    found = visit_steps(table).orderBy("mapped_visitor_id", "session_number").collect()
    assert [tuple(r) for r in found] == [("v", 1, ["timeless"]), ("v", 2, ["first", "second", None, "late"]), ("v", 3, ["next"]), ("w", 1, ["first"])]
    assert visit_steps(table.limit(0)).collect() == []
    plan = visit_steps(table)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 2  # events by visitor and slot, then slots by visitor


def counted(visits, percent=1):
    """Every pattern of two to four steps, by listing all of them for each visit."""
    long = [v for v in visits if len(v) > 1]
    found = Counter(p for v in long for p in {p for n in (2, 3, 4) for p in combinations(v, n)})
    return {(" > ".join(p), len(p), n, n / len(long)) for p, n in found.items() if n * 100 >= percent * len(long)}


def test_patterns_equal_a_count_of_all(spark):
    visits = [["a", "b", "a", "c"], ["a", "a"], ["b"], ["c", "b", "a"], ["a", "b"], []] + [["a", "b", "c"]] * 5 + [["x", "y"]] * 93
    table = spark.createDataFrame([(v,) for v in visits], "steps array<string>")
    for percent in (1, 3, 7):
        assert {tuple(r) for r in visit_path_patterns(table, percent).collect()} == counted(visits, percent)
    assert visit_path_patterns(table.limit(0)).collect() == []


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_patterns_of_the_tables(spark, request, which):
    data_dir = request.getfixturevalue(which)
    visits = [r.steps for r in visit_steps(identity.attribute_events(spark, data_dir)).collect()]
    assert sum(map(len, visits)) == sum(r.events for r in identity.visitor_sessions(spark, data_dir).select("events").collect())
    if max(map(len, visits)) < 60:
        assert {tuple(r) for r in identity.visit_path_patterns(spark, data_dir).collect()} == counted(visits)


def test_variants(spark):
    # Made-up visitors: (variant, pays before, pays after) of their first named event.
    people = [("control", False, i < 10) for i in range(40)] + [("b", True, i < 15) for i in range(30)] + [("c", False, False)] * 3
    rows = []
    for n, (variant, before, after) in enumerate(people):
        at = lambda m: START + dt.timedelta(minutes=m)
        rows += [(str(n), "1", "open", at(0), ""), (str(n), "2", "open", at(5), variant), (str(n), "3", "open", at(5), "z"), (str(n), "4", "open", at(9), "late")]
        rows += [(str(n), "5", "payment_submitted", at(4), None)] * before + [(str(n), "6", "payment_submitted", at(5), None)] * after
    rows += [("none", "7", "payment_submitted", START, None)]
    schema = "mapped_visitor_id string, id string, event string, received_at timestamp, first_ab_test string"
    table = spark.createDataFrame(rows + rows[:9], schema)
    found = {r.variant: tuple(r)[1:] for r in ab_test_results(table).collect()}

    def p_value(x, n, y=10, m=40):
        pooled = (x + y) / (n + m)
        return 2 * NormalDist().cdf(-abs(x / n - y / m) / (pooled * (1 - pooled) * (1 / n + 1 / m)) ** 0.5)

    assert found["control"] == (40, 10, 0.25, None, None)
    assert found["b"] == pytest.approx((30, 15, 0.5, 1.0, p_value(15, 30)))
    assert found["c"] == pytest.approx((3, 0, 0.0, -1.0, p_value(0, 3)))
    assert {r.variant: (r.relative_lift, r.p_value) for r in ab_test_results(table, "absent").collect()} == dict.fromkeys("bc", (None, None)) | {"control": (None, None)}
    # No conversion on either side leaves nothing to test.
    unpaid = {r.variant: (r.relative_lift, r.p_value) for r in ab_test_results(table.filter("event = 'open'")).collect()}
    assert set(unpaid.values()) == {(None, None)}


def test_visitors_of_any_range_of_weeks(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    weeks: dict = {}
    for r in funnel.weekly_visits(spark, data_dir).collect():
        weeks.setdefault(r.channel_grouping, {}).setdefault(r.week_start, set()).add(r.blended_user_id)
    exact = {}
    for channel, of_week in weeks.items():
        for first in of_week:
            seen = set()
            for last in sorted(w for w in of_week if w >= first):
                seen |= of_week[last]
                exact[channel, first, last] = len(seen)
    found = {(r.channel_grouping, r.first_week, r.last_week): r.approx_visitors for r in funnel.visitor_sketches(spark, data_dir).collect()}
    assert found.keys() == exact.keys()
    assert all(abs(found[k] - n) <= (2 if n < 40 else 0.05 * n) for k, n in exact.items())
