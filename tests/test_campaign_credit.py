"""Markov credit of campaigns against removal worked out path by path."""

from __future__ import annotations

import datetime as dt

import pytest

from meterwise.operators.identity import campaign_markov_credit, campaign_moves

SCHEMA = "mapped_visitor_id string, event_id string, event string, utm_campaign string, received_at timestamp"


def events(paths):
    """Made-up visits: one visitor for each path, who pays at its end if it ends with '+'."""
    rows = []
    for visitor, path in enumerate(paths):
        for n, step in enumerate(path.split()):
            at = dt.datetime(2024, 1, 1) + dt.timedelta(minutes=n)
            rows.append((str(visitor), f"{at:%H:%M}_{visitor}", "payment_submitted" if step == "+" else "website_page", None if step == "+" else step, at))
    return rows


def chance(paths, without=None):
    """Chance to convert, by repeated steps through the chain of moves."""
    moves = {}
    for path in paths:
        steps = path.split("+")[0].split()
        for a, b in zip(["start", *steps], [*steps, "+" if "+" in path else "-"]):
            moves.setdefault(a, []).append(b)
    reach = dict.fromkeys(moves, 0.0)
    for _ in range(500):
        reach = {a: sum(1.0 if b == "+" else 0.0 if b in ("-", without) else reach[b] for b in to) / len(to) for a, to in moves.items()}
    return reach["start"]


def test_credit_equals_removal_of_each_campaign(spark):
    paths = ["a b +", "a", "b a a c +", "c b", "c +", "b b b", "a c b +", "d"]
    seen = [p.replace("a", " A ") for p in paths] + ["+ a", "+"]  # those who met no campaign before paying have no path
    rows = events(seen)
    found = {r.campaign: r for r in campaign_markov_credit(campaign_moves(spark.createDataFrame(rows + rows[:4], SCHEMA))).collect()}
    effects = {c: 1 - chance(paths, c) / chance(paths) for c in "abcd"}
    assert chance(paths) == pytest.approx(4 / 8)
    assert {c: r.removal_effect for c, r in found.items()} == pytest.approx(effects, abs=1e-9)
    assert {c: r.credited_conversions for c, r in found.items()} == pytest.approx({c: 4 * e / sum(effects.values()) for c, e in effects.items()}, abs=1e-9)


def test_no_conversion_and_no_visits(spark):
    table = spark.createDataFrame(events(["a b", "b"]), SCHEMA)
    assert {tuple(r) for r in campaign_markov_credit(campaign_moves(table)).collect()} == {("a", 0.0, 0.0), ("b", 0.0, 0.0)}
    assert campaign_markov_credit(campaign_moves(table.limit(0))).collect() == []
