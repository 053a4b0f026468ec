"""Session facts: a hand-worked session with all its lookups, and one row per session
picked from the full facts table by brute force."""

from __future__ import annotations

import datetime as dt

import pytest

from meterwise.operators import ledger as ops
from meterwise.plans import ledger

AS_OF = dt.datetime(2025, 1, 1)


def _sort_key(row):
    # Latest published_at first (NULL last), then greatest event id (NULL last).
    t, e = row["published_at"], row["event_uuid"]
    return (t is not None, t or dt.datetime.min, e is not None, e or "")


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_one_row_per_session_is_latest_event(spark, request, which):
    data_dir = request.getfixturevalue(which)
    full = ledger.session_facts(spark, data_dir, as_of=AS_OF).collect()
    one = ledger.session_facts(spark, data_dir, as_of=AS_OF, one_row_per_session=True)
    assert one.columns == ledger.session_facts(spark, data_dir, as_of=AS_OF).columns
    got = one.collect()
    by_session: dict = {}
    for r in full:
        by_session.setdefault(r["session_uuid"], []).append(r)
    assert sorted(map(str, by_session), key=str) == sorted((str(r["session_uuid"]) for r in got), key=str)
    for r in got:
        best = max(_sort_key(c) for c in by_session[r["session_uuid"]])
        assert _sort_key(r) == best
        assert r in by_session[r["session_uuid"]]


def test_hand_worked_session(spark):
    at = lambda hour: dt.datetime(2024, 5, 1, hour)
    make = spark.createDataFrame
    events = [
        ("e1", at(1), "sub", "work", "s1", "p1", "panel", "SESSION_LAUNCHED", 10, 10, "live", 60, None, None),
        ("e2", at(3), "sub", "work", "s1", "p1", None, "SESSION_CONCLUDED", 0, -10, "live", 55, "done", "COMPLETED"),
        ("e3", at(2), "sub", "work", "s2", "p2", "panel", "SESSION_LAUNCHED", 7, 7, "live", 30, None, None),
    ]
    kinds = {"published_at": "timestamp", "point_cost_for_event": "bigint", "point_hold_for_event": "bigint", "session_duration": "bigint"}
    reconciled = make(events, ", ".join(f"{c} {kinds.get(c, 'string')}" for c in ops.RECONCILED_COLUMNS))
    account = "0010000000000A1"
    facts = ops.session_facts(
        reconciled,
        make([("e1", "acc"), ("e2", "acc"), ("e2", "acc"), ("e3", "gone")], "event_uuid string, account_uuid string"),
        make(
            [(1, "s1", 5, 50, "r", "completed", False, at(0)), (2, "s1", 5, 50, "r", "expired", True, at(0))],
            "session_id bigint, session_uid string, account_id bigint, study_id bigint, reference_id string, state string, is_deleted boolean, created_at timestamp",
        ),
        make([(1, 61.5, "1m2s")], "session_id bigint, video_duration_sec double, video_length string"),
        AS_OF,
        make([(8, 50, 30, False), (9, 50, 45, False), (10, 50, 90, True)], "schedule_id bigint, study_id bigint, duration_minutes int, is_deleted boolean"),
        make(
            [(5, "acc", "Firm", account + "XYZ", False), (6, "gone", "Old", account, True)],
            "account_id bigint, account_uuid string, name string, crm_account_id string, is_deleted boolean",
        ),
        make(
            [(account + "QQQ", "Firm Ltd", None, '<a href="https://crm.test/0010000000000B2">Top</a>', False),
             ("0010000000000B2AAA", "Top Ltd", None, None, False), ("0010000000000A1ZZZ", "Unsure", None, None, None)],
            "crm_account_id string, name string, parent_account_id string, parent_link string, is_deleted boolean",
        ),
    )
    found = {r["event_uuid"]: r for r in facts.collect()}
    assert found.keys() == {"e2", "e3"}
    one, two = found["e2"], found["e3"]
    assert (one["reconciled_point_cost"], one["adjusted_point_hold"], one["session_state"]) == (10, 0, "COMPLETED")
    assert (one["session_id"], one["study_duration"], one["video_length"], one["app_session_state"]) == (1, "45 Minutes", "1m2s", "completed")
    assert (one["account_name"], one["crm_account_name"], one["parent_account_name"]) == ("Firm", "Firm Ltd", "Top Ltd")
    assert (two["account_uuid"], two["account_name"], two["crm_account_name"], two["study_found"]) == ("gone", None, None, False)


@pytest.mark.parametrize("job", [ledger.session_lifecycle, ledger.session_settlement, ledger.session_credit_states])
def test_jobs_read_the_stored_ledger(spark, small_dir, job):
    ledger.session_reconcile(spark, small_dir)
    stored = job(spark, small_dir, table=ledger.RECONCILED_TABLE)
    assert "ledger_events" not in stored._jdf.queryExecution().toString()
    assert sorted(map(str, stored.collect())) == sorted(map(str, job(spark, small_dir).collect()))
