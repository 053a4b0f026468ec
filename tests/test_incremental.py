"""Day-by-day jobs: stopping after some days and resuming, or merging days again,
must end with exactly the table of the batch SQL over all days."""

from __future__ import annotations

import datetime as dt
import os
import uuid
from pathlib import Path

import pytest
from pyspark.sql import functions as F

import meterwise.plans.incremental as incremental
from meterwise.sources.tables import read_table
from meterwise.streaming.daily import _day_batches, alias_map_incremental, subscription_current_state
from tests.compare import duck, rows_of_duck

SQL_DIR = Path(incremental.__file__).parent
DAY_COLUMN = {"subscription_current_state": ("subscription_snapshots", "dt"),
              "alias_map_incremental": ("alias_calls", "received_at")}


def _middle_day(spark, data_dir: str, name: str) -> dt.date:
    table, col = DAY_COLUMN[name]
    days = read_table(spark, data_dir, table, [col]).select(F.to_date(col).alias("day")).dropna()
    lo, hi = days.agg(F.min("day"), F.max("day")).first()
    return lo + (hi - lo) / 2


def _expected(data_dir: str, name: str):
    return rows_of_duck(duck(data_dir), (SQL_DIR / f"{name}.sql").read_text())


def test_batches_are_bounded_by_rows():
    day = lambda d: dt.date(2024, 1, d)
    rows = {day(1): 3, day(2): 3, day(3): 1, day(5): 9, day(6): 1}
    assert _day_batches(rows, None, 6) == [[day(1), day(2)], [day(3)], [day(5)], [day(6)]]
    assert _day_batches({d: n for d, n in rows.items() if d > day(2)}, 2, None) == [[day(3)], [day(5), day(6)]]


SNAPSHOTS = "dt date, account_id string, subscription_id string, subscription_state string, trial_status string, mrr int, arr int"


def test_late_snapshots_are_merged(spark, scratch):
    """Rows that arrive later for the last merged day, and for an older day, appear after the next run."""
    state = os.path.join(scratch, f"late-{uuid.uuid4().hex}")
    day = lambda d: dt.date(2024, 1, d)
    row = lambda d, subscription, arr=1: (day(d), "a", subscription, "active", "paying", 1, arr)
    run = lambda rows: {r.subscription_id: (r.latest_dt, r.arr) for r in subscription_current_state(
        spark, spark.createDataFrame(rows, SNAPSHOTS), state, batch_days=2).collect()}
    first = [row(1, "s1"), row(2, "s1"), row(5, "s2")]
    assert run(first) == {"s1": (day(2), 1), "s2": (day(5), 1)}
    late = [row(5, "s3"), row(1, "s4"), row(2, "s1", arr=9), row(1, "s2", arr=9)]
    assert run(first + late) == {"s1": (day(2), 9), "s2": (day(5), 1), "s3": (day(5), 1), "s4": (day(1), 1)}
    assert run(first + late) == {"s1": (day(2), 9), "s2": (day(5), 1), "s3": (day(5), 1), "s4": (day(1), 1)}


def test_late_alias_calls_are_merged(spark, scratch):
    state = os.path.join(scratch, f"late-{uuid.uuid4().hex}")
    at = lambda d: dt.datetime(2024, 1, d)
    run = lambda rows: {r.alias: (r.mapped_visitor_id, r.first_seen_at) for r in alias_map_incremental(
        spark, [(spark.createDataFrame(rows, "previous_id string, user_id string, received_at timestamp"), "previous_id")], state).collect()}
    first = [("b", "c", at(3)), ("a", "b", at(5))]
    assert run(first)["a"] == ("c", at(5))
    # An earlier call arrives late: b was z's first, and a follows it.
    found = run([*first, ("b", "z", at(1)), ("e", "a", at(5))])
    assert (found["a"], found["b"], found["e"]) == (("z", at(5)), ("z", at(1)), ("z", at(5)))
