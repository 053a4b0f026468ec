"""Day-by-day jobs that keep current-state tables up to date from the raw tables.

Each takes a state folder (shared storage; by default a fresh folder under the
session's checkpoint root) that holds its tables and its last merged day, so a
rerun with the same folder resumes after that day.

A run merges whole days in batches of at most ``batch_days`` days and about
``batch_rows`` input rows, so catching up on a long backlog takes few batches
while a day-by-day schedule (``batch_days=1``) merges each new day alone.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from meterwise.plans.identity import _edge_sources
from meterwise.session import run_folder, use_utc
from meterwise.sources.tables import read_table
from meterwise.streaming import daily

# Input rows per catch-up batch: enough to keep a large cluster busy, small
# enough that one batch's shuffle and rewrite stay bounded.
BATCH_ROWS = 500_000_000


def subscription_current_state(spark: SparkSession, data_dir: str, state_dir: str | None = None,
                               batch_days: int | None = 366, through: dt.date | None = None,
                               batch_rows: int | None = BATCH_ROWS) -> DataFrame:
    """One current-state row per subscription, merged from snapshot days as they arrive."""
    use_utc(spark)
    cols = ["dt", "account_id", "subscription_id", "subscription_state", "trial_status", "mrr", "arr"]
    snapshots = read_table(spark, data_dir, "subscription_snapshots", cols)
    folder = state_dir or run_folder(spark, "subscription_current_state")
    return daily.subscription_current_state(spark, snapshots, folder, batch_days, through, batch_rows)


def alias_map_incremental(spark: SparkSession, data_dir: str, state_dir: str | None = None,
                          batch_days: int | None = 366, through: dt.date | None = None,
                          batch_rows: int | None = BATCH_ROWS) -> DataFrame:
    """The alias -> visitor mapping table kept current by merging calls in batches of days."""
    use_utc(spark)
    folder = state_dir or run_folder(spark, "alias_map_incremental")
    return daily.alias_map_incremental(
        spark, _edge_sources(spark, data_dir), folder, batch_days, through, batch_rows=batch_rows
    )
