"""Day-by-day merges: tables brought up to date one batch of whole UTC days at a time.

Each job records how many input rows of each day it has merged, after the batch's tables
are written. The next run merges the days that have more rows by then: new days, and
earlier ones for which rows arrived late. The merges are built from combinations that
don't depend on order or repetition (greatest, least), so merging a day twice, or days
out of order, leaves the same table, and a stop between a table write and the progress
mark only makes the next run repeat that batch.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterwise.operators import identity as identity_ops
from meterwise.streaming.state_tables import append_batch, latest, read_batches


def _day_batches(rows_of_day: dict[dt.date, int], batch_days: int | None, batch_rows: int | None) -> list[list[dt.date]]:
    """The days in order, cut into batches.

    A batch ends before it would span more than ``batch_days`` days or hold more
    than ``batch_rows`` rows (a single larger day is a batch on its own), so a
    catch-up over a long backlog runs few batches while every batch stays a
    bounded amount of work.
    """
    batches: list[list[dt.date]] = []
    held = 0
    for day, n in sorted(rows_of_day.items()):
        full = not batches or (
            (batch_days is not None and (day - batches[-1][0]).days >= batch_days)
            or (batch_rows is not None and held + n > batch_rows)
        )
        if full:
            batches.append([])
            held = 0
        batches[-1].append(day)
        held += n
    return batches


def run_day_batches(spark: SparkSession, days: DataFrame, state_dir: str, merge: Callable[[Column, int], None],
                    batch_days: int | None = 1, through: dt.date | None = None,
                    batch_rows: int | None = None) -> None:
    """Call ``merge(day_filter, number)`` for each pending batch of days, recording progress after each.

    ``days`` has one column ``day`` with one row per input row; ``through``
    stops after that day (to merge only what is complete). One count for each
    calendar day reaches the driver, never the rows.
    """
    path, schema = f"{state_dir.rstrip('/')}/progress", "day date, rows bigint"
    progress = read_batches(spark, path, schema)
    merged = {r["day"]: r["rows"] for r in latest(progress, "day").collect()}
    last = progress.agg(F.max("batch")).first()[0]
    days = days.filter(F.col("day").isNotNull() if through is None else F.col("day") <= F.lit(through))
    found = {r["day"]: r["count"] for r in days.groupBy("day").count().collect()}
    pending = {day: n for day, n in found.items() if day not in merged or merged[day] != n}
    for number, batch in enumerate(_day_batches(pending, batch_days, batch_rows), 0 if last is None else last + 1):
        merge(F.col("day").between(F.lit(batch[0]), F.lit(batch[-1])) & F.col("day").isin(batch), number)
        append_batch(spark.createDataFrame([(day, pending[day]) for day in batch], schema).coalesce(1), path, number)


# Winner among a subscription's snapshot rows: latest day, then greatest arr,
# mrr, subscription_state and trial_status, NULL lowest (as struct ordering does).
CURRENT_STATE_ORDER = ["dt", "arr", "mrr", "subscription_state", "trial_status"]


def _current_rows(rows: DataFrame) -> DataFrame:
    best = F.max(F.struct(*[F.col(c) for c in CURRENT_STATE_ORDER])).alias("_best")
    return rows.groupBy("account_id", "subscription_id").agg(best).select(
        "account_id", "subscription_id", *[F.col(f"_best.{c}").alias(c) for c in CURRENT_STATE_ORDER]
    )


def subscription_current_state(spark: SparkSession, snapshots: DataFrame, state_dir: str,
                               batch_days: int | None = 1, through: dt.date | None = None,
                               batch_rows: int | None = None) -> DataFrame:
    """Merge snapshot days into one current-state row per (account_id, subscription_id).

    The table lives in ``<state_dir>/current``. Each batch reduces its days to one row
    per subscription (a partial aggregate) and appends them; of a subscription's rows
    the greatest is the current one, whatever the order in which they were merged.
    """
    rows = snapshots.select("account_id", "subscription_id", *CURRENT_STATE_ORDER, F.col("dt").alias("day"))
    kinds = dict(rows.dtypes)
    schema = ", ".join(f"{c} {kinds[c]}" for c in ("account_id", "subscription_id", *CURRENT_STATE_ORDER))
    path = f"{state_dir.rstrip('/')}/current"

    def merge(in_batch: Column, number: int) -> None:
        append_batch(_current_rows(rows.filter(in_batch)), path, number)

    run_day_batches(spark, rows.select("day"), state_dir, merge, batch_days, through, batch_rows)
    return _current_rows(read_batches(spark, path, schema)).select(
        "account_id", "subscription_id", F.col("dt").alias("latest_dt"), "subscription_state", "trial_status",
        "mrr", "arr",
    )


def _parent_candidates(edges: DataFrame) -> DataFrame:
    """Per alias: its earliest (received_at, parent) link and first-seen time, still mergeable."""
    candidate = F.when(F.col("next_alias").isNotNull(), F.struct("received_at", "next_alias"))
    return edges.groupBy("alias").agg(F.min(candidate).alias("first_link"), F.min("received_at").alias("first_seen_at"))


def _merged_candidates(rows: DataFrame) -> DataFrame:
    return rows.groupBy("alias").agg(F.min("first_link").alias("first_link"), F.min("first_seen_at").alias("first_seen_at"))


def alias_map_incremental(spark: SparkSession, sources: list[tuple[DataFrame, str]], state_dir: str,
                          batch_days: int | None = 1, through: dt.date | None = None,
                          max_hops: int = identity_ops.MAX_HOPS, batch_rows: int | None = None) -> DataFrame:
    """Keep the alias -> visitor mapping current by merging calls one batch of UTC days at a time.

    ``sources`` are the tracked inputs with their child column, as for
    ``identity.alias_edges``. Each batch appends its edges' earliest parents to the
    table ``<state_dir>/parents``, where the least of an alias's rows counts. When all
    batches are merged, the mapping is resolved once by pointer doubling over that
    table, which has one row per alias however many calls there were, and the aliases
    whose mapping or first-seen time changed are appended to ``<state_dir>/mapping``. A
    later call can re-parent an alias and so move its descendants; they are among them.
    """
    root = state_dir.rstrip("/")
    parent_schema = "alias string, first_link struct<received_at: timestamp, next_alias: string>, first_seen_at timestamp"
    mapping_schema = "alias string, mapped_visitor_id string, first_seen_at timestamp"
    edges = identity_ops.alias_edges(sources).withColumn("day", F.to_date("received_at"))

    def merge(in_batch: Column, number: int) -> None:
        append_batch(_parent_candidates(edges.filter(in_batch)), f"{root}/parents", number)

    run_day_batches(spark, edges.select("day"), state_dir, merge, batch_days, through, batch_rows)
    stored = read_batches(spark, f"{root}/mapping", mapping_schema)
    run = (stored.agg(F.max("batch")).first()[0] or 0) + 1
    parents = _merged_candidates(read_batches(spark, f"{root}/parents", parent_schema))
    resolved = identity_ops.resolve_aliases(
        parents.select("alias", F.col("first_link.next_alias").alias("parent"), "first_seen_at"), max_hops
    )
    old = latest(stored, "alias")
    old = old.select(*(F.col(c).alias(f"_{c}") for c in old.columns))
    same = F.col("alias").eqNullSafe(F.col("_alias"))
    for c in ("mapped_visitor_id", "first_seen_at"):
        same = same & F.col(c).eqNullSafe(F.col(f"_{c}"))
    append_batch(resolved.join(old, same, "left_anti").select("alias", "mapped_visitor_id", "first_seen_at"), f"{root}/mapping", run)
    return latest(read_batches(spark, f"{root}/mapping", mapping_schema), "alias")
