"""Session ledger jobs over ``ledger_events`` and ``study_sessions``.

``session_reconcile`` stores the reconciled ledger as a table. The jobs after it read that
table when its name is given as ``table``, and so don't reconcile the ledger again.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterwise.operators import ledger as ops
from meterwise.operators import matching
from meterwise.session import use_utc
from meterwise.sources.sinks import overwrite_table, publish_view
from meterwise.sources.tables import read_table

# Table that session_reconcile rebuilds in full on each run.
RECONCILED_TABLE = "reconciled_session_ledger"
# View that current_subscriptions publishes for reporting tools.
CURRENT_SUBSCRIPTIONS_VIEW = "current_subscriptions"

SESSION_COLUMNS = ["session_id", "session_uid", "account_id", "study_id", "reference_id", "state", "is_deleted",
                   "created_at"]


def _ledger(spark: SparkSession, data_dir: str, extra: tuple[str, ...] = ()) -> DataFrame:
    use_utc(spark)
    return read_table(spark, data_dir, "ledger_events", ops.ledger_columns(extra))


def _states(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.application_session_states(
        read_table(spark, data_dir, "study_sessions", ["session_uid", "state", "is_deleted"])
    )


def _reconciled(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """The reconciled ledger: the stored ``table`` when one is named, else made from the raw tables."""
    if table is not None:
        return spark.table(table)
    return ops.session_reconcile(_ledger(spark, data_dir), _states(spark, data_dir))


def eligible_subscriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subscriptions provisioned on or after the ledger's clean-data cutoff."""
    return ops.eligible_subscriptions(_ledger(spark, data_dir))


def latest_conclusions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest conclusion events per eligible session, with the application's final state."""
    ledger = _ledger(spark, data_dir)
    return ops.latest_conclusions(ledger, ops.eligible_subscriptions(ledger), _states(spark, data_dir))


def intermediate_session_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Masked ledger events between launch and conclusion of eligible subscriptions."""
    ledger = _ledger(spark, data_dir)
    return ops.intermediate_session_events(ledger, ops.eligible_subscriptions(ledger))


def session_reconcile(spark: SparkSession, data_dir: str, table: str = RECONCILED_TABLE) -> DataFrame:
    """Rebuild the reconciled session ledger table in full and return it."""
    overwrite_table(_reconciled(spark, data_dir), table)
    return spark.table(table)


def session_lifecycle(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Each reconciled event with its session's furthest step, state, totals and milestones."""
    return ops.session_lifecycle(_reconciled(spark, data_dir, table))


def session_settlement(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Reconciled events at each session's furthest step with totals and adjusted cost and hold."""
    return ops.session_settlement(_reconciled(spark, data_dir, table))


def session_credit_states(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Each session's credits: consumed, in flight, refunded or relaunchable."""
    return ops.session_credit_states(_reconciled(spark, data_dir, table))


def latest_session_video(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newest undeleted recording per session with its length labels."""
    return ops.latest_session_video(read_table(spark, data_dir, "study_sessions", ["session_id", "recordings"]))


def session_facts(spark: SparkSession, data_dir: str, as_of: dt.datetime | None = None,
                  one_row_per_session: bool = False, table: str | None = None) -> DataFrame:
    """The session facts table: furthest-step events enriched with the session, study,
    account, CRM, schedule and recording lookups the tables hold; optionally only each
    session's latest furthest-step event."""
    use_utc(spark)
    sessions = read_table(spark, data_dir, "study_sessions", [*SESSION_COLUMNS, "recordings"])
    stamp = as_of or dt.datetime.now(dt.timezone.utc).replace(microsecond=0)
    return ops.session_facts(
        _reconciled(spark, data_dir, table),
        read_table(spark, data_dir, "ledger_events", ["event_uuid", "account_uuid"]),
        sessions.drop("recordings"),
        ops.latest_session_video(sessions.select("session_id", "recordings")),
        stamp,
        read_table(spark, data_dir, "study_schedules"),
        read_table(spark, data_dir, "app_accounts"),
        read_table(spark, data_dir, "crm_accounts"),
        one_row_per_session=one_row_per_session,
    )


def latest_study_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Highest-id undeleted schedule of each study, labelled with its minutes."""
    return ops.latest_study_schedule(read_table(spark, data_dir, "study_schedules"))


def crm_parent_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Undeleted application accounts with their CRM account and its top parent."""
    accounts = read_table(spark, data_dir, "app_accounts", ["account_id", "crm_account_id", "is_deleted"])
    live = accounts.filter(F.col("is_deleted") == F.lit(False))
    return ops.crm_parent_accounts(live, read_table(spark, data_dir, "crm_accounts"))


def _current_subscriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    cols = ["account_uuid", "subscription_uuid", "workspace_uuid", "event_uuid", "event_type", "published_at",
            "points_available", "point_cost", "point_hold"]
    return ops.current_subscriptions(read_table(spark, data_dir, "ledger_events", cols))


def current_subscriptions(spark: SparkSession, data_dir: str, view: str = CURRENT_SUBSCRIPTIONS_VIEW) -> DataFrame:
    """Each account's current subscription, published as a view for reporting."""
    return publish_view(_current_subscriptions(spark, data_dir), view)


def parent_account_credits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credits purchased, spent, held and left per top CRM account."""
    accounts, crm = (read_table(spark, data_dir, t) for t in ("app_accounts", "crm_accounts"))
    return ops.parent_account_credits(_current_subscriptions(spark, data_dir), accounts, crm)


def credit_runway(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per account, the credits left and how many days they last at the recent pace."""
    use_utc(spark)
    cols = ["account_uuid", "event_uuid", "event_name", "published_at", "point_hold", "points_available", "point_cost_for_event"]
    return ops.credit_runway(read_table(spark, data_dir, "ledger_events", cols))


def study_delivery(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Per study: sessions, recorded against scheduled minutes, overruns and credits spent."""
    use_utc(spark)
    sessions = read_table(spark, data_dir, "study_sessions", ["session_uid", "study_id", "state", "is_deleted", "recordings"])
    return ops.study_delivery(sessions, read_table(spark, data_dir, "study_schedules"), _reconciled(spark, data_dir, table))


def daily_credit_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credits left, held and spent per account on every calendar day."""
    use_utc(spark)
    cols = ["account_uuid", "event_uuid", "event_name", "published_at", "point_hold", "points_available", "point_cost_for_event"]
    return ops.daily_credit_balances(read_table(spark, data_dir, "ledger_events", cols))


def credit_lots_used(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which credit grant paid for which session, oldest credits first."""
    use_utc(spark)
    cols = ["account_uuid", "event_uuid", "session_uuid", "event_name", "published_at", "points_available", "point_cost_for_event"]
    return ops.credit_lots_used(read_table(spark, data_dir, "ledger_events", cols))


def account_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The CRM account that each application account most likely belongs to, learned from the names of linked ones."""
    accounts = read_table(spark, data_dir, "app_accounts", ["account_id", "name", "crm_account_id", "is_deleted"])
    return matching.account_matches(accounts, read_table(spark, data_dir, "crm_accounts", ["crm_account_id", "name", "is_deleted"]))
