"""The prepaid-credit session ledger: eligibility, reconciliation, session
lifecycle, settlement, credit states and the session facts table.

Ledger events are keyed by ``event_uuid`` (rows equal in it are copies) and
grouped into sessions by ``session_uuid``. Per-session figures are computed
with ``groupBy`` (partial aggregation inside each task, then one shuffle of one
row per session and task) and joined back to the events, rather than with a
window over the session: the events without a session form one NULL group that
can hold a large share of the ledger, and a window would hand that whole group
to a single task. The join back is null-safe so the NULL group keeps its totals;
adaptive execution splits the skewed key on the event side.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterwise.operators.ordered import greatest_so_far, sum_so_far

# Ledger data before this instant is not trusted: only subscriptions provisioned
# at or after it are reconciled.
CLEAN_DATA_SINCE = dt.datetime(2020, 9, 18, tzinfo=dt.timezone.utc)

PROVISIONED = "ACCOUNT_PROVISIONED"
GRANT = "GRANT_POINTS"
LAUNCHED = "SESSION_LAUNCHED"
CONCLUDED = "SESSION_CONCLUDED"
REFUND = "SESSION_REFUND"

# Application session state -> ledger session state.
SESSION_STATES = {"completed": "COMPLETED", "problem": "FAILED", "expired": "CANCELED", "canceled": "CANCELED"}

# Ledger panel names shown under another label in the facts table.
PANEL_LABELS = {"INTERNAL_PANEL": "OUR_PANEL"}

RECONCILED_COLUMNS = [
    "event_uuid", "published_at", "subscription_uuid", "workspace_uuid", "session_uuid", "participant_uuid",
    "panel_type", "event_name", "point_cost_for_event", "point_hold_for_event", "session_type", "session_duration",
    "session_status", "current_session_state",
]
LEDGER_COLUMNS = [c for c in RECONCILED_COLUMNS if c != "current_session_state"]

LIFECYCLE_TOTALS = [
    "max_step", "session_state", "reconciled_point_cost", "reconciled_point_hold", "total_refunded_points",
    "max_published_at", "session_launched_at", "session_concluded_at", "session_refunded_at",
    "final_participant_uuid", "panel_type", "scheduled_session_duration", "actual_session_duration",
]


def eligible_subscriptions(ledger: DataFrame, since: dt.datetime = CLEAN_DATA_SINCE) -> DataFrame:
    """Distinct subscriptions with an ACCOUNT_PROVISIONED event at or after ``since``."""
    return (
        ledger.filter((F.col("event_name") == PROVISIONED) & (F.col("published_at") >= F.lit(since)))
        .filter(F.col("subscription_uuid").isNotNull())
        .select("subscription_uuid")
        .distinct()
    )


def _of_eligible(ledger: DataFrame, eligible: DataFrame) -> DataFrame:
    # One row per subscription on the right: adaptive execution broadcasts it
    # when its measured size allows, else both sides shuffle on the key.
    return ledger.join(eligible, "subscription_uuid", "left_semi")


def application_session_states(study_sessions: DataFrame) -> DataFrame:
    """(session_uid, current_session_state) of undeleted application sessions; NULL flags count as deleted."""
    state = F.col("state")
    mapped = None
    for raw, label in SESSION_STATES.items():
        mapped = F.when(state == raw, label) if mapped is None else mapped.when(state == raw, label)
    return study_sessions.filter(F.col("is_deleted") == F.lit(False)).select(
        "session_uid", mapped.alias("current_session_state")
    )


def latest_conclusions(ledger: DataFrame, eligible: DataFrame, session_states: DataFrame) -> DataFrame:
    """Each eligible session's SESSION_CONCLUDED events at its latest time (ties kept),
    labelled with the application's state; identical rows once.

    The latest time per session is a partial aggregate (reduced in each task
    before the shuffle, so a session with very many conclusions costs no more
    than any other), and the conclusions at that time are found by joining it
    back on (session, time), which keeps ties.
    """
    concluded = _of_eligible(
        ledger.filter(
            (F.col("event_name") == CONCLUDED) & F.col("session_uuid").isNotNull() & F.col("published_at").isNotNull()
        ),
        eligible,
    ).select(*LEDGER_COLUMNS)
    latest_time = concluded.groupBy("session_uuid").agg(F.max("published_at").alias("published_at"))
    latest = concluded.join(latest_time, ["session_uuid", "published_at"], "left_semi")
    states = session_states.withColumnRenamed("session_uid", "session_uuid")
    return latest.join(states, "session_uuid", "left").select(*RECONCILED_COLUMNS).distinct()


def intermediate_session_events(ledger: DataFrame, eligible: DataFrame) -> DataFrame:
    """Eligible events other than conclusions, provisioning and grants (and NULL names),
    with participant and state NULL and the panel kept only on launches."""
    events = ledger.filter(
        F.col("event_name").isNotNull() & ~F.col("event_name").isin(CONCLUDED, PROVISIONED, GRANT)
    )
    masked = {
        "participant_uuid": F.lit(None).cast("string"),
        "panel_type": F.when(F.col("event_name") == LAUNCHED, F.col("panel_type")),
        "current_session_state": F.lit(None).cast("string"),
    }
    return _of_eligible(events, eligible).select(
        *[masked[c].alias(c) if c in masked else F.col(c) for c in RECONCILED_COLUMNS]
    ).distinct()


def session_reconcile(ledger: DataFrame, session_states: DataFrame, since: dt.datetime = CLEAN_DATA_SINCE) -> DataFrame:
    """The cleaned session ledger: latest conclusions plus masked intermediate events, distinct."""
    eligible = eligible_subscriptions(ledger, since)
    return (
        latest_conclusions(ledger, eligible, session_states)
        .unionByName(intermediate_session_events(ledger, eligible))
        .distinct()
    )


def session_step(event_name: Column) -> Column:
    """1 for a launch, 2 for a conclusion, 3 for a refund, else NULL."""
    return F.when(event_name == LAUNCHED, 1).when(event_name == CONCLUDED, 2).when(event_name == REFUND, 3)


def _session_totals(reconciled: DataFrame) -> DataFrame:
    step = F.col("step")

    def at(n: int, value: str) -> Column:
        return F.when(step == n, F.col(value))

    totals = reconciled.groupBy("session_uuid").agg(
        F.max("step").alias("max_step"),
        F.max("current_session_state").alias("_state"),
        F.sum("point_cost_for_event").alias("reconciled_point_cost"),
        F.sum("point_hold_for_event").alias("reconciled_point_hold"),
        F.sum(at(3, "point_cost_for_event")).alias("total_refunded_points"),
        F.max("published_at").alias("max_published_at"),
        F.max(at(1, "published_at")).alias("session_launched_at"),
        F.max(at(2, "published_at")).alias("session_concluded_at"),
        F.max(at(3, "published_at")).alias("session_refunded_at"),
        F.max("participant_uuid").alias("final_participant_uuid"),
        F.max("panel_type").alias("panel_type"),
        F.max(at(1, "session_duration")).alias("scheduled_session_duration"),
        F.max(at(2, "session_duration")).alias("actual_session_duration"),
    )
    state = F.when(F.col("max_step") == 1, "LAUNCHED").when(F.col("max_step") == 3, "REFUNDED").otherwise(F.col("_state"))
    return totals.withColumn("session_state", state).drop("_state")


def _with_totals(events: DataFrame, totals: DataFrame) -> DataFrame:
    t = totals.withColumnRenamed("session_uuid", "_session")
    return events.join(t, events["session_uuid"].eqNullSafe(t["_session"])).drop("_session")


def session_lifecycle(reconciled: DataFrame) -> DataFrame:
    """Every reconciled row with its session's furthest step, state, totals and milestone times.

    Rows without a session share one NULL group, as in the totals.
    """
    events = reconciled.withColumn("step", session_step(F.col("event_name")))
    totals = _session_totals(events)
    return _with_totals(events.select("event_uuid", "session_uuid", "event_name", "step"), totals).select(
        "event_uuid", "session_uuid", "event_name", "step", *LIFECYCLE_TOTALS
    )


def _adjusted(df: DataFrame) -> DataFrame:
    launched = F.col("session_launched_at").isNotNull()
    cost = F.col("reconciled_point_cost")
    return df.withColumn(
        "adjusted_point_cost", F.when(~launched & (cost < 0), F.lit(None).cast("bigint")).otherwise(cost)
    ).withColumn("adjusted_point_hold", F.when(launched, F.col("reconciled_point_hold")))


def session_settlement(reconciled: DataFrame) -> DataFrame:
    """Reconciled events at their session's furthest step, with the session totals and
    launch-adjusted cost and hold.

    Only ranked events can sit at the furthest step, so the join back carries
    launches, conclusions and refunds, not every event.
    """
    events = reconciled.withColumn("step", session_step(F.col("event_name")))
    totals = _session_totals(events)
    ranked = events.filter(F.col("step").isNotNull()).select("event_uuid", "session_uuid", "event_name", "step")
    furthest = _with_totals(ranked, totals).filter(F.col("step") == F.col("max_step"))
    return _adjusted(furthest).select(
        "event_uuid", "session_uuid", "event_name", "session_state", "reconciled_point_cost", "reconciled_point_hold",
        "total_refunded_points", "adjusted_point_cost", "adjusted_point_hold",
    )


def credit_state(concluded_completed: Column, concluded_failed: Column, concluded_canceled: Column,
                 launched: Column, concluded: Column) -> Column:
    """consumed, refunded, relaunchable or in_flight, first that holds; else NULL."""
    return (
        F.when(concluded_completed, "consumed")
        .when(concluded_failed, "refunded")
        .when(concluded_canceled, "relaunchable")
        .when(launched & ~concluded, "in_flight")
    )


def session_credit_flags(reconciled: DataFrame) -> DataFrame:
    """Per non-NULL session: whether it has completed, failed and canceled conclusions,
    any launch and any conclusion. A partial aggregate, so hot sessions stay cheap."""
    name, state = F.col("event_name"), F.col("current_session_state")
    is_concluded = F.coalesce(name == CONCLUDED, F.lit(False))

    def any_of(cond: Column) -> Column:
        return F.max(F.coalesce(cond, F.lit(False)))

    return reconciled.filter(F.col("session_uuid").isNotNull()).groupBy("session_uuid").agg(
        any_of(is_concluded & (state == "COMPLETED")).alias("completed"),
        any_of(is_concluded & (state == "FAILED")).alias("failed"),
        any_of(is_concluded & (state == "CANCELED")).alias("canceled"),
        any_of(name == LAUNCHED).alias("launched"),
        any_of(is_concluded).alias("concluded"),
    )


def credit_states_of_flags(flags: DataFrame) -> DataFrame:
    """(session_uuid, credit_state) from the per-session flags."""
    return flags.select(
        "session_uuid",
        credit_state(F.col("completed"), F.col("failed"), F.col("canceled"), F.col("launched"), F.col("concluded"))
        .alias("credit_state"),
    )


def session_credit_states(reconciled: DataFrame) -> DataFrame:
    """One row per non-NULL session with its revenue-recognition credit state."""
    return credit_states_of_flags(session_credit_flags(reconciled))


def _duration_label(d: Column) -> Column:
    h = F.floor(d / 3600)
    m = F.floor(d / 60) % 60
    s = F.floor(d % 60)
    text = F.concat(h.cast("string"), F.lit("h"), m.cast("string"), F.lit("m"), s.cast("string"), F.lit("s"))
    return (
        F.when(h > 0, text)
        .when(m > 0, F.concat(m.cast("string"), F.lit("m"), s.cast("string"), F.lit("s")))
        .otherwise(F.concat(s.cast("string"), F.lit("s")))
    )


def _minutes_label(d: Column, nanos: str) -> Column:
    """Whole minutes and the seconds left from the minutes rounded half up to two
    decimals, so 119.9 s reads '1m60s'.

    ``nanos`` names a column holding the length in whole nanoseconds; rounding
    on it makes a length such as 4243.5 s (70.725 minutes) round as written
    rather than as its binary double.
    """
    minutes = F.floor(d / 60)
    # Minutes in hundredths, rounded half up: floor((100 * seconds + 30) / 60).
    hundredths = f"(({nanos} * 100 + 30000000000) div 60000000000)"
    # Seconds of the fraction, rounded half up: floor((6 * hundredths_of_fraction + 5) / 10).
    seconds = F.expr(f"(6 * ({hundredths} - 100 * floor(duration_seconds / 60)) + 5) div 10")
    return F.concat(minutes.cast("string"), F.lit("m"), seconds.cast("string"), F.lit("s"))


def latest_session_video(study_sessions: DataFrame) -> DataFrame:
    """The newest undeleted recording(s) of every session with length labels.

    A session's recordings live in its own row, so the newest is chosen with
    array functions inside the row: no shuffle at all.
    """
    alive = F.filter("recordings", lambda r: r["is_deleted"] == F.lit(False))
    newest = F.array_max(F.transform(alive, lambda r: r["created_at"]))
    chosen = F.filter(alive, lambda r: r["created_at"] == newest)
    d = F.col("duration_seconds")
    videos = study_sessions.select("session_id", F.inline(chosen)).withColumn(
        "_nanos", F.round(d * F.lit(1e9)).cast("decimal(38,0)")
    )
    return videos.select(
        "session_id",
        "created_at",
        d.alias("video_duration_sec"),
        _duration_label(d).alias("video_length"),
        _minutes_label(d, "_nanos").alias("video_duration"),
    )


def latest_study_schedule(schedules: DataFrame) -> DataFrame:
    """Per study, the undeleted schedule(s) with the highest id, labelled '<n> Minutes'
    when the duration is positive, else NULL.

    ``schedules`` has (schedule_id, study_id, duration_minutes, is_deleted). The
    highest id is a partial ``max``; the join back is on (study, id), so a study
    with many schedules spreads over the cluster instead of one task.
    """
    alive = schedules.filter(F.col("is_deleted") == F.lit(False))
    top = alive.groupBy("study_id").agg(F.max("schedule_id").alias("schedule_id"))
    label = F.when(F.col("duration_minutes") > 0, F.concat(F.col("duration_minutes").cast("string"), F.lit(" Minutes")))
    return alive.join(top, ["study_id", "schedule_id"]).select(
        "study_id", "schedule_id", "duration_minutes", label.alias("study_duration")
    )


def crm_parent_accounts(accounts: DataFrame, crm_accounts: DataFrame, fallback: str = "link") -> DataFrame:
    """Application account -> undeleted CRM account -> undeleted top parent.

    ``accounts`` has (account_id, crm_account_id); ``crm_accounts`` has
    (crm_account_id, name, parent_account_id, parent_link, is_deleted). CRM ids
    match on their first 15 characters (short and long forms of one id). A record counts
    as undeleted only when its flag says so, not when it has none. A NULL
    parent id falls back to the id written after the host in the parent link
    (``fallback='link'``) or to the application account's own id (``'account_id'``).
    """
    live = crm_accounts.filter(F.col("is_deleted") == F.lit(False))
    link_id = F.regexp_extract(F.col("parent_link"), r"https?://[^/\s\"']+/([A-Za-z0-9]{15,18})", 1)
    fallbacks = {"link": F.when(link_id != "", link_id), "account_id": F.col("account_id").cast("string")}
    if fallback not in fallbacks:
        raise ValueError("fallback must be 'link' or 'account_id'")
    crm = live.select(
        F.left("crm_account_id", F.lit(15)).alias("_crm15"),
        "crm_account_id",
        F.col("name").alias("crm_account_name"),
        "parent_account_id",
        "parent_link",
    )
    parents = live.select(
        F.left("crm_account_id", F.lit(15)).alias("_parent15"),
        F.col("crm_account_id").alias("parent_crm_account_id"),
        F.col("name").alias("parent_account_name"),
    )
    linked = accounts.select("account_id", F.left("crm_account_id", F.lit(15)).alias("_crm15")).join(crm, "_crm15", "left")
    return (
        linked.withColumn("_parent15", F.left(F.coalesce("parent_account_id", fallbacks[fallback]), F.lit(15)))
        .join(parents, "_parent15", "left")
        .select("account_id", "crm_account_id", "crm_account_name", "parent_crm_account_id", "parent_account_name")
    )


def current_subscriptions(ledger: DataFrame) -> DataFrame:
    """Per account, its latest provisioning or launch event by event_type, ranked by
    published_at, point_hold and event_uuid, all descending with NULLs first;
    ties (repeated rows included) are all kept.

    The top key per account is a partial ``max`` over a struct in which a NULL
    sorts above any value, and the events join back on the whole key; a hot
    account's events therefore spread over the partitions of its distinct keys
    instead of one window task.
    """
    candidates = ledger.filter(F.col("event_type").isin(PROVISIONED, LAUNCHED))
    order = ["published_at", "point_hold", "event_uuid"]
    rank_key = F.struct(*[x for c in order for x in (F.col(c).isNull().alias(f"{c}_null"), F.col(c).alias(c))])
    top = candidates.groupBy("account_uuid").agg(F.max(rank_key).alias("_top")).select(
        F.col("account_uuid").alias("_account"), *[F.col("_top")[c].alias(f"_{c}") for c in order]
    )
    cond = candidates["account_uuid"].eqNullSafe(top["_account"])
    for c in order:
        cond = cond & candidates[c].eqNullSafe(top[f"_{c}"])
    return candidates.join(top, cond).select(
        "account_uuid", "subscription_uuid", "workspace_uuid", "event_uuid", "event_type", "published_at",
        "points_available", "point_cost", "point_hold",
        (F.col("points_available") + F.col("point_cost")).alias("session_units_purchased"),
    )


def panel_label(panel: Column) -> Column:
    """The ledger's panel name as shown in reports."""
    out = panel
    for raw, shown in PANEL_LABELS.items():
        out = F.when(panel == raw, shown).otherwise(out)
    return out


def session_facts(
    reconciled: DataFrame,
    ledger: DataFrame,
    study_sessions: DataFrame,
    videos: DataFrame,
    as_of: dt.datetime,
    schedules: DataFrame,
    app_accounts: DataFrame,
    crm_accounts: DataFrame,
    one_row_per_session: bool = False,
) -> DataFrame:
    """The session facts table: furthest-step events with session totals, adjusted cost
    and hold, the event's account and workspace, the application's session, study and
    account, the newest recording, the study's schedule, and the undeleted application
    account of the event's account with its CRM account and top parent.

    ``as_of`` stamps the load time so reruns are comparable. With
    ``one_row_per_session`` only the latest furthest-step event of each session
    is kept (ties by event id).
    """
    events = reconciled.withColumn("step", session_step(F.col("event_name")))
    totals = _session_totals(events)
    ranked = events.filter(F.col("step").isNotNull()).select(
        "event_uuid", "session_uuid", "event_name", "step", "published_at", "subscription_uuid", "workspace_uuid",
        "participant_uuid", panel_label(F.col("panel_type")).alias("panel"), "session_type", "session_duration",
        "session_status", "current_session_state",
    )
    settled = _adjusted(_with_totals(ranked, totals).filter(F.col("step") == F.col("max_step")))
    accounts = ledger.select("event_uuid", "account_uuid").distinct()
    sessions = study_sessions.filter(F.col("is_deleted") == F.lit(False)).select(
        F.col("session_uid").alias("session_uuid"),
        "session_id",
        "study_id",
        F.col("account_id").alias("app_account_id"),
        "reference_id",
        F.col("state").alias("app_session_state"),
        F.col("created_at").alias("app_session_created_at"),
    )
    # Of recordings that are equally new, the longest counts; its length and label stay together.
    newest_video = videos.groupBy("session_id").agg(F.max(F.struct("video_duration_sec", "video_length")).alias("_video")).select("session_id", "_video.*")
    facts = (
        settled.join(accounts, "event_uuid", "left")
        .join(sessions, "session_uuid", "left")
        .join(newest_video, "session_id", "left")
    )
    planned = latest_study_schedule(schedules).groupBy("study_id").agg(F.max("study_duration").alias("study_duration"))
    # Accounts are few next to events; if several share an id, the one with the smallest key counts.
    live = app_accounts.filter(F.col("is_deleted") == F.lit(False))
    crm_names = crm_parent_accounts(live, crm_accounts).groupBy("account_id").agg(
        F.min(F.struct("crm_account_id", "crm_account_name", "parent_crm_account_id", "parent_account_name")).alias("_crm")
    )
    customers = (
        live.select("account_uuid", "account_id", F.col("name").alias("account_name"))
        .join(crm_names, "account_id", "left")
        .groupBy("account_uuid")
        .agg(F.min(F.struct("account_id", "account_name", "_crm")).alias("_customer"))
        .select("account_uuid", "_customer.account_name", "_customer._crm.*")
    )
    facts = facts.join(planned, "study_id", "left").join(customers, "account_uuid", "left")
    if one_row_per_session:
        # The latest event (then greatest event id; NULLs lowest) per session,
        # as one partial aggregate rather than a ranking window over the session.
        order = F.struct(F.col("published_at"), F.col("event_uuid"))
        facts = facts.groupBy("session_uuid").agg(F.max_by(F.struct(*facts.columns), order).alias("_row")).select("_row.*")
    return facts.select(
        "event_uuid", "session_uuid", "event_name", "published_at", "account_uuid", "subscription_uuid",
        "workspace_uuid", "participant_uuid", "panel", "session_type", "session_status", "session_state",
        "current_session_state", "session_duration", "reconciled_point_cost", "reconciled_point_hold",
        "total_refunded_points", "adjusted_point_cost", "adjusted_point_hold", "session_id", "study_id",
        "app_account_id", "reference_id", "app_session_state", "app_session_created_at", "video_duration_sec",
        "video_length", "study_duration", "account_name", "crm_account_id", "crm_account_name", "parent_crm_account_id",
        "parent_account_name", F.col("study_id").isNotNull().alias("study_found"),
        F.lit(as_of).alias("loaded_at"),
    )


def ledger_columns(extra: Sequence[str] = ()) -> list[str]:
    """Ledger columns the reconciliation reads, plus ``extra``."""
    return [*LEDGER_COLUMNS, *[c for c in extra if c not in LEDGER_COLUMNS]]


def credit_runway(ledger: DataFrame, window_days: int = 90) -> DataFrame:
    """Per account, the credits left and the days that they last at the pace of the last ``window_days``.

    The pace counts session conclusions and refunds up to the latest of them in the table.
    """
    charge = F.col("event_name").isin(CONCLUDED, REFUND)
    as_of = ledger.filter(charge).agg(F.max("published_at")).scalar()
    events = ledger.filter(F.col("published_at") <= as_of)
    last = F.max(F.struct("published_at", "point_hold", "event_uuid", "points_available")).alias("_last")
    balances = events.groupBy("account_uuid").agg(last).select("account_uuid", "_last.points_available")
    recent = events.filter(charge & (F.col("published_at") > as_of - F.make_dt_interval(F.lit(window_days))))
    burned = (
        recent.groupBy("account_uuid", "event_uuid").agg(F.max("point_cost_for_event").alias("_cost"))  # copies count once
        .groupBy("account_uuid").agg(F.sum("_cost").alias("_burned"))
    )
    spent, left = F.coalesce("_burned", F.lit(0)), F.col("points_available")
    days = F.when(spent > 0, F.when(left <= 0, F.lit(0.0)).otherwise(F.lit(float(window_days)) * left / spent))
    return balances.join(burned, "account_uuid", "left").select("account_uuid", "points_available", spent.alias("points_burned"), days.alias("runway_days"))


def study_delivery(study_sessions: DataFrame, schedules: DataFrame, reconciled: DataFrame) -> DataFrame:
    """Per study: sessions run and completed, recorded against scheduled minutes, overruns and credits spent."""
    sessions = study_sessions.filter(F.col("is_deleted") == F.lit(False))
    alive = F.filter("recordings", lambda r: (r["is_deleted"] == F.lit(False)) & r["created_at"].isNotNull())
    newest = F.array_max(F.transform(alive, lambda r: F.struct(r["created_at"], r["duration_seconds"])))
    planned = schedules.filter(F.col("is_deleted") == F.lit(False)).groupBy("study_id").agg(F.max(F.struct("schedule_id", "duration_minutes")).alias("_schedule"))
    minutes = F.when(F.col("_schedule.duration_minutes") > 0, F.col("_schedule.duration_minutes"))
    per_study = (
        sessions.select("study_id", "state", newest["duration_seconds"].alias("_seconds"))
        .join(planned.select("study_id", minutes.alias("scheduled_minutes")), "study_id", "left")
        .groupBy("study_id", "scheduled_minutes")
        .agg(
            F.count("*").alias("sessions"),
            F.count_if(F.col("state") == "completed").alias("completed_sessions"),
            (F.sum("_seconds") / 60).alias("recorded_minutes"),
            F.count_if(F.col("_seconds") > F.col("scheduled_minutes") * 60).alias("overrun_sessions"),
        )
    )
    studies = sessions.select(F.col("session_uid").alias("session_uuid"), "study_id").distinct()
    spent = (
        reconciled.select("session_uuid", "event_uuid", "point_cost_for_event").join(studies, "session_uuid")
        .groupBy("study_id", "event_uuid").agg(F.max("point_cost_for_event").alias("_cost"))
        .groupBy("study_id").agg(F.sum("_cost").alias("_spent"))
    )
    return per_study.join(spent, "study_id", "left").select(
        "study_id", "sessions", "completed_sessions", "scheduled_minutes", "recorded_minutes", "overrun_sessions",
        F.coalesce("_spent", F.lit(0)).alias("points_spent"),
    )


CRM_HOST = "https://crm.example/"


def parent_account_credits(subscriptions: DataFrame, app_accounts: DataFrame, crm_accounts: DataFrame, crm_host: str = CRM_HOST) -> DataFrame:
    """Credits purchased, spent, held and left of each top CRM account, over all its application accounts.

    ``subscriptions`` are the accounts' current ones. An account without a parent is its
    own; accounts that the CRM doesn't know are summed under NULL.
    """
    crm = crm_accounts.filter(F.col("is_deleted") == F.lit(False))
    linked = F.when(F.contains("parent_link", F.lit(crm_host)), F.substring_index("parent_link", crm_host, -1))
    parents = crm.groupBy(F.left("crm_account_id", F.lit(15)).alias("_short")).agg(F.min(F.struct("crm_account_id", "name")).alias("_parent"))
    tops = crm.withColumn("_short", F.left(F.coalesce("parent_account_id", linked), F.lit(15))).join(parents, "_short", "left").select(
        "crm_account_id", F.coalesce("_parent", F.struct("crm_account_id", "name")).alias("_top")
    )
    accounts = app_accounts.filter(F.col("is_deleted") == F.lit(False)).groupBy("account_uuid").agg(
        F.min(F.struct("account_id", "crm_account_id")).alias("_app")
    ).select("account_uuid", "_app.crm_account_id")
    names = ["session_units_purchased", "points_available", "point_cost", "point_hold"]
    return (
        subscriptions.distinct().join(accounts, "account_uuid", "left").join(tops, "crm_account_id", "left")
        .groupBy(F.col("_top.crm_account_id").alias("parent_crm_account_id"))
        .agg(F.max("_top.name").alias("parent_name"), F.count_distinct("account_uuid").alias("accounts"), *(F.sum(n).alias(n) for n in names))
    )


def daily_credit_balances(ledger: DataFrame) -> DataFrame:
    """Credits left, held and spent per account on every day from its first event to the ledger's last day.

    A day without events repeats the balances of the day before. Only days with events are
    windowed; the days between are filled in afterwards.
    """
    charge = F.when(F.col("event_name").isin(CONCLUDED, REFUND), F.col("point_cost_for_event"))
    last_day = ledger.agg(F.to_date(F.max("published_at"))).scalar()
    active = (
        ledger.dropDuplicates(["event_uuid"])
        .groupBy("account_uuid", F.to_date("published_at").alias("active_day"))
        .agg(F.max(F.struct("published_at", "point_hold", "event_uuid", "points_available")).alias("_last"), F.coalesce(F.sum(charge), F.lit(0)).alias("_spent"))
    )
    following = F.lead("active_day").over(Window.partitionBy("account_uuid").orderBy("active_day"))
    spans = active.withColumn("_next", following).withColumn("_until", F.coalesce(F.date_sub("_next", 1), last_day))
    days = spans.select("*", F.explode(F.sequence("active_day", "_until")).alias("day"))
    spent = F.when(F.col("day") == F.col("active_day"), F.col("_spent")).otherwise(F.lit(0))
    return days.select("account_uuid", "day", "_last.points_available", "_last.point_hold", spent.alias("points_spent"))


def credit_lots_used(ledger: DataFrame) -> DataFrame:
    """Which credit grant paid for which session: (account_uuid, lot_event_uuid, session_uuid, points_used).

    An account's grants, laid end to end from the oldest, and its sessions' uses, laid likewise,
    cover one line of points; a grant pays for a session where the two overlap. Each overlap begins
    where a grant or a use begins, with the latest grant and the latest use up to there, so running
    sums and running maxima find it without comparing grants with sessions. What lies beyond
    all grants has a NULL lot. An account with a large share of the ledger is split over many tasks.
    """
    name, points = F.col("event_name"), F.col("point_cost_for_event")
    events = ledger.filter(name.isin(PROVISIONED, GRANT, CONCLUDED, REFUND)).dropDuplicates(["event_uuid"])
    none = F.lit(None).cast("bigint")
    granted = F.when(name == PROVISIONED, F.col("points_available")).otherwise(-points)
    lots = events.filter(name.isin(PROVISIONED, GRANT)).select("account_uuid", F.col("published_at").alias("at"), F.col("event_uuid").alias("id"), granted.alias("lot"), none.alias("use"))
    uses = (
        events.filter(name.isin(CONCLUDED, REFUND) & F.col("session_uuid").isNotNull())
        .groupBy("account_uuid", F.col("session_uuid").alias("id"))
        .agg(F.min(F.when(name == CONCLUDED, F.col("published_at"))).alias("at"), F.sum(points).alias("use"))
        .filter("at is not null")
        .select("account_uuid", "at", "id", none.alias("lot"), "use")
    )
    laid = sum_so_far(lots.unionByName(uses).filter("lot > 0 or use > 0"), "account_uuid", ["at", "id"], {"lot_end": "lot", "use_end": "use"})

    def piece(kind: str) -> Column:
        end = F.col(f"{kind}_end")
        return F.when(F.col(kind).isNotNull(), F.struct((end - F.col(kind)).alias("start"), end.alias("end"), "id"))

    pieces = laid.select("account_uuid", piece("lot").alias("lot"), piece("use").alias("use"))
    beyond = F.struct(F.coalesce(F.max("lot.end"), F.lit(0)).alias("start"), F.lit((1 << 63) - 1).alias("end"), F.lit(None).cast("string").alias("id"))
    overdrawn = pieces.groupBy("account_uuid").agg(beyond.alias("lot")).withColumn("use", F.lit(None).cast(pieces.schema["use"].dataType))
    starts = (
        pieces.unionByName(overdrawn)
        .groupBy("account_uuid", F.coalesce("lot.start", "use.start").alias("start"))
        .agg(F.max("lot").alias("lot"), F.max("use").alias("use"))
    )
    met = greatest_so_far(starts, "account_uuid", ["start"], {"_lot": "lot", "_use": "use"})
    used = F.least("_lot.end", "_use.end") - F.col("start")
    return met.filter(F.col("_lot").isNotNull() & F.col("_use").isNotNull() & (used > 0)).select(
        "account_uuid", F.col("_lot.id").alias("lot_event_uuid"), F.col("_use.id").alias("session_uuid"), used.alias("points_used")
    )
