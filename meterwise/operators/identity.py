"""Identity resolution: alias graph, earliest-parent mapping, event attribution,
visitor timelines and connected identity clusters.

The alias graph is a DataFrame of (alias, next_alias, received_at) edges; no
graph library is needed. Following parents for ``max_hops`` hops is done by
pointer doubling: with p(x) the parent of x (x itself for a root), p^2 = p o p,
p^4 = p^2 o p^2, p^8, and p^10 = p^2 o p^8, i.e. four joins instead of nine,
each on the alias key. Every level is checkpointed into the shared checkpoint
folder so the plans do not double in size and a lost executor recomputes only
the current level.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterwise.functions.calendar import sunday_week
from meterwise.functions.text import url_host_part
from meterwise.operators.ordered import previous_in_order
from meterwise.session import checkpoint_root

MAX_HOPS = 10

PRODUCT_EVENT_COLUMNS = [
    "anonymous_id", "context_library_name", "context_library_version", "event", "event_text", "first_ab_test", "id",
    "loaded_at", "original_timestamp", "received_at", "referrer", "sent_at", "team_id", "timestamp", "user_agent",
    "user_id", "uuid_ts",
]
WEB_EVENT_COLUMNS = [
    "anonymous_id", "context_library_name", "context_library_version", "event", "event_text", "first_ab_test", "id",
    "loaded_at", "original_timestamp", "received_at", "referrer", "sent_at", "team_id", "timestamp", "url",
    "user_agent", "user_id", "utm_content", "utm_medium", "utm_campaign", "utm_source", "utm_term", "uuid_ts",
]
ATTRIBUTED_COLUMNS = [
    "event_id", "anonymous_id", "mapped_visitor_id", "received_at", "event", "event_text", "event_uuid", "url",
    "referrer", "utm_content", "utm_medium", "utm_campaign", "utm_source", "utm_term",
]


def alias_edges(sources: Sequence[tuple[DataFrame, str]]) -> DataFrame:
    """Two rows per call: child -> user, and user -> NULL (so every user is a node).

    ``sources`` pairs each input with the name of its child column
    (``anonymous_id`` for tracked events and page views, ``previous_id`` for
    alias calls). Each input is scanned once; ``inline`` emits both rows.
    Rows whose alias would be NULL are dropped.
    """
    parts = []
    for df, child in sources:
        pair = F.array(
            F.struct(F.col(child).alias("alias"), F.col("user_id").alias("next_alias"), F.col("received_at").alias("received_at")),
            F.struct(
                F.col("user_id").alias("alias"),
                F.lit(None).cast("string").alias("next_alias"),
                F.col("received_at").alias("received_at"),
            ),
        )
        parts.append(df.select(F.inline(pair)).filter(F.col("alias").isNotNull()))
    edges = parts[0]
    for p in parts[1:]:
        edges = edges.unionByName(p)
    return edges


def oldest_parent(edges: DataFrame) -> DataFrame:
    """Per alias: the non-NULL target with the smallest received_at (ties to the
    smallest id), NULL for a root, and the alias's first-seen time.

    One partial aggregate: a device seen on millions of events is reduced inside
    each task before the shuffle.
    """
    candidate = F.when(F.col("next_alias").isNotNull(), F.struct("received_at", "next_alias"))
    return edges.groupBy("alias").agg(
        F.min(candidate)["next_alias"].alias("parent"),
        F.min("received_at").alias("first_seen_at"),
    )


def _checkpointed(df: DataFrame) -> DataFrame:
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def _compose(first: DataFrame, then: DataFrame) -> DataFrame:
    """x -> then(first(x)); ``first`` may carry extra columns, which are kept."""
    nxt = then.select(F.col("alias").alias("_via"), F.col("hop").alias("_to"))
    extra = [c for c in first.columns if c not in ("alias", "hop")]
    return first.join(nxt, first["hop"] == nxt["_via"]).select("alias", F.col("_to").alias("hop"), *extra)


def resolve_aliases(parents: DataFrame, max_hops: int = MAX_HOPS) -> DataFrame:
    """``mapped_visitor_id`` = p applied ``max_hops`` times; loops are simply followed.

    Extra columns of ``parents`` (such as ``first_seen_at``) are carried along.
    Every parent is itself an alias row, so inner joins lose nothing.
    """
    extra = [c for c in parents.columns if c not in ("alias", "parent")]
    step = _checkpointed(parents.select("alias", F.coalesce("parent", "alias").alias("hop"), *extra))
    # power holds p^(2^k); composing keeps the left side's per-alias extras.
    power = step
    result = None
    n = max_hops
    while n:
        if n & 1:
            result = power if result is None else _checkpointed(_compose(result, power))
        n >>= 1
        if n:
            power = _checkpointed(_compose(power, power))
    if result is None:
        result = step.withColumn("hop", F.col("alias"))
    return result.withColumnRenamed("hop", "mapped_visitor_id")


def alias_first_seen(edges: DataFrame, max_hops: int = MAX_HOPS) -> DataFrame:
    """One (alias, mapped_visitor_id, first_seen_at) row per alias."""
    return resolve_aliases(oldest_parent(edges), max_hops).select("alias", "mapped_visitor_id", "first_seen_at")


def unify_product_events(product_events: DataFrame) -> DataFrame:
    """Tracked product events in the common event shape (``useragent`` becomes ``user_agent``)."""
    return product_events.withColumnRenamed("useragent", "user_agent").select(*PRODUCT_EVENT_COLUMNS)


def normalize_web_pages(page_views: DataFrame) -> DataFrame:
    """Page views in the common 23-column event shape; campaign fields become UTM columns
    and ``user_id`` is always NULL."""
    return page_views.select(
        "anonymous_id",
        "context_library_name",
        "context_library_version",
        F.lit("website_page").alias("event"),
        F.col("title").alias("event_text"),
        F.lit(None).cast("string").alias("first_ab_test"),
        "id",
        "loaded_at",
        "original_timestamp",
        "received_at",
        "referrer",
        "sent_at",
        F.lit(None).cast("bigint").alias("team_id"),
        "timestamp",
        "url",
        F.col("context_user_agent").alias("user_agent"),
        F.lit(None).cast("string").alias("user_id"),
        F.col("context_campaign_content").alias("utm_content"),
        F.col("context_campaign_medium").alias("utm_medium"),
        F.col("context_campaign_name").alias("utm_campaign"),
        F.col("context_campaign_source").alias("utm_source"),
        F.col("context_campaign_term").alias("utm_term"),
        "uuid_ts",
    )


def with_visitor(events: DataFrame, mapping: DataFrame) -> DataFrame:
    """``events`` with their resolved visitor as ``mapped_visitor_id``; unmatched events drop.

    The key is the event's user id, else its device id. The join shuffles both
    sides on that key; a visitor holding a large share of the events is split by
    adaptive skew-join handling, since the mapping side has one row per alias.
    """
    keyed = events.withColumn("_key", F.coalesce("user_id", "anonymous_id"))
    return keyed.join(mapping.select(F.col("alias").alias("_key"), "mapped_visitor_id"), "_key").drop("_key")


def attribute_events(product_events: DataFrame, web_events: DataFrame, mapping: DataFrame) -> DataFrame:
    """Every product and website event with its resolved visitor, as ``with_visitor`` finds it."""
    events = with_visitor(product_events.unionByName(web_events, allowMissingColumns=True), mapping)
    event_id = F.concat(F.date_format("received_at", "yyyy-MM-dd HH:mm:ss.SSSSSS"), F.lit("_"), F.col("id"))
    return events.select(
        event_id.alias("event_id"),
        "anonymous_id",
        "mapped_visitor_id",
        "received_at",
        "event",
        "event_text",
        F.col("id").alias("event_uuid"),
        "url",
        "referrer",
        "utm_content",
        "utm_medium",
        "utm_campaign",
        "utm_source",
        "utm_term",
    )


def visitor_timeline(attributed: DataFrame) -> DataFrame:
    """Each visitor's events with the referrer host and whole minutes idle since
    the previous event (by received_at, then event_id); NULL for the first.

    The previous event comes from ``ordered.previous_in_order``, which splits a
    visitor holding a large share of all events over several tasks instead of
    sorting all of that visitor's events in one.
    """
    # Rows equal in (received_at, event_id) are ordered by their remaining
    # columns so that repeated deliveries give the same result on every run.
    tie = [F.col(c).asc_nulls_first() for c in ATTRIBUTED_COLUMNS if c not in ("event_id", "mapped_visitor_id", "received_at")]
    with_prev = previous_in_order(
        attributed.select(*ATTRIBUTED_COLUMNS), "mapped_visitor_id", ["received_at", "event_id"], "received_at",
        "_prev_received_at", tie,
    )
    idle = F.floor(
        (F.unix_micros("received_at") - F.unix_micros("_prev_received_at")) / F.lit(60_000_000)
    ).cast("bigint")
    return with_prev.select(
        *ATTRIBUTED_COLUMNS,
        url_host_part(F.col("referrer")).alias("referrer_part"),
        idle.alias("idle_time_minutes"),
    )


def top_referrer_hosts(attributed: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` referrer hosts per Sunday week by event count (ties by host).

    The ranking window is partitioned by week over one row per (week, host),
    so its partitions hold distinct hosts, not events.
    """
    host = url_host_part(F.col("referrer"))
    per_host = (
        attributed.select(sunday_week(F.col("received_at")).alias("week_start"), host.alias("referrer_part"), "mapped_visitor_id")
        .filter(F.col("referrer_part").isNotNull() & (F.col("referrer_part") != ""))
        .groupBy("week_start", "referrer_part")
        .agg(F.count("*").alias("events"), F.count_distinct("mapped_visitor_id").alias("visitors"))
    )
    w = Window.partitionBy("week_start").orderBy(F.col("events").desc(), F.col("referrer_part").asc())
    return (
        per_host.withColumn("rank", F.row_number().over(w))
        .filter(F.col("rank") <= top)
        .select("week_start", "rank", "referrer_part", "events", "visitors")
    )


def _undirected(edges: DataFrame) -> DataFrame:
    """Both directions of every (hi, lo) edge as (u, v) neighbour rows."""
    return edges.select(F.col("hi").alias("u"), F.col("lo").alias("v")).unionByName(
        edges.select(F.col("lo").alias("u"), F.col("hi").alias("v"))
    )


def _as_edges(u: Column, v: Column) -> list[Column]:
    return [F.greatest(u, v).alias("hi"), F.least(u, v).alias("lo")]


def _large_star(edges: DataFrame) -> DataFrame:
    """Every neighbour larger than u is linked to the smallest of u's closed neighbourhood."""
    adj = _undirected(edges)
    least_near = adj.groupBy("u").agg(F.min("v").alias("_m")).select("u", F.least("u", "_m").alias("m"))
    return (
        adj.filter(F.col("v") > F.col("u"))
        .join(least_near, "u")
        .select(*_as_edges(F.col("v"), F.col("m")))
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """u and its smaller neighbours are all linked to the smallest of them."""
    smaller = _undirected(edges).filter(F.col("v") < F.col("u"))
    least_near = smaller.groupBy("u").agg(F.min("v").alias("m"))
    linked = smaller.join(least_near, "u")
    return (
        linked.filter(F.col("v") != F.col("m"))
        .select(*_as_edges(F.col("v"), F.col("m")))
        .unionByName(least_near.select(*_as_edges(F.col("u"), F.col("m"))))
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """True when no node is both a centre (smaller end) and a leaf, and every leaf has one edge.

    The rounds keep the components, so a forest of stars then has one star per
    component, centred on its smallest id.
    """
    roles = edges.select(F.col("hi").alias("node"), F.lit(1).alias("leaf"), F.lit(0).alias("centre")).unionByName(
        edges.select(F.col("lo").alias("node"), F.lit(0).alias("leaf"), F.lit(1).alias("centre"))
    )
    bad = (
        roles.groupBy("node")
        .agg(F.sum("leaf").alias("leaf"), F.max("centre").alias("centre"))
        .filter((F.col("leaf") > 1) | ((F.col("leaf") > 0) & (F.col("centre") > 0)))
    )
    return bad.limit(1).count() == 0


def identity_clusters(links: DataFrame) -> DataFrame:
    """Connected components of an undirected id graph; each id's cluster is the
    smallest id (byte-wise) of its component.

    ``links`` has columns (a, b); a NULL end only adds the other end as a node.
    The edges are contracted by alternating large-star and small-star rounds
    (Kiveris et al., "Connected Components in MapReduce and Beyond", 2014):
    each round is two aggregates of the smallest neighbour joined back to the
    edges, keeps every component and shrinks its diameter, so the rounds needed
    grow with the logarithm of the component size rather than its diameter. The
    graph ends as one star per component around its smallest id. Each round is
    checkpointed; a hub id with very many links is reduced by partial
    aggregates and a skew-split join, never gathered in one task.
    """
    nodes = (
        links.select(F.explode(F.array("a", "b")).alias("node"))
        .filter(F.col("node").isNotNull())
        .distinct()
    )
    pairs = links.filter(F.col("a").isNotNull() & F.col("b").isNotNull() & (F.col("a") != F.col("b")))
    edges = _checkpointed(pairs.select(*_as_edges(F.col("a"), F.col("b"))).distinct())
    while not _is_star_forest(edges):
        edges = _checkpointed(_small_star(_checkpointed(_large_star(edges))))
    centre = edges.select(F.col("hi").alias("node"), F.col("lo").alias("label"))
    return nodes.join(centre, "node", "left").select(
        F.col("node").alias("id"), F.coalesce("label", "node").alias("cluster_id")
    )


def with_visit_number(slots: DataFrame, timeout: int, visitor: str = "mapped_visitor_id") -> DataFrame:
    """Slots of a visitor's events with the ``session_number`` of the visit that each belongs to.

    ``_slot`` numbers spans of ``timeout`` microseconds; ``_start`` and ``_end`` are a slot's first and last event.
    """
    in_order = Window.partitionBy(visitor).orderBy("_slot")
    idle = F.unix_micros("_start") - F.unix_micros(F.lag("_end").over(in_order))
    return slots.withColumn("_new", F.coalesce(idle >= timeout, F.lit(True)).cast("bigint")).withColumn(
        "session_number", F.sum("_new").over(in_order)
    )


def visitor_sessions(attributed: DataFrame, timeout_minutes: int = 30) -> DataFrame:
    """Each visitor's visits: runs of events with less than ``timeout_minutes`` between neighbours.

    Events in one slot of that length always belong together, so they are first reduced to
    one row per visitor and slot. The windows then hold slots, not events, which bounds them
    for a visitor with very many events too. Copies of an event are found by its time and
    message id, which make up its event id and are shorter.
    """
    timeout = timeout_minutes * 60_000_000
    message = F.when(F.col("received_at").isNotNull(), F.col("event_uuid"))  # an event id is NULL without a time
    events = attributed.groupBy("mapped_visitor_id", "received_at", message.alias("_message")).agg(
        F.max(F.coalesce(F.col("event") == "website_page", F.lit(False))).alias("_page"),
        F.collect_set("anonymous_id").alias("_devices"),
    )
    slots = events.groupBy("mapped_visitor_id", F.floor(F.unix_micros("received_at") / timeout).alias("_slot")).agg(
        F.min("received_at").alias("_start"),
        F.max("received_at").alias("_end"),
        F.count("*").alias("_events"),
        F.count_if("_page").alias("_pages"),
        F.array_distinct(F.flatten(F.collect_set("_devices"))).alias("_devices"),
    )
    return with_visit_number(slots, timeout).groupBy("mapped_visitor_id", "session_number").agg(
        F.min("_start").alias("session_start"),
        F.max("_end").alias("session_end"),
        F.sum("_events").alias("events"),
        F.sum("_pages").alias("page_views"),
        F.size(F.array_distinct(F.flatten(F.collect_set("_devices")))).cast("bigint").alias("devices"),
    )


def visit_steps(attributed: DataFrame, timeout_minutes: int = 30) -> DataFrame:
    """Each visit's steps in order, as an array ``steps``; visits are those of ``visitor_sessions``.

    A page view's step is the path of its address, any other event's its name. Event ids begin
    with the time, so steps are put in order within each slot and only slots within a visit.
    """
    timeout = timeout_minutes * 60_000_000
    path = F.when(F.contains("url", F.lit("://")), F.regexp_extract("url", r"(?s)^.*?://[^/?#]*([^?#]*)", 1)).otherwise(F.col("url"))
    step = F.when(F.col("event") == "website_page", F.coalesce(F.nullif(path, F.lit("")), F.lit("/"))).otherwise(F.col("event"))
    events = (
        attributed.select("mapped_visitor_id", F.floor(F.unix_micros("received_at") / timeout).alias("_slot"), "received_at", "event_id", step.alias("step"))
        .repartition("mapped_visitor_id", "_slot")
        .groupBy("mapped_visitor_id", "_slot", "event_id")
        .agg(F.min("received_at").alias("received_at"), F.min("step").alias("step"))
    )
    slots = events.groupBy("mapped_visitor_id", "_slot").agg(
        F.min("received_at").alias("_start"), F.max("received_at").alias("_end"), F.sort_array(F.collect_list(F.struct("event_id", "step")))["step"].alias("_steps")
    )
    visits = with_visit_number(slots, timeout).groupBy("mapped_visitor_id", "session_number").agg(F.sort_array(F.collect_list(F.struct("_slot", "_steps"))).alias("_slots"))
    return visits.select("mapped_visitor_id", "session_number", F.flatten("_slots._steps").alias("steps"))


def visit_path_patterns(visits: DataFrame, least_percent: int = 1, longest: int = 4) -> DataFrame:
    """Sequences of 2 to ``longest`` steps that at least ``least_percent`` of the visits contain, in order but with gaps.

    Only visits with two steps or more count. Spark's PrefixSpan does the mining; its threshold is a
    rounded fraction, so it is set a little lower and the exact one applied to what it finds.
    """
    sequences = visits.filter(F.size("steps") > 1).select(F.transform("steps", lambda s: F.array(s)).alias("sequence"))
    sequences = _checkpointed(sequences)  # mined in several passes
    total = sequences.count()
    miner = PrefixSpan(minSupport=least_percent / 100 * (1 - 1e-9), maxPatternLength=longest, sequenceCol="sequence")
    found = miner.findFrequentSequentialPatterns(sequences).filter((F.size("sequence") > 1) & (F.col("freq") * 100 >= total * least_percent))
    return found.select(
        F.array_join(F.flatten("sequence"), " > ").alias("pattern"), F.size("sequence").alias("steps"),
        F.col("freq").alias("visits"), (F.col("freq") / F.lit(total)).alias("share"),
    )


def ab_test_results(product_events: DataFrame, baseline: str = "control") -> DataFrame:
    """Paying visitors of each variant of the A/B test, its lift over ``baseline`` and how sure that is.

    ``product_events`` carry their visitor, who belongs to the variant of their earliest event that
    names one. ``p_value`` is that of a two-sided z-test of two proportions with pooled variance.
    """
    named = F.when(F.col("first_ab_test") != "", F.struct("received_at", "id", "first_ab_test"))
    paid = F.max(F.when(F.col("event") == "payment_submitted", F.col("received_at")))
    visitors = product_events.groupBy("mapped_visitor_id").agg(F.min(named).alias("_first"), paid.alias("_paid")).filter("_first is not null")
    per_variant = visitors.groupBy(F.col("_first.first_ab_test").alias("variant")).agg(
        F.count("*").alias("visitors"), F.count_if(F.col("_paid") >= F.col("_first.received_at")).alias("conversions")
    )
    everywhere, is_baseline = Window.partitionBy(F.lit(1)), F.col("variant") == baseline  # one row per variant
    of_baseline = {f"_{c}": F.max(F.when(is_baseline, F.col(c))).over(everywhere) for c in ("visitors", "conversions")}
    rate, usual = F.col("conversions") / F.col("visitors"), F.col("_conversions") / F.col("_visitors")
    pooled = (F.col("conversions") + F.col("_conversions")) / (F.col("visitors") + F.col("_visitors"))
    error = F.sqrt(pooled * (1 - pooled) * (1 / F.col("visitors") + 1 / F.col("_visitors")))

    @F.pandas_udf("double")
    def both_tails(z: pd.Series) -> pd.Series:
        return z.map(lambda x: math.erfc(abs(x) / math.sqrt(2)), na_action="ignore").astype("float64")

    return per_variant.withColumns(of_baseline).select(
        "variant", "visitors", "conversions", rate.alias("conversion_rate"),
        F.when(~is_baseline, F.try_divide(rate, usual) - 1).alias("relative_lift"),
        both_tails(F.when(~is_baseline & (pooled > 0) & (pooled < 1), (rate - usual) / error)).alias("p_value"),
    )


def _campaign_touches(attributed: DataFrame) -> DataFrame:
    """Distinct (visitor, event, campaign) of page views that name a campaign, and when they were received."""
    campaign = F.nullif(F.trim(F.lower("utm_campaign")), F.lit(""))
    return (
        attributed.filter(F.col("event") == "website_page")
        .select("mapped_visitor_id", "event_id", campaign.alias("campaign"), "received_at")
        .filter(F.col("campaign").isNotNull())
        .groupBy("mapped_visitor_id", "event_id", "campaign")
        .agg(F.min("received_at").alias("received_at"))
    )


def _first_payments(attributed: DataFrame) -> DataFrame:
    return attributed.filter(F.col("event") == "payment_submitted").groupBy("mapped_visitor_id").agg(F.min("received_at").alias("_bought"))


def campaign_moves(attributed: DataFrame) -> DataFrame:
    """How often visitors moved from one campaign to another: (source, target, moves).

    A NULL source is the start of a visitor's path. A path ends with the target '+' if the
    visitor then paid, else with '-'; other targets are campaigns after a '='. Touches from the
    payment on are ignored.
    """
    touches = _campaign_touches(attributed).join(_first_payments(attributed), "mapped_visitor_id", "left")
    touches = touches.filter(F.col("_bought").isNull() | (F.col("received_at") < F.col("_bought")))
    before = previous_in_order(touches, "mapped_visitor_id", ["event_id", "campaign"], "campaign", "source")
    moves = before.groupBy("source", F.concat(F.lit("="), "campaign").alias("target")).agg(F.count("*").alias("moves"))
    last = touches.groupBy("mapped_visitor_id").agg(
        F.max(F.struct("event_id", "campaign"))["campaign"].alias("source"), F.when(F.max("_bought").isNull(), "-").otherwise("+").alias("target")
    )
    return moves.unionByName(last.groupBy("source", "target").agg(F.count("*").alias("moves")))


def campaign_markov_credit(moves: DataFrame, most_campaigns: int = 10_000) -> DataFrame:
    """Conversions that would be lost without each campaign: (campaign, removal_effect, credited_conversions).

    The moves form an absorbing Markov chain. With G the expected visits to each campaign from
    each other one and h the chance to convert from it, all paths through a campaign c convert
    with the chance G[start, c] / G[c, c] * h[c]; that is what its removal costs. The chain has one
    row for each pair of campaigns, whatever the number of visitors; more than
    ``most_campaigns`` are refused, as their matrix would not fit.
    """
    spark = moves.sparkSession
    names = [r[0] for r in moves.filter("source is not null").select("source").distinct().orderBy("source").limit(most_campaigns + 1).collect()]
    if len(names) > most_campaigns:
        raise ValueError(f"more than {most_campaigns} campaigns; group them before crediting conversions")
    at = {name: i for i, name in enumerate(names)}
    chain, start, paid, leaving = np.zeros((len(names),) * 2), np.zeros(len(names)), np.zeros(len(names)), np.zeros(len(names))
    for source, target, count in moves.collect():  # no more rows than pairs of campaigns
        if source is None:
            start[at[target[1:]]] += count
            continue
        leaving[at[source]] += count
        if target[0] == "=":
            chain[at[source], at[target[1:]]] += count
        elif target == "+":
            paid[at[source]] += count
    visits = np.linalg.inv(np.eye(len(names)) - chain / leaving[:, None])
    lost = start @ visits / np.diag(visits) * (visits @ (paid / leaving))
    effect = lost / paid.sum() if paid.sum() else np.zeros(len(names))
    credited = paid.sum() * effect / effect.sum() if effect.sum() else effect
    rows = [(name, float(e), float(c)) for name, e, c in zip(names, effect, credited)]
    return spark.createDataFrame(rows, "campaign string, removal_effect double, credited_conversions double")


def campaign_conversions(attributed: DataFrame) -> DataFrame:
    """Visitors of each campaign, and the converting ones credited to it by first touch, last touch and equal shares.

    A visitor's touches are counted per campaign before they meet, so a visitor with very
    many of them is one row per campaign.
    """
    bought, touches = _first_payments(attributed), _campaign_touches(attributed)
    credited = F.coalesce(F.col("received_at") < F.col("_bought"), F.lit(False))
    each = touches.join(bought, "mapped_visitor_id", "left").groupBy("mapped_visitor_id", "campaign").agg(
        F.count_if(credited).alias("_touches"),
        F.min(F.when(credited, F.struct("event_id", "campaign"))).alias("_first"),
        F.max(F.when(credited, F.struct("event_id", "campaign"))).alias("_last"),
    )
    visitor = Window.partitionBy("mapped_visitor_id")
    shares = each.select(
        "campaign",
        (F.min("_first").over(visitor)["campaign"] == F.col("campaign")).alias("_is_first"),
        (F.max("_last").over(visitor)["campaign"] == F.col("campaign")).alias("_is_last"),
        F.try_divide(F.col("_touches"), F.sum("_touches").over(visitor)).alias("_share"),
    )
    return shares.groupBy("campaign").agg(
        F.count("*").alias("visitors"),
        F.count_if("_is_first").alias("first_touch"),
        F.count_if("_is_last").alias("last_touch"),
        F.coalesce(F.sum("_share"), F.lit(0.0)).alias("equal_share"),
    )
