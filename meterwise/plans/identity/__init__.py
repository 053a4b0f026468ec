"""Identity resolution jobs over product events, page views and alias calls."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterwise.operators import identity as ops
from meterwise.session import use_utc
from meterwise.sources.sinks import overwrite_table
from meterwise.sources.tables import read_table

# Name of the table that alias_first_seen rebuilds on each run.
ALIAS_MAP_TABLE = "alias_visitor_map"


def _edge_sources(spark: SparkSession, data_dir: str) -> list[tuple[DataFrame, str]]:
    cols = ["user_id", "received_at"]
    return [
        (read_table(spark, data_dir, "product_events", ["anonymous_id", *cols]), "anonymous_id"),
        (read_table(spark, data_dir, "web_page_views", ["anonymous_id", *cols]), "anonymous_id"),
        (read_table(spark, data_dir, "alias_calls", ["previous_id", *cols]), "previous_id"),
    ]


def _edges(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return ops.alias_edges(_edge_sources(spark, data_dir))


def _mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.alias_first_seen(_edges(spark, data_dir))


def _product(spark: SparkSession, data_dir: str) -> DataFrame:
    cols = [c if c != "user_agent" else "useragent" for c in ops.PRODUCT_EVENT_COLUMNS]
    return ops.unify_product_events(read_table(spark, data_dir, "product_events", cols))


def _web(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.normalize_web_pages(read_table(spark, data_dir, "web_page_views"))


def _attributed(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return ops.attribute_events(_product(spark, data_dir), _web(spark, data_dir), _mapping(spark, data_dir))


def alias_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """The identity alias graph: child-to-user edges plus a parentless row per user."""
    return _edges(spark, data_dir)


def oldest_parent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each alias's earliest-seen parent (NULL for a root) and first-seen time."""
    return ops.oldest_parent(_edges(spark, data_dir))


def resolve_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every alias mapped to its root visitor, following earliest parents at most ten hops."""
    return ops.resolve_aliases(ops.oldest_parent(_edges(spark, data_dir)).drop("first_seen_at"))


def alias_first_seen(spark: SparkSession, data_dir: str, table: str = ALIAS_MAP_TABLE) -> DataFrame:
    """Rebuild the alias-to-visitor mapping table in full and return it."""
    overwrite_table(_mapping(spark, data_dir), table)
    return spark.table(table)


def unify_product_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tracked product events in the common event shape."""
    return _product(spark, data_dir)


def normalize_web_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Website page views in the common 23-column event shape."""
    return _web(spark, data_dir)


def attribute_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every product and website event attached to its resolved visitor."""
    return _attributed(spark, data_dir)


def visitor_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each resolved visitor's ordered events with referrer host and idle minutes."""
    return ops.visitor_timeline(_attributed(spark, data_dir))


def top_referrer_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most frequent referrer hosts per Sunday week among resolved visitors' events."""
    return ops.top_referrer_hosts(_attributed(spark, data_dir))


def identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Connected identity clusters over every tracking and alias link."""
    links = None
    for df, child in _edge_sources(spark, data_dir):
        part = df.select(F.col(child).alias("a"), F.col("user_id").alias("b"))
        links = part if links is None else links.unionByName(part)
    return ops.identity_clusters(links)


def visitor_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each resolved visitor's visits, split wherever the visitor was idle for half an hour."""
    return ops.visitor_sessions(_attributed(spark, data_dir))


def campaign_conversions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Paying visitors credited to each marketing campaign."""
    return ops.campaign_conversions(_attributed(spark, data_dir))


def campaign_markov_credit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conversions that would be lost without each marketing campaign, from the order in which visitors met them."""
    return ops.campaign_markov_credit(ops.campaign_moves(_attributed(spark, data_dir)))


def visit_path_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sequences of pages and product actions that at least one visit in a hundred contains."""
    return ops.visit_path_patterns(ops.visit_steps(_attributed(spark, data_dir)))


def ab_test_results(spark: SparkSession, data_dir: str, baseline: str = "control") -> DataFrame:
    """Paying visitors per variant of the product's A/B test, against the baseline variant."""
    cols = ["id", "event", "received_at", "user_id", "anonymous_id", "first_ab_test"]
    return ops.ab_test_results(ops.with_visitor(read_table(spark, data_dir, "product_events", cols), _mapping(spark, data_dir)), baseline)
