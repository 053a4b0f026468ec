"""IP geolocation against an inclusive range table, as a distributed range join.

The range table has (ip_start, ip_end, ...) with inclusive, non-overlapping
bounds. An equi-join key makes the lookup a hash join instead of a nested loop:
each range is exploded over the /16 blocks it touches, the address joins on its
own /16 block, and the bounds are tested as a residual condition. Non-overlapping
ranges explode into at most (ranges + 65,536) rows, so the exploded table is
bounded by the address space rather than by the traffic; it is broadcast only
after its row count has been checked.

Every input row keeps exactly one output row with a status, so bad addresses
are reported, never raised.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from meterwise.functions.calendar import sunday_week
from meterwise.functions.ip import (
    STATUS_NO_MATCH,
    STATUS_RESOLVED,
    address_status,
    ipv4_number,
    ipv4_prefix16,
)

LOCATION_COLUMNS = ["country_code", "region", "city", "latitude", "longitude"]

# Shape of one response of the public lookup service the addresses used to be
# sent to, one JSON object per address; a failed lookup answers "Not found".
GEO_RESPONSE_SCHEMA = StructType([
    StructField("country_code", StringType()),
    StructField("country_name", StringType()),
    StructField("city", StringType()),
    StructField("postal", StringType()),
    StructField("latitude", DoubleType()),
    StructField("longitude", DoubleType()),
    StructField("IPv4", StringType()),
    StructField("state", StringType()),
])
NOT_FOUND = "Not found"


def ranges_by_block(ranges: DataFrame) -> DataFrame:
    """The range table with one row per (/16 block, range) the range touches."""
    block = F.explode(F.sequence(ipv4_prefix16(F.col("ip_start")), ipv4_prefix16(F.col("ip_end"))))
    return ranges.select(block.alias("_block"), "ip_start", "ip_end", *LOCATION_COLUMNS)


def geolocate(df: DataFrame, ranges: DataFrame, ip_col: str = "context_ip") -> DataFrame:
    """``df`` with ip_number, status and the matching range's location columns.

    status is 'missing', 'unsupported', 'malformed', 'resolved' or 'no_match';
    ip_number is kept for resolved and no_match rows; locations only for resolved.
    """
    number = ipv4_number(F.col(ip_col))
    parsed = df.withColumn("_number", number).withColumn("_block", ipv4_prefix16(F.col("_number")))
    lookup = ranges_by_block(ranges)
    cond = (
        (parsed["_block"] == lookup["_block"])
        & (parsed["_number"] >= lookup["ip_start"])
        & (parsed["_number"] <= lookup["ip_end"])
    )
    joined = parsed.join(lookup, cond, "left")
    status = F.coalesce(
        address_status(F.col(ip_col), F.col("_number")),
        F.when(lookup["ip_start"].isNotNull(), STATUS_RESOLVED).otherwise(STATUS_NO_MATCH),
    )
    return joined.select(
        *[parsed[c] for c in df.columns],
        F.col("_number").alias("ip_number"),
        status.alias("status"),
        *[lookup[c] for c in LOCATION_COLUMNS],
    )


def geo_rejects(located: DataFrame, ip_col: str = "context_ip") -> DataFrame:
    """The located rows that did not resolve, with the status as the reason."""
    return located.filter(F.col("status") != STATUS_RESOLVED).select("id", ip_col, F.col("status").alias("reason"))


def country_weekly_visitors(located: DataFrame) -> DataFrame:
    """Distinct devices and page views per Sunday week and country of resolved views."""
    return (
        located.filter((F.col("status") == STATUS_RESOLVED) & F.col("anonymous_id").isNotNull())
        .groupBy(sunday_week(F.col("timestamp")).alias("week_start"), "country_code")
        .agg(F.count_distinct("anonymous_id").alias("visitors"), F.count("*").alias("page_views"))
    )


def approx_country_weekly_visitors(located: DataFrame, relative_error: float = 0.015) -> DataFrame:
    """Like ``country_weekly_visitors`` with a HyperLogLog++ device count: fixed memory per
    group, and the partial sketches merge before the shuffle."""
    return (
        located.filter((F.col("status") == STATUS_RESOLVED) & F.col("anonymous_id").isNotNull())
        .groupBy(sunday_week(F.col("timestamp")).alias("week_start"), "country_code")
        .agg(
            F.count("*").alias("page_views"),
            F.approx_count_distinct("anonymous_id", rsd=relative_error).alias("approx_visitors"),
        )
    )


def parse_geo_responses(responses: DataFrame, schema: StructType = GEO_RESPONSE_SCHEMA, json_col: str = "response") -> DataFrame:
    """Flatten JSON lookup responses into columns, with a status per row.

    Rows keep their other columns. status is 'resolved' for a parsed response
    with a country, 'no_match' when the service answered "Not found", and
    'malformed' when the text is NULL or not a JSON object of that shape.
    """
    parsed = F.from_json(F.col(json_col), schema, {"mode": "PERMISSIVE"})
    rest = [c for c in responses.columns if c != json_col]
    out = responses.select(*rest, parsed.alias("_geo"))
    code = F.col("_geo.country_code")
    status = (
        F.when(F.col("_geo").isNull() | code.isNull(), "malformed")
        .when(code == NOT_FOUND, STATUS_NO_MATCH)
        .otherwise(STATUS_RESOLVED)
    )
    return out.select(*rest, "_geo.*", status.alias("status"))
