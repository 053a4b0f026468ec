"""IP geolocation jobs over website page views and the IP range table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType, TimestampType

from meterwise.operators import geo as ops
from meterwise.session import run_folder, use_utc
from meterwise.sources.sinks import append_json, write_csv
from meterwise.sources.tables import read_csv, read_table, table_path

# The address list: page-view id and the address it came from.
ADDRESS_SCHEMA = StructType([
    StructField("id", StringType()),
    StructField("context_ip", StringType()),
])
LOCATED_SCHEMA = StructType([
    *ADDRESS_SCHEMA.fields,
    StructField("ip_number", LongType()),
    StructField("status", StringType()),
    StructField("country_code", StringType()),
    StructField("region", StringType()),
    StructField("city", StringType()),
    StructField("latitude", DoubleType()),
    StructField("longitude", DoubleType()),
])
VISIT_SCHEMA = StructType([
    StructField("anonymous_id", StringType()),
    StructField("timestamp", TimestampType()),
    *ADDRESS_SCHEMA.fields,
])


def _ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "ip_ranges", ["ip_start", "ip_end", *ops.LOCATION_COLUMNS])


def _located(spark: SparkSession, data_dir: str, schema: StructType) -> DataFrame:
    use_utc(spark)
    views = spark.read.schema(schema).parquet(table_path(data_dir, "web_page_views"))
    return ops.geolocate(views, _ranges(spark, data_dir))


def geolocate_ips(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, error_dir: str | None = None
) -> DataFrame:
    """Locate every page view's address; write the located rows as CSV with a header and
    append the unresolved ones, with their reason, to an error folder.

    ``output_dir`` must be new; ``error_dir`` accumulates over runs. Both default
    to fresh folders under the session's checkpoint root. The result is read
    back from the CSV export, and the rejects are taken from that same export,
    so the lookup runs once.
    """
    target = output_dir or run_folder(spark, "geolocate_ips")
    errors = error_dir or run_folder(spark, "geolocate_ips_errors")
    write_csv(_located(spark, data_dir, ADDRESS_SCHEMA), target)
    located = read_csv(spark, target, LOCATED_SCHEMA)
    append_json(ops.geo_rejects(located), errors)
    return located


def geo_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Page-view addresses that could not be located, with the reason."""
    return ops.geo_rejects(_located(spark, data_dir, ADDRESS_SCHEMA))


def country_weekly_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly distinct devices and page views per country of resolved addresses."""
    return ops.country_weekly_visitors(_located(spark, data_dir, VISIT_SCHEMA))


def approx_country_weekly_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly approximate distinct devices and exact page views per country."""
    return ops.approx_country_weekly_visitors(_located(spark, data_dir, VISIT_SCHEMA))
