"""Reading the raw Parquet tables.

Each table is one Parquet dataset named ``<table>.parquet`` under a data folder.
Jobs always name the columns they need so that the scan reads only those
(``ReadSchema`` in the plan), and filters written right after the read are
pushed into the scan by Catalyst.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Read one raw table, projected to ``columns`` when given."""
    df = spark.read.parquet(table_path(data_dir, name))
    if columns is not None:
        missing = [c for c in columns if c not in df.columns]
        if missing:
            raise ValueError(f"table {name} lacks columns {missing}")
        df = df.select(*columns)
    return df


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read CSV files with a header row, using an explicit schema (no inference pass)."""
    from meterwise.sources.sinks import CSV_OPTIONS

    df = spark.read.options(**CSV_OPTIONS).csv(path, schema=schema, mode="PERMISSIVE")
    marked = r"^\\(\\+N)\z"  # a text that looks like the marker of NULL
    return df.withColumns({c: F.regexp_replace(F.col(f"`{c}`"), marked, "$1") for c, kind in df.dtypes if kind == "string"})
