"""Where jobs write their results."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# CSV settings shared by writers and readers so that an export reads back as
# written: a header row, text kept with its spaces, NULL written as \N (the
# usual marker, so that an empty string stays an empty string), and quoted
# line breaks. A text that looks like the marker gets one more backslash.
CSV_OPTIONS = {
    "header": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "\\N",
    "multiLine": "true",
}


def write_csv(df: DataFrame, path: str) -> None:
    """Export a report as CSV part files with a header row.

    ``path`` must be a new folder; an existing one is an error rather than
    something to overwrite.
    """
    texts = {c: F.when(F.col(f"`{c}`").rlike(r"^\\+N\z"), F.concat(F.lit("\\"), F.col(f"`{c}`"))).otherwise(F.col(f"`{c}`")) for c, kind in df.dtypes if kind == "string"}
    df.withColumns(texts).write.mode("errorifexists").options(**CSV_OPTIONS).csv(path)


def append_json(df: DataFrame, path: str) -> None:
    """Append rows as JSON lines to an error folder that accumulates over runs."""
    df.write.mode("append").json(path)


def overwrite_table(df: DataFrame, name: str, partition_by: list[str] | None = None) -> None:
    """Replace a named table in full (a rebuild, not an append)."""
    writer = df.write.mode("overwrite").format("parquet")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.saveAsTable(name)


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Publish a result under a view name for reporting tools and SQL users."""
    df.createOrReplaceTempView(name)
    return df
