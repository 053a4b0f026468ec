"""Calendar keys: months, Sunday weeks, month ends, and gap-free month calendars."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def month_start(ts: Column) -> Column:
    """First day of the (session time zone, i.e. UTC) month of a timestamp or date."""
    return F.trunc(ts, "month")


def sunday_week(day: Column) -> Column:
    """The Sunday on or before a date (weeks start on Sunday)."""
    d = F.to_date(day)
    return F.date_sub(d, F.dayofweek(d) - 1)


def midnight(day: Column) -> Column:
    """The instant that starts a date."""
    return F.to_timestamp(day)


def epoch_millis_of_date(day: Column) -> Column:
    """Milliseconds since 1970-01-01 UTC of midnight starting a date."""
    return F.unix_millis(F.to_timestamp(day))


def month_calendar(df: DataFrame, month_col: str, name: str = "month") -> DataFrame:
    """Every month from the earliest to the latest value of ``month_col``, gaps filled.

    The bounds come from one global aggregate (a single row), and the calendar
    itself has one row per month, so it is small whatever the data size.
    """
    bounds = df.agg(F.min(month_col).alias("lo"), F.max(month_col).alias("hi"))
    return bounds.select(
        F.explode(F.sequence(F.trunc("lo", "month"), F.trunc("hi", "month"), F.expr("interval 1 month"))).alias(name)
    )


def with_missing_months(counts: DataFrame) -> DataFrame:
    """``counts`` (one row per month) with a row of zeros for each month between that has none.

    Each row is followed by the months up to the next one, so the counts are read once.
    The window holds one row per month, whatever the data size.
    """
    kinds = {c: kind for c, kind in counts.dtypes if c != "month"}
    following = F.lead("month").over(Window.orderBy("month"))
    until = F.coalesce(F.add_months(following, -1), F.col("month"))
    months = F.explode(F.sequence("month", "_until", F.expr("interval 1 month")))
    return (
        counts.filter(F.col("month").isNotNull())
        .withColumn("_until", until)
        .select(F.col("month").alias("_counted"), months.alias("_month"), *kinds)
        .select(F.col("_month").alias("month"), *[F.when(F.col("_month") == F.col("_counted"), F.col(c)).otherwise(0).cast(kind).alias(c) for c, kind in kinds.items()])
    )


def day_calendar(df: DataFrame, time_col: str, name: str = "day") -> DataFrame:
    """Every day from the earliest to the latest value of ``time_col``, both included."""
    bounds = df.agg(F.to_date(F.min(time_col)).alias("lo"), F.to_date(F.max(time_col)).alias("hi"))
    return bounds.filter(F.col("lo").isNotNull()).select(F.explode(F.sequence("lo", "hi")).alias(name))
