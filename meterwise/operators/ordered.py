"""Previous-row values along a per-key order, safe when one key holds a large share of the rows.

A plain ``lag`` over ``Window.partitionBy(key)`` sends every row of a key to one
task, so a visitor or device with a third of all events would make one task do
a third of the job. Here the rows are range-partitioned on (key, order...),
which splits such a key over as many partitions as its rows need. The lag runs
within each (range partition, key) group, and the first row of a group takes
its predecessor from the last row of the nearest non-empty earlier partition
when that row has the same key. That lookup has one row per partition, so it is
bounded by the partition count, not by the data, and is broadcast.

Spark samples the range boundaries once per exchange, and both uses of the
partitioned rows (the rows themselves and the per-partition last rows) must
see the same boundaries. Spark plans two exchanges when later steps need
different columns of the two, so the partitioned rows are written once to the
shared checkpoint folder and both uses read them there.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterwise.session import checkpoint_root

_PART = "_range_part"


def _partition_count(df: DataFrame, partitions: int | None) -> int:
    if partitions:
        return partitions
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def previous_in_order(
    df: DataFrame,
    key: str,
    order: Sequence[str],
    value: str,
    out: str,
    tie: Sequence[Column] = (),
    partitions: int | None = None,
) -> DataFrame:
    """``df`` plus column ``out``: ``value`` of the previous row of the same ``key``
    in ascending ``order`` (then ``tie``), NULL for a key's first row.

    ``value`` must be one of ``order``. NULL keys form one group, as in
    ``Window.partitionBy``; ascending order puts NULLs first, as both the range
    partitioning and the window do.
    """
    if value not in order:
        raise ValueError(f"{value!r} must be one of the order columns {list(order)}")
    spark = df.sparkSession
    sort_cols = [key, *order]
    ranged = df.repartitionByRange(_partition_count(df, partitions), *sort_cols).withColumn(
        _PART, F.spark_partition_id()
    )
    checkpoint_root(spark)
    ranged = ranged.checkpoint(eager=True)

    # Within one partition: the key's previous row, and whether there is one.
    w = Window.partitionBy(_PART, key).orderBy(*[F.col(c) for c in order], *tie)
    within = ranged.select(
        "*",
        F.lag(value).over(w).alias("_prev_value"),
        F.lag(F.lit(1)).over(w).isNull().alias("_first_in_part"),
    )

    # One row per non-empty partition: its last (key, order) row, shifted to
    # the next non-empty partition.
    last = ranged.groupBy(_PART).agg(F.max(F.struct(*sort_cols)).alias("_last"))
    by_part = Window.orderBy(_PART)
    carried = last.select(
        _PART,
        F.lag(F.col("_last")[key]).over(by_part).alias("_carry_key"),
        F.lag(F.col("_last")[value]).over(by_part).alias("_carry_value"),
    )

    prev = F.when(
        F.col("_first_in_part"),
        F.when(F.col("_carry_key").eqNullSafe(F.col(key)), F.col("_carry_value")),
    ).otherwise(F.col("_prev_value"))
    return (
        within.join(F.broadcast(carried), _PART, "left")
        .withColumn(out, prev)
        .drop(_PART, "_prev_value", "_first_in_part", "_carry_key", "_carry_value")
    )


def _so_far(
    df: DataFrame, key: str, order: Sequence[str], values: Mapping[str, str], fold: Callable[[str], Column],
    both: Callable[[Column, Column], Column], partitions: int | None,
) -> DataFrame:
    """``df`` with one more column for each of ``values`` (new name -> column): its fold over the
    rows of the same ``key`` up to each row in ascending ``order``.

    Rows are spread as in ``previous_in_order``. Each (range, key) pair passes its own fold on to
    the key's later ranges; these pairs are no more than the keys and the ranges together. Rows
    without a key are left out.
    """
    checkpoint_root(df.sparkSession)
    ranged = df.filter(F.col(key).isNotNull()).repartitionByRange(_partition_count(df, partitions), key, *order)
    ranged = ranged.withColumn(_PART, F.spark_partition_id()).checkpoint(eager=True)
    earlier = Window.partitionBy(key).orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    parts = ranged.groupBy(_PART, key).agg(*(fold(v).alias(f"_part_{out}") for out, v in values.items()))
    carried = parts.select(_PART, key, *(fold(f"_part_{out}").over(earlier).alias(f"_carried_{out}") for out in values))
    within = Window.partitionBy(_PART, key).orderBy(*order)
    own = ranged.withColumns({out: fold(v).over(within) for out, v in values.items()})
    joined = own.join(carried, [_PART, key], "left").withColumns({out: both(F.col(out), F.col(f"_carried_{out}")) for out in values})
    return joined.drop(_PART, *(f"_carried_{out}" for out in values))


def greatest_so_far(df: DataFrame, key: str, order: Sequence[str], values: Mapping[str, str], partitions: int | None = None) -> DataFrame:
    """``df`` plus, for each (new name -> column) of ``values``, the greatest value of the same ``key`` up to each row."""
    return _so_far(df, key, order, values, F.max, F.greatest, partitions)


def sum_so_far(df: DataFrame, key: str, order: Sequence[str], values: Mapping[str, str], partitions: int | None = None) -> DataFrame:
    """``df`` plus, for each (new name -> column) of ``values``, the running sum of the same ``key`` up to each row."""
    return _so_far(df, key, order, values, F.sum, lambda own, before: F.coalesce(own, F.lit(0)) + F.coalesce(before, F.lit(0)), partitions)
